"""Files that tasks write and read themselves in storage shared by all machines."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of a URI (``file:``, ``hdfs:``, ``s3a:``...) or local path."""
    scheme = urlsplit(path).scheme
    if not scheme:
        return fs.LocalFileSystem(), path
    if scheme == "file":
        return fs.LocalFileSystem(), urlsplit(path).path
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
