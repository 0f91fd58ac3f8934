"""Versioned Parquet tables that are published together.

Parquet has no MERGE and no multi-table transaction. A ``TableStore`` keeps
the tables that version ``n`` changed under ``<root>/v=<n>/<table>`` and marks
the version visible only after they are all written, by adding a small commit
record under ``<root>/_commits``. The record names, for every table of the set,
the version that wrote it, so unchanged tables stay where they are. Readers see the latest committed
version, so a job that dies half way leaves the previous version in place,
and a rerun writes the same version number again (overwriting its own
uncommitted output).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.json(f"{self.root}/_commits")
        except AnalysisException:
            return None

    def current_version(self) -> int | None:
        """The latest committed version, or None for an empty store."""
        commits = self._commits()
        if commits is None:
            return None
        row = commits.agg(F.max("version").alias("v")).first()
        return None if row is None or row.v is None else int(row.v)

    def _written_in(self, version: int | None) -> dict[str, int]:
        """For each table of a version, the version that wrote it."""
        commits = self._commits()
        if commits is None or version is None:
            return {}
        row = commits.where(F.col("version") == version).first()
        return {t.name: t.version for t in row.tables} if row else {}

    def tables(self, version: int | None = None) -> list[str]:
        return list(self._written_in(self.current_version() if version is None else version))

    def path(self, name: str, version: int) -> str:
        return f"{self.root}/v={version}/{name}"

    def read(self, name: str, version: int | None = None) -> DataFrame:
        version = self.current_version() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no committed version in {self.root}")
        written = self._written_in(version)
        if name not in written:
            raise FileNotFoundError(f"{name} is not in version {version} of {self.root}")
        return self.spark.read.parquet(self.path(name, written[name]))

    def publish(self, tables: dict[str, DataFrame], carry: list[str] | None = None) -> int:
        """Write ``tables`` as the next version and commit them together.

        Tables named in ``carry`` stay as they are in the current version, so a
        version always holds the whole set; their files are not written again.
        """
        current = self.current_version()
        version = 0 if current is None else current + 1
        kept = {n: v for n, v in self._written_in(current).items() if n in (carry or [])}
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(self.path(name, version))
        written = sorted((kept | dict.fromkeys(tables, version)).items())
        record = self.spark.createDataFrame(
            [(version, written)], "version long, tables array<struct<name: string, version: long>>")
        record.coalesce(1).write.mode("overwrite").json(f"{self.root}/_commits/v={version}")
        return version
