from types import SimpleNamespace

import pytest

from audienceflow.session import checkpoint_dir


def test_a_cluster_without_a_shared_folder_is_refused():
    session = SimpleNamespace(
        conf=SimpleNamespace(get=lambda name, default: default),
        sparkContext=SimpleNamespace(master="spark://made-up-host:7077", getCheckpointDir=lambda: None))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(session)
