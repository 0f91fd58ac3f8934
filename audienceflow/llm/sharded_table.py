"""Tables of numbers by 64-bit key that tasks look up shard by shard, however many keys there are."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared_files import locate
from .tables import shared_path, stored

SHARD_KEYS = 1 << 17
#: Shards that a process keeps in memory.
SHARDS_KEPT = 48


@lru_cache(maxsize=SHARDS_KEPT)
def _load(path: str, shard: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    # Each shard has a folder of its own, so that only its own rows are read; empty ones have none.
    files, inner = locate(f"{path}/shard={shard}")
    if files.get_file_info(inner).type == fs.FileType.NotFound:
        return np.zeros(0, np.int64), np.zeros((width, 0))
    rows = ds.dataset(inner, filesystem=files, format="parquet").to_table(columns=["keys", "numbers"]).to_pylist()
    keys = np.frombuffer(rows[0]["keys"], np.int64)
    return keys, np.frombuffer(rows[0]["numbers"]).reshape(width, len(keys))


@dataclass
class ShardedTable:
    path: str
    shards: int
    size: int
    width: int                # numbers for each key

    @classmethod
    def of(cls, rows: DataFrame, name: str) -> ShardedTable:
        """Write a table of distinct keys, the first column, and their numbers, the others."""
        rows = stored(rows, f"{name}-rows")
        key, *columns = rows.columns
        size = rows.count()
        table = cls(shared_path(rows.sparkSession, name), max(1, -(-size // SHARD_KEYS)), size, len(columns))

        def shard(part: pd.DataFrame) -> pd.DataFrame:
            part = part.sort_values(key)
            return pd.DataFrame({"shard": [part["shard"].iloc[0]], "keys": [part[key].to_numpy(np.int64).tobytes()],
                                 "numbers": [part[columns].to_numpy(float).T.tobytes()]})

        (rows.withColumn("shard", F.pmod(key, F.lit(table.shards)).cast("int")).groupBy("shard")
         .applyInPandas(shard, "shard int, keys binary, numbers binary").write.partitionBy("shard").parquet(table.path))
        return table

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A number from 1 on that only this key has, and the key's own numbers; 0 for other keys."""
        place, found = np.zeros(len(keys), np.int64), np.zeros((self.width, len(keys)))
        shard = keys % self.shards
        order = np.argsort(shard, kind="stable") if self.shards > 1 else np.arange(len(keys))
        present, begin = np.unique(shard[order], return_index=True)
        for s, at in zip(present.tolist(), np.split(order, begin[1:])):
            own, numbers = _load(self.path, s, self.width)
            if len(own):
                nth = np.minimum(np.searchsorted(own, keys[at]), len(own) - 1)
                known = own[nth] == keys[at]
                at, nth = at[known], nth[known]
                place[at] = nth * self.shards + s + 1
                found[:, at] = numbers[:, nth]
        return place, found
