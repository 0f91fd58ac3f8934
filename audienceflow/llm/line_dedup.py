"""Line deduplication: drop lines that many documents share, all but one copy.

1. Every task hashes the lines of its texts; the hashes, not the lines, are counted by document.
2. Hashes found in several documents are dealt over shards. Each shard gets a minimal perfect
   hash, which numbers its keys without gaps, and flat arrays in that numbering: a fingerprint,
   the number of documents and the last document of each line.
3. Documents look their line hashes up in those arrays, one shard in memory at a time.

The arrays take 20 bytes for each repeated line; lines of one document alone are in none of them.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared_files import locate
from .tables import annotate, read_corpus, shared_path, stored
from .text_arrays import IS_WHITE, Block, hash_spans, mix, text_blocks

SHARD_KEYS = 1 << 20
#: Stands for a missing document id: one document before all others.
NO_ID = -(1 << 63)


def lines_of(block: Block, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key hash of every line, whether the key is long enough to count, and lines per text.

    The key is the line without white space at its ends, with A-Z in lower case. An empty text is
    one empty line.
    """
    data, offsets = block.data, block.offsets
    breaks = np.flatnonzero(data == 10)
    text_of_break = np.searchsorted(offsets, breaks, side="right") - 1
    per_text = np.bincount(text_of_break, minlength=block.n_texts) + 1
    first_line = np.r_[0, np.cumsum(per_text)]
    n = first_line[-1]
    starts, ends = np.empty(n, np.int64), np.empty(n, np.int64)
    after_break = np.ones(n, dtype=bool)
    after_break[first_line[:-1]] = False
    starts[first_line[:-1]], starts[after_break] = offsets[:-1], breaks + 1
    before_break = np.ones(n, dtype=bool)
    before_break[first_line[1:] - 1] = False
    ends[first_line[1:] - 1], ends[before_break] = offsets[1:], breaks
    solid = np.flatnonzero(~IS_WHITE[data])
    left, right = np.searchsorted(solid, starts), np.searchsorted(solid, ends) - 1
    full = left <= right
    starts, ends = starts[full], ends[full]
    starts, ends = solid[left[full]], solid[right[full]] + 1
    chars = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    keys, counted = np.zeros(n, np.uint64), np.zeros(n, dtype=bool)
    counted[full] = chars[ends] - chars[starts] >= min_chars
    keep = counted[full]
    keys[counted] = hash_spans(data, starts[keep], ends[keep])
    return keys, counted, per_text


def line_counts(docs: DataFrame, min_chars: int) -> DataFrame:
    """(line, docs, last_doc) of every line hash found in at least two documents."""
    def hashes(batches):
        for batch in batches:
            ids = pc.fill_null(batch.column(0), NO_ID).to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column(1)):
                keys, counted, per_text = lines_of(block, min_chars)
                text = np.repeat(np.arange(block.n_texts), per_text)[counted]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[counted].view(np.int64)), pa.array(ids[block.first_row + text])],
                    names=["line", "doc_id"])

    pairs = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashes, "line long, doc_id long")
    # Counting distinct documents first spreads a line that is everywhere over all tasks.
    return (pairs.distinct().groupBy("line")
            .agg(F.count("*").alias("docs"), F.max("doc_id").alias("last_doc"))
            .where("docs >= 2"))


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    return (mix(keys + seed) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Numbers distinct 64-bit keys 0..n-1 with about three bits a key.

    Each level is a bit array in which a key owns its bit if no other key fell on it; the others
    go on to the next level. A key's number is the count of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks, before = [], 0
        for bits in levels:
            counts = np.cumsum(bits, dtype=np.int64)
            self.ranks.append(counts + (before - 1))
            before += int(counts[-1])

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = max(int(len(keys) * 1.5), 8)
            at = _place(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; any number, or -1, for keys outside the set."""
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            at = _place(keys[left], level, len(bits))
            own = bits[at]
            out[left[own]] = ranks[at[own]]
            left = left[~own]
        return out


def build_index(counts: DataFrame, shards: int, path: str) -> None:
    """Write one row for each shard: its perfect hash and the arrays in its numbering."""
    def shard(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows["line"].to_numpy().view(np.uint64)
        hashed = PerfectHash.of(keys)
        order = np.argsort(hashed.numbers(keys))
        return pd.DataFrame({
            "shard": [rows["shard"].iloc[0]],
            "sizes": [[len(x) for x in hashed.levels]],
            "bits": [np.packbits(np.concatenate(hashed.levels)).tobytes()],
            "fingerprints": [keys[order].tobytes()],
            "docs": [np.minimum(rows["docs"].to_numpy()[order], 0xFFFFFFFF).astype("<u4").tobytes()],
            "last_docs": [rows["last_doc"].to_numpy()[order].tobytes()]})

    (counts.withColumn("shard", F.pmod("line", F.lit(shards)).cast("int")).groupBy("shard")
     .applyInPandas(shard, "shard int, sizes array<long>, bits binary, fingerprints binary, "
                           "docs binary, last_docs binary").write.parquet(path))


@lru_cache(maxsize=2)
def _load(path: str, shard: int) -> tuple[PerfectHash, np.ndarray, np.ndarray, np.ndarray] | None:
    files, inner = locate(path)
    rows = ds.dataset(inner, filesystem=files, format="parquet").to_table(
        filter=ds.field("shard") == shard).to_pylist()
    if not rows:
        return None
    row = rows[0]
    sizes = np.array(row["sizes"])
    bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=int(sizes.sum())).astype(bool)
    return (PerfectHash(np.split(bits, np.cumsum(sizes)[:-1])),
            np.frombuffer(row["fingerprints"], np.uint64), np.frombuffer(row["docs"], "<u4"),
            np.frombuffer(row["last_docs"], np.int64))


def _superfluous(keys: np.ndarray, ids: np.ndarray, path: str, shards: int, min_docs: int) -> np.ndarray:
    """Whether each line is in at least ``min_docs`` documents, of which its own isn't the last."""
    out = np.zeros(len(keys), dtype=bool)
    shard = keys.view(np.int64) % shards
    for s in np.unique(shard):
        index, at = _load(path, int(s)), np.flatnonzero(shard == s)
        if index is None:
            continue
        hashed, fingerprints, docs, last = index
        number = hashed.numbers(keys[at])
        known = number >= 0
        known[known] = fingerprints[number[known]] == keys[at[known]]
        at, number = at[known], number[known]
        out[at] = (docs[number] >= min_docs) & (last[number] != ids[at])
    return out


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Drop lines that at least ``min_docs`` documents hold, except in the last of them.

    ``docs`` has ``doc_id`` and ``text``. Lines are compared without white space at their ends and
    with A-Z in lower case; those of fewer than ``min_chars`` characters always stay. The last
    document is the one with the largest id. In the result ``text`` is what stays, joined by line
    breaks, and ``n_lines`` and ``n_dropped`` are new (or replace columns of these names).

    A null text reads as empty, which is one line, and comes back as the empty text. Rows with the
    same id count as one document and keep or lose lines alike; rows without an id are together
    one document that comes before all others.
    """
    spark = docs.sparkSession
    counts = stored(line_counts(docs, min_chars), "line-counts")
    shards = max(1, -(-counts.count() // SHARD_KEYS))
    path = shared_path(spark, "line-index")
    build_index(counts, shards, path)
    id_at, text_at = docs.columns.index("doc_id"), docs.columns.index("text")

    def make():
        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            ids = pc.fill_null(batch.column(id_at).cast(pa.int64()), NO_ID).to_numpy(zero_copy_only=False)
            texts = batch.column(text_at).fill_null("")
            n_lines, dropped, changed, shorter = [], [], [], []
            for block in text_blocks(texts):
                keys, counted, per_text = lines_of(block, min_chars)
                owner = np.repeat(np.arange(block.n_texts), per_text)
                gone = np.zeros(len(keys), dtype=bool)
                gone[counted] = _superfluous(keys[counted], ids[block.first_row + owner[counted]],
                                             path, shards, min_docs)
                lost = np.bincount(owner[gone], minlength=block.n_texts)
                first = np.r_[0, np.cumsum(per_text)]
                for i in np.flatnonzero(lost):
                    lines = texts[int(block.first_row + i)].as_py().split("\n")
                    shorter.append("\n".join(
                        line for line, g in zip(lines, gone[first[i]:first[i + 1]]) if not g))
                n_lines.append(per_text)
                dropped.append(lost)
                changed.append(lost > 0)
            kept = pc.replace_with_mask(texts, pa.array(np.concatenate(changed)),
                                        pa.array(shorter, type=texts.type))
            return [kept, pa.array(np.concatenate(n_lines).astype(np.int64)),
                    pa.array(np.concatenate(dropped).astype(np.int64))]
        return compute

    return annotate(docs, "text string, n_lines long, n_dropped long", make)


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped, and the digest of what stays."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
