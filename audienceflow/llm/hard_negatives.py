"""Hard negatives: rows of another label that are nearly as similar to an anchor as its positives.

The candidates are sorted along a Hilbert curve and written as Parquet files whose row groups, the
blocks, hold neighbours. For each block a zone map has the smallest and largest entry of every
dimension. From them follows the range in which all the block's scores with an anchor lie, so that
a block is only read for anchors that look for scores in its range.

Each task searches for a batch of anchors in one lane, a fixed share of the files, and keeps the best
rows it has found so far, so what it returns doesn't grow with the number of candidates.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.folds import ship_by_value
from .shared_files import locate
from .tables import read_corpus, shared_path, stored
from .vectors import finite, of_common_length

BLOCK_ROWS = 1024
FILE_ROWS = 65_536
LANES = 32
ANCHORS_AT_ONCE = 2048
#: The curve runs through the dimensions that vary most, each cut into 2 to the power of CURVE_BITS steps.
CURVE_DIMENSIONS, CURVE_BITS = 8, 4
#: Rows, about, from which the steps are worked out. They only affect how well blocks can be skipped.
SAMPLE_ROWS = 4096


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of points in a grid of ``2 ** bits`` cells a side (Skilling's method)."""
    x = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        side = 1 << level
        for axis in x:
            swapped = np.where(axis & side, 0, (x[0] ^ axis) & (side - 1))
            x[0] ^= np.where(axis & side, side - 1, swapped)
            axis ^= swapped
    for before, axis in zip(x, x[1:]):
        axis ^= before
    turned = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turned
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << 1 | axis >> level & 1
    return keys


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def along_curve(rows: DataFrame, sample: np.ndarray) -> DataFrame:
    """Add ``place``, the position of ``vector`` on the curve."""
    chosen = np.argsort(-sample.var(axis=0), kind="stable")[:CURVE_DIMENSIONS]
    low = sample[:, chosen].min(axis=0)
    step = np.maximum(np.ptp(sample[:, chosen], axis=0), 1) / (1 << CURVE_BITS)
    names = [*rows.columns, "place"]
    vector_at = rows.columns.index("vector")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = np.clip((_matrix(batch.column(vector_at))[:, chosen] - low) // step, 0, (1 << CURVE_BITS) - 1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert_keys(cells, CURVE_BITS))], names=names)

    return rows.mapInArrow(add, T.StructType([*rows.schema.fields, T.StructField("place", T.LongType())]))


def write_blocks(placed: DataFrame, files: int) -> str:
    """Write the candidates as sorted files; returns the folder of the zone maps, one part for each lane.

    A task writes a file of a new name, and only the zone maps that Spark keeps tell which files
    count, so files of a task that was lost or ran twice do no harm.
    """
    folder, zones = shared_path(placed.sparkSession, "blocks"), shared_path(placed.sparkSession, "zones")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, inner = locate(folder)
        system.create_dir(inner, recursive=True)
        name, lane, writer, waiting, block = f"{inner}/{uuid.uuid4().hex}.parquet", \
            TaskContext.get().partitionId() % LANES, None, None, 0

        def finish(rows: pa.Table) -> pa.RecordBatch:
            nonlocal block
            writer.write_table(rows, row_group_size=BLOCK_ROWS)
            x = _matrix(rows["vector"].combine_chunks())
            block += 1
            return pa.RecordBatch.from_pylist([{"lane": lane, "file": name, "block": block - 1,
                                                "low": x.min(axis=0).tolist(), "high": x.max(axis=0).tolist()}], schema)

        schema = pa.schema([("lane", pa.int32()), ("file", pa.string()), ("block", pa.int32()),
                            ("low", pa.list_(pa.int64())), ("high", pa.list_(pa.int64()))])
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            waiting = rows if waiting is None else pa.concat_tables([waiting, rows])
            writer = writer or pq.ParquetWriter(system.open_output_stream(name), waiting.schema)
            while len(waiting) >= BLOCK_ROWS:
                yield finish(waiting.slice(0, BLOCK_ROWS))
                waiting = waiting.slice(BLOCK_ROWS)
        if waiting is not None:
            if len(waiting):
                yield finish(waiting)
            writer.close()

    (placed.repartitionByRange(files, "place", "vec_id").sortWithinPartitions("place", "vec_id")
     .select("vec_id", "label", "vector")
     .mapInArrow(write, "lane int, file string, block int, low array<long>, high array<long>")
     .write.partitionBy("lane").parquet(zones))
    return zones


class Search:
    """The best rows for a batch of anchors, each with several windows of scores."""

    def __init__(self, anchors: pa.Table, same_label: bool, k: int):
        self.ids, self.labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        self.vectors = _matrix(anchors["vector"].combine_chunks()).astype(np.float64)
        windows = anchors["windows"].to_pylist()
        width = max(map(len, windows))
        padded = np.array([w + [[np.inf, -np.inf]] * (width - len(w)) for w in windows], np.float64)
        self.least, self.most = padded[..., 0], padded[..., 1]
        self.same_label, self.k = same_label, k
        self.best = [np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)]  # window, score, id

    def read(self, zones: pa.RecordBatch) -> None:
        """Go through the blocks of some zone maps, best ranges first."""
        low, high = _matrix(zones.column("low")), _matrix(zones.column("high"))
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        most, least = up @ high.T + down @ low.T, up @ low.T + down @ high.T
        names, numbers, opened = zones.column("file").to_pylist(), zones.column("block").to_pylist(), {}
        for b in np.argsort(-most.max(axis=0), kind="stable"):
            wanted = (most[:, b, None] >= self.least) & (least[:, b, None] <= self.most)
            anchors = np.flatnonzero(wanted.any(axis=1))
            if len(anchors):
                if names[b] not in opened:
                    opened.clear()
                    opened[names[b]] = pq.ParquetFile(self.system.open_input_file(names[b]))
                self._meet(anchors, opened[names[b]].read_row_group(numbers[b]))

    def _meet(self, anchors: np.ndarray, rows: pa.Table) -> None:
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        scores = self.vectors[anchors] @ _matrix(rows["vector"].combine_chunks()).T.astype(np.float64)
        fits = (labels == self.labels[anchors, None]) == self.same_label
        scores[~fits | (ids == self.ids[anchors, None])] = np.nan  # in no window
        found = [self.best]
        for w in range(self.least.shape[1]):
            inside = (scores >= self.least[anchors, w, None]) & (scores <= self.most[anchors, w, None])
            full = np.flatnonzero(inside.sum(axis=1) > self.k)
            if len(full):  # rows below a block's own k-th best can't be among the best
                ranked = np.partition(np.where(inside[full], scores[full], -np.inf), -self.k, axis=1)
                inside[full] &= scores[full] >= ranked[:, -self.k, None]
            i, j = np.nonzero(inside)
            found.append([anchors[i] * self.least.shape[1] + w, scores[i, j], ids[j]])
        if sum(len(f[0]) for f in found[1:]):
            window, score, i = map(np.concatenate, zip(*found))
            order = np.lexsort((i, -score, window))
            window, score, i = window[order], score[order], i[order]
            first = np.searchsorted(window, window)
            kept = np.arange(len(window)) - first < self.k
            last = np.arange(len(window)) - first == self.k - 1
            self.least.flat[window[last]] = score[last]
            self.best = [window[kept], score[kept], i[kept]]

    def run(self, zones: str, lane: int) -> pa.RecordBatch:
        self.system, inner = locate(f"{zones}/lane={lane}")
        for batch in ds.dataset(inner, filesystem=self.system, format="parquet").to_batches():
            if batch.num_rows:
                self.read(batch)
        window, score, ids = self.best
        anchor, window = np.divmod(window, self.least.shape[1])
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[anchor]), pa.array(window.astype(np.int32)), pa.array(ids), pa.array(score.astype(np.int64))],
            names=["anchor_id", "window", "vec_id", "score"])


def best_in_windows(anchors: DataFrame, zones: str, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows whose score lies in each window: ``anchor_id, window, rank, vec_id, score``.

    ``anchors`` has ``vec_id, label, vector, place`` and ``windows``, an array of pairs of bounds.
    Only rows of the anchor's label count, or only the others. Ties go to the smaller id.
    """
    spark = anchors.sparkSession
    lanes = [r.lane for r in spark.read.parquet(zones).select("lane").distinct().collect()]
    columns = ["vec_id", "label", "vector", "windows"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ANCHORS_AT_ONCE):
                part = pa.Table.from_batches([batch.slice(start, ANCHORS_AT_ONCE)]).combine_chunks()
                yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(part)], pa.binary())], names=["anchors"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchors, lane in zip(batch.column(0), batch.column(1)):
                yield Search(pickle.loads(anchors.as_py()), same_label, k).run(zones, lane.as_py())

    parts = max(1, -(-anchors.count() // ANCHORS_AT_ONCE))
    packed = (anchors.repartitionByRange(parts, "place", "vec_id").select(*columns)
              .mapInArrow(pack, "anchors binary"))
    tasks = packed.select("anchors", F.explode(F.array(*map(F.lit, lanes))).alias("lane"))
    best = (tasks.repartition(parts * len(lanes), F.xxhash64("anchors", "lane"))
            .mapInArrow(search, "anchor_id long, window int, vec_id long, score long"))
    ranks = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k)
            .select("anchor_id", "window", "rank", "vec_id", "score"))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels in a window below.

    Both tables have ``vec_id``, ``label`` and ``vector``, an array of whole numbers; scores are inner
    products. Positives are the best rows of the anchor's label. The negatives' scores lie between
    the two percentages of the positive's. Ties go to the smaller id; a row is never compared with
    rows of its own id. Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows with a null in a column take no part, nor do vectors of another length than the commonest in
    ``vectors``. Repeated rows of ``vectors`` are all candidates; of anchors with equal ids the one
    with the smallest label and vector counts. Extra columns are left out. No rows in: no rows out.
    """
    ship_by_value(__name__, locate.__module__)
    spark = vectors.sparkSession
    columns = [F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>")]
    rows = of_common_length(vectors.select(*columns).dropna(subset=["vec_id", "label"]))
    n = rows.count()
    share = max(1, n // SAMPLE_ROWS)
    sample = [r.vector for r in rows.where(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(share)) == 0)
              .select("vector").limit(2 * SAMPLE_ROWS).collect()] if n else []
    if not sample:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    sample = np.array(sample)
    files = max(-(-n // FILE_ROWS), min(LANES, -(-n // BLOCK_ROWS)))
    zones = write_blocks(along_curve(rows, sample), files)

    asked = (anchors.select(*columns).dropna().where(F.size("vector") == sample.shape[1])
             .where(F.forall("vector", lambda v: v.isNotNull()))
             .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"))
    asked = stored(along_curve(asked, sample), "anchors")
    everything = F.array(F.array(F.lit(float("-inf")), F.lit(float("inf"))))
    chosen = stored(best_in_windows(asked.withColumn("windows", everything), zones, True, positives), "positives")

    low = F.ceil(F.col("score").cast("decimal(20, 0)") * least_percent / 100)
    high = F.floor(F.col("score").cast("decimal(20, 0)") * most_percent / 100)
    by_anchor = chosen.groupBy("anchor_id").agg(F.array_sort(F.collect_list(
        F.struct("rank", F.array(low.cast("double"), high.cast("double")).alias("window")))).alias("ranked"))
    windows = asked.join(by_anchor, asked["vec_id"] == by_anchor["anchor_id"]).select(
        *asked.columns, F.col("ranked.window").alias("windows"))
    best = best_in_windows(windows, zones, False, negatives)
    return (best.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score", "rank": "nth"})
            .join(chosen.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"),
                                F.col("score").alias("positive_score")), ["anchor_id", "window"])
            .select("anchor_id", "positive_id", F.col("nth").alias("rank"), "negative_id", "positive_score",
                    "negative_score"))


def hard_negatives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, on entries in 256ths.

    A seventh of the labels are moved on by one, to stand for labelling errors.
    """
    x = F.col("embedding")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_corpus(spark, tables_dir, "embeddings").where(finite(x)).select(
        "vec_id", label.alias("label"), F.transform(x, lambda v: F.floor(v.cast("double") * 256)).alias("vector"))
    return hard_negatives(vectors, vectors.where(F.col("vec_id") % 100 == 0))
