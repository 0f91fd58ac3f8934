"""Whitening of embeddings: principal components of exact sums.

The covariance comes from whole numbers only, so it is the same however Spark splits the rows. Each
task cuts the entries of its vectors into bits and packs each bit of a dimension, over all rows,
into words. The cross-product of two dimensions is then the sum, over all pairs of their bits, of
the number of rows that have both, times the bits' weight.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.folds import ship_by_value
from .tables import read_corpus
from .vectors import finite, of_common_length

COMPONENTS = 16
INT64_MAX = 2 ** 63 - 1
#: A component counts as empty if its variance is below this share of the largest.
NO_VARIANCE = 1e-12
COLUMNS = {"vec_id": "long", "component": "int", "n": "long", "deviation": "decimal(38, 0)",
           "whitened": "double", "explained": "double", "identity_error": "double"}


def cross_products(rows: np.ndarray) -> np.ndarray:
    """Exact ``rows.T @ rows`` of whole numbers, as an array of Python integers."""
    low = rows.min(axis=0)
    shifted = (rows - low).astype(np.uint64)
    bits = [max(1, int(m).bit_length()) for m in shifted.max(axis=0)]
    planes = [np.packbits((shifted[:, d] >> np.uint64(b)).astype(np.uint8) & 1)
              for d, n in enumerate(bits) for b in range(n)]
    words = np.zeros((len(planes), -(-len(rows) // 64)), np.uint64)
    words.view(np.uint8)[:, :len(planes[0])] = planes
    both = np.empty((len(planes), len(planes)), np.int64)
    for i, plane in enumerate(words):
        both[i, i:] = both[i:, i] = np.bitwise_count(words[i:] & plane).sum(axis=1)
    weights = np.array([1 << b for n in bits for b in range(n)], dtype=object)
    starts = np.cumsum([0, *bits[:-1]])
    if len(rows) << 2 * max(bits) <= INT64_MAX:
        weights = weights.astype(np.int64)
    shifted_products = np.add.reduceat(np.add.reduceat(both * weights * weights[:, None], starts), starts, axis=1)
    sums = np.add.reduceat(np.diag(both) * weights, starts).astype(object)
    low = low.astype(object)
    return (shifted_products.astype(object) + np.outer(low, sums) + np.outer(sums, low)
            + len(rows) * np.outer(low, low))


@dataclass
class Whitening:
    """Components of a list of whole-number vectors."""

    n: int
    sums: list[int]
    directions: np.ndarray  # one column for each component
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def _components(n: int, totals: np.ndarray, most: int) -> Whitening:
    """Solve for the components; row and column 0 of ``totals`` are those of a constant 1."""
    sums, products = totals[0, 1:], totals[1:, 1:]
    centred = products * n - np.outer(sums, sums)  # n squared times the covariance, exact
    covariance = (centred / (n * n)).astype(np.float64)
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:most]
    variances, directions = variances[order], directions[:, order]
    full = variances > NO_VARIANCE * max(variances[0], 0)
    scaled = directions[:, full] / np.sqrt(variances[full])
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(full.sum())).max() if full.any() else 0.0
    trace = float(np.trace(covariance))
    return Whitening(n, [int(s) for s in sums], directions, np.where(full, variances, 0.0),
                     np.maximum(variances, 0) / trace if trace > 0 else np.zeros(len(order)), float(error))


def fit(vectors: DataFrame, most: int = COMPONENTS) -> Whitening | None:
    """Components of the distinct vectors in ``vector`` (whole numbers, all of one length).

    Returns None if there are none. The driver gets one number for each pair of dimensions.
    """
    ship_by_value(__name__)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                column = batch.column(0)
                rows = column.flatten().to_numpy().reshape(len(column), -1)
                total = total + cross_products(np.hstack([np.ones((len(rows), 1), np.int64), rows]))
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(len(total))
            values = [decimal.Decimal(int(v)) for v in total[i, j]]
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                                              pa.array(values, pa.decimal128(38, 0))], names=["i", "j", "product"])

    sums = (vectors.select("vector").distinct().mapInArrow(products, "i int, j int, product decimal(38, 0)")
            .groupBy("i", "j").agg(F.sum("product").alias("product")).collect())
    if not sums:
        return None
    size = max(row.j for row in sums) + 1
    totals = np.zeros((size, size), dtype=object)
    for i, j, product in sums:
        totals[i, j] = totals[j, i] = int(product)
    return _components(totals[0, 0], totals, most)


def whiten(vectors: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of ``vector``, an array of whole numbers: a row for each component.

    Every distinct vector counts once in the fit, so copies don't shift it; every row of ``vectors``
    gets coordinates, copies and null ids included. Returns ``COLUMNS``; others of ``vectors`` are left
    out. ``n`` is the number of distinct vectors, ``deviation`` n squared times the squared distance
    from their mean, exact. Along a component without variance ``whitened`` is null.
    Rows with a null vector or entry take no part; of vectors of several lengths only the commonest
    length does (the longest of equally common ones). No vectors: no rows.
    """
    schema = ", ".join(f"{name} {kind}" for name, kind in COLUMNS.items())
    rows = of_common_length(vectors).select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    found = fit(rows, most)
    if found is None:
        return vectors.sparkSession.createDataFrame([], schema)
    mean = np.array([s / found.n for s in found.sums])
    scale = np.where(found.variances > 0, found.variances, 1) ** -0.5
    k = len(scale)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.array(found.sums, dtype=object)
        for batch in batches:
            ids, column = batch.column(0), batch.column(1)
            if not len(ids):
                continue
            x = column.flatten().to_numpy().reshape(len(column), -1)
            # In 64 bits where the largest possible sum fits, else in Python's integers.
            reach = max(abs(found.n * int(v) - s) for edge in (x.min(axis=0), x.max(axis=0))
                        for v, s in zip(edge, found.sums))
            small = max(reach * reach * len(sums), found.n * int(np.abs(x).max())) <= INT64_MAX
            away = found.n * x - sums.astype(np.int64) if small else found.n * x.astype(object) - sums
            deviation = (away * away).sum(axis=1)
            whitened = (x - mean) @ found.directions * scale
            n, each = len(x) * k, pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.RecordBatch.from_arrays([
                ids.take(each),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(n, found.n)),
                pa.array([decimal.Decimal(int(d)) for d in deviation], pa.decimal128(38, 0)).take(each),
                pa.array(whitened.ravel(), mask=np.tile(found.variances <= 0, len(x))),
                pa.array(np.tile(found.explained, len(x))),
                pa.array(np.full(n, found.identity_error))], names=list(COLUMNS))

    return rows.mapInArrow(project, schema)


def whitening_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen whitened coordinates of every embedding, on entries in 64ths."""
    x = F.col("embedding")
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * 64) + 1_000_000)
    vectors = read_corpus(spark, tables_dir, "embeddings").where(finite(x)).select("vec_id", whole.alias("vector"))
    return whiten(vectors).withColumn("deviation", F.col("deviation").cast("long"))
