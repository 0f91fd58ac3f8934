"""Reading, storing and annotating tables of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.joins import broadcast_if_small
from ..session import shared_path
from ..sources.tables import table_path


#: Rows that ``annotate`` works on at a time; whole Arrow batches of long texts take much memory.
ROWS_AT_ONCE = 2000


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps then start from files, so a lost executor costs the current step only.
    """
    spark, path = df.sparkSession, shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def annotate(df: DataFrame, fields: str,
             make: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]]) -> DataFrame:
    """Add columns computed from many rows at a time; every input column is kept.

    ``fields`` declares the new columns. A column of ``df`` with the name of a new one is
    replaced. ``make`` runs once per task and returns the function for each batch.
    """
    added = T._parse_datatype_string(fields)
    names = {f.name.lower() for f in added}
    kept = [i for i, c in enumerate(df.columns) if c.lower() not in names]
    schema = T.StructType([df.schema[i] for i in kept] + added.fields)
    titles = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for whole in batches:
            for first in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(first, ROWS_AT_ONCE)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i) for i in kept] + compute(batch), names=titles)

    return df.mapInArrow(run, schema)


def fold_of(doc_id, folds: int):
    """Fold of a row: crc32 of its id as text, modulo ``folds``; a null id counts as empty text."""
    text = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % folds


def bounded_sample(rows: DataFrame, strata: str, per_stratum: int, key: str = "doc_id") -> DataFrame:
    """About ``per_stratum`` rows of every value of ``strata``, chosen by a hash of ``key``.

    The share taken of each stratum is worked out from its count, so the sample stays as small
    on any input, is spread over all of it, and is the same in every run. Strata of fewer rows
    are taken whole; rows with a null stratum are left out.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(strata).count().collect() if r[0] is not None}
    draw = (F.xxhash64(F.coalesce(F.col(key).cast("string"), F.lit(""))) % 1_000_003 + 1_000_003) % 1_000_003
    chosen = F.lit(False)
    for value, n in counts.items():
        chosen |= (F.col(strata) == F.lit(value)) & (draw < int(1_000_003 * min(1.0, per_stratum / n)) + 1)
    return rows.where(chosen)


def with_label(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of the documents that have one.

    A document labelled several times has label 1 if any row says so. Rows with a null id, null
    label or null text are left out.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    return docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(
        broadcast_if_small(known), "doc_id")
