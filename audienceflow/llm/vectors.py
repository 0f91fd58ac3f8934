"""Which rows of a table of vectors can be compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector is there and holds ordinary numbers only."""
    return vector.isNotNull() & F.forall(
        vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))


def of_common_length(rows: DataFrame) -> DataFrame:
    """Rows whose ``vector`` has the commonest length, the longest of equally common ones.

    Rows with a null vector, a null entry or no entries are left out and don't count.
    """
    whole = rows.where(F.col("vector").isNotNull() & F.forall("vector", lambda v: v.isNotNull())
                       & (F.size("vector") > 0))
    lengths = whole.groupBy(F.size("vector").alias("length")).count()
    commonest = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size("vector") == commonest.length) if commonest else whole
