"""Skew-safe ordered scans per key.

A window partitioned only by a user or campaign puts all of that key's rows
into one task; one flooding account or one all-users campaign can hold a
third of a log. The helpers here split every key into time slices
(``bucket``), scan each slice in parallel, and carry a small per-slice summary
across slices with a second window over the summaries (one row per key and
slice). The result is the same as one ordered pass over the whole key.

``bucket`` must be a column that never decreases along the scan order within
a key (an hour number of the timestamp, for instance). Keys must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_bucket"


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def carry_last(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column,
               bucket: Column, out: str, inclusive: bool = False) -> DataFrame:
    """Add ``out``: the last non-null ``value`` among earlier rows of the key.

    Rows are ordered by ``order`` (ascending, unique within a key). With
    ``inclusive`` the row itself counts as earlier.
    """
    keys, order = list(keys), list(order)
    base = df.withColumn("_v", value).withColumn(_B, bucket)
    end = 0 if inclusive else -1
    w_in = (Window.partitionBy(*keys, _B).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, end))
    local = base.withColumn("_local", F.last("_v", ignorenulls=True).over(w_in))

    okey = F.struct(*_cols(order))
    per_slice = base.groupBy(*keys, _B).agg(
        F.max_by("_v", F.when(F.col("_v").isNotNull(), okey)).alias("_slice_last"))
    w_prev = (Window.partitionBy(*keys).orderBy(_B)
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_slice.select(*keys, _B, F.last("_slice_last", ignorenulls=True)
                             .over(w_prev).alias("_carry"))
    return (local.join(carry, keys + [_B], "left")
            .withColumn(out, F.coalesce("_local", "_carry"))
            .drop("_v", "_local", "_carry", _B))


def running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 sums: dict[str, Column], bucket: Column,
                 highest: dict[str, Column] | None = None) -> DataFrame:
    """Add one column per ``sums`` entry: its running total up to each row, inclusive.

    A column per ``highest`` entry has the largest value so far, null before the first; it is found
    in the same scan.
    """
    keys, order, highest = list(keys), list(order), highest or {}
    names = [*sums, *highest]
    total = {name: F.max if name in highest else F.sum for name in names}
    base = df.withColumn(_B, bucket).withColumns(
        {f"_x_{name}": expr.cast("long") for name, expr in sums.items()}
        | {f"_x_{name}": expr for name, expr in highest.items()})
    w_in = (Window.partitionBy(*keys, _B).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0))
    local = base.withColumns({f"_l_{name}": total[name](f"_x_{name}").over(w_in) for name in names})
    per_slice = base.groupBy(*keys, _B).agg(
        *[total[name](f"_x_{name}").alias(f"_t_{name}") for name in names])
    w_prev = (Window.partitionBy(*keys).orderBy(_B)
              .rowsBetween(Window.unboundedPreceding, -1))
    before = {name: total[name](f"_t_{name}").over(w_prev) for name in names}
    carry = per_slice.select(*keys, _B, *[
        (before[name] if name in highest else F.coalesce(before[name], F.lit(0))).alias(f"_c_{name}")
        for name in names])
    joined = local.join(carry, keys + [_B], "left").withColumns(
        {name: F.greatest(f"_l_{name}", f"_c_{name}") if name in highest
         else F.col(f"_l_{name}") + F.col(f"_c_{name}") for name in names})
    return joined.drop(_B, *[f"_{p}_{n}" for p in "xlc" for n in names])


def gap_segments(df: DataFrame, keys: Sequence[str], order: Sequence[str], ts: str,
                 min_gap_seconds: float, bucket: Column, out: str = "segment",
                 start_id: str = "event_id") -> DataFrame:
    """Add ``out``: an id of the run of rows separated by less than the gap.

    A new segment starts at a key's first row and at every row at least
    ``min_gap_seconds`` after the previous row. The id is the ``start_id``
    value of the segment's first row, which must be unique within the key.
    """
    gap_us = int(round(min_gap_seconds * 1_000_000))
    with_prev = carry_last(df, keys, order, F.col(ts), bucket, "_prev_ts")
    starts = with_prev.withColumn(
        "_start", F.col("_prev_ts").isNull()
        | ((F.unix_micros(ts) - F.unix_micros("_prev_ts")) >= F.lit(gap_us)))
    marked = carry_last(starts, keys, order,
                        F.when(F.col("_start"), F.col(start_id)),
                        bucket, out, inclusive=True)
    return marked.drop("_prev_ts", "_start")
