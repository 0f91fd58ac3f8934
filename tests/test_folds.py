"""Rules over keys that are spread over many tasks equal the same rules run row by row."""

import datetime as dt

import pytest
import reference_rules
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audienceflow.functions import folds
from audienceflow.operators import stateful

START = 1_740_787_200_000_000


def restless(spark, gaps_us):
    """Made-up rows of a user who never pauses for ten seconds, and of a quiet one."""
    t, rows = START, []
    for i, gap in enumerate(gaps_us):
        t += gap
        rows.append((7, t, i))
    rows += [(8, START + 9_000_000 * i, 1_000_000 + i) for i in range(20)]
    df = spark.createDataFrame(rows, "tg_id long, t_us long, event_id long")
    return rows, df.select("tg_id", "event_id", F.timestamp_micros("t_us").alias("ts"))


@pytest.mark.parametrize("cooldown, threshold, gaps", [
    (2.0, 5, [(i * 7919 % 31) * 300_000 for i in range(4000)]),
    (2.0, 5, [1_000_000] * 4000),                # every other row is accepted: which ones depends on the first
    (0.5, 5, [2_100_000] * 3000 + [400_000] * 300 + [3_000_000] * 700),  # a ban in the middle
])
def test_restless_user_is_judged_like_by_the_plain_rule(spark, cooldown, threshold, gaps):
    rows, df = restless(spark, gaps)
    expected = reference_rules.rate_limit(rows, int(cooldown * 1e6), 10_000_000, threshold)
    got = stateful.rate_limit(df, cooldown, 10.0, threshold, slice_rows=400)
    assert {r.event_id: r.verdict for r in got.collect()} == expected
    if cooldown == 0.5:
        assert "banned" in expected.values()


def test_slices_of_a_long_key_are_short(spark):
    _, df = restless(spark, [1_000_000] * 4000)
    cut = folds._cut(df.where("tg_id = 7").withColumn("t_us", F.unix_micros("ts")), ["tg_id"], 400)
    sizes = [r["count"] for r in cut.groupBy("slice").count().collect()]
    assert len(sizes) >= 9 and max(sizes) <= 460


def test_caches_and_debounce_of_a_restless_user(spark):
    rows, df = restless(spark, [(i * 31 % 17) * 400_000 for i in range(3000)])
    kept = stateful.debounce(df, 5.0, slice_rows=300).collect()
    assert {r.event_id: r.kept for r in kept} == reference_rules.debounce(rows, 5_000_000)
    statuses = ["member", None, "left"]
    checks = df.withColumn("status", F.element_at(F.array(*map(F.lit, statuses)), (F.col("event_id") % 3 + 1).cast("int")))
    got = stateful.cached_membership(checks, 60.0, slice_rows=300).collect()
    expected = reference_rules.membership_cache([(*r, statuses[r[2] % 3]) for r in rows], 60_000_000)
    assert {r.event_id: (r.subscribed, r.source) for r in got} == expected
    assert min(r.ts for r in got) >= dt.datetime(2025, 3, 1)


def test_a_long_key_goes_on_from_an_earlier_run(spark):
    rows, df = restless(spark, [(i * 7919 % 31) * 300_000 for i in range(2000)])
    timed = df.withColumn("t_us", F.unix_micros("ts"))
    middle = sorted(t for key, t, _ in rows if key == 7)[1000]
    rule = stateful.RateLimitMachine(2.0, 10.0, 5)
    begins, got = spark.createDataFrame([], "tg_id long, begin string"), {}
    for part in (F.col("t_us") < middle, F.col("t_us") >= middle):
        out = folds.sliced_fold(timed.where(part), ["tg_id"], ["event_id", "t_us"], rule,
                                [("verdict", T.StringType())], slice_rows=300, begins=begins).checkpoint()
        got |= {r.event_id: r.verdict for r in out.collect()}
        begins = out.where("end IS NOT NULL").groupBy("tg_id").agg(
            F.max_by("end", F.struct("t_us", "event_id")).alias("begin"))
    assert got == reference_rules.rate_limit(rows, 2_000_000, 10_000_000, 5)


def test_rows_are_worked_out_once_for_long_and_short_keys(spark):
    _, df = restless(spark, [1_000_000] * 1000)
    seen = spark.sparkContext.accumulator(0)

    def prepare(parts):
        for part in parts:
            seen.add(len(part))
            yield part

    timed = df.select("tg_id", "event_id", F.unix_micros("ts").alias("t_us"))
    out = folds.sliced_fold(timed.mapInPandas(prepare, timed.schema), ["tg_id"], ["event_id", "t_us"],
                            stateful.RateLimitMachine(2.0, 10.0, 5), [("verdict", T.StringType())], 300, timed)
    assert len(out.collect()) == seen.value == 1020


class _Last(folds.Rule):
    """Each row's value, or the key's last one where there is none."""

    def start(self):
        return {"value": None}

    def step(self, state, values):
        if values[0] is not None:
            state["value"] = values[0]
        return (state["value"],)


def test_whole_numbers_stay_exact_beside_nulls(spark):
    large = (1 << 60) + 1
    rows = spark.createDataFrame([(1, 1, large), (1, 2, None), (2, 1, None)], "k long, n long, value long")
    got = folds.keyed_fold(rows, ["k"], ["n"], ["value"], _Last(), [("last", T.LongType())])
    assert sorted(got.collect(), key=str) == [(1, large, large), (1, None, large), (2, None, None)]
