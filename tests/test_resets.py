"""Admin cache resets: any number of them, and every cache starts empty after one."""

import bisect
import datetime as dt

import pytest

from audienceflow.operators import stateful

START = dt.datetime(2025, 3, 1)


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def epochs(spark, rows, resets):
    rows = spark.createDataFrame(rows, "event_id long, ts timestamp")
    resets = spark.createDataFrame(resets, "event_id long, ts timestamp")
    return {r.event_id: r.epoch for r in stateful.with_epoch(rows, resets).collect()}


@pytest.mark.parametrize("times", [[], [90.0], [0.0, 59.9, 60.0, 60.0, 300.0, 4000.5]])
def test_epoch_counts_resets_before_the_row(spark, times):
    resets = [(2 * i + 1, at(t)) for i, t in enumerate(times)]
    rows = [(100 * i, at(t)) for i, t in enumerate([-500, 0, 30, 59.9, 60, 61, 150, 299, 300, 3999, 4000.6, 90_000])]
    ordered = sorted((t, e) for e, t in resets)
    assert epochs(spark, rows, resets) == {e: bisect.bisect_left(ordered, (t, e)) for e, t in rows}


def test_more_resets_than_a_hundred_thousand(spark):
    resets = spark.range(150_000).selectExpr("id AS event_id", "timestamp_seconds(1740787200 + id) AS ts")
    rows = spark.createDataFrame([(1_000_000, at(0.5)), (1_000_001, at(140_000.5)), (1_000_002, at(999_999))],
                                 "event_id long, ts timestamp")
    got = {r.event_id: r.epoch for r in stateful.with_epoch(rows, resets).collect()}
    assert got == {1_000_000: 1, 1_000_001: 140_001, 1_000_002: 150_000}


def test_caches_start_empty_after_a_reset(spark):
    # Two equal events before the reset at 10 s, and one after it.
    resets = spark.createDataFrame([(50, at(10))], "event_id long, ts timestamp")
    rows = spark.createDataFrame(
        [(e, 7, at(t), "member", 1, 2, "same", True) for e, t in [(1, 1), (2, 2), (3, 11)]],
        "event_id long, tg_id long, ts timestamp, status string, chat_id long, message_id long, "
        "text string, succeeded boolean")
    rows = stateful.with_epoch(rows, resets)

    def by_event(df, column):
        return [r[column] for r in df.orderBy("event_id").collect()]

    user = ("tg_id", "epoch")
    assert by_event(stateful.debounce(rows, 3600, keys=user), "kept") == [True, False, True]
    assert by_event(stateful.cached_membership(rows, 3600, keys=user), "source") == ["fetch", "cache", "fetch"]
    edits = stateful.suppress_repeats(rows, keys=("chat_id", "message_id", "epoch"))
    assert by_event(edits, "action") == ["attempted", "suppressed", "attempted"]
