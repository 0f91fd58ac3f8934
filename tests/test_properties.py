"""Property tests: random timelines, any split into partitions, same answers as the plain rules."""

import datetime as dt

import reference_rules as ref
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from audienceflow.operators import campaigns, stateful

BASE = dt.datetime(2025, 3, 1)
US = 1_000_000

timelines = st.lists(
    st.tuples(st.integers(min_value=1, max_value=3),       # user
              st.integers(min_value=0, max_value=4000)),   # tenths of a second
    min_size=1, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=timelines, cooldown=st.sampled_from([0.5, 1.0, 2.0]), parts=st.integers(1, 5))
def test_rate_limit_equals_plain_rule(spark, rows, cooldown, parts):
    data = [(i + 1, u, BASE + dt.timedelta(seconds=t / 10)) for i, (u, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "event_id long, tg_id long, ts timestamp").repartition(parts)
    got = {r.event_id: r.verdict for r in stateful.rate_limit(df, cooldown_s=cooldown).collect()}
    plain = [(u, t * US // 10, i + 1) for i, (u, t) in enumerate(rows)]
    assert got == ref.rate_limit(plain, int(cooldown * US), 10 * US, 5)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(st.integers(1, 3), st.integers(0, 2000),
                               st.sampled_from(["sent", "failed"]),
                               st.sampled_from([None, "forbidden", "timeout"])),
                     min_size=1, max_size=40))
def test_send_summary_counts_add_up(spark, rows):
    data = [(i + 1, BASE + dt.timedelta(seconds=s), i + 1, b, 100 + i,
             status, None if status == "sent" else err)
            for i, (b, s, status, err) in enumerate(rows)]
    df = spark.createDataFrame(
        data, "event_id long, ts timestamp, delivery_id long, broadcast_id long, tg_id long, "
              "status string, error_code string")
    out = campaigns.summarize_sends(df.unionByName(df)).collect()  # every row twice
    per = {}
    for b, *_ in rows:
        per[b] = per.get(b, 0) + 1
    assert {r.broadcast_id: r.total for r in out} == per
    assert all(r.sent + r.failed + r.blocked == r.total for r in out)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(st.integers(1, 3), st.integers(0, 20_000),
                               st.one_of(st.none(), st.integers(0, 9))),
                     min_size=1, max_size=60),
       slice_seconds=st.sampled_from([60, 600, 3600]))
def test_sliced_scans_equal_one_pass(spark, rows, slice_seconds):
    from pyspark.sql import functions as F

    from audienceflow.functions.scans import carry_last, running_sums

    data = [(i + 1, k, BASE + dt.timedelta(seconds=s), v) for i, (k, s, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "event_id long, k long, ts timestamp, v long")
    bucket = F.floor(F.unix_seconds("ts") / slice_seconds)
    carried = carry_last(df, ["k"], ["ts", "event_id"], F.col("v"), bucket, "prev")
    summed = running_sums(df, ["k"], ["ts", "event_id"], {"total": F.coalesce("v", F.lit(0))},
                          bucket)
    got_prev = {r.event_id: r.prev for r in carried.collect()}
    got_sum = {r.event_id: r.total for r in summed.collect()}
    last, acc, exp_prev, exp_sum = {}, {}, {}, {}
    for e, k, ts, v in sorted(data, key=lambda r: (r[2], r[0])):
        exp_prev[e] = last.get(k)
        if v is not None:
            last[k] = v
        acc[k] = acc.get(k, 0) + (v or 0)
        exp_sum[e] = acc[k]
    assert got_prev == exp_prev
    assert got_sum == exp_sum


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(st.integers(1, 3), st.integers(0, 20_000)), min_size=1,
                     max_size=60),
       gap=st.sampled_from([5.0, 60.0, 300.0]))
def test_gap_segments_match_plain_split(spark, rows, gap):
    from pyspark.sql import functions as F

    from audienceflow.functions.scans import gap_segments

    data = [(i + 1, k, BASE + dt.timedelta(seconds=s)) for i, (k, s) in enumerate(rows)]
    df = spark.createDataFrame(data, "event_id long, k long, ts timestamp")
    out = gap_segments(df, ["k"], ["ts", "event_id"], "ts", gap,
                       F.floor(F.unix_seconds("ts") / 600), out="segment")
    got = {r.event_id: r.segment for r in out.collect()}
    prev, seg, expected = {}, {}, {}
    for e, k, ts in sorted(data, key=lambda r: (r[2], r[0])):
        if k not in prev or (ts - prev[k]).total_seconds() >= gap:
            seg[k] = e
        prev[k] = ts
        expected[e] = seg[k]
    assert got == expected
