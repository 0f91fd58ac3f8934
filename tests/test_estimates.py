"""Approximate jobs against exact answers, within their stated error."""

import math
import os

import duckdb
import pytest

from pyspark.sql import functions as F

from audienceflow.functions.text import search_key
from audienceflow.operators import activity, campaigns, cities, reports
from audienceflow.operators.updates import city_requests
from audienceflow.sources.tables import read_table


def _con():
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_estimates_within_three_percent(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    con = _con()
    exact = dict(con.execute(
        f"SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE), count(DISTINCT tg_id) "
        f"FROM '{folder}/updates.parquet' GROUP BY 1").fetchall())
    got = {r.day: r.users_estimate for r in activity.approx_daily_active_users_job(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.03 * exact[d] for d in exact)
    exact = dict(con.execute(
        f"SELECT city_code, count(DISTINCT user_id) FROM '{folder}/user_city_history.parquet' "
        f"WHERE city_code IS NOT NULL AND user_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r.city_code: r.users_estimate for r in reports.approx_city_reach_job(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[c] - exact[c]) <= 0.03 * exact[c] for c in exact)


@pytest.mark.parametrize("capacity, partitions", [(2000, 8), (300, 4)])
def test_frequent_texts_guarantees(spark, sf001, capacity, partitions):
    requests = city_requests(read_table(spark, sf001, "updates"))
    exact = {r.k: r.n for r in requests.select(search_key(F.col("text")).alias("k"))
             .groupBy("k").agg(F.count("*").alias("n")).collect()}
    total = sum(exact.values())
    got = {r.search_key: r.requests_estimate for r in cities.approx_top_city_texts(
        requests.repartition(partitions), capacity=capacity).collect()}
    for key, n in exact.items():
        if n >= 0.01 * total:
            assert key in got
    for key, est in got.items():
        assert exact[key] >= 0.005 * total
        assert 0 <= est - exact[key] <= total / (capacity + 1)


def test_latency_quantiles_within_rank_bounds(spark, sf001):
    con = _con()
    rows = con.execute(
        f"SELECT d.broadcast_id, epoch_us(d.sent_at) - epoch_us(b.started_at) "
        f"FROM '{sf001}/deliveries.parquet' d JOIN '{sf001}/broadcasts.parquet' b "
        f"ON b.id = d.broadcast_id WHERE d.sent_at IS NOT NULL AND b.started_at IS NOT NULL"
    ).fetchall()
    lat = {}
    for b, us in rows:
        lat.setdefault(b, []).append(us / 1e6)
    got = {r.broadcast_id: r for r in campaigns.delivery_latency_quantiles_job(spark, sf001).collect()}
    assert set(got) == set(lat)
    for b, values in lat.items():
        values.sort()
        n = len(values)
        assert got[b].delivered == n
        for q, v in ((0.5, got[b].p50), (0.9, got[b].p90), (0.99, got[b].p99)):
            lo = values[max(1, math.ceil((q - 0.01) * n)) - 1]
            hi = values[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo <= v <= hi
