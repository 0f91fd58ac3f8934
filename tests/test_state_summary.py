"""The live-state summary against direct counts on the tables."""

import duckdb
from pyspark.sql import functions as F

from audienceflow.operators.stateful import cache_resets
from audienceflow.plans import conversation as cv
from audienceflow.sources.tables import read_table


def test_state_summary_counts(spark, sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    resets = con.execute(
        f"SELECT ts, event_id FROM (SELECT DISTINCT ON (event_id) * FROM '{sf001}/updates.parquet') "
        f"WHERE kind = 'callback' AND data = 'admin_clear_cache' AND tg_id = 6999999000 "
        f"ORDER BY ts DESC, event_id DESC").fetchall()
    last = resets[0] if resets else None
    cond = "TRUE" if last is None else f"(ts, event_id) > (TIMESTAMPTZ '{last[0]}', {last[1]})"
    cached = con.execute(
        f"SELECT count(DISTINCT tg_id) FROM '{sf001}/membership_checks.parquet' "
        f"WHERE status IS NOT NULL AND {cond}").fetchone()[0]
    reachable = con.execute(
        f"SELECT count(*) FROM '{sf001}/users.parquet' WHERE is_active AND NOT is_blocked").fetchone()[0]
    cities = con.execute(
        f"SELECT count(*) FROM '{sf001}/cities.parquet' "
        f"WHERE is_active AND channel_url IS NOT NULL AND channel_url <> ''").fetchone()[0]
    row = cv.state_summary_job(spark, sf001).first()
    assert (row.reachable_users, row.available_cities, row.epoch) == (reachable, cities, len(resets))
    assert row.cached_memberships == cached
    # With the bot's constants the spam ban cannot fire.
    assert row.banned_users == 0
    assert row.cached_message_keys > 0


def test_summary_goes_through_the_conversation_once(spark, sf0001):
    seen = spark.sparkContext.accumulator(0)

    def replay(parts):
        for part in parts:
            seen.add(len(part))
            yield part

    # Made-up verdicts, later than everything in the log.
    rows = spark.createDataFrame(
        [(1, 10, 5, "accepted"), (2, 10, 5, "accepted"), (3, 11, 5, "spam"), (4, 12, 1, "accepted"), (5, 13, 5, None)],
        "event_id long, tg_id long, route int, verdict string").withColumn("ts", F.lit("2099-01-01").cast("timestamp"))
    users, cities, checks, updates = (read_table(spark, sf0001, t) for t in ("users", "cities", "membership_checks", "updates"))
    row = cv.state_summary(rows.mapInPandas(replay, rows.schema), users, cities, checks,
                           cache_resets(updates, 6999999000)).first()
    assert (row.banned_users, row.cached_message_keys) == (1, 1)
    assert seen.value == 5
