"""Activity analytics over the update log: users, days, weeks and sessions.

Repeated deliveries of one update are removed by event_id (an even shuffle)
before anything is counted per user, and per-user counts are partial
aggregates, so a flooding account adds one row per partition to a shuffle,
not all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.calendar import hour_bucket, seconds_between, utc_date, week_start
from ..functions.scans import carry_last, gap_segments
from ..sources.tables import read_table
from .updates import distinct_updates


def _updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "updates")


def calendar_days(bounds: DataFrame) -> DataFrame:
    """One row per date from ``first`` to ``last`` of a one-row ``bounds`` table."""
    return bounds.select(F.explode(F.sequence("first", "last")).alias("day"))


def user_activity_summary(updates: DataFrame, users: DataFrame) -> DataFrame:
    """Per sender: first and last update, messages, button presses, active days, known."""
    per_user = distinct_updates(updates).groupBy("tg_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count_if(F.col("kind") == "message").alias("messages"),
        F.count_if(F.col("kind") == "callback").alias("callbacks"),
        F.count_distinct(utc_date(F.col("ts"))).alias("active_days"))
    known = users.select("tg_id").distinct().withColumn("known", F.lit(True))
    return (per_user.join(known, "tg_id", "left")
            .withColumn("known", F.coalesce("known", F.lit(False))))


def user_activity_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_activity_summary(_updates(spark, tables_dir), read_table(spark, tables_dir, "users"))


def activity_sessions(updates: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """Per user, runs of updates separated by less than ``gap_minutes`` of silence."""
    rows = distinct_updates(updates).select("event_id", "tg_id", "ts", "kind")
    segmented = gap_segments(rows, ["tg_id"], ["ts", "event_id"], "ts", gap_minutes * 60,
                             hour_bucket(F.col("ts")), out="session", start_id="event_id")
    return (segmented.groupBy("tg_id", "session")
            .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
                 F.count("*").alias("updates"),
                 F.count_if(F.col("kind") == "callback").alias("callbacks"))
            .drop("session"))


def activity_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity_sessions(_updates(spark, tables_dir))


def username_changes(updates: DataFrame) -> DataFrame:
    """Updates whose username differs from the sender's previous update (null counts)."""
    rows = distinct_updates(updates).select("event_id", "tg_id", "ts", "username")
    carried = carry_last(rows, ["tg_id"], ["ts", "event_id"], F.struct("username"),
                         hour_bucket(F.col("ts")), "_prev")
    return (carried.where(F.col("_prev").isNotNull()
                          & ~F.col("_prev.username").eqNullSafe(F.col("username")))
            .select("event_id", "tg_id", "ts", F.col("_prev.username").alias("old_username"),
                    F.col("username").alias("new_username")))


def username_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return username_changes(_updates(spark, tables_dir))


def late_updates_daily(updates: DataFrame, late_after_seconds: float = 60.0) -> DataFrame:
    """Per day of ts: rows, distinct updates, repeats, late updates and the worst delay.

    Copies are first folded per event_id (a partial aggregate on an evenly
    spread key), then per day, so no distinct count needs an expanded copy
    of the log.
    """
    delay = seconds_between(F.col("ingested_at"), F.col("ts"))
    per_update = (updates.groupBy(utc_date(F.col("ts")).alias("day"), "event_id")
                  .agg(F.count("*").alias("_copies"), F.max(delay).alias("_delay")))
    return (per_update.groupBy("day")
            .agg(F.sum("_copies").alias("rows"), F.count("*").alias("updates"),
                 F.count_if(F.col("_delay") > late_after_seconds).alias("late"),
                 F.max("_delay").alias("max_delay_seconds"))
            .withColumn("repeated", F.col("rows") - F.col("updates"))
            .select("day", "rows", "updates", "repeated", "late", "max_delay_seconds"))


def late_updates_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_updates_daily(_updates(spark, tables_dir))


def top_senders_daily(updates: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` heaviest senders of each day with their share of the day's updates."""
    per_sender = (distinct_updates(updates)
                  .groupBy(utc_date(F.col("ts")).alias("day"), "tg_id")
                  .agg(F.count("*").alias("updates")))
    per_day = per_sender.groupBy("day").agg(F.sum("updates").alias("_day_total"))
    w = Window.partitionBy("day").orderBy(F.desc("updates"), "tg_id")
    return (per_sender.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .join(per_day, "day", "inner")
            .select("day", F.col("rank").cast("int").alias("rank"), "tg_id", "updates",
                    (F.col("updates") / F.col("_day_total")).alias("share")))


def top_senders_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_senders_daily(_updates(spark, tables_dir))


def rolling_active_users(updates: DataFrame) -> DataFrame:
    """Daily, 7-day and 30-day distinct active users for every date of the log.

    Each user's active dates are turned into non-overlapping coverage
    intervals ([d, min(d + w, next active date))), so every user adds +1
    and -1 once per interval; a running sum over the calendar (one row per
    date) then gives the distinct counts without re-reading any window.
    """
    user_days = updates.select("tg_id", utc_date(F.col("ts")).alias("day")).distinct()
    nxt = F.lead("day").over(Window.partitionBy("tg_id").orderBy("day"))
    spans = user_days.withColumn("_next", nxt)
    deltas = []
    for name, width in (("dau", 1), ("wau", 7), ("mau", 30)):
        end = F.date_add("day", width)
        stop = F.when(F.col("_next").isNotNull() & (F.col("_next") < end), F.col("_next")).otherwise(end)
        deltas.append(spans.select(F.col("day"), F.lit(name).alias("w"), F.lit(1).alias("d")))
        deltas.append(spans.select(stop.alias("day"), F.lit(name).alias("w"), F.lit(-1).alias("d")))
    changes = deltas[0]
    for d in deltas[1:]:
        changes = changes.unionByName(d)
    per_day = changes.groupBy("day").pivot("w", ["dau", "wau", "mau"]).agg(F.sum("d"))
    bounds = user_days.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    # The calendar holds one row per date: its running sum is a tiny single-partition window.
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (calendar_days(bounds).join(per_day, "day", "left")
            .select("day", *[F.sum(F.coalesce(c, F.lit(0))).over(w).cast("long").alias(c)
                             for c in ("dau", "wau", "mau")]))


def rolling_active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_active_users(_updates(spark, tables_dir))


def approx_daily_active_users(updates: DataFrame, lg_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of distinct senders per day (repeats do not matter).

    Each partition builds a sketch of 2^``lg_k`` registers per day and the
    sketches are merged, so memory is fixed whatever the traffic; with
    ``lg_k`` 16 the relative standard error is about 0.4 %. The sketches are
    mergeable, so weekly or monthly figures can be built from daily ones.
    """
    return (updates.groupBy(utc_date(F.col("ts")).alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("tg_id", lg_k)).alias("users_estimate")))


def approx_daily_active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_active_users(_updates(spark, tables_dir))


def weekly_signup_retention(users: DataFrame, updates: DataFrame,
                            start: str = config.PERIOD_FIRST_DAY,
                            end: str = config.PERIOD_END) -> DataFrame:
    """Weekly signup cohorts and how many of them were active in each later week."""
    lo, hi = F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end))
    cohort = (users.where((F.col("created_at") >= lo) & (F.col("created_at") < hi))
              .select("tg_id", week_start(F.col("created_at")).alias("cohort_week")))
    sizes = cohort.groupBy("cohort_week").agg(F.count("*").alias("cohort_size"))
    last_offset = F.floor((F.datediff(F.to_date(hi - F.expr("INTERVAL 1 MICROSECOND")),
                                      F.col("cohort_week"))) / 7)
    grid = sizes.select("cohort_week", "cohort_size",
                        F.explode(F.sequence(F.lit(0), last_offset.cast("int"))).alias("week_offset"))
    active_weeks = (updates.where(F.col("ts") >= F.lit(lo) - F.expr("INTERVAL 7 DAYS"))
                    .select("tg_id", week_start(F.col("ts")).alias("week")).distinct())
    offsets = (cohort.join(active_weeks, "tg_id", "inner")
               .where(F.col("week") >= F.col("cohort_week"))
               .groupBy("cohort_week",
                        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
               .agg(F.count("*").alias("active_users")))
    return (grid.join(offsets, ["cohort_week", "week_offset"], "left")
            .select("cohort_week", F.col("week_offset").cast("int").alias("week_offset"),
                    "cohort_size", F.coalesce("active_users", F.lit(0)).alias("active_users")))


def weekly_signup_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_signup_retention(read_table(spark, tables_dir, "users"), _updates(spark, tables_dir))


def daily_metrics(users: DataFrame, updates: DataFrame, unsubscriptions: DataFrame,
                  results: DataFrame, first_day: str = config.PERIOD_FIRST_DAY,
                  last_day: str = config.PERIOD_LAST_DAY) -> DataFrame:
    """One metrics_daily row per UTC date from ``first_day`` to ``last_day``; empty days are 0."""
    first, last = F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))

    def on_days(df: DataFrame, ts: str) -> DataFrame:
        day = utc_date(F.col(ts))
        return df.withColumn("date", day).where((F.col("date") >= first) & (F.col("date") <= last))

    new_users = on_days(users, "created_at").groupBy("date").agg(F.count("*").alias("new_users"))
    active = on_days(updates, "ts").groupBy("date").agg(
        F.count_distinct("tg_id").alias("active_users"))
    unsub = on_days(unsubscriptions, "created_at").groupBy("date").agg(
        F.count_distinct("user_id").alias("blocked_users"), F.count("*").alias("unsubs"))
    sends = on_days(distinct_updates(results), "ts").groupBy("date").agg(
        F.count_if(F.col("status") == "sent").alias("sent_messages"),
        F.count_if(F.col("status") != "sent").alias("errors_count"))
    days = (F.broadcast(
        results.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("date"))))
    out = days
    for part in (new_users, active, unsub, sends):
        out = out.join(part, "date", "left")
    cols = ["new_users", "active_users", "blocked_users", "sent_messages", "errors_count", "unsubs"]
    return out.select("date", *[F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in cols])


def daily_metrics_job(spark: SparkSession, tables_dir: str,
                      first_day: str = config.PERIOD_FIRST_DAY,
                      last_day: str = config.PERIOD_LAST_DAY) -> DataFrame:
    return daily_metrics(read_table(spark, tables_dir, "users"), _updates(spark, tables_dir),
                         read_table(spark, tables_dir, "unsubscriptions"),
                         read_table(spark, tables_dir, "send_results"), first_day, last_day)


USER_ACTIVITY_SUMMARY_SQL = """
WITH u AS (SELECT DISTINCT ON (event_id) * FROM updates)
SELECT u.tg_id, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (WHERE kind = 'message') AS messages,
       count(*) FILTER (WHERE kind = 'callback') AS callbacks,
       count(DISTINCT CAST(ts AT TIME ZONE 'UTC' AS DATE)) AS active_days,
       u.tg_id IN (SELECT tg_id FROM users WHERE tg_id IS NOT NULL) AS known
FROM u GROUP BY u.tg_id
"""

ACTIVITY_SESSIONS_SQL = """
WITH u AS (SELECT DISTINCT ON (event_id) event_id, tg_id, ts, kind FROM updates),
g AS (
  SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY tg_id ORDER BY ts, event_id) IS NULL
                   OR ts - lag(ts) OVER (PARTITION BY tg_id ORDER BY ts, event_id) >= INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS s
  FROM u),
n AS (SELECT *, sum(s) OVER (PARTITION BY tg_id ORDER BY ts, event_id) AS sid FROM g)
SELECT tg_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS updates,
       count(*) FILTER (WHERE kind = 'callback') AS callbacks
FROM n GROUP BY tg_id, sid
"""

USERNAME_CHANGES_SQL = """
WITH u AS (SELECT DISTINCT ON (event_id) event_id, tg_id, ts, username FROM updates),
l AS (
  SELECT *, lag(username) OVER w AS old_username, row_number() OVER w AS rn
  FROM u WINDOW w AS (PARTITION BY tg_id ORDER BY ts, event_id))
SELECT event_id, tg_id, ts, old_username, username AS new_username
FROM l WHERE rn > 1 AND old_username IS DISTINCT FROM username
"""

LATE_UPDATES_DAILY_SQL = """
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows,
       count(DISTINCT event_id) AS updates, count(*) - count(DISTINCT event_id) AS repeated,
       count(DISTINCT event_id) FILTER (WHERE epoch_us(ingested_at) - epoch_us(ts) > 60000000) AS late,
       max((epoch_us(ingested_at) - epoch_us(ts)) / 1000000.0) AS max_delay_seconds
FROM updates GROUP BY 1
"""

TOP_SENDERS_DAILY_SQL = """
WITH u AS (SELECT DISTINCT ON (event_id) event_id, tg_id, ts FROM updates),
c AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, tg_id, count(*) AS updates FROM u GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY updates DESC, tg_id) AS rank,
             updates / sum(updates) OVER (PARTITION BY day) AS share FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, tg_id, updates, share FROM r WHERE rank <= 10
"""

ROLLING_ACTIVE_USERS_SQL = """
WITH ud AS (SELECT DISTINCT tg_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM updates),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM ud)
SELECT c.day,
  (SELECT count(DISTINCT tg_id) FROM ud WHERE ud.day = c.day) AS dau,
  (SELECT count(DISTINCT tg_id) FROM ud WHERE ud.day BETWEEN c.day - 6 AND c.day) AS wau,
  (SELECT count(DISTINCT tg_id) FROM ud WHERE ud.day BETWEEN c.day - 29 AND c.day) AS mau
FROM cal c
"""

WEEKLY_SIGNUP_RETENTION_SQL = """
WITH c AS (
  SELECT tg_id, CAST(date_trunc('week', created_at AT TIME ZONE 'UTC') AS DATE) AS cohort_week
  FROM users WHERE created_at >= TIMESTAMPTZ '2025-03-01 00:00:00+00'
               AND created_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1),
g AS (SELECT cohort_week, cohort_size, CAST(unnest(range(0, 1 + CAST(floor(
        (DATE '2025-05-31' - cohort_week) / 7) AS INTEGER))) AS INTEGER) AS week_offset FROM s),
aw AS (SELECT DISTINCT tg_id, CAST(date_trunc('week', ts AT TIME ZONE 'UTC') AS DATE) AS week FROM updates)
SELECT g.cohort_week, g.week_offset, g.cohort_size,
  (SELECT count(DISTINCT c.tg_id) FROM c JOIN aw ON aw.tg_id = c.tg_id
    WHERE c.cohort_week = g.cohort_week AND aw.week = g.cohort_week + 7 * g.week_offset) AS active_users
FROM g
"""

DAILY_METRICS_SQL = """
WITH cal AS (SELECT CAST(unnest(generate_series(DATE '2025-03-01', DATE '2025-05-31', INTERVAL 1 DAY)) AS DATE) AS date),
r AS (SELECT DISTINCT ON (event_id) * FROM send_results)
SELECT cal.date,
  CAST((SELECT count(*) FROM users WHERE CAST(created_at AT TIME ZONE 'UTC' AS DATE) = cal.date) AS INTEGER) AS new_users,
  CAST((SELECT count(DISTINCT tg_id) FROM updates WHERE CAST(ts AT TIME ZONE 'UTC' AS DATE) = cal.date) AS INTEGER) AS active_users,
  CAST((SELECT count(DISTINCT user_id) FROM unsubscriptions WHERE CAST(created_at AT TIME ZONE 'UTC' AS DATE) = cal.date) AS INTEGER) AS blocked_users,
  CAST((SELECT count(*) FROM r WHERE status = 'sent' AND CAST(ts AT TIME ZONE 'UTC' AS DATE) = cal.date) AS INTEGER) AS sent_messages,
  CAST((SELECT count(*) FROM r WHERE status <> 'sent' AND CAST(ts AT TIME ZONE 'UTC' AS DATE) = cal.date) AS INTEGER) AS errors_count,
  CAST((SELECT count(*) FROM unsubscriptions WHERE CAST(created_at AT TIME ZONE 'UTC' AS DATE) = cal.date) AS INTEGER) AS unsubs
FROM cal
"""
