"""Admin statistics and city popularity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.calendar import week_start
from ..functions.outcomes import reachable
from ..sources.tables import read_table
from .cities import available_cities


def _as_of(as_of: str):
    return F.to_timestamp(F.lit(as_of))


def top_cities(history: DataFrame, as_of: str = config.REPORT_AS_OF, days: int = 30,
               k: int = 5) -> DataFrame:
    """The ``k`` city names chosen most since ``as_of`` minus ``days``.

    Rows are counted, not users, per name as stored. Ties go to the name in
    binary order. The ranking is a global top-k over per-name counts (one
    row per name), so only those few rows meet in one task.
    """
    cutoff = _as_of(as_of) - F.make_dt_interval(days=F.lit(days))
    counts = (history.where(F.col("selected_at") >= cutoff)
              .groupBy("city_name_uk").agg(F.count("*").alias("selections")))
    top = counts.orderBy(F.desc("selections"), "city_name_uk").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("selections"), "city_name_uk"))
    return top.select(rank.cast("int").alias("rank"), "city_name_uk", "selections")


def top_cities_job(spark: SparkSession, tables_dir: str,
                   as_of: str = config.REPORT_AS_OF) -> DataFrame:
    return top_cities(read_table(spark, tables_dir, "user_city_history"), as_of)


def admin_report(users: DataFrame, unsubscriptions: DataFrame, history: DataFrame,
                 cities: DataFrame, as_of: str = config.REPORT_AS_OF) -> DataFrame:
    """One row of admin statistics; each table is scanned once."""
    cutoff7 = _as_of(as_of) - F.make_dt_interval(days=F.lit(7))
    u = users.agg(
        F.count("*").alias("total_users"),
        F.count_if(reachable(F.col("is_active"), F.col("is_blocked"))).alias("active_users"),
        F.count_if(F.col("is_blocked")).alias("blocked_users"),
        F.count_if(F.col("created_at") >= cutoff7).alias("new_users_7d"))
    s = unsubscriptions.agg(
        F.count("*").alias("total_unsubscriptions"),
        F.count_if(F.col("created_at") >= cutoff7).alias("unsubscribed_7d"))
    c = available_cities(cities).agg(F.count("*").alias("available_cities"))
    t = top_cities(history, as_of).agg(
        F.coalesce(F.array_sort(F.collect_list(F.struct("rank", "city_name_uk", "selections"))),
                   F.array().cast("array<struct<rank:int,city_name_uk:string,selections:bigint>>"))
        .alias("top_cities"))
    # Every side is a one-row aggregate, so the cross joins only place them side by side.
    return (u.crossJoin(s).crossJoin(c).crossJoin(t)
            .select("total_users", "active_users", "blocked_users", "total_unsubscriptions",
                    "new_users_7d", "unsubscribed_7d", "available_cities", "top_cities"))


def admin_report_job(spark: SparkSession, tables_dir: str,
                     as_of: str = config.REPORT_AS_OF) -> DataFrame:
    return admin_report(read_table(spark, tables_dir, "users"),
                        read_table(spark, tables_dir, "unsubscriptions"),
                        read_table(spark, tables_dir, "user_city_history"),
                        read_table(spark, tables_dir, "cities"), as_of)


def city_popularity_weekly(history: DataFrame) -> DataFrame:
    """Selections per week and city name, ranked, with the previous week's count."""
    counts = (history.groupBy(week_start(F.col("selected_at")).alias("week_start"), "city_name_uk")
              .agg(F.count("*").alias("selections")))
    w = Window.partitionBy("week_start").orderBy(F.desc("selections"), "city_name_uk")
    prev = counts.select(F.date_add("week_start", 7).alias("week_start"), "city_name_uk",
                         F.col("selections").alias("previous_selections"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .join(prev, ["week_start", "city_name_uk"], "left")
            .select("week_start", "city_name_uk", "selections", "rank",
                    F.coalesce("previous_selections", F.lit(0)).alias("previous_selections")))


def city_popularity_weekly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_popularity_weekly(read_table(spark, tables_dir, "user_city_history"))


def last_city_from_history(history: DataFrame) -> DataFrame:
    """Each user's latest city choice by (selected_at, id), and their number of choices."""
    latest = F.max_by(F.struct("city_code", "city_name_uk", "selected_at"),
                      F.struct("selected_at", "id"))
    return (history.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(latest.alias("_l"), F.count("*").alias("selections"))
            .select("user_id", "_l.city_code", "_l.city_name_uk", "_l.selected_at", "selections"))


def last_city_from_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return last_city_from_history(read_table(spark, tables_dir, "user_city_history"))


def refresh_last_city(users: DataFrame, history: DataFrame) -> DataFrame:
    """Users whose stored last city differs from their latest selection."""
    latest = last_city_from_history(history).select(
        F.col("user_id").alias("id"), F.col("city_name_uk").alias("latest_city"),
        F.col("selected_at").alias("latest_at"))
    return (users.select("id", "tg_id", "last_city").join(latest, "id", "inner")
            .where(~F.col("last_city").eqNullSafe(F.col("latest_city")))
            .select("id", "tg_id", "last_city", "latest_city", "latest_at"))


def refresh_last_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh_last_city(read_table(spark, tables_dir, "users"),
                             read_table(spark, tables_dir, "user_city_history"))


def repeat_unsubscribers(unsubscriptions: DataFrame) -> DataFrame:
    """Users with two or more block events: count, first and last time, reasons."""
    return (unsubscriptions.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count("*").alias("events"), F.min("created_at").alias("first_at"),
                 F.max("created_at").alias("last_at"),
                 F.array_sort(F.collect_set("reason")).alias("reasons"))
            .where(F.col("events") >= 2))


def repeat_unsubscribers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_unsubscribers(read_table(spark, tables_dir, "unsubscriptions"))


def approx_city_reach(history: DataFrame, lg_k: int = 16) -> DataFrame:
    """Selections and a HyperLogLog estimate of distinct users per city code.

    Fixed-size mergeable sketches (2^``lg_k`` registers, about 0.4 %
    relative standard error) replace per-city sets of user ids.
    """
    return (history.where(F.col("city_code").isNotNull() & F.col("user_id").isNotNull())
            .groupBy("city_code")
            .agg(F.count("*").alias("selections"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("users_estimate")))


def approx_city_reach_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_city_reach(read_table(spark, tables_dir, "user_city_history"))


TOP_CITIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY selections DESC, city_name_uk) AS INTEGER) AS rank,
       city_name_uk, selections
FROM (SELECT city_name_uk, count(*) AS selections FROM user_city_history
      WHERE selected_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 30 DAY
      GROUP BY city_name_uk)
ORDER BY selections DESC, city_name_uk LIMIT 5
"""

CITY_POPULARITY_WEEKLY_SQL = """
WITH c AS (
  SELECT CAST(date_trunc('week', selected_at AT TIME ZONE 'UTC') AS DATE) AS week_start,
         city_name_uk, count(*) AS selections
  FROM user_city_history GROUP BY 1, 2)
SELECT c.week_start, c.city_name_uk, c.selections,
       CAST(row_number() OVER (PARTITION BY c.week_start
            ORDER BY c.selections DESC, c.city_name_uk) AS INTEGER) AS rank,
       coalesce(p.selections, 0) AS previous_selections
FROM c LEFT JOIN c p ON p.city_name_uk = c.city_name_uk AND p.week_start = c.week_start - 7
"""

LAST_CITY_FROM_HISTORY_SQL = """
SELECT user_id, city_code, city_name_uk, selected_at, selections FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY selected_at DESC, id DESC) AS rn,
         count(*) OVER (PARTITION BY user_id) AS selections
  FROM user_city_history WHERE user_id IS NOT NULL)
WHERE rn = 1
"""

REFRESH_LAST_CITY_SQL = """
WITH l AS (
  SELECT user_id, city_name_uk, selected_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY selected_at DESC, id DESC) AS rn
    FROM user_city_history WHERE user_id IS NOT NULL) WHERE rn = 1)
SELECT u.id, u.tg_id, u.last_city, l.city_name_uk AS latest_city, l.selected_at AS latest_at
FROM users u JOIN l ON l.user_id = u.id
WHERE u.last_city IS DISTINCT FROM l.city_name_uk
"""

REPEAT_UNSUBSCRIBERS_SQL = """
SELECT user_id, count(*) AS events, min(created_at) AS first_at, max(created_at) AS last_at,
       coalesce(list_sort(list(DISTINCT reason) FILTER (WHERE reason IS NOT NULL)), []) AS reasons
FROM unsubscriptions WHERE user_id IS NOT NULL
GROUP BY user_id HAVING count(*) >= 2
"""

ADMIN_REPORT_SQL = """
WITH t AS (
  SELECT CAST(row_number() OVER (ORDER BY selections DESC, city_name_uk) AS INTEGER) AS rank,
         city_name_uk, selections
  FROM (SELECT city_name_uk, count(*) AS selections FROM user_city_history
        WHERE selected_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 30 DAY
        GROUP BY city_name_uk)
  ORDER BY selections DESC, city_name_uk LIMIT 5)
SELECT
  (SELECT count(*) FROM users) AS total_users,
  (SELECT count(*) FROM users WHERE is_active AND NOT is_blocked) AS active_users,
  (SELECT count(*) FROM users WHERE is_blocked) AS blocked_users,
  (SELECT count(*) FROM unsubscriptions) AS total_unsubscriptions,
  (SELECT count(*) FROM users
    WHERE created_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 7 DAY) AS new_users_7d,
  (SELECT count(*) FROM unsubscriptions
    WHERE created_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 7 DAY) AS unsubscribed_7d,
  (SELECT count(*) FROM cities
    WHERE is_active AND channel_url IS NOT NULL AND channel_url <> '') AS available_cities,
  (SELECT coalesce(list({'rank': rank, 'city_name_uk': city_name_uk, 'selections': selections}
                        ORDER BY rank), []) FROM t) AS top_cities
"""
