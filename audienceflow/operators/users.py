"""The users table: counts, lookups, profile upserts and blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import week_start
from ..functions.outcomes import reachable
from ..functions.text import WS_RE2, strip_white_space
from ..sources.tables import SCHEMAS, read_table
from .updates import start_events

USER_COLUMNS = SCHEMAS["users"].names


def count_users(users: DataFrame) -> DataFrame:
    """All users and the users the bot can still reach, in one scan."""
    return users.agg(
        F.count("*").alias("all_users"),
        F.count_if(reachable(F.col("is_active"), F.col("is_blocked"))).alias("reachable_users"))


def count_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_users(read_table(spark, tables_dir, "users"))


def select_audience(users: DataFrame) -> DataFrame:
    """Users the bot can still message: (id, tg_id) of active, unblocked users."""
    return users.where(reachable(F.col("is_active"), F.col("is_blocked"))).select("id", "tg_id")


def lookup_users(keys: DataFrame, users: DataFrame) -> DataFrame:
    """The stored row of every distinct ``tg_id`` in ``keys``; nulls when unknown."""
    distinct_keys = keys.select("tg_id").distinct()
    return distinct_keys.join(users, "tg_id", "left").select(*USER_COLUMNS[1:2], "id",
                                                             *USER_COLUMNS[2:])


def lookup_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sender of the update log with their stored user row."""
    return lookup_users(read_table(spark, tables_dir, "updates"),
                        read_table(spark, tables_dir, "users"))


def upsert_profiles(users: DataFrame, events: DataFrame, id_offset: int = 0) -> DataFrame:
    """Apply profile events (event_id, tg_id, ts, username, first_name) to ``users``.

    Per user the latest event by (ts, event_id) sets both names, nulls
    included, and ``updated_at``/``last_seen_at``; everything else is kept.
    A new user takes defaults, ``created_at`` from the first event and id
    ``id_offset + event_id`` of that first event: update ids never repeat,
    so the id does not depend on how the log is split into batches. An id
    that an existing user already holds stops the job instead of repeating.
    """
    o = F.struct("ts", "event_id")
    per_user = events.groupBy("tg_id").agg(
        F.max_by(F.struct("username", "first_name", "ts"), o).alias("_last"),
        F.min_by(F.struct("ts", "event_id"), o).alias("_first"))

    hit = F.col("_last").isNotNull()
    ts_last = F.col("_last.ts")
    updated = users.join(per_user, "tg_id", "left").select(
        "id", "tg_id",
        F.when(hit, F.col("_last.username")).otherwise(F.col("username")).alias("username"),
        F.when(hit, F.col("_last.first_name")).otherwise(F.col("first_name")).alias("first_name"),
        "lang", "last_city", "is_active", "is_blocked", "created_at",
        F.when(hit, ts_last).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(hit, ts_last).otherwise(F.col("last_seen_at")).alias("last_seen_at"),
        "utm_source")

    new = (per_user.join(users.select("tg_id"), "tg_id", "left_anti")
           .withColumn("_new_id", F.lit(id_offset) + F.col("_first.event_id")))
    # Guard: a new id must not be an existing user's id.
    taken = users.select(F.col("id").alias("_taken"))
    checked = new.join(taken, F.col("_new_id") == F.col("_taken"), "left")
    new_id = F.when(F.col("_taken").isNull(), F.col("_new_id")).otherwise(
        F.raise_error(F.lit("new user id already in use")).cast("long"))
    created = checked.select(
        new_id.alias("id"), "tg_id", F.col("_last.username").alias("username"),
        F.col("_last.first_name").alias("first_name"), F.lit("uk").alias("lang"),
        F.lit(None).cast("string").alias("last_city"), F.lit(True).alias("is_active"),
        F.lit(False).alias("is_blocked"), F.col("_first.ts").alias("created_at"),
        ts_last.alias("updated_at"), ts_last.alias("last_seen_at"),
        F.lit(None).cast("string").alias("utm_source"))
    return updated.unionByName(created)


def sync_user_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The users table after applying every /start message of the update log."""
    users = read_table(spark, tables_dir, "users")
    return upsert_profiles(users, start_events(read_table(spark, tables_dir, "updates")))


def apply_blocks(users: DataFrame, blocks: DataFrame) -> DataFrame:
    """Apply block events (tg_id, ts, event_id, is_blocked) to ``users``.

    The latest event per user sets ``is_blocked``, ``is_active = NOT
    is_blocked`` and ``updated_at``. Unknown users are ignored.
    """
    latest = blocks.groupBy("tg_id").agg(
        F.max_by(F.struct("is_blocked", "ts"), F.struct("ts", "event_id")).alias("_b"))
    joined = users.join(latest, "tg_id", "left")
    hit = F.col("_b").isNotNull()
    return joined.select(
        "id", "tg_id", "username", "first_name", "lang", "last_city",
        F.when(hit, ~F.col("_b.is_blocked")).otherwise(F.col("is_active")).alias("is_active"),
        F.when(hit, F.col("_b.is_blocked")).otherwise(F.col("is_blocked")).alias("is_blocked"),
        "created_at",
        F.when(hit, F.col("_b.ts")).otherwise(F.col("updated_at")).alias("updated_at"),
        "last_seen_at", "utm_source")


def unsubscription_rows(users: DataFrame, blocks: DataFrame, id_offset: int = 0) -> DataFrame:
    """One unsubscriptions row per block event (not unblock) of a known user.

    The row id is ``id_offset + event_id`` of the block event, so replaying
    an event reproduces its row instead of adding another.
    """
    return (blocks.where(F.col("is_blocked"))
            .join(users.select(F.col("id").alias("user_id"), "tg_id"), "tg_id", "inner")
            .select((F.lit(id_offset) + F.col("event_id")).alias("id"), "user_id",
                    F.coalesce("reason", F.lit("blocked")).alias("reason"),
                    F.col("ts").alias("created_at")))


def utm_source_growth(users: DataFrame) -> DataFrame:
    """New users per week and normalised acquisition source."""
    src = F.lower(strip_white_space(F.col("utm_source")))
    source = F.when(src.isNull() | (src == ""), "(none)").otherwise(src)
    return (users.groupBy(week_start(F.col("created_at")).alias("week_start"),
                          source.alias("source"))
            .agg(F.count("*").alias("new_users")))


def utm_source_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return utm_source_growth(read_table(spark, tables_dir, "users"))


def returned_users(users: DataFrame, unsubscriptions: DataFrame, updates: DataFrame) -> DataFrame:
    """Blocked users who wrote in their private chat after their last block: when they came back.

    A user without unsubscriptions counts as blocked since ``updated_at``.
    """
    last = unsubscriptions.groupBy(F.col("user_id").alias("id")).agg(F.max("created_at").alias("_last"))
    blocked = (users.where("is_blocked").join(last, "id", "left")
               .select("id", "tg_id", F.coalesce("_last", "updated_at").alias("blocked_at")))
    private = updates.where(F.col("chat_id") == F.col("tg_id")).select("tg_id", "ts")
    return (private.join(blocked, "tg_id").where(F.col("ts") > F.col("blocked_at"))
            .groupBy("id", "tg_id", "blocked_at").agg(F.min("ts").alias("returned_at")))


def reactivate(users: DataFrame, returned: DataFrame) -> DataFrame:
    """The users table with the ``returned`` users reachable again."""
    back = F.col("returned_at").isNotNull()
    changed = {"is_blocked": F.col("is_blocked") & ~back, "is_active": F.col("is_active") | back,
               "updated_at": F.coalesce("returned_at", "updated_at")}
    return (users.join(returned.select("id", "returned_at"), "id", "left").withColumns(changed)
            .select(*users.columns))


def reactivate_returning_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returned_users(*(read_table(spark, tables_dir, n) for n in ("users", "unsubscriptions", "updates")))


RETURNED_USERS_SQL = """
WITH b AS (
  SELECT u.id, u.tg_id, coalesce(max(n.created_at), any_value(u.updated_at)) AS blocked_at
  FROM users u LEFT JOIN unsubscriptions n ON n.user_id = u.id WHERE u.is_blocked GROUP BY u.id, u.tg_id)
SELECT b.id, b.tg_id, b.blocked_at, min(m.ts) AS returned_at
FROM b JOIN updates m ON m.tg_id = b.tg_id AND m.chat_id = m.tg_id AND m.ts > b.blocked_at
GROUP BY ALL
"""

COUNT_USERS_SQL = """
SELECT count(*) AS all_users,
       count(*) FILTER (WHERE is_active AND NOT is_blocked) AS reachable_users
FROM users
"""

LOOKUP_USERS_SQL = """
SELECT k.tg_id, u.id, u.username, u.first_name, u.lang, u.last_city, u.is_active, u.is_blocked,
       u.created_at, u.updated_at, u.last_seen_at, u.utm_source
FROM (SELECT DISTINCT tg_id FROM updates) k LEFT JOIN users u ON u.tg_id = k.tg_id
"""

UTM_SOURCE_GROWTH_SQL = """
WITH s AS (
  SELECT CAST(date_trunc('week', created_at AT TIME ZONE 'UTC') AS DATE) AS week_start,
         lower(regexp_replace(utm_source, '^{ws}+|{ws}+$', '', 'g')) AS src
  FROM users)
SELECT week_start, CASE WHEN src IS NULL OR src = '' THEN '(none)' ELSE src END AS source,
       count(*) AS new_users
FROM s GROUP BY 1, 2
""".replace("{ws}", WS_RE2)


def apply_last_city(users: DataFrame, selections: DataFrame) -> DataFrame:
    """Set ``last_city`` to each user's latest selected name; advance ``updated_at``.

    ``selections`` has event_id, tg_id, ts and city_name_uk; ``last_seen_at``
    is left alone and unknown users are ignored.
    """
    latest = selections.groupBy("tg_id").agg(
        F.max_by(F.struct("city_name_uk", "ts"), F.struct("ts", "event_id")).alias("_c"))
    joined = users.join(latest, "tg_id", "left")
    hit = F.col("_c").isNotNull()
    return joined.select(
        "id", "tg_id", "username", "first_name", "lang",
        F.when(hit, F.col("_c.city_name_uk")).otherwise(F.col("last_city")).alias("last_city"),
        "is_active", "is_blocked", "created_at",
        F.when(hit, F.col("_c.ts")).otherwise(F.col("updated_at")).alias("updated_at"),
        "last_seen_at", "utm_source")


def city_history_rows(users: DataFrame, selections: DataFrame, id_offset: int = 0) -> DataFrame:
    """One user_city_history row per selection of a known user, with the name as chosen.

    The row id is ``id_offset + event_id`` of the selection, so replaying a
    selection reproduces its row.
    """
    return (selections.join(users.select(F.col("id").alias("user_id"), "tg_id"), "tg_id", "inner")
            .select((F.lit(id_offset) + F.col("event_id")).alias("id"), "user_id", "city_code",
                    "city_name_uk", F.col("ts").alias("selected_at")))

SYNC_USER_PROFILES_SQL = """
WITH s AS (
  SELECT DISTINCT ON (event_id) event_id, tg_id, ts, username, first_name FROM updates
  WHERE kind = 'message' AND (text = '/start' OR starts_with(text, '/start '))),
p AS (
  SELECT tg_id,
         arg_max_null(username, (epoch_us(ts), event_id)) AS username,
         arg_max_null(first_name, (epoch_us(ts), event_id)) AS first_name,
         max(ts) AS last_ts,
         arg_min(ts, (epoch_us(ts), event_id)) AS first_ts,
         arg_min(event_id, (epoch_us(ts), event_id)) AS first_event
  FROM s GROUP BY tg_id)
SELECT u.id, u.tg_id,
       CASE WHEN p.tg_id IS NULL THEN u.username ELSE p.username END AS username,
       CASE WHEN p.tg_id IS NULL THEN u.first_name ELSE p.first_name END AS first_name,
       u.lang, u.last_city, u.is_active, u.is_blocked, u.created_at,
       coalesce(p.last_ts, u.updated_at) AS updated_at,
       CASE WHEN p.tg_id IS NULL THEN u.last_seen_at ELSE p.last_ts END AS last_seen_at,
       u.utm_source
FROM users u LEFT JOIN p ON p.tg_id = u.tg_id
UNION ALL
SELECT p.first_event AS id, p.tg_id, p.username, p.first_name, 'uk' AS lang,
       CAST(NULL AS VARCHAR) AS last_city, true AS is_active, false AS is_blocked,
       p.first_ts AS created_at, p.last_ts AS updated_at, p.last_ts AS last_seen_at,
       CAST(NULL AS VARCHAR) AS utm_source
FROM p WHERE p.tg_id NOT IN (SELECT tg_id FROM users WHERE tg_id IS NOT NULL)
"""
