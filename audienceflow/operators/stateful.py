"""Per-user stateful rules of the bot, replayed over logs in event order.

* rate limit (cooldown, trailing window, spam ban), optionally restarted
  at each admin cache reset;
* help-request debounce;
* channel-membership cache with a time to live;
* suppression of repeated message edits;
* membership status changes and reset epochs.

Rules that read their own earlier output run as ``sliced_fold`` state
machines, which spread a flooding account's rows over many tasks. Rules that
only need "the last value before this row" use the skew-safe ``carry_last`` scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config
from ..functions.calendar import hour_bucket, minute_bucket
from ..functions.folds import SLICE_ROWS, Rule, sliced_fold
from ..functions.joins import broadcast_if_small
from ..functions.outcomes import is_subscribed
from ..functions.scans import carry_last
from ..sources.tables import read_table
from .updates import help_presses, throttled_messages

ORDER = ["ts", "event_id"]
US = 1_000_000


def _bucket() -> Column:
    return hour_bucket(F.col("ts"))


# --------------------------------------------------------------------------
# Rate limit
# --------------------------------------------------------------------------

class RateLimitMachine(Rule):
    """The anti-spam rule for one key; times are microseconds."""

    def __init__(self, cooldown_s: float, window_s: float, threshold: int):
        self.cooldown = int(round(cooldown_s * US))
        self.window = int(round(window_s * US))
        self.threshold = threshold

    def start(self):
        return {"accepted": [], "last": None, "banned": False}

    def step(self, state, values):
        t = values[1]
        if state["banned"]:
            return ("banned",)
        accepted = state["accepted"]
        while accepted and t - accepted[0] >= self.window:
            accepted.pop(0)
        if state["last"] is not None and t - state["last"] < self.cooldown:
            return ("cooldown",)
        if len(accepted) >= self.threshold:
            state.update(accepted=[], last=None, banned=True)
            return ("spam",)
        accepted.append(t)
        state["last"] = t
        return ("accepted",)

    def settle(self, state, t_us):
        last = state["last"]
        return {"accepted": [a for a in state["accepted"] if t_us - a < self.window],
                "last": last if last is not None and t_us - last < self.cooldown else None,
                "banned": state["banned"]}

    def carry(self, state, tried, end):
        return state if state["banned"] else end


def rate_limit(rows: DataFrame, cooldown_s: float = config.COOLDOWN_SECONDS,
               window_s: float = config.RATE_WINDOW_SECONDS,
               threshold: int = config.RATE_THRESHOLD,
               keys: tuple[str, ...] = ("tg_id",), slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Label rows (event_id, ts, keys...) with the anti-spam ``verdict``.

    Per key in (ts, event_id) order: a banned key gets 'banned'; accepted
    times at least ``window_s`` old are forgotten; under ``cooldown_s`` since
    the last accepted row is 'cooldown'; ``threshold`` remembered times is
    'spam' and bans the key; otherwise 'accepted'. Rejected rows change
    nothing. Keys of more than ``slice_rows`` rows are spread over tasks.
    """
    keys = list(keys)
    judged = sliced_fold(rows.withColumn("t_us", F.unix_micros("ts")), keys, ["event_id", "t_us"],
                         RateLimitMachine(cooldown_s, window_s, threshold),
                         [("verdict", T.StringType())], slice_rows)
    return judged.select("event_id", *keys, F.timestamp_micros("t_us").alias("ts"), "verdict")


def rate_limit_job(spark: SparkSession, tables_dir: str,
                   cooldown_s: float = config.COOLDOWN_SECONDS,
                   window_s: float = config.RATE_WINDOW_SECONDS,
                   threshold: int = config.RATE_THRESHOLD) -> DataFrame:
    """Verdicts of the anti-spam rule on every throttled message."""
    rows = throttled_messages(read_table(spark, tables_dir, "updates"))
    return rate_limit(rows, cooldown_s, window_s, threshold).select(
        "event_id", "tg_id", "ts", "verdict")


def rate_limit_summary(verdicts: DataFrame) -> DataFrame:
    """Per user: counts of each verdict and when the ban fell."""
    v = F.col("verdict")
    return verdicts.groupBy("tg_id").agg(
        F.count_if(v == "accepted").alias("accepted"),
        F.count_if(v == "cooldown").alias("cooldown"),
        F.count_if(v == "spam").alias("spam"),
        F.count_if(v == "banned").alias("banned"),
        F.min(F.when(v == "spam", F.col("ts"))).alias("banned_at"))


def rate_limit_summary_job(spark: SparkSession, tables_dir: str, cooldown_s: float = 1.0,
                           window_s: float = config.RATE_WINDOW_SECONDS,
                           threshold: int = config.RATE_THRESHOLD) -> DataFrame:
    """Per-user verdict counts with a 1 s cooldown, tight enough to reach bans."""
    return rate_limit_summary(rate_limit_job(spark, tables_dir, cooldown_s, window_s, threshold))


# --------------------------------------------------------------------------
# Reset epochs
# --------------------------------------------------------------------------

def cache_resets(updates: DataFrame, admin_tg_id: int = config.ADMIN_TG_ID) -> DataFrame:
    """The admin's cache-clearing presses, one row per update."""
    return (updates.where((F.col("kind") == "callback")
                          & (F.col("data") == "admin_clear_cache")
                          & (F.col("tg_id") == F.lit(admin_tg_id)))
            .select("event_id", "ts").dropDuplicates(["event_id"]))


def with_epoch(rows: DataFrame, resets: DataFrame) -> DataFrame:
    """Add ``epoch``: the number of resets ordered before each row.

    A table with one row per minute, from the first reset to the minute after the last, holds the
    number of resets before the minute and the resets in it. A row takes the first from its minute
    and is compared with the second only. The table grows with the period, not with the log.
    """
    minute, resets = minute_bucket(F.col("ts")), resets.where(F.col("ts").isNotNull())
    by_minute = Window.orderBy("_minute")
    busy = (resets.groupBy(minute.alias("_minute"))
            .agg(F.collect_list(F.struct("ts", "event_id")).alias("_resets"))
            .withColumn("_upto", F.sum(F.size("_resets")).over(by_minute))
            .withColumn("_next", F.lead("_minute").over(by_minute)))
    own = busy.select("_minute", (F.col("_upto") - F.size("_resets")).alias("_before"), "_resets")
    quiet = busy.where(F.col("_next").isNull() | (F.col("_next") > F.col("_minute") + 1)).select(
        F.explode(F.sequence(F.col("_minute") + 1, F.coalesce(F.col("_next") - 1, F.col("_minute") + 1))),
        "_upto", F.lit(None))
    # One row: all later minutes are like the one after the last reset.
    last = resets.agg((F.max(minute) + 1).alias("_last"))
    key = F.struct("ts", "event_id")
    inside = F.coalesce(F.size(F.filter("_resets", lambda r: r < key)), F.lit(0))
    return (rows.crossJoin(F.broadcast(last))
            .withColumn("_minute", F.when(minute > F.col("_last"), F.col("_last")).otherwise(minute))
            .join(broadcast_if_small(own.union(quiet)), "_minute", "left")
            .withColumn("epoch", F.when(F.col("_before").isNull(), F.lit(0))
                        .when(F.col("_resets").isNull(), F.col("_before"))
                        .otherwise(F.col("_before") + inside).cast("long"))
            .select(*rows.columns, "epoch"))


def reset_epochs_job(spark: SparkSession, tables_dir: str,
                     admin_tg_id: int = config.ADMIN_TG_ID) -> DataFrame:
    """Every update tagged with the number of admin cache resets before it."""
    updates = read_table(spark, tables_dir, "updates")
    rows = updates.select("event_id", "tg_id", "ts").dropDuplicates(["event_id"])
    return with_epoch(rows, cache_resets(updates, admin_tg_id)).select("event_id", "tg_id", "epoch")


def rate_limit_with_resets_job(spark: SparkSession, tables_dir: str,
                               admin_tg_id: int = config.ADMIN_TG_ID,
                               cooldown_s: float = config.COOLDOWN_SECONDS,
                               window_s: float = config.RATE_WINDOW_SECONDS,
                               threshold: int = config.RATE_THRESHOLD) -> DataFrame:
    """The anti-spam rule restarted for every user at each admin cache reset."""
    updates = read_table(spark, tables_dir, "updates")
    rows = with_epoch(throttled_messages(updates), cache_resets(updates, admin_tg_id))
    judged = rate_limit(rows, cooldown_s, window_s, threshold, keys=("tg_id", "epoch"))
    return judged.select("event_id", "tg_id", "ts", "epoch", "verdict")


# --------------------------------------------------------------------------
# Debounce
# --------------------------------------------------------------------------

class DebounceMachine(Rule):
    def __init__(self, gap_s: float):
        self.gap = int(round(gap_s * US))

    def start(self):
        return {"last": None}

    def step(self, state, values):
        t = values[1]
        if state["last"] is None or t - state["last"] >= self.gap:
            state["last"] = t
            return (True,)
        return (False,)

    def settle(self, state, t_us):
        return state if state["last"] is not None and t_us - state["last"] < self.gap else self.start()


def debounce(rows: DataFrame, gap_s: float = config.HELP_GAP_SECONDS,
             keys: tuple[str, ...] = ("tg_id",), slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Mark each row ``kept`` unless it comes under ``gap_s`` after the last kept row."""
    keys = list(keys)
    folded = sliced_fold(rows.withColumn("t_us", F.unix_micros("ts")), keys, ["event_id", "t_us"],
                         DebounceMachine(gap_s), [("kept", T.BooleanType())], slice_rows)
    return folded.select("event_id", *keys, F.timestamp_micros("t_us").alias("ts"), "kept")


def debounce_job(spark: SparkSession, tables_dir: str,
                 gap_s: float = config.HELP_GAP_SECONDS) -> DataFrame:
    """Help presses that passed the anti-spam rule, kept or dropped by the debounce."""
    updates = read_table(spark, tables_dir, "updates")
    verdicts = rate_limit(throttled_messages(updates)).where(F.col("verdict") == "accepted")
    presses = help_presses(updates).join(verdicts.select("event_id"), "event_id", "left_semi")
    return debounce(presses, gap_s).select("event_id", "tg_id", "ts", "kept")


# --------------------------------------------------------------------------
# Membership cache
# --------------------------------------------------------------------------

class MembershipCacheMachine(Rule):
    def __init__(self, ttl_s: float):
        self.ttl = int(round(ttl_s * US))

    def start(self):
        return {"value": None, "at": None}

    def step(self, state, values):
        t, fetched = values[1], values[2]
        if state["at"] is not None and t - state["at"] < self.ttl:
            return (state["value"], "cache")
        if fetched is None:
            return (False, "error")
        state["value"], state["at"] = bool(fetched), t
        return (bool(fetched), "fetch")

    def settle(self, state, t_us):
        return state if state["at"] is not None and t_us - state["at"] < self.ttl else self.start()


def cached_membership(checks: DataFrame, ttl_s: float = config.MEMBERSHIP_TTL_SECONDS,
                      keys: tuple[str, ...] = ("tg_id",), slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Answer each check from the per-user cache or by the fresh answer.

    ``checks`` has event_id, tg_id, ts and status (null for an API error).
    With ``epoch`` (see ``with_epoch``) among the ``keys`` the cache starts
    empty after each reset.
    """
    keys = list(keys)
    timed = (checks.withColumn("t_us", F.unix_micros("ts"))
             .withColumn("answer", F.when(F.col("status").isNotNull(), is_subscribed(F.col("status")))))
    folded = sliced_fold(timed, keys, ["event_id", "t_us", "answer"], MembershipCacheMachine(ttl_s),
                         [("subscribed", T.BooleanType()), ("source", T.StringType())], slice_rows)
    return folded.select("event_id", *keys, F.timestamp_micros("t_us").alias("ts"),
                         "subscribed", "source")


def cached_membership_job(spark: SparkSession, tables_dir: str,
                          ttl_s: float = config.MEMBERSHIP_TTL_SECONDS) -> DataFrame:
    """Replay of the membership cache over all channel-membership checks."""
    checks = read_table(spark, tables_dir, "membership_checks").dropDuplicates(["event_id"])
    return cached_membership(checks, ttl_s)


# --------------------------------------------------------------------------
# Edit suppression and status changes (plain carries)
# --------------------------------------------------------------------------

def suppress_repeats(edits: DataFrame,
                     keys: tuple[str, ...] = ("chat_id", "message_id")) -> DataFrame:
    """Label each edit 'suppressed' when its text equals the last text written.

    The last written text before a row is the text of the latest earlier
    successful edit of the same message: a suppressed edit repeats that text,
    so counting it changes nothing, and failed edits never count. With
    ``epoch`` (see ``with_epoch``) among the ``keys`` texts written before a
    reset are forgotten.
    """
    keys = list(keys)
    carried = carry_last(edits, keys, ORDER, F.when(F.col("succeeded"), F.col("text")),
                         _bucket(), "_written")
    action = F.when(F.col("_written").isNotNull() & (F.col("_written") == F.col("text")),
                    "suppressed").otherwise("attempted")
    return carried.select("event_id", *keys, action.alias("action"))


def suppress_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    edits = read_table(spark, tables_dir, "message_edits").dropDuplicates(["event_id"])
    return suppress_repeats(edits)


def membership_status_changes(checks: DataFrame) -> DataFrame:
    """Checks whose subscribed answer differs from the user's previous answer."""
    answered = (checks.where(F.col("status").isNotNull())
                .withColumn("subscribed", is_subscribed(F.col("status"))))
    carried = carry_last(answered, ["tg_id"], ORDER, F.col("subscribed"), _bucket(), "previous")
    return (carried.where(F.col("previous").isNull() | (F.col("previous") != F.col("subscribed")))
            .select("event_id", "tg_id", "ts", "subscribed", "previous"))


def membership_status_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    checks = read_table(spark, tables_dir, "membership_checks").dropDuplicates(["event_id"])
    return membership_status_changes(checks)


# SQL statements of the carry-based rules, for engines with window functions.
SUPPRESS_REPEATS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM message_edits),
w AS (
  SELECT *, last_value(CASE WHEN succeeded THEN text END IGNORE NULLS) OVER (
           PARTITION BY chat_id, message_id ORDER BY ts, event_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS written
  FROM e)
SELECT event_id, chat_id, message_id,
       CASE WHEN written IS NOT NULL AND written = text THEN 'suppressed' ELSE 'attempted' END AS action
FROM w
"""

MEMBERSHIP_STATUS_CHANGES_SQL = """
WITH c AS (
  SELECT event_id, tg_id, ts, status IN ('member', 'administrator', 'creator') AS subscribed
  FROM (SELECT DISTINCT ON (event_id) * FROM membership_checks) WHERE status IS NOT NULL),
l AS (SELECT *, lag(subscribed) OVER (PARTITION BY tg_id ORDER BY ts, event_id) AS previous FROM c)
SELECT event_id, tg_id, ts, subscribed, previous FROM l
WHERE previous IS NULL OR previous <> subscribed
"""

RESET_EPOCHS_SQL = """
WITH u AS (SELECT DISTINCT ON (event_id) event_id, tg_id, ts, kind, data FROM updates),
r AS (SELECT ts, event_id FROM u WHERE kind = 'callback' AND data = 'admin_clear_cache'
      AND tg_id = 6999999000)
SELECT u.event_id, u.tg_id,
       (SELECT count(*) FROM r WHERE r.ts < u.ts OR (r.ts = u.ts AND r.event_id < u.event_id)) AS epoch
FROM u
"""
