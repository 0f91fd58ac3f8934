"""Campaigns: fan-out to the audience, the sender's outbox, results and reports.

One campaign can be addressed to every reachable user, so nothing here puts
a campaign's deliveries in one task: counts and quantiles are partial
aggregates, the outbox page is a per-partition top-n before the shuffle,
and running totals use the time-sliced scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.calendar import hour_bucket, minute_bucket, seconds_between
from ..functions.joins import broadcast_if_small
from ..functions.outcomes import send_outcome
from ..functions.scans import carry_last, running_sums
from ..sources.tables import read_table
from .updates import distinct_updates
from .users import select_audience

DELIVERY_COLUMNS = ["id", "broadcast_id", "user_id", "status", "attempts", "error_code", "sent_at"]


def classified_results(results: DataFrame) -> DataFrame:
    """Distinct send results with ``outcome``: sent, failed or blocked."""
    return (distinct_updates(results)
            .withColumn("outcome", send_outcome(F.col("status"), F.col("error_code"))))


# --------------------------------------------------------------------------
# Outbox
# --------------------------------------------------------------------------

def next_deliveries(deliveries: DataFrame, users: DataFrame,
                    n: int = config.DELIVERY_PAGE_SIZE) -> DataFrame:
    """The first ``n`` queued deliveries of every campaign by delivery id.

    ``row_number() <= n`` lets Spark keep only n rows per campaign in each
    partition before the shuffle, so a campaign of any size moves n rows
    per partition. Deliveries of missing users are left out; reachability
    is not rechecked.
    """
    queued = deliveries.where(F.col("status") == "queued").select("id", "broadcast_id", "user_id")
    known = queued.join(users.select(F.col("id").alias("user_id"), "tg_id"), "user_id", "inner")
    w = Window.partitionBy("broadcast_id").orderBy("id")
    return (known.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= n)
            .select("broadcast_id", "id", "user_id", "tg_id",
                    F.col("position").cast("int").alias("position")))


def next_deliveries_job(spark: SparkSession, tables_dir: str,
                        n: int = config.DELIVERY_PAGE_SIZE) -> DataFrame:
    return next_deliveries(read_table(spark, tables_dir, "deliveries"),
                           read_table(spark, tables_dir, "users"), n)


def unreachable_queued_deliveries(deliveries: DataFrame, users: DataFrame) -> DataFrame:
    """Queued deliveries whose recipient is missing, blocked or inactive."""
    queued = deliveries.where(F.col("status") == "queued").select("id", "broadcast_id", "user_id")
    u = users.select(F.col("id").alias("_uid"), "is_active", "is_blocked")
    reason = (F.when(F.col("_uid").isNull(), "missing")
              .when(F.col("is_blocked"), "blocked")
              .when(~F.col("is_active"), "inactive"))
    return (queued.join(u, queued.user_id == u._uid, "left")
            .withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("id", "broadcast_id", "user_id", "reason"))


def unreachable_queued_deliveries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unreachable_queued_deliveries(read_table(spark, tables_dir, "deliveries"),
                                         read_table(spark, tables_dir, "users"))


def campaign_fan_out(broadcasts: DataFrame, users: DataFrame, deliveries: DataFrame) -> DataFrame:
    """New queued deliveries: every reachable user of every campaign being sent.

    Pairs that already have a delivery are skipped, so running it again on
    the appended table yields nothing. New ids lie above every existing id:
    ``top + broadcast_id * stride + user_id`` with ``stride`` above the
    largest user id, which keeps them distinct without a global numbering.
    """
    sending = broadcasts.where(F.col("status") == "sending").select(F.col("id").alias("broadcast_id"))
    # The campaigns in flight are few; their ids travel as one small list.
    campaign_list = sending.agg(F.collect_set("broadcast_id").alias("_campaigns"))
    audience = select_audience(users).select(F.col("id").alias("user_id"))
    pairs = (audience.crossJoin(F.broadcast(campaign_list))
             .select(F.explode("_campaigns").alias("broadcast_id"), "user_id"))
    new = pairs.join(deliveries.select("broadcast_id", "user_id"), ["broadcast_id", "user_id"],
                     "left_anti")
    # One row: the largest delivery id and the id stride.
    bounds = (deliveries.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
              .crossJoin(users.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).alias("_stride"))))
    new_id = F.when((F.col("user_id") >= 0) & (F.col("user_id") < F.col("_stride"))
                    & (F.col("broadcast_id") >= 0),
                    F.col("_top") + F.col("broadcast_id") * F.col("_stride") + F.col("user_id"))
    new_id = F.coalesce(new_id, F.raise_error(F.lit("delivery id out of range")).cast("long"))
    return (new.crossJoin(F.broadcast(bounds))
            .select(new_id.alias("id"), "broadcast_id", "user_id",
                    F.lit("queued").alias("status"), F.lit(0).cast("int").alias("attempts"),
                    F.lit(None).cast("string").alias("error_code"),
                    F.lit(None).cast("timestamp").alias("sent_at")))


def campaign_fan_out_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign_fan_out(read_table(spark, tables_dir, "broadcasts"),
                            read_table(spark, tables_dir, "users"),
                            read_table(spark, tables_dir, "deliveries"))


# --------------------------------------------------------------------------
# Send results
# --------------------------------------------------------------------------

def summarize_sends(results: DataFrame) -> DataFrame:
    """Per campaign: sent, failed and blocked results, total and success rate."""
    o = F.col("outcome")
    counts = classified_results(results).groupBy("broadcast_id").agg(
        F.count_if(o == "sent").alias("sent"),
        F.count_if(o == "failed").alias("failed"),
        F.count_if(o == "blocked").alias("blocked"))
    total = F.col("sent") + F.col("failed") + F.col("blocked")
    return (counts.withColumn("total", total)
            .withColumn("success_rate", F.try_divide(F.col("sent"), F.col("total")) * 100))


def summarize_sends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summarize_sends(read_table(spark, tables_dir, "send_results"))


def send_progress(results: DataFrame, every: int = config.PROGRESS_EVERY) -> DataFrame:
    """Running outcome totals after every ``every``-th result of each campaign."""
    o = F.col("outcome")
    classified = classified_results(results)
    running = running_sums(
        classified, ["broadcast_id"], ["ts", "event_id"],
        {"n": F.lit(1), "sent": o == "sent", "failed": o == "failed", "blocked": o == "blocked"},
        minute_bucket(F.col("ts")))
    totals = classified.groupBy("broadcast_id").agg(F.count("*").alias("total"))
    return (running.where(F.col("n") % every == 0)
            .join(totals, "broadcast_id", "inner")
            .select("broadcast_id", "n", "sent", "failed", "blocked", "total"))


def send_progress_job(spark: SparkSession, tables_dir: str,
                      every: int = config.PROGRESS_EVERY) -> DataFrame:
    return send_progress(read_table(spark, tables_dir, "send_results"), every)


# --------------------------------------------------------------------------
# Deliveries
# --------------------------------------------------------------------------

def delivery_status_breakdown(deliveries: DataFrame) -> DataFrame:
    """Deliveries per campaign and status, with the status's share of the campaign."""
    counts = deliveries.groupBy("broadcast_id", "status").agg(F.count("*").alias("deliveries"))
    per_campaign = F.sum("deliveries").over(Window.partitionBy("broadcast_id"))
    return counts.withColumn("share", F.col("deliveries") / per_campaign)


def delivery_status_breakdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_status_breakdown(read_table(spark, tables_dir, "deliveries"))


def churn_after_campaign(deliveries: DataFrame, unsubscriptions: DataFrame,
                         window_hours: float = 24.0) -> DataFrame:
    """Per campaign: recipients who blocked the bot within the window after receiving it.

    For each received delivery the user's first unsubscription at or after
    ``sent_at`` is found by scanning the user's merged timeline backwards,
    so no delivery is paired with more than one unsubscription.
    """
    received = (deliveries.where(F.col("sent_at").isNotNull() & F.col("user_id").isNotNull())
                .select("broadcast_id", "user_id", F.col("id").alias("_id"),
                        F.col("sent_at").alias("_t"), F.lit(1).alias("_tag")))
    unsubs = (unsubscriptions.where(F.col("user_id").isNotNull())
              .select(F.lit(None).cast("long").alias("broadcast_id"), "user_id",
                      F.col("id").alias("_id"), F.col("created_at").alias("_t"),
                      F.lit(0).alias("_tag")))
    timeline = received.unionByName(unsubs).withColumn("_neg", -F.unix_micros("_t"))
    carried = carry_last(timeline, ["user_id"], ["_neg", "_tag", "_id"],
                         F.when(F.col("_tag") == 0, F.col("_t")),
                         -hour_bucket(F.col("_t")), "_next_unsub")
    window_us = int(round(window_hours * 3600 * 1_000_000))
    churned = (F.col("_next_unsub").isNotNull()
               & (F.unix_micros("_next_unsub") - F.unix_micros("_t") <= F.lit(window_us)))
    per_user = (carried.where(F.col("_tag") == 1)
                .groupBy("broadcast_id", "user_id").agg(F.max(churned).alias("_churned")))
    return (per_user.groupBy("broadcast_id")
            .agg(F.count("*").alias("delivered_users"),
                 F.count_if("_churned").alias("churned_users"))
            .withColumn("churn_rate", F.col("churned_users") / F.col("delivered_users")))


def churn_after_campaign_job(spark: SparkSession, tables_dir: str,
                             window_hours: float = 24.0) -> DataFrame:
    return churn_after_campaign(read_table(spark, tables_dir, "deliveries"),
                                read_table(spark, tables_dir, "unsubscriptions"), window_hours)


def delivery_latency_quantiles(deliveries: DataFrame, broadcasts: DataFrame,
                               accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of campaign start to delivery, in seconds.

    ``percentile_approx`` is a mergeable sketch with rank error about
    1 / ``accuracy``, computed as a partial aggregate per campaign.
    """
    started = broadcast_if_small(broadcasts.where(F.col("started_at").isNotNull())
                                 .select(F.col("id").alias("broadcast_id"), "started_at"))
    lat = (deliveries.where(F.col("sent_at").isNotNull()).select("broadcast_id", "sent_at")
           .join(started, "broadcast_id", "inner")
           .select("broadcast_id", seconds_between(F.col("sent_at"), F.col("started_at"))
                   .alias("latency")))
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], accuracy)
    return (lat.groupBy("broadcast_id").agg(F.count("*").alias("delivered"), q.alias("_q"))
            .select("broadcast_id", "delivered", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def delivery_latency_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_latency_quantiles(read_table(spark, tables_dir, "deliveries"),
                                      read_table(spark, tables_dir, "broadcasts"))


# --------------------------------------------------------------------------
# Campaign content
# --------------------------------------------------------------------------

def classify_content(messages: DataFrame) -> DataFrame:
    """What each message would carry as campaign content, and whether it is valid."""
    is_photo = F.coalesce(F.size("photo_ids") > 0, F.lit(False))
    content = F.when(is_photo, F.col("caption")).otherwise(F.col("text"))
    return (messages.withColumn("is_photo", is_photo)
            .withColumn("content", content)
            .withColumn("photo_id", F.when(is_photo, F.try_element_at("photo_ids", F.lit(-1))))
            .withColumn("valid", F.col("is_photo")
                        | F.coalesce(F.col("content") != "", F.lit(False))))


def classify_content_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    updates = read_table(spark, tables_dir, "updates")
    messages = distinct_updates(updates.where(F.col("kind") == "message"))
    return classify_content(messages).select("event_id", "tg_id", "is_photo", "content",
                                             "photo_id", "valid")


SUMMARIZE_SENDS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (event_id) event_id, broadcast_id,
         CASE WHEN error_code = 'forbidden' THEN 'blocked'
              WHEN status = 'sent' THEN 'sent' ELSE 'failed' END AS outcome
  FROM send_results)
SELECT broadcast_id,
       count(*) FILTER (WHERE outcome = 'sent') AS sent,
       count(*) FILTER (WHERE outcome = 'failed') AS failed,
       count(*) FILTER (WHERE outcome = 'blocked') AS blocked,
       count(*) AS total,
       count(*) FILTER (WHERE outcome = 'sent') / count(*) * 100 AS success_rate
FROM r GROUP BY broadcast_id
"""

SEND_PROGRESS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (event_id) event_id, broadcast_id, ts,
         CASE WHEN error_code = 'forbidden' THEN 'blocked'
              WHEN status = 'sent' THEN 'sent' ELSE 'failed' END AS outcome
  FROM send_results),
n AS (
  SELECT broadcast_id, outcome,
         row_number() OVER w AS n,
         count(*) FILTER (WHERE outcome = 'sent') OVER w AS sent,
         count(*) FILTER (WHERE outcome = 'failed') OVER w AS failed,
         count(*) FILTER (WHERE outcome = 'blocked') OVER w AS blocked,
         count(*) OVER (PARTITION BY broadcast_id) AS total
  FROM r WINDOW w AS (PARTITION BY broadcast_id ORDER BY ts, event_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT broadcast_id, n, sent, failed, blocked, total FROM n WHERE n % 10 = 0
"""

NEXT_DELIVERIES_SQL = """
SELECT broadcast_id, id, user_id, tg_id, position FROM (
  SELECT d.broadcast_id, d.id, d.user_id, u.tg_id,
         CAST(row_number() OVER (PARTITION BY d.broadcast_id ORDER BY d.id) AS INTEGER) AS position
  FROM deliveries d JOIN users u ON u.id = d.user_id
  WHERE d.status = 'queued')
WHERE position <= 100
"""

CLASSIFY_CONTENT_SQL = """
WITH m AS (SELECT DISTINCT ON (event_id) * FROM updates WHERE kind = 'message'),
p AS (SELECT *, coalesce(len(photo_ids) > 0, false) AS is_photo FROM m)
SELECT event_id, tg_id, is_photo,
       CASE WHEN is_photo THEN caption ELSE text END AS content,
       CASE WHEN is_photo THEN photo_ids[-1] END AS photo_id,
       is_photo OR coalesce((CASE WHEN is_photo THEN caption ELSE text END) <> '', false) AS valid
FROM p
"""

DELIVERY_STATUS_BREAKDOWN_SQL = """
SELECT broadcast_id, status, count(*) AS deliveries,
       count(*) / sum(count(*)) OVER (PARTITION BY broadcast_id) AS share
FROM deliveries GROUP BY broadcast_id, status
"""

UNREACHABLE_QUEUED_DELIVERIES_SQL = """
SELECT d.id, d.broadcast_id, d.user_id,
       CASE WHEN u.id IS NULL THEN 'missing' WHEN u.is_blocked THEN 'blocked'
            WHEN NOT u.is_active THEN 'inactive' END AS reason
FROM deliveries d LEFT JOIN users u ON u.id = d.user_id
WHERE d.status = 'queued'
  AND (u.id IS NULL OR u.is_blocked OR NOT u.is_active)
"""

CHURN_AFTER_CAMPAIGN_SQL = """
WITH r AS (
  SELECT DISTINCT broadcast_id, user_id, sent_at FROM deliveries
  WHERE sent_at IS NOT NULL AND user_id IS NOT NULL),
c AS (
  SELECT r.broadcast_id, r.user_id,
         bool_or(EXISTS (SELECT 1 FROM unsubscriptions s WHERE s.user_id = r.user_id
                 AND s.created_at >= r.sent_at
                 AND s.created_at <= r.sent_at + INTERVAL 24 HOUR)) AS churned
  FROM r GROUP BY r.broadcast_id, r.user_id)
SELECT broadcast_id, count(*) AS delivered_users, count(*) FILTER (WHERE churned) AS churned_users,
       count(*) FILTER (WHERE churned) / count(*) AS churn_rate
FROM c GROUP BY broadcast_id
"""

CAMPAIGN_FAN_OUT_SQL = """
WITH b AS (SELECT id AS broadcast_id FROM broadcasts WHERE status = 'sending'),
a AS (SELECT id AS user_id FROM users WHERE is_active AND NOT is_blocked),
n AS (
  SELECT b.broadcast_id, a.user_id FROM b CROSS JOIN a
  WHERE NOT EXISTS (SELECT 1 FROM deliveries d
                    WHERE d.broadcast_id = b.broadcast_id AND d.user_id = a.user_id)),
k AS (SELECT (SELECT coalesce(max(id), 0) FROM deliveries) AS top,
             (SELECT coalesce(max(id), 0) + 1 FROM users) AS stride)
SELECT k.top + n.broadcast_id * k.stride + n.user_id AS id, n.broadcast_id, n.user_id,
       'queued' AS status, CAST(0 AS INTEGER) AS attempts, CAST(NULL AS VARCHAR) AS error_code,
       CAST(NULL AS TIMESTAMPTZ) AS sent_at
FROM n, k
"""
