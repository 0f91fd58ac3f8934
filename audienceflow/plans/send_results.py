"""Apply the sender's results to deliveries, users and unsubscriptions.

The three tables change together: a forbidden send both fails its delivery
and blocks its user, and the block is logged. ``apply_send_results``
computes all three new tables from the old ones and the results;
``publish_send_results`` writes them as one version of a ``TableStore``
and records which results it applied, so a rerun skips them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.campaigns import DELIVERY_COLUMNS
from ..operators.updates import distinct_updates
from ..operators.users import apply_blocks, unsubscription_rows
from ..sources.tables import read_table
from ..sources.versioned import TableStore


@dataclass
class SendResultTables:
    deliveries: DataFrame
    users: DataFrame
    unsubscriptions: DataFrame
    applied: DataFrame  # event_id of every result applied


def apply_send_results(deliveries: DataFrame, users: DataFrame, unsubscriptions: DataFrame,
                       results: DataFrame) -> SendResultTables:
    """New deliveries, users and unsubscriptions after the results.

    Per delivery, results in (ts, event_id) order: the last sets status and
    error_code (a null error_code too), attempts grows by the number of
    results, sent_at becomes the last 'sent' result's time or stays. A
    forbidden result blocks its user (latest such result sets updated_at)
    and adds one unsubscription row. Results of unknown deliveries are
    ignored. Results are aggregated per delivery before the join, so the
    join sees one row per delivery whatever the number of retries.
    """
    known = (distinct_updates(results)
             .join(deliveries.select(F.col("id").alias("delivery_id")), "delivery_id", "left_semi"))
    o = F.struct("ts", "event_id")
    per_delivery = known.groupBy("delivery_id").agg(
        F.max_by(F.struct("status", "error_code"), o).alias("_last"),
        F.count("*").alias("_n"),
        F.max(F.when(F.col("status") == "sent", o)).alias("_sent"))
    joined = deliveries.join(per_delivery, deliveries.id == per_delivery.delivery_id, "left")
    hit = F.col("_n").isNotNull()
    new_deliveries = joined.select(
        "id", "broadcast_id", "user_id",
        F.when(hit, F.col("_last.status")).otherwise(F.col("status")).alias("status"),
        (F.col("attempts") + F.coalesce("_n", F.lit(0))).cast("int").alias("attempts"),
        F.when(hit, F.col("_last.error_code")).otherwise(F.col("error_code")).alias("error_code"),
        F.coalesce(F.col("_sent.ts"), F.col("sent_at")).alias("sent_at"))

    blocks = (known.where(F.col("error_code") == "forbidden")
              .select("event_id", "tg_id", "ts", F.lit(True).alias("is_blocked"),
                      F.lit("blocked").alias("reason")))
    new_users = apply_blocks(users, blocks)
    new_unsubs = unsubscriptions.unionByName(unsubscription_rows(users, blocks))
    return SendResultTables(new_deliveries.select(*DELIVERY_COLUMNS), new_users, new_unsubs,
                            known.select("event_id"))


def apply_send_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole new deliveries table after every send result."""
    return apply_send_results(read_table(spark, tables_dir, "deliveries"),
                              read_table(spark, tables_dir, "users"),
                              read_table(spark, tables_dir, "unsubscriptions"),
                              read_table(spark, tables_dir, "send_results")).deliveries


def publish_send_results(store: TableStore, results: DataFrame) -> int:
    """Apply new results to the store's current tables and publish one version.

    Results already recorded as applied are skipped, so rerunning with the
    same or overlapping input changes nothing twice.
    """
    applied = store.read("applied_send_results")
    fresh = results.join(applied, "event_id", "left_anti")
    out = apply_send_results(store.read("deliveries"), store.read("users"),
                             store.read("unsubscriptions"), fresh)
    return store.publish({
        "deliveries": out.deliveries,
        "users": out.users,
        "unsubscriptions": out.unsubscriptions,
        "applied_send_results": applied.unionByName(out.applied),
    }, carry=store.tables())


def seed_store(store: TableStore, tables: dict[str, DataFrame]) -> int:
    """Publish the first version of a store, with an empty applied-results list."""
    empty = store.spark.createDataFrame([], "event_id long")
    return store.publish({**tables, "applied_send_results": empty})


APPLY_SEND_RESULTS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (event_id) * FROM send_results
  WHERE delivery_id IN (SELECT id FROM deliveries)),
a AS (
  SELECT delivery_id, count(*) AS n,
         arg_max_null(status, (epoch_us(ts), event_id)) AS last_status,
         arg_max_null(error_code, (epoch_us(ts), event_id)) AS last_error,
         max(CASE WHEN status = 'sent' THEN ts END) AS last_sent
  FROM r GROUP BY delivery_id)
SELECT d.id, d.broadcast_id, d.user_id,
       CASE WHEN a.n IS NULL THEN d.status ELSE a.last_status END AS status,
       CAST(d.attempts + coalesce(a.n, 0) AS INTEGER) AS attempts,
       CASE WHEN a.n IS NULL THEN d.error_code ELSE a.last_error END AS error_code,
       coalesce(a.last_sent, d.sent_at) AS sent_at
FROM deliveries d LEFT JOIN a ON a.delivery_id = d.id
"""
