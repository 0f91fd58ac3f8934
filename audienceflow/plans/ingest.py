"""Load the raw update log into a clean table partitioned by event day.

Malformed rows (an unknown kind, or a callback without data) go to a
quarantine table; every other update appears once, with ``event_date``, the
UTC date of its event time, so late arrivals land in the partition of the
day they happened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.calendar import utc_date
from ..sources.tables import SCHEMAS, read_if_present, read_table

UPDATE_COLUMNS = SCHEMAS["updates"].names


def malformed(updates: DataFrame):
    kind = F.col("kind")
    ok = kind.isin("message", "callback") & ~((kind == "callback") & F.col("data").isNull())
    return ~F.coalesce(ok, F.lit(False))


def clean_updates(updates: DataFrame) -> DataFrame:
    """Well-formed updates, one per event_id, with ``event_date``."""
    return (updates.where(~malformed(updates)).dropDuplicates(["event_id"])
            .select(*UPDATE_COLUMNS, utc_date(F.col("ts")).alias("event_date")))


def quarantined_updates(updates: DataFrame) -> DataFrame:
    return updates.where(malformed(updates)).select(*UPDATE_COLUMNS)


def ingest_updates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean update table as it would be written."""
    return clean_updates(read_table(spark, tables_dir, "updates"))


def write_updates(updates: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Batch load: add new updates to the clean table, partitioned by event_date, and the quarantine.

    Only event_ids that the tables don't hold yet are appended, so the log can
    come in any batches, late rows included, and loading a batch again adds nothing.
    Copies of a malformed row are all kept if they come in one batch.
    """
    _add_clean(updates, table_path)
    _not_yet_in(quarantine_path, quarantined_updates(updates)).write.mode("append").parquet(quarantine_path)


def _add_clean(updates: DataFrame, table_path: str) -> None:
    clean = _not_yet_in(table_path, clean_updates(updates), by_day=True)
    # Large days are split over several tasks, small ones share a file.
    clean.hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(table_path)


def _not_yet_in(path: str, rows: DataFrame, by_day: bool = False) -> DataFrame:
    """Rows whose event_id the table at ``path`` lacks; ``by_day`` reads only the days concerned."""
    existing = read_if_present(rows.sparkSession, path)
    if existing is None:
        return rows
    if by_day:
        days = [r.event_date for r in rows.select("event_date").distinct().collect()]
        existing = existing.where(F.col("event_date").isin(days)) if days else existing.limit(0)
    return rows.join(existing.select("event_id"), "event_id", "left_anti").select(*rows.columns)


def stream_updates(spark: SparkSession, source_dir: str, table_path: str, quarantine_path: str,
                   checkpoint_root: str, max_files_per_trigger: int = 1, available_now: bool = True
                   ) -> tuple[StreamingQuery, StreamingQuery]:
    """Continuous load from a folder of update files, in file (arrival) order.

    Two queries share the source: one adds each micro-batch's new updates to the clean table, the
    other takes malformed rows to the quarantine. An update is new if the table doesn't hold its
    event_id yet, so a batch that runs again adds nothing, and files may be filled in at any later
    time, however old their rows are.
    """
    source = (spark.readStream.schema(SCHEMAS["updates"])
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    q_clean = (source.writeStream.foreachBatch(lambda batch, _: _add_clean(batch, table_path))
               .option("checkpointLocation", f"{checkpoint_root}/clean")
               .trigger(**trigger).start())
    q_bad = (source.where(malformed(source)).writeStream.format("parquet")
             .option("path", quarantine_path)
             .option("checkpointLocation", f"{checkpoint_root}/quarantine")
             .trigger(**trigger).start())
    return q_clean, q_bad


INGEST_UPDATES_SQL = """
SELECT DISTINCT ON (event_id) event_id, ts, ingested_at, chat_id, tg_id, username, first_name, lang,
       kind, message_id, text, caption, photo_ids, data, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM updates
WHERE kind IN ('message', 'callback') AND NOT (kind = 'callback' AND data IS NULL)
"""
