"""The raw update log: deduplication and the row subsets other jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import HELP_BUTTON, is_city_request, is_start_command, is_throttled_message


def distinct_updates(updates: DataFrame) -> DataFrame:
    """One row per event_id.

    Rows that share an event_id are copies of one update, so any copy will
    do. The first copy per event_id is kept with ``row_number() == 1``, which
    Spark limits per partition before the shuffle; the shuffle is on
    event_id, which spreads evenly whatever the users. Unlike an aggregate
    of ``first`` values it needs no per-column buffers for long texts.
    """
    first = Window.partitionBy("event_id").orderBy("event_id")
    return (updates.withColumn("_copy", F.row_number().over(first))
            .where(F.col("_copy") == 1).drop("_copy"))


def throttled_messages(updates: DataFrame) -> DataFrame:
    """Messages the anti-spam rule judges: (event_id, tg_id, ts)."""
    rows = updates.where(is_throttled_message(F.col("kind"), F.col("text")))
    return distinct_updates(rows.select("event_id", "tg_id", "ts"))


def city_requests(updates: DataFrame) -> DataFrame:
    """Free-typed messages that the bot treats as city names."""
    rows = updates.where(is_city_request(F.col("kind"), F.col("text")))
    return distinct_updates(rows.select("event_id", "tg_id", "ts", "text"))


def start_events(updates: DataFrame) -> DataFrame:
    """``/start`` messages with the sender's profile at that moment."""
    rows = updates.where((F.col("kind") == "message") & is_start_command(F.col("text")))
    return distinct_updates(rows.select("event_id", "tg_id", "ts", "username", "first_name"))


def help_presses(updates: DataFrame) -> DataFrame:
    rows = updates.where((F.col("kind") == "message") & (F.col("text") == HELP_BUTTON))
    return distinct_updates(rows.select("event_id", "tg_id", "ts"))


def typed_texts(updates: DataFrame) -> DataFrame:
    """Distinct non-null texts of messages: the inputs of the city lookups."""
    return (updates.where((F.col("kind") == "message") & F.col("text").isNotNull())
            .select("text").distinct())
