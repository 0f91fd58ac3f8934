"""The bot's conversation on the live feed: granted city choices, saved as they become certain.

An admin's cache reset changes the state of every user, so an update can only be judged once all
earlier resets are known. The jobs here therefore go through the feed hour by hour. What arrives is
added to a log, split by hour. An hour is replayed when the feed's clock says that no update of it can
arrive any more except a late one, which counts as if it never came. The replay is that of
the batch job (``plans.conversation``). It goes on from the states in which the last one left its users.

Everything that a micro-batch changes becomes visible in one version of the table store, with the
batch's number. A batch that runs again after a failure finds its number there, or repeats its work
from the same start.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from .. import config
from ..operators.cities import lookups
from ..operators.stateful import cache_resets
from ..plans.conversation import conversation, granted_selections
from ..plans.publish import with_city_choices
from ..session import checkpoint_dir, ensure_utc, shared_path
from ..sources.tables import SCHEMAS, read_table
from ..sources.versioned import TableStore

HOUR_US = 3_600_000_000
#: Updates and membership checks in one row type; checks have no ``kind``.
FEED = T.StructType([*SCHEMAS["updates"].fields, T.StructField("status", T.StringType())])
PROGRESS = "batch long, clock_us long, hour long, resets long"
CHOICES = "event_id long, tg_id long, user_id long, city_code string, city_name_uk string, selected_at timestamp"
# The tables in which the stream keeps its own state, next to the bot's.
OWN = {"live_progress": PROGRESS, "live_states": "tg_id long, begin string",
       "live_checks": "event_id long, tg_id long, ts timestamp, status string"}


@dataclass
class LiveConversation:
    """Handles the micro-batches of the feed.

    ``store`` holds the bot's tables users, user_city_history, cities and city_aliases. ``folder`` gets
    the log of what arrived and the granted choices.
    """

    store: TableStore
    folder: str
    allowed_hours: float = 48.0
    admin_tg_id: int = config.ADMIN_TG_ID

    def choices(self) -> DataFrame:
        """All choices granted so far, each once."""
        spark = self.store.spark
        if "live_progress" not in self.store.tables():
            return spark.createDataFrame([], CHOICES)
        done = self.store.read("live_progress").select(F.col("batch").alias("_last"))  # one row
        rows = spark.read.schema(f"{CHOICES}, batch long").parquet(f"{self.folder}/choices")
        return rows.join(F.broadcast(done), F.col("batch") <= F.col("_last")).drop("batch", "_last")

    def _own(self, name: str) -> DataFrame:
        if name in self.store.tables():
            return self.store.read(name)
        return self.store.spark.createDataFrame([], OWN[name])

    def __call__(self, batch: DataFrame, number: int) -> None:
        last = self._own("live_progress").first()
        if last and number <= last.batch:
            return
        clock_us = self._log(batch, number)
        clock_us = max(clock_us, last.clock_us if last else clock_us)
        hour = (clock_us - int(self.allowed_hours * HOUR_US)) // HOUR_US
        begun, resets = (last.hour, last.resets) if last else (None, 0)
        changed = {}
        if begun is None or hour > begun:
            changed, resets = self._replay(number, begun, hour, resets)
        progress = self.store.spark.createDataFrame([(number, clock_us, hour, resets)], PROGRESS)
        self.store.publish(changed | {"live_progress": progress}, carry=self.store.tables())

    def _log(self, batch: DataFrame, number: int) -> int:
        """Add a batch to the log; returns the latest arrival time in it."""
        seen = Observation()
        arrived = F.coalesce("ingested_at", "ts")
        late = F.unix_micros(arrived) - F.unix_micros("ts") > int(self.allowed_hours * HOUR_US)
        (batch.observe(seen, F.max(F.unix_micros(arrived)).alias("clock_us"))
         .where(F.col("event_id").isNotNull() & ~late)
         .withColumn("hour", F.floor(F.unix_micros("ts") / HOUR_US))
         # Each task then has a stretch of time, not a file for every hour.
         .repartitionByRange("ts")
         .write.mode("overwrite").partitionBy("hour").parquet(f"{self.folder}/log/batch={number}"))
        return seen.get["clock_us"] or 0

    def _replay(self, number: int, begun: int | None, hour: int, resets: int) -> tuple[dict[str, DataFrame], int]:
        """Replay the hours from ``begun`` up to ``hour``, and write the choices granted in them."""
        spark, store = self.store.spark, self.store
        log = spark.read.schema(T.StructType([*FEED.fields, T.StructField("batch", T.LongType()),
                                              T.StructField("hour", T.LongType())])).parquet(f"{self.folder}/log")
        due = log.where((F.col("hour") < hour) & (F.lit(begun is None) | (F.col("hour") >= F.lit(begun)))
                        & (F.col("batch") <= number))
        updates = due.where(F.col("kind").isNotNull()).select(SCHEMAS["updates"].names)
        checks = (due.where(F.col("kind").isNull()).select("event_id", "tg_id", "ts", "status")
                  .dropDuplicates(["event_id"]).unionByName(self._own("live_checks")))
        users, states = store.read("users"), self._own("live_states")
        exact, index = lookups(store.read("city_aliases"), store.read("cities"), 1)
        replayed = conversation(updates, users, checks, exact, index, self.admin_tg_id,
                                begins=states, resets_before=resets).checkpoint()
        granted = granted_selections(replayed)
        (granted.join(users.select("tg_id", F.col("id").alias("user_id")), "tg_id")
         .select("event_id", "tg_id", "user_id", "city_code", "city_name_uk", F.col("ts").alias("selected_at"))
         .write.mode("overwrite").parquet(f"{self.folder}/choices/batch={number}"))

        order = F.struct("ts", "event_id")
        ended = replayed.where(F.col("end").isNotNull()).groupBy("tg_id").agg(F.max_by("end", order).alias("begin"))
        latest = checks.groupBy("tg_id").agg(F.max_by(F.struct("event_id", "ts", "status"), order).alias("c"))
        own = {"live_states": states.join(ended, "tg_id", "left_anti").unionByName(ended),
               "live_checks": latest.select("c.event_id", "tg_id", "c.ts", "c.status")}
        new_resets = cache_resets(updates, self.admin_tg_id).count()
        return with_city_choices(store, granted) | own, resets + new_resets


def start_city_choices(live: LiveConversation, feed_path: str, checkpoint: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Follow the feed and save granted choices.

    ``feed_path`` matches the folders of updates, membership checks and heartbeats, so that their files
    are read in the order in which they arrived.
    """
    checkpoint_dir(live.store.spark)
    reader = live.store.spark.readStream.schema(FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 minutes"}
    return (reader.parquet(feed_path).writeStream.foreachBatch(live).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def live_city_choices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City choices granted on the update log, read as a stream with membership checks and the feed's clock.

    The new users and history tables are published in a store of their own; the given ones stay as they are.
    """
    ensure_utc(spark)
    folder = shared_path(spark, "city-choices")
    store = TableStore(spark, f"{folder}/tables")
    store.publish({name: read_table(spark, tables_dir, name)
                   for name in ("users", "user_city_history", "cities", "city_aliases")})
    live = LiveConversation(store, folder)
    start_city_choices(live, f"{tables_dir.rstrip('/')}/{{updates,membership_checks,feed_heartbeats}}.parquet",
                       f"{folder}/checkpoint").awaitTermination()
    return live.choices()
