"""City choices followed on the live feed equal those of the batch replay, also after a restart."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from frames import spark_rows
from pyspark.sql import functions as F

from audienceflow import config
from audienceflow.sources.tables import read_table
from audienceflow.sources.versioned import TableStore
from audienceflow.streaming import conversation as live


def test_log_has_few_files_however_many_tasks_write_it(spark, sf0001, workdir):
    updates = read_table(spark, sf0001, "updates").where("ts < '2025-03-05'")
    batch = (updates.withColumn("status", F.lit(None).cast("string")).crossJoin(spark.range(50)).drop("id")
             .repartition(12))
    live.LiveConversation(TableStore(spark, os.path.join(workdir, "tables")), workdir)._log(batch, 0)
    log = spark.read.parquet(os.path.join(workdir, "log"))
    hours = log.select("hour").distinct().count()
    assert 2 < hours <= len(log.inputFiles()) <= hours + 12
