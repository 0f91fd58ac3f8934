"""Streams fed in several files and restarted from their checkpoints equal the batch jobs."""

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from frames import spark_rows
from audienceflow.plans import ingest


def _split(table: pa.Table, folder: str, parts: int, order: str | None = None) -> list[str]:
    os.makedirs(folder, exist_ok=True)
    if order:
        table = table.sort_by(order)
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(table.slice(lo, hi - lo), path)
        # Streams read the oldest file first; files written at once could be of the same age.
        written = os.path.getmtime(path) - parts + i
        os.utime(path, (written, written))
    return paths


def _heartbeat(table: pa.Table, folder: str, **values) -> None:
    """A far-future row that moves the watermark past every real row (made up for the test)."""
    row = table.slice(0, 1).to_pandas()
    stamp = pd.Timestamp("2030-01-01", tz="UTC")
    for col in ("ts", "ingested_at"):
        if col in row:
            row[col] = stamp
    for k, v in values.items():
        row[k] = v
    pq.write_table(pa.Table.from_pandas(row, schema=table.schema, preserve_index=False),
                   os.path.join(folder, "part-999.parquet"))


def _same(a, b):
    ra = spark_rows(a.select(*b.columns))[1]
    rb = spark_rows(b)[1]
    assert ra == rb


@pytest.fixture()
def update_files(sf0001, workdir):
    table = pq.read_table(os.path.join(sf0001, "updates.parquet"))
    src = os.path.join(workdir, "updates")
    _split(table, src, 3)
    return table, src


def _run(start, *args):
    q = start(*args)
    q.awaitTermination()


def test_ingest_stream_and_batch_agree(spark, sf0001, workdir, update_files):
    _, src = update_files
    table, bad, ck = (os.path.join(workdir, n) for n in ("clean", "bad", "ck"))
    q_clean, q_bad = ingest.stream_updates(spark, src, table, bad, ck)
    q_clean.awaitTermination()
    q_bad.awaitTermination()
    q_clean, q_bad = ingest.stream_updates(spark, src, table, bad, ck)
    q_clean.awaitTermination()
    q_bad.awaitTermination()
    _same(spark.read.parquet(table), ingest.ingest_updates_job(spark, sf0001))
    batch_table = os.path.join(workdir, "clean_batch")
    ingest.write_updates(spark.read.parquet(src), batch_table, os.path.join(workdir, "bad2"))
    _same(spark.read.parquet(batch_table), ingest.ingest_updates_job(spark, sf0001))


def test_ingest_stream_loads_files_filled_in_later(spark, sf0001, workdir):
    table = pq.read_table(os.path.join(sf0001, "updates.parquet")).sort_by("ingested_at")
    src, clean = os.path.join(workdir, "updates"), os.path.join(workdir, "clean")
    _split(table.slice(1000), src, 1)
    for _ in range(2):
        for query in ingest.stream_updates(spark, src, clean, os.path.join(workdir, "bad"), os.path.join(workdir, "ck")):
            query.awaitTermination()
        # The oldest rows, more than a month behind the newest, only come after a restart.
        pq.write_table(table.slice(0, 1000), os.path.join(src, "part-500.parquet"))
    _same(spark.read.parquet(clean), ingest.ingest_updates_job(spark, sf0001))


def test_batch_ingest_quarantines_malformed_rows_and_reruns_cleanly(spark, odd, workdir):
    from pyspark.sql import functions as F

    from audienceflow.sources.tables import read_table
    raw = read_table(spark, odd, "updates")
    bad = raw.where(~F.col("kind").isin("message", "callback") | F.col("kind").isNull()
                    | ((F.col("kind") == "callback") & F.col("data").isNull()))
    table, quarantine = os.path.join(workdir, "clean"), os.path.join(workdir, "bad")
    ingest.write_updates(raw, table, quarantine)
    ingest.write_updates(raw, table, quarantine)
    clean = spark.read.parquet(table)
    assert spark.read.parquet(quarantine).count() == bad.count() > 0
    assert clean.count() == clean.select("event_id").distinct().count()
    assert clean.join(bad.select("event_id"), "event_id", "left_semi").count() == 0
    assert any(name.startswith("event_date=") for name in os.listdir(table))
    _same(clean, ingest.ingest_updates_job(spark, odd))


def test_batch_ingest_in_several_loads_equals_one_load(spark, odd, workdir):
    from pyspark.sql import functions as F

    from audienceflow.sources.tables import read_table
    raw = read_table(spark, odd, "updates")
    once, parts = [[os.path.join(workdir, kind, name) for name in ("clean", "bad")] for kind in ("once", "parts")]
    ingest.write_updates(raw, *once)
    middle = raw.agg(F.percentile_approx("ingested_at", 0.5)).first()[0]
    early = F.coalesce(F.col("ingested_at") <= F.lit(middle), F.lit(True))
    for batch in (raw.where(~early), raw.where(early), raw.where(~early)):
        ingest.write_updates(batch, *parts)
    for one, several in zip(once, parts):
        ids = [[r[0] for r in spark.read.parquet(p).select("event_id").collect()] for p in (one, several)]
        assert set(ids[0]) == set(ids[1])
        if one == once[0]:
            assert len(ids[0]) == len(ids[1]) == len(set(ids[0]))
