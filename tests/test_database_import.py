"""Casting rows as a SQLite export stores them (0/1 flags, text timestamps in two forms)."""

import datetime as dt

from audienceflow.sources.database import normalise_imported


def test_text_timestamps_and_integer_flags(spark):
    rows = [(1, 10, "a", 1, 0, "2025-03-01T12:00:00.500000", "2025-03-01 12:00:00"),
            (2, 20, None, 0, 1, "2025-03-02 08:30:00", None)]
    df = spark.createDataFrame(
        rows, "id long, tg_id long, username string, is_active int, is_blocked int, "
              "created_at string, updated_at string")
    out = {r.id: r for r in normalise_imported(df, "users").collect()}
    assert out[1].is_active is True and out[1].is_blocked is False
    assert out[2].is_active is False and out[2].is_blocked is True
    assert out[1].created_at == dt.datetime(2025, 3, 1, 12, 0, 0, 500000)
    assert out[2].created_at == dt.datetime(2025, 3, 2, 8, 30)
    assert out[1].updated_at == dt.datetime(2025, 3, 1, 12, 0)
    assert out[2].lang is None and out[2].updated_at is None
    # Both text forms now compare as instants, not as text.
    assert out[1].created_at > out[1].updated_at
