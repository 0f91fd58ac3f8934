"""The per-user rules against plain-Python statements of them, and hand-worked cases."""

import datetime as dt
import random

import duckdb
import pytest
import reference_rules as ref
from pyspark.sql import functions as F

from audienceflow.functions.text import HELP_BUTTON
from audienceflow.operators import stateful

BASE = dt.datetime(2025, 3, 1, 12, 0, 0)
US = 1_000_000


def _ts(seconds):
    return BASE + dt.timedelta(seconds=seconds)


def _rows(spark, seconds, key=1):
    data = [(i + 1, key, _ts(s)) for i, s in enumerate(seconds)]
    return spark.createDataFrame(data, "event_id long, tg_id long, ts timestamp")


def _verdicts(df, col):
    return [r[col] for r in df.orderBy("ts", "event_id").collect()]


def test_rate_limit_cooldown_counts_only_accepted(spark):
    out = stateful.rate_limit(_rows(spark, [0, 1.5, 3]))
    assert _verdicts(out, "verdict") == ["accepted", "cooldown", "accepted"]


def test_rate_limit_default_constants_never_ban(spark):
    out = stateful.rate_limit(_rows(spark, [0, 2, 4, 6, 8, 10, 12]))
    assert _verdicts(out, "verdict") == ["accepted"] * 7


def test_rate_limit_ban_with_short_cooldown(spark):
    out = stateful.rate_limit(_rows(spark, [0, 1, 2, 3, 4, 5, 100]), cooldown_s=1.0)
    assert _verdicts(out, "verdict") == ["accepted"] * 5 + ["spam", "banned"]


def test_rate_limit_ban_crosses_quiet_gaps(spark):
    # The ban falls in one burst and must hold after an hour of silence.
    seconds = [0, 1, 2, 3, 4, 5, 3600, 7200, 7201]
    out = stateful.rate_limit(_rows(spark, seconds), cooldown_s=1.0)
    assert _verdicts(out, "verdict") == ["accepted"] * 5 + ["spam"] + ["banned"] * 3


def test_rate_limit_hot_key_matches_plain_rule(spark):
    rnd = random.Random(7)
    rows, t = [], 0.0
    for i in range(6000):
        t += rnd.choice([0.0, 0.3, 0.9, 1.0, 2.0, 4.0, 11.0, 900.0])
        rows.append((i + 1, 5 if i % 3 else 6, _ts(t)))
    df = spark.createDataFrame(rows, "event_id long, tg_id long, ts timestamp")
    plain = [(k, int(round((ts - BASE).total_seconds() * US)), e) for e, k, ts in rows]
    for cooldown in (2.0, 1.0, 0.5):
        expected = ref.rate_limit(plain, cooldown * US, 10 * US, 5)
        got = {r.event_id: r.verdict
               for r in stateful.rate_limit(df, cooldown_s=cooldown).collect()}
        assert got == expected


def test_debounce_examples(spark):
    out = stateful.debounce(_rows(spark, [0, 3, 5]))
    assert _verdicts(out, "kept") == [True, False, True]


def test_debounce_dropped_press_does_not_move_reference(spark):
    out = stateful.debounce(_rows(spark, [0, 4, 8, 9, 10]))
    assert _verdicts(out, "kept") == [True, False, True, False, False]


def _checks(spark, items):
    data = [(i + 1, 1, _ts(s), status) for i, (s, status) in enumerate(items)]
    return spark.createDataFrame(data, "event_id long, tg_id long, ts timestamp, status string")


def test_membership_cache_reuses_false_until_ttl(spark):
    out = stateful.cached_membership(_checks(spark, [(0, "left"), (299, "member"), (300, "member")]))
    rows = [(r.subscribed, r.source) for r in out.orderBy("ts").collect()]
    assert rows == [(False, "fetch"), (False, "cache"), (True, "fetch")]


def test_membership_cache_errors_are_not_cached(spark):
    out = stateful.cached_membership(_checks(spark, [(0, None), (1, "member")]))
    rows = [(r.subscribed, r.source) for r in out.orderBy("ts").collect()]
    assert rows == [(False, "error"), (True, "fetch")]


def _edits(spark, items):
    data = [(i + 1, _ts(i), 10, 1, text, ok) for i, (text, ok) in enumerate(items)]
    return spark.createDataFrame(
        data, "event_id long, ts timestamp, chat_id long, message_id long, text string, "
              "succeeded boolean")


@pytest.mark.parametrize("items, expected", [
    ([("A", True), ("A", True), ("B", True), ("A", True)],
     ["attempted", "suppressed", "attempted", "attempted"]),
    ([("A", False), ("A", True)], ["attempted", "attempted"]),
    ([("A", True), ("B", True), ("A", True)], ["attempted"] * 3),
    ([("A", True), ("A ", True)], ["attempted", "attempted"]),
])
def test_suppress_repeats_examples(spark, items, expected):
    out = stateful.suppress_repeats(_edits(spark, items))
    assert [r.action for r in out.orderBy("event_id").collect()] == expected


def _con(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rule_jobs_match_plain_rules(spark, scale):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    con = _con(folder)
    up = con.execute(
        f"SELECT DISTINCT ON (event_id) event_id, tg_id, epoch_us(ts) AS t, kind, text, data "
        f"FROM '{folder}/updates.parquet'").fetchall()

    def throttled(kind, text):
        return kind == "message" and (text is None or not text.startswith("/") or text == "/start"
                                      or text.startswith("/start "))

    thr = [(tg, t, e) for e, tg, t, kind, text, _ in up if throttled(kind, text)]
    for cooldown in (2.0, 1.0):
        expected = ref.rate_limit(thr, cooldown * US, 10 * US, 5)
        got = {r.event_id: r.verdict
               for r in stateful.rate_limit_job(spark, folder, cooldown_s=cooldown).collect()}
        assert got == expected

    accepted = ref.rate_limit(thr, 2 * US, 10 * US, 5)
    helps = [(tg, t, e) for e, tg, t, kind, text, _ in up
             if kind == "message" and text == HELP_BUTTON and accepted.get(e) == "accepted"]
    got = {r.event_id: r.kept for r in stateful.debounce_job(spark, folder).collect()}
    assert got == ref.debounce(helps, 5 * US)

    checks = con.execute(f"SELECT tg_id, epoch_us(ts), event_id, status "
                         f"FROM '{folder}/membership_checks.parquet'").fetchall()
    got = {r.event_id: (r.subscribed, r.source)
           for r in stateful.cached_membership_job(spark, folder).collect()}
    assert got == ref.membership_cache(checks, 300 * US)

    edits = con.execute(f"SELECT (chat_id, message_id), epoch_us(ts), event_id, text, succeeded "
                        f"FROM '{folder}/message_edits.parquet'").fetchall()
    edits = [(tuple(k.values()) if isinstance(k, dict) else k, t, e, x, ok)
             for k, t, e, x, ok in edits]
    got = {r.event_id: r.action for r in stateful.suppress_repeats_job(spark, folder).collect()}
    assert got == ref.suppress_repeats(edits)


def test_reset_epochs_restart_the_rule(spark, sf001):
    import bisect
    con = _con(sf001)
    up = con.execute(
        f"SELECT DISTINCT ON (event_id) event_id, tg_id, epoch_us(ts), kind, text, data "
        f"FROM '{sf001}/updates.parquet'").fetchall()
    resets = sorted((t, e) for e, tg, t, kind, _, data in up
                    if kind == "callback" and data == "admin_clear_cache" and tg == 6999999000)
    epochs = {e: bisect.bisect_left(resets, (t, e)) for e, _, t, *_ in up}
    got = {r.event_id: r.epoch for r in stateful.reset_epochs_job(spark, sf001).collect()}
    assert got == epochs
    thr = [((tg, epochs[e]), t, e) for e, tg, t, kind, text, _ in up
           if kind == "message" and (text is None or not text.startswith("/") or text == "/start"
                                     or text.startswith("/start "))]
    expected = ref.rate_limit(thr, 2 * US, 10 * US, 5)
    got = {r.event_id: r.verdict
           for r in stateful.rate_limit_with_resets_job(spark, sf001).collect()}
    assert got == expected


def test_rate_limit_summary_laws(spark, sf001):
    summary = stateful.rate_limit_summary_job(spark, sf001)
    bad = summary.where((F.col("spam") > 1)
                        | ((F.col("spam") == 1) != F.col("banned_at").isNotNull()))
    assert bad.count() == 0
    assert summary.agg(F.sum("spam")).first()[0] >= 1
