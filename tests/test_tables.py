"""City lookups, user upserts and campaign tables on small hand-made rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from audienceflow.operators import campaigns, cities, reports, users
from audienceflow.plans import send_results
from audienceflow.sources.tables import SCHEMAS, conform_table, read_table
from audienceflow.sources.versioned import TableStore

T0 = dt.datetime(2025, 3, 1)


def _cities(spark, rows):
    return spark.createDataFrame(
        [(c, n, u, a, T0, T0) for c, n, u, a in rows], SCHEMAS["cities"])


def _aliases(spark, rows):
    return spark.createDataFrame([(i + 1, c, a) for i, (c, a) in enumerate(rows)],
                                 SCHEMAS["city_aliases"])


def _texts(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "text string")


def _lookups(spark, city_rows, alias_rows, k=5):
    dim = cities.alias_dimension(_aliases(spark, alias_rows), _cities(spark, city_rows))
    return cities.exact_lookup(dim), cities.prefix_index(dim, k)


def test_exact_match_strips_unicode_space_and_case(spark):
    exact, _ = _lookups(spark, [("kyiv", "Київ", "https://t.me/k", True)],
                        [("kyiv", "Київ"), ("kyiv", "kyiv ")])
    texts = ["\tКИЇВ ", " київ\n", "​Київ", "kyiv", "kyiv "]
    got = {r.text: r.code for r in cities.match_alias(_texts(spark, texts), exact).collect()}
    # A zero-width space is not white space; an alias keeps its trailing space.
    assert got == {"\tКИЇВ ": "kyiv", " київ\n": "kyiv", "​Київ": None,
                   "kyiv": None, "kyiv ": None}


def test_exact_match_lowest_code_and_active_only(spark):
    exact, _ = _lookups(spark, [("b", "B", "u", True), ("a", "A", "u", True),
                                ("c", "C", "u", False)],
                        [("b", "Spot"), ("a", "spot"), ("c", "gone"), (None, "nowhere")])
    got = {r.text: r.code for r in
           cities.match_alias(_texts(spark, ["spot", "gone", "nowhere"]), exact).collect()}
    assert got == {"spot": "a", "gone": None, "nowhere": None}


def test_prefix_shortest_first_repeats_city_and_literal_wildcards(spark):
    _, index = _lookups(spark, [("kyiv", "Київ", "u", True), ("kh", "Харків", "u", True)],
                        [("kyiv", "kyiv city"), ("kyiv", "kyiv"), ("kh", "kharkiv")])
    out = cities.match_prefix(_texts(spark, ["ky", "k_", "", "K"]), index).collect()
    by_text = {}
    for r in sorted(out, key=lambda r: (r.text, r.rank)):
        by_text.setdefault(r.text, []).append((r.rank, r.alias, r.code))
    assert by_text["ky"] == [(1, "kyiv", "kyiv"), (2, "kyiv city", "kyiv")]
    assert "k_" not in by_text
    assert [a for _, a, _ in by_text[""]] == ["kyiv", "kharkiv", "kyiv city"]
    assert by_text["K"] == by_text[""]


def test_resolve_prefers_exact_without_channel(spark):
    exact, index = _lookups(spark, [("a", "A", None, True), ("b", "B", "https://b", True)],
                            [("a", "lviv"), ("b", "lviv city")], k=1)
    rows = cities.resolve(_texts(spark, ["Lviv", "lviv c", "x"]), exact, index).collect()
    got = {r.text: (r.code, r.match_type) for r in rows}
    assert got == {"Lviv": ("a", "exact"), "lviv c": ("b", "prefix"), "x": (None, "none")}


def test_available_cities_keeps_space_url(spark):
    df = _cities(spark, [("a", "A", None, True), ("b", "B", "", True), ("c", "C", " ", True),
                         ("d", "D", "u", False)])
    assert [r.code for r in cities.available_cities(df).collect()] == ["c"]


def test_seed_cities_is_idempotent(spark):
    c = _cities(spark, [("a", "A", "u", True), ("b", "B", "u", True)])
    a = _aliases(spark, [("a", "a"), ("b", "B"), (None, "x")])
    once = cities.seed_cities(c, a)
    twice = cities.seed_cities(c, once)
    assert sorted(once.collect()) == sorted(twice.collect())
    pairs = [(r.city_code, r.alias) for r in once.collect()]
    assert sorted(pairs, key=str) == sorted([("a", "a"), ("b", "B"), (None, "x"), ("b", "b")],
                                            key=str)
    assert once.select("id").distinct().count() == 4


def _users(spark, rows):
    return spark.createDataFrame(
        [(i, tg, un, fn, "uk", None, act, blk, T0, T0, None, utm)
         for i, tg, un, fn, act, blk, utm in rows], SCHEMAS["users"])


def _events(spark, rows):
    return spark.createDataFrame(
        [(e, tg, T0 + dt.timedelta(seconds=s), un, fn) for e, tg, s, un, fn in rows],
        "event_id long, tg_id long, ts timestamp, username string, first_name string")


def test_upsert_overwrites_names_with_nulls_and_keeps_flags(spark):
    u = _users(spark, [(1, 100, "old", "Old", False, True, "ad")])
    ev = _events(spark, [(500, 100, 10, "new", None), (501, 200, 5, "a", "A"),
                         (502, 200, 6, None, "B")])
    got = {r.tg_id: r for r in users.upsert_profiles(u, ev).collect()}
    old, new = got[100], got[200]
    assert (old.username, old.first_name, old.is_blocked, old.is_active, old.utm_source) == \
        ("new", None, True, False, "ad")
    assert (new.id, new.username, new.first_name, new.lang, new.is_active) == (501, None, "B", "uk", True)
    assert new.created_at == T0 + dt.timedelta(seconds=5)
    assert new.updated_at == new.last_seen_at == T0 + dt.timedelta(seconds=6)


def test_upsert_one_batch_equals_two(spark, sf001):
    u = read_table(spark, sf001, "users")
    from audienceflow.operators.updates import start_events
    ev = start_events(read_table(spark, sf001, "updates"))
    cut = F.lit(dt.datetime(2025, 4, 15))
    one = users.upsert_profiles(u, ev)
    two = users.upsert_profiles(users.upsert_profiles(u, ev.where(F.col("ts") < cut)),
                                ev.where(F.col("ts") >= cut))
    assert sorted(one.collect()) == sorted(two.collect())


def test_apply_blocks_block_block_unblock(spark):
    u = _users(spark, [(1, 100, "a", "A", True, False, None)])
    blocks = spark.createDataFrame(
        [(1, 100, T0, True, "blocked"), (2, 100, T0 + dt.timedelta(1), True, "blocked"),
         (3, 100, T0 + dt.timedelta(2), False, None), (4, 999, T0, True, "blocked")],
        "event_id long, tg_id long, ts timestamp, is_blocked boolean, reason string")
    row = users.apply_blocks(u, blocks).first()
    assert (row.is_active, row.is_blocked) == (True, False)
    assert users.unsubscription_rows(u, blocks).count() == 2


def test_conform_table_fills_defaults_but_keeps_nulls(spark):
    changes = spark.createDataFrame([(7, 70, None)], "id long, tg_id long, lang string")
    row = conform_table(changes, "users", F.lit(T0)).first()
    assert (row.lang, row.is_active, row.is_blocked, row.created_at) == (None, True, False, T0)
    assert conform_table(changes, "users").columns == SCHEMAS["users"].names


def _deliveries(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["deliveries"])


def _results(spark, rows):
    return spark.createDataFrame(
        [(e, T0 + dt.timedelta(seconds=s), d, b, tg, st, err) for e, s, d, b, tg, st, err in rows],
        SCHEMAS["send_results"])


def test_delivery_results_last_wins_and_attempts_add(spark):
    d = _deliveries(spark, [(10, 1, 1, "queued", 0, None, None)])
    u = _users(spark, [(1, 100, "a", "A", True, False, None)])
    unsubs = spark.createDataFrame([], SCHEMAS["unsubscriptions"])
    r = _results(spark, [(1, 1, 10, 1, 100, "failed", "x"), (2, 2, 10, 1, 100, "sent", None),
                         (3, 3, 10, 1, 100, "failed", None), (3, 3, 10, 1, 100, "failed", None),
                         (4, 4, 99, 1, 100, "failed", "forbidden")])
    out = send_results.apply_send_results(d, u, unsubs, r)
    row = out.deliveries.first()
    assert (row.status, row.attempts, row.error_code, row.sent_at) == \
        ("failed", 3, None, T0 + dt.timedelta(seconds=2))
    assert out.unsubscriptions.count() == 0
    assert out.users.first().is_blocked is False


def test_send_results_split_in_time_equal_one_batch(spark, sf001):
    tables = [read_table(spark, sf001, n) for n in ("deliveries", "users", "unsubscriptions")]
    results = read_table(spark, sf001, "send_results")
    cut = F.lit(dt.datetime(2025, 4, 20))
    one = send_results.apply_send_results(*tables, results)
    first = send_results.apply_send_results(*tables, results.where(F.col("ts") < cut))
    two = send_results.apply_send_results(first.deliveries, first.users, first.unsubscriptions,
                                          results.where(F.col("ts") >= cut))
    for a, b in ((one.deliveries, two.deliveries), (one.users, two.users),
                 (one.unsubscriptions, two.unsubscriptions)):
        assert sorted(a.collect()) == sorted(b.collect())


def test_publish_send_results_skips_applied(spark, sf0001, workdir):
    store = TableStore(spark, os.path.join(workdir, "store"))
    send_results.seed_store(store, {n: read_table(spark, sf0001, n)
                                    for n in ("deliveries", "users", "unsubscriptions")})
    results = read_table(spark, sf0001, "send_results")
    v1 = send_results.publish_send_results(store, results)
    snapshot = sorted(store.read("deliveries").collect())
    v2 = send_results.publish_send_results(store, results)
    assert (v1, v2) == (1, 2)
    assert sorted(store.read("deliveries").collect()) == snapshot
    assert store.read("unsubscriptions").count() == store.read("unsubscriptions", 1).count()


def test_fan_out_is_idempotent(spark, sf001):
    b = read_table(spark, sf001, "broadcasts")
    u = read_table(spark, sf001, "users")
    d = read_table(spark, sf001, "deliveries")
    new = campaigns.campaign_fan_out(b, u, d)
    assert new.count() > 0
    assert new.select("id").distinct().count() == new.count()
    assert new.join(d.select("id"), "id", "left_semi").count() == 0
    again = campaigns.campaign_fan_out(b, u, d.unionByName(new))
    assert again.count() == 0


def test_success_rate_is_unrounded(spark):
    rows = [(i, i, 1, 7, 100 + i, "sent" if i == 0 else "failed", None) for i in range(16)]
    out = campaigns.summarize_sends(_results(spark, rows)).first()
    assert out.success_rate == pytest.approx(6.25)
    assert (out.sent, out.failed, out.blocked, out.total) == (1, 15, 0, 16)


def test_progress_every_tenth(spark):
    rows = [(i, i, 1, 7, 100 + i, "sent", None) for i in range(25)]
    out = campaigns.send_progress(_results(spark, rows)).orderBy("n").collect()
    assert [(r.n, r.sent, r.total) for r in out] == [(10, 10, 25), (20, 20, 25)]


def test_top_cities_counts_rows_and_cutoff(spark):
    h = spark.createDataFrame(
        [(1, 1, "a", "A", dt.datetime(2025, 5, 2)), (2, 1, "a", "A", dt.datetime(2025, 5, 3)),
         (3, 1, "a", "A", dt.datetime(2025, 5, 4)), (4, 2, "b", "B", dt.datetime(2025, 4, 1)),
         (5, 2, "b", "B", dt.datetime(2025, 7, 1))], SCHEMAS["user_city_history"])
    out = reports.top_cities(h, "2025-06-01 00:00:00").collect()
    assert [(r.rank, r.city_name_uk, r.selections) for r in out] == [(1, "A", 3), (2, "B", 1)]
