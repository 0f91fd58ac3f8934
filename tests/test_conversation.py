"""Routing and conversation state on hand-made update logs (all rows made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from audienceflow.functions import folds
from audienceflow.functions.text import CHOOSE_CITY_BUTTON, HELP_BUTTON
from audienceflow.operators import cities
from audienceflow.plans import conversation as cv
from audienceflow.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 3, 1, 12)
ADMIN = 900


def _updates(spark, rows):
    data = []
    for i, (sec, tg, kind, payload) in enumerate(rows):
        text = payload if kind == "message" else None
        data_ = payload if kind == "callback" else None
        data.append((i + 1, T0 + dt.timedelta(seconds=sec), T0 + dt.timedelta(seconds=sec), tg, tg,
                     None, "N", "uk", kind, i, text, None, None, data_))
    return spark.createDataFrame(data, SCHEMAS["updates"])


@pytest.fixture()
def dims(spark):
    city_rows = [("kyiv", "Київ", "https://t.me/kyiv", True, T0, T0),
                 ("lviv", "Львів", None, True, T0, T0)]
    alias_rows = [(1, "kyiv", "Київ"), (2, "kyiv", "kyiv"), (3, "lviv", "Львів"), (4, "lviv", "lviv")]
    dim = cities.alias_dimension(spark.createDataFrame(alias_rows, SCHEMAS["city_aliases"]),
                                 spark.createDataFrame(city_rows, SCHEMAS["cities"]))
    users = spark.createDataFrame(
        [(1, ADMIN, None, "A", "uk", None, True, False, T0, T0, None, None),
         (2, 5, None, "U", "uk", None, True, False, T0, T0, None, None)], SCHEMAS["users"])
    return cities.exact_lookup(dim), cities.prefix_index(dim, 1), users


def _checks(spark, rows):
    return spark.createDataFrame(
        [(100 + i, T0 + dt.timedelta(seconds=s), tg, st) for i, (s, tg, st) in enumerate(rows)],
        SCHEMAS["membership_checks"])


def _run(spark, dims, updates, checks=()):
    exact, index, users = dims
    out = cv.conversation(_updates(spark, updates), users, _checks(spark, list(checks)), exact,
                          index, admin_tg_id=ADMIN)
    return out.orderBy("ts", "event_id").collect()


def test_city_flow_pending_then_granted(spark, dims):
    rows = _run(spark, dims, [
        (0, 5, "message", "/start"),
        (10, 5, "message", CHOOSE_CITY_BUTTON),
        (20, 5, "message", "  КИЇВ\t"),          # found, not subscribed: pending
        (30, 5, "callback", "check_subscription"),  # still not subscribed
        (400, 5, "callback", "check_subscription"),  # subscribed now: granted
    ], checks=[(15, 5, "left"), (390, 5, "member")])
    assert [r.route for r in rows] == [1, 2, 9, 14, 14]
    assert [r.state_after for r in rows] == [None, "city", "city", "city", None]
    assert rows[2].pending_after == "kyiv" and rows[2].subscribed is False
    assert rows[3].subscribed is False  # cached answer within five minutes
    assert (rows[4].granted_code, rows[4].granted_name) == ("kyiv", "Київ")


def test_city_text_without_channel_stays_and_cancel_is_read_as_city(spark, dims):
    rows = _run(spark, dims, [
        (0, 5, "message", CHOOSE_CITY_BUTTON),
        (10, 5, "message", "Львів"),
        (20, 5, "message", "/cancel"),
        (30, 5, "callback", "back_to_menu"),
        (40, 5, "message", "/cancel"),
    ])
    assert [r.route for r in rows] == [2, 9, 9, 15, 10]
    assert [r.state_after for r in rows] == ["city", "city", "city", None, None]
    assert all(r.granted_code is None for r in rows)


def test_city_button_grants_when_subscribed(spark, dims):
    rows = _run(spark, dims, [(0, 5, "callback", "city_kyiv"), (5, 5, "callback", "city_lviv"),
                              (9, 5, "callback", "city_nowhere")],
                checks=[(0, 5, "creator")])
    assert [r.route for r in rows] == [13, 13, 13]
    assert rows[0].granted_code == "kyiv"
    assert rows[1].granted_code is None and rows[1].pending_after is None


def test_throttled_start_changes_nothing(spark, dims):
    rows = _run(spark, dims, [(0, 5, "message", CHOOSE_CITY_BUTTON), (1, 5, "message", "/start")])
    assert [r.verdict for r in rows] == ["accepted", "cooldown"]
    assert rows[1].state_after == "city"


def test_admin_routes_and_campaign(spark, dims):
    rows = _run(spark, dims, [
        (0, 5, "message", "/admin"),
        (5, 5, "callback", "admin_broadcast"),
        (10, ADMIN, "message", "/admin"),
        (20, ADMIN, "callback", "admin_broadcast"),
        (30, ADMIN, "message", None),             # no text, no photo: stays
        (40, ADMIN, "message", "Big news"),       # sent
        (50, ADMIN, "message", HELP_BUTTON),
        (60, ADMIN, "message", "/stats"),
        (70, ADMIN, "callback", "admin_clear_cache"),
        (80, ADMIN, "message", "/whatever"),
        (90, ADMIN, "callback", "unknown"),
    ])
    assert [r.route for r in rows] == [6, 17, 6, 17, 8, 8, 5, 7, 18, 11, 19]
    assert rows[0].state_after is None and rows[1].state_after is None
    assert rows[2].state_after == "admin" and rows[3].state_after == "campaign"
    assert rows[4].state_after == "campaign" and not rows[4].campaign
    assert rows[5].campaign and rows[5].state_after is None


def test_final_sessions_and_selections(spark, dims):
    exact, index, users = dims
    upd = _updates(spark, [(0, 5, "message", CHOOSE_CITY_BUTTON), (10, 5, "message", "kyiv")])
    conv = cv.conversation(upd, users, _checks(spark, [(0, 5, "member")]), exact, index,
                           admin_tg_id=ADMIN)
    assert cv.final_sessions(conv, users).count() == 0
    sel = cv.granted_selections(conv)
    new_users, history = cv.city_request_flow(users, spark.createDataFrame(
        [], SCHEMAS["user_city_history"]), sel)
    assert new_users.where(F.col("tg_id") == 5).first().last_city == "Київ"
    assert history.count() == 1


def test_users_spread_over_tasks_give_the_same_replay(spark, odd):
    from frames import spark_rows

    from audienceflow.sources.tables import read_table
    exact, index = cities.lookups(read_table(spark, odd, "city_aliases"),
                                  read_table(spark, odd, "cities"), 1)
    args = (read_table(spark, odd, "updates"), read_table(spark, odd, "users"),
            read_table(spark, odd, "membership_checks").dropDuplicates(["event_id"]), exact, index)
    whole = spark_rows(cv.conversation(*args))[1]
    assert spark_rows(cv.conversation(*args, slice_rows=300))[1] == whole
    # A cooldown that lets users reach the spam ban, which then holds over all later slices.
    banning = {"cooldown_s": 0.5, "threshold": 2}
    whole = spark_rows(cv.conversation(*args, **banning))[1]
    assert any("banned" in row for row in whole)
    assert spark_rows(cv.conversation(*args, **banning, slice_rows=300))[1] == whole


def test_a_state_that_lasts_over_many_slices_takes_few_runs(spark, dims, monkeypatch):
    # A user picks "choose a city" and then only types names of no city: the state never changes again.
    rows = [(0, 5, "message", CHOOSE_CITY_BUTTON)] + [(3 * i, 5, "message", "nowhere") for i in range(1, 400)]
    exact, index, users = dims
    runs, run = [], folds.end_states
    monkeypatch.setattr(folds, "end_states", lambda *args: runs.append(1) or run(*args))
    got = cv.conversation(_updates(spark, rows), users, _checks(spark, []), exact, index, admin_tg_id=ADMIN,
                          slice_rows=40).collect()
    assert {r.state_after for r in got} == {"city"} and {r.route for r in got} == {2, 9}
    assert len(runs) <= 3
