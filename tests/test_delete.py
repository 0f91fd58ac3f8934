"""Cascading deletes on hand-made tables."""

import datetime as dt

from audienceflow.operators import constraints
from audienceflow.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 1, 1)


def test_cascade_refuse_and_null(spark):
    users = spark.createDataFrame(
        [(i, 100 + i, None, "U", "uk", None, False, True, T0, T0, None, None) for i in (1, 2, 3)],
        SCHEMAS["users"])
    history = spark.createDataFrame([(10, 1, "a", "A", T0), (11, 1, "a", "A", T0), (12, 3, "b", "B", T0)],
                                    SCHEMAS["user_city_history"])
    unsubs = spark.createDataFrame([(20, 1, "blocked", T0), (21, 2, "blocked", T0)],
                                   SCHEMAS["unsubscriptions"])
    deliveries = spark.createDataFrame([(30, 5, 1, "sent", 1, None, T0), (31, 5, 3, "queued", 0, None, None)],
                                       SCHEMAS["deliveries"])
    broadcasts = spark.createDataFrame([(5, "t", "b", None, "{}", "done", 2, T0, None, None)],
                                       SCHEMAS["broadcasts"])
    rentals = spark.createDataFrame([(40, 1, "a", "c", "d", "new", T0, T0), (41, 3, "a", "c", "d", "new", T0, T0)],
                                    SCHEMAS["rental_requests"])
    tables = {"users": users, "user_city_history": history, "unsubscriptions": unsubs,
              "deliveries": deliveries, "broadcasts": broadcasts, "rental_requests": rentals}
    requests = spark.createDataFrame([(1,), (2,), (1,)], "user_id long")
    after = constraints.delete_users(tables, requests)
    assert sorted(r.id for r in after["users"].collect()) == [2, 3]
    assert sorted(r.id for r in after["user_city_history"].collect()) == [12]
    assert sorted(r.id for r in after["unsubscriptions"].collect()) == [21]
    assert sorted(r.id for r in after["deliveries"].collect()) == [31]
    assert {r.id: r.user_id for r in after["rental_requests"].collect()} == {40: None, 41: 3}
    report = {r.user_id: r for r in constraints.delete_cascade_report(tables, requests).collect()}
    assert report[1].outcome == "deleted" and report[1].user_city_history_deleted == 2
    assert report[2].outcome == "refused" and report[2].unsubscriptions_deleted == 0
