"""Related cities, alias suggestions and returning users against plain statements of their rules."""

import datetime as dt

from audienceflow.operators import suggestions, users
from audienceflow.sources.tables import read_table


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_suggested_aliases_are_the_closest(spark, sf0001):
    texts = suggestions.unresolved_city_texts_job(spark, sf0001)
    aliases, cities = (read_table(spark, sf0001, n) for n in ("city_aliases", "cities"))
    active = {c.code for c in cities.collect() if c.is_active}
    known = {(a.alias.lower(), a.city_code) for a in aliases.collect() if a.city_code in active}
    expected = {}
    for t in texts.collect():
        near = [(d, alias, code) for alias, code in known
                if (d := _distance(t.search_key, alias)) * 4 <= len(t.search_key)]
        if near:
            d, alias, code = min(near)
            expected[t.search_key] = (t.requests, t.users, alias, code, d)
    got = {r.search_key: tuple(r)[1:] for r in suggestions.suggest_city_aliases(texts, aliases, cities).collect()}
    assert got == expected and got


def test_returning_users_are_found_once(spark):
    def day(n):
        return dt.datetime(2025, 3, n)

    people = spark.createDataFrame(
        [(i, 100 + i, None, None, None, None, i == 4, i != 4, day(1), day(5), None, None) for i in range(1, 6)],
        "id long, tg_id long, username string, first_name string, lang string, last_city string, "
        "is_active boolean, is_blocked boolean, created_at timestamp, updated_at timestamp, "
        "last_seen_at timestamp, utm_source string")
    blocks = spark.createDataFrame([(1, day(7)), (1, day(3)), (2, day(2))], "user_id long, created_at timestamp")
    # User 1 writes before and after the last block, 2 only in a group, 3 after updated_at, 4 isn't blocked.
    updates = spark.createDataFrame(
        [(101, 101, day(6)), (101, 101, day(9)), (101, 101, day(8)), (102, -5, day(9)), (103, 103, day(6)),
         (103, 103, day(6)), (104, 104, day(9)), (105, 105, day(5))], "tg_id long, chat_id long, ts timestamp")
    back = users.returned_users(people, blocks, updates)
    assert sorted(map(tuple, back.collect())) == [(1, 101, day(7), day(8)), (3, 103, day(5), day(6))]
    after = users.reactivate(people, back)
    assert {r.id for r in after.where("is_blocked").collect()} == {2, 5}
    assert after.where("id = 1 AND is_active AND updated_at = timestamp'2025-03-08'").count() == 1
    assert after.columns == people.columns and after.count() == people.count()
    assert users.returned_users(after, blocks, updates).isEmpty()
