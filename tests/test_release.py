"""Releases leave out what the keys and references forbid; wildcards in typed texts."""

import os

import pytest
from frames import duckdb_rows, spark_rows

from audienceflow.operators import cities, constraints
from audienceflow.plans.publish import publish_snapshot
from audienceflow.sources.tables import SCHEMAS, read_table
from audienceflow.sources.versioned import TableStore


@pytest.fixture()
def broken(spark, sf0001):
    """Snapshot tables with rows made up for the test that break one rule each."""
    tables = {n: read_table(spark, sf0001, n).limit(0) for n in constraints.RELEASE_ORDER}

    def rows(name, *values):
        names = SCHEMAS[name].names
        some = read_table(spark, sf0001, name).first().asDict()
        tables[name] = spark.createDataFrame([tuple((some | v)[n] for n in names) for v in values], SCHEMAS[name])

    rows("cities", {"code": "kyiv"}, {"code": "lviv", "name_uk": None})
    rows("users", {"id": 1, "tg_id": 10}, {"id": 2, "tg_id": 10}, {"id": 3, "tg_id": 30}, {"id": 4, "tg_id": None})
    rows("city_aliases", {"id": 1, "city_code": "lviv", "alias": "a"}, {"id": 2, "city_code": None, "alias": "a"},
         {"id": 3, "city_code": None, "alias": "a"}, {"id": 4, "city_code": "kyiv", "alias": None})
    rows("broadcasts", {"id": 1, "created_by": 2}, {"id": 2, "created_by": 3})
    rows("deliveries", {"id": 1, "broadcast_id": 1, "user_id": 1}, {"id": 3, "broadcast_id": 2, "user_id": 1},
         {"id": 2, "broadcast_id": 2, "user_id": 1}, {"id": 4, "broadcast_id": 2, "user_id": None})
    return tables


def test_rows_are_set_aside_with_all_that_depends_on_them(spark, broken, workdir):
    store = TableStore(spark, workdir)
    publish_snapshot(store, broken)
    assert {tuple(r) for r in store.read("quarantine").collect()} == {
        ("cities", "lviv", "not_null"), ("users", "2", "duplicate"), ("users", "4", "not_null"),
        ("city_aliases", "1", "reference"), ("city_aliases", "4", "not_null"), ("broadcasts", "1", "reference"),
        ("deliveries", "1", "reference"), ("deliveries", "3", "duplicate")}
    released = {n: store.read(n) for n in constraints.RELEASE_ORDER}
    assert constraints.check_constraints(released).count() == 0
    assert sum(df.count() for df in released.values()) == sum(df.count() for df in broken.values()) - 8
    assert constraints.set_aside(released)[1].count() == 0


def test_wildcards_lead_to_other_cities(spark, sf001):
    folder = os.path.join(sf001)
    columns, rows = spark_rows(cities.wildcard_matches_job(spark, folder))
    assert (columns, rows) == duckdb_rows(cities.WILDCARD_MATCHES_SQL, folder)
    assert rows
    dim = cities.alias_dimension(read_table(spark, folder, "city_aliases"), read_table(spark, folder, "cities"))
    texts = ["%", "k%v", r"k\%v", r"\k_i", "ky\\", "_", "kyiv%", "a\\\\b"]  # made up for the test
    typed = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "tg_id long, text string")
    got = cities.wildcard_matches(typed, dim, cities.exact_lookup(dim), cities.prefix_index(dim, 1))
    assert {r.search_key for r in got.collect()} <= set(texts)
