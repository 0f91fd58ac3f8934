"""Versioned writes: reruns change nothing twice, upserts replace by key."""

import datetime as dt
import os

from pyspark.sql import functions as F

from audienceflow.operators import activity
from audienceflow.plans import publish
from audienceflow.sources.tables import SCHEMAS, read_table
from audienceflow.sources.versioned import TableStore

NAMES = ["users", "cities", "city_aliases", "broadcasts", "deliveries"]


def _store(spark, folder, workdir):
    store = TableStore(spark, os.path.join(workdir, "store"))
    store.publish({n: read_table(spark, folder, n) for n in NAMES})
    return store


def test_fan_out_and_seeding_are_idempotent(spark, sf0001, workdir):
    store = _store(spark, sf0001, workdir)
    before = store.read("deliveries").count()
    publish.publish_fan_out(store)
    once = sorted(store.read("deliveries").collect())
    publish.publish_fan_out(store)
    assert sorted(store.read("deliveries").collect()) == once
    assert len(once) >= before
    publish.publish_seeded_aliases(store)
    seeded = sorted(store.read("city_aliases").collect())
    publish.publish_seeded_aliases(store)
    assert sorted(store.read("city_aliases").collect()) == seeded
    assert store.read("city_aliases").groupBy("city_code", "alias").count().where("count > 1").count() == 0
    assert set(store.tables()) == set(NAMES)
    # Seeding aliases wrote no other table again.
    assert os.listdir(os.path.join(store.root, f"v={store.current_version()}")) == ["city_aliases"]


def test_profiles_one_version_or_two_agree(spark, sf0001, workdir):
    updates = read_table(spark, sf0001, "updates")
    cut = F.lit(dt.datetime(2025, 4, 1))
    one = _store(spark, sf0001, os.path.join(workdir, "a"))
    publish.publish_profiles(one, updates)
    two = _store(spark, sf0001, os.path.join(workdir, "b"))
    publish.publish_profiles(two, updates.where(F.col("ts") < cut))
    publish.publish_profiles(two, updates.where(F.col("ts") >= cut))
    assert sorted(one.read("users").collect()) == sorted(two.read("users").collect())


def test_daily_metrics_upsert_replaces_dates(spark, sf0001, workdir):
    store = _store(spark, sf0001, workdir)
    tables = {n: read_table(spark, sf0001, n)
              for n in ("users", "updates", "unsubscriptions", "send_results")}
    march = activity.daily_metrics(*tables.values(), "2025-03-01", "2025-03-31")
    publish.publish_daily_metrics(store, march)
    overlap = activity.daily_metrics(*tables.values(), "2025-03-20", "2025-04-10")
    publish.publish_daily_metrics(store, overlap)
    table = store.read("metrics_daily")
    assert table.count() == 41
    assert table.select("date").distinct().count() == 41
    assert table.columns == SCHEMAS["metrics_daily"].names


def test_uncommitted_version_stays_invisible(spark, sf0001, workdir):
    store = TableStore(spark, os.path.join(workdir, "store"))
    users = read_table(spark, sf0001, "users")
    assert store.publish({"users": users}) == 0
    # A job that died after writing its table but before committing it.
    users.limit(3).write.mode("overwrite").parquet(store.path("users", 1))
    assert store.current_version() == 0
    assert store.read("users").count() == users.count()
    # The rerun writes the same version number over the leftovers and commits it.
    assert store.publish({"users": users.limit(5)}) == 1
    assert store.read("users").count() == 5


def test_sessions_written_from_the_replay(spark, sf0001, workdir):
    from audienceflow.plans import conversation

    store = _store(spark, sf0001, workdir)
    conv = conversation.conversation_states_job(spark, sf0001)
    publish.publish_sessions(store, conv)
    sessions = store.read("sessions")
    assert sessions.columns == SCHEMAS["sessions"].names
    assert sessions.count() == sessions.select("user_id").distinct().count() > 0
    assert sessions.where("state NOT IN ('none', 'city', 'admin', 'campaign')").count() == 0


def test_admin_actions_append_once(spark, sf001, workdir):
    from audienceflow.plans import conversation

    path = os.path.join(workdir, "admin_actions")
    actions = conversation.log_admin_actions_job(spark, sf001)
    conversation.append_admin_actions(actions, path)
    first = spark.read.parquet(path).count()
    conversation.append_admin_actions(actions, path)
    assert spark.read.parquet(path).count() == first == actions.count() > 0


def test_conversation_decisions_are_saved_once(spark, sf0001, workdir):
    from audienceflow.plans import conversation

    store = _store(spark, sf0001, workdir)
    store.publish({"user_city_history": read_table(spark, sf0001, "user_city_history")},
                  carry=store.tables())
    conv = conversation.conversation_states_job(spark, sf0001).checkpoint()
    updates = read_table(spark, sf0001, "updates")
    names = ["users", "user_city_history", "broadcasts"]
    rows = []
    for _ in range(2):
        publish.publish_city_choices(store, conv)
        publish.publish_campaign_drafts(store, conv, updates)
        rows.append([sorted(store.read(n).collect(), key=str) for n in names])
    assert rows[0] == rows[1]
    users, history, campaigns = rows[0]
    before = read_table(spark, sf0001, "user_city_history").count()
    choices = conversation.granted_selections(conv).join(store.read("users").select("tg_id"), "tg_id").collect()
    assert len(history) == before + len(choices) > before and len({h.id for h in history}) == len(history)
    chosen = {c.tg_id: c.city_name_uk for c in sorted(choices, key=lambda c: (c.ts, c.event_id))}
    assert all(u.last_city == chosen[u.tg_id] for u in users if u.tg_id in chosen)
    assert len({c.id for c in campaigns}) == len(campaigns)


def test_deletions_leave_no_dependent_rows(spark, sf0001, workdir):
    store = _store(spark, sf0001, workdir)
    creators = {r.created_by for r in store.read("broadcasts").collect()}
    asked = [r.id for r in store.read("users").orderBy("id").limit(20).collect()]
    requests = spark.createDataFrame([(i,) for i in asked], "user_id long")
    publish.publish_deletions(store, requests)
    left = {r.id for r in store.read("users").collect()}
    assert left & set(asked) == creators & set(asked)
    assert {r.user_id for r in store.read("deliveries").collect()} & set(asked) <= creators
    assert store.read("users", 0).count() > len(left)
