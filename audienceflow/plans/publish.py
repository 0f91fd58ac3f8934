"""Jobs that write new versions of the bot's tables.

Each job reads the current version from a ``TableStore``, computes the
change with the operators, and publishes the result as the next version.
The operators make every job safe to rerun: seeding and fan-out add nothing
the second time, profile upserts reproduce the same ids, and metrics rows
are replaced by date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.campaigns import campaign_fan_out
from ..operators.cities import seed_cities
from ..operators.constraints import delete_users, set_aside
from ..operators.updates import start_events
from ..operators.users import (apply_last_city, city_history_rows, reactivate, returned_users,
                               upsert_profiles)
from ..sources.versioned import TableStore
from .conversation import campaign_drafts, final_sessions, granted_selections


def publish_profiles(store: TableStore, updates: DataFrame) -> int:
    """Apply the /start messages of ``updates`` to the users table; ids of existing users stay."""
    users = upsert_profiles(store.read("users"), start_events(updates))
    return store.publish({"users": users}, carry=store.tables())


def publish_fan_out(store: TableStore) -> int:
    """Append a queued delivery for every reachable user of every campaign being sent."""
    deliveries = store.read("deliveries")
    new = campaign_fan_out(store.read("broadcasts"), store.read("users"), deliveries)
    return store.publish({"deliveries": deliveries.unionByName(new)}, carry=store.tables())


def publish_seeded_aliases(store: TableStore) -> int:
    """Add every city's own code as its alias."""
    aliases = seed_cities(store.read("cities"), store.read("city_aliases"))
    return store.publish({"city_aliases": aliases}, carry=store.tables())


def upsert_daily_metrics(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """The metrics table with every date in ``fresh`` replaced by its new row."""
    kept = existing.join(fresh.select("date"), "date", "left_anti")
    return kept.unionByName(fresh.select(*existing.columns))


def publish_daily_metrics(store: TableStore, fresh: DataFrame) -> int:
    """Upsert metrics rows into metrics_daily by date."""
    current = (store.read("metrics_daily") if "metrics_daily" in store.tables()
               else fresh.limit(0))
    return store.publish({"metrics_daily": upsert_daily_metrics(current, fresh)},
                         carry=store.tables())


def publish_sessions(store: TableStore, conversation: DataFrame) -> int:
    """Write every known user's final conversation state as the sessions table."""
    sessions = final_sessions(conversation, store.read("users"))
    return store.publish({"sessions": sessions}, carry=store.tables())


def publish_snapshot(store: TableStore, tables: dict[str, DataFrame]) -> int:
    """Release new snapshot tables together, without the rows their keys and references forbid.

    Those rows are in the version's table ``quarantine``. Readers only see the version once all its
    tables are written, so they never see rows that weren't checked.
    """
    released, rejected = set_aside(tables)
    return store.publish(released | {"quarantine": rejected}, carry=store.tables())


def with_city_choices(store: TableStore, choices: DataFrame) -> dict[str, DataFrame]:
    """The users and history tables with granted ``choices`` in them.

    History rows are known again by user, city and time, so a rerun adds none. New rows get ids
    above those in the table.
    """
    users, history = store.read("users"), store.read("user_city_history")
    top = history.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    new = city_history_rows(users, choices, id_offset=top + 1).join(
        history.select("user_id", "city_code", "selected_at"), ["user_id", "city_code", "selected_at"], "left_anti")
    return {"users": apply_last_city(users, choices), "user_city_history": history.unionByName(new)}


def publish_city_choices(store: TableStore, conversation: DataFrame) -> int:
    """Save granted city choices: each user's last city and the history rows, in one version."""
    return store.publish(with_city_choices(store, granted_selections(conversation)), carry=store.tables())


def publish_campaign_drafts(store: TableStore, conversation: DataFrame, updates: DataFrame) -> int:
    """Add the admin's campaign drafts, except those of a creator and time already in the table."""
    campaigns = store.read("broadcasts")
    drafts = campaign_drafts(conversation, updates, store.read("users"), campaigns)
    new = drafts.join(campaigns.select("created_by", "created_at"), ["created_by", "created_at"], "left_anti")
    return store.publish({"broadcasts": campaigns.unionByName(new)}, carry=store.tables())


def publish_deletions(store: TableStore, requests: DataFrame) -> int:
    """Delete the requested users (``user_id``) and what depends on them, in one version.

    Creators of campaigns are refused and stay.
    """
    before = {name: store.read(name) for name in store.tables()}
    after = delete_users(before, requests)
    return store.publish({name: after[name] for name in before if after[name] is not before[name]},
                         carry=store.tables())


def publish_returning_users(store: TableStore, updates: DataFrame) -> int:
    """Make blocked users who wrote again reachable for campaigns."""
    users = store.read("users")
    back = returned_users(users, store.read("unsubscriptions"), updates)
    return store.publish({"users": reactivate(users, back)}, carry=store.tables())
