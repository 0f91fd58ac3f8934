"""The bot's conversation, replayed over the update log.

Every update is routed the way the bot's handlers would route it (the first
matching handler wins), throttled by the anti-spam rule where that handler
throttles, and moves the user's conversation state:

========  ===============================================================
state     meaning
========  ===============================================================
(none)    main menu
city      waiting for a typed city name
admin     admin menu
campaign  admin is composing a campaign message
========  ===============================================================

A user may also hold a pending city: chosen, but not yet granted because
the membership check said "not subscribed". A later successful check
grants it. Granted choices are the city selections that update
``users.last_city`` and the city history.

Routing depends on the state and the state on earlier routing, so the
rule is one ordered state machine per user (``sliced_fold``). Everything
that does not depend on the state is computed before it with joins: the
city each text or button resolves to (broadcast lookups), the membership
answer the API would give at that moment (an as-of scan) and the admin's
cache-reset epoch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from .. import config
from ..functions.folds import SLICE_ROWS, Rule, sliced_fold
from ..functions.text import (CHECK_BUTTON, CHOOSE_CITY_BUTTON, HELP_BUTTON, RENT_OUT_BUTTON,
                              SUBSCRIBE_BUTTON, is_start_command, search_key)
from ..operators.campaigns import classify_content
from ..operators.cities import _lookups, available_cities, membership_as_of, resolve
from ..operators.stateful import MembershipCacheMachine, RateLimitMachine, cache_resets, with_epoch
from ..operators.updates import distinct_updates
from ..operators.users import apply_last_city, city_history_rows, count_users
from ..sources.tables import read_table

# Route numbers, in the order the bot's handlers are registered.
ROUTES = {
    1: "start", 2: "choose_city_button", 3: "info_button", 4: "check_button",
    5: "help_button", 6: "admin_command", 7: "stats_command", 8: "campaign_message",
    9: "city_text", 10: "cancel_command", 11: "other_command", 12: "other_message",
    13: "city_button", 14: "check_subscription", 15: "back_to_menu", 16: "admin_report",
    17: "admin_campaign", 18: "admin_clear_cache", 19: "unhandled_callback",
}


def _command(text: Column, name: str) -> Column:
    return (text == f"/{name}") | text.startswith(f"/{name} ") | text.startswith(f"/{name}@")


def message_class(text: Column) -> Column:
    """The state-independent part of message routing."""
    return (F.when(is_start_command(text), "start")
            .when(text == CHOOSE_CITY_BUTTON, "choose_city")
            .when(text.isin(RENT_OUT_BUTTON, SUBSCRIBE_BUTTON), "info")
            .when(text == CHECK_BUTTON, "check")
            .when(text == HELP_BUTTON, "help")
            .when(_command(text, "admin"), "admin")
            .when(_command(text, "stats"), "stats")
            .when(_command(text, "cancel"), "cancel")
            .when(text.startswith("/"), "command")
            .otherwise("other"))


def callback_class(data: Column) -> Column:
    return (F.when(data.startswith("city_"), "city")
            .when(data == "check_subscription", "check")
            .when(data == "back_to_menu", "back")
            .when(data.isin("admin_stats", "admin_users"), "report")
            .when(data == "admin_broadcast", "campaign")
            .when(data == "admin_clear_cache", "reset")
            .otherwise("unhandled"))


class ConversationMachine(Rule):
    """One user's bot session; times are microseconds.

    ``pending`` is the chosen city's stored code, whether it resolves, and its code and name.
    """

    def __init__(self, cooldown_s, window_s, threshold, ttl_s):
        self.limiter = RateLimitMachine(cooldown_s, window_s, threshold)
        self.memberships = MembershipCacheMachine(ttl_s)

    def _caches(self, epoch):
        return {"epoch": epoch, "limit": self.limiter.start(), "cache": self.memberships.start()}

    def start(self):
        return {"state": None, "pending": None, **self._caches(None)}

    def settle(self, s, t_us):
        caches = {"limit": self.limiter.settle(s["limit"], t_us),
                  "cache": self.memberships.settle(s["cache"], t_us)}
        # With empty caches it doesn't matter in which epoch they were filled.
        empty = self._caches(None)
        return s | (empty if caches == {c: empty[c] for c in caches} else caches)

    def carry(self, s, tried, end):
        # What a slice left alone in another run, it most likely leaves alone in this one.
        same = {part: s[part] for part in ("state", "pending") if end[part] == tried[part]}
        if s["limit"]["banned"] and end["epoch"] == s["epoch"]:
            same["limit"] = s["limit"]
        return end | same

    def _throttle(self, s, t):
        return self.limiter.step(s["limit"], (None, t))[0]

    def _subscribed(self, s, t, fresh):
        return self.memberships.step(s["cache"], (None, t, fresh))[0]

    def step(self, s, v):
        (_, t, epoch, kind, cls, is_admin, fresh, audience, valid,
         found, has_channel, code, name, stored, pend_found, pend_code, pend_name) = v
        if epoch != s["epoch"]:
            s.update(self._caches(epoch))
        before_state = s["state"]
        before_pending = s["pending"][0] if s["pending"] else None
        route, verdict, subscribed, granted, campaign = None, None, None, None, False

        def clear():
            s["state"], s["pending"] = None, None

        if kind == "message":
            state = s["state"]
            if cls == "start":
                route, verdict = 1, self._throttle(s, t)
                if verdict == "accepted":
                    clear()
            elif cls == "choose_city":
                route, verdict = 2, self._throttle(s, t)
                if verdict == "accepted":
                    s["state"] = "city"
            elif cls == "info":
                route, verdict = 3, self._throttle(s, t)
            elif cls == "check":
                route, verdict = 4, self._throttle(s, t)
                if verdict == "accepted":
                    subscribed = self._subscribed(s, t, fresh)
            elif cls == "help":
                route, verdict = 5, self._throttle(s, t)
            elif cls == "admin":
                route = 6
                if is_admin:
                    s["state"] = "admin"
            elif cls == "stats":
                route = 7
            elif state == "campaign":
                route = 8
                if is_admin:
                    if not audience:
                        clear()
                    elif valid:
                        campaign = True
                        clear()
            elif state == "city":
                route, verdict = 9, self._throttle(s, t)
                if verdict == "accepted" and found:
                    if has_channel:
                        subscribed = self._subscribed(s, t, fresh)
                        if subscribed:
                            granted = (code, name)
                            clear()
                        else:
                            s["pending"] = [stored, pend_found, pend_code, pend_name]
            elif cls == "cancel":
                route = 10
                clear()
            elif cls == "command":
                route = 11
            else:
                route, verdict = 12, self._throttle(s, t)
        else:
            if cls == "city":
                route = 13
                if found and has_channel:
                    s["pending"] = [stored, pend_found, pend_code, pend_name]
                    subscribed = self._subscribed(s, t, fresh)
                    if subscribed:
                        granted = (code, name)
                        clear()
            elif cls == "check":
                route = 14
                if s["pending"] is not None:
                    subscribed = self._subscribed(s, t, fresh)
                    _, ok, p_code, p_name = s["pending"]
                    if subscribed and ok:
                        granted = (p_code, p_name)
                        clear()
            elif cls == "back":
                route = 15
                clear()
            elif cls == "report":
                route = 16
            elif cls == "campaign":
                route = 17
                if is_admin:
                    s["state"] = "campaign"
            elif cls == "reset":
                route = 18
            else:
                route = 19
        after_pending = s["pending"][0] if s["pending"] else None
        return (route, verdict, before_state, s["state"], before_pending, after_pending,
                subscribed, granted[0] if granted else None, granted[1] if granted else None,
                campaign)


OUTPUTS = [
    ("route", T.IntegerType()), ("verdict", T.StringType()),
    ("state_before", T.StringType()), ("state_after", T.StringType()),
    ("pending_before", T.StringType()), ("pending_after", T.StringType()),
    ("subscribed", T.BooleanType()), ("granted_code", T.StringType()),
    ("granted_name", T.StringType()), ("campaign", T.BooleanType()),
]


def prepare_updates(updates: DataFrame, users: DataFrame, checks: DataFrame, exact: DataFrame,
                    index: DataFrame, admin_tg_id: int) -> DataFrame:
    """Attach everything the state machine needs that does not depend on the state.

    * ``cls``: the state-independent route class of the update;
    * ``found``, ``code``, ``name_uk``, ``channel_url``: the city a typed
      text resolves to (exact alias, else prefix) or a city button's code
      resolves to (exact alias only);
    * ``stored_code`` and ``pend_*``: the code a pending choice would store
      and what it resolves to when the user later confirms the subscription;
    * ``answer``: the membership API's answer at that moment (null for an
      error or no answer), from the latest check at or before the update;
    * ``valid``: whether the message is valid campaign content;
    * ``epoch``: admin cache resets before the update; ``audience``: whether
      any user is reachable.
    """
    rows = distinct_updates(updates.select("event_id", "tg_id", "ts", "kind", "text", "data",
                                           "caption", "photo_ids"))
    is_msg = F.col("kind") == "message"
    rows = rows.withColumn(
        "cls", F.when(is_msg, message_class(F.col("text"))).otherwise(callback_class(F.col("data"))))
    ex = exact.select(F.col("alias_key").alias("_ek"), F.col("code").alias("_ec"),
                      F.col("name_uk").alias("_en"), F.col("channel_url").alias("_eu"))

    msgs = resolve(rows.where(is_msg), exact, index)
    msgs = (msgs.withColumn("found", F.col("match_type") != "none").drop("match_type")
            .join(ex, search_key(F.col("code")) == F.col("_ek"), "left")
            .withColumn("stored_code", F.col("code"))
            .withColumn("pend_found", F.col("_ec").isNotNull())
            .withColumn("pend_code", F.col("_ec")).withColumn("pend_name", F.col("_en"))
            .drop("_ek", "_ec", "_en", "_eu"))

    cbs = rows.where(~is_msg).withColumn(
        "stored_code", F.when(F.col("cls") == "city", F.expr("substring(data, 6)")))
    cbs = (cbs.join(ex, search_key(F.col("stored_code")) == F.col("_ek"), "left")
           .withColumn("code", F.col("_ec")).withColumn("name_uk", F.col("_en"))
           .withColumn("channel_url", F.col("_eu"))
           .withColumn("found", F.col("_ec").isNotNull())
           .withColumn("pend_found", F.col("found"))
           .withColumn("pend_code", F.col("_ec")).withColumn("pend_name", F.col("_en"))
           .drop("_ek", "_ec", "_en", "_eu"))

    merged = msgs.unionByName(cbs)
    answered = membership_as_of(merged, checks.select("event_id", "tg_id", "ts", "status"),
                                out="answer", errors_as_null=True)
    # One row: whether anyone is reachable (a campaign to nobody is dropped).
    audience = count_users(users).select((F.col("reachable_users") > 0).alias("audience"))
    resets = cache_resets(updates, admin_tg_id)
    return (with_epoch(classify_content(answered), resets)
            .crossJoin(F.broadcast(audience))
            .withColumn("is_admin", F.col("tg_id") == F.lit(admin_tg_id))
            .withColumn("has_channel", F.coalesce(F.col("channel_url") != "", F.lit(False)))
            .withColumn("t_us", F.unix_micros("ts")))


INPUTS = ["event_id", "t_us", "epoch", "kind", "cls", "is_admin", "answer", "audience", "valid",
          "found", "has_channel", "code", "name_uk", "stored_code", "pend_found", "pend_code",
          "pend_name"]


def conversation(updates: DataFrame, users: DataFrame, checks: DataFrame, exact: DataFrame,
                 index: DataFrame, admin_tg_id: int = config.ADMIN_TG_ID,
                 cooldown_s: float = config.COOLDOWN_SECONDS,
                 window_s: float = config.RATE_WINDOW_SECONDS,
                 threshold: int = config.RATE_THRESHOLD,
                 ttl_s: float = config.MEMBERSHIP_TTL_SECONDS,
                 slice_rows: int = SLICE_ROWS, begins: DataFrame | None = None,
                 resets_before: int = 0) -> DataFrame:
    """Every update with its route, throttle verdict and state before and after.

    Users with more than ``slice_rows`` updates are spread over several tasks. To go on from an earlier
    replay, give the states in which it left its users (``tg_id``, ``begin``) and the number of cache
    resets in it; the result then has ``end``, see ``sliced_fold``.
    """
    prepared = prepare_updates(updates, users, checks, exact, index, admin_tg_id).withColumn(
        "epoch", F.col("epoch") + resets_before)
    folded = sliced_fold(prepared, ["tg_id"], INPUTS, ConversationMachine(cooldown_s, window_s, threshold, ttl_s),
                         OUTPUTS, slice_rows, updates, begins)
    return folded.select("event_id", "tg_id", F.timestamp_micros("t_us").alias("ts"), "kind", "cls", "epoch",
                         *[n for n, _ in OUTPUTS], *(["end"] if begins is not None else []))


def _conversation_for(spark: SparkSession, tables_dir: str, updates: DataFrame | None = None,
                      **params) -> DataFrame:
    exact, index = _lookups(spark, tables_dir, 1)
    updates = read_table(spark, tables_dir, "updates") if updates is None else updates
    checks = read_table(spark, tables_dir, "membership_checks").dropDuplicates(["event_id"])
    return conversation(updates, read_table(spark, tables_dir, "users"), checks, exact, index,
                        **params)


def conversation_states_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every update labelled with its route, throttle verdict and conversation state."""
    return _conversation_for(spark, tables_dir)


def final_sessions(conv: DataFrame, users: DataFrame) -> DataFrame:
    """Each known user's last conversation state, in the shape of the sessions table.

    ``payload`` holds the pending city as JSON (``{}`` when none); users
    whose session is empty (no state, nothing pending) get no row.
    """
    last = conv.groupBy("tg_id").agg(
        F.max_by(F.struct("state_after", "pending_after", "ts"), F.struct("ts", "event_id"))
        .alias("_s"))
    payload = F.when(F.col("_s.pending_after").isNotNull(),
                     F.to_json(F.struct(F.col("_s.pending_after").alias("selected_city"))))
    return (last.where(F.col("_s.state_after").isNotNull() | F.col("_s.pending_after").isNotNull())
            .join(users.select(F.col("id").alias("user_id"), "tg_id"), "tg_id", "inner")
            .select(F.col("user_id").alias("id"), "user_id",
                    F.coalesce(F.col("_s.state_after"), F.lit("none")).alias("state"),
                    F.coalesce(payload, F.lit("{}")).alias("payload"),
                    F.col("_s.ts").alias("updated_at")))


def granted_selections(conv: DataFrame) -> DataFrame:
    """City choices the bot granted: (event_id, tg_id, ts, city_code, city_name_uk, route)."""
    return (conv.where(F.col("granted_code").isNotNull())
            .select("event_id", "tg_id", "ts", F.col("granted_code").alias("city_code"),
                    F.col("granted_name").alias("city_name_uk"), "route"))


def subscription_gate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Granted city selections, including those granted by a later subscription check."""
    return granted_selections(_conversation_for(spark, tables_dir))


def city_request_flow(users: DataFrame, history: DataFrame, selections: DataFrame):
    """Record granted selections: new users table and the appended history rows."""
    return (apply_last_city(users, selections),
            history.unionByName(city_history_rows(users, selections)))


def city_request_flow_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city history rows that the granted city requests append."""
    conv = _conversation_for(spark, tables_dir)
    return city_history_rows(read_table(spark, tables_dir, "users"), granted_selections(conv))


def record_city_choices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The users table with every user's last granted city choice in it."""
    conv = _conversation_for(spark, tables_dir)
    return apply_last_city(read_table(spark, tables_dir, "users"), granted_selections(conv))


def campaign_drafts(conv: DataFrame, updates: DataFrame, users: DataFrame,
                    broadcasts: DataFrame) -> DataFrame:
    """Draft campaigns from the admin's accepted campaign messages.

    The creator is the sender's users.id (an unknown sender adds nothing);
    the segment is stored as ``{}`` and never evaluated. New ids continue
    above the table's largest id in message order; the admin's campaign
    messages are few, so numbering them in one ordered window is cheap.
    """
    sent = conv.where(F.col("campaign")).select("event_id")
    content = classify_content(distinct_updates(updates).join(sent, "event_id", "left_semi"))
    top = broadcasts.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))  # one row
    creators = users.select(F.col("id").alias("created_by"), "tg_id")
    w = Window.orderBy("ts", "event_id")
    title = F.split(F.col("content"), "\n").getItem(0)
    return (content.join(creators, "tg_id", "inner").crossJoin(F.broadcast(top))
            .select((F.col("_top") + F.row_number().over(w)).alias("id"),
                    title.alias("title"), F.col("content").alias("body_markdown"),
                    F.to_json(F.struct(F.col("photo_id"))).alias("buttons_json"),
                    F.lit("{}").alias("segment_query"), F.lit("draft").alias("status"),
                    "created_by", F.col("ts").alias("created_at"),
                    F.lit(None).cast("timestamp").alias("started_at"),
                    F.lit(None).cast("timestamp").alias("finished_at")))


def create_broadcasts_job(spark: SparkSession, tables_dir: str,
                          admin_tg_id: int = config.ADMIN_TG_ID) -> DataFrame:
    """Draft campaign rows from the admin's campaign messages.

    Only the admin can compose a campaign, so only the admin's updates are
    replayed.
    """
    updates = read_table(spark, tables_dir, "updates").where(F.col("tg_id") == F.lit(admin_tg_id))
    conv = _conversation_for(spark, tables_dir, updates=updates, admin_tg_id=admin_tg_id)
    return campaign_drafts(conv, updates, read_table(spark, tables_dir, "users"),
                           read_table(spark, tables_dir, "broadcasts"))


def admin_actions(updates: DataFrame, admin_tg_id: int = config.ADMIN_TG_ID) -> DataFrame:
    """Audit rows for the admin's statistics views; others' presses are refused."""
    return (updates.where((F.col("kind") == "callback") & (F.col("data") == "admin_stats")
                          & (F.col("tg_id") == F.lit(admin_tg_id)))
            .dropDuplicates(["event_id"])
            .select("event_id", F.col("tg_id").alias("admin_tg_id"),
                    F.lit("view_stats").alias("action"),
                    F.lit(None).cast("string").alias("payload_json"),
                    F.col("ts").alias("created_at")))


def log_admin_actions_job(spark: SparkSession, tables_dir: str,
                          admin_tg_id: int = config.ADMIN_TG_ID) -> DataFrame:
    return admin_actions(read_table(spark, tables_dir, "updates"), admin_tg_id)


def append_admin_actions(actions: DataFrame, table_path: str) -> None:
    """Append audit rows to the admin_actions table, skipping ids already there.

    The row id is the update's event_id, so a rerun over the same updates
    appends nothing.
    """
    spark = actions.sparkSession
    rows = actions.select(F.col("event_id").alias("id"), "admin_tg_id", "action", "payload_json",
                          "created_at")
    try:
        existing = spark.read.parquet(table_path).select("id")
        rows = rows.join(existing, "id", "left_anti")
    except AnalysisException:
        # No table yet: every row is new.
        pass
    rows.write.mode("append").parquet(table_path)


def state_summary(conv: DataFrame, users: DataFrame, cities: DataFrame, checks: DataFrame,
                  resets: DataFrame) -> DataFrame:
    """Live-state statistics at the end of the log, in the current reset epoch.

    Caches start empty at each reset, so a user holds a membership entry
    if they had an answered check in the current epoch, a help entry if a
    help request was accepted in it, and a ban if the rule said 'spam' in it.
    """
    current = resets.agg(F.count("*").alias("epoch"))
    latest = with_epoch(conv.select("event_id", "tg_id", "ts", "route", "verdict"), resets)
    latest = latest.join(F.broadcast(current), "epoch", "left_semi")
    answered = with_epoch(checks.where(F.col("status").isNotNull())
                          .select("event_id", "tg_id", "ts"), resets)
    answered = answered.join(F.broadcast(current), "epoch", "left_semi")
    # Both in one aggregate, so that the conversation is replayed once.
    accepted_help = (F.col("route") == 5) & (F.col("verdict") == "accepted")
    judged = latest.agg(
        F.count_distinct(F.when(F.col("verdict") == "spam", F.col("tg_id"))).alias("banned_users"),
        F.count_distinct(F.when(accepted_help, F.col("tg_id"))).alias("cached_message_keys"))
    cached = answered.agg(F.count_distinct("tg_id").alias("cached_memberships"))
    # Every part is a one-row aggregate.
    return (count_users(users).select(F.col("reachable_users"))
            .crossJoin(available_cities(cities).agg(F.count("*").alias("available_cities")))
            .crossJoin(judged).crossJoin(cached).crossJoin(current)
            .select("reachable_users", "available_cities", "banned_users", "cached_memberships",
                    "cached_message_keys", "epoch"))


def state_summary_job(spark: SparkSession, tables_dir: str,
                      admin_tg_id: int = config.ADMIN_TG_ID) -> DataFrame:
    updates = read_table(spark, tables_dir, "updates")
    conv = _conversation_for(spark, tables_dir, admin_tg_id=admin_tg_id)
    checks = read_table(spark, tables_dir, "membership_checks").dropDuplicates(["event_id"])
    return state_summary(conv, read_table(spark, tables_dir, "users"),
                         read_table(spark, tables_dir, "cities"), checks,
                         cache_resets(updates, admin_tg_id))


LOG_ADMIN_ACTIONS_SQL = """
SELECT DISTINCT event_id, tg_id AS admin_tg_id, 'view_stats' AS action,
       CAST(NULL AS VARCHAR) AS payload_json, ts AS created_at
FROM updates WHERE kind = 'callback' AND data = 'admin_stats' AND tg_id = 6999999000
"""
