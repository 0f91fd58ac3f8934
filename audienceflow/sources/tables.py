"""Declared schemas of the bot's tables and readers that apply them.

Snapshot tables are exports of the bot's database (one row per key); event
tables are append-only logs. All timestamps are UTC instants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from ..session import ensure_utc

L, I, S, B, TS, D = (T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(),
                     T.TimestampType(), T.DateType())


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(
        ("id", L), ("tg_id", L), ("username", S), ("first_name", S), ("lang", S),
        ("last_city", S), ("is_active", B), ("is_blocked", B), ("created_at", TS),
        ("updated_at", TS), ("last_seen_at", TS), ("utm_source", S)),
    "cities": _schema(
        ("code", S), ("name_uk", S), ("channel_url", S), ("is_active", B),
        ("created_at", TS), ("updated_at", TS)),
    "city_aliases": _schema(("id", L), ("city_code", S), ("alias", S)),
    "broadcasts": _schema(
        ("id", L), ("title", S), ("body_markdown", S), ("buttons_json", S),
        ("segment_query", S), ("status", S), ("created_by", L), ("created_at", TS),
        ("started_at", TS), ("finished_at", TS)),
    "deliveries": _schema(
        ("id", L), ("broadcast_id", L), ("user_id", L), ("status", S), ("attempts", I),
        ("error_code", S), ("sent_at", TS)),
    "user_city_history": _schema(
        ("id", L), ("user_id", L), ("city_code", S), ("city_name_uk", S), ("selected_at", TS)),
    "unsubscriptions": _schema(("id", L), ("user_id", L), ("reason", S), ("created_at", TS)),
    "updates": _schema(
        ("event_id", L), ("ts", TS), ("ingested_at", TS), ("chat_id", L), ("tg_id", L),
        ("username", S), ("first_name", S), ("lang", S), ("kind", S), ("message_id", L),
        ("text", S), ("caption", S), ("photo_ids", T.ArrayType(S)), ("data", S)),
    "send_results": _schema(
        ("event_id", L), ("ts", TS), ("delivery_id", L), ("broadcast_id", L), ("tg_id", L),
        ("status", S), ("error_code", S)),
    "membership_checks": _schema(("event_id", L), ("ts", TS), ("tg_id", L), ("status", S)),
    "message_edits": _schema(
        ("event_id", L), ("ts", TS), ("chat_id", L), ("message_id", L), ("text", S),
        ("succeeded", B)),
    # Tables the bot declares and the jobs write.
    "sessions": _schema(("id", L), ("user_id", L), ("state", S), ("payload", S), ("updated_at", TS)),
    "admin_actions": _schema(
        ("id", L), ("admin_tg_id", L), ("action", S), ("payload_json", S), ("created_at", TS)),
    "metrics_daily": _schema(
        ("date", D), ("new_users", I), ("active_users", I), ("blocked_users", I),
        ("sent_messages", I), ("errors_count", I), ("unsubs", I)),
    "rental_requests": _schema(
        ("id", L), ("user_id", L), ("city_code", S), ("contact", S), ("description", S),
        ("status", S), ("created_at", TS), ("updated_at", TS)),
}

# Columns that may never be null, and the declared primary key (first column).
NOT_NULL: dict[str, list[str]] = {
    "users": ["id", "tg_id", "lang", "is_active", "is_blocked", "created_at", "updated_at"],
    "cities": ["code", "name_uk", "is_active", "created_at", "updated_at"],
    "city_aliases": ["id", "alias"],
    "broadcasts": ["id", "status", "created_at"],
    "deliveries": ["id", "status", "attempts"],
    "user_city_history": ["id", "city_name_uk", "selected_at"],
    "unsubscriptions": ["id", "created_at"],
}

# Declared column defaults. "now" is the time of the change, passed in by the
# caller; jobs never read the clock.
NOW = object()
DEFAULTS: dict[str, dict[str, object]] = {
    "users": {"lang": "uk", "is_active": True, "is_blocked": False,
              "created_at": NOW, "updated_at": NOW},
    "cities": {"is_active": True, "created_at": NOW, "updated_at": NOW},
    "user_city_history": {"selected_at": NOW},
    "rental_requests": {"status": "new", "created_at": NOW, "updated_at": NOW},
    "broadcasts": {"status": "draft", "created_at": NOW},
    "deliveries": {"status": "queued", "attempts": 0},
    "unsubscriptions": {"created_at": NOW},
    "admin_actions": {"created_at": NOW},
    "sessions": {"payload": "{}", "updated_at": NOW},
    "metrics_daily": {"new_users": 0, "active_users": 0, "blocked_users": 0,
                      "sent_messages": 0, "errors_count": 0, "unsubs": 0},
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference)."""
    ensure_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def conform_table(changes: DataFrame, table: str, now: Column | None = None) -> DataFrame:
    """Cast change rows to a table's schema, filling omitted columns.

    A column absent from ``changes`` takes its declared default (or null);
    a column that is present keeps its values, explicit nulls included. ``now``
    supplies the value of time defaults, usually the change's own timestamp.
    Extra columns in ``changes`` are dropped.
    """
    present = set(changes.columns)
    defaults = DEFAULTS.get(table, {})
    cols = []
    for field in SCHEMAS[table].fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
            continue
        default = defaults.get(field.name)
        if default is NOW:
            value = now if now is not None else F.lit(None)
        else:
            value = F.lit(default)
        cols.append(value.cast(field.dataType).alias(field.name))
    return changes.select(*cols)
