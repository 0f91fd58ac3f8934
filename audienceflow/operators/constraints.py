"""Key, not-null and reference checks, and cascading deletes of users.

Spark does not enforce the keys the bot's database declared, so snapshots
are checked after the fact: every rule becomes a grouped count, a null
filter or an anti-join, and the violations are one DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config
from ..sources.tables import NOT_NULL, SCHEMAS, read_table

# Declared unique keys besides the primary keys.
UNIQUE = {
    "users": [["tg_id"]],
    "city_aliases": [["city_code", "alias"]],
    "deliveries": [["broadcast_id", "user_id"]],
}

# Declared references: (table, column, parent table, parent column).
REFERENCES = [
    ("city_aliases", "city_code", "cities", "code"),
    ("user_city_history", "city_code", "cities", "code"),
    ("user_city_history", "user_id", "users", "id"),
    ("deliveries", "user_id", "users", "id"),
    ("unsubscriptions", "user_id", "users", "id"),
    ("broadcasts", "created_by", "users", "id"),
    ("deliveries", "broadcast_id", "broadcasts", "id"),
]

SNAPSHOTS = ["users", "cities", "city_aliases", "user_city_history", "unsubscriptions",
             "broadcasts", "deliveries"]


def _repeated(df: DataFrame, table: str, rule: str, cols: list[str]) -> DataFrame:
    key = F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return (df.where(present).groupBy(*cols).agg(F.count("*").alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                    key.alias("key_value"), "rows"))


def _per_row(df: DataFrame, table: str, rule: str) -> DataFrame:
    first = SCHEMAS[table].names[0]
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     F.col(first).cast("string").alias("key_value"), F.lit(1).cast("long").alias("rows"))


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Every violation of a primary key, unique key, not-null column or reference."""
    parts = []
    for name in SNAPSHOTS:
        df = tables[name]
        first = SCHEMAS[name].names[0]
        parts.append(_repeated(df, name, "pk", [first]))
        for cols in UNIQUE.get(name, []):
            parts.append(_repeated(df, name, "unique", cols))
        for col in NOT_NULL.get(name, []):
            parts.append(_per_row(df.where(F.col(col).isNull()), name, f"not_null:{col}"))
    for child, col, parent, pcol in REFERENCES:
        keys = tables[parent].select(F.col(pcol).alias("_ref")).distinct()
        orphans = (tables[child].where(F.col(col).isNotNull())
                   .join(keys, F.col(col) == F.col("_ref"), "left_anti"))
        parts.append(_per_row(orphans, child, f"fk:{col}"))
    return reduce(DataFrame.unionByName, parts)


def check_constraints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_constraints({n: read_table(spark, tables_dir, n) for n in SNAPSHOTS})


# --------------------------------------------------------------------------
# Releasing a checked version
# --------------------------------------------------------------------------

# Every table comes after those it refers to.
RELEASE_ORDER = ["cities", "users", "city_aliases", "user_city_history", "unsubscriptions", "broadcasts",
                 "deliveries"]


def set_aside(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """The tables without rows that the source database would have rejected, and those rows.

    The rejected rows are ``table_name, row_key, rule``, by the first rule that applies: ``not_null``;
    ``reference`` to a row that is missing or itself rejected (null refers to none); ``duplicate``
    for all but the row stored first of those that share a unique key. Keys with a null never clash.
    """
    released, rejected = {}, []
    for name in RELEASE_ORDER:
        first, columns = SCHEMAS[name].names[0], tables[name].columns
        missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in NOT_NULL[name]])
        rows = tables[name].withColumn("_rule", F.when(missing, "not_null"))
        for child, column, parent, parent_column in REFERENCES:
            if child == name:
                known = released[parent].select(F.col(parent_column).alias("_known")).distinct()
                lost = F.col("_known").isNull() & F.col(column).isNotNull()
                rows = (rows.join(known, F.col(column) == F.col("_known"), "left")
                        .withColumn("_rule", F.coalesce("_rule", F.when(lost, "reference"))).drop("_known"))
        for key in [[first], *UNIQUE.get(name, [])]:
            # Rows that can't clash are kept apart by a key of their own, so that they don't gather in one task.
            own = F.when(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key]) | F.col("_rule").isNotNull(),
                         F.xxhash64(*columns))
            nth = F.row_number().over(Window.partitionBy(*key, own).orderBy(first, F.xxhash64(*columns)))
            rows = rows.withColumn("_nth", nth).withColumn("_rule", F.coalesce(
                "_rule", F.when(own.isNull() & (F.col("_nth") > 1), "duplicate"))).drop("_nth")
        released[name] = rows.where(F.col("_rule").isNull()).select(columns)
        rejected.append(rows.where(F.col("_rule").isNotNull()).select(
            F.lit(name).alias("table_name"), F.col(first).cast("string").alias("row_key"), F.col("_rule").alias("rule")))
    return released, reduce(DataFrame.unionByName, rejected)


def release_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows that a release of the snapshot tables leaves out."""
    return set_aside({n: read_table(spark, tables_dir, n) for n in RELEASE_ORDER})[1]


# --------------------------------------------------------------------------
# Cascading delete of users
# --------------------------------------------------------------------------

def erasure_requests(users: DataFrame, unsubscriptions: DataFrame,
                     as_of: str = config.REPORT_AS_OF, retention_days: int = 60) -> DataFrame:
    """Users to erase: blocked, with no block event in the last ``retention_days``."""
    cutoff = F.to_timestamp(F.lit(as_of)) - F.make_dt_interval(days=F.lit(retention_days))
    last_block = (unsubscriptions.where(F.col("user_id").isNotNull()).groupBy("user_id")
                  .agg(F.max("created_at").alias("_last")))
    return (users.where(F.col("is_blocked")).select(F.col("id").alias("user_id"))
            .join(last_block, "user_id", "inner").where(F.col("_last") < cutoff)
            .select("user_id"))


def delete_users(tables: dict[str, DataFrame], requests: DataFrame) -> dict[str, DataFrame]:
    """The tables after deleting the requested users (``user_id`` column).

    Children declared ON DELETE CASCADE lose the users' rows (city history,
    unsubscriptions, deliveries, sessions); rental requests keep theirs with
    user_id set to null. A user still named as a campaign's creator has no
    delete rule and is refused: that user and their rows stay. The returned
    dict also holds ``refused`` and ``deleted`` (user_id lists).
    """
    requested = requests.select("user_id").distinct()
    refused = requested.join(
        tables["broadcasts"].select(F.col("created_by").alias("user_id")), "user_id", "left_semi")
    deleted = requested.join(refused, "user_id", "left_anti")
    gone = deleted.select(F.col("user_id").alias("_gone"))
    out = dict(tables)
    out["users"] = tables["users"].join(gone, F.col("id") == F.col("_gone"), "left_anti")
    for child in ("user_city_history", "unsubscriptions", "deliveries", "sessions"):
        if child in tables:
            out[child] = tables[child].join(gone, F.col("user_id") == F.col("_gone"), "left_anti")
    if "rental_requests" in tables:
        rr = tables["rental_requests"]
        out["rental_requests"] = (rr.join(gone, F.col("user_id") == F.col("_gone"), "left")
                                  .withColumn("user_id", F.when(F.col("_gone").isNull(), F.col("user_id")))
                                  .drop("_gone"))
    out["refused"] = refused
    out["deleted"] = deleted
    return out


def delete_cascade_report(tables: dict[str, DataFrame], requests: DataFrame) -> DataFrame:
    """Per requested user: outcome and how many dependent rows went with them."""
    after = delete_users(tables, requests)
    requested = requests.select("user_id").distinct()
    counts = requested
    for child in ("user_city_history", "unsubscriptions", "deliveries"):
        per_user = (tables[child].where(F.col("user_id").isNotNull())
                    .groupBy("user_id").agg(F.count("*").alias(f"{child}_rows")))
        counts = counts.join(per_user, "user_id", "left")
    outcome = (F.when(F.col("_refused").isNotNull(), "refused").otherwise("deleted"))
    refused = after["refused"].withColumn("_refused", F.lit(True))
    rows = counts.join(refused, "user_id", "left")
    return rows.select(
        "user_id", outcome.alias("outcome"),
        *[F.when(F.col("_refused").isNull(), F.coalesce(f"{c}_rows", F.lit(0)))
          .otherwise(F.lit(0)).cast("long").alias(f"{c}_deleted")
          for c in ("user_city_history", "unsubscriptions", "deliveries")])


def delete_cascade_job(spark: SparkSession, tables_dir: str,
                       as_of: str = config.REPORT_AS_OF, retention_days: int = 60) -> DataFrame:
    """Erase users blocked for longer than the retention period, with their dependents."""
    names = ["users", "user_city_history", "unsubscriptions", "deliveries", "broadcasts"]
    tables = {n: read_table(spark, tables_dir, n) for n in names}
    requests = erasure_requests(tables["users"], tables["unsubscriptions"], as_of, retention_days)
    return delete_cascade_report(tables, requests)


CHECK_CONSTRAINTS_SQL = """
WITH v AS (
  SELECT 'users' AS table_name, 'pk' AS rule, CAST(id AS VARCHAR) AS key_value, count(*) AS rows FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'users', 'unique', CAST(tg_id AS VARCHAR), count(*) FROM users WHERE tg_id IS NOT NULL GROUP BY tg_id HAVING count(*) > 1
  UNION ALL SELECT 'cities', 'pk', code, count(*) FROM cities WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
  UNION ALL SELECT 'city_aliases', 'pk', CAST(id AS VARCHAR), count(*) FROM city_aliases WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'city_aliases', 'unique', city_code || '|' || alias, count(*) FROM city_aliases WHERE city_code IS NOT NULL AND alias IS NOT NULL GROUP BY city_code, alias HAVING count(*) > 1
  UNION ALL SELECT 'user_city_history', 'pk', CAST(id AS VARCHAR), count(*) FROM user_city_history WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'unsubscriptions', 'pk', CAST(id AS VARCHAR), count(*) FROM unsubscriptions WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'broadcasts', 'pk', CAST(id AS VARCHAR), count(*) FROM broadcasts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'deliveries', 'pk', CAST(id AS VARCHAR), count(*) FROM deliveries WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'deliveries', 'unique', CAST(broadcast_id AS VARCHAR) || '|' || CAST(user_id AS VARCHAR), count(*) FROM deliveries WHERE broadcast_id IS NOT NULL AND user_id IS NOT NULL GROUP BY broadcast_id, user_id HAVING count(*) > 1
{not_null}
  UNION ALL SELECT 'city_aliases', 'fk:city_code', CAST(id AS VARCHAR), 1 FROM city_aliases WHERE city_code IS NOT NULL AND city_code NOT IN (SELECT code FROM cities WHERE code IS NOT NULL)
  UNION ALL SELECT 'user_city_history', 'fk:city_code', CAST(id AS VARCHAR), 1 FROM user_city_history WHERE city_code IS NOT NULL AND city_code NOT IN (SELECT code FROM cities WHERE code IS NOT NULL)
  UNION ALL SELECT 'user_city_history', 'fk:user_id', CAST(id AS VARCHAR), 1 FROM user_city_history WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'deliveries', 'fk:user_id', CAST(id AS VARCHAR), 1 FROM deliveries WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'unsubscriptions', 'fk:user_id', CAST(id AS VARCHAR), 1 FROM unsubscriptions WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'broadcasts', 'fk:created_by', CAST(id AS VARCHAR), 1 FROM broadcasts WHERE created_by IS NOT NULL AND created_by NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'deliveries', 'fk:broadcast_id', CAST(id AS VARCHAR), 1 FROM deliveries WHERE broadcast_id IS NOT NULL AND broadcast_id NOT IN (SELECT id FROM broadcasts WHERE id IS NOT NULL)
)
SELECT table_name, rule, key_value, CAST(rows AS BIGINT) AS rows FROM v
""".replace("{not_null}", "\n".join(
    f"  UNION ALL SELECT '{t}', 'not_null:{c}', CAST({SCHEMAS[t].names[0]} AS VARCHAR), 1 "
    f"FROM {t} WHERE {c} IS NULL"
    for t in SNAPSHOTS for c in NOT_NULL[t]))
