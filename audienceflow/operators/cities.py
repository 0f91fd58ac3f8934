"""City resolution: aliases, exact and prefix lookups, and request outcomes.

The city and alias tables are small, fixed dimensions. They are reduced to
lookup tables keyed by the lower-cased alias (exact match) and by every
prefix of it (prefix match), checked for size and broadcast, so resolving
any number of typed texts is a hash join with no shuffle of the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config
from ..functions.calendar import hour_bucket
from ..functions.joins import BROADCAST_ROW_LIMIT, broadcast_if_small
from ..functions.outcomes import is_subscribed
from ..functions.scans import carry_last
from ..functions.text import MENU_BUTTONS, WS_RE2, search_key
from ..sources.tables import read_table
from .updates import city_requests, typed_texts

CITY = ["code", "name_uk", "channel_url"]


def alias_dimension(aliases: DataFrame, cities: DataFrame) -> DataFrame:
    """Aliases of active cities: alias, alias_key (lower-cased, untrimmed) and the city."""
    active = cities.where(F.col("is_active")).select(*CITY)
    return (aliases.where(F.col("city_code").isNotNull())
            .join(active, aliases.city_code == active.code, "inner")
            .select("alias", F.lower("alias").alias("alias_key"), *CITY))


def exact_lookup(dim: DataFrame) -> DataFrame:
    """One city per alias key; several cities sharing an alias: the lowest code."""
    return (dim.groupBy("alias_key")
            .agg(F.min_by(F.struct(*CITY), F.col("code")).alias("city"))
            .select("alias_key", "city.*"))


def prefix_index(dim: DataFrame, k: int = config.PREFIX_MATCHES) -> DataFrame:
    """For every prefix of every alias key, its best ``k`` aliases.

    Candidates are ranked by alias length in characters, then alias, then
    code. The index holds one row per (prefix, rank), at most the total alias
    length times ``k``, whatever the number of texts looked up later.
    """
    exploded = (dim.withColumn("alias_len", F.char_length("alias"))
                .withColumn("n", F.explode(F.sequence(F.lit(0), F.char_length("alias_key"))))
                .withColumn("prefix", F.expr("substring(alias_key, 1, n)"))
                .dropDuplicates(["prefix", "alias", "code"]))
    w = Window.partitionBy("prefix").orderBy("alias_len", "alias", "code")
    return (exploded.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("prefix", F.col("rank").cast("int").alias("rank"), "alias", *CITY))


def lookups(aliases: DataFrame, cities: DataFrame, k: int = config.PREFIX_MATCHES,
            max_rows: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, DataFrame]:
    """The exact and prefix lookup tables, broadcast when provably small.

    One small job counts the alias dimension and its prefixes; the exact
    table has at most one row per alias and the prefix index at most ``k``
    rows per prefix, so both bounds are known before anything is shipped.
    Beyond the bound the tables are returned unhinted and joined by shuffle.
    """
    dim = alias_dimension(aliases, cities)
    stats = dim.agg(F.count("*").alias("n"),
                    F.coalesce(F.sum(F.char_length("alias_key") + 1), F.lit(0)).alias("p")).first()
    exact, index = exact_lookup(dim), prefix_index(dim, k)
    if stats.n <= max_rows and stats.p * k <= max_rows:
        return F.broadcast(exact), F.broadcast(index)
    return exact, index


def _lookups(spark: SparkSession, tables_dir: str, k: int):
    return lookups(read_table(spark, tables_dir, "city_aliases"),
                   read_table(spark, tables_dir, "cities"), k)


def match_alias(texts: DataFrame, exact: DataFrame) -> DataFrame:
    """Each text's city by exact alias match of its search key, or nulls."""
    keyed = texts.withColumn("_key", search_key(F.col("text")))
    return (keyed.join(exact, keyed._key == exact.alias_key, "left")
            .select("text", *CITY))


def match_prefix(texts: DataFrame, index: DataFrame) -> DataFrame:
    """Each text's ranked aliases that start with its search key."""
    keyed = texts.withColumn("_key", search_key(F.col("text")))
    return (keyed.join(index, keyed._key == index.prefix, "inner")
            .select("text", "rank", "alias", *CITY))


def resolve(rows: DataFrame, exact: DataFrame, index: DataFrame) -> DataFrame:
    """Add code, name_uk, channel_url and match_type to rows with a ``text``.

    Exact alias match first; otherwise the first-ranked prefix match; an
    exact match without a channel still beats a prefix match with one.
    """
    best = index.where(F.col("rank") == 1).select(
        F.col("prefix").alias("_pkey"), F.struct(*CITY).alias("_prefix_city"))
    exact_s = exact.select(F.col("alias_key").alias("_ekey"), F.struct(*CITY).alias("_exact_city"))
    keyed = rows.withColumn("_key", search_key(F.col("text")))
    joined = (keyed.join(exact_s, keyed._key == exact_s._ekey, "left")
              .join(best, keyed._key == best._pkey, "left"))
    match_type = (F.when(F.col("_exact_city").isNotNull(), "exact")
                  .when(F.col("_prefix_city").isNotNull(), "prefix").otherwise("none"))
    city = F.coalesce("_exact_city", "_prefix_city")
    return (joined.withColumn("_city", city).withColumn("match_type", match_type)
            .select(*[c for c in rows.columns],
                    *[F.col(f"_city.{c}").alias(c) for c in CITY], "match_type"))


def match_alias_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct typed text resolved by exact alias match."""
    exact, _ = _lookups(spark, tables_dir, config.PREFIX_MATCHES)
    return match_alias(typed_texts(read_table(spark, tables_dir, "updates")), exact)


def match_prefix_job(spark: SparkSession, tables_dir: str,
                     k: int = config.PREFIX_MATCHES) -> DataFrame:
    """Every distinct typed text with up to ``k`` aliases starting with it."""
    _, index = _lookups(spark, tables_dir, k)
    return match_prefix(typed_texts(read_table(spark, tables_dir, "updates")), index)


def resolve_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct typed text resolved to one city, with the rule that matched."""
    exact, index = _lookups(spark, tables_dir, 1)
    return resolve(typed_texts(read_table(spark, tables_dir, "updates")), exact, index)


# --------------------------------------------------------------------------
# City tables
# --------------------------------------------------------------------------

def available_cities(cities: DataFrame) -> DataFrame:
    """Active cities with a usable channel link (a link of spaces still counts)."""
    return (cities.where(F.col("is_active") & F.col("channel_url").isNotNull()
                         & (F.col("channel_url") != ""))
            .select(*CITY))


def available_cities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return available_cities(read_table(spark, tables_dir, "cities"))


def alias_conflicts(aliases: DataFrame, cities: DataFrame) -> DataFrame:
    """Alias keys that lead to two or more cities."""
    active = cities.where(F.col("is_active")).select(F.col("code").alias("_active_code"))
    per_key = (aliases.where(F.col("city_code").isNotNull())
               .select(F.lower("alias").alias("alias_key"), "city_code").distinct())
    with_active = per_key.join(active, per_key.city_code == active._active_code, "left")
    return (with_active.groupBy("alias_key")
            .agg(F.count("*").alias("cities"),
                 F.array_sort(F.collect_list("city_code")).alias("codes"),
                 F.count("_active_code").alias("active_cities"))
            .where(F.col("cities") >= 2))


def alias_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alias_conflicts(read_table(spark, tables_dir, "city_aliases"),
                           read_table(spark, tables_dir, "cities"))


def city_button_presses(updates: DataFrame, cities: DataFrame) -> DataFrame:
    """Presses per city button code, flagging unknown and inactive codes."""
    presses = (updates.where((F.col("kind") == "callback") & F.col("data").startswith("city_"))
               .select("event_id", "tg_id", F.expr("substring(data, 6)").alias("code"))
               .dropDuplicates(["event_id"]))
    counted = presses.groupBy("code").agg(
        F.count("*").alias("presses"), F.count_distinct("tg_id").alias("users"))
    dim = broadcast_if_small(cities.select(F.col("code").alias("_code"),
                                           F.col("is_active").alias("active")))
    return (counted.join(dim, counted.code == dim._code, "left")
            .select("code", "presses", "users", F.col("_code").isNotNull().alias("known"),
                    "active"))


def city_button_presses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_button_presses(read_table(spark, tables_dir, "updates"),
                               read_table(spark, tables_dir, "cities"))


def seed_cities(cities: DataFrame, aliases: DataFrame) -> DataFrame:
    """The alias table with every city's own code added as its alias.

    Existing rows keep their ids; a new row gets the next id above the
    table's largest, in code order. Running it on its own output adds nothing.
    """
    missing = (cities.select(F.col("code").alias("city_code"), F.col("code").alias("alias"))
               .join(aliases.select("city_code", "alias"), ["city_code", "alias"], "left_anti"))
    top = aliases.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    # The new rows number at most the city count, a fixed dimension.
    # ``top`` is a one-row aggregate.
    numbered = (missing.crossJoin(top)
                .withColumn("id", F.col("_top") + F.row_number().over(Window.orderBy("city_code")))
                .select("id", "city_code", "alias"))
    return aliases.select("id", "city_code", "alias").unionByName(numbered)


def seed_cities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seed_cities(read_table(spark, tables_dir, "cities"),
                       read_table(spark, tables_dir, "city_aliases"))


# --------------------------------------------------------------------------
# Typed requests
# --------------------------------------------------------------------------

def membership_as_of(requests: DataFrame, checks: DataFrame, out: str = "subscribed",
                     errors_as_null: bool = False) -> DataFrame:
    """Add ``out`` from the user's latest check at or before each request.

    Checks and requests are merged into one ordered stream per user (checks
    first at equal times) and the last check is carried forward with the
    skew-safe scan, so no request is paired with more than one check and the
    requests keep their own columns without a join back. A missing check or
    an API error (null status) means not subscribed, or null with
    ``errors_as_null``.
    """
    req = requests.withColumn("_tag", F.lit(1)).withColumn(
        "_check", F.lit(None).cast("struct<status:string>"))
    chk = checks.select("event_id", "tg_id", "ts", F.lit(0).alias("_tag"),
                        F.struct("status").alias("_check"))
    merged = req.unionByName(chk, allowMissingColumns=True)
    carried = carry_last(merged, ["tg_id"], ["ts", "_tag", "event_id"], F.col("_check"),
                         hour_bucket(F.col("ts")), "_last_check")
    status = F.col("_last_check.status")
    answer = (F.when(status.isNotNull(), is_subscribed(status)) if errors_as_null
              else is_subscribed(status))
    return (carried.where(F.col("_tag") == 1).withColumn(out, answer)
            .select(*requests.columns, out))


def classify_requests(requests: DataFrame, checks: DataFrame, exact: DataFrame,
                      index: DataFrame) -> DataFrame:
    """Outcome of each typed request: not_found, no_channel, needs_subscription, granted."""
    resolved = resolve(requests, exact, index)
    gated = membership_as_of(resolved, checks)
    outcome = (F.when(F.col("match_type") == "none", "not_found")
               .when(F.col("channel_url").isNull() | (F.col("channel_url") == ""), "no_channel")
               .when(~F.col("subscribed"), "needs_subscription")
               .otherwise("granted"))
    return gated.withColumn("outcome", outcome)


def classify_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    exact, index = _lookups(spark, tables_dir, 1)
    requests = city_requests(read_table(spark, tables_dir, "updates"))
    checks = read_table(spark, tables_dir, "membership_checks").dropDuplicates(["event_id"])
    return classify_requests(requests, checks, exact, index).select(
        "event_id", "tg_id", "code", "outcome")


def unresolved_city_texts(requests: DataFrame, exact: DataFrame, index: DataFrame) -> DataFrame:
    """Requests that resolve to no city, grouped by search key."""
    return (resolve(requests, exact, index).where(F.col("match_type") == "none")
            .groupBy(search_key(F.col("text")).alias("search_key"))
            .agg(F.count("*").alias("requests"), F.count_distinct("tg_id").alias("users"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def unresolved_city_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    exact, index = _lookups(spark, tables_dir, 1)
    requests = city_requests(read_table(spark, tables_dir, "updates"))
    return unresolved_city_texts(requests, exact, index)


def wildcard_matches(requests: DataFrame, dim: DataFrame, exact: DataFrame, index: DataFrame) -> DataFrame:
    """Typed texts for which a search that reads ``%`` and ``_`` as wildcards finds another city.

    Such a search takes the exact match if there is one, else the best alias that fits the text and
    any ending; a backslash makes the next character plain. ``dim`` is the alias dimension.
    """
    key = search_key(F.col("text"))
    typed = (requests.where(key.rlike(r"[%_\\]")).groupBy(key.alias("text"))
             .agg(F.count("*").alias("requests"), F.count_distinct("tg_id").alias("users")))
    # Spark only lets a backslash stand before a character that needs it.
    pattern = F.regexp_replace(F.concat("text", F.lit("%")), r"(\\[%_\\])|\\([^%_\\])", "$1$2")
    literal = resolve(typed, exact, index).withColumn("_pattern", pattern)
    fitting = (literal.join(broadcast_if_small(dim.select("alias", "alias_key", F.col("code").alias("_code"))),
                            F.expr("alias_key LIKE _pattern"))
               .groupBy("text").agg(F.min_by("_code", F.struct(F.char_length("alias"), "alias", "_code")).alias("_fits")))
    found = F.when(F.col("match_type") == "exact", F.col("code")).otherwise(F.col("_fits"))
    return (literal.join(fitting, "text", "left").where(~found.eqNullSafe(F.col("code")))
            .select(F.col("text").alias("search_key"), "requests", "users", found.alias("wildcard_code"),
                    F.col("code").alias("literal_code")))


def wildcard_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    dim = alias_dimension(read_table(spark, tables_dir, "city_aliases"), read_table(spark, tables_dir, "cities"))
    return wildcard_matches(city_requests(read_table(spark, tables_dir, "updates")), dim,
                            *_lookups(spark, tables_dir, 1))


def approx_top_city_texts(requests: DataFrame, capacity: int = 2000,
                          min_share: float = 0.0075) -> DataFrame:
    """Frequent request keys from one mergeable frequent-items sketch.

    An estimate is never below the true count, and at most N / capacity above
    it, N being the number of requests. Keys are reported when their estimate
    reaches ``min_share`` of N: with the defaults every key of at least 1 % is
    reported, none under 0.5 %, and estimates are within 0.05 % of N.
    """
    # The sketch errs by at most 3.5 / (4 / 3 * the items tracked), so it tracks four for each of ``capacity``.
    most = int(2 / min_share)
    top = F.expr(f"approx_top_k(search_key, {most}, {max(4 * capacity, most)})")
    found = (requests.select(search_key(F.col("text")).alias("search_key"))
             .agg(top.alias("top"), F.count("*").alias("n")))
    return (found.select(F.explode("top").alias("key"), "n")
            .where(F.col("key.count") >= F.col("n") * F.lit(min_share))
            .select("key.item", "key.count").toDF("search_key", "requests_estimate"))


def approx_top_city_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_city_texts(city_requests(read_table(spark, tables_dir, "updates")))


# SQL of the lookups, for engines with RE2 regular expressions; the views
# are the tables under their own names.
SEARCH_KEY_SQL = f"lower(regexp_replace(text, '^{WS_RE2}+|{WS_RE2}+$', '', 'g'))"

MATCH_ALIAS_SQL = f"""
WITH texts AS (SELECT DISTINCT text FROM updates WHERE kind = 'message' AND text IS NOT NULL),
dim AS (
  SELECT lower(a.alias) AS alias_key, c.code, c.name_uk, c.channel_url
  FROM city_aliases a JOIN cities c ON a.city_code = c.code
  WHERE c.is_active AND a.city_code IS NOT NULL),
exact AS (
  SELECT alias_key, code, name_uk, channel_url FROM (
    SELECT *, row_number() OVER (PARTITION BY alias_key ORDER BY code) AS rn FROM dim) WHERE rn = 1)
SELECT t.text, e.code, e.name_uk, e.channel_url
FROM texts t LEFT JOIN exact e ON e.alias_key = {SEARCH_KEY_SQL.replace('text', 't.text')}
"""

AVAILABLE_CITIES_SQL = """
SELECT code, name_uk, channel_url FROM cities
WHERE is_active AND channel_url IS NOT NULL AND channel_url <> ''
"""

ALIAS_CONFLICTS_SQL = """
WITH pairs AS (
  SELECT DISTINCT lower(alias) AS alias_key, city_code FROM city_aliases WHERE city_code IS NOT NULL)
SELECT p.alias_key, count(*) AS cities, list_sort(list(p.city_code)) AS codes,
       count(c.code) AS active_cities
FROM pairs p LEFT JOIN (SELECT code FROM cities WHERE is_active) c ON c.code = p.city_code
GROUP BY p.alias_key HAVING count(*) >= 2
"""

CITY_BUTTON_PRESSES_SQL = """
WITH p AS (
  SELECT DISTINCT event_id, tg_id, substr(data, 6) AS code FROM updates
  WHERE kind = 'callback' AND starts_with(data, 'city_'))
SELECT p.code, count(DISTINCT p.event_id) AS presses, count(DISTINCT p.tg_id) AS users,
       any_value(c.code) IS NOT NULL AS known, any_value(c.is_active) AS active
FROM p LEFT JOIN cities c ON c.code = p.code
GROUP BY p.code
"""

_TEXTS_SQL = "SELECT DISTINCT text FROM updates WHERE kind = 'message' AND text IS NOT NULL"
_DIM_SQL = """
  SELECT a.alias, lower(a.alias) AS alias_key, c.code, c.name_uk, c.channel_url
  FROM city_aliases a JOIN cities c ON a.city_code = c.code
  WHERE c.is_active AND a.city_code IS NOT NULL"""
_KEY_SQL = SEARCH_KEY_SQL

MATCH_PREFIX_SQL = f"""
WITH k AS (SELECT text, {_KEY_SQL} AS key FROM ({_TEXTS_SQL})),
dim AS ({_DIM_SQL}),
m AS (
  SELECT k.text, d.alias, d.code, d.name_uk, d.channel_url,
         row_number() OVER (PARTITION BY k.text ORDER BY length(d.alias), d.alias, d.code) AS rank
  FROM k JOIN dim d ON starts_with(d.alias_key, k.key))
SELECT text, CAST(rank AS INTEGER) AS rank, alias, code, name_uk, channel_url FROM m WHERE rank <= 5
"""

_RESOLVE_SQL = f"""
dim AS ({_DIM_SQL}),
exact AS (
  SELECT alias_key, code, name_uk, channel_url FROM (
    SELECT *, row_number() OVER (PARTITION BY alias_key ORDER BY code) AS rn FROM dim) WHERE rn = 1),
keys AS (SELECT DISTINCT {_KEY_SQL} AS key FROM inputs),
best AS (
  SELECT key, code, name_uk, channel_url FROM (
    SELECT keys.key, d.code, d.name_uk, d.channel_url,
           row_number() OVER (PARTITION BY keys.key ORDER BY length(d.alias), d.alias, d.code) AS rn
    FROM keys JOIN dim d ON starts_with(d.alias_key, keys.key)) WHERE rn = 1),
resolved AS (
  SELECT keys.key,
         coalesce(e.code, b.code) AS code, coalesce(e.name_uk, b.name_uk) AS name_uk,
         CASE WHEN e.code IS NOT NULL THEN e.channel_url ELSE b.channel_url END AS channel_url,
         CASE WHEN e.code IS NOT NULL THEN 'exact' WHEN b.code IS NOT NULL THEN 'prefix'
              ELSE 'none' END AS match_type
  FROM keys LEFT JOIN exact e ON e.alias_key = keys.key LEFT JOIN best b ON b.key = keys.key)"""

RESOLVE_CITY_SQL = f"""
WITH inputs AS ({_TEXTS_SQL}),
{_RESOLVE_SQL}
SELECT i.text, r.code, r.name_uk, r.channel_url, r.match_type
FROM inputs i JOIN resolved r ON r.key = {_KEY_SQL.replace('text', 'i.text')}
"""

_BUTTONS_SQL = ", ".join("'" + b.replace("'", "''") + "'" for b in MENU_BUTTONS)
_REQUESTS_SQL = f"""
  SELECT DISTINCT ON (event_id) event_id, tg_id, ts, text FROM updates
  WHERE kind = 'message' AND text IS NOT NULL AND NOT starts_with(text, '/')
    AND text NOT IN ({_BUTTONS_SQL})"""

CLASSIFY_REQUESTS_SQL = f"""
WITH inputs AS ({_REQUESTS_SQL}),
{_RESOLVE_SQL},
m AS (
  SELECT i.event_id, i.tg_id, r.code, r.channel_url, r.match_type,
         (SELECT c.status FROM membership_checks c WHERE c.tg_id = i.tg_id AND c.ts <= i.ts
          ORDER BY c.ts DESC, c.event_id DESC LIMIT 1) AS status
  FROM inputs i JOIN resolved r ON r.key = {_KEY_SQL.replace('text', 'i.text')})
SELECT event_id, tg_id, code,
       CASE WHEN match_type = 'none' THEN 'not_found'
            WHEN channel_url IS NULL OR channel_url = '' THEN 'no_channel'
            WHEN coalesce(status IN ('member', 'administrator', 'creator'), false) THEN 'granted'
            ELSE 'needs_subscription' END AS outcome
FROM m
"""

UNRESOLVED_CITY_TEXTS_SQL = f"""
WITH inputs AS ({_REQUESTS_SQL}),
{_RESOLVE_SQL}
SELECT r.key AS search_key, count(*) AS requests, count(DISTINCT i.tg_id) AS users,
       min(i.ts) AS first_ts, max(i.ts) AS last_ts
FROM inputs i JOIN resolved r ON r.key = {_KEY_SQL.replace('text', 'i.text')}
WHERE r.match_type = 'none'
GROUP BY r.key
"""

WILDCARD_MATCHES_SQL = f"""
WITH inputs AS ({_REQUESTS_SQL}),
{_RESOLVE_SQL},
typed AS (
  SELECT r.key, r.code, r.match_type, count(*) AS requests, count(DISTINCT i.tg_id) AS users
  FROM inputs i JOIN resolved r ON r.key = {_KEY_SQL.replace('text', 'i.text')}
  GROUP BY ALL),
fitting AS (
  SELECT t.key, arg_min(c.code, (length(a.alias), a.alias, c.code)) AS code
  FROM typed t, city_aliases a JOIN cities c ON c.code = a.city_code AND c.is_active
  WHERE lower(a.alias) LIKE t.key || '%' ESCAPE '\\'
  GROUP BY t.key)
SELECT t.key AS search_key, t.requests, t.users,
       CASE WHEN t.match_type = 'exact' THEN t.code ELSE f.code END AS wildcard_code, t.code AS literal_code
FROM typed t LEFT JOIN fitting f ON f.key = t.key
WHERE CASE WHEN t.match_type = 'exact' THEN t.code ELSE f.code END IS DISTINCT FROM t.code
"""

SEED_CITIES_SQL = """
WITH missing AS (
  SELECT code AS city_code, code AS alias FROM cities c
  WHERE NOT EXISTS (SELECT 1 FROM city_aliases a WHERE a.city_code = c.code AND a.alias = c.code)),
top AS (SELECT coalesce(max(id), 0) AS top FROM city_aliases)
SELECT id, city_code, alias FROM city_aliases
UNION ALL
SELECT top + row_number() OVER (ORDER BY city_code) AS id, city_code, alias FROM missing, top
"""
