"""Suggestions drawn from what users chose and typed: related cities and missing aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.joins import broadcast_if_small
from ..sources.tables import read_table
from .cities import available_cities, unresolved_city_texts_job


def related_cities(history: DataFrame, cities: DataFrame, most: int = 3) -> DataFrame:
    """For every city the ``most`` available cities whose choosers overlap most with its own.

    ``similarity`` is the share of users who chose both cities among those who chose either. Users
    are first counted by the set of cities they chose, so pairs are formed once for each set.
    """
    known = broadcast_if_small(cities.select(F.col("code").alias("city_code")).distinct())
    chosen = (history.where(F.col("user_id").isNotNull()).select("user_id", "city_code").distinct()
              .join(known, "city_code"))
    sets = (chosen.groupBy("user_id").agg(F.array_sort(F.collect_list("city_code")).alias("codes"))
            .groupBy("codes").agg(F.count("*").alias("users")))
    pairs = (sets.select("codes", "users", F.explode("codes").alias("city_code"))
             .select("city_code", "users", F.explode("codes").alias("related_code"))
             .groupBy("city_code", "related_code").agg(F.sum("users").alias("common_users")))
    # A city paired with itself counts all its users.
    own = pairs.where(F.col("city_code") == F.col("related_code"))
    size, related_size = (own.select(F.col("city_code").alias(c), F.col("common_users").alias(n))
                          for c, n in (("city_code", "_n"), ("related_code", "_m")))
    offered = available_cities(cities).select(F.col("code").alias("related_code")).distinct()
    either = F.col("_n") + F.col("_m") - F.col("common_users")
    best = Window.partitionBy("city_code").orderBy(F.desc("similarity"), "related_code")
    return (pairs.where(F.col("city_code") != F.col("related_code")).join(offered, "related_code")
            .join(size, "city_code").join(related_size, "related_code")
            .withColumn("similarity", F.col("common_users") / either)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .select("city_code", "rank", "related_code", "common_users", "similarity"))


def related_cities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return related_cities(read_table(spark, tables_dir, "user_city_history"),
                          read_table(spark, tables_dir, "cities"))


def suggest_city_aliases(texts: DataFrame, aliases: DataFrame, cities: DataFrame) -> DataFrame:
    """The closest alias of an active city for each typed text that finds none.

    ``texts`` has ``search_key``, ``requests`` and ``users``. An alias fits if at most one in four
    characters of the text has to be edited. Ties go to the first alias, then the first city code.
    """
    active = cities.where("is_active").select(F.col("code").alias("city_code")).distinct()
    # An alias of m characters only fits texts of 4/5 m to 4/3 m, so texts meet aliases by length.
    m = F.length("alias")
    lengths = F.sequence(F.ceil(m * 4 / 5).cast("int"), F.floor(m * 4 / 3).cast("int"))
    candidates = (aliases.join(active, "city_code").select(F.lower("alias").alias("alias"), F.col("city_code").alias("code"))
                  .where(m > 0).distinct().select("alias", "code", F.explode(lengths).alias("length")))
    distance = F.levenshtein("search_key", "alias")
    closest = F.min(F.struct(distance.alias("distance"), "alias", "code")).alias("best")
    return (texts.withColumn("length", F.length("search_key")).join(broadcast_if_small(candidates), "length")
            .where(distance * 4 <= F.col("length"))
            .groupBy("search_key", "requests", "users").agg(closest)
            .select("search_key", "requests", "users", "best.alias", "best.code", "best.distance"))


def suggest_city_aliases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suggest_city_aliases(unresolved_city_texts_job(spark, tables_dir),
                                read_table(spark, tables_dir, "city_aliases"),
                                read_table(spark, tables_dir, "cities"))


RELATED_CITIES_SQL = """
WITH chosen AS (
  SELECT DISTINCT user_id, city_code FROM user_city_history
  WHERE user_id IS NOT NULL AND city_code IN (SELECT code FROM cities)),
sizes AS (SELECT city_code, count(*) AS n FROM chosen GROUP BY city_code),
pairs AS (
  SELECT a.city_code, b.city_code AS related_code, count(*) AS common_users
  FROM chosen a JOIN chosen b ON a.user_id = b.user_id AND a.city_code <> b.city_code GROUP BY 1, 2),
scored AS (
  SELECT p.*, p.common_users / (x.n + y.n - p.common_users) AS similarity
  FROM pairs p JOIN sizes x ON x.city_code = p.city_code JOIN sizes y ON y.city_code = p.related_code
  WHERE p.related_code IN (
    SELECT code FROM cities WHERE is_active AND channel_url IS NOT NULL AND channel_url <> ''))
SELECT city_code, CAST(rank AS INTEGER) AS rank, related_code, common_users, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY city_code ORDER BY similarity DESC, related_code) AS rank
  FROM scored) WHERE rank <= 3
"""
