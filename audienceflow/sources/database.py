"""Import the bot's tables from its live database over JDBC.

The bot keeps its tables in PostgreSQL, or in SQLite when no server is
configured. SQLite stores booleans as 0/1 and timestamps as text, in two
forms (``2025-03-01T12:00:00.5`` and ``2025-03-01 12:00:00``), and compares
them as text; the import casts both to the declared schema so that every
job sees real booleans and instants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import SCHEMAS


def _cast(col: Column, source: T.DataType, target: T.DataType) -> Column:
    if isinstance(target, T.BooleanType) and isinstance(source, T.NumericType):
        return col != 0
    if isinstance(target, T.TimestampType) and isinstance(source, T.StringType):
        return F.to_timestamp(F.replace(col, F.lit("T"), F.lit(" ")))
    if isinstance(target, T.DateType) and isinstance(source, T.StringType):
        return F.to_date(F.substring(col, 1, 10))
    return col.cast(target)


def normalise_imported(df: DataFrame, table: str) -> DataFrame:
    """Cast an imported table to its declared schema (missing columns become null)."""
    source = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in SCHEMAS[table].fields:
        if field.name in source:
            cols.append(_cast(F.col(field.name), source[field.name], field.dataType)
                        .alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_database_table(spark: SparkSession, url: str, table: str,
                        properties: dict[str, str] | None = None,
                        partition_column: str = "id", num_partitions: int = 64) -> DataFrame:
    """Read one of the bot's tables over JDBC in ``num_partitions`` parallel id ranges.

    The id bounds come from one small query, so every executor reads its own
    slice of the table; a table without rows, or without an integer
    partition column, is read in one piece.
    """
    if table not in SCHEMAS:
        raise ValueError(f"unknown table {table!r}")
    props = dict(properties or {})
    field = SCHEMAS[table][partition_column] if partition_column in SCHEMAS[table].names else None
    if field is not None and isinstance(field.dataType, (T.LongType, T.IntegerType)):
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                 f"FROM {table}) bounds", properties=props).first()
        if bounds is not None and bounds.lo is not None:
            df = spark.read.jdbc(url, table, column=partition_column, lowerBound=int(bounds.lo),
                                 upperBound=int(bounds.hi) + 1, numPartitions=num_partitions,
                                 properties=props)
            return normalise_imported(df, table)
    return normalise_imported(spark.read.jdbc(url, table, properties=props), table)
