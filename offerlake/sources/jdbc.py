"""JDBC reads and writes for the relational store and the event database.

Reads declare their column types (``customSchema``) and split large tables
into parallel range scans on a numeric column, so each executor pulls one
slice and filters and projections are pushed into the database's query.
Writes append inserts in bulk; Spark's JDBC writer cannot update rows, so
changed rows go to staging tables and :func:`update_statements` gives the
set-based statements that apply them in one transaction per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlake import schemas
from offerlake.plans.ranking import rank_offers


def ddl_of(schema: T.StructType) -> str:
    """``customSchema`` text: column names with Spark SQL types."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: dict[str, str] | None = None) -> tuple[int, int]:
    """Smallest and largest value of ``column``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def read_jdbc(spark: SparkSession, url: str, table: str, schema: T.StructType,
              partition_column: str | None = None, num_partitions: int = 64,
              bounds: tuple[int, int] | None = None,
              properties: dict[str, str] | None = None, fetch_size: int = 10000) -> DataFrame:
    """Read ``table`` with declared types, in parallel ranges of ``partition_column``.

    Bounds only shape the ranges (rows outside them still land in the first
    or last range), so the result never depends on how the read is split.
    """
    props = dict(properties or {})
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("customSchema", ddl_of(schema)).option("fetchsize", fetch_size))
    for key, value in props.items():
        reader = reader.option(key, value)
    if partition_column:
        lo, hi = bounds or column_bounds(spark, url, table, partition_column, props)
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lo).option("upperBound", max(hi, lo + 1))
                  .option("numPartitions", num_partitions))
    return reader.load().select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def ranking_from_databases(spark: SparkSession, relational_url: str, events_url: str,
                           memberships_table: str, clicks_table: str, conversions_table: str,
                           relational_props: dict[str, str] | None = None,
                           events_props: dict[str, str] | None = None,
                           num_partitions: int = 64) -> DataFrame:
    """Rank member offers reading memberships from the relational store and
    both fact tables from the event database, in parallel offer-id ranges."""
    memberships = read_jdbc(spark, relational_url, memberships_table, schemas.MEMBERSHIPS,
                            properties=relational_props)
    clicks = read_jdbc(spark, events_url, clicks_table,
                       T.StructType([schemas.CLICK_COUNTS["offer_id"], schemas.CLICK_COUNTS["clicks"]]),
                       "offer_id", num_partitions, properties=events_props)
    conversions = read_jdbc(spark, events_url, conversions_table,
                            T.StructType([schemas.CONVERSIONS["offer_id"], schemas.CONVERSIONS["revenue"]]),
                            "offer_id", num_partitions, properties=events_props)
    return rank_offers(memberships, clicks, conversions)


def append_rows(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 10000) -> None:
    """Bulk-insert ``df`` into ``table``."""
    (df.write.format("jdbc").option("url", url).option("dbtable", table)
     .option("batchsize", batch_size).options(**(properties or {})).mode("append").save())


def stage_rows(df: DataFrame, url: str, staging_table: str,
               properties: dict[str, str] | None = None) -> None:
    """Replace ``staging_table`` with ``df`` (truncating keeps its definition)."""
    (df.write.format("jdbc").option("url", url).option("dbtable", staging_table)
     .option("truncate", "true").options(**(properties or {})).mode("overwrite").save())


def update_statements(table: str, staging_table: str, keys: list[str],
                      columns: list[str]) -> list[str]:
    """Set-based statements applying staged rows to ``table`` in one transaction."""
    sets = ", ".join(f"{c} = s.{c}" for c in columns)
    match = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    return ["BEGIN",
            f"UPDATE {table} AS t SET {sets} FROM {staging_table} AS s WHERE {match}",
            "COMMIT"]
