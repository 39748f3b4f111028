"""How far the refresh trails the trackers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.operators.asof import latest_before
from offerlake.sources.tables import read_table


def run_lags(runs: DataFrame, arrivals: DataFrame, conversions: DataFrame) -> DataFrame:
    """Newest facts that each published run had seen, and its lag behind them.

    A run saw what had arrived by its ``read_at``. The runs' order of publishing
    does not matter.
    """
    published = runs.where("published_at is not null").withColumn("at", F.col("read_at"))
    clicks = arrivals.select(F.col("loaded_at").alias("at"), F.col("stat_hour").alias("newest_click_hour"))
    convs = conversions.select(F.col("received_at").alias("at"), F.col("created_at").alias("newest_conversion_at"))
    seen = latest_before(published, clicks, [], "at", "newest_click_hour", bucket_seconds=60)
    seen = latest_before(seen, convs, [], "at", "newest_conversion_at", bucket_seconds=60)
    newest = F.greatest("newest_click_hour", "newest_conversion_at")
    lag = F.floor((F.unix_micros("published_at") - F.unix_micros("newest_fact_at")) / 1_000_000)
    return seen.withColumn("newest_fact_at", newest).select(
        "run_id", "published_at", "newest_click_hour", "newest_conversion_at", "newest_fact_at",
        lag.cast("long").alias("lag_seconds"))


def refresh_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest fact that each published run saw, and how far behind it came out."""
    return run_lags(read_table(spark, base_dir, "refresh_runs"), read_table(spark, base_dir, "click_arrivals"),
                    read_table(spark, base_dir, "conversions"))


# -- reference SQL (DuckDB) ---------------------------------------------------

REFRESH_LAG_SQL = """
WITH t AS (
  SELECT loaded_at AS seen, MAX(stat_hour) AS h, NULL AS c FROM click_arrivals GROUP BY 1
  UNION ALL SELECT received_at, NULL, MAX(created_at) FROM conversions GROUP BY 1
  UNION ALL SELECT read_at, NULL, NULL FROM refresh_runs),
s AS (SELECT DISTINCT seen, MAX(h) OVER (ORDER BY seen) AS h, MAX(c) OVER (ORDER BY seen) AS c FROM t)
SELECT run_id, published_at, h AS newest_click_hour, c AS newest_conversion_at, GREATEST(h, c) AS newest_fact_at,
       CAST(FLOOR((epoch_us(published_at) - epoch_us(GREATEST(h, c))) / 1000000.0) AS BIGINT) AS lag_seconds
FROM refresh_runs JOIN s ON s.seen = read_at WHERE published_at IS NOT NULL
"""
