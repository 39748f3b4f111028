"""Cheap estimates over the click log and the ranking.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``), whose
per-group state is a fixed-size register array, so a hot group costs no more
memory than a cold one. Percentiles use ``percentile_approx`` (a mergeable
quantile summary). Heavy publishers come from a map-side-combined count per
publisher, compared with the total taken from that same aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions import clicks as C
from offerlake.plans.ranking import offer_ranking
from offerlake.sources.tables import read_table


def daily_unique_click_estimate(click_log: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Usable click rows per day and an estimate of their distinct ids."""
    return (click_log.where(C.is_usable_click_id("id"))
            .select("click_date", C.compact_click_id("id").alias("key"))
            .groupBy("click_date")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.approx_count_distinct("key", rsd).alias("unique_ids")))


def distinct_publisher_estimate(click_log: DataFrame) -> DataFrame:
    """Clicks and distinct publishers per smart offer.

    One pass: clicks are counted per smart offer and publisher first, which
    absorbs hot pairs in the map tasks, and these counts per smart offer. The
    result is exact at every size.
    """
    return (click_log.where(F.col("smart_offer_id") > 0)
            .groupBy("smart_offer_id", "publisher_id").agg(F.count(F.lit(1)).alias("clicks"))
            .groupBy("smart_offer_id").agg(F.sum("clicks").alias("clicks"),
                                           F.count("publisher_id").alias("publishers")))


def heavy_publishers(click_log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Publishers sending at least ``min_share`` of all click rows."""
    per_publisher = click_log.groupBy("publisher_id").agg(F.count(F.lit(1)).alias("est_clicks"))
    total = per_publisher.select(F.sum("est_clicks")).scalar()
    return per_publisher.where(F.col("est_clicks") >= F.lit(min_share) * total)


def weight_percentiles(ranking: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of member weights per category."""
    q = F.percentile_approx("weight", [0.5, 0.9, 0.99], accuracy)
    return (ranking.where(F.col("weight").isNotNull())
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("offers"), q.alias("q"))
            .select("category", "offers", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


# -- entry points over a folder of tables ------------------------------------

def approx_daily_unique_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct click ids per day, next to exact row counts."""
    return daily_unique_click_estimate(read_table(spark, base_dir, "click_log"))


def approx_distinct_publishers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct publishers per smart offer."""
    return distinct_publisher_estimate(read_table(spark, base_dir, "click_log"))


def approx_heavy_publishers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publishers with at least one percent of all clicks."""
    return heavy_publishers(read_table(spark, base_dir, "click_log", ["publisher_id"]))


def approx_weight_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight percentiles per ranking category."""
    return weight_percentiles(offer_ranking(spark, base_dir))
