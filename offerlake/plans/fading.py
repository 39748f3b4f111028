"""Labels that time has overtaken: members ranked good that no longer convert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions import rules
from offerlake.settings import WAIT_CLICKS
from offerlake.sources.tables import read_table


def good_without_recent_conversions(memberships: DataFrame, click_counts: DataFrame, conversions: DataFrame,
                                    clicks_allowed: int = WAIT_CLICKS) -> DataFrame:
    """Good members with more than ``clicks_allowed`` clicks since their last conversion.

    Ranking looks at all time, so one early conversion keeps an offer good for
    ever. The hour of the last conversion counts only if that conversion fell
    exactly on its start. Clicks shrink to one row per offer and hour before
    they meet the conversions, so a busy offer fills no task.
    """
    members = memberships.select("offer_id").distinct()
    converted = (conversions.groupBy("offer_id")
                 .agg(F.count(F.lit(1)).alias("convs"), F.sum("revenue").alias("revenue"),
                      F.max("created_at").alias("last_conversion_at"))
                 .join(members, "offer_id", "left_semi"))
    hours = click_counts.groupBy("offer_id", "stat_hour").agg(F.sum("clicks").alias("clicks"))
    since = F.when(F.col("stat_hour") >= F.col("last_conversion_at"), F.col("clicks")).otherwise(0)
    return (hours.join(converted, "offer_id").groupBy("offer_id", "convs", "revenue", "last_conversion_at")
            .agg(F.sum("clicks").alias("clicks"), F.sum(since).alias("clicks_since"))
            .where(F.col("clicks_since") > clicks_allowed)
            .select("offer_id", "convs", rules.weight("revenue", "clicks").alias("weight"),
                    "last_conversion_at", "clicks_since"))


def faded_good_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offers still labelled good though their conversions have dried up."""
    return good_without_recent_conversions(*(read_table(spark, base_dir, t) for t in (
        "memberships", "click_counts", "conversions")))


# -- reference SQL (DuckDB) ---------------------------------------------------

FADED_GOOD_OFFERS_SQL = """
WITH v AS (SELECT offer_id, COUNT(*) AS convs, SUM(revenue) AS revenue, MAX(created_at) AS last_conversion_at
           FROM conversions WHERE offer_id IN (SELECT offer_id FROM memberships) GROUP BY 1)
SELECT v.offer_id, v.convs, v.revenue / SUM(c.clicks) * 100000 AS weight, v.last_conversion_at,
       CAST(SUM(c.clicks) FILTER (c.stat_hour >= v.last_conversion_at) AS BIGINT) AS clicks_since
FROM v JOIN click_counts c ON c.offer_id = v.offer_id
GROUP BY v.offer_id, v.convs, v.revenue, v.last_conversion_at
HAVING SUM(c.clicks) FILTER (c.stat_hour >= v.last_conversion_at) > 10000
"""
