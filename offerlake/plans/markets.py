"""Earnings by geo, app package and publisher, with subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions import rules
from offerlake.sources.tables import read_table

#: Grouping columns of each level of the report.
LEVELS = {
    "total": [],
    "geo": ["geo"],
    "package": ["geo", "package_name"],
    "publisher": ["publisher_id"],
    "detail": ["geo", "package_name", "publisher_id"],
}
SUMS = ["clicks", "convs", "revenue"]


def market_earnings(offers: DataFrame, click_counts: DataFrame, conversions: DataFrame) -> DataFrame:
    """Clicks, conversions, revenue and weight of every group of every level.

    Facts shrink to one row per offer and publisher before they meet the offers,
    and each fact table is read once for all levels. ``level`` tells a NULL that
    stands in the offers (or for an unknown offer) from a column that the level
    does not group by.
    """
    zero = F.lit(0).cast("long")
    facts = (click_counts.select("offer_id", "publisher_id", "clicks", zero.alias("convs"), F.lit(0.0).alias("revenue"))
             .unionByName(conversions.select("offer_id", "publisher_id", zero.alias("clicks"),
                                             F.lit(1).cast("long").alias("convs"), "revenue"))
             .groupBy("offer_id", "publisher_id").agg(*[F.sum(c).alias(c) for c in SUMS]))
    places = offers.select(F.col("id").alias("offer_id"), "geo", "package_name")
    columns = LEVELS["detail"]
    detail = facts.join(places, "offer_id", "left").groupBy(*columns).agg(*[F.sum(c).alias(c) for c in SUMS])
    # A grouping id has a bit for each column that is not grouped by.
    level = F.create_map(*[F.lit(part) for name, kept in LEVELS.items() for part in (
        sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in kept), name)])
    return (detail.groupingSets([[F.col(c) for c in kept] for kept in LEVELS.values()], *columns)
            .agg(F.grouping_id().cast("int").alias("id"), *[F.sum(c).alias(c) for c in SUMS])
            .select(level[F.col("id")].alias("level"), *columns, *SUMS, rules.weight("revenue", "clicks").alias("weight")))


def earnings_by_market(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks, conversions and earnings per market and publisher, with subtotals."""
    return market_earnings(read_table(spark, base_dir, "offers"), read_table(spark, base_dir, "click_counts"),
                           read_table(spark, base_dir, "conversions"))


# -- reference SQL (DuckDB) ---------------------------------------------------

EARNINGS_BY_MARKET_SQL = """
WITH f AS (SELECT offer_id, publisher_id, clicks, 0 AS convs, 0.0 AS revenue FROM click_counts
           UNION ALL SELECT offer_id, publisher_id, 0, 1, revenue FROM conversions),
d AS (SELECT o.geo, o.package_name, f.* FROM f LEFT JOIN offers o ON o.id = f.offer_id),
s AS (SELECT 'total' AS level, NULL AS geo, NULL AS package_name, CAST(NULL AS BIGINT) AS publisher_id, SUM(clicks) AS clicks,
             SUM(convs) AS convs, SUM(revenue) AS revenue FROM d
      UNION ALL SELECT 'geo', geo, NULL, NULL, SUM(clicks), SUM(convs), SUM(revenue) FROM d GROUP BY geo
      UNION ALL SELECT 'package', geo, package_name, NULL, SUM(clicks), SUM(convs), SUM(revenue) FROM d
                GROUP BY geo, package_name
      UNION ALL SELECT 'publisher', NULL, NULL, publisher_id, SUM(clicks), SUM(convs), SUM(revenue) FROM d
                GROUP BY publisher_id
      UNION ALL SELECT 'detail', geo, package_name, publisher_id, SUM(clicks), SUM(convs), SUM(revenue) FROM d
                GROUP BY geo, package_name, publisher_id)
SELECT level, geo, package_name, publisher_id, CAST(clicks AS BIGINT) AS clicks, CAST(convs AS BIGINT) AS convs, revenue,
       CASE WHEN clicks > 0 THEN revenue / clicks * 100000 END AS weight
FROM s WHERE clicks IS NOT NULL
"""
