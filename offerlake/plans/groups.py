"""Groups of smart offers whose prices feed each other through nested
memberships (a smart offer that is a member of another)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.operators.components import component_summary
from offerlake.sources.tables import read_table


def nested_edges(offers: DataFrame, memberships: DataFrame) -> DataFrame:
    """Membership edges whose both ends are smart offers."""
    smart = offers.where(F.col("is_smart")).select("id")
    return (memberships.select(F.col("offer_id").alias("src"), F.col("smart_offer_id").alias("dst"))
            .join(smart.withColumnRenamed("id", "src"), "src", "left_semi")
            .join(smart.withColumnRenamed("id", "dst"), "dst", "left_semi"))


def offer_groups(offers: DataFrame, memberships: DataFrame) -> DataFrame:
    """``offer_id, group_id, size, edges`` for every smart offer with a nested edge."""
    return (component_summary(nested_edges(offers, memberships))
            .select(F.col("vertex").alias("offer_id"), F.col("component").alias("group_id"),
                    "size", "edges"))


def nested_offer_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected groups of smart offers linked by nested memberships."""
    return offer_groups(read_table(spark, base_dir, "offers"),
                        read_table(spark, base_dir, "memberships"))


NESTED_OFFER_GROUPS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT least(m.offer_id, m.smart_offer_id) AS a, greatest(m.offer_id, m.smart_offer_id) AS b
  FROM memberships m
  JOIN offers o1 ON o1.id = m.offer_id AND o1.is_smart
  JOIN offers o2 ON o2.id = m.smart_offer_id AND o2.is_smart
  WHERE m.offer_id <> m.smart_offer_id),
u AS (SELECT a AS x, b AS y FROM e UNION SELECT b, a FROM e),
reach(v, r) AS (
  SELECT x, x FROM u
  UNION
  SELECT reach.v, u.y FROM reach JOIN u ON u.x = reach.r),
g AS (SELECT v, MIN(r) AS group_id FROM reach GROUP BY v),
s AS (SELECT group_id, COUNT(*) AS size FROM g GROUP BY group_id),
c AS (SELECT g.group_id, COUNT(*) AS edges FROM e JOIN g ON g.v = e.a GROUP BY g.group_id)
SELECT g.v AS offer_id, g.group_id, s.size, c.edges
FROM g JOIN s ON s.group_id = g.group_id JOIN c ON c.group_id = g.group_id
"""
