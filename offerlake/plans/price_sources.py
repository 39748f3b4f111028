"""Traces smart offers' prices to the offers whose revenue they come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.plans.pricing import active_member_rows
from offerlake.session import materialize, new_run_dir
from offerlake.sources.tables import read_table


def trace_prices(offers: DataFrame, memberships: DataFrame, steps: int = 5) -> DataFrame:
    """``smart_offer_id, source_offer_id, source_is_smart, share, amount``.

    A smart offer's price is the mean of its members' revenue, so each member
    row passes on an equal share. A smart member passes on its own sources as
    they were a step before; after ``steps`` steps, what still circles among
    smart offers, or ends at one without members, is marked ``source_is_smart``.
    Shares add up to 1 and amounts to the smart offer's price after as many
    pricing cycles. Only smart offers with smart members are worked out anew in
    each step.
    """
    run = new_run_dir(offers.sparkSession, "price-sources")
    smart = offers.where("is_smart").select(F.col("id").alias("smart_offer_id"))
    rows = active_member_rows(offers, memberships).groupBy("smart_offer_id", "offer_id").agg(
        F.count(F.lit(1)).alias("times"))
    sizes = rows.groupBy("smart_offer_id").agg(F.sum("times").alias("members"))
    edges = materialize(rows.join(sizes, "smart_offer_id").join(
        smart.select(F.col("smart_offer_id").alias("offer_id"), F.lit(True).alias("nested")), "offer_id", "left")
        .select("smart_offer_id", "offer_id", (F.col("times") / F.col("members")).alias("share"),
                F.coalesce("nested", F.lit(False)).alias("nested")), f"{run}/edges")
    nested = edges.where("nested")
    plain = edges.where("not nested").select("smart_offer_id", F.col("offer_id").alias("source_offer_id"), "share")
    itself = smart.select("smart_offer_id", F.col("smart_offer_id").alias("source_offer_id"), F.lit(1.0).alias("share"))
    settled = (plain.join(nested, "smart_offer_id", "left_anti")
               .unionByName(itself.join(edges, "smart_offer_id", "left_anti")))
    begun = plain.join(nested, "smart_offer_id", "left_semi")
    sources = itself
    for step in range(1, steps + 1):
        passed = (nested.select("smart_offer_id", F.col("offer_id").alias("member"), F.col("share").alias("part"))
                  .join(sources.withColumnRenamed("smart_offer_id", "member"), "member")
                  .select("smart_offer_id", "source_offer_id", (F.col("part") * F.col("share")).alias("share")))
        moving = begun.unionByName(passed).groupBy("smart_offer_id", "source_offer_id").agg(F.sum("share").alias("share"))
        sources = settled.unionByName(materialize(moving, f"{run}/step={step}"))
    stored = offers.select(F.col("id").alias("source_offer_id"), F.col("is_smart").alias("source_is_smart"), "revenue")
    return sources.join(stored, "source_offer_id").select(
        "smart_offer_id", "source_offer_id", "source_is_smart", "share",
        (F.col("share") * F.coalesce("revenue", F.lit(0.0))).alias("amount"))


def price_sources(spark: SparkSession, base_dir: str, steps: int = 5) -> DataFrame:
    """Offers that each smart offer's price comes from, with their shares."""
    return trace_prices(read_table(spark, base_dir, "offers"), read_table(spark, base_dir, "memberships"), steps)
