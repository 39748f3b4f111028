"""Checks that point a data team at rows to correct: offers left unassigned by
a spelling difference, and synthetic conversions that came too early."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.operators.asof import sum_before
from offerlake.sources.postbacks import parse_postbacks
from offerlake.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Time buckets are 2 ** level seconds long: from about an hour to more than all years that a timestamp holds.
SHORTEST_LEVEL, LONGEST_LEVEL = 12, 39


def _plain(name: str) -> Column:
    """A text without white space around it, A to Z in lower case."""
    return F.translate(F.btrim(F.col(name), F.lit(" \t\r\n")), UPPER, LOWER)


def near_misses(offers: DataFrame, memberships: DataFrame) -> DataFrame:
    """Unassigned offers that would join a smart offer if status, geo and package
    name were written alike, and which of the three differ."""
    like = (offers.where(_plain("status") == "active")
            .withColumns({"g": _plain("geo"), "p": _plain("package_name")}))
    smart = like.where("is_smart").select("g", "p", F.col("id").alias("smart_offer_id"), F.col("status").alias("s_status"),
                                          F.col("geo").alias("s_geo"), F.col("package_name").alias("s_package"))
    free = like.join(memberships.select(F.col("offer_id").alias("id")), "id", "left_anti")
    return (free.join(smart, ["g", "p"]).where(F.col("id") != F.col("smart_offer_id"))
            .select(F.col("id").alias("offer_id"), "smart_offer_id",
                    ((F.col("status") != "active") | (F.col("s_status") != "active")).alias("status_differs"),
                    (F.col("geo") != F.col("s_geo")).alias("geo_differs"),
                    (F.col("package_name") != F.col("s_package")).alias("package_differs"))
            .where("status_differs or geo_differs or package_differs"))


def early_synthetic(postbacks: DataFrame, conversions: DataFrame) -> DataFrame:
    """Synthetic postbacks with the pair's real conversions that were known, or made
    but still on their way, when they were emitted.

    Conversions are first reduced to one row per transaction. Known ones are a
    running count. One on its way goes to the two time buckets, at least as long
    as its delay, that its delay touches, and meets only postbacks emitted there.
    """
    pair = ["smart_offer_id", "publisher_id"]
    emitted = (parse_postbacks(postbacks)
               .where("is_object and id is not null and synthetic and offer_id is not null and affiliate_id is not null")
               .select(F.col("id").alias("postback_id"), F.col("offer_id").alias("smart_offer_id"),
                       F.col("affiliate_id").alias("publisher_id"), F.col("created_at").alias("emitted_at")).distinct())
    real = (conversions.where(F.col("transaction_id").isNotNull()).groupBy(*pair, "transaction_id")
            .agg(F.min("created_at").alias("made"), F.min("received_at").alias("arrived")))
    arrivals = real.where("arrived is not null").select(*pair, F.col("arrived").alias("emitted_at"),
                                                        F.lit(1).cast("long").alias("known_convs"))
    times = emitted.select(*pair, "emitted_at").distinct()
    moving = (real.withColumn("until", F.expr("coalesce(arrived, timestamp '9999-12-31')")).where("made < until")
              .groupBy(*pair, "made", "arrived", "until").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("level", F.expr("cast(greatest(ceil(log2(unix_seconds(until) - unix_seconds(made) + 1)), "
                                          f"{SHORTEST_LEVEL}) as int)"))
              .withColumn("first", F.expr("shiftright(unix_seconds(made), level)"))
              .withColumn("bucket", F.explode(F.array("first", F.col("first") + 1))))
    asked = (times.withColumn("level", F.explode(F.sequence(F.lit(SHORTEST_LEVEL), F.lit(LONGEST_LEVEL))))
             .withColumn("bucket", F.expr("shiftright(unix_seconds(emitted_at), level)")))
    transit = (asked.join(moving, [*pair, "level", "bucket"]).where("made <= emitted_at and emitted_at < until")
               .groupBy(*pair, "emitted_at").agg(F.sum("n").alias("in_transit_convs"), F.min("arrived").alias("first_arrival")))
    return (sum_before(emitted, arrivals, pair, "emitted_at", "known_convs")
            .join(transit, [*pair, "emitted_at"], "left")
            .select("postback_id", *pair, "emitted_at", "known_convs",
                    F.coalesce("in_transit_convs", F.lit(0)).alias("in_transit_convs"), "first_arrival"))


# -- entry points over a folder of tables ------------------------------------

def near_miss_memberships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offers that assignment misses only because of how a value is written."""
    return near_misses(read_table(spark, base_dir, "offers"), read_table(spark, base_dir, "memberships"))


def premature_synthetic_conversions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Synthetic conversions emitted while real ones of the pair were on their way."""
    return early_synthetic(read_table(spark, base_dir, "postbacks"), read_table(spark, base_dir, "conversions"))
