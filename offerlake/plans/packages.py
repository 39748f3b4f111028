"""Offers left out of a smart offer by one typing error in their package name.

Names are found through what is left of them without one character: two names
one error apart share such a remainder, or one is a remainder of the other. Only
names with a common remainder are compared.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.plans.assignment import find_new_memberships
from offerlake.sources.tables import read_table


def compared_name(name: Column | str) -> Column:
    """A package name without outer white space and with A to Z in lower case."""
    return F.translate(F.btrim(name, F.lit(" \t\r\n")), string.ascii_uppercase, string.ascii_lowercase)


def _remainders(names: DataFrame) -> DataFrame:
    """Hashes of each name and of the name without each of its characters."""
    size = F.char_length("name")
    places = F.sequence(F.lit(0), size)
    left = F.transform(places, lambda i: F.xxhash64("geo", F.concat(
        F.substring("name", F.lit(1), i), F.substring("name", i + 2, size))))
    # Leaving out a place past the end leaves the whole name.
    return names.select("geo", "name", F.explode(F.array_distinct(left)).alias("remainder"))


def one_error_apart(names: DataFrame, others: DataFrame) -> DataFrame:
    """``geo, name, other`` for names of equal ``geo`` that one inserted, removed
    or replaced character turns into each other."""
    right = _remainders(others).select("remainder", F.col("geo").alias("other_geo"), F.col("name").alias("other"))
    return (_remainders(names).join(right, "remainder")
            .where((F.col("geo") == F.col("other_geo")) & (F.levenshtein("name", "other", 1) == 1))
            .select("geo", "name", "other").distinct())


def misspelt(offers: DataFrame, memberships: DataFrame) -> DataFrame:
    """Active offers without any smart offer whose package name is one error
    away from an active smart offer's in the same geo.

    ``digits_only`` marks names that only differ in digits, which often belong
    to different apps.
    """
    active = (offers.where((F.col("status") == "active") & F.col("geo").isNotNull() & F.col("package_name").isNotNull())
              .select("id", "is_smart", "geo", "package_name", compared_name("package_name").alias("name")))
    held = memberships.select("offer_id").unionByName(find_new_memberships(offers, memberships).select("offer_id"))
    loose = (active.select(F.col("id").alias("offer_id"), "geo", "package_name", "name")
             .join(held, "offer_id", "left_anti"))
    smart = active.where("is_smart").select(F.col("id").alias("smart_offer_id"), "geo",
                                            F.col("package_name").alias("smart_package_name"), F.col("name").alias("other"))
    pairs = one_error_apart(loose.select("geo", "name").distinct(),
                            smart.select("geo", F.col("other").alias("name")).distinct())
    return (loose.join(pairs, ["geo", "name"]).join(smart, ["geo", "other"])
            .where("offer_id != smart_offer_id")
            .select("offer_id", "smart_offer_id", "package_name", "smart_package_name",
                    (F.translate("name", string.digits, "") == F.translate("other", string.digits, ""))
                    .alias("digits_only")))


def misspelt_packages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unassigned offers one typing error away from an active smart offer."""
    return misspelt(read_table(spark, base_dir, "offers"), read_table(spark, base_dir, "memberships"))
