"""Assignment: put unassigned active offers into matching smart offers and
link every member offer to the system publisher.

Candidates are filtered (active, not yet a member, non-NULL geo and package)
*before* the geo/package equi-join, so the join only fans out to the pairs
that become output rows. Adaptive execution splits a hot geo/package group
across tasks. The link step is a distinct on member ids followed by an anti
join on the (offer, system publisher) key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.settings import SYSTEM_PUBLISHER_ID
from offerlake.sources.store import TableStore, append, open_run_store
from offerlake.sources.tables import read_parquet, read_table, schema_of


# -- transformations ---------------------------------------------------------

def find_new_memberships(offers: DataFrame, memberships: DataFrame) -> DataFrame:
    """Pairs ``(offer_id, smart_offer_id)`` that assignment adds.

    A smart offer (active) gains every other active offer with exactly equal,
    non-NULL geo and package that is not yet a member anywhere.
    """
    active = offers.where((F.col("status") == "active")
                          & F.col("geo").isNotNull() & F.col("package_name").isNotNull())
    smart = active.where(F.col("is_smart")).select(
        F.col("id").alias("smart_offer_id"), "geo", "package_name")
    candidates = (active.select(F.col("id").alias("offer_id"), "geo", "package_name")
                  .join(memberships.select("offer_id").distinct(), "offer_id", "left_anti"))
    return (candidates.join(smart, ["geo", "package_name"])
            .where(F.col("offer_id") != F.col("smart_offer_id"))
            .select("offer_id", "smart_offer_id"))


def as_membership_rows(pairs: DataFrame) -> DataFrame:
    """New membership rows: weight and category are not set yet."""
    return pairs.select("offer_id", "smart_offer_id",
                        F.lit(None).cast("double").alias("weight"),
                        F.lit(None).cast("string").alias("category"))


def assign_memberships(offers: DataFrame, memberships: DataFrame) -> DataFrame:
    """The memberships table after assignment appends its new pairs."""
    new = as_membership_rows(find_new_memberships(offers, memberships))
    return memberships.select("offer_id", "smart_offer_id", "weight", "category").unionByName(new)


def system_publisher_links(memberships: DataFrame, publisher_links: DataFrame,
                           publisher_id: int = SYSTEM_PUBLISHER_ID) -> DataFrame:
    """Live links to the system publisher for member offers that lack one."""
    existing = (publisher_links.where(F.col("publisher_id") == publisher_id)
                .select("offer_id"))
    return (memberships.select("offer_id").distinct()
            .join(existing, "offer_id", "left_anti")
            .select("offer_id",
                    F.lit(publisher_id).cast("bigint").alias("publisher_id"),
                    F.lit(True).alias("is_active"),
                    F.lit(None).cast("double").alias("payout")))


def link_members(memberships: DataFrame, publisher_links: DataFrame,
                 publisher_id: int = SYSTEM_PUBLISHER_ID) -> DataFrame:
    """The publisher_links table after every member gets its system link."""
    links = publisher_links.select("offer_id", "publisher_id", "is_active", "payout")
    return links.unionByName(system_publisher_links(memberships, links, publisher_id))


def offers_without_smart_offer(offers: DataFrame, memberships: DataFrame) -> DataFrame:
    """Active ordinary offers in no smart offer and with none to join."""
    smart = (offers.where(F.col("is_smart") & (F.col("status") == "active"))
             .select("geo", "package_name"))
    return (offers.where(~F.col("is_smart") & (F.col("status") == "active"))
            .select(F.col("id").alias("offer_id"), "geo", "package_name", "revenue")
            .join(memberships.select("offer_id"), "offer_id", "left_anti")
            .join(smart, ["geo", "package_name"], "left_anti")
            .select("offer_id", "geo", "package_name", "revenue"))


# -- jobs that write -----------------------------------------------------------

def run_assignment(store: TableStore, publisher_id: int = SYSTEM_PUBLISHER_ID) -> DataFrame:
    """Append new memberships and system links to the store and publish.

    Returns the new membership pairs. A second run finds nothing to add.
    """
    version = store.current_version()
    tables = store.locations(version)
    offers = store.read("offers", version)
    memberships = store.read("memberships", version)
    new_part = store.write_part(
        "memberships", as_membership_rows(find_new_memberships(offers, memberships)))
    tables = append(tables, "memberships", new_part)
    memberships_now = read_parquet(store.spark, tables["memberships"], schema_of("memberships"))
    links = store.read("publisher_links", version)
    links_part = store.write_part(
        "publisher_links", system_publisher_links(memberships_now, links, publisher_id))
    tables = append(tables, "publisher_links", links_part)
    store.publish(version + 1, tables)
    return read_parquet(store.spark, new_part, schema_of("memberships"),
                        ["offer_id", "smart_offer_id"])


def run_system_links(store: TableStore, publisher_id: int = SYSTEM_PUBLISHER_ID) -> DataFrame:
    """Append missing system-publisher links for current members and publish."""
    version = store.current_version()
    tables = store.locations(version)
    new = system_publisher_links(store.read("memberships", version),
                                 store.read("publisher_links", version), publisher_id)
    part = store.write_part("publisher_links", new)
    store.publish(version + 1, append(tables, "publisher_links", part))
    return read_parquet(store.spark, part, schema_of("publisher_links"))


# -- entry points over a folder of tables ------------------------------------

def new_memberships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs that assignment would add, without writing them."""
    return find_new_memberships(read_table(spark, base_dir, "offers"),
                                read_table(spark, base_dir, "memberships"))


def memberships_assigned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole memberships table after assignment appends its pairs."""
    return assign_memberships(read_table(spark, base_dir, "offers"),
                              read_table(spark, base_dir, "memberships"))


def publisher_links_assigned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole publisher_links table after members get system links."""
    return link_members(read_table(spark, base_dir, "memberships"),
                        read_table(spark, base_dir, "publisher_links"))


def unassigned_active_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active ordinary offers that no smart offer covers."""
    return offers_without_smart_offer(read_table(spark, base_dir, "offers"),
                                      read_table(spark, base_dir, "memberships"))


def assign_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assign offers and link members in a fresh store; returns the new membership pairs.

    The store starts from ``base_dir``'s tables and publishes one new version.
    """
    return run_assignment(open_run_store(spark, base_dir, "assign"))


def link_system_publisher_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append missing system-publisher links in a fresh store; returns the links added."""
    return run_system_links(open_run_store(spark, base_dir, "links"))


# -- reference SQL (DuckDB) ---------------------------------------------------

SYSTEM_LINKS_SQL = """
SELECT DISTINCT m.offer_id, CAST(1248 AS BIGINT) AS publisher_id, true AS is_active,
       CAST(NULL AS DOUBLE) AS payout
FROM memberships m
WHERE NOT EXISTS (SELECT 1 FROM publisher_links l
                  WHERE l.offer_id = m.offer_id AND l.publisher_id = 1248)
"""

PUBLISHER_LINKS_ASSIGNED_SQL = f"""
SELECT offer_id, publisher_id, is_active, payout FROM publisher_links
UNION ALL
{SYSTEM_LINKS_SQL}
"""

UNASSIGNED_ACTIVE_OFFERS_SQL = """
SELECT o.id AS offer_id, o.geo, o.package_name, o.revenue
FROM offers o
WHERE NOT o.is_smart AND o.status = 'active'
  AND NOT EXISTS (SELECT 1 FROM memberships m WHERE m.offer_id = o.id)
  AND NOT EXISTS (SELECT 1 FROM offers s
                  WHERE s.is_smart AND s.status = 'active'
                    AND s.geo = o.geo AND s.package_name = o.package_name)
"""
