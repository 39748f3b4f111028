"""What publishers get: a feed of the offers they may promote, and a statement
of what they are owed."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.plans.assignment import run_assignment
from offerlake.plans.pricing import run_pricing
from offerlake.sources.store import TableStore, open_run_store, replace
from offerlake.sources.tables import read_table

FEED = ("publisher_id long, offer_id long, is_smart boolean, geo string, package_name string, payout double, "
        "bucket int")
FEED_COLUMNS = ["publisher_id", "offer_id", "is_smart", "geo", "package_name", "payout"]
#: Folders that a feed is split into; a publisher's rows all lie in one.
FEED_BUCKETS = 64
STATEMENT = ("publisher_id long, billed_offer_id long, convs long, chargebacks long, unpriced long, owed double, "
             "taken_back double")


# -- transformations ---------------------------------------------------------

def live_links(offers: DataFrame, publisher_links: DataFrame) -> DataFrame:
    """Every live link to an active offer, with the payout its publisher gets.

    A link without a payout pays the offer's default.
    """
    active = offers.where("status = 'active'").select(
        F.col("id").alias("offer_id"), "is_smart", "geo", "package_name", "default_payout")
    return (publisher_links.where("is_active").join(active, "offer_id")
            .withColumn("payout", F.coalesce("payout", "default_payout")).select(FEED_COLUMNS))


def settle(conversions: DataFrame, states: list[tuple[dt.datetime | None, DataFrame, DataFrame]]) -> DataFrame:
    """What each publisher is owed per billed offer, at the payouts in force at the time.

    ``states`` holds, in order of time, when each state was published (None: from
    the start), its offers and its publisher links. Rows that differ at most in
    ``received_at`` are one conversion. Negative revenue is a charge-back. The
    link's payout counts, whether it is live or not, else the offer's default;
    what has neither is unpriced. Conversions shrink to one row per publisher,
    offer and state before they meet the prices.
    """
    state = F.lit(0)
    for number, (since, _, _) in enumerate(states[1:], 1):
        state = F.when(F.col("created_at") >= F.lit(since), number).otherwise(state)
    billed = F.when(F.col("smart_offer_id") > 0, F.col("smart_offer_id")).otherwise(F.col("offer_id"))
    key = ["billed_offer_id", "publisher_id", "state"]
    back = F.coalesce(F.col("revenue") < 0, F.lit(False))
    made = (conversions.drop("received_at").distinct()
            .select(billed.alias("billed_offer_id"), "publisher_id", state.alias("state"), back.alias("back"))
            .groupBy(*key).agg(F.count_if(~F.col("back")).alias("convs"), F.count_if("back").alias("chargebacks")))
    links = reduce(DataFrame.unionByName, [
        links.where("payout is not null").select(F.col("offer_id").alias("billed_offer_id"), "publisher_id",
                                                 F.lit(n).alias("state"), "payout")
        for n, (_, _, links) in enumerate(states)]).groupBy(*key).agg(F.max("payout").alias("payout"))
    defaults = reduce(DataFrame.unionByName, [
        offers.select(F.col("id").alias("billed_offer_id"), F.lit(n).alias("state"), "default_payout")
        for n, (_, offers, _) in enumerate(states)])
    price = F.coalesce("payout", "default_payout")
    none = F.lit(0.0)
    return (made.join(links, key, "left").join(defaults, ["billed_offer_id", "state"], "left")
            .withColumn("price", price).groupBy("publisher_id", "billed_offer_id")
            .agg(F.sum("convs").alias("convs"), F.sum("chargebacks").alias("chargebacks"),
                 F.sum(F.when(F.col("price").isNull(), F.col("convs") + F.col("chargebacks")).otherwise(0)).alias("unpriced"),
                 F.coalesce(F.sum(F.col("price") * F.col("convs")), none).alias("owed"),
                 F.coalesce(F.sum(F.col("price") * F.col("chargebacks")), none).alias("taken_back")))


# -- jobs that write -----------------------------------------------------------

def run_feed(store: TableStore) -> DataFrame:
    """Replace the stored feed by one built from the store's current tables.

    The new feed appears with its manifest, so readers see the old one or the
    new one as a whole.
    """
    version = store.current_version()
    rows = live_links(store.read("offers", version), store.read("publisher_links", version)).withColumn(
        "bucket", F.pmod("publisher_id", F.lit(FEED_BUCKETS)).cast("int"))
    part = store.write_part(
        "publisher_feed", rows.repartitionByRange("bucket", "publisher_id", "offer_id")
        .sortWithinPartitions("bucket", "publisher_id", "offer_id"), partition_by=["bucket"])
    store.publish(version + 1, replace(store.locations(version), "publisher_feed", part))
    return read_feed(store)


def read_feed(store: TableStore, publisher_id: int | None = None) -> DataFrame:
    """The current feed, or one publisher's part, for which only its folder is read."""
    feed = store.spark.read.schema(FEED).parquet(*store.locations()["publisher_feed"])
    if publisher_id is not None:
        feed = feed.where((F.col("bucket") == publisher_id % FEED_BUCKETS) & (F.col("publisher_id") == publisher_id))
    return feed.select(FEED_COLUMNS)


def run_settlement(store: TableStore, conversions: DataFrame,
                   published: list[tuple[dt.datetime | None, int]]) -> DataFrame:
    """Write the statement for ``conversions`` from the versions named in ``published``
    with the time from which each was in force."""
    version = store.current_version()
    states = [(since, store.read("offers", v), store.read("publisher_links", v)) for since, v in published]
    part = store.write_part("settlements", settle(conversions, states))
    store.publish(version + 1, replace(store.locations(version), "settlements", part))
    return store.spark.read.schema(STATEMENT).parquet(part)


# -- entry points over a folder of tables ------------------------------------

def publisher_feed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assign and price in a fresh store, then publish every publisher's feed."""
    store = open_run_store(spark, base_dir, "feed")
    run_assignment(store)
    run_pricing(store)
    return run_feed(store)


def publisher_settlement_job(spark: SparkSession, base_dir: str, cycles: int = 6,
                             first: dt.datetime = dt.datetime(2024, 1, 4, 21, tzinfo=dt.timezone.utc),
                             every: dt.timedelta = dt.timedelta(days=5)) -> DataFrame:
    """Publish ``cycles`` price cycles, ``every`` so often from ``first`` on, and settle all conversions."""
    store = open_run_store(spark, base_dir, "settlement")
    published = [(None, store.current_version())]
    for cycle in range(cycles):
        run_assignment(store)
        run_pricing(store)
        published.append((first + cycle * every, store.current_version()))
    return run_settlement(store, read_table(spark, base_dir, "conversions"), published)
