"""One full cycle: assignment, synthetic conversions, pricing and ranking.

:func:`cycle_memberships` is the pure form: the memberships a cycle leaves,
with each smart offer's new prices beside them. :func:`run_cycle` runs the
same steps against a :class:`~offerlake.sources.store.TableStore`, writing
every table's next state as a part and publishing them together in one
manifest only after every step has succeeded; a failed cycle leaves the
previous version as the current one. Intermediate results that several
steps read (the assigned memberships, the prices) are written once and read
back, which also cuts their lineage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlake import schemas
from offerlake.plans.assignment import (as_membership_rows, assign_memberships,
                                        find_new_memberships, system_publisher_links)
from offerlake.plans.current import KEYS, note_sources, take_current
from offerlake.plans.incremental import VALUES, fact_totals, merge_totals
from offerlake.plans.pricing import (keep_prices, price_smart_offers, reprice_links, reprice_offers)
from offerlake.plans.ranking import apply_ranking, rank_from_stats, rank_offers, write_ranking
from offerlake.plans.synthetic import stats_from_pair_totals, write_synthetic_part
from offerlake.session import ensure_checkpoint_dir, new_run_dir
from offerlake.sources.store import TableStore, append, compact_tail, open_run_store, replace
from offerlake.sources.tables import read_parquet, read_table, schema_of, stream_parquet, table_path


def with_smart_prices(memberships: DataFrame, offers: DataFrame) -> DataFrame:
    """Memberships with their smart offer's revenue and default payout."""
    prices = offers.select(F.col("id").alias("smart_offer_id"),
                           F.col("revenue").alias("smart_revenue"),
                           F.col("default_payout").alias("smart_default_payout"))
    return (memberships.join(prices, "smart_offer_id", "left")
            .select("offer_id", "smart_offer_id", "weight", "category",
                    "smart_revenue", "smart_default_payout"))


def cycle_memberships(offers: DataFrame, memberships: DataFrame, click_counts: DataFrame,
                      conversions: DataFrame) -> DataFrame:
    """Memberships after one cycle, with their smart offer's new prices."""
    assigned = assign_memberships(offers, memberships)
    repriced = reprice_offers(offers, price_smart_offers(offers, assigned))
    ranked = apply_ranking(assigned, rank_offers(assigned, click_counts, conversions))
    return with_smart_prices(ranked, repriced)


def run_cycle(store: TableStore, as_of: dt.date | str | None = None,
              tables: dict[str, list[str]] | None = None,
              publish_as: int | None = None,
              offer_stats: DataFrame | None = None,
              smart_pair_stats: DataFrame | None = None) -> DataFrame:
    """Run one cycle and publish every table's next state in one manifest.

    Inputs are the store's current version, or the explicit manifest
    ``tables``; the result is published as ``publish_as`` (default: the
    next version). The fact tables are reduced once, for ranking and synthetic
    conversions alike, unless per-offer ``offer_stats`` and per-pair
    ``smart_pair_stats`` are given (as kept by :func:`start_refresh`).
    Returns the published memberships with their smart offer's prices.
    """
    spark = store.spark
    if tables is None or publish_as is None:
        version = store.current_version()
        tables = store.locations(version) if tables is None else tables
        publish_as = version + 1 if publish_as is None else publish_as

    def read(name: str) -> DataFrame:
        return read_parquet(spark, tables[name], schema_of(name))

    offers = read("offers")
    if offer_stats is None or smart_pair_stats is None:
        totals = store.write_part("fact_totals", fact_totals(read("click_counts"), read("conversions"), FACT_KEYS))
        offer_stats, smart_pair_stats = stats_from_fact_totals(read_parquet(spark, [totals], FACT_TOTALS))

    # Assignment: append new memberships, then system links for all members.
    memberships = read("memberships")
    new_part = store.write_part(
        "memberships", as_membership_rows(find_new_memberships(offers, memberships)))
    assigned_parts = append(tables, "memberships", new_part)["memberships"]
    assigned = read_parquet(spark, assigned_parts, schema_of("memberships"))
    links = read("publisher_links")
    linked = links.unionByName(system_publisher_links(assigned, links))

    # Synthetic conversions go to postbacks only.
    postbacks_part = write_synthetic_part(store, smart_pair_stats, read("click_log"),
                                          read_parquet(spark, tables["postbacks"], schemas.STORED_POSTBACKS), as_of)

    # Pricing on the assigned memberships and linked links.
    prices_part = store.write_part("prices", price_smart_offers(offers, assigned))
    prices = spark.read.parquet(prices_part)
    offers_part = store.write_part("offers", reprice_offers(offers, prices))
    links_next = store.write_part("publisher_links", reprice_links(linked, prices))

    # Ranking on the assigned memberships, with this cycle's category tallies.
    memberships_next, tallies, _ = write_ranking(store, assigned, rank_from_stats(assigned, offer_stats))

    published = compact_tail(store, append(tables, "postbacks", postbacks_part), "postbacks",
                             part_id=f"v{publish_as}")
    published = replace(published, "offers", offers_part)
    published = replace(published, "publisher_links", links_next)
    published = replace(published, "memberships", memberships_next)
    published = replace(published, "rank_tallies", tallies)
    published = keep_prices(store, published, prices_part)
    store.publish(publish_as, published)
    return with_smart_prices(read_parquet(spark, [memberships_next], schema_of("memberships")),
                             read_parquet(spark, [offers_part], schema_of("offers")))


FACT_KEYS = ["offer_id", "smart_offer_id", "publisher_id"]
FACT_TOTALS = T.StructType([T.StructField(k, T.LongType()) for k in FACT_KEYS] + [
    T.StructField("click_rows", T.LongType()), T.StructField("clicks", T.LongType()),
    T.StructField("convs", T.LongType()), T.StructField("revenue", T.DoubleType())])


#: Tables that other systems keep changing while a refresh runs.
RELATIONAL = ["offers", "memberships", "publisher_links", "click_log"]

#: Manifest entry that names the last refresh batch in a version.
LAST_BATCH = "refresh_batch"


def stats_from_fact_totals(totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-offer stats (offers with click rows) and per-pair sums from the
    running totals per (offer, smart offer, publisher)."""
    per_offer = (totals.groupBy("offer_id").agg(*[F.sum(c).alias(c) for c in VALUES])
                 .where(F.col("click_rows") > 0)
                 .select("offer_id", "clicks", "convs", "revenue"))
    per_pair = (totals.where(F.col("smart_offer_id") > 0)
                .groupBy("smart_offer_id", "publisher_id")
                .agg(F.sum("clicks").alias("clicks"), F.sum("convs").alias("convs")))
    return per_offer, stats_from_pair_totals(per_pair)


def start_refresh(store: TableStore, click_source: str, conversion_source: str,
                  as_of: dt.date | str | None = None, available_now: bool = False,
                  processing_time: str = "1 minute", max_files_per_trigger: int | None = None,
                  compact_threshold: int = 100, current: dict[str, str] | None = None):
    """Keep the store current as fact files arrive, one cycle per micro-batch.

    A batch's new fact rows are appended to the fact tables and folded into
    the stored running totals per (offer, smart offer, publisher); ranking and
    synthetic conversions read those totals, so a batch costs the size of the
    batch and of the key set, not of all history. Each batch builds on the
    latest version, whichever job published it, and names itself in the
    manifest; a batch that the manifest already holds was published before a
    crash and is skipped, so no row counts and no price applies twice. Once
    ``compact_threshold`` batch parts pile up in a fact table they are merged
    into one. ``current`` names the locations of tables that others keep
    changing (offers, memberships, publisher_links, click_log); every cycle
    first takes in what they hold by then, and drops what they no longer hold. The store must start at version 0
    holding the fact tables and their ``fact_totals``.
    """
    spark = store.spark
    clicks = stream_parquet(spark, click_source, schemas.CLICK_COUNTS, max_files_per_trigger)
    convs = stream_parquet(spark, conversion_source, schemas.CONVERSIONS, max_files_per_trigger)
    facts = (clicks.select(F.lit("click").alias("kind"), F.struct(*clicks.columns).alias("c"))
             .unionByName(convs.select(F.lit("conversion").alias("kind"),
                                       F.struct(*convs.columns).alias("v")),
                          allowMissingColumns=True))

    def cycle(batch: DataFrame, batch_id: int) -> None:
        version = store.current_version()
        tables = store.locations(version)
        if int(tables.get(LAST_BATCH, ["-1"])[0]) >= batch_id:
            return
        tables = take_current(store, replace(tables, LAST_BATCH, str(batch_id)), current or {})
        batch = batch.persist()
        try:
            new_clicks = batch.where(F.col("kind") == "click").select("c.*")
            new_convs = batch.where(F.col("kind") == "conversion").select("v.*")
            part = f"batch-{batch_id}"
            tables = append(tables, "click_counts",
                            store.write_part("click_counts", new_clicks, part_id=part))
            tables = append(tables, "conversions",
                            store.write_part("conversions", new_convs, part_id=part))
            for name in ("click_counts", "conversions"):
                tables = compact_tail(store, tables, name, compact_threshold, part_id=part)
            stored = read_parquet(spark, tables["fact_totals"], FACT_TOTALS)
            totals = merge_totals(stored, fact_totals(new_clicks, new_convs, FACT_KEYS), FACT_KEYS)
            totals_part = store.write_part("fact_totals", totals, part_id=part)
            tables = replace(tables, "fact_totals", totals_part)
            per_offer, per_pair = stats_from_fact_totals(
                read_parquet(spark, [totals_part], FACT_TOTALS))
            run_cycle(store, as_of, tables=tables, publish_as=version + 1,
                      offer_stats=per_offer, smart_pair_stats=per_pair)
        finally:
            batch.unpersist()

    writer = (facts.writeStream.foreachBatch(cycle)
              .option("checkpointLocation", f"{store.root}/_refresh_checkpoint"))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time))
    return writer.start()


def seed_refresh_store(spark: SparkSession, base_dir: str, root: str) -> TableStore:
    """A refresh store at version 0: ``base_dir``'s relational tables, click log
    and postbacks, with empty fact tables and totals for the stream to fill."""
    store = TableStore(spark, root)
    tables = {n: [table_path(base_dir, n)] for n in [*RELATIONAL, "postbacks"]}
    for name in ["click_counts", "conversions"]:
        tables[name] = [store.write_part(name, spark.createDataFrame([], schema_of(name)),
                                         part_id="seed")]
    tables["fact_totals"] = [store.write_part(
        "fact_totals", spark.createDataFrame([], FACT_TOTALS), part_id="seed")]
    tables = note_sources(store, tables, {n: read_table(spark, base_dir, n) for n in KEYS})
    store.publish(0, tables)
    return store


def current_memberships(store: TableStore) -> DataFrame:
    """Published memberships with their smart offer's current prices."""
    return with_smart_prices(store.read("memberships"), store.read("offers"))


# -- entry points over a folder of tables ------------------------------------

def full_cycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Memberships after one cycle with their smart offer's new prices."""
    return cycle_memberships(read_table(spark, base_dir, "offers"),
                             read_table(spark, base_dir, "memberships"),
                             read_table(spark, base_dir, "click_counts"),
                             read_table(spark, base_dir, "conversions"))


def run_cycle_job(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Run and publish one full cycle in a fresh store; returns memberships with new prices."""
    return run_cycle(open_run_store(spark, base_dir, "cycle"), as_of)


def daemon_refresh_job(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Stream fact files into a fresh store, a cycle per batch; returns memberships with prices.

    The store starts from ``base_dir``'s relational tables and click log with
    empty fact tables; the call returns once every fact file present is in."""
    ensure_checkpoint_dir(spark)
    store = seed_refresh_store(spark, base_dir, new_run_dir(spark, "refresh"))
    start_refresh(store, table_path(base_dir, "click_counts"), table_path(base_dir, "conversions"),
                  as_of, available_now=True,
                  current={n: table_path(base_dir, n) for n in RELATIONAL}).awaitTermination()
    return current_memberships(store)
