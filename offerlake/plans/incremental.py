"""Incremental per-offer totals: upsert newly arrived fact rows into stored
totals instead of rescanning all history each cycle.

The stored totals and a log of merged batch ids live in a
:class:`~offerlake.sources.store.TableStore`. A merge reduces the new batch
to one row per offer (map-side partial aggregation), stacks it on the stored
totals and sums again per offer: one shuffle, no full outer join. The new
totals and the extended batch log are published in one manifest, so a batch
is either fully merged and logged or not at all, and merging a logged batch
again is skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlake.session import new_run_dir
from offerlake.sources.store import TableStore, append, replace
from offerlake.sources.tables import read_table

TOTALS = T.StructType([
    T.StructField("offer_id", T.LongType()),
    T.StructField("click_rows", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("convs", T.LongType()),
    T.StructField("revenue", T.DoubleType()),
])
BATCHES = T.StructType([T.StructField("batch_id", T.StringType())])
VALUES = ["click_rows", "clicks", "convs", "revenue"]


def fact_totals(click_counts: DataFrame, conversions: DataFrame,
                keys: list[str] | None = None) -> DataFrame:
    """Per key seen in either table: click rows, clicks, conversions, revenue."""
    keys = keys or ["offer_id"]
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    rows = (click_counts.select(*keys, one.alias("click_rows"), "clicks",
                                zero.alias("convs"), F.lit(0.0).alias("revenue"))
            .unionByName(conversions.select(*keys, zero.alias("click_rows"),
                                            zero.alias("clicks"), one.alias("convs"), "revenue")))
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in VALUES])


def offer_totals(click_counts: DataFrame, conversions: DataFrame) -> DataFrame:
    """Per offer seen in either table: click rows, clicks, conversions, revenue."""
    return fact_totals(click_counts, conversions, ["offer_id"])


def merge_totals(stored: DataFrame, batch_totals: DataFrame,
                 keys: list[str] | None = None) -> DataFrame:
    """Stored totals with a batch's totals added in, per key."""
    keys = keys or ["offer_id"]
    return (stored.select(*keys, *VALUES).unionByName(batch_totals.select(*keys, *VALUES))
            .groupBy(*keys).agg(*[F.sum(c).alias(c) for c in VALUES]))


def create_totals_store(spark: SparkSession, root: str, click_counts: DataFrame,
                        conversions: DataFrame) -> TableStore:
    """Start a store whose version 0 holds the totals of the given facts."""
    store = TableStore(spark, root)
    totals = store.write_part("offer_totals", offer_totals(click_counts, conversions))
    batches = store.write_part("merged_batches", spark.createDataFrame([], BATCHES))
    store.publish(0, {"offer_totals": [totals], "merged_batches": [batches]})
    return store


def merge_batch(store: TableStore, batch_id: str, click_counts: DataFrame,
                conversions: DataFrame) -> bool:
    """Merge one batch of fact rows into the stored totals; False if already merged."""
    version = store.current_version()
    tables = store.locations(version)
    seen = (store.read("merged_batches", version, schema=BATCHES)
            .where(F.col("batch_id") == batch_id).limit(1).count())
    if seen:
        return False
    stored = store.read("offer_totals", version, schema=TOTALS)
    merged = store.write_part("offer_totals",
                              merge_totals(stored, offer_totals(click_counts, conversions)))
    logged = store.write_part("merged_batches",
                              store.spark.createDataFrame([(batch_id,)], BATCHES))
    tables = append(replace(tables, "offer_totals", merged), "merged_batches", logged)
    store.publish(version + 1, tables)
    return True


def merge_offer_totals(spark: SparkSession, base_dir: str,
                       cutoff: dt.datetime | str | None = None) -> DataFrame:
    """Totals built from facts before ``cutoff``, then the rest merged in (twice,
    the second time skipped). ``cutoff`` defaults to five days before the
    start of the day of the latest click hour."""
    click_counts = read_table(spark, base_dir, "click_counts")
    conversions = read_table(spark, base_dir, "conversions")
    if cutoff is None:
        cut = click_counts.select(
            F.date_trunc("day", F.max("stat_hour")) - F.expr("INTERVAL 5 DAYS")).scalar()
    else:
        cut = F.lit(cutoff).cast("timestamp")
    store = create_totals_store(spark, new_run_dir(spark, "offer-totals"),
                                click_counts.where(F.col("stat_hour") < cut),
                                conversions.where(F.col("received_at") < cut))
    new_clicks = click_counts.where(F.col("stat_hour") >= cut)
    new_convs = conversions.where(F.col("received_at") >= cut)
    merge_batch(store, "after-cutoff", new_clicks, new_convs)
    merge_batch(store, "after-cutoff", new_clicks, new_convs)
    return store.read("offer_totals", schema=TOTALS)


MERGE_OFFER_TOTALS_SQL = """
WITH f AS (SELECT offer_id, 1 AS click_rows, clicks, 0 AS convs, 0.0 AS revenue FROM click_counts
           UNION ALL
           SELECT offer_id, 0, 0, 1, revenue FROM conversions)
SELECT offer_id, CAST(SUM(click_rows) AS BIGINT) AS click_rows, CAST(SUM(clicks) AS BIGINT) AS clicks,
       CAST(SUM(convs) AS BIGINT) AS convs, SUM(revenue) AS revenue
FROM f GROUP BY offer_id
"""
