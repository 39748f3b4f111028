"""The rows that a cycle adds or changes, as a feed other systems can apply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.plans.current import assign_price_rank
from offerlake.sources.store import TableStore, open_run_store, replace

#: Key and fed columns of each table, under their names in the feed.
TABLES = {
    "offers": ({"offer_id": "id"}, {"revenue": "revenue", "payout": "default_payout"}),
    "memberships": ({"offer_id": "offer_id", "other_id": "smart_offer_id"}, {"weight": "weight", "category": "category"}),
    "publisher_links": ({"offer_id": "offer_id", "other_id": "publisher_id"}, {"is_active": "is_active", "payout": "payout"}),
}
FEED = ("op string, offer_id long, other_id long, revenue double, payout double, weight double, category string, "
        "is_active boolean, table_name string")


def _same(a: Column, b: Column, doubles: dict[str, bool], tolerance: float) -> Column:
    def equal(name: str, is_double: bool) -> Column:
        x, y = a[name], b[name]
        close = F.abs(x - y) <= tolerance * F.greatest(F.abs(x), F.abs(y)) if is_double else F.lit(False)
        return x.eqNullSafe(y) | F.coalesce(close, F.lit(False))

    out = F.lit(True)
    for name, is_double in doubles.items():
        out &= equal(name, is_double)
    return out


def changed_keys(before: DataFrame, after: DataFrame, keys: list[str], tolerance: float = 1e-9) -> DataFrame:
    """``op``, keys and columns of each key of ``after`` that is new or differs.

    A key may have several rows. It differs if one side has a row that no row
    of the other equals; doubles may differ by ``tolerance``, relatively, and
    NULL equals NULL only. Repeated rows of a key give one row: the least, where
    they differ. Keys that ``after`` lacks are not reported.
    """
    doubles = {f.name: f.dataType.typeName() == "double" for f in after.schema if f.name not in keys}

    def held(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.collect_set(F.struct(*doubles)).alias(name))

    def covered(side: str, other: str) -> Column:
        return F.forall(side, lambda a: F.exists(other, lambda b: _same(a, b, doubles, tolerance)))

    joined = held(after, "new").join(held(before, "old"), keys, "left")
    return (joined.where(F.col("old").isNull() | ~(covered("new", "old") & covered("old", "new")))
            .select(F.when(F.col("old").isNull(), "insert").otherwise("update").alias("op"), *keys,
                    F.array_min("new").alias("row")).select("op", *keys, "row.*"))


def change_feed(spark: SparkSession, before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """The feed between two states of offers, memberships and publisher links."""
    feed = spark.createDataFrame([], FEED)
    for name, (keys, columns) in TABLES.items():
        def shaped(df: DataFrame) -> DataFrame:
            return df.select(*[F.col(source).alias(c) for c, source in (keys | columns).items()])

        rows = changed_keys(shaped(before[name]), shaped(after[name]), list(keys)).withColumn("table_name", F.lit(name))
        feed = feed.unionByName(rows, allowMissingColumns=True)
    return feed.withColumn("other_id", F.coalesce("other_id", F.lit(0)))


def run_cycle_with_feed(store: TableStore) -> DataFrame:
    """Assign, price and rank, then publish the feed of all that changed.

    The feed is stored by ``table_name``, so a system that follows one table
    reads only its part.
    """
    spark, start = store.spark, store.current_version()
    assign_price_rank(store)
    end = store.current_version()
    feed = change_feed(spark, {n: store.read(n, start) for n in TABLES}, {n: store.read(n, end) for n in TABLES})
    part = store.write_part("change_feed", feed, partition_by=["table_name"])
    store.publish(end + 1, replace(store.locations(end), "change_feed", part))
    return spark.read.schema(FEED).parquet(part)


def cycle_change_feed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row that one cycle in a fresh store adds or changes."""
    return run_cycle_with_feed(open_run_store(spark, base_dir, "change-feed")).select(
        "table_name", "op", "offer_id", "other_id", "revenue", "payout", "weight", "category", "is_active")
