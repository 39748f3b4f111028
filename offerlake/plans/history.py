"""How prices move from one published cycle to the next.

A smart offer that is a member of another passes its price on one cycle later,
so nested smart offers take several cycles to settle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlake.plans.assignment import run_assignment
from offerlake.plans.pricing import PRICES, run_pricing
from offerlake.sources.store import TableStore, open_run_store
from offerlake.sources.tables import read_parquet


def published_prices(store: TableStore, versions: list[int]) -> DataFrame:
    """Stored prices of every smart offer at each of ``versions``, numbered from
    cycle 0. ``changed`` compares with the version before (relative 1e-9)."""
    rows = []
    for cycle, version in enumerate(versions):
        smart = store.read("offers", version).where("is_smart").select(
            F.lit(cycle).cast("bigint").alias("cycle"), F.col("id").alias("smart_offer_id"), "revenue",
            "default_payout")
        if cycle == 0:
            rows.append(smart.withColumn("members", F.lit(None).cast("bigint")))
        else:
            prices = read_parquet(store.spark, store.locations(version)["prices"], PRICES)
            rows.append(smart.join(prices.select("smart_offer_id", "members"), "smart_offer_id", "left"))
    before = Window.partitionBy("smart_offer_id").orderBy("cycle")

    def moved(name: str):
        old, new = F.lag(name).over(before), F.col(name)
        near = F.abs(old - new) <= F.lit(1e-9) * F.greatest(F.abs(old), F.abs(new))
        return ~old.eqNullSafe(new) & ~F.coalesce(near, F.lit(False))

    return (reduce(DataFrame.unionByName, rows)
            .withColumn("changed", F.when(F.col("cycle") > 0, moved("revenue") | moved("default_payout")))
            .select("cycle", "smart_offer_id", "members", "revenue", "default_payout", "changed"))


def payout_job_history(spark: SparkSession, base_dir: str, cycles: int = 6) -> DataFrame:
    """Assign and price ``cycles`` times in a fresh store; returns each cycle's stored prices."""
    store = open_run_store(spark, base_dir, "price-history")
    versions = [store.current_version()]
    for _ in range(cycles):
        run_assignment(store)
        run_pricing(store)
        versions.append(store.current_version())
    return published_prices(store, versions)
