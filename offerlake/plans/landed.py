"""From landed files to published prices: every source is validated, and one
cycle runs on the accepted rows alone.

Relational tables become dated snapshots; fact files are loaded by streams
whose checkpoints lie beside the stores, so landing the same files again in
the same folder loads nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake import schemas
from offerlake.plans.cycle import run_cycle
from offerlake.plans.pricing import PRICES
from offerlake.plans.ranking import categories_per_smart_offer
from offerlake.session import ensure_checkpoint_dir, new_run_dir
from offerlake.sources import ingest
from offerlake.sources.snapshots import RULES, write_snapshot
from offerlake.sources.store import TableStore
from offerlake.sources.tables import read_parquet, table_path

LOADERS = {
    "click_counts": ingest.ingest_click_count_files,
    "conversions": ingest.ingest_conversion_files,
    "click_log": ingest.ingest_click_log_files,
}


def land_tables(spark: SparkSession, base_dir: str, root: str) -> dict[str, list[str]]:
    """Validate the tables landed in ``base_dir``; returns where their accepted rows are.

    Rejected rows lie under ``root`` too, each with its reason.
    """
    accepted = {}
    for table in RULES:
        source = spark.read.parquet(table_path(base_dir, table))
        accepted[table] = [write_snapshot(source, table, f"{root}/snapshots")[0]]
    for table, load in LOADERS.items():
        load(spark, table_path(base_dir, table), f"{root}/{table}", f"{root}/{table}-checkpoint").awaitTermination()
        accepted[table] = [f"{root}/{table}/accepted"]
    return accepted


def smart_offer_outcomes(store: TableStore) -> DataFrame:
    """The latest cycle's price of each smart offer, and its members by category."""
    prices = read_parquet(store.spark, store.locations()["prices"], PRICES)
    counts = categories_per_smart_offer(store.read("memberships")).drop("members")
    return (prices.join(counts, "smart_offer_id", "left")
            .select("smart_offer_id", "members", "revenue", "payout",
                    *[F.coalesce(c, F.lit(0)).alias(f"{c}_offers") for c in ("good", "wait", "new", "unranked")]))


def run_landed_cycle(spark: SparkSession, base_dir: str, root: str,
                     as_of: dt.date | str | None = None) -> TableStore:
    """Land ``base_dir``'s files under ``root`` and publish one cycle on them."""
    store = TableStore(spark, f"{root}/store")
    tables = land_tables(spark, base_dir, root)
    version = store.current_version()
    if version is None:
        tables["postbacks"] = [store.write_part("postbacks", spark.createDataFrame([], schemas.STORED_POSTBACKS))]
    else:
        tables = store.locations(version) | tables
    as_of = as_of or ingest.latest_day(spark, f"{root}/click_log", "click_date")
    run_cycle(store, as_of, tables=tables, publish_as=0 if version is None else version + 1)
    return store


def landed_cycle_job(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Validate landed files and run a cycle on the accepted rows; returns each smart offer's outcome."""
    ensure_checkpoint_dir(spark)
    return smart_offer_outcomes(run_landed_cycle(spark, base_dir, new_run_dir(spark, "landed"), as_of))
