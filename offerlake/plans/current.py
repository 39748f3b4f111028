"""Taking changed source tables into a running store.

Offers, memberships and links are edited by other systems while a store keeps
the prices and ranks that its jobs computed. Before a cycle the store takes in
what the sources hold by then, and keeps what it computed itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.operators.changes import insert_missing, update_by_key
from offerlake.plans.assignment import run_assignment
from offerlake.plans.pricing import COMPUTED_PRICES, run_pricing
from offerlake.plans.ranking import run_ranking
from offerlake.sources.store import TableStore, replace
from offerlake.sources.tables import read_parquet, schema_of

LINK = ["offer_id", "publisher_id"]
PAIR = ["offer_id", "smart_offer_id"]
#: Tables to which the store adds rows of its own, with their keys.
KEYS = {"memberships": PAIR, "publisher_links": LINK}


def note_sources(store: TableStore, tables: dict[str, list[str]], sources: dict[str, DataFrame]) -> dict[str, list[str]]:
    """Manifest entries ``tables`` that also name the keys which each source holds now.

    The next comparison with the source tells from them which of the store's
    rows once came from there.
    """
    for name in KEYS.keys() & sources.keys():
        keys = sources[name].select(*KEYS[name]).distinct()
        tables = replace(tables, f"{name}_taken", store.write_part(f"{name}_taken", keys))
    return tables


def drop_removed(stored: DataFrame, taken: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """``stored`` without rows whose key was ``taken`` from the source and is gone there.

    Rows that the store added itself stay, and so does every value.
    """
    return stored.join(taken.join(source.select(*keys), keys, "left_anti"), keys, "left_anti").select(*stored.columns)


def current_offers(source: DataFrame, computed: DataFrame) -> DataFrame:
    """All rows and values of ``source``, except that smart offers priced by an
    earlier cycle keep the computed revenue and default payout."""
    smart = source.where("is_smart").select(F.col("id").alias("smart_offer_id"))
    prices = computed.join(smart, "smart_offer_id", "left_semi").select(
        F.col("smart_offer_id").alias("id"), "revenue", F.col("payout").alias("default_payout"))
    return update_by_key(source, prices, ["id"], ["revenue", "default_payout"])


def current_links(source: DataFrame, stored: DataFrame, computed: DataFrame) -> DataFrame:
    """All rows of ``source``, links of priced smart offers at their computed
    payout, and the stored links that the source lacks."""
    prices = computed.select(F.col("smart_offer_id").alias("offer_id"), "payout")
    own = stored.dropna(subset=LINK)
    return insert_missing(update_by_key(source, prices, ["offer_id"], ["payout"]), own, LINK)


def take_current(store: TableStore, tables: dict[str, list[str]],
                 current: dict[str, str]) -> dict[str, list[str]]:
    """Manifest entries ``tables`` with what the ``current`` locations hold now.

    Offers follow their source. Memberships and links are merged three ways:
    rows that the source had when it was last taken in, and has no more, go;
    rows that the store added itself stay; new ones of the source come in (those
    of memberships with a NULL id join nothing and are left out). The click log
    is read where it lies.
    """
    spark = store.spark

    def stored(name: str) -> DataFrame:
        held = read_parquet(spark, tables[name], schema_of(name))
        if f"{name}_taken" not in tables:
            return held
        return drop_removed(held, spark.read.parquet(*tables[f"{name}_taken"]), sources[name], KEYS[name])

    sources = {name: read_parquet(spark, current[name], schema_of(name))
               for name in ("offers", "memberships", "publisher_links") if name in current}
    computed = (read_parquet(spark, tables["computed_prices"], COMPUTED_PRICES)
                if "computed_prices" in tables else spark.createDataFrame([], COMPUTED_PRICES))
    out = dict(tables)
    if "offers" in current:
        out = replace(out, "offers", store.write_part("offers", current_offers(sources["offers"], computed)))
    if "publisher_links" in current:
        links = current_links(sources["publisher_links"], stored("publisher_links"), computed)
        out = replace(out, "publisher_links", store.write_part("publisher_links", links))
    if "memberships" in current:
        merged = insert_missing(stored("memberships"), sources["memberships"].dropna(subset=PAIR), PAIR)
        out = replace(out, "memberships", store.write_part("memberships", merged))
    if "click_log" in current:
        out = replace(out, "click_log", current["click_log"])
    return note_sources(store, out, sources)


def assign_price_rank(store: TableStore) -> None:
    """Assignment, pricing and ranking, each published when it is done."""
    run_assignment(store)
    run_pricing(store)
    run_ranking(store)


def cycles_around_change(store: TableStore, current: dict[str, str]) -> None:
    """A cycle on the store's tables, then one on what has replaced them at their sources."""
    tables = store.locations()
    sources = {name: store.read(name) for name in KEYS.keys() & current.keys()}
    store.publish(store.current_version() + 1, note_sources(store, tables, sources))
    assign_price_rank(store)
    store.publish(store.current_version() + 1, take_current(store, store.locations(), current))
    assign_price_rank(store)


def memberships_and_links(store: TableStore) -> DataFrame:
    """Every row of the store's memberships and publisher links, side by side."""
    rows = [store.read(name).select(F.lit(name).alias("table_name"), "offer_id", F.col(keys[1]).alias("other_id"),
                                    *[c for c in schema_of(name).names if c not in keys])
            for name, keys in KEYS.items()]
    return rows[0].unionByName(rows[1], allowMissingColumns=True)
