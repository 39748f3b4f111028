"""Taking a faulty load back out of stored totals and ranks.

The store keeps one row of totals per offer. Only the rows of the load are read
to take it back: their totals are subtracted, and the members they touched are
ranked again. Revenue is summed as an exact decimal, so what is left is the same
as if the load had never arrived.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions import rules
from offerlake.operators.changes import update_by_key
from offerlake.session import new_run_dir
from offerlake.sources.store import TableStore, append, replace

EXACT_TOTALS = "offer_id long, click_rows long, clicks long, convs long, revenue decimal(38,12)"
WITHDRAWALS = "since timestamp, until timestamp, report string"
REPORT = ("offer_id long, clicks long, convs long, revenue double, old_category string, new_category string, "
          "old_weight double, new_weight double")
VALUES = ["click_rows", "clicks", "convs", "revenue"]


def _read(store: TableStore, locations: list[str], schema: str) -> DataFrame:
    return store.spark.read.schema(schema).parquet(*locations)


def exact_totals(arrivals: DataFrame, conversions: DataFrame) -> DataFrame:
    """Click rows, clicks, conversions and exact revenue per offer seen in either table."""
    zero, one, money = F.lit(0).cast("long"), F.lit(1).cast("long"), "decimal(28,12)"
    rows = arrivals.select("offer_id", one.alias("click_rows"), "clicks", zero.alias("convs"),
                           F.lit(0).cast(money).alias("revenue")).unionByName(
        conversions.select("offer_id", zero.alias("click_rows"), zero.alias("clicks"), one.alias("convs"),
                           F.col("revenue").try_cast(money).alias("revenue")))
    return rows.groupBy("offer_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in VALUES])


def _rank(totals: str) -> list[Column]:
    """Category and weight by the totals in a struct column; NULL without click rows."""
    seen = F.col(f"{totals}.click_rows") > 0
    revenue = F.col(f"{totals}.revenue").cast("double")
    return [F.when(seen, rules.category(f"{totals}.convs", f"{totals}.clicks")).alias(f"{totals}_category"),
            F.when(seen, rules.weight(revenue, f"{totals}.clicks")).alias(f"{totals}_weight")]


def without_load(stored: DataFrame, load: DataFrame) -> DataFrame:
    """``offer_id, old, load, new``: totals of each stored offer before, in the load and after.

    ``load`` is NULL for offers that it does not touch.
    """
    both = stored.select("offer_id", F.struct(*VALUES).alias("old")).join(
        load.select("offer_id", F.struct(*VALUES).alias("load")), "offer_id", "left")
    left = [(F.col(f"old.{c}") - F.coalesce(f"load.{c}", F.lit(0))).cast(
        "decimal(38,12)" if c == "revenue" else "long").alias(c) for c in VALUES]
    return both.select("offer_id", "old", "load", F.struct(*left).alias("new"))


def create_ranked_store(spark: SparkSession, root: str, base_dir: str) -> TableStore:
    """A store whose version 1 holds the totals of all facts and ranks built from them."""
    store = TableStore(spark, root)
    store.seed(base_dir, ["memberships", "click_arrivals", "conversions"], fresh=True)
    tables = store.locations(0)
    part = store.write_part("exact_totals", exact_totals(store.read("click_arrivals", 0), store.read("conversions", 0)))
    ranks = (_read(store, [part], EXACT_TOTALS).where("click_rows > 0")
             .select("offer_id", F.struct(*VALUES).alias("now")).select("offer_id", *_rank("now")))
    memberships = update_by_key(store.read("memberships", 0), ranks.withColumnsRenamed(
        {"now_category": "category", "now_weight": "weight"}), ["offer_id"], ["weight", "category"])
    tables = replace(replace(tables, "exact_totals", part), "memberships", store.write_part("memberships", memberships))
    store.publish(1, tables)
    return store


def take_back(store: TableStore, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """Withdraw what arrived from ``since`` to before ``until``; returns the members it had touched.

    Totals, ranks and the record of the withdrawal are published together. A
    load taken back before changes nothing more and gives its first report; rows
    that an earlier, overlapping withdrawal took are not taken twice.
    """
    version = store.current_version()
    tables = store.locations(version)
    # One row for each withdrawal that somebody ordered by hand.
    done = _read(store, tables["withdrawals"], WITHDRAWALS).collect() if "withdrawals" in tables else []
    for earlier in done:
        if (earlier.since.timestamp(), earlier.until.timestamp()) == (since.timestamp(), until.timestamp()):
            return _read(store, [earlier.report], REPORT)

    def arrived(table: str, at: str) -> DataFrame:
        rows = store.read(table, version).where((F.col(at) >= F.lit(since)) & (F.col(at) < F.lit(until)))
        for earlier in done:
            rows = rows.where((F.col(at) < F.lit(earlier.since)) | (F.col(at) >= F.lit(earlier.until)))
        return rows

    load = exact_totals(arrived("click_arrivals", "loaded_at"), arrived("conversions", "received_at"))
    changes = store.write_part("withdrawn", without_load(
        _read(store, tables["exact_totals"], EXACT_TOTALS), load))
    changed = store.spark.read.parquet(changes)
    memberships = store.read("memberships", version)
    touched = changed.where("load is not null").join(memberships.select("offer_id"), "offer_id", "left_semi")
    report = store.write_part("withdrawal_reports", touched.select(
        "offer_id", "load.clicks", "load.convs", F.col("load.revenue").cast("double").alias("revenue"),
        *_rank("old"), *_rank("new")))
    reported = _read(store, [report], REPORT)
    ranks = reported.select("offer_id", F.col("new_weight").alias("weight"), F.col("new_category").alias("category"))
    tables = replace(tables, "exact_totals", store.write_part("exact_totals", changed.select("offer_id", "new.*")))
    tables = replace(tables, "memberships", store.write_part("memberships", update_by_key(
        memberships, ranks, ["offer_id"], ["weight", "category"])))
    record = store.spark.createDataFrame([(since, until, report)], WITHDRAWALS)
    store.publish(version + 1, append(tables, "withdrawals", store.write_part("withdrawals", record)))
    return reported


def load_rollback_job(spark: SparkSession, base_dir: str,
                      since: dt.datetime = dt.datetime(2024, 1, 9, 6, tzinfo=dt.timezone.utc),
                      until: dt.datetime = dt.datetime(2024, 1, 9, 12, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Build totals and ranks in a fresh store, then take one load back out of them."""
    return take_back(create_ranked_store(spark, new_run_dir(spark, "rollback"), base_dir), since, until)


# -- reference SQL (DuckDB) ---------------------------------------------------

LOAD_ROLLBACK_JOB_SQL = """
WITH f AS (
  SELECT offer_id, loaded_at AS came, 1 AS click_rows, clicks, 0 AS convs, 0.0 AS revenue FROM click_arrivals
  UNION ALL SELECT offer_id, received_at, 0, 0, 1, revenue FROM conversions),
m AS (SELECT *, came >= TIMESTAMPTZ '2024-01-09 06:00:00+00' AND came < TIMESTAMPTZ '2024-01-09 12:00:00+00' AS taken
      FROM f WHERE offer_id IN (SELECT offer_id FROM memberships)),
t AS (SELECT offer_id, CAST(SUM(clicks) FILTER (taken) AS BIGINT) AS clicks, CAST(SUM(convs) FILTER (taken) AS BIGINT) AS convs,
             SUM(revenue) FILTER (taken) AS revenue,
             SUM(click_rows) AS rows0, SUM(clicks) AS clicks0, SUM(convs) AS convs0, SUM(revenue) AS revenue0,
             COALESCE(SUM(click_rows) FILTER (NOT taken), 0) AS rows1, COALESCE(SUM(clicks) FILTER (NOT taken), 0) AS clicks1,
             COALESCE(SUM(convs) FILTER (NOT taken), 0) AS convs1, COALESCE(SUM(revenue) FILTER (NOT taken), 0) AS revenue1
      FROM m GROUP BY 1 HAVING COUNT(*) FILTER (taken) > 0)
SELECT offer_id, clicks, convs, revenue,
       CASE WHEN rows0 = 0 THEN NULL WHEN convs0 > 0 THEN 'good' WHEN clicks0 > 10000 THEN 'wait' ELSE 'new' END AS old_category,
       CASE WHEN rows1 = 0 THEN NULL WHEN convs1 > 0 THEN 'good' WHEN clicks1 > 10000 THEN 'wait' ELSE 'new' END AS new_category,
       CASE WHEN rows0 > 0 AND clicks0 > 0 THEN revenue0 / clicks0 * 100000 END AS old_weight,
       CASE WHEN rows1 > 0 AND clicks1 > 0 THEN revenue1 / clicks1 * 100000 END AS new_weight
FROM t
"""
