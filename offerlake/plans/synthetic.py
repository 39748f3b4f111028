"""Synthetic conversions for (smart offer, publisher) pairs with many clicks
and too few conversions.

Pair statistics are two partial aggregates joined on the pair. One usable
click of the day is picked per pair by aggregating that day's click log by
pair (the date filter reaches the Parquet scan) and joining the small
per-pair result to the due pairs: no per-pair lookups. A pair that
the postback store already holds for a day is skipped, so a rerun on the
same day writes nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions import clicks as C
from offerlake.functions import records as REC
from offerlake.functions import rules
from offerlake.schemas import STORED_POSTBACKS
from offerlake.settings import CLICK_INTERVAL, CONVERSION_CAP, SYNTHETIC_PREFIX
from offerlake.sources.store import TableStore, append, open_run_store
from offerlake.sources.tables import read_table

PAIR = ["smart_offer_id", "publisher_id"]


# -- transformations ---------------------------------------------------------

def pair_click_totals_of(click_counts: DataFrame) -> DataFrame:
    """Clicks per pair for traffic that came through a smart offer."""
    return (click_counts.where(F.col("smart_offer_id") > 0)
            .groupBy(*PAIR).agg(F.sum("clicks").alias("clicks")))


def pair_conversion_counts_of(conversions: DataFrame) -> DataFrame:
    """Conversions per pair for traffic that came through a smart offer."""
    return (conversions.where(F.col("smart_offer_id") > 0)
            .groupBy(*PAIR).agg(F.count(F.lit(1)).alias("convs")))


def pair_stats(click_counts: DataFrame, conversions: DataFrame,
               cap: int = CONVERSION_CAP, interval: int = CLICK_INTERVAL) -> DataFrame:
    """Pairs above one interval of clicks with conversions and a due flag."""
    clicks = pair_click_totals_of(click_counts.select(*PAIR, "clicks")).where(
        F.col("clicks") > interval)
    convs = pair_conversion_counts_of(conversions.select(*PAIR))
    return (clicks.join(convs, PAIR, "left")
            .select(*PAIR, "clicks", F.coalesce("convs", F.lit(0)).alias("convs"))
            .withColumn("due", rules.is_due("clicks", "convs", cap, interval)))


def due_pairs_of(stats: DataFrame, interval: int = CLICK_INTERVAL) -> DataFrame:
    """Due pairs with the click count they had to reach."""
    return stats.where("due").select(
        *PAIR, "clicks", "convs", rules.needed_clicks("convs", interval).alias("needed_clicks"))


def resolve_as_of(click_log: DataFrame, as_of: dt.date | str | None) -> Column:
    """The day to take clicks from; by default the latest day in the log."""
    if as_of is None:
        return click_log.select(F.max("click_date")).scalar()
    return F.lit(as_of).cast("date")


def usable_clicks_on(click_log: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Usable smart-offer clicks of one day, with canonical ids."""
    day = resolve_as_of(click_log, as_of)
    return (click_log.where((F.col("click_date") == day) & (F.col("smart_offer_id") > 0))
            .where(C.is_usable_click_id("id"))
            .select(*PAIR, C.canonical_click_id("id").alias("click_id")))


def day_click_ids(click_log: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """One row per (pair, canonical click id) of the day, with its row count."""
    return (usable_clicks_on(click_log, as_of)
            .groupBy(*PAIR, "click_id").agg(F.count(F.lit(1)).alias("row_count")))


def pick_clicks(due: DataFrame, click_log: DataFrame,
                as_of: dt.date | str | None = None) -> DataFrame:
    """For each due pair with a usable click that day: the smallest canonical
    click id and the number of usable clicks."""
    per_pair = usable_clicks_on(click_log, as_of).groupBy(*PAIR).agg(
        F.min("click_id").alias("click_id"), F.count(F.lit(1)).alias("day_clicks"))
    return per_pair.join(due.select(*PAIR), PAIR, "left_semi").select(
        *PAIR, "click_id", "day_clicks")


def shape_records(picked: DataFrame, prefix: str = SYNTHETIC_PREFIX) -> DataFrame:
    """Synthetic conversion records: random uuid, marked transaction id."""
    return picked.select(
        REC.random_uuid().alias("uuid"),
        REC.synthetic_transaction_id("click_id", prefix).alias("transaction_id"),
        F.col("smart_offer_id").alias("offer_id"),
        F.col("publisher_id").alias("affiliate_id"))


def stats_from_pair_totals(pair_totals: DataFrame, cap: int = CONVERSION_CAP,
                           interval: int = CLICK_INTERVAL) -> DataFrame:
    """Pair statistics from stored per-pair ``clicks`` and ``convs`` totals."""
    return (pair_totals.where((F.col("smart_offer_id") > 0) & (F.col("clicks") > interval))
            .select(*PAIR, "clicks", "convs")
            .withColumn("due", rules.is_due("clicks", "convs", cap, interval)))


def records_for(stats: DataFrame, click_log: DataFrame,
                as_of: dt.date | str | None = None) -> DataFrame:
    """Records for the due pairs of ``stats`` with a usable click on ``as_of``."""
    return shape_records(pick_clicks(due_pairs_of(stats), click_log, as_of))


def synthetic_records(click_counts: DataFrame, conversions: DataFrame, click_log: DataFrame,
                      as_of: dt.date | str | None = None) -> DataFrame:
    """Records for every due pair with a usable click on ``as_of``."""
    return records_for(pair_stats(click_counts, conversions), click_log, as_of)


def not_yet_emitted(records: DataFrame, emitted: DataFrame, day: Column) -> DataFrame:
    """Records of pairs that have no synthetic record for ``day`` so far.

    ``emitted`` holds ``offer_id, affiliate_id, as_of`` of stored records.
    """
    done = emitted.where(F.col("as_of") == day).select("offer_id", "affiliate_id")
    return records.join(done, ["offer_id", "affiliate_id"], "left_anti")


# -- jobs that write -----------------------------------------------------------

def write_synthetic_part(store: TableStore, stats: DataFrame, click_log: DataFrame,
                         postbacks: DataFrame, as_of: dt.date | str | None = None) -> str:
    """Write the new synthetic postbacks for the due pairs of ``stats``
    (pair statistics with a ``due`` flag) as a part of the store's postbacks.

    Random uuids are drawn once, by the single job that writes the part; the
    committed files are what callers read back, so a retried task cannot
    leave two versions of a record. Ids continue above the highest stored id
    (partition-prefixed, so unique). A pair gets one record a day: pairs that
    ``postbacks`` holds for ``as_of`` are skipped, whichever click they were
    built from, so a rerun adds nothing twice. Nothing goes to conversions.
    """
    records = records_for(stats, click_log, as_of)
    day = resolve_as_of(click_log, as_of)
    new = not_yet_emitted(records, postbacks, day)
    top = postbacks.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    body = REC.postback_body()
    rows = new.select((top + F.monotonically_increasing_id() + F.lit(1)).alias("id"),
                      body.alias("data"), body.alias("raw"),
                      F.current_timestamp().alias("created_at"),
                      "uuid", "transaction_id", "offer_id", "affiliate_id", day.alias("as_of"))
    return store.write_part("postbacks", rows)


def written_records(spark: SparkSession, part: str) -> DataFrame:
    """The synthetic records held by a postbacks part written by this module."""
    return spark.read.parquet(part).select(
        "uuid", "transaction_id", "offer_id", "affiliate_id", "data", "raw")


def run_fake(store: TableStore, as_of: dt.date | str | None = None) -> DataFrame:
    """Append this run's new synthetic postbacks to the store and publish."""
    version = store.current_version()
    stats = pair_stats(store.read("click_counts", version), store.read("conversions", version))
    part = write_synthetic_part(store, stats, store.read("click_log", version),
                                store.read("postbacks", version, schema=STORED_POSTBACKS), as_of)
    store.publish(version + 1, append(store.locations(version), "postbacks", part))
    return written_records(store.spark, part)


# -- entry points over a folder of tables ------------------------------------

def _facts(spark: SparkSession, base_dir: str):
    return (read_table(spark, base_dir, "click_counts"),
            read_table(spark, base_dir, "conversions"))


def pair_click_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per smart offer and publisher."""
    return pair_click_totals_of(read_table(spark, base_dir, "click_counts"))


def pair_conversion_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversions per smart offer and publisher."""
    return pair_conversion_counts_of(read_table(spark, base_dir, "conversions"))


def smart_publisher_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs above 10,000 clicks with conversions and the due flag."""
    return pair_stats(*_facts(spark, base_dir))


def due_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs due for a synthetic conversion."""
    return due_pairs_of(pair_stats(*_facts(spark, base_dir)))


def todays_clicks(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Usable clicks of one day per pair, by canonical id."""
    return day_click_ids(read_table(spark, base_dir, "click_log"), as_of)


def due_pair_clicks(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """One usable click of the day for each due pair."""
    due = due_pairs_of(pair_stats(*_facts(spark, base_dir)))
    return pick_clicks(due, read_table(spark, base_dir, "click_log"), as_of)


def synthetic_conversions(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Synthetic conversion records for due pairs with a click that day."""
    return synthetic_records(*_facts(spark, base_dir),
                             read_table(spark, base_dir, "click_log"), as_of)


def synthetic_postbacks(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Append postback bodies of the synthetic records in a fresh store; returns the bodies."""
    return run_fake(open_run_store(spark, base_dir, "postbacks"), as_of).select("data", "raw")


def fake_job(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Append new synthetic postbacks in a fresh store; returns the records written."""
    return run_fake(open_run_store(spark, base_dir, "fake"), as_of)


# -- reference SQL (DuckDB) ---------------------------------------------------

PAIR_CLICK_TOTALS_SQL = """
SELECT smart_offer_id, publisher_id, CAST(SUM(clicks) AS BIGINT) AS clicks
FROM click_counts WHERE smart_offer_id > 0 GROUP BY smart_offer_id, publisher_id
"""

PAIR_CONVERSION_COUNTS_SQL = """
SELECT smart_offer_id, publisher_id, COUNT(*) AS convs
FROM conversions WHERE smart_offer_id > 0 GROUP BY smart_offer_id, publisher_id
"""

SMART_PUBLISHER_STATS_SQL = f"""
WITH c AS ({PAIR_CLICK_TOTALS_SQL}), v AS ({PAIR_CONVERSION_COUNTS_SQL}),
s AS (SELECT c.smart_offer_id, c.publisher_id, c.clicks, COALESCE(v.convs, 0) AS convs
      FROM c LEFT JOIN v ON c.smart_offer_id = v.smart_offer_id AND c.publisher_id = v.publisher_id
      WHERE c.clicks > 10000)
SELECT smart_offer_id, publisher_id, clicks, convs,
       convs < 2 AND clicks >= (convs + 1) * 10000 AS due
FROM s
"""

DUE_PAIRS_SQL = f"""
SELECT smart_offer_id, publisher_id, clicks, convs, (convs + 1) * 10000 AS needed_clicks
FROM ({SMART_PUBLISHER_STATS_SQL}) s WHERE due
"""

_USABLE_DAY_CLICKS_SQL = """
SELECT smart_offer_id, publisher_id,
       concat_ws('-', substr(h, 1, 8), substr(h, 9, 4), substr(h, 13, 4), substr(h, 17, 4),
                 substr(h, 21, 12)) AS click_id
FROM (SELECT *, lower(replace(id, '-', '')) AS h FROM click_log) t
WHERE click_date = (SELECT max(click_date) FROM click_log) AND smart_offer_id > 0
  AND (regexp_full_match(id, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}')
       OR regexp_full_match(id, '[0-9A-Fa-f]{32}'))
"""

TODAYS_CLICKS_SQL = f"""
SELECT smart_offer_id, publisher_id, click_id, COUNT(*) AS row_count
FROM ({_USABLE_DAY_CLICKS_SQL}) u GROUP BY smart_offer_id, publisher_id, click_id
"""

DUE_PAIR_CLICKS_SQL = f"""
SELECT u.smart_offer_id, u.publisher_id, MIN(u.click_id) AS click_id, COUNT(*) AS day_clicks
FROM ({_USABLE_DAY_CLICKS_SQL}) u
JOIN ({DUE_PAIRS_SQL}) d ON d.smart_offer_id = u.smart_offer_id AND d.publisher_id = u.publisher_id
GROUP BY u.smart_offer_id, u.publisher_id
"""
