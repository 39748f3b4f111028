"""Loading jobs: snapshots of the relational tables and ingestion of fact
files, each writing into a fresh folder under the shared root and returning
what it stored.

The ``stream_*`` jobs are the same loaders run as long-lived streams; here
they run with an ``availableNow`` trigger so the call returns once every file
present has been taken, exactly as a restarted stream would catch up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from offerlake import schemas
from offerlake.session import ensure_checkpoint_dir, new_run_dir
from offerlake.sources import ingest
from offerlake.sources.snapshots import write_snapshot
from offerlake.sources.tables import table_path


def _snapshot(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    source = spark.read.parquet(table_path(base_dir, table))
    snap, _ = write_snapshot(source, table, new_run_dir(spark, "snapshots"))
    return spark.read.parquet(snap)


def import_offers_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated dated snapshot of offers (NULL or repeated ids quarantined)."""
    return _snapshot(spark, base_dir, "offers")


def import_memberships_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated dated snapshot of memberships (repeats kept, NULL ids quarantined)."""
    return _snapshot(spark, base_dir, "memberships")


def import_publisher_links_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated dated snapshot of publisher links (NULL or repeated keys quarantined)."""
    return _snapshot(spark, base_dir, "publisher_links")


def _load(spark: SparkSession, base_dir: str, table: str, loader, schema: StructType) -> DataFrame:
    ensure_checkpoint_dir(spark)
    run = new_run_dir(spark, f"ingest-{table}")
    query = loader(spark, table_path(base_dir, table), f"{run}/store", f"{run}/checkpoint")
    query.awaitTermination()
    return ingest.read_store(spark, f"{run}/store", schema)


def ingest_click_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted click-count rows after one load of the files present."""
    return _load(spark, base_dir, "click_counts", ingest.ingest_click_count_files,
                 schemas.CLICK_COUNTS)


def ingest_conversions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted conversion rows after one load of the files present."""
    return _load(spark, base_dir, "conversions", ingest.ingest_conversion_files,
                 schemas.CONVERSIONS)


def ingest_click_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted clicks, ids in canonical form, after one load."""
    return _load(spark, base_dir, "click_log", ingest.ingest_click_log_files,
                 schemas.CLICK_LOG)


def ingest_postbacks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed postbacks after one load of the files present."""
    return _load(spark, base_dir, "postbacks", ingest.ingest_postback_files,
                 schemas.PARSED_POSTBACKS)


def stream_conversion_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The conversion stream loader, caught up on the files present."""
    return ingest_conversions(spark, base_dir)


def stream_postback_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The postback stream parser, caught up on the files present."""
    return ingest_postbacks(spark, base_dir)


# -- reference SQL (DuckDB) ---------------------------------------------------

IMPORT_OFFERS_SNAPSHOT_SQL = """
SELECT id, is_smart, status, geo, package_name, revenue, default_payout FROM offers
WHERE id IS NOT NULL AND id IN (SELECT id FROM offers GROUP BY id HAVING COUNT(*) = 1)
"""

IMPORT_MEMBERSHIPS_SNAPSHOT_SQL = """
SELECT offer_id, smart_offer_id, weight, category FROM memberships
WHERE offer_id IS NOT NULL AND smart_offer_id IS NOT NULL
"""

IMPORT_PUBLISHER_LINKS_SNAPSHOT_SQL = """
SELECT offer_id, publisher_id, is_active, payout FROM publisher_links l
WHERE offer_id IS NOT NULL AND publisher_id IS NOT NULL
  AND (SELECT COUNT(*) FROM publisher_links k
       WHERE k.offer_id = l.offer_id AND k.publisher_id = l.publisher_id) = 1
"""

INGEST_CLICK_COUNTS_SQL = """
SELECT offer_id, smart_offer_id, publisher_id, clicks, stat_hour FROM click_counts
WHERE offer_id IS NOT NULL AND smart_offer_id IS NOT NULL AND publisher_id IS NOT NULL
  AND clicks IS NOT NULL AND stat_hour IS NOT NULL
  AND offer_id > 0 AND smart_offer_id >= 0 AND publisher_id > 0 AND clicks >= 0
"""

INGEST_CONVERSIONS_SQL = """
SELECT transaction_id, offer_id, smart_offer_id, publisher_id, revenue, created_at, received_at
FROM conversions
WHERE transaction_id IS NOT NULL AND offer_id IS NOT NULL AND smart_offer_id IS NOT NULL
  AND publisher_id IS NOT NULL AND revenue IS NOT NULL AND created_at IS NOT NULL
  AND received_at IS NOT NULL
  AND NOT regexp_full_match(transaction_id, '\\s*')
  AND offer_id > 0 AND publisher_id > 0 AND smart_offer_id >= 0 AND received_at >= created_at
"""

INGEST_CLICK_LOG_SQL = """
SELECT concat_ws('-', substr(h, 1, 8), substr(h, 9, 4), substr(h, 13, 4), substr(h, 17, 4),
                 substr(h, 21, 12)) AS id,
       click_time, click_date, offer_id, smart_offer_id, publisher_id
FROM (SELECT *, lower(replace(id, '-', '')) AS h FROM click_log) t
WHERE id IS NOT NULL AND click_time IS NOT NULL AND click_date IS NOT NULL
  AND offer_id IS NOT NULL AND smart_offer_id IS NOT NULL AND publisher_id IS NOT NULL
  AND (regexp_full_match(id, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}')
       OR regexp_full_match(id, '[0-9A-Fa-f]{32}'))
"""

INGEST_POSTBACKS_SQL = """
SELECT id,
       CASE WHEN json_type(data, '$.uuid') = 'VARCHAR' THEN json_extract_string(data, '$.uuid') END AS uuid,
       CASE WHEN json_type(data, '$.transaction_id') = 'VARCHAR'
            THEN json_extract_string(data, '$.transaction_id') END AS transaction_id,
       CASE WHEN json_type(data, '$.offer_id') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract(data, '$.offer_id') AS BIGINT) END AS offer_id,
       CASE WHEN json_type(data, '$.affiliate_id') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract(data, '$.affiliate_id') AS BIGINT) END AS affiliate_id,
       CASE WHEN json_type(data, '$.click_id') = 'VARCHAR'
            THEN json_extract_string(data, '$.click_id') END AS click_id,
       CASE WHEN json_type(data, '$.sum') = 'VARCHAR'
              THEN TRY_CAST(json_extract_string(data, '$.sum') AS DOUBLE)
            WHEN json_type(data, '$.sum') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(data, '$.sum') AS DOUBLE) END AS amount,
       CASE WHEN json_type(data, '$.status') = 'VARCHAR'
            THEN json_extract_string(data, '$.status') END AS status,
       COALESCE(json_type(data, '$.transaction_id') = 'VARCHAR'
                AND starts_with(json_extract_string(data, '$.transaction_id'), 'FK_'), false)
         AS synthetic,
       created_at
FROM postbacks
WHERE id IS NOT NULL AND json_valid(data) AND json_type(data) = 'OBJECT'
"""

STREAM_CONVERSION_INGEST_SQL = INGEST_CONVERSIONS_SQL
STREAM_POSTBACK_INGEST_SQL = INGEST_POSTBACKS_SQL
