"""Validated, dated snapshots of the relational tables.

A snapshot copies a source table with its declared column types (extra
source columns are carried unchanged), sends rows that break the table's key
rules to a quarantine with a reason, and writes both under
``<root>/<table>/snapshot_date=<date>``. Writing the same date again replaces
that snapshot. Key checks are a grouped count joined back on the key, so a
hot key is pre-aggregated map-side rather than gathered into one task. They run
once for both folders.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlake import schemas


def with_declared_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast the declared columns to their types; keep other columns as they are."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"source lacks declared columns {missing}")
    declared = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    extra = [c for c in df.columns if c not in {f.name for f in schema.fields}]
    return df.select(*declared, *extra)


def key_problems(df: DataFrame, keys: list[str], unique: bool) -> Column:
    """Column with the reason a row breaks the key rules, or NULL."""
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    reason = F.when(null_key, F.lit("null key"))
    if unique:
        reason = reason.when(F.col("__copies") > 1, F.lit("repeated key"))
    return reason


def flag_by_key(df: DataFrame, keys: list[str], unique: bool) -> DataFrame:
    """Rows with the ``reason`` they break the key rules for, NULL if they keep them."""
    flagged = df
    if unique:
        copies = (df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
                  .groupBy(*keys).agg(F.count(F.lit(1)).alias("__copies")))
        flagged = df.join(copies, keys, "left")
    return flagged.withColumn("reason", key_problems(flagged, keys, unique)).select(*df.columns, "reason")


RULES = {
    "offers": (["id"], True),
    "memberships": (["offer_id", "smart_offer_id"], False),
    "publisher_links": (["offer_id", "publisher_id"], True),
}


def write_snapshot(source: DataFrame, table: str, root: str,
                   snapshot_date: dt.date | None = None) -> tuple[str, str]:
    """Validate ``source`` as ``table`` and write its dated snapshot.

    Returns the snapshot and quarantine folders of that date.
    """
    keys, unique = RULES[table]
    day = (snapshot_date or dt.datetime.now(dt.timezone.utc).date()).isoformat()
    typed = with_declared_types(source, schemas.TABLES[table])
    snap = f"{root.rstrip('/')}/{table}/snapshot_date={day}"
    quar = f"{root.rstrip('/')}/{table}_quarantine/snapshot_date={day}"
    flagged = flag_by_key(typed, keys, unique).persist(StorageLevel.DISK_ONLY)
    try:
        flagged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(snap)
        flagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quar)
    finally:
        flagged.unpersist()
    return snap, quar
