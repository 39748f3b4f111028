"""Keyed updates and conflict-free inserts, the way Parquet tables change.

Both operators return the table's next state as a DataFrame; nothing is
written. ``update_by_key`` is one left join against updates that hold at
most one row per key, so it never multiplies target rows, keeps every
untouched column and row as it is, and lets an update set a column to NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MATCH = "__matched"


def update_by_key(target: DataFrame, updates: DataFrame, keys: list[str],
                  columns: list[str]) -> DataFrame:
    """Set ``columns`` of every ``target`` row whose ``keys`` match an update.

    ``updates`` must hold one row per key. A match flag, not ``coalesce``,
    decides which value wins, so a NULL in an update is written as NULL.
    Column order of ``target`` is kept.
    """
    renamed = updates.select(*keys, *[F.col(c).alias(f"__new_{c}") for c in columns],
                             F.lit(True).alias(_MATCH))
    joined = target.join(renamed, keys, "left")
    matched = F.coalesce(F.col(_MATCH), F.lit(False))
    out = []
    for name in target.columns:
        if name in columns:
            out.append(F.when(matched, F.col(f"__new_{name}")).otherwise(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return joined.select(*out)


def missing_rows(target: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose keys ``target`` does not hold yet (insert ... on conflict do nothing)."""
    return rows.join(target.select(*keys), keys, "left_anti")


def insert_missing(target: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """``target`` plus the rows of ``rows`` whose keys are new; columns the
    inserted rows lack are NULL."""
    new = missing_rows(target, rows, keys)
    return target.unionByName(new, allowMissingColumns=True).select(*target.columns)
