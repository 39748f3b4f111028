"""Reusable table operators: keyed updates, conflict-free inserts and
connected components over an edge list."""

from offerlake.operators.changes import insert_missing, missing_rows, update_by_key
from offerlake.operators.components import component_summary, connected_components

__all__ = ["component_summary", "connected_components", "insert_missing", "missing_rows",
           "update_by_key"]
