"""Readers and writers: Parquet folders, JDBC databases, a versioned table
store for job outputs, and ingestion of raw files with quarantine."""

from offerlake.sources.store import TableStore, open_run_store
from offerlake.sources.tables import read_parquet, read_table, stream_parquet, stream_table, table_path

__all__ = ["TableStore", "open_run_store", "read_parquet", "read_table", "stream_parquet",
           "stream_table", "table_path"]
