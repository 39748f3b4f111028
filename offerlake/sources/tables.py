"""Batch and stream readers for a folder of Parquet tables.

A folder holds one entry per table named ``<table>.parquet``; the entry may be
a single file or a folder of part files. Reads always declare the schema and
select only the columns a job asks for, so Parquet pruning and filter
pushdown apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from offerlake import schemas

#: Most input that a micro-batch takes when no file limit is given; the rest waits for the next.
BATCH_BYTES = 32 << 30


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def schema_of(name: str) -> T.StructType:
    try:
        return schemas.TABLES[name]
    except KeyError:
        raise KeyError(f"unknown table {name!r}; known: {sorted(schemas.TABLES)}") from None


def read_parquet(spark: SparkSession, paths: str | list[str], schema: T.StructType,
                 columns: list[str] | None = None) -> DataFrame:
    """Read Parquet at ``paths`` with a declared schema, optionally pruned."""
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.schema(schema).parquet(*paths).select(*(columns or schema.names))


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one tracker table from ``base_dir`` with its declared schema."""
    return read_parquet(spark, table_path(base_dir, name), schema_of(name), columns)


def stream_parquet(spark: SparkSession, location: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table as they appear.

    ``location`` is a folder of part files or a single ``.parquet`` file; a
    single file is watched through its folder with a name filter, since a
    file source needs a folder to list. A micro-batch takes at most
    ``max_files_per_trigger`` files, or about ``BATCH_BYTES`` if that is not
    given, so a long backlog arrives in several batches.
    """
    limit = (("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger
             else ("maxBytesPerTrigger", BATCH_BYTES))
    reader = spark.readStream.schema(schema).option(*limit)
    location = location.rstrip("/")
    folder, _, leaf = location.rpartition("/")
    if leaf.endswith(".parquet") and "." in leaf and _looks_like_file(location):
        return reader.option("pathGlobFilter", leaf).parquet(folder or ".")
    return reader.parquet(location)


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one tracker table from ``base_dir`` with its declared schema."""
    return stream_parquet(spark, table_path(base_dir, name), schema_of(name), max_files_per_trigger)


def _looks_like_file(location: str) -> bool:
    import os
    path = location[len("file:"):] if location.startswith("file:") else location
    if "://" in path:
        # Remote stores: a name ending in .parquet is taken as a folder of parts.
        return False
    return os.path.isfile(path)
