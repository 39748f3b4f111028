"""A versioned store for the tables a cycle rewrites.

Parquet files cannot be updated in place, and a table that is being read
cannot be overwritten. Jobs therefore write each table's next state (or the
rows they append) as new *parts* under the store root, and only then publish
a *manifest*: a tiny Parquet table ``_manifests/version=<n>`` listing, for each
table, the locations that make it up. Readers take the highest published
version. A job that fails before publishing leaves the previous version in
place, so all tables of one cycle change together or not at all.

Version 0 can point at an existing folder of tables, so a store starts from
any snapshot without copying it. A store has one writer at a time (one cycle
or one refresh stream); readers may run alongside it.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.schemas import STORED_POSTBACKS
from offerlake.session import new_run_dir
from offerlake.sources.tables import read_parquet, schema_of, table_path

MANIFESTS = "_manifests"

# Tables a cycle reads and writes.
CYCLE_TABLES = ["offers", "memberships", "publisher_links", "click_counts", "conversions",
                "click_log", "postbacks"]


class TableStore:
    """Versioned tables under ``root``, published through manifests."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Published manifests do not change except through ``publish``, which
        # refreshes this cache, so each version is read at most once here.
        self._manifests: dict[int, dict[str, list[str]]] = {}

    # -- reading -----------------------------------------------------------
    def current_version(self) -> int | None:
        """Highest published version, or None for an empty store."""
        try:
            row = self.spark.read.parquet(f"{self.root}/{MANIFESTS}").agg(F.max("version")).first()
        except AnalysisException:
            return None
        return None if row is None or row[0] is None else int(row[0])

    def locations(self, version: int | None = None) -> dict[str, list[str]]:
        """Table name to its part locations at ``version`` (default: current)."""
        if version is None:
            version = self.current_version()
        if version is None:
            return {}
        if version not in self._manifests:
            rows = (self.spark.read.parquet(f"{self.root}/{MANIFESTS}/version={version}")
                    .orderBy("position").collect())
            out: dict[str, list[str]] = {}
            for r in rows:
                out.setdefault(r["table"], []).append(r["location"])
            self._manifests[version] = out
        return {name: list(parts) for name, parts in self._manifests[version].items()}

    def read(self, name: str, version: int | None = None,
             columns: list[str] | None = None, schema=None) -> DataFrame:
        """Read table ``name`` as published at ``version``."""
        locs = self.locations(version).get(name)
        if not locs:
            raise KeyError(f"table {name!r} is not in the store at version {version}")
        return read_parquet(self.spark, locs, schema or schema_of(name), columns)

    # -- writing -----------------------------------------------------------
    def new_part_id(self) -> str:
        return uuid.uuid4().hex[:16]

    def write_part(self, name: str, df: DataFrame, part_id: str | None = None,
                   partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a part of table ``name`` and return its location.

        The part is invisible until a manifest lists it. Writing the same
        ``part_id`` again replaces an earlier attempt, which makes replays
        idempotent.
        """
        location = f"{self.root}/{name}/part={part_id or self.new_part_id()}"
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(location)
        return location

    def publish(self, version: int, tables: dict[str, list[str]]) -> int:
        """Publish ``tables`` as ``version``; later versions win on read."""
        rows = [(name, i, loc) for name, locs in tables.items() for i, loc in enumerate(locs)]
        manifest = self.spark.createDataFrame(rows, "table string, position int, location string")
        manifest.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/{MANIFESTS}/version={version}")
        self._manifests[version] = {name: list(parts) for name, parts in tables.items()}
        return version

    def expired_parts(self, keep_versions: int = 10) -> DataFrame:
        """Part locations that only versions older than the newest
        ``keep_versions`` reference: candidates for the storage platform's own
        expiry (this library never deletes what earlier runs wrote). Locations
        outside the store root, such as a seed folder, are never listed."""
        manifests = self.spark.read.parquet(f"{self.root}/{MANIFESTS}")
        newest = manifests.select(F.max("version")).scalar()
        recent = manifests.where(F.col("version") > newest - keep_versions).select("location")
        return (manifests.where(F.col("location").startswith(self.root))
                .select("location").distinct()
                .join(recent, "location", "left_anti"))

    def seed(self, base_dir: str, names: list[str], fresh: bool = False) -> int:
        """Publish version 0 pointing at ``base_dir``'s tables, if the store is empty.

        ``fresh`` skips the emptiness check for a store folder just created.
        """
        current = None if fresh else self.current_version()
        if current is not None:
            return current
        return self.publish(0, {n: [table_path(base_dir, n)] for n in names})


def replace(tables: dict[str, list[str]], name: str, location: str) -> dict[str, list[str]]:
    """Manifest entry where ``name`` is replaced by a single new part."""
    out = dict(tables)
    out[name] = [location]
    return out


def append(tables: dict[str, list[str]], name: str, location: str) -> dict[str, list[str]]:
    """Manifest entry where ``location`` is added to ``name``'s parts once."""
    out = dict(tables)
    parts = list(out.get(name, []))
    if location not in parts:
        parts.append(location)
    out[name] = parts
    return out


MERGED = "merged-"


def compact_tail(store: TableStore, tables: dict[str, list[str]], name: str,
                 threshold: int = 100, part_id: str | None = None) -> dict[str, list[str]]:
    """Merge the small parts appended since the last merge once there are
    ``threshold`` of them, so an append-only table keeps a short part list.

    The first part (the table's base) and earlier merged parts stay as they
    are; the merged part replaces the small ones in the returned manifest
    entry, which the caller publishes with the rest of its changes.
    """
    parts = tables.get(name, [])
    small = [p for p in parts[1:] if f"/part={MERGED}" not in p]
    if len(small) < threshold:
        return tables
    schema = STORED_POSTBACKS if name == "postbacks" else schema_of(name)
    merged = store.write_part(name, read_parquet(store.spark, small, schema),
                              part_id=MERGED + (part_id or store.new_part_id()))
    kept = [p for p in parts if p not in set(small)]
    out = dict(tables)
    out[name] = kept + [merged]
    return out


def open_run_store(spark: SparkSession, base_dir: str, name: str) -> TableStore:
    """A fresh store under the shared folder whose version 0 is ``base_dir``."""
    store = TableStore(spark, new_run_dir(spark, name))
    store.seed(base_dir, CYCLE_TABLES, fresh=True)
    return store
