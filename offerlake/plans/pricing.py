"""Pricing: each smart offer's revenue is the mean stored revenue of its
active member rows (NULL counted as 0, repeated rows counted each time), and
its publisher payout is that times the markup.

Member rows are joined to member offers on ``offer_id`` and aggregated by
``smart_offer_id`` in one pass; the smart-offer side only picks up the
totals. All revenues are read before anything is written, so a smart offer
that is a member of another contributes its stored revenue, and nested
smart offers settle over repeated cycles (see :func:`iterate_prices`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlake.operators.changes import missing_rows, update_by_key
from offerlake.session import materialize, new_run_dir
from offerlake.settings import PAYOUT_MARKUP
from offerlake.sources.store import TableStore, open_run_store, replace
from offerlake.sources.tables import read_parquet, read_table

PRICES = T.StructType([
    T.StructField("smart_offer_id", T.LongType()), T.StructField("members", T.LongType()),
    T.StructField("revenue", T.DoubleType()), T.StructField("payout", T.DoubleType())])
COMPUTED_PRICES = T.StructType([f for f in PRICES.fields if f.name != "members"])


# -- transformations ---------------------------------------------------------

def _member_rows(offers: DataFrame, memberships: DataFrame) -> DataFrame:
    members = offers.where(F.col("status") == "active").select(
        F.col("id").alias("offer_id"), "revenue", "geo", "package_name")
    return memberships.select("smart_offer_id", "offer_id").join(members, "offer_id")


def _smart_ids(offers: DataFrame) -> DataFrame:
    return offers.where(F.col("is_smart")).select(F.col("id").alias("smart_offer_id"))


def active_member_rows(offers: DataFrame, memberships: DataFrame) -> DataFrame:
    """Membership rows that count towards a smart offer's price."""
    return (_member_rows(offers, memberships)
            .join(_smart_ids(offers), "smart_offer_id", "left_semi")
            .select("smart_offer_id", "offer_id", "revenue", "geo", "package_name"))


def price_smart_offers(offers: DataFrame, memberships: DataFrame,
                       markup: float = PAYOUT_MARKUP) -> DataFrame:
    """``smart_offer_id, members, revenue, payout`` for every smart offer.

    Smart offers without active members get ``members = 0`` and NULL prices.
    """
    totals = _member_rows(offers, memberships).groupBy("smart_offer_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum(F.coalesce("revenue", F.lit(0.0))).alias("total"),
    )
    revenue = F.try_divide(F.col("total"), F.col("members"))
    return (_smart_ids(offers).join(totals, "smart_offer_id", "left")
            .select("smart_offer_id",
                    F.coalesce("members", F.lit(0)).alias("members"),
                    revenue.alias("revenue"),
                    (revenue * F.lit(markup)).alias("payout")))


def list_members(offers: DataFrame, memberships: DataFrame) -> DataFrame:
    """Each smart offer with its counted member ids, ascending, comma-joined."""
    per_smart = _member_rows(offers, memberships).groupBy("smart_offer_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.array_join(F.transform(F.sort_array(F.collect_list("offer_id")),
                                 lambda x: x.cast("string")), ",").alias("member_ids"),
        F.count_if(F.col("revenue").isNull()).alias("null_revenue"),
    )
    return (_smart_ids(offers).join(per_smart, "smart_offer_id", "left")
            .select("smart_offer_id",
                    F.coalesce("members", F.lit(0)).alias("members"),
                    F.coalesce("member_ids", F.lit("")).alias("member_ids"),
                    F.coalesce("null_revenue", F.lit(0)).alias("null_revenue")))


def _priced(prices: DataFrame) -> DataFrame:
    return prices.where(F.col("members") > 0)


def reprice_offers(offers: DataFrame, prices: DataFrame) -> DataFrame:
    """Offers with priced smart offers taking their new revenue and payout."""
    updates = _priced(prices).select(F.col("smart_offer_id").alias("id"), "revenue",
                                     F.col("payout").alias("default_payout"))
    return update_by_key(offers, updates, ["id"], ["revenue", "default_payout"])


def reprice_links(publisher_links: DataFrame, prices: DataFrame) -> DataFrame:
    """Every link of a priced smart offer, active or not, takes the new payout."""
    updates = _priced(prices).select(F.col("smart_offer_id").alias("offer_id"), "payout")
    return update_by_key(publisher_links, updates, ["offer_id"], ["payout"])


def payout_diffs(publisher_links: DataFrame, prices: DataFrame,
                 rel_tol: float = 1e-9) -> DataFrame:
    """Links whose payout repricing changes, with old and new values."""
    p = _priced(prices).select(F.col("smart_offer_id").alias("offer_id"),
                               F.col("payout").alias("new_payout"),
                               F.col("members").alias("smart_members"))
    old, new = F.col("old_payout"), F.col("new_payout")
    same = (old.isNotNull() & new.isNotNull()
            & (F.abs(old - new) <= F.lit(rel_tol) * F.greatest(F.abs(old), F.abs(new))))
    return (publisher_links.select("offer_id", "publisher_id", "is_active",
                                   F.col("payout").alias("old_payout"))
            .join(p, "offer_id")
            .where(~same & ~old.eqNullSafe(new))
            .select("offer_id", "publisher_id", "is_active", "old_payout", "new_payout",
                    "smart_members"))


def iterate_prices(offers: DataFrame, memberships: DataFrame, steps: int = 5,
                   markup: float = PAYOUT_MARKUP) -> DataFrame:
    """Smart-offer prices after ``steps`` pricing cycles.

    Ordinary members never change, so their revenue is summed once; only
    edges whose member is itself a smart offer are re-joined each step,
    against the previous step's smart-offer prices. Each step is written to
    a run folder under the shared root and read back, keeping plans short.
    """
    run = new_run_dir(offers.sparkSession, "price-steps")
    smart_ids = offers.where(F.col("is_smart")).select(F.col("id").alias("member_id"))
    rows = _member_rows(offers, memberships).select(
        "smart_offer_id", F.col("offer_id").alias("member_id"), "revenue")
    dynamic = rows.join(smart_ids, "member_id", "left_semi")
    static = rows.join(smart_ids, "member_id", "left_anti")
    counts = rows.groupBy("smart_offer_id").agg(F.count(F.lit(1)).alias("members"))
    fixed = static.groupBy("smart_offer_id").agg(
        F.sum(F.coalesce("revenue", F.lit(0.0))).alias("fixed_total"))
    edges = dynamic.groupBy("smart_offer_id", "member_id").agg(
        F.count(F.lit(1)).alias("times"))
    base = (offers.where(F.col("is_smart"))
            .select(F.col("id").alias("smart_offer_id"), "revenue", "default_payout")
            .join(counts, "smart_offer_id", "left")
            .join(fixed, "smart_offer_id", "left")
            .select("smart_offer_id", F.coalesce("members", F.lit(0)).alias("members"),
                    F.coalesce("fixed_total", F.lit(0.0)).alias("fixed_total"),
                    "revenue", "default_payout"))
    state = materialize(base, f"{run}/step=0")
    edges = materialize(edges, f"{run}/edges")
    for step in range(1, steps + 1):
        member_rev = state.select(F.col("smart_offer_id").alias("member_id"),
                                  F.col("revenue").alias("member_revenue"))
        nested = (edges.join(member_rev, "member_id")
                  .groupBy("smart_offer_id")
                  .agg(F.sum(F.col("times") * F.coalesce("member_revenue", F.lit(0.0)))
                       .alias("nested_total")))
        mean = F.try_divide(F.col("fixed_total") + F.coalesce("nested_total", F.lit(0.0)),
                            F.col("members"))
        priced = F.col("members") > 0
        state = (state.join(nested, "smart_offer_id", "left")
                 .select("smart_offer_id", "members", "fixed_total",
                         F.when(priced, mean).otherwise(F.col("revenue")).alias("revenue"),
                         F.when(priced, mean * F.lit(markup))
                         .otherwise(F.col("default_payout")).alias("default_payout")))
        state = materialize(state, f"{run}/step={step}")
    return state.select("smart_offer_id", "members", "revenue", "default_payout")


# -- jobs that write -----------------------------------------------------------

def keep_prices(store: TableStore, tables: dict[str, list[str]], prices_part: str) -> dict[str, list[str]]:
    """Manifest entries with this run's ``prices``, and in ``computed_prices`` the
    last price of every smart offer that any run has priced."""
    new = (_priced(read_parquet(store.spark, prices_part, PRICES)).drop("members")
           .dropDuplicates(["smart_offer_id"]))
    if "computed_prices" in tables:
        old = read_parquet(store.spark, tables["computed_prices"], COMPUTED_PRICES)
        new = new.unionByName(missing_rows(new, old, ["smart_offer_id"]))
    return replace(replace(tables, "prices", prices_part), "computed_prices",
                   store.write_part("computed_prices", new))


def run_pricing(store: TableStore, markup: float = PAYOUT_MARKUP) -> DataFrame:
    """Reprice smart offers and their links in the store, then publish.

    Both next states are written before the manifest, so a failure leaves the
    stored prices untouched. Returns this run's prices.
    """
    version = store.current_version()
    tables = store.locations(version)
    offers = store.read("offers", version)
    memberships = store.read("memberships", version)
    links = store.read("publisher_links", version)
    prices_part = store.write_part("prices", price_smart_offers(offers, memberships, markup))
    prices = store.spark.read.parquet(prices_part)
    offers_part = store.write_part("offers", reprice_offers(offers, prices))
    links_part = store.write_part("publisher_links", reprice_links(links, prices))
    tables = replace(replace(tables, "offers", offers_part), "publisher_links", links_part)
    store.publish(version + 1, keep_prices(store, tables, prices_part))
    return prices


# -- entry points over a folder of tables ------------------------------------

def _offers_memberships(spark: SparkSession, base_dir: str):
    return read_table(spark, base_dir, "offers"), read_table(spark, base_dir, "memberships")


def active_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Membership rows that set smart-offer prices."""
    return active_member_rows(*_offers_memberships(spark, base_dir))


def smart_offer_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each smart offer with its price-setting member ids."""
    return list_members(*_offers_memberships(spark, base_dir))


def smart_payouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """New revenue and payout of every smart offer."""
    return price_smart_offers(*_offers_memberships(spark, base_dir))


def offers_repriced(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole offers table after smart offers take new prices."""
    offers, memberships = _offers_memberships(spark, base_dir)
    return reprice_offers(offers, price_smart_offers(offers, memberships))


def links_repriced(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole publisher_links table after links of priced smart offers change."""
    offers, memberships = _offers_memberships(spark, base_dir)
    return reprice_links(read_table(spark, base_dir, "publisher_links"),
                         price_smart_offers(offers, memberships))


def payout_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links whose payout would change, for review before writing."""
    offers, memberships = _offers_memberships(spark, base_dir)
    return payout_diffs(read_table(spark, base_dir, "publisher_links"),
                        price_smart_offers(offers, memberships))


def payout_after_cycles(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Smart-offer prices after ``k`` pricing cycles."""
    return iterate_prices(*_offers_memberships(spark, base_dir), steps=k)


def payout_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reprice smart offers and their links in a fresh store; returns this run's prices."""
    return run_pricing(open_run_store(spark, base_dir, "payout"))


# -- reference SQL (DuckDB) ---------------------------------------------------

ACTIVE_MEMBERS_SQL = """
SELECT m.smart_offer_id, m.offer_id, o.revenue, o.geo, o.package_name
FROM memberships m JOIN offers o ON o.id = m.offer_id
WHERE o.status = 'active'
  AND m.smart_offer_id IN (SELECT id FROM offers WHERE is_smart)
"""

_MEMBER_TOTALS_SQL = """
SELECT m.smart_offer_id, COUNT(*) AS members, SUM(COALESCE(o.revenue, 0.0)) AS total,
       COUNT(*) FILTER (WHERE o.revenue IS NULL) AS null_revenue,
       string_agg(CAST(m.offer_id AS VARCHAR), ',' ORDER BY m.offer_id) AS member_ids
FROM memberships m JOIN offers o ON o.id = m.offer_id
WHERE o.status = 'active'
GROUP BY m.smart_offer_id
"""

SMART_PAYOUTS_SQL = f"""
WITH t AS ({_MEMBER_TOTALS_SQL})
SELECT s.id AS smart_offer_id, COALESCE(t.members, 0) AS members,
       CASE WHEN t.members > 0 THEN t.total / t.members END AS revenue,
       CASE WHEN t.members > 0 THEN t.total / t.members * 1.3 END AS payout
FROM offers s LEFT JOIN t ON t.smart_offer_id = s.id
WHERE s.is_smart
"""

SMART_OFFER_MEMBERS_SQL = f"""
WITH t AS ({_MEMBER_TOTALS_SQL})
SELECT s.id AS smart_offer_id, COALESCE(t.members, 0) AS members,
       COALESCE(t.member_ids, '') AS member_ids, COALESCE(t.null_revenue, 0) AS null_revenue
FROM offers s LEFT JOIN t ON t.smart_offer_id = s.id
WHERE s.is_smart
"""

OFFERS_REPRICED_SQL = f"""
WITH p AS ({SMART_PAYOUTS_SQL})
SELECT o.id, o.is_smart, o.status, o.geo, o.package_name,
       CASE WHEN p.members > 0 THEN p.revenue ELSE o.revenue END AS revenue,
       CASE WHEN p.members > 0 THEN p.payout ELSE o.default_payout END AS default_payout
FROM offers o LEFT JOIN p ON p.smart_offer_id = o.id
"""

LINKS_REPRICED_SQL = f"""
WITH p AS ({SMART_PAYOUTS_SQL})
SELECT l.offer_id, l.publisher_id, l.is_active,
       CASE WHEN p.members > 0 THEN p.payout ELSE l.payout END AS payout
FROM publisher_links l LEFT JOIN p ON p.smart_offer_id = l.offer_id
"""

PAYOUT_CHANGES_SQL = f"""
WITH p AS ({SMART_PAYOUTS_SQL})
SELECT l.offer_id, l.publisher_id, l.is_active, l.payout AS old_payout,
       p.payout AS new_payout, p.members AS smart_members
FROM publisher_links l JOIN p ON p.smart_offer_id = l.offer_id
WHERE p.members > 0
  AND NOT (l.payout IS NOT NULL
           AND abs(l.payout - p.payout) <= 1e-9 * greatest(abs(l.payout), abs(p.payout)))
"""


def payout_after_cycles_sql(k: int = 5) -> str:
    """DuckDB SQL for :func:`payout_after_cycles`, one CTE per pricing step."""
    ctes = ["s0 AS (SELECT id, is_smart, revenue, default_payout, 0 AS members FROM offers)"]
    for i in range(1, k + 1):
        prev = f"s{i - 1}"
        ctes.append(f"""s{i} AS (
  SELECT o.id, o.is_smart,
         CASE WHEN t.members > 0 THEN t.total / t.members ELSE o.revenue END AS revenue,
         CASE WHEN t.members > 0 THEN t.total / t.members * 1.3 ELSE o.default_payout END
           AS default_payout,
         COALESCE(t.members, 0) AS members
  FROM {prev} o LEFT JOIN (
    SELECT m.smart_offer_id, COUNT(*) AS members, SUM(COALESCE(p.revenue, 0.0)) AS total
    FROM memberships m JOIN offers a ON a.id = m.offer_id AND a.status = 'active'
    JOIN {prev} p ON p.id = m.offer_id
    GROUP BY m.smart_offer_id) t ON t.smart_offer_id = o.id AND o.is_smart)""")
    return ("WITH " + ",\n".join(ctes)
            + f"\nSELECT id AS smart_offer_id, members, revenue, default_payout FROM s{k} WHERE is_smart")


PAYOUT_AFTER_CYCLES_SQL = payout_after_cycles_sql(5)
