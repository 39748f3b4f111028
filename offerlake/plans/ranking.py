"""Ranking: score member offers by revenue per 100,000 clicks and label them.

Both fact tables are reduced to one row per offer *before* they meet, so the
join never multiplies sums and the map-side partial aggregates absorb hot
offers. Member ids only filter the small per-offer result (a semi join), and
the keyed update of memberships is a single left join on ``offer_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from offerlake.functions import rules
from offerlake.operators.changes import update_by_key
from offerlake.settings import CATEGORIES, WAIT_CLICKS, WEIGHT_SCALE
from offerlake.sources.store import TableStore, open_run_store, replace
from offerlake.sources.tables import read_table


# -- transformations ---------------------------------------------------------

def click_totals_by_offer(click_counts: DataFrame) -> DataFrame:
    """``offer_id, clicks, click_rows`` over all traffic, repeats counted."""
    return click_counts.groupBy("offer_id").agg(
        F.sum("clicks").alias("clicks"),
        F.count(F.lit(1)).alias("click_rows"),
    )


def conversion_totals_by_offer(conversions: DataFrame) -> DataFrame:
    """``offer_id, convs, revenue`` over all traffic, repeats counted."""
    return conversions.groupBy("offer_id").agg(
        F.count(F.lit(1)).alias("convs"),
        F.sum("revenue").alias("revenue"),
    )


def join_offer_stats(click_totals: DataFrame, conversion_totals: DataFrame) -> DataFrame:
    """Click totals joined to conversion totals; zeros where none converted."""
    return (click_totals.join(conversion_totals, "offer_id", "left")
            .select("offer_id", "clicks",
                    F.coalesce("convs", F.lit(0)).alias("convs"),
                    F.coalesce("revenue", F.lit(0.0)).alias("revenue")))


def offer_stats_of(click_counts: DataFrame, conversions: DataFrame) -> DataFrame:
    """Per offer with click rows: ``offer_id, clicks, convs, revenue``."""
    return join_offer_stats(
        click_totals_by_offer(click_counts.select("offer_id", "clicks")),
        conversion_totals_by_offer(conversions.select("offer_id", "revenue")),
    )


def score_offers(stats: DataFrame, weight_scale: int = WEIGHT_SCALE,
                 wait_clicks: int = WAIT_CLICKS) -> DataFrame:
    """Add ``weight`` and ``category`` to per-offer stats."""
    return stats.select(
        "offer_id", "clicks", "convs", "revenue",
        rules.weight("revenue", "clicks", weight_scale).alias("weight"),
        rules.category("convs", "clicks", wait_clicks).alias("category"),
    )


def rank_from_stats(memberships: DataFrame, stats: DataFrame,
                    weight_scale: int = WEIGHT_SCALE, wait_clicks: int = WAIT_CLICKS) -> DataFrame:
    """Rank the member offers among per-offer ``stats`` (offers with click rows)."""
    members = stats.join(memberships.select("offer_id"), "offer_id", "left_semi")
    return score_offers(members, weight_scale, wait_clicks)


def rank_offers(memberships: DataFrame, click_counts: DataFrame, conversions: DataFrame,
                weight_scale: int = WEIGHT_SCALE, wait_clicks: int = WAIT_CLICKS) -> DataFrame:
    """One row per member offer with click rows: stats, weight and category."""
    return rank_from_stats(memberships, offer_stats_of(click_counts, conversions),
                           weight_scale, wait_clicks)


def tally_categories(ranking: DataFrame) -> DataFrame:
    """Count ranked offers per category; every category appears, 0 if empty."""
    counts = ranking.agg(*[F.count_if(F.col("category") == c).alias(c) for c in CATEGORIES])
    pairs = ", ".join(f"'{c}', `{c}`" for c in CATEGORIES)
    return counts.selectExpr(f"stack({len(CATEGORIES)}, {pairs}) AS (category, offers)")


def apply_ranking(memberships: DataFrame, ranking: DataFrame) -> DataFrame:
    """Memberships with each ranked offer's weight and category written in."""
    return update_by_key(memberships, ranking.select("offer_id", "weight", "category"),
                         keys=["offer_id"], columns=["weight", "category"])


def changed_categories(memberships: DataFrame, ranking: DataFrame) -> DataFrame:
    """Membership edges whose stored category differs from the computed one."""
    r = ranking.select("offer_id", F.col("category").alias("new_category"),
                       F.col("weight").alias("new_weight"))
    return (memberships.select("offer_id", "smart_offer_id", F.col("category").alias("old_category"))
            .join(r, "offer_id")
            .where(~F.col("old_category").eqNullSafe(F.col("new_category")))
            .dropDuplicates(["offer_id", "smart_offer_id", "old_category"])
            .select("offer_id", "smart_offer_id", "old_category", "new_category", "new_weight"))


def members_without_clicks(memberships: DataFrame, click_counts: DataFrame,
                           conversions: DataFrame) -> DataFrame:
    """Member offers that ranking skips because they have no click rows."""
    per_member = memberships.groupBy("offer_id").agg(
        F.count(F.lit(1)).alias("memberships"),
        F.count("category").alias("_named"),
        F.min("category").alias("_lo"),
        F.max("category").alias("_hi"),
    )
    agreed = F.when((F.col("_named") == F.col("memberships")) & (F.col("_lo") == F.col("_hi")),
                    F.col("_lo"))
    conv = conversion_totals_by_offer(conversions.select("offer_id", "revenue"))
    return (per_member.join(click_counts.select("offer_id").distinct(), "offer_id", "left_anti")
            .join(conv, "offer_id", "left")
            .select("offer_id",
                    F.coalesce("convs", F.lit(0)).alias("convs"),
                    F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
                    "memberships",
                    agreed.alias("category")))


def categories_per_smart_offer(ranked_memberships: DataFrame) -> DataFrame:
    """Distinct members per smart offer by category; ``unranked`` counts
    members with no category."""
    cat = F.col("category")
    members = F.col("offer_id")
    return (ranked_memberships.groupBy("smart_offer_id")
            .agg(F.count_distinct(members).alias("members"),
                 *[F.count_distinct(F.when(cat == c, members)).alias(c) for c in CATEGORIES],
                 F.count_distinct(F.when(cat.isNull(), members)).alias("unranked")))


# -- jobs that write -----------------------------------------------------------

def run_ranking(store: TableStore) -> DataFrame:
    """Rank member offers, write weights and categories onto every membership
    row of a ranked offer, and store this run's category tallies beside them;
    both are published in one manifest. Returns the ranking."""
    version = store.current_version()
    tables = store.locations(version)
    memberships = store.read("memberships", version)
    ranked = rank_offers(memberships, store.read("click_counts", version),
                         store.read("conversions", version))
    memberships_part, tallies_part, ranking = write_ranking(store, memberships, ranked)
    tables = replace(replace(tables, "memberships", memberships_part), "rank_tallies", tallies_part)
    store.publish(version + 1, tables)
    return ranking


def write_ranking(store: TableStore, memberships: DataFrame,
                  ranked: DataFrame) -> tuple[str, str, DataFrame]:
    """Write memberships with their new ranks, and the run's category tallies.

    Returns both parts' locations and the ranking as written.
    """
    spark = store.spark
    # The tallies are observed while the ranking is written: no extra pass.
    tallies = Observation("rank_tallies")
    observed = ranked.observe(tallies, *[F.count_if(F.col("category") == c).alias(c)
                                         for c in CATEGORIES])
    ranking_part = store.write_part("ranking", observed)
    ranking = spark.read.parquet(ranking_part)
    memberships_part = store.write_part("memberships", apply_ranking(memberships, ranking))
    counts = tallies.get
    tallies_part = store.write_part("rank_tallies", spark.createDataFrame(
        [(c, int(counts[c])) for c in CATEGORIES], "category string, offers bigint"))
    return memberships_part, tallies_part, ranking


def run_tallies(store: TableStore) -> DataFrame:
    """Category tallies stored by the latest ranking run."""
    return store.spark.read.parquet(*store.locations()["rank_tallies"])


# -- entry points over a folder of tables ------------------------------------

def offer_click_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total clicks and click rows per offer, direct traffic included."""
    cc = read_table(spark, base_dir, "click_counts", ["offer_id", "clicks"])
    return click_totals_by_offer(cc).select("offer_id", "clicks", "click_rows")


def offer_conversion_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversions and revenue per offer over all traffic."""
    cv = read_table(spark, base_dir, "conversions", ["offer_id", "revenue"])
    return conversion_totals_by_offer(cv)


def offer_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per offer with click rows, its clicks, conversions and revenue."""
    return offer_stats_of(read_table(spark, base_dir, "click_counts"),
                          read_table(spark, base_dir, "conversions"))


def offer_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight and category of every member offer that has click rows."""
    return rank_offers(read_table(spark, base_dir, "memberships"),
                       read_table(spark, base_dir, "click_counts"),
                       read_table(spark, base_dir, "conversions"))


def category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranked member offers per category for one ranking run."""
    return tally_categories(offer_ranking(spark, base_dir))


def memberships_ranked(spark: SparkSession, base_dir: str) -> DataFrame:
    """The memberships table after ranking writes weights and categories."""
    memberships = read_table(spark, base_dir, "memberships")
    return apply_ranking(memberships, offer_ranking(spark, base_dir))


def smart_offer_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct member offers of each smart offer per ranking category."""
    return categories_per_smart_offer(memberships_ranked(spark, base_dir))


def category_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Member offers whose category ranking would change, for review."""
    memberships = read_table(spark, base_dir, "memberships")
    return changed_categories(memberships, offer_ranking(spark, base_dir))


def rang_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank members and store weights, categories and tallies in a fresh store; returns the ranking."""
    return run_ranking(open_run_store(spark, base_dir, "rank"))


def unranked_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Member offers left untouched by ranking because they have no clicks."""
    return members_without_clicks(read_table(spark, base_dir, "memberships"),
                                  read_table(spark, base_dir, "click_counts"),
                                  read_table(spark, base_dir, "conversions"))


# -- reference SQL (DuckDB) ---------------------------------------------------

OFFER_CLICK_TOTALS_SQL = """
SELECT offer_id, CAST(SUM(clicks) AS BIGINT) AS clicks, COUNT(*) AS click_rows
FROM click_counts GROUP BY offer_id
"""

OFFER_CONVERSION_TOTALS_SQL = """
SELECT offer_id, COUNT(*) AS convs, SUM(revenue) AS revenue
FROM conversions GROUP BY offer_id
"""

OFFER_STATS_SQL = f"""
WITH c AS ({OFFER_CLICK_TOTALS_SQL}),
     v AS ({OFFER_CONVERSION_TOTALS_SQL})
SELECT c.offer_id, c.clicks, COALESCE(v.convs, 0) AS convs, COALESCE(v.revenue, 0.0) AS revenue
FROM c LEFT JOIN v ON c.offer_id = v.offer_id
"""

OFFER_RANKING_SQL = f"""
WITH s AS ({OFFER_STATS_SQL})
SELECT offer_id, clicks, convs, revenue,
       CASE WHEN clicks = 0 THEN NULL ELSE revenue / clicks * 100000 END AS weight,
       CASE WHEN convs > 0 THEN 'good' WHEN clicks > 10000 THEN 'wait' ELSE 'new' END AS category
FROM s WHERE offer_id IN (SELECT offer_id FROM memberships)
"""

CATEGORY_COUNTS_SQL = f"""
WITH r AS ({OFFER_RANKING_SQL})
SELECT c.category, COUNT(r.offer_id) AS offers
FROM (VALUES ('good'), ('wait'), ('new')) AS c(category)
LEFT JOIN r ON r.category = c.category
GROUP BY c.category
"""

MEMBERSHIPS_RANKED_SQL = f"""
WITH r AS ({OFFER_RANKING_SQL})
SELECT m.offer_id, m.smart_offer_id,
       CASE WHEN r.offer_id IS NOT NULL THEN r.weight ELSE m.weight END AS weight,
       CASE WHEN r.offer_id IS NOT NULL THEN r.category ELSE m.category END AS category
FROM memberships m LEFT JOIN r ON m.offer_id = r.offer_id
"""

CATEGORY_CHANGES_SQL = f"""
WITH r AS ({OFFER_RANKING_SQL})
SELECT DISTINCT m.offer_id, m.smart_offer_id, m.category AS old_category,
       r.category AS new_category, r.weight AS new_weight
FROM memberships m JOIN r ON m.offer_id = r.offer_id
WHERE m.category IS DISTINCT FROM r.category
"""

# The published ranking run reports the same rows as the ranking itself.
RANG_JOB_SQL = OFFER_RANKING_SQL

UNRANKED_MEMBERS_SQL = f"""
WITH m AS (
  SELECT offer_id, COUNT(*) AS memberships,
         CASE WHEN COUNT(category) = COUNT(*) AND MIN(category) = MAX(category)
              THEN MIN(category) END AS category
  FROM memberships GROUP BY offer_id),
v AS ({OFFER_CONVERSION_TOTALS_SQL})
SELECT m.offer_id, COALESCE(v.convs, 0) AS convs, COALESCE(v.revenue, 0.0) AS revenue,
       m.memberships, m.category
FROM m LEFT JOIN v ON m.offer_id = v.offer_id
WHERE m.offer_id NOT IN (SELECT offer_id FROM click_counts)
"""

SMART_OFFER_CATEGORIES_SQL = f"""
WITH m AS ({MEMBERSHIPS_RANKED_SQL})
SELECT smart_offer_id, COUNT(DISTINCT offer_id) AS members,
       COUNT(DISTINCT CASE WHEN category = 'good' THEN offer_id END) AS good,
       COUNT(DISTINCT CASE WHEN category = 'wait' THEN offer_id END) AS wait,
       COUNT(DISTINCT CASE WHEN category = 'new' THEN offer_id END) AS new,
       COUNT(DISTINCT CASE WHEN category IS NULL THEN offer_id END) AS unranked
FROM m GROUP BY smart_offer_id
"""
