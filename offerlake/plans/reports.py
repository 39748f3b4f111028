"""Operational reports over the tracker tables: data quality, reconciliation,
funnels and per-entity summaries.

Reports that combine both fact tables stack them with ``unionByName`` and
aggregate once, instead of aggregating each side and full-outer-joining: one
shuffle, with map-side partial aggregation absorbing hot publishers and
offers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions import clicks as C
from offerlake.functions.time import local_day
from offerlake.sources.postbacks import parse_postbacks
from offerlake.sources.tables import read_table


def _zero():
    return F.lit(0).cast("bigint")


def _zero_d():
    return F.lit(0.0)


# -- transformations ---------------------------------------------------------

def reconcile_clicks(click_counts: DataFrame, click_log: DataFrame) -> DataFrame:
    """Counted clicks (by local day of the hour) versus logged clicks (by click date)."""
    keys = ["local_day", "smart_offer_id", "publisher_id"]
    counted = click_counts.select(local_day("stat_hour").alias("local_day"), "smart_offer_id",
                                  "publisher_id", F.col("clicks").alias("counted"),
                                  _zero().alias("logged"))
    logged = click_log.select(F.col("click_date").alias("local_day"), "smart_offer_id",
                              "publisher_id", _zero().alias("counted"),
                              F.lit(1).cast("bigint").alias("logged"))
    return (counted.unionByName(logged).groupBy(*keys)
            .agg(F.sum("counted").alias("counted"), F.sum("logged").alias("logged"))
            .withColumn("diff", F.col("counted") - F.col("logged")))


def delays_by_day(conversions: DataFrame) -> DataFrame:
    """Arrival delays of conversions per local day of arrival."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("created_at")
    return (conversions.select(
                local_day("received_at").alias("received_day"),
                delay_us.alias("delay_us"),
                (local_day("created_at") < local_day("received_at")).alias("earlier"))
            .groupBy("received_day")
            .agg(F.count(F.lit(1)).alias("convs"),
                 F.count_if(F.col("delay_us") > 3600 * 1_000_000).alias("late_1h"),
                 F.count_if(F.col("delay_us") > 86400 * 1_000_000).alias("late_1d"),
                 F.floor(F.max("delay_us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_s"),
                 F.count_if("earlier").alias("earlier_days")))


def daily_pair_click_counts(click_log: DataFrame) -> DataFrame:
    """Logged clicks per day and pair, with usable and distinct id counts."""
    usable = C.is_usable_click_id("id")
    return (click_log.where(F.col("smart_offer_id") > 0)
            .select("click_date", "smart_offer_id", "publisher_id", usable.alias("usable"),
                    F.when(usable, C.compact_click_id("id")).alias("key"))
            .groupBy("click_date", "smart_offer_id", "publisher_id")
            .agg(F.count(F.lit(1)).alias("clicks"),
                 F.count_if("usable").alias("usable_clicks"),
                 F.count_distinct("key").alias("distinct_ids")))


def _fact_rows(click_counts: DataFrame, conversions: DataFrame, keys: list[str]) -> DataFrame:
    """Both fact tables stacked as ``keys, clicks, convs, revenue``."""
    clicks = click_counts.select(*keys, "clicks", _zero().alias("convs"), _zero_d().alias("revenue"))
    convs = conversions.select(*keys, _zero().alias("clicks"), F.lit(1).cast("bigint").alias("convs"),
                               "revenue")
    return clicks.unionByName(convs)


def dangling_offers(offers: DataFrame, click_counts: DataFrame, conversions: DataFrame) -> DataFrame:
    """Fact offer ids with no offers row, and the traffic at stake."""
    per_pub = (_fact_rows(click_counts, conversions, ["offer_id", "publisher_id"])
               .groupBy("offer_id", "publisher_id")
               .agg(F.sum("clicks").alias("clicks"), F.sum("convs").alias("convs"),
                    F.sum("revenue").alias("revenue")))
    return (per_pub.join(offers.select(F.col("id").alias("offer_id")), "offer_id", "left_anti")
            .groupBy("offer_id")
            .agg(F.sum("clicks").alias("clicks"), F.sum("convs").alias("convs"),
                 F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("publishers")))


def repeated_click_counts(click_counts: DataFrame) -> DataFrame:
    """Click-count rows stored more than once and the clicks they add."""
    cols = ["offer_id", "smart_offer_id", "publisher_id", "clicks", "stat_hour"]
    return (click_counts.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .withColumn("extra_clicks", F.col("clicks") * (F.col("copies") - 1)))


def repeated_conversions(conversions: DataFrame) -> DataFrame:
    """Transaction ids received more than once."""
    rows = (conversions.groupBy(*conversions.columns)
            .agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("row_revenue")))
    return (rows.groupBy("transaction_id")
            .agg(F.sum("n").alias("copies"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.count_distinct("received_at").alias("distinct_received"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"),
                 F.sum("row_revenue").alias("total_revenue"))
            .where(F.col("copies") > 1)
            .select("transaction_id", "copies",
                    (F.col("copies") - F.col("distinct_rows")).alias("exact_copies"),
                    "distinct_received", "first_received", "last_received", "total_revenue"))


def coverage_by_geo_package(offers: DataFrame) -> DataFrame:
    """Offers, smart offers and active ones per exact geo and package."""
    active = F.col("status") == "active"
    return (offers.where(F.col("geo").isNotNull() & F.col("package_name").isNotNull())
            .groupBy("geo", "package_name")
            .agg(F.count(F.lit(1)).alias("offers"),
                 F.count_if(F.col("is_smart")).alias("smart_offers"),
                 F.count_if(~F.col("is_smart") & active).alias("active_offers"),
                 F.count_if(F.col("is_smart") & active).alias("active_smart_offers")))


def link_economics(publisher_links: DataFrame, click_counts: DataFrame,
                   conversions: DataFrame) -> DataFrame:
    """Per link: traffic, conversions, revenue, payout owed and margin."""
    keys = ["offer_id", "publisher_id"]
    facts = (_fact_rows(click_counts, conversions, keys).groupBy(*keys)
             .agg(F.sum("clicks").alias("clicks"), F.sum("convs").alias("convs"),
                  F.sum("revenue").alias("revenue")))
    cost = F.col("convs") * F.col("payout")
    return (publisher_links.select(*keys, "is_active", "payout").join(facts, keys, "left")
            .select(*keys, "is_active", "payout",
                    F.coalesce("clicks", _zero()).alias("clicks"),
                    F.coalesce("convs", _zero()).alias("convs"),
                    F.coalesce("revenue", _zero_d()).alias("revenue"))
            .withColumn("cost", cost)
            .withColumn("margin", F.col("revenue") - F.col("cost")))


def malformed_ids_by_day(click_log: DataFrame) -> DataFrame:
    """Clicks with unusable ids per day and publisher, with an example."""
    bad = ~C.is_usable_click_id("id")
    return (click_log.select("click_date", "publisher_id", "id", bad.alias("bad"))
            .groupBy("click_date", "publisher_id")
            .agg(F.count_if("bad").alias("bad_clicks"),
                 F.count(F.lit(1)).alias("clicks"),
                 F.min(F.when(F.col("bad"), F.col("id"))).alias("example_id"))
            .where(F.col("bad_clicks") > 0))


def member_ids(memberships: DataFrame) -> DataFrame:
    """Each member offer with its membership rows and distinct smart offers."""
    return memberships.groupBy("offer_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("smart_offer_id").alias("smart_offers"))


def smart_members_of_smart(offers: DataFrame, memberships: DataFrame) -> DataFrame:
    """Membership edges whose member is itself a smart offer."""
    edges = memberships.select("offer_id", "smart_offer_id").distinct()
    members = offers.where(F.col("is_smart")).select(
        F.col("id").alias("offer_id"), F.col("status").alias("member_status"))
    reverse = edges.select(F.col("smart_offer_id").alias("offer_id"),
                           F.col("offer_id").alias("smart_offer_id"),
                           F.lit(True).alias("mutual"))
    return (edges.join(members, "offer_id")
            .join(reverse, ["offer_id", "smart_offer_id"], "left")
            .select("offer_id", "smart_offer_id",
                    F.coalesce("mutual", F.lit(False)).alias("mutual"), "member_status"))


def broken_memberships(offers: DataFrame, memberships: DataFrame) -> DataFrame:
    """Membership edges pointing at missing offers or at non-smart offers."""
    pairs = memberships.groupBy("offer_id", "smart_offer_id").agg(
        F.count(F.lit(1)).alias("row_count"))
    member = offers.select(F.col("id").alias("offer_id"), F.lit(True).alias("member_found"))
    smart = offers.select(F.col("id").alias("smart_offer_id"), F.lit(True).alias("smart_found"),
                          F.col("is_smart").alias("smart_flag"))
    problems = F.array_compact(F.array(
        F.when(F.col("member_found").isNull(), F.lit("missing_offer")),
        F.when(F.col("smart_found").isNull(), F.lit("missing_smart_offer")),
        F.when(F.col("smart_found") & ~F.coalesce("smart_flag", F.lit(False)), F.lit("not_smart")),
    ))
    return (pairs.join(member, "offer_id", "left").join(smart, "smart_offer_id", "left")
            .select("offer_id", "smart_offer_id", F.explode(problems).alias("problem"),
                    "row_count"))


def daily_funnel(click_counts: DataFrame, conversions: DataFrame) -> DataFrame:
    """Daily clicks, conversions and revenue per publisher, by local day."""
    clicks = click_counts.select(local_day("stat_hour").alias("local_day"), "publisher_id",
                                 "clicks", _zero().alias("convs"), _zero_d().alias("revenue"))
    convs = conversions.select(local_day("created_at").alias("local_day"), "publisher_id",
                               _zero().alias("clicks"), F.lit(1).cast("bigint").alias("convs"),
                               "revenue")
    return (clicks.unionByName(convs).groupBy("local_day", "publisher_id")
            .agg(F.sum("clicks").alias("clicks"), F.sum("convs").alias("convs"),
                 F.sum("revenue").alias("revenue"))
            .withColumn("cr", F.try_divide(F.col("convs"), F.col("clicks"))))


def publisher_totals(publisher_links: DataFrame, click_counts: DataFrame,
                     conversions: DataFrame) -> DataFrame:
    """Links, traffic, conversions and revenue per publisher."""
    one = F.lit(1).cast("bigint")
    links = publisher_links.select(
        "publisher_id", one.alias("links"),
        F.when(F.col("is_active"), one).otherwise(_zero()).alias("active_links"),
        _zero().alias("clicks"), _zero().alias("smart_clicks"), _zero().alias("convs"),
        _zero_d().alias("revenue"))
    clicks = click_counts.select(
        "publisher_id", _zero().alias("links"), _zero().alias("active_links"), "clicks",
        F.when(F.col("smart_offer_id") > 0, F.col("clicks")).otherwise(_zero()).alias("smart_clicks"),
        _zero().alias("convs"), _zero_d().alias("revenue"))
    convs = conversions.select(
        "publisher_id", _zero().alias("links"), _zero().alias("active_links"), _zero().alias("clicks"),
        _zero().alias("smart_clicks"), one.alias("convs"), "revenue")
    cols = ["links", "active_links", "clicks", "smart_clicks", "convs", "revenue"]
    return (links.unionByName(clicks).unionByName(convs).groupBy("publisher_id")
            .agg(*[F.sum(c).alias(c) for c in cols]))


def smart_offer_traffic(offers: DataFrame, memberships: DataFrame, click_counts: DataFrame,
                        conversions: DataFrame) -> DataFrame:
    """Per smart offer: members, traffic through it and its earnings per click."""
    facts = (_fact_rows(click_counts, conversions, ["smart_offer_id"]).groupBy("smart_offer_id")
             .agg(F.sum("clicks").alias("clicks"), F.sum("convs").alias("convs"),
                  F.sum("revenue").alias("revenue")))
    members = memberships.groupBy("smart_offer_id").agg(
        F.count_distinct("offer_id").alias("members"))
    smart = offers.where(F.col("is_smart")).select(
        F.col("id").alias("smart_offer_id"), "status",
        F.col("revenue").alias("revenue_price"), F.col("default_payout").alias("payout_price"))
    return (smart.join(members, "smart_offer_id", "left").join(facts, "smart_offer_id", "left")
            .select("smart_offer_id", "status",
                    F.coalesce("members", _zero()).alias("members"),
                    F.coalesce("clicks", _zero()).alias("clicks"),
                    F.coalesce("convs", _zero()).alias("convs"),
                    F.coalesce("revenue", _zero_d()).alias("revenue"),
                    (F.try_divide(F.col("revenue"), F.col("clicks")) * F.lit(100000.0)).alias("epc"),
                    "revenue_price", "payout_price"))


def traffic_without_link(publisher_links: DataFrame, click_counts: DataFrame,
                         conversions: DataFrame) -> DataFrame:
    """Per (offer, publisher) with facts but no publisher_links row: the traffic
    and revenue that no link accounts for."""
    keys = ["offer_id", "publisher_id"]
    facts = (_fact_rows(click_counts, conversions, keys).groupBy(*keys)
             .agg(F.sum("clicks").alias("clicks"), F.sum("convs").alias("convs"),
                  F.sum("revenue").alias("revenue")))
    return facts.join(publisher_links.select(*keys), keys, "left_anti")


def repeated_postbacks(postbacks: DataFrame) -> DataFrame:
    """Postback bodies stored more than once, under different ids."""
    return (postbacks.groupBy("data")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"),
                 F.max("id").alias("last_id"), F.min("created_at").alias("first_at"),
                 F.max("created_at").alias("last_at"))
            .where(F.col("copies") > 1)
            .select("data", "copies", "first_id", "last_id", "first_at", "last_at"))


def synthetic_audit(postbacks: DataFrame) -> DataFrame:
    """Stored synthetic records per (smart offer, publisher) pair."""
    parsed = parse_postbacks(postbacks)
    return (parsed.where(F.col("synthetic") & F.col("offer_id").isNotNull()
                         & F.col("affiliate_id").isNotNull())
            .groupBy("offer_id", "affiliate_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("transaction_id").alias("distinct_clicks"),
                 F.min("created_at").alias("first_at"),
                 F.max("created_at").alias("last_at")))


# -- entry points over a folder of tables ------------------------------------

def click_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aggregated versus logged clicks per local day, smart offer and publisher."""
    return reconcile_clicks(read_table(spark, base_dir, "click_counts"),
                            read_table(spark, base_dir, "click_log"))


def conversion_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late conversions arrive, per local day of arrival."""
    return delays_by_day(read_table(spark, base_dir, "conversions"))


def daily_pair_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged clicks per day, smart offer and publisher."""
    return daily_pair_click_counts(read_table(spark, base_dir, "click_log"))


def dangling_fact_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact offer ids that have no offers row."""
    return dangling_offers(read_table(spark, base_dir, "offers"),
                           read_table(spark, base_dir, "click_counts"),
                           read_table(spark, base_dir, "conversions"))


def duplicate_click_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Click-count rows stored more than once."""
    return repeated_click_counts(read_table(spark, base_dir, "click_counts"))


def duplicate_conversions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversion transaction ids received more than once."""
    return repeated_conversions(read_table(spark, base_dir, "conversions"))


def geo_package_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offers and smart offers per geo and package."""
    return coverage_by_geo_package(read_table(spark, base_dir, "offers"))


def link_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic, revenue and payout owed per publisher link."""
    return link_economics(read_table(spark, base_dir, "publisher_links"),
                          read_table(spark, base_dir, "click_counts"),
                          read_table(spark, base_dir, "conversions"))


def malformed_click_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusable click ids per day and publisher."""
    return malformed_ids_by_day(read_table(spark, base_dir, "click_log"))


def member_offer_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Member offers with their membership counts."""
    return member_ids(read_table(spark, base_dir, "memberships"))


def nested_smart_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Membership edges between smart offers."""
    return smart_members_of_smart(read_table(spark, base_dir, "offers"),
                                  read_table(spark, base_dir, "memberships"))


def orphan_memberships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Membership edges with missing or non-smart ends."""
    return broken_memberships(read_table(spark, base_dir, "offers"),
                              read_table(spark, base_dir, "memberships"))


def publisher_daily_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily clicks, conversions and revenue per publisher."""
    return daily_funnel(read_table(spark, base_dir, "click_counts"),
                        read_table(spark, base_dir, "conversions"))


def publisher_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links, traffic and revenue per publisher."""
    return publisher_totals(read_table(spark, base_dir, "publisher_links"),
                            read_table(spark, base_dir, "click_counts"),
                            read_table(spark, base_dir, "conversions"))


def smart_offer_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members, traffic and earnings per smart offer."""
    return smart_offer_traffic(read_table(spark, base_dir, "offers"),
                               read_table(spark, base_dir, "memberships"),
                               read_table(spark, base_dir, "click_counts"),
                               read_table(spark, base_dir, "conversions"))


def duplicate_postbacks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postback bodies stored more than once, with the ids and times they span."""
    return repeated_postbacks(read_table(spark, base_dir, "postbacks", ["id", "data", "created_at"]))


def unlinked_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks, conversions and revenue from publishers with no link to the offer."""
    return traffic_without_link(read_table(spark, base_dir, "publisher_links"),
                                read_table(spark, base_dir, "click_counts"),
                                read_table(spark, base_dir, "conversions"))


def synthetic_postback_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored synthetic records per pair."""
    return synthetic_audit(read_table(spark, base_dir, "postbacks"))


# -- reference SQL (DuckDB) ---------------------------------------------------

def _local_day_sql(ts: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor((epoch({ts}) + 10800) / 86400) AS INTEGER))"


_USABLE_SQL = ("(regexp_full_match(id, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}"
               "-[0-9A-Fa-f]{12}') OR regexp_full_match(id, '[0-9A-Fa-f]{32}'))")

CLICK_RECONCILIATION_SQL = f"""
WITH c AS (SELECT {_local_day_sql('stat_hour')} AS local_day, smart_offer_id, publisher_id,
                  SUM(clicks) AS counted
           FROM click_counts GROUP BY 1, 2, 3),
l AS (SELECT click_date AS local_day, smart_offer_id, publisher_id, COUNT(*) AS logged
      FROM click_log GROUP BY 1, 2, 3)
SELECT COALESCE(c.local_day, l.local_day) AS local_day,
       COALESCE(c.smart_offer_id, l.smart_offer_id) AS smart_offer_id,
       COALESCE(c.publisher_id, l.publisher_id) AS publisher_id,
       CAST(COALESCE(c.counted, 0) AS BIGINT) AS counted,
       CAST(COALESCE(l.logged, 0) AS BIGINT) AS logged,
       CAST(COALESCE(c.counted, 0) - COALESCE(l.logged, 0) AS BIGINT) AS diff
FROM c FULL OUTER JOIN l ON c.local_day = l.local_day AND c.smart_offer_id = l.smart_offer_id
                        AND c.publisher_id = l.publisher_id
"""

CONVERSION_DELAYS_SQL = f"""
SELECT {_local_day_sql('received_at')} AS received_day, COUNT(*) AS convs,
       COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(created_at) > 3600000000) AS late_1h,
       COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(created_at) > 86400000000) AS late_1d,
       CAST(floor(MAX(epoch_us(received_at) - epoch_us(created_at)) / 1000000) AS BIGINT) AS max_delay_s,
       COUNT(*) FILTER (WHERE {_local_day_sql('created_at')} < {_local_day_sql('received_at')})
         AS earlier_days
FROM conversions GROUP BY 1
"""

DAILY_PAIR_CLICKS_SQL = f"""
SELECT click_date, smart_offer_id, publisher_id, COUNT(*) AS clicks,
       COUNT(*) FILTER (WHERE {_USABLE_SQL}) AS usable_clicks,
       COUNT(DISTINCT CASE WHEN {_USABLE_SQL} THEN lower(replace(id, '-', '')) END) AS distinct_ids
FROM click_log WHERE smart_offer_id > 0 GROUP BY 1, 2, 3
"""

DANGLING_FACT_OFFERS_SQL = """
WITH f AS (SELECT offer_id, publisher_id, clicks, 0 AS convs, 0.0 AS revenue FROM click_counts
           UNION ALL
           SELECT offer_id, publisher_id, 0, 1, revenue FROM conversions)
SELECT offer_id, CAST(SUM(clicks) AS BIGINT) AS clicks, CAST(SUM(convs) AS BIGINT) AS convs,
       SUM(revenue) AS revenue, COUNT(DISTINCT publisher_id) AS publishers
FROM f WHERE offer_id NOT IN (SELECT id FROM offers WHERE id IS NOT NULL)
GROUP BY offer_id
"""

DUPLICATE_CLICK_COUNTS_SQL = """
SELECT offer_id, smart_offer_id, publisher_id, clicks, stat_hour, COUNT(*) AS copies,
       clicks * (COUNT(*) - 1) AS extra_clicks
FROM click_counts GROUP BY offer_id, smart_offer_id, publisher_id, clicks, stat_hour
HAVING COUNT(*) > 1
"""

DUPLICATE_CONVERSIONS_SQL = """
SELECT transaction_id, COUNT(*) AS copies,
       COUNT(*) - COUNT(DISTINCT (offer_id, smart_offer_id, publisher_id, revenue, created_at,
                                  received_at)) AS exact_copies,
       COUNT(DISTINCT received_at) AS distinct_received,
       MIN(received_at) AS first_received, MAX(received_at) AS last_received,
       SUM(revenue) AS total_revenue
FROM conversions GROUP BY transaction_id HAVING COUNT(*) > 1
"""

GEO_PACKAGE_COVERAGE_SQL = """
SELECT geo, package_name, COUNT(*) AS offers,
       COUNT(*) FILTER (WHERE is_smart) AS smart_offers,
       COUNT(*) FILTER (WHERE NOT is_smart AND status = 'active') AS active_offers,
       COUNT(*) FILTER (WHERE is_smart AND status = 'active') AS active_smart_offers
FROM offers WHERE geo IS NOT NULL AND package_name IS NOT NULL
GROUP BY geo, package_name
"""

LINK_PERFORMANCE_SQL = """
WITH c AS (SELECT offer_id, publisher_id, SUM(clicks) AS clicks FROM click_counts GROUP BY 1, 2),
v AS (SELECT offer_id, publisher_id, COUNT(*) AS convs, SUM(revenue) AS revenue
      FROM conversions GROUP BY 1, 2)
SELECT l.offer_id, l.publisher_id, l.is_active, l.payout,
       CAST(COALESCE(c.clicks, 0) AS BIGINT) AS clicks, COALESCE(v.convs, 0) AS convs,
       COALESCE(v.revenue, 0.0) AS revenue,
       COALESCE(v.convs, 0) * l.payout AS cost,
       COALESCE(v.revenue, 0.0) - COALESCE(v.convs, 0) * l.payout AS margin
FROM publisher_links l
LEFT JOIN c ON c.offer_id = l.offer_id AND c.publisher_id = l.publisher_id
LEFT JOIN v ON v.offer_id = l.offer_id AND v.publisher_id = l.publisher_id
"""

MALFORMED_CLICK_IDS_SQL = f"""
SELECT click_date, publisher_id,
       COUNT(*) FILTER (WHERE NOT COALESCE({_USABLE_SQL}, false)) AS bad_clicks,
       COUNT(*) AS clicks,
       MIN(id) FILTER (WHERE NOT COALESCE({_USABLE_SQL}, false)) AS example_id
FROM click_log GROUP BY click_date, publisher_id
HAVING COUNT(*) FILTER (WHERE NOT COALESCE({_USABLE_SQL}, false)) > 0
"""

MEMBER_OFFER_IDS_SQL = """
SELECT offer_id, COUNT(*) AS row_count, COUNT(DISTINCT smart_offer_id) AS smart_offers
FROM memberships GROUP BY offer_id
"""

NESTED_SMART_OFFERS_SQL = """
WITH e AS (SELECT DISTINCT offer_id, smart_offer_id FROM memberships)
SELECT e.offer_id, e.smart_offer_id,
       EXISTS (SELECT 1 FROM e r WHERE r.offer_id = e.smart_offer_id
                                  AND r.smart_offer_id = e.offer_id) AS mutual,
       o.status AS member_status
FROM e JOIN offers o ON o.id = e.offer_id AND o.is_smart
"""

ORPHAN_MEMBERSHIPS_SQL = """
WITH p AS (SELECT offer_id, smart_offer_id, COUNT(*) AS row_count
           FROM memberships GROUP BY 1, 2)
SELECT offer_id, smart_offer_id, 'missing_offer' AS problem, row_count FROM p
WHERE offer_id NOT IN (SELECT id FROM offers)
UNION ALL
SELECT offer_id, smart_offer_id, 'missing_smart_offer', row_count FROM p
WHERE smart_offer_id NOT IN (SELECT id FROM offers)
UNION ALL
SELECT p.offer_id, p.smart_offer_id, 'not_smart', p.row_count
FROM p JOIN offers o ON o.id = p.smart_offer_id WHERE o.is_smart IS NOT TRUE
"""

PUBLISHER_DAILY_FUNNEL_SQL = f"""
WITH f AS (SELECT {_local_day_sql('stat_hour')} AS local_day, publisher_id, clicks,
                  0 AS convs, 0.0 AS revenue FROM click_counts
           UNION ALL
           SELECT {_local_day_sql('created_at')}, publisher_id, 0, 1, revenue FROM conversions)
SELECT local_day, publisher_id, CAST(SUM(clicks) AS BIGINT) AS clicks,
       CAST(SUM(convs) AS BIGINT) AS convs, SUM(revenue) AS revenue,
       CASE WHEN SUM(clicks) = 0 THEN NULL ELSE SUM(convs) / SUM(clicks) END AS cr
FROM f GROUP BY local_day, publisher_id
"""

PUBLISHER_SUMMARY_SQL = """
WITH f AS (
  SELECT publisher_id, 1 AS links, CASE WHEN is_active THEN 1 ELSE 0 END AS active_links,
         0 AS clicks, 0 AS smart_clicks, 0 AS convs, 0.0 AS revenue FROM publisher_links
  UNION ALL
  SELECT publisher_id, 0, 0, clicks, CASE WHEN smart_offer_id > 0 THEN clicks ELSE 0 END, 0, 0.0
  FROM click_counts
  UNION ALL
  SELECT publisher_id, 0, 0, 0, 0, 1, revenue FROM conversions)
SELECT publisher_id, CAST(SUM(links) AS BIGINT) AS links,
       CAST(SUM(active_links) AS BIGINT) AS active_links, CAST(SUM(clicks) AS BIGINT) AS clicks,
       CAST(SUM(smart_clicks) AS BIGINT) AS smart_clicks, CAST(SUM(convs) AS BIGINT) AS convs,
       SUM(revenue) AS revenue
FROM f GROUP BY publisher_id
"""

SMART_OFFER_PERFORMANCE_SQL = """
WITH m AS (SELECT smart_offer_id, COUNT(DISTINCT offer_id) AS members
           FROM memberships GROUP BY 1),
c AS (SELECT smart_offer_id, SUM(clicks) AS clicks FROM click_counts GROUP BY 1),
v AS (SELECT smart_offer_id, COUNT(*) AS convs, SUM(revenue) AS revenue
      FROM conversions GROUP BY 1)
SELECT o.id AS smart_offer_id, o.status, COALESCE(m.members, 0) AS members,
       CAST(COALESCE(c.clicks, 0) AS BIGINT) AS clicks, COALESCE(v.convs, 0) AS convs,
       COALESCE(v.revenue, 0.0) AS revenue,
       CASE WHEN COALESCE(c.clicks, 0) = 0 THEN NULL
            ELSE COALESCE(v.revenue, 0.0) / c.clicks * 100000 END AS epc,
       o.revenue AS revenue_price, o.default_payout AS payout_price
FROM offers o
LEFT JOIN m ON m.smart_offer_id = o.id
LEFT JOIN c ON c.smart_offer_id = o.id
LEFT JOIN v ON v.smart_offer_id = o.id
WHERE o.is_smart
"""

SYNTHETIC_POSTBACK_AUDIT_SQL = """
WITH p AS (
  SELECT created_at,
         json_extract_string(data, '$.transaction_id') AS transaction_id,
         CAST(json_extract(data, '$.offer_id') AS BIGINT) AS offer_id,
         CAST(json_extract(data, '$.affiliate_id') AS BIGINT) AS affiliate_id
  FROM postbacks
  WHERE json_valid(data) AND json_type(data) = 'OBJECT'
    AND json_type(data, '$.transaction_id') = 'VARCHAR'
    AND starts_with(json_extract_string(data, '$.transaction_id'), 'FK_')
    AND json_type(data, '$.offer_id') IN ('BIGINT', 'UBIGINT')
    AND json_type(data, '$.affiliate_id') IN ('BIGINT', 'UBIGINT'))
SELECT offer_id, affiliate_id, COUNT(*) AS records, COUNT(DISTINCT transaction_id) AS distinct_clicks,
       MIN(created_at) AS first_at, MAX(created_at) AS last_at
FROM p GROUP BY offer_id, affiliate_id
"""

UNLINKED_TRAFFIC_SQL = """
WITH f AS (SELECT offer_id, publisher_id, clicks, 0 AS convs, 0.0 AS revenue FROM click_counts
           UNION ALL
           SELECT offer_id, publisher_id, 0, 1, revenue FROM conversions)
SELECT offer_id, publisher_id, CAST(SUM(clicks) AS BIGINT) AS clicks,
       CAST(SUM(convs) AS BIGINT) AS convs, SUM(revenue) AS revenue
FROM f
WHERE NOT EXISTS (SELECT 1 FROM publisher_links l
                  WHERE l.offer_id = f.offer_id AND l.publisher_id = f.publisher_id)
GROUP BY offer_id, publisher_id
"""

DUPLICATE_POSTBACKS_SQL = """
SELECT data, COUNT(*) AS copies, MIN(id) AS first_id, MAX(id) AS last_id,
       MIN(created_at) AS first_at, MAX(created_at) AS last_at
FROM postbacks GROUP BY data HAVING COUNT(*) > 1
"""
