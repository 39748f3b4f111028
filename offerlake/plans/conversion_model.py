"""Expected conversions per click, learned by geo, app package and publisher.

The model is an empirical-Bayes shrinkage of conversion rates down a
hierarchy: the global rate, then per geo, per (geo, package) and per
(geo, package, publisher). At each level the observed rate is pulled towards
its parent with the weight of ``prior_clicks`` pseudo-clicks:

    rate = (convs + prior_clicks * parent_rate) / (clicks + prior_clicks)

so thin cells fall back to similar traffic and thick cells keep their own
rate. The parent rates of a publisher come from the *other* publishers'
traffic alone; otherwise one that sends most of a group's clicks would set the
rate that it is judged by. The fact tables are read once and reduced to totals;
fitting works on those, and no data reaches the driver. Pairs are then scored by
a signed Poisson deviance of their conversions against ``clicks * rate`` of
their smart offer's (geo, package): large positive scores mark traffic that
converts far less than similar traffic.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.session import materialize, new_run_dir
from offerlake.sources.tables import read_table

PRIOR_CLICKS = 20000.0
GROUP = ["geo", "package_name"]


def _shrunk(convs: Column, clicks: Column, parent: Column, prior: float) -> Column:
    return (convs + F.lit(prior) * parent) / (clicks + F.lit(prior))


def _written(df: DataFrame) -> DataFrame:
    """Totals that several steps read, computed once."""
    return materialize(df, new_run_dir(df.sparkSession, "traffic"))


def traffic_totals(click_counts: DataFrame, conversions: DataFrame) -> DataFrame:
    """Clicks and conversions per offer, smart offer and publisher."""
    keys, zero = ["offer_id", "smart_offer_id", "publisher_id"], F.lit(0).cast("bigint")
    return (click_counts.select(*keys, "clicks", zero.alias("convs"))
            .unionByName(conversions.select(*keys, zero.alias("clicks"), F.lit(1).cast("bigint").alias("convs")))
            .groupBy(*keys).agg(F.sum("clicks").alias("clicks"), F.sum("convs").alias("convs")))


def traffic_cells(offers: DataFrame, totals: DataFrame) -> DataFrame:
    """Clicks and conversions per (geo, package_name, publisher_id).

    ``totals`` take their offer's geo and package; offers missing from
    ``offers`` form the NULL group.
    """
    return (totals.join(offers.select(F.col("id").alias("offer_id"), *GROUP), "offer_id", "left")
            .groupBy(*GROUP, "publisher_id")
            .agg(F.sum("clicks").alias("clicks"), F.sum("convs").alias("convs")))


def _with_sums(rows: DataFrame, cells: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Add the clicks and conversions of all ``cells`` with a row's ``keys``."""
    sums = cells.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
        F.sum("clicks").alias(f"{name}_clicks"), F.sum("convs").alias(f"{name}_convs"))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return rows.join(sums, same, "left").drop(*[f"_{k}" for k in keys])


def others_rates(rows: DataFrame, cells: DataFrame, prior_clicks: float = PRIOR_CLICKS) -> DataFrame:
    """Add ``geo_cr`` and ``group_cr``: how the other publishers' traffic in a
    row's geo, and in its geo and package, converts. Both are 0 if nobody else
    has traffic."""
    wide = rows
    for name, keys in (("every", []), ("geo", ["geo"]), ("group", GROUP)):
        if keys:
            wide = _with_sums(wide, cells, keys, f"{name}_all")
        wide = _with_sums(wide, cells, [*keys, "publisher_id"], f"{name}_self")

    def rest(name: str, what: str) -> Column:
        every = (cells.select(F.sum(what)).scalar() if name == "every" else F.col(f"{name}_all_{what}"))
        return F.coalesce(every, F.lit(0)) - F.coalesce(F.col(f"{name}_self_{what}"), F.lit(0))

    overall = F.coalesce(F.try_divide(rest("every", "convs"), rest("every", "clicks")), F.lit(0.0))
    geo = _shrunk(rest("geo", "convs"), rest("geo", "clicks"), overall, prior_clicks)
    group = _shrunk(rest("group", "convs"), rest("group", "clicks"), F.col("geo_cr"), prior_clicks)
    return (wide.withColumn("geo_cr", geo).withColumn("group_cr", group)
            .select(*rows.columns, "geo_cr", "group_cr"))


def fit_rates(cells: DataFrame, prior_clicks: float = PRIOR_CLICKS) -> DataFrame:
    """Add ``geo_cr``, ``group_cr`` and ``expected_cr`` to traffic cells; the last
    one draws on the cell's own traffic too."""
    own = _shrunk(F.col("convs"), F.col("clicks"), F.col("group_cr"), prior_clicks)
    return others_rates(cells, cells, prior_clicks).withColumn("expected_cr", own)


def poisson_deficit(convs: Column, expected: Column) -> Column:
    """Signed Poisson deviance: positive when ``convs`` falls short of ``expected``."""
    ratio_term = F.when(convs > 0, convs * F.log(convs / expected)).otherwise(F.lit(0.0))
    deviance = F.lit(2.0) * (ratio_term - (convs - expected))
    return F.when(expected <= 0, F.lit(0.0)).when(convs < expected, deviance).otherwise(-deviance)


def expected_conversions(offers: DataFrame, click_counts: DataFrame, conversions: DataFrame,
                         publisher_links: DataFrame,
                         prior_clicks: float = PRIOR_CLICKS) -> DataFrame:
    """The fitted model: one row per (geo, package, publisher) with traffic.

    ``expected_convs`` is what the cell would convert at the others' rate in its group;
    ``deficit`` scores how far it falls short; ``linked`` tells whether the
    publisher holds an active link to an offer of that geo and package.
    """
    model = fit_rates(_written(traffic_cells(offers, traffic_totals(click_counts, conversions))), prior_clicks)
    linked = (publisher_links.where(F.col("is_active"))
              .select("offer_id", "publisher_id")
              .join(offers.select(F.col("id").alias("offer_id"), *GROUP), "offer_id")
              .select(F.col("geo").alias("l_geo"), F.col("package_name").alias("l_package"),
                      F.col("publisher_id").alias("l_publisher"), F.lit(True).alias("linked"))
              .distinct())
    on = (F.col("geo").eqNullSafe(F.col("l_geo")) & F.col("package_name").eqNullSafe(F.col("l_package"))
          & (F.col("publisher_id") == F.col("l_publisher")))
    expected = F.col("clicks") * F.col("group_cr")
    return (model.join(linked, on, "left")
            .select(*GROUP, "publisher_id", "clicks", "convs", "geo_cr", "group_cr", "expected_cr",
                    expected.alias("expected_convs"),
                    poisson_deficit(F.col("convs").cast("double"), expected).alias("deficit"),
                    F.coalesce("linked", F.lit(False)).alias("linked")))


def score_pairs(offers: DataFrame, click_counts: DataFrame, conversions: DataFrame,
                prior_clicks: float = PRIOR_CLICKS) -> DataFrame:
    """Score each (smart offer, publisher) pair against the rate of the other
    publishers in its smart offer's (geo, package)."""
    totals = _written(traffic_totals(click_counts, conversions))
    pairs = (totals.where(F.col("smart_offer_id") > 0).groupBy("smart_offer_id", "publisher_id")
             .agg(F.sum("clicks").alias("clicks"), F.sum("convs").alias("convs"))
             .join(offers.select(F.col("id").alias("smart_offer_id"), *GROUP), "smart_offer_id", "left"))
    expected = F.col("clicks") * F.col("group_cr")
    return (others_rates(pairs, _written(traffic_cells(offers, totals)), prior_clicks)
            .select("smart_offer_id", "publisher_id", *GROUP, "clicks", "convs",
                    F.col("group_cr").alias("expected_cr"), expected.alias("expected_convs"),
                    poisson_deficit(F.col("convs").cast("double"), expected).alias("score")))


# -- entry points over a folder of tables ------------------------------------

def expected_conversions_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learned conversion rates per geo, package and publisher."""
    return expected_conversions(read_table(spark, base_dir, "offers"),
                                read_table(spark, base_dir, "click_counts"),
                                read_table(spark, base_dir, "conversions"),
                                read_table(spark, base_dir, "publisher_links"))


def conversion_anomaly_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smart offer and publisher pairs scored by how unlikely their conversions are."""
    return score_pairs(read_table(spark, base_dir, "offers"),
                       read_table(spark, base_dir, "click_counts"),
                       read_table(spark, base_dir, "conversions"))
