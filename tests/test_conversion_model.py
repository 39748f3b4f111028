"""The conversion-rate model predicts later days better than one global rate,
and pair scores equal a brute-force computation on hand-made rows."""

import math

from pyspark.sql import functions as F

from offerlake.plans import conversion_model as M
from offerlake.sources.tables import read_table


def _deviance(y, mu):
    mu = max(mu, 1e-12)
    return 2 * ((y * math.log(y / mu) if y > 0 else 0.0) - (y - mu))


def test_held_out_days_beat_global_rate(spark, data_root):
    base = f"{data_root}/sf0.1"
    offers = read_table(spark, base, "offers")
    cc = read_table(spark, base, "click_counts")
    cv = read_table(spark, base, "conversions")
    cut = F.lit("2024-01-20").cast("timestamp")
    train = M.fit_rates(M.traffic_cells(offers, M.traffic_totals(
        cc.where(F.col("stat_hour") < cut), cv.where(F.col("created_at") < cut))))
    test = M.traffic_cells(offers, M.traffic_totals(
        cc.where(F.col("stat_hour") >= cut), cv.where(F.col("created_at") >= cut)))
    overall = train.select(F.sum("convs") / F.sum("clicks")).first()[0]
    keys = ["geo", "package_name", "publisher_id"]
    fitted = train.select(*[F.col(k).alias("k_" + k) for k in keys], "expected_cr")
    on = (F.col("geo").eqNullSafe(F.col("k_geo"))
          & F.col("package_name").eqNullSafe(F.col("k_package_name"))
          & (F.col("publisher_id") == F.col("k_publisher_id")))
    rows = test.join(fitted, on, "left").collect()
    model = sum(_deviance(r.convs, r.clicks * (r.expected_cr if r.expected_cr is not None else overall))
                for r in rows)
    baseline = sum(_deviance(r.convs, r.clicks * overall) for r in rows)
    assert model < 0.9 * baseline


def test_pair_scores_match_brute_force(spark):
    # Made-up offers and traffic for the test: two geo/package groups.
    offers = spark.createDataFrame(
        [(1, True, "active", "US", "app.a", 1.0, 1.0), (2, False, "active", "US", "app.a", 1.0, 1.0),
         (3, True, "active", "DE", "app.b", 1.0, 1.0), (4, False, "active", "DE", "app.b", 1.0, 1.0)],
        "id long, is_smart boolean, status string, geo string, package_name string, "
        "revenue double, default_payout double")
    clicks = spark.createDataFrame(
        [(2, 1, 10, 50000), (2, 1, 11, 30000), (4, 3, 10, 20000), (4, 0, 12, 1000), (9, 1, 10, 500)],
        "offer_id long, smart_offer_id long, publisher_id long, clicks long")
    convs = spark.createDataFrame(
        [(2, 1, 10), (2, 1, 10), (2, 1, 11), (4, 3, 10), (4, 3, 10), (4, 3, 10), (9, 1, 10)],
        "offer_id long, smart_offer_id long, publisher_id long").withColumn("revenue", F.lit(1.0))
    prior = 1000.0
    got = {(r.smart_offer_id, r.publisher_id): r for r in
           M.score_pairs(offers, clicks, convs, prior_clicks=prior).collect()}

    # Brute force: rates of the other publishers (offer 9 is unknown: NULL group).
    group_of = {2: ("US", "app.a"), 4: ("DE", "app.b"), 9: (None, None)}
    traffic = [(group_of[o], p, n, 0) for o, _, p, n in clicks.collect()]
    traffic += [(group_of[r.offer_id], r.publisher_id, 0, 1) for r in convs.collect()]

    def others_rate(group, publisher):
        rate = 0.0
        for inside, weight in ((lambda g: True, 0.0), (lambda g: g[0] == group[0], prior), (lambda g: g == group, prior)):
            rest = [(n, c) for g, p, n, c in traffic if p != publisher and inside(g)]
            rate = (sum(c for _, c in rest) + weight * rate) / (sum(n for n, _ in rest) + weight)
        return rate

    smart_group = {1: ("US", "app.a"), 3: ("DE", "app.b")}
    pairs = {(1, 10): (50500, 3), (1, 11): (30000, 1), (3, 10): (20000, 3)}
    assert set(got) == set(pairs)
    for key, (n, c) in pairs.items():
        mu = n * others_rate(smart_group[key[0]], key[1])
        d = _deviance(c, mu)
        expected_score = d if c < mu else -d
        assert got[key].clicks == n and got[key].convs == c
        assert math.isclose(got[key].expected_convs, mu, rel_tol=1e-9)
        assert math.isclose(got[key].score, expected_score, rel_tol=1e-9, abs_tol=1e-12)


def test_dominant_publisher_is_judged_by_the_others(spark):
    # Made-up traffic: publisher 1 sends 90% of the clicks and converts far less than the others.
    offers = spark.createDataFrame([(1, "US", "app.a")], "id long, geo string, package_name string")
    totals = spark.createDataFrame([(1, 0, 1, 900_000, 9), (1, 0, 2, 50_000, 50), (1, 0, 3, 50_000, 50)],
                                   "offer_id long, smart_offer_id long, publisher_id long, clicks long, convs long")
    rates = {r.publisher_id: r.group_cr for r in M.fit_rates(M.traffic_cells(offers, totals)).collect()}
    assert math.isclose(rates[1], 0.001, rel_tol=1e-9)
    assert rates[2] < 0.0001
