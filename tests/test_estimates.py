"""Approximate queries stay within their stated error of exact counts that
DuckDB computes by brute force over the same files."""

import math

import pytest

from offerlake.plans import estimates, groups
from tests.compare import check_against_sql, duck

USABLE = ("(regexp_full_match(id, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}"
          "-[0-9A-Fa-f]{12}') OR regexp_full_match(id, '[0-9A-Fa-f]{32}'))")


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def test_daily_unique_clicks_within_two_percent(spark, base):
    exact = dict((d, (n, u)) for d, n, u in duck(base).execute(
        f"SELECT click_date, COUNT(*), COUNT(DISTINCT lower(replace(id, '-', ''))) "
        f"FROM click_log WHERE {USABLE} GROUP BY 1").fetchall())
    rows = estimates.approx_daily_unique_clicks(spark, base).collect()
    assert len(rows) == len(exact)
    for day, row_count, unique_ids in rows:
        n, u = exact[day]
        assert row_count == n
        assert abs(unique_ids - u) <= 0.02 * u


@pytest.fixture(params=["sf0.01", "odd", "sf0.1"])
def larger(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_publishers_within_bounds(spark, larger):
    base = larger
    exact = dict((s, (n, p)) for s, n, p in duck(base).execute(
        "SELECT smart_offer_id, COUNT(*), COUNT(DISTINCT publisher_id) FROM click_log "
        "WHERE smart_offer_id > 0 GROUP BY 1").fetchall())
    rows = estimates.approx_distinct_publishers(spark, base).collect()
    assert len(rows) == len(exact)
    errors = []
    for smart, clicks, publishers in rows:
        n, p = exact[smart]
        assert clicks == n
        assert publishers >= 1
        errors.append(abs(publishers - p) / p)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_heavy_publishers(spark, base):
    counts = duck(base).execute("SELECT publisher_id, COUNT(*) FROM click_log GROUP BY 1").fetchall()
    total = sum(c for _, c in counts)
    must = {p for p, c in counts if c >= 0.01 * total}
    never = {p for p, c in counts if c < 0.009 * total}
    exact = dict(counts)
    rows = estimates.approx_heavy_publishers(spark, base).collect()
    got = {r.publisher_id for r in rows}
    assert must <= got
    assert not (got & never)
    for r in rows:
        assert abs(r.est_clicks - exact[r.publisher_id]) <= 0.001 * total


def test_weight_percentiles_rank_within_one_percent(spark, base):
    from offerlake.plans.ranking import OFFER_RANKING_SQL

    ranked = duck(base).execute(
        f"SELECT category, weight FROM ({OFFER_RANKING_SQL}) r WHERE weight IS NOT NULL").fetchall()
    by_cat = {}
    for cat, w in ranked:
        by_cat.setdefault(cat, []).append(w)
    rows = estimates.approx_weight_percentiles(spark, base).collect()
    assert {r.category for r in rows} == set(by_cat)
    for r in rows:
        ws = sorted(by_cat[r.category])
        n = len(ws)
        assert r.offers == n
        for q, value in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(q * n)
            positions = [i + 1 for i, w in enumerate(ws) if w == value]
            assert positions, f"{value} is not a weight of {r.category}"
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_nested_offer_groups_match_sql(spark, base):
    check_against_sql(groups.nested_offer_groups(spark, base), groups.NESTED_OFFER_GROUPS_SQL, base)


def test_components_on_a_chain_and_a_star(spark):
    from offerlake.operators.components import component_summary

    # A 6-long chain, a star around 20, a self-loop and a repeated edge.
    edges = [(1, 2), (3, 2), (3, 4), (5, 4), (5, 6), (6, 7), (20, 21), (22, 20), (20, 23),
             (9, 9), (1, 2)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.vertex: (r.component, r.size, r.edges) for r in component_summary(df).collect()}
    assert got == {**{v: (1, 7, 6) for v in range(1, 8)},
                   **{v: (20, 4, 3) for v in (20, 21, 22, 23)}}


def test_long_chain_takes_few_rounds(spark):
    """A chain whose ids run against the walk is labelled in a few dozen rounds."""
    from offerlake.operators.components import _label

    order = [0, *range(400, 0, -1)]
    pairs = spark.createDataFrame([(min(p), max(p)) for p in zip(order, order[1:])], "a long, b long")
    labels, rounds = _label(pairs)
    assert rounds < 25
    assert {r.component for r in labels.collect()} == {0} and labels.count() == 401
