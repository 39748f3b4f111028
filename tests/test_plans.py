"""Physical plans stay on the JVM, never pair every row with every row,
prune columns at the scan, and prune click-log partitions by day."""

import pytest

from offerlake.plans import (assignment, conversion_model, cycle, estimates, pricing, ranking,
                             reports, synthetic)
from offerlake.sources import ingest
from offerlake.sources.tables import read_parquet, read_table
from offerlake import schemas

BANNED = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]

QUERIES = [
    ranking.offer_ranking, ranking.memberships_ranked, ranking.unranked_members,
    assignment.new_memberships, assignment.publisher_links_assigned,
    assignment.unassigned_active_offers, pricing.smart_payouts, pricing.offers_repriced,
    pricing.links_repriced, pricing.smart_offer_members, synthetic.smart_publisher_stats,
    synthetic.due_pair_clicks, synthetic.synthetic_postbacks, cycle.full_cycle,
    reports.click_reconciliation, reports.link_performance, reports.publisher_summary,
    reports.orphan_memberships, reports.dangling_fact_offers, reports.synthetic_postback_audit,
    estimates.approx_heavy_publishers, conversion_model.conversion_anomaly_pairs,
    conversion_model.expected_conversions_model, pricing.payout_changes, ranking.category_changes,
    ranking.smart_offer_categories, reports.daily_pair_clicks, reports.duplicate_conversions,
    reports.nested_smart_offers, reports.unlinked_traffic, reports.duplicate_postbacks,
    estimates.approx_daily_unique_clicks, estimates.approx_weight_percentiles,
]


def _plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_has_no_python_or_cartesian(spark, small, query):
    plan = _plan(query(spark, small))
    for word in BANNED:
        assert word not in plan, f"{word} in plan of {query.__name__}"


def test_ranking_scans_only_needed_columns(spark, small):
    plan = _plan(ranking.offer_ranking(spark, small))
    assert "ReadSchema: struct<offer_id:bigint,clicks:bigint>" in plan
    assert "stat_hour" not in plan


def test_click_log_day_filter_prunes_partitions(spark, small):
    import tempfile

    run = tempfile.mkdtemp(prefix="plan-test-")
    ingest.ingest_click_log_files(spark, f"{small}/click_log.parquet", f"{run}/store",
                                  f"{run}/ck").awaitTermination()
    click_log = read_parquet(spark, f"{run}/store/accepted", schemas.CLICK_LOG)
    due = synthetic.due_pairs_of(synthetic.pair_stats(read_table(spark, small, "click_counts"),
                                                      read_table(spark, small, "conversions")))
    picked = synthetic.pick_clicks(due, click_log, "2024-01-30")
    plan = _plan(picked)
    assert "PartitionFilters: [isnotnull(click_date" in plan and "= 2024-01-30" in plan
    assert picked.count() > 0
