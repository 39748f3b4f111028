"""Every query that has reference SQL gives the same rows as DuckDB running
that SQL over the same Parquet files, on regular and on deliberately odd
tables (nulls, repeated rows, repeated keys, malformed ids)."""

import pytest

from offerlake.plans import (assignment, backtest, click_times, fading, freshness, groups, incremental, ingestion, markets,
                             pricing, ranking, reports, rollback, synthetic)
from offerlake.streaming import day_close
from tests.compare import check_against_sql

QUERIES = [
    (ranking, "offer_click_totals"),
    (ranking, "offer_conversion_totals"),
    (ranking, "offer_stats"),
    (ranking, "offer_ranking"),
    (ranking, "category_counts"),
    (ranking, "memberships_ranked"),
    (ranking, "category_changes"),
    (ranking, "unranked_members"),
    (assignment, "publisher_links_assigned"),
    (assignment, "unassigned_active_offers"),
    (pricing, "active_members"),
    (pricing, "smart_offer_members"),
    (pricing, "smart_payouts"),
    (pricing, "offers_repriced"),
    (pricing, "links_repriced"),
    (pricing, "payout_changes"),
    (pricing, "payout_after_cycles"),
    (synthetic, "pair_click_totals"),
    (synthetic, "pair_conversion_counts"),
    (synthetic, "smart_publisher_stats"),
    (synthetic, "due_pairs"),
    (synthetic, "todays_clicks"),
    (synthetic, "due_pair_clicks"),
    (reports, "click_reconciliation"),
    (reports, "conversion_delays"),
    (reports, "daily_pair_clicks"),
    (reports, "dangling_fact_offers"),
    (reports, "duplicate_click_counts"),
    (reports, "duplicate_conversions"),
    (reports, "geo_package_coverage"),
    (reports, "link_performance"),
    (reports, "malformed_click_ids"),
    (reports, "member_offer_ids"),
    (reports, "nested_smart_offers"),
    (reports, "orphan_memberships"),
    (reports, "publisher_daily_funnel"),
    (reports, "publisher_summary"),
    (reports, "smart_offer_performance"),
    (reports, "synthetic_postback_audit"),
    (reports, "unlinked_traffic"),
    (reports, "duplicate_postbacks"),
    (ranking, "rang_job"),
    (ranking, "smart_offer_categories"),
    (incremental, "merge_offer_totals"),
    (groups, "nested_offer_groups"),
    (ingestion, "import_offers_snapshot"),
    (ingestion, "import_memberships_snapshot"),
    (ingestion, "import_publisher_links_snapshot"),
    (ingestion, "ingest_click_counts"),
    (ingestion, "ingest_conversions"),
    (ingestion, "ingest_click_log"),
    (ingestion, "ingest_postbacks"),
    (ingestion, "stream_conversion_ingest"),
    (ingestion, "stream_postback_ingest"),
    (day_close, "stream_day_close_job"),
    (backtest, "rank_backtest_job"),
    (freshness, "refresh_lag"),
    (click_times, "conversion_click_match"),
    (click_times, "click_bursts"),
    (markets, "earnings_by_market"),
    (fading, "faded_good_offers"),
    (rollback, "load_rollback_job"),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", QUERIES, ids=[q[1] for q in QUERIES])
def test_query_matches_sql(spark, data_root, dataset, module, name):
    base = f"{data_root}/{dataset}"
    df = getattr(module, name)(spark, base)
    check_against_sql(df, getattr(module, name.upper() + "_SQL"), base)
