"""Reports on small rows made up for the test, with results worked out by hand."""

import datetime as dt

import pytest

from offerlake import schemas
from offerlake.plans import reports
from offerlake.session import new_run_dir
from offerlake.sources.tables import table_path

EARLY, LATE = dt.datetime(2024, 1, 30, 8), dt.datetime(2024, 1, 30, 9)


@pytest.fixture(scope="module")
def folder(spark):
    tables = {
        "offers": [(1, True, "active", "DE", "app", 0.0, 0.0), (2, False, "active", "DE", "app", 1.0, 1.0)],
        "memberships": [(2, 1, None, None), (2, 2, None, None), (5, 9, None, None), (5, 9, None, None)],
        "publisher_links": [(2, 7, True, 1.5), (2, 8, False, None), (1, 7, False, 2.0)],
        "click_counts": [(2, 1, 7, 100, EARLY), (2, 0, 7, 30, EARLY), (2, 0, 7, 30, EARLY), (2, 1, 6, 5, LATE)],
        "conversions": [("a", 2, 1, 7, 4.0, EARLY, EARLY), ("a", 2, 1, 7, 4.0, EARLY, EARLY),
                        ("a", 2, 1, 7, 4.0, EARLY, LATE), ("A", 2, 0, 8, 1.0, EARLY, LATE)],
    }
    where = new_run_dir(spark, "report-tables")
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(table_path(where, name))
    return where


EXPECTED = {
    # Three conversions at a payout of 1.5 cost 4.5 of the 12 earned; without a payout nothing is known.
    "link_performance": {(2, 7, True, 1.5, 160, 3, 12.0, 4.5, 7.5), (2, 8, False, None, 0, 1, 1.0, None, None),
                         (1, 7, False, 2.0, 0, 0, 0.0, 0.0, 0.0)},
    "publisher_summary": {(6, 0, 0, 5, 5, 0, 0.0), (7, 2, 1, 160, 100, 3, 12.0), (8, 1, 0, 0, 0, 1, 1.0)},
    "orphan_memberships": {(2, 2, "not_smart", 1), (5, 9, "missing_offer", 2), (5, 9, "missing_smart_offer", 2)},
    "duplicate_conversions": {("a", 3, 1, 2, EARLY, LATE, 12.0)},
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, folder, name):
    rows = [tuple(r) for r in getattr(reports, name)(spark, folder).collect()]
    assert len(rows) == len(EXPECTED[name]) and set(rows) == EXPECTED[name]
