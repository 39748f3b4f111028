"""Day-based results do not depend on the session time zone: local days are
computed from epoch seconds with the tracker's fixed UTC+3 offset."""

import pytest

from offerlake.plans import reports, synthetic
from tests.compare import check_against_sql


@pytest.fixture(scope="module")
def tokyo(spark):
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    return other


@pytest.mark.parametrize("name", ["publisher_daily_funnel", "conversion_delays", "click_reconciliation"])
def test_reports_in_another_zone(tokyo, small, name):
    check_against_sql(getattr(reports, name)(tokyo, small), getattr(reports, name.upper() + "_SQL"), small)


def test_day_clicks_in_another_zone(tokyo, small):
    check_against_sql(synthetic.due_pair_clicks(tokyo, small), synthetic.DUE_PAIR_CLICKS_SQL, small)
