"""Applying one cycle's deltas (inserts first, then keyed updates) gives the
same tables as the published cycle."""

from pyspark.sql import functions as F

from offerlake.plans import cycle, write_back
from offerlake.sources.tables import read_table
from tests.compare import assert_same_rows


def test_deltas_reproduce_the_cycle(spark, small):
    t = {n: read_table(spark, small, n) for n in
         ["offers", "memberships", "publisher_links", "click_counts", "conversions"]}
    changes = write_back.cycle_changes(t["offers"], t["memberships"], t["publisher_links"],
                                       t["click_counts"], t["conversions"])
    after = write_back.apply_changes(changes, t["offers"], t["memberships"], t["publisher_links"])
    joined = cycle.with_smart_prices(after["memberships"], after["offers"])
    assert_same_rows(joined.collect(), cycle.full_cycle(spark, small).collect())

    store_result = cycle.run_cycle_job(spark, small)
    assert_same_rows(joined.collect(), store_result.collect())
    links = after["publisher_links"]
    assert links.count() == links.select("offer_id", "publisher_id").distinct().count()
    system = links.where(F.col("publisher_id") == 1248).select("offer_id").distinct().count()
    members = joined.select("offer_id").distinct().count()
    assert system >= members
