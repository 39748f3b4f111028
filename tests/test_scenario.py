"""One hand-sized cycle whose every output row was worked out by hand.

The offers, links and traffic below are made up for the test. They cover
twin smart offers that join each other, a paused smart offer that is still
repriced, a smart offer with no active member (its prices stay), NULL geo
never matching, exact click thresholds, zero clicks, a member with
conversions but no clicks, upper-case and malformed click ids.
"""

import datetime as dt
import json
import tempfile

import pytest

from offerlake import schemas
from offerlake.plans import cycle
from offerlake.sources.store import open_run_store
from tests.compare import assert_same_rows

DAY = dt.date(2024, 1, 30)
NOON = dt.datetime(2024, 1, 30, 9, 0)

OFFERS = [
    (100, True, "active", "US", "app.a", 9.0, 9.0),
    (101, True, "paused", "DE", "app.a", 9.0, 9.0),
    (102, True, "active", "FR", "app.b", 4.0, 9.0),
    (103, True, "active", "FR", "app.b", 8.0, 9.0),
    (104, True, "active", None, "app.c", 9.0, 9.0),
    (1, False, "active", "US", "app.a", 2.0, 1.0),
    (2, False, "active", "US", "app.a", 4.0, 1.0),
    (3, False, "paused", "US", "app.a", 50.0, 1.0),
    (4, False, "active", "US", "app.a", None, 1.0),
    (5, False, "active", "US", "app.a", 10.0, 1.0),
    (6, False, "active", "DE", "app.a", 7.0, 1.0),
    (7, False, "active", "FR", "app.b", 6.0, 1.0),
    (8, False, "active", None, "app.c", 3.0, 1.0),
    (9, False, "paused", "US", "app.a", 5.0, 1.0),
]
MEMBERSHIPS = [(1, 100, 0.0, "new"), (3, 100, 0.0, "new"), (5, 101, 7.0, "wait")]
LINKS = [(100, 11, True, 9.0), (100, 12, False, 9.0), (104, 11, True, 9.0),
         (1, 1248, False, 1.0), (2, 11, True, 1.0)]
CLICKS = [(1, 100, 11, 6000), (1, 100, 11, 4001), (2, 100, 12, 10000), (3, 100, 13, 20000),
          (4, 100, 14, 0), (6, 101, 11, 15000), (7, 102, 11, 19999), (7, 103, 11, 100000),
          (7, 0, 11, 30001)]
CONVERSIONS = [(3, 100, 13, 5.0), (7, 102, 11, 2.0), (7, 103, 11, 3.0), (7, 103, 11, 1.0),
               (7, 0, 11, 3.0), (5, 101, 12, 8.0)]
CLICK_LOG = [("00000000-0000-4000-8000-000000000001", DAY - dt.timedelta(days=1), 100, 11),
             ("00000000-0000-4000-8000-000000000002", DAY, 100, 11),
             ("00000000-0000-4000-8000-000000000003", DAY, 100, 11),
             ("00000000-0000-4000-8000-00000000000A", DAY, 100, 13),
             ("00000000-0000-4000-8000-000000000005", DAY, 103, 11),
             ("not-a-uuid", DAY, 101, 11)]


@pytest.fixture(scope="module")
def scenario(spark):
    base = tempfile.mkdtemp(prefix="scenario-")
    tables = {
        "offers": OFFERS,
        "memberships": MEMBERSHIPS,
        "publisher_links": LINKS,
        "click_counts": [r + (NOON,) for r in CLICKS],
        "conversions": [(f"tx{i}", o, s, p, rev, NOON, NOON + dt.timedelta(minutes=5))
                        for i, (o, s, p, rev) in enumerate(CONVERSIONS)],
        "click_log": [(i, dt.datetime.combine(d, dt.time(8)), d, 1, s, p)
                      for i, d, s, p in CLICK_LOG],
        "postbacks": [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{base}/{name}.parquet")
    return base


def test_one_cycle(spark, scenario):
    store = open_run_store(spark, scenario, "scenario")
    result = cycle.run_cycle(store, as_of=DAY)

    memberships = store.read("memberships").collect()
    assert_same_rows(memberships, [
        (1, 100, 0.0, "wait"), (2, 100, 0.0, "new"), (3, 100, 25.0, "good"), (4, 100, None, "new"),
        (5, 101, 7.0, "wait"), (7, 102, 6.0, "good"), (7, 103, 6.0, "good"),
        (102, 103, None, None), (103, 102, None, None)])
    prices = {r.smart_offer_id: (r.smart_revenue, r.smart_default_payout) for r in result.collect()}
    assert prices == {100: (2.0, pytest.approx(2.6)), 101: (10.0, pytest.approx(13.0)),
                      102: (7.0, pytest.approx(9.1)), 103: (5.0, pytest.approx(6.5))}
    offers = {r.id: (r.revenue, r.default_payout) for r in store.read("offers").collect()}
    assert offers[104] == (9.0, 9.0) and offers[1] == (2.0, 1.0)
    assert_same_rows(store.read("publisher_links").collect(), [
        (1, 1248, False, 1.0), (2, 11, True, 1.0), (2, 1248, True, None), (3, 1248, True, None),
        (4, 1248, True, None), (5, 1248, True, None), (7, 1248, True, None),
        (100, 11, True, 2.6), (100, 12, False, 2.6), (102, 1248, True, 9.1),
        (103, 1248, True, 6.5), (104, 11, True, 9.0)])
    records = store.read("postbacks").collect()
    bodies = sorted((json.loads(r.data)["transaction_id"], json.loads(r.data)["offer_id"],
                     json.loads(r.data)["affiliate_id"]) for r in records)
    assert bodies == [("FK_00000000-0000-4000-8000-000000000002", 100, 11),
                      ("FK_00000000-0000-4000-8000-00000000000a", 100, 13)]
    assert all(r.data == r.raw for r in records)

    # A second cycle adds no memberships, links or postbacks; only the nested
    # twins move, each now priced from the other's new revenue.
    second = {r.smart_offer_id: r.smart_revenue for r in cycle.run_cycle(store, as_of=DAY).collect()}
    assert_same_rows(store.read("memberships").collect(), memberships)
    assert store.read("postbacks").count() == 2
    assert store.read("publisher_links").count() == 12
    assert second[102] == pytest.approx((6 + 5) / 2) and second[103] == pytest.approx((6 + 7) / 2)
    assert second[100] == 2.0 and second[101] == 10.0


def test_failed_cycle_leaves_previous_state(spark, scenario, monkeypatch):
    store = open_run_store(spark, scenario, "scenario-failure")
    before = store.current_version()

    def broken(*args, **kwargs):
        raise RuntimeError("postback store unavailable")

    monkeypatch.setattr(cycle, "write_synthetic_part", broken)
    with pytest.raises(RuntimeError):
        cycle.run_cycle(store, as_of=DAY)
    assert store.current_version() == before
    assert_same_rows(store.read("memberships").collect(), MEMBERSHIPS)


def test_due_rule_at_its_edges(spark):
    """One click more or less than the next conversion needs decides."""
    from pyspark.sql import functions as F

    from offerlake.functions.rules import is_due

    cases = {(9_999, 0): False, (15_500, 0): True, (15_500, 1): False, (19_999, 1): False,
             (31_000, 1): True, (250_000, 3): False}
    df = spark.createDataFrame(list(cases), "clicks long, convs long")
    got = {(r.clicks, r.convs): r.due for r in df.withColumn("due", is_due(F.col("clicks"), F.col("convs"))).collect()}
    assert got == cases


def test_one_record_a_day_for_each_pair(spark, scenario):
    """A smaller click id that arrives later the same day adds no second record."""
    from offerlake.plans.synthetic import run_fake
    from offerlake.sources.store import append

    store = open_run_store(spark, scenario, "late-click")
    assert run_fake(store, DAY).count() == 2
    # Made-up clicks with the smallest ids possible.
    late = spark.createDataFrame(
        [(f"00000000-0000-4000-8000-00000000000{i}", dt.datetime(2024, 1, 30, 23), DAY, 100, 100, p)
         for i, p in ((0, 11), (1, 13))], schemas.CLICK_LOG)
    tables = append(store.locations(), "click_log", store.write_part("click_log", late))
    store.publish(store.current_version() + 1, tables)
    assert run_fake(store, DAY).count() == 0


def test_each_cycle_stores_its_tallies(spark, scenario):
    from collections import Counter

    from offerlake.plans.ranking import run_tallies

    store = open_run_store(spark, scenario, "tallies")
    cycle.run_cycle(store, as_of=DAY)
    clicked = store.read("click_counts").select("offer_id")  # others keep an older category
    ranked = {r.offer_id: r.category for r in store.read("memberships").join(clicked, "offer_id", "left_semi").collect()}
    want = Counter(ranked.values())
    assert {r.category: r.offers for r in run_tallies(store).collect()} == {c: want[c] for c in ("good", "wait", "new")}


def test_assignment_by_hand(spark):
    """Made-up offers: only active, unassigned ones with the same geo and package join."""
    from offerlake.plans.assignment import find_new_memberships

    rows = [(1, True, "active", "DE", "a", 0.0, 0.0), (2, False, "active", "DE", "a", 1.0, 1.0),
            (3, False, "paused", "DE", "a", 1.0, 1.0), (4, False, "active", "FR", "a", 1.0, 1.0),
            (5, False, "active", "DE", "a", 1.0, 1.0), (6, True, "paused", "FR", "a", 0.0, 0.0),
            (7, False, "active", None, "a", 1.0, 1.0)]
    offers = spark.createDataFrame(rows, schemas.OFFERS)
    held = spark.createDataFrame([(5, 1, None, None)], schemas.MEMBERSHIPS)
    assert [tuple(r) for r in find_new_memberships(offers, held).collect()] == [(2, 1)]
