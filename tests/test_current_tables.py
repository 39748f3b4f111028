"""Changed source tables, landed files, price history and audits, on small rows made up for the tests."""

import datetime as dt
import random

import pytest

from offerlake import schemas
from offerlake.plans import audits, current, cycle, history, landed
from offerlake.session import new_run_dir
from offerlake.sources.tables import table_path

HOUR = dt.datetime(2024, 1, 30, 12)


def _offers(*rows):
    return [(i, smart, status, "DE", "app", revenue, None) for i, smart, status, revenue in rows]


def _write(spark, folder, tables, mode="overwrite"):
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.mode(mode).parquet(table_path(folder, name))


@pytest.fixture
def tables(spark):
    folder = new_run_dir(spark, "source-tables")
    _write(spark, folder, {
        "offers": _offers((1, True, "active", 0.0), (2, False, "active", 4.0), (3, False, "active", 8.0)),
        "memberships": [], "publisher_links": [(1, 7, True, 0.5)],
        "click_counts": [(2, 1, 7, 100, HOUR)], "conversions": [], "click_log": [], "postbacks": []})
    return folder


def test_refresh_takes_in_changed_offers(spark, tables):
    store = cycle.seed_refresh_store(spark, tables, new_run_dir(spark, "refresh"))
    # The stored copy of the offers must not be the folder that changes.
    live = {"offers": table_path(tables, "offers"), "publisher_links": table_path(tables, "publisher_links"),
            "memberships": table_path(tables, "memberships")}

    def refresh():
        cycle.start_refresh(store, table_path(tables, "click_counts"), table_path(tables, "conversions"),
                            as_of="2024-01-30", available_now=True, current=live).awaitTermination()
        prices = {r.smart_offer_id: r.smart_revenue for r in cycle.current_memberships(store).collect()}
        return prices, {r.offer_id for r in store.read("memberships").collect()}

    assert refresh() == ({1: 6.0}, {2, 3})
    # Offer 3 pauses, offer 5 is new; the smart offer's own row still says 0.
    _write(spark, tables, {"offers": _offers(
        (1, True, "active", 0.0), (2, False, "active", 4.0), (3, False, "paused", 8.0), (5, False, "active", 10.0))})
    _write(spark, tables, {"click_counts": [(5, 1, 7, 50, HOUR)]}, mode="append")
    assert refresh() == ({1: 7.0}, {2, 3, 5})
    links = {(r.offer_id, r.publisher_id): r.payout for r in store.read("publisher_links").collect()}
    assert links[1, 7] == pytest.approx(9.1) and len(links) == 4


def test_refresh_follows_removals_and_keeps_its_own_rows(spark, tables):
    # Offer 6 is a member by hand only, so no cycle brings it back.
    by_hand = ("FR", "other", 2.0, None)
    _write(spark, tables, {"memberships": [(6, 1, None, None)], "offers": [(6, False, "active", *by_hand)]}, mode="append")
    _write(spark, tables, {"publisher_links": [(2, 8, True, 0.1)]}, mode="append")
    store = cycle.seed_refresh_store(spark, tables, new_run_dir(spark, "refresh"))
    live = {n: table_path(tables, n) for n in ("offers", "memberships", "publisher_links")}

    def refresh():
        cycle.start_refresh(store, table_path(tables, "click_counts"), table_path(tables, "conversions"),
                            as_of="2024-01-30", available_now=True, current=live).awaitTermination()
        return ({r.offer_id for r in store.read("memberships").collect()},
                {(r.offer_id, r.publisher_id) for r in store.read("publisher_links").collect()})

    assert refresh() == ({2, 3, 6}, {(1, 7), (2, 8), (2, 1248), (3, 1248), (6, 1248)})
    _write(spark, tables, {"memberships": [], "publisher_links": [(1, 7, True, 0.5)]})
    _write(spark, tables, {"click_counts": [(2, 1, 7, 50, HOUR)]}, mode="append")
    assert refresh() == ({2, 3}, {(1, 7), (2, 1248), (3, 1248), (6, 1248)})


def test_computed_prices_outlive_their_source(spark):
    source = spark.createDataFrame(_offers((1, True, "active", 0.0), (2, False, "active", 4.0), (3, True, "active", 5.0)),
                                   schemas.OFFERS)
    computed = spark.createDataFrame([(1, 6.0, 7.8), (2, 1.0, 1.3)], "smart_offer_id long, revenue double, payout double")
    got = {r.id: (r.revenue, r.default_payout) for r in current.current_offers(source, computed).collect()}
    assert got == {1: (6.0, 7.8), 2: (4.0, None), 3: (5.0, None)}


def test_landed_cycle_uses_accepted_rows_only(spark, tables):
    # Offer 4 comes twice, so neither row counts; a click row without an offer is set aside.
    _write(spark, tables, {"offers": _offers((4, False, "active", 90.0), (4, False, "active", 90.0)),
                           "click_counts": [(None, 1, 7, 10**6, HOUR)]}, mode="append")
    root = new_run_dir(spark, "landed")
    store = landed.run_landed_cycle(spark, tables, root)
    assert [tuple(r) for r in landed.smart_offer_outcomes(store).collect()] == [
        (1, 2, 6.0, pytest.approx(7.8), 0, 0, 1, 1)]
    landed.run_landed_cycle(spark, tables, root)  # the same files again
    assert store.read("click_counts").count() == 1


def test_price_history_of_nested_smart_offers(spark, tables):
    _write(spark, tables, {"offers": _offers((1, True, "active", 0.0), (2, False, "active", 4.0)) + [
        (9, True, "active", "FR", "other", 1.0, None)], "memberships": [(2, 1, None, None), (1, 9, None, None)]})
    rows = {(r.cycle, r.smart_offer_id): (r.members, r.revenue, r.changed)
            for r in history.payout_job_history(spark, tables, cycles=3).collect()}
    assert rows == {(0, 1): (None, 0.0, None), (0, 9): (None, 1.0, None), (1, 1): (1, 4.0, True), (1, 9): (1, 0.0, True),
                    (2, 1): (1, 4.0, False), (2, 9): (1, 4.0, True), (3, 1): (1, 4.0, False), (3, 9): (1, 4.0, False)}


def test_near_misses(spark):
    offers = spark.createDataFrame([
        (1, True, "active", "DE", "app", 0.0, 0.0), (2, False, "Active ", "DE", "app", 1.0, 1.0),
        (3, False, "active", "de", "app\n", 1.0, 1.0), (4, False, "active", "DE", "app", 1.0, 1.0),
        (5, False, "paused", "DE", "app", 1.0, 1.0), (6, False, "active", None, "app", 1.0, 1.0),
        (7, False, "active", "DE", "App", 1.0, 1.0)], schemas.OFFERS)
    held = spark.createDataFrame([(7, 1, None, None), (1, 1, None, None)], schemas.MEMBERSHIPS)
    got = sorted(tuple(r) for r in audits.near_misses(offers, held).collect())
    assert got == [(2, 1, True, False, False), (3, 1, False, True, True)]


def test_early_synthetic_conversions(spark):
    def at(h):
        return dt.datetime(2024, 1, 30, h)

    body = '{"transaction_id":"FK_a","offer_id":1,"affiliate_id":7}'
    postbacks = spark.createDataFrame([(1, body, body, at(10)), (2, body, body, at(5)),
                                       (3, body.replace("FK_", ""), "", at(10))], schemas.POSTBACKS)
    conversions = spark.createDataFrame([
        ("known", 2, 1, 7, 1.0, at(6), at(8)), ("known", 2, 1, 7, 1.0, at(6), at(12)),
        ("moving", 2, 1, 7, 1.0, at(9), at(11)), ("later", 2, 1, 7, 1.0, at(11), at(12)),
        ("other", 2, 1, 8, 1.0, at(9), at(11))], schemas.CONVERSIONS)
    got = {r.postback_id: (r.known_convs, r.in_transit_convs, r.first_arrival)
           for r in audits.early_synthetic(postbacks, conversions).collect()}
    assert got == {1: (1, 1, at(11)), 2: (0, 0, None)}


def test_early_synthetic_conversions_of_a_busy_pair_match_brute_force(spark):
    draw, start = random.Random(7), dt.datetime(2024, 1, 1)

    def later(time, most):
        return time + dt.timedelta(seconds=draw.choice([0, 1, draw.randrange(most)]))

    emitted = {i: later(start, 900_000) for i in range(40)}
    real = [(f"t{i % 250}", made := later(start, 900_000), later(made, draw.choice([60, 9_000, 800_000])))
            for i in range(300)]
    body = '{"transaction_id":"FK_a","offer_id":1,"affiliate_id":7}'
    postbacks = spark.createDataFrame([(i, body, body, at) for i, at in emitted.items()], schemas.POSTBACKS)
    conversions = spark.createDataFrame([(name, 2, 1, 7, 1.0, made, arrived) for name, made, arrived in real],
                                        schemas.CONVERSIONS)
    first = {}
    for name, made, arrived in real:
        old = first.get(name, (made, arrived))
        first[name] = min(old[0], made), min(old[1], arrived)
    want = {}
    for i, at in emitted.items():
        moving = [arrived for made, arrived in first.values() if made <= at < arrived]
        want[i] = sum(arrived <= at for _, arrived in first.values()), len(moving), min(moving, default=None)
    assert {r.postback_id: (r.known_convs, r.in_transit_convs, r.first_arrival)
            for r in audits.early_synthetic(postbacks, conversions).collect()} == want
