"""Feeds, settlements, withdrawn loads and faded labels, on small rows made up for the tests."""

import datetime as dt

from offerlake import schemas
from offerlake.plans import fading, publishers, rollback
from offerlake.session import new_run_dir
from offerlake.sources.store import TableStore, open_run_store

UTC = dt.timezone.utc


def at(day, hour=0, minute=0):
    return dt.datetime(2024, 1, day, hour, minute, tzinfo=UTC)


def table(spark, name, rows):
    return spark.createDataFrame(rows, schemas.TABLES[name])


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_feed_lists_live_links_and_replaces_the_last_one(spark):
    offers = table(spark, "offers", [
        (1, True, "active", "DE", "a", 2.0, 2.6), (2, False, "active", None, "a", 1.0, None),
        (3, False, "paused", "DE", "a", 1.0, 1.0), (4, False, "active ", "DE", "a", 1.0, 1.0)])
    links = [(1, 7, True, None), (1, 71, True, 3.0), (2, 7, True, None), (2, 8, False, 1.0), (2, 9, None, 1.0),
             (3, 7, True, 1.0), (4, 7, True, 1.0), (5, 7, True, 1.0)]
    store = TableStore(spark, new_run_dir(spark, "feed"))
    tables = {"offers": [store.write_part("offers", offers)],
              "publisher_links": [store.write_part("publisher_links", table(spark, "publisher_links", links))]}
    store.publish(0, tables)
    expected = [(7, 1, True, "DE", "a", 2.6), (7, 2, False, None, "a", None), (71, 1, True, "DE", "a", 3.0)]
    assert rows_of(publishers.run_feed(store)) == expected
    assert rows_of(publishers.read_feed(store, 71)) == expected[2:]
    assert "PartitionFilters: [isnotnull(bucket" in publishers.read_feed(store, 71)._jdf.queryExecution().toString()
    now = store.locations()
    now["publisher_links"] = [store.write_part("publisher_links", table(spark, "publisher_links", links[1:2]))]
    store.publish(store.current_version() + 1, now)
    assert rows_of(publishers.run_feed(store)) == expected[2:]


def test_settlement_takes_the_payout_of_the_time(spark):
    def offers(default):
        return table(spark, "offers", [(1, True, "active", "DE", "a", 1.0, default), (2, False, "paused", "DE", "a", 1.0, None)])

    def links(payout):
        return table(spark, "publisher_links", [(1, 7, False, payout), (1, 8, True, None)])

    states = [(None, offers(10.0), links(1.0)), (at(4, 21), offers(20.0), links(2.0)), (at(9, 21), offers(None), links(None))]
    conversions = table(spark, "conversions", [
        ("a", 5, 1, 7, 1.0, at(4, 20, 59), at(5)), ("a", 5, 1, 7, 1.0, at(4, 20, 59), at(6)),  # sent twice
        ("A", 5, 1, 7, 1.0, at(4, 21), at(5)), ("b", 5, 1, 7, -1.0, at(5), at(6)),
        ("c", 1, 0, 8, 0.0, at(5), at(6)), ("d", 1, 0, 8, 1.0, at(9, 21), at(10)),
        ("e", 2, 0, 7, -3.0, at(5), at(6))])
    assert rows_of(publishers.settle(conversions, states)) == [
        (7, 1, 2, 1, 0, 3.0, 2.0), (7, 2, 0, 1, 1, 0.0, 0.0), (8, 1, 2, 0, 1, 20.0, 0.0)]


def test_settlement_counts_every_conversion_once(spark, small):
    statement = publishers.publisher_settlement_job(spark, small, cycles=2)
    distinct = spark.read.parquet(f"{small}/conversions.parquet").drop("received_at").distinct().count()
    total = statement.selectExpr("sum(convs) + sum(chargebacks)", "count(*) - count(distinct publisher_id, billed_offer_id)",
                                 "sum(owed)").first()
    assert total[0] == distinct and total[1] == 0 and total[2] > 0


def test_feed_pays_smart_offers_the_new_price(spark, small):
    feed = publishers.publisher_feed_job(spark, small)
    assert feed.groupBy("publisher_id", "offer_id").count().where("count > 1").count() == 0
    store = open_run_store(spark, small, "priced")
    publishers.run_assignment(store)
    prices = publishers.run_pricing(store).where("members > 0")
    smart = feed.join(prices.select(prices.smart_offer_id.alias("offer_id"), prices.payout.alias("price")), "offer_id")
    assert smart.count() > 0 and smart.where("payout <> price").count() == 0


def test_a_load_taken_back_leaves_no_trace(spark):
    arrivals = [(1, 0, 7, 20000, at(8), at(8, 1)), (1, 0, 7, 100, at(9), at(9, 7)), (1, 0, 7, 100, at(9), at(9, 13)),
                (2, 0, 7, 50, at(9), at(9, 6)), (3, 0, 7, 50, at(9), at(9, 12)), (4, 0, 7, 5, at(9), at(9, 8))]
    conversions = [("a", 1, 0, 7, 0.1, at(9), at(9, 8)), ("b", 1, 0, 7, 0.2, at(9), at(9, 9)), ("c", 3, 0, 7, 0.3, at(8), at(9, 5))]
    members = [(1, 9, None, None), (1, 9, None, None), (2, 9, 5.0, "good"), (3, 9, None, None)]
    base = new_run_dir(spark, "facts")
    for name, rows in (("click_arrivals", arrivals), ("conversions", conversions), ("memberships", members)):
        table(spark, name, rows).write.parquet(f"{base}/{name}.parquet")
    store = rollback.create_ranked_store(spark, new_run_dir(spark, "rollback"), base)
    before = rows_of(store.read("memberships"))
    first = rows_of(rollback.take_back(store, at(9, 6), at(9, 12)))
    assert [r[:6] for r in first] == [(1, 100, 2, 0.3, "good", "wait"),
                                      (2, 50, 0, 0.0, "new", None)]
    assert first[0][7] == 0.0 and first[1][7] is None
    after = rows_of(store.read("memberships"))
    assert after == [(1, 9, 0.0, "wait"), (1, 9, 0.0, "wait"), (2, 9, None, None), before[3]]
    version = store.current_version()
    assert rows_of(rollback.take_back(store, at(9, 6), at(9, 12))) == first and store.current_version() == version
    # An overlapping load takes only what the first left.
    assert [r[:3] for r in rows_of(rollback.take_back(store, at(9, 0), at(9, 14)))] == [(1, 100, 0), (3, 50, 1)]


def test_good_offers_fade_after_many_clicks(spark):
    clicks = [(1, 0, 7, 10001, at(5, 10)), (1, 0, 7, 500, at(5, 9)), (2, 0, 7, 10000, at(5, 10)), (3, 0, 7, 90000, at(5, 10)),
              (4, 0, 7, 20000, at(5, 10))]
    conversions = [("a", 1, 0, 7, 1.0, at(5, 10), at(6)), ("b", 1, 0, 7, 1.0, at(4), at(6)), ("c", 2, 0, 7, 1.0, at(5, 10), at(6)),
                   ("d", 4, 0, 7, 1.0, at(5, 10, 1), at(6)), ("e", 5, 0, 7, 1.0, at(1), at(6))]
    members = table(spark, "memberships", [(i, 9, None, None) for i in (1, 1, 2, 3, 4, 5)])
    found = fading.good_without_recent_conversions(members, table(spark, "click_counts", clicks), table(spark, "conversions", conversions))
    assert [(r.offer_id, r.convs, r.clicks_since) for r in found.collect()] == [(1, 2, 10001)]
