"""Reports that depend on what was known when, on small rows made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from offerlake import schemas
from offerlake.operators.asof import latest_before
from offerlake.operators.changes import insert_missing, update_by_key
from offerlake.plans import backtest, change_feed, click_times, freshness, markets, packages, price_sources
from offerlake.session import new_run_dir
from offerlake.sources.store import open_run_store
from offerlake.streaming import day_close


def at(day, hour, minute=0, second=0):
    return dt.datetime(2024, 1, day, hour, minute, second)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_latest_before_looks_back_over_buckets(spark):
    facts = spark.createDataFrame([("a", at(1, 1), 5), ("a", at(1, 9), 3), ("a", at(1, 9, 30), 4), ("b", at(1, 2), 9)],
                                  "k string, t timestamp, v long")
    asked = spark.createDataFrame([("a", at(1, 0)), ("a", at(1, 1)), ("a", at(1, 9, 10)), ("a", at(1, 9, 10)), ("c", at(2, 0))],
                                  "k string, t timestamp")
    found = [(r.k, r.t, r.v) for r in latest_before(asked, facts, ["k"], "t", "v").collect()]
    assert sorted(found, key=str) == sorted(
        [("a", at(1, 0), None), ("a", at(1, 1), 5), ("a", at(1, 9, 10), 5), ("a", at(1, 9, 10), 5), ("c", at(2, 0), None)], key=str)


def test_latest_before_is_the_same_for_busy_keys(spark):
    rng = random.Random(3)

    def rows(n):
        return [(rng.choice("aaaab"), at(1 + rng.randrange(3), rng.randrange(24), rng.randrange(60)), i) for i in range(n)]

    known, asked = rows(200) + [("c", None, 7), (None, at(1, 0), 8)], rows(60) + [("c", at(1, 0), 60), ("d", at(1, 0), 61)]
    facts = spark.createDataFrame(known, "k string, t timestamp, v long")
    # A question without a key or a time has no answer and is left out.
    queries = spark.createDataFrame([*asked, ("a", None, 62), (None, at(1, 0), 63)], "k string, t timestamp, n long")
    for least, best in ((False, max), (True, min)):
        want = sorted((n, best((v for key, when, v in known if key == k and (when is None or when <= t)), default=None))
                      for k, t, n in asked)
        for busy_rows in (0, 100, 10**6):  # every key, one key and no key is busy
            found = latest_before(queries, facts, ["k"], "t", "v", least=least, busy_rows=busy_rows)
            assert found.columns == ["k", "t", "n", "v"]
            assert sorted((r.n, r.v) for r in found.collect()) == want


def test_clicks_move_once_to_their_conversions(spark):
    clicks = spark.createDataFrame([("b", at(1, 0), None, 1, 0, 7), ("a", at(1, 0), None, 1, 0, 7), ("c", None, None, 1, 0, 7),
                                    ("d", None, None, 2, 0, 7)], schemas.CLICK_LOG)
    convs = spark.createDataFrame([("t", 1, 0, 7, 1.0, at(1, 1), at(3, 1)), ("t", 1, 0, 7, 1.0, at(1, 1), at(3, 1)),
                                   ("u", 2, 0, 7, 1.0, at(1, 1), at(3, 1))], schemas.CONVERSIONS)
    found = click_times.match_clicks(convs, clicks)
    # A click without a time counts only where there is no other.
    assert [tuple(r)[6:] for r in found.orderBy("transaction_id").collect()] == [("a", at(1, 0), 3600)] * 2 + [("d", None, None)]
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count(" Exchange hashpartitioning") == 1


# Publisher 7 on 10 January: the local day ends at 21:00 and closes at 03:00 the next day.
ARRIVALS = [
    [(1, 0, 7, 100, at(10, 8), at(10, 8, 5)), (1, 0, 7, 100, at(10, 8), at(10, 8, 5))],
    [(1, 0, 7, 10, at(10, 9), at(11, 2, 59)), (1, 0, 7, 1, at(10, 9), at(11, 3)), (1, 0, 7, 5, at(11, 4), at(11, 4, 5))],
    [(1, 0, 7, 2, at(10, 9), at(11, 22)), (1, 0, 7, 50, at(12, 1), at(12, 1, 5))],
]
CONVERSIONS = [
    [("t1", 1, 0, 7, 2.0, at(10, 10), at(10, 11))],
    [("t2", 1, 0, 7, 4.0, at(10, 12), at(11, 5))],
    [("t3", 1, 0, 8, 1.0, at(12, 2), at(12, 3))],
]
TENTH, ELEVENTH, TWELFTH, THIRTEENTH = (dt.date(2024, 1, d) for d in (10, 11, 12, 13))
CLOSED = {
    (TENTH, 7, False, ELEVENTH, 210, 1, 2.0),
    (TENTH, 7, True, ELEVENTH, 1, 1, 4.0),
}
STILL_OPEN = {
    (ELEVENTH, 7, False, TWELFTH, 5, 0, 0.0),
    (TENTH, 7, True, TWELFTH, 2, 0, 0.0),
    (TWELFTH, 7, False, THIRTEENTH, 50, 0, 0.0),
    (TWELFTH, 8, False, THIRTEENTH, 0, 1, 1.0),
}


def test_day_close_publishes_once_and_resumes(spark):
    folder = new_run_dir(spark, "arriving")
    clicks, convs, out = f"{folder}/clicks", f"{folder}/conversions", f"{folder}/out"
    published = []
    for arrivals, conversions in zip(ARRIVALS, CONVERSIONS):
        spark.createDataFrame(arrivals, schemas.CLICK_ARRIVALS).coalesce(1).write.mode("append").parquet(clicks)
        spark.createDataFrame(conversions, schemas.CONVERSIONS).coalesce(1).write.mode("append").parquet(convs)
        day_close.start_day_close(spark, clicks, convs, out).awaitTermination()
        published.append(set(rows_of(day_close.published_days(spark, out))))
    assert published[0] == set()
    # The tenth is out as soon as both sources are past its close, and stays as it is.
    assert published[1] == {row for row in CLOSED if not row[2]}
    assert published[2] == CLOSED
    everything = day_close.published_days(spark, out).unionByName(day_close.open_days(spark, out))
    assert set(rows_of(everything)) == CLOSED | STILL_OPEN

    # A row that should have been in a published report becomes a correction of the day reached.
    late = [(1, 0, 7, 9, at(10, 8), at(10, 8, 5))]
    spark.createDataFrame(late, schemas.CLICK_ARRIVALS).coalesce(1).write.mode("append").parquet(clicks)
    day_close.start_day_close(spark, clicks, convs, out).awaitTermination()
    assert set(rows_of(day_close.published_days(spark, out))) >= published[2]
    everything = day_close.published_days(spark, out).unionByName(day_close.open_days(spark, out))
    assert (TENTH, 7, True, TWELFTH, 11, 0, 0.0) in set(rows_of(everything))


def test_day_close_replays_a_batch_without_counting_twice(spark, small):
    whole = {r[:4]: r[4:] for r in rows_of(day_close.stream_day_close_job(spark, small))}
    folder = new_run_dir(spark, "in-parts")
    for table, column in (("click_arrivals", "loaded_at"), ("conversions", "received_at")):
        rows = spark.read.parquet(f"{small}/{table}.parquet")
        for low, high in ((1, 12), (12, 20), (20, 99)):
            day = F.datediff(column, F.lit("2023-12-31"))
            rows.where((day < high) & ((day >= low) | F.lit(low == 1))).coalesce(1).write.mode("append").parquet(f"{folder}/{table}")
    for _ in range(2):  # the second start finds nothing new
        day_close.start_day_close(spark, f"{folder}/click_arrivals", f"{folder}/conversions", f"{folder}/out",
                                  max_files_per_trigger=1).awaitTermination()
    parts = day_close.published_days(spark, f"{folder}/out").unionByName(day_close.open_days(spark, f"{folder}/out"))
    found = {r[:4]: r[4:] for r in rows_of(parts)}
    assert found.keys() == whole.keys()
    assert all(found[k] == pytest.approx(whole[k]) for k in whole)


def test_later_facts_leave_earlier_ranks_as_they_were(spark):
    members = spark.createDataFrame([(1, 9, None, None), (1, 9, None, None), (2, 9, None, None)], schemas.MEMBERSHIPS)
    clicks = [(1, 0, 7, 20_000, at(2, 8), at(2, 9)), (1, 0, 7, 10, at(3, 8), at(3, 9)), (2, 0, 7, 40, at(3, 8), at(5, 9)),
              (3, 0, 7, 40, at(3, 8), at(3, 9)), (1, 0, 7, 30, at(4, 8), at(4, 9))]
    convs = [("t", 1, 0, 7, 6.0, at(2, 8), at(3, 10))]
    later = [(2, 0, 7, 10**6, at(9, 8), at(9, 9))]

    def ranks(clicks):
        return {(r.day.day, r.category): (r.offers, r.clicks, r.convs, r.revenue) for r in backtest.backtest_ranks(
            members, spark.createDataFrame(clicks, schemas.CLICK_ARRIVALS),
            spark.createDataFrame(convs, schemas.CONVERSIONS)).collect()}

    found = ranks(clicks)
    assert found == {(2, "unranked"): (1, 20_000, 1, 6.0), (3, "wait"): (1, 10, 0, 0.0), (3, "unranked"): (1, 40, 0, 0.0),
                     (4, "good"): (1, 30, 0, 0.0)}
    assert {k: v for k, v in ranks(clicks + later).items() if k[0] < 9} == found


def test_lag_of_runs_published_out_of_order(spark):
    runs = spark.createDataFrame([(1, at(1, 0), at(1, 1)), (2, at(2, 0), at(2, 9)), (3, at(2, 1), at(2, 2)), (4, at(2, 1), None)],
                                 schemas.REFRESH_RUNS)
    clicks = spark.createDataFrame([(1, 0, 7, 1, at(1, 22), at(2, 0)), (1, 0, 7, 1, at(1, 5), at(2, 1))], schemas.CLICK_ARRIVALS)
    convs = spark.createDataFrame([("t", 1, 0, 7, 1.0, at(1, 23, 30), at(2, 0, 30))], schemas.CONVERSIONS)
    assert rows_of(freshness.run_lags(runs, clicks, convs)) == [
        (1, at(1, 1), None, None, None, None),
        (2, at(2, 9), at(1, 22), None, at(1, 22), 11 * 3600),
        (3, at(2, 2), at(1, 22), at(1, 23, 30), at(1, 23, 30), 9000)]


def test_feed_turns_old_tables_into_new_ones(spark, odd):
    store = open_run_store(spark, odd, "feed")
    feed = change_feed.run_cycle_with_feed(store)
    assert store.read("change_feed", schema=feed.schema).count() == feed.count()
    for name, (keys, columns) in change_feed.TABLES.items():
        part = feed.where(F.col("table_name") == name).select(
            "op", *[F.col(c).alias(source) for c, source in (keys | columns).items()])
        ids, values = list(keys.values()), list(columns.values())
        old, new = store.read(name, 0), store.read(name)
        applied = insert_missing(update_by_key(old, part.where("op = 'update'"), ids, values),
                                 part.where("op = 'insert'").drop("op"), ids)
        rounded = [F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in new.dtypes]
        assert applied.select(rounded).exceptAll(new.select(rounded)).isEmpty()
        assert new.select(rounded).exceptAll(applied.select(rounded)).isEmpty()


def test_changed_keys_with_repeated_rows(spark):
    schema = "k long, v double"
    before = spark.createDataFrame([(1, 1.0), (1, 1.0), (2, 1.0), (2, None), (3, None), (4, 0.3)], schema)
    after = spark.createDataFrame([(1, 1.0), (2, 1.0), (2, 1.0), (3, 0.0), (4, 0.1 + 0.2), (5, None)], schema)
    assert rows_of(change_feed.changed_keys(before, after, ["k"])) == [("insert", 5, None), ("update", 2, 1.0), ("update", 3, 0.0)]


def test_clicks_at_the_same_time_and_bursts_over_midnight(spark):
    clicks = spark.createDataFrame([
        ("b", at(1, 23, 59, 30), None, 1, 0, 7), ("a", at(1, 23, 59, 30), None, 1, 0, 7), ("a", at(1, 23, 59, 30), None, 1, 0, 7),
        ("c", at(2, 0, 0, 30), None, 2, 5, 7), ("d", at(2, 0, 1, 31), None, 2, 5, 7)], schemas.CLICK_LOG)
    assert rows_of(click_times.find_bursts(clicks)) == [(7, at(1, 23, 59, 30), at(2, 0, 0, 30), 3, 2)]
    convs = spark.createDataFrame([("t", 1, 0, 7, 1.0, at(3, 0), at(3, 1)), ("u", 1, 0, 7, 1.0, at(1, 23), at(3, 1))],
                                  schemas.CONVERSIONS)
    assert [tuple(r)[6:] for r in click_times.match_clicks(convs, clicks).orderBy("transaction_id").collect()] == [
        ("a", at(1, 23, 59, 30), 86430), (None, None, None)]


def test_names_one_error_apart(spark):
    def offer(i, smart, name, geo="DE", status="active"):
        return i, smart, status, geo, name, 1.0, 1.0

    offers = spark.createDataFrame([
        offer(1, True, "com.app"), offer(2, False, "com.ap"), offer(3, False, " COM.apq\n"), offer(4, False, "com.äpp"),
        offer(5, False, "com.appp"), offer(6, False, "com.pap"), offer(7, False, "com.ap", geo="FR"),
        offer(8, False, "com.ap", status="paused"), offer(9, False, "com.app1"), offer(10, False, "Com.app"),
        offer(11, False, "com.apx")], schemas.OFFERS)
    held = spark.createDataFrame([(11, 1, None, None)], schemas.MEMBERSHIPS)
    found = packages.misspelt(offers, held).collect()
    assert sorted((r.offer_id, r.smart_offer_id, r.digits_only) for r in found) == [
        (2, 1, False), (3, 1, False), (4, 1, False), (5, 1, False), (9, 1, True)]


def test_misspelt_packages_equal_comparing_all(spark, odd):
    names = [r.n for r in spark.read.parquet(f"{odd}/offers.parquet").select(
        packages.compared_name("package_name").alias("n")).dropna().distinct().collect()][:300]

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    table = spark.createDataFrame([("DE", n) for n in names], "geo string, name string")
    found = {(r.name, r.other) for r in packages.one_error_apart(table, table).collect()}
    assert found == {(a, b) for a in names for b in names if near(a, b)} and found


def test_prices_are_traced_through_nested_offers(spark, odd):
    offers = spark.createDataFrame([(1, True, "active", None, None, 9.0, 0.0), (2, True, "active", None, None, 5.0, 0.0),
                                    (3, False, "active", None, None, 4.0, 0.0), (4, True, "active", None, None, 7.0, 0.0)],
                                   schemas.OFFERS)
    edges = spark.createDataFrame([(3, 1, None, None), (2, 1, None, None), (1, 2, None, None), (99, 2, None, None)],
                                  schemas.MEMBERSHIPS)
    found = {(r.smart_offer_id, r.source_offer_id): (r.source_is_smart, r.share, r.amount)
             for r in price_sources.trace_prices(offers, edges, steps=3).collect()}
    # 1 is half offer 3 and half smart offer 2, whose only member is 1 again.
    assert found == {(1, 3): (False, 0.75, 3.0), (1, 2): (True, 0.25, 1.25), (2, 3): (False, 0.5, 2.0), (2, 1): (True, 0.5, 4.5),
                     (4, 4): (True, 1.0, 7.0)}


def test_traced_amounts_add_up_to_prices(spark, odd):
    from offerlake.plans.pricing import payout_after_cycles

    prices = {r.smart_offer_id: r.revenue or 0.0 for r in payout_after_cycles(spark, odd).collect()}
    sums = price_sources.price_sources(spark, odd).groupBy("smart_offer_id").agg(F.sum("share").alias("s"), F.sum("amount").alias("a"))
    found = {r.smart_offer_id: (r.s, r.a) for r in sums.collect()}
    assert found.keys() == prices.keys()
    assert all(s == pytest.approx(1) and a == pytest.approx(prices[k]) for k, (s, a) in found.items())


def test_markets_tell_nulls_from_subtotals(spark):
    offers = spark.createDataFrame([(1, False, "active", None, "app", 1.0, 1.0)], schemas.OFFERS)
    clicks = spark.createDataFrame([(1, 0, 7, 10, at(1, 0)), (2, 0, 7, 0, at(1, 0))], schemas.CLICK_COUNTS)
    convs = spark.createDataFrame([], schemas.CONVERSIONS)
    found = rows_of(markets.market_earnings(offers, clicks, convs).select("level", "geo", "package_name", "publisher_id", "clicks", "weight"))
    assert found == sorted([
        ("total", None, None, None, 10, 0.0), ("geo", None, None, None, 10, 0.0), ("package", None, "app", None, 10, 0.0),
        ("package", None, None, None, 0, None), ("publisher", None, None, 7, 10, 0.0), ("detail", None, "app", 7, 10, 0.0),
        ("detail", None, None, 7, 0, None)], key=str)
    assert markets.market_earnings(offers, clicks.limit(0), convs).count() == 0


def test_bursts_put_minutes_in_order_not_clicks(spark):
    """A publisher's clicks of one minute are one row by the time that they are ordered."""
    rng = random.Random(5)
    times = sorted(rng.choice((0, 1, 20, 59, 60, 61, 200)) + 300 * (n // 40) * (n % 2) for n in range(400))
    rows = [(str(n), at(1, 0) + dt.timedelta(seconds=t), None, n % 5, 0, n % 3) for n, t in enumerate(times)]
    clicks = spark.createDataFrame(rows, schemas.CLICK_LOG)
    for gap in (0, 1, 60):
        want = []
        for publisher in range(3):
            runs = []
            for _, when, _, offer, _, _ in (r for r in rows if r[5] == publisher):
                if runs and (when - runs[-1][-1][0]).total_seconds() <= gap:
                    runs[-1].append((when, offer))
                else:
                    runs.append([(when, offer)])
            want += [(publisher, r[0][0], r[-1][0], len(r), len({o for _, o in r})) for r in runs if len(r) > 1]
        assert rows_of(click_times.find_bursts(clicks, gap)) == sorted(want, key=str)
    plan = click_times.find_bursts(clicks)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.split("Window [")[-1].splitlines()[1].strip(" +-:").startswith("Aggregate [publisher_id")


def test_bursts_are_the_same_for_busy_publishers(spark):
    rng = random.Random(11)
    rows = [(str(n % 250), at(1, 0) + dt.timedelta(seconds=rng.randrange(9000)), dt.date(2024, 1, 1 + n % 2),
             rng.choice((1, 2, 3, None)), 0, rng.choice((7, 7, 7, 8))) for n in range(300)]
    clicks = spark.createDataFrame(
        rows + rows[:50] + [("x", None, None, 1, 0, 7), ("y", at(1, 0), None, 1, 0, None), ("z", at(1, 0), None, 1, 0, None)],
        schemas.CLICK_LOG)
    runs = {7: [], 8: []}
    for _, when, _, offer, _, publisher in sorted(set(rows), key=lambda r: r[1]):
        if not runs[publisher] or (when - runs[publisher][-1][-1][0]).total_seconds() > 60:
            runs[publisher].append([])
        runs[publisher][-1].append((when, offer))
    want = sorted(((p, r[0][0], r[-1][0], len(r), len({o for _, o in r})) for p in runs for r in runs[p] if len(r) > 1), key=str)
    for busy_rows in (0, 150, 10**6):  # every publisher, one and none is busy
        assert rows_of(click_times.find_bursts(clicks, busy_rows=busy_rows)) == want
    found = click_times.find_bursts(clicks)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count(" Exchange hashpartitioning") == 1  # clicks move once
