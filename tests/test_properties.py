"""Properties: reruns change nothing, keyed updates match a brute-force
version on generated tables, and repartitioning changes no result."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from offerlake.operators.changes import insert_missing, update_by_key
from offerlake.plans import assignment, ranking, synthetic
from offerlake.sources.store import open_run_store
from offerlake.sources.tables import read_table
from tests.compare import assert_same_rows

keys = st.integers(min_value=1, max_value=6)
values = st.one_of(st.none(), st.floats(min_value=-5, max_value=5, allow_nan=False))
target_rows = st.lists(st.tuples(keys, keys, values, st.sampled_from(["a", "b", None])),
                       max_size=12)
update_rows = st.dictionaries(keys, st.tuples(values, st.sampled_from(["x", None])), max_size=5)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=target_rows, updates=update_rows)
def test_update_by_key_matches_brute_force(spark, target, updates):
    t = spark.createDataFrame(target, "offer_id long, other long, weight double, category string")
    u = spark.createDataFrame([(k, w, c) for k, (w, c) in updates.items()],
                              "offer_id long, weight double, category string")
    got = update_by_key(t, u, ["offer_id"], ["weight", "category"]).collect()
    expected = [(k, o, *updates[k]) if k in updates else (k, o, w, c) for k, o, w, c in target]
    assert_same_rows(got, expected)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=st.lists(st.tuples(keys, keys), max_size=10, unique=True),
       rows=st.lists(st.tuples(keys, keys), max_size=10))
def test_insert_missing_matches_brute_force(spark, target, rows):
    t = spark.createDataFrame([(a, b, 1.0) for a, b in target], "offer_id long, publisher_id long, payout double")
    r = spark.createDataFrame(rows, "offer_id long, publisher_id long")
    got = insert_missing(t, r, ["offer_id", "publisher_id"]).collect()
    new = [(a, b, None) for a, b in rows if (a, b) not in set(target)]
    assert_same_rows(got, [(a, b, 1.0) for a, b in target] + new)


def test_second_runs_add_nothing(spark, small):
    store = open_run_store(spark, small, "reruns")
    assert assignment.run_assignment(store).count() > 0
    assert assignment.run_assignment(store).count() == 0
    assert assignment.run_system_links(store).count() == 0
    day = dt.date(2024, 1, 30)
    assert synthetic.run_fake(store, day).count() > 0
    assert synthetic.run_fake(store, day).count() == 0
    ranking.run_ranking(store)
    once = store.read("memberships").collect()
    ranking.run_ranking(store)
    assert_same_rows(store.read("memberships").collect(), once)


def test_repartitioning_changes_no_result(spark, small):
    m, c, v = (read_table(spark, small, n) for n in ["memberships", "click_counts", "conversions"])
    plain = ranking.rank_offers(m, c, v).collect()
    shuffled = ranking.rank_offers(m.repartition(7), c.repartition(13, "publisher_id"),
                                   v.repartition(3)).collect()
    assert_same_rows(shuffled, plain)


def test_tail_compaction_keeps_rows(spark, small):
    from offerlake.sources.store import append, compact_tail

    store = open_run_store(spark, small, "compaction")
    tables = store.locations(0)
    seed = store.read("conversions", 0)
    for i in range(3):
        part = store.write_part("conversions", seed.where(f"offer_id % 3 = {i}"), part_id=f"b{i}")
        tables = append(tables, "conversions", part)
    assert compact_tail(store, tables, "conversions", threshold=4) == tables
    merged = compact_tail(store, tables, "conversions", threshold=3, part_id="x")
    assert len(merged["conversions"]) == 2 and "part=merged-x" in merged["conversions"][1]
    store.publish(1, merged)
    expected = seed.unionByName(seed.where("offer_id % 3 in (0, 1, 2)"))
    assert_same_rows(store.read("conversions", 1).collect(), expected.collect())


def test_expired_parts_are_only_replaced_ones(spark, small):
    store = open_run_store(spark, small, "expiry")
    ranking.run_ranking(store)
    first = store.locations()["memberships"]
    ranking.run_ranking(store)
    expired = {r.location for r in store.expired_parts(keep_versions=1).collect()}
    assert set(first) <= expired
    current = {p for parts in store.locations().values() for p in parts}
    assert not (expired & current)
    assert all(p.startswith(store.root) for p in expired)
