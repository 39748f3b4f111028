"""Streaming results equal the batch results whatever the micro-batch split,
across a stop and restart, and when conversions arrive before their clicks."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from offerlake import schemas
from offerlake.plans import ranking, synthetic
from offerlake.session import new_run_dir
from offerlake.sources.tables import read_table
from offerlake.streaming import jobs as J
from tests.compare import assert_same_rows, duck


@pytest.fixture(scope="module")
def split_facts(spark, data_root):
    """sf0.01 fact tables split into several files each, in a scratch folder."""
    base = f"{data_root}/sf0.01"
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    for name, parts in [("click_counts", 4), ("conversions", 3)]:
        df = read_table(spark, base, name)
        for i in range(parts):
            (df.where(f"abs(hash(offer_id, publisher_id, smart_offer_id)) % {parts} = {i}")
             .coalesce(1).write.parquet(f"{scratch}/all/{name}/part{i}"))
    return base, scratch


def _stage(scratch: str, run: str, files: dict[str, list[int]]) -> str:
    """Copy chosen parts into a folder that a stream watches."""
    import shutil

    for name, parts in files.items():
        for i in parts:
            src = f"{scratch}/all/{name}/part{i}"
            dst = f"{scratch}/{run}/{name}/part{i}"
            shutil.copytree(src, dst, dirs_exist_ok=True)
    return f"{scratch}/{run}"


def _sources(folder: str):
    return f"{folder}/click_counts/*", f"{folder}/conversions/*"


def test_offer_totals_across_restart(spark, split_facts):
    base, scratch = split_facts
    folder = _stage(scratch, "totals", {"click_counts": [0, 1], "conversions": [0]})
    out = f"{scratch}/totals-out"
    # Compacting every two batches exercises reads from a base plus later batches.
    J.start_offer_totals(spark, *_sources(folder), out, max_files_per_trigger=1,
                         compact_every=2).awaitTermination()
    _stage(scratch, "totals", {"click_counts": [2, 3], "conversions": [1, 2]})
    J.start_offer_totals(spark, *_sources(folder), out, max_files_per_trigger=1,
                         compact_every=2).awaitTermination()
    ref = duck(base).execute(J.STREAM_OFFER_TOTALS_SQL).fetchall()
    assert_same_rows(J.offer_totals_table(spark, out).collect(), ref)

    # Compacting the last batch twice, as a replay would, changes nothing.
    from offerlake.streaming import totals as TOT

    last = spark.read.parquet(f"{out}/totals").selectExpr("max(batch_id)").first()[0]
    TOT.compact_log(spark, f"{out}/totals", J.OFFER_KEYS, upto=last)
    TOT.compact_log(spark, f"{out}/totals", J.OFFER_KEYS, upto=last)
    assert_same_rows(J.offer_totals_table(spark, out).collect(), ref)


def test_ranking_with_conversions_before_clicks(spark, split_facts):
    base, scratch = split_facts
    folder = _stage(scratch, "rank", {"conversions": [0, 1, 2], "click_counts": [0]})
    out = f"{scratch}/rank-out"
    memberships = read_table(spark, base, "memberships")
    J.start_offer_ranking(spark, *_sources(folder), memberships, out,
                          max_files_per_trigger=1).awaitTermination()
    _stage(scratch, "rank", {"click_counts": [1, 2, 3]})
    J.start_offer_ranking(spark, *_sources(folder), memberships, out,
                          max_files_per_trigger=2).awaitTermination()
    ref = duck(base).execute(ranking.OFFER_RANKING_SQL).fetchall()
    assert_same_rows(J.offer_ranking_table(spark, out, memberships).collect(), ref)
    ref_members = duck(base).execute(ranking.MEMBERSHIPS_RANKED_SQL).fetchall()
    assert_same_rows(J.ranked_memberships_table(spark, out).collect(), ref_members)


def test_pair_stats_any_split(spark, split_facts):
    base, scratch = split_facts
    folder = _stage(scratch, "pairs", {"click_counts": [0, 1, 2, 3], "conversions": [0, 1, 2]})
    out = f"{scratch}/pairs-out"
    J.start_pair_totals(spark, *_sources(folder), out, max_files_per_trigger=1).awaitTermination()
    ref = duck(base).execute(synthetic.SMART_PUBLISHER_STATS_SQL).fetchall()
    assert_same_rows(J.pair_stats_table(spark, out).collect(), ref)


def test_hourly_clicks_late_files(spark, split_facts):
    base, scratch = split_facts
    folder = _stage(scratch, "hourly", {"click_counts": [3]})
    out = f"{scratch}/hourly-out"
    J.start_hourly_clicks(spark, f"{folder}/click_counts/*", out).awaitTermination()
    _stage(scratch, "hourly", {"click_counts": [0, 1, 2]})
    J.start_hourly_clicks(spark, f"{folder}/click_counts/*", out,
                          max_files_per_trigger=1, compact_every=2).awaitTermination()
    got = spark.read.parquet(f"{out}/hourly").select("stat_hour", "smart_offer_id", "clicks",
                                                     "publishers")
    assert_same_rows(got.collect(), duck(base).execute(J.STREAM_HOURLY_CLICKS_SQL).fetchall())
    # Several tasks share the rows of one day in one batch.
    one_day = (spark.read.parquet(f"{out}/totals").where("batch_id = 0")
               .select("day_key", F.input_file_name().alias("file")).distinct().groupBy("day_key").count())
    assert one_day.selectExpr("max(count)").first()[0] > 1


def test_refresh_cycles_across_restart(spark, split_facts):
    from offerlake.plans import assignment, cycle, pricing

    base, scratch = split_facts
    folder = _stage(scratch, "refresh", {"click_counts": [0], "conversions": [0]})
    store = cycle.seed_refresh_store(spark, base, f"{scratch}/refresh-store")
    cycle.start_refresh(store, *_sources(folder), available_now=True,
                        max_files_per_trigger=1).awaitTermination()
    _stage(scratch, "refresh", {"click_counts": [1, 2, 3], "conversions": [1, 2]})
    cycle.start_refresh(store, *_sources(folder), available_now=True,
                        max_files_per_trigger=2, compact_threshold=2).awaitTermination()
    batches = store.current_version()
    assert batches >= 3
    assert any("part=merged-" in p for p in store.locations()["click_counts"])
    assert_same_rows(store.read("click_counts").collect(), read_table(spark, base, "click_counts").collect())

    totals = store.read("fact_totals", schema=cycle.FACT_TOTALS)
    assert_same_rows(totals.collect(), duck(base).execute(J.STREAM_OFFER_TOTALS_SQL).fetchall())
    ref = cycle.full_cycle(spark, base).select("offer_id", "smart_offer_id", "weight", "category").collect()
    assert_same_rows(store.read("memberships").collect(), ref)

    offers = read_table(spark, base, "offers")
    assigned = assignment.assign_memberships(offers, read_table(spark, base, "memberships"))
    expected = pricing.iterate_prices(offers, assigned, steps=batches).where("members > 0")
    published = (store.read("offers").select(F.col("id").alias("smart_offer_id"), "revenue",
                                             "default_payout")
                 .join(expected.select("smart_offer_id"), "smart_offer_id", "left_semi"))
    assert_same_rows(published.collect(),
                     expected.select("smart_offer_id", "revenue", "default_payout").collect())

    # Records the refresh added: unique, and none repeats one stored before.
    seed = read_table(spark, base, "postbacks")
    added = store.read("postbacks").join(seed.select("id"), "id", "left_anti")
    tx = F.get_json_object("data", "$.transaction_id").alias("t")
    added_tx = [r.t for r in added.select(tx).collect()]
    seed_tx = {r.t for r in seed.select(tx).collect()}
    assert added_tx and len(added_tx) == len(set(added_tx))
    assert all(t.startswith("FK_") for t in added_tx) and not (set(added_tx) & seed_tx)


def test_streamed_synthetic_conversions_match_batch(spark, data_root):
    import json
    import re

    base = f"{data_root}/sf0.01"
    streamed = J.stream_synthetic_conversions(spark, base).collect()
    batch = synthetic.synthetic_conversions(spark, base).collect()
    drop_uuid = [(r.transaction_id, r.offer_id, r.affiliate_id) for r in batch]
    assert_same_rows([(r.transaction_id, r.offer_id, r.affiliate_id) for r in streamed], drop_uuid)
    v4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(v4.match(r.uuid) for r in streamed)
    assert len({r.uuid for r in streamed}) == len(streamed)
    for r in streamed:
        body = json.loads(r.data)
        assert list(body) == ["uuid", "transaction_id", "offer_id", "affiliate_id"]
        assert (body["uuid"], body["transaction_id"], body["offer_id"], body["affiliate_id"]) == \
            (r.uuid, r.transaction_id, r.offer_id, r.affiliate_id)
        assert r.raw == r.data and " " not in r.data


def test_refresh_replayed_batch_counts_once(spark, split_facts):
    """A crash after a batch's writes but before its commit replays the batch."""
    import os

    from offerlake.plans import cycle

    base, scratch = split_facts
    folder = _stage(scratch, "replay", {"click_counts": [0, 1, 2, 3], "conversions": [0, 1, 2]})
    store = cycle.seed_refresh_store(spark, base, f"{scratch}/replay-store")
    cycle.start_refresh(store, *_sources(folder), available_now=True).awaitTermination()
    first = store.locations(1)
    for name in ("0", ".0.crc"):
        os.remove(f"{store.root}/_refresh_checkpoint/commits/{name}")
    cycle.start_refresh(store, *_sources(folder), available_now=True).awaitTermination()

    assert store.current_version() == 1
    assert store.locations(1)["click_counts"] == first["click_counts"]
    totals = store.read("fact_totals", schema=cycle.FACT_TOTALS)
    assert_same_rows(totals.collect(), duck(base).execute(J.STREAM_OFFER_TOTALS_SQL).fetchall())
    assert store.read("click_counts").count() == read_table(spark, base, "click_counts").count()
    tx = store.read("postbacks").select(F.get_json_object("data", "$.transaction_id").alias("t"))
    added = tx.where(F.col("t").startswith("FK_")).join(
        read_table(spark, base, "postbacks").select(
            F.get_json_object("data", "$.transaction_id").alias("t")), "t", "left_anti")
    assert added.count() == added.distinct().count() > 0


def test_offer_totals_replayed_batch_counts_once(spark, split_facts):
    import os

    base, scratch = split_facts
    folder = _stage(scratch, "replay-totals", {"click_counts": [0, 1, 2, 3], "conversions": [0, 1, 2]})
    out = f"{scratch}/replay-totals-out"
    J.start_offer_totals(spark, *_sources(folder), out, max_files_per_trigger=2).awaitTermination()
    last = max(int(n) for n in os.listdir(f"{out}/checkpoint/commits") if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(f"{out}/checkpoint/commits/{name}")
    J.start_offer_totals(spark, *_sources(folder), out, max_files_per_trigger=2).awaitTermination()
    ref = duck(base).execute(J.STREAM_OFFER_TOTALS_SQL).fetchall()
    assert_same_rows(J.offer_totals_table(spark, out).collect(), ref)


def test_due_pair_waits_for_a_click(spark):
    hour, folder = dt.datetime(2024, 1, 30, 12), new_run_dir(spark, "waiting")

    def add(name, *rows):
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")

    def emitted():
        J.start_synthetic_conversions(spark, f"{folder}/click_counts", f"{folder}/conversions", f"{folder}/click_log",
                                      f"{folder}/out", as_of="2024-01-30").awaitTermination()
        return [(r.offer_id, r.affiliate_id) for r in spark.read.parquet(f"{folder}/out/postbacks").collect()]

    add("click_counts", (2, 1, 7, 20_000, hour))
    add("conversions")
    add("click_log")
    assert emitted() == []
    # The click comes with traffic of another pair only.
    add("click_log", ("0b8f7a52-5d7c-4c3e-9a53-0d2f6c1b7e11", hour, hour.date(), 2, 1, 7))
    add("click_counts", (2, 1, 8, 1, hour))
    assert emitted() == [(1, 7)]
    add("click_counts", (2, 1, 8, 1, hour))
    assert emitted() == [(1, 7)]
