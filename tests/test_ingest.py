"""Ingestion keeps every input row exactly once (accepted or quarantined),
never loads a file twice across reruns, and snapshots quarantine bad keys."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from offerlake import schemas
from offerlake.sources import ingest
from offerlake.sources.snapshots import write_snapshot

T0 = dt.datetime(2024, 1, 5, 10, 0)


def _click_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.CLICK_COUNTS)


def test_click_counts_reruns_and_quarantine(spark):
    scratch = tempfile.mkdtemp(prefix="ingest-test-")
    source = f"{scratch}/incoming"
    # Made-up click-count rows for the test: a repeat, a late zero row, and four broken rows.
    good = [(1, 0, 7, 5, T0), (1, 0, 7, 5, T0), (2, 3, 8, 0, T0 - dt.timedelta(days=9))]
    bad = [(0, 0, 7, 5, T0), (4, -1, 7, 5, T0), (5, 0, 7, -2, T0), (None, 0, 7, 1, T0)]
    _click_rows(spark, good[:2]).coalesce(1).write.parquet(f"{source}/a")
    _click_rows(spark, good[2:] + bad).coalesce(1).write.parquet(f"{source}/b")
    store, ck = f"{scratch}/store", f"{scratch}/checkpoint"
    glob_source = f"{source}/*"

    ingest.ingest_click_count_files(spark, glob_source, store, ck, max_files_per_trigger=1).awaitTermination()
    accepted = ingest.read_store(spark, store, ingest.CLICK_COUNT_COLUMNS)
    rejected = ingest.read_quarantine(spark, store, schemas.CLICK_COUNTS)
    assert sorted(tuple(r) for r in accepted.collect()) == sorted(good)
    reasons = {r.reason for r in rejected.collect()}
    assert reasons == {"zero offer or publisher id", "negative id", "negative clicks", "null column"}
    assert accepted.count() + rejected.count() == len(good) + len(bad)

    # A rerun over the same files loads nothing new; a new file is loaded once.
    ingest.ingest_click_count_files(spark, glob_source, store, ck).awaitTermination()
    assert ingest.read_store(spark, store, ingest.CLICK_COUNT_COLUMNS).count() == len(good)
    _click_rows(spark, [(9, 0, 7, 1, T0)]).coalesce(1).write.parquet(f"{source}/c")
    ingest.ingest_click_count_files(spark, glob_source, store, ck).awaitTermination()
    assert ingest.read_store(spark, store, ingest.CLICK_COUNT_COLUMNS).count() == len(good) + 1
    days = {r.day for r in spark.read.parquet(f"{store}/accepted").select("day").distinct().collect()}
    assert days == {dt.date(2024, 1, 5), dt.date(2023, 12, 27)}


def test_click_log_ids_are_canonical(spark):
    scratch = tempfile.mkdtemp(prefix="ingest-test-")
    # Made-up click ids for the test, some deliberately malformed.
    rows = [("ABCDEF01-2345-6789-ABCD-EF0123456789", T0, T0.date(), 1, 2, 3),
            ("abcdef0123456789abcdef0123456789", T0, T0.date(), 1, 2, 3),
            ("not-a-uuid", T0, T0.date(), 1, 2, 3),
            ("", T0, T0.date(), 1, 2, 3),
            ("abcdef01-2345-6789-abcd-ef0123456789\n", T0, T0.date(), 1, 2, 3)]
    spark.createDataFrame(rows, schemas.CLICK_LOG).write.parquet(f"{scratch}/in")
    ingest.ingest_click_log_files(spark, f"{scratch}/in", f"{scratch}/store",
                                  f"{scratch}/ck").awaitTermination()
    ids = sorted(r.id for r in ingest.read_store(spark, f"{scratch}/store", ["id"]).collect())
    assert ids == ["abcdef01-2345-6789-abcd-ef0123456789", "abcdef01-2345-6789-abcd-ef0123456789"]
    assert ingest.read_quarantine(spark, f"{scratch}/store", schemas.CLICK_LOG).count() == 3


def test_postbacks_parse_kinds(spark):
    scratch = tempfile.mkdtemp(prefix="ingest-test-")
    # Made-up postback bodies for the test: one good, one with wrong kinds, two broken.
    rows = [(1, '{"uuid":"u1","transaction_id":"FK_x","offer_id":5,"affiliate_id":6,"sum":"1.50"}', "", T0),
            (2, '{"uuid":7,"transaction_id":"t","offer_id":"5","affiliate_id":6.5,"sum":2}', "", T0),
            (3, '{"uuid":"u3","transaction_id":"t3"', "", T0),
            (4, '[1,2]', "", T0)]
    spark.createDataFrame(rows, schemas.POSTBACKS).write.parquet(f"{scratch}/in")
    ingest.ingest_postback_files(spark, f"{scratch}/in", f"{scratch}/store",
                                 f"{scratch}/ck").awaitTermination()
    from offerlake.sources.postbacks import PARSED_COLUMNS
    got = {r.id: r for r in ingest.read_store(spark, f"{scratch}/store", PARSED_COLUMNS).collect()}
    assert set(got) == {1, 2}
    assert (got[1].uuid, got[1].offer_id, got[1].affiliate_id, got[1].amount, got[1].synthetic) == \
        ("u1", 5, 6, 1.5, True)
    assert (got[2].uuid, got[2].offer_id, got[2].affiliate_id, got[2].amount, got[2].synthetic) == \
        (None, None, None, 2.0, False)
    quarantined = spark.read.parquet(f"{scratch}/store/quarantine").select("id").collect()
    assert sorted(r.id for r in quarantined) == [3, 4]


def test_offer_snapshot_quarantines_repeated_ids_and_reruns_replace(spark):
    scratch = tempfile.mkdtemp(prefix="snapshot-test-")
    # Made-up offers for the test: a repeated id, a NULL id and untrimmed statuses.
    rows = [(1, True, "active ", "US", "a", 1.0, 1.0, "x"), (2, False, "Active", None, "b", None, 2.0, "y"),
            (2, False, "paused", "DE", "b", 3.0, 2.0, "z"), (None, False, "active", "FR", "c", 1.0, 1.0, "w")]
    src = spark.createDataFrame(rows, "id long, is_smart boolean, status string, geo string, "
                                      "package_name string, revenue double, default_payout double, extra string")
    day = dt.date(2024, 1, 30)
    snap, quar = write_snapshot(src, "offers", scratch, day)
    snap2, _ = write_snapshot(src, "offers", scratch, day)
    assert snap == snap2
    kept = spark.read.parquet(snap).collect()
    assert [(r.id, r.status, r.extra) for r in kept] == [(1, "active ", "x")]
    reasons = sorted(((r.id, r.reason) for r in spark.read.parquet(quar).collect()), key=str)
    assert reasons == [(2, "repeated key"), (2, "repeated key"), (None, "null key")]


def test_snapshot_and_quarantine_come_from_one_pass(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    links = [(1, 7, True, 0.5), (1, 7, True, 0.5), (1, 8, None, None), (None, 8, True, 0.5)]
    source = spark.createDataFrame(links, schemas.PUBLISHER_LINKS)
    snap, quar = write_snapshot(source.mapInArrow(counted, source.schema), "publisher_links", tempfile.mkdtemp(prefix="snapshot-test-"))
    assert [tuple(r) for r in spark.read.parquet(snap).collect()] == [(1, 8, None, None)]
    assert spark.read.parquet(quar).count() == 3
    assert read.value <= 2 * len(links)  # once to count the keys, once to take the rows


def test_replayed_ingest_batch_loads_once(spark, data_root):
    """A crash after a batch's writes but before its commit replays the batch."""
    import os

    base = f"{data_root}/sf0.01"
    scratch = tempfile.mkdtemp(prefix="ingest-replay-")
    store, ck = f"{scratch}/store", f"{scratch}/ck"
    ingest.ingest_conversion_files(spark, f"{base}/conversions.parquet", store, ck).awaitTermination()
    for name in ("0", ".0.crc"):
        os.remove(f"{ck}/commits/{name}")
    ingest.ingest_conversion_files(spark, f"{base}/conversions.parquet", store, ck).awaitTermination()
    source = spark.read.parquet(f"{base}/conversions.parquet")
    accepted = ingest.read_store(spark, store, ingest.CONVERSION_COLUMNS)
    rejected = ingest.read_quarantine(spark, store, schemas.CONVERSIONS)
    assert accepted.count() + rejected.count() == source.count()
    assert accepted.exceptAll(source.select(*ingest.CONVERSION_COLUMNS)).count() == 0


def test_bodies_and_amounts_read_strictly(spark):
    from offerlake.sources.postbacks import parse_postbacks

    # Made-up bodies: text after the object, and amounts that are no decimal numbers.
    bodies = {'{"a":1} junk': None, '{"a":1}{"b":2}': None, '{"a":1},2': None, '{"sum":"NaN"}': "null",
              '{"sum":"1.5d"}': "null", '{"sum":"0x1p3"}': "null", '{"sum":"-2.5"}': -2.5}
    rows = [(i, b, "", T0) for i, b in enumerate(bodies)]
    got = parse_postbacks(spark.createDataFrame(rows, schemas.POSTBACKS)).orderBy("id").collect()
    assert [(r.amount if r.amount is not None else "null") if r.is_object else None for r in got] == list(bodies.values())


def test_latest_day_of_a_store_comes_from_its_folders(spark):
    folder = tempfile.mkdtemp(prefix="ingest-test-")
    # Made-up clicks: the one on the latest day has no usable id.
    for name, ids in (("mixed", ("a" * 32, "b" * 32, "none")), ("empty", ("", "none", "none"))):
        rows = [(id_, T0, dt.date(2024, 1, 5 + i), 1, 0, 7) for i, id_ in enumerate(ids)]
        spark.createDataFrame(rows, schemas.CLICK_LOG).write.parquet(f"{folder}/{name}")
        ingest.ingest_click_log_files(spark, f"{folder}/{name}", f"{folder}/{name}-store", f"{folder}/{name}-ck").awaitTermination()
    assert ingest.latest_day(spark, f"{folder}/mixed-store", "click_date") == dt.date(2024, 1, 6)
    assert ingest.latest_day(spark, f"{folder}/empty-store", "click_date") is None


def test_load_in_which_every_row_is_rejected(spark):
    from offerlake.plans.ingestion import ingest_click_counts

    folder = tempfile.mkdtemp(prefix="ingest-test-")
    spark.createDataFrame([(-1, 0, 1, 5, T0)], schemas.CLICK_COUNTS).write.parquet(f"{folder}/click_counts.parquet")
    assert ingest_click_counts(spark, folder).collect() == []
