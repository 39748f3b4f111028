"""Column rules on hand-picked edge values."""

import datetime as dt

from pyspark.sql import functions as F

from offerlake.functions import canonical_click_id, category, is_usable_click_id, local_day, weight


def test_click_ids(spark):
    cases = [
        ("abcdef01-2345-6789-abcd-ef0123456789", True, "abcdef01-2345-6789-abcd-ef0123456789"),
        ("ABCDEF01-2345-6789-ABCD-EF0123456789", True, "abcdef01-2345-6789-abcd-ef0123456789"),
        ("abcdef0123456789abcdef0123456789", True, "abcdef01-2345-6789-abcd-ef0123456789"),
        ("abcdef012-345-6789-abcd-ef0123456789", False, None),
        (" abcdef01-2345-6789-abcd-ef0123456789", False, None),
        ("abcdef01-2345-6789-abcd-ef0123456789\n", False, None),
        ("abcdef0123456789abcdef012345678g", False, None),
        ("", False, None), ("null", False, None), ("{click_id}", False, None), (None, False, None),
    ]
    df = spark.createDataFrame([(c,) for c, _, _ in cases], "id string")
    rows = df.select(is_usable_click_id("id").alias("ok"),
                     F.when(is_usable_click_id("id"), canonical_click_id("id")).alias("c")).collect()
    assert [(r.ok, r.c) for r in rows] == [(ok, c) for _, ok, c in cases]


def test_local_day_turns_at_21_utc(spark):
    times = [dt.datetime(2024, 1, 29, 20, 59, 59), dt.datetime(2024, 1, 29, 21, 0, 0),
             dt.datetime(2024, 1, 30, 20, 59, 59)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp")
    got = [r.d for r in df.select(local_day("ts").alias("d")).collect()]
    assert got == [dt.date(2024, 1, 29), dt.date(2024, 1, 30), dt.date(2024, 1, 30)]


def test_weight_and_category(spark):
    cases = [(0, 0, 0.0, None, "new"), (10000, 0, 0.0, 0.0, "new"), (10001, 0, 0.0, 0.0, "wait"),
             (20000, 1, 5.0, 25.0, "good"), (5, 2, -1.0, -20000.0, "good")]
    df = spark.createDataFrame([(c, v, r) for c, v, r, _, _ in cases],
                               "clicks long, convs long, revenue double")
    got = [(r.w, r.c) for r in df.select(weight().alias("w"), category().alias("c")).collect()]
    assert got == [(w, c) for _, _, _, w, c in cases]
