"""Declared schemas of the tracker's tables.

Every read declares its types instead of inferring them, so a source that
drifts fails loudly at load time rather than producing wrong sums later.
"""

from pyspark.sql import types as T

OFFERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("is_smart", T.BooleanType()),
    T.StructField("status", T.StringType()),
    T.StructField("geo", T.StringType()),
    T.StructField("package_name", T.StringType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("default_payout", T.DoubleType()),
])

MEMBERSHIPS = T.StructType([
    T.StructField("offer_id", T.LongType()),
    T.StructField("smart_offer_id", T.LongType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("category", T.StringType()),
])

PUBLISHER_LINKS = T.StructType([
    T.StructField("offer_id", T.LongType()),
    T.StructField("publisher_id", T.LongType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("payout", T.DoubleType()),
])

CLICK_COUNTS = T.StructType([
    T.StructField("offer_id", T.LongType()),
    T.StructField("smart_offer_id", T.LongType()),
    T.StructField("publisher_id", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("stat_hour", T.TimestampType()),
])

CONVERSIONS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("offer_id", T.LongType()),
    T.StructField("smart_offer_id", T.LongType()),
    T.StructField("publisher_id", T.LongType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

CLICK_LOG = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("click_time", T.TimestampType()),
    T.StructField("click_date", T.DateType()),
    T.StructField("offer_id", T.LongType()),
    T.StructField("smart_offer_id", T.LongType()),
    T.StructField("publisher_id", T.LongType()),
])

POSTBACKS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("data", T.StringType()),
    T.StructField("raw", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

# The click counts with the time at which each row was loaded.
CLICK_ARRIVALS = T.StructType(CLICK_COUNTS.fields + [T.StructField("loaded_at", T.TimestampType())])

REFRESH_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("read_at", T.TimestampType()),
    T.StructField("published_at", T.TimestampType()),
])

# Postbacks as a store keeps them: synthetic ones also name their pair and day.
STORED_POSTBACKS = T.StructType(POSTBACKS.fields + [
    T.StructField("offer_id", T.LongType()),
    T.StructField("affiliate_id", T.LongType()),
    T.StructField("as_of", T.DateType()),
])

# Parsed postback body, as written by advertisers or by the synthetic job.
POSTBACK_BODY = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("offer_id", T.LongType()),
    T.StructField("affiliate_id", T.LongType()),
    T.StructField("click_id", T.StringType()),
    T.StructField("sum", T.StringType()),
    T.StructField("status", T.StringType()),
])

# Accepted postbacks with their body in typed columns.
PARSED_POSTBACKS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("uuid", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("offer_id", T.LongType()),
    T.StructField("affiliate_id", T.LongType()),
    T.StructField("click_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("synthetic", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
])

TABLES = {
    "offers": OFFERS,
    "memberships": MEMBERSHIPS,
    "publisher_links": PUBLISHER_LINKS,
    "click_counts": CLICK_COUNTS,
    "conversions": CONVERSIONS,
    "click_log": CLICK_LOG,
    "postbacks": POSTBACKS,
    "click_arrivals": CLICK_ARRIVALS,
    "refresh_runs": REFRESH_RUNS,
}
