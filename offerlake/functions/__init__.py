"""Column expressions shared by the jobs.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's own
functions, so rules run inside whole-stage code generation with no Python on
the data path.
"""

from offerlake.functions.clicks import canonical_click_id, is_usable_click_id, compact_click_id
from offerlake.functions.time import local_day
from offerlake.functions.rules import category, is_due, needed_clicks, weight
from offerlake.functions.records import postback_body, random_uuid, synthetic_transaction_id

__all__ = [
    "canonical_click_id",
    "compact_click_id",
    "is_usable_click_id",
    "local_day",
    "category",
    "is_due",
    "needed_clicks",
    "weight",
    "postback_body",
    "random_uuid",
    "synthetic_transaction_id",
]
