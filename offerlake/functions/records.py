"""Shaping of synthetic conversion records and postback bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlake.settings import SYNTHETIC_PREFIX


def random_uuid() -> Column:
    """A random lower-case version-4 UUID per row."""
    return F.expr("uuid()")


def synthetic_transaction_id(click_id: str | Column, prefix: str = SYNTHETIC_PREFIX) -> Column:
    """Marked transaction id of a synthetic conversion built from a click."""
    click_id = F.col(click_id) if isinstance(click_id, str) else click_id
    return F.concat(F.lit(prefix), click_id)


def postback_body(uuid: str = "uuid", transaction_id: str = "transaction_id",
                  offer_id: str = "offer_id", affiliate_id: str = "affiliate_id") -> Column:
    """Compact JSON object with the four exported fields, in this order."""
    return F.to_json(F.struct(
        F.col(uuid).alias("uuid"),
        F.col(transaction_id).alias("transaction_id"),
        F.col(offer_id).cast("bigint").alias("offer_id"),
        F.col(affiliate_id).cast("bigint").alias("affiliate_id"),
    ))
