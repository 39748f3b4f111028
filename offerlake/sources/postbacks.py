"""Typed view of stored postback bodies.

Bodies are parsed once into Spark's binary VARIANT form; each field is then
read only when the JSON value has the expected kind, so a number where a
string belongs (or the reverse) gives NULL instead of a silent conversion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.settings import SYNTHETIC_PREFIX

_INTEGER_KINDS = "^(TINYINT|SMALLINT|INT|BIGINT)$"
_NUMBER_KINDS = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _kind(v: Column, key: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{key}", "variant"))


def _string(v: Column, key: str) -> Column:
    return F.when(_kind(v, key) == "STRING", F.variant_get(v, f"$.{key}", "string"))


def _integer(v: Column, key: str) -> Column:
    return F.when(_kind(v, key).rlike(_INTEGER_KINDS), F.variant_get(v, f"$.{key}", "bigint"))


def _amount(v: Column, key: str) -> Column:
    kind = _kind(v, key)
    decimal = F.col("__text").rlike(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")
    return (F.when((kind == "STRING") & decimal, F.col("__text").try_cast("double"))
            .when(kind.rlike(_NUMBER_KINDS), F.try_variant_get(v, f"$.{key}", "double")))


def json_object(text: str) -> Column:
    """The body as a variant when the whole text is one JSON object, else NULL.

    The JSON reader stops after the first value; wrapped in an array, a text
    with anything after it no longer parses or has more than one element.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit("]")))
    alone = F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    body = F.when(alone, F.try_variant_get(wrapped, "$[0]", "variant"))
    return F.when(F.schema_of_variant(body).startswith("OBJECT"), body)


def parse_postbacks(postbacks: DataFrame, prefix: str = SYNTHETIC_PREFIX,
                    keep: list[str] | None = None) -> DataFrame:
    """Postbacks with typed body fields and an ``is_object`` flag.

    Columns: ``id, created_at, is_object, uuid, transaction_id, offer_id,
    affiliate_id, click_id, amount, status, synthetic``. Rows whose body is
    empty, truncated or not a JSON object have ``is_object`` false and NULL
    fields. Columns named in ``keep`` are carried through.
    """
    keep = list(keep or [])
    v = F.col("__body")
    parsed = postbacks.select("id", "created_at", *keep, json_object("data").alias("__body"))
    parsed = parsed.withColumn("__text", F.try_variant_get(v, "$.sum", "string"))
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    tx = _string(v, "transaction_id")
    return parsed.select(
        "id", "created_at",
        is_object.alias("is_object"),
        _string(v, "uuid").alias("uuid"),
        tx.alias("transaction_id"),
        _integer(v, "offer_id").alias("offer_id"),
        _integer(v, "affiliate_id").alias("affiliate_id"),
        _string(v, "click_id").alias("click_id"),
        _amount(v, "sum").alias("amount"),
        _string(v, "status").alias("status"),
        F.coalesce(tx.startswith(prefix), F.lit(False)).alias("synthetic"),
        *keep,
    )


PARSED_COLUMNS = ["id", "uuid", "transaction_id", "offer_id", "affiliate_id", "click_id",
                  "amount", "status", "synthetic", "created_at"]
