"""Even shards that keep linked documents together, by label propagation.

Documents with equal texts are linked. Each carries the label of a shard;
round by round, linked documents move to the shard where most of their group
lies, as far as that shard's quota has room. Unlinked documents then fill every
shard to its quota, so row counts differ by one at most. Groups larger than
half a shard are first split into parts. Only shard totals reach the driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.llm.common import read, running_sums, save


def _by_room(position: Column, room: list[int]) -> Column:
    """The shard of a running position when shards take ``room[shard]`` rows each."""
    ends = list(accumulate(room))[:-1]
    return sum(((position >= end).cast("int") for end in ends), F.lit(0))


def _place(part: str, spread: str) -> Column:
    """A number that keeps a part's rows together, yet differs among them, so
    that a large part can be cut over many tasks."""
    low = (1 << 40) - 1
    return F.col(part).bitwiseAND(F.lit(~low)).bitwiseOR(F.col(spread).bitwiseAND(F.lit(low)))


def _propagate(linked: DataFrame, quotas: list[int]) -> DataFrame:
    """Move rows ``row, part, place, spread, shard, one`` to their part's main shard while there is room."""
    while True:
        held = {r.shard: r.n for r in linked.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}
        room = F.array(*(F.lit(q - held.get(shard, 0)) for shard, q in enumerate(quotas)))
        lies = linked.groupBy("part", "shard").agg(F.count(F.lit(1)).alias("n"))
        main = lies.groupBy("part").agg(F.max_by("shard", F.struct("n", -F.col("shard"))).alias("label"))
        wishes = save(linked.join(main, "part").where(F.col("shard") != F.col("label")), "wishes")
        moves = save(running_sums(wishes, ["label"], "place", ["spread", "row"], "one")
                     .where(F.col("before") < F.element_at(room, F.col("label") + 1))
                     .select("row", "label"), "moves")
        if moves.isEmpty():
            return linked
        linked = save(linked.join(moves, "row", "left")
                      .withColumn("shard", F.coalesce("label", "shard")).drop("label"), "labels")


def balanced_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    Shards hold the same number of rows, or one more; ``slot`` numbers the rows
    of a shard from 0. ``size`` is the text's UTF-8 length plus 16. Null and
    empty texts are one group; repeated rows are placed each; with fewer rows
    than shards the last shards stay empty. The same rows give the same shards,
    however they are stored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = save(docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(text.cast("binary")).alias("group"),
        F.lit(1).cast("long").alias("one"))
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("spread", F.xxhash64("doc_id", "group")), "rows")
    total = rows.count()
    quotas = [total // shards + (i < total % shards) for i in range(shards)]
    groups = rows.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / max(1, quotas[-1] // 2))
    linked = save(rows.join(groups, "group").select(
        "row", "one", "spread", F.xxhash64("group", F.pmod("spread", parts)).alias("part"))
        .withColumn("place", _place("part", "spread")), "linked")
    n = linked.count()
    even = [n // shards + (i < n % shards) for i in range(shards)]
    linked = save(running_sums(linked, [], "place", ["spread", "row"], "one")
                  .select("row", "part", "place", "spread", "one", _by_room(F.col("before"), even).alias("shard")), "labels")
    linked = _propagate(linked, quotas)
    held = {r.shard: r.n for r in linked.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}
    free = save(rows.join(linked, "row", "left_anti").select("row", "spread", "one"), "free")
    filled = running_sums(free, [], "spread", ["row"], "one").select(
        "row", _by_room(F.col("before"), [q - held.get(i, 0) for i, q in enumerate(quotas)]).alias("shard"))
    placed = save(rows.drop("group").join(linked.select("row", "shard").unionByName(filled), "row"), "placed")
    return running_sums(placed, ["shard"], "spread", ["row"], "one").select(
        "doc_id", "size", "text_crc32", "shard", F.col("before").alias("slot"))


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 40 shards whose row counts differ by one at most."""
    return balanced_shards(read(spark, base_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
