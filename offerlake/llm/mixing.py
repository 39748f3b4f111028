"""Mix overlapping sources to target weights by min-cost flow.

Documents count by *membership pattern*, the set of sources that they belong
to. Word capacity flows from patterns to the quotas of their sources; each
further pass over a pattern costs more than the one before, so repetition is
spread as thinly as the quotas allow. What the flow draws from a pattern
becomes whole passes over its documents and a seeded choice for the rest. The
driver sees patterns and sources only, so sources should number thousands at
most; documents are chosen where they lie.
"""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.llm.common import join_per_key, read, running_sums, save

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = (1, 2, 3),
                   limit: int = 3) -> dict[str | None, float]:
    """Share all words among the sources by weight.

    Sources in code-point order, null last, take the weights in turn. No
    target exceeds ``limit`` times its source's size; the excess goes to the
    others by weight until every target is within its bound.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    open_ = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, targets = float(sum(sizes.values())), dict.fromkeys(names, 0.0)
    while open_:
        unit = left / sum(open_.values())
        full = [name for name, weight in open_.items() if unit * weight > limit * sizes[name]]
        for name in full:
            targets[name] = float(limit * sizes[name])
            left -= targets[name]
            del open_[name]
        if not full:
            return targets | {name: unit * weight for name, weight in open_.items()}
    return targets


def route(capacity: dict[tuple, int], quotas: dict[str | None, int],
          passes: int = 3) -> dict[tuple, int]:
    """Words drawn from each pattern when quotas fill at the least cost.

    ``capacity`` maps a pattern (a tuple of sources) to its words. Pass ``n``
    over a pattern costs ``n`` a word. Augments along cheapest paths until no
    quota can take more.
    """
    room: dict = defaultdict(dict)
    cost: dict = {}

    def arc(a, b, words: int, price: int) -> None:
        room[a][b], room[b][a] = words, 0
        cost[a, b], cost[b, a] = price, -price

    for pattern, words in capacity.items():
        for n in range(passes):
            arc("in", ("pass", pattern, n), words, n)
            arc(("pass", pattern, n), ("pattern", pattern), words, 0)
        for source in set(pattern):
            arc(("pattern", pattern), ("source", source), passes * words, 0)
    for source, words in quotas.items():
        arc(("source", source), "out", words, 0)
    while True:
        far, came, queue, queued = {"in": 0}, {}, deque(["in"]), {"in"}
        while queue:
            a = queue.popleft()
            queued.discard(a)
            for b, free in room[a].items():
                if free and far[a] + cost[a, b] < far.get(b, float("inf")):
                    far[b], came[b] = far[a] + cost[a, b], a
                    if b not in queued:
                        queue.append(b)
                        queued.add(b)
        if "out" not in far:
            break
        path, b = [], "out"
        while b != "in":
            path.append((came[b], b))
            b = came[b]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] += flow
    return {p: sum(room["pass", p, n]["in"] for n in range(passes)) for p in capacity}


def mix(docs: DataFrame, sources: str = "sources", weights: tuple[int, ...] = (1, 2, 3),
        limit: int = 3, seed: int = 0, identity: str = "doc_id") -> DataFrame:
    """``doc_id, size, quotas, taken`` for every row of ``docs``.

    The column ``sources`` lists the sources of a document. ``quotas`` holds
    name, size and target of each; ``taken`` is the number of words that the
    mix takes from the document, repeats counted: a multiple of its size, at
    most ``limit`` times. Null and empty texts have size 0 and are never taken;
    repeated rows count each; an empty table gives an empty result. The same
    rows and seed give the same mix, however the rows are stored: which ones are
    chosen depends on ``identity``, text and sources only.
    """
    spark = docs.sparkSession
    sized = save(docs.select(
        "doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.array_sort(F.array_distinct(sources)).alias("members"),
        F.xxhash64(F.lit(seed), identity, "text", sources).alias("seed"))
        .withColumn("pattern", F.to_json("members", {"ignoreNullFields": "false"}))
        .withColumn("row", F.monotonically_increasing_id()), "sizes")
    found = sized.groupBy("pattern").agg(F.first("members").alias("m"), F.sum("size").alias("n")).collect()
    sizes: dict = defaultdict(int)
    for r in found:
        for source in r.m:
            sizes[source] += r.n
    targets = source_targets(sizes, weights, limit)
    drawn = route({tuple(r.m): r.n for r in found}, {s: round(t) for s, t in targets.items()}, limit)
    rows = [(r.pattern, [(s, sizes[s], targets[s]) for s in r.m],
             *(divmod(drawn[tuple(r.m)], r.n) if r.n else (0, 0))) for r in found]
    plan = spark.createDataFrame(rows, "pattern string, quotas array<struct<source string, "
                                       "size bigint, target double>>, passes bigint, rest bigint")
    placed = running_sums(sized, ["pattern"], "seed", ["row"], "size").join(plan, "pattern")
    chosen = save(placed.withColumn("more", F.col("before") + F.col("size") <= F.col("rest")), "chosen")
    for _ in range(3):
        chosen = save(_fill_gaps(chosen), "chosen")
    return chosen.select("doc_id", "size", "quotas", (
        F.col("size") * (F.col("passes") + F.col("more").cast("long"))).alias("taken"))


def _fill_gaps(chosen: DataFrame) -> DataFrame:
    """Take one more document per pattern, the one that best fits what is missing."""
    gaps = (chosen.groupBy("pattern")
            .agg((F.first("rest") - F.sum(F.when(F.col("more"), F.col("size")).otherwise(0))).alias("gap")))
    off = F.abs(F.col("gap") - F.col("size"))
    fit = F.struct(off.alias("off"), "seed", "row")
    picks = (join_per_key(chosen.where(~F.col("more")), gaps, "pattern", "row").where(off < F.col("gap"))
             .groupBy("pattern", "part").agg(F.min(fit).alias("fit"))
             .groupBy("pattern").agg(F.min("fit").alias("fit")).select("fit.row"))
    return (chosen.join(picks.select("row", F.lit(True).alias("picked")), "row", "left")
            .withColumn("more", F.col("more") | F.coalesce("picked", F.lit(False))).drop("picked"))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words taken from each document when sources weigh 1, 2, 3 in turn."""
    docs = read(spark, base_dir, "documents").withColumn("sources", F.array("source"))
    quota = F.col("quotas")[0]
    return mix(docs).select("doc_id", "size", quota["size"].alias("source_size"),
                            quota["target"].alias("target"), "taken")
