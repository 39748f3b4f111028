"""Near-duplicate documents by SimHash fingerprints and vantage points.

A fingerprint holds the majority bits of the hashes of a text's word shingles;
texts link where their fingerprints differ in few bits. All such pairs are
found exactly, without comparing everything with everything:

* The 64 bits fall into ``max_bits + 2`` blocks. A pair within ``max_bits``
  agrees on at least two blocks, so its distance over those blocks is zero.
* There is one vantage-point partition for each two blocks. A fingerprint's
  shard is the list of its Hamming distances, over these blocks, to fixed
  vantage points. By the triangle inequality two fingerprints at distance zero
  are equally far from every vantage point and share the shard, so shards need
  no overlap and every other shard is pruned.
* A shard above ``shard_rows`` is cut again by distance to one more vantage
  point, over all bits, into rings that overlap by ``max_bits``, and then into
  pairs of blocks, so no task holds more than two blocks.
* Inside a shard, rows sorted by their distance to the shard's first member
  are compared only where these distances differ by at most ``max_bits``.

Only edges that join two groups leave a shard, never all pairs of a group, and
equal fingerprints count once, so copies cost nothing extra.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.llm.common import map_texts, read, save
from offerlake.operators.components import connected_components

SEED = 42
VANTAGE_POINTS = 12


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of one text as an unsigned number; zero without words.

    A-Z are lower-cased; words are runs without ASCII white space; repeated
    shingles count each time; a text with fewer words is one shingle.
    """
    joined = b" ".join(text.lower().split())
    if not joined:
        return 0
    ends = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).tolist()
    starts, ends = [0, *(e + 1 for e in ends)], [*ends, len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED)
                       for s, e in zip(starts, ends[shingle_words - 1:])]
                      or [digest(joined, SEED)], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fp``: the fingerprint of every whole text as a signed long."""
    def work(ids, texts):
        found = np.array([fingerprint(t or b"", shingle_words) for t in texts], np.uint64)
        return {"doc_id": ids, "fp": found.view(np.int64)}

    return map_texts(docs, ["doc_id", F.col("text").cast("binary")], "doc_id long, fp long", work)


def _masks(max_bits: int) -> list[int]:
    cuts = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def _long(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _points(count: int) -> list[int]:
    return [xxhash.xxh64_intdigest(f"vantage point {i}") for i in range(count)]


def shards(fps: DataFrame, max_bits: int, shard_rows: int) -> DataFrame:
    """``fp, doc, shard`` for each shard that holds two fingerprints or more."""
    points = _points(VANTAGE_POINTS)
    keys = [F.xxhash64(F.lit(tree), *(
        F.bit_count(F.col("fp").bitwiseXOR(F.lit(_long(p))).bitwiseAND(F.lit(_long(mask))))
        for p in points)) for tree, mask in enumerate(_masks(max_bits))]
    placed = fps.select("fp", "doc", F.explode(F.array(*keys)).alias("shard"))
    sizes = placed.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ring = F.floor(F.bit_count(F.col("fp").bitwiseXOR(F.lit(_long(_points(99)[-1]))))
                   / (max_bits + 1))
    blocks = F.ceil(F.col("n") / shard_rows).cast("long")
    own = F.pmod(F.xxhash64("fp"), blocks)
    cells = F.flatten(F.transform(F.array(ring, ring - 1), lambda r: F.transform(
        F.sequence(F.lit(0).cast("long"), blocks - 1),
        lambda other: F.xxhash64("shard", r, F.least(own, other), F.greatest(own, other)))))
    return (placed.join(sizes, "shard")
            .select("fp", "doc", F.explode(
                F.when(F.col("n") <= shard_rows, F.array("shard")).otherwise(cells)).alias("shard")))


def _joining_pairs(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Positions of pairs within ``max_bits`` that join two groups each."""
    rings = np.bitwise_count(fps ^ fps[0]).astype(np.int64)
    order = np.argsort(rings, kind="stable")
    fps, rings = fps[order], rings[order]
    last = np.searchsorted(rings, rings + max_bits, side="right")
    group = np.arange(len(fps))
    found = []
    for i in range(len(fps) - 1):
        near = i + 1 + np.flatnonzero(np.bitwise_count(fps[i + 1:last[i]] ^ fps[i]) <= max_bits)
        near = near[group[near] != group[i]]
        if len(near):
            labels, first = np.unique(group[near], return_index=True)
            found += [(int(order[i]), int(order[j])) for j in near[first]]
            group[np.isin(group, labels)] = group[i]
    return found


def links(placed: DataFrame, max_bits: int) -> DataFrame:
    """``src, dst`` documents whose fingerprints are within ``max_bits``,
    enough of them to connect whatever is connected."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def solve(rows: np.ndarray) -> pa.RecordBatch:
            cuts = np.flatnonzero(np.diff(rows[0])) + 1
            src, dst = [], []
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), rows.shape[1]]):
                if b - a > 1:
                    docs = rows[2, a:b]
                    for i, j in _joining_pairs(rows[1, a:b].view(np.uint64), max_bits):
                        src.append(docs[i])
                        dst.append(docs[j])
            return pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())],
                                              ["src", "dst"])

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            if held and held[-1][0, -1] != rows[0, -1] or rows[0, 0] != rows[0, -1]:
                rows = np.concatenate([*held, rows], axis=1)
                cut = int(np.flatnonzero(rows[0] != rows[0, -1])[-1]) + 1
                yield solve(rows[:, :cut])
                held, rows = [], rows[:, cut:]
            held.append(rows)
        if held:
            yield solve(np.concatenate(held, axis=1))

    return (placed.select("shard", "fp", "doc").repartition("shard")
            .sortWithinPartitions("shard", "fp")
            .mapInArrow(search, "src long, dst long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                    shard_rows: int = 4096) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` has 16 lowercase hex digits; ``component_id`` is the
    smallest ``doc_id`` reachable over links of at most ``max_bits`` differing
    bits. Null and empty texts have fingerprint zero and link like any other;
    other columns are ignored; an empty table gives an empty result.
    """
    fps = save(fingerprints(docs, shingle_words), "fingerprints")
    distinct = save(fps.groupBy("fp").agg(F.min("doc_id").alias("doc")), "distinct")
    found = connected_components(links(shards(distinct, max_bits, shard_rows), max_bits))
    labels = (distinct.join(found.withColumnRenamed("vertex", "doc"), "doc", "left")
              .select("fp", F.coalesce("component", "doc").alias("component_id")))
    return fps.join(labels, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate class of every document: three-word shingles, three bits."""
    return near_duplicates(read(spark, base_dir, "documents"))
