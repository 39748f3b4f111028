"""Joins documents whose sets of word shingles have a high Jaccard similarity.

Jaccard distance, one minus similarity, obeys the triangle inequality, so what
is known about the distances to a few pivots rules out most pairs. The join is
exact:

* Texts of equal words count once. A document can only link if nearly all its
  shingles stand in other documents too; those with more shingles of their own
  than a link allows go first, judged by a part of the shingles, which can
  never drop a document wrongly, and most plain documents go here.
* Shingles are put in one order for all documents, very common ones last. Two
  similar documents share one of their first few shingles, so a region for each
  shingle, holding the documents that start with it, has every pair together.
* In each region a pivot document is compared with all others. This alone joins
  whole families of near copies.
* Where a region still holds documents of several groups, those whose sketches
  allow a link between groups are gathered into families, so that each is sent
  once and not for every region it is in. Families are joined recursively:
  pivots create Voronoi regions, and a document is replicated to every region
  whose pivot is at most twice the allowed distance farther away than its
  nearest one, until regions are small or cannot be told apart; then their
  pairs are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.llm.common import bounded_cells, join_per_key, map_texts, read, runs_of_equal, save
from offerlake.operators.components import connected_components

#: Shingles in more documents than this come last in the order of shingles.
COMMON = 1000
#: One in this many shingles decides which documents have too many of their own.
SAMPLE = 4
#: Fewest bits of a set's parity sketch; larger sets have one for each shingle or more.
PARITY_BITS = 1024


def shingle_set(joined: bytes, words: int) -> np.ndarray:
    """Distinct hashes, in order, of the shingles of words joined by spaces.

    Fewer words than a shingle has are one shingle; no words have none.
    """
    if not joined:
        return np.zeros(0, np.int64)
    ends = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).tolist()
    starts, ends = [0, *(e + 1 for e in ends)], [*ends, len(joined)]
    digest = xxhash.xxh64_intdigest
    found = ([digest(joined[s:e]) for s, e in zip(starts, ends[words - 1:])] or [digest(joined)])
    return np.unique(np.array(found, np.uint64).view(np.int64))


def parity(shingles: np.ndarray) -> np.ndarray:
    """A sketch of a set: for each of its bits, whether an odd number of shingles falls there.

    A shingle that only one of two sets has changes one bit, so sketches never
    differ in more bits than their sets in shingles. Both halves of a sketch,
    one XOR the other, are the sketch of half as many bits.
    """
    bits = max(PARITY_BITS, 1 << (len(shingles) - 1).bit_length()) if len(shingles) else PARITY_BITS
    odd = np.bincount(shingles % bits, minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _halved(sketch: Column, size: Column) -> Column:
    """The sketch with half its bits if it is longer than ``size``."""
    half = F.floor(F.size(sketch) / 2).cast("int")
    return F.when(F.size(sketch) > size, F.zip_with(
        F.slice(sketch, F.lit(1), half), F.slice(sketch, half + 1, half), lambda a, b: a.bitwiseXOR(b))).otherwise(sketch)


def shingle_sets(docs: DataFrame, words: int, sample: int = 1) -> DataFrame:
    """``doc_id, n, text_id, parity, shingles`` of every whole text.

    ``n`` is the size of the set, ``text_id`` a digest of the lower-cased words,
    ``parity`` the set's sketch, and ``shingles`` the set, or about one in
    ``sample`` of it.
    """
    def work(ids, texts):
        joined = [b" ".join((t or b"").lower().split()) for t in texts]
        sets = [shingle_set(j, words) for j in joined]
        return {"doc_id": ids, "n": [len(s) for s in sets],
                "text_id": np.array([xxhash.xxh3_64_intdigest(j) for j in joined], np.uint64).view(np.int64),
                "parity": [parity(s) for s in sets], "shingles": [s[s % sample == 0] for s in sets]}

    return map_texts(docs, ["doc_id", F.col("text").cast("binary")],
                     "doc_id long, n long, text_id long, parity array<long>, shingles array<long>", work)


def _may_lack(percent: int) -> Column:
    """Most shingles of a set of ``n`` that a linked set can be without."""
    return F.floor(F.col("n") * (100 - percent) / 100).cast("int")


def may_link(sets: DataFrame, percent: int) -> DataFrame:
    """``text_id, doc_id`` of texts without too many shingles of their own for
    any link, with the smallest document that has the text."""
    own = (sets.select("text_id", F.explode("shingles").alias("shingle"))
           .groupBy("shingle").agg(F.min("text_id").alias("text_id"), F.max("text_id").alias("other"))
           .where("text_id = other").groupBy("text_id").agg(F.count(F.lit(1)).alias("own")))
    texts = sets.where("n > 0").groupBy("text_id", "n").agg(F.min("doc_id").alias("doc_id"))
    return (texts.join(own, "text_id", "left")
            .where(F.coalesce("own", F.lit(0)) <= _may_lack(percent)).select("text_id", "doc_id"))


def with_chosen(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """``docs`` beside the rows of ``chosen`` with their ``doc_id``.

    Each chosen id first sets one of 2**24 bits, so that most other texts stay
    where they are, however many documents there are.
    """
    mark = F.xxhash64("doc_id")
    word, bit = F.shiftrightunsigned(mark, 46), F.expr("shiftleft(1L, cast(xxhash64(doc_id) & 63 as int))")
    bits = chosen.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    likely = docs.withColumn("_word", word).join(F.broadcast(bits), "_word").where(F.col("_bits").bitwiseAND(bit) != 0)
    return likely.drop("_word", "_bits").join(chosen, "doc_id")


def regions(sets: DataFrame, percent: int) -> DataFrame:
    """``region, text_id`` for the first shingles of each set, of which any two
    linked sets share one."""
    held = sets.select("text_id", F.explode("shingles").alias("shingle"))
    common = save(held.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") > COMMON), "common")
    last = save(join_per_key(held, common, "shingle", "text_id", 16).where("texts is not null").groupBy("text_id")
                .agg(F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("last")), "last-shingles")
    last_ones = F.coalesce(F.col("last.shingle"), F.array().cast("array<bigint>"))
    order = F.concat(F.array_except("shingles", last_ones), last_ones)
    return sets.join(last, "text_id", "left").select(
        F.explode(F.slice(order, F.lit(1), _may_lack(percent) + 1)).alias("region"), "text_id")


def around_pivots(placed: DataFrame) -> DataFrame:
    """``region, text_id, pivot``: the texts of each region beside its pivot."""
    pivots = placed.groupBy("region").agg(
        F.min(F.struct(F.xxhash64("text_id"), F.col("text_id").alias("pivot"))).alias("p"),
        F.count(F.lit(1)).alias("texts")).where("texts > 1")
    return placed.join(pivots, "region").select("region", "text_id", "p.pivot").where("text_id != pivot")


def linked_to_pivots(around: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``src, dst`` for each text that links with a pivot of one of its regions."""
    src, dst = (sets.select(F.col("text_id").alias(side), F.struct("n", "parity").alias(f"{side}_sketch"),
                            F.col("shingles").alias(f"{side}_set")) for side in ("src", "dst"))
    sizes = F.col("src_sketch.n") + F.col("dst_sketch.n")
    one, other = F.col("src_sketch.parity"), F.col("dst_sketch.parity")
    shorter = F.least(F.size(one), F.size(other))
    for _ in range((99 // percent).bit_length()):  # sizes of linked sets differ by 100 / percent at most
        one, other = _halved(one, shorter), _halved(other, shorter)
    bits = F.aggregate(F.zip_with(one, other, lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda a, b: a + b)
    # Linked sets share at least percent / (100 + percent) of their sizes' sum.
    close = ((F.least("src_sketch.n", "dst_sketch.n") * 100 >= F.greatest("src_sketch.n", "dst_sketch.n") * percent)
             & (bits * (100 + percent) <= sizes * (100 - percent)))
    common = F.size(F.array_intersect("src_set", "dst_set"))
    pairs = around.select(F.col("text_id").alias("src"), F.col("pivot").alias("dst")).distinct()
    near = save(pairs.join(src.drop("src_set"), "src").join(dst.drop("dst_set"), "dst").where(close)
                .select("src", "dst", sizes.alias("sizes")), "near-pivots")
    return (near.join(src, "src").join(dst, "dst").withColumn("common", common)
            .where(F.col("common") * 100 >= (F.col("sizes") - F.col("common")) * percent).select("src", "dst"))


class Region:
    """Texts that one task joins: their sets, groups so far, and links found."""

    def __init__(self, sets: list[np.ndarray], groups: np.ndarray, blocks: np.ndarray, percent: int):
        self.sizes = np.array([len(s) for s in sets])
        shingles, places = np.unique(np.concatenate(sets), return_inverse=True)
        self.places = np.split(places, np.cumsum(self.sizes)[:-1])
        self.mark = np.zeros(len(shingles), np.int64)
        self.groups, self.percent = groups, percent
        self.blocks = blocks if len(np.unique(blocks)) > 1 else np.arange(len(sets))
        self.links: list[tuple[int, int]] = []

    def _shared(self, rows: np.ndarray, with_rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each row of ``with_rows`` and how many shingles each of ``rows`` shares with it."""
        flat = np.concatenate([self.places[r] for r in rows])
        starts = np.cumsum(self.sizes[rows]) - self.sizes[rows]
        for row in with_rows:
            self.mark[self.places[row]] = 1
            yield row, np.add.reduceat(self.mark[flat], starts)
            self.mark[self.places[row]] = 0

    def join(self, rows: np.ndarray, leaf: int = 64, pivots: int = 4) -> None:
        """Find links between groups among ``rows``, enough to connect what is connected."""
        if len(np.unique(self.groups[rows])) < 2:
            return
        if len(rows) > leaf:
            chosen = rows[::len(rows) // pivots][:pivots]
            far = np.stack([1 - common / (self.sizes[rows] + self.sizes[pivot] - common)
                            for pivot, common in self._shared(rows, chosen)], axis=1)
            near = far <= far.min(axis=1, keepdims=True) + 2 * (1 - self.percent / 100) + 1e-9
            # Regions that overlap too much would cost more than comparing all pairs.
            if 2 * (near.sum(axis=0) ** 2).sum() < len(rows) ** 2:
                for cell in near.T:
                    self.join(rows[cell], leaf, pivots)
                return
        for row, common in self._shared(rows, rows):
            linked = (100 * common >= self.percent * (self.sizes[rows] + self.sizes[row] - common)) & (
                self.blocks[rows] != self.blocks[row])
            for other in rows[linked]:
                if self.groups[other] != self.groups[row]:
                    self.links.append((row, other))
                    self.groups[self.groups == self.groups[other]] = self.groups[row]


def undecided(known: DataFrame) -> DataFrame:
    """Rows ``region, text_id, group`` of regions that hold several groups; of
    regions with the same texts, one."""
    mark = F.xxhash64("text_id")
    kept = (known.groupBy("region").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                        F.bit_xor(mark).alias("a"), F.sum(F.shiftright(mark, 20)).alias("b"))
            .where("low != high").groupBy("a", "b").agg(F.min("region").alias("region")))
    return known.join(kept.select("region"), "region", "left_semi")


def _folded(sketches: pa.ListArray) -> np.ndarray:
    """Sketches as rows of as many bits as the shortest has."""
    flat, ends = sketches.flatten().to_numpy().view(np.uint64), np.cumsum(pc.list_value_length(sketches).to_numpy())
    size = int(np.diff(ends, prepend=0).min())
    parts = flat.reshape(-1, size)
    return np.bitwise_xor.reduceat(parts, np.concatenate([[0], ends[:-1]]) // size)


def close_texts(known: DataFrame, sets: DataFrame, percent: int, cell_bits: int = 1 << 23) -> DataFrame:
    """``src, dst``: texts of one region and different groups whose sketches allow a link.

    Not every such pair, but enough to connect all that have one.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in runs_of_equal(batches):
            ids, groups, sizes = (cell.column(i).to_numpy() for i in range(1, 4))
            sketches, families = _folded(cell.column(4).combine_chunks()), np.arange(len(ids))
            for i, sketch in enumerate(sketches):
                rows = np.flatnonzero((groups != groups[i]) & (families != families[i]))
                bits = np.bitwise_count(sketches[rows] ^ sketch).sum(axis=1, dtype=np.int64)
                close = bits * (100 + percent) <= (sizes[rows] + sizes[i]) * (100 - percent)
                families[np.isin(families, families[rows[close]])] = families[i]
            joined = families != np.arange(len(ids))
            if joined.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[joined]), pa.array(ids[families[joined]])], ["src", "dst"])

    cells = bounded_cells(known, ["region"], "text_id", cell_bits, F.greatest("n", F.lit(PARITY_BITS)))
    return (cells.join(sets.select("text_id", "parity"), "text_id").select("cell", "text_id", "group", "n", "parity")
            .repartition("cell").sortWithinPartitions("cell").mapInArrow(search, "src long, dst long").distinct())


def linked_inside(around: DataFrame, sets: DataFrame, groups: DataFrame, percent: int,
                  cell_shingles: int = 2_000_000) -> DataFrame:
    """``src, dst`` links that join texts of different ``groups`` in one region."""
    # Sizes of linked sets are at most one size class apart.
    size_class = F.floor(F.log("n") / (F.log(F.lit(100 / percent)) * 1.0001))
    grouped = (sets.select("text_id", "n").join(groups.withColumnRenamed("vertex", "text_id"), "text_id", "left")
               .select("text_id", "n", F.coalesce("component", "text_id").alias("group")))
    known = (around.select("region", "text_id").join(grouped, "text_id")
             .select(F.explode(F.array(size_class, size_class + 1)).alias("size_class"), "region", "text_id", "n", "group")
             .withColumn("region", F.xxhash64("region", "size_class")).drop("size_class"))
    close = save(close_texts(save(undecided(known), "undecided"), sets, percent), "close-texts")
    families = connected_components(close).withColumnsRenamed({"vertex": "text_id", "component": "family"})
    # Written first, as few texts are left and most sets then need not be sent.
    cells = save(bounded_cells(families.join(grouped, "text_id"), ["family"], "text_id", cell_shingles, F.col("n"))
                 .select("cell", "text_id", "group", "block"), "families")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in runs_of_equal(batches):
            ids, groups, blocks = (cell.column(i).to_numpy() for i in (1, 2, 3))
            region = Region([s.values.to_numpy() for s in cell.column(4)], groups.copy(), blocks, percent)
            region.join(np.arange(len(ids)))
            if region.links:
                src, dst = np.array(region.links).T
                yield pa.RecordBatch.from_arrays([pa.array(ids[src]), pa.array(ids[dst])], ["src", "dst"])

    return (cells.join(sets.select("text_id", "shingles"), "text_id")
            .select("cell", "text_id", "group", "block", "shingles")
            .repartition("cell").sortWithinPartitions("cell").mapInArrow(search, "src long, dst long"))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two texts link if ``100 * common >= percent * all`` of their distinct
    ``words``-word shingles. Only A to Z are lower-cased; words are runs without
    ASCII white space; a text with fewer words is one shingle. ``component_id``
    is the smallest ``doc_id`` reachable over links. Null texts and those
    without words have no shingles and link with nothing, not even each other.
    Repeated rows link like any others; other columns are ignored; an empty
    table gives an empty result.
    """
    sampled = save(shingle_sets(docs, words, SAMPLE), "shingle-sample")
    chosen = save(may_link(sampled, percent), "candidates")
    again = shingle_sets(with_chosen(docs.select("doc_id", "text"), chosen.select("doc_id").distinct()), words)
    whole = save(again, "shingles")
    sets = save(whole.join(may_link(whole, percent), "text_id", "left_semi").dropDuplicates(["text_id"]), "linkable")
    around = save(around_pivots(save(regions(sets, percent), "regions")), "pivots")
    first = save(linked_to_pivots(around, sets, percent), "pivot-links")
    more = save(linked_inside(around, sets, connected_components(first), percent), "region-links")
    groups = connected_components(first.unionByName(more)).withColumnRenamed("vertex", "text_id")
    known = sampled.select("doc_id", "n", "text_id").join(groups, "text_id", "left").withColumn(
        "group", F.when(F.col("n") > 0, F.coalesce("component", "text_id")))
    # Only groups of several documents need their smallest one looked up.
    least = (known.where("group is not null").groupBy("group")
             .agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("docs")).where("docs > 1"))
    return known.join(least, "group", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))


def similar_by_four_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-copies among all documents: four-word shingles, 85% in common."""
    return similar_documents(read(spark, base_dir, "documents"), words=4, percent=85)
