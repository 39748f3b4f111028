"""Groups spelling variants of a corpus's words under their commonest form.

Two words are near if one inserted, deleted or replaced character turns one
into the other. They are found through a bit-sliced position index: for each
(position, letter), a bitset over the vocabulary with one bit for each word that
has this letter there. A query word's letters drive recurrences over whole
bitsets: the words that agree so far without an error, and those that agree
with one, where an insertion or deletion shifts the position that the next
letter is looked up at. Each step handles all words of an index at once.

One error leaves the first or the second half of a word as it is. Words are
therefore indexed by their halves, each under the smaller length of a pair, and
only words with a common half meet. Large groups are dealt into cells of
bounded size, so an index always fits into a task.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.common import bounded_cells, runs_of_equal, save

RUNS = r"([A-Za-zÀ-ÿ]+)"


def lower_ascii(text: Column | str) -> Column:
    """``text`` with A to Z in lower case and all else as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def vocabulary(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word, n``: words of whole texts with their number of occurrences.

    Words are longest runs of Latin letters; only A to Z are lower-cased.
    """
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(RUNS))).alias("word"))
    return (words.where(F.char_length("word") >= min_length)
            .groupBy(lower_ascii("word").alias("word")).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_count))


def halves(words: DataFrame) -> DataFrame:
    """``words`` once for each half that a near word may share with them.

    ``shorter`` is the smaller length of the pair, which says where to cut.
    """
    shorter = F.explode(F.array(F.char_length("word"), F.char_length("word") - 1))
    cut = F.floor(F.col("shorter") / 2).cast("int")
    return (words.withColumn("shorter", shorter)
            .withColumn("half", F.explode(F.array(
                F.struct(F.lit(True).alias("first"), F.left("word", cut).alias("letters")),
                F.struct(F.lit(False).alias("first"), F.right("word", F.col("shorter") - cut).alias("letters")))))
            .select("word", "n", "shorter", "half.first", "half.letters"))


class PositionIndex:
    """Bitsets over ``words`` per (position, letter) and per length."""

    def __init__(self, words: list[str]):
        self.all = (1 << len(words)) - 1
        self.slices: dict[tuple[int, str], int] = {}
        self.lengths: dict[int, int] = {}
        for i, word in enumerate(words):
            bit = 1 << i
            self.lengths[len(word)] = self.lengths.get(len(word), 0) | bit
            for place in enumerate(word):
                self.slices[place] = self.slices.get(place, 0) | bit

    def near(self, word: str, cut: int) -> tuple[int, int]:
        """Words one error from ``word``, and words with its first ``cut`` letters."""
        at = self.slices.get
        same, replaced, longer, shorter, begin = self.all, 0, 0, 0, self.all
        for i, letter in enumerate(word):
            here = at((i, letter), 0)
            replaced = replaced & here | same & ~here
            longer = (longer | same) & at((i + 1, letter), 0)
            shorter = shorter & at((i - 1, letter), 0) | same
            same &= here
            if i + 1 == cut:
                begin = same
        size = self.lengths.get
        return (replaced & size(len(word), 0) | (longer | same) & size(len(word) + 1, 0)
                | shorter & size(len(word) - 1, 0)), begin


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of each word within its cell: how many, and the commonest."""
    for cell in runs_of_equal(batches):
        _, blocks, words, counts, shorter, first = (c.to_pylist() for c in cell.columns)
        # Commonest words take the lowest bits, so a set's lowest bit is its best word.
        order = sorted(range(len(words)), key=lambda i: (-counts[i], words[i]))
        words, counts, blocks = ([c[i] for i in order] for c in (words, counts, blocks))
        length, is_first = shorter[0], first[0]
        index = PositionIndex(words)
        members: dict[int, int] = {}
        for i, block in enumerate(blocks):
            members[block] = members.get(block, 0) | 1 << i
        found = []
        for word, block in zip(words, blocks):
            near, begin = index.near(word, length // 2)
            if len(word) > length:
                near &= index.lengths.get(length, 0)
            if not is_first:
                near &= ~begin
            if len(members) > 1:
                near &= ~members[block]
            if near:
                best = (near & -near).bit_length() - 1
                found.append((word, near.bit_count(), words[best], counts[best]))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["word", "near", "best", "best_n"])


def near_words(words: DataFrame, cell_words: int = 8192) -> DataFrame:
    """``word, n_near, best, best_n`` for each word of ``word, n`` with near words.

    ``best`` is the near word of largest ``n``, the first in code-point order
    among equals.
    """
    cells = bounded_cells(halves(words), ["shorter", "first", "letters"], "word", cell_words)
    found = (cells.select("cell", "block", "word", "n", "shorter", "first")
             .repartition("cell").sortWithinPartitions("cell")
             .mapInArrow(_search, "word string, near long, best string, best_n long"))
    best = F.min(F.struct((-F.col("best_n")).alias("rank"), "best"))
    return (found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("b"))
            .select("word", "n_near", "b.best", (-F.col("b.rank")).alias("best_n")))


def _follow(words: DataFrame, min_count: int, ratio: int) -> DataFrame:
    """Add ``root``: the last word on the way from form to form.

    Every form is ``ratio`` times as common as the word before it, which bounds
    the way's length; each round doubles the part of it that is behind.
    """
    most = words.agg(F.max("n")).first()[0] or 1
    steps = math.ceil(math.log(max(most / min_count, 1), ratio)) + 1
    ways = words.select("word", F.coalesce("form", "word").alias("root"))
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        next_way = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ways = save(ways.join(next_way, "root").select("word", F.col("further").alias("root")), "roots")
    return words.join(ways, "word")


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of the texts of ``docs``.

    Only words of at least ``min_length`` characters and ``min_count``
    occurrences ``n`` take part. ``form`` is the commonest of the word's
    ``n_near`` near words if it is at least ``ratio`` times as common, else
    null; ``root`` is where following forms ends, the word itself if it has
    none. Null and empty texts have no words; repeated rows count each time;
    other columns are ignored; an empty table gives an empty result.
    """
    words = save(vocabulary(docs, min_length, min_count), "vocabulary")
    common = F.col("best_n") >= ratio * F.col("n")
    forms = save(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(common, F.col("best")).alias("form"), F.when(common, F.col("best_n")).alias("form_n")), "forms")
    return _follow(forms, min_count, ratio).select("word", "form", "root", "n", "n_near", "form_n")
