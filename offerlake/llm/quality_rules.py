"""Rule-based text quality: plain counts, then divergence from a language's norm.

Every language's reference is the median histogram of its documents, over
character classes and over common words, which junk below a half cannot move. A document whose histograms are too
far from its language's, by Jensen-Shannon distance, is not kept. Short texts
have rough histograms, so each distance counts only from a minimum length.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.llm.common import join_per_key, map_texts, read, save

SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
SPACES = np.frombuffer(b" \t\n\v\f\r", np.uint8)
#: Frequent function words of English, French, German and Spanish.
COMMON_WORDS = (
    "the of and to in a is that for on with as was are be by this have from not or an at "
    "le la les de des du et en un une est que qui dans pour par sur au pas plus "
    "der die das und den von zu mit sich ist im dem nicht ein eine auf für als auch "
    "el los las del y que se por con para su al lo como más una no es").split()
WORD_PLACES = {word.encode(): place for place, word in enumerate(dict.fromkeys(COMMON_WORDS))}


def _classes() -> np.ndarray:
    """The character class of every byte; continuation bytes belong to none."""
    kinds = np.full(256, 7)
    for place, members in enumerate((range(97, 123), range(65, 91), range(48, 58), SPACES, b".,;:'\"()-",
                                     b"!?", SYMBOLS)):
        kinds[list(members)] = place
    kinds[0x80:0xC0], kinds[0xC0:] = 9, 8
    return kinds


CLASSES = _classes()
LOWER_WORDS = bytes(c + 32 if 65 <= c <= 90 else 32 if c in b".,;:!?'\"()" else c for c in range(256))


def measure(text: bytes) -> dict[str, object]:
    """Counts of one whole text and its two histograms."""
    words = text.split()
    count = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lines = [line for line in text.split(b"\n") if line.strip()]
    triples = list(zip(words, words[1:], words[2:]))
    times = Counter(triples)
    repeated, reach = 0, 0
    if len(times) < len(triples):
        for at, triple in enumerate(triples):
            if times[triple] > 1:
                repeated += at + 3 - max(at, reach)
                reach = at + 3
    common = [0] * (len(WORD_PLACES) + 1)
    for word, n in Counter(text.translate(LOWER_WORDS).split()).items():
        common[WORD_PLACES.get(word, -1)] += n
    return {"n_words": len(words),
            "word_chars": len(text) - int(count[0x80:0xC0].sum()) - int(count[SPACES].sum()),
            "n_symbols": int(count[SYMBOLS].sum()), "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": repeated, "words": common,
            "chars": np.bincount(CLASSES, weights=count, minlength=10)[:9].astype(np.int64)}


def _shares(histogram: str) -> Column:
    total = F.aggregate(histogram, F.lit(0.0), lambda a, b: a + b)
    return F.transform(histogram, lambda n: F.coalesce(F.try_divide(n, total), F.lit(0.0)))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares: 0 when equal, 1 when disjoint."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2))


def judge(docs: DataFrame, max_char_distance: float = 0.19, max_word_distance: float = 0.4,
          min_chars: int = 300, min_words: int = 100) -> DataFrame:
    """Counts, distances and verdict for every row of ``docs``.

    ``base_failed`` marks texts under 50 words, or with more than half of their
    words in repeated three-word windows. ``kept`` is false for these and for
    texts too far from their language. References cover all documents; a null
    language is a language of its own. Null texts have no words and fail;
    repeated rows are judged each; an empty table gives an empty result.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def work(ids, langs, texts):
        rows = [measure(t or b"") for t in texts]
        return {"doc_id": ids, "lang": langs} | {k: [r[k] for r in rows] for k in (*counts, "chars", "words")}

    found = save(map_texts(docs, ["doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.col("text").cast("binary")],
                           "doc_id long, lang string, " + ", ".join(f"{c} long" for c in counts)
                           + ", chars array<long>, words array<long>", work), "measures")
    middle = lambda name, n: F.array(*(F.percentile_approx(F.col(name)[i], 0.5, 1000) for i in range(n)))
    shares = found.where("n_words > 0").select("lang", _shares("chars").alias("chars"), _shares("words").alias("words"))
    norms = (shares.groupBy("lang").agg(middle("chars", 9).alias("c"), middle("words", len(WORD_PLACES) + 1).alias("w"))
             .select("lang", _shares("c").alias("chars_norm"), _shares("w").alias("words_norm")))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    far = (((F.col("word_chars") >= min_chars) & (F.col("char_distance") > max_char_distance))
           | ((F.col("n_words") >= min_words) & (F.col("word_distance") > max_word_distance)))
    return (join_per_key(found, norms, "lang", "doc_id")
            .withColumn("char_distance", distance(_shares("chars"), F.col("chars_norm")))
            .withColumn("word_distance", distance(_shares("words"), F.col("words_norm")))
            .select("doc_id", *counts, base_failed.alias("base_failed"),
                    (~base_failed & ~F.coalesce(far, F.lit(False))).alias("kept"), "char_distance", "word_distance"))


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality verdict of every document by plain counts and divergence."""
    return judge(read(spark, base_dir, "documents"))
