"""Toxicity by compression distance between two zstandard dictionaries.

The ordinary dictionary holds words common to all text. The toxic dictionary
holds the same words and, in front of them, the words, word beginnings and
phrases that tell toxic documents apart. Every window of a text is compressed with both; windows that
come out shorter with the toxic dictionary speak its vocabulary. Thresholds on
these savings are calibrated on labelled documents that trained no dictionary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import zstandard as zstd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.llm.common import map_texts, read, smallest_hashes
from offerlake.llm.quality_model import AdditiveModel, held_out

#: Stands before each word; with it, a match of SHORTEST bytes starts at a word's beginning.
MARK = b"\x01\x02"
SHORTEST = 6
#: Opens every window and ends both dictionaries, so that each frame has one match to begin with.
OPENING = b"\n== window ==\n"
#: Letters in lower case, everything else a space.
LETTERS = bytes(c if 97 <= c <= 122 or c >= 128 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def _places(text: bytes) -> Iterator[tuple[bytes, bytes, bytes]]:
    """Every piece of a text, with the words before and after it.

    A piece is a word's beginning of four letters or more, a whole shorter word
    (a mark ends it), or a phrase of two or three words.
    """
    words = [b"", *text.translate(LETTERS).split(), b"", b"", b""]
    for i in range(1, len(words) - 3):
        before, word, *after = words[i - 1:i + 4]
        for n in range(SHORTEST - len(MARK), len(word) + 1):
            yield MARK + word[:n], before, after[0]
        if 1 < len(word) < SHORTEST - len(MARK):
            yield (MARK + word + MARK)[:SHORTEST], before, after[0]
        if after[0]:
            yield MARK + word + MARK + after[0], before, after[1]
        if after[1]:
            yield MARK + word + MARK + after[0] + MARK + after[1], before, after[2]


def telling_pieces(toxic: list[bytes], ordinary: list[bytes], cover: int = 3, least_odds: float = 20) -> list[bytes]:
    """Pieces that toxic documents have and ordinary ones lack.

    However rare, a piece counts if it is ``least_odds`` times as frequent in
    toxic documents and chance would hardly give any of all pieces such counts.
    Places with the same neighbours count once, so copies of a document are no
    evidence. Picks, time and again, the piece that explains most documents not
    yet explained ``cover`` times, until a piece explains fewer than three.
    """
    places: dict[bytes, dict[tuple[bytes, bytes], int]] = {}
    for i, text in enumerate(toxic):
        for piece, *near in _places(text):
            places.setdefault(piece, {}).setdefault(tuple(near), i)
    found = {p: np.unique(list(at.values())) for p, at in places.items() if len(at) > 2}
    usual = Counter()
    for text in ordinary:
        usual.update({p for p, _, _ in _places(text) if p in found})
    share = len(toxic) / (len(toxic) + len(ordinary))
    odds, where = {}, {}
    for piece, at in found.items():
        n, k = len(at), usual[piece]
        odds[piece] = n / len(toxic) * (len(ordinary) + 1) / (k + 0.5)
        surprise = n * np.log(n / (n + k) / share) + (k * np.log(k / (n + k) / (1 - share)) if k else 0)
        if odds[piece] > least_odds and surprise > np.log(len(found)) + 3:
            where[piece] = at
    need, picked = np.full(len(toxic), float(cover)), []
    while where:
        news = {p: np.minimum(need[at], 1).sum() for p, at in where.items()}
        best = max(where, key=lambda p: (round(np.log(odds[p]) * news[p], 6), len(p), p))
        if news[best] < 3:
            break
        at = where.pop(best)
        need[at] = np.maximum(need[at] - 1, 0)
        picked.append(best)
        core = best.rstrip(MARK)
        where = {p: at for p, at in where.items() if core not in p and p.rstrip(MARK) not in best}
    return picked


class Distance:
    """How much shorter a text's windows get with the toxic dictionary."""

    def __init__(self, toxic: bytes, ordinary: bytes, window: int = 50):
        self.window = window
        self.coders = [self._coder(d) for d in (ordinary, toxic)]

    @staticmethod
    def _coder(content: bytes) -> zstd.ZstdCompressor:
        how = zstd.ZstdCompressionParameters(
            window_log=14, hash_log=13, chain_log=13, search_log=5, min_match=SHORTEST,
            strategy=zstd.STRATEGY_GREEDY, write_content_size=False, write_checksum=False, write_dict_id=False)
        dictionary = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=how)
        return zstd.ZstdCompressor(dict_data=dictionary, compression_params=how)

    def savings(self, text: bytes) -> np.ndarray:
        """Bytes saved in each window of whole words; one zero for a text without words."""
        marked = MARK.join([b"", *text.translate(LETTERS).split(), b""])
        windows, start, last = [], 0, len(marked) - len(MARK)
        while start < last:
            end = marked.find(MARK, start + self.window)
            end = last if end < 0 else end
            windows.append(OPENING + marked[start:end + 1])
            start = end
        plain, toxic = (c.compress for c in self.coders)
        return np.array([len(plain(w)) - len(toxic(w)) for w in windows] or [0])

    def features(self, text: bytes) -> list[float]:
        """Largest saving, mean of the three largest, mean, and share of clear savings."""
        saved = np.sort(self.savings(text))
        return [float(saved[-1]), float(saved[-3:].mean()), float(saved.mean()), float((saved > 3).mean())]


def train(texts: list[bytes], toxic: np.ndarray, common_words: int = 40) -> tuple[tuple[bytes, bytes], AdditiveModel]:
    """Dictionaries from one half of the labelled texts, thresholds from the other.

    Thresholds are fine enough to part off toxic texts that are one in 400.
    """
    half = np.arange(len(texts)) % 2 == 0
    groups = [[texts[i] for i in np.flatnonzero(half & (toxic == label))] for label in (1, 0)]
    words = Counter(w for text in groups[1] for w in set(text.translate(LETTERS).split()))
    usual = b"\n".join(MARK + w for w, _ in sorted(words.items(), key=lambda x: (-x[1], x[0]))[:common_words])
    pieces = telling_pieces(*groups) if all(groups) else []
    contents = b"\n".join([*pieces, usual]) + OPENING, usual + OPENING
    distance = Distance(*contents)
    x = np.array([distance.features(texts[i]) for i in np.flatnonzero(~half)]).reshape(-1, 4)
    return contents, AdditiveModel.fit(x, toxic[~half].astype(float), rounds=60, bins=400)


def score_toxicity(docs: DataFrame, labels: DataFrame, max_training_rows: int = 8_000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    ``labels`` holds ``doc_id`` and ``toxic`` (1 is toxic). At most
    ``max_training_rows`` labelled documents, picked by a hash of the id, train
    the dictionaries and thresholds; a third of the ids never does. Null texts
    score like empty ones; null labels are ignored; repeated rows are scored
    each; without labels every score is 0.5. ``predicted`` is 1 from a score of 0.7.
    """
    known = (labels.where(F.col("toxic").isNotNull() & ~held_out("doc_id", 3, 1))
             .select("doc_id", "toxic").dropDuplicates(["doc_id"]))
    known = smallest_hashes(known, "doc_id", max_training_rows, known.count())
    rows = (docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(known, "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(max_training_rows).collect())
    contents, model = train([bytes(r.text or b"") for r in rows], np.array([r.toxic for r in rows], int))
    ready: list[Distance] = []  # one for each Python worker

    def work(ids, texts):
        if not ready:
            ready.append(Distance(*contents))
        x = np.array([ready[0].features(t or b"") for t in texts]).reshape(-1, 4)
        return {"doc_id": ids, "score": model.score(x)}

    return map_texts(docs, ["doc_id", F.col("text").cast("binary")], "doc_id long, score double", work).select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    return score_toxicity(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))
