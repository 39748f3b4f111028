"""Text quality by a generalised additive model with pairwise interactions.

A text's score is the sum of one table lookup per feature and one per pair of
features. The tables are learned by cyclic boosting: feature after feature, a
shallow tree fits what the model still gets wrong and is added to that
feature's table; pairs follow once single features are done. The model is
fitted on a bounded sample of labelled rows and applied to every document.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.llm.common import map_texts, read, save, smallest_hashes

SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
LOUD = np.frombuffer(b"!?", np.uint8)
STOPS = np.frombuffer(b".,;:", np.uint8)
FEATURES = ("log_words", "word_length", "upper", "digits", "symbols", "loud", "stops",
            "words_per_line", "repeated_lines", "distinct_words", "doubled_words", "distinct_triples")


def features(text: bytes) -> list[float]:
    """Shape of one whole text, one number per name in ``FEATURES``."""
    words = text.split()
    n = max(len(words), 1)
    count = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    letters = max(int(count[65:91].sum() + count[97:123].sum()), 1)
    solid = max(len(text) - int(count[[9, 10, 11, 12, 13, 32]].sum()), 1)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [np.log1p(len(words)), solid / n, count[65:91].sum() / letters, count[48:58].sum() / solid,
            count[SYMBOLS].sum() / solid, count[LOUD].sum() / solid, count[STOPS].sum() / solid,
            np.log1p(len(words) / max(len(lines), 1)), 1 - len(set(lines)) / max(len(lines), 1),
            len(set(words)) / n, sum(map(eq, words, words[1:])) / n,
            len(set(zip(words, words[1:], words[2:]))) / max(len(words) - 2, 1)]


def _leaf(g, h):
    return g / (h + 1.0)


def _gain(g, h):
    return g * g / (h + 1.0)


def _tree(g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """A step function over bins with gradients ``g`` and weights ``h``."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    if depth and len(g) > 1:
        gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)
        cut = int(np.argmax(gains)) + 1
        if gains[cut - 1] > _gain(g.sum(), h.sum()) + 1e-9:
            return np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])
    return np.full(len(g), _leaf(g.sum(), h.sum()))


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """The best step function over a grid with one cut along each side, and its gain."""
    G, H = g.cumsum(0).cumsum(1), h.cumsum(0).cumsum(1)
    parts = []
    for S in (G, H):
        a = S[:-1, :-1]
        b, c = S[:-1, -1:] - a, S[-1:, :-1] - a
        parts.append((a, b, c, S[-1, -1] - a - b - c))
    gains = sum(_gain(x, y) for x, y in zip(*parts))
    i, j = np.unravel_index(np.argmax(gains), gains.shape)
    table = np.empty_like(g)
    spots = ((slice(0, i + 1), slice(0, j + 1)), (slice(0, i + 1), slice(j + 1, None)),
             (slice(i + 1, None), slice(0, j + 1)), (slice(i + 1, None), slice(j + 1, None)))
    for spot, x, y in zip(spots, *parts):
        table[spot] = _leaf(x[i, j], y[i, j])
    return table, float(gains[i, j] - _gain(g.sum(), h.sum()))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AdditiveModel:
    """Lookup tables over binned features; a score is the sigmoid of their sum."""

    cuts: list[np.ndarray]
    coarse: list[np.ndarray]
    bias: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.15,
            bins: int = 32, pairs: int = 8) -> AdditiveModel:
        """Learn from rows ``x`` with labels ``y`` of 0 and 1; no rows score 0.5."""
        edges = lambda column, n: np.unique(np.quantile(column, np.linspace(0, 1, n + 1)[1:-1])) \
            if len(column) else np.zeros(0)
        model = cls([edges(c, bins) for c in x.T], [edges(c, 8) for c in x.T])
        model.tables = [np.zeros(len(c) + 1) for c in model.cuts]
        if not len(y):
            return model
        share = np.clip(y.mean(), 0.01, 0.99)
        model.bias = float(np.log(share / (1 - share)))
        fine = [np.searchsorted(c, v, side="right") for c, v in zip(model.cuts, x.T)]
        total = np.full(len(y), model.bias)
        for _ in range(rounds):
            for k, at in enumerate(fine):
                p, n = _sigmoid(total), len(model.tables[k])
                step = rate * _tree(np.bincount(at, y - p, n), np.bincount(at, p * (1 - p), n), 2)
                model.tables[k] += step
                total += step[at]
        rough = [np.searchsorted(c, v, side="right") for c, v in zip(model.coarse, x.T)]

        def grid(i: int, j: int) -> tuple[np.ndarray, float]:
            shape, p = (len(model.coarse[i]) + 1, len(model.coarse[j]) + 1), _sigmoid(total)
            at = rough[i] * shape[1] + rough[j]
            sums = (np.bincount(at, v, shape[0] * shape[1]).reshape(shape) for v in (y - p, p * (1 - p)))
            return _quadrants(*sums)

        usable = [k for k, c in enumerate(model.coarse) if len(c)]
        ranked = sorted(combinations(usable, 2), key=lambda ij: -grid(*ij)[1])[:pairs]
        for _ in range(rounds // 3):
            for i, j in ranked:
                step = rate * grid(i, j)[0]
                model.pairs[i, j] = model.pairs.get((i, j), 0) + step
                total += step[rough[i], rough[j]]
        return model

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.bias)
        for cuts, table, column in zip(self.cuts, self.tables, x.T):
            total += table[np.searchsorted(cuts, column, side="right")]
        for (i, j), table in self.pairs.items():
            total += table[tuple(np.searchsorted(self.coarse[k], x[:, k], side="right") for k in (i, j))]
        return _sigmoid(total)


def held_out(doc_id: str, parts: int, part: int) -> Column:
    """Whether a document is kept from training: CRC-32 of its id as text, mod ``parts``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part


def score_quality(docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    ``labels`` holds ``doc_id`` and ``quality`` (1 is good). At most
    ``max_training_rows`` labelled rows, picked by a hash of the id, train the
    model; a quarter of the ids never does. Null texts score like empty ones;
    null labels are ignored; repeated rows are scored each; without labels every
    score is 0.5. ``predicted`` is 1 from a score of 0.7.
    """
    def work(ids, texts):
        return {"doc_id": ids, "x": [features(t or b"") for t in texts]}

    shapes = save(map_texts(docs, ["doc_id", F.col("text").cast("binary")],
                            "doc_id long, x array<double>", work), "features")
    known = labels.where("quality is not null").select(F.col("doc_id"), F.col("quality").cast("double"))
    known = known.where(~held_out("doc_id", 4, 2))
    sample = (shapes.join(smallest_hashes(known, "doc_id", max_training_rows, known.count()), "doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_training_rows).toPandas())
    x = np.array(sample["x"].tolist()).reshape(len(sample), len(FEATURES))
    model = AdditiveModel.fit(x, sample["quality"].to_numpy())

    def apply(ids, rows):
        return {"doc_id": ids, "score": model.score(np.array(rows).reshape(len(rows), len(FEATURES)))}

    scored = map_texts(shapes, ["doc_id", "x"], "doc_id long, score double", apply)
    return scored.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return score_quality(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))
