"""Spelling variants against comparing every word with every other."""

import random

from offerlake.llm.spelling import near_words, spelling_variants


def _near(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_near_words_equal_brute_force(spark):
    draw = random.Random(5)
    words = {"".join(draw.choices("abé", k=draw.randint(6, 9))) for _ in range(400)}
    counts = {w: draw.randint(1, 9) for w in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    expected = {}
    for word in words:
        near = [w for w in words if _near(word, w)]
        if near:
            best = min(near, key=lambda w: (-counts[w], w))
            expected[word] = (len(near), best, counts[best])
    for cell_words in (8192, 20):
        found = {r.word: (r.n_near, r.best, r.best_n) for r in near_words(table, cell_words).collect()}
        assert found == expected


def test_variants_follow_their_forms(spark):
    # Made-up texts with misspelt words.
    texts = ["harbour " * 150, "Harbor " * 30 + "HARBOUR", "harbo " * 9, "harbors," * 6, "Éclairs éclairs " * 5,
             None, "", "harbour", "rare words only"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    found = {r.word: tuple(r)[1:] for r in spelling_variants(docs).collect()}
    assert found == {
        "harbour": (None, "harbour", 152, 1, None),
        "harbor": ("harbour", "harbour", 30, 2, 152),
        "harbors": ("harbor", "harbour", 6, 1, 30),
        "Éclairs": (None, "Éclairs", 5, 1, None),
        "éclairs": (None, "éclairs", 5, 1, None),
    }


def test_no_texts(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
