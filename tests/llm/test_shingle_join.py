"""The shingle join against comparing every text with every other."""

import random

import numpy as np
import pytest

from offerlake.llm import shingle_join
from offerlake.llm.shingle_join import Region, similar_documents


def _expected(texts, words, percent):
    def shingles(text):
        found = (text or "").lower().split()
        return {" ".join(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    pairs = [(i, j) for i in sets for j in sets if i < j and sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    for _ in sets:
        for i, j in pairs:
            group[i] = group[j] = min(group[i], group[j])
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: families that drift apart, shared passages, copies and odd ones."""
    draw = random.Random(3)

    def prose(n):
        return [f"w{draw.randrange(500)}" for _ in range(n)]

    found = []
    for _ in range(6):
        text = prose(draw.randint(12, 150))
        for _ in range(12):
            found.append(" ".join(text))
            text = list(text)
            for _ in range(draw.randint(0, max(1, len(text) // 30))):
                text[draw.randrange(len(text))] = f"new{draw.randrange(10**6)}"
    passages = [prose(40) for _ in range(4)]
    for _ in range(40):
        found.append(" ".join(sum(draw.sample(passages, 2), []) + prose(draw.randint(0, 16))))
    found += ["a b", "A  b", "a b c", "one two three four", "one two three four five", None, "", " \t", " ".join(prose(4000))]
    draw.shuffle(found)
    return dict(enumerate(found))


@pytest.mark.parametrize("percent, common", [(85, 1000), (60, 3)])
def test_groups_equal_brute_force(spark, texts, percent, common, monkeypatch):
    monkeypatch.setattr(shingle_join, "COMMON", common)
    docs = spark.createDataFrame([(i, t, 1, 1) for i, t in texts.items()], "doc_id long, text string, n long, region long")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, 4, percent).collect()}
    assert found == _expected(texts, 4, percent)


def test_region_finds_every_link_between_groups():
    draw = np.random.default_rng(1)
    base = [np.unique(draw.integers(0, 10**9, 60)) for _ in range(12)]
    sets = [np.unique(np.concatenate([draw.choice(b, 57, replace=False), draw.integers(0, 10**9, draw.integers(1, 9))]))
            for b in base for _ in range(9)]
    region = Region(sets, np.arange(len(sets)), np.zeros(len(sets)), 85)
    region.join(np.arange(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            common = len(np.intersect1d(sets[i], sets[j]))
            linked = 100 * common >= 85 * (len(sets[i]) + len(sets[j]) - common)
            assert not linked or region.groups[i] == region.groups[j]


def test_repeated_rows_and_no_rows(spark):
    schema = "doc_id long, text string"
    rows = [(7, "one two three four five six"), (7, "one two three four five six"), (5, "One two three four five six"), (9, None)]
    found = sorted(tuple(r) for r in similar_documents(spark.createDataFrame(rows, schema)).collect())
    assert found == [(5, 2, 5), (7, 2, 5), (7, 2, 5), (9, 0, 9)]
    assert similar_documents(spark.createDataFrame([], schema)).count() == 0


def test_sketches_tell_long_texts_apart():
    """Sets with 70% in common differ in more bits than linked sets could."""
    draw = np.random.default_rng(2)
    base = np.unique(draw.integers(-2**63, 2**63 - 1, 5000))
    other = np.unique(np.concatenate([base[:4100], draw.integers(-2**63, 2**63 - 1, 900)]))
    bits = np.bitwise_count((shingle_join.parity(base) ^ shingle_join.parity(other)).view(np.uint64)).sum()
    assert bits <= len(np.setxor1d(base, other))
    assert bits * 185 > (len(base) + len(other)) * 15


@pytest.mark.parametrize("percent", [85, 40])
def test_texts_with_sketches_of_different_lengths_link(spark, percent):
    """Made-up texts that grow from below 1,024 shingles to above, each linked with the next."""
    draw = random.Random(4)
    text = [f"w{draw.randrange(10**6)}" for _ in range(2800)]
    ends = [900, 1020, 1150, 1290] if percent == 85 else [500, 1100, 2600]
    docs = dict(enumerate([" ".join(text[:end]) for end in ends] + [" ".join(text[::-1])]))
    found = similar_documents(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), 4, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _expected(docs, 4, percent)
    assert {r.component_id for r in found} == {0, len(ends)}
