"""The n-gram join against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tablewatch.llm import ngram_join

SCHEMA = "doc_id long, text string, class string, n long"


def plain_components(texts):
    """n_shingles and component of each text, from all pairs."""
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    parent = list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: (len(s), root(i)) for i, s in enumerate(sets)}


def words(rng, n):
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]


def edited(rng, text, n):
    text = list(text)
    for at in rng.sample(range(len(text)), min(n, len(text))):
        text[at] = words(rng, 1)[0]
    return " ".join(text)


def found(df):
    rows = df.collect()
    assert len({r["doc_id"] for r in rows}) == len(rows)
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}


@pytest.mark.parametrize("first, block", [(16, 1_000_000), (2, 3000)])
def test_components_match_brute_force(spark, monkeypatch, first, block):
    monkeypatch.setattr(ngram_join, "FIRST", first)
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    monkeypatch.setattr(ngram_join, "MOST_SENT", block // 1000)
    rng = random.Random(11)
    originals = [words(rng, n) for n in (6, 9, 25, 60, 150, 400)]
    texts = [edited(rng, o, rng.choice([0, 1, 1, 2, 3, 5])) for o in originals for _ in range(12)]
    versions, common = words(rng, 150), words(rng, 60)
    for _ in range(60):  # each differs a little from the one before, and much from the first
        versions[rng.randrange(150)] = words(rng, 1)[0]
        texts.append(" ".join(versions))
    texts += [" ".join(common + words(rng, rng.choice([3, 8, 15, 40]))) for _ in range(60)]
    texts += [None, "", " \n", "two words", "TWO\twords", "two words.", "Été  x", "été  x",
              texts[40].upper(), *[texts[30]] * 20]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    assert found(ngram_join.linked_documents(docs)) == plain_components(texts)


def test_shared_prefix_elements_lose_no_link():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 62, 300)
    sets = [np.unique(np.concatenate([rng.choice(base, rng.integers(1, 300), replace=False),
                                      rng.integers(0, 1 << 62, rng.integers(0, 30))])) for _ in range(150)]
    sets += [base[:i] for i in range(1, 40)]
    n, yes = len(sets), np.ones(len(sets), bool)
    pairs = ngram_join.linked_classes(np.concatenate(sets), np.array(list(map(len, sets))), np.zeros(n, "i8"),
                                      np.arange(n), yes, yes)
    expected = {(i, j) for i in range(n) for j in range(n) if i != j and 100 * len(np.intersect1d(
        sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))}
    assert set(map(tuple, pairs.tolist())) == expected


def test_no_documents(spark):
    assert ngram_join.linked_documents(spark.createDataFrame([], SCHEMA)).count() == 0
