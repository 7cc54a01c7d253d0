"""Operators that compare documents with each other, against brute-force versions, with
nulls, empty texts, ties, repeated rows, empty tables and a group of many copies."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablewatch.llm import mixing, near_duplicates, queries, repeats, token_files
from tablewatch.session import prepare

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, texts, sources="a"):
    return spark.createDataFrame(
        [(i, t, "en", s, len(t or "")) for i, (t, s) in enumerate(zip(texts, list(sources) * len(texts)))], SCHEMA)


def rows(df):
    return {r["doc_id"]: r for r in df.collect()}


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))


def removed_bytes(texts, length):
    """For each text, a flag for every byte that some repeated string covers."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + length] for r in raw for i in range(len(r) - length + 1))
    flags = []
    for r in raw:
        gone = np.zeros(len(r), bool)
        for i in range(len(r) - length + 1):
            if seen[r[i:i + length]] > 1:
                gone[i:i + length] = True
        flags.append(gone)
    return raw, flags


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(5)
    passage, other = words(rng, 80), words(rng, 58)[:400]
    texts = [None, "", words(rng, 100), words(rng, 30) + passage + words(rng, 40), passage[:-1] + "é" + other,
             words(rng, 9) + other + words(rng, 9), other[:-1], "ab" * 700, passage[60:470] + "x" + passage[60:459],
             *[words(random.Random(9), 120)] * 12, passage[:250] + words(rng, 3) + passage[250:]]
    raw, flags = removed_bytes(texts, 400)
    found = rows(repeats.remove_repeats(table(spark, texts)))
    for i, (text, gone) in enumerate(zip(raw, flags)):
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        kept = bytes(np.frombuffer(text, "u1")[~gone])
        assert tuple(found[i]) == (i, len(text), int(gone.sum()), spans, kept), i


def test_repeated_passages_of_an_empty_table(spark):
    assert repeats.remove_repeats(table(spark, ["x"]).limit(0)).count() == 0


def test_a_common_passage_is_not_left_to_one_task(spark):
    passage = words(random.Random(6), 58)[:400]
    documents = table(spark, [chr(0x80 + i) + passage for i in range(1_280)])
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1",  # as in a large table
               "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        found = repeats.repeated_windows(documents)
        tasks = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name in changed:
            spark.conf.unset(name)
    assert sum(tasks) >= 1_280 and max(tasks) <= sum(tasks) / 2


def edited(rng, text, n):
    parts = text.split()
    for at in rng.sample(range(len(parts)), n):
        parts[at] = words(rng, 1)
    return " ".join(parts)


def test_near_duplicate_classes_match_brute_force(spark):
    rng = random.Random(3)
    line = words(rng, 60)
    originals = [words(rng, 200) for _ in range(6)]
    texts = originals + [edited(rng, o, rng.choice([0, 1, 2, 3])) for o in originals for _ in range(6)]
    texts += [line + " " + words(rng, 50) for _ in range(30)]  # alike, but by half only
    texts += [None, "", "...", "two words", "Two, words!", "one", originals[0].upper()]
    sets = [set(near_duplicates.elements(t).tolist()) for t in texts]
    parent = list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])
    for i, a in enumerate(sets):
        for j in range(i):
            if a and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    docs = table(spark, texts)
    found = rows(near_duplicates.near_duplicate_classes(docs))
    assert {i: r["class_id"] for i, r in found.items()} == {i: root(i) for i in range(len(texts))}
    left = near_duplicates.one_of_each(docs.union(docs))
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted({root(i) for i in range(len(texts))})


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 1 << 63, 900).astype("u8")
    b = np.concatenate([a[:800], rng.integers(0, 1 << 63, 100).astype("u8")])
    one, two, again = near_duplicates.signatures([a, b, a[::-1]], 2000)
    assert (one == again).all()
    assert (one == two).mean() == pytest.approx(0.8, abs=0.04)


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicate_classes(table(spark, ["x"]).limit(0)).count() == 0


def test_targets_stop_at_twice_the_size():
    sizes = {"b": 100, "a": 1000, None: 10, "c": 0}
    targets = mixing.target_sizes(sizes, lambda rank: (3, 1, 2)[rank % 3], 1.5)
    assert sum(targets.values()) == pytest.approx(1.5 * 1110)
    assert targets == pytest.approx({"a": 1445.0, "b": 200.0, None: 20.0, "c": 0.0})


def test_split_blocks_keeps_all_counts():
    counts = np.array([1000, 3, 0, 77])
    table_ = mixing.split_blocks(counts, 13, 5)
    assert (table_.sum(0) == counts).all() and (table_ >= 0).all()
    assert table_.sum(1).max() - table_.sum(1).min() <= 1
    assert (table_ == mixing.split_blocks(counts, 13, 5)).all()


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(2)
    texts = [words(rng, rng.choice([0, 5, 20, 400])) for _ in range(600)] + [None, ""]
    docs = table(spark, texts, ["a", "b", "a", "c", None, "a"])
    sizes = mixing.word_counts(docs)
    found = mixing.mix(sizes, queries.mix_targets)
    got = found.toPandas()
    assert len(got) == len(texts) and (got["taken"] <= 2 * got["size"]).all()
    for _, part in got.groupby("source", dropna=False):
        assert part["taken"].sum() == pytest.approx(part["target"].iloc[0], abs=20)
    again = mixing.mix(sizes, queries.mix_targets).toPandas()
    assert got.sort_values("doc_id").values.tolist() == again.sort_values("doc_id").values.tolist() or (
        got.sort_values("doc_id").reset_index(drop=True).equals(again.sort_values("doc_id").reset_index(drop=True)))
    mixed = mixing.mixed_documents(docs, queries.mix_targets)
    assert mixed.columns == docs.columns
    copies = Counter(r["doc_id"] for r in mixed.collect())
    assert copies == {r.doc_id: r.repeats for r in got.itertuples() if r.repeats}
    assert mixing.mix(sizes.limit(0), queries.mix_targets).count() == 0


def test_copies_in_a_mix_lie_apart(spark):
    docs = table(spark, [f"{i} b c" for i in range(400)], ["a", "b"]).withColumnRenamed("lang", "copy")
    docs = docs.withColumnRenamed("n_chars", "mixed")
    mixed = mixing.mixed_documents(docs, lambda sizes: {s: 2 * n for s, n in sizes.items()})
    assert mixed.columns == docs.columns
    ids = [r["doc_id"] for r in mixed.collect()]
    assert sorted(ids) == sorted(list(range(400)) * 2)
    assert sum(a == b for a, b in zip(ids, ids[1:])) < 40


def test_token_files_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer
    vocabulary = queries.vocabulary_file()
    tokenizer = Tokenizer.from_file(vocabulary)
    texts = ["Hello, World. It's 12.5!", None, "", "a..b ., c,d e.\n\tÉté ΣΑΣ İx", "<|endoftext|> <|ENDOFTEXT|> x",
             "tab\tand space \x1c é", "word. " * 5000, "Hello, World. It's 12.5!", "KAD\u0130. \u0130,"]
    docs = table(spark, texts)
    docs = docs.union(docs.where("doc_id = 0"))
    path = str(tmp_path / "tokens")
    token_files.write_tokens(docs, path, vocabulary, 2)
    tokens = token_files.read_tokens(spark, path)
    sums = {r["start"]: r for r in token_files.token_checksums(tokens).collect()}
    start = 0
    for i, text in [(0, texts[0]), *enumerate(texts)]:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert tuple(sums[start]) == (i, start, len(ids), crc), text
        start += len(ids)
    assert any(name.endswith(".parquet") for name in os.listdir(path))


def test_texts_reach_python_workers_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    found = prepare(spark).range(0, 5000, 1, 1).mapInArrow(sizes, "n long").collect()
    assert [r.n for r in found] == [2000, 2000, 1000]


def test_a_known_word_is_not_encoded_again_for_its_closing_marks():
    from tokenizers import Tokenizer
    path = queries.vocabulary_file()
    with open(path, encoding="utf-8") as file:
        encoder = token_files._Encoder(file.read(), 2)
    encoded, learn = [], encoder._learn
    encoder._learn = lambda words: (encoded.append(set(words)), learn(words))
    text = "Déjà?! words!?... words don't"  # made up for the test
    encoder(["words déjà"])
    whole = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder([text])[0], "<i4").tolist() == [*whole, 2]
    assert encoded[1] == {"?!", "!?...", "don't"}


def test_token_files_in_the_order_of_the_input(spark, tmp_path):
    docs = table(spark, [f"word {i}" for i in range(50)]).orderBy("text").coalesce(1)
    path = str(tmp_path / "tokens")
    token_files.write_tokens(docs, path, queries.vocabulary_file(), 2, by_id=False)
    found = token_files.read_tokens(spark, path).orderBy("start").collect()
    assert [r["doc_id"] for r in found] == [r["doc_id"] for r in docs.collect()]


def test_token_files_of_an_empty_table(spark, tmp_path):
    path = str(tmp_path / "none")
    token_files.write_tokens(table(spark, ["x"]).limit(0), path, queries.vocabulary_file(), 2)
    assert token_files.token_checksums(token_files.read_tokens(spark, path)).count() == 0
