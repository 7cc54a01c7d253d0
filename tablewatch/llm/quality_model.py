"""Score texts for quality with pooled word vectors and a small network.

Word vectors are made by random indexing: every word has a fixed sparse random vector,
and a word's context vector is the sum of its neighbours'. A document is the mean of
its words' vectors and of those of their shapes (``Xx.`` for ``Word.``), so that words
never met before count too, and of a mark for words that repeat the one before. A
two-layer network maps this to a probability, calibrated by a temperature on documents
kept from its training.

It is fitted on a bounded sample of labelled documents, drawn for each label so that a rare
one is learnt too; scores then allow for how often each label really occurs. Empty and null texts score as a
document without words; equal texts score alike; very long texts are read whole. Without
labels of both kinds every text scores the mean label (0.5 without any).
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.batches import add_columns

#: Labelled documents on which the model is fitted.
SAMPLE = 2000
DIMENSIONS, NONZERO, HIDDEN = 48, 6, 24
#: Words seen less often in the sample count by their shape only.
MIN_COUNT = 20
REMEMBERED_WORDS = 700_000
REPEAT = "\n="

_RUNS = [(re.compile(r"[^\W\d_a-z]+"), lambda m: "X" if m[0].isupper() else "x"), (re.compile(r"[a-z]+"), "x"),
         (re.compile(r"\d+"), "0"), (re.compile(r"x{2,}"), "x"), (re.compile(r"(\W)\1+"), r"\1\1")]


def shape(word: str) -> str:
    """``word`` with its runs of letters and digits shortened to one sign each."""
    for pattern, sign in _RUNS:
        word = pattern.sub(sign, word)
    return "\n" + word[:12]


def index_vector(word: str) -> np.ndarray:
    rng = np.random.default_rng(zlib.crc32(word.encode("utf-8", "surrogatepass")))
    vector = np.zeros(DIMENSIONS)
    vector[rng.choice(DIMENSIONS, NONZERO, replace=False)] = rng.choice([-1, 1], NONZERO)
    return vector


class Model(NamedTuple):
    rows: dict[str, int]  # of words and shapes in ``vectors``
    vectors: np.ndarray
    layers: list[np.ndarray]
    temperature: float
    #: Log odds of label 1 among all labels, less those in the sample.
    shift: float


def word_vectors(texts: list[list[str]]) -> tuple[dict[str, int], np.ndarray]:
    """Vectors of the shapes and frequent words of ``texts``; the first row is for the rest."""
    counts = Counter(word for text in texts for word in text)
    names = sorted(word for word, n in counts.items() if n >= MIN_COUNT)
    names = ["", REPEAT, *names, *sorted({shape(word) for word in counts})]
    rows = {name: i for i, name in enumerate(names)}
    own = np.array([index_vector(name) for name in names])
    context = np.zeros_like(own)
    for text in texts:
        shapes = np.array([rows[shape(word)] for word in text], int)
        words = np.array([rows.get(word, 0) for word in text], int)
        for ids in (shapes, words):
            np.add.at(context, ids[1:], own[shapes[:-1]])
            np.add.at(context, ids[:-1], own[shapes[1:]])
    context /= np.maximum(1e-9, np.linalg.norm(context, axis=1, keepdims=True))
    vectors = np.concatenate([own / NONZERO ** 0.5, context], 1)
    vectors[0] = 0
    return rows, vectors


def pooled(words: np.ndarray, shapes: np.ndarray, repeats: int, vectors: np.ndarray) -> np.ndarray:
    """A document's vector: its words', its shapes' and the share of repeated words."""
    n = max(1, len(words))
    return np.concatenate([vectors[words].sum(0) / n, vectors[shapes].sum(0) / n,
                           vectors[1] * repeats / n, [np.log1p(len(words)) / 10]])


def network(x: np.ndarray, layers: list[np.ndarray]) -> np.ndarray:
    """The logit of each row."""
    w1, b1, w2, b2 = layers
    return np.tanh(x @ w1 + b1) @ w2 + b2


def fit_network(x: np.ndarray, y: np.ndarray, steps: int = 600, rate: float = 0.01) -> tuple[list[np.ndarray], float]:
    """Weights by gradient descent (Adam) on four fifths of the rows, and the temperature
    that fits the others best."""
    rng = np.random.default_rng(3)
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    kept = np.arange(len(y)) % 5 == 0
    tx, ty = x[~kept], y[~kept]
    mean, square = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, steps + 1):
        hidden = np.tanh(tx @ layers[0] + layers[1])
        error = (1 / (1 + np.exp(-(hidden @ layers[2] + layers[3]))) - ty) / len(ty)
        back = np.outer(error, layers[2]) * (1 - hidden ** 2)
        for i, slope in enumerate([tx.T @ back, back.sum(0), hidden.T @ error, error.sum(keepdims=True)]):
            slope = slope + 1e-5 * layers[i]
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.999 * square[i] + 0.001 * slope ** 2
            layers[i] = layers[i] - rate * (mean[i] / (1 - 0.9 ** step)) / (
                np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-8)
    logits, sides = network(x[kept], layers), 1 - 2 * y[kept]
    loss = lambda t: np.logaddexp(0, sides * logits / t).sum()
    return layers, float(min(np.geomspace(0.25, 8, 41), key=loss))


def _repeats(words: list[str]) -> int:
    return sum(map(eq, words, words[1:]))


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model | float:
    """A model from about ``sample`` of the ``labels`` (doc_id, quality 0 or 1), chosen by a
    hash, or the mean label if they are all alike. Each label may fill half the sample,
    and more where the other one can't."""
    known = labels.where("quality in (0, 1)").select("doc_id", "quality")
    counts = known.agg(F.expr("count_if(quality = 0)"), F.expr("count_if(quality = 1)")).first()
    if min(counts) == 0:
        return counts[1] / sum(counts) if sum(counts) else 0.5
    wanted = [max(sample / 2, sample - other) for other in reversed(counts)]
    share = F.when(F.col("quality") == 1, min(1.0, wanted[1] / counts[1])).otherwise(min(1.0, wanted[0] / counts[0]))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < share * (1 << 40))
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # ``sample`` rows
            .toPandas().sort_values("doc_id"))
    y = rows["quality"].to_numpy(float)
    if len(set(y)) < 2:
        return counts[1] / sum(counts)
    shift = np.log(counts[1] / counts[0]) - np.log(y.sum() / (1 - y).sum())
    texts = [(text or "").split() for text in rows["text"]]
    names, vectors = word_vectors(texts)
    x = np.array([pooled(np.array([names.get(w, 0) for w in t], int), np.array([names[shape(w)] for w in t], int),
                         _repeats(t), vectors) for t in texts])
    return Model(names, vectors, *fit_network(x, y), float(shift))


def score(documents: DataFrame, model: Model | float) -> DataFrame:
    """Per document (doc_id, text): doc_id and score, the chance that its label is 1."""
    def start() -> Callable:
        known: dict[str, int] = {}

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            if isinstance(model, float):
                return [pa.array([model] * batch.num_rows, pa.float64())]
            size = len(model.vectors)
            texts = [(text or "").split() for text in batch["text"].to_pylist()]
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            for word in set().union(*texts).difference(known):
                known[word] = model.rows.get(word, 0) * size + model.rows.get(shape(word), 0)
            x = []
            for words in texts:
                ids = np.fromiter(map(known.__getitem__, words), "i8", len(words))
                x.append(pooled(ids // size, ids % size, _repeats(words), model.vectors))
            odds = network(np.array(x), model.layers) / model.temperature + model.shift
            return [pa.array(1 / (1 + np.exp(-odds)))]
        return compute

    return add_columns(documents.select("doc_id", "text"), "score double", start, keep=["doc_id"])
