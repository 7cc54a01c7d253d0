"""Tell a text's language by unigram probabilities of word pieces.

Pieces come from a fixed public vocabulary. A word's probability in a language is the
sum over all its segmentations of the product of their pieces' probabilities, found by
the forward algorithm; a text's is the product over its words. The probabilities are
fitted by expectation maximisation on a bounded sample of labelled documents.

Words are runs of letters in lower case. Texts without a letter, null ones too, are
``und`` with score 0. Letters outside the vocabulary count alike in every language.
Repeated rows give equal results; without any labelled document all texts are ``und``.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.batches import add_columns

#: Documents of the sample on which the probabilities are fitted, and how many of them
#: a language has at least (all it has, if fewer).
SAMPLE, LEAST = 1000, 100
#: Longer pieces are left out, longer words are read in parts.
PIECE, WORD = 8, 24
ROUNDS = 2
REMEMBERED_WORDS = 500_000
UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")


def letter_runs(token: str) -> list[str]:
    """The runs of letters in ``token``. Signs such as one half or a raised two are no letters."""
    found = LETTERS.findall(token)
    if all(map(str.isalpha, found)):
        return found
    return "".join(c if c.isalpha() else " " for c in token).split()


def vocabulary(model_file: str) -> list[str]:
    """Letter pieces of a sentencepiece model, in lower case."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=model_file)
    pieces = (model.id_to_piece(i).replace("▁", "").lower() for i in range(model.get_piece_size()))
    return sorted({p for p in pieces if len(p) <= PIECE and LETTERS.fullmatch(p)})


class Pieces:
    """The places of known pieces in words."""

    def __init__(self, pieces: list[str]):
        self.ids = {piece: i + 1 for i, piece in enumerate(pieces)}  # 0: any other letter

    def table(self, words: list[str]) -> np.ndarray:
        """For word, end and length: the piece there, or -1."""
        out = np.full((len(words), max(map(len, words), default=0) + 1, PIECE + 1), -1, "i4")
        get = self.ids.get
        for w, word in enumerate(words):
            for end in range(1, len(word) + 1):
                out[w, end, 1] = get(word[end - 1:end], 0)
                for size in range(2, min(end, PIECE) + 1):
                    if (piece := get(word[end - size:end])) is not None:
                        out[w, end, size] = piece
        return out


def forward(table: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """For word and end: the summed probability of all segmentations up to there, by
    language. ``chances`` has a row for each piece and a last one of zeros."""
    sums = np.zeros((*table.shape[:2], chances.shape[1]))
    sums[:, 0] = 1
    for end in range(1, table.shape[1]):
        for size in range(1, min(end, PIECE) + 1):
            sums[:, end] += sums[:, end - size] * chances[table[:, end, size]]
    return sums


def backward(table: np.ndarray, chances: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The same from there to the word's end."""
    sums = np.zeros((*table.shape[:2], chances.shape[1]))
    sums[np.arange(len(lengths)), lengths] = 1
    for start in range(table.shape[1] - 2, -1, -1):
        for size in range(1, min(table.shape[1] - 1 - start, PIECE) + 1):
            sums[:, start] += sums[:, start + size] * chances[table[:, start + size, size]]
    return sums


def _parts(word: str) -> list[str]:
    return [word[i:i + WORD] for i in range(0, len(word), WORD)]


def fit(words: dict[str, np.ndarray], pieces: list[str], n_languages: int) -> np.ndarray:
    """Piece probabilities by language from the counts of words in each."""
    finder, names = Pieces(pieces), sorted(words, key=lambda word: (len(word), word))
    parts = [names[at:at + 5000] for at in range(0, len(names), 5000)]
    tables = [(finder.table(part), np.array([len(w) for w in part]), np.array([words[w] for w in part]))
              for part in parts]
    chances = np.zeros((len(pieces) + 2, n_languages))
    chances[:-1] = 1 / (len(pieces) + 1)
    for _ in range(ROUNDS):
        expected = np.full_like(chances, 0.1)
        for table, lengths, counts in tables:
            ahead, behind = forward(table, chances), backward(table, chances, lengths)
            weight = counts / np.maximum(behind[:, 0], 1e-300)
            for end in range(1, table.shape[1]):
                for size in range(1, min(end, PIECE) + 1):
                    found = table[:, end, size]
                    some = found >= 0
                    np.add.at(expected, found[some], (ahead[:, end - size] * behind[:, end] * weight)[some]
                              * chances[found[some]])
        chances[:-1] = expected[:-1] / expected[:-1].sum(0)
        chances[0] = 1e-7
    return chances


def train(documents: DataFrame, pieces: list[str], sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages and piece probabilities from about ``sample`` of ``documents`` (text,
    lang), chosen by a hash of the text. Rare languages get more than their share, so
    that every language with a word is learnt."""
    known = documents.where(F.col("lang").isNotNull() & F.regexp_like("text", F.lit(r"\p{L}"))).select(
        "lang", "text", (F.xxhash64("text") / 2.0 ** 64 + 0.5).alias("place"))
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"), F.min("place").alias("first")).collect()
    total = sum(r["n"] for r in sizes)
    # At least the first text: copies of a few texts may all lie beyond the share.
    limits = documents.sparkSession.createDataFrame(
        [(r["lang"], max(sample / total, LEAST / r["n"], r["first"])) for r in sizes],
        "lang string, last double")
    chosen = known.join(F.broadcast(limits), "lang").where("place <= last")  # a row for each language
    rows = (chosen.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
            .where("word != ''").groupBy("lang", "word").count().collect())
    languages = sorted({r["lang"] for r in rows})
    words: dict[str, np.ndarray] = {}
    for row in rows:
        for part in _parts(row["word"]):
            words.setdefault(part, np.zeros(len(languages)))[languages.index(row["lang"])] += row["count"]
    return languages, fit(words, pieces, len(languages))


def predict(documents: DataFrame, languages: list[str], pieces: list[str],
            chances: np.ndarray) -> DataFrame:
    """Per document (doc_id, text): doc_id, lang_pred and score, the share of the
    probability that falls to that language."""
    def start() -> Callable:
        finder, known, scores = Pieces(pieces), {}, [np.zeros((0, len(languages)))]

        def learn(tokens: list[str]) -> None:
            """Log probabilities of tokens' words; tokens without a letter get NaN."""
            parts = [[p for word in letter_runs(t) for p in _parts(word)] for t in tokens]
            words = [p for some in parts for p in some]
            table, lengths = finder.table(words), np.array([len(w) for w in words], int)
            logs = np.log(np.maximum(forward(table, chances)[np.arange(len(words)), lengths], 1e-300))
            owner = np.repeat(np.arange(len(tokens)), [len(some) for some in parts])
            sums = np.zeros((len(tokens), len(languages)))
            np.add.at(sums, owner, logs)
            sums[[not some for some in parts]] = np.nan
            known.update(zip(tokens, range(len(known), len(known) + len(tokens))))
            scores[0] = np.concatenate([scores[0], sums])

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            texts = [(text or "").lower().split() for text in batch["text"].to_pylist()]
            if len(known) > REMEMBERED_WORDS:
                known.clear()
                scores[0] = scores[0][:0]
            new = sorted(set().union(*texts).difference(known), key=len)  # of like length together
            for at in range(0, len(new), 5000):
                learn(new[at:at + 5000])
            names, shares = [], []
            for tokens in texts:
                logs = scores[0][np.fromiter(map(known.__getitem__, tokens), "i8", len(tokens))]
                if not languages or not len(logs) or np.isnan(logs[:, 0]).all():
                    names.append(UNKNOWN)
                    shares.append(0.0)
                    continue
                total = np.nansum(logs, 0)
                best = int(total.argmax())
                names.append(languages[best])
                shares.append(float(1 / np.exp(total - total[best]).sum()))
            return [pa.array(names, pa.string()), pa.array(shares, pa.float64())]
        return compute

    return add_columns(documents.select("doc_id", "text"), "lang_pred string, score double", start,
                       keep=["doc_id"])


def held_out(part: int, of: int) -> Column:
    """Whether a document belongs to the part kept for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % of == part
