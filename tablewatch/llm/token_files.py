"""Token ids of documents as Parquet files that can be read selectively.

The files hold one row per document, in ascending ``doc_id`` order or in that of the input. Token ids are
a list column, which Parquet stores as dictionary indexes of as few bits as the
row group needs. Row groups and pages are small enough, and carry page indexes,
so that a reader of a ``doc_id`` range or of the counts alone skips the rest.

Odd input: a null text counts as empty, so every document has at least its end
id; rows that share a ``doc_id`` stay separate, ordered by their text; an empty
table gives files without rows. Other columns are left out.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Row groups of 32 MB and pages of 256 KB: a point read touches a few pages.
FILE_OPTIONS = {"parquet.block.size": str(32 << 20), "parquet.page.size": str(256 << 10),
                "parquet.enable.dictionary": "true", "compression": "zstd"}

#: Words in each of the two generations that a worker remembers: about 60 MB.
REMEMBERED_WORDS = 250_000
#: Words that are encoded as one text.
TOGETHER = 1000
#: Marks that may close a word, alone or in runs. An apostrophe belongs to some word endings.
MARKS = ".,;:!?()%&*#$"
#: Letters that have no other normal form, and words of them.
STEADY = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_steady = re.compile(f"[{STEADY}]+").fullmatch

TOKEN_COLUMNS = "doc_id long, shard_start long, n_tokens long, tokens array<int>"


def _words(text: str) -> list[str]:
    """Parts of ``text`` whose ids, joined, are those of the whole; in lower case,
    which the vocabulary ignores, so that more parts are alike."""
    try:
        text.encode("latin-1")
        if "<|" not in text:  # special tokens are told apart by case
            text = text.lower()
    except UnicodeEncodeError:  # some letters change length or depend on their neighbours
        pass
    return text.replace("\n", " ").split(" ")


class _Known(dict):
    """The ids of words. When there are many, they become the older generation, and only
    those that occur again come back. ``new`` has the words that were asked for and aren't
    known yet, each with a place for its ids."""

    def __init__(self):
        self.older, self.new = {}, {}

    def __missing__(self, word: str) -> bytes | bytearray:
        ids = self.older.get(word)
        if ids is None:
            ids = self.new[word] = bytearray()
        self[word] = ids
        return ids

    def age(self) -> None:
        if len(self) > REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()


class _Encoder:
    """Turns texts into the little-endian 32-bit ids of each.

    The vocabulary never joins text across white space, nor closing marks to a
    word, so ids are looked up by word and only new words are encoded."""

    def __init__(self, tokenizer_json: str, end_id: int):
        # Spark runs a task on each core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        vocabulary = json.loads(tokenizer_json)
        vocabulary["model"]["cache_capacity"] = 0  # ``known`` does this
        self.tokenizer = self.steady = Tokenizer.from_str(json.dumps(vocabulary))
        if self.tokenizer.normalizer and self.tokenizer.normalizer.normalize_str(STEADY) == STEADY:
            # The same vocabulary without the work of normalizing.
            self.steady = Tokenizer(self.tokenizer.model)
            self.steady.pre_tokenizer = self.tokenizer.pre_tokenizer
        suffix, tokens = vocabulary["model"]["end_of_word_suffix"], self.tokenizer.get_vocab()
        self.closes = np.zeros(max(tokens.values()) + 1, bool)
        self.closes[[i for token, i in tokens.items() if suffix and token.endswith(suffix)]] = True
        self.known, self.end = _Known(), array("i", [end_id]).tobytes()

    def _ids(self, texts: list[str], tokenizer=None) -> list[np.ndarray]:
        encode = (tokenizer or self.tokenizer).encode_batch_fast
        return [np.array(x.ids, "<i4") for x in encode(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        # Words of letters alone can be told apart in a longer text, as each ends with a closing token.
        steady = list(filter(_steady, words))
        rest = words.difference(steady)
        plain = [w for w in rest if w.isalpha() and "\u0130" not in w]
        rest.difference_update(plain)
        for alike, tokenizer in ((steady, self.steady), (plain, self.tokenizer)):
            groups = [alike[i:i + TOGETHER] for i in range(0, len(alike), TOGETHER)]
            for group, ids in zip(groups, self._ids([" ".join(group) for group in groups], tokenizer)):
                ends = (np.flatnonzero(self.closes[ids]) + 1) * 4
                if len(ends) == len(group):
                    raw = ids.tobytes()
                    self.known.update(zip(group, map(raw.__getitem__, map(slice, [0, *ends[:-1].tolist()], ends.tolist()))))
                else:
                    rest.update(group)
        rest = list(rest)
        self.known.update(zip(rest, map(np.ndarray.tobytes, self._ids(rest))))

    def __call__(self, texts: list[str]) -> list[bytes]:
        known = self.known
        known.age()
        found = [list(map(known.__getitem__, _words(text))) for text in texts]
        new, known.new = known.new, {}
        # A capital I with a dot ends, in lower case, with a mark that joins the next one.
        stems = {w: w.rstrip(MARKS) for w in new if w[-1:] in MARKS}
        marked = {w: (stem, w[len(stem):]) for w, stem in stems.items() if stem.isalnum() and stem[-1] != "\u0130"}
        parts = set().union(*marked.values()).difference(known, known.older)
        self._learn(parts.union(new).difference(marked))
        for word, (stem, marks) in marked.items():
            known[word] = known[stem] + known[marks]
        for word, place in new.items():
            place += known[word]
        return [b"".join(ids) + self.end for ids in found]


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_json: str, end_id: int) -> _Encoder:
    """One encoder for each worker process, whose words outlast a task."""
    return _Encoder(tokenizer_json, end_id)


def write_tokens(documents: DataFrame, path: str, tokenizer_file: str, end_id: int, *,
                 by_id: bool = True) -> None:
    """Encode ``documents`` (doc_id, text) and write their ids to ``path``, in ascending
    order of ``doc_id`` or, without ``by_id``, as they lie in their partitions.

    ``tokenizer_file`` is a vocabulary of the tokenizers library that ignores case
    and white space; ``end_id`` closes each document."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, written = _encoder(tokenizer_json, end_id), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = encode(part["text"].to_pylist())
                lengths = np.array([len(x) // 4 for x in ids], "i8")
                ends = np.cumsum(lengths)
                tokens = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], ends]).astype("i4")),
                    pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(written + ends - lengths), pa.array(lengths), tokens],
                    ["doc_id", "shard_start", "n_tokens", "tokens"])
                written += int(ends[-1])

    documents = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    if by_id:
        documents = documents.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (documents.mapInArrow(encode_batches, TOKEN_COLUMNS)
     .withColumn("shard", F.spark_partition_id())
     .write.options(**FILE_OPTIONS).parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of ``path``: doc_id, start (ids of all documents before it),
    n_tokens and tokens. Only the columns that are used are read."""
    rows = spark.read.parquet(path)
    # One row per task that wrote, whatever the number of documents.
    shards = rows.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("base") + F.col("shard_start")).alias("start"), "n_tokens", "tokens")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Per document of :func:`read_tokens`: doc_id, start, n_tokens and the crc32 of
    its ids as little-endian unsigned 32-bit integers."""
    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zlib
        for batch in batches:
            ids = batch["tokens"]
            ends = ids.offsets.to_numpy()
            raw = memoryview(ids.values.to_numpy(zero_copy_only=False).astype("<u4")).cast("B")
            sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")
