"""Remove long passages that repeat anywhere in a corpus, byte by byte.

A window (LENGTH bytes from some place on) repeats if the same bytes also start
elsewhere. Windows are told apart as in a suffix array built by prefix doubling: a
place's rank for twice the length is the pair of its rank and that of the place behind.
Ranks are hashes here, which need no sorting to agree across documents.

Comparing every place of a corpus would shuffle many times its size. Instead, every
window belongs to an anchor, the place in it whose 32 bytes have the least rank; equal
windows have their anchors at the same offset. Windows of one anchor form blocks, and
Spark compares the bytes that all windows of a block share: first 209, then 385, then
400. Blocks whose bytes are unique at a length are dropped, blocks that are equal as a
whole are settled, and only the others go on.

A null text is empty. Texts under LENGTH bytes have no windows. Repeated rows repeat
each other. An empty table gives no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.batches import add_columns
from tablewatch.session import new_work_dir

LENGTH, GRAM = 400, 32
#: Places in a block, at most; each is a divisor of the one before.
BLOCKS = (192, 16, 1)
#: A key is common from this many rows on, or more in large tables: at most MOST_COMMON keys are.
COMMON, MOST_COMMON = 1_000, 100_000

_M = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], "u8")
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256).astype("u8")
BLOCK = "blocks array<struct<core:bigint,whole:bigint,low:int,high:int>>"


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The rank of two ranks."""
    x = (a * _M[0] + b) * _M[1]
    return (x ^ x >> np.uint64(32)) * _M[2]


def _rank(grams: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Ranks of the ``length`` bytes from each place ``at``, from those of GRAM bytes."""
    rank = grams[at]
    for step in [*range(GRAM, length - GRAM, GRAM), length - GRAM]:
        rank = _pair(rank, grams[at + step])
    return rank


def blocks(raw: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Blocks of up to ``size`` windows: the rank of the bytes that all its windows could
    share, the rank of the whole, and the first and last window."""
    grams = _BYTES[raw]
    for step in (1, 2, 4, 8, 16):
        grams = _pair(grams[:-step], grams[step:])
    # The least rank in every window, the first of equal ones, by doubling as well.
    least = grams & np.uint64(0xFFFFFFFF00000000) | np.arange(len(grams), dtype="u8")
    for step in (1, 2, 4, 8, 16, 32, 64, 128):
        least = np.minimum(least[:-step], least[step:])
    span = LENGTH - GRAM + 1 - 256
    anchor = (np.minimum(least[:-span], least[span:]) & np.uint64(0xFFFFFFFF)).astype("i8")
    cell = (anchor - np.arange(len(anchor))) // size
    new = (anchor[1:] != anchor[:-1]) | (cell[1:] != cell[:-1])
    low = np.flatnonzero(np.concatenate([[True], new]))
    high = np.append(low[1:], len(anchor)) - 1
    core = _pair(_rank(grams, anchor[low] - cell[low] * size, LENGTH - size + 1), cell[low].astype("u8"))
    whole = _pair(_rank(grams, low, LENGTH), _pair(_rank(grams, high, LENGTH), (high - low).astype("u8")))
    return core, whole, low, high


def _blocks(size: int, within: bool) -> Callable:
    """What a task does: the blocks of each text, of its ``open`` ranges if ``within``."""
    def start() -> Callable:
        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            found, counts = [], []
            ranges = batch["open"].to_pylist() if within else [None] * batch.num_rows
            for packed, some in zip(batch["packed"].to_pylist(), ranges):
                raw = np.frombuffer(zlib.decompress(packed), "u1")
                if len(raw) < LENGTH:
                    counts.append(0)
                    continue
                rows = blocks(raw, size)
                if within:
                    inside = np.zeros(len(raw) + 1, "i4")
                    for low, high in {(r["low"], r["high"]) for r in some}:
                        inside[low] += 1
                        inside[high + 1] -= 1
                    keep = np.cumsum(inside)[rows[2]] > 0
                    rows = tuple(x[keep] for x in rows)
                found.append(rows)
                counts.append(len(rows[0]))
            core, whole, low, high = (np.concatenate(x) for x in zip(*found)) if found else [np.empty(0, "u8")] * 4
            return [pa.ListArray.from_arrays(pa.array(np.cumsum([0] + counts).astype("i4")), pa.StructArray.from_arrays(
                [pa.array(core.view("i8")), pa.array(whole.view("i8")), pa.array(low.astype("i4")),
                 pa.array(high.astype("i4"))], ["core", "whole", "low", "high"]))]
        return compute
    return start


def _packed(documents: DataFrame) -> DataFrame:
    """``documents`` with a ``key`` of their own and their bytes compressed, as they are
    shuffled more than once."""
    def start() -> Callable:
        pack = lambda text: zlib.compress((text or "").encode("utf-8", "surrogatepass"), 1)
        return lambda batch: [pa.array(map(pack, batch["text"].to_pylist()), pa.binary())]
    rows = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    return add_columns(rows, "packed binary", start, keep=["doc_id", "key"])


def _having(rows: DataFrame, keys: DataFrame, on: list[str], common: int) -> DataFrame:
    """The ``rows`` with one of the ``keys``, of which each has ``n`` rows. Those of a common
    key stay where they are, as a shuffle would bring them all to one task."""
    often = F.broadcast(keys.where(F.col("n") > common).select(on))  # MOST_COMMON rows at most
    others = rows.join(often, on, "left_anti").join(keys.where(F.col("n") <= common), on, "left_semi")
    return rows.join(often, on, "left_semi").union(others)


def repeated_windows(documents: DataFrame) -> DataFrame:
    """Ranges of windows (key, low, high) that repeat; together they hold all such windows."""
    spark, path = documents.sparkSession, new_work_dir(documents.sparkSession, "repeats")
    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    texts, repeated = _packed(documents).select("key", "packed"), []
    open_ = None
    for size in BLOCKS:
        if open_ is not None:
            ranges = open_.groupBy("key").agg(F.collect_list(F.struct("low", "high")).alias("open"))
            texts = _packed(documents).select("key", "packed").join(ranges, "key")
        rows = add_columns(texts, BLOCK, _blocks(size, open_ is not None), keep=["key"]).select(
            "key", F.explode("blocks").alias("block")).select("key", "block.*")
        rows = stored(rows, f"blocks-{size}")
        common = max(COMMON, rows.count() // MOST_COMMON)
        shared = rows.groupBy("core").agg(F.count("*").alias("n")).where("n > 1")
        rows = stored(_having(rows, shared, ["core"], common), f"shared-{size}")
        alike = rows.groupBy("core", "whole").agg(
            F.count("*").alias("n"), F.min(F.struct("key", "low", "high")).alias("one"))
        repeated.append(_having(rows, alike.where("n > 1"), ["core", "whole"], common).select("key", "low", "high"))
        # One of each kind goes on, where blocks share bytes but aren't equal.
        mixed = alike.groupBy("core").agg(F.count("*").alias("n")).where("n > 1")
        open_ = stored(_having(alike, mixed, ["core"], common).select("one.*"), f"open-{size}")
    return repeated[0].union(repeated[1]).union(repeated[2])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Per document (doc_id, text): doc_id, n_bytes, n_removed, n_spans (maximal removed
    runs), and kept, the bytes left."""
    def start() -> Callable:
        def cut(packed: bytes, ranges: list | None) -> tuple:
            raw = zlib.decompress(packed)
            if not ranges:
                return len(raw), 0, 0, raw
            change = np.zeros(len(raw) + 1, "i4")
            np.add.at(change, [r["low"] for r in ranges], 1)
            np.add.at(change, [r["high"] + LENGTH for r in ranges], -1)
            gone = np.cumsum(change[:-1]) > 0
            spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            return len(raw), int(gone.sum()), spans, np.frombuffer(raw, "u1")[~gone].tobytes()

        types = [pa.int64()] * 3 + [pa.binary()]
        return lambda batch: [pa.array(c, t) for c, t in zip(zip(*map(
            cut, batch["packed"].to_pylist(), batch["ranges"].to_pylist())), types)]

    ranges = repeated_windows(documents).distinct().groupBy("key").agg(
        F.collect_list(F.struct("low", "high")).alias("ranges"))
    return add_columns(_packed(documents).join(ranges, "key", "left"),
                       "n_bytes long, n_removed long, n_spans long, kept binary", start, keep=["doc_id"])
