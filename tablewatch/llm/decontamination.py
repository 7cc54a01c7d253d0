"""Find benchmark items inside documents, verbatim or with a few edits.

By the q-gram lemma, a passage within ``k`` edits of an item of ``n`` characters
shares at least ``n - q + 1 - k * q`` of its substrings of length ``q``, all close to
one diagonal (place in the document less place in the item). Shared substrings are
counted in overlapping bands of diagonals; only bands that reach the bound are
aligned, within the band.

Line breaks and case don't count. Items under ``MIN_CHARS`` must stand there without an
edit, and those under ``Q``, which are hardly more than a word, as a line of their own.
Null and blank items are left out; a null text holds nothing. Repeated rows
give repeated results. Benchmarks of any size are searched for in blocks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.batches import add_columns

Q = 10
#: Edits allowed, as a share of the item's characters.
MAX_EDITS = 0.05
#: Shorter items allow no edits.
MIN_CHARS = 30
#: Characters of items that a task holds at once (about 30 bytes each).
BLOCK_CHARS = 2_000_000
TABLE_BITS = 22

LEAKS = "array<struct<item_id:bigint,start:int,end:int,edits:int>>"


def _plain(text: str) -> str:
    # The only letter whose lower case is longer; places must stay the same.
    return text.replace("\u0130", "i").lower().replace("\n", " ")


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def _grams(codes: np.ndarray) -> np.ndarray:
    """A hash of the Q characters from each place on, built from pairs."""
    m = [np.uint32(x) for x in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)]
    two = codes[:-1] * m[0] + codes[1:]
    four = (two[:-2] ^ two[:-2] >> np.uint32(15)) * m[1] + two[2:]
    eight = (four[:-4] ^ four[:-4] >> np.uint32(13)) * m[2] + four[4:]
    ten = (eight[:-2] ^ eight[:-2] >> np.uint32(16)) * m[3] + two[8:]
    return ten ^ ten >> np.uint32(15)


def align(item: np.ndarray, text: np.ndarray, low: int, width: int) -> tuple[int, int]:
    """The fewest edits between ``item`` and any passage of ``text`` whose alignment
    stays on the diagonals ``low`` to ``low + width``; and where that passage ends."""
    steps = np.arange(width)
    padded = np.full(len(item) + width, 0xFFFFFFFF, "u4")
    a, b = max(0, low), min(len(text), low + len(padded))
    padded[a - low:b - low] = text[a:b]
    cost = np.zeros(width, "i8")
    for i, char in enumerate(item):
        best = cost + (padded[i:i + width] != char)
        best[:-1] = np.minimum(best[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(best - steps) + steps
    at = int(cost.argmin())
    return int(cost[at]), low + at + len(item)


def _search(items: list[tuple[int, str]], max_edits: float) -> Callable:
    """What a task does with the texts of a batch, for one block of items."""
    lines: dict[str, list[int]] = {}
    for item_id, text in items:
        if len(text) < Q:
            lines.setdefault(_plain(text).strip(), []).append(item_id)
    items = [item for item in items if len(item[1]) >= Q]

    def start() -> Callable:
        codes = [_codes(_plain(text)) for _, text in items]
        sizes = np.array([len(c) for c in codes], int)
        budgets = np.where(sizes < MIN_CHARS, 0, max_edits * sizes).astype(int)
        bounds = np.maximum(1, sizes - Q + 1 - budgets * Q)
        width = int(budgets.max(initial=0)) + 1
        grams = np.concatenate([np.empty(0, "u4"), *map(_grams, codes)])
        owners = np.repeat(np.arange(len(items)), sizes - Q + 1)
        places = np.concatenate([np.empty(0, int), *[np.arange(n - Q + 1) for n in sizes]])
        order = np.argsort(grams, kind="stable")
        grams, owners, places = grams[order], owners[order], places[order]
        known = np.zeros(1 << TABLE_BITS, bool)
        known[grams >> np.uint32(32 - TABLE_BITS)] = True

        def candidates(text: np.ndarray) -> np.ndarray:
            """Rows (item, band) that reach the item's bound."""
            if len(text) < Q:
                return np.empty((0, 2), int)
            found = _grams(text)
            at = np.flatnonzero(known[found >> np.uint32(32 - TABLE_BITS)])
            if len(at) < bounds.min():
                return np.empty((0, 2), int)
            first = np.searchsorted(grams, found[at], "left")
            count = np.searchsorted(grams, found[at], "right") - first
            at, first, count = at[count > 0], first[count > 0], count[count > 0]
            posting = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            band = (np.repeat(at, count) - places[posting]) // width
            # A passage drifts by fewer diagonals than a band is wide, so it lies in two
            # neighbouring bands at most.
            keys = (owners[posting] << 40) + band + (1 << 39)
            keys, shared = np.unique(np.concatenate([keys, keys - 1]), return_counts=True)
            item = keys >> 40
            good = shared >= bounds[item]
            return np.stack([item[good], (keys[good] & (1 << 40) - 1) - (1 << 39)], 1)

        def whole_lines(text: str) -> list[dict]:
            """The items that are a line of ``text``, each where it comes first."""
            found, at = {}, 0
            for line in text.split("\n"):
                plain = _plain(line).strip()
                for item_id in lines.get(plain, ()):
                    start = at + len(line) - len(line.lstrip())
                    found.setdefault(item_id, {"item_id": item_id, "start": start, "end": start + len(plain), "edits": 0})
                at += len(line) + 1
            return list(found.values())

        def leaks(text: str | None) -> list[dict]:
            short = whole_lines(text or "") if lines else []
            return short + (passages(text or "") if items else [])

        def passages(text: str) -> list[dict]:
            text = _codes(_plain(text))
            best: dict[int, tuple] = {}
            for item, band in candidates(text):
                edits, end = align(codes[item], text, int(band) * width, 2 * width)
                if edits <= budgets[item] and (item not in best or edits < best[item][0]):
                    best[item] = edits, end
            return [{"item_id": items[item][0], "start": max(0, end - int(sizes[item])),
                     "end": min(end, len(text)), "edits": edits}
                    for item, (edits, end) in sorted(best.items())]

        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int32()),
                                   ("end", pa.int32()), ("edits", pa.int32())]))
        return lambda batch: [pa.array(map(leaks, batch[batch.schema.names[-1]].to_pylist()), kind)]
    return start


def _blocks(benchmark: DataFrame) -> list[list[tuple[int, str]]]:
    """The items to look for, in blocks of about BLOCK_CHARS characters."""
    items = benchmark.where(F.regexp_like("text", F.lit(r"\S"))).select(
        F.col("item_id").cast("long"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks)))
    return [sorted(map(tuple, items.where(part == i).collect()), key=str) for i in range(blocks)]


def find_leaks(documents: DataFrame, benchmark: DataFrame, *,
               max_edits: float = MAX_EDITS) -> DataFrame:
    """A row for each document (doc_id, text) and item (item_id, text) found in it:
    doc_id, item_id, start and end in characters (the start is exact without edits)
    and edits. Documents without an item have no row."""
    found = None
    for items in filter(None, _blocks(benchmark)):
        rows = add_columns(documents.select("doc_id", "text"), f"leaks {LEAKS}",
                           _search(items, max_edits), keep=["doc_id"])
        found = rows if found is None else found.union(rows)
    if found is None:
        found = documents.select("doc_id", F.array().cast(LEAKS).alias("leaks"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def drop_leaked(documents: DataFrame, benchmark: DataFrame, *,
                max_edits: float = MAX_EDITS) -> DataFrame:
    """The documents, all their columns, that hold no item of ``benchmark``."""
    names = documents.columns
    rows = documents.toDF(*[f"c{i}" for i in range(len(names))])
    columns = rows.columns
    for items in filter(None, _blocks(benchmark)):
        rows = add_columns(rows.withColumn("text", F.col(f"c{names.index('text')}")),
                           f"leaks {LEAKS}", _search(items, max_edits), keep=columns)
        rows = rows.where(F.size("leaks") == 0).select(*columns)
    return rows.toDF(*names)
