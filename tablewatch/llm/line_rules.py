"""Line-first cleaning: drop the lines that aren't prose, then the documents that
lose too much text or hold too little of it.

A line fails if it repeats an earlier line of its document, is mostly marks or
capitals, is a row of separated cells or links, is a short label without closing
punctuation, or is page furniture such as a cookie notice. Blank lines count for
nothing. A document is kept if it has enough words, isn't mostly repetition and
keeps enough of its characters.

Odd input: a null text has no words, so it is rejected like an empty one; equal
rows are judged alike; very long texts are judged whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.batches import add_columns

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
MIN_WORDS = 50
#: Largest share of words, in percent, that may lie in repeated windows of three.
MAX_REPEATED = 50
#: Largest share of a document's characters that failing lines may hold.
MAX_LOST = 0.4

BOILERPLATE = re.compile(
    r"all rights reserved|cookie|privacy policy|terms of (?:use|service)|click here|read more"
    r"|sign (?:in|up)|log in|subscribe|newsletter|javascript|back to top|share (?:this|on)",
    re.IGNORECASE)
SEPARATOR = re.compile(r"(?:^|\s)[|>»•·](?=\s|$)")
CLOSED = re.compile(r"[.!?:;…。！？][\"'”’)\]]*\s*$")

REPORT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "lost_share double, enough boolean, kept boolean")


def line_fails(line: str) -> bool:
    """Whether a line with at least one word is something else than prose."""
    n_words, n_chars = len(line.split()), len(line)
    if sum(map(line.count, SYMBOLS)) > 0.1 * n_chars:
        return True
    if len(SEPARATOR.findall(line)) >= max(2, 0.2 * n_words):
        return True
    if n_words >= 3 and line.count("!") >= n_words / 2:
        return True
    if n_words >= 5 and line.isupper():
        return True
    if n_words <= 4 and not CLOSED.search(line):
        return True
    return n_words <= 25 and BOILERPLATE.search(line) is not None


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more."""
    if len(words) < 4:
        return 0
    one = np.fromiter(map(hash, words), "i8", len(words)).view("u8")
    windows = (one[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ one[1:-1]) * np.uint64(
        0xC2B2AE3D27D4EB4F) + one[2:] * np.uint64(0x165667B19E3779F9)
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    again = np.zeros(len(words), bool)
    twice = np.concatenate([order[1:][same], order[:-1][same]])
    for step in range(3):
        again[twice + step] = True
    return int(again.sum())


def _judge(min_words: int, max_repeated: float, max_lost: float, with_text: bool) -> Callable:
    def judge(text: str | None) -> tuple:
        text = text or ""
        words = text.encode("utf-8", "surrogatepass").split()
        seen, good, lost, repeats, left = set(), [], 0, 0, 0
        for line in text.split("\n"):
            bare = line.strip(SPACES)
            if not bare:
                good.append(line)
                continue
            again = line in seen
            seen.add(line)
            repeats += again
            if again or line_fails(bare):
                lost += len(bare)
            else:
                left += len(bare)
                good.append(line)
        n_repeated = repeated_words(words)
        enough = len(words) >= min_words and 100 * n_repeated <= max_repeated * len(words)
        share = lost / max(1, lost + left)
        return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
                repeats, n_repeated, share, enough, enough and share <= max_lost,
                "\n".join(good) if with_text else None)

    def start() -> Callable:
        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            types = [pa.int64()] * 5 + [pa.float64(), pa.bool_(), pa.bool_(), pa.string()]
            columns = zip(*map(judge, batch["text"].to_pylist()))
            return [pa.array(c, t) for c, t in zip(columns, types)][:9 if with_text else 8]
        return compute

    return start


def line_report(documents: DataFrame, *, min_words: int = MIN_WORDS,
                max_repeated: float = MAX_REPEATED, max_lost: float = MAX_LOST) -> DataFrame:
    """Per document (doc_id, text): the counts of ``REPORT``, whether it has enough
    varied words, and whether it is kept."""
    return add_columns(documents.select("doc_id", "text"), REPORT,
                       _judge(min_words, max_repeated, max_lost, False), keep=["doc_id"])


def clean_documents(documents: DataFrame, *, min_words: int = MIN_WORDS,
                    max_repeated: float = MAX_REPEATED, max_lost: float = MAX_LOST) -> DataFrame:
    """The kept documents, all their columns, without their failing lines.

    ``n_chars``, where there is one, follows the new text."""
    names = documents.columns
    numbered = documents.toDF(*[f"c{i}" for i in range(len(names))]).withColumn(
        "text", F.col(f"c{names.index('text')}"))
    judged = add_columns(numbered, REPORT + ", cleaned string",
                         _judge(min_words, max_repeated, max_lost, True),
                         keep=numbered.columns[:-1]).where("kept")
    new = {"text": F.col("cleaned"), "n_chars": F.length("cleaned").cast("long")}
    return judged.select(*[new.get(name, F.col(f"c{i}")).alias(name)
                           for i, name in enumerate(names)])
