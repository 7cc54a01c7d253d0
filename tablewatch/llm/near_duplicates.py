"""Classes of near-duplicate documents by weighted MinHash signatures.

A document's elements are its runs of five words, weighted by how often they occur.
Every unit of weight throws darts, whose times and targets are hashes: each of the
signature's coordinates keeps the earliest dart that hits it (DartMinHash). Two
documents agree in a coordinate with the probability of their weighted Jaccard
similarity, and all coordinates cost about as many hashes as a few of plain MinHash.
Signatures are joined by bands; with BANDS x ROWS coordinates, one pair of similarity
0.8 in about 9,000 shares no band, and more similar ones still fewer.

Texts with the same words are put together first, whatever their number. Each band has a
hub, its best connected document. Every document is compared with one hub first, which
puts most copies in one class. Where a hub's documents are still in several classes, all
but those of the largest class are compared with all of them. Comparisons run in blocks
of a bounded size by exact similarity, behind a prefix filter: two sets alike enough share
one of their rarest elements. Nothing is capped, and no group is gathered in a task.

Words are runs of letters and digits in lower case. Texts of one to four words have one
element, all their words. Documents without words, null ones too, are classes of their
own; repeated rows share a class; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.batches import add_columns
from tablewatch.session import new_work_dir

SHINGLE = 5
SIMILARITY = 0.8
ROWS, BANDS = 6, 30
#: Elements on either side of a block of comparisons, but for longer single documents.
BLOCK = 1_000_000

_M1, _M2, _M3 = (np.uint64(x) for x in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15))
#: Bytes of words: digits, lower-case letters, and all of what lies beyond ASCII.
_WORD_BYTES = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * _M1
    x = (x ^ x >> np.uint64(27)) * _M2
    return x ^ x >> np.uint64(31)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word."""
    raw = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), "u1")
    inside = np.concatenate([[False], _WORD_BYTES[raw], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, "u8")
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(lengths.max(), _M3))
    letters = raw[place + np.repeat(starts, lengths)].astype("u8") + np.uint64(1)
    return _mix(np.add.reduceat(letters * powers[place], first) + lengths.astype("u8"))


def elements(text: str | None) -> np.ndarray:
    """Hashes of the text's units of weight: the n-th occurrence of each run of words."""
    words = word_hashes(text or "")
    n = min(SHINGLE, len(words))
    if not n:
        return words
    runs = np.zeros(len(words) - n + 1, "u8")
    for i in range(n):
        runs = _mix(runs + words[i:len(words) - n + 1 + i])
    runs.sort()
    new = np.concatenate([[True], runs[1:] != runs[:-1]])
    firsts = np.flatnonzero(new)
    nth = np.arange(len(runs)) - np.repeat(firsts, np.diff(np.append(firsts, len(runs))))
    return _mix(runs + nth.astype("u8") * _M3)


def signatures(sets: list[np.ndarray], k: int = ROWS * BANDS) -> np.ndarray:
    """For each non-empty set of unit elements, the times of the earliest dart at each of
    ``k`` coordinates. An element throws darts at a mean interval of 1."""
    sizes = np.array([len(s) for s in sets])
    times = np.full((len(sets), k), np.inf)
    todo, until = np.arange(len(sets)), k * (np.log(k) + 4) / np.maximum(1, sizes)
    while len(todo):
        # All darts up to a time that leaves hardly any coordinate without one.
        owner = np.repeat(todo, sizes[todo])
        element, limit = np.concatenate([sets[i] for i in todo]), until[owner]
        now, throw = np.zeros(len(owner)), 0
        while len(owner):
            throw += 1
            dart = _mix(element + np.array([throw], "u8") * _M3)
            now = now - np.log(((dart >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53)
            live = now <= limit
            owner, element, limit, now, dart = (x[live] for x in (owner, element, limit, now, dart))
            target = (_mix(dart) >> np.uint64(33)).astype("i8") * k >> 31
            np.minimum.at(times.reshape(-1), owner * k + target, now)
        todo = todo[np.isinf(times[todo]).any(1)]
        until[todo] *= 2
    return times


def _sketch() -> Callable:
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        sets = [elements(text) for text in batch["text"].to_pylist()]
        some = np.array([len(s) > 0 for s in sets])
        bands = np.zeros((0, BANDS), "u8")
        if some.any():
            times = signatures([s for s in sets if len(s)]).view("u8").reshape(-1, BANDS, ROWS)
            bands = np.repeat(np.arange(BANDS, dtype="u8")[None], len(times), 0)
            for row in range(ROWS):
                bands = _mix(bands + times[:, :, row])
        ends = np.concatenate([[0], np.cumsum(some * BANDS)]).astype("i4")
        # Two sums over the elements tell texts with other words apart.
        words = [np.array([s.sum(), _mix(s ^ _M2).sum()], "u8").tobytes() if len(s) else None
                 for s in sets]
        # Half a hash is enough to compare two documents.
        halves = [(s >> np.uint64(32)).astype("u4").view("i4") for s in sets]
        sizes = np.cumsum([0] + [len(s) for s in sets]).astype("i4")
        return [pa.array(words, pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.reshape(-1).view("i8"))),
                pa.ListArray.from_arrays(pa.array(sizes), pa.array(np.concatenate(halves)))]
    return compute


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def similar_pairs(sets: np.ndarray, sizes: np.ndarray, groups: np.ndarray, classes: np.ndarray,
                  seeks: np.ndarray, similarity: float) -> np.ndarray:
    """Pairs of classes that hold similar sets: one that seeks, and one that doesn't, of the
    same group. ``sets`` holds the sets' elements one after another."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    # Equal elements of different groups are different ones.
    group = np.unique(groups, return_inverse=True)[1][owner]
    _, code, counts = np.unique(group << 32 | sets.view("u4").astype("i8"), return_inverse=True,
                                return_counts=True)
    rarity = np.empty(len(counts), "i8")
    rarity[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    code = rarity[code]
    code = code[np.lexsort((code, owner))]
    starts = np.cumsum(sizes) - sizes
    prefix = sizes - np.ceil(similarity * sizes - 1e-9).astype("i8") + 1
    asked, asking = np.flatnonzero(~seeks), np.flatnonzero(seeks)
    posted = code[_ranges(starts[asked], prefix[asked])]
    order = np.argsort(posted, kind="stable")
    posted, poster = posted[order], np.repeat(asked, prefix[asked])[order]
    marked, found = np.zeros(len(counts), bool), []
    for one in asking:
        mine = code[starts[one]:starts[one] + sizes[one]]
        low, high = (np.searchsorted(posted, mine[:prefix[one]], side) for side in ("left", "right"))
        others = np.unique(poster[_ranges(low, high - low)])
        near = (np.minimum(sizes[others], sizes[one]) >= similarity * np.maximum(sizes[others], sizes[one]) - 1e-9)
        others = others[near & (classes[others] != classes[one])]
        marked[mine] = True
        # Some at a time, so that many long sets don't fill the memory.
        for part in np.split(others, np.flatnonzero(np.diff(np.cumsum(sizes[others]) // BLOCK)) + 1):
            if len(part):
                common = np.add.reduceat(marked[code[_ranges(starts[part], sizes[part])]].astype("i8"),
                                         np.cumsum(sizes[part]) - sizes[part])
                alike = common >= similarity * (sizes[part] + sizes[one] - common) - 1e-9
                linked = np.unique(classes[part[alike]])
                found.append(np.stack([np.full(len(linked), classes[one]), linked], 1))
        marked[mine] = False
    return np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 2), "i8")


def _links(groups: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs of classes (a, b) that hold similar documents of the same hub. ``groups``: hub,
    id, class, and whether the document seeks others; ``sets``: id, elements."""
    rows = groups.join(sets.select("id", F.size("elements").alias("n")), "id")
    blocks = lambda n: F.ceil(F.coalesce(F.sum(n), F.lit(0)) / BLOCK)
    sums = _stored(rows.groupBy("hub").agg(
        F.greatest(F.lit(1), blocks("n")).alias("parts"), F.sum("n").alias("all"),
        F.greatest(F.lit(1), blocks(F.when(F.col("seeks"), F.col("n")))).alias("seeking_parts")), "hubs")
    # Small groups share blocks.
    shares = int((sums.where("parts = 1").agg(F.sum("all")).first()[0] or 0) / BLOCK) + 1
    home = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("hub"), F.lit(shares))).otherwise(F.col("hub"))
    placed = groups.join(sums, "hub").withColumn("home", home)
    place = lambda parts: F.pmod(F.xxhash64("id"), F.col(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))
    columns = ["home", "hub", "id", "class"]
    asked = placed.select(*columns, F.lit(False).alias("seeks"), place("parts").alias("part"),
                          every("seeking_parts").alias("seeking_part"))
    asking = placed.where("seeks").select(*columns, "seeks", every("parts").alias("part"),
                                          place("seeking_parts").alias("seeking_part"))

    def compare(block: pa.Table) -> pa.Table:
        lists = block["elements"].combine_chunks()
        get = lambda name: block[name].to_numpy()
        pairs = similar_pairs(lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype("i8"),
                              get("hub"), get("class"), get("seeks").astype(bool), similarity)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return (asked.unionByName(asking).join(sets, "id").groupBy("home", "part", "seeking_part")
            .applyInArrow(compare, "a long, b long").distinct())


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared folder and read back, so that a lost executor costs
    one step and not all before it."""
    path = new_work_dir(rows.sparkSession, f"near-duplicates-{name}")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` (id, class) with the classes that ``links`` (a, b: classes) join made one,
    named by its smallest."""
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        # Each class joins its smallest neighbour, then that one's, and so on.
        parents = _stored(both.groupBy("a").agg(F.min("b").alias("b")).select(
            F.col("a").alias("old"), F.least("a", "b").alias("new")), "parents")
        for _ in range(2):
            up = parents.select(F.col("old").alias("new"), F.col("new").alias("newer"))
            parents = parents.join(up, "new", "left").select("old", F.coalesce("newer", "new").alias("new"))
        parents = _stored(parents, "parents")
        renamed = lambda rows, c: rows.join(parents, F.col(c) == F.col("old"), "left").withColumn(
            c, F.coalesce("new", c)).drop("old", "new")
        nodes = _stored(renamed(nodes, "class"), "classes")
        links = _stored(renamed(renamed(links, "a"), "b").where("a != b").distinct(), "links")
    return nodes


def near_duplicate_classes(documents: DataFrame, *, similarity: float = SIMILARITY) -> DataFrame:
    """Per document (doc_id, text): doc_id and class_id, the smallest doc_id of its class."""
    sketches = _stored(add_columns(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"),
        "words binary, bands array<bigint>, elements array<int>", _sketch, keep=["doc_id"]), "sketches")
    texts = sketches.where("words is not null").groupBy("words").agg(
        F.min("doc_id").alias("id"), F.first("bands").alias("bands"))
    places = texts.select("id", F.explode("bands").alias("band"))
    shared = places.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    places = _stored(places.join(shared, "band"), "places")
    degrees = places.groupBy("id").agg(F.sum("n").alias("degree"))
    hubs = places.join(degrees, "id").groupBy("band").agg(F.max(F.struct("degree", "id")).alias("hub"))
    places = _stored(places.join(hubs, "band").select("band", "id", "hub"), "hubs")

    nodes = _stored(places.groupBy("id").agg(F.max("hub")["id"].alias("hub")), "nodes")
    sets = _stored(sketches.select(F.col("doc_id").alias("id"), "elements").join(nodes, "id", "left_semi")
                   .dropDuplicates(["id"]), "sets")
    first = nodes.where("id != hub").select("hub", "id", F.col("id").alias("class"), F.lit(False).alias("seeks"))
    first = first.union(first.select("hub", F.col("hub").alias("id"), F.col("hub").alias("class"),
                                     F.lit(True).alias("seeks")).distinct())
    nodes = components(nodes.select("id", F.col("id").alias("class")),
                       _stored(_links(first, sets, similarity), "links"))

    # Bands whose documents are all in one class are done.
    known = places.select("band", "id", F.col("hub.id").alias("hub")).join(nodes, "id")
    open_ = known.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    rest = _stored(known.join(open_, "band", "left_semi").select("hub", "id", "class").distinct(), "rest")
    largest = rest.groupBy("hub", "class").agg(F.count("*").alias("n")).groupBy("hub").agg(
        F.max(F.struct("n", "class"))["class"].alias("largest"))
    rest = rest.join(largest, "hub").select("hub", "id", "class", (F.col("class") != F.col("largest")).alias("seeks"))
    nodes = components(nodes, _stored(_links(rest, sets, similarity), "links"))

    classes = texts.select("words", "id").join(nodes, "id", "left").select(
        "words", F.coalesce("class", "id").alias("class_id"))
    return sketches.select("doc_id", "words").join(classes, "words", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def one_of_each(documents: DataFrame, *, similarity: float = SIMILARITY) -> DataFrame:
    """The documents, all their columns, without those that have a near duplicate of a
    smaller doc_id. Of rows that share doc_id and text, one stays."""
    copies = near_duplicate_classes(documents, similarity=similarity).where(
        "class_id < doc_id").select(F.col("doc_id").alias("copy_")).distinct()
    return documents.join(copies, documents["doc_id"] == copies["copy_"], "left_anti").dropDuplicates(
        ["doc_id", "text"])
