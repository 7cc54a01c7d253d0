"""Join documents whose sets of word n-grams are alike, and follow the links.

Two sets that overlap enough share one of their rarest elements: order all elements by how
many documents hold them, and the first few of each set, its prefix, must meet. A prefix
with ``m - 1`` more elements must share ``m`` of them. Sets whose prefixes share enough come
together in groups. There, each takes the ``m`` whose estimated cost, of looking up its
prefix and verifying the candidates, is least.

Frequencies come from a table of counters of a fixed size over all documents; elements that
share a counter are merely ordered less well. Equal sets are one from the start. Every
group is first compared with a few of its members, which joins most near copies. Where
several components are left in a group, all but its largest are then compared with all of
it. Comparisons run in blocks of a bounded size, so no group is gathered in a task, and
nothing is capped.

Words lie between ASCII white space; A to Z are lower-cased. A text of fewer than SHINGLE
words has one element, all its words. Documents without words, null ones too, are linked
with nothing. Repeated rows are linked, and so are rows that share a doc_id. An empty
table gives no rows. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.batches import add_columns
from tablewatch.llm.near_duplicates import components
from tablewatch.session import new_work_dir

SHINGLE = 5
#: Links need this share of the union, in percent.
SIMILARITY = 80
#: Counters of the frequency table (8 MB), and how many of them travel together.
COUNTERS, PIECE = 1 << 20, 1 << 12
#: Members that a whole group is compared with first.
FIRST = 16
#: Prefixes are longer by one element for every so many of a set. Two sets must then share as
#: many more, which leaves out documents that have only a passage in common.
LONGER = 20
#: Most prefix elements that two sets of a group may be asked to share.
MATCHES = 6
#: Most document ids that are sent to every task.
MOST_SENT = 2_000_000
#: Elements on either side of a block of comparisons, but for longer single documents.
BLOCK = 1_000_000

_M1, _M2, _M3 = (np.uint64(x) for x in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0x9E3779B97F4A7C15))
_IN_WORD = np.array([chr(b) not in " \t\n\v\f\r" for b in range(256)])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(33)) * _M1
    x = (x ^ x >> np.uint64(33)) * _M2
    return x ^ x >> np.uint64(33)


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), "u1")
    inside = np.concatenate([[False], _IN_WORD[raw], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, "u8")
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(lengths.max(), _M3))
    letters = raw[place + np.repeat(starts, lengths)].astype("u8") + np.uint64(1)
    words = _mix(np.add.reduceat(letters * powers[place], first) + lengths.astype("u8"))
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, "u8")
    for i in range(size):
        runs = _mix(runs * _M3 + words[i:len(words) - size + 1 + i])
    return np.unique(runs)


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared folder and read back."""
    path = new_work_dir(rows.sparkSession, f"ngram-join-{name}")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _lists(parts: list[np.ndarray]) -> pa.Array:
    """64-bit numbers as an Arrow array of lists."""
    ends = np.cumsum([0, *map(len, parts)]).astype("i4")
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, "u8"), *parts]).view("i8")))


def _share(sizes: np.ndarray, numerator: int, denominator: int) -> np.ndarray:
    """The smallest whole numbers that are at least this share of ``sizes``."""
    return -(-sizes * numerator // denominator)


def frequencies(documents: DataFrame) -> np.ndarray:
    """How many texts hold an element of each counter, over all ``documents``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, "i8")
        for batch in batches:
            for text in batch["text"]:
                np.add.at(counts, shingles(text.as_py()) % np.uint64(COUNTERS), 1)
        yield rows({i: part for i, part in enumerate(counts.reshape(-1, PIECE)) if part.any()})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(batch["piece"].to_pylist(), batch["counts"]):
                totals[piece] = totals.get(piece, 0) + counts.values.to_numpy()
        yield rows(totals)

    def rows(pieces: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(pieces.keys(), pa.int32()), _lists(list(pieces.values()))],
                                          ["piece", "counts"])

    kind = "piece int, counts array<bigint>"
    total = np.zeros((COUNTERS // PIECE, PIECE), "i8")
    for row in documents.select("text").mapInArrow(count, kind).repartition("piece").mapInArrow(add_up, kind).collect():
        total[row["piece"]] = row["counts"]
    return total.reshape(-1)


def _sketch(counts, similarity: int) -> Callable:
    """Size, a digest that tells sets apart, and the prefix, rarest elements first."""
    def start() -> Callable:
        frequency = counts.value

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            digests, prefixes, sizes = [], [], []
            for text in batch["text"]:
                found = shingles(text.as_py())
                n = len(found)
                sizes.append(n)
                digests.append(np.array([found.sum(), _mix(found ^ _M3).sum()], "u8").tobytes() if n else None)
                order = np.lexsort((found, frequency[found % np.uint64(COUNTERS)]))
                prefixes.append(found[order[:n - _share(n, similarity, 100) + max(1, n // LONGER)]])
            return [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), _lists(prefixes)]
        return compute
    return start


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def linked_classes(elements: np.ndarray, sizes: np.ndarray, groups: np.ndarray, classes: np.ndarray,
                   seeks: np.ndarray, asked: np.ndarray, similarity: int = SIMILARITY) -> np.ndarray:
    """Pairs of classes with linked sets in one group, one of which seeks and one is asked.
    ``elements`` holds the sets one after another."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    # Equal elements of different groups are different ones here.
    _, code, counts = np.unique(_mix(elements.view("u8") ^ _mix(groups.astype("u8"))[owner]),
                                return_inverse=True, return_counts=True)
    rarity = np.empty(len(counts), "i8")
    rarity[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    code = rarity[code]
    code = code[np.lexsort((code, owner))]
    starts, least = np.cumsum(sizes) - sizes, _share(sizes, similarity, 100)

    # Prefixes that must share one element, and what each further one adds to them.
    index, spare, there = [], sizes - least, np.flatnonzero(asked)
    for m in range(1, MATCHES + 1):
        if m > 1:
            there = there[spare[there] + m <= sizes[there]]
        first, length = (0, spare[there] + 1) if m == 1 else (spare[there] + m - 1, np.ones(len(there), "i8"))
        posted = code[_ranges(starts[there] + first, length)]
        order = np.argsort(posted, kind="stable")
        index.append((posted[order], np.repeat(there, length)[order]))

    def lookup(wanted: np.ndarray, level: int) -> np.ndarray:
        posted, who = index[level]
        low = np.searchsorted(posted, wanted, "left")
        return who[_ranges(low, np.searchsorted(posted, wanted, "right") - low)]

    marked, found = np.zeros(len(counts), bool), []
    for one in np.flatnonzero(seeks):
        mine, n = code[starts[one]:starts[one] + sizes[one]], sizes[one]
        hits, shared = lookup(mine[:spare[one] + 1], 0), 1
        cost = len(hits) * (1 + n)
        for m in range(2, min(MATCHES, least[one]) + 1):
            longer = np.concatenate([hits, *[lookup(mine[spare[one] + m - 1:spare[one] + m], i) for i in range(m - 1)],
                                     lookup(mine[:spare[one] + m], m - 1)])
            # At most this many sets can share m elements, and each is then compared as a whole.
            if len(longer) * (1 + n / m) >= cost:
                break
            hits, shared, cost = longer, m, len(longer) * (1 + n / m)
        others, times = np.unique(hits, return_counts=True)
        others = others[times >= shared]
        near = 100 * np.minimum(sizes[others], n) >= similarity * np.maximum(sizes[others], n)
        others = others[near & (classes[others] != classes[one])]
        marked[mine] = True
        # Some at a time, so that many long sets don't fill the memory.
        for part in np.split(others, np.flatnonzero(np.diff(np.cumsum(sizes[others]) // BLOCK)) + 1):
            if len(part):
                common = np.add.reduceat(marked[code[_ranges(starts[part], sizes[part])]].astype("i8"),
                                         np.cumsum(sizes[part]) - sizes[part])
                alike = 100 * common >= similarity * (sizes[part] + n - common)
                to = np.unique(classes[part[alike]])
                found.append(np.stack([np.full(len(to), classes[one]), to], 1))
        marked[mine] = False
    return np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 2), "i8")


def _links(groups: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Pairs of classes (a, b) that hold linked documents of one group. ``groups``: hub, id, n
    (its elements), class, seeks; ``sets``: id, elements."""
    parts = lambda n: F.greatest(F.lit(1).cast("long"), F.ceil(F.coalesce(F.sum(n), F.lit(0)) / BLOCK))
    sums = _stored(groups.groupBy("hub").agg(
        parts("n").alias("parts"), parts(F.when(F.col("seeks"), F.col("n"))).alias("rounds"),
        F.sum("n").alias("all")), "groups")
    # Small groups share blocks.
    homes = int((sums.where("parts = 1").agg(F.sum("all")).first()[0] or 0) / BLOCK) + 1
    home = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("hub"), F.lit(homes))).otherwise(F.col("hub"))
    every = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    place = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    placed = groups.join(sums, "hub").select("hub", "id", "class", "seeks", "parts", "rounds", home.alias("home"),
                                             place("parts").alias("own_part"), place("rounds").alias("own_round"))
    columns = ["home", "part", "round", "hub", "id", "class", "seeks", "asked"]
    asked = placed.withColumn("part", F.col("own_part")).withColumn("round", F.explode(every("rounds"))).withColumn(
        "seeks", F.col("seeks") & (F.col("round") == F.col("own_round"))).withColumn("asked", F.lit(True))
    elsewhere = F.filter(every("parts"), lambda part: part != F.col("own_part"))
    asking = placed.where("seeks").withColumn("round", F.col("own_round")).withColumn(
        "part", F.explode(elsewhere)).withColumn("asked", F.lit(False))

    def compare(block: pa.Table) -> pa.Table:
        lists = block["elements"].combine_chunks()
        get = lambda name: block[name].to_numpy()
        pairs = linked_classes(lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype("i8"), get("hub"),
                               get("class"), get("seeks").astype(bool), get("asked").astype(bool), similarity)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return _stored(asked.select(columns).unionByName(asking.select(columns)).join(sets, "id").groupBy(
        "home", "part", "round").applyInArrow(compare, "a long, b long").distinct(), "links")


def linked_documents(documents: DataFrame, *, similarity: int = SIMILARITY) -> DataFrame:
    """Per document (doc_id, text): doc_id, n_shingles (its elements) and component_id, the
    smallest doc_id that links lead to. Two documents are linked where the elements that
    both have are at least ``similarity`` percent of those that either has."""
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = documents.sparkSession.sparkContext.broadcast(frequencies(documents))
    sketches = _stored(add_columns(documents, "n_shingles long, digest binary, prefix array<bigint>",
                                   _sketch(counts, similarity), keep=["doc_id"]), "sketches")
    texts = _stored(sketches.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("prefix").alias("prefix")), "texts")

    # Of two linked sets, the smaller one shares more of its elements, so its prefix is shorter.
    shares = lambda n: F.greatest(F.lit(1), F.floor(n / LONGER))
    short = F.col("n") - F.ceil(F.col("n") * F.lit(2 * similarity) / F.lit(100 + similarity) - 1e-9) + shares(F.col("n"))
    postings = texts.select("id", "n", short.alias("short"), F.posexplode("prefix").alias("pos", "element")).select(
        "element", "id", "n", (F.col("pos") < F.col("short")).alias("in_short"))
    # Most elements occur once; they go before anything else is known of them.
    shared = postings.groupBy("element").agg(F.count("*").alias("members"), F.max("in_short").alias("met")).where(
        "members > 1 AND met").select("element")
    postings = _stored(postings.select("element", "id", "n").join(shared, "element"), "postings")
    # The smallest set that could be linked has a prefix that must share at least as many.
    least = shares(F.ceil(F.col("n") * F.lit(similarity) / F.lit(100) - 1e-9))
    enough = postings.groupBy("id", "n").agg(F.count("*").alias("shared")).where(F.col("shared") >= least)
    postings = postings.join(enough.select("id"), "id")
    sized = _stored(postings.join(postings.groupBy("element").agg(F.count("*").alias("members")), "element").where(
        "members > 1"), "shared")
    # Elements of few documents: count what each two of them share.
    few = sized.where(F.col("members") <= FIRST).select("element", "id", "n")
    pairs = few.join(few.select("element", F.col("id").alias("other"), F.col("n").alias("m")), "element").where(
        "id < other").groupBy("id", "n", "other", "m").agg(F.count("*").alias("shared")).where(
        (F.col("shared") >= F.least(shares(F.col("n")), shares(F.col("m"))))
        & (100 * F.least("n", "m") >= similarity * F.greatest("n", "m")))
    pairs = pairs.select(F.explode(F.array(F.struct(F.col("id").alias("hub"), "id", "n"), F.struct(
        F.col("id").alias("hub"), F.col("other").alias("id"), F.col("m").alias("n")))).alias("member")).select("member.*")
    # Documents with less in common share an element of many, and meet there.
    many = sized.where(F.col("members") > FIRST)
    hubs = many.groupBy("element").agg(F.max(F.struct(F.xxhash64("id"), "id"))["id"].alias("hub"))
    members = _stored(many.join(hubs, "element").select("hub", "id", "n").union(pairs).distinct(), "members")
    some = _stored(members.select(F.col("id").alias("doc_id")).distinct(), "compared")
    # So many ids take 16 MB at most; with more, the texts are shuffled instead.
    chosen = F.broadcast(some) if some.count() <= MOST_SENT else some
    sets = _stored(add_columns(documents.join(chosen, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]),
                               "elements array<bigint>", lambda: lambda batch: [_lists(
                                   [shingles(text.as_py()) for text in batch["text"]])], keep=["doc_id"]), "sets")
    sets = sets.where(F.size("elements") > 0).withColumnRenamed("doc_id", "id")

    sizes = members.groupBy("hub").agg(F.count("*").alias("members"))
    first = members.join(sizes, "hub").withColumn("class", F.col("id")).withColumn(
        "seeks", (F.col("members") <= FIRST) | (F.pmod(F.xxhash64("id", "hub"), F.col("members")) < FIRST))
    nodes = components(some.select(F.col("doc_id").alias("id"), F.col("doc_id").alias("class")),
                       _links(first, sets, similarity))

    # Larger groups with several components left.
    rest = members.join(sizes.where(F.col("members") > FIRST), "hub", "left_semi").join(nodes, "id")
    counted = rest.groupBy("hub", "class").agg(F.count("*").alias("members")).groupBy("hub").agg(
        F.max(F.struct("members", "class"))["class"].alias("largest"), F.count("*").alias("classes"))
    rest = _stored(rest.join(counted.where("classes > 1"), "hub").select(
        "hub", "id", "n", "class", (F.col("class") != F.col("largest")).alias("seeks")), "rest")
    nodes = components(nodes, _links(rest, sets, similarity))

    classes = texts.select("digest", "id").join(nodes, "id", "left").select(
        "digest", F.coalesce("class", "id").alias("component_id"))
    return sketches.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
