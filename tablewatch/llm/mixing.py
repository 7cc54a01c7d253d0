"""Mix sources to target weights.

Every source has a quota of words. Its documents, in a fixed random order, are taken
whole: all of them as often as the quota holds them, and then a first part of them.
Documents that are large beside the quota are dealt with before the others, so that
small ones make up for what whole documents leave open.

What is taken is counted in blocks, each a random part of a source. A tree splits the
sources' exact block counts among the output shards: at every node the left half gets
a draw without replacement (multivariate hypergeometric) from the node's blocks. Each
shard so holds its share of every source, up to chance, and no block twice. Within a
shard rows lie in random order.

The same input, targets and seed give the same mix. Odd input: null sources are a
source of their own; documents without words are never taken, nor are sources without
any; repeated rows are separate documents; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.llm.batches import add_columns
from tablewatch.session import new_work_dir

#: Random parts of a source, at least; the running sums of one part lie in one task.
BLOCKS = 1024
#: Every shard can get as many blocks of each source.
BLOCKS_PER_SHARD = 4
#: A document over this share of its source's quota is large.
LARGE = 1 / 256
#: No document is taken more often.
MAX_REPEATS = 2


def target_sizes(sizes: dict, weight: Callable[[int], float], share: float,
                 max_repeats: float = MAX_REPEATS) -> dict:
    """Targets that add up to ``share`` of all sizes, by the weight of each source's rank
    (in code point order, null last), none above ``max_repeats`` times its size; what
    is cut off goes to the others by weight."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode("utf-8", "surrogatepass")))
    weights = {source: weight(i) for i, source in enumerate(order)}
    left, targets = share * sum(sizes.values()), {}
    open_ = dict(weights)
    while open_:
        unit = left / sum(open_.values())
        full = [s for s in open_ if unit * open_[s] >= max_repeats * sizes[s]]
        if not full:
            return targets | {s: unit * w for s, w in open_.items()}
        for source in full:
            targets[source] = float(max_repeats * sizes[source])
            left -= targets[source]
            del open_[source]
    return targets


def split_blocks(counts: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """A row for each shard with its number of blocks of each source; the columns add up
    to ``counts`` and the rows differ by one at most."""
    rng = np.random.default_rng(seed)
    out = np.zeros((shards, len(counts)), np.int64)

    def split(counts: np.ndarray, first: int, n: int) -> None:
        if n == 1:
            out[first] = counts
            return
        left = n // 2
        drawn = rng.multivariate_hypergeometric(counts, int(counts.sum()) * left // n, method="marginals")
        split(drawn, first, left)
        split(counts - drawn, first + left, n - left)

    split(np.asarray(counts, np.int64), 0, shards)
    return out


def word_counts(documents: DataFrame) -> DataFrame:
    """doc_id, source and size (words between ASCII white space) of ``documents``."""
    def start() -> Callable:
        count = lambda text: len((text or "").encode("utf-8", "surrogatepass").split())
        return lambda batch: [pa.array(map(count, batch["text"].to_pylist()), pa.int64())]
    return add_columns(documents.select("doc_id", "source", "text"), "size long", start,
                       keep=["doc_id", "source"])


def _running(rows: DataFrame, group: list[str]) -> DataFrame:
    """``rows`` with ``before``: the words of the rows before each in its group, by block
    and key. Sums of blocks come first, so that no task needs a whole group."""
    sums = rows.groupBy(*group, "block").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy(*group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*[F.col(c).alias(f"{c}_") for c in [*group, "block"]],
                       F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"))
    same = [rows[c].eqNullSafe(sums[f"{c}_"]) for c in [*group, "block"]]
    inside = Window.partitionBy(*group, "block").orderBy("key", "doc_id").rowsBetween(
        Window.unboundedPreceding, -1)
    return rows.join(sums, same).withColumn(
        "before", F.col("base") + F.coalesce(F.sum("size").over(inside), F.lit(0))).drop(
        *[f"{c}_" for c in [*group, "block"]], "base")


def mix(sizes: DataFrame, targets: Callable[[dict], dict], *, shard_words: int = 50_000_000,
        seed: int = 1) -> DataFrame:
    """Per document of ``sizes`` (doc_id, source, size): doc_id, source, size, source_size,
    target (its source's), repeats (0 to MAX_REPEATS), taken (words), and shard (null
    if it isn't taken) with its random place there.

    ``targets`` maps the sizes of all sources to their quotas; sources are few enough to
    list. There is a shard for each ``shard_words`` of the mix, 16 at least."""
    spark = sizes.sparkSession
    key = F.xxhash64(F.lit(seed), "doc_id", "size")
    path = new_work_dir(spark, "mix-sizes")
    sizes.withColumn("key", key).write.parquet(path)
    rows = spark.read.parquet(path)
    sizes = {r["source"]: r["n"] for r in rows.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    wanted = targets(sizes) if sizes else {}
    shards = max(16, int(sum(wanted.values()) // shard_words))
    blocks = max(BLOCKS, BLOCKS_PER_SHARD * shards)
    rows = rows.withColumn("block", F.pmod(F.shiftright("key", 20), F.lit(blocks)))
    # Tables of a row for each source are broadcast, so that no task gets a whole source.
    quotas = spark.createDataFrame(
        [(s, n, float(wanted[s]), int(wanted[s] // n) if n else 0) for s, n in sizes.items()],
        "source_ string, source_size long, target double, all_times int")
    rows = rows.join(F.broadcast(quotas), rows["source"].eqNullSafe(quotas["source_"])).drop("source_").withColumn(
        "large", F.col("size") > F.col("target") * LARGE)

    # Of large documents, the part that the quota is of the source, as near as they come.
    part = F.col("target") / F.col("source_size") - F.col("all_times")
    large = rows.where("large")
    of_large = large.groupBy("source").agg(F.sum("size").alias("n"))
    large = large.join(F.broadcast(of_large.withColumnRenamed("source", "source_")),
                       F.col("source").eqNullSafe(F.col("source_"))).withColumn("goal", part * F.col("n"))
    large = _running(large.drop("source_", "n"), ["source"]).withColumn("again", _more())
    # Small ones then take what is left of the quota.
    taken = large.groupBy(F.col("source").alias("source_")).agg(F.sum(F.col("size") * F.col("again")).alias("got"))
    small = rows.where("not large or large is null").join(
        F.broadcast(taken), F.col("source").eqNullSafe(F.col("source_")), "left").withColumn(
        "goal", part * F.col("source_size") - F.coalesce("got", F.lit(0))).drop("source_", "got")
    small = _running(small, ["source"]).withColumn("again", _more())
    chosen = large.unionByName(small).withColumn(
        "repeats", F.when(F.col("size") > 0, F.least(F.lit(MAX_REPEATS), F.col("all_times") + F.col("again"))
                          ).otherwise(0))
    # Read more than once from here on; a few numbers for each document.
    path = new_work_dir(spark, "mix-chosen")
    chosen.write.parquet(path)
    return _deal(spark.read.parquet(path), sorted(sizes, key=str), shards, seed).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"),
        "source", "repeats", "shard", F.col("key").alias("place"))


def _more() -> Column:
    """1 for documents whose middle lies before the goal, else 0."""
    return (F.col("before") + F.col("size") / 2 < F.col("goal")).cast("int")


def _deal(chosen: DataFrame, sources: list, shards: int, seed: int) -> DataFrame:
    """``chosen`` with the ``shard`` of each taken document's block."""
    spark = chosen.sparkSession
    blocks = chosen.where("repeats > 0").select("source", "block").distinct()
    counts = {r["source"]: r["count"] for r in blocks.groupBy("source").count().collect()}
    table = split_blocks(np.array([counts.get(s, 0) for s in sources] or [0]), shards, seed)
    ends = np.cumsum(table, 0)
    ranges = spark.createDataFrame(
        [(s, shard, int(ends[shard, i] - table[shard, i]), int(ends[shard, i]))
         for i, s in enumerate(sources) for shard in range(shards) if table[shard, i]],
        "source_ string, shard int, first int, last int")
    draws = ranges.select("source_", "shard", F.explode(F.sequence("first", F.col("last") - 1)).alias("draw"))
    shuffled = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed + 1), "source", "block"), "block")
    dealt = blocks.withColumn("draw_", F.row_number().over(shuffled) - 1)
    dealt = dealt.join(draws, dealt["source"].eqNullSafe(draws["source_"]) & (F.col("draw_") == F.col("draw"))
                       ).select(F.col("source").alias("source_"), F.col("block").alias("block_"), "shard")
    rows = chosen.join(dealt, chosen["source"].eqNullSafe(dealt["source_"])
                       & (chosen["block"] == dealt["block_"]), "left")
    return rows.withColumn("shard", F.when(F.col("repeats") > 0, F.col("shard")))


def mixed_documents(documents: DataFrame, targets: Callable[[dict], dict], *,
                    shard_words: int = 50_000_000, seed: int = 1) -> DataFrame:
    """The mix itself: rows of ``documents``, as often as they are taken, by shard and in
    random order there. Rows with the same doc_id and source share a decision."""
    chosen = mix(word_counts(documents), targets, shard_words=shard_words, seed=seed).where(
        "repeats > 0").groupBy(F.col("doc_id").alias("mixed_doc_id"), F.col("source").alias("mixed_source")).agg(
        F.struct(F.max("repeats").alias("repeats"), F.min("shard").alias("shard"), F.min("place").alias("place"))
        .alias("mixed"))
    rows = documents.select(F.struct("*").alias("row")).join(
        chosen, F.col("row.doc_id").eqNullSafe(F.col("mixed_doc_id"))
        & F.col("row.source").eqNullSafe(F.col("mixed_source")))
    # Every copy has a place of its own, so that copies lie apart.
    rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "mixed.repeats"))).select(
        "row", F.col("mixed.shard").alias("shard"), F.xxhash64("mixed.place", "copy").alias("place"))
    return rows.repartitionByRange("shard", "place").sortWithinPartitions("shard", "place").select("row.*")
