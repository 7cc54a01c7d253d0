"""The trie of conversation prefixes: which opening turns conversations share.

Training on conversations can compute a shared opening once. Every distinct sequence of
first turns is a node; the root is the empty one. A turn is its role and text.

Turns become ids in positional columns, a block of WIDTH to a row, and one ROLLUP over
them aggregates all prefixes of a block together; ``grouping_id`` tells their lengths.
Longer conversations go on in further rows, grouped by the node that their earlier
turns lead to. A node's id combines hashes of its turns with their places, so it comes
from sums over parts of a conversation, and no task needs a whole conversation.

A conversation owns the nodes of which it is the smallest member: all its prefixes from
some length on. Whatever is summed over the nodes below a node then follows from one
number for each of its members, and the same ROLLUP adds those up.

Odd input: turns are ordered by turn (null first), then role and text; null roles and
texts are empty ones; repeated rows are separate turns; rows without a conv_id are left
out; no conversations give no nodes. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.session import new_work_dir

#: Turns in a block.
WIDTH = 8
#: As a power of two: blocks that are counted together, and ids in a piece of a list.
PIECE = 12


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(rows.sparkSession, f"prefix-trie-{name}")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _with_earlier(rows: DataFrame, part: str, order: str, totals: dict) -> DataFrame:
    """``rows`` with the ``totals`` of all rows before each in its conversation: name to an
    aggregate, its column, and how two of its values combine. Totals of parts come
    first, so that no task needs a whole conversation."""
    parts = Window.partitionBy("conv_id").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("conv_id", part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("conv_id", part).agg(*[f(c).alias(f"{n}_") for n, (f, c, _) in totals.items()])
    sums = sums.select("conv_id", part, *[F.coalesce(f(f"{n}_").over(parts), F.lit(0)).alias(f"{n}_")
                                          for n, (f, _, _) in totals.items()])
    return rows.join(sums, ["conv_id", part]).withColumns(
        {n: both(F.coalesce(f(c).over(inside), F.lit(0)), F.col(f"{n}_"))
         for n, (f, c, both) in totals.items()})


SUM = F.sum, lambda a, b: a + b
XOR = F.bit_xor, lambda a, b: a.bitwiseXOR(b)


def _total(kind: tuple, column) -> tuple:
    return kind[0], column, kind[1]


def _turns(conversations: DataFrame) -> DataFrame:
    """conv_id, place (from 0), two hashes (a, b) of place, role and text, and chars."""
    order, empty = ["conv_id", "turn", "role", "text"], F.lit("")
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", empty).alias("role"),
        F.coalesce("text", empty).alias("text"))
    rows = _stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"),
        F.xxhash64(F.lit(1), "role", "text").alias("x"), F.xxhash64(F.lit(2), "role", "text").alias("y"),
        F.length("text").cast("long").alias("chars")), "turns")
    return _with_earlier(rows, "part", "at", {"place": _total(SUM, F.lit(1))}).select(
        "conv_id", "place", F.xxhash64("place", "x", "y").alias("a"), F.xxhash64("y", "x", "place").alias("b"),
        "chars")


def _blocks(turns: DataFrame, turnless: DataFrame) -> DataFrame:
    """Rows of WIDTH turns: conv_id, block, start (what the turns before lead to), t1, t2, ..."""
    turn, slot = F.struct("a", "b", "chars"), F.col("place") % WIDTH
    rows = turns.groupBy("conv_id", F.floor(F.col("place") / WIDTH).alias("block")).agg(
        *[F.max(F.when(slot == i, turn)).alias(f"t{i + 1}") for i in range(WIDTH)],
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("chars").alias("chars"))
    rows = rows.withColumn("piece", F.shiftright("block", PIECE))
    rows = _with_earlier(rows, "piece", "block", {"a_before": _total(XOR, "a"), "b_before": _total(XOR, "b"),
                                                  "chars_before": _total(SUM, "chars")})
    start = F.struct(F.col("a_before").alias("a"), F.col("b_before").alias("b"), F.col("chars_before").alias("chars"))
    rows = rows.select("conv_id", "block", start.alias("start"), *[f"t{i + 1}" for i in range(WIDTH)])
    return rows.unionByName(turnless.select("conv_id", F.lit(0).cast("long").alias("block"), F.expr(
        "named_struct('a', 0L, 'b', 0L, 'chars', 0L)").alias("start")), allowMissingColumns=True)


def _nodes(blocks: DataFrame, totals: str = "") -> DataFrame:
    """Per prefix: depth, a and b (its id), those of its parent, conv_id (its smallest
    member), n_convs, the length of its last text and of all before it, and ``totals``."""
    turns = ", ".join(f"t{i + 1}" for i in range(WIDTH))
    combined = lambda part: f"aggregate(turns, start.{part}, (x, turn) -> x ^ turn.{part})"
    return blocks.sparkSession.sql(f"""
        WITH prefixes AS (
          SELECT block, start, filter(array({turns}), turn -> turn IS NOT NULL) AS turns,
                 {WIDTH} - bit_count(grouping_id()) AS length,
                 min(conv_id) AS conv_id, count(*) AS n_convs {totals}
          FROM {{blocks}} GROUP BY block, start, ROLLUP ({turns})),
        nodes AS (
          SELECT *, {combined("a")} AS a, {combined("b")} AS b, try_element_at(turns, -1) AS last,
                 aggregate(turns, start.chars, (x, turn) -> x + turn.chars) AS path
          FROM prefixes
          -- A shorter conversation has no turn at this length; a later block's start is known.
          WHERE size(turns) = length AND (length > 0 OR block = 0))
        SELECT * EXCEPT (block, start, turns, length, last, path), {WIDTH} * block + length AS depth,
               a ^ last.a AS parent_a, b ^ last.b AS parent_b, coalesce(last.chars, 0) AS chars,
               path - coalesce(last.chars, 0) AS chars_before
        FROM nodes""", blocks=blocks)


def _end_hashes(ends: DataFrame) -> DataFrame:
    """a, b and the hash of the sorted conv_ids that end there. Lists are joined in pieces,
    which then pass through the hash one after another."""
    pieces = ends.groupBy("a", "b", F.shiftright("conv_id", PIECE).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        rows = lambda done: pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done))), ["a", "b", "ends_sha256"])
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch[name].to_pylist() for name in ("a", "b", "ids"))):
                if (a, b) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (a, b), hashlib.sha256(ids.encode())
            if done:
                yield rows(done)
        if node:
            yield rows([(*node, state.hexdigest())])

    return pieces.repartition("a", "b").sortWithinPartitions("a", "b", "piece").mapInArrow(
        digest, "a long, b long, ends_sha256 string")


def prefix_trie(conversations: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Per node of the trie of ``conversations`` (conv_id, turn, role, text): conv_id (its
    smallest member), depth, parent_conv_id (null for the root), n_convs (members),
    n_children, n_leaves (below it or itself), saved_tokens (characters that needn't be
    computed again at it and below) and ends_sha256 (of the conv_ids that end there).

    ``members`` may name conversations (conv_id) that have no turns."""
    turns = _stored(_turns(conversations), "places")
    ends = turns.groupBy("conv_id").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"),
                                        F.sum("chars").alias("chars"))
    turnless = (members if members is not None else turns).where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id")).distinct().join(ends, "conv_id", "left_anti")
    zero = F.lit(0).cast("long")
    ends = _stored(ends.unionByName(turnless.select("conv_id", zero.alias("a"), zero.alias("b"), zero.alias("chars"))),
                   "ends")
    blocks = _stored(_blocks(turns, turnless), "blocks")

    nodes = _stored(_nodes(blocks), "nodes")
    parents = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(
        F.count("*").alias("n_children"))
    owned = nodes.groupBy("conv_id").agg(F.min_by("chars_before", "depth").alias("shared"))
    leaves = nodes.join(parents, ["a", "b"], "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    # What a conversation shares with smaller ones: its text before its own nodes.
    shares = ends.join(owned, "conv_id", "left").join(leaves, "conv_id", "left").select(
        "conv_id", F.coalesce("shared", "chars").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf"))

    full = _nodes(blocks.join(shares, "conv_id"),
                  ", sum(leaf) AS n_leaves, sum(shared) - min_by(shared, conv_id) AS shared")
    above = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                         F.col("conv_id").alias("parent_conv_id"))
    return (full.join(above, ["parent_a", "parent_b"], "left").join(parents, ["a", "b"], "left")
            .join(_end_hashes(ends), ["a", "b"], "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
                    F.coalesce("n_children", zero).alias("n_children"), "n_leaves",
                    (F.col("shared") - (F.col("n_convs") - 1) * F.col("chars_before")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
