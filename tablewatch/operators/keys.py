"""Key-level building blocks: duplicate keys, orphan keys, and joining per-key
statistics back onto rows without letting one hot key sink a task.

Every key statistic aggregates first (map-side partial aggregation collapses
a hot key to one row per input partition), so shuffles move distinct keys,
not rows. Where rows must meet their key's statistics, keys holding more
than ``hot_rows`` rows are split off: their number is bounded by
``total_rows / hot_rows``, so they can be broadcast, and only the remaining,
evenly spread keys go through a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ensure_checkpoint_dir, spread_keys
from ..sources.tables import quote

# A key with at least this many rows is treated as hot when rows are joined
# to per-key statistics; the session setting HOT_KEY_ROWS_CONF overrides it.
HOT_KEY_ROWS = 1_000_000
HOT_KEY_ROWS_CONF = "spark.tablewatch.hot.key.rows"


def hot_key_rows(df: DataFrame, hot_rows: int | None = None) -> int:
    """The hot-key threshold: the argument, else the session setting, else
    ``HOT_KEY_ROWS``."""
    if hot_rows is not None:
        return hot_rows
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(HOT_KEY_ROWS)))

# Wide text keys are first grouped by a 64-bit hash; the hashes seen more than
# once are broadcast to pick the candidate rows when there are at most this many.
MAX_BROADCAST_KEYS = 2_000_000

WIDE_TYPES = (T.StringType, T.BinaryType)


def _key(df: DataFrame, column: str, alias: str = "k", dtype: T.DataType | None = None) -> DataFrame:
    c = F.col(quote(column))
    if dtype is not None:
        c = c.cast(dtype)
    return df.select(c.alias(alias))


def duplicate_census(df: DataFrame, column: str, *, prefilter: bool = True) -> DataFrame:
    """Row counts (column n) of the value groups that can hold a repeat.

    For most columns this is the key census itself (NULL one value). For
    wide text keys the values are first grouped by their 64-bit hash, which
    shuffles 8 bytes per row instead of the text: equal values share a hash,
    so only rows whose hash repeats can form a repeated value, and only
    those are grouped again by their exact text. The candidate hashes are
    broadcast only when their count is within ``MAX_BROADCAST_KEYS``; beyond
    that the values are counted directly. The repeated hashes are
    checkpointed, so the size check and the broadcast read one computation.
    Values seen once may be left out: they add nothing to the repeat counts."""
    dtype = df.schema[column].dataType if column in df.columns else None
    if prefilter and isinstance(dtype, WIDE_TYPES):
        hashed = _key(df, column).select(F.xxhash64("k").alias("h"), "k")
        ensure_checkpoint_dir(spread_keys(df.sparkSession))
        repeated = (hashed.groupBy("h").agg(F.count(F.lit(1)).alias("n"))
                    .where(F.col("n") > 1).select("h").checkpoint(eager=True))
        if repeated.limit(MAX_BROADCAST_KEYS + 1).count() <= MAX_BROADCAST_KEYS:
            candidates = hashed.join(F.broadcast(repeated), "h", "left_semi")
            return candidates.groupBy("h", "k").agg(F.count(F.lit(1)).alias("n")).select("n")
    return key_counts(df, column).select("n")


def duplicate_summary(census: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Values seen more than once and surplus rows (rows minus distinct
    values), from value-group row counts, overall or per ``by``."""
    aggs = [F.count_if(F.col("n") > 1).cast("bigint").alias("duplicate_count"),
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("surplus_rows")]
    return census.groupBy(*(by or [])).agg(*aggs)


def duplicate_stats(df: DataFrame, column: str, *, prefilter: bool = True) -> DataFrame:
    """One row: values seen more than once (NULL is one value) and surplus
    rows (rows minus distinct values)."""
    return duplicate_summary(duplicate_census(df, column, prefilter=prefilter))


def _family(dtype: T.DataType) -> object:
    """What a type's values can be compared with: numbers with numbers, times
    with times, and anything else with its own type."""
    if isinstance(dtype, T.NumericType):
        return T.NumericType
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return T.TimestampType
    return T.StringType if isinstance(dtype, T.StringType) else dtype.simpleString()


def comparable_keys(a: T.DataType, b: T.DataType) -> bool:
    """Whether values of both types can be equal; maps never compare."""
    return _family(a) == _family(b) and not isinstance(a, T.MapType)


def common_key_type(a: T.DataType, b: T.DataType) -> T.DataType | None:
    """A type both key columns cast to exactly enough for equality, or None
    to leave them as they are."""
    if type(a) is type(b) and not isinstance(a, T.DecimalType):
        return None
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(a, integral) and isinstance(b, integral):
        return T.LongType()
    digits = [(d.precision - d.scale, d.scale) if isinstance(d, T.DecimalType) else (20, 0)
              for d in (a, b) if isinstance(d, (*integral, T.DecimalType))]
    if len(digits) == 2:
        whole, scale = (max(x) for x in zip(*digits))
        if whole + scale <= 38:
            return T.DecimalType(whole + scale, scale)
    numeric = integral + (T.FloatType, T.DoubleType, T.DecimalType)
    if isinstance(a, numeric) and isinstance(b, numeric):
        return T.DoubleType()
    return None


def key_counts(df: DataFrame, column: str, dtype: T.DataType | None = None) -> DataFrame:
    """The key census of a column: rows per value (NULL one value), columns
    k and n. Duplicate checks, parent key sets and child key sets of one
    column all derive from this same aggregate, so within one plan Spark
    shuffles the column once and reuses the exchange."""
    spread_keys(df.sparkSession)
    return _key(df, column, dtype=dtype).groupBy("k").agg(F.count(F.lit(1)).alias("n"))


def parent_keys(df: DataFrame, column: str, dtype: T.DataType | None = None) -> DataFrame:
    """Distinct non-NULL parent key values: column p."""
    return key_counts(df, column, dtype).where(F.col("k").isNotNull()).select(F.col("k").alias("p"))


def orphan_keys(child: DataFrame, child_column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child key values (NULL included) with no equal parent value, with their
    row counts: columns k, n. Both sides are distinct keys, so the join is
    free of skew whatever the key distribution."""
    dtype = common_key_type(child.schema[child_column].dataType, parent.schema[parent_column].dataType)
    ck = key_counts(child, child_column, dtype)
    pk = parent_keys(parent, parent_column, dtype)
    return ck.join(pk, ck["k"] == pk["p"], "left_anti")


def orphan_summary(orphans: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Orphan rows and those with a NULL key, from orphan keys with their row
    counts (columns null_key, n), overall or per ``by``."""
    return orphans.groupBy(*(by or [])).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_records"),
        F.coalesce(F.sum(F.when(F.col("null_key"), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("null_orphans"))


def orphan_stats(child: DataFrame, child_column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """One row: orphan child rows and those of them with a NULL key."""
    orphans = orphan_keys(child, child_column, parent, parent_column)
    return orphan_summary(orphans.select(F.col("k").isNull().alias("null_key"), "n"))


def _match(keys: list[str], prefix: str) -> Column:
    cond = None
    for i, k in enumerate(keys):
        c = F.col(quote(k)).eqNullSafe(F.col(f"{prefix}{i}"))
        cond = c if cond is None else cond & c
    return cond


def _renamed(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    return df.select(*[F.col(quote(k)).alias(f"{prefix}{i}") for i, k in enumerate(keys)],
                     *[F.col(quote(c)) for c in df.columns if c not in keys])


def join_key_stats(rows: DataFrame, stats: DataFrame, keys: list[str], count_col: str,
                   *, how: str = "inner", hot_rows: int | None = None) -> DataFrame:
    """Join per-key statistics (one row per key, NULL equal to NULL) onto rows.

    Keys whose ``count_col`` reaches ``hot_rows`` are broadcast with their
    statistics (at most total_rows / hot_rows of them); their rows never enter
    a shuffle. The other keys join through an ordinary shuffle join, in
    which no key holds more than ``hot_rows`` rows.
    """
    hot_rows = hot_key_rows(rows, hot_rows)
    prefix = "__stat_key_"
    side = _renamed(stats, keys, prefix)
    key_names = [f"{prefix}{i}" for i in range(len(keys))]
    hot = F.broadcast(side.where(F.col(count_col) >= hot_rows))
    cold = side.where(F.col(count_col) < hot_rows)
    hot_keys = hot.select(*key_names)
    hot_part = rows.join(hot_keys, _match(keys, prefix), "left_semi")
    cold_part = rows.join(hot_keys, _match(keys, prefix), "left_anti")
    out_cols = rows.columns + [c for c in stats.columns if c not in keys]
    return (hot_part.join(hot, _match(keys, prefix), how).select(*out_cols)
            .unionByName(cold_part.join(cold, _match(keys, prefix), how).select(*out_cols)))


def skew_safe_semi_join(rows: DataFrame, keys_df: DataFrame, column: str, *, how: str = "left_semi",
                        hot_rows: int | None = None) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) the rows whose ``column``
    value is in ``keys_df`` (a one-column DataFrame of distinct keys; NULL
    matches nothing).

    Rows of keys holding at least ``hot_rows`` rows never enter a shuffle:
    those keys (at most total_rows / hot_rows of them) and their matches in
    ``keys_df`` are broadcast. The other rows go through a shuffle join in
    which no key holds more than ``hot_rows`` rows.
    """
    hot_rows = hot_key_rows(rows, hot_rows)
    keys = keys_df.select(F.col(quote(keys_df.columns[0])).alias("__key"))
    hot = (_key(rows, column).groupBy("k").agg(F.count(F.lit(1)).alias("n"))
           .where((F.col("n") >= hot_rows) & F.col("k").isNotNull())
           .select(F.col("k").alias("__key")))
    hot_b = F.broadcast(hot)
    match = F.col(quote(column)) == F.col("__key")
    hot_part = rows.join(hot_b, match, "left_semi")
    cold_part = rows.join(hot_b, match, "left_anti")
    hot_matches = F.broadcast(keys.join(hot_b, "__key", "left_semi"))
    return (hot_part.join(hot_matches, match, how)
            .unionByName(cold_part.join(keys, match, how)))
