"""Profiling monitored tables: column profiles (exact and approximate), key
skew, per-day order checks, rule recommendations, foreign-key discovery,
quantiles, and case- and accent-insensitive duplicate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.expressions import percent
from ..session import ensure_checkpoint_dir
from ..sources.tables import TableSet, quote
from .keys import parent_keys

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOATS = (T.FloatType, T.DoubleType)

# Relative standard deviation of the HyperLogLog sketches (8,192 registers):
# a 5% error is more than four of them. Halving it would quadruple the
# sketches' size and their merge time.
APPROX_RSD = 0.015
# Estimates up to this value are replaced by an exact count, so every column
# (or group) with at most 1,000 distinct values is exact: an estimate with
# 1.5% relative deviation does not reach 1,500 for 1,000 values.
EXACT_BELOW = 1500


def _profile_rows(table_name: str, df: DataFrame, schema: T.StructType) -> DataFrame:
    """Exact profile of every column of one table, in one aggregation."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(schema.fields):
        c = F.col(quote(f.name))
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        aggs.append(F.count_distinct(c).alias(f"d{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(c == "").alias(f"e{i}"))
        if isinstance(f.dataType, FLOATS):
            aggs.append(F.count_if(F.isnan(c)).alias(f"x{i}"))
    agg = df.agg(*aggs)
    structs = []
    for i, f in enumerate(schema.fields):
        empty = F.col(f"e{i}") if isinstance(f.dataType, T.StringType) else F.lit(None)
        nan = F.col(f"x{i}") if isinstance(f.dataType, FLOATS) else F.lit(None)
        structs.append(F.struct(
            F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"),
            F.col("rows").cast("bigint").alias("rows"), F.col(f"n{i}").cast("bigint").alias("nulls"),
            percent(F.col(f"n{i}"), F.col("rows")).alias("null_pct"),
            F.col(f"d{i}").cast("bigint").alias("distinct_values"),
            empty.cast("bigint").alias("empty_strings"), nan.cast("bigint").alias("nan_values")))
    return agg.select(F.inline(F.array(*structs)))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def column_profile(tables: TableSet, names: list[str]) -> DataFrame:
    """Rows, NULLs, distinct values, empty strings and NaN of every column."""
    return _union([_profile_rows(n, tables.table(n), tables.schema(n)) for n in names])


def approx_column_profile(tables: TableSet, names: list[str]) -> DataFrame:
    """Rows, NULLs and estimated distinct values of every column. Estimates
    come from mergeable HyperLogLog sketches (one pass, no shuffle of values);
    columns whose estimate is small get an exact count instead."""
    frames = []
    for name in names:
        df, schema = tables.table(name), tables.schema(name)
        aggs = [F.count(F.lit(1)).alias("rows")]
        for i, f in enumerate(schema.fields):
            c = F.col(quote(f.name))
            aggs += [F.count_if(c.isNull()).alias(f"n{i}"),
                     F.approx_count_distinct(c, APPROX_RSD).alias(f"a{i}")]
        estimates = df.agg(*aggs).first()
        small = [i for i in range(len(schema.fields)) if estimates[f"a{i}"] <= EXACT_BELOW]
        exact = {}
        if small:
            row = df.agg(*[F.count_distinct(F.col(quote(schema.fields[i].name))).alias(f"d{i}")
                           for i in small]).first()
            exact = {i: row[f"d{i}"] for i in small}
        rows = [(name, f.name, estimates["rows"], estimates[f"n{i}"], exact.get(i, estimates[f"a{i}"]))
                for i, f in enumerate(schema.fields)]
        frames.append(tables.spark.createDataFrame(
            rows, "table_name string, column_name string, rows bigint, nulls bigint, "
                  "approx_distinct bigint"))
    return _union(frames)


def key_skew_report(table: DataFrame, key: str, top: int = 10) -> DataFrame:
    """The ``top`` key values (NULL one value) by share of rows. Counting
    collapses every key to one row before the top-k selection."""
    counts = table.groupBy(quote(key)).agg(F.count(F.lit(1)).alias("rows"))
    order = [F.col("rows").desc(), F.col(quote(key)).asc_nulls_last()]
    total = table.agg(F.count(F.lit(1))).scalar()
    ranked = counts.orderBy(*order).limit(top).withColumn("total", total)
    return ranked.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), quote(key), "rows",
        percent(F.col("rows"), F.col("total")).alias("share"))


def daily_order_checks(orders: DataFrame, customers: DataFrame, *, day_column: str = "updated_at",
                       key: str = "order_id", ref: str = "customer_id",
                       parent_column: str = "customer_id") -> DataFrame:
    """Per day of update: rows, NULL-customer share, orphan rows, repeated
    order keys within the day and the newest update. Every statistic
    aggregates (day, key) pairs first, so a hot customer is one row per day."""
    day = F.to_date(F.col(quote(day_column)))
    base = orders.select(day.alias("day"), F.col(quote(key)).alias("key"),
                         F.col(quote(ref)).alias("ref"), F.col(quote(day_column)).alias("ts"))
    main = base.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        percent(F.count_if(F.col("ref").isNull()), F.count(F.lit(1))).alias("null_customer_pct"),
        F.max("ts").alias("newest"))
    refs = base.groupBy("day", "ref").agg(F.count(F.lit(1)).alias("n"))
    pk = parent_keys(customers, parent_column)
    orphans = (refs.join(pk, refs["ref"] == pk["p"], "left_anti")
               .groupBy("day").agg(F.sum("n").alias("orphan_rows")))
    dups = (base.groupBy("day", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
            .groupBy("day").agg(F.count(F.lit(1)).alias("duplicate_keys")))
    orphans = orphans.withColumnRenamed("day", "o_day")
    dups = dups.withColumnRenamed("day", "d_day")
    out = (main.join(orphans, F.col("day").eqNullSafe(F.col("o_day")), "left")
           .join(dups, F.col("day").eqNullSafe(F.col("d_day")), "left"))
    return out.select("day", "rows", "null_customer_pct",
                      F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
                      F.coalesce("duplicate_keys", F.lit(0)).cast("bigint").alias("duplicate_keys"),
                      "newest")


def recommend_rules(tables: TableSet, names: list[str]) -> DataFrame:
    """Nullability and primary-key flags proposed from the data: nullable if
    any NULL, a key if no NULL and no value in two rows."""
    frames = []
    for name in names:
        prof = _profile_rows(name, tables.table(name), tables.schema(name))
        frames.append(prof.select(
            "table_name", "column_name",
            F.when(F.col("nulls") > 0, 1).otherwise(0).cast("int").alias("is_nullable"),
            F.when((F.col("rows") > 0) & (F.col("nulls") == 0)
                   & (F.col("distinct_values") == F.col("rows")), 1).otherwise(0).cast("int")
            .alias("is_primary_key")))
    return _union(frames)


def discover_references(tables: TableSet, names: list[str]) -> DataFrame:
    """Candidate foreign keys between integer columns: for each child column
    and each unique, NULL-free parent column, how many child rows find their
    value in the parent.

    All integer columns unfold into one long (column, value) table that is
    counted per value first; one equi-join on the value then pairs child
    values with parent values, so the work grows with distinct values, and a
    value meets at most one row per column.
    """
    cols = [(n, f.name) for n in names for f in tables.schema(n).fields
            if isinstance(f.dataType, INTEGRAL)]
    frames = []
    for name in names:
        mine = [c for (n, c) in cols if n == name]
        if not mine:
            continue
        df = tables.table(name)
        unfolded = df.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("t"), F.lit(c).alias("c"),
                     F.col(quote(c)).cast("bigint").alias("v")) for c in mine])))
        frames.append(unfolded)
    # The per-value counts feed three branches below; checkpointing them
    # scans each table once and keeps the plan short.
    ensure_checkpoint_dir(tables.spark)
    values = (_union(frames).groupBy("t", "c", "v").agg(F.count(F.lit(1)).alias("n"))
              .checkpoint(eager=True))
    per_column = values.groupBy("t", "c").agg(
        F.sum(F.when(F.col("v").isNotNull(), F.col("n"))).alias("child_rows"),
        F.max(F.when(F.col("v").isNull(), F.col("n"))).alias("nulls"),
        F.max(F.when(F.col("v").isNotNull(), F.col("n"))).alias("max_repeat"))
    parents = per_column.where(F.col("nulls").isNull() & (F.col("max_repeat") == 1)).select(
        F.col("t").alias("pt"), F.col("c").alias("pc"))
    parent_values = values.join(parents, (values["t"] == parents["pt"]) & (values["c"] == parents["pc"]),
                                "left_semi").select(F.col("t").alias("pt"), F.col("c").alias("pc"),
                                                    F.col("v").alias("pv"))
    child_values = values.where(F.col("v").isNotNull())
    pairs = child_values.join(parent_values, child_values["v"] == parent_values["pv"])
    pairs = pairs.where((F.col("t") != F.col("pt")) | (F.col("c") != F.col("pc")))
    matched = pairs.groupBy("t", "c", "pt", "pc").agg(F.sum("n").alias("matched"))
    out = matched.join(per_column.select("t", "c", "child_rows"), ["t", "c"])
    return out.select(
        F.col("t").alias("child_table"), F.col("c").alias("child_column"),
        F.col("pt").alias("parent_table"), F.col("pc").alias("parent_column"),
        F.col("child_rows").cast("bigint").alias("child_rows"),
        F.col("matched").cast("bigint").alias("matched"),
        (F.col("matched") / F.col("child_rows")).alias("coverage")).where(F.col("matched") > 0)


def approx_quantiles(table: DataFrame, column: str, qs=(0.01, 0.25, 0.5, 0.75, 0.99),
                     accuracy: int = 10000) -> DataFrame:
    """Quantiles of a numeric column from a mergeable sketch (rank error about
    1/accuracy of the count), NULL and NaN excluded; n is exact."""
    c = F.col(quote(column))
    vals = table.where(c.isNotNull() & ~F.isnan(c))
    agg = vals.agg(F.count(F.lit(1)).alias("n"),
                   F.percentile_approx(c, list(qs), accuracy).alias("values"))
    dtype = table.schema[column].dataType
    return agg.select(F.inline(F.arrays_zip(
        F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("values").alias("value"))), "n").select(
        F.col("q").cast("double").alias("q"), F.col("value").cast(dtype).alias("value"), "n")


def approx_daily_distinct(table: DataFrame, day_column: str, key: str) -> DataFrame:
    """Per day: rows (exact) and estimated distinct non-NULL keys; days whose
    estimate is small are counted exactly instead."""
    day = F.to_date(F.col(quote(day_column)))
    base = table.select(day.alias("day"), F.col(quote(key)).alias("key")).where(
        F.col("day").isNotNull())
    est = base.groupBy("day").agg(F.count(F.lit(1)).alias("rows"),
                                  F.approx_count_distinct("key", APPROX_RSD).alias("approx"))
    small_days = est.where(F.col("approx") <= EXACT_BELOW).select("day")
    exact = (base.join(F.broadcast(small_days), "day", "left_semi")
             .groupBy("day").agg(F.count_distinct("key").alias("exact")))
    return est.join(exact, "day", "left").select(
        "day", "rows", F.coalesce("exact", "approx").cast("bigint").alias("approx_customers"))


def collated_duplicates(table: DataFrame, column: str, collation: str = "UNICODE_CI_AI") -> DataFrame:
    """Groups of rows whose values are equal after trimming under a case- and
    accent-insensitive collation (NULL one group of its own), with the
    smallest raw spelling by code point, the row count and the spellings."""
    c = F.col(quote(column))
    trimmed = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    keyed = table.select(c.alias("raw"), F.collate(trimmed, collation).alias("k"))
    groups = keyed.groupBy("k").agg(
        F.min("raw").alias("representative"), F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("raw").alias("spellings"))
    return groups.where(F.col("row_count") > 1).select(
        "representative", "row_count", F.col("spellings").cast("bigint").alias("spellings"))


# Reference SQL (DuckDB, shop tables registered under their names).
KEY_SKEW_REPORT_SQL = """
WITH c AS (SELECT customer_id, count(*) AS rows FROM shop_orders GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, customer_id ASC NULLS LAST) AS INTEGER) AS rank,
       customer_id, rows, 100.0::DOUBLE * rows / (SELECT count(*) FROM shop_orders) AS share
FROM c ORDER BY rank LIMIT 10
"""

DAILY_ORDER_CHECKS_SQL = """
WITH o AS (SELECT CAST(updated_at AS DATE) AS day, * FROM shop_orders),
m AS (SELECT day, count(*) AS rows,
             100.0::DOUBLE * count(*) FILTER (WHERE customer_id IS NULL) / count(*) AS null_customer_pct,
             count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN
                              (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL))
               AS orphan_rows,
             max(updated_at) AS newest
      FROM o GROUP BY day),
d AS (SELECT day, count(*) AS duplicate_keys
      FROM (SELECT day, order_id FROM o GROUP BY day, order_id HAVING count(*) > 1) GROUP BY day)
SELECT m.day, m.rows, m.null_customer_pct, m.orphan_rows, coalesce(d.duplicate_keys, 0) AS duplicate_keys,
       m.newest
FROM m LEFT JOIN d ON m.day IS NOT DISTINCT FROM d.day
"""

COLUMN_PROFILE_SQL = """
SELECT 'shop_customers' AS table_name, c.column_name, c.rows, c.nulls,
       100.0::DOUBLE * c.nulls / nullif(c.rows, 0) AS null_pct, c.distinct_values,
       c.empty_strings, c.nan_values
FROM (
  SELECT 'customer_id' AS column_name, count(*) AS rows, count(*) - count(customer_id) AS nulls,
         count(DISTINCT customer_id) AS distinct_values, NULL::BIGINT AS empty_strings,
         NULL::BIGINT AS nan_values FROM shop_customers
  UNION ALL SELECT 'customer_name', count(*), count(*) - count(customer_name),
         count(DISTINCT customer_name), count(*) FILTER (WHERE customer_name = ''), NULL
         FROM shop_customers
  UNION ALL SELECT 'email', count(*), count(*) - count(email), count(DISTINCT email),
         count(*) FILTER (WHERE email = ''), NULL FROM shop_customers
  UNION ALL SELECT 'created_at', count(*), count(*) - count(created_at), count(DISTINCT created_at),
         NULL, NULL FROM shop_customers
  UNION ALL SELECT 'dummy_column_schema_drift', count(*), count(*) - count(dummy_column_schema_drift),
         count(DISTINCT dummy_column_schema_drift), NULL, NULL FROM shop_customers) c
UNION ALL
SELECT 'shop_orders', o.column_name, o.rows, o.nulls, 100.0::DOUBLE * o.nulls / nullif(o.rows, 0),
       o.distinct_values, o.empty_strings, o.nan_values
FROM (
  SELECT 'order_id' AS column_name, count(*) AS rows, count(*) - count(order_id) AS nulls,
         count(DISTINCT order_id) AS distinct_values, NULL::BIGINT AS empty_strings,
         NULL::BIGINT AS nan_values FROM shop_orders
  UNION ALL SELECT 'customer_id', count(*), count(*) - count(customer_id), count(DISTINCT customer_id),
         NULL, NULL FROM shop_orders
  UNION ALL SELECT 'order_amount', count(*), count(*) - count(order_amount),
         count(DISTINCT order_amount), NULL, count(*) FILTER (WHERE isnan(order_amount))
         FROM shop_orders
  UNION ALL SELECT 'updated_at', count(*), count(*) - count(updated_at), count(DISTINCT updated_at),
         NULL, NULL FROM shop_orders) o
"""

RECOMMEND_RULES_SQL = """
SELECT table_name, column_name,
       CASE WHEN nulls > 0 THEN 1 ELSE 0 END AS is_nullable,
       CASE WHEN rows > 0 AND nulls = 0 AND distinct_values = rows THEN 1 ELSE 0 END AS is_primary_key
FROM (""" + COLUMN_PROFILE_SQL + """)
"""

COLLATED_EMAIL_DUPLICATES_SQL = """
WITH k AS (SELECT email, strip_accents(lower(trim(nfc_normalize(email)))) AS key FROM shop_customers)
SELECT min(email) AS representative, count(*) AS row_count, count(DISTINCT email) AS spellings
FROM k GROUP BY key HAVING count(*) > 1
"""
