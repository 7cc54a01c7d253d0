"""Row-level findings: the rows behind a failing check, and row validation.

Per-key facts (repeat counts, orphan keys) are computed on aggregated keys
first; rows then meet them through the skew-safe joins of ``keys``, so a
placeholder key holding a large share of the rows is broadcast instead of
landing in one shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import norm
from ..sources.tables import quote
from .keys import join_key_stats, key_counts, orphan_keys
from .rules import load_rules


def required_columns(rules: DataFrame, table: DataFrame, table_name: str) -> list[str]:
    """Stored names of the columns that a non-nullable rule of ``table_name``
    names (trimmed, ignoring case). Collects at most one name per column."""
    stored = [c.strip().lower() for c in table.columns]
    names = (load_rules(rules).where((norm("table_name") == table_name.strip().lower())
                                     & (F.col("is_nullable") == 0))
             .select(norm("column_name").alias("c")).where(F.col("c").isin(*stored)).distinct().collect())
    wanted = {r["c"] for r in names}
    return [c for c in table.columns if c.strip().lower() in wanted]


def null_columns(columns: list[str]) -> F.Column:
    """Sorted lower-case names of the listed columns that are NULL in a row."""
    if not columns:
        return F.array().cast("array<string>")
    flags = [F.when(F.col(quote(c)).isNull(), F.lit(c.lower())) for c in columns]
    return F.array_sort(F.array_compact(F.array(*flags)))


def null_offending_rows(rules: DataFrame, table: DataFrame, table_name: str) -> DataFrame:
    """Rows with a NULL in a column that a not-null rule requires."""
    required = required_columns(rules, table, table_name)
    out = table.withColumn("null_columns", null_columns(required))
    return out.where(F.size("null_columns") > 0)


def version_stats(table: DataFrame, keys: list[str]) -> DataFrame:
    """Per key combination (NULL equal to NULL): rows and distinct full rows
    (NaN equal to NaN). Two aggregations with map-side combine; no join."""
    versions = table.groupBy(*[quote(c) for c in table.columns]).agg(F.count(F.lit(1)).alias("c"))
    return versions.groupBy(*[quote(k) for k in keys]).agg(
        F.sum("c").alias("rows"), F.count(F.lit(1)).alias("versions"))


def duplicate_key_rows(table: DataFrame, key: str = "order_id", *,
                       hot_rows: int | None = None) -> DataFrame:
    """Every row whose key value (NULL one value) appears in more than one
    row, with the group's row count and number of distinct full rows."""
    stats = version_stats(table, [key]).where(F.col("rows") > 1).select(
        key, F.col("rows").alias("occurrences"), F.col("versions").alias("distinct_versions"))
    return join_key_stats(table, stats, [key], "occurrences", hot_rows=hot_rows)


def composite_key_duplicates(table: DataFrame, keys: list[str]) -> DataFrame:
    """Key combinations held by more than one row, with rows and versions."""
    return version_stats(table, keys).where(F.col("rows") > 1).select(*keys, "rows", "versions")


def orphan_rows(child: DataFrame, child_column: str, parent: DataFrame, parent_column: str, *,
                hot_rows: int | None = None) -> DataFrame:
    """Child rows whose key is NULL (NULL_KEY) or matches no parent (NO_PARENT)."""
    orphans = orphan_keys(child, child_column, parent, parent_column).select(
        F.col("k").alias(child_column), "n")
    rows = join_key_stats(child, orphans, [child_column], "n", hot_rows=hot_rows)
    return rows.drop("n").withColumn(
        "reason", F.when(F.col(quote(child_column)).isNull(), "NULL_KEY").otherwise("NO_PARENT"))


def sample_failed_rows(child: DataFrame, child_column: str, parent: DataFrame, parent_column: str,
                       k: int = 100) -> DataFrame:
    """Up to ``k`` example orphan rows (a top-k sample is the purpose)."""
    rows = orphan_rows(child, child_column, parent, parent_column)
    return rows.drop("reason").limit(k)


def quarantine_reasons(rules: DataFrame, table: DataFrame, table_name: str, key: str,
                       ref_column: str, parent: DataFrame, parent_column: str, *,
                       hot_rows: int | None = None) -> DataFrame:
    """Every row with its sorted reasons: NULL_<COLUMN> for NULLs in required
    columns, ORPHAN for a non-NULL reference with no parent, DUPLICATE_KEY for
    a key (NULL one value) held by more than one row."""
    required = required_columns(rules, table, table_name)
    dup = key_counts(table, key).where(F.col("n") > 1).select(
        F.col("k").alias(key), F.col("n").alias("__dup_rows"))
    orphan = orphan_keys(table, ref_column, parent, parent_column).where(
        F.col("k").isNotNull()).select(F.col("k").alias(ref_column), F.col("n").alias("__orphan_rows"))
    tagged = join_key_stats(table, dup, [key], "__dup_rows", how="left", hot_rows=hot_rows)
    tagged = join_key_stats(tagged, orphan, [ref_column], "__orphan_rows", how="left",
                            hot_rows=hot_rows)
    nulls = [F.when(F.col(quote(c)).isNull(), F.lit("NULL_" + c.upper())) for c in required]
    reasons = F.array_sort(F.array_compact(F.array(
        *nulls,
        F.when(F.col("__orphan_rows").isNotNull(), F.lit("ORPHAN")),
        F.when(F.col("__dup_rows").isNotNull(), F.lit("DUPLICATE_KEY")))))
    return tagged.select(*[quote(c) for c in table.columns], reasons.alias("reasons"))


def split_quarantine(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with reasons)."""
    clean = tagged.where(F.size("reasons") == 0).drop("reasons")
    return clean, tagged.where(F.size("reasons") > 0)


# Reference SQL (DuckDB) for the order-table findings computed above, with
# the shop tables and rules registered under their names.
ORDERS_NULL_ROWS_SQL = """
WITH req AS (SELECT DISTINCT lower(trim(column_name)) AS c FROM table_metadata
             WHERE lower(trim(table_name)) = 'shop_orders' AND is_nullable = 0),
flagged AS (
  SELECT o.*, list_sort(list_filter([
           CASE WHEN o.order_id IS NULL AND 'order_id' IN (SELECT c FROM req) THEN 'order_id' END,
           CASE WHEN o.customer_id IS NULL AND 'customer_id' IN (SELECT c FROM req)
                THEN 'customer_id' END,
           CASE WHEN o.order_amount IS NULL AND 'order_amount' IN (SELECT c FROM req)
                THEN 'order_amount' END,
           CASE WHEN o.updated_at IS NULL AND 'updated_at' IN (SELECT c FROM req) THEN 'updated_at' END],
         lambda x: x IS NOT NULL)) AS null_columns
  FROM shop_orders o)
SELECT * FROM flagged WHERE len(null_columns) > 0
"""

DUPLICATE_KEY_ROWS_SQL = """
WITH g AS (SELECT order_id, count(*) AS occurrences
           FROM shop_orders GROUP BY order_id HAVING count(*) > 1),
v AS (SELECT order_id, count(*) AS distinct_versions
      FROM (SELECT DISTINCT order_id, customer_id, order_amount, updated_at FROM shop_orders)
      GROUP BY order_id)
SELECT o.*, g.occurrences, v.distinct_versions
FROM shop_orders o
JOIN g ON o.order_id IS NOT DISTINCT FROM g.order_id
JOIN v ON o.order_id IS NOT DISTINCT FROM v.order_id
"""

ORPHAN_ROWS_SQL = """
SELECT o.*, CASE WHEN o.customer_id IS NULL THEN 'NULL_KEY' ELSE 'NO_PARENT' END AS reason
FROM shop_orders o
WHERE o.customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
"""

COMPOSITE_KEY_DUPLICATES_SQL = """
SELECT order_id, updated_at, CAST(sum(c) AS BIGINT) AS rows, count(*) AS versions
FROM (SELECT order_id, customer_id, order_amount, updated_at, count(*) AS c
      FROM shop_orders GROUP BY ALL)
GROUP BY order_id, updated_at HAVING sum(c) > 1
"""

QUARANTINED_ORDERS_SQL = """
WITH req AS (SELECT DISTINCT lower(trim(column_name)) AS c FROM table_metadata
             WHERE lower(trim(table_name)) = 'shop_orders' AND is_nullable = 0),
dup AS (SELECT order_id FROM shop_orders GROUP BY order_id HAVING count(*) > 1),
tagged AS (
  SELECT o.*, list_sort(list_filter([
    CASE WHEN o.order_id IS NULL AND 'order_id' IN (SELECT c FROM req) THEN 'NULL_ORDER_ID' END,
    CASE WHEN o.customer_id IS NULL AND 'customer_id' IN (SELECT c FROM req) THEN 'NULL_CUSTOMER_ID' END,
    CASE WHEN o.order_amount IS NULL AND 'order_amount' IN (SELECT c FROM req)
         THEN 'NULL_ORDER_AMOUNT' END,
    CASE WHEN o.updated_at IS NULL AND 'updated_at' IN (SELECT c FROM req) THEN 'NULL_UPDATED_AT' END,
    CASE WHEN o.customer_id IS NOT NULL AND NOT EXISTS
              (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id) THEN 'ORPHAN' END,
    CASE WHEN EXISTS (SELECT 1 FROM dup WHERE dup.order_id IS NOT DISTINCT FROM o.order_id)
         THEN 'DUPLICATE_KEY' END], lambda x: x IS NOT NULL)) AS reasons
  FROM shop_orders o)
SELECT * FROM tagged WHERE len(reasons) > 0
"""
