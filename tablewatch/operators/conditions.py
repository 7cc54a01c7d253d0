"""Conditions on rows that users define, beyond the built-in kinds of check."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from ..sources.tables import TableSet, quote


@dataclass(frozen=True)
class Condition:
    """What should hold for every row of a table, as a SQL expression on its columns."""
    name: str
    table: str
    condition: str


AMOUNT_NOT_NEGATIVE = Condition("AMOUNT_NOT_NEGATIVE", "shop_orders", "order_amount >= 0 AND NOT isnan(order_amount)")
EMAIL_FORM = Condition("EMAIL_FORM", "shop_customers", "email RLIKE '^[^@ ]+@[^@ ]+$'")
DISCOUNT_RANGE = Condition("DISCOUNT_RANGE", "lineitem", "l_discount BETWEEN 0 AND 1")
LENGTH_MATCHES = Condition("LENGTH_MATCHES", "documents", "n_chars = char_length(text)")

OUTPUT = "check_name string, table_name string, checked_rows bigint, violations bigint, status string"


def condition_columns(table: DataFrame, condition: str) -> list[str]:
    """The columns of ``table`` that the condition needs: those it can't be read without."""
    table.select(F.expr(condition).cast("boolean"))  # an invalid condition fails here
    found = []
    for name in table.columns:
        if name.replace("`", "``").lower() in condition.lower():
            try:
                table.drop(name).select(F.expr(condition))
            except AnalysisException:
                found.append(name)
    return found


def check_conditions(tables: TableSet, conditions: Iterable[Condition]) -> DataFrame:
    """Per condition: check_name, table_name, checked_rows (those where no column in it is
    NULL), violations (checked rows for which it isn't true) and status.

    All conditions of a table share one scan, which reads only the columns they name. A
    condition on a table that doesn't exist is skipped; one that can't be read is an error."""
    by_table: dict[str | None, list[Condition]] = {}
    for condition in conditions:
        by_table.setdefault(tables.resolve(condition.table), []).append(condition)
    missing = [(c.name, c.table, None, None, S.SKIP) for c in by_table.pop(None, [])]
    out = tables.spark.createDataFrame(missing, OUTPUT)
    for name, group in by_table.items():
        table, counts, rows = tables.table(name), [], []
        for i, c in enumerate(group):
            checked = F.lit(True)
            for column in condition_columns(table, c.condition):
                checked &= F.col(quote(column)).isNotNull()
            broken = checked & ~F.coalesce(F.expr(c.condition).cast("boolean"), F.lit(False))
            counts += [F.count_if(checked).alias(f"checked_{i}"), F.count_if(broken).alias(f"broken_{i}")]
            rows.append(F.struct(
                F.lit(c.name).alias("check_name"), F.lit(c.table).alias("table_name"),
                F.col(f"checked_{i}").alias("checked_rows"), F.col(f"broken_{i}").alias("violations"),
                F.when(F.col(f"broken_{i}") > 0, S.FAIL).otherwise(S.PASS).alias("status")))
        out = out.unionByName(table.agg(*counts).select(F.inline(F.array(*rows))))
    return out


# Reference SQL (DuckDB) for the conditions above.
CONDITIONS_SQL = """
SELECT check_name, table_name, count(*) FILTER (WHERE ok IS NOT NULL) AS checked_rows,
       count(*) FILTER (WHERE NOT ok) AS violations,
       CASE WHEN count(*) FILTER (WHERE NOT ok) > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM (
  SELECT 'AMOUNT_NOT_NEGATIVE' AS check_name, 'shop_orders' AS table_name,
         order_amount >= 0 AND NOT isnan(order_amount) AS ok FROM shop_orders
  UNION ALL
  SELECT 'EMAIL_FORM', 'shop_customers', length(email) - length(replace(email, '@', '')) = 1
         AND NOT contains(email, ' ') AND left(email, 1) != '@' AND right(email, 1) != '@' FROM shop_customers
  UNION ALL
  SELECT 'DISCOUNT_RANGE', 'lineitem', l_discount >= 0 AND l_discount <= 1 FROM lineitem
  UNION ALL
  SELECT 'LENGTH_MATCHES', 'documents', n_chars = length(text) FROM documents)
GROUP BY ALL
"""
