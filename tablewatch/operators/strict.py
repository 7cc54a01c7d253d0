"""The strict SQL-path checks: volume and freshness joined to a named rule
row, and a NULL check in which any NULL fails.

All checks of a table are measured in one scan of it. Its one row of measures then meets
the (small, bounded) matching rule rows, so repeated rules never multiply the data side.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.expressions import minutes_between, norm, percent, ts_literal
from ..sources.tables import TableSet, quote
from .rules import load_rules

DEFAULT_VOLUME_CHECKS = (("shop_customers", "customer_id"), ("shop_orders", "order_id"))
DEFAULT_NULL_CHECKS = (("shop_customers", "email", S.NULL_ALLOWED),
                       ("shop_orders", "customer_id", S.NOT_NULL))
DEFAULT_FRESHNESS_CHECK = ("shop_orders", "updated_at", None)


class StrictCheck(NamedTuple):
    metric: str
    table: str
    column: str | None
    #: Column whose rules give the threshold; NULL checks have a fixed label instead.
    rule_column: str | None
    label: str | None = None


def _volume(checks) -> list[StrictCheck]:
    return [StrictCheck(S.VOLUME, table, None, rule_column) for table, rule_column in checks]


def _nulls(checks) -> list[StrictCheck]:
    return [StrictCheck(S.NULL_PCT, table, column, None, label) for table, column, label in checks]


def _freshness(checks) -> list[StrictCheck]:
    return [StrictCheck(S.FRESHNESS, table, column, rule_column or column) for table, column, rule_column in checks]


def _measured(tables: TableSet, checks: list[StrictCheck]) -> DataFrame:
    """A row per check, by its place in ``checks``: the table's rows, and the NULLs or the
    newest value of the check's column."""
    frames = []
    for table in dict.fromkeys(c.table for c in checks):
        aggregates, measures = [F.count(F.lit(1)).alias("n")], []
        for i, check in enumerate(checks):
            if check.table != table:
                continue
            nulls, newest = F.lit(None).cast("bigint"), F.lit(None).cast("timestamp_ntz")
            if check.column is not None:
                stored = tables.resolve_column(table, check.column)
                if stored is None:
                    raise KeyError(f"unknown column {check.column!r} of {table!r}")
                value = F.col(quote(stored))
                if check.metric == S.NULL_PCT:
                    aggregates.append(F.count_if(value.isNull()).alias(f"m{i}"))
                    nulls = F.col(f"m{i}")
                else:
                    aggregates.append(F.max(value.cast("timestamp_ntz")).alias(f"m{i}"))
                    newest = F.col(f"m{i}")
            measures.append(F.struct(
                F.lit(i).alias("check"), F.lit(check.metric).alias("metric_type"), F.lit(table).alias("table_name"),
                F.lit(check.column).cast("string").alias("column_name"), F.lit(check.label).cast("string").alias("label"),
                F.col("n"), nulls.alias("nulls"), newest.alias("newest")))
        frames.append(tables.table(table).agg(*aggregates).select(F.inline(F.array(*measures))))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _thresholds(rules: DataFrame, checks: list[StrictCheck]) -> DataFrame:
    """The distinct thresholds that the rules give each check."""
    named = rules.sparkSession.createDataFrame(
        [(i, c.metric, c.table.strip().lower(), c.rule_column.strip().lower())
         for i, c in enumerate(checks) if c.rule_column is not None],
        "check int, metric string, rule_table string, rule_column string")
    for_volume = F.col("metric") == S.VOLUME
    return (load_rules(rules).join(F.broadcast(named), (norm("table_name") == F.col("rule_table"))
                                   & (norm("column_name") == F.col("rule_column")))
            .select("check", F.when(for_volume, F.col("expected_volume_min")).alias("lo"),
                    F.when(for_volume, F.col("expected_volume_max")).alias("hi"),
                    F.when(~for_volume, F.col("freshness_sla_minutes")).alias("sla")).distinct())


def _judged(tables: TableSet, rules: DataFrame | None, checks: list[StrictCheck], as_of=None) -> DataFrame:
    """Every check against each of its thresholds: its measures (n, null_pct, age), the
    threshold and the status. An empty table or no matching rule gives volume and
    freshness checks no row."""
    rows = _measured(tables, checks)
    if rules is None:
        rows = rows.select("*", *[F.lit(None).cast("bigint").alias(c) for c in ("lo", "hi", "sla")])
    else:
        found = _thresholds(rules, checks).withColumn("ruled", F.lit(True))
        rows = rows.join(F.broadcast(found), "check", "left").where(
            (F.col("metric_type") == S.NULL_PCT) | (F.col("ruled") & (F.col("n") > 0)))
    n, lo, hi, sla = (F.col(c) for c in ("n", "lo", "hi", "sla"))
    now = F.lit(None).cast("timestamp_ntz") if as_of is None else ts_literal(as_of)
    rows = rows.withColumn("age", minutes_between(F.col("newest"), now).cast("bigint"))
    by_metric = lambda volume, nulls, fresh: F.when(F.col("metric_type") == S.VOLUME, volume).when(
        F.col("metric_type") == S.NULL_PCT, nulls).otherwise(fresh)
    passed = by_metric(n.between(lo, hi), F.col("nulls") == 0, F.col("age") <= sla)
    return rows.select(
        "metric_type", "table_name", "column_name", "n", percent(F.col("nulls"), n).alias("null_pct"), "age",
        by_metric(F.concat(lo.cast("string"), F.lit("-"), hi.cast("string")), F.col("label"), sla.cast("string"))
        .alias("threshold_value"), F.when(passed, S.PASS).otherwise(S.FAIL).alias("status"))


def check_volume_by_rule(tables: TableSet, rules: DataFrame,
                         checks=DEFAULT_VOLUME_CHECKS) -> DataFrame:
    """Row count of each table against each distinct bound pair of its named
    rule; an empty table or no matching rule gives no row."""
    return _judged(tables, rules, _volume(checks)).select(
        "table_name", F.col("n").alias("row_count"), "threshold_value", "status")


def check_nulls_strict(tables: TableSet, checks=DEFAULT_NULL_CHECKS) -> DataFrame:
    """NULL percentage of each (table, column, label); any NULL fails."""
    return _judged(tables, None, _nulls(checks)).select(
        "table_name", "column_name", "null_pct", "threshold_value", "status")


def check_freshness_by_rule(tables: TableSet, rules: DataFrame, *, as_of,
                            check=DEFAULT_FRESHNESS_CHECK) -> DataFrame:
    """Age of a column's newest value against each distinct SLA of the named
    rule (by default the rule of the measured column). A NULL SLA or no value
    fails; an empty table or no matching rule gives no row."""
    return _judged(tables, rules, _freshness([check]), as_of).select(
        "table_name", "column_name", F.col("age").alias("age_minutes"), "threshold_value", "status")


def strict_results(tables: TableSet, rules: DataFrame, *, as_of, run_id, run_time=None,
                   volume_checks=None, null_checks=None, freshness_checks=None) -> DataFrame:
    """The strict checks as rows of the results store under one run id."""
    checks = [*_volume(volume_checks or DEFAULT_VOLUME_CHECKS), *_nulls(null_checks or DEFAULT_NULL_CHECKS),
              *_freshness(freshness_checks or [DEFAULT_FRESHNESS_CHECK])]
    value = F.when(F.col("metric_type") == S.NULL_PCT, F.col("null_pct")).otherwise(
        F.when(F.col("metric_type") == S.VOLUME, F.col("n")).otherwise(F.col("age")).cast("double"))
    return _judged(tables, rules, checks, as_of).select(
        ts_literal(run_id).alias("run_id"),
        ts_literal(run_time if run_time is not None else run_id).alias("run_time"), "table_name", "column_name",
        "metric_type", value.alias("metric_value"), "threshold_value", "status",
        F.lit(None).cast("string").alias("details"))


# Reference SQL (DuckDB, shop tables and rules registered under their names)
# for the strict checks with their default parameters, judged at the start
# of 2027 under that run id.
_RULES_FOR = """(SELECT DISTINCT {cols} FROM table_metadata
                 WHERE lower(trim(table_name)) = '{table}' AND lower(trim(column_name)) = '{column}')"""

VOLUME_BY_RULE_SQL = f"""
SELECT 'shop_customers' AS table_name, n AS row_count,
       expected_volume_min || '-' || expected_volume_max AS threshold_value,
       CASE WHEN n BETWEEN expected_volume_min AND expected_volume_max THEN 'PASS' ELSE 'FAIL' END
         AS status
FROM (SELECT count(*) AS n FROM shop_customers HAVING count(*) > 0),
     {_RULES_FOR.format(cols="expected_volume_min, expected_volume_max", table="shop_customers",
                        column="customer_id")}
UNION ALL
SELECT 'shop_orders', n, expected_volume_min || '-' || expected_volume_max,
       CASE WHEN n BETWEEN expected_volume_min AND expected_volume_max THEN 'PASS' ELSE 'FAIL' END
FROM (SELECT count(*) AS n FROM shop_orders HAVING count(*) > 0),
     {_RULES_FOR.format(cols="expected_volume_min, expected_volume_max", table="shop_orders",
                        column="order_id")}
"""

NULLS_STRICT_SQL = """
SELECT 'shop_customers' AS table_name, 'email' AS column_name,
       100.0::DOUBLE * count(*) FILTER (WHERE email IS NULL) / nullif(count(*), 0) AS null_pct,
       'NULL_ALLOWED' AS threshold_value,
       CASE WHEN count(*) FILTER (WHERE email IS NULL) > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM shop_customers
UNION ALL
SELECT 'shop_orders', 'customer_id',
       100.0::DOUBLE * count(*) FILTER (WHERE customer_id IS NULL) / nullif(count(*), 0),
       'NOT_NULL',
       CASE WHEN count(*) FILTER (WHERE customer_id IS NULL) > 0 THEN 'FAIL' ELSE 'PASS' END
FROM shop_orders
"""

FRESHNESS_BY_RULE_SQL = f"""
SELECT 'shop_orders' AS table_name, 'updated_at' AS column_name,
       date_sub('minute', newest, TIMESTAMP '2027-01-01 00:00:00') AS age_minutes,
       CAST(freshness_sla_minutes AS VARCHAR) AS threshold_value,
       CASE WHEN newest IS NOT NULL AND freshness_sla_minutes IS NOT NULL
             AND date_sub('minute', newest, TIMESTAMP '2027-01-01 00:00:00') <= freshness_sla_minutes
            THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT max(updated_at) AS newest FROM shop_orders HAVING count(*) > 0),
     {_RULES_FOR.format(cols="freshness_sla_minutes", table="shop_orders", column="updated_at")}
"""

STRICT_RUN_SQL = f"""
SELECT TIMESTAMP '2027-01-01 00:00:00' AS run_id, TIMESTAMP '2027-01-01 00:00:00' AS run_time,
       table_name, NULL::VARCHAR AS column_name, 'volume' AS metric_type,
       CAST(row_count AS DOUBLE) AS metric_value, threshold_value, status, NULL::VARCHAR AS details
FROM ({VOLUME_BY_RULE_SQL})
UNION ALL
SELECT TIMESTAMP '2027-01-01 00:00:00', TIMESTAMP '2027-01-01 00:00:00', table_name, column_name,
       'null_pct', null_pct, threshold_value, status, NULL FROM ({NULLS_STRICT_SQL})
UNION ALL
SELECT TIMESTAMP '2027-01-01 00:00:00', TIMESTAMP '2027-01-01 00:00:00', table_name, column_name,
       'freshness_minutes', CAST(age_minutes AS DOUBLE), threshold_value, status, NULL
FROM ({FRESHNESS_BY_RULE_SQL})
"""
