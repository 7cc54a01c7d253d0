"""The rule set: loading, validation, and what it defines.

A rule is one row per table and column. Table-level volume bounds repeat on
each row of a table. To bind rule names to table schemas, a run reads the rules
of some tables at a time on the driver; every other rule computation here is a
DataFrame operation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.expressions import non_empty, norm


@dataclass(frozen=True)
class Rule:
    rule_id: int
    table_name: str | None
    column_name: str | None
    is_nullable: int | None
    expected_volume_min: int | None
    expected_volume_max: int | None
    freshness_sla_minutes: int | None
    is_primary_key: int | None
    reference_table: str | None
    reference_column: str | None

    @property
    def has_column(self) -> bool:
        return bool(self.column_name)

    @property
    def has_reference(self) -> bool:
        return bool(self.reference_table)


class RuleSetError(ValueError):
    """The rule set cannot run as written."""


def load_rules(df: DataFrame) -> DataFrame:
    """Cast a stored rule table to the rule schema (flags accept 0/1)."""
    cols = []
    names = set(df.columns)
    for field in S.RULES.fields:
        if field.name in names:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def collect_rules(rules: DataFrame) -> list[Rule]:
    """The rules as Python records, ordered by rule_id, for plan binding."""
    rows = load_rules(rules).orderBy(F.col("rule_id").asc_nulls_last()).collect()
    return [Rule(**r.asDict()) for r in rows]


def rule_batches(rules: DataFrame, tables: int) -> Iterator[list[Rule]]:
    """The rules of ``tables`` table names at a time, so that the driver never
    holds a whole large rule set. Rules without a table name count as one table.
    Without any rule there is one empty batch."""
    first = F.min("rule_id").over(Window.partitionBy("table_name"))
    rows = (load_rules(rules).withColumn("first", first)
            .orderBy(F.col("table_name").isNull(), "first", "table_name", F.col("rule_id").asc_nulls_last())
            .drop("first").toLocalIterator())
    batch: list[Rule] = []
    names: set[str | None] = set()
    for row in rows:
        rule = Rule(**row.asDict())
        if rule.table_name not in names and len(names) == tables:
            yield batch
            batch, names = [], set()
        batch.append(rule)
        names.add(rule.table_name)
    yield batch


def table_groups(rules: list[Rule]) -> dict[str, list[Rule]]:
    """Rules grouped by table_name exactly as written, in order of first rule."""
    groups: dict[str, list[Rule]] = {}
    for rule in rules:
        if rule.table_name is None:
            continue
        groups.setdefault(rule.table_name, []).append(rule)
    return groups


def chosen_bounds(rules: list[Rule]) -> Rule | None:
    """The rule whose volume bounds a table's volume check uses: the lowest
    rule_id with a non-NULL minimum."""
    with_min = [r for r in rules if r.expected_volume_min is not None]
    return min(with_min, key=lambda r: r.rule_id) if with_min else None


def check_bounds(rules: list[Rule]) -> None:
    """Reject a rule set whose chosen volume rule has a minimum but no maximum."""
    for table, group in table_groups(rules).items():
        chosen = chosen_bounds(group)
        if chosen is not None and chosen.expected_volume_max is None:
            raise RuleSetError(
                f"rule {chosen.rule_id} of table {table!r} has a volume minimum but no maximum")


def check_stored_bounds(rules: DataFrame) -> None:
    """:func:`check_bounds` for rules that aren't collected."""
    wrong = resolve_volume_bounds(rules).where(
        "expected_volume_min is not null and expected_volume_max is null").first()
    if wrong is not None:
        raise RuleSetError(f"rule {wrong['source_rule_id']} of table {wrong['table_name']!r} "
                           "has a volume minimum but no maximum")


def resolve_volume_bounds(rules: DataFrame) -> DataFrame:
    """Per table name as written, the bounds of its lowest rule_id with a minimum."""
    r = load_rules(rules).where(F.col("table_name").isNotNull())
    has_min = F.col("expected_volume_min").isNotNull()
    chosen = F.min_by(
        F.struct("expected_volume_min", "expected_volume_max", "rule_id"),
        F.when(has_min, F.col("rule_id")))
    return (r.groupBy("table_name").agg(chosen.alias("b"), F.count_if(has_min).alias("n"))
            .select("table_name",
                    F.when(F.col("n") > 0, F.col("b.expected_volume_min")).alias("expected_volume_min"),
                    F.when(F.col("n") > 0, F.col("b.expected_volume_max")).alias("expected_volume_max"),
                    F.when(F.col("n") > 0, F.col("b.rule_id")).alias("source_rule_id")))


def expand_rules(rules: DataFrame) -> DataFrame:
    """Every check the rule set defines, and whether it will be evaluated."""
    r = load_rules(rules)
    bounds = resolve_volume_bounds(r)
    table_rows = bounds.select(
        F.lit(None).cast("bigint").alias("rule_id"), "table_name",
        F.lit(None).cast("string").alias("column_name"),
        F.explode(F.array(F.lit(S.VOLUME), F.lit(S.SCHEMA_DRIFT))).alias("metric_type"),
        F.col("expected_volume_min").isNotNull().alias("has_min"),
    ).select("rule_id", "table_name", "column_name", "metric_type",
             (F.col("has_min") | (F.col("metric_type") != S.VOLUME)).alias("evaluated"))
    checks = F.array_compact(F.array(
        F.when(non_empty("column_name"), F.lit(S.NULL_PCT)),
        F.when(F.col("is_primary_key") == 1, F.lit(S.DUPLICATE_COUNT)),
        F.when(non_empty("reference_table"), F.lit(S.ORPHAN_RECORDS)),
        F.lit(S.FRESHNESS),
    ))
    rule_rows = r.select("rule_id", "table_name", "column_name", "freshness_sla_minutes",
                         F.explode(checks).alias("metric_type")).select(
        "rule_id", "table_name", "column_name", "metric_type",
        ((F.col("metric_type") != S.FRESHNESS) | F.col("freshness_sla_minutes").isNotNull())
        .alias("evaluated"))
    return table_rows.unionByName(rule_rows)


def volume_bound_conflicts(rules: DataFrame) -> DataFrame:
    """Tables whose rules disagree on volume bounds: per table name as
    written with more than one distinct bound pair (NULL a value), the pairs
    as 'min-max' text sorted, and the pair the volume check uses."""
    r = load_rules(rules).where(F.col("table_name").isNotNull())
    pair = F.concat(F.coalesce(F.col("expected_volume_min").cast("string"), F.lit("NULL")), F.lit("-"),
                    F.coalesce(F.col("expected_volume_max").cast("string"), F.lit("NULL")))
    pairs = r.groupBy("table_name").agg(
        F.array_sort(F.collect_set(pair)).alias("bound_pairs"),
        F.count(F.lit(1)).alias("rules"))
    chosen = resolve_volume_bounds(r).select(
        "table_name", F.when(F.col("source_rule_id").isNotNull(), F.concat(
            F.col("expected_volume_min").cast("string"), F.lit("-"),
            F.coalesce(F.col("expected_volume_max").cast("string"), F.lit("NULL"))))
        .alias("used_pair"), "source_rule_id")
    return (pairs.where(F.size("bound_pairs") > 1).join(chosen, "table_name")
            .select("table_name", "rules", F.size("bound_pairs").cast("bigint").alias("distinct_pairs"),
                    "bound_pairs", "used_pair", "source_rule_id"))


def monitored_columns(rules: DataFrame) -> DataFrame:
    """Each (table, column) pair named by at least one rule, with its rule count."""
    r = load_rules(rules).where(non_empty("column_name"))
    return r.groupBy("table_name", "column_name").agg(F.count("*").alias("rule_count"))


def validate_rules(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per (rule_id, reason) for each problem that stops a rule from
    running as written.

    ``catalog`` lists live columns as (table_name, column_name), as built by
    ``list_columns``. Matching trims names and ignores case.
    """
    r = load_rules(rules)
    tables = catalog.select(norm("table_name").alias("t_key"),
                            F.col("table_name").alias("live_table")).distinct()
    columns = catalog.select(norm("table_name").alias("t_key"), norm("column_name").alias("c_key"),
                             F.col("column_name").alias("live_column"))
    x = (r.withColumn("t_key", norm("table_name")).withColumn("c_key", norm("column_name"))
         .withColumn("rt_key", norm("reference_table")).withColumn("rc_key", norm("reference_column")))
    x = x.join(tables, "t_key", "left")
    x = x.join(columns, ["t_key", "c_key"], "left")
    ref_tables = tables.select(F.col("t_key").alias("rt_key"), F.lit(True).alias("ref_table_found"))
    ref_cols = columns.select(F.col("t_key").alias("rt_key"), F.col("c_key").alias("rc_key"),
                              F.lit(True).alias("ref_column_found"))
    x = x.join(ref_tables, "rt_key", "left").join(ref_cols, ["rt_key", "rc_key"], "left")

    fields = [f.name for f in S.RULES.fields if f.name != "rule_id"]
    first_copy = Window.partitionBy(*[F.col(c) for c in fields]).orderBy("rule_id")
    x = x.withColumn("copy_no", F.row_number().over(first_copy))

    canonical = (
        (F.col("live_table").isNotNull() & (F.col("table_name") != F.col("live_table")))
        | (F.col("live_column").isNotNull() & (F.col("column_name") != F.col("live_column")))
    )
    reasons = F.array_compact(F.array(
        F.when(F.col("live_table").isNull(), F.lit("MISSING_TABLE")),
        F.when(F.col("live_table").isNotNull() & non_empty("column_name")
               & F.col("live_column").isNull(), F.lit("MISSING_COLUMN")),
        F.when(F.col("expected_volume_min").isNotNull() & F.col("expected_volume_max").isNull(),
               F.lit("NO_MAX")),
        F.when(F.col("expected_volume_min") > F.col("expected_volume_max"), F.lit("MIN_ABOVE_MAX")),
        F.when(non_empty("reference_table")
               & (F.col("ref_table_found").isNull() | F.col("ref_column_found").isNull()),
               F.lit("MISSING_REFERENCE")),
        F.when(F.col("copy_no") > 1, F.lit("REPEATED")),
        F.when(canonical, F.lit("NAME_NOT_CANONICAL")),
        F.when(F.col("freshness_sla_minutes") < 0, F.lit("NEGATIVE_SLA")),
        F.when(~(_flag_ok("is_nullable") & _flag_ok("is_primary_key")), F.lit("BAD_FLAG")),
    ))
    return x.select("rule_id", F.explode(reasons).alias("reason")).distinct()


def _flag_ok(name: str) -> Column:
    return F.col(name).isNull() | F.col(name).isin(0, 1)


def valid_rules(rules: DataFrame, problems: DataFrame) -> DataFrame:
    """The rules with no problem."""
    return load_rules(rules).join(problems.select("rule_id").distinct(), "rule_id", "left_anti")


def reference_edges(rules: DataFrame) -> DataFrame:
    """Distinct table -> referenced table edges, names trimmed and lower-cased."""
    r = load_rules(rules).where(non_empty("table_name") & non_empty("reference_table"))
    return r.select(norm("table_name").alias("src"), norm("reference_table").alias("dst")).distinct()


# Reference SQL (DuckDB, rules registered as table_metadata) for what the
# functions above return.
RESOLVE_VOLUME_BOUNDS_SQL = """
SELECT table_name,
       arg_min(expected_volume_min, rule_id) FILTER (WHERE expected_volume_min IS NOT NULL)
         AS expected_volume_min,
       arg_min(expected_volume_max, rule_id) FILTER (WHERE expected_volume_min IS NOT NULL)
         AS expected_volume_max,
       min(rule_id) FILTER (WHERE expected_volume_min IS NOT NULL) AS source_rule_id
FROM table_metadata WHERE table_name IS NOT NULL GROUP BY table_name
"""

EXPAND_RULES_SQL = """
WITH b AS (SELECT table_name, bool_or(expected_volume_min IS NOT NULL) AS has_min
           FROM table_metadata WHERE table_name IS NOT NULL GROUP BY table_name)
SELECT NULL::BIGINT AS rule_id, table_name, NULL::VARCHAR AS column_name, 'volume' AS metric_type,
       has_min AS evaluated FROM b
UNION ALL
SELECT NULL, table_name, NULL, 'schema_drift', true FROM b
UNION ALL
SELECT rule_id, table_name, column_name, 'null_pct', true FROM table_metadata
WHERE column_name IS NOT NULL AND column_name <> ''
UNION ALL
SELECT rule_id, table_name, column_name, 'duplicate_count', true FROM table_metadata
WHERE is_primary_key = 1
UNION ALL
SELECT rule_id, table_name, column_name, 'orphan_records', true FROM table_metadata
WHERE reference_table IS NOT NULL AND reference_table <> ''
UNION ALL
SELECT rule_id, table_name, column_name, 'freshness_minutes', freshness_sla_minutes IS NOT NULL
FROM table_metadata
"""

MONITORED_COLUMNS_SQL = """
SELECT table_name, column_name, count(*) AS rule_count FROM table_metadata
WHERE column_name IS NOT NULL AND column_name <> '' GROUP BY ALL
"""

VOLUME_BOUND_CONFLICTS_SQL = """
WITH p AS (
  SELECT table_name, count(*) AS rules,
         list_sort(list(DISTINCT coalesce(CAST(expected_volume_min AS VARCHAR), 'NULL') || '-' ||
                        coalesce(CAST(expected_volume_max AS VARCHAR), 'NULL'))) AS bound_pairs
  FROM table_metadata WHERE table_name IS NOT NULL GROUP BY table_name),
c AS (""" + RESOLVE_VOLUME_BOUNDS_SQL + """)
SELECT p.table_name, p.rules, CAST(len(p.bound_pairs) AS BIGINT) AS distinct_pairs, p.bound_pairs,
       CASE WHEN c.source_rule_id IS NOT NULL THEN CAST(c.expected_volume_min AS VARCHAR) || '-' ||
            coalesce(CAST(c.expected_volume_max AS VARCHAR), 'NULL') END AS used_pair,
       c.source_rule_id
FROM p JOIN c ON p.table_name = c.table_name WHERE len(p.bound_pairs) > 1
"""
