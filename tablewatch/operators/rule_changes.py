"""Which rules changed between the rule sets that runs captured."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import ts_literal


def rule_changes(captures: DataFrame, run_id=None, previous_run_id=None) -> DataFrame:
    """Per run and rule that differs from the run before: run_id, previous_run_id, rule_id,
    change (ADDED, REMOVED or CHANGED) and changed_columns (NULL unless CHANGED).

    ``captures`` holds the whole rule set of each run_id. Given two run_ids, only those are
    compared. A rule changed where the set of values of a column differs, NULL being a
    value; repeated rows don't matter. All runs are compared in one pass: a rule counts
    for its own run and, as what was there before, for the next."""
    if run_id is not None:
        pairs = captures.sparkSession.range(1).select(
            ts_literal(run_id).alias("run_id"), ts_literal(previous_run_id).alias("previous_run_id"))
    else:
        earlier = F.lag("run_id").over(Window.orderBy("run_id"))
        pairs = captures.select("run_id").distinct().withColumn("previous_run_id", earlier).where(
            "previous_run_id IS NOT NULL")
    columns = sorted(c for c in captures.columns if c not in ("run_id", "rule_id"))
    # One small row for each captured run.
    now = captures.join(F.broadcast(pairs), "run_id").withColumn("now", F.lit(True))
    before = captures.withColumnRenamed("run_id", "previous_run_id").join(
        F.broadcast(pairs), "previous_run_id").withColumn("now", F.lit(False))
    values = lambda c, side: F.array_sort(F.collect_set(F.when(side, F.struct(c))))
    sides = now.unionByName(before).groupBy("run_id", "previous_run_id", "rule_id").agg(
        F.max("now").alias("is_now"), F.min("now").alias("only_now"),
        *[(values(c, F.col("now")) != values(c, ~F.col("now"))).alias(c) for c in columns])
    changed = F.filter(F.array(*[F.when(F.col(c), c) for c in columns]), lambda c: c.isNotNull())
    change = F.when(F.col("only_now"), "ADDED").when(~F.col("is_now"), "REMOVED").when(F.size(changed) > 0, "CHANGED")
    return sides.select("run_id", "previous_run_id", "rule_id", change.alias("change"),
                        F.when(change == "CHANGED", changed).alias("changed_columns")).where("change IS NOT NULL")


_COLUMNS = ("column_name", "expected_volume_max", "expected_volume_min", "freshness_sla_minutes", "is_nullable",
            "is_primary_key", "reference_column", "reference_table", "table_name")

# Reference SQL (DuckDB) for the changes between all neighbouring runs.
RULE_CHANGES_SQL = f"""
WITH runs AS (SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run_id
              FROM (SELECT DISTINCT run_id FROM rule_set_captures)),
     sets AS (SELECT run_id, rule_id, {", ".join(
         f"list_sort(list(DISTINCT coalesce('=' || {c}, 'null'))) AS {c}" for c in _COLUMNS)}
              FROM rule_set_captures GROUP BY run_id, rule_id),
     a AS (SELECT r.previous_run_id, s.* FROM sets s JOIN runs r USING (run_id) WHERE previous_run_id IS NOT NULL),
     b AS (SELECT r.run_id AS next_id, s.* FROM sets s JOIN runs r ON s.run_id = r.previous_run_id),
     both_sides AS (
       SELECT coalesce(a.run_id, b.next_id) AS run_id, coalesce(a.previous_run_id, b.run_id) AS previous_run_id,
              coalesce(a.rule_id, b.rule_id) AS rule_id,
              CASE WHEN b.rule_id IS NULL THEN 'ADDED' WHEN a.rule_id IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change,
              list_filter([{", ".join(f"CASE WHEN a.{c} != b.{c} THEN '{c}' END" for c in _COLUMNS)}],
                          lambda x: x IS NOT NULL) AS changed
       FROM a FULL JOIN b ON a.run_id = b.next_id AND a.rule_id = b.rule_id)
SELECT run_id, previous_run_id, rule_id, change, CASE WHEN change = 'CHANGED' THEN changed END AS changed_columns
FROM both_sides WHERE change != 'CHANGED' OR len(changed) > 0
"""
