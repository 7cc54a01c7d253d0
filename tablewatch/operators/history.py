"""Run-level views of the result history: scores, coverage, reports, the
current status board, merging and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.expressions import percent, round2, run_status, score, status_rank, ts_literal



def _is(status: str):
    return F.col("status") == status


def _counts() -> list:
    return [
        F.count(F.lit(1)).alias("defined_checks"),
        F.count_if(~_is(S.SKIP) | F.col("status").isNull()).alias("evaluated_checks"),
        F.count_if(_is(S.PASS)).alias("passed_checks"),
        F.count_if(_is(S.FAIL)).alias("failed_checks"),
        F.count_if(_is(S.SKIP)).alias("skipped_checks"),
    ]


def _with_run(results: DataFrame) -> DataFrame:
    return results.where(F.col("run_id").isNotNull())


def score_run(results: DataFrame) -> DataFrame:
    """Per run: evaluated (not SKIP), passed and failed checks, and the score
    passed / evaluated * 100 (2 decimals, halves to even; 0 if none ran)."""
    agg = _with_run(results).groupBy("run_id").agg(F.min("run_time").alias("run_time"), *_counts())
    return agg.select(
        "run_id", "run_time", F.col("evaluated_checks").alias("total_checks"),
        "passed_checks", "failed_checks",
        score(F.col("passed_checks"), F.col("evaluated_checks")).alias("dq_score"))


def rule_coverage(results: DataFrame) -> DataFrame:
    """Per run: defined, evaluated and skipped checks and evaluated / defined * 100."""
    agg = _with_run(results).groupBy("run_id").agg(*_counts())
    return agg.select(
        "run_id", "defined_checks", "evaluated_checks", "skipped_checks",
        round2(percent(F.col("evaluated_checks"), F.col("defined_checks"))).alias("coverage"))


def single_run_summary(results: DataFrame, run_id, run_time=None) -> DataFrame:
    """The summary of one run as exactly one row, all zeros when the run has
    no results (a global aggregate, unlike a grouping, always yields a row)."""
    return results.agg(*_counts()).select(
        ts_literal(run_id).alias("run_id"),
        ts_literal(run_time if run_time is not None else run_id).alias("run_time"), *_summary())


def run_summaries(results: DataFrame) -> DataFrame:
    """The summary of every run, as its own run writes it."""
    agg = _with_run(results).groupBy("run_id").agg(F.min("run_time").alias("run_time"), *_counts())
    return agg.select("run_id", "run_time", *_summary())


def _summary() -> list:
    return [F.col("evaluated_checks").alias("total_checks"), "passed_checks", "failed_checks",
            score(F.col("passed_checks"), F.col("evaluated_checks")).alias("dq_score"),
            "defined_checks", "skipped_checks",
            F.coalesce(round2(percent(F.col("evaluated_checks"), F.col("defined_checks"))), F.lit(0.0))
            .alias("coverage")]


def run_report(results: DataFrame) -> DataFrame:
    """One row per run: the tables it checked, with score and coverage."""
    agg = _with_run(results).groupBy("run_id").agg(
        F.array_sort(F.collect_set("table_name")).alias("t"), *_counts())
    return agg.select(
        "run_id", F.size("t").cast("bigint").alias("table_count"),
        F.array_join("t", ", ").alias("tables"),
        "defined_checks", "evaluated_checks", "passed_checks", "failed_checks", "skipped_checks",
        score(F.col("passed_checks"), F.col("evaluated_checks")).alias("dq_score"),
        round2(percent(F.col("evaluated_checks"), F.col("defined_checks"))).alias("coverage"))


def coverage_by_table(results: DataFrame) -> DataFrame:
    """Per run and table: defined, evaluated, passed and failed checks."""
    agg = (_with_run(results).where(F.col("table_name").isNotNull())
           .groupBy("run_id", "table_name").agg(*_counts()))
    return agg.select(
        "run_id", "table_name", "defined_checks", "evaluated_checks", "passed_checks",
        "failed_checks", percent(F.col("passed_checks"), F.col("evaluated_checks")).alias("pass_rate"))


def summary_history(results: DataFrame) -> DataFrame:
    """Scores of all runs in run order."""
    return score_run(results).orderBy("run_id")


def result_history(results: DataFrame) -> DataFrame:
    """The audit trail: newest run first, then metric descending, table ascending."""
    return results.select(*S.RESULT_COLUMNS).orderBy(
        F.col("run_id").desc_nulls_last(), F.col("metric_type").desc_nulls_last(),
        F.col("table_name").asc_nulls_last())


def current_check_status(results: DataFrame) -> DataFrame:
    """The latest stored outcome of every check (table, column, metric): the
    row of greatest run_id, then run_time, then FAIL over PASS over SKIP, then
    the largest metric_value. One aggregate, no window: a check's history
    never has to sit sorted in one task."""
    order = F.struct(F.col("run_id"), F.col("run_time"), status_rank("status"),
                     F.coalesce(F.col("metric_value"), F.lit(float("-inf"))))
    agg = results.groupBy(*S.CHECK_KEY).agg(
        F.max_by(F.struct("run_id", "metric_value", "threshold_value", "status"), order).alias("b"),
        F.max(F.when(_is(S.PASS), F.col("run_id"))).alias("last_pass_run"),
        F.count_distinct("run_id").alias("runs_seen"))
    return agg.select(*S.CHECK_KEY, F.col("b.run_id").alias("run_id"),
                      F.col("b.metric_value").alias("metric_value"),
                      F.col("b.threshold_value").alias("threshold_value"),
                      F.col("b.status").alias("status"), "last_pass_run", "runs_seen")


def merge_runs(results: DataFrame) -> DataFrame:
    """Keep, per run id, only the rows of its latest write (greatest run_time),
    each exact row once; rows without a run id are dropped."""
    latest = results.where(F.col("run_id").isNotNull()).groupBy("run_id").agg(
        F.max("run_time").alias("latest_time"))
    kept = results.join(latest, (results["run_id"] == latest["run_id"])
                        & (results["run_time"] == latest["latest_time"]), "left_semi")
    return kept.select(*S.RESULT_COLUMNS).distinct()


def retention(results: DataFrame, alerts_df: DataFrame, as_of, days: int = 30):
    """Rows kept by a retention window of ``days`` before ``as_of``: whole
    runs only, by run id. Returns (kept results, kept alerts, report)."""
    cutoff = ts_literal(as_of) - F.make_dt_interval(days=F.lit(days))
    keep = F.col("run_id") >= cutoff
    kept_results = results.where(keep)
    kept_alerts = alerts_df.where(keep)

    def report(df: DataFrame, name: str) -> DataFrame:
        return df.agg(
            F.count_if(keep).alias("kept_rows"),
            F.count_if(~keep | F.col("run_id").isNull()).alias("dropped_rows"),
            F.min(F.when(keep, F.col("run_id"))).alias("oldest_kept_run"),
        ).select(F.lit(name).alias("store"), "kept_rows", "dropped_rows", "oldest_kept_run")

    return kept_results, kept_alerts, report(results, "dq_results").unionByName(
        report(alerts_df, "dq_alerts"))


def run_statuses(results: DataFrame) -> DataFrame:
    """One status per check and run: FAIL if any row failed, else PASS if any
    passed, else SKIP."""
    return (results.where(F.col("run_id").isNotNull())
            .groupBy(*S.CHECK_KEY, "run_id").agg(run_status("status").alias("status")))


def cross_run_diff(results: DataFrame, run_a, run_b) -> DataFrame:
    """Checks whose status differs between two runs (absent counts as NULL)."""
    a, b = ts_literal(run_a), ts_literal(run_b)
    two = results.where(F.col("run_id").isin(a, b))
    per = two.groupBy(*S.CHECK_KEY).agg(
        F.when(F.max(F.when(F.col("run_id") == a, status_rank("status"))) == 3, S.FAIL)
        .when(F.max(F.when(F.col("run_id") == a, status_rank("status"))) == 2, S.PASS)
        .when(F.max(F.when(F.col("run_id") == a, F.lit(1))) == 1, S.SKIP).alias("status_a"),
        F.when(F.max(F.when(F.col("run_id") == b, status_rank("status"))) == 3, S.FAIL)
        .when(F.max(F.when(F.col("run_id") == b, status_rank("status"))) == 2, S.PASS)
        .when(F.max(F.when(F.col("run_id") == b, F.lit(1))) == 1, S.SKIP).alias("status_b"),
        F.max(F.when(F.col("run_id") == a, F.col("metric_value"))).alias("value_a"),
        F.max(F.when(F.col("run_id") == b, F.col("metric_value"))).alias("value_b"))
    return per.where(~F.col("status_a").eqNullSafe(F.col("status_b")))


def incomplete_runs(results: DataFrame, removed_after: int = 5) -> DataFrame:
    """Runs that stopped before writing all their checks.

    A run lacks a check that was written before it, unless the check stayed away for
    more than ``removed_after`` runs in a row: such checks were removed on purpose. Runs
    without a table in common belong to different suites and aren't compared. So several stops at the same place are all found, and so are tables that a stopped run
    never reached. Per run and table: the checks written, how many are missing and which,
    as ``column:metric`` names. Runs are numbered in one small sort, a row for each.
    """
    checks = results.where(F.col("run_id").isNotNull() & F.col("table_name").isNotNull()).select(
        "run_id", *S.CHECK_KEY).distinct()
    runs = checks.select("run_id").distinct().withColumn("run", F.row_number().over(Window.orderBy("run_id")))
    newest = runs.agg(F.max("run").alias("newest"))  # one row
    nexts = F.lead("run").over(Window.partitionBy(*S.CHECK_KEY).orderBy("run"))
    gaps = (checks.join(runs, "run_id").withColumn("back", nexts).join(F.broadcast(newest))
            .withColumn("back", F.coalesce("back", F.col("newest") + 1))
            .where((F.col("back") - F.col("run")).between(2, removed_after + 1)))
    missing = gaps.select(*S.CHECK_KEY, F.col("run").alias("before"),
                          F.explode(F.sequence(F.col("run") + 1, F.col("back") - 1)).alias("run"))
    covered = checks.select("run_id", F.col("table_name").alias("covered")).distinct().join(runs, "run_id").drop("run_id")
    same_suite = (missing.select("before", "run").distinct()
                  .join(covered.withColumnRenamed("run", "before"), "before").join(covered, ["run", "covered"]))
    missing = missing.join(same_suite, ["before", "run"], "left_semi")
    per = missing.groupBy("run", "table_name").agg(
        F.count(F.lit(1)).alias("missing_checks"),
        F.array_sort(F.collect_list(F.concat_ws(":", F.coalesce("column_name", F.lit("")), "metric_type")))
        .alias("missing"))
    written = checks.groupBy("run_id", "table_name").agg(F.count(F.lit(1)).alias("written_checks"))
    return per.join(runs, "run").join(written, ["run_id", "table_name"], "left").select(
        "run_id", "table_name", F.coalesce("written_checks", F.lit(0)).alias("written_checks"),
        "missing_checks", "missing")


# Reference SQL (DuckDB, over tables registered under their names) for what
# the functions above return; the tests compare each function with it.
EVALUATED_SQL = "count(*) FILTER (WHERE status IS DISTINCT FROM 'SKIP')"
PASSED_SQL = "count(*) FILTER (WHERE status = 'PASS')"
FAILED_SQL = "count(*) FILTER (WHERE status = 'FAIL')"
SKIPPED_SQL = "count(*) FILTER (WHERE status = 'SKIP')"

SCORE_RUN_SQL = f"""
SELECT run_id, min(run_time) AS run_time, {EVALUATED_SQL} AS total_checks,
       {PASSED_SQL} AS passed_checks, {FAILED_SQL} AS failed_checks,
       coalesce(round_even(100.0::DOUBLE * {PASSED_SQL} / nullif({EVALUATED_SQL}, 0), 2), 0.0)
         AS dq_score
FROM dq_results WHERE run_id IS NOT NULL GROUP BY run_id
"""

RULE_COVERAGE_SQL = f"""
SELECT run_id, count(*) AS defined_checks, {EVALUATED_SQL} AS evaluated_checks,
       {SKIPPED_SQL} AS skipped_checks,
       round_even(100.0::DOUBLE * {EVALUATED_SQL} / count(*), 2) AS coverage
FROM dq_results WHERE run_id IS NOT NULL GROUP BY run_id
"""

RUN_REPORT_SQL = f"""
SELECT run_id, count(DISTINCT table_name) AS table_count,
       array_to_string(list_sort(list(DISTINCT table_name)), ', ') AS tables,
       count(*) AS defined_checks, {EVALUATED_SQL} AS evaluated_checks,
       {PASSED_SQL} AS passed_checks, {FAILED_SQL} AS failed_checks,
       {SKIPPED_SQL} AS skipped_checks,
       coalesce(round_even(100.0::DOUBLE * {PASSED_SQL} / nullif({EVALUATED_SQL}, 0), 2), 0.0)
         AS dq_score,
       round_even(100.0::DOUBLE * {EVALUATED_SQL} / count(*), 2) AS coverage
FROM dq_results WHERE run_id IS NOT NULL GROUP BY run_id
"""

COVERAGE_BY_TABLE_SQL = f"""
SELECT run_id, table_name, count(*) AS defined_checks, {EVALUATED_SQL} AS evaluated_checks,
       {PASSED_SQL} AS passed_checks, {FAILED_SQL} AS failed_checks,
       100.0::DOUBLE * {PASSED_SQL} / nullif({EVALUATED_SQL}, 0) AS pass_rate
FROM dq_results WHERE run_id IS NOT NULL AND table_name IS NOT NULL GROUP BY run_id, table_name
"""

RESULT_HISTORY_SQL = """
SELECT * FROM dq_results
ORDER BY run_id DESC NULLS LAST, metric_type DESC NULLS LAST, table_name ASC NULLS LAST
"""

CURRENT_CHECK_STATUS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY table_name, column_name, metric_type
    ORDER BY run_id DESC, run_time DESC,
             CASE status WHEN 'FAIL' THEN 3 WHEN 'PASS' THEN 2 WHEN 'SKIP' THEN 1 ELSE 0 END DESC,
             metric_value DESC NULLS LAST) AS pos
  FROM dq_results),
stats AS (
  SELECT table_name, column_name, metric_type,
         max(run_id) FILTER (WHERE status = 'PASS') AS last_pass_run,
         count(DISTINCT run_id) AS runs_seen
  FROM dq_results GROUP BY ALL)
SELECT r.table_name, r.column_name, r.metric_type, r.run_id, r.metric_value, r.threshold_value,
       r.status, s.last_pass_run, s.runs_seen
FROM ranked r JOIN stats s
  ON r.table_name IS NOT DISTINCT FROM s.table_name
 AND r.column_name IS NOT DISTINCT FROM s.column_name
 AND r.metric_type IS NOT DISTINCT FROM s.metric_type
WHERE r.pos = 1
"""

MERGED_HISTORY_SQL = """
SELECT DISTINCT r.* FROM dq_results r
JOIN (SELECT run_id, max(run_time) AS t FROM dq_results WHERE run_id IS NOT NULL GROUP BY run_id) m
  ON r.run_id = m.run_id AND r.run_time = m.t
"""

RETENTION_SQL = """
SELECT 'dq_results' AS store,
       count(*) FILTER (WHERE run_id >= TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 30 DAY) AS kept_rows,
       count(*) FILTER (WHERE run_id IS NULL
                        OR run_id < TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 30 DAY) AS dropped_rows,
       min(run_id) FILTER (WHERE run_id >= TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 30 DAY)
         AS oldest_kept_run
FROM dq_results
UNION ALL
SELECT 'dq_alerts',
       count(*) FILTER (WHERE run_id >= TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 30 DAY),
       count(*) FILTER (WHERE run_id IS NULL
                        OR run_id < TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 30 DAY),
       min(run_id) FILTER (WHERE run_id >= TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 30 DAY)
FROM dq_alerts
"""

CROSS_RUN_DIFF_SQL = """
WITH runs AS (SELECT DISTINCT run_id FROM dq_results WHERE run_id IS NOT NULL
              ORDER BY run_id DESC LIMIT 2),
pick AS (SELECT max(run_id) AS b, min(run_id) AS a FROM runs),
per AS (
  SELECT table_name, column_name, metric_type,
    CASE WHEN bool_or(status = 'FAIL') FILTER (WHERE run_id = (SELECT a FROM pick)) THEN 'FAIL'
         WHEN bool_or(status = 'PASS') FILTER (WHERE run_id = (SELECT a FROM pick)) THEN 'PASS'
         WHEN count(*) FILTER (WHERE run_id = (SELECT a FROM pick)) > 0 THEN 'SKIP' END AS status_a,
    CASE WHEN bool_or(status = 'FAIL') FILTER (WHERE run_id = (SELECT b FROM pick)) THEN 'FAIL'
         WHEN bool_or(status = 'PASS') FILTER (WHERE run_id = (SELECT b FROM pick)) THEN 'PASS'
         WHEN count(*) FILTER (WHERE run_id = (SELECT b FROM pick)) > 0 THEN 'SKIP' END AS status_b,
    max(metric_value) FILTER (WHERE run_id = (SELECT a FROM pick)) AS value_a,
    max(metric_value) FILTER (WHERE run_id = (SELECT b FROM pick)) AS value_b
  FROM dq_results WHERE run_id IN (SELECT run_id FROM runs) GROUP BY ALL)
SELECT * FROM per WHERE status_a IS DISTINCT FROM status_b
"""
