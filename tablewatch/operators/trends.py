"""Trends over the result history: pass rates, anomalies, streaks, flapping,
recovery, regressions, drift timelines, rollups and rankings.

Run-sequence analyses first reduce the history to one status per check and
run, so windows sort runs, never repeated rows. A check's runs are bounded by
its schedule (one per run), not by the data volume of the monitored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.expressions import percent, status_rank
from .history import run_statuses

KEY = S.CHECK_KEY


def _check_window(order: str = "run_id") -> Window:
    return Window.partitionBy(*KEY).orderBy(order)


def score_trend(results: DataFrame) -> DataFrame:
    """Daily pass rate per table, its change from the previous day present and
    the mean over the days present in the trailing seven days."""
    rows = results.where(F.col("run_id").isNotNull() & F.col("table_name").isNotNull())
    daily = rows.groupBy("table_name", F.to_date("run_id").alias("day")).agg(
        F.count_if(F.col("status") != S.SKIP).alias("evaluated"),
        F.count_if(F.col("status") == S.PASS).alias("passed"))
    daily = daily.withColumn("pass_rate", percent(F.col("passed"), F.col("evaluated")))
    by_day = Window.partitionBy("table_name").orderBy("day")
    trailing = (Window.partitionBy("table_name").orderBy(F.unix_date("day"))
                .rangeBetween(-6, 0))
    return daily.select(
        "table_name", "day", "evaluated", "passed", "pass_rate",
        F.lag("pass_rate").over(by_day).alias("prev_rate"),
        (F.col("pass_rate") - F.lag("pass_rate").over(by_day)).alias("delta"),
        F.avg("pass_rate").over(trailing).alias("avg_7d"))


def metric_anomalies(results: DataFrame, window_runs: int = 10, threshold: float = 3.0) -> DataFrame:
    """Run values more than ``threshold`` sample standard deviations from the
    mean of the check's previous ``window_runs`` runs, or different from the one
    value that all of these had."""
    per_run = (results.where(F.col("run_id").isNotNull() & F.col("metric_value").isNotNull())
               .groupBy(*KEY, "run_id").agg(F.avg("metric_value").alias("value")))
    w = _check_window()
    prev = w.rowsBetween(-window_runs, -1)
    scored = per_run.select(
        *KEY, "run_id", "value",
        F.count("value").over(prev).alias("n_prev"),
        # The mean of equal values can differ from them by rounding.
        F.when(F.min("value").over(prev) == F.max("value").over(prev), F.min("value").over(prev))
        .alias("constant"),
        F.avg("value").over(prev).alias("mean"), F.stddev_samp("value").over(prev).alias("stddev"))
    scored = scored.withColumn("mean_prev", F.coalesce("constant", "mean")).withColumn(
        "stddev_prev", F.when(F.col("constant").isNotNull(), 0.0).otherwise(F.col("stddev")))
    z = F.when(F.col("stddev_prev") != 0,
               (F.col("value") - F.col("mean_prev")) / F.col("stddev_prev"))
    scored = scored.where(F.col("n_prev") >= window_runs).withColumn("z", z)
    return scored.where(
        (F.abs(F.col("z")) > threshold)
        | ((F.col("stddev_prev") == 0) & (F.col("value") != F.col("mean_prev")))
    ).select(*KEY, "run_id", "value", "mean_prev", "stddev_prev", "z")


def sla_attainment(results: DataFrame) -> DataFrame:
    """Share of evaluated freshness checks that met their SLA, per table column."""
    fresh = results.where(F.col("metric_type") == S.FRESHNESS)
    agg = fresh.groupBy("table_name", "column_name").agg(
        F.count_if(F.col("status").isin(S.PASS, S.FAIL)).alias("evaluated"),
        F.count_if(F.col("status") == S.PASS).alias("met"),
        F.count_if(F.col("status") == S.SKIP).alias("skipped"),
        F.max("metric_value").alias("worst_minutes"))
    return agg.select("table_name", "column_name", "evaluated", "met", "skipped",
                      percent(F.col("met"), F.col("evaluated")).alias("attainment"),
                      "worst_minutes")


def _evaluated_runs(results: DataFrame) -> DataFrame:
    """One status per check and run, SKIP runs dropped, with the run's
    position and the position among the check's FAIL runs (an island id)."""
    runs = run_statuses(results).where(F.col("status") != S.SKIP)
    w = _check_window()
    return runs.select(
        *KEY, "run_id", "status",
        F.row_number().over(w).alias("pos"),
        F.lag("status").over(w).alias("prev_status"),
        F.lag("run_id").over(w).alias("prev_run_id"),
        F.lead("run_id").over(w).alias("next_run"),
        F.max("run_id").over(Window.partitionBy(*KEY)).alias("last_run"))


def _streaks(results: DataFrame) -> DataFrame:
    """Maximal sequences of consecutive FAIL runs per check (gaps and islands:
    consecutive positions minus their rank among FAIL runs are constant)."""
    runs = _evaluated_runs(results)
    fails = runs.where(F.col("status") == S.FAIL).withColumn(
        "island", F.col("pos") - F.row_number().over(_check_window()))
    streaks = fails.groupBy(*KEY, "island").agg(
        F.min("run_id").alias("start_run"), F.max("run_id").alias("end_run"),
        F.count(F.lit(1)).alias("runs"), F.first("last_run").alias("last_run"),
        # The run after a streak ends it; it is a PASS run when one exists.
        F.max_by("next_run", "run_id").alias("next_run"))
    return streaks.select(*KEY, "start_run", "end_run", "runs",
                          (F.col("end_run") == F.col("last_run")).alias("open"), "next_run")


def failure_streaks(results: DataFrame) -> DataFrame:
    """Unbroken streaks of consecutive failing runs per check."""
    return _streaks(results).select(*KEY, "start_run", "end_run", "runs", "open")


def flapping_checks(results: DataFrame) -> DataFrame:
    """Checks whose status flips between PASS and FAIL across consecutive runs."""
    runs = _evaluated_runs(results)
    agg = runs.groupBy(*KEY).agg(
        F.count_if(F.col("prev_status").isNotNull() & (F.col("status") != F.col("prev_status")))
        .alias("flips"),
        F.count(F.lit(1)).alias("evaluated_runs"))
    return agg.where(F.col("flips") >= 1).select(
        *KEY, "flips", "evaluated_runs",
        (F.col("flips") / (F.col("evaluated_runs") - 1)).alias("flip_rate"))


def mean_time_to_recover(results: DataFrame) -> DataFrame:
    """Per check: incidents (streaks of FAIL runs), how many recovered, and
    minutes from an incident's first run to the PASS run that ended it."""
    streaks = _streaks(results)
    minutes = (F.unix_micros(F.col("next_run").cast("timestamp"))
               - F.unix_micros(F.col("start_run").cast("timestamp"))) / 60e6
    rec = streaks.withColumn("minutes", F.when(F.col("next_run").isNotNull(), minutes))
    return rec.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count("minutes").alias("recovered"),
        F.count_if(F.col("minutes").isNull()).alias("open_incidents"),
        F.avg("minutes").alias("mean_minutes"), F.max("minutes").alias("max_minutes"))


def new_failures(results: DataFrame) -> DataFrame:
    """Checks that fail in a run after passing in their previous evaluated run."""
    runs = _evaluated_runs(results)
    return runs.where((F.col("status") == S.FAIL) & (F.col("prev_status") == S.PASS)).select(
        *KEY, "run_id", "prev_run_id")


def drift_timeline(results: DataFrame) -> DataFrame:
    """Per drifting table: first drift, runs drifted, and the latest state
    (FAIL over PASS, and the greatest details, among the latest run's rows)."""
    drift = results.where(F.col("metric_type") == S.SCHEMA_DRIFT)
    is_fail = F.col("status") == S.FAIL
    per_run = drift.groupBy("table_name", "run_id").agg(
        F.max(is_fail).alias("failed"), F.max(status_rank("status")).alias("rank"),
        F.max("details").alias("details"))
    latest = F.max_by(F.struct("rank", "details"), F.col("run_id"))
    per_table = per_run.groupBy("table_name").agg(
        F.min(F.when(F.col("failed"), F.col("run_id"))).alias("first_drift_run"),
        F.count_if(F.col("failed") & F.col("run_id").isNotNull()).alias("drift_runs"),
        F.max("run_id").alias("latest_run"), latest.alias("latest"))
    rank = F.col("latest.rank")
    return per_table.where(F.col("first_drift_run").isNotNull()).select(
        "table_name", "first_drift_run", "drift_runs", "latest_run",
        F.when(rank == 3, S.FAIL).when(rank == 2, S.PASS).when(rank == 1, S.SKIP)
        .alias("latest_status"),
        F.col("latest.details").alias("latest_details"))


def metric_daily_rollup(results: DataFrame) -> DataFrame:
    """Daily statistics per check, for long-term trend storage."""
    rows = results.where(F.col("run_id").isNotNull())
    return rows.groupBy(*KEY, F.to_date("run_id").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("run_id").alias("runs"),
        F.count_if(F.col("status") == S.FAIL).alias("fails"),
        F.count_if(F.col("status") == S.SKIP).alias("skips"),
        F.min("metric_value").alias("min_value"), F.avg("metric_value").alias("avg_value"),
        F.max("metric_value").alias("max_value"))


def table_health_ranking(results: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` tables with the most failed checks over the whole history.
    Tables aggregate first, so only one row per table reaches the ranking."""
    per_table = results.where(F.col("table_name").isNotNull()).groupBy("table_name").agg(
        F.count_if(F.col("status") == S.FAIL).alias("fails"),
        F.count_if(F.col("status") != S.SKIP).alias("evaluated"))
    ranked = per_table.orderBy(F.col("fails").desc(), F.col("table_name").asc()).limit(top)
    w = Window.orderBy(F.col("fails").desc(), F.col("table_name").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "table_name", "fails",
                         "evaluated", percent(F.col("fails"), F.col("evaluated")).alias("fail_rate"))


def top_failing_checks(results: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` checks by number of distinct failing runs."""
    per_check = (results.where(F.col("status") == S.FAIL).groupBy(*KEY)
                 .agg(F.count_distinct("run_id").alias("failing_runs"))
                 .where(F.col("failing_runs") >= 1))
    order = [F.col("failing_runs").desc(), F.col("table_name").asc_nulls_first(),
             F.col("column_name").asc_nulls_first(), F.col("metric_type").asc_nulls_first()]
    ranked = per_check.orderBy(*order).limit(top)
    return ranked.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                         *KEY, "failing_runs")


def learned_volume_bounds(results: DataFrame) -> DataFrame:
    """Volume bounds learned per table from its passing history: nearest-rank
    1st and 99th percentiles of one value per run."""
    samples = (results.where((F.col("metric_type") == S.VOLUME) & (F.col("status") == S.PASS)
                             & F.col("metric_value").isNotNull() & F.col("run_id").isNotNull())
               .groupBy("table_name", "run_id").agg(F.min("metric_value").alias("v")))
    w = Window.partitionBy("table_name").orderBy("v")
    ranked = samples.select("table_name", "v", F.row_number().over(w).alias("pos"),
                            F.count(F.lit(1)).over(Window.partitionBy("table_name")).alias("n"))
    lo_pos = F.greatest(F.ceil(F.col("n") * 0.01), F.lit(1))
    hi_pos = F.greatest(F.ceil(F.col("n") * 0.99), F.lit(1))
    return ranked.groupBy("table_name").agg(
        F.first("n").alias("samples"),
        F.max(F.when(F.col("pos") == lo_pos, F.col("v"))).cast("bigint").alias("lower"),
        F.max(F.when(F.col("pos") == hi_pos, F.col("v"))).cast("bigint").alias("upper"))


def approx_metric_percentiles(results: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile of freshness minutes per table, from a
    mergeable quantile sketch (``percentile_approx``), so no table's values
    need to meet in one place."""
    fresh = results.where((F.col("metric_type") == S.FRESHNESS) & F.col("metric_value").isNotNull())
    return fresh.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("metric_value", 0.5, accuracy).alias("p50"),
        F.percentile_approx("metric_value", 0.95, accuracy).alias("p95"))


# Reference SQL (DuckDB) for what the functions above return.
RUN_STATUS_SQL = """
SELECT table_name, column_name, metric_type, run_id,
       CASE WHEN bool_or(status = 'FAIL') THEN 'FAIL' WHEN bool_or(status = 'PASS') THEN 'PASS'
            ELSE 'SKIP' END AS status
FROM dq_results WHERE run_id IS NOT NULL GROUP BY ALL
"""

SCORE_TREND_SQL = """
WITH d AS (
  SELECT table_name, CAST(run_id AS DATE) AS day,
         count(*) FILTER (WHERE status IS DISTINCT FROM 'SKIP') AS evaluated,
         count(*) FILTER (WHERE status = 'PASS') AS passed
  FROM dq_results WHERE run_id IS NOT NULL AND table_name IS NOT NULL GROUP BY ALL),
r AS (SELECT *, 100.0::DOUBLE * passed / nullif(evaluated, 0) AS pass_rate FROM d)
SELECT table_name, day, evaluated, passed, pass_rate,
       lag(pass_rate) OVER (PARTITION BY table_name ORDER BY day) AS prev_rate,
       pass_rate - lag(pass_rate) OVER (PARTITION BY table_name ORDER BY day) AS delta,
       avg(pass_rate) OVER (PARTITION BY table_name ORDER BY day
                            RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS avg_7d
FROM r
"""

METRIC_ANOMALIES_SQL = """
WITH v AS (
  SELECT table_name, column_name, metric_type, run_id, avg(metric_value) AS value
  FROM dq_results WHERE run_id IS NOT NULL AND metric_value IS NOT NULL GROUP BY ALL),
w AS (
  SELECT *,
    count(value) OVER p AS n_prev,
    CASE WHEN min(value) OVER p = max(value) OVER p THEN min(value) OVER p ELSE avg(value) OVER p END AS mean_prev,
    CASE WHEN min(value) OVER p = max(value) OVER p THEN 0 ELSE stddev_samp(value) OVER p END AS stddev_prev
  FROM v WINDOW p AS (PARTITION BY table_name, column_name, metric_type ORDER BY run_id
                      ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING))
SELECT table_name, column_name, metric_type, run_id, value, mean_prev, stddev_prev,
       CASE WHEN stddev_prev <> 0 THEN (value - mean_prev) / stddev_prev END AS z
FROM w
WHERE n_prev >= 10
  AND ((stddev_prev <> 0 AND abs((value - mean_prev) / stddev_prev) > 3)
       OR (stddev_prev = 0 AND value <> mean_prev))
"""

SLA_ATTAINMENT_SQL = """
SELECT table_name, column_name,
       count(*) FILTER (WHERE status IN ('PASS', 'FAIL')) AS evaluated,
       count(*) FILTER (WHERE status = 'PASS') AS met,
       count(*) FILTER (WHERE status = 'SKIP') AS skipped,
       100.0::DOUBLE * count(*) FILTER (WHERE status = 'PASS')
         / nullif(count(*) FILTER (WHERE status IN ('PASS', 'FAIL')), 0) AS attainment,
       max(metric_value) AS worst_minutes
FROM dq_results WHERE metric_type = 'freshness_minutes' GROUP BY ALL
"""

_RUNS_SQL = """
WITH s AS (""" + RUN_STATUS_SQL + """),
e AS (SELECT *, row_number() OVER c AS pos, lag(status) OVER c AS prev_status,
             lag(run_id) OVER c AS prev_run_id,
             max(run_id) OVER (PARTITION BY table_name, column_name, metric_type) AS last_run
      FROM s WHERE status <> 'SKIP'
      WINDOW c AS (PARTITION BY table_name, column_name, metric_type ORDER BY run_id))
"""

_STREAKS_SQL = _RUNS_SQL + """,
f AS (SELECT *, pos - row_number() OVER (PARTITION BY table_name, column_name, metric_type
                                         ORDER BY run_id) AS island
      FROM e WHERE status = 'FAIL'),
k AS (SELECT table_name, column_name, metric_type, island, min(run_id) AS start_run,
             max(run_id) AS end_run, count(*) AS runs, max(pos) AS end_pos,
             any_value(last_run) AS last_run
      FROM f GROUP BY ALL),
streaks AS (
  SELECT k.*, n.run_id AS next_run FROM k LEFT JOIN e n
    ON n.table_name IS NOT DISTINCT FROM k.table_name
   AND n.column_name IS NOT DISTINCT FROM k.column_name
   AND n.metric_type IS NOT DISTINCT FROM k.metric_type AND n.pos = k.end_pos + 1)
"""

FAILURE_STREAKS_SQL = _STREAKS_SQL + """
SELECT table_name, column_name, metric_type, start_run, end_run, runs, end_run = last_run AS open
FROM streaks
"""

MEAN_TIME_TO_RECOVER_SQL = _STREAKS_SQL + """
SELECT table_name, column_name, metric_type, count(*) AS incidents,
       count(next_run) AS recovered, count(*) FILTER (WHERE next_run IS NULL) AS open_incidents,
       avg((epoch_us(next_run) - epoch_us(start_run)) / 60e6) AS mean_minutes,
       max((epoch_us(next_run) - epoch_us(start_run)) / 60e6) AS max_minutes
FROM streaks GROUP BY ALL
"""

FLAPPING_CHECKS_SQL = _RUNS_SQL + """
SELECT table_name, column_name, metric_type,
       count(*) FILTER (WHERE prev_status IS NOT NULL AND status <> prev_status) AS flips,
       count(*) AS evaluated_runs,
       count(*) FILTER (WHERE prev_status IS NOT NULL AND status <> prev_status)
         / (count(*) - 1) AS flip_rate
FROM e GROUP BY ALL
HAVING count(*) FILTER (WHERE prev_status IS NOT NULL AND status <> prev_status) >= 1
"""

NEW_FAILURES_SQL = _RUNS_SQL + """
SELECT table_name, column_name, metric_type, run_id, prev_run_id
FROM e WHERE status = 'FAIL' AND prev_status = 'PASS'
"""

DRIFT_TIMELINE_SQL = """
WITH d AS (SELECT * FROM dq_results WHERE metric_type = 'schema_drift'),
t AS (SELECT table_name, min(run_id) FILTER (WHERE status = 'FAIL') AS first_drift_run,
             count(DISTINCT run_id) FILTER (WHERE status = 'FAIL') AS drift_runs,
             max(run_id) AS latest_run
      FROM d GROUP BY table_name)
SELECT t.table_name, t.first_drift_run, t.drift_runs, t.latest_run,
       (SELECT CASE WHEN bool_or(status = 'FAIL') THEN 'FAIL' WHEN bool_or(status = 'PASS') THEN 'PASS'
                    WHEN bool_or(status = 'SKIP') THEN 'SKIP' END
        FROM d WHERE d.table_name = t.table_name AND d.run_id = t.latest_run) AS latest_status,
       (SELECT max(details) FROM d WHERE d.table_name = t.table_name AND d.run_id = t.latest_run)
         AS latest_details
FROM t WHERE t.first_drift_run IS NOT NULL
"""

METRIC_DAILY_ROLLUP_SQL = """
SELECT table_name, column_name, metric_type, CAST(run_id AS DATE) AS day, count(*) AS rows,
       count(DISTINCT run_id) AS runs, count(*) FILTER (WHERE status = 'FAIL') AS fails,
       count(*) FILTER (WHERE status = 'SKIP') AS skips, min(metric_value) AS min_value,
       avg(metric_value) AS avg_value, max(metric_value) AS max_value
FROM dq_results WHERE run_id IS NOT NULL GROUP BY ALL
"""

TABLE_HEALTH_RANKING_SQL = """
WITH t AS (SELECT table_name, count(*) FILTER (WHERE status = 'FAIL') AS fails,
                  count(*) FILTER (WHERE status IS DISTINCT FROM 'SKIP') AS evaluated
           FROM dq_results WHERE table_name IS NOT NULL GROUP BY table_name)
SELECT CAST(row_number() OVER (ORDER BY fails DESC, table_name) AS INTEGER) AS rank, table_name,
       fails, evaluated, 100.0::DOUBLE * fails / nullif(evaluated, 0) AS fail_rate
FROM t ORDER BY rank LIMIT 20
"""

TOP_FAILING_CHECKS_SQL = """
WITH c AS (SELECT table_name, column_name, metric_type, count(DISTINCT run_id) AS failing_runs
           FROM dq_results WHERE status = 'FAIL' GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY failing_runs DESC, table_name NULLS FIRST,
            column_name NULLS FIRST, metric_type NULLS FIRST) AS INTEGER) AS rank,
       table_name, column_name, metric_type, failing_runs
FROM c WHERE failing_runs >= 1 ORDER BY rank LIMIT 50
"""

LEARNED_VOLUME_BOUNDS_SQL = """
WITH s AS (SELECT table_name, run_id, min(metric_value) AS v FROM dq_results
           WHERE metric_type = 'volume' AND status = 'PASS' AND metric_value IS NOT NULL
             AND run_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY v) AS pos,
             count(*) OVER (PARTITION BY table_name) AS n FROM s)
SELECT table_name, any_value(n) AS samples,
       CAST(max(v) FILTER (WHERE pos = greatest(ceil(n * 0.01), 1)) AS BIGINT) AS lower,
       CAST(max(v) FILTER (WHERE pos = greatest(ceil(n * 0.99), 1)) AS BIGINT) AS upper
FROM r GROUP BY table_name
"""
