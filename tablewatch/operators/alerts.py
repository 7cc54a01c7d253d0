"""Alerts raised from failed results, and checks on the alert store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.expressions import (alert_message, alert_message_tiered, seconds_between, severity,
                                     severity_tiered, ts_literal)


def newest_run(results: DataFrame) -> DataFrame:
    """The rows of the newest run: the greatest run_id over all rows, found
    by a scalar subquery that runs once."""
    return results.where(F.col("run_id") == results.agg(F.max("run_id")).scalar())


def latest_failures(results: DataFrame) -> DataFrame:
    """FAIL rows of the newest run. A clean newest run gives none, even when
    older runs failed."""
    return newest_run(results).where(F.col("status") == S.FAIL).select(*S.RESULT_COLUMNS)


def _number(alerts: DataFrame) -> DataFrame:
    """alert_id from 1 within each run, by table, column (NULL first), metric
    and message. A run holds at most one alert per check, so each window
    partition is bounded by the size of the rule set."""
    w = Window.partitionBy("run_id").orderBy(
        F.col("table_name").asc_nulls_first(), F.col("column_name").asc_nulls_first(),
        F.col("metric_type").asc_nulls_first(), F.col("message").asc_nulls_first())
    return alerts.withColumn("alert_id", F.row_number().over(w).cast("bigint"))


def alerts(results: DataFrame, alert_time=None) -> DataFrame:
    """One alert per FAIL row (repeats included) of every run: CRITICAL for
    volume and freshness, else WARNING, with the failure's details appended."""
    time = ts_literal(alert_time) if alert_time is not None else F.localtimestamp()
    fails = results.where((F.col("status") == S.FAIL) & F.col("run_id").isNotNull())
    out = fails.select(
        "run_id", time.alias("alert_time"), "table_name", "column_name", "metric_type",
        severity("metric_type").alias("severity"), alert_message().alias("message"))
    return _number(out).select(*S.ALERT_COLUMNS)


def alerts_tiered(results: DataFrame, alert_time=None) -> DataFrame:
    """Three-tier alerts for the FAIL rows of the newest run, each message
    ending with its status."""
    time = ts_literal(alert_time) if alert_time is not None else F.localtimestamp()
    out = latest_failures(results).select(
        "run_id", time.alias("alert_time"), "table_name", "column_name", "metric_type",
        severity_tiered("metric_type").alias("severity"), alert_message_tiered().alias("message"))
    return _number(out).select(*S.ALERT_COLUMNS)


def alert_incidents(alerts_df: DataFrame, gap_minutes: int = 360) -> DataFrame:
    """Alerts of one table raised at most ``gap_minutes`` after each other, as one incident:
    table_name, started, last_alert, alerts, runs, checks and severity (the highest).

    Alerts within one stretch of ``gap_minutes`` always belong together. So incidents are
    chained from one small row for each table and stretch, however many alerts it has."""
    width = max(1, gap_minutes * 60_000_000)
    time = F.timestamp_diff("MICROSECOND", ts_literal("1970-01-01 00:00:00"), F.col("alert_time"))
    rows = alerts_df.withColumn("stretch", (time - F.pmod(time, F.lit(width))) / width)
    spans = rows.groupBy("table_name", "stretch").agg(
        F.min("alert_time").alias("first"), F.max("alert_time").alias("last"))
    order = Window.partitionBy("table_name").orderBy("stretch")
    since = F.timestamp_diff("MICROSECOND", F.lag("last").over(order), F.col("first"))
    begins = F.when(since.isNull() | (since > gap_minutes * 60_000_000), F.col("first"))
    spans = spans.withColumn("begins", begins).select(
        F.col("table_name").alias("table"), F.col("stretch").alias("part"),
        F.max("begins").over(order).alias("started"))
    rank = F.coalesce(F.array_position(F.array(*map(F.lit, (S.INFO, S.WARNING, S.CRITICAL))), F.col("severity")),
                      F.lit(0))
    return (rows.join(spans, rows["table_name"].eqNullSafe(spans["table"]) & (F.col("stretch") == F.col("part")))
            .groupBy("table_name", "started").agg(
                F.max("alert_time").alias("last_alert"), F.count("*").alias("alerts"),
                F.count_distinct("run_id").alias("runs"),
                F.count_distinct(F.struct("column_name", "metric_type")).alias("checks"),
                F.max(F.struct(rank.alias("rank"), "severity"))["severity"].alias("severity")))


def alert_history(alerts_df: DataFrame) -> DataFrame:
    """All stored alerts, newest first."""
    return alerts_df.select(*S.ALERT_COLUMNS).orderBy(
        F.col("alert_time").desc_nulls_last(), F.col("alert_id").desc_nulls_last())


def alert_reconciliation(results: DataFrame, alerts_df: DataFrame) -> DataFrame:
    """Failures never alerted (UNALERTED) and alerts with no failure behind
    them (ORPHAN_ALERT), per (run, table, column, metric)."""
    key = ["run_id", "table_name", "column_name", "metric_type"]
    fails = (results.where(F.col("status") == S.FAIL).groupBy(*key)
             .agg(F.count(F.lit(1)).alias("n_fail")))
    raised = alerts_df.groupBy(*key).agg(F.count(F.lit(1)).alias("n_alert"))
    f, a = fails.alias("f"), raised.alias("a")
    cond = None
    for k in key:
        c = F.col(f"f.{k}").eqNullSafe(F.col(f"a.{k}"))
        cond = c if cond is None else cond & c
    joined = f.join(a, cond, "full")
    out = joined.select(
        *[F.coalesce(F.col(f"f.{k}"), F.col(f"a.{k}")).alias(k) for k in key],
        F.when(F.col("a.n_alert").isNull(), "UNALERTED")
        .when(F.col("f.n_fail").isNull(), "ORPHAN_ALERT").alias("kind"),
        F.coalesce(F.col("f.n_fail"), F.col("a.n_alert")).alias("n"))
    return out.where(F.col("kind").isNotNull())


def alert_duplicates(alerts_df: DataFrame) -> DataFrame:
    """Alerts raised more than once for the same failure of the same run."""
    key = ["run_id", "table_name", "column_name", "metric_type", "message"]
    return (alerts_df.groupBy(*key).agg(
        F.count(F.lit(1)).alias("copies"), F.min("alert_id").alias("first_alert_id"),
        F.min("alert_time").alias("first_alert_time"), F.max("alert_time").alias("last_alert_time"))
        .where(F.col("copies") > 1))


def alert_latency(alerts_df: DataFrame, results: DataFrame) -> DataFrame:
    """Seconds from a run's start (least run_time) to each of its alerts, per
    day of alerting and severity."""
    starts = results.where(F.col("run_id").isNotNull()).groupBy("run_id").agg(
        F.min("run_time").alias("start"))
    joined = alerts_df.join(starts, "run_id")
    latency = seconds_between(F.col("start"), F.col("alert_time"))
    return (joined.select(F.to_date("alert_time").alias("day"), "severity", latency.alias("lat"))
            .groupBy("day", "severity").agg(
                F.count(F.lit(1)).alias("alerts"), F.avg("lat").alias("mean_latency_s"),
                F.max("lat").alias("max_latency_s")))


# Reference SQL (DuckDB) for what the functions above return. Alert times
# are the time of alerting, so the SQL leaves them out and the tests compare
# the other columns.
LATEST_FAILURES_SQL = """
SELECT * FROM dq_results
WHERE run_id = (SELECT max(run_id) FROM dq_results) AND status = 'FAIL'
"""

ALERTS_SQL = """
WITH f AS (
  SELECT run_id, table_name, column_name, metric_type,
         CASE WHEN metric_type IN ('volume', 'freshness_minutes') THEN 'CRITICAL' ELSE 'WARNING' END
           AS severity,
         'DQ check failed for ' || table_name
           || coalesce('.' || nullif(column_name, ''), '') || ' on ' || metric_type
           || coalesce(' | ' || nullif(details, ''), '') AS message
  FROM dq_results WHERE status = 'FAIL' AND run_id IS NOT NULL)
SELECT run_id,
       row_number() OVER (PARTITION BY run_id ORDER BY table_name NULLS FIRST,
                          column_name NULLS FIRST, metric_type NULLS FIRST, message NULLS FIRST)
         AS alert_id,
       table_name, column_name, metric_type, severity, message
FROM f
"""

ALERTS_TIERED_SQL = """
WITH f AS (
  SELECT run_id, table_name, column_name, metric_type,
         CASE WHEN metric_type IN ('volume', 'freshness_minutes') THEN 'CRITICAL'
              WHEN metric_type = 'null_pct' THEN 'WARNING' ELSE 'INFO' END AS severity,
         'DQ check failed for ' || table_name || coalesce('.' || column_name, '')
           || ' on ' || metric_type || '. Status: FAIL' AS message
  FROM dq_results
  WHERE run_id = (SELECT max(run_id) FROM dq_results) AND status = 'FAIL')
SELECT run_id,
       row_number() OVER (ORDER BY table_name NULLS FIRST, column_name NULLS FIRST,
                          metric_type NULLS FIRST, message NULLS FIRST) AS alert_id,
       table_name, column_name, metric_type, severity, message
FROM f
"""

ALERT_HISTORY_SQL = """
SELECT * FROM dq_alerts ORDER BY alert_time DESC NULLS LAST, alert_id DESC NULLS LAST
"""

ALERT_RECONCILIATION_SQL = """
WITH f AS (SELECT run_id, table_name, column_name, metric_type, count(*) AS n
           FROM dq_results WHERE status = 'FAIL' GROUP BY ALL),
a AS (SELECT run_id, table_name, column_name, metric_type, count(*) AS n FROM dq_alerts GROUP BY ALL)
SELECT f.run_id, f.table_name, f.column_name, f.metric_type, 'UNALERTED' AS kind, f.n
FROM f WHERE NOT EXISTS (
  SELECT 1 FROM a WHERE a.run_id IS NOT DISTINCT FROM f.run_id
   AND a.table_name IS NOT DISTINCT FROM f.table_name
   AND a.column_name IS NOT DISTINCT FROM f.column_name
   AND a.metric_type IS NOT DISTINCT FROM f.metric_type)
UNION ALL
SELECT a.run_id, a.table_name, a.column_name, a.metric_type, 'ORPHAN_ALERT', a.n
FROM a WHERE NOT EXISTS (
  SELECT 1 FROM f WHERE a.run_id IS NOT DISTINCT FROM f.run_id
   AND a.table_name IS NOT DISTINCT FROM f.table_name
   AND a.column_name IS NOT DISTINCT FROM f.column_name
   AND a.metric_type IS NOT DISTINCT FROM f.metric_type)
"""

ALERT_DUPLICATES_SQL = """
SELECT run_id, table_name, column_name, metric_type, message, count(*) AS copies,
       min(alert_id) AS first_alert_id, min(alert_time) AS first_alert_time,
       max(alert_time) AS last_alert_time
FROM dq_alerts GROUP BY ALL HAVING count(*) > 1
"""

ALERT_LATENCY_SQL = """
WITH s AS (SELECT run_id, min(run_time) AS start FROM dq_results WHERE run_id IS NOT NULL GROUP BY run_id)
SELECT CAST(a.alert_time AS DATE) AS day, a.severity, count(*) AS alerts,
       avg(epoch_us(a.alert_time) - epoch_us(s.start)) / 1e6 AS mean_latency_s,
       max(epoch_us(a.alert_time) - epoch_us(s.start)) / 1e6 AS max_latency_s
FROM dq_alerts a JOIN s ON a.run_id = s.run_id GROUP BY ALL
"""

ALERT_INCIDENTS_SQL = """
WITH marked AS (SELECT *, coalesce(alert_time > lag(alert_time) OVER w + INTERVAL 360 MINUTE, true) AS begins
                FROM dq_alerts WINDOW w AS (PARTITION BY table_name ORDER BY alert_time)),
     numbered AS (SELECT *, count(*) FILTER (WHERE begins) OVER (
                    PARTITION BY table_name ORDER BY alert_time ROWS UNBOUNDED PRECEDING) AS incident FROM marked)
SELECT table_name, min(alert_time) AS started, max(alert_time) AS last_alert, count(*) AS alerts,
       count(DISTINCT run_id) AS runs, count(DISTINCT (column_name, metric_type)) AS checks,
       CASE WHEN bool_or(severity = 'CRITICAL') THEN 'CRITICAL' WHEN bool_or(severity = 'WARNING') THEN 'WARNING'
            ELSE 'INFO' END AS severity
FROM numbered GROUP BY table_name, incident
"""
