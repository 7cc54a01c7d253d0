"""Schemas of the control tables and the vocabulary of results."""

from __future__ import annotations

from pyspark.sql import types as T

# Metric types written to the results store.
VOLUME = "volume"
SCHEMA_DRIFT = "schema_drift"
NULL_PCT = "null_pct"
DUPLICATE_COUNT = "duplicate_count"
ORPHAN_RECORDS = "orphan_records"
FRESHNESS = "freshness_minutes"

# Statuses and fixed threshold labels.
PASS, FAIL, SKIP = "PASS", "FAIL", "SKIP"
NOT_NULL, NULL_ALLOWED = "NOT_NULL", "NULL_ALLOWED"
NO_DUPLICATES, NO_ORPHANS, NO_SCHEMA_DRIFT = "NO_DUPLICATES", "NO_ORPHANS", "NO_SCHEMA_DRIFT"
NO_DRIFT = "NO_DRIFT"

# Details of checks that cannot bind to the data.
MISSING_TABLE, MISSING_COLUMN, TYPE_MISMATCH = "MISSING_TABLE", "MISSING_COLUMN", "TYPE_MISMATCH"

# Alert severities.
CRITICAL, WARNING, INFO = "CRITICAL", "WARNING", "INFO"

RULES = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("is_nullable", T.ByteType()),
    T.StructField("expected_volume_min", T.LongType()),
    T.StructField("expected_volume_max", T.LongType()),
    T.StructField("freshness_sla_minutes", T.IntegerType()),
    T.StructField("is_primary_key", T.ByteType()),
    T.StructField("reference_table", T.StringType()),
    T.StructField("reference_column", T.StringType()),
])

BASELINE = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
])

RESULTS = T.StructType([
    T.StructField("run_id", T.TimestampNTZType()),
    T.StructField("run_time", T.TimestampNTZType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("metric_type", T.StringType()),
    T.StructField("metric_value", T.DoubleType()),
    T.StructField("threshold_value", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("details", T.StringType()),
])

ALERTS = T.StructType([
    T.StructField("alert_id", T.LongType()),
    T.StructField("alert_time", T.TimestampNTZType()),
    T.StructField("run_id", T.TimestampNTZType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("metric_type", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("message", T.StringType()),
])

RUN_SUMMARY = T.StructType([
    T.StructField("run_id", T.TimestampNTZType()),
    T.StructField("run_time", T.TimestampNTZType()),
    T.StructField("total_checks", T.LongType()),
    T.StructField("passed_checks", T.LongType()),
    T.StructField("failed_checks", T.LongType()),
    T.StructField("dq_score", T.DoubleType()),
    T.StructField("defined_checks", T.LongType()),
    T.StructField("skipped_checks", T.LongType()),
    T.StructField("coverage", T.DoubleType()),
])

RESULT_COLUMNS = [f.name for f in RESULTS.fields]
ALERT_COLUMNS = [f.name for f in ALERTS.fields]
CHECK_KEY = ["table_name", "column_name", "metric_type"]

# The control tables a monitoring namespace holds, by name.
CONTROL_TABLES = {
    "table_metadata": RULES,
    "table_schema_baseline": BASELINE,
    "dq_results": RESULTS,
    "dq_alerts": ALERTS,
    "dq_run_summary": RUN_SUMMARY,
}
