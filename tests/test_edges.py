"""Edge cases of the checks, and the skew-safe joins forced onto their
hot-key path with a tiny threshold."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablewatch.operators import keys as K
from tablewatch.operators import rows as W
from tablewatch.operators.catalog import schema_drift
from tablewatch.operators.history import score_run
from tablewatch.operators.alerts import latest_failures
from tablewatch.operators.profile import collated_duplicates
from tablewatch.operators.rules import Rule, resolve_volume_bounds

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def rule(rule_id, table, column, *, nullable=1, lo=1, hi=10, sla=None, pk=0, ref=None, ref_col=None):
    return Rule(rule_id, table, column, nullable, lo, hi, sla, pk, ref, ref_col)


def test_wide_text_duplicates_match_direct_grouping(spark):
    # Made-up texts for the test: many unique, a few repeated, one NULL pair.
    texts = [f"text number {i} " * 20 for i in range(300)] + ["same"] * 3 + [None, None]
    df = spark.createDataFrame([(t,) for t in texts], "k string")
    fast = K.duplicate_stats(df, "k").first()
    plain = K.duplicate_stats(df, "k", prefilter=False).first()
    assert (fast.duplicate_count, fast.surplus_rows) == (plain.duplicate_count, plain.surplus_rows) == (2, 3)


def test_schema_drift_details(spark):
    tables = spark.createDataFrame([("t",)], "table_name string")
    live = spark.createDataFrame([("t", "id"), ("t", "z"), ("t", "discount")],
                                 "table_name string, column_name string")
    base = spark.createDataFrame([("t", "id"), ("t", "email"), ("t", "email")],
                                 "table_name string, column_name string")
    out = schema_drift(tables, live, base).first()
    assert (out.drift, out.status) == (3, "FAIL")
    assert out.details == "missing:['email'], extra:['discount', 'z']"


def test_volume_bounds_lowest_rule_with_minimum(spark):
    rules = spark.createDataFrame(
        [(1, "t", None, 9), (2, "t", 3, 9), (3, "t", 1, 5)],
        "rule_id bigint, table_name string, expected_volume_min bigint, expected_volume_max bigint")
    out = resolve_volume_bounds(rules).first()
    assert (out.expected_volume_min, out.expected_volume_max, out.source_rule_id) == (3, 9, 2)


def test_score_rounds_half_to_even(spark):
    rows = [(T0, T0, "PASS")] + [(T0, T0, "FAIL")] * 31
    df = spark.createDataFrame(rows, "run_id timestamp_ntz, run_time timestamp_ntz, status string")
    assert score_run(df).first().dq_score == 3.12


def test_latest_failures_empty_when_newest_run_is_clean(spark):
    older, newer = T0, T0 + dt.timedelta(hours=1)
    df = spark.createDataFrame([(older, older, "FAIL"), (newer, newer, "PASS")],
                               "run_id timestamp_ntz, run_time timestamp_ntz, status string")
    for c in ("table_name", "column_name", "metric_type", "threshold_value", "details"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    df = df.withColumn("metric_value", F.lit(None).cast("double"))
    assert latest_failures(df).count() == 0


def test_collated_duplicates(spark):
    # Made-up addresses: case, accent (composed and decomposed) and spacing variants.
    values = ["e", "E", "é", "é", " e ", "x", None, None, ""]
    df = spark.createDataFrame([(v,) for v in values], "email string")
    got = {(r.representative, r.row_count, r.spellings) for r in collated_duplicates(df, "email").collect()}
    assert got == {(" e ", 5, 5), (None, 2, 0)}


def test_skewed_joins_match_plain_joins(spark):
    hot = [(1000000, i) for i in range(300)]
    rows = hot + [(k, k) for k in range(50)] + [(None, 1), (None, 2), (777, 3)]
    child = spark.createDataFrame(rows, "customer_id bigint, order_id bigint")
    parent = spark.createDataFrame([(k,) for k in range(40)] + [(1000000,)], "customer_id bigint")
    small = W.orphan_rows(child, "customer_id", parent, "customer_id", hot_rows=5)
    plain = W.orphan_rows(child, "customer_id", parent, "customer_id")
    assert sorted(map(str, small.collect())) == sorted(map(str, plain.collect()))
    assert small.count() == 13
    keys = K.key_counts(child, "order_id").where("n > 1").select(F.col("k").alias("order_id"), "n")
    split = K.join_key_stats(child, keys, ["order_id"], "n", hot_rows=2)
    assert split.count() == child.join(keys, "order_id").count()
    semi = K.skew_safe_semi_join(child, parent.select("customer_id"), "customer_id", hot_rows=5)
    assert semi.count() == child.join(parent, "customer_id", "left_semi").count() == 340


def test_hot_key_setting_changes_plan_not_result(spark, odd):
    from tablewatch.plans import analysis

    plain = sorted(map(str, analysis.quarantine(spark, odd).collect()))
    spark.conf.set(K.HOT_KEY_ROWS_CONF, "50")
    try:
        split = sorted(map(str, analysis.quarantine(spark, odd).collect()))
    finally:
        spark.conf.unset(K.HOT_KEY_ROWS_CONF)
    assert split == plain
