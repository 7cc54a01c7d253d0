"""A full run over a small seeded shop: nine data rows with planted defects
and five rules, checked against outcomes worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tablewatch.operators.history import single_run_summary
from tablewatch.operators.rules import collect_rules
from tablewatch.plans import suite
from tablewatch.session import new_work_dir
from tablewatch.sources.store import ResultStore
from tablewatch.sources.tables import TableSet

T = dt.datetime(2024, 1, 1, 12, 0, 0)

# Made-up customers and orders for the test, with planted defects.
CUSTOMERS = [
    (1, "one", "c1@example.com", T, 0),
    (2, "two", None, T, 0),
    (3, "three", "c3@example.com", T, 0),
    (4, None, "c4@example.com", T, 0),
]
ORDERS = [
    (101, 1, 250.0, T - dt.timedelta(minutes=30)),
    (102, 2, 300.0, T - dt.timedelta(minutes=25)),
    (103, None, 150.0, T - dt.timedelta(minutes=20)),
    (104, 3, 400.0, T - dt.timedelta(minutes=15)),
    (104, 3, 100.0, T - dt.timedelta(minutes=15)),
]
RULES = [
    (1, "customers", "customer_id", 0, 3, 10, None, 1, None, None),
    (2, "customers", "email", 1, 3, 10, None, 0, None, None),
    (3, "orders", "order_id", 0, 5, 100, None, 1, None, None),
    (4, "orders", "customer_id", 0, 5, 100, None, 0, "customers", "customer_id"),
    (5, "orders", "updated_at", 0, 5, 100, 60, 0, None, None),
]
RULE_SCHEMA = ("rule_id bigint, table_name string, column_name string, is_nullable tinyint, "
               "expected_volume_min bigint, expected_volume_max bigint, freshness_sla_minutes int, "
               "is_primary_key tinyint, reference_table string, reference_column string")

EXPECTED = {
    ("customers", None, "volume"): (4, "3-10", "PASS", None),
    ("customers", None, "schema_drift"): (0, "NO_SCHEMA_DRIFT", "PASS", "NO_DRIFT"),
    ("customers", "customer_id", "null_pct"): (0, "NOT_NULL", "PASS", None),
    ("customers", "customer_id", "duplicate_count"): (0, "NO_DUPLICATES", "PASS", None),
    ("customers", "customer_id", "freshness_minutes"): (None, None, "SKIP", None),
    ("customers", "email", "null_pct"): (25, "NULL_ALLOWED", "PASS", None),
    ("customers", "email", "freshness_minutes"): (None, None, "SKIP", None),
    ("orders", None, "volume"): (5, "5-100", "PASS", None),
    ("orders", None, "schema_drift"): (0, "NO_SCHEMA_DRIFT", "PASS", "NO_DRIFT"),
    ("orders", "order_id", "null_pct"): (0, "NOT_NULL", "PASS", None),
    ("orders", "order_id", "duplicate_count"): (1, "NO_DUPLICATES", "FAIL", None),
    ("orders", "order_id", "freshness_minutes"): (None, None, "SKIP", None),
    ("orders", "customer_id", "null_pct"): (20, "NOT_NULL", "FAIL", None),
    ("orders", "customer_id", "orphan_records"): (1, "NO_ORPHANS", "FAIL", None),
    ("orders", "customer_id", "freshness_minutes"): (None, None, "SKIP", None),
    ("orders", "updated_at", "null_pct"): (0, "NOT_NULL", "PASS", None),
    ("orders", "updated_at", "freshness_minutes"): (15, "60", "PASS", None),
}


@pytest.fixture(scope="module")
def seed(spark):
    customers = spark.createDataFrame(
        CUSTOMERS, "customer_id int, customer_name string, email string, created_at timestamp_ntz, "
                   "DUMMY_COLUMN_SCHEMA_DRIFT tinyint")
    orders = spark.createDataFrame(
        ORDERS, "order_id int, customer_id int, order_amount float, updated_at timestamp_ntz")
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    baseline = spark.createDataFrame(
        [("customers", c) for c in customers.columns] + [("orders", c) for c in orders.columns],
        "table_name string, column_name string")
    return TableSet({"customers": customers, "orders": orders}, spark), rules, baseline


def _run(spark, seed, as_of=T, baseline=None):
    tables, rules, base = seed
    store = ResultStore(spark, new_work_dir(spark, "seed-store"))
    return suite.run_suite(tables, rules, baseline if baseline is not None else base, store,
                           as_of=as_of), store


def test_seed_results(spark, seed):
    outcome, _ = _run(spark, seed)
    rows = outcome.results.collect()
    assert len(rows) == 17
    got = {(r.table_name, r.column_name, r.metric_type):
           (r.metric_value, r.threshold_value, r.status, r.details) for r in rows}
    assert got == EXPECTED
    assert all(r.run_id == T and r.run_time == T for r in rows)


def test_seed_summary_and_alerts(spark, seed):
    outcome, _ = _run(spark, seed)
    s = outcome.summary.first()
    assert (s.defined_checks, s.total_checks, s.passed_checks, s.failed_checks) == (17, 13, 10, 3)
    assert s.dq_score == 76.92 and s.coverage == 76.47
    alerts = [(a.alert_id, a.severity, a.message) for a in outcome.alerts.orderBy("alert_id").collect()]
    assert alerts == [
        (1, "WARNING", "DQ check failed for orders.customer_id on null_pct"),
        (2, "WARNING", "DQ check failed for orders.customer_id on orphan_records"),
        (3, "WARNING", "DQ check failed for orders.order_id on duplicate_count"),
    ]


@pytest.mark.parametrize("minutes,passed,score", [(45, 10, 76.92), (46, 9, 69.23)])
def test_seed_freshness_boundary(spark, seed, minutes, passed, score):
    outcome, _ = _run(spark, seed, as_of=T + dt.timedelta(minutes=minutes))
    s = outcome.summary.first()
    assert (s.passed_checks, s.dq_score, s.coverage) == (passed, score, 76.47)


def test_seed_drift_against_old_baseline(spark, seed):
    tables, rules, baseline = seed
    old = baseline.where("column_name <> 'DUMMY_COLUMN_SCHEMA_DRIFT'")
    outcome, _ = _run(spark, seed, baseline=old)
    s = outcome.summary.first()
    assert (s.passed_checks, s.failed_checks, s.dq_score) == (9, 4, 69.23)
    messages = {a.message for a in outcome.alerts.collect()}
    assert ("DQ check failed for customers on schema_drift | missing:[], "
            "extra:['DUMMY_COLUMN_SCHEMA_DRIFT']") in messages


def test_rerun_replaces_and_clean_rerun_clears_alerts(spark, seed):
    tables, rules, baseline = seed
    outcome, store = _run(spark, seed)
    suite.run_suite(tables, rules, baseline, store, as_of=T)
    assert store.results.read().count() == 17
    assert store.alerts.read().count() == 3
    clean_rules = spark.createDataFrame([RULES[0], RULES[1]], RULE_SCHEMA)
    suite.run_suite(tables, clean_rules, baseline, store, as_of=T)
    assert store.alerts.read().count() == 0
    assert store.summaries.read().count() == 1


def test_strict_suite_on_seed(spark, seed):
    tables, rules, _ = seed
    store = ResultStore(spark, new_work_dir(spark, "seed-strict"))
    results, alerts = suite.run_strict_suite(
        tables, rules, store, as_of=T,
        volume_checks=[("customers", "customer_id"), ("orders", "order_id")],
        null_checks=[("customers", "email", "NULL_ALLOWED"), ("orders", "customer_id", "NOT_NULL")],
        freshness_checks=[("orders", "updated_at", "order_id")])
    got = {(r.table_name, r.column_name, r.metric_type): (r.metric_value, r.threshold_value, r.status)
           for r in results.collect()}
    assert got == {
        ("customers", None, "volume"): (4, "3-10", "PASS"),
        ("orders", None, "volume"): (5, "5-100", "PASS"),
        ("customers", "email", "null_pct"): (25, "NULL_ALLOWED", "FAIL"),
        ("orders", "customer_id", "null_pct"): (20, "NOT_NULL", "FAIL"),
        ("orders", "updated_at", "freshness_minutes"): (15, None, "FAIL"),
    }
    assert sorted(a.severity for a in alerts.collect()) == ["CRITICAL", "WARNING", "WARNING"]


def test_empty_results_summary_is_zero(spark):
    empty = spark.createDataFrame([], "run_id timestamp_ntz, status string")
    row = single_run_summary(empty, T).first()
    assert (row.total_checks, row.dq_score, row.coverage, row.defined_checks) == (0, 0.0, 0.0, 0)


def test_rules_collect_in_id_order(spark, seed):
    _, rules, _ = seed
    assert [r.rule_id for r in collect_rules(rules)] == [1, 2, 3, 4, 5]


def test_batched_run_equals_single_run(spark, seed):
    tables, rules, baseline = seed
    whole, _ = _run(spark, seed)
    store = ResultStore(spark, new_work_dir(spark, "seed-batched"))
    batched = suite.run_suite(tables, rules, baseline, store, as_of=T, tables_per_batch=1)
    assert sorted(map(str, batched.results.collect())) == sorted(map(str, whole.results.collect()))
    assert batched.summary.first().dq_score == 76.92


def test_alerting_twice_adds_nothing(spark, odd):
    from tablewatch.operators.alerts import alerts

    results = spark.read.parquet(f"{odd}/dq_results.parquet")
    store = ResultStore(spark, new_work_dir(spark, "alert-twice"))
    store.alerts.replace_runs(alerts(results))
    once = store.alerts.read().count()
    store.alerts.replace_runs(alerts(results))
    assert store.alerts.read().count() == once == results.where("status = 'FAIL' AND run_id IS NOT NULL").count()


def test_latest_day_holds_the_newest_run(spark, odd):
    from tablewatch.operators.alerts import alerts_tiered

    results = spark.read.parquet(f"{odd}/dq_results.parquet")
    store = ResultStore(spark, new_work_dir(spark, "latest-day"))
    store.results.append_runs(results)
    cols = ["run_id", "table_name", "column_name", "metric_type", "severity", "message"]
    latest = alerts_tiered(store.results.read_latest_day()).select(*cols).collect()
    full = alerts_tiered(results).select(*cols).collect()
    assert sorted(map(str, latest)) == sorted(map(str, full))
    days = store.results.read_latest_day().select("run_id").distinct().collect()
    assert len({r.run_id.date() for r in days}) == 1
