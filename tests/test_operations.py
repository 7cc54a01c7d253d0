"""Jobs that write: backfilled runs against runs over filtered tables, published copies,
first runs, runs at the same moment, and reconciliation."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewatch.operators import catalog
from tablewatch.operators.reconcile import reconcile
from tablewatch.operators.rules import collect_rules
from tablewatch.plans import jobs, operations, suite
from tablewatch.sources.public import PublicTables
from tablewatch.sources.store import ResultStore
from tablewatch.sources.tables import TableSet

RESULTS = ["run_id", "run_time", "table_name", "column_name", "metric_type", "metric_value", "threshold_value",
           "status", "details"]


def counted(df, columns=RESULTS):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_backfilled_runs_equal_runs_over_filtered_tables(spark, odd, tmp_path):
    path = str(tmp_path / "dq")
    store = ResultStore(spark, path)
    store.results.append_runs(jobs.results_of(spark, odd))
    before = store.results.read().count()
    got = counted(operations.backfill_shop(spark, odd, "2026-11-27", "2026-12-02", store=path))
    rules = [r for r in collect_rules(jobs.rules_of(spark, odd))
             if (r.table_name or "").strip().lower() in operations.SHOP_TIMES]
    baseline = spark.read.parquet(f"{odd}/table_schema_baseline.parquet")
    expected = Counter()
    for day in (dt.datetime(2026, 11, 28), dt.datetime(2026, 12, 3)):
        seen = TableSet({name: spark.read.parquet(f"{odd}/{name}.parquet").where(
            F.col(time).isNull() | (F.col(time) < F.lit(str(day)).cast("timestamp_ntz")))
            for name, time in operations.SHOP_TIMES.items()})
        run = suite.evaluate(seen, rules, baseline, as_of=day)
        expected += counted(run.withColumn("metric_value", F.when(F.col("status") != "SKIP", F.col("metric_value"))))
    days = {row[0] for row in expected}
    assert Counter({row: n for row, n in got.items() if row[0] in days}) == expected
    assert len({row[0] for row in got}) == 6
    assert store.summaries.read().count() == 6
    assert store.alerts.read().count() == sum(n for row, n in got.items() if row[7] == "FAIL")

    # Repeating a part replaces its own runs and leaves all others.
    again = counted(operations.backfill_shop(spark, odd, "2026-12-01", "2026-12-02", store=path))
    assert again == Counter({row: n for row, n in got.items() if row[0] > dt.datetime(2026, 12, 1)})
    assert store.results.read().count() == before + sum(got.values())


@pytest.fixture
def shop(spark, tmp_path):
    """A folder with two tables, one of which is stale, and their rules."""
    folder = str(tmp_path / "shop")
    spark.sql("SELECT id, TIMESTAMP_NTZ'2026-12-30 23:30:00' AS at FROM range(5) UNION ALL SELECT 1, NULL").write.parquet(
        f"{folder}/fresh.parquet")
    spark.sql("SELECT id, TIMESTAMP_NTZ'2026-01-01 00:00:00' AS at FROM range(7)").write.parquet(f"{folder}/stale.parquet")
    rules = [(1, " Fresh", "id", 0, 1, 100, None, 1, None, None), (2, "fresh", "at", 0, 1, 100, 60, 0, None, None),
             (3, "stale", "at", 0, 1, 100, 60, 0, None, None), (4, "gone", "at", 0, 1, 100, 60, 0, None, None)]
    spark.createDataFrame(rules, jobs.S.RULES).write.parquet(f"{folder}/table_metadata.parquet")
    spark.createDataFrame([("fresh", "id"), ("stale", "id")], jobs.S.BASELINE).write.parquet(
        f"{folder}/table_schema_baseline.parquet")
    return folder


def test_only_passed_tables_are_published(spark, shop, tmp_path):
    public = str(tmp_path / "public")
    found = operations.publish_passed(spark, shop, public=public)
    # Warnings (repeated key, NULL, drift under two spellings) hold nothing back.
    assert {tuple(r) for r in found.collect()} == {("fresh", 0, 4, True, 6), ("stale", 1, 1, False, None)}
    copies = PublicTables(spark, public)
    assert counted(copies.read("fresh"), ["id", "at"]) == counted(spark.read.parquet(f"{shop}/fresh.parquet"), ["id", "at"])

    copies.publish("stale", copies.write("stale", spark.range(3)))
    later = operations.publish_passed(spark, shop, as_of="2027-02-01 00:00:00", public=public)
    assert {tuple(r) for r in later.collect()} == {("fresh", 1, 4, False, 6), ("stale", 1, 1, False, 3)}
    earlier = operations.publish_passed(spark, shop, as_of="2026-01-01 00:30:00", public=public)
    assert {(r["table_name"], r["published"], r["public_rows"]) for r in earlier.collect()} == {
        ("fresh", True, 6), ("stale", True, 7)}


def test_first_run_writes_rules_and_baseline(spark, shop, tmp_path):
    store = str(tmp_path / "dq")
    found = operations.first_run(spark, shop, ["fresh", "stale"], store=store).collect()
    status = {(r["table_name"], r["column_name"], r["metric_type"]): r["status"] for r in found}
    assert len(found) == len(status) == 14
    assert {s for (_, _, metric), s in status.items() if metric == "schema_drift"} == {"PASS"}
    assert status["fresh", "id", "duplicate_count"] == "FAIL" and status["fresh", "at", "freshness_minutes"] == "PASS"
    assert status["stale", "at", "freshness_minutes"] == "FAIL" and status["stale", "id", "freshness_minutes"] == "SKIP"
    assert spark.read.parquet(f"{store}/table_metadata").count() == 4


def test_runs_at_the_same_moment_keep_apart(spark, shop, tmp_path):
    store = ResultStore(spark, str(tmp_path / "dq"))
    tables = jobs.monitored_tables(spark, shop)
    sets = {dt.datetime(2026, 12, 31, 0, 0, 0, i): [rule] for i, rule in enumerate(collect_rules(jobs.rules_of(spark, shop)))}
    baseline = spark.read.parquet(f"{shop}/table_schema_baseline.parquet")
    operations.run_together(tables, sets, baseline, store, as_of="2026-12-31 00:00:00")
    assert {r["run_id"]: r["defined_checks"] for r in store.summaries.read().collect()} == dict(zip(sets, (5, 4, 4, 4)))
    assert store.results.read().count() == 17


def test_reconcile_pairs_equal_rows(spark):
    schema = "order_id long, amount float, note string"
    nan = float("nan")
    source = [(1, 1.0, "a"), (1, 1.0, "a"), (1, 1.0, "a"), (2, nan, None), (None, 3.0, "x"), (4, 0.0, "z"), (5, 1.0, "")]
    copy = [(1, 1.0, "a"), (2, nan, None), (2, nan, None), (None, 3.5, "x"), (4, -0.0, "z"), (5, 1.0, None)]
    source, copy = spark.createDataFrame(source, schema), spark.createDataFrame(copy, schema).select("note", "order_id", "amount")
    rows = lambda a, b: {tuple(r) for r in reconcile(a, b, "order_id").collect()}
    assert rows(source, copy) == {(1, 2, 0), (2, 0, 1), (None, 1, 1), (5, 1, 1)}
    assert rows(copy, source) == {(1, 0, 2), (2, 1, 0), (None, 1, 1), (5, 1, 1)}
    assert rows(source, source) == set()


def test_typed_drift_takes_the_newest_capture(spark):
    live = spark.createDataFrame([("t", "a", "int"), ("t", "B", "int"), ("u", "x", "int")],
                                 "table_name string, column_name string, data_type string")
    captures = spark.createDataFrame(
        [("t", "old", "int", 1), ("t", "a", "bigint", 2), ("t", "a", "int", 2), ("t", "a", "int", 2), ("t", "b", "int", 2),
         ("gone", "x", "int", 1)], "table_name string, column_name string, data_type string, captured_at long")
    assert {tuple(r) for r in catalog.typed_drift(live, captures).collect()} == {
        ("t", "a", "TYPE_CHANGED", "bigint", "int"), ("t", "b", "MISSING", "int", None), ("t", "B", "EXTRA", None, "int"),
        ("gone", "x", "MISSING", "int", None)}
