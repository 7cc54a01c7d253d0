"""Laws the outputs obey: merging is idempotent, orphan rows match the
orphan count, quarantine splits every row exactly once, coverage adds up."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablewatch.operators.history import merge_runs, rule_coverage
from tablewatch.operators.rows import quarantine_reasons, split_quarantine
from tablewatch.plans import analysis, jobs


def test_merge_is_idempotent(spark, odd):
    results = spark.read.parquet(f"{odd}/dq_results.parquet")
    once = merge_runs(results)
    twice = merge_runs(once)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
    ids = {r.run_id for r in results.select("run_id").distinct().collect() if r.run_id is not None}
    assert {r.run_id for r in once.select("run_id").distinct().collect()} == ids


def test_orphan_rows_match_orphan_count(spark, odd):
    rows = analysis.orders_without_customer(spark, odd).count()
    counts = {(r.table_name, r.reference_table): r.orphan_records
              for r in jobs.references(spark, odd).collect() if r.details is None}
    assert counts[("shop_orders", "shop_customers")] == rows


def test_quarantine_splits_every_row_once(spark, odd):
    orders = spark.read.parquet(f"{odd}/shop_orders.parquet")
    customers = spark.read.parquet(f"{odd}/shop_customers.parquet")
    rules = jobs.rules_of(spark, odd)
    tagged = quarantine_reasons(rules, orders, "shop_orders", "order_id", "customer_id",
                                customers, "customer_id")
    clean, held = split_quarantine(tagged)
    assert clean.count() + held.count() == orders.count()
    assert held.where(F.size("reasons") == 0).count() == 0


def test_coverage_adds_up(spark, odd):
    cov = rule_coverage(spark.read.parquet(f"{odd}/dq_results.parquet"))
    assert cov.where(F.col("evaluated_checks") + F.col("skipped_checks") != F.col("defined_checks")).count() == 0
