"""One rule that can't run as written must not spoil or hide the others."""

from __future__ import annotations

import datetime as dt

import pytest

from tablewatch import schemas as S
from tablewatch.operators.rules import collect_rules
from tablewatch.operators.trends import metric_anomalies
from tablewatch.plans.suite import run_suite
from tablewatch.sources.store import ResultStore
from tablewatch.sources.tables import TableSet

AS_OF = "2027-01-01 00:00:00"


def rules_of(spark, *rows):
    """Rules from their named columns; the others are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in S.RULES.fields) for r in rows], S.RULES)


def test_batches_of_tables_give_the_results_of_one_batch(spark, tmp_path):
    tables = TableSet({"a": spark.range(3), "b": spark.range(4)})
    rules = rules_of(spark, dict(rule_id=1, table_name="a", column_name="id", is_primary_key=1),
                     dict(rule_id=2, table_name="b", column_name="id"), dict(rule_id=3, column_name="id"),
                     dict(rule_id=4, table_name="a", column_name="id", is_nullable=0))
    baseline = spark.createDataFrame([("a", "id"), ("b", "id")], S.BASELINE)

    def results(size):
        out = run_suite(tables, rules, baseline, ResultStore(spark, str(tmp_path / str(size))), as_of=AS_OF,
                        tables_per_batch=size)
        return sorted(map(str, out.results.collect()))
    whole = results(200)
    assert results(1) == whole and any("MISSING_TABLE" in row for row in whole)


def test_constant_values_are_no_anomaly(spark):
    runs = [dt.datetime(2026, 11, 1) + dt.timedelta(hours=h) for h in range(15)]
    rows = [(run, run, "t", "c", "null_pct", 0.2 if i == 14 else 0.1, None, "PASS", None)
            for i, run in enumerate(runs)]
    found = metric_anomalies(spark.createDataFrame(rows, S.RESULTS)).collect()
    assert [(r.run_id, r.mean_prev, r.stddev_prev, r.z) for r in found] == [(runs[14], 0.1, 0.0, None)]
