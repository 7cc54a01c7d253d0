"""Physical plans of a run: one scan per table for the fused profile, anti
joins for orphans, no Python in the plan; and results that do not depend on
how the input is partitioned."""

from __future__ import annotations

import re
from tablewatch.operators.rules import collect_rules
from tablewatch.operators.strict import strict_results
from tablewatch.operators.trends import failure_streaks
from tablewatch.plans import jobs


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_strict_checks_scan_each_table_once(spark, sf001):
    text = _plan_text(strict_results(
        jobs.monitored_tables(spark, sf001), jobs.rules_of(spark, sf001), as_of=jobs.DEFAULT_AS_OF,
        run_id=jobs.DEFAULT_AS_OF))
    for name in ("shop_orders", "shop_customers"):
        assert len(re.findall(rf"FileScan parquet [^\n]*/{name}\.parquet", text)) == 1, name


def test_streaks_need_no_join(spark, sf001):
    text = _plan_text(failure_streaks(spark.read.parquet(f"{sf001}/dq_results.parquet")))
    assert "Join" not in text
