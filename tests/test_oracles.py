"""Each job against its reference SQL, on the sf0.01 tables and on the small
tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from tablewatch.operators import alerts as A
from tablewatch.operators import trends as T
from tablewatch.plans import jobs

from .oracle import compare

IGNORED = {"alerts": ("alert_time",)}


def test_alerts_match_reference_sql(spark, odd):
    compare(jobs.failure_alerts(spark, odd), odd, A.ALERTS_SQL, ignore=("alert_time",))


def test_tiered_alerts_match_reference_sql(spark, odd):
    compare(jobs.tiered_alerts(spark, odd), odd, A.ALERTS_TIERED_SQL, ignore=("alert_time",))


def test_result_history_order(spark, odd):
    df = jobs.audit_trail(spark, odd)
    keys = [(r.run_id, r.metric_type, r.table_name) for r in df.select(
        "run_id", "metric_type", "table_name").collect()]
    from tablewatch.operators.history import RESULT_HISTORY_SQL
    from .oracle import duck
    _, rows = duck(odd, RESULT_HISTORY_SQL)
    assert keys == [(r[0], r[4], r[2]) for r in rows]
