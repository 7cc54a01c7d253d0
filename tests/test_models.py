"""Forecasts, anomaly scores and type drift against brute-force versions."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np

from tablewatch.operators.catalog import type_drift
from tablewatch.operators.models import anomaly_scores, volume_forecast

from .oracle import duck

SCHEMA = ("run_id timestamp_ntz, run_time timestamp_ntz, table_name string, column_name string, "
          "metric_type string, metric_value double, threshold_value string, status string, "
          "details string")


def test_volume_forecast_matches_least_squares(spark, odd):
    results = spark.read.parquet(f"{odd}/dq_results.parquet")
    got = {r.table_name: r for r in volume_forecast(results, history_days=28).collect()}
    _, rows = duck(odd, """SELECT table_name, CAST(run_id AS DATE) AS day, avg(metric_value)
                           FROM dq_results WHERE metric_type = 'volume' AND metric_value IS NOT NULL
                             AND run_id IS NOT NULL AND table_name IS NOT NULL
                           GROUP BY ALL ORDER BY table_name, day""")
    by_table = defaultdict(list)
    for table, day, vol in rows:
        by_table[table].append((day, vol))
    assert got.keys() == by_table.keys()
    epoch = dt.date(1970, 1, 1)
    for table, days in by_table.items():
        recent = days[-28:]
        x = np.array([(d - epoch).days for d, _ in recent], dtype=float)
        y = np.array([v for _, v in recent])
        nxt = (recent[-1][0] + dt.timedelta(days=1) - epoch).days
        if len(recent) >= 2:
            slope, intercept = np.polyfit(x, y, 1)
            want = slope * nxt + intercept
        else:
            want = y.mean()
        r = got[table]
        assert r.days == len(recent) and r.last_day == recent[-1][0]
        assert math.isclose(r.forecast, want, rel_tol=1e-6, abs_tol=1e-6), table
        assert r.lower <= r.forecast <= r.upper


def scores(spark, values):
    runs = [dt.datetime(2026, 11, 1) + dt.timedelta(hours=h) for h in range(len(values))]
    rows = [(run, run, "t", "c", "null_pct", v, None, "PASS", None) for run, v in zip(runs, values)]
    found = {r.run_id: r for r in anomaly_scores(spark.createDataFrame(rows, SCHEMA)).collect()}
    return [found[run] for run in runs]


def test_anomaly_scores_learn_from_earlier_runs(spark):
    values = [10.0, 11.0, 9.0, 10.0, 30.0, 10.5]
    got = scores(spark, values)
    assert got[0].score is None and got[1].score is None and got[0].rank_in_run is None
    for i in range(2, len(values)):
        before = np.array(values[:i])
        assert math.isclose(got[i].score, abs(values[i] - before.mean()) / before.std(ddof=1), rel_tol=1e-9)
        assert got[i].rank_in_run == 1


def test_anomaly_scores_of_constant_and_large_values(spark):
    assert scores(spark, [0.1] * 20)[-1].score < 1
    assert scores(spark, [5.0] * 20 + [6.0])[-1].score > 1000
    assert scores(spark, [3e9 + i % 3 for i in range(20)] + [3e9 + 50])[-1].score > 10


def test_forecast_flags_a_load_far_from_the_line(spark):
    def last(volumes):
        rows = [(dt.datetime(2026, 11, 1 + i), dt.datetime(2026, 11, 1 + i), "t", None, "volume", float(v), None,
                 "PASS", None) for i, v in enumerate(volumes)]
        return volume_forecast(spark.createDataFrame(rows, SCHEMA)).first().last_in_band
    assert last([100, 111, 119, 131, 140]) is True
    assert last([100, 111, 119, 131, 500]) is False
    assert last([7, 7, 7, 7]) is True
    assert last([1, 2]) is None


def test_type_drift(spark):
    live = spark.createDataFrame(
        [("orders", "id", 1, "bigint"), ("orders", "amount", 2, "double"), ("orders", "note", 3, "string")],
        "table_name string, column_name string, position int, data_type string")
    base = spark.createDataFrame(
        [("orders", "ID", "bigint"), ("orders", "amount", "float"), ("orders", "gone", "int"),
         ("other", "x", "int")],
        "table_name string, column_name string, data_type string")
    got = {(r.column_name, r.baseline_type, r.live_type, r.change) for r in type_drift(live, base).collect()}
    assert got == {("amount", "float", "double", "TYPE_CHANGED"), ("note", None, "string", "ADDED"),
                   ("gone", "int", None, "DROPPED")}
