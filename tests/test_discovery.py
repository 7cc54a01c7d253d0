"""Rule validation, unmonitored columns, foreign-key discovery and stopped
runs against brute-force replays over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import os

import duckdb
import pytest

from tablewatch import schemas as S
from tablewatch.operators.history import incomplete_runs
from tablewatch.plans import analysis, jobs

INTEGRAL = ("TINYINT", "SMALLINT", "INTEGER", "BIGINT")

MONITORED = ("shop_customers", "shop_orders", "customer", "orders", "lineitem", "events",
             "documents", "labels", "supplier", "part", "nation", "region", "conversations")


@pytest.fixture(scope="module")
def con(odd):
    c = duckdb.connect()
    for path in glob.glob(os.path.join(odd, "*.parquet")):
        c.execute(f"CREATE VIEW \"{os.path.basename(path)[:-8]}\" AS SELECT * FROM read_parquet('{path}')")
    return c


def _columns(con, table):
    return [(r[0], r[1]) for r in con.execute(f'DESCRIBE "{table}"').fetchall()]


def test_discover_references(spark, odd, con):
    tables = analysis.REFERENCE_TABLES
    ints = [(t, c) for t in tables for c, ty in _columns(con, t) if ty in INTEGRAL]
    parents = [(t, c) for t, c in ints if con.execute(
        f'SELECT count(*) = count("{c}") AND count("{c}") = count(DISTINCT "{c}") FROM "{t}"').fetchone()[0]]
    want = {}
    for ct, cc in ints:
        for pt, pc in parents:
            if (ct, cc) == (pt, pc):
                continue
            rows, matched = con.execute(
                f'SELECT count("{cc}"), count(*) FILTER (WHERE "{cc}" IN (SELECT "{pc}" FROM "{pt}")) '
                f'FROM "{ct}"').fetchone()
            if matched:
                want[(ct, cc, pt, pc)] = (rows, matched)
    got = {(r.child_table, r.child_column, r.parent_table, r.parent_column): (r.child_rows, r.matched)
           for r in analysis.candidate_references(spark, odd).collect()}
    assert got == want


def test_rule_validation(spark, odd, con):
    live = {t: [c for c, _ in _columns(con, t)] for t in MONITORED}

    def table(name):
        return next((t for t in live if name is not None and t == name.strip().lower()), None)

    def column(t, name):
        return next((c for c in live.get(t, []) if name is not None and c.lower() == name.strip().lower()),
                    None)

    rules = con.execute("SELECT * FROM table_metadata ORDER BY rule_id").fetchall()
    want = set()
    seen = {}
    for r in rules:
        rid, tn, cn, nullable, lo, hi, sla, pk, rt, rc = r
        t = table(tn)
        c = column(t, cn)
        if t is None:
            want.add((rid, "MISSING_TABLE"))
        elif cn and c is None:
            want.add((rid, "MISSING_COLUMN"))
        if lo is not None and hi is None:
            want.add((rid, "NO_MAX"))
        if lo is not None and hi is not None and lo > hi:
            want.add((rid, "MIN_ABOVE_MAX"))
        if rt and (table(rt) is None or column(table(rt), rc) is None):
            want.add((rid, "MISSING_REFERENCE"))
        if r[1:] in seen:
            want.add((rid, "REPEATED"))
        seen.setdefault(r[1:], rid)
        if (t is not None and tn != t) or (c is not None and cn != c):
            want.add((rid, "NAME_NOT_CANONICAL"))
        if sla is not None and sla < 0:
            want.add((rid, "NEGATIVE_SLA"))
        if nullable not in (None, 0, 1) or pk not in (None, 0, 1):
            want.add((rid, "BAD_FLAG"))
    got = {(r.rule_id, r.reason) for r in jobs.rule_problems(spark, odd).collect()}
    assert got == want


def test_unmonitored_columns(spark, odd, con):
    rules = con.execute("SELECT table_name, column_name FROM table_metadata").fetchall()
    named_tables = {t.strip().lower() for t, _ in rules if t is not None}
    named = {(t.strip().lower(), c.strip().lower()) for t, c in rules if t is not None and c is not None}
    want = {(t, c) for t in MONITORED if t in named_tables for c, _ in _columns(con, t)
            if (t, c.lower()) not in named}
    got = {(r.table_name, r.column_name) for r in jobs.unmonitored(spark, odd).collect()}
    assert got == want


def test_incomplete_runs(spark):
    t = [dt.datetime(2026, 11, 1, h) for h in range(4)]
    rows = []
    for i, run in enumerate(t):
        checks = [("a", "null_pct"), ("b", "null_pct"), (None, "volume")]
        if i == 2:
            checks = checks[:1]
        rows += [(run, run, "t1", c, m, None, None, "PASS", None) for c, m in checks]
    schema = ("run_id timestamp_ntz, run_time timestamp_ntz, table_name string, column_name string, "
              "metric_type string, metric_value double, threshold_value string, status string, "
              "details string")
    got = [(r.run_id, r.written_checks, r.missing_checks, r.missing)
           for r in incomplete_runs(spark.createDataFrame(rows, schema)).collect()]
    assert got == [(t[2], 1, 2, [":volume", "b:null_pct"])]


def test_repeated_stops_and_unreached_tables(spark):
    both, one = [("t1", "a"), ("t1", "b"), ("t2", "a")], [("t1", "a")]
    plan = [both + [("t2", "old")], both, one, one, both, [("other", "a")], both, both, one]
    rows = [(dt.datetime(2026, 11, 1, i), table, column, "null_pct") for i, checks in enumerate(plan)
            for table, column in checks]
    results = spark.createDataFrame(rows, "run_id timestamp_ntz, table_name string, column_name string, "
                                          "metric_type string")
    got = {(r.run_id.hour, r.table_name): (r.written_checks, r.missing)
           for r in incomplete_runs(results).collect()}
    # The check "old" stays away for eight runs: it was removed.
    assert got == {(i, t): (n, [missing]) for i in (2, 3, 8)
                   for t, n, missing in [("t1", 1, "b:null_pct"), ("t2", 0, "a:null_pct")]}


def test_type_drift_covers_tables_without_rules(spark, tmp_path):
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(
        f"{tmp_path}/{name}.parquet")
    write("vectors", [(1, [0.5])], "id long, embedding array<float>")
    write("table_metadata", [], S.RULES)
    write("typed_schema_baseline", [("Vectors ", "id", "bigint", 1), ("Vectors ", "embedding", "array<double>", 1),
                                    ("gone", "id", "bigint", 1)],
          "table_name string, column_name string, data_type string, captured_at int")
    got = [tuple(r) for r in analysis.column_types_drift(spark, str(tmp_path)).collect()]
    assert got == [("vectors", "embedding", "array<double>", "array<float>", "TYPE_CHANGED")]


def test_parents_without_rules_are_loaded(spark, tmp_path):
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(
        f"{tmp_path}/{name}.parquet")
    write("parent", [(1,), (2,)], "id long")
    write("child", [(1,), (2,), (3,)], "parent_id long")
    write("table_metadata", [(1, "child", "parent_id", 1, None, None, None, 0, "Parent ", "id")], S.RULES)
    orphans = jobs.references(spark, str(tmp_path)).collect()
    assert [(r.orphan_records, r.status) for r in orphans] == [(1, "FAIL")]
    assert jobs.rule_problems(spark, str(tmp_path)).count() == 0
