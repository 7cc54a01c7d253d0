"""The rule-driven checks against a brute-force replay: every rule's measure
is recomputed with its own DuckDB query over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pytest

from tablewatch.plans import jobs

MONITORED = ("shop_customers", "shop_orders", "customer", "orders", "lineitem", "events",
             "documents", "labels", "supplier", "part", "nation", "region", "conversations")
AS_OF = dt.datetime.fromisoformat(jobs.DEFAULT_AS_OF)


class Replay:
    def __init__(self, data_dir: str):
        self.con = duckdb.connect()
        for path in glob.glob(os.path.join(data_dir, "*.parquet")):
            name = os.path.basename(path)[:-8]
            self.con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
        self.rules = self.con.execute("SELECT * FROM table_metadata ORDER BY rule_id").fetchall()
        self.cols = {}
        for t in MONITORED:
            d = self.con.execute(f"DESCRIBE \"{t}\"").fetchall()
            self.cols[t] = {r[0]: r[1] for r in d}

    def table(self, name):
        if name is None:
            return None
        for t in MONITORED:
            if t == name.strip().lower():
                return t
        return None

    def column(self, table, name):
        if table is None or name is None:
            return None
        for c in self.cols[table]:
            if c.lower() == name.strip().lower():
                return c
        return None

    def one(self, sql):
        return self.con.execute(sql).fetchone()[0]


@pytest.fixture(scope="module")
def replay(odd):
    return Replay(odd)


def test_nulls(spark, odd, replay):
    got = {r.rule_id: (r.null_pct, r.status, r.details) for r in jobs.nulls(spark, odd).collect()}
    want = {}
    for rid, table, column, nullable, *_ in replay.rules:
        if not column:
            continue
        t = replay.table(table)
        c = replay.column(t, column)
        if c is None:
            want[rid] = (None, "SKIP", "MISSING_TABLE" if t is None else "MISSING_COLUMN")
            continue
        n = replay.one(f'SELECT count(*) FROM "{t}"')
        k = replay.one(f'SELECT count(*) FROM "{t}" WHERE "{c}" IS NULL')
        want[rid] = (None if n == 0 else 100.0 * k / n,
                     "FAIL" if nullable == 0 and k > 0 else "PASS", None)
    assert got.keys() == want.keys()
    for rid in want:
        g, w = got[rid], want[rid]
        assert g[1:] == w[1:], rid
        assert (g[0] is None and w[0] is None) or math.isclose(g[0], w[0]), rid


def test_duplicates(spark, odd, replay):
    got = {r.rule_id: (r.duplicate_count, r.surplus_rows, r.status)
           for r in jobs.duplicates(spark, odd).collect()}
    want = {}
    for rid, table, column, _n, _lo, _hi, _sla, pk, *_ in replay.rules:
        if pk != 1:
            continue
        t = replay.table(table)
        c = replay.column(t, column)
        if c is None:
            want[rid] = (None, None, "SKIP")
            continue
        dup = replay.one(f'SELECT count(*) FROM (SELECT "{c}" FROM "{t}" GROUP BY 1 HAVING count(*) > 1)')
        surplus = replay.one(f'SELECT count(*) - count(DISTINCT "{c}") - '
                             f'CASE WHEN count(*) FILTER (WHERE "{c}" IS NULL) > 0 THEN 1 ELSE 0 END '
                             f'FROM "{t}"')
        want[rid] = (dup, surplus, "PASS" if dup == 0 else "FAIL")
    assert got == want


def test_references(spark, odd, replay):
    got = {r.rule_id: (r.orphan_records, r.null_orphans, r.status)
           for r in jobs.references(spark, odd).collect()}
    want = {}
    for rid, table, column, *_rest in replay.rules:
        ref_table, ref_column = _rest[-2], _rest[-1]
        if not ref_table:
            continue
        t, pt = replay.table(table), replay.table(ref_table)
        c, pc = replay.column(t, column), replay.column(pt, ref_column)
        if c is None or pc is None:
            want[rid] = (None, None, "SKIP")
            continue
        orphans = replay.one(f'SELECT count(*) FROM "{t}" x WHERE x."{c}" IS NULL OR NOT EXISTS '
                             f'(SELECT 1 FROM "{pt}" p WHERE p."{pc}" = x."{c}")')
        nulls = replay.one(f'SELECT count(*) FROM "{t}" WHERE "{c}" IS NULL')
        want[rid] = (orphans, nulls, "PASS" if orphans == 0 else "FAIL")
    assert got == want


def test_volume_and_freshness(spark, odd, replay):
    vol = {r.table_name: (r.row_count, r.threshold_value, r.status) for r in jobs.volume(spark, odd).collect()}
    for name in {r[1] for r in replay.rules if r[1] is not None}:
        t = replay.table(name)
        with_min = [r for r in replay.rules if r[1] == name and r[4] is not None]
        chosen = min(with_min, key=lambda r: r[0]) if with_min else None
        n = None if t is None else replay.one(f'SELECT count(*) FROM "{t}"')
        if chosen is None or t is None:
            status = "SKIP"
        else:
            status = "PASS" if chosen[4] <= n <= chosen[5] else "FAIL"
        threshold = None if chosen is None else f"{chosen[4]}-{chosen[5]}"
        assert vol[name] == (n, threshold, status), name
    fresh = {r.rule_id: (r.age_minutes, r.status) for r in jobs.freshness(spark, odd).collect()}
    assert len(fresh) == len(replay.rules)
    for rid, table, column, _n, _lo, _hi, sla, *_ in replay.rules:
        t = replay.table(table)
        c = replay.column(t, column) if column else None
        if sla is None or c is None or not replay.cols[t][c].startswith("TIMESTAMP"):
            assert fresh[rid] == (None, "SKIP"), rid
            continue
        newest = replay.one(f'SELECT max("{c}") FROM "{t}"')
        if newest is None:
            assert fresh[rid] == (None, "SKIP"), rid
            continue
        age = int((AS_OF - newest).total_seconds() // 60) if AS_OF >= newest else -int(
            (newest - AS_OF).total_seconds() // 60)
        assert fresh[rid] == (age, "PASS" if age <= sla else "FAIL"), rid


def test_full_run_holds_every_defined_check(spark, odd):
    results = jobs.full_run(spark, odd)
    defined = jobs.defined_checks(spark, odd)
    assert results.count() == defined.count()
    by_metric = {r.metric_type: r["count"] for r in results.groupBy("metric_type").count().collect()}
    want = {r.metric_type: r["count"] for r in defined.groupBy("metric_type").count().collect()}
    assert by_metric == want
