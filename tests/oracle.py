"""Compare a Spark DataFrame with the rows a DuckDB query returns over the
same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    if v is not None and type(v).__name__ == "Decimal":
        return float(v)
    return v


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def compare(df, data_dir: str, sql: str, *, ordered: bool = False, ignore: tuple[str, ...] = ()):
    """Assert the DataFrame holds the same rows as the SQL (as a multiset, or
    in order), comparing the SQL's columns except ``ignore``."""
    cols, rows = duck(data_dir, sql)
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    names = [cols[i] for i in keep]
    expected = [tuple(_norm(r[i]) for i in keep) for r in rows]
    got = spark_rows(df, names)
    if ordered:
        assert got == expected
        return
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    got_sorted, exp_sorted = sorted(got, key=_sort_key), sorted(expected, key=_sort_key)
    bad = [(g, e) for g, e in zip(got_sorted, exp_sorted) if not _same_row(g, e)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v)) if isinstance(v, float) else (1, str(v))
                 for v in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(
            a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _same_row(g, e) -> bool:
    return all(_same(a, b) for a, b in zip(g, e))
