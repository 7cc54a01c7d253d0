"""Approximate profiles against exact counts, and sampled rows against the
full set they are drawn from."""

from __future__ import annotations

from collections import Counter

from tablewatch.plans import analysis

from .oracle import duck, spark_rows


def _within(estimate, exact):
    if exact <= 1000:
        return estimate == exact
    return abs(estimate - exact) <= 0.05 * exact


def test_approx_column_profile(spark, sf01):
    approx = {(r.table_name, r.column_name): r for r in analysis.shop_profile_approx(spark, sf01).collect()}
    exact = {(r.table_name, r.column_name): r for r in analysis.shop_profile(spark, sf01).collect()}
    assert approx.keys() == exact.keys()
    for key, e in exact.items():
        a = approx[key]
        assert (a.rows, a.nulls) == (e.rows, e.nulls), key
        assert _within(a.approx_distinct, e.distinct_values), key


def test_approx_daily_distinct_customers(spark, sf01):
    got = {r.day: (r.rows, r.approx_customers) for r in analysis.daily_customers(spark, sf01).collect()}
    _, rows = duck(sf01, """SELECT CAST(updated_at AS DATE), count(*), count(DISTINCT customer_id)
                            FROM shop_orders WHERE updated_at IS NOT NULL GROUP BY 1""")
    assert len(got) == len(rows)
    for day, n, distinct in rows:
        assert got[day][0] == n
        assert _within(got[day][1], distinct), day


def test_amount_quantiles_within_rank_error(spark, sf01):
    _, vals = duck(sf01, """SELECT order_amount FROM shop_orders
                            WHERE order_amount IS NOT NULL AND NOT isnan(order_amount)
                            ORDER BY order_amount""")
    values = [v[0] for v in vals]
    n = len(values)
    for r in analysis.amount_quantiles(spark, sf01).collect():
        assert r.n == n
        lo = next(i for i, v in enumerate(values) if v >= r.value) + 1
        hi = max(i for i, v in enumerate(values) if v <= r.value) + 1
        target = r.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, r.q


def test_metric_percentiles_within_rank_error(spark, odd):
    got = {r.table_name: r for r in analysis.freshness_percentiles(spark, odd).collect()}
    _, rows = duck(odd, """SELECT table_name, list_sort(list(metric_value)) FROM dq_results
                           WHERE metric_type = 'freshness_minutes' AND metric_value IS NOT NULL
                           GROUP BY table_name""")
    assert got.keys() == {r[0] for r in rows}
    for table, values in rows:
        n = len(values)
        slack = 1 if n < 100 else 0.01 * n
        for q, v in ((0.5, got[table].p50), (0.95, got[table].p95)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(q * n - k) for k in ranks) <= slack, (table, q)


def test_sample_failed_rows_are_orphans(spark, sf01):
    sample = analysis.orphan_examples(spark, sf01, k=100)
    orphans = analysis.orders_without_customer(spark, sf01).drop("reason")
    cols = sample.columns
    drawn = Counter(spark_rows(sample, cols))
    pool = Counter(spark_rows(orphans, cols))
    assert sum(drawn.values()) == min(100, sum(pool.values()))
    assert not drawn - pool
