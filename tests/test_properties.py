"""Key statistics against plain Python on generated columns with NULLs,
repeats and hot keys."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewatch.operators import keys as K
from tablewatch.operators import rows as W

values = st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=6)), max_size=40)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(child=values, parent=values)
def test_key_statistics_match_python(spark, child, parent):
    cdf = spark.createDataFrame([(v, i) for i, v in enumerate(child)], "k bigint, id bigint")
    pdf = spark.createDataFrame([(v,) for v in parent], "k int")
    counts = Counter(child)
    dup = K.duplicate_stats(cdf, "k").first()
    assert dup.duplicate_count == sum(1 for n in counts.values() if n > 1)
    assert dup.surplus_rows == len(child) - len(counts)
    parents = {v for v in parent if v is not None}
    orphans = [v for v in child if v is None or v not in parents]
    stats = K.orphan_stats(cdf, "k", pdf, "k").first()
    assert (stats.orphan_records, stats.null_orphans) == (len(orphans), orphans.count(None))
    rows = W.orphan_rows(cdf, "k", pdf, "k", hot_rows=3)
    assert sorted(r.id for r in rows.collect()) == [i for i, v in enumerate(child)
                                                   if v is None or v not in parents]


@SETTINGS
@given(keys=values)
def test_repeated_key_rows_match_python(spark, keys):
    df = spark.createDataFrame([(v, i % 2) for i, v in enumerate(keys)], "order_id bigint, v int")
    got = sorted((r.order_id if r.order_id is not None else -1, r.v, r.occurrences, r.distinct_versions)
                 for r in W.duplicate_key_rows(df, "order_id", hot_rows=2).collect())
    counts = Counter(keys)
    versions = Counter(k for k, _ in {(k, i % 2) for i, k in enumerate(keys)})
    want = sorted((k if k is not None else -1, i % 2, counts[k], versions[k])
                  for i, k in enumerate(keys) if counts[k] > 1)
    assert got == want


@pytest.mark.parametrize("key", ["bigint", "string"])
def test_many_keys_are_shared_among_tasks_whatever_the_session_asks_for(spark, key):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    rows = session.range(600_000).select(F.xxhash64("id").cast(key).alias("key"))
    assert K.key_counts(rows, "key").rdd.getNumPartitions() > 1
    assert tuple(K.duplicate_stats(rows.union(rows.limit(5)), "key").first()) == (5, 5)


def test_a_first_run_keeps_the_partitions_that_a_session_asks_for(spark, tmp_path):
    from tablewatch.plans import operations

    for asked, used in (("3", "200"), ("700", "700")):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", asked)
        session.range(5).write.parquet(f"{tmp_path}/{asked}/numbers.parquet")
        assert operations.first_run(session, f"{tmp_path}/{asked}").where("status = 'FAIL'").count() == 0
        assert session.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum") == used
