"""The stores: concurrent writers, reruns, replacing and trimming the whole history."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tablewatch.sources.store import RunStore


def rows(spark, *pairs):
    return spark.createDataFrame(pairs, "run_id string, value string").selectExpr(
        "cast(run_id as timestamp_ntz) as run_id", "value")


@pytest.fixture
def store(spark, tmp_path):
    return RunStore(spark, str(tmp_path / "store"), rows(spark, ("2026-01-01", "")).schema)


def values(df):
    return sorted(r["value"] for r in df.collect())


RULES = ("rule_id long, table_name string, column_name string, is_nullable int, expected_volume_min long, "
         "expected_volume_max long, freshness_sla_minutes int, is_primary_key int, reference_table string, "
         "reference_column string")
DAY = "2026-03-01 0{}:00:00"


def test_concurrent_runs_of_one_day_all_survive(spark, store):
    assert store.read().count() == 0
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: store.replace_run(rows(spark, (DAY.format(i), str(i))), DAY.format(i)), range(4)))
    assert values(store.read()) == ["0", "1", "2", "3"]
    assert values(store.read_run(DAY.format(2))) == ["2"]


def test_reruns_replace_their_own_rows_only(spark, store):
    store.append_runs(rows(spark, (DAY.format(1), "a"), (DAY.format(2), "b"), (None, "none"), ("2026-03-02", "new")))
    store.replace_run(rows(spark, (DAY.format(1), "again")), DAY.format(1))
    store.append_runs(rows(spark, (DAY.format(1), "more")))
    assert values(store.read()) == ["again", "b", "more", "new", "none"]
    store.replace_runs(rows(spark, (DAY.format(2), "c")), ["2026-03-02"])
    assert values(store.read()) == ["again", "c", "more", "none"]
    # The newest day has no rows left, so the day before is the latest.
    assert values(store.read_latest_day()) == ["again", "c", "more"]


def test_replacing_and_trimming_keep_runs_stored_meanwhile(spark, store):
    store.append_runs(rows(spark, ("2026-01-01", "old"), (DAY.format(1), "a"), (DAY.format(2), "b")))
    store.replace_run(rows(spark, (DAY.format(2), "b2")), DAY.format(2))
    live = store._live()
    # A rerun and a new run that are stored while the history is being folded.
    store.replace_run(rows(spark, (DAY.format(1), "a2")), DAY.format(1))
    store.append_runs(rows(spark, (DAY.format(3), "c")))
    store._write(store._visible(*live), "replace_all", writes=live[0])
    assert values(store.read()) == ["a2", "b2", "c", "old"]
    store.trim("2026-02-01")
    assert values(store.read()) == ["a2", "b2", "c"]
    store.compact()
    assert len(store._live()[0]) == 1 and values(store.read()) == ["a2", "b2", "c"]
    store.replace_all(rows(spark, (DAY.format(4), "only")))
    assert values(store.read()) == ["only"]


def test_whole_store_writes_at_once_leave_every_row_once(spark, store):
    store.append_runs(rows(spark, (DAY.format(1), "a")))
    store.append_runs(rows(spark, (DAY.format(2), "b")))
    seen = store._live()
    store.append_runs(rows(spark, (DAY.format(3), "c")))
    store.compact()  # folds all three
    with_two = RunStore(spark, store.path, store.schema)
    with_two._live = lambda: seen  # began before the third write and ends after the first fold
    with_two.compact()
    assert values(store.read()) == ["a", "b", "c"]
    store.compact()
    assert values(store.read()) == ["a", "b", "c"]
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda v: store.replace_all(rows(spark, (DAY.format(1), v))), "xy"))
    assert len(values(store.read())) == 1


def test_a_rerun_stopped_midway_is_incomplete(spark, tmp_path):
    from tablewatch.plans import suite
    from tablewatch.sources.store import ResultStore
    from tablewatch.sources.tables import TableSet
    tables = TableSet({"t": spark.range(3)})
    rule = spark.createDataFrame([(1, "t", "id", 0, 1, 5, None, 1, None, None)], RULES)
    baseline = spark.createDataFrame([("t", "id")], "table_name string, column_name string")
    store, run = ResultStore(spark, str(tmp_path / "dq")), "2026-03-01 00:00:00"
    suite.run_suite(tables, rule, baseline, store, as_of=run)
    assert store.is_complete(run)

    def stop(*_):
        raise InterruptedError
    store.results.replace_run = stop
    with pytest.raises(InterruptedError):
        suite.run_suite(tables, rule, baseline, store, as_of=run)
    assert not store.is_complete(run)
