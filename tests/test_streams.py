"""Streams stopped and resumed from their checkpoints: nothing is counted or
written twice, and late rows still reach their windows."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tablewatch.streaming import orders as O

SCHEMA = "order_id bigint, customer_id bigint, order_amount float, updated_at timestamp_ntz"
T0 = dt.datetime(2026, 10, 1, 0, 0, 0)


def _drop(spark, folder, i, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/batch{i:03d}")


def _stream(spark, folder):
    schema = spark.createDataFrame([], SCHEMA).schema
    return O.read_table_stream(spark, folder + "/*", "orders", schema, file_pattern="*.parquet")


def test_window_checks_resume_without_double_counting(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    src, sink, cp = root + "/src", root + "/sink", root + "/cp"
    _drop(spark, src, 0, [(1, 10, 5.0, T0 + dt.timedelta(minutes=5)),
                          (2, None, 6.0, T0 + dt.timedelta(minutes=50)),
                          (3, 11, 7.0, T0 + dt.timedelta(hours=2))])
    first = {r.window_start: r.rows for r in O.run_order_window_checks(_stream(spark, src), sink, cp).collect()}
    assert first == {T0: 2, T0 + dt.timedelta(hours=2): 1}
    # A late row for the first hour and a repeated row arrive after the restart.
    _drop(spark, src, 1, [(4, None, 8.0, T0 + dt.timedelta(minutes=10)),
                          (3, 11, 7.0, T0 + dt.timedelta(hours=2))])
    second = {r.window_start: (r.rows, r.null_customer_rows)
              for r in O.run_order_window_checks(_stream(spark, src), sink, cp).collect()}
    assert second == {T0: (3, 2), T0 + dt.timedelta(hours=2): (2, 0)}


def test_a_table_streams_from_a_file_or_a_folder_of_files(spark, tmp_path):
    from tablewatch.plans import streams

    rows = spark.createDataFrame([(i, None, 1.0, T0 + dt.timedelta(hours=i % 3)) for i in range(12)], SCHEMA)
    rules = "rule_id bigint, table_name string, column_name string, freshness_sla_minutes int"
    folders = [tmp_path / "file", tmp_path / "parts", tmp_path / "days"]
    rows.repartition(3).write.parquet(f"{folders[1]}/shop_orders.parquet")
    rows.withColumn("day", F.to_date("updated_at")).write.partitionBy("day").parquet(f"{folders[2]}/shop_orders.parquet")
    folders[0].mkdir()
    rows.toPandas().to_parquet(folders[0] / "shop_orders.parquet", coerce_timestamps="us")
    for folder in folders:
        spark.createDataFrame([(1, "shop_orders", "updated_at", 60)], rules).write.parquet(f"{folder}/table_metadata.parquet")
        assert sorted(r.rows for r in streams.order_windows(spark, str(folder)).collect()) == [4, 4, 4]
        assert streams.order_freshness(spark, str(folder)).first().rows == 12
        distinct = streams.distinct_orders(spark, str(folder))
        assert distinct.count() == 12
    assert {r.day for r in distinct.collect()} == {T0.date()}


def test_dedupe_resumes_without_writing_twice(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    src, sink, cp = root + "/src", root + "/sink", root + "/cp"
    nan = float("nan")
    _drop(spark, src, 0, [(1, 10, 5.0, T0), (1, 10, 5.0, T0), (2, None, nan, None)])
    assert O.run_dedupe(_stream(spark, src), sink, cp).count() == 2
    _drop(spark, src, 1, [(1, 10, 5.0, T0), (2, None, nan, None), (1, 10, 6.0, T0)])
    out = O.run_dedupe(_stream(spark, src), sink, cp)
    assert out.count() == 3
    assert out.where(F.col("order_id") == 1).count() == 2


def test_a_batch_written_again_adds_only_what_is_missing(spark, tmp_path):
    schema = "order_id long, order_amount double, updated_at timestamp_ntz"
    batch = spark.createDataFrame([(1, 0.0, T0), (1, -0.0, T0), (2, None, None), (3, 1.0, T0)], schema)
    write = O.append_new_rows(str(tmp_path / "sink"), "updated_at")
    write(batch.where("order_id < 3"), 0)  # as if stopped midway
    write(batch, 0)
    write(batch, 0)
    assert sorted(r[0] for r in spark.read.parquet(str(tmp_path / "sink")).collect()) == [1, 2, 3]


def test_alert_stream_resumes_without_repeats(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    src, sink, cp = root + "/src", root + "/sink", root + "/cp"
    schema = ("run_id timestamp_ntz, run_time timestamp_ntz, table_name string, column_name string, "
              "metric_type string, metric_value double, threshold_value string, status string, "
              "details string")
    rows = [(T0, T0, "t", "c", "null_pct", 5.0, "NOT_NULL", "FAIL", None),
            (T0, T0, "t", None, "volume", 1.0, "2-3", "FAIL", ""),
            (T0, T0, "t", "c", "duplicate_count", 0.0, "NO_DUPLICATES", "PASS", None)]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(src + "/b0")
    stream_schema = spark.createDataFrame([], schema).schema

    def stream():
        return O.read_table_stream(spark, src + "/*", "r", stream_schema, file_pattern="*.parquet")

    assert O.run_results_to_alerts(stream(), sink, cp).count() == 2
    spark.createDataFrame(rows[:1], schema).coalesce(1).write.parquet(src + "/b1")
    out = O.run_results_to_alerts(stream(), sink, cp)
    assert out.count() == 3
    assert {r.message for r in out.collect()} == {
        "DQ check failed for t.c on null_pct", "DQ check failed for t on volume"}
    assert {r.severity for r in out.collect()} == {"WARNING", "CRITICAL"}


def test_freshness_monitor(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    src = root + "/src"
    _drop(spark, src, 0, [(1, 10, 5.0, T0), (2, 10, 5.0, None)])
    out = O.run_freshness_monitor(_stream(spark, src), root + "/sink", root + "/cp", sla=60,
                                  as_of=T0 + dt.timedelta(minutes=61)).first()
    assert (out.rows, out.newest, out.age_minutes, out.sla, out.status) == (2, T0, 61, 60, "FAIL")


def test_late_rows_are_found_after_the_watermark(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    src = root + "/src"
    _drop(spark, src, 0, [(1, 10, 5.0, T0 + dt.timedelta(hours=5))])
    _drop(spark, src, 1, [(2, 10, 5.0, T0 + dt.timedelta(hours=4, minutes=30)),
                          (3, 10, 5.0, T0 + dt.timedelta(hours=3))])
    schema = spark.createDataFrame([], SCHEMA).schema
    stream = O.read_table_stream(spark, src + "/*", "orders", schema, file_pattern="*.parquet",
                                 max_files_per_trigger=1)
    late = O.run_late_rows(stream, root + "/sink", root + "/cp", delay_minutes=60)
    assert [r.order_id for r in late.collect()] == [3]


def test_late_rows_of_arrivals_in_several_files(spark, tmp_path):
    from tablewatch.plans import streams

    hours = [[5, 5, 4], [3, 7, 3], [6, 5, 2]]
    for i, arrived in enumerate(hours):
        rows = spark.createDataFrame([(h, 10, 5.0, T0 + dt.timedelta(hours=h)) for h in arrived], SCHEMA)
        rows.repartition(3).write.parquet(f"{tmp_path}/orders/part{i}")
        late = streams.late_orders(spark, f"{tmp_path}/orders/*", work_dir=str(tmp_path), files_per_batch=None)
    assert sorted((r.batch_id, r.order_id) for r in late.collect()) == [(1, 3), (1, 3), (2, 2), (2, 5)]


def test_bounded_dedupe_drops_repeats_within_the_delay(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    src = root + "/src"
    _drop(spark, src, 0, [(1, 10, 5.0, T0), (1, 10, 5.0, T0), (2, 10, 5.0, T0 + dt.timedelta(hours=1))])
    out = O.run_dedupe(_stream(spark, src), root + "/sink", root + "/cp",
                       forget_after=("updated_at", "2 days"))
    assert out.count() == 2


def test_suite_runs_once_per_micro_batch(spark):
    from tablewatch.session import new_work_dir
    from tablewatch.sources.store import ResultStore
    from tablewatch.sources.tables import TableSet

    root = tempfile.mkdtemp(prefix="stream-")
    src = root + "/src"
    _drop(spark, src, 0, [(1, 10, 5.0, T0), (2, 11, 6.0, T0)])
    _drop(spark, src, 1, [(3, None, 7.0, T0), (3, 99, 8.0, T0)])
    customers = spark.createDataFrame([(10,), (11,)], "customer_id bigint")
    rules = spark.createDataFrame(
        [(1, "orders", "order_id", 0, 1, 10, None, 1, None, None),
         (2, "orders", "customer_id", 0, 1, 10, None, 0, "customers", "customer_id"),
         (3, "customers", "customer_id", 0, 1, 10, None, 1, None, None)],
        "rule_id bigint, table_name string, column_name string, is_nullable tinyint, "
        "expected_volume_min bigint, expected_volume_max bigint, freshness_sla_minutes int, "
        "is_primary_key tinyint, reference_table string, reference_column string")
    baseline = spark.createDataFrame([("orders", c) for c in
                                      ("order_id", "customer_id", "order_amount", "updated_at")],
                                     "table_name string, column_name string")
    tables = TableSet({"orders": spark.createDataFrame([], SCHEMA), "customers": customers}, spark)
    store = ResultStore(spark, new_work_dir(spark, "per-batch"))
    schema = spark.createDataFrame([], SCHEMA).schema
    stream = O.read_table_stream(spark, src + "/*", "orders", schema, file_pattern="*.parquet",
                                 max_files_per_trigger=1)
    summaries = O.run_suite_per_batch(stream, "orders", tables, rules, baseline, store,
                                      first_run_id=T0, checkpoint=root + "/cp").collect()
    assert sorted(r.run_id for r in summaries) == [T0, T0 + dt.timedelta(seconds=1)]
    by_run = {r.run_id: r for r in summaries}
    assert by_run[T0].failed_checks == 0
    assert by_run[T0 + dt.timedelta(seconds=1)].failed_checks == 3
    tables_checked = {r.table_name for r in store.results.read().collect()}
    assert tables_checked == {"orders"}
