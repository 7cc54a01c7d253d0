"""The command line runs a job by name and writes its result."""

from __future__ import annotations

from tablewatch.__main__ import available, main
from tablewatch.sources.store import ResultStore


def test_jobs_are_listed():
    names = available()
    assert {"full_run", "run_scores", "order_windows", "quarantine"} <= set(names)


def test_runs_a_job_and_writes_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "scores")
    assert main(["run_scores", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["run_id", "run_time", "total_checks", "passed_checks",
                                               "failed_checks", "dq_score"]


def test_passes_as_of(spark, sf001, tmp_path):
    out = str(tmp_path / "fresh")
    assert main(["freshness", sf001, "--as-of", "2030-01-01 00:00:00", "--output", out]) == 0
    ages = [r.age_minutes for r in spark.read.parquet(out).collect() if r.age_minutes is not None]
    assert ages and min(ages) > 1_000_000


def test_a_history_builds_up_over_any_tables(spark, tmp_path):
    folder, store = tmp_path / "tables", str(tmp_path / "quality")
    spark.range(5).withColumnRenamed("id", "visit").write.parquet(str(folder / "visits.parquet"))
    spark.range(3).withColumnRenamed("id", "place").write.parquet(str(folder / "places.parquet"))
    spark.createDataFrame([(1, "visits", "visit", 0, 1, 9), (2, "places", "place", 0, 1, 9)],
                          "rule_id long, table_name string, column_name string, is_nullable int, "
                          "expected_volume_min long, expected_volume_max long").write.parquet(
        str(folder / "table_metadata.parquet"))
    spark.createDataFrame([("visits", "visit"), ("places", "place")], "table_name string, column_name string"
                          ).write.parquet(str(folder / "table_schema_baseline.parquet"))
    for _ in range(2):
        assert main(["full_run", str(folder), "--store", store, "--show", "0"]) == 0
    runs = ResultStore(spark, store).summaries.read().collect()
    assert len({r.run_id for r in runs}) == 2 and {r.dq_score for r in runs} == {100.0}
