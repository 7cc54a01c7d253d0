"""The result, alert and run-summary stores.

Every write goes to a folder of its own (``rows/write=<id>/run_date=<day>``), so writers
never touch each other's files and any number of runs can be stored at once. A small
record under ``commits`` then makes the write visible, whole or not at all, and names the
runs or earlier writes that it replaces. Readers leave out what is replaced: a rerun
takes the place of the run's old rows, and a run that alerts clean after alerting dirty
leaves no stale alerts. No write deletes files. The summary is written last: a run with
results but no summary did not finish.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas as S
from ..functions.expressions import to_datetime, ts_literal

RUN_DATE = "run_date"
WRITE = "write"
COMMIT = "run_id timestamp_ntz, replaced string"


class RunStore:
    """One store (results, alerts or summaries). Rows lie by write and by the day of
    their run ids, so that one run or day is read without the rest of the history.
    ``compact`` folds many small writes into one."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.columns = [f.name for f in schema.fields]

    def _commits(self, kind: str) -> tuple[DataFrame | None, set[str]]:
        """The records of one kind, and the ids of their writes, from the file listing."""
        folder = f"{self.path}/commits/{kind}"
        try:
            records = self.spark.read.schema(f"{COMMIT}, {WRITE} string").option(
                "basePath", folder).parquet(folder)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None, set()
        return records, {re.search(f"/{WRITE}=([^/]+)/", name)[1] for name in records.inputFiles()}

    def _live(self) -> tuple[set[str], DataFrame | None]:
        """Ids of the writes that count, and the records of runs they replace.

        Of the writes that took the place of the whole store, the newest counts. Others that
        it doesn't name were made at the same time; what only they replaced counts again."""
        wholes, folded = self._commits("replace_all")
        runs, replacing = self._commits("replace_runs")
        live = self._commits("add")[1] | replacing
        if wholes is not None:
            replaced = {name: [] for name in folded}
            for row in wholes.where("replaced is not null").select(WRITE, "replaced").distinct().collect():
                replaced[row[WRITE]].append(row["replaced"])
            newest = max(folded, key=lambda name: name.split("-")[1:])
            gone, found = set(), [newest]
            while found:
                earlier = set(replaced.get(found.pop(), ())) - gone
                gone |= earlier
                found += earlier
            live = (live | {newest}) - gone
        replacing &= live
        return live, runs.where(F.col(WRITE).isin(*replacing)) if replacing else None

    def _visible(self, live: set[str], runs: DataFrame | None) -> DataFrame:
        """The rows of the live writes that no later write replaced, with their day."""
        schema = T.StructType([*self.schema.fields, T.StructField(WRITE, T.StringType()),
                               T.StructField(RUN_DATE, T.DateType())])
        if not live:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", f"{self.path}/rows").parquet(
            *[f"{self.path}/rows/{WRITE}={name}" for name in sorted(live)])
        if runs is None:
            return rows
        last = runs.where("run_id is not null").groupBy("run_id").agg(F.max(WRITE).alias("_last"))
        return rows.join(last, "run_id", "left").where(F.col("_last").isNull() | (F.col(WRITE) >= F.col("_last")))

    def read(self) -> DataFrame:
        """All stored rows with the declared schema (empty if nothing is stored)."""
        return self._visible(*self._live()).select(*self.columns)

    def read_latest_day(self) -> DataFrame:
        """The rows of the newest day that has any. Days are found by their folders'
        names, so the newest run is read without scanning the whole history."""
        rows = self._visible(*self._live())
        days = {m[1] for m in (re.search(rf"/{RUN_DATE}=(\d[^/]*)/", name) for name in rows.inputFiles()) if m}
        for day in sorted(days, reverse=True):
            found = rows.where(F.col(RUN_DATE) == F.lit(day).cast("date")).select(*self.columns)
            if not found.isEmpty():
                return found
        return rows.select(*self.columns)

    def read_run(self, run_id) -> DataFrame:
        """The rows of one run; only its day's folders are read."""
        rid = ts_literal(run_id)
        return self._visible(*self._live()).where(
            (F.col(RUN_DATE) == F.to_date(rid)) & (F.col("run_id") == rid)).select(*self.columns)

    def _write(self, rows: DataFrame, kind: str, *, run_ids=(), own_runs: bool = False,
               writes: set[str] = frozenset()) -> None:
        """Store the rows, then the record that makes them visible. A write that replaces
        others takes the place of the oldest, so that whatever is stored meanwhile
        comes after it."""
        now = f"{time.time_ns():020d}"
        name = f"{min(writes)[:20] if writes else now}-{now}-{uuid.uuid4().hex}"
        folder = f"{self.path}/rows/{WRITE}={name}"
        rows = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
        # Days of any size: small ones make one file, large ones are split over tasks.
        (rows.withColumn(RUN_DATE, F.to_date("run_id")).hint("rebalance", F.col(RUN_DATE))
         .write.partitionBy(RUN_DATE).parquet(folder))
        record = self.spark.createDataFrame(
            [(None, None), *((to_datetime(r), None) for r in run_ids), *((None, w) for w in sorted(writes))], COMMIT)
        if own_runs:
            stored = self.spark.read.schema(self.schema).parquet(folder)
            record = record.union(stored.select("run_id", F.lit(None).cast("string")).distinct())
        record.coalesce(1).write.parquet(f"{self.path}/commits/{kind}/{WRITE}={name}")

    def append_runs(self, df: DataFrame) -> None:
        """Add rows of any runs, keeping what is stored."""
        self._write(df, "add")

    def replace_run(self, df: DataFrame, run_id) -> None:
        """Write a run's rows in place of whatever the run had stored, also when it now
        has none."""
        self._write(df.where(F.col("run_id") == ts_literal(run_id)), "replace_runs", run_ids=[run_id])

    def withdraw_run(self, run_id) -> None:
        """Leave the run without stored rows."""
        self.replace_run(self.spark.createDataFrame([], self.schema), run_id)

    def replace_runs(self, df: DataFrame, run_ids=None) -> None:
        """Replace the stored rows of every run in ``df`` (and of ``run_ids``)
        with the rows of ``df``."""
        self._write(df, "replace_runs", run_ids=run_ids or (), own_runs=True)

    def replace_all(self, df: DataFrame) -> None:
        """Make ``df`` the whole store. Runs that others store meanwhile stay."""
        self._write(df, "replace_all", writes=self._live()[0])

    def trim(self, oldest) -> None:
        """Keep only runs from ``oldest`` on, and rows without a run."""
        self._fold(F.col("run_id").isNull() | (F.col("run_id") >= ts_literal(oldest)))

    def compact(self) -> None:
        """Fold all writes into one, so that a long history stays quick to read."""
        self._fold(F.lit(True))

    def _fold(self, kept) -> None:
        live, runs = self._live()
        self._write(self._visible(live, runs).where(kept), "replace_all", writes=live)


class ResultStore:
    """The three stores of a monitoring namespace, under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.results = RunStore(spark, f"{self.root}/dq_results", S.RESULTS)
        self.alerts = RunStore(spark, f"{self.root}/dq_alerts", S.ALERTS)
        self.summaries = RunStore(spark, f"{self.root}/dq_run_summary", S.RUN_SUMMARY)
        self.quarantine_path = f"{self.root}/rule_quarantine"

    def incomplete_runs(self) -> DataFrame:
        """Run ids that have results but no summary."""
        results = self.results.read().where(F.col("run_id").isNotNull()).select("run_id").distinct()
        done = self.summaries.read().select("run_id").distinct()
        return results.join(done, "run_id", "left_anti")

    def is_complete(self, run_id) -> bool:
        return not self.summaries.read_run(run_id).isEmpty()
