"""Runs for past days: each sees the data as it stood at the end of its day.

All runs come from one pass over the tables. Every row belongs to the first run that sees
it, so aggregates are made per day and then carried forward from run to run. A key is
a duplicate from the day of its second row on, and a child row is an orphan from its own
day until that of its parent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.expressions import to_datetime, ts_literal
from ..operators.alerts import alerts as make_alerts
from ..operators.checks import RulePlan
from ..operators.history import run_summaries
from ..operators.keys import common_key_type
from ..operators.rules import Rule
from ..sources.store import ResultStore
from ..sources.tables import TableSet, quote


class DailyPlan(RulePlan):
    """The checks of one run for each day from ``first`` to ``last``, whose run_id is the
    midnight that ends the day. ``times`` names the column that tells when a row of a
    table came; rows without a time, and tables that aren't named, were always there."""

    run_columns = ("run_id",)

    def __init__(self, tables: TableSet, rules: list[Rule], times: dict[str, str], first, last):
        super().__init__(tables, rules)
        day = dt.timedelta(days=1)
        start, end = (to_datetime(d).replace(hour=0, minute=0, second=0, microsecond=0) + day for d in (first, last))
        self.run_ids = [start + i * day for i in range((end - start).days + 1)]
        self.times = times

    def _each_run(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("run_id", F.explode(F.array(*map(ts_literal, self.run_ids))))

    def _one(self) -> DataFrame:
        return self._each_run(super()._one())

    def _now(self) -> str:
        return "run_id"

    def _seen(self, table: str) -> DataFrame:
        """The table's rows that some run sees, with the first such run."""
        rows, first = self.tables.table(table), ts_literal(self.run_ids[0])
        if table in self.times:
            next_midnight = F.date_trunc("day", F.col(quote(self.times[table]))).cast("timestamp_ntz") + F.expr(
                "INTERVAL 1 DAY")
            first = F.greatest(first, next_midnight)  # passes over NULL
        return rows.withColumn("run_id", first).where(F.col("run_id") <= ts_literal(self.run_ids[-1]))

    def _carried(self, rows: DataFrame, by: list[str], totals: dict[str, Column]) -> DataFrame:
        """``totals`` of the rows up to each run. There is a row for each run."""
        daily = rows.groupBy(*by, "run_id").agg(*[c.alias(n) for n, c in totals.items()])
        groups = daily.select(*by).distinct() if by else super()._one()
        order = Window.partitionBy(*by).orderBy("run_id").rowsBetween(Window.unboundedPreceding, 0)
        carry = lambda n: (F.max(n).over(order) if n.startswith("max_") else F.coalesce(F.sum(n).over(order), F.lit(0)))
        return self._each_run(groups).join(daily, [*by, "run_id"], "left").select(
            *by, "run_id", *[carry(n).alias(n) for n in totals])

    def profile(self, table: str) -> tuple[DataFrame, dict[str, str], dict[str, str]]:
        """As in a single run, with a row for each run."""
        if table not in self._profiles:
            null_cols, max_cols = self._needs.get(table, ([], []))
            nulls = {c: f"nulls_{i}" for i, c in enumerate(null_cols)}
            maxima = {c: f"max_{i}" for i, c in enumerate(max_cols)}
            totals = {"n": F.count("*")} | {a: F.count_if(F.col(quote(c)).isNull()) for c, a in nulls.items()}
            totals |= {a: F.max(F.col(quote(c)).cast("timestamp_ntz")) for c, a in maxima.items()}
            self._profiles[table] = (self._carried(self._seen(table), [], totals), nulls, maxima)
        return self._profiles[table]

    def _keys(self, table: str, column: str, dtype=None) -> DataFrame:
        """Rows (n) per key value (k) and first run that sees them."""
        key = F.col(quote(column))
        return self._seen(table).groupBy((key.cast(dtype) if dtype else key).alias("k"), "run_id").agg(
            F.count("*").alias("n"))

    def _duplicate_stats(self, columns: list[tuple[str, str]]) -> DataFrame:
        events = []
        for i, (table, column) in enumerate(columns):
            # At most one entry for each run.
            days = self._keys(table, column).groupBy("k").agg(F.sort_array(F.collect_list(F.struct("run_id", "n")))
                                                              .alias("days"))
            first, total = F.col("days")[0], F.aggregate("days", F.lit(0).cast("long"), lambda x, d: x + d["n"])
            event = lambda run, repeated, surplus: F.struct(
                run.alias("run_id"), F.lit(repeated).alias("repeated"), surplus.cast("long").alias("surplus"))
            second = F.when(first["n"] > 1, first["run_id"]).otherwise(F.get("days", F.lit(1))["run_id"])
            found = F.concat(F.transform("days", lambda d: event(d["run_id"], 0, d["n"])),
                             F.array(event(first["run_id"], 0, F.lit(-1)), event(second, 1, F.lit(0))))
            events.append(days.where(total > 1).select(F.lit(i).alias("sid"), F.inline(found)))
        return self._carried(_union(events).where("run_id IS NOT NULL"), ["sid"], {
            "duplicate_count": F.sum("repeated"), "surplus_rows": F.sum("surplus")})

    def _orphan_stats(self, pairs: list[tuple[str, str, str, str]]) -> DataFrame:
        events = []
        for i, (child, column, parent, key) in enumerate(pairs):
            dtype = common_key_type(self.tables.column_type(child, column), self.tables.column_type(parent, key))
            parents = self._keys(parent, key, dtype).groupBy(F.col("k").alias("p")).agg(F.min("run_id").alias("found"))
            keys = self._keys(child, column, dtype)
            lost = keys.join(parents, keys["k"] == parents["p"], "left").where("found IS NULL OR found > run_id")
            event = lambda run, n: F.struct(F.col(run).alias("run_id"), n.alias("orphans"))
            events.append(lost.select(
                F.lit(i).alias("sid"), F.col("k").isNull().alias("null_key"),
                F.inline(F.array(event("run_id", F.col("n")), event("found", -F.col("n"))))))
        return self._carried(_union(events).where("run_id IS NOT NULL"), ["sid"], {
            "orphan_records": F.sum("orphans"), "null_orphans": F.sum(F.when(F.col("null_key"), F.col("orphans")))})


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def backfill(tables: TableSet, rules: list[Rule], baseline: DataFrame, store: ResultStore, *,
             times: dict[str, str], first, last) -> DataFrame:
    """Store the results, alerts and summary of a run for every day from ``first`` to
    ``last``, in place of whatever these runs had stored, and return their results. Only
    rules of the tables in ``times`` (table to time column) are evaluated."""
    rules = [r for r in rules if tables.resolve(r.table_name) in times]
    plan = DailyPlan(tables, rules, times, first, last)
    results = plan.results(baseline).withColumn(
        "metric_value", F.when(F.col("status") != S.SKIP, F.col("metric_value")))
    for run in (store.summaries, store.alerts):
        # Runs are incomplete until their new summaries are there.
        run.replace_runs(tables.spark.createDataFrame([], run.schema), plan.run_ids)
    store.results.replace_runs(results.select(*S.RESULT_COLUMNS), plan.run_ids)
    own = F.col("run_id").isin([ts_literal(r) for r in plan.run_ids])
    stored = store.results.read().where(own)
    store.alerts.replace_runs(make_alerts(stored), plan.run_ids)
    store.summaries.replace_runs(run_summaries(stored), plan.run_ids)
    return stored
