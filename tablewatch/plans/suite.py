"""Whole runs: evaluate a rule set, store its results, alerts and summary.

A run is materialized once. Results are written to the run's own folder of
the result store and read back, so alerts and the summary derive from the
same stored rows instead of rescanning the monitored tables; the summary is
written last and marks the run complete.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ..functions.expressions import to_datetime, utc_now
from ..operators.alerts import alerts as make_alerts
from ..operators.alerts import alerts_tiered
from ..operators.checks import RulePlan
from ..operators.history import single_run_summary
from ..operators.rules import Rule, check_bounds, check_stored_bounds, rule_batches
from ..operators.strict import strict_results
from ..sources.store import ResultStore
from ..sources.tables import TableSet


@dataclass
class RunOutcome:
    run_id: dt.datetime
    results: DataFrame
    alerts: DataFrame
    summary: DataFrame


def _stamp(as_of, run_id):
    as_of = to_datetime(as_of) if as_of is not None else utc_now()
    run_id = to_datetime(run_id) if run_id is not None else as_of
    return as_of, run_id


def evaluate(tables: TableSet, rules: list[Rule], baseline: DataFrame, *, as_of, run_id=None,
             run_time=None) -> DataFrame:
    """The results of one run as a lazy DataFrame (results schema plus
    ``seq``, the run order of each check)."""
    as_of, run_id = _stamp(as_of, run_id)
    check_bounds(rules)
    plan = RulePlan(tables, rules, as_of=as_of)
    return plan.results(baseline, run_id, run_time if run_time is not None else run_id)


# Rule sets naming more tables than this are evaluated and written in batches
# of tables, so no single plan grows with the size of the rule set.
TABLES_PER_BATCH = 200


def run_suite(tables: TableSet, rules: DataFrame | list[Rule], baseline: DataFrame,
              store: ResultStore, *, as_of=None, run_id=None,
              tables_per_batch: int = TABLES_PER_BATCH) -> RunOutcome:
    """Evaluate every check the rules define, under one run id, and store
    results, alerts for the failures, and the summary (last).

    ``as_of`` is read once (the clock, when not given); ``run_id`` defaults to
    it and is also the run time. Rerunning a run id replaces its rows. Large
    rule sets run in batches of ``tables_per_batch`` rule tables, rules without a
    table name as one: the first batch replaces the run's rows, later ones add
    to them.
    """
    as_of, run_id = _stamp(as_of, run_id)
    if isinstance(rules, list):
        check_bounds(rules)
        batches = iter([rules])
    else:
        check_stored_bounds(rules)
        batches = rule_batches(rules, tables_per_batch)
    if store.is_complete(run_id):
        # If this run stops midway, it must not pass for the complete one.
        store.summaries.withdraw_run(run_id)
    for number, part in enumerate(batches):
        results = evaluate(tables, part, baseline, as_of=as_of, run_id=run_id).drop("seq")
        if number == 0:
            store.results.replace_run(results, run_id)
        else:
            store.results.append_runs(results)
    return finish_run(store, run_id)


def finish_run(store: ResultStore, run_id, alert_time=None) -> RunOutcome:
    """Alert and summarize a run from its stored results."""
    stored = store.results.read_run(run_id)
    alert_time = alert_time or utc_now()
    store.alerts.replace_run(make_alerts(stored, alert_time), run_id)
    store.summaries.replace_run(single_run_summary(stored, run_id), run_id)
    return RunOutcome(to_datetime(run_id), store.results.read_run(run_id),
                      store.alerts.read_run(run_id), store.summaries.read_run(run_id))


def rerun(tables: TableSet, rules: DataFrame | list[Rule], baseline: DataFrame,
          store: ResultStore, run_id, *, as_of) -> RunOutcome:
    """Restart a run that stopped midway. A run with results but no summary
    is incomplete; its partial results are replaced, never appended to, and
    it is alerted once and summarized last. A complete run is left alone."""
    if store.is_complete(run_id):
        return RunOutcome(to_datetime(run_id), store.results.read_run(run_id),
                          store.alerts.read_run(run_id), store.summaries.read_run(run_id))
    return run_suite(tables, rules, baseline, store, as_of=as_of, run_id=run_id)


def run_strict_suite(tables: TableSet, rules: DataFrame, store: ResultStore, *, as_of=None,
                     run_id=None, volume_checks=None, null_checks=None, freshness_checks=None):
    """The SQL-path run: strict volume, NULL and freshness checks joined to
    named rules, appended under one run id, then three-tier alerts for the
    newest stored run, appended too. Writes no summary."""
    as_of, run_id = _stamp(as_of, run_id)
    results = strict_results(tables, rules, as_of=as_of, run_id=run_id,
                             volume_checks=volume_checks, null_checks=null_checks,
                             freshness_checks=freshness_checks)
    store.results.append_runs(results)
    tiered = alerts_tiered(store.results.read_latest_day(), utc_now())
    store.alerts.append_runs(tiered)
    return store.results.read_run(run_id), tiered
