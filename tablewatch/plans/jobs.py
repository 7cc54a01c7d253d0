"""Ready-to-run jobs over a folder of Parquet tables.

Each job takes a SparkSession and the folder holding the tables as
``<folder>/<name>.parquet`` and returns a DataFrame. Jobs that write return what they
wrote, read back. Those that take ``store`` add to the stores in that folder, so a
history builds up over runs; without it, and for sinks and snapshots, they write to a
fresh folder inside the session's shared work folder (see ``tablewatch.session``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..operators import alerts as A
from ..operators import catalog as C
from ..operators import history as H
from ..operators import rules as R
from ..operators import strict as X
from ..operators.checks import RulePlan
from ..session import new_work_dir, prepare
from ..sources.store import ResultStore
from ..sources.tables import TableSet, normalize_name, parquet_tables
from . import suite

SHOP = ("shop_customers", "shop_orders")

# Alerts as reported: run first, then the alert's number within the run.
ALERT_ORDER = ("run_id", "alert_id", "alert_time", "table_name", "column_name", "metric_type",
               "severity", "message")

# The point in time the jobs judge freshness at, unless told otherwise: the
# start of 2027, just after the newest data of the monitored tables.
DEFAULT_AS_OF = "2027-01-01 00:00:00"


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tables_named(spark: SparkSession, data_dir: str, names: DataFrame) -> list[str]:
    """The folder's tables that ``names``, a DataFrame of one column, lists."""
    listed = {normalize_name(r[0]) for r in names.distinct().collect()}
    return [n for n in parquet_tables(spark, data_dir) if normalize_name(n) in listed]


def monitored_tables(spark: SparkSession, data_dir: str, names=None) -> TableSet:
    """The named tables of the folder; by default those that its rules name, parent
    tables of references included."""
    if names is None:
        rules = rules_of(spark, data_dir)
        names = tables_named(spark, data_dir, rules.select(
            F.explode(F.array("table_name", "reference_table"))))
    return TableSet.from_parquet_dir(prepare(spark), data_dir, names)


def result_store(spark: SparkSession, path: str | None) -> ResultStore:
    """The stores in the folder ``path``, or new ones."""
    return ResultStore(spark, path or new_work_dir(spark, "dq-store"))


def rules_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's rule table, cast to the rule schema."""
    return R.load_rules(_read(spark, data_dir, "table_metadata"))


def results_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's stored result history."""
    return _read(prepare(spark), data_dir, "dq_results")


def alerts_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's stored alerts."""
    return _read(prepare(spark), data_dir, "dq_alerts")


def _plan(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> RulePlan:
    tables = monitored_tables(spark, data_dir)
    return RulePlan(tables, R.collect_rules(rules_of(spark, data_dir)), as_of=as_of)


# ---------------------------------------------------------------- runs
def full_run(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, run_id=None,
             store: str | None = None) -> DataFrame:
    """Evaluate every rule-defined check, store results, alerts and summary,
    and return the run's stored results."""
    tables = monitored_tables(spark, data_dir)
    rules = rules_of(spark, data_dir)
    problems = R.validate_rules(rules, C.list_columns(tables))
    store = result_store(spark, store)
    problems.write.parquet(f"{store.quarantine_path}/{uuid.uuid4().hex}")
    baseline = _read(spark, data_dir, "table_schema_baseline")
    outcome = suite.run_suite(tables, rules, baseline, store, as_of=as_of, run_id=run_id)
    return outcome.results


def strict_sql_run(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, run_id=None,
                   store: str | None = None) -> DataFrame:
    """The SQL-path run; returns the run's stored results."""
    tables = monitored_tables(spark, data_dir, SHOP)
    store = result_store(spark, store)
    results, _ = suite.run_strict_suite(tables, rules_of(spark, data_dir), store,
                                        as_of=as_of, run_id=run_id)
    return results


# ---------------------------------------------------------------- checks
def _public(df: DataFrame) -> DataFrame:
    return df.drop("seq")


def volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every rule table against its volume bounds."""
    return _public(_plan(spark, data_dir).volume())


def nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL share of every rule column; non-nullable columns with a NULL fail."""
    return _public(_plan(spark, data_dir).nulls())


def freshness(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Age of every rule column's newest value at ``as_of`` against its SLA."""
    return _public(_plan(spark, data_dir, as_of).freshness())


def duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated key values of every primary-key rule."""
    return _public(_plan(spark, data_dir).duplicates())


def references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan child rows of every reference rule."""
    return _public(_plan(spark, data_dir).references())


def drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and extra column names of every rule table against the baseline."""
    plan = _plan(spark, data_dir)
    return _public(plan.drift(_read(spark, data_dir, "table_schema_baseline")))


def volume_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict volume checks of the shop tables against their named rules."""
    return X.check_volume_by_rule(monitored_tables(spark, data_dir, SHOP), rules_of(spark, data_dir))


def nulls_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict NULL checks of the shop tables: any NULL fails."""
    return X.check_nulls_strict(monitored_tables(spark, data_dir, SHOP))


def freshness_by_rule(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Strict freshness of the order updates against their named rule."""
    return X.check_freshness_by_rule(monitored_tables(spark, data_dir, SHOP), rules_of(spark, data_dir),
                                     as_of=as_of)


# ---------------------------------------------------------------- rules
def volume_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The volume bounds each rule table's volume check uses."""
    return R.resolve_volume_bounds(rules_of(prepare(spark), data_dir))


def defined_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every check the rule set defines, and whether it will be evaluated."""
    return R.expand_rules(rules_of(prepare(spark), data_dir))


def conflicting_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables whose rules give conflicting volume bounds, and the pair used."""
    return R.volume_bound_conflicts(rules_of(prepare(spark), data_dir))


def rule_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns each table's rules name, with rule counts."""
    return R.monitored_columns(rules_of(prepare(spark), data_dir))


# ---------------------------------------------------------------- history
def run_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluated, passed and failed checks and the score of every stored run."""
    return H.score_run(results_of(spark, data_dir))


def run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of defined checks that every stored run evaluated."""
    return H.rule_coverage(results_of(spark, data_dir))


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report row per stored run: tables, counts, score and coverage."""
    return H.run_report(results_of(spark, data_dir))


def table_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defined, evaluated, passed and failed checks per run and table."""
    return H.coverage_by_table(results_of(spark, data_dir))


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all stored runs in run order."""
    return H.summary_history(results_of(spark, data_dir))


def audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored results, newest run first."""
    return H.result_history(results_of(spark, data_dir))


def check_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest stored outcome of every check."""
    return H.current_check_status(results_of(spark, data_dir))


def newest_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The failed checks of the newest stored run."""
    return A.latest_failures(results_of(spark, data_dir))


def failure_alerts(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Alerts for every failure of every stored run, written to an alert store
    in place of all stored alerts, so that runs now clean have none, and read back."""
    results = results_of(spark, data_dir)
    store = result_store(spark, store)
    store.alerts.replace_all(A.alerts(results))
    return store.alerts.read().select(*ALERT_ORDER)


def tiered_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-tier alerts for the newest run's failures."""
    return A.alerts_tiered(results_of(spark, data_dir)).select(*ALERT_ORDER)


def stored_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored alerts, newest first."""
    return A.alert_history(alerts_of(spark, data_dir))


def alert_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures never alerted and alerts with no failure behind them."""
    return A.alert_reconciliation(results_of(spark, data_dir), alerts_of(spark, data_dir))


def repeated_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts raised more than once for the same failure."""
    return A.alert_duplicates(alerts_of(spark, data_dir))


def alert_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from run start to alert, per day and severity."""
    return A.alert_latency(alerts_of(spark, data_dir), results_of(spark, data_dir))


def merged_history(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge the result history and make it the whole results store."""
    merged = H.merge_runs(results_of(spark, data_dir))
    store = result_store(spark, store)
    store.results.replace_all(merged)
    return store.results.read()


# ---------------------------------------------------------------- catalog
def live_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live columns of the shop and control tables, with positions and types."""
    names = SHOP + ("table_metadata", "table_schema_baseline", "dq_results", "dq_alerts")
    tables = TableSet.from_parquet_dir(prepare(spark), data_dir, names)
    return C.list_columns(tables)


def baseline_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the baseline and replace the stored one with it."""
    names = SHOP + ("table_metadata", "table_schema_baseline", "dq_results", "dq_alerts")
    tables = TableSet.from_parquet_dir(prepare(spark), data_dir, names)
    path = new_work_dir(spark, "baseline") + "/table_schema_baseline"
    C.capture_baseline(tables).write.mode("overwrite").parquet(path)
    return spark.read.schema(S.BASELINE).parquet(path)


def rule_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the rules; keep the valid ones as the run's rule set and write
    the quarantined ones with their reasons."""
    tables = monitored_tables(spark, data_dir)
    rules = rules_of(spark, data_dir)
    problems = R.validate_rules(rules, C.list_columns(tables))
    root = new_work_dir(spark, "rules")
    problems.write.mode("overwrite").parquet(root + "/rule_quarantine")
    saved = spark.read.parquet(root + "/rule_quarantine")
    R.valid_rules(rules, saved).write.mode("overwrite").parquet(root + "/table_metadata")
    return saved


def unmonitored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live columns of rule tables that no rule names."""
    tables = monitored_tables(spark, data_dir)
    return C.unmonitored_columns(rules_of(spark, data_dir), C.list_columns(tables))
