"""Ready-to-run analysis jobs over a folder of Parquet tables: trends of the
result history, row-level findings, profiles and reference lineage.

Each job takes a SparkSession and the folder holding ``<name>.parquet``
tables and returns a DataFrame; jobs that must persist something write it
under a fresh folder of the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import alerts as A
from ..operators import catalog as C
from ..operators import conditions as Q
from ..operators import distributions as D
from ..operators import history as H
from ..operators import lineage as L
from ..operators import models as M
from ..operators import profile as P
from ..operators import rows as W
from ..operators import rule_changes as G
from ..operators import trends as T
from ..functions.expressions import norm
from ..session import ensure_checkpoint_dir, new_work_dir, prepare
from ..sources.tables import TableSet, parquet_tables, query_table
from .jobs import (DEFAULT_AS_OF, SHOP, alerts_of, freshness, monitored_tables, result_store, results_of, rules_of,
                   tables_named)

REFERENCE_TABLES = ("shop_customers", "shop_orders", "customer", "orders", "lineitem", "supplier",
                    "part", "nation", "region")


def _shop(spark: SparkSession, data_dir: str) -> TableSet:
    return monitored_tables(spark, data_dir, SHOP)


# ---------------------------------------------------------------- trends
def pass_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily pass rate per table, its change and trailing seven-day mean."""
    return T.score_trend(results_of(spark, data_dir))


def metric_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric values more than three deviations from their previous ten runs."""
    return T.metric_anomalies(results_of(spark, data_dir))


def freshness_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of evaluated freshness checks that met their SLA."""
    return T.sla_attainment(results_of(spark, data_dir))


def failing_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken streaks of failing runs per check."""
    return T.failure_streaks(results_of(spark, data_dir))


def flapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks whose status keeps flipping between runs."""
    return T.flapping_checks(results_of(spark, data_dir))


def recovery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per check and the minutes they took to recover."""
    return T.mean_time_to_recover(results_of(spark, data_dir))


def regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks that fail after passing in their previous run."""
    return T.new_failures(results_of(spark, data_dir))


def schema_drift_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each table first drifted and its latest drift state."""
    return T.drift_timeline(results_of(spark, data_dir))


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the history up per check and day, and write the rollup
    partitioned by day, replacing the days it recomputes."""
    rollup = T.metric_daily_rollup(results_of(spark, data_dir))
    path = new_work_dir(spark, "rollup") + "/metric_daily_rollup"
    # A day makes one file, or more where it is large.
    (rollup.hint("rebalance", F.col("day")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))
    stored = spark.read.parquet(path)
    return stored.select(*rollup.columns)


def worst_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty tables with the most failed checks."""
    return T.table_health_ranking(results_of(spark, data_dir))


def worst_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty checks with the most failing runs."""
    return T.top_failing_checks(results_of(spark, data_dir))


def learned_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume bounds learned from each table's passing history."""
    return T.learned_volume_bounds(results_of(spark, data_dir))


def freshness_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th percentile of freshness minutes per table."""
    return T.approx_metric_percentiles(results_of(spark, data_dir))


def volume_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day volume forecast per table with a tolerance band."""
    return M.volume_forecast(results_of(spark, data_dir))


def metric_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored metric value scored against its check's other runs."""
    return M.anomaly_scores(results_of(spark, data_dir))


def stopped_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs that stopped before writing all their checks."""
    return H.incomplete_runs(results_of(spark, data_dir))


def run_diff(spark: SparkSession, data_dir: str, run_a=None, run_b=None) -> DataFrame:
    """Compare two runs; by default the two newest stored runs."""
    results = results_of(spark, data_dir)
    if run_a is None or run_b is None:
        newest = (results.where(F.col("run_id").isNotNull()).select("run_id").distinct()
                  .orderBy(F.col("run_id").desc()).limit(2).collect())
        if not newest:  # nothing to compare
            return H.cross_run_diff(results, DEFAULT_AS_OF, DEFAULT_AS_OF)
        run_b = newest[0]["run_id"]
        run_a = newest[-1]["run_id"]
    return H.cross_run_diff(results, run_a, run_b)


def retention(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 30,
              store: str | None = None) -> DataFrame:
    """Trim the result and alert stores to ``days`` before ``as_of`` (whole
    runs), rewrite both stores, and report what was kept and dropped."""
    kept_results, kept_alerts, report = H.retention(results_of(spark, data_dir),
                                                    alerts_of(spark, data_dir), as_of, days)
    store = result_store(spark, store)
    store.results.replace_all(kept_results)
    store.alerts.replace_all(kept_alerts)
    return report


# ---------------------------------------------------------------- rows
def orders_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows breaking a not-null rule, with the NULL columns."""
    tables = _shop(spark, data_dir)
    return W.null_offending_rows(rules_of(spark, data_dir), tables.table("shop_orders"), "shop_orders")


def orders_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows whose order id appears in more than one row."""
    return W.duplicate_key_rows(_shop(spark, data_dir).table("shop_orders"), "order_id")


def orders_without_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows with no customer, or a customer that does not exist."""
    tables = _shop(spark, data_dir)
    return W.orphan_rows(tables.table("shop_orders"), "customer_id",
                         tables.table("shop_customers"), "customer_id")


def orders_repeated_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated (order id, update time) combinations."""
    return W.composite_key_duplicates(_shop(spark, data_dir).table("shop_orders"),
                                      ["order_id", "updated_at"])


def orphan_examples(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Up to ``k`` example orders without a customer."""
    tables = _shop(spark, data_dir)
    return W.sample_failed_rows(tables.table("shop_orders"), "customer_id",
                                tables.table("shop_customers"), "customer_id", k)


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate orders: write clean rows to the validated table and failing
    rows with reasons to the quarantine table (both replaced on rerun), and
    return the quarantined rows."""
    tables = _shop(spark, data_dir)
    tagged = W.quarantine_reasons(rules_of(spark, data_dir), tables.table("shop_orders"),
                                  "shop_orders", "order_id", "customer_id",
                                  tables.table("shop_customers"), "customer_id")
    root = new_work_dir(spark, "quarantine")
    tagged.write.mode("overwrite").parquet(root + "/tagged")
    staged = spark.read.parquet(root + "/tagged")
    clean, held = W.split_quarantine(staged)
    clean.write.mode("overwrite").parquet(root + "/validated_orders")
    held.write.mode("overwrite").parquet(root + "/quarantined_orders")
    return spark.read.parquet(root + "/quarantined_orders")


# ---------------------------------------------------------------- profiles
def shop_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact profile of every column of the shop tables."""
    return P.column_profile(_shop(spark, data_dir), list(SHOP))


def shop_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, NULL and estimated distinct counts of the shop columns."""
    return P.approx_column_profile(_shop(spark, data_dir), list(SHOP))


def customer_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers holding the largest share of orders."""
    return P.key_skew_report(_shop(spark, data_dir).table("shop_orders"), "customer_id")


def orders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, completeness, key and reference checks per day of update."""
    tables = _shop(spark, data_dir)
    return P.daily_order_checks(tables.table("shop_orders"), tables.table("shop_customers"))


def proposed_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nullability and key flags proposed from the shop data."""
    return P.recommend_rules(_shop(spark, data_dir), list(SHOP))


def candidate_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer columns whose values are found in another table's unique column."""
    tables = monitored_tables(spark, data_dir, REFERENCE_TABLES)
    return P.discover_references(tables, list(REFERENCE_TABLES))


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order amount quantiles from a mergeable sketch."""
    return P.approx_quantiles(_shop(spark, data_dir).table("shop_orders"), "order_amount")


def daily_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per day."""
    return P.approx_daily_distinct(_shop(spark, data_dir).table("shop_orders"), "updated_at",
                                   "customer_id")


def email_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer emails equal under a case- and accent-insensitive comparison."""
    return P.collated_duplicates(_shop(spark, data_dir).table("shop_customers"), "email")


def column_types_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns whose type changed since each table's newest typed capture, and
    columns dropped or added since."""
    stored = spark.read.parquet(f"{data_dir.rstrip('/')}/typed_schema_baseline.parquet")
    captured = tables_named(spark, data_dir, stored.select("table_name"))
    live = C.list_columns(monitored_tables(spark, data_dir, captured))
    newest = stored.groupBy("table_name").agg(F.max("captured_at").alias("captured_at"))
    typed = stored.join(newest, ["table_name", "captured_at"]).select(
        "table_name", "column_name", "data_type").distinct()
    return C.type_drift(live, typed)


def typed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns changed, dropped or added since each table's newest typed capture, by exact names."""
    stored = spark.read.parquet(f"{data_dir.rstrip('/')}/typed_schema_baseline.parquet")
    captured = tables_named(spark, data_dir, stored.select("table_name"))
    return C.typed_drift(C.list_columns(monitored_tables(spark, data_dir, captured)), stored)


def rule_set_changes(spark: SparkSession, data_dir: str, run_id=None, previous_run_id=None) -> DataFrame:
    """Rules added, removed or changed from one captured rule set to the next."""
    captures = prepare(spark).read.parquet(f"{data_dir.rstrip('/')}/rule_set_captures.parquet")
    return G.rule_changes(captures, run_id, previous_run_id)


CONDITIONS = (Q.AMOUNT_NOT_NEGATIVE, Q.EMAIL_FORM, Q.DISCOUNT_RANGE, Q.LENGTH_MATCHES)


def row_conditions(spark: SparkSession, data_dir: str, conditions=CONDITIONS) -> DataFrame:
    """How many rows break the given conditions on their values."""
    names = spark.createDataFrame([(c.table,) for c in conditions], "name string")
    return Q.check_conditions(monitored_tables(spark, data_dir, tables_named(spark, data_dir, names)), conditions)


def weekly_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks whose order amounts are distributed differently from the week before."""
    return D.weekly_drift(_shop(spark, data_dir).table("shop_orders"), "updated_at", "order_amount")


def incidents(spark: SparkSession, data_dir: str, gap_minutes: int = 360) -> DataFrame:
    """Each table's alerts grouped into incidents."""
    return A.alert_incidents(alerts_of(spark, data_dir), gap_minutes)


# ---------------------------------------------------------------- lineage
def dependent_freshness(spark: SparkSession, data_dir: str, as_of="2026-12-31 00:00:00") -> DataFrame:
    """Freshness of each table and of all tables that it refers to."""
    ensure_checkpoint_dir(prepare(spark))
    checks = freshness(spark, data_dir, as_of).select(norm("table_name").alias("table_name"), "status")
    return L.upstream_status(checks.where("table_name IS NOT NULL"), L.reference_closure(rules_of(spark, data_dir)))


def reference_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table's direct and indirect reference parents with distances."""
    ensure_checkpoint_dir(prepare(spark))
    return L.reference_closure(rules_of(spark, data_dir))


def cut_off_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows cut off from the root of the warehouse and shop reference chains."""
    ensure_checkpoint_dir(prepare(spark))
    t = monitored_tables(spark, data_dir, ("region", "nation", "customer", "orders", "lineitem",
                                            "shop_customers", "shop_orders"))
    links = [
        ("nation", t.table("nation"), "n_regionkey", "n_nationkey", "region", t.table("region"),
         "r_regionkey"),
        ("customer", t.table("customer"), "c_nationkey", "c_custkey", "nation", t.table("nation"),
         "n_nationkey"),
        ("orders", t.table("orders"), "o_custkey", "o_orderkey", "customer", t.table("customer"),
         "c_custkey"),
        ("lineitem", t.table("lineitem"), "l_orderkey", None, "orders", t.table("orders"),
         "o_orderkey"),
        ("shop_orders", t.table("shop_orders"), "customer_id", None, "shop_customers",
         t.table("shop_customers"), "customer_id"),
    ]
    roots = [("region", t.table("region")), ("shop_customers", t.table("shop_customers"))]
    return L.orphan_cascade(links, roots)


# ---------------------------------------------------------------- sources
# Reference SQL (DuckDB) for the default scan and the default parameterized
# SELECT below.
SCAN_ORDERS_SQL = "SELECT * FROM shop_orders"
SUSPICIOUS_AMOUNTS_SQL = """
SELECT order_id, customer_id, order_amount, updated_at FROM shop_orders
WHERE order_amount IS NULL OR isnan(order_amount) OR order_amount <= 0
"""


def scan(spark: SparkSession, data_dir: str, name: str = "shop_orders") -> DataFrame:
    """Read a monitored table by name (trimmed, ignoring case), as stored."""
    return monitored_tables(spark, data_dir, parquet_tables(spark, data_dir)).table(name)


SUSPICIOUS_AMOUNTS = """
SELECT order_id, customer_id, order_amount, updated_at
FROM {orders}
WHERE order_amount IS NULL OR isnan(order_amount) OR order_amount <= :min_amount
"""


def suspicious_amounts(spark: SparkSession, data_dir: str, min_amount: float = 0.0,
                       first: bool = False) -> DataFrame:
    """A parameterized SELECT over the orders table: orders whose amount is
    missing, NaN, or not above ``min_amount``."""
    orders = _shop(spark, data_dir).table("shop_orders")
    return query_table(spark, SUSPICIOUS_AMOUNTS, {"orders": orders},
                       {"min_amount": float(min_amount)}, first=first)
