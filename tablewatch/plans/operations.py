"""Ready-to-run jobs that act on what checks find, or set checks up: publish sound tables,
fill in the history of past days, and start watching a folder.

Like those of :mod:`tablewatch.plans.jobs`, each takes a SparkSession and a folder of
tables. Without ``store`` or ``public`` they write to new folders."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas as S
from ..operators import catalog as C
from ..operators import rules as R
from ..session import new_work_dir, prepare
from ..sources.public import PublicTables
from ..sources.store import ResultStore
from ..sources.tables import TableSet, normalize_name, parquet_tables
from . import suite
from .backfill import backfill
from .jobs import monitored_tables, result_store, rules_of

#: Just before the newest data of the monitored tables ends.
DEFAULT_AS_OF = "2026-12-31 00:00:00"

#: When rows of the shop tables came.
SHOP_TIMES = {"shop_customers": "created_at", "shop_orders": "updated_at"}

#: Tables that are written at the same time.
WRITERS = 4


def _baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/table_schema_baseline.parquet")


def publish_passed(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, store: str | None = None,
                   public: str | None = None) -> DataFrame:
    """Write, check, publish: copy every table that has rules, check the copies, and make those
    without a critical failure (volume or freshness) the public ones.

    Readers get exactly the rows that were checked, and a held table keeps the public copy
    it had. Per table: table_name, critical and warnings (failed checks), published and
    public_rows (NULL without a public copy)."""
    tables, rules = monitored_tables(spark, data_dir), rules_of(spark, data_dir)
    copies = PublicTables(spark, public or new_work_dir(spark, "public"))
    named = {tables.resolve(r[0]) for r in rules.select("table_name").distinct().collect()} - {None}
    with ThreadPoolExecutor(WRITERS) as pool:
        versions = dict(zip(named, pool.map(lambda name: copies.write(name, tables.table(name)), named)))
    checked = TableSet({name: copies.version(name, versions[name]) if name in versions else tables.table(name)
                        for name in tables.names()}, spark)
    outcome = suite.run_suite(checked, rules, _baseline(spark, data_dir), result_store(spark, store), as_of=as_of)

    failed, critical = F.col("status") == S.FAIL, F.col("metric_type").isin(S.VOLUME, S.FRESHNESS)
    counts = {name: [0, 0] for name in named}
    for row in outcome.results.groupBy("table_name").agg(
            F.count_if(failed & critical).alias("critical"), F.count_if(failed & ~critical).alias("warnings")).collect():
        # Names that differ in case or white space are the same table.
        name = tables.resolve(row["table_name"])
        if name is not None:
            counts[name][0] += row["critical"]
            counts[name][1] += row["warnings"]
    for name, (critical, _) in counts.items():
        if not critical:
            copies.publish(name, versions[name])

    def public_rows(name: str) -> int | None:
        copy = copies.read(name)
        return None if copy is None else copy.count()
    return spark.createDataFrame(
        [(name, critical, warnings, not critical, public_rows(name)) for name, (critical, warnings) in counts.items()],
        "table_name string, critical bigint, warnings bigint, published boolean, public_rows bigint")


def backfill_shop(spark: SparkSession, data_dir: str, first="2026-10-01", last="2026-12-31",
                  store: str | None = None) -> DataFrame:
    """A run for every day from ``first`` to ``last`` over the shop tables as they stood at its
    end, all in one store; returns the runs' results."""
    own = {normalize_name(name) for name in SHOP_TIMES}
    rules = [r for r in R.collect_rules(rules_of(prepare(spark), data_dir))
             if r.table_name is not None and normalize_name(r.table_name) in own]
    parents = {normalize_name(r.reference_table) for r in rules if r.has_reference}
    names = [n for n in parquet_tables(spark, data_dir) if normalize_name(n) in own | parents]
    tables = monitored_tables(spark, data_dir, names)
    return backfill(tables, rules, _baseline(spark, data_dir), result_store(spark, store),
                    times=SHOP_TIMES, first=first, last=last)


def starter_rules(tables: TableSet) -> DataFrame:
    """A rule for each column of tables that have none yet: no column may hold NULL, the first
    is the key, times may be an hour old, and no table may be empty."""
    rules = []
    for name in tables.names():
        for i, field in enumerate(tables.fields(name)):
            timed = isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType))
            rules.append((len(rules) + 1, name, field.name, 0, 1, 10 ** 12, 60 if timed else None, int(i == 0), None, None))
    return tables.spark.createDataFrame(rules, S.RULES)


def first_run(spark: SparkSession, data_dir: str, names=None, as_of=DEFAULT_AS_OF,
              store: str | None = None) -> DataFrame:
    """Start watching a folder's tables (all of them, or only ``names``): write starter rules and
    the schema baseline beside the store, and return the results of the first run."""
    tables = TableSet.from_parquet_dir(prepare(spark), data_dir, names or parquet_tables(spark, data_dir))
    root = store or new_work_dir(spark, "dq-store")
    starter_rules(tables).write.parquet(f"{root}/table_metadata")
    C.capture_baseline(tables).write.parquet(f"{root}/table_schema_baseline")
    return suite.run_suite(tables, spark.read.schema(S.RULES).parquet(f"{root}/table_metadata"),
                           spark.read.schema(S.BASELINE).parquet(f"{root}/table_schema_baseline"),
                           ResultStore(spark, root), as_of=as_of).results


def run_together(tables: TableSet, rule_sets: dict, baseline: DataFrame, store: ResultStore, *, as_of) -> None:
    """Run several rule sets (run_id to rules) at the same moment into one store."""
    with ThreadPoolExecutor(max(1, len(rule_sets))) as pool:
        list(pool.map(lambda run_id: suite.run_suite(
            tables, rule_sets[run_id], baseline, store, as_of=as_of, run_id=run_id), rule_sets))
