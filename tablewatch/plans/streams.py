"""Ready-to-run streaming jobs: each reads a table of the folder as a stream,
runs until the available data is processed, and returns its sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas as S
from ..functions.expressions import norm
from ..operators.rules import load_rules
from ..session import ensure_checkpoint_dir, new_work_dir, prepare
from ..sources.store import ResultStore
from ..streaming import orders as O
from .jobs import DEFAULT_AS_OF, monitored_tables, rules_of


def _stream(spark: SparkSession, data_dir: str, name: str, **options) -> DataFrame:
    schema = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").schema
    return O.read_table_stream(prepare(spark), data_dir, name, schema, **options)


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_work_dir(spark, name)
    return root + "/sink", root + "/checkpoint"


def order_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly window checks over the order stream."""
    sink, cp = _dirs(spark, "order-windows")
    return O.run_order_window_checks(_stream(spark, data_dir, "shop_orders"), sink, cp)


def order_freshness(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Freshness of the order stream against the SLA of the lowest rule_id
    rule for shop_orders.updated_at."""
    rules = load_rules(rules_of(prepare(spark), data_dir))
    sla_row = (rules.where((norm("table_name") == "shop_orders") & (norm("column_name") == "updated_at"))
               .orderBy("rule_id").select("freshness_sla_minutes").limit(1).collect())
    sla = sla_row[0][0] if sla_row else None
    sink, cp = _dirs(spark, "order-freshness")
    return O.run_freshness_monitor(_stream(spark, data_dir, "shop_orders"), sink, cp, sla=sla,
                                   as_of=as_of)


def distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order stream with exact repeated rows dropped."""
    sink, cp = _dirs(spark, "distinct-orders")
    return O.run_dedupe(_stream(spark, data_dir, "shop_orders"), sink, cp)


def streamed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts raised continuously from the result stream."""
    sink, cp = _dirs(spark, "streamed-alerts")
    return O.run_results_to_alerts(_stream(spark, data_dir, "dq_results"), sink, cp)


def suite_per_batch(spark: SparkSession, data_dir: str, first_run_id=DEFAULT_AS_OF,
                    as_of=DEFAULT_AS_OF) -> DataFrame:
    """The rule-driven suite over each micro-batch of the order stream, one
    stored run per batch; returns the stored run summaries."""
    ensure_checkpoint_dir(prepare(spark))
    tables = monitored_tables(spark, data_dir)
    baseline = spark.read.schema(S.BASELINE).parquet(
        f"{data_dir.rstrip('/')}/table_schema_baseline.parquet")
    root = new_work_dir(spark, "suite-stream")
    store = ResultStore(spark, root + "/store")
    return O.run_suite_per_batch(_stream(spark, data_dir, "shop_orders"), "shop_orders", tables,
                                 rules_of(spark, data_dir), baseline, store,
                                 first_run_id=first_run_id, as_of=as_of, checkpoint=root + "/checkpoint")


def late_orders(spark: SparkSession, stream_dir: str, delay_minutes: int = 60, *,
                work_dir: str | None = None, files_per_batch: int | None = 1) -> DataFrame:
    """Late rows of an order stream arriving as files in ``stream_dir``, ``files_per_batch``
    files per micro-batch in arrival order (None: all that are new). With ``work_dir`` a
    call goes on where the last one with that folder ended."""
    schema = spark.read.parquet(stream_dir).schema
    stream = O.read_table_stream(prepare(spark), stream_dir, "shop_orders", schema,
                                 file_pattern="*.parquet", max_files_per_trigger=files_per_batch)
    root = work_dir or new_work_dir(spark, "late-orders")
    return O.run_late_rows(stream, root + "/sink", root + "/checkpoint", delay_minutes=delay_minutes).select(
        *schema.fieldNames(), "watermark", "batch_id")
