"""Checks on streams: windowed order checks, freshness, exact de-duplication,
late rows, per-batch suite runs and continuous alerting.

Every query keeps its progress in a checkpoint folder, so a stopped query
resumes where it left off; sinks are written either idempotently per batch
(``foreachBatch`` that overwrites a whole, small result) or through Spark's
exactly-once file sink.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas as S
from ..functions.expressions import alert_message, minutes_between, percent, severity, ts_literal

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Partition column of sinks that lie by day.
DAY = "sink_day"


def read_table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                      *, file_pattern: str | None = None, max_files_per_trigger: int | None = None
                      ) -> DataFrame:
    """Read one table as a stream: ``<folder>/<name>.parquet``, a file or a folder of files,
    or the files of ``folder`` matching ``file_pattern``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_pattern:
        return reader.option("pathGlobFilter", file_pattern).parquet(folder)
    # Only a path with a pattern may name a single file.
    return reader.option("basePath", folder).parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def _run(query_writer, checkpoint: str, available_now: bool = True):
    writer = query_writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()
    return query


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


# ------------------------------------------------------------- windows
WINDOW_SCHEMA = ("window_start timestamp_ntz, window_end timestamp_ntz, rows bigint, "
                 "null_customer_rows bigint, null_customer_pct double, newest timestamp_ntz")


def order_window_checks(orders: DataFrame, *, time_column: str = "updated_at",
                        ref_column: str = "customer_id", width: str = "1 hour") -> DataFrame:
    """Per tumbling window of update time: rows, rows with no customer and
    the newest update. Works on a stream or a batch DataFrame."""
    w = F.window(F.col(time_column), width)
    agg = orders.where(F.col(time_column).isNotNull()).groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(ref_column).isNull()).alias("null_customer_rows"),
        F.max(time_column).alias("newest"))
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "rows",
        "null_customer_rows", percent(F.col("null_customer_rows"), F.col("rows"))
        .alias("null_customer_pct"), "newest")


def run_order_window_checks(stream: DataFrame, sink: str, checkpoint: str, *,
                            available_now: bool = True) -> DataFrame:
    """Continuous window checks. No watermark: every row counts, late ones
    included, and a window that receives late rows is updated. The state is
    one row per window (bounded by the time span, not by the rows); each
    batch rewrites the whole (small) window table."""
    result = order_window_checks(stream)
    _run(result.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(sink)),
         checkpoint, available_now)
    return stream.sparkSession.read.schema(WINDOW_SCHEMA).parquet(sink)


# ------------------------------------------------------------- freshness
def run_freshness_monitor(stream: DataFrame, sink: str, checkpoint: str, *, sla, as_of,
                          time_column: str = "updated_at", available_now: bool = True) -> DataFrame:
    """Rows seen and the newest update of a stream, judged at ``as_of``
    against ``sla`` minutes (SKIP when either is missing)."""
    state = stream.agg(F.count(F.lit(1)).alias("rows"), F.max(time_column).alias("newest"))
    _run(state.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(sink)),
         checkpoint, available_now)
    seen = stream.sparkSession.read.schema("rows bigint, newest timestamp_ntz").parquet(sink)
    age = minutes_between(F.col("newest"), ts_literal(as_of))
    sla_col = F.lit(sla).cast("bigint")
    return seen.select(
        "rows", "newest", age.cast("bigint").alias("age_minutes"), sla_col.alias("sla"),
        F.when(sla_col.isNull() | F.col("newest").isNull(), S.SKIP)
        .when(age <= sla_col, S.PASS).otherwise(S.FAIL).alias("status"))


# ------------------------------------------------------------- de-duplication
def _row_key(df: DataFrame) -> F.Column:
    """The whole row as a grouping key, NaN and -0.0 normalized so that equal
    values always compare equal."""
    parts = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            c = F.when(F.isnan(c), F.lit(float("nan")).cast(f.dataType)).otherwise(c + F.lit(0.0).cast(
                f.dataType))
        parts.append(c.alias(f.name))
    return F.struct(*parts)


def _stored_rows(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """The rows of a sink that lies by day, none before its first write."""
    schema = T.StructType([*schema.fields, T.StructField(DAY, T.DateType())])
    try:
        return spark.read.schema(schema).parquet(sink)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_new_rows(sink: str, time_column: str):
    """A batch writer that appends the rows which the sink doesn't hold yet, each once.
    Equal rows have equal days, so only the days of the batch are read. A batch that is
    written again after a stop finds its own rows and adds only what is missing."""
    def write(batch: DataFrame, batch_id: int) -> None:
        day = F.to_date(time_column)
        days = [r[0] for r in batch.select(day).distinct().collect()]  # calendar days
        stored = _stored_rows(batch.sparkSession, sink, batch.schema)
        stored = stored.where(F.col(DAY).isin([d for d in days if d]) | (F.col(DAY).isNull() & F.lit(None in days)))
        seen = stored.drop(DAY).select(_row_key(batch).alias("__seen"))
        rows = batch.withColumn("__row", _row_key(batch)).dropDuplicates(["__row"])
        (rows.join(seen, F.col("__row").eqNullSafe(F.col("__seen")), "left_anti").drop("__row")
         .withColumn(DAY, day).hint("rebalance", F.col(DAY)).write.mode("append").partitionBy(DAY).parquet(sink))
    return write


def run_dedupe(stream: DataFrame, sink: str, checkpoint: str, *, time_column: str = "updated_at",
               available_now: bool = True, forget_after: tuple[str, str] | None = None) -> DataFrame:
    """Append each distinct full row once to the sink.

    The sink lies by the day of ``time_column`` and serves as the memory of what was seen:
    each batch is compared with the days that it touches, so nothing grows but the
    sink itself. ``forget_after`` = (time column, delay such as "2 days") keeps a bounded
    state instead and reads no sink: a repeat is then only dropped while its first copy
    is within the delay of the watermark."""
    spark = stream.sparkSession
    if forget_after is None:
        _run(stream.writeStream.foreachBatch(append_new_rows(sink, time_column)), checkpoint, available_now)
        return _stored_rows(spark, sink, stream.schema).select(*stream.columns)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    event_time, delay = forget_after
    distinct = (stream.withColumn("__row", _row_key(stream))
                .withColumn("__event_time", F.col(event_time).cast("timestamp"))
                .withWatermark("__event_time", delay)
                .dropDuplicatesWithinWatermark(["__row"]).select(*stream.columns))
    _run(distinct.writeStream.outputMode("append").format("parquet").option("path", sink),
         checkpoint, available_now)
    return spark.read.schema(stream.schema).parquet(sink)


# ------------------------------------------------------------- late rows
LATE_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("watermark", T.TimestampNTZType()),
])


def run_late_rows(stream: DataFrame, sink: str, checkpoint: str, *, delay_minutes: int = 60,
                  time_column: str = "updated_at", available_now: bool = True) -> DataFrame:
    """Rows that arrive after the event-time watermark has passed them.

    The watermark after each micro-batch is the greatest event time seen so
    far minus ``delay_minutes``; a row is late when its event time lies below
    the watermark in force when its batch arrives. The running maximum is
    kept with the sink (one small table), so a restarted query continues
    from it, and each batch's late rows are written under its batch id, so a
    replayed batch replaces rather than repeats its rows.
    """
    spark = stream.sparkSession
    marks = sink.rstrip("/") + "/_watermarks"
    rows_path = sink.rstrip("/") + "/rows"

    def write(batch: DataFrame, batch_id: int) -> None:
        try:
            previous = spark.read.schema(LATE_SCHEMA).parquet(marks).where(F.col("batch_id") < batch_id)
            mark = previous.agg(F.max("watermark")).first()[0]
        except AnalysisException:
            mark = None
        newest = batch.agg(F.max(time_column)).first()[0]
        if mark is not None:
            late = batch.where(F.col(time_column) < ts_literal(mark)).withColumn(
                "watermark", ts_literal(mark)).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            late.write.mode("overwrite").parquet(f"{rows_path}/batch={batch_id}")
        candidates = [m for m in (mark, newest - dt.timedelta(minutes=delay_minutes)
                                  if newest is not None else None) if m is not None]
        if candidates:
            spark.createDataFrame([(batch_id, max(candidates))], LATE_SCHEMA).write.mode(
                "overwrite").parquet(f"{marks}/batch={batch_id}")

    _run(stream.writeStream.foreachBatch(write), checkpoint, available_now)
    schema = T.StructType(list(stream.schema.fields) + [
        T.StructField("watermark", T.TimestampNTZType()), T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(schema).parquet(rows_path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


# ------------------------------------------------------------- alerts
STREAM_ALERT_SCHEMA = ("run_id timestamp_ntz, alert_time timestamp_ntz, table_name string, "
                       "column_name string, metric_type string, severity string, message string")


def results_to_alerts(results: DataFrame) -> DataFrame:
    """An alert for every FAIL result with a run id, stamped at alerting time."""
    fails = results.where((F.col("status") == S.FAIL) & F.col("run_id").isNotNull())
    return fails.select(
        "run_id", F.localtimestamp().alias("alert_time"), "table_name", "column_name",
        "metric_type", severity("metric_type").alias("severity"), alert_message().alias("message"))


def run_results_to_alerts(stream: DataFrame, sink: str, checkpoint: str, *,
                          available_now: bool = True) -> DataFrame:
    """Raise alerts continuously from a stream of results into an alert
    store; the file sink's commit log makes each alert land exactly once."""
    alerts = results_to_alerts(stream)
    _run(alerts.writeStream.outputMode("append").format("parquet").option("path", sink),
         checkpoint, available_now)
    return stream.sparkSession.read.schema(STREAM_ALERT_SCHEMA).parquet(sink)


# ------------------------------------------------------------- suite per batch
def run_suite_per_batch(stream: DataFrame, table_name: str, tables, rules, baseline, store, *,
                        first_run_id, checkpoint: str, as_of=None, available_now: bool = True) -> DataFrame:
    """Run the rule-driven suite on each micro-batch, the batch standing in
    for ``table_name``, and store one run per batch. Only the rules of the
    streamed table run (other tables do not change with the stream; the
    parents its references name are still read). A batch's run id is
    ``first_run_id`` plus its batch id in seconds, so a replayed batch
    replaces its own run. Freshness is judged at ``as_of``, by
    default the clock at each batch."""
    from ..plans.suite import run_suite
    from ..sources.tables import TableSet, normalize_name
    from ..operators.rules import collect_rules

    streamed = normalize_name(table_name)
    rule_list = [r for r in collect_rules(rules) if normalize_name(r.table_name) == streamed]
    start = dt.datetime.fromisoformat(str(first_run_id))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        run_id = start + dt.timedelta(seconds=batch_id)
        members = {n: tables.table(n) for n in tables.names() if n != tables.resolve(table_name)}
        members[table_name] = batch
        run_suite(TableSet(members, batch.sparkSession), rule_list, baseline, store,
                  as_of=as_of, run_id=run_id)

    _run(stream.writeStream.foreachBatch(per_batch), checkpoint, available_now)
    return store.summaries.read()


# Reference SQL (DuckDB, shop tables registered under their names) for the
# final sink contents of the order streams, judged at the start of 2027.
ORDER_WINDOWS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, updated_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, updated_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_rows,
       100.0::DOUBLE * count(*) FILTER (WHERE customer_id IS NULL) / count(*) AS null_customer_pct,
       max(updated_at) AS newest
FROM shop_orders WHERE updated_at IS NOT NULL GROUP BY ALL
"""

ORDER_FRESHNESS_SQL = """
WITH s AS (SELECT freshness_sla_minutes AS sla FROM table_metadata
           WHERE lower(trim(table_name)) = 'shop_orders' AND lower(trim(column_name)) = 'updated_at'
           ORDER BY rule_id LIMIT 1),
o AS (SELECT count(*) AS rows, max(updated_at) AS newest FROM shop_orders)
SELECT o.rows, o.newest, date_sub('minute', o.newest, TIMESTAMP '2027-01-01 00:00:00') AS age_minutes,
       CAST((SELECT sla FROM s) AS BIGINT) AS sla,
       CASE WHEN (SELECT sla FROM s) IS NULL OR o.newest IS NULL THEN 'SKIP'
            WHEN date_sub('minute', o.newest, TIMESTAMP '2027-01-01 00:00:00') <= (SELECT sla FROM s)
            THEN 'PASS' ELSE 'FAIL' END AS status
FROM o
"""

DISTINCT_ORDERS_SQL = "SELECT DISTINCT * FROM shop_orders"
