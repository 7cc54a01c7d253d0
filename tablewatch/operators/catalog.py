"""Live schemas, baseline snapshots and schema drift.

Live columns come from the tables' schemas (metadata only, no data is read)
and are turned into a small DataFrame, so drift and coverage are joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas as S
from ..functions.expressions import drift_details, norm
from ..sources.tables import TableSet

CATALOG = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("data_type", T.StringType()),
])


def schema_rows(name: str, schema: T.StructType) -> list[tuple]:
    """(table, column, position, type) rows of a schema."""
    return [(name, f.name, i, f.dataType.simpleString()) for i, f in enumerate(schema.fields, start=1)]


def list_columns(tables: TableSet, names: list[str] | None = None) -> DataFrame:
    """One row per live column: table, column as stored, position from 1 and
    the simple type name."""
    rows = []
    for name in names or tables.names():
        rows.extend(schema_rows(name, tables.schema(name)))
    return tables.spark.createDataFrame(rows, CATALOG)


def capture_baseline(tables: TableSet, names: list[str] | None = None) -> DataFrame:
    """The column names of every listed table, as a baseline snapshot."""
    return list_columns(tables, names).select("table_name", "column_name").distinct()


def schema_drift(rule_tables: DataFrame, catalog: DataFrame, baseline: DataFrame) -> DataFrame:
    """Missing and extra column names per rule table.

    ``rule_tables`` holds table names as written (one row each); baseline rows
    and live tables match them trimmed and ignoring case. Names compare
    case-sensitively; repeated baseline rows count once. Lists sort by code
    point.
    """
    keys = rule_tables.select("table_name", norm("table_name").alias("t_key"))
    live = catalog.select(norm("table_name").alias("t_key"), "column_name")
    base = baseline.select(norm("table_name").alias("t_key"), "column_name").distinct()
    live_names = keys.join(live, "t_key").select("table_name", "column_name", F.lit(True).alias("live"))
    base_names = keys.join(base, "t_key").select("table_name", "column_name", F.lit(True).alias("base"))
    both = live_names.join(base_names, ["table_name", "column_name"], "full")
    per_table = both.groupBy("table_name").agg(
        F.array_sort(F.collect_set(F.when(F.col("live").isNull(), F.col("column_name")))).alias("missing"),
        F.array_sort(F.collect_set(F.when(F.col("base").isNull(), F.col("column_name")))).alias("extra"),
    )
    empty = F.array().cast("array<string>")
    out = keys.select("table_name").join(per_table, "table_name", "left").select(
        "table_name",
        F.coalesce("missing", empty).alias("missing"),
        F.coalesce("extra", empty).alias("extra"))
    drift = (F.size("missing") + F.size("extra")).cast("bigint")
    return out.select(
        "table_name", drift.alias("drift"), "missing", "extra",
        F.lit(S.NO_SCHEMA_DRIFT).alias("threshold_value"),
        F.when(drift == 0, S.PASS).otherwise(S.FAIL).alias("status"),
        drift_details(F.col("missing"), F.col("extra")).alias("details"))


def type_drift(catalog: DataFrame, typed_baseline: DataFrame) -> DataFrame:
    """Columns whose type changed between a typed baseline and the live tables.

    Both inputs hold (table_name, column_name, data_type). Tables and columns
    match trimmed and ignoring case; columns present on one side only are
    reported with a NULL type on the other.
    """
    live = catalog.select(norm("table_name").alias("t_key"), norm("column_name").alias("c_key"),
                          F.col("table_name").alias("live_table"), F.col("column_name").alias("live_column"),
                          F.col("data_type").alias("live_type"))
    base = typed_baseline.select(norm("table_name").alias("t_key"), norm("column_name").alias("c_key"),
                                 F.col("table_name").alias("base_table"),
                                 F.col("column_name").alias("base_column"),
                                 F.col("data_type").alias("baseline_type"))
    tables = live.select("t_key").distinct().join(base.select("t_key").distinct(), "t_key")
    joined = base.join(live, ["t_key", "c_key"], "full").join(tables, "t_key")
    return joined.where(~F.col("baseline_type").eqNullSafe(F.col("live_type"))).select(
        F.coalesce("live_table", "base_table").alias("table_name"),
        F.coalesce("live_column", "base_column").alias("column_name"),
        "baseline_type", "live_type",
        F.when(F.col("baseline_type").isNull(), "ADDED")
        .when(F.col("live_type").isNull(), "DROPPED").otherwise("TYPE_CHANGED").alias("change"))


def typed_drift(catalog: DataFrame, captures: DataFrame) -> DataFrame:
    """Differences between each table's newest typed capture and its live columns:
    table_name, column_name, change (TYPE_CHANGED, MISSING or EXTRA), baseline_type and
    live_type. ``captures`` holds table_name, column_name, data_type and captured_at.

    Names match exactly. Every captured table counts; one that isn't in ``catalog`` has no
    columns left."""
    newest = captures.groupBy("table_name").agg(F.max("captured_at").alias("captured_at"))
    base = captures.join(newest, ["table_name", "captured_at"]).select(
        "table_name", "column_name", F.col("data_type").alias("baseline_type")).distinct()
    live = catalog.join(newest.select("table_name"), "table_name", "left_semi").select(
        "table_name", "column_name", F.col("data_type").alias("live_type"))
    return base.join(live, ["table_name", "column_name"], "full").where(
        ~F.col("baseline_type").eqNullSafe(F.col("live_type"))).select(
        "table_name", "column_name", F.when(F.col("baseline_type").isNull(), "EXTRA").when(
            F.col("live_type").isNull(), "MISSING").otherwise("TYPE_CHANGED").alias("change"),
        "baseline_type", "live_type")


def unmonitored_columns(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """Live columns of rule-named tables that no rule of that table names as
    its column (reference targets do not count). Names match trimmed and
    ignoring case."""
    named_tables = rules.where(F.col("table_name").isNotNull()).select(
        norm("table_name").alias("t_key")).distinct()
    named_columns = rules.where(F.col("column_name").isNotNull()).select(
        norm("table_name").alias("t_key"), norm("column_name").alias("c_key")).distinct()
    live = catalog.select("table_name", "column_name", norm("table_name").alias("t_key"),
                          norm("column_name").alias("c_key"))
    return (live.join(named_tables, "t_key", "left_semi")
            .join(named_columns, ["t_key", "c_key"], "left_anti")
            .select("table_name", "column_name"))
