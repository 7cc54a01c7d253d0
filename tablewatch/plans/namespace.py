"""Setting up a monitoring namespace in the Spark catalog."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..session import new_work_dir, prepare

# The column that the customer table gains after its first load; rows loaded
# before it take its default.
ADDED_COLUMN = ("shop_customers", "dummy_column_schema_drift", "TINYINT", "0")


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_namespace(spark: SparkSession, location: str, name: str | None = None) -> str:
    """Create a database at ``location`` holding the control tables."""
    name = name or f"tablewatch_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    for table, schema in S.CONTROL_TABLES.items():
        if table == "table_metadata":
            continue
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{name}`.`{table}` ({_ddl(schema)}) USING parquet")
    return name


def create_table(spark: SparkSession, namespace: str, table: str, df: DataFrame,
                 without: tuple[str, ...] = ()) -> None:
    """Create ``table`` with the DataFrame's schema, minus the columns ``without``."""
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields
                    if f.name not in without)
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{table}` ({ddl}) USING parquet")


def load_table(spark: SparkSession, namespace: str, table: str, df: DataFrame) -> None:
    """Append the rows of ``df`` to ``table`` unchanged, creating it if needed."""
    create_table(spark, namespace, table, df)
    stored = spark.table(f"`{namespace}`.`{table}`").columns
    df.select(*[F.col(f"`{c}`") for c in stored]).write.insertInto(f"`{namespace}`.`{table}`")


def add_column_default(spark: SparkSession, namespace: str, table: str, column: str, dtype: str,
                       default: str) -> None:
    """Add a column whose default existing rows take."""
    spark.sql(f"ALTER TABLE `{namespace}`.`{table}` ADD COLUMNS (`{column}` {dtype} DEFAULT {default})")


def replace_rules(spark: SparkSession, namespace: str, rules: DataFrame) -> None:
    """Replace the whole rule set."""
    rules.write.mode("overwrite").format("parquet").saveAsTable(f"`{namespace}`.`table_metadata`")


def catalog_columns(spark: SparkSession, namespace: str) -> DataFrame:
    """(table, column) of every table in the namespace, from the catalog."""
    rows = []
    for t in spark.catalog.listTables(namespace):
        for c in spark.catalog.listColumns(f"`{namespace}`.`{t.name}`"):
            rows.append((t.name, c.name))
    return spark.createDataFrame(rows, S.BASELINE)


def capture_namespace_baseline(spark: SparkSession, namespace: str) -> DataFrame:
    """Snapshot the namespace's columns as the new baseline (replacing it)
    and return the stored snapshot."""
    snapshot = catalog_columns(spark, namespace).distinct()
    staging = f"`{namespace}`.`table_schema_baseline_staging`"
    snapshot.write.mode("overwrite").format("parquet").saveAsTable(staging)
    spark.table(staging).write.insertInto(f"`{namespace}`.`table_schema_baseline`", overwrite=True)
    spark.sql(f"DROP TABLE {staging}")
    return spark.table(f"`{namespace}`.`table_schema_baseline`")


def setup_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shop tables and rules into a new namespace, add the later
    column with its default, replace the rule set, capture the baseline."""
    prepare(spark)
    base = data_dir.rstrip("/")
    ns = create_namespace(spark, new_work_dir(spark, "namespace"))
    table, column, dtype, default = ADDED_COLUMN
    customers = spark.read.parquet(f"{base}/{table}.parquet")
    create_table(spark, ns, table, customers, without=(column,))
    add_column_default(spark, ns, table, column, dtype, default)
    load_table(spark, ns, table, customers)
    load_table(spark, ns, "shop_orders", spark.read.parquet(f"{base}/shop_orders.parquet"))
    replace_rules(spark, ns, spark.read.parquet(f"{base}/table_metadata.parquet"))
    return capture_namespace_baseline(spark, ns)
