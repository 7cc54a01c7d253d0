"""Setting up a monitoring namespace in the catalog."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tablewatch import schemas as S
from tablewatch.plans import jobs, namespace


def test_setup_loads_tables_and_captures_baseline(spark, sf001):
    rows = [(r.table_name, r.column_name) for r in namespace.setup_namespace(spark, sf001).collect()]
    assert len(rows) == len(set(rows))
    tables = Counter(t for t, _ in rows)
    assert tables["shop_customers"] == 5 and tables["shop_orders"] == 4
    assert tables["table_metadata"] == 10
    for name, schema in S.CONTROL_TABLES.items():
        if name != "table_metadata":
            assert {c for t, c in rows if t == name} == set(schema.fieldNames())
    assert ("shop_customers", "dummy_column_schema_drift") in rows


def test_added_column_takes_its_default(spark, sf001, tmp_path):
    ns = namespace.create_namespace(spark, str(tmp_path / "ns"))
    customers = spark.read.parquet(f"{sf001}/shop_customers.parquet")
    column = "dummy_column_schema_drift"
    namespace.load_table(spark, ns, "shop_customers", customers.drop(column))
    namespace.add_column_default(spark, ns, "shop_customers", column, "TINYINT", "0")
    stored = spark.table(f"`{ns}`.`shop_customers`")
    assert stored.count() == customers.count()
    assert {r[0] for r in stored.select(column).distinct().collect()} == {0}
    # Rows loaded from then on keep their own values, NULL too.
    late = customers.limit(3).withColumn(column, F.lit(None).cast("tinyint"))
    namespace.load_table(spark, ns, "shop_customers", late)
    assert spark.table(f"`{ns}`.`shop_customers`").where(F.col(column).isNull()).count() == 3
    first = namespace.capture_namespace_baseline(spark, ns).collect()
    again = namespace.capture_namespace_baseline(spark, ns).collect()
    assert sorted(first) == sorted(again)


def test_list_columns_and_baseline(spark, sf001):
    cols = {(r.table_name, r.column_name): (r.position, r.data_type)
            for r in jobs.live_columns(spark, sf001).collect()}
    assert cols[("shop_orders", "updated_at")] == (4, "timestamp_ntz")
    assert cols[("shop_customers", "dummy_column_schema_drift")] == (5, "tinyint")
    assert cols[("shop_orders", "order_amount")] == (3, "float")
    snapshot = {(r.table_name, r.column_name) for r in jobs.baseline_snapshot(spark, sf001).collect()}
    assert snapshot == set(cols)


def test_scan_by_name_and_unknown_name(spark, sf001):
    import pytest

    from tablewatch.plans import analysis

    df = analysis.scan(spark, sf001, "  SHOP_Orders ")
    assert df.columns == ["order_id", "customer_id", "order_amount", "updated_at"]
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "bigint", "float",
                                                                     "timestamp_ntz"]
    with pytest.raises(KeyError):
        analysis.scan(spark, sf001, "no_such_table")
