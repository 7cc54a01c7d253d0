"""Compare how a value is distributed in one week and the week before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def running_sums(rows: DataFrame, by: str, order: str, columns: list[str]) -> DataFrame:
    """``rows`` with each of ``columns`` summed up to the row, in ``order`` within its ``by``.

    Rows are dealt to tasks by ranges, so a large group spreads over many. What earlier
    tasks hold of a group is added from their totals: one small row for each group and
    task that share rows."""
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.repartitionByRange(by, order).withColumn("task__", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(by).orderBy("task__").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(by, "task__").agg(*[F.sum(c).alias(c) for c in columns]).select(
        by, "task__", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}__") for c in columns])
    inside = Window.partitionBy(by, "task__").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(F.broadcast(totals), [by, "task__"]).withColumns(
        {c: F.sum(c).over(inside) + F.col(f"{c}__") for c in columns}).drop(
        "task__", *[f"{c}__" for c in columns])


def weekly_drift(rows: DataFrame, time: str, value: str, *, critical: float = 1.358) -> DataFrame:
    """Per week (from Monday) with rows in it and in the week before: week, row_count,
    previous_rows, distance (the greatest difference between the two weeks' shares of
    rows up to any value) and drifted (whether it is too great for chance).

    ``critical`` is the two-sample Kolmogorov-Smirnov factor, by default at 5 %. Rows without a
    time or with a NULL or NaN value are left out."""
    week = F.date_trunc("week", F.col(time)).cast("date")
    values = rows.where(F.col(time).isNotNull() & F.col(value).isNotNull() & ~F.isnan(value)).groupBy(
        week.alias("week"), F.col(value).cast("double").alias("value")).agg(F.count("*").alias("n"))
    none = F.lit(0).cast("long")
    # Each week's values count once for itself and once for the week after.
    both = values.select("week", "value", F.col("n").alias("now"), none.alias("before")).unionByName(
        values.select(F.date_add("week", 7).alias("week"), "value", none.alias("now"), F.col("n").alias("before")))
    both = both.groupBy("week", "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    sizes = both.groupBy("week").agg(F.sum("now").alias("row_count"), F.sum("before").alias("previous_rows"))
    sizes = sizes.where("row_count > 0 AND previous_rows > 0")
    apart = F.abs(F.col("now") / F.col("row_count") - F.col("before") / F.col("previous_rows"))
    found = running_sums(both, "week", "value", ["now", "before"]).join(sizes, "week").groupBy(
        "week", "row_count", "previous_rows").agg(F.max(apart).alias("distance"))
    n, m = F.col("row_count").cast("double"), F.col("previous_rows").cast("double")
    return found.withColumn("drifted", F.col("distance") > critical * F.sqrt((n + m) / (n * m)))


# Reference SQL (DuckDB) for the weekly drift of order amounts.
WEEKLY_AMOUNT_DRIFT_SQL = """
WITH o AS (SELECT CAST(date_trunc('week', updated_at) AS DATE) AS week, order_amount AS x FROM shop_orders
           WHERE updated_at IS NOT NULL AND order_amount IS NOT NULL AND NOT isnan(order_amount)),
     n AS (SELECT week, count(*) AS n FROM o GROUP BY week),
     pairs AS (SELECT a.week, a.n AS row_count, b.n AS previous_rows
               FROM n a JOIN n b ON b.week = CAST(a.week - INTERVAL 7 DAY AS DATE)),
     steps AS (SELECT p.*, x, sum(CASE WHEN o.week = p.week THEN 1 ELSE 0 END) AS a,
                      sum(CASE WHEN o.week = p.week THEN 0 ELSE 1 END) AS b
               FROM pairs p JOIN o ON o.week IN (p.week, CAST(p.week - INTERVAL 7 DAY AS DATE)) GROUP BY ALL),
     sums AS (SELECT *, sum(a) OVER w / row_count - sum(b) OVER w / previous_rows AS apart
              FROM steps WINDOW w AS (PARTITION BY week ORDER BY x))
SELECT week, row_count, previous_rows, max(abs(apart)) AS distance,
       max(abs(apart)) > 1.358 * sqrt((row_count + previous_rows) / (row_count * previous_rows)) AS drifted
FROM sums GROUP BY week, row_count, previous_rows
"""
