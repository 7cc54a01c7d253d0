"""Reconcile a table with its copy: which rows were lost, added or altered on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import quote


def reconcile(source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """Per value of ``key`` (NULL is one value) with rows that pair with no equal row on the
    other side: the key, missing_rows (of ``source``) and extra_rows (of ``copy``).

    Whole rows are compared, NULL and NaN equal to themselves, and each row pairs once.
    Equal rows are counted, plus on one side and minus on the other, so nothing is
    joined and rows that repeat often collapse before the shuffle."""
    signed = source.withColumn("side__", F.lit(1)).unionByName(copy.withColumn("side__", F.lit(-1)))
    rows = signed.groupBy(*[F.col(quote(c)) for c in source.columns]).agg(F.sum("side__").alias("surplus__"))
    only = lambda sign: F.sum(F.greatest(sign * F.col("surplus__"), F.lit(0)))
    return rows.where("surplus__ != 0").groupBy(F.col(quote(key))).agg(
        only(1).alias("missing_rows"), only(-1).alias("extra_rows"))
