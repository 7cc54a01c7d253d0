"""Models learned from the result history: next-day volume forecasts and
anomaly scores of stored metric values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas as S

KEY = S.CHECK_KEY


def daily_volumes(results: DataFrame) -> DataFrame:
    """One volume per table and day: the mean measured row count of that
    day's volume checks."""
    vol = results.where((F.col("metric_type") == S.VOLUME) & F.col("metric_value").isNotNull()
                        & F.col("run_id").isNotNull() & F.col("table_name").isNotNull())
    return vol.groupBy("table_name", F.to_date("run_id").alias("day")).agg(
        F.avg("metric_value").alias("volume"))


def _fit(days: DataFrame) -> DataFrame:
    """Per table, the least-squares line through its volumes by day, or their mean if
    there is one day only, and the standard deviation of what the line leaves."""
    x = F.unix_date("day").cast("double")
    fit = days.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("days"), F.regr_slope(F.col("volume"), x).alias("slope"),
        F.regr_intercept(F.col("volume"), x).alias("intercept"), F.avg("volume").alias("mean"),
        F.regr_r2(F.col("volume"), x).alias("r2"), F.regr_syy(F.col("volume"), x).alias("syy"))
    # What a line leaves of the squares is their share 1 - r2; r2 is NULL or 1 for a constant.
    left = F.col("syy") * (1 - F.coalesce("r2", F.lit(0.0)))
    return fit.select(
        "table_name", "days", "slope", F.coalesce("slope", F.lit(0.0)).alias("per_day"),
        F.when(F.col("slope").isNull(), F.col("mean")).otherwise(F.col("intercept")).alias("base"),
        F.when(F.col("days") > 1, F.sqrt(F.greatest(left, F.lit(0.0)) / (F.col("days") - 1))).alias("residual_std"))


def volume_forecast(results: DataFrame, history_days: int | None = None,
                    band_sigmas: float = 3.0) -> DataFrame:
    """Next-day volume per table from a least-squares line over its history (or the last
    ``history_days`` days present), with a band of ``band_sigmas`` residual standard
    deviations. ``last_in_band`` says whether the last day lies within the band of the
    line fitted on the days before it; it is NULL with fewer than three of these."""
    age = F.row_number().over(Window.partitionBy("table_name").orderBy(F.col("day").desc()))
    recent = daily_volumes(results).withColumn("age", age)
    if history_days is not None:
        recent = recent.where(F.col("age") <= history_days)
    last = recent.where("age = 1").select("table_name", F.col("day").alias("last_day"),
                                          F.col("volume").alias("last_volume"))
    before = _fit(recent.where("age > 1")).select(
        "table_name", F.col("days").alias("b_days"), F.col("per_day").alias("b_per_day"),
        F.col("base").alias("b_base"), F.col("residual_std").alias("b_std"))
    expected = F.col("b_per_day") * F.unix_date("last_day") + F.col("b_base")
    # A perfect line has no spread; leave room for rounding.
    room = F.greatest(band_sigmas * F.col("b_std"), 1e-9 * F.abs(expected))
    next_day = F.date_add("last_day", 1)
    forecast = F.col("per_day") * F.unix_date(next_day) + F.col("base")
    band = F.coalesce(F.col("residual_std"), F.lit(0.0)) * band_sigmas
    return _fit(recent).join(last, "table_name").join(before, "table_name", "left").select(
        "table_name", F.col("days").cast("bigint").alias("days"), "last_day", "last_volume",
        next_day.alias("forecast_day"), forecast.alias("forecast"),
        (forecast - band).alias("lower"), (forecast + band).alias("upper"), "slope", "residual_std",
        F.when(F.col("b_days") >= 3, F.abs(F.col("last_volume") - expected) <= room).alias("last_in_band"))


def anomaly_scores(results: DataFrame) -> DataFrame:
    """Score every run's metric value by its distance from the mean of the check's earlier
    runs, in their standard deviations, and rank the values of each run, the most unusual
    first. After a constant history any other value scores very high. A check's first two
    runs have no score."""
    values = (results.where(F.col("metric_value").isNotNull() & F.col("run_id").isNotNull())
              .groupBy(*KEY, "run_id").agg(F.avg("metric_value").alias("metric_value")))
    earlier = Window.partitionBy(*KEY).orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    value = F.col("metric_value")
    known = F.count(value).over(earlier) >= 2
    scored = values.select(
        *KEY, "run_id", "metric_value", F.when(known, F.avg(value).over(earlier)).alias("model_mean"),
        F.when(known, F.stddev_samp(value).over(earlier)).alias("model_std"))
    # Beyond rounding, no spread is taken as smaller than a billionth of the mean.
    least = 1e-9 * F.greatest(F.lit(1.0), F.abs("model_mean"))
    scored = scored.withColumn("score", F.abs(value - F.col("model_mean")) / F.greatest("model_std", least))
    by_run = Window.partitionBy("run_id").orderBy(F.desc_nulls_last("score"))
    return scored.withColumn("rank_in_run", F.when(F.col("score").isNotNull(), F.rank().over(by_run)))
