"""Statistics over daily series: trailing medians and a trend-plus-weekday regression."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trailing_median(dense: DataFrame, days: int, *, period: str = "period_start", value: str = "event_count",
                    out: str = "baseline_median") -> DataFrame:
    """For each day of ``dense`` with ``days`` predecessors, its value and the exact median of
    ``value`` over the ``days`` preceding days.

    ``dense`` must have a row for every calendar day. Each day's value is sent to itself
    (offset 0) and to the ``days`` later days whose windows hold it, and one aggregation per
    day takes the median of the offsets 1..``days``: the work is spread by day, with no
    ordering of the whole series in one task.
    """
    fanned = dense.select(F.col(value).alias("_v"),
                          F.explode(F.sequence(F.lit(0), F.lit(days))).alias("_k"), F.col(period).alias("_d"))
    before = F.col("_k") >= 1
    med = fanned.groupBy(F.date_add("_d", F.col("_k")).alias(period)).agg(
        F.max(F.when(~before, F.col("_v"))).alias(value),
        F.median(F.when(before, F.col("_v"))).alias(out),
        F.count(F.when(before, F.lit(1))).alias("_n"))
    return med.where((F.col("_n") == days) & F.col(value).isNotNull()).drop("_n")


def iso_weekday(day) -> F.Column:
    """ISO weekday, 1 for Monday through 7 for Sunday."""
    return (F.weekday(day) + F.lit(1)).cast("int")


def fit_trend_with_weekdays(dense: DataFrame, train_before, *, period: str = "period_start",
                            value: str = "event_count"):
    """Ordinary least squares ``y = a + b t + sum_w c_w [weekday = w]`` over the days before
    ``train_before``, with Monday as the reference weekday and ``t`` a day number.

    Fitted with Spark ML's normal-equation solver: the 8x8 Gram matrix is aggregated across
    the cluster and only that matrix is solved on the driver. Returns ``(frame, model)``; the
    frame carries ``t``, the feature vector and ``y`` for every day of ``dense``.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    # Fitted values do not change when t is shifted by a constant (the intercept absorbs it),
    # so t is measured from ``train_before``: no pass over the data is needed to find the first day.
    rows = dense.withColumn("t", F.datediff(F.col(period), F.lit(train_before)).cast("double"))
    wd = iso_weekday(F.col(period))
    dummies = [f"_wd{w}" for w in range(2, 8)]
    for w, name in zip(range(2, 8), dummies):
        rows = rows.withColumn(name, (wd == w).cast("double"))
    rows = rows.withColumn("y", F.col(value).cast("double"))
    assembled = VectorAssembler(inputCols=["t", *dummies], outputCol="features").transform(rows)
    train = assembled.where(F.col(period) < F.lit(train_before))
    model = LinearRegression(featuresCol="features", labelCol="y", solver="normal", regParam=0.0,
                             elasticNetParam=0.0, standardization=False, fitIntercept=True).fit(train)
    return assembled, model
