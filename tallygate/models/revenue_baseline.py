"""Forecast daily revenue as a baseline independent of either feed's figures for that day."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, dayofmonth, greatest, lit, median, unix_date

from tallygate.models.classifier import feature_vector, one_hot

# On unscaled features, this penalty shrinks a slope fitted on only a few weeks of data to nearly
# zero, but barely affects one fitted on many months.
RIDGE_PENALTY = 0.001
REWEIGHT_ITERATIONS = 3

# Days whose absolute residual exceeds this multiple of the median are downweighted proportionally.
OUTLIER_RESIDUAL_THRESHOLD = 2.0


def _features(years: Column) -> Column:
    weekdays = one_hot(F.weekday("day"), 7)
    weekday_trends = (years * weekday.cast("int") for weekday in weekdays)
    return feature_vector([*weekdays, *weekday_trends, years, dayofmonth("day") == 1])


def forecast(history: DataFrame, days: DataFrame) -> DataFrame:
    """Add `expected_amount` for each `day`, fitted on the materialized daily revenue `history`.

    The model has an intercept and linear trend per weekday, plus a first-of-month effect. It is
    refitted with Huber weights so that a sale or outage doesn't bias a weekday's estimate.
    """
    mean_day, amount_scale = history.agg(
        avg(unix_date("day")), avg(F.abs("paid_amount")).cast("double")
    ).first()
    if not amount_scale:
        return days.withColumn("expected_amount", lit(0.0))

    years = (unix_date("day") - mean_day) / 365
    examples = history.select(
        _features(years), (col("paid_amount") / amount_scale).alias("label")
    )
    regression = LinearRegression(
        solver="normal",
        regParam=RIDGE_PENALTY,
        standardization=False,
        weightCol="weight",
    )
    model = regression.fit(examples.withColumn("weight", lit(1.0)))
    for _ in range(REWEIGHT_ITERATIONS):
        fitted = model.transform(examples)
        residual = F.abs(col("label") - col("prediction"))
        threshold = lit(
            OUTLIER_RESIDUAL_THRESHOLD * fitted.agg(median(residual)).first()[0] + 1e-9
        )
        weighted = fitted.withColumn(
            "weight", threshold / greatest(residual, threshold)
        )
        model = regression.fit(weighted.drop("prediction"))

    predictions = model.transform(days.select("*", _features(years)))
    return predictions.select(
        *days.columns, (col("prediction") * amount_scale).alias("expected_amount")
    )
