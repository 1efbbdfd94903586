"""Linear regression models for forecasting and imputing hourly PM2.5.

Both train on the hours before ``test_year`` and return predictions for later hours alongside the
``actual`` value, so every run can be evaluated on held-out data.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.clock import hour_number, hour_start
from airtally.items import ITEMS, columns
from airtally.operators.joins import prepare_lookup_table
from airtally.operators.reshape import per_item
from airtally.operators.timeline import (
    HOURLY_BLOCK_HOURS,
    block_window,
    hourly_values,
    assign_overlapping_blocks,
)
from airtally.operators.wind import filter_hourly_speeds
from airtally.sources.folders import materialize

# Minimal L2 regularisation to keep the fit well defined when features are collinear.
_RIDGE = 1e-4

# PM2.5 is roughly half of PM10. The imputation model fits the residual from this baseline.
_PM2_5_BASELINE_EXPR = "pm10 / 2"


def _fourier_features(*periods_in_hours: float) -> list[str]:
    """Return sine and cosine SQL expressions that model seasonality with the given periods."""
    angles = [f"2 * pi() * hour / {period}" for period in periods_in_hours]
    return [f"{func}({angle})" for angle in angles for func in ("sin", "cos")]


def _first_hour(year: int) -> int:
    return (date(year, 1, 1) - date(1970, 1, 1)).days * 24


def _learn(
    train_df: DataFrame, target: str, features: Sequence[str]
) -> tuple[Column, float]:
    """Fit a ridge regression on SQL expressions; return the prediction column and training MSE.

    Null features are treated as 0. An empty training set gives a constant prediction of 0.
    """
    if train_df.isEmpty():
        return F.lit(0.0), 0.0
    feature_exprs = [f"zeroifnull(double({feature}))" for feature in features]
    feature_cols = [f"feature_{index}" for index in range(len(feature_exprs))]
    labelled_df = train_df.selectExpr(target, *feature_exprs).toDF(
        "label", *feature_cols
    )
    assembled_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(labelled_df)
    model = LinearRegression(solver="normal", regParam=_RIDGE).fit(assembled_df)
    terms = (
        f"{weight}D * {expr}" for weight, expr in zip(model.coefficients, feature_exprs)
    )
    return (
        F.expr(f"{model.intercept}D + {' + '.join(terms)}"),
        model.summary.meanSquaredError,
    )


def _non_negative_hourly_values(graded: DataFrame, items: Sequence[str]) -> DataFrame:
    """Return hourly features with negatives clipped to 0, and unclipped PM2.5 as ``actual``."""
    clip_exprs = (
        f"IF({name} < 0, 0, {name}) AS {name}" for name in columns(items=items)
    )
    hourly = hourly_values(graded, items, stored=True)
    return hourly.selectExpr("station", "hour", "pm2_5 AS actual", *clip_exprs)


def forecast_pm2_5(
    graded: DataFrame, wind: DataFrame, test_year: int, horizon_hours: int = 6
) -> DataFrame:
    """Forecast each station's PM2.5 from its last 24 hours, network mean, wind and time of day.

    The model predicts the log growth factor. Every feature is available by the end of the hour
    ``horizon_hours`` before the target.
    """
    hourly = _non_negative_hourly_values(graded, ["PM2_5"]).filter("actual IS NOT NULL")
    network_means = hourly.groupBy("hour").agg(F.avg("pm2_5").alias("network"))
    wind_speeds = (
        filter_hourly_speeds(wind)
        .filter("average_wind_speed >= 0")
        .groupBy(hour_number("measured_at").alias("hour"))
        .agg(F.avg("average_wind_speed").alias("speed"))
    )

    def rolling_mean(col_name: str, start: int, end: int) -> Column:
        return F.avg(col_name).over(block_window("hour").rangeBetween(start, end))

    dataset = materialize(
        assign_overlapping_blocks(
            hourly, F.col("hour"), HOURLY_BLOCK_HOURS, before=23, after=horizon_hours
        )
        .withColumns(
            {
                "last_known": F.col("actual"),
                "actual": rolling_mean("actual", horizon_hours, horizon_hours),
                "recent": rolling_mean("pm2_5", -2, 0),
                "last_day": rolling_mean("pm2_5", -23, 0),
            }
        )
        .filter("own AND actual IS NOT NULL")
        .join(
            prepare_lookup_table(
                materialize(network_means.join(wind_speeds, "hour", "left"))
            ),
            "hour",
        )
        .withColumn("hour", F.col("hour") + horizon_hours)
    )
    features = [
        f"log1p({name})" for name in ("pm2_5", "recent", "last_day", "network", "speed")
    ]
    features += ["speed IS NULL", *_fourier_features(24, 12)]

    # Avoid leakage: the first test forecast is issued before the test year, so training ends there.
    test_start_hour = _first_hour(test_year)
    train_df = dataset.filter(F.col("hour") <= test_start_hour - horizon_hours)
    log_growth, mse = _learn(
        train_df, "log1p(greatest(actual, 0)) - log1p(pm2_5)", features
    )
    # Log-normal bias correction: adding half the variance converts the median to the mean.
    predicted = F.greatest(F.expm1(F.log1p("pm2_5") + log_growth + mse / 2), F.lit(0.0))
    return dataset.filter(F.col("hour") >= test_start_hour).select(
        "station",
        hour_start("hour").alias("hour_start"),
        "actual",
        "last_known",
        predicted.alias("predicted"),
    )


def impute_pm2_5(graded: DataFrame, test_year: int) -> DataFrame:
    """Impute PM2.5 from the other items' station values and network means for the same hour.

    Returns every hour with PM10 that is missing PM2.5 or falls in ``test_year`` or later. No
    feature uses PM2.5, so this also works for stations without a PM2.5 instrument.
    """
    predictor_items = [item for item in ITEMS if item != "PM2_5"]
    hourly = _non_negative_hourly_values(graded, ITEMS).filter("pm10 IS NOT NULL")
    network_means = hourly.groupBy("hour").agg(
        *per_item(predictor_items, network="avg({item})")
    )
    dataset = hourly.join(prepare_lookup_table(materialize(network_means)), "hour")

    features = [
        "pm10",
        *(f"pm10_network * {term}" for term in _fourier_features(24 * 365.25)),
    ]
    for name in columns(items=predictor_items):
        # The square root transform limits the influence of outliers from a faulty instrument.
        features += [f"sqrt(coalesce({name}, {name}_network))", f"{name}_network"]

    is_test = F.col("hour") >= _first_hour(test_year)
    is_measured = F.col("actual").isNotNull()
    correction, _ = _learn(
        dataset.filter(is_measured & ~is_test),
        f"pm2_5 - {_PM2_5_BASELINE_EXPR}",
        features,
    )
    predicted = F.greatest(F.expr(_PM2_5_BASELINE_EXPR) + correction, F.lit(0.0))
    return dataset.filter(is_test | ~is_measured).select(
        "station",
        hour_start("hour").alias("hour_start"),
        "actual",
        predicted.alias("predicted"),
    )
