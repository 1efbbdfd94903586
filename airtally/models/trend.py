"""Per-station air quality trends, controlling for wind and seasonality."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.operators.cleaning import filter_known_station_and_time
from airtally.operators.joins import prepare_lookup_table
from airtally.operators.reshape import aggregate_by_item
from airtally.operators.timeline import station_day_keys
from airtally.operators.wind import filter_hourly_speeds

# The regressors in elimination order, followed by the response (the daily mean).
_TERMS = ("sine", "cosine", "wind", "years", "mean")

# A regressor is collinear with the preceding ones if less than this fraction of its variance
# remains after they are eliminated.
_COLLINEARITY_TOLERANCE = 1e-12


def _solve_normal_equations(moments: DataFrame) -> DataFrame:
    """Solve each row's normal equations, given as covariance columns ``<a>_<b>``."""
    regressors = _TERMS[:-1]
    system = moments.withColumns(
        {f"{a}_variance": F.col(f"{a}_{a}") for a in regressors}
    )
    for num_eliminated, pivot in enumerate(regressors[:-1], start=1):
        system = system.withColumns(
            {
                f"{a}_{b}": F.expr(
                    f"{a}_{b} - try_divide({pivot}_{a} * {pivot}_{b}, {pivot}_{pivot})"
                )
                for a, b in combinations_with_replacement(_TERMS[num_eliminated:], 2)
            }
        )
    is_full_rank = " AND ".join(
        f"{a}_{a} > {_COLLINEARITY_TOLERANCE} * greatest({a}_variance, {_COLLINEARITY_TOLERANCE})"
        for a in regressors
    )
    return system.selectExpr(
        "*",
        f"IF({is_full_rank}, years_mean / years_years, NULL) AS trend_per_year",
        "try_divide(wind_mean - wind_years * trend_per_year, wind_wind) AS wind_effect",
    )


def wind_normalised_trend(
    graded: DataFrame, wind: DataFrame, min_days: int = 15
) -> DataFrame:
    """Regress daily means on time, daily wind speed and an annual harmonic, per item and station.

    A fit requires ``min_days`` days across at least two calendar years. Its coefficients are null
    if the regression has no unique solution.
    """
    daily_wind = (
        filter_hourly_speeds(wind)
        .groupBy(F.to_date("measured_at").alias("day"))
        .agg(F.avg("average_wind_speed").alias("wind"))
        .selectExpr(
            "*",
            "datediff(day, DATE '2017-01-01') / 365.25D AS years",
            "sin(2 * pi() * years) AS sine",
            "cos(2 * pi() * years) AS cosine",
        )
    )
    covariances = (
        F.expr(f"covar_pop({a}, {b}) AS {a}_{b}")
        for a, b in combinations_with_replacement(_TERMS, 2)
    )
    moments = (
        aggregate_by_item(
            filter_known_station_and_time(graded),
            station_day_keys(),
            mean="avg({item})",
        )
        .filter("mean IS NOT NULL")
        .join(prepare_lookup_table(daily_wind, wind.count()), "day")
        .groupBy("item", "station")
        .agg(
            F.expr("count(*) AS days"),
            F.expr("year(min(day)) < year(max(day)) AS spans_years"),
            *covariances,
        )
        .filter(f"spans_years AND days >= {min_days:d}")
    )
    return _solve_normal_equations(moments).select(
        "item", "station", "days", "trend_per_year", "wind_effect"
    )
