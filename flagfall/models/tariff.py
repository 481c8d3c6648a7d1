"""Monthly tariff estimation from metered trips, to show when and how prices changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, covar_pop, sqrt, var_pop, when

from flagfall.functions.metrics import pickup_month, total_trips
from flagfall.operators.cleaning import filter_plausible_durations, valid_trips

STANDARD_RATE_CODE = 1
# Miles and minutes are collinear if 1 - R^2 is at most this value, so their coefficients are not identifiable.
_COLLINEARITY_TOLERANCE = 1e-12


def tariff_fit(raw_trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Fit fare = base_fare + per_mile * miles + per_minute * minutes for each month by least squares.

    Two predictors allow a closed-form solution from means and covariances, so one aggregation fits all
    months. The coefficients are null where the fit is not unique. This reads raw rows because staging
    would round an invalid rate code such as 1.4 to the standard one.
    """
    metered_trips = filter_plausible_durations(
        valid_trips(raw_trips.filter(col("ratecodeid") == STANDARD_RATE_CODE))
    )
    x = col("trip_distance")
    t = col("seconds") / 60
    y = col("fare_amount")
    var_x = var_pop(x)
    var_t = var_pop(t)
    var_y = var_pop(y)
    cov_xt = covar_pop(x, t)
    cov_xy = covar_pop(x, y)
    cov_ty = covar_pop(t, y)

    determinant = var_x * var_t - cov_xt * cov_xt
    is_full_rank = (
        (F.min(x) < F.max(x))
        & (F.min(t) < F.max(t))
        & (determinant > _COLLINEARITY_TOLERANCE * var_x * var_t)
    )
    per_mile = when(is_full_rank, (cov_xy * var_t - cov_ty * cov_xt) / determinant)
    per_minute = when(is_full_rank, (cov_ty * var_x - cov_xy * cov_xt) / determinant)
    return (
        metered_trips.groupBy(pickup_month())
        .agg(
            total_trips(),
            (avg(y) - per_mile * avg(x) - per_minute * avg(t)).alias("base_fare"),
            per_mile.alias("per_mile"),
            per_minute.alias("per_minute"),
            sqrt(F.abs(var_y - per_mile * cov_xy - per_minute * cov_ty)).alias("rmse"),
        )
        .filter(col("total_trips") >= min_trips)
    )
