"""Aggregate expressions for evaluating models and features. All support map-side partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, covar_pop, sqrt, try_divide, var_pop, when

from hazecast.functions.numbers import clip, zero_if_below
from hazecast.settings import CONSTANT_VARIANCE_THRESHOLD


def rmse(actual: Column, predicted: Column) -> Column:
    return sqrt(avg(F.pow(predicted - actual, 2)))


def error_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return `rmse`, `mae` and `r2`. R squared is clipped to [-1, 1], and is 0 if the actual values are constant."""
    variance = var_pop(actual)
    r_squared = 1 - try_divide(avg(F.pow(predicted - actual, 2)), variance)
    return [
        rmse(actual, predicted).alias("rmse"),
        avg(F.abs(predicted - actual)).alias("mae"),
        when(variance < CONSTANT_VARIANCE_THRESHOLD, 0.0)
        .otherwise(clip(r_squared, -1.0, 1.0))
        .alias("r2"),
    ]


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation over rows where both values are non-null, or null if either is constant."""
    both_non_null = x.isNotNull() & y.isNotNull()
    variance_x = var_pop(when(both_non_null, x))
    variance_y = var_pop(when(both_non_null, y))
    pearson_r = try_divide(covar_pop(x, y), sqrt(variance_x * variance_y))
    has_variance = (variance_x >= CONSTANT_VARIANCE_THRESHOLD) & (
        variance_y >= CONSTANT_VARIANCE_THRESHOLD
    )
    return when(has_variance, zero_if_below(clip(pearson_r, -1.0, 1.0), 1e-9))
