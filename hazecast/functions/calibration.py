"""Calibration of AQI values toward the baseline reported by a city's ground stations.

`level` is that baseline. It is null for uncalibrated cities, whose values pass through unchanged.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, sqrt, when

from hazecast.functions.aqi import clip_aqi

CURRENT_WEIGHT = 0.7
PREDICTED_WEIGHT = 0.3


def sqrt_calibrated(aqi: Column, level: Column) -> Column:
    """Calibrate for the three-day forecast: shrink values above 1.5 times `level` toward it, larger ones more."""
    weight = sqrt(level / aqi)
    return when(
        aqi > level * 1.5, clip_aqi(aqi * weight + level * (1 - weight))
    ).otherwise(aqi)


def damped_calibrated(aqi: Column, level: Column) -> Column:
    """Calibrate for the hourly forecast: high values keep 15% of their excess, low values move halfway to `level`."""
    return (
        when(aqi > level * 1.3, clip_aqi(level + (aqi - level) * 0.15))
        .when(aqi < level * 0.5, (aqi + level) / 2)
        .otherwise(aqi)
    )


def blend_forecast(current: Column, predicted: Column, level: Column) -> Column:
    """Return the weighted mean of calibrated current and predicted AQI, or the raw prediction if `current` is null."""
    blend = CURRENT_WEIGHT * sqrt_calibrated(
        current, level
    ) + PREDICTED_WEIGHT * sqrt_calibrated(predicted, level)
    return coalesce(blend, predicted)
