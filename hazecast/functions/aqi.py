"""Air Quality Index (AQI) expressions: conversion from PM2.5, health categories, advice and alert levels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, floor, get, lit, rint, when

from hazecast.functions.numbers import clip

MAX_AQI = 500.0
NOT_AVAILABLE = "N/A"

# US AQI breakpoints: lowest and highest PM2.5 in µg/m³, then lowest and highest index.
PM25_BREAKPOINTS = (
    (0.0, 9.0, 0, 50),
    (9.1, 35.4, 51, 100),
    (35.5, 55.4, 101, 150),
    (55.5, 125.4, 151, 200),
    (125.5, 225.4, 201, 300),
    (225.5, 325.4, 301, 400),
    (325.5, 425.4, 401, 500),
)

# The five health levels: US AQI upper bounds for the first four, then each level's labels, colour and advice.
LEVEL_UPPER_BOUNDS = (50, 100, 150, 200)
US_CATEGORIES = ("Good", "Moderate", "Unhealthy (sensitive)", "Unhealthy", "Hazardous")
INDEX_CATEGORIES = ("Good", "Fair", "Moderate", "Poor", "Very Poor")
COLORS = ("#00e400", "#ffff00", "#ff7e00", "#ff0000", "#7e0023")
ADVICE = (
    "The air is clean. Enjoy being outside.",
    "If you are sensitive to pollution, keep hard exercise outside short.",
    "Children, older people and anyone with heart or lung trouble should take it easy outside or wear a mask.",
    "The air can harm anyone. Stay inside where you can.",
    "The air is dangerous. Do not exercise outside at all.",
)

# Inclusive alert thresholds: (unhealthy, hazardous).
US_ALERT_THRESHOLDS = (150, 200)
INDEX_ALERT_THRESHOLDS = (4, 5)

_US_POINTS_PER_INDEX_STEP = 50
# Values above this are treated as US AQI, even for cities that use the 1-5 index.
_MAX_PLAUSIBLE_INDEX = 10
# Prevents floating-point error from pushing a value such as 35.4 or 0.15 across a rounding boundary.
_ROUNDING_EPSILON = 1e-9


def _interpolate_aqi(pm2_5: Column) -> Column:
    """Linearly interpolate the unrounded AQI, returning null outside the breakpoint bands."""
    return coalesce(
        *(
            when(
                pm2_5.between(pm_lo, pm_hi),
                (aqi_hi - aqi_lo) / (pm_hi - pm_lo) * (pm2_5 - pm_lo) + aqi_lo,
            )
            for pm_lo, pm_hi, aqi_lo, aqi_hi in PM25_BREAKPOINTS
        )
    )


def between_bands(pm2_5: Column) -> Column:
    """Check whether a concentration, such as 35.45, falls in the gap between two breakpoint bands."""
    return coalesce(
        pm2_5.between(0, PM25_BREAKPOINTS[-1][1]) & _interpolate_aqi(pm2_5).isNull(),
        lit(False),
    )


def pm25_aqi(pm2_5: Column, *, truncate: bool = False) -> Column:
    """Convert a PM2.5 concentration to US AQI, rounded to one decimal. Negative concentrations return null.

    Values between two bands return 0. With `truncate`, the input is first truncated to one decimal, as the
    standard prescribes, which closes those gaps.
    """
    if truncate:
        pm2_5 = floor(clip(pm2_5, -1.0, MAX_AQI) * 10 + _ROUNDING_EPSILON) / 10
    rounded = floor(_interpolate_aqi(pm2_5) * 10 + (0.5 + _ROUNDING_EPSILON)) / 10
    return when(pm2_5 > PM25_BREAKPOINTS[-1][1], MAX_AQI).when(
        pm2_5 >= 0, coalesce(rounded, lit(0.0))
    )


def unified_aqi(pm2_5: Column, index: Column) -> Column:
    """Compute US AQI from PM2.5, falling back to the rescaled 1-5 index."""
    return coalesce(pm25_aqi(pm2_5), index * _US_POINTS_PER_INDEX_STEP)


def clip_aqi(aqi: Column) -> Column:
    return clip(aqi, 0.0, MAX_AQI)


def current_aqi() -> Column:
    """Return a feature row's US AQI, falling back to its unscaled 1-5 index."""
    return coalesce("us_aqi", "aqi")


def advice_level(aqi: Column) -> Column:
    """Return the health level from 1 (good) to 5 (hazardous), always interpreting `aqi` on the US scale."""
    return sum(
        ((aqi > upper_bound).cast("int") for upper_bound in LEVEL_UPPER_BOUNDS), lit(1)
    )


def _lookup_by_level(level: Column, values: Sequence[str], default: str) -> Column:
    return coalesce(get(lit(list(values)), level - 1), lit(default))


def health_advice(aqi: Column) -> Column:
    return _lookup_by_level(advice_level(aqi), ADVICE, NOT_AVAILABLE)


def health_labels(aqi: Column, scale_1_5: Column) -> dict[str, Column]:
    """Return the `category` and `color` columns on the city's scale, plus `advice_level`."""
    on_index_scale = scale_1_5 & (aqi <= _MAX_PLAUSIBLE_INDEX)
    index = clip(rint(aqi), 1.0, 5.0).cast("int")
    level = advice_level(aqi)
    return {
        "category": when(
            on_index_scale, _lookup_by_level(index, INDEX_CATEGORIES, NOT_AVAILABLE)
        ).otherwise(_lookup_by_level(level, US_CATEGORIES, NOT_AVAILABLE)),
        "color": _lookup_by_level(
            when(on_index_scale, index).otherwise(level), COLORS, "gray"
        ),
        "advice_level": level,
    }


def alert_level(aqi: Column, scale_1_5: Column) -> Column:
    """Return `hazardous`, `unhealthy` or null. Unlike the categories, boundary values take the higher level."""
    unhealthy_threshold, hazardous_threshold = (
        when(scale_1_5, index_threshold).otherwise(us_threshold)
        for index_threshold, us_threshold in zip(
            INDEX_ALERT_THRESHOLDS, US_ALERT_THRESHOLDS
        )
    )
    return when(aqi >= hazardous_threshold, "hazardous").when(
        aqi >= unhealthy_threshold, "unhealthy"
    )
