"""Profile stored features with summary statistics, histograms and correlations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    regr_count,
    row_number,
    sequence,
)

from hazecast.functions.statistics import correlation
from hazecast.operators.series import Series
from hazecast.schemas import NUMERIC_COLUMNS, STORE_KEY
from hazecast.settings import MIN_ROWS_TO_EXPLORE

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
STATISTICS = ("mean_value", "std_value", "min_value", *QUARTILES, "max_value")


def unpivot_features(
    df: DataFrame, id_columns: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot columns into `feature` and `value` rows. Unlike `DataFrame.unpivot`, this preserves partitioning by city."""
    stack_args = ", ".join(f"'{name}', double({name})" for name in features)
    return df.selectExpr(
        *id_columns, f"stack({len(features)}, {stack_args}) AS (feature, value)"
    )


def describe(history: Series, columns: Sequence[str]) -> DataFrame:
    """Compute exact statistics per city and `feature`, including the non-null count and the city's `n_rows`."""
    moments = (
        expr(
            f"""struct(count({name}) AS n_values, avg({name}) AS mean_value, stddev_samp({name}) AS std_value,
                       double(min({name})) AS min_value, double(max({name})) AS max_value) AS _moments_{name}"""
        )
        for name in columns
    )
    values = {f"_quartiles_{name}": col(name) for name in columns}
    wide = history.summary(
        [count("*").alias("n_rows"), *moments], values, list(QUARTILES.values())
    )
    stack_args = ", ".join(
        f"'{name}', _moments_{name}, _quartiles_{name}" for name in columns
    )
    long = wide.selectExpr(
        "city",
        "n_rows",
        f"stack({len(columns)}, {stack_args}) AS (feature, moments, quartiles)",
    )
    quartiles = (f"quartiles[{i}] AS {name}" for i, name in enumerate(QUARTILES))
    return long.selectExpr("city", "feature", "n_rows", "moments.*", *quartiles)


def summary(history: Series) -> DataFrame:
    """Summarize every numeric column for cities with at least `MIN_ROWS_TO_EXPLORE` rows."""
    stats = describe(history, NUMERIC_COLUMNS).where(
        col("n_rows") >= MIN_ROWS_TO_EXPLORE
    )
    return stats.select("city", "feature", "n_values", *STATISTICS)


def _eligible_aqi_values(history: Series) -> DataFrame:
    """Return the non-null US AQI values of cities with enough rows, along with each city's min and max."""
    totals = history.with_totals(
        {"n_rows": count("*"), "low": F.min("us_aqi"), "high": F.max("us_aqi")}
    )
    return totals.rows.where(f"n_rows >= {MIN_ROWS_TO_EXPLORE} AND us_aqi IS NOT NULL")


def aqi_series(history: Series) -> Series:
    """Return each city's AQI time series for plotting."""
    return history.holding(_eligible_aqi_values(history).select(*STORE_KEY, "us_aqi"))


def aqi_histogram(history: Series, bins: int = 30) -> DataFrame:
    """Compute an equal-width histogram over each city's AQI range, keeping empty bins. A constant AQI gets a range of 1."""
    margin = "if(low = high, 0.5D, 0D)"
    values = _eligible_aqi_values(history).selectExpr(
        "city", "us_aqi", f"low - {margin} AS lo", f"high + {margin} AS hi"
    )
    bin_no = expr(
        f"int(least(floor(try_divide({bins} * (us_aqi - lo), hi - lo)), {bins - 1})) AS bin_no"
    )
    bin_counts = values.groupBy("city", "lo", "hi", bin_no).count()
    histograms = bin_counts.groupBy("city", "lo", "hi").agg(
        expr("map_from_entries(collect_list((bin_no, count))) AS counts")
    )
    return histograms.withColumn(
        "bin_no", explode(sequence(lit(0), lit(bins - 1)))
    ).selectExpr(
        "city",
        "bin_no",
        f"lo + bin_no * (hi - lo) / {bins} AS bin_low",
        f"lo + (bin_no + 1) * (hi - lo) / {bins} AS bin_high",
        "coalesce(try_element_at(counts, bin_no), 0) AS n_values",
    )


def aqi_correlations(history: Series) -> DataFrame:
    """Rank each city's other numeric columns by their absolute correlation with the US AQI."""
    features = [name for name in NUMERIC_COLUMNS if name != "us_aqi"]
    correlations = (
        unpivot_features(history.rows, ["city", "us_aqi"], features)
        .groupBy("city", "feature")
        .agg(
            count("*").alias("n_rows"),
            regr_count("value", "us_aqi").alias("n_pairs"),
            correlation(col("value"), col("us_aqi")).alias("correlation"),
        )
    )
    rank_window = Window.partitionBy("city").orderBy(
        F.round(F.abs("correlation"), 6).desc_nulls_last(), "feature"
    )
    eligible = correlations.where(col("n_rows") >= MIN_ROWS_TO_EXPLORE).drop("n_rows")
    return eligible.withColumn("strength_rank", row_number().over(rank_window))


def pooled_profile(df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Profile every numeric column across all cities, estimating quartiles and distinct counts with mergeable sketches."""
    quantiles = ", ".join(map(str, QUARTILES.values()))
    stat_exprs = (
        f"""struct('{name}' AS feature, count({name}) AS n_values, double(min({name})) AS min_value,
                   double(max({name})) AS max_value, avg({name}) AS mean_value,
                   percentile_approx(double({name}), array({quantiles}), {accuracy}) AS quartiles,
                   hll_sketch_estimate(hll_sketch_agg(if({name} IS NULL, NULL, xxhash64({name})), 14)) AS n_distinct)"""
        for name in NUMERIC_COLUMNS
    )
    profile = df.agg(array(*map(expr, stat_exprs)).alias("columns")).select(
        inline("columns")
    )
    quartiles = (f"quartiles[{i}] AS {name}" for i, name in enumerate(QUARTILES))
    return profile.selectExpr(
        "feature",
        "n_values",
        "min_value",
        "max_value",
        "mean_value",
        *quartiles,
        "n_distinct",
    )
