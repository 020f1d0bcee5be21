"""DuckDB reference queries for the expected results of `hazecast.plans.training_data`."""

from hazecast.plans.common_sql import CURRENT_ROWS, expand_template
from hazecast.schemas import FEATURES

ROLLING_MEAN_24 = f"""
    SELECT city, ts, (count(us_aqi) OVER day)::INT AS n_values,
           CASE WHEN count(us_aqi) OVER day = 24 THEN avg(us_aqi) OVER day END AS mean_24
    FROM ({CURRENT_ROWS}) WINDOW day AS (PARTITION BY city ORDER BY ts ROWS 23 PRECEDING)"""


def with_shifted_targets(source_sql: str) -> str:
    target_template = """CASE WHEN n_rows < 96 THEN target_aqi_d@
        WHEN count(us_aqi) OVER d@ = 24 THEN avg(us_aqi) OVER d@ END AS target_aqi_d@"""
    window_template = "d@ AS (PARTITION BY city ORDER BY ts ROWS BETWEEN 24 * @ FOLLOWING AND 24 * @ + 23 FOLLOWING)"
    return f"""
        SELECT * REPLACE ({expand_template(target_template, "123")})
        FROM (SELECT *, count(*) OVER (PARTITION BY city) AS n_rows FROM ({source_sql}))
        WINDOW {expand_template(window_template, "123")}"""


def training_matrix_sql(
    labelled_sql: str, feature: str = "coalesce(@, median(@) OVER whole, 0)"
) -> str:
    """Build SQL for the labelled rows per city and horizon, applying the `feature` template to each feature column."""
    return f"""
        WITH sourced AS (
            SELECT * REPLACE ({expand_template(feature + "::DOUBLE AS @", (*FEATURES, "us_aqi"))}),
                   CASE WHEN count(target) OVER whole > 0 THEN 'target'
                        WHEN count(us_aqi) OVER whole > 0 THEN 'us_aqi' ELSE 'aqi' END AS label_source,
                   CASE WHEN count(target) OVER whole > 0 THEN target
                        WHEN count(us_aqi) OVER whole > 0 THEN us_aqi ELSE aqi END AS label
            FROM (SELECT *, unnest([1, 2, 3]) AS horizon,
                         unnest([target_aqi_d1, target_aqi_d2, target_aqi_d3]) AS target
                  FROM ({labelled_sql}))
            WINDOW whole AS (PARTITION BY city, horizon))
        SELECT city, horizon, ts, label_source, label, {expand_template("@", FEATURES)},
               if(label_source = 'target', NULL, us_aqi) AS us_aqi
        FROM sourced WHERE label IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY city, horizon) >= 10"""


def trainable_rows_sql(source_sql: str) -> str:
    return f"SELECT * FROM ({with_shifted_targets(source_sql)}) WHERE n_rows >= 20"


SHIFTED_TARGETS = f"""
    SELECT city, ts, n_rows >= 96 AS recomputed, target_aqi_d1, target_aqi_d2, target_aqi_d3
    FROM ({with_shifted_targets(CURRENT_ROWS)})"""

_TARGET_TIME_WINDOW = """d@ AS (PARTITION BY city ORDER BY epoch_us(ts)
    RANGE BETWEEN 24 * @ * 3600000000 FOLLOWING AND (24 * @ + 23) * 3600000000 FOLLOWING)"""

SHIFTED_TARGETS_BY_TIME = f"""
    SELECT city, ts, {expand_template("count(us_aqi) OVER d@ AS n_d@", "123")},
           {expand_template("CASE WHEN count(us_aqi) OVER d@ >= 24 THEN avg(us_aqi) OVER d@ END AS target_aqi_d@", "123")}
    FROM ({CURRENT_ROWS}) WINDOW {expand_template(_TARGET_TIME_WINDOW, "123")}"""

TRAINING_MATRIX = training_matrix_sql(trainable_rows_sql(CURRENT_ROWS))

TARGET_VARIANCE_CHECK = f"""
    SELECT city, horizon, label_source, count(*) AS n_rows, min(label) AS min_label, max(label) AS max_label,
           if(var_pop(label) < 1e-10, 0, var_pop(label)) AS label_variance, var_pop(label) < 1e-10 AS no_variance
    FROM ({TRAINING_MATRIX}) GROUP BY ALL"""

_IMPUTE_TRAIN_MEDIAN = "coalesce(@, median(@) FILTER (split = 'train') OVER (PARTITION BY city, horizon), 0) AS @"

TIME_ORDERED_SPLIT = f"""
    WITH placed AS (
        SELECT *, row_number() OVER (PARTITION BY city, horizon ORDER BY ts DESC)
                  - ceil(count(*) OVER (PARTITION BY city, horizon) / 5) AS before_test
        FROM ({training_matrix_sql(trainable_rows_sql(CURRENT_ROWS), feature="@")}) WHERE label_source = 'target')
    SELECT city, horizon, ts, split, label, {expand_template(_IMPUTE_TRAIN_MEDIAN, FEATURES)}
    FROM (SELECT *, CASE WHEN before_test <= 0 THEN 'test' WHEN before_test <= 95 THEN 'gap' ELSE 'train' END AS split
          FROM placed)"""

# All rows eligible for the model explanation sample.
SAMPLE_POPULATION = training_matrix_sql(
    f"SELECT * FROM ({CURRENT_ROWS}) QUALIFY row_number() OVER (PARTITION BY city ORDER BY ts) <= 500"
)
