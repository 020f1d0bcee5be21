"""Expected results of `hazecast.plans.analysis`, as DuckDB SQL reference queries."""

from collections.abc import Sequence

from hazecast.plans.common_sql import (
    CURRENT_ROWS,
    LATEST_ROWS,
    damped_calibration,
    expand_template,
    finite_or_null,
    pearson,
    pm25_aqi,
    with_settings,
)
from hazecast.plans.forecasts_sql import FORECAST_THREE_DAY
from hazecast.plans.training_data_sql import TRAINING_MATRIX, with_shifted_targets
from hazecast.schemas import NUMERIC_COLUMNS, FALLBACK_FEATURES, TARGETS

_ELIGIBLE_ROWS = (
    f"SELECT * FROM ({CURRENT_ROWS}) QUALIFY count(*) OVER (PARTITION BY city) >= 10"
)


def _unpivot(query: str, columns: Sequence[str]) -> str:
    names = expand_template("'@'", columns)
    values = expand_template("@::DOUBLE", columns)
    return f"SELECT *, unnest([{names}]) AS feature, unnest([{values}]) AS value FROM ({query})"


EDA_REPORT = f"""
    SELECT city, feature, count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS std_value,
           min(value) AS min_value, {expand_template("quantile_cont(value, 0.@) AS p@", ("25", "50", "75"))},
           max(value) AS max_value
    FROM ({_unpivot(_ELIGIBLE_ROWS, NUMERIC_COLUMNS)}) GROUP BY ALL"""

AQI_TIME_SERIES = f"""
    SELECT city, ts, us_aqi, row_number() OVER (PARTITION BY city ORDER BY ts) AS point_no
    FROM ({_ELIGIBLE_ROWS}) WHERE us_aqi IS NOT NULL"""

AQI_HISTOGRAM = f"""
    WITH points AS (SELECT city, us_aqi FROM ({_ELIGIBLE_ROWS}) WHERE us_aqi IS NOT NULL),
    ranges AS (
        SELECT city, min(us_aqi) - if(min(us_aqi) = max(us_aqi), 0.5, 0) AS lo,
               max(us_aqi) + if(min(us_aqi) = max(us_aqi), 0.5, 0) AS hi
        FROM points GROUP BY city),
    counts AS (
        SELECT city, least(floor(30 * (us_aqi - lo) / (hi - lo)), 29)::INT AS bin_no, count(*) AS n
        FROM points JOIN ranges USING (city) GROUP BY ALL)
    SELECT city, bin_no, lo + bin_no * (hi - lo) / 30 AS bin_low, lo + (bin_no + 1) * (hi - lo) / 30 AS bin_high,
           coalesce(n, 0) AS n_values
    FROM (SELECT *, unnest(range(30))::INT AS bin_no FROM ranges) LEFT JOIN counts USING (city, bin_no)"""

AQI_CORRELATIONS = f"""
    SELECT *, (row_number() OVER (PARTITION BY city ORDER BY round(abs(correlation), 6) DESC NULLS LAST, feature))::INT
              AS strength_rank
    FROM (SELECT city, feature, count(value + us_aqi) AS n_pairs, {pearson("value", "us_aqi")} AS correlation
          FROM ({_unpivot(_ELIGIBLE_ROWS, NUMERIC_COLUMNS)}) WHERE feature != 'us_aqi' GROUP BY city, feature)"""

SUPPRESS_SPIKES = f"""
    SELECT city, ts, us_aqi,
           median(us_aqi) OVER (PARTITION BY city ORDER BY ts ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS smoothed_aqi
    FROM ({CURRENT_ROWS})"""

DISTRIBUTION_PROFILE = f"""
    SELECT city, feature AS measure, count(*) AS n_rows, count(value) AS n_valid, min(value) AS min_value,
           max(value) AS max_value, avg(value) AS mean_value, median(value) AS median_value,
           if(feature = 'us_aqi', stddev_samp(value), NULL) AS std_value
    FROM ({_unpivot(with_shifted_targets(CURRENT_ROWS), ("us_aqi", "pm2_5", *TARGETS))})
    GROUP BY city, feature HAVING count(us_aqi) > 0"""

LEAKAGE_AUDIT = f"""
    SELECT *, feature = 'us_aqi' OR coalesce(abs(correlation) > 0.8, false) AS suspect FROM (
        SELECT city, feature, label_source, count(*) AS n_rows,
               if(count(*) > 10, {pearson("value", "label")}, NULL) AS correlation
        FROM ({_unpivot(TRAINING_MATRIX, FALLBACK_FEATURES)})
        WHERE horizon = 1 AND (feature != 'us_aqi' OR label_source != 'target')
        GROUP BY city, feature, label_source)"""

DIAGNOSTIC_REPORT = f"""
    SELECT city, n_rows, n_valid_aqi, coalesce(n_suspect, 0)::INT AS n_suspect_features, ts, pm2_5,
           {pm25_aqi("pm2_5")} AS recomputed_aqi, us_aqi AS stored_aqi, calibrated_aqi,
           calibrated_aqi - us_aqi AS calibration_change, abs(calibrated_aqi - r) AS reference_gap
    FROM (SELECT *, {damped_calibration("us_aqi")} AS calibrated_aqi FROM ({with_settings(LATEST_ROWS)}))
    JOIN (SELECT city, count(*) AS n_rows, count(us_aqi) AS n_valid_aqi
          FROM ({CURRENT_ROWS}) GROUP BY city) USING (city)
    LEFT JOIN (SELECT city, count(*) AS n_suspect FROM ({LEAKAGE_AUDIT}) WHERE suspect GROUP BY city) USING (city)"""

RECONCILE_SOURCES = f"""
    WITH provider AS (
        SELECT city, if(len(air.time) > 0, list_avg([{finite_or_null("x")} FOR x IN air.us_aqi]), NULL) AS provider_aqi
        FROM columnar_fetches WHERE fetch_date = DATE '2024-03-28' AND http_status = 200
        QUALIFY row_number() OVER (PARTITION BY city ORDER BY fetched_at DESC, fetch_id DESC) = 1)
    SELECT city, provider_aqi, us_aqi AS stored_aqi, abs(us_aqi - provider_aqi) AS stored_gap,
           abs(us_aqi - provider_aqi) < 20 AS is_match, raw_aqi AS day1_aqi, abs(raw_aqi - provider_aqi) AS day1_gap
    FROM locations LEFT JOIN provider USING (city) LEFT JOIN ({LATEST_ROWS}) USING (city)
    LEFT JOIN (SELECT city, raw_aqi FROM ({FORECAST_THREE_DAY}) WHERE horizon = 1) USING (city)"""
