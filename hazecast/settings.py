"""Defaults shared by several jobs."""

HORIZONS = (1, 2, 3)
SEED = 42

# Calibration target for cities without their own settings.
DEFAULT_REFERENCE_AQI = 96.0

# Minimum rows of history per city for each operation.
MIN_ROWS_TO_EXPLORE = 10
MIN_ROWS_TO_TRAIN = 20
MIN_ROWS_TO_SHIFT_TARGETS = 96
MIN_ROWS_WITHOUT_BACKFILL = 100

# Number of most recent rows per city used by forecasts and dashboards.
SERVING_ROWS = 1000

# Approximate number of hourly rows that a payload or provider response explodes into.
ROWS_PER_PAYLOAD = 100

# A backfill covers today and this many days before it.
BACKFILL_DAYS = 14
MAX_MODEL_AGE_HOURS = 20

# A column whose population variance is below this threshold is treated as constant.
CONSTANT_VARIANCE_THRESHOLD = 1e-10
