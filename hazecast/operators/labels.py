"""Training labels: the mean AQI one, two and three days ahead, by calendar day, row offset or time window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    explode,
    expr,
    isnotnull,
    lead,
    lit,
    map_from_entries,
    pmod,
    struct,
    try_element_at,
    when,
)

from hazecast.functions.clock import MICROS_PER_HOUR, utc_date
from hazecast.operators.crowding import repartition_by_keys
from hazecast.operators.series import Series
from hazecast.schemas import PARTITION_COLUMN, STORE_KEY, TARGETS
from hazecast.settings import HORIZONS, MIN_ROWS_TO_SHIFT_TARGETS

HOURS_PER_DAY = 24
TARGET_BY_HORIZON = dict(zip(HORIZONS, TARGETS))


def targets_by_day(daily_means: DataFrame) -> DataFrame:
    """Pivot `mean_aqi` per city and `row_date` into the target columns of the three preceding days."""
    exploded = daily_means.withColumn("horizon", explode(lit(list(HORIZONS))))
    targets = (
        expr(f"max(if(horizon = {horizon}, mean_aqi, NULL)) AS {name}")
        for horizon, name in TARGET_BY_HORIZON.items()
    )
    return exploded.groupBy(
        "city", date_sub("row_date", "horizon").alias("row_date")
    ).agg(*targets)


def with_day_targets(
    rows: DataFrame, targets: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Join hourly rows to the `targets_by_day` output for their `row_date`, and add `utc_date`.

    A local date is within one day of the UTC date, so the UTC date can be the join key. This co-locates all rows for
    a city and timestamp, regardless of local date, so they can be merged without another shuffle.
    """
    replicated = targets.withColumn(
        PARTITION_COLUMN,
        explode(array(*(date_add("row_date", days) for days in (-1, 0, 1)))),
    )
    target_map = map_from_entries(
        collect_list(struct("row_date", struct(*TARGETS)))
    ).alias("_targets")
    keys = ["city", PARTITION_COLUMN]
    partitioned = repartition_by_keys(
        rows.withColumn(PARTITION_COLUMN, utc_date(col("ts"))), keys, tasks
    )
    joined = partitioned.join(
        repartition_by_keys(replicated, keys, tasks).groupBy(*keys).agg(target_map),
        keys,
        "left",
    )
    row_targets = try_element_at("_targets", col("row_date"))
    return joined.withColumns({name: row_targets[name] for name in TARGETS}).drop(
        "_targets"
    )


def _with_trailing_mean(rows: DataFrame, window: WindowSpec) -> DataFrame:
    frame = window.rowsBetween(1 - HOURS_PER_DAY, 0)
    trailing = rows.withColumns(
        {"n_values": count("us_aqi").over(frame), "mean_24": avg("us_aqi").over(frame)}
    )
    return trailing.withColumn(
        "mean_24", when(col("n_values") == HOURS_PER_DAY, col("mean_24"))
    )


def rolling_mean(history: Series) -> DataFrame:
    """Compute the trailing 24-row mean of US AQI. The mean is null unless all 24 values are present."""
    rows = history.with_neighbours(_with_trailing_mean, before=HOURS_PER_DAY - 1).rows
    return rows.select(*STORE_KEY, col("n_values").cast("int"), "mean_24")


def with_shifted_targets(history: Series, counting: Sequence[str] = ()) -> Series:
    """Replace the stored targets with the means of the second, third and fourth 24-row blocks ahead.

    Offsets are in rows, not hours. Cities with too few rows keep their stored targets. Adds each
    city's `n_rows`, a `recomputed` flag and, in the same pass, the city's non-null count
    for each column in `counting`, as `_n_<column>`.
    """
    lead_offsets = {
        name: HOURS_PER_DAY * (horizon + 1) - 1
        for horizon, name in TARGET_BY_HORIZON.items()
    }

    def add_lead_targets(rows: DataFrame, window: WindowSpec) -> DataFrame:
        lead_columns = {
            f"_{name}": lead("mean_24", offset).over(window)
            for name, offset in lead_offsets.items()
        }
        return (
            _with_trailing_mean(rows, window)
            .withColumns(lead_columns)
            .drop("n_values", "mean_24")
        )

    counts = {f"_n_{name}": count(name) for name in counting}
    shifted_counts = {
        f"__n_{name}": count(f"_{name}") for name in counting if name in TARGETS
    }
    shifted = history.with_neighbours(
        add_lead_targets, after=max(lead_offsets.values())
    )
    rows = shifted.with_totals({"n_rows": count("*"), **counts, **shifted_counts}).rows

    # Each temporary column replaces the column of the same name without the first underscore.
    replacements = [*(f"_{name}" for name in TARGETS), *shifted_counts]
    rows = rows.withColumn("recomputed", col("n_rows") >= MIN_ROWS_TO_SHIFT_TARGETS)
    rows = rows.withColumns(
        {name[1:]: expr(f"if(recomputed, {name}, {name[1:]})") for name in replacements}
    )
    return history.holding(rows.drop(*replacements))


def targets_by_time(history: Series) -> DataFrame:
    """Compute targets over 23-hour windows starting 24, 48 and 72 hours after each row, null if under 24 values.

    Time is split into 23-hour buckets, so each window is a suffix of one bucket (`rest`) plus a prefix of the next
    (`beginning`). Both are running sums of only the window's own values, so the cost per row is independent of
    the sampling frequency, and an extreme value cannot affect a window that does not contain it.
    """
    window_micros = (HOURS_PER_DAY - 1) * MICROS_PER_HOUR

    def build_event(
        shift: int,
        horizon: int = 0,
        rest: str = "double(NULL)",
        beginning: str = "double(NULL)",
    ) -> str:
        value_fields = f"{rest} AS rest, {beginning} AS beginning"
        return f"struct(unix_micros(ts) + {shift} AS at, {horizon} AS horizon, {value_fields})"

    # Emit each value in its own bucket and, at the same offset, in the previous one. Window starts sort last on ties.
    events = [
        build_event(0, rest="us_aqi"),
        build_event(-window_micros, beginning="us_aqi"),
    ]
    events += [
        build_event(horizon * HOURS_PER_DAY * MICROS_PER_HOUR, horizon)
        for horizon in HORIZONS
    ]
    rows = history.rows.selectExpr(*STORE_KEY, f"inline(array({', '.join(events)}))")
    offset = pmod("at", lit(window_micros))
    rows = rows.withColumns(
        {"span": col("at") - offset, "rest_order": -offset, "beginning_order": offset}
    )
    for segment in ("rest", "beginning"):
        counted = rows.withColumn(f"n_{segment}", isnotnull(segment).cast("long"))
        buckets = history.regrouped(
            counted, within=["span"], order=[f"{segment}_order", "horizon"]
        )
        rows = buckets.with_running_sums([segment, f"n_{segment}"]).rows

    windows = rows.where("horizon > 0").withColumn("n", expr("n_rest + n_beginning"))
    mean = f"if(n >= {HOURS_PER_DAY}, (rest + beginning) / n, NULL)"
    return windows.groupBy(*STORE_KEY).agg(
        *(
            expr(f"max(if(horizon = {horizon}, n, NULL)) AS n_d{horizon}")
            for horizon in HORIZONS
        ),
        *(
            expr(f"max(if(horizon = {horizon}, {mean}, NULL)) AS {name}")
            for horizon, name in TARGET_BY_HORIZON.items()
        ),
    )
