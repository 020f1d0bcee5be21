"""Job that retrains only the production models that are missing or fail to load."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from hazecast.jobs.city_training import train_groups
from hazecast.jobs.service import Service
from hazecast.models.forests import Forest
from hazecast.models.serving import ServingContext
from hazecast.operators.forecast import hourly_inputs, route_models
from hazecast.operators.history import filter_by_cities
from hazecast.operators.registry import model_health, version_at
from hazecast.operators.training_data import MODEL_KEY, TEST_FRACTION, training_matrix
from hazecast.operators.versions import broadcast_if_small
from hazecast.schemas import NUMERIC_COLUMNS
from hazecast.settings import HORIZONS
from hazecast.sources import reports
from hazecast.sources.editions import AppendOnlyTable, conform_to_schema
from hazecast.sources.workspace import Writer, intermediate_tables

log = logging.getLogger(__name__)

REPORT_SCHEMA = """
    city STRING, horizon INT, model_id BIGINT, status STRING, retrained BOOLEAN, candidate STRING, rmse DOUBLE,
    serving_before INT, serving_after INT, n_hours BIGINT, mean_before DOUBLE, mean_after DOUBLE"""

_MODEL_STATUS_SCHEMA = "city STRING, horizon INT, model_id BIGINT, status STRING, serving_before INT, mean_before DOUBLE"
_MODEL_KEY_COLUMNS = list(MODEL_KEY)


def repair_models(
    service: Service,
    store: DataFrame,
    locations: DataFrame,
    as_of: datetime,
    horizons: Sequence[int] = HORIZONS,
    forest: Forest = Forest(),
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Retrain missing or unloadable production models for `locations` and `horizons`, and report on all horizons.

    Each row has the original `model_id` and `status`, and the `candidate` and `rmse` of any replacement. It also has
    the serving model's horizon and mean prediction over the `n_hours` forecast hours, before and after the repair.
    City-horizon pairs that cannot be trained are written to `unrepaired` and still fall back to the one-day model.

    Model status is snapshotted before training, so a rerun with the same `as_of` resumes the same repairs
    and produces the same report.
    """
    # Use a distinct version to avoid colliding with a training run at the same time, whose model may be the broken one.
    version = f"{version_at(as_of)}-repair"
    folder = service.path(f"repairs/{version_at(as_of)}")
    needs_repair = (col("status") != "ok") & col("horizon").isin(list(horizons))
    with intermediate_tables("repair") as write_intermediate:
        features = write_intermediate(
            hourly_inputs(store, locations, as_of).select(
                *_MODEL_KEY_COLUMNS, *NUMERIC_COLUMNS
            )
        )
        model_status = _snapshot_model_status(
            service, locations, features, f"{folder}/findings", write_intermediate
        )

        repair_keys = broadcast_if_small(
            write_intermediate(
                model_status.where(needs_repair).select(*_MODEL_KEY_COLUMNS)
            )
        )
        if not repair_keys.isEmpty():
            matrix = training_matrix(
                filter_by_cities(store, repair_keys), horizons
            ).map(lambda groups: groups.join(repair_keys, "inner"))
            train_groups(
                matrix, service.registry, folder, as_of, version, forest, test_fraction
            )

        entries = service.registry.read().where(col("registered_as") == version)
        outcomes = (
            entries.selectExpr(
                *_MODEL_KEY_COLUMNS,
                "true AS retrained",
                "metrics.model AS candidate",
                "metrics.rmse",
            ),
            _summarize_serving_models(
                service.load_models(locations), features, "after", write_intermediate
            ),
            features.groupBy(*_MODEL_KEY_COLUMNS).agg(count("*").alias("n_hours")),
        )
        for outcome in outcomes:
            model_status = model_status.join(outcome, _MODEL_KEY_COLUMNS, "left")
        report = conform_to_schema(
            model_status.fillna({"retrained": False, "n_hours": 0}), REPORT_SCHEMA
        )
        reports.publish(report, f"{folder}/report", "parquet")

    report = reports.read(service.spark, f"{folder}/report", "parquet", REPORT_SCHEMA)
    _log_unrepaired(
        report.where(needs_repair & ~col("retrained")), f"{folder}/unrepaired"
    )
    return report


def _snapshot_model_status(
    service: Service,
    locations: DataFrame,
    features: DataFrame,
    folder: str,
    write_intermediate: Writer,
) -> DataFrame:
    """Persist and return the pre-repair model status of each city in `locations`, reusing any existing snapshot."""
    status_table = AppendOnlyTable(
        service.spark, folder, _MODEL_STATUS_SCHEMA, ["city"]
    )
    if not status_table.missing(locations).isEmpty():
        models = service.load_models(locations)
        serving_summary = _summarize_serving_models(
            models, features, "before", write_intermediate
        )
        status_table.append(
            status_table.missing(
                model_health(models.registry, locations).join(
                    serving_summary, _MODEL_KEY_COLUMNS, "left"
                )
            )
        )
    return status_table.read().join(locations, "city", "left_semi")


def _summarize_serving_models(
    models: ServingContext, features: DataFrame, suffix: str, write_intermediate: Writer
) -> DataFrame:
    """Return the serving model's horizon and mean hourly prediction for each city and horizon that has a model."""
    routes = write_intermediate(route_models(models.registry))
    means = (
        models.score(features.join(routes, _MODEL_KEY_COLUMNS))
        .groupBy(*_MODEL_KEY_COLUMNS)
        .agg(avg("prediction").alias(f"mean_{suffix}"))
    )
    return routes.selectExpr(
        *_MODEL_KEY_COLUMNS, f"model_horizon AS serving_{suffix}"
    ).join(means, _MODEL_KEY_COLUMNS, "left")


def _log_unrepaired(unrepaired: DataFrame, folder: str) -> None:
    reports.publish(
        unrepaired.select(*_MODEL_KEY_COLUMNS, "status", "serving_after"), folder, "csv"
    )
    if n_unrepaired := unrepaired.count():
        log.warning(
            "%d cities and horizons have too little history for a new model. See %s.",
            n_unrepaired,
            folder,
        )
