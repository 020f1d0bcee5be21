"""Jobs that evaluate external training runs from their holdout predictions."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, lit

from hazecast import schemas
from hazecast.operators import evaluation
from hazecast.operators.registry import EMPTY_MODEL_PATH
from hazecast.sources import reports
from hazecast.sources.logs import ModelRegistry

COMPARISON_SCHEMA = f"""
    run_id BIGINT, city STRING, horizon INT, best {schemas.METRICS_TYPE}, all_models_comparison ARRAY<{schemas.METRICS_TYPE}>"""


def publish_comparisons(holdout_scores: DataFrame, folder: str) -> DataFrame:
    """Write and read back one JSON document per run, city and horizon, listing the best model and all candidates."""
    reports.publish(
        evaluation.compare_candidates(evaluation.holdout_metrics(holdout_scores)),
        folder,
        "json",
    )
    return reports.read(holdout_scores.sparkSession, folder, "json", COMPARISON_SCHEMA)


def register_run_winners(
    holdout_scores: DataFrame, registry: ModelRegistry, as_of: datetime
) -> None:
    """Promote the best model from each scored run, in run order. Already registered runs are skipped."""
    best_models = evaluation.compare_candidates(
        evaluation.holdout_metrics(holdout_scores)
    )
    registry_columns = {
        "metrics": col("best"),
        "model_version": format_string("run-%d", "run_id"),
        "model_path": lit(EMPTY_MODEL_PATH),
        "created_at": lit(as_of),
    }
    registry.register(best_models.withColumns(registry_columns))
