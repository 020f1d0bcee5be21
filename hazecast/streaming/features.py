"""Streaming jobs that merge payloads and partial updates into the feature store.

Revisions can arrive arbitrarily late, so no watermark could safely expire a key. The feature store therefore serves
as the state: each micro-batch reads only the affected date partitions, and executors keep no state between batches.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from hazecast.jobs.loading import FeatureLoader
from hazecast.operators.merging import collapse_updates
from hazecast.sources.feature_store import FeatureStore
from hazecast.streaming.landing import for_each_batch


def ingest_payloads(
    deliveries: DataFrame, loader: FeatureLoader, checkpoint: str
) -> DataStreamWriter:
    """Load incoming payloads as cleaned features. The latest payload for each hour takes precedence."""
    return for_each_batch(
        deliveries, lambda batch_df, _: loader.load_arrivals(batch_df), checkpoint
    )


def apply_revisions(
    updates: DataFrame, store: FeatureStore, checkpoint: str
) -> DataStreamWriter:
    """Merge incoming updates, using last-write-wins per column."""
    return for_each_batch(
        updates,
        lambda batch_df, _: store.revise(collapse_updates(batch_df), "revisions"),
        checkpoint,
    )
