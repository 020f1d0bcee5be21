from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from hazecast.llm.joins import BROADCAST_ROWS_SETTING


@pytest.fixture
def large_tables(spark: SparkSession) -> Iterator[None]:
    """Force the code paths for tables that are too large to broadcast."""
    settings = {BROADCAST_ROWS_SETTING: 4, "spark.sql.autoBroadcastJoinThreshold": -1}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
