"""Predefined pipelines over a snapshot of the service's tables.

Each function takes a SparkSession and the snapshot directory and returns a DataFrame. The snapshot is
read-only: jobs that write get a temporary directory on the cluster's shared storage. The `*_sql` modules
define the expected results in DuckDB SQL, and the tests compare the two.
"""

from datetime import UTC, datetime, timedelta

from hazecast.settings import BACKFILL_DAYS

# When the snapshot was taken. Every time-dependent function accepts an override.
SNAPSHOT_TIME = datetime(2024, 3, 28, 20, tzinfo=UTC)
SNAPSHOT_DAY = SNAPSHOT_TIME.date()
BACKFILL_START = SNAPSHOT_DAY - timedelta(days=BACKFILL_DAYS)
