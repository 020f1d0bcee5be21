"""Filter out stale feature rows before a streaming aggregation, which sorts each task's entire input."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

_MIN_ROWS_HELD, _MAX_ROWS_HELD = 50_000, 1_000_000


def prefilter_latest(features: DataFrame) -> DataFrame:
    """Keep all row versions at each city's latest timestamp, without state or a shuffle. Older rows may remain.

    Each task buffers only the latest rows seen so far, and flushes them early if the buffer still grows too large.
    """

    def filter_latest(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        max_by_city = table.group_by("city", use_threads=False).aggregate(
            [("ts", "max")]
        )
        max_ts = max_by_city["ts_max"].take(
            pc.index_in(table["city"], max_by_city["city"].combine_chunks())
        )
        return (
            table.filter(pc.fill_null(pc.equal(table["ts"], max_ts), True))
            .combine_chunks()
            .to_batches(_MIN_ROWS_HELD)
        )

    def prefilter_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, remaining_capacity = [], _MIN_ROWS_HELD
        for batch in batches:
            buffer.append(batch)
            remaining_capacity -= len(batch)
            if remaining_capacity <= 0:
                buffer = filter_latest(buffer)
                remaining_capacity = max(sum(map(len, buffer)), _MIN_ROWS_HELD)
                if 2 * remaining_capacity > _MAX_ROWS_HELD:
                    yield from buffer
                    buffer = []
        if buffer:
            yield from filter_latest(buffer)

    return features.mapInArrow(prefilter_partition, features.schema)
