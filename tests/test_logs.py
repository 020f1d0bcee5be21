"""Tests for compaction of append-only tables."""

from pathlib import Path

import pytest

from hazecast.sources.editions import AppendOnlyTable
from tests.support import values


@pytest.fixture
def log(spark, tmp_path) -> AppendOnlyTable:
    return AppendOnlyTable(spark, str(tmp_path / "log"), "id BIGINT", ["id"])


def append(log: AppendOnlyTable, *ids: int) -> None:
    for row_id in ids:
        log.append(log.spark.range(row_id, row_id + 1, numPartitions=1))


def count_folders_read(log: AppendOnlyTable) -> int:
    return len({Path(path).parent for path in log.read().inputFiles()})


def test_compaction_preserves_rows_in_one_folder_and_allows_further_appends(
    spark, log, tmp_path
):
    log.compact()
    assert not log.exists()

    append(log, 1, 2, 2)
    log.compact()
    log.compact()
    assert (values(log.read(), "id", "id"), count_folders_read(log)) == ([1, 2, 2], 1)
    assert len(list(tmp_path.glob("log/_through-*/edition=*"))) == 1

    log.append_missing(spark.range(2, 4))
    append(log, 4)
    assert (values(log.read(), "id", "id"), count_folders_read(log)) == (
        [1, 2, 2, 3, 4],
        3,
    )
    assert log.read().columns == ["id"]
    log.compact()
    assert (values(log.read(), "id", "id"), count_folders_read(log)) == (
        [1, 2, 2, 3, 4],
        1,
    )
    assert spark.read.parquet(str(tmp_path / "log")).count() == 5


def test_uncommitted_compactions_and_appends_are_ignored(log, tmp_path):
    append(log, 1, 2)
    log.compact()
    append(log, 3)
    log.compact()
    append(log, 4)
    for uncommitted_dir in ("_through-000003/edition=000001", "edition=000004"):
        (tmp_path / "log" / uncommitted_dir / "_SUCCESS").unlink()
    assert (values(log.read(), "id", "id"), count_folders_read(log)) == ([1, 2, 3], 2)

    log.compact()
    append(log, 5)
    assert (values(log.read(), "id", "id"), count_folders_read(log)) == (
        [1, 2, 3, 5],
        2,
    )


def test_compaction_preserves_refresh_run_numbers(spark, service):
    for run_no in (1, 2):
        service.refreshed.append(
            spark.range(1).selectExpr(f"{run_no}L AS payload_id", f"{run_no} AS run_no")
        )
    service.compact()
    assert (service.refreshed.last_run(), count_folders_read(service.refreshed)) == (
        2,
        1,
    )
    assert not service.registry.exists()
