"""Jobs that load payloads into the feature store."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from hazecast.concurrency import run_concurrently
from hazecast.operators import deliveries as files
from hazecast.operators import payloads
from hazecast.operators.crowding import repartition_by_keys, sort_task_count
from hazecast.operators.labels import targets_by_day, with_day_targets
from hazecast.operators.merging import count_payload_outcomes, collapse_payload_rows
from hazecast.schemas import PARTITION_COLUMN, TARGETS
from hazecast.settings import ROWS_PER_PAYLOAD
from hazecast.sources import reports
from hazecast.sources.archive import FileArchive
from hazecast.sources.feature_store import FeatureStore, MergeReport
from hazecast.sources.logs import Quarantine, RefreshLog
from hazecast.sources.tables import filter_cities
from hazecast.sources.workspace import materialize, materialized

log = logging.getLogger(__name__)

# Takes the parsed payloads, their feature rows and the name of the load, and writes the rows to the store.
MergeFn = Callable[[DataFrame, DataFrame, str], MergeReport]


@dataclass(frozen=True)
class LoadResult:
    """Summary of a completed load. The row versions it wrote are tagged with `name`."""

    name: str
    n_payloads: int
    n_rejected: int
    merge: MergeReport


@dataclass(frozen=True)
class LoadPreview:
    """Dry-run result: the feature rows a load would write and the payloads it would quarantine."""

    rows: DataFrame
    rejected: DataFrame


@dataclass(frozen=True)
class FeatureLoader:
    """Loads payloads into `store`. Payloads that produce no rows go to `quarantine` without failing the load.

    With `save=False`, a load is a dry run that writes nothing and returns a `LoadPreview`.
    """

    store: FeatureStore
    quarantine: Quarantine
    refreshed: RefreshLog
    locations: DataFrame
    reports_folder: str

    def load_day(
        self, deliveries: DataFrame, day: date, *, save: bool = True
    ) -> LoadResult | LoadPreview:
        """Load each city's latest file for one day, with no fallback to an older delivery if it is invalid."""
        selected = files.latest_delivery_per_file(
            files.filter_by_date_range(deliveries, day, day), self.locations
        )
        return self._load(f"day {day}", selected, _build_features, save)

    def refresh(
        self, deliveries: DataFrame, *, save: bool = True
    ) -> LoadResult | LoadPreview:
        """Incrementally load unprocessed refresh files, updating each hour to its latest revision.

        Late-arriving files never overwrite data from a later fetch. Each file's outcome is logged to `refreshed`
        before the merge, and a run interrupted after that point is resumed before any new files are processed.
        """
        refresh_files = files.named(deliveries, "range_")
        run_no = self.refreshed.last_run()
        if save and not self.refreshed.is_finished(run_no):
            self._refresh_run(
                refresh_files,
                self.refreshed.read().where(col("run_no") == run_no),
                run_no,
                save,
            )
        return self._refresh_run(
            refresh_files,
            self.refreshed.missing(refresh_files.select("payload_id")),
            run_no + 1,
            save,
        )

    def _refresh_run(
        self, refresh_files: DataFrame, ids: DataFrame, run_no: int, save: bool
    ) -> LoadResult | LoadPreview:
        def log_and_merge(parsed: DataFrame, rows: DataFrame, name: str) -> MergeReport:
            with materialized(rows, "payload-rows") as rows:
                if run_no > self.refreshed.last_run():
                    counts = count_payload_outcomes(self.store.current_for(rows), rows)
                    entries = parsed.select("payload_id", "city", "verdict").join(
                        counts, "payload_id", "left"
                    )
                    self.refreshed.append(
                        entries.fillna(0).withColumn("run_no", lit(run_no))
                    )
                return self.store.revise(
                    collapse_payload_rows(rows), name, over_adopted=True
                )

        ids = materialize(ids.select("payload_id").distinct(), "payload-ids")
        n_payloads, min_id = ids.agg(count("*"), F.min("payload_id")).first()
        if save and not n_payloads:
            return LoadResult("refresh", 0, 0, MergeReport())
        # Ids usually increase, so this lower bound lets the scan skip payload bodies from earlier runs.
        selected = refresh_files.where(col("payload_id") >= min_id).join(
            ids, "payload_id", "left_semi"
        )
        result = self._load(
            "refresh",
            files.deduplicate_deliveries(selected, self.locations),
            _build_features,
            save,
            log_and_merge,
        )
        if save:
            if result.n_payloads < n_payloads:
                raise ValueError(
                    f"Refresh {run_no} stopped halfway, and some of its payloads are not among these."
                )
            self.refreshed.finish(run_no)
        return result

    def backfill(
        self,
        deliveries: DataFrame,
        start_date: date,
        end_date: date,
        *,
        save: bool = True,
    ) -> LoadResult | LoadPreview:
        """Backfill a date range, labelling rows with the raw mean AQI of the following days within that range.

        Days with a missing or invalid file are published in the `skipped_days` report.
        """
        selected = files.latest_delivery_per_file(
            files.filter_by_date_range(deliveries, start_date, end_date), self.locations
        )
        missing_days = files.missing_days(
            deliveries, self.locations, start_date, end_date
        )

        def report_skipped_days(rejected: DataFrame) -> None:
            missing_entries = missing_days.selectExpr(
                "city", "missing_date AS day", "'there is no file' AS reason"
            )
            skipped_days = missing_entries.union(
                rejected.select("city", files.file_day(), "reason")
            )
            reports.publish(skipped_days, f"{self.reports_folder}/skipped_days", "csv")

        def upsert_from_latest_file(
            _: DataFrame, rows: DataFrame, name: str
        ) -> MergeReport:
            return self.store.upsert(
                collapse_payload_rows(rows, precedence=["file_name"]), name
            )

        name = f"backfill {start_date} to {end_date}"
        return self._load(
            name,
            selected,
            _build_labelled_features,
            save,
            upsert_from_latest_file,
            report_skipped_days,
        )

    def replay(
        self,
        archive_folder: str,
        cities: Sequence[str] | None = None,
        *,
        save: bool = True,
    ) -> LoadResult | LoadPreview:
        """Restore the store by replaying all daily files from an archive in fetch order."""
        archive = FileArchive(self.store.spark, archive_folder).scan()
        selected = files.latest_delivery_per_file(
            files.named(filter_cities(archive.listing(), cities), "raw_"),
            self.locations,
        )
        return self._load(
            "replay", archive.with_bodies(selected), _build_features, save
        )

    def load_forecast_weather(
        self, deliveries: DataFrame, *, save: bool = True
    ) -> LoadResult | LoadPreview:
        """Load each city's cached weather forecast into the store as input rows for AQI prediction."""
        build_rows = partial(payloads.forecast_weather_rows, locations=self.locations)
        return self._load(
            "forecast weather",
            deliveries,
            build_rows,
            save,
            screen=_validate_forecast_payloads,
        )

    def load_arrivals(self, deliveries: DataFrame) -> LoadResult:
        """Load files that may arrive out of order. An older payload never overwrites a newer one."""

        def upsert_if_newer(_: DataFrame, rows: DataFrame, name: str) -> MergeReport:
            return self.store.revise(collapse_payload_rows(rows), name)

        selected = files.deduplicate_deliveries(files.named(deliveries), self.locations)
        return self._load("arrivals", selected, _build_features, True, upsert_if_newer)

    def _overwrite(self, _: DataFrame, rows: DataFrame, name: str) -> MergeReport:
        return self.store.upsert(collapse_payload_rows(rows), name)

    def _load(
        self,
        name: str,
        deliveries: DataFrame,
        build_rows: Callable[[DataFrame], DataFrame],
        save: bool,
        merge: MergeFn | None = None,
        on_rejected: Callable[[DataFrame], None] | None = None,
        screen: Callable[[DataFrame], DataFrame] = payloads.screen,
    ) -> LoadResult | LoadPreview:
        """Parse each payload body once, then merge the feature rows into the store and quarantine rejected payloads."""
        validated = screen(deliveries)
        if not save:
            return LoadPreview(
                build_rows(validated).drop(PARTITION_COLUMN),
                validated.where(payloads.is_rejected()),
            )

        observation = Observation()
        counts = (
            count("*").alias("n_payloads"),
            count_if(payloads.is_rejected()).alias("n_rejected"),
        )
        with materialized(
            validated.observe(observation, *counts), "payloads"
        ) as parsed:
            # Shuffling whole payloads is cheaper than shuffling their exploded rows.
            n_partitions = sort_task_count(
                self.store.spark, observation.get["n_payloads"] * ROWS_PER_PAYLOAD
            )
            rows = build_rows(repartition_by_keys(parsed, ["payload_id"], n_partitions))
            rejected = parsed.where(payloads.is_rejected())
            steps = [partial(merge or self._overwrite, parsed, rows, name)]
            if observation.get["n_rejected"]:
                steps.append(partial(self.quarantine.append_missing, rejected))
            if on_rejected:
                steps.append(partial(on_rejected, rejected))
            result = LoadResult(
                name,
                merge=run_concurrently(self.store.spark, steps)[0],
                **observation.get,
            )
        log.info(
            "%s: %d payloads found, %d of them quarantined.",
            name,
            result.n_payloads,
            result.n_rejected,
        )
        return result


def _validate_forecast_payloads(deliveries: DataFrame) -> DataFrame:
    """Validate payloads, dropping bodies and hourly entries before deduplicating to avoid shuffling them."""
    pruned_columns = {
        name: when(payloads.is_rejected(), col(name)) for name in ("entries", "days")
    }
    return files.distinct(payloads.screen(deliveries).withColumns(pruned_columns))


def _build_features(parsed: DataFrame) -> DataFrame:
    return payloads.feature_rows(payloads.hourly_rows(parsed))


def _build_labelled_features(parsed: DataFrame) -> DataFrame:
    hourly = payloads.hourly_rows(parsed)
    targets = targets_by_day(payloads.own_day_means(hourly, files.file_day()))
    n_partitions = sort_task_count(
        parsed.sparkSession, parsed.count() * ROWS_PER_PAYLOAD
    )
    return with_day_targets(
        payloads.feature_rows(hourly).drop(*TARGETS), targets, n_partitions
    )
