"""Context for a single job run: its inputs, outputs and shared datasets."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import date, timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.clock import date_partition_filter, parse_date
from slotcast.models.series import day_effects
from slotcast.operators import bookings, breaks, catalog, features
from slotcast.operators.grouping import union_all
from slotcast.settings import DEFAULT_SETTINGS, Settings
from slotcast.sources.folders import StoragePath
from slotcast.sources.inputs import InputReader
from slotcast.sources.lookups import Lookups
from slotcast.sources.scratch import materialize, create_scratch_folder
from slotcast.sources.warehouse import DailyTable, Warehouse, distinct_days

Days = Collection[date] | None


class RunContext:
    """Run state with lazily built shared datasets. A stage that stores one replaces it with the stored table.

    Datasets that are joined with logs are materialized, so that Spark uses their actual size
    to decide whether to broadcast them.

    With ``resume``, snapshots that are already complete for the run date are read instead of rebuilt.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
        resume: bool = False,
    ):
        self.spark = spark
        self.settings = settings
        self.resume = resume
        self.inputs = InputReader(spark, str(data_dir), settings.sources)
        root = (
            StoragePath(spark, settings.output_dir)
            if settings.output_dir
            else create_scratch_folder(spark)
        )
        self.warehouse = Warehouse(root, settings.report_database)
        self._reopened: set[str] = set()
        self._listed: dict[str, DataFrame] = {}

    def read(self, name: str, days: Days = None) -> DataFrame:
        """Read an input table, optionally filtered to ``days``. The file listing is cached, so all stages see the same files."""
        if name not in self._listed:
            self._listed.setdefault(name, self.inputs.read(name))
        return (
            self._listed[name]
            if days is None
            else self._listed[name].filter(date_partition_filter(days))
        )

    def match_rows(self, name: str, days: Days = None) -> DataFrame:
        """Read a log filtered to catalog matches. By default, date partitions without a match are pruned."""
        return catalog.filter_to_matches(
            self.read(name, self.match_days if days is None else days), self.matches
        )

    def logged_days(
        self, log_names: Sequence[str], days: Collection[date]
    ) -> list[date]:
        """Return the subset of ``days`` for which all the given logs have rows."""
        for log_name in log_names:
            days = distinct_days(self.read(log_name, days)) if days else []
        return sorted(days)

    def recent(
        self,
        load_facts: Callable[[list[date]], DataFrame],
        days: Collection[date],
        count: int,
    ) -> DataFrame:
        """Return facts for the last ``count`` non-empty days before the run date, excluding ``untypical_days``.

        ``load_facts`` returns a stored table for a subset of the candidate ``days``, and may include
        previously computed days. Days are requested newest first, and only as many as needed.
        """

        def filter_eligible_days(candidates: Collection[date]) -> list[date]:
            typical_days = set(candidates).difference(self.settings.untypical_days)
            return sorted(day for day in typical_days if day < self.settings.run_date)

        pending_days, loaded_days, batches, num_needed = (
            filter_eligible_days(days),
            [],
            [],
            count,
        )
        while num_needed > 0:
            facts, pending_days = (
                load_facts(pending_days[-num_needed:]),
                pending_days[:-num_needed],
            )
            new_days = filter_eligible_days(
                set(distinct_days(facts)).difference(loaded_days)
            )
            loaded_days, batches = sorted(loaded_days + new_days), [
                *batches,
                facts.filter(date_partition_filter(new_days)),
            ]
            num_needed = (
                count - sum(day > pending_days[-1] for day in loaded_days)
                if pending_days
                else 0
            )
        return union_all(*batches).filter(date_partition_filter(loaded_days[-count:]))

    @property
    def keeps_output(self) -> bool:
        """Whether to build on stored tables, because they persist after this run or are its intended output."""
        return self.settings.output_dir is not None or self.resume

    def daily(self, name: str, subpartitions: Sequence[str] = ()) -> DailyTable:
        """Return a daily output table, with its ``redo_days`` partitions marked for reprocessing."""
        table = self.warehouse.daily(
            name, subpartitions, open_from=self.settings.run_date
        )
        if self.settings.redo_days and name not in self._reopened:
            table.reopen(self.settings.redo_days)
            self._reopened.add(name)
        return table

    def measure(
        self,
        name: str,
        log_names: Sequence[str],
        days: Collection[date],
        build: Callable[[list[date]], DataFrame],
    ) -> DataFrame:
        """Backfill a daily table derived from the given logs. Days missing from any log are deferred to a later run."""
        return self.daily(name).fill(days, build, partial(self.logged_days, log_names))

    def snapshot(
        self,
        name: str,
        data: DataFrame | Callable[[], DataFrame],
        format_name: str = "parquet",
        partition_by: Sequence[str] = (),
        reuse: bool = False,
        publish: bool = False,
    ) -> DataFrame:
        """Write a table snapshot for the run date and return the stored rows.

        Pass a callable as ``data`` if it is expensive to build, so that reusing a snapshot skips the work.
        ``publish`` also registers the snapshot in the catalog.
        """
        table = self.warehouse.snapshots(name, format_name, partition_by)
        run_date = self.settings.run_date
        if (
            (reuse or self.resume)
            and not self.settings.redo_days
            and table.is_complete(run_date)
        ):
            stored = table.read(run_date)
        else:
            stored = table.write(data() if callable(data) else data, run_date)
        if publish:
            self.warehouse.publish(name, table, run_date)
        return stored

    def was_attempted(self, name: str) -> bool:
        """Return whether the table has a snapshot for the run date, complete or not."""
        return self.warehouse.snapshots(name).location(self.settings.run_date).exists()

    def snapshot_before(self, name: str, day: date) -> DataFrame | None:
        """Read the latest complete snapshot of a table before ``day``, if any."""
        table = self.warehouse.snapshots(name)
        latest_date = table.latest_before(day)
        return table.read(latest_date) if latest_date else None

    @cached_property
    def lookups(self) -> Lookups:
        return Lookups.from_table(self.read("lookups"))

    @cached_property
    def catalog(self) -> DataFrame:
        return catalog.filter_live_matches(self.read("cms_records"))

    @cached_property
    def matches(self) -> DataFrame:
        return materialize(catalog.get_match_keys(self.catalog))

    @cached_property
    def match_days(self) -> list[date]:
        return distinct_days(self.catalog, "start_date")

    @cached_property
    def focal_matches(self) -> DataFrame:
        return materialize(
            catalog.get_match_keys(
                self.catalog.filter(catalog.is_focal(self.lookups["focal"]))
            )
        )

    @cached_property
    def focal_days(self) -> list[date]:
        return distinct_days(self.focal_matches)

    @cached_property
    def seasons(self) -> DataFrame:
        return materialize(catalog.get_match_keys(self.catalog, "season"))

    @cached_property
    def _all_breaks(self) -> DataFrame:
        return breaks.extract_feed_breaks(
            self.read("playout_log"), self.settings.utc_offset
        )

    def breaks(self, days: Days = None) -> DataFrame:
        return (
            self._all_breaks
            if days is None
            else self._all_breaks.filter(date_partition_filter(days))
        )

    def training_before(self, day: date) -> DataFrame:
        """Read the latest training snapshot before ``day``, falling back to the input table."""
        stored = self.snapshot_before("training_matches", day)
        return self.read("training_matches") if stored is None else stored

    @cached_property
    def training(self) -> DataFrame:
        return self.training_before(self.settings.run_date + timedelta(days=1))

    @cached_property
    def booking_history(self) -> DataFrame:
        return bookings.flatten_requests(self.read("booking_requests"))

    @cached_property
    def bookings(self) -> DataFrame:
        history_to_date = self.booking_history.filter(
            F.col("request_date") <= self.settings.run_date
        )
        return bookings.with_run_flags(
            materialize(bookings.latest_bookings(history_to_date)),
            self.settings.run_date,
        )

    @cached_property
    def resolved_bookings(self) -> DataFrame:
        corrected = bookings.correct_teams(
            self.bookings, self.training, self.lookups["team_override"]
        )
        return bookings.resolve_content_ids(
            corrected, self.catalog, self.lookups["team_short"]
        )

    @cached_property
    def features(self) -> DataFrame:
        return materialize(
            features.build_features(
                self.resolved_bookings, self.lookups, self.settings.home_team
            )
        )

    @property
    def upcoming(self) -> DataFrame:
        return self.features.filter(~F.col("finished"))

    @cached_property
    def calendar(self) -> DataFrame:
        periods = self.read("lookups").filter(F.col("kind") == "period").distinct()
        return bookings.build_event_calendar(
            self.bookings, periods, self.settings.home_team
        )

    @cached_property
    def day_effects(self) -> DataFrame:
        holidays = self.read("lookups").filter(F.col("kind") == "holiday")
        return day_effects(
            self.calendar,
            holidays.select(
                parse_date(F.col("term")).alias("ds"), F.col("meaning").alias("holiday")
            ),
        )
