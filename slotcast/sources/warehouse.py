"""Output tables that support rerunning and resuming jobs.

Snapshot and daily tables are plain partitioned folders that any engine can read. Both track
completed partitions in metadata that is written only after Spark has committed the data.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotcast.functions.clock import date_partition_filter
from slotcast.sources.folders import StoragePath
from slotcast.sources.formats import file_format, read_table, write_table
from slotcast.sources.scratch import collect_bounded, materialize

log = logging.getLogger(__name__)

MAX_DAYS = 100_000


def distinct_days(rows: DataFrame, column: str = "cd") -> list[date]:
    """Return the distinct non-null dates in ``column``, in ascending order."""
    days_df = rows.select(column).dropna().distinct()
    return sorted(row[0] for row in collect_bounded(days_df, MAX_DAYS, "days"))


def _list_partition_days(folder: StoragePath, column: str) -> list[date]:
    prefix = f"{column}="
    return [
        date.fromisoformat(name[len(prefix) :])
        for name in folder.names()
        if name.startswith(prefix)
    ]


def _quote_path(path: StoragePath) -> str:
    """Return the fully qualified path as an escaped SQL string literal."""
    return "'" + path.qualified().replace("\\", "\\\\").replace("'", "\\'") + "'"


class IncompleteDaysError(RuntimeError):
    """Raised when the partitions for ``days`` could not be computed. All others have been committed."""

    def __init__(self, table_path: StoragePath, days: Collection[date]):
        super().__init__(f"{table_path} is missing {', '.join(map(str, sorted(days)))}")
        self.days = sorted(days)


@dataclass(frozen=True)
class SnapshotTable:
    """A table with one full snapshot per run date, in ``<folder>/run=YYYY-MM-DD``."""

    folder: StoragePath
    format_name: str = "parquet"
    partition_by: Sequence[str] = ()

    def location(self, run_date: date) -> StoragePath:
        return self.folder / f"run={run_date}"

    def _marker(self, run_date: date) -> StoragePath:
        return self.location(run_date) / "_COMPLETE"

    def is_complete(self, run_date: date) -> bool:
        return self._marker(run_date).exists()

    def latest_before(self, run_date: date) -> date | None:
        """Return the date of the latest complete snapshot before ``run_date``, if any."""
        previous_dates = (
            day
            for day in reversed(_list_partition_days(self.folder, "run"))
            if day < run_date
        )
        return next(filter(self.is_complete, previous_dates), None)

    def write(self, rows: DataFrame, run_date: date) -> DataFrame:
        """Write the snapshot for ``run_date``, overwriting any previous attempt, and read it back."""
        location = str(self.location(run_date))
        write_table(
            rows, location, self.format_name, self.partition_by, mode="overwrite"
        )
        self._marker(run_date).create_text(rows.schema.json())
        return read_table(self.folder.spark, location, rows.schema, self.format_name)

    def schema(self, run_date: date) -> StructType:
        return StructType.fromJson(json.loads(self._marker(run_date).read_text()))

    def read(self, run_date: date) -> DataFrame:
        location = str(self.location(run_date))
        return read_table(
            self.folder.spark, location, self.schema(run_date), self.format_name
        )

    def history(self, run_date: date) -> DataFrame:
        """Read all complete snapshots up to and including ``run_date``, identified by the ``run`` column."""
        run_dates = [
            day
            for day in _list_partition_days(self.folder, "run")
            if day <= run_date and self.is_complete(day)
        ]
        schema = self.schema(run_date).add("run", "date")
        return read_table(
            self.folder.spark, str(self.folder), schema, self.format_name
        ).filter(date_partition_filter(run_dates, "run"))


@dataclass(frozen=True)
class DailyTable:
    """A Parquet table partitioned by data date, in ``<folder>/cd=YYYY-MM-DD``.

    The latest manifest in ``_complete`` lists the completed days. Partitions on or after
    ``open_from`` are still receiving data, so they are written but never marked complete.
    """

    folder: StoragePath
    subpartitions: Sequence[str] = ()
    open_from: date = date.max

    def _ledger_names(self) -> list[str]:
        return [
            name
            for name in (self.folder / "_complete").names()
            if name.endswith(".json")
        ]

    def _ledger(self) -> dict:
        manifest_names = self._ledger_names()
        return (
            json.loads((self.folder / "_complete" / manifest_names[-1]).read_text())
            if manifest_names
            else {"days": []}
        )

    def _schema(self) -> StructType:
        return StructType.fromJson(self._ledger()["schema"])

    def _mark(self, days: Collection[date], schema: StructType) -> None:
        manifest_path = (
            self.folder / "_complete" / f"{len(self._ledger_names()):08d}.json"
        )
        manifest_path.create_text(
            json.dumps({"days": sorted(map(str, days)), "schema": schema.jsonValue()})
        )

    def complete_days(self) -> set[date]:
        """Return the days marked complete, including those with no rows."""
        return set(map(date.fromisoformat, self._ledger()["days"]))

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the partitions for ``days``, defaulting to all completed partitions."""
        df = read_table(self.folder.spark, str(self.folder), self._schema())
        return df.filter(
            date_partition_filter(self.complete_days() if days is None else days)
        )

    def reopen(self, days: Collection[date]) -> None:
        """Mark days as incomplete so that they are recomputed when next requested."""
        completed_days = self.complete_days()
        if not completed_days.isdisjoint(days):
            self._mark(completed_days.difference(days), self._schema())

    def require_columns(
        self, columns: Collection[str], days_to_replace: Collection[date] = ()
    ) -> None:
        """Raise ``ValueError`` if complete days that stay were stored with other columns."""
        if self.complete_days().difference(days_to_replace) and set(columns) != set(
            self._schema().names
        ):
            raise ValueError(
                f"{self.folder} holds days with other columns: {', '.join(self._schema().names)}"
            )

    def replace(self, rows: DataFrame, days: Collection[date]) -> None:
        """Overwrite the partitions for ``days`` with ``rows`` in one batch, leaving other partitions unchanged."""
        self.require_columns(rows.columns, days)
        self.reopen(days)
        rows = rows.filter(date_partition_filter(days))
        existing_days = set(days).intersection(_list_partition_days(self.folder, "cd"))
        # Appending commits faster, but would also commit files that a killed run left in _temporary.
        if existing_days or (self.folder / "_temporary").exists():
            self._overwrite(materialize(rows), existing_days)
        else:
            write_table(
                rows,
                str(self.folder),
                partition_by=("cd", *self.subpartitions),
                mode="append",
            )
        self._mark(
            self.complete_days().union(day for day in days if day < self.open_from),
            rows.schema,
        )

    def _overwrite(self, rows: DataFrame, existing_days: set[date]) -> None:
        partition_columns = ("cd", *self.subpartitions)
        write_table(
            rows,
            str(self.folder),
            "parquet",
            partition_columns,
            "overwrite",
            partitionOverwriteMode="dynamic",
        )
        # Dynamic partition overwrite skips days with no new rows, so clear those explicitly.
        for day in existing_days.difference(distinct_days(rows)):
            empty_df = rows.filter(F.lit(False)).drop("cd")
            write_table(
                empty_df,
                str(self.folder / f"cd={day}"),
                "parquet",
                self.subpartitions,
                "overwrite",
            )

    def fill(
        self,
        days: Collection[date],
        build: Callable[[list[date]], DataFrame],
        ready: Callable[[list[date]], Collection[date]] = list,
    ) -> DataFrame:
        """Backfill the incomplete partitions among ``days`` and return the table as of this run.

        The result also includes earlier days that were not requested, since logs have shorter
        retention than the metrics derived from them. ``ready`` selects the missing days whose
        input is available; the others remain incomplete until a later run.

        ``build`` receives all missing days at once, so a backfill is a single Spark job. If that job
        fails, the batch is bisected to isolate the failing days; the rest are written before
        :class:`IncompleteDaysError` is raised.
        """
        missing_days = sorted(ready(sorted(set(days) - self.complete_days())))
        if not missing_days and not self._ledger_names():
            self.replace(build([]), [])
        pending_batches = [missing_days] if missing_days else []
        failures = {}
        while pending_batches:
            batch = pending_batches.pop()
            try:
                self.replace(build(batch), batch)
            except AnalysisException:
                raise
            except (PySparkException, Py4JJavaError) as error:
                log.warning(
                    "Could not compute %s to %s of %s", batch[0], batch[-1], self.folder
                )
                if len(batch) == 1:
                    failures[batch[0]] = error
                else:
                    pending_batches += [
                        batch[len(batch) // 2 :],
                        batch[: len(batch) // 2],
                    ]
        if failures:
            raise IncompleteDaysError(self.folder, failures) from next(
                iter(failures.values())
            )
        return self.read(
            {
                *missing_days,
                *(
                    day
                    for day in self.complete_days()
                    if day < self.open_from or day in days
                ),
            }
        )


@dataclass(frozen=True)
class Warehouse:
    """Output tables under a common root folder. Assumes a single writer per table at a time."""

    root: StoragePath
    database: str | None = None

    def snapshots(
        self, name: str, format_name: str = "parquet", partition_by: Sequence[str] = ()
    ) -> SnapshotTable:
        return SnapshotTable(self.root / name, format_name, partition_by)

    def daily(
        self, name: str, subpartitions: Sequence[str] = (), open_from: date = date.max
    ) -> DailyTable:
        return DailyTable(self.root / name, subpartitions, open_from)

    def replace(
        self, name: str, rows: DataFrame, format_name: str = "parquet"
    ) -> DataFrame:
        """Overwrite an unversioned table and read it back."""
        location = str(self.root / name)
        write_table(rows, location, format_name, mode="overwrite")
        return read_table(self.root.spark, location, rows.schema, format_name)

    def publish(self, name: str, table: SnapshotTable, run_date: date) -> str:
        """Register a snapshot table and all its partitions in the catalog; return its qualified name."""
        spark = self.root.spark
        database = (
            self.database
            or f"slotcast_{hashlib.sha256(self.root.qualified().encode()).hexdigest()[:12]}"
        )
        qualified_name = f"`{database}`.`{name}`"
        partition_columns = ", ".join(
            f"`{column}`" for column in ("run", *table.partition_by)
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_quote_path(self.root / '_catalog')}"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({table.schema(run_date).toNullable().toDDL()}, run DATE) "
            f"USING {file_format(table.format_name).source} PARTITIONED BY ({partition_columns}) "
            f"LOCATION {_quote_path(table.folder)}"
        )
        spark.sql(f"REPAIR TABLE {qualified_name} SYNC PARTITIONS")
        return qualified_name
