"""State for the streaming jobs, persisted as tables on shared storage.

Counts must be exact however late a row arrives, so ids can never be expired by a watermark. Spark's
state store would keep every id ever seen on the executors. Instead, ids and totals are stored in Parquet,
partitioned by day, and each batch reads and writes only the partitions it has rows for.

A batch never overwrites current data and commits only after writing, so it can be replayed safely.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import date
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotcast.functions.text import json_literal
from slotcast.session import run_in_parallel
from slotcast.sources.folders import StoragePath
from slotcast.sources.formats import read_table, write_table
from slotcast.sources.scratch import materialize, create_small_dataframe
from slotcast.sources.warehouse import distinct_days

# A day's ids are compacted into a single part once they reach this many parts.
MAX_PARTS = 8

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class AggregationSpec:
    """The steps of an incremental aggregation. Ids are rows with ``cd`` and the ``key`` columns.

    ``ids_of`` aggregates a batch per id, ``new_part`` removes what was already counted for those ids,
    ``totals_of`` converts the remaining delta into result rows, and ``merge`` sums result rows.
    """

    key: Sequence[str]
    ids_of: Transform
    new_part: Callable[[DataFrame, DataFrame], DataFrame]
    totals_of: Transform
    merge: Transform


@dataclass(frozen=True)
class _DailyPartitionStore:
    """Rows stored in ``<folder>/cd=DAY/part=N``. Only the listed ``parts`` are active; others may be overwritten."""

    folder: StoragePath
    parts: dict[str, list[int]]

    def read(self, schema: StructType, days: Collection[date | str]) -> DataFrame:
        spark = self.folder.spark
        paths = [
            f"{self.folder}/cd={day}/part={part}"
            for day in days
            for part in self.parts.get(str(day), ())
        ]
        if not paths:
            return create_small_dataframe(spark, schema.toNullable().toDDL(), [])
        return (
            spark.read.schema(schema)
            .option("basePath", str(self.folder))
            .parquet(*paths)
            .select(schema.names)
        )

    def add(
        self,
        rows: DataFrame,
        days: Collection[date],
        max_parts: int,
        merge: Transform = lambda rows: rows,
    ) -> None:
        """Write the rows as a new part per day. A day that would exceed ``max_parts`` is compacted into one part."""
        active_parts = {str(day): self.parts.get(str(day), []) for day in days}
        days_to_compact = [
            day for day in days if len(active_parts[str(day)]) >= max_parts
        ]
        if days_to_compact:
            rows = merge(rows.unionByName(self.read(rows.schema, days_to_compact)))
        next_part = {
            day: min(set(range(len(parts) + 1)) - set(parts))
            for day, parts in active_parts.items()
        }
        rows = rows.withColumn(
            "part",
            json_literal(next_part, "map<string, int>")[F.col("cd").cast("string")],
        )
        write_table(
            rows,
            str(self.folder),
            "parquet",
            ["cd", "part"],
            "overwrite",
            partitionOverwriteMode="dynamic",
        )
        self.parts.update(
            {
                day: [next_part[day], *(parts if len(parts) < max_parts else ())]
                for day, parts in active_parts.items()
            }
        )


class AggregationState:
    """The ids and totals of an aggregation job. Commits alternate between two ledger files, so one is always intact."""

    def __init__(self, state_dir: StoragePath):
        self._folder = state_dir
        self._ledger = {"batch": -1, "ids": {}, "totals": {}}
        for file in filter(StoragePath.exists, map(self._ledger_file, (0, 1))):
            with suppress(json.JSONDecodeError, Py4JJavaError):
                self._ledger = max(
                    self._ledger,
                    json.loads(file.read_text()),
                    key=lambda ledger: ledger["batch"],
                )
        self._ids, self._totals = (
            _DailyPartitionStore(state_dir / name, self._ledger[name])
            for name in ("ids", "totals")
        )

    def _ledger_file(self, batch_id: int) -> StoragePath:
        return self._folder / f"ledger-{batch_id % 2}.json"

    def last_batch(self) -> int:
        return self._ledger["batch"]

    def read(self) -> DataFrame:
        """Return the totals as of the last committed batch."""
        return self._totals.read(
            StructType.fromJson(self._ledger["schema"]), list(self._totals.parts)
        )

    def count(self, batch_id: int, batch: DataFrame, spec: AggregationSpec) -> None:
        """Aggregate and commit a batch, scanning it once. For small batches, stored ids are scanned but not shuffled."""
        ids_df = materialize(spec.ids_of(batch))
        days = distinct_days(ids_df)
        if any(str(day) in self._ids.parts for day in days):
            stored_df = self._ids.read(ids_df.schema, days)
            join_condition = [
                stored_df[name].eqNullSafe(ids_df[name]) for name in ("cd", *spec.key)
            ]
            ids_df = materialize(
                spec.new_part(
                    ids_df, stored_df.join(ids_df, join_condition, "left_semi")
                )
            )
            days = distinct_days(ids_df)
        totals_df = spec.merge(spec.totals_of(ids_df))
        if days:
            write_ids = partial(self._ids.add, ids_df, days, MAX_PARTS)
            run_in_parallel(
                ids_df.sparkSession,
                [write_ids, partial(self._totals.add, totals_df, days, 1, spec.merge)],
            )
        self.commit(batch_id, totals_df.schema)

    def commit(self, batch_id: int, schema: StructType) -> None:
        """Commit the newly written parts by recording them in the ledger."""
        self._ledger.update(batch=batch_id, schema=schema.jsonValue())
        self._ledger_file(batch_id).write_text(json.dumps(self._ledger))


@dataclass(frozen=True)
class UpsertTable:
    """A small table rewritten by every batch. Writes alternate between two copies, so one is always intact."""

    folder: StoragePath

    def _current(self) -> dict | None:
        markers = (self.folder / f"copy={copy_id}" / "_COMPLETE" for copy_id in (0, 1))
        versions = [
            json.loads(marker.read_text()) for marker in markers if marker.exists()
        ]
        return max(versions, key=lambda version: version["batch"], default=None)

    def last_batch(self) -> int:
        current = self._current()
        return current["batch"] if current else -1

    def read(self) -> DataFrame:
        current = self._current()
        path = self.folder / f"copy={current['copy']}"
        return read_table(
            self.folder.spark, str(path), StructType.fromJson(current["schema"])
        )

    def upsert(
        self,
        batch_id: int,
        changes_df: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the table by applying ``merge`` to the union of its rows and the changes."""
        current = self._current()
        merged_df = merge(
            changes_df.unionByName(self.read()) if current else changes_df
        )
        copy_id = 1 - current["copy"] if current else 0
        path = self.folder / f"copy={copy_id}"
        write_table(merged_df, str(path), mode="overwrite")
        version = {
            "batch": batch_id,
            "copy": copy_id,
            "schema": merged_df.schema.jsonValue(),
        }
        (path / "_COMPLETE").create_text(json.dumps(version))


def _process_batches_once(
    stream_df: DataFrame,
    state_dir: StoragePath,
    get_last_batch_id: Callable[[], int],
    process_batch: Callable[[DataFrame, int], None],
    poll_interval: str | None,
) -> None:
    """Process each uncommitted batch, resuming from the checkpoint in ``state_dir``.

    Stops once all available files are processed, unless ``poll_interval`` is set to keep polling for more.
    """

    def process_if_uncommitted(batch: DataFrame, batch_id: int) -> None:
        last_batch_id = get_last_batch_id()
        if last_batch_id not in (batch_id - 1, batch_id):
            raise RuntimeError(
                f"The checkpoint in {state_dir} is at batch {batch_id}, but its table at {last_batch_id}"
            )
        if last_batch_id != batch_id:
            process_batch(batch, batch_id)

    trigger = (
        {"processingTime": poll_interval} if poll_interval else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_if_uncommitted).trigger(
        **trigger
    )
    writer.start(checkpointLocation=str(state_dir / "checkpoint")).awaitTermination()


def _create_empty_frame(stream_df: DataFrame) -> DataFrame:
    return create_small_dataframe(
        stream_df.sparkSession, stream_df.schema.toNullable().toDDL(), []
    )


def run_streaming_aggregation(
    stream_df: DataFrame,
    state_dir: StoragePath,
    spec: AggregationSpec,
    poll_interval: str | None = None,
) -> DataFrame:
    """Aggregate each batch exactly once into the totals in ``state_dir`` and return the totals."""
    state = AggregationState(state_dir)
    _process_batches_once(
        stream_df,
        state_dir,
        state.last_batch,
        lambda batch, batch_id: state.count(batch_id, batch, spec),
        poll_interval,
    )
    if state.last_batch() < 0:
        return spec.merge(spec.totals_of(spec.ids_of(_create_empty_frame(stream_df))))
    return state.read()


def run_streaming_upsert(
    stream_df: DataFrame,
    state_dir: StoragePath,
    extract_changes: Callable[[DataFrame, int], DataFrame],
    merge: Transform,
    poll_interval: str | None = None,
) -> DataFrame:
    """Upsert each batch's changes exactly once into the table in ``state_dir`` and return the table."""
    table = UpsertTable(state_dir / "table")

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch_id, extract_changes(batch, batch_id), merge)

    _process_batches_once(
        stream_df, state_dir, table.last_batch, upsert_batch, poll_interval
    )
    if table.last_batch() < 0:
        upsert_batch(_create_empty_frame(stream_df), -1)
    return table.read()
