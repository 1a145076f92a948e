"""Read input tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slotcast.functions.clock import date_partition_filter
from slotcast.settings import Source
from slotcast.sources.folders import StoragePath
from slotcast.sources.formats import conform_to_schema, read_table, stream_table
from slotcast.sources.raw_logs import read_csv_by_header, read_whole_files
from slotcast.sources.schemas import INPUT_SCHEMAS


def _get_csv_options(source: Source) -> dict[str, str | bool]:
    return (
        {"sep": source.separator, "header": source.header}
        if source.kind.startswith("csv")
        else {}
    )


@dataclass(frozen=True)
class InputReader:
    """Reads each table from ``<data_dir>/<name>.parquet`` unless overridden in ``sources``.

    A location may be a single file or a folder, optionally partitioned by ``cd``.
    """

    spark: SparkSession
    data_dir: str
    sources: Mapping[str, Source] = field(default_factory=dict)

    def source(self, name: str) -> Source:
        return self.sources.get(name) or Source(
            "parquet", f"{self.data_dir}/{name}.parquet"
        )

    def read(self, name: str, days: Collection[date] | None = None) -> DataFrame:
        """Read a table, optionally filtered to the given date partitions."""
        df = self._scan(name)
        return df if days is None else df.filter(date_partition_filter(days))

    def _scan(self, name: str) -> DataFrame:
        source = self.source(name)
        schema = INPUT_SCHEMAS[name]
        if source.kind == "table":
            # Content tables are rewritten in place, which leaves cached file listings stale.
            self.spark.catalog.refreshTable(source.location)
            return conform_to_schema(self.spark.table(source.location), schema)
        if source.kind == "raw" and name == "legacy_logs":
            return read_whole_files(self.spark, source.location)
        if source.kind == "raw":
            return read_csv_by_header(
                self.spark, source.location, schema, source.separator, source.header
            )
        return read_table(
            self.spark, source.location, schema, source.kind, **_get_csv_options(source)
        )

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a table's incoming files as a streaming DataFrame."""
        source = self.source(name)
        location = source.location
        if StoragePath(self.spark, location).is_file():
            # The file stream source requires a directory or glob, so pass a single file as a glob.
            folder, _, file_name = location.rpartition("/")
            location = f"{folder}/{{{file_name}}}"
        return stream_table(
            self.spark,
            location,
            INPUT_SCHEMAS[name],
            source.kind,
            files_per_batch,
            **_get_csv_options(source),
        )
