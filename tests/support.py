"""Helpers for building small test inputs and comparing results with reference SQL."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from slotcast import Settings, statements
from slotcast.jobs import discover_jobs
from slotcast.sources.formats import to_struct_type
from slotcast.sources.schemas import INPUT_SCHEMAS

JOBS = discover_jobs()
DAY = date(2024, 6, 1)
NOON = int(datetime(2024, 6, 1, 12, tzinfo=timezone.utc).timestamp())
LOCAL_UTC_OFFSET = timedelta(hours=5, minutes=30)


def _to_arrow_table(schema: str, records: Iterable[dict | tuple]) -> pa.Table:
    struct = to_struct_type(INPUT_SCHEMAS.get(schema, schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in records
    ]
    unknown_columns = {name for row in row_dicts for name in row} - set(struct.names)
    assert not unknown_columns, f"no such columns: {unknown_columns}"
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(struct))


def make_frame(
    spark: SparkSession, schema: str, records: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame using a DDL schema or an input table name. Columns missing from a dict are null."""
    return spark.createDataFrame(_to_arrow_table(schema, records))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as sorted tuples, nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_nulls_first_key
    )


def _nulls_first_key(value):
    if isinstance(value, (list, tuple)):
        return [_nulls_first_key(item) for item in value]
    return [] if value is None else [value]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame has exactly the expected rows, in any order and within floating-point tolerance."""
    is_float = [data_type == "double" for _, data_type in df.dtypes]

    def floats_last_key(row: tuple) -> list:
        return _nulls_first_key(
            [value for _, value in sorted(zip(is_float, row), key=lambda pair: pair[0])]
        )

    actual = sorted(rows(df), key=floats_last_key)
    expected = sorted(expected, key=floats_last_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = data_dir / f"{name}.parquet"
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_reference_sql(job: str, data_dir: Path) -> duckdb.DuckDBPyRelation:
    """Run a job's reference SQL query in DuckDB."""
    return connect_duckdb(data_dir).sql(statements.build_query(job))


def assert_matches_sql(df: DataFrame, job: str, data_dir: Path) -> None:
    expected = run_reference_sql(job, data_dir)
    assert df.columns == list(expected.columns)
    assert_rows(df, expected.fetchall())


class Workspace:
    """Input and output directories for a test, with all input tables initially empty."""

    def __init__(self, spark: SparkSession, root: Path):
        self.spark = spark
        self.data = root / "data"
        self.output = root / "output"
        for name in INPUT_SCHEMAS:
            self.add(name)

    def add(self, table: str, *records: dict) -> Path:
        """Append records to an input table as a new Parquet file."""
        table_dir = self.data / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        path = table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet"
        pq.write_table(_to_arrow_table(table, records), path)
        return path

    def add_lookups(self, **lookups: dict[str, str]) -> None:
        self.add(
            "lookups",
            *(
                (kind, *entry)
                for kind, entries in lookups.items()
                for entry in entries.items()
            ),
        )

    def settings(self, **overrides) -> Settings:
        return Settings(**{"output_dir": str(self.output), **overrides})

    def run(self, job: str, **overrides) -> DataFrame:
        return JOBS[job](self.spark, str(self.data), self.settings(**overrides))

    def stored(self, table: str) -> DataFrame:
        """Read an output table directly from Parquet, as a downstream consumer would."""
        return self.spark.read.parquet(str(self.output / table))


def list_data_files(directory: Path) -> set[Path]:
    """List part files recursively. Spark uses unique names on each write, so equal sets mean nothing was rewritten."""
    return set(directory.rglob("part-*"))


def _to_utc_datetime(epoch_seconds: float) -> datetime:
    return datetime.fromtimestamp(epoch_seconds, timezone.utc)


def event(
    start: float, end: int, device_id: str | None = "d1", day: int = 0, **overrides
) -> dict:
    """Build a watch event for match ``m1``. Times are seconds from noon UTC, ``day`` days after ``DAY``."""
    end_timestamp = NOON + day * 86400 + end
    return {
        "cd": DAY + timedelta(days=day),
        "content_id": "m1",
        "dw_d_id": device_id,
        "ts_occurred_ms": end_timestamp * 1000,
        "received_at": _to_utc_datetime(end_timestamp),
        "watch_time": float(end - start),
        "language": "hindi",
        "platform": "android",
        "country": "in",
        **overrides,
    }


def make_broadcast_log_row(start: int, end: int, day: int = 0, **overrides) -> dict:
    """Build a broadcast log row for match ``m1``, using the same time offsets as :func:`event`."""
    local_start, local_end = (
        _to_utc_datetime(NOON + day * 86400 + offset) + LOCAL_UTC_OFFSET
        for offset in (start, end)
    )
    return {
        "file_name": "log.csv",
        "cd": DAY + timedelta(days=day),
        "content_id": "m1",
        "playout_id": "P1",
        "language": "Hindi",
        "tenant": "IN",
        "platform": "Android",
        "creative_path": "ssaid",
        "start_date": f"{local_start:%Y-%m-%d}",
        "start_time": f"{local_start:%H:%M:%S}",
        "end_date": f"{local_end:%Y-%m-%d}",
        "end_time": f"{local_end:%H:%M:%S}",
        **overrides,
    }


def make_live_match(content_id: str = "m1", day: int = 0, **overrides) -> dict:
    return {
        "contentid": content_id,
        "origin": "match",
        "contenttype": "SPORT_LIVE",
        "gamename": "Cricket",
        "title": "Arvenia vs Belmora",
        "shortsummary": "Live",
        "sportsseasonname": "World Cup 2024",
        "startdate": NOON + day * 86400,
        **dict.fromkeys(("hidden", "deleted", "replay", "highlight"), False),
        **overrides,
    }


def booked(
    match_id: int | None,
    match_date: str = "2024-08-01",
    teams=("Arvenia", "Belmora"),
    **overrides,
) -> dict:
    return {
        "matchId": match_id,
        "matchDate": match_date,
        "matchCategory": "T20",
        "matchType": "Group A",
        "matchStartHour": 19,
        "estimatedMatchDuration": 200,
        "teams": [{"name": name, "tier": "1"} for name in teams],
        "fixedBreak": 5,
        "averageBreakDuration": 100,
        "adhocBreak": 10,
        "adhocBreakDuration": 10,
        **overrides,
    }


def make_booking_request(fetch_id: int, cd: date, *matches: dict, **overrides) -> dict:
    body = {
        "id": f"R{fetch_id}",
        "tournamentId": 1,
        "tournamentName": "World Cup",
        "seasonId": 2,
        "seasonName": "World Cup 2024",
        "tournamentType": "SVOD",
        "matchDetails": matches,
        **overrides,
    }
    return {"fetch_id": fetch_id, "cd": cd, "body": json.dumps(body)}


def make_past_match(content_id: str = "t1", **overrides) -> dict:
    return {
        "content_id": content_id,
        "match_date": date(2021, 1, 1),
        "tournament": "world cup 2021",
        "match_type": ["t20"],
        "vod_type": ["svod"],
        "match_stage": ["group"],
        "teams": ["arvenia", "belmora"],
        "total_frees_number": 1000.0,
        "total_subscribers_number": 200.0,
        "frees_watching_match_rate": 0.5,
        "subscribers_watching_match_rate": 0.5,
        "watch_time_per_free_per_match": 20.0,
        "watch_time_per_subscriber_per_match": 100.0,
        "preroll_free_sessions": 1.0,
        "preroll_sub_sessions": 3.0,
        "reach_rate": 0.25,
        **overrides,
    }
