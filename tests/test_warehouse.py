"""Tests for warehouse writes: idempotent reruns, interrupted runs and failure recovery."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from slotcast.functions.clock import date_partition_filter
from slotcast.sources.folders import StoragePath
from slotcast.sources.warehouse import IncompleteDaysError, Warehouse
from tests.support import list_data_files, make_frame, rows

DAYS = FIRST, SECOND, THIRD, FOURTH = [date(2024, 1, day) for day in range(1, 5)]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(StoragePath(spark, tmp_path))


@pytest.fixture
def table(spark):
    return lambda *records: make_frame(
        spark, "value int, cd date", records
    ).repartition(2)


def inject_failure_on_day(day, df):
    return df.withColumn(
        "value",
        F.when(F.col("cd") == day, F.raise_error("bad day")).otherwise(F.col("value")),
    )


def test_fill_builds_only_missing_partitions(warehouse, table):
    source_df = table((1, FIRST), (3, THIRD), (4, FOURTH))
    build_calls = []

    def build(days):
        build_calls.append(days)
        return source_df

    daily = warehouse.daily("facts")
    daily.fill([FIRST, SECOND], build)
    assert rows(daily.fill([FIRST, SECOND, THIRD], build)) == [(1, FIRST), (3, THIRD)]
    assert rows(daily.fill([SECOND, THIRD], build)) == [(1, FIRST), (3, THIRD)]
    assert rows(daily.read([SECOND, THIRD])) == [(3, THIRD)]
    assert build_calls == [[FIRST, SECOND], [THIRD]]


def test_uncommitted_partitions_are_ignored_then_overwritten(
    spark, warehouse, table, tmp_path
):
    daily = warehouse.daily("facts")
    daily.replace(table((1, FIRST)), [FIRST])
    table((-2, SECOND), (-3, THIRD)).write.parquet(
        str(tmp_path / "facts"), mode="append", partitionBy="cd"
    )
    assert rows(daily.read()) == [(1, FIRST)]

    daily.fill(DAYS, lambda days: table((2, SECOND)))
    assert rows(spark.read.parquet(str(tmp_path / "facts"))) == [
        (1, FIRST),
        (2, SECOND),
    ]


def test_orphaned_task_output_is_not_committed_by_next_run(warehouse, table, tmp_path):
    orphaned_task_dir = (
        tmp_path
        / "facts"
        / "_temporary"
        / "0"
        / "task_202401010000000000_0001_m_000000"
    )
    table((1, FIRST)).write.parquet(str(orphaned_task_dir), partitionBy="cd")
    assert rows(
        warehouse.daily("facts").fill([FIRST], lambda days: table((1, FIRST)))
    ) == [(1, FIRST)]


def test_failed_partition_does_not_block_other_partitions(warehouse, table):
    daily = warehouse.daily("facts")
    source_df = table(*enumerate(DAYS))
    with pytest.raises(IncompleteDaysError) as exc_info:
        daily.fill(
            DAYS,
            lambda days: inject_failure_on_day(
                SECOND, source_df.filter(date_partition_filter(days))
            ),
        )
    assert exc_info.value.days == [SECOND]
    assert daily.complete_days() == {FIRST, THIRD, FOURTH}
    assert rows(daily.fill(DAYS, lambda days: source_df)) == list(enumerate(DAYS))


def test_consecutive_failures_do_not_block_later_partitions(warehouse, table):
    days = [date(2024, 2, day) for day in range(1, 16)]
    daily = warehouse.daily("facts")
    failing_expr = F.when(F.col("cd") < days[11], F.raise_error("bad day")).otherwise(
        F.col("value")
    )
    with pytest.raises(IncompleteDaysError) as exc_info:
        daily.fill(
            days,
            lambda batch: table(*enumerate(batch)).withColumn("value", failing_expr),
        )
    assert exc_info.value.days == days[:11] and daily.complete_days() == set(days[11:])


def test_partition_is_deferred_until_input_is_ready(warehouse, table):
    daily = warehouse.daily("facts")
    source_df = table(*enumerate(DAYS))
    assert rows(
        daily.fill(DAYS, lambda days: source_df, ready=lambda days: [SECOND])
    ) == [(1, SECOND)]
    assert rows(daily.fill(DAYS, lambda days: source_df)) == list(enumerate(DAYS))


def test_schema_change_requires_replacing_all_partitions(warehouse, table):
    daily = warehouse.daily("facts")
    extra_column_df = table(*enumerate(DAYS)).withColumn("more", F.lit(0))
    daily.replace(table((1, FIRST)), [FIRST])
    with pytest.raises(ValueError, match="other columns"):
        daily.replace(extra_column_df, [SECOND])
    daily.replace(extra_column_df, [FIRST, SECOND])
    assert rows(daily.read()) == [(0, FIRST, 0), (1, SECOND, 0)]


def test_analysis_exception_is_not_retried_per_partition(warehouse, table):
    with pytest.raises(AnalysisException):
        warehouse.daily("facts").fill(
            DAYS, lambda days: table().select("no_such_column")
        )


def test_open_partition_is_recomputed(warehouse, table):
    daily = warehouse.daily("facts", open_from=SECOND)
    assert rows(daily.fill(DAYS[:2], lambda days: table((1, FIRST), (1, SECOND)))) == [
        (1, FIRST),
        (1, SECOND),
    ]
    assert rows(daily.fill(DAYS[:2], lambda days: table((2, FIRST), (2, SECOND)))) == [
        (1, FIRST),
        (2, SECOND),
    ]


def test_backdated_run_excludes_but_preserves_later_partitions(warehouse, table):
    warehouse.daily("facts").replace(table((4, FOURTH)), [FOURTH])
    backdated = warehouse.daily("facts", open_from=SECOND)
    assert rows(backdated.fill([FIRST], lambda days: table((1, FIRST)))) == [(1, FIRST)]
    assert backdated.complete_days() == {FIRST, FOURTH}


def test_replace_overwrites_only_requested_partitions(warehouse, table, tmp_path):
    daily = warehouse.daily("facts")
    daily.replace(table(*enumerate(DAYS)), DAYS)
    original_files = list_data_files(tmp_path / "facts" / f"cd={FIRST}")
    daily.replace(table((9, SECOND), (9, FIRST)), [SECOND, THIRD])
    assert rows(daily.read()) == [(0, FIRST), (3, FOURTH), (9, SECOND)]
    assert list_data_files(tmp_path / "facts" / f"cd={FIRST}") == original_files


def test_rerun_overwrites_only_its_own_snapshot(warehouse, table):
    snapshots = warehouse.snapshots("forecast", partition_by=["value"])
    snapshots.write(table((1, FIRST)), FIRST)
    snapshots.write(table((2, FIRST), (3, FIRST)), SECOND)
    snapshots.write(table((2, SECOND)), SECOND)
    assert rows(snapshots.write(table(), THIRD)) == []
    assert rows(snapshots.history(THIRD)) == [(1, FIRST, FIRST), (2, SECOND, SECOND)]


def test_latest_before_skips_failed_snapshots(warehouse, table):
    snapshots = warehouse.snapshots("forecast")
    snapshots.write(table((1, FIRST)), FIRST)
    with pytest.raises(Exception, match="bad day"):
        snapshots.write(inject_failure_on_day(FIRST, table((2, FIRST))), SECOND)
    assert [snapshots.latest_before(day) for day in (FIRST, THIRD)] == [None, FIRST]


def test_publish_syncs_catalog_partitions_with_snapshots(spark, tmp_path, table):
    warehouse = Warehouse(StoragePath(spark, tmp_path / "the team's reports"))
    snapshots = warehouse.snapshots("report", partition_by=["value"])
    for run_date, value in ((FIRST, 1), (SECOND, 2), (SECOND, 3)):
        snapshots.write(table((value, FOURTH)), run_date)
        table_name = warehouse.publish("report", snapshots, run_date)
    assert rows(spark.table(table_name), "run", "value") == [(FIRST, 1), (SECOND, 3)]
    assert rows(spark.sql(f"SHOW PARTITIONS {table_name}")) == [
        (f"run={FIRST}/value=1",),
        (f"run={SECOND}/value=3",),
    ]
