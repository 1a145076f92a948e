"""Tests for the physical plan properties that let jobs scale to large, skewed inputs."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from slotcast import Settings, Source
from slotcast.operators.grouping import with_distributed_rank
from slotcast.operators.intervals import BinnedBreaks
from slotcast.operators.segments import split_by_custom_audience
from slotcast.operators.watching import resolve_event_cohorts
from slotcast.plans.run import RunContext
from slotcast.sources.lookups import Lookups
from tests.support import DAY, JOBS, assert_matches_sql, event, make_frame, rows


def plan_of(result) -> str:
    with redirect_stdout(StringIO()) as buffer:
        result.explain()
    return buffer.getvalue()


@pytest.fixture
def configure(spark):
    """Override Spark session configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    set_conf(dict(original_conf))


@pytest.fixture
def no_broadcasts(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def plans_of(spark, data_root, configure, monkeypatch):
    """Provide a function that runs a job and returns the physical plans of its writes and its result."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    captured_dfs = []
    original_init = DataFrameWriter.__init__
    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda self, df: captured_dfs.append(df) or original_init(self, df),
    )

    def capture_plans(job, settings=Settings()):
        captured_dfs.append(JOBS[job](spark, data_root / "sf0.001", settings))
        return "\n".join(map(plan_of, captured_dfs))

    return capture_plans


@pytest.mark.parametrize(
    "job",
    ["midroll_allocation", "cohort_density", "floored_predictions", "audience_funnel"],
)
def test_plans_avoid_cartesian_products_and_single_partition_windows(plans_of, job):
    plans = plans_of(job)
    assert "Exchange" in plans
    assert not re.search("CartesianProduct|BatchEvalPython", plans)
    # Shares are defined for every (cohort, custom audience) pair, so that is the only cross join allowed.
    assert plans.count("NestedLoopJoin") == (job == "midroll_allocation")
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plans)


def test_events_are_scanned_once_with_partition_and_column_pruning(
    spark, data_root, tmp_path, plans_of
):
    events_df = spark.read.parquet(str(data_root / "sf0.001" / "watch_events.parquet"))
    events_df.write.parquet(str(tmp_path / "by_day"), partitionBy="cd")
    plans = plans_of(
        "match_inventory",
        Settings(sources={"watch_events": Source("parquet", str(tmp_path / "by_day"))}),
    )
    [scan] = [line for line in plans.splitlines() if "by_day" in line]
    assert re.search(r"PartitionFilters: \[[^\]]*cd#\d+ INSET", scan)
    assert "GreaterThan(watch_time,0.0)" in scan and "user_segments" not in scan


def test_cohort_facts_match_reference_sql_with_auto_broadcast_disabled(
    spark, data_root, no_broadcasts
):
    data_dir = data_root / "sf0.001"
    assert_matches_sql(
        JOBS["midroll_cohort_facts"](spark, data_dir), "midroll_cohort_facts", data_dir
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_events_are_not_shuffled_by_match_alone_or_by_raw_json(
    plans_of, no_broadcasts, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("slotcast.operators.intervals.BROADCAST_ROWS", broadcast_rows)
    lines = re.findall(r"(?m)^[ :]*[+:]- .*", plans_of("midroll_cohort_facts"))
    [scan_index] = [i for i, line in enumerate(lines) if "watch_events.parquet" in line]
    shuffle_keys, depth = [], len(lines[scan_index])
    for line in reversed(lines[: scan_index + 1]):
        if (indent := re.match(r"[ :+-]*", line).end()) < depth:
            depth = indent
            shuffle_keys += re.findall(r"hashpartitioning\((.*?)\)", line)
    assert len(shuffle_keys) == 2 + (not broadcast_rows)
    assert all(
        re.search("_bin|_copy|dw_d_id", keys) and "user_segments" not in keys
        for keys in shuffle_keys
    )


def test_large_custom_audience_table_is_not_broadcast(spark):
    usage_df = spark.range(100_000).selectExpr(
        "true AS is_cricket", "string(id) AS segments", "1D AS watch_time", "1 AS reach"
    )
    shares_df = make_frame(
        spark,
        "city string, ad_time_share double, reach_share double",
        [("a", 0.25, 0.5), ("b", 0.75, 0.5)],
    )
    split_df = split_by_custom_audience(shares_df, usage_df, "ad_time_share")
    assert not re.search("Broadcast|Subquery", plan_of(split_df))
    assert tuple(split_df.agg(F.count("*"), F.sum("ad_time_share")).first()) == (
        200_000,
        pytest.approx(1),
    )


def test_preroll_facts_are_shuffled_before_missing_age_fan_out(plans_of):
    plans = plans_of("preroll_cohort_shares").split("==")
    [imputation_plan] = [
        plan for plan in plans if "LeftOuter" in plan and "_value#" in plan
    ]
    [shuffle_keys] = re.findall(r"Exchange hashpartitioning\((.*)", imputation_plan)
    assert "pincode#" in shuffle_keys and "gender#" not in shuffle_keys
    assert imputation_plan.index("LeftOuter") < imputation_plan.index(
        "Exchange hashpartitioning"
    )


def test_weighted_preroll_facts_are_shuffled_once_and_not_by_date(
    plans_of, no_broadcasts
):
    [decay_plan] = [
        plan
        for plan in plans_of("preroll_cohort_shares").split("==")
        if "POWER(" in plan
    ]
    assert "SortMergeJoin" not in decay_plan
    cohort_exchange, daily_totals_exchange = re.findall(
        r"Exchange hashpartitioning\((.*\n.*)", decay_plan
    )
    assert (
        cohort_exchange.startswith("language#")
        and "partial_sum" in daily_totals_exchange
    )


def get_largest_task_share(result) -> float:
    partition_sizes = [
        size
        for (size,) in rows(result.groupBy(F.spark_partition_id()).count(), "count")
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_overlap_join_distributes_hot_key_across_partitions(
    spark, no_broadcasts, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("slotcast.operators.intervals.BROADCAST_ROWS", broadcast_rows)
    spans_df = spark.range(20_000).selectExpr(
        "id % 1 AS key", "id * 2 AS start_s", "id * 2 + 60 AS end_s"
    )
    breaks_df = spark.range(100).selectExpr(
        "id % 1 AS key", "id * 400 AS break_start", "id * 400 + 90 AS break_end"
    )
    overlaps_df = BinnedBreaks(breaks_df, ["key"]).overlaps(spans_df)
    assert (
        overlaps_df.count() == 99 * 74 + 45
        and get_largest_task_share(overlaps_df) < 0.3
    )


@pytest.mark.parametrize(
    ("device", "cohort", "origin"),
    [(None, None, "none"), ("0" * 16, "NCCS_A", "ad_request")],
)
def test_untagged_events_from_one_device_are_distributed_across_partitions(
    spark, no_broadcasts, device, cohort, origin
):
    columns = {
        "cd": F.lit(DAY),
        "dw_d_id": F.lit(device).cast("string"),
        "content_id": F.lit("m1"),
    }
    events_df = spark.range(20_000, numPartitions=64).withColumns(
        {**columns, "user_segments": F.lit("[]")}
    )
    requests_df = make_frame(
        spark, "ad_requests", [{"cd": DAY, "dw_d_id": device, "user_segment": "NCCS_A"}]
    )
    resolved_df = resolve_event_cohorts(events_df, requests_df, Lookups({}))
    assert rows(resolved_df.groupBy("cohort", "origin").count()) == [
        (cohort, origin, 20_000)
    ]
    assert get_largest_task_share(resolved_df) < 0.3


def test_skewed_group_is_ranked_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ranked_df = with_distributed_rank(
        spark.range(20_000).selectExpr("id", "id % 1 AS key"),
        ["id"],
        ["key"],
        slices=32,
    )
    assert get_largest_task_share(ranked_df.filter("position = id + 1")) < 0.3


def test_input_file_listing_is_cached_per_run(spark, workspace):
    workspace.add("watch_events", event(0, 10, "early"))
    context = RunContext(spark, workspace.data)
    assert context.logged_days(["watch_events"], [DAY]) == [DAY]
    workspace.add("watch_events", event(0, 10, "late"))
    assert rows(context.read("watch_events", [DAY]).select("dw_d_id")) == [("early",)]
    assert RunContext(spark, workspace.data).read("watch_events").count() == 2
