"""Tests for measured inventory and reach, with hand-computed results. Clock skew and malformed JSON are synthetic."""

from datetime import timedelta

import pytest

from slotcast.plans import midroll
from slotcast.plans.run import RunContext
from tests.support import (
    DAY,
    JOBS,
    NOON,
    make_broadcast_log_row,
    list_data_files,
    connect_duckdb,
    event,
    make_live_match,
    rows,
    run_reference_sql,
)


@pytest.fixture
def match(workspace):
    workspace.add("cms_records", make_live_match(), make_live_match(day=1))
    workspace.add_lookups(
        focal={"world cup": "yes"}, language={"hin": "hindi"}, tag_code={"Q1": "R_M1"}
    )
    return workspace


def test_inventory_rounds_total_overlap_down_to_whole_slots(match):
    match.add(
        "playout_log",
        make_broadcast_log_row(90, 110),
        make_broadcast_log_row(150, 200),
        make_broadcast_log_row(300, 309),
        make_broadcast_log_row(0, 900, creative_path="aston"),
    )
    match.add(
        "watch_events",
        event(100, 160),
        event(250, 400),
        event(110, 150, "only touches"),
    )
    assert rows(match.run("match_inventory")) == [(DAY, "m1", 29, 2, 1)]


def test_inventory_is_robust_to_anomalous_watch_events(match):
    match.add("playout_log", make_broadcast_log_row(0, 100))
    invalid = [
        event(0, 100, "x", watch_time=value)
        for value in (None, 0.0, 0.9, -5.0, float("nan"), float("inf"))
    ]
    clock_skewed = event(0, 30, "fast", ts_occurred_ms=(NOON + 9000) * 1000)
    huge_duration = event(0, 50, "endless", watch_time=1e300)
    late = event(0, 100, "late", cd=DAY + timedelta(days=1))
    match.add(
        "watch_events",
        *invalid,
        clock_skewed,
        huge_duration,
        late,
        event(0, 7, None, ts_occurred_ms=None),
    )
    assert rows(match.run("match_inventory")) == [(DAY, "m1", 87, 8, 2)]


def test_cleans_breaks_in_merged_and_previous_row_modes(match):
    match.add(
        "playout_log",
        make_broadcast_log_row(0, 100),
        make_broadcast_log_row(10, 20),
        make_broadcast_log_row(30, 40),
        make_broadcast_log_row(30, 40),
        make_broadcast_log_row(200, 3800),
        make_broadcast_log_row(5, 5),
    )
    breaks = rows(match.run("clean_break_list"), "mode", "break_start", "break_end")
    assert [(mode, start - NOON, end - NOON) for mode, start, end in breaks] == [
        ("merged", 0, 100),
        ("previous_row", 0, 100),
        ("previous_row", 30, 40),
    ]


def test_cohort_facts_count_every_feed_and_fall_back_to_ad_log_tags(match):
    match.add(
        "playout_log",
        make_broadcast_log_row(0, 10),
        make_broadcast_log_row(0, 10),
        make_broadcast_log_row(0, 4, playout_id="P2", platform="NA"),
    )
    match.add(
        "watch_events",
        event(0.5, 20, user_segments='["NCCS_A"]'),
        event(0, 2, user_segments='["x", "NCCS_A"]'),
        event(
            0,
            20,
            "d2",
            user_segments="[broken",
            platform=None,
            language=None,
            audio_language="HIN",
        ),
        event(0, 20, None, platform="web"),
        event(0, 20, "abroad", country="us"),
    )
    match.add(
        "ad_requests",
        *(
            {"cd": DAY, "dw_d_id": "d2", "user_segment": text}
            for text in ("Q1,junk", "NCCS_B")
        ),
    )
    assert rows(
        match.run("midroll_cohort_facts"),
        "playout_id",
        "platform",
        "cohort",
        "ad_time",
        "reach",
    ) == [
        ("p1", "android", "NCCS_A", 23.0, 1),
        ("p2", None, "R_M1", 4.0, 1),
        ("p2", "android", "NCCS_A", 5.5, 1),
        ("p2", "web", None, 4.0, 0),
    ]


def test_completed_partitions_are_not_recomputed(match):
    match.add(
        "playout_log",
        make_broadcast_log_row(0, 10),
        make_broadcast_log_row(0, 10, day=1),
        make_broadcast_log_row(0, 10, end_time="later"),
    )
    match.add("watch_events", event(0, 10))
    match.run("midroll_cohort_facts", run_date=DAY + timedelta(days=1))
    first_day_files = list_data_files(match.output / "midroll_cohort_facts")
    assert rows(match.stored("playout_rejects"), "file_name", "reason") == [
        ("log.csv", "unreadable end")
    ]

    match.add("watch_events", event(0, 5, day=1))
    assert rows(match.run("midroll_cohort_facts"), "ad_time") == [(5.0,), (10.0,)]
    assert first_day_files < list_data_files(match.output / "midroll_cohort_facts")


@pytest.mark.parametrize("job", ["match_inventory", "midroll_cohort_facts"])
def test_day_is_skipped_until_broadcast_log_arrives(match, job):
    match.add("watch_events", event(0, 10))
    assert rows(match.run(job)) == []
    match.add("playout_log", make_broadcast_log_row(0, 10))
    assert rows(match.run(job), "cd") == [(DAY,)]


NOON_SAMPLE = {
    "cd": DAY,
    "content_id": "m1",
    "content_language": "hindi",
    "ssai_tag": "t",
    "no_user": "1",
}
LATE_ROWS = {
    "match_inventory": ("watch_events", event(0, 10)),
    "midroll_cohort_facts": ("watch_events", event(0, 10)),
    "concurrency_ad_time": (
        "live_concurrency",
        NOON_SAMPLE | {"sample_time": event(0, 0)["received_at"]},
    ),
    "preroll_cohort_facts": (
        "ad_requests",
        {
            "cd": DAY,
            "content_id": "m1",
            "content_type": "SPORT_LIVE",
            "ad_placement": "PREROLL",
            "dw_d_id": "d",
        },
    ),
}


@pytest.mark.parametrize("job", LATE_ROWS)
def test_late_arriving_data_is_processed_on_next_run(match, job):
    match.add("playout_log", make_broadcast_log_row(0, 10))
    assert rows(match.run(job)) == []
    match.add(*LATE_ROWS[job])
    assert rows(match.run(job), "cd") == [(DAY,)]


def test_redo_days_recomputes_completed_partition(match):
    match.add("playout_log", make_broadcast_log_row(0, 10))
    for redo_days, expected_seconds in (((), 10), ((), 10), ([DAY], 30)):
        match.add("watch_events", event(0, 10))
        assert rows(
            match.run("match_inventory", redo_days=redo_days), "ad_seconds"
        ) == [(expected_seconds,)]


def test_processes_only_latest_days_with_facts(match, monkeypatch):
    monkeypatch.setattr(midroll, "HISTORY_MATCH_DAYS", 2)
    match.add("cms_records", *(make_live_match(day=day) for day in range(6)))
    match.add("playout_log", *(make_broadcast_log_row(0, 10, day) for day in range(6)))
    match.add(
        "watch_events",
        *(event(0, 10, day=day) for day in (0, 1, 2, 3, 5)),
        event(50, 60, day=4),
    )
    days = [DAY + timedelta(days=day) for day in range(6)]
    assert rows(
        match.run("redistribute_unknown_cohorts", untypical_days=[days[3]]), "cd"
    ) == [(days[2],), (days[5],)]
    completed_days = (
        RunContext(match.spark, match.data, match.settings())
        .daily("midroll_cohort_facts")
        .complete_days()
    )
    assert completed_days == {days[2], days[4], days[5]}


def test_sample_audit_includes_days_with_empty_sample(match):
    match.add(
        "playout_log",
        make_broadcast_log_row(0, 10),
        make_broadcast_log_row(0, 10, day=1),
    )
    match.add(
        "watch_events",
        event(0, 10, dw_p_id="2", city="a"),
        event(0, 10, dw_p_id="3"),
        event(0, 10, day=1),
    )
    audit = match.run("quarter_sample_audit").filter("attribute = 'city'")
    assert rows(audit, "empty_sample", "cosine", "max_gap") == [
        (False, pytest.approx(0.5**0.5), 0.5),
        (True, None, 1.0),
    ]


def test_reach_rollup_excludes_matches_without_season(match):
    match.add("cms_records", make_live_match("m2", sportsseasonname=None))
    match.add(
        "watch_events",
        event(0, 10),
        *(event(0, 10, f"x{n}", content_id="m2") for n in range(9)),
    )
    assert (
        rows(match.run("approximate_reach_rollup"), "events", "reach") == [(1, 1)] * 4
    )


def test_placeholder_languages_are_assigned_by_end_timestamp(match):
    match.add(
        "watch_events",
        event(0, 2, language="NA"),
        event(0, 3, language=""),
        event(0, 4, language=None),
    )
    languages = rows(match.run("watch_intervals"), "end_s", "language")
    assert [language for _, language in languages] == ["hindi", "english", "unknown"]


def test_break_boundaries_are_inclusive_for_concurrency_samples(match):
    match.add(
        "playout_log", make_broadcast_log_row(0, 60), make_broadcast_log_row(60, 60)
    )
    sample = {
        "cd": DAY,
        "content_id": "m1",
        "content_language": "HINDI",
        "ssai_tag": "t",
        "no_user": "2.0",
    }
    noon = event(0, 0)["received_at"]
    match.add(
        "live_concurrency",
        *(
            sample | {"sample_time": noon + timedelta(seconds=s)}
            for s in (-1, 0, 60, 60.5)
        ),
    )
    assert rows(match.run("concurrency_ad_time"), "samples", "ad_time") == [(3, 360.0)]


def test_sketches_approximate_exact_reach_at_every_rollup_level(spark, data_root):
    data_dir = data_root / "sf0.1"
    conn = connect_duckdb(data_dir)
    conn.register(
        "seasons", run_reference_sql("season_matches", data_dir).to_arrow_table()
    )
    exact_counts = conn.sql("""
        SELECT season, content_id, device, count(*), count(DISTINCT dw_d_id)
        FROM (SELECT *, coalesce(lower(platform), '') AS device FROM watch_events) JOIN seasons USING (cd, content_id)
        WHERE dw_d_id IS NOT NULL AND watch_time > 0
        GROUP BY GROUPING SETS ((season, content_id), (season), (season, device), ())
        """).fetchall()
    estimates = {
        row[1:4]: row[4:]
        for row in rows(JOBS["approximate_reach_rollup"](spark, str(data_dir)))
    }
    assert len(estimates) == len(exact_counts)
    for *group_key, event_count, reach in exact_counts:
        assert estimates[tuple(group_key)] == (
            event_count,
            pytest.approx(reach, rel=0.03, abs=2),
        )
