"""End-to-end tests for the daily runs: failure recovery, idempotency and incremental processing."""

from datetime import date, timedelta

import numpy as np
import pytest

from slotcast import Settings
from slotcast.cli import main
from slotcast.models import engagement
from slotcast.operators import targeting, training
from tests.support import (
    DAY,
    JOBS,
    make_broadcast_log_row,
    assert_matches_sql,
    assert_rows,
    booked,
    make_booking_request,
    list_data_files,
    event,
    make_live_match,
    make_past_match,
    rows,
    run_reference_sql,
)


def interrupt_at_step(monkeypatch, module, step, run_job):
    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(module, step, raise_interrupted)
        run_job()


def test_resumed_live_run_matches_uninterrupted_run(
    spark, data_root, tmp_path, monkeypatch
):
    data_dir = data_root / "sf0.001"
    settings = Settings(output_dir=str(tmp_path), report_database="live_reports")
    uninterrupted = JOBS["live_daily_run"](spark, str(data_dir))

    interrupt_at_step(
        monkeypatch,
        engagement,
        "learned_estimates",
        lambda: JOBS["live_daily_run"](spark, data_dir, settings),
    )
    files_before_resume = list_data_files(tmp_path)
    assert_rows(JOBS["live_daily_run"](spark, data_dir, settings), rows(uninterrupted))
    assert files_before_resume and files_before_resume < list_data_files(tmp_path)

    result = uninterrupted.toPandas()
    booking_filter = (
        "should_update AND break_seconds IS NOT NULL AND estimated_match_duration > 0"
    )
    assert (
        len(result)
        == len(
            run_reference_sql("booking_snapshot", data_dir)
            .filter(booking_filter)
            .fetchall()
        )
        > 0
    )
    minutes = result.eval(
        "free_dau * free_rate * free_minutes + sub_dau * sub_rate * sub_minutes"
    )
    slots = minutes / result["estimated_match_duration"] * result["break_seconds"] / 10
    assert np.allclose(result["inventory"], slots, atol=1)
    assert np.allclose(
        result["reach"],
        result.eval("free_dau * free_rate + sub_dau * sub_rate"),
        atol=1,
    )
    assert result.eval(
        "0 <= allocated_inventory <= inventory and 0 <= allocated_reach <= reach"
    ).all()
    assert spark.table("live_reports.match_totals").count() == len(result)


def write_match_logs(workspace, content_id, day):
    """Write logs for a match in which two devices, one per subscription tier, watch a full ad break."""
    match = {"cd": DAY + timedelta(days=day), "content_id": content_id}
    workspace.add("cms_records", make_live_match(content_id, day))
    workspace.add(
        "playout_log", make_broadcast_log_row(0, 50, day, content_id=content_id)
    )
    workspace.add(
        "watch_events",
        *(event(0, 50, device, day, content_id=content_id) for device in "ab"),
    )
    viewers = (
        {"dw_p_id": status, "subscription_status": status, "watch_time": 600.0}
        for status in ("free", "active")
    )
    workspace.add("daily_watch", *(match | viewer for viewer in viewers))
    sessions = (
        {"ad_placement": "PREROLL", "break_id": "b", "user_account_type": kind}
        for kind in ("", "paid")
    )
    workspace.add("ad_requests", *(match | session for session in sessions))


@pytest.fixture
def season(workspace):
    workspace.add_lookups(focal={"world cup": "yes"})
    workspace.add("training_matches", make_past_match())
    matches = booked(1, "2024-06-01"), booked(2, "2024-06-02"), booked(3)
    workspace.add("booking_requests", make_booking_request(1, DAY, *matches))
    write_match_logs(workspace, "m1", 0)
    return workspace


def test_training_update_appends_each_match_once_and_recovers_from_failure(
    season, monkeypatch
):
    def run_update(day):
        return rows(
            season.run("training_set_update", run_date=date(2024, 6, day)),
            "content_id",
            "total_inventory",
        )

    assert run_update(2) == [("m1", 10)]
    first_snapshot = list_data_files(season.output / "training_matches")
    write_match_logs(season, "m2", 1)
    interrupt_at_step(monkeypatch, training, "attach_labels", lambda: run_update(3))
    assert list_data_files(season.output / "training_matches") == first_snapshot

    inventory_files = list_data_files(season.output / "match_inventory")
    assert run_update(3) == [("m2", 10)]
    assert run_update(4) == []
    assert list_data_files(season.output / "match_inventory") == inventory_files
    latest = season.stored("training_matches/run=2024-06-04")
    assert rows(latest, "content_id", "reach_rate") == [
        ("m1", -1.0),
        ("m2", -1.0),
        ("t1", 0.25),
    ]


def test_next_live_run_scores_previous_forecast_and_detects_drift(season):
    season.run("live_daily_run", run_date=date(2024, 6, 2), viewer_uplift=1000.0)
    write_match_logs(season, "m2", 1)
    season.add(
        "booking_requests",
        make_booking_request(2, date(2024, 6, 3), booked(3, fixedBreak=500)),
    )
    result = season.run(
        "live_daily_run", run_date=date(2024, 6, 3), viewer_uplift=1000.0
    )

    [(inventory, allocated)] = rows(result, "inventory", "allocated_inventory")
    assert 0 <= inventory - allocated <= 5 < inventory
    assert rows(season.stored("drift_alerts"), "match_id", "previous_run_date") == [
        (3, date(2024, 6, 2))
    ]
    scores = season.stored("new_match_scorecard").where("source = 'dynamic'")
    assert rows(scores, "content_id", "run_date") == [("m2", date(2024, 6, 2))]

    monitors = season.run("live_forecast_monitors", run_date=date(2024, 6, 3)).where(
        "measure = 'inventory'"
    )
    assert rows(monitors, "monitor", "match_date") == [
        ("drift", date(2024, 8, 1)),
        ("dynamic", date(2024, 6, 2)),
        ("static", date(2024, 6, 2)),
    ]


def test_on_demand_run_is_resumable_and_idempotent(
    spark, data_root, tmp_path, monkeypatch
):
    def run_job():
        return JOBS["on_demand_daily_run"](
            spark, data_root / "sf0.001", Settings(output_dir=str(tmp_path))
        )

    interrupt_at_step(monkeypatch, targeting, "forward_table", run_job)
    files_before_resume = list_data_files(tmp_path)
    run_job()
    files_after_resume = list_data_files(tmp_path)
    assert_matches_sql(run_job(), "on_demand_daily_run", data_root / "sf0.001")
    assert files_before_resume < files_after_resume == list_data_files(tmp_path)


def test_next_on_demand_run_processes_only_new_day(workspace):
    days = [DAY + timedelta(days=day) for day in range(3)]
    workspace.add("ad_requests", {"cd": days[0]})
    workspace.run("on_demand_daily_run", run_date=days[1])
    workspace.add("ad_requests", {"cd": days[0]}, {"cd": days[1]}, {"cd": days[1]})
    result = workspace.run("on_demand_daily_run", run_date=days[2])
    assert rows(result, "cd", "request_rows") == [(days[0], 1), (days[1], 2)]


def test_live_run_retrains_models_and_flags_fallback_values(workspace):
    workspace.add_lookups(focal={"world cup": "yes"})
    workspace.add("training_matches", make_past_match(reach_rate=-1.0))
    workspace.add(
        "booking_requests",
        make_booking_request(1, DAY, booked(1, "2024-06-01"), booked(2)),
    )
    workspace.add(
        "booking_requests",
        make_booking_request(2, DAY, booked(3, "2030-01-01"), seasonName="Far off"),
    )
    write_match_logs(workspace, "m1", 0)
    standalone = workspace.run("engagement_forecast", run_date=date(2024, 6, 2))
    assert rows(
        standalone.where("match_id = 2 AND label = 'watch_time_per_free_per_match'"),
        "estimate",
    ) == [(pytest.approx(20),)]

    result = workspace.run("live_daily_run", run_date=date(2024, 6, 2))
    assert all(10 <= minutes < 15 for (minutes,) in rows(result, "free_minutes"))
    assert rows(workspace.stored("stand_in_alerts"), "match_id", "stand_ins") == [
        (2, ["reach_rate"]),
        (3, ["reach_rate", "total_frees_number", "total_subscribers_number"]),
    ]


def test_training_includes_home_tours_only_when_enabled(workspace):
    tour = make_booking_request(
        1, DAY, booked(1, "2024-06-01"), seasonName="Belmora Tour of Arvenia"
    )
    workspace.add("booking_requests", tour)
    write_match_logs(workspace, "m1", 0)
    assert rows(workspace.run("training_set_update")) == []
    assert rows(
        workspace.run("training_set_update", train_on_home_tours=True), "content_id"
    ) == [("m1",)]


@pytest.mark.parametrize("job", ["live_daily_run", "on_demand_daily_run"])
def test_daily_run_succeeds_on_empty_input(workspace, job):
    assert rows(workspace.run(job)) == []
    assert not (workspace.output / "midroll_allocation").exists()


def test_command_line(season, tmp_path, capsys):
    (tmp_path / "periods.json").write_text(
        '{"kind": "period", "term": "launch", "meaning": "2024-01-01/2024-01-01"}'
    )
    dir_args = ["--data-dir", str(season.data), "--output-dir", str(season.output)]
    options = [
        "--run-date",
        "2024-06-02",
        "--home-team",
        "nobody",
        f"--source=lookups=json:{tmp_path}/periods.json",
    ]
    main(["event_calendar", *dir_args, *options, "--save", "parquet"])

    assert "period:launch" in capsys.readouterr().out
    files = list_data_files(season.output / "event_calendar" / "run=2024-06-02")
    lines = {line for path in files for line in path.read_text().splitlines()}
    assert {
        "ds,kind,holiday,lower_window,upper_window",
        "2024-08-01,scope,international,0,0",
    } < lines
    assert not any("home" in line for line in lines)
    assert season.stored("results/event_calendar").count() == len(lines) - 1
