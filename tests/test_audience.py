"""Test viewer counts, subscriptions, custom audiences and tag audits on hand-built rows."""

import random
import statistics
from datetime import date, timedelta

import pytest

from tests.support import (
    DAY,
    assert_matches_sql,
    make_booking_request,
    list_data_files,
    event,
    make_live_match,
    rows,
)


def make_viewing_row(profile_id, status, day=0, **overrides):
    return {
        "cd": DAY + timedelta(days=day),
        "dw_p_id": profile_id,
        "subscription_status": status,
        **overrides,
    }


def test_daily_viewers_appends_new_days_without_recomputing_existing_days(workspace):
    statuses = [
        ("p1", "ACTIVE"),
        ("p1", "FREE"),
        ("p2", None),
        ("p3", " active"),
        (None, "ACTIVE"),
    ]
    workspace.add(
        "daily_watch",
        *(make_viewing_row(*pair) for pair in statuses),
        make_viewing_row("p1", "free", day=2),
    )
    assert rows(workspace.run("daily_viewers", run_date=DAY + timedelta(days=2))) == [
        (DAY, 3, 1, 2)
    ]

    workspace.add("daily_watch", make_viewing_row("after the day was counted", "free"))
    workspace.run("daily_viewers")
    assert rows(workspace.run("daily_viewers")) == [
        (DAY, 3, 1, 2),
        (DAY + timedelta(days=2), 1, 0, 1),
    ]


def test_active_subscribers_match_reference_sql(workspace):
    rng = random.Random(5)

    def make_random_order():
        start = date(2022, 12, 1) + timedelta(days=rng.randrange(620))
        end = rng.choice(
            [
                None,
                date.max,
                *(start + timedelta(days=days) for days in (-1, 0, 1, 30, 200)),
            ]
        )
        return {"order_start_date": start, "actual_order_end_date": end}

    accounts = [
        {
            "pid": f"u{rng.randrange(8)}",
            "subscriptions": [make_random_order() for _ in range(n % 4)],
        }
        for n in range(40)
    ]
    workspace.add("user_accounts", *accounts, *accounts[:5], {"pid": "without orders"})
    assert_matches_sql(
        workspace.run("active_subscribers"), "active_subscribers", workspace.data
    )


def test_audience_usage_defaults_without_members_and_reuses_completed_output(workspace):
    workspace.add("cms_records", make_live_match())
    workspace.add(
        "daily_watch",
        *(
            make_viewing_row(
                "p", "", dw_d_id=device, cms_genre="Cricket", watch_time=10.0
            )
            for device in ("d1", "d2", "d3")
        ),
        make_viewing_row(
            "p", "", dw_d_id="d1", cms_genre="cricket", watch_time=86400.0
        ),
    )
    assert rows(workspace.run("custom_audience_usage")) == [(True, "", 1.0, 1)]
    original_files = list_data_files(workspace.output)

    audiences = [
        {"segmentName": name, "customCohort": code}
        for name, code in (("b", "C1"), ("a", "old"), ("a", "C2"))
    ]
    workspace.add(
        "booking_requests", make_booking_request(1, DAY, customAudiences=audiences)
    )
    members = [
        ("d1", "b", "b"),
        ("d1", "b", "a"),
        ("d1", "a", "a"),
        ("d2", "a", None),
        ("d3", "unbooked", "a"),
    ]
    workspace.add(
        "segment_members",
        *(dict(zip(("dw_d_id", "segment", "tag_type"), row)) for row in members),
    )
    workspace.run("custom_audience_usage")
    assert list_data_files(workspace.output) == original_files

    usage = workspace.run("custom_audience_usage", run_date=date(2024, 7, 2))
    assert rows(usage) == [
        (True, None, 10.0, 1),
        (True, "", 10.0, 1),
        (True, "C2|C1", 10.0, 1),
    ]


def test_tag_changes_are_detected_across_time_buckets(workspace):
    rng = random.Random(7)
    tags = [
        '["SSAI::A_1:M_X"]',
        '["SSAI::A_2:M_X"]',
        '{"ssaiTag": "SSAI::A_1:M_Y:"}',
        "[]",
    ]
    offsets = [rng.randrange(0, 4000, 50) for _ in range(150)] + [
        rng.randrange(4000, 40000) for _ in range(50)
    ]
    devices = ["hot", "hot", "d2", None]
    events = [
        event(0, offset, rng.choice(devices), user_segments=rng.choice(tags))
        for offset in offsets
    ]
    workspace.add("watch_events", *events)
    for job in ("delivery_tag_changes", "last_tag_share_bias"):
        assert_matches_sql(workspace.run(job), job, workspace.data)


def test_approximate_watch_time_quartiles_are_within_tolerance(workspace):
    watch_times = [float(value) for value in range(-10, 4990)]
    random.Random(9).shuffle(watch_times)
    drama_rows = [
        {"cms_genre": " Drama", "watch_time": value}
        for value in (*watch_times, None, float("nan"), float("inf"))
    ]
    workspace.add("daily_watch", *drama_rows[:2000], {"watch_time": 7.0})
    workspace.add("daily_watch", *drama_rows[2000:])
    quartiles = (pytest.approx(value, abs=50) for value in (1240, 2490, 3740))
    assert rows(workspace.run("watch_time_summary")) == [
        ("", 1, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0),
        (
            "drama",
            5000,
            2489.5,
            pytest.approx(statistics.stdev(watch_times)),
            -10.0,
            4989.0,
            *quartiles,
        ),
    ]
