"""Test log metrics jobs against hand-calculated results. All data, including malformed rows, is synthetic."""

import hashlib
import json
from datetime import date, datetime, timedelta, timezone

import pytest

from slotcast import Settings
from tests.support import (
    DAY,
    JOBS,
    make_broadcast_log_row,
    assert_rows,
    booked,
    make_booking_request,
    event,
    make_live_match,
    rows,
)

NEXT_DAY = DAY + timedelta(days=1)


@pytest.fixture
def service(workspace):
    workspace.add(
        "cms_records", make_live_match(), make_live_match(), make_live_match("m2")
    )
    workspace.add_lookups(
        focal={"world cup": "yes"},
        language={"hin": "hindi"},
        carrier={"zuvo": "2", "vo": "1"},
    )
    return workspace


def run(service, job, *columns):
    """Run a job over the two days starting at ``DAY`` and return its result, optionally selecting ``columns``."""
    result_df = JOBS[job](
        service.spark,
        service.data,
        Settings(history_start=DAY, run_date=DAY + timedelta(days=2)),
    )
    return result_df.select(*columns) if columns else result_df


def at(seconds):
    return event(0, seconds)["received_at"]


def make_viewing_row(profile_id, status, seconds=60.0, **overrides):
    row = {
        "cd": DAY,
        "content_id": "m1",
        "dw_p_id": profile_id,
        "subscription_status": status,
        "watch_time": seconds,
    }
    return row | overrides


def preroll(device_id, **overrides):
    row = {
        "cd": DAY,
        "content_id": "m1",
        "ad_placement": "PreRoll",
        "content_type": "SPORT_LIVE",
        "dw_d_id": device_id,
    }
    return row | overrides


def sample(seconds, tag, viewers):
    return {
        "cd": DAY,
        "content_id": "m1",
        "sample_time": at(seconds),
        "ssai_tag": tag,
        "no_user": viewers,
    }


def tagged(end, device_id, *tags, **overrides):
    return event(end - 10, end, device_id, user_segments=json.dumps(tags), **overrides)


def account(
    pid, *orders, joined="2024-01-01T00:00:00.000Z", status="registered", gender=None
):
    order_fields = ("order_start_date", "actual_order_end_date", "is_cancel", "partner")
    subscriptions = [dict(zip(order_fields, order)) for order in orders]
    return {
        "pid": pid,
        "joinedon": joined,
        "userstatus": status,
        "gender": gender,
        "subscriptions": subscriptions,
    }


def hash_profile_id(pid):
    return hashlib.sha256(pid.encode()).hexdigest()[:16]


def test_catalog_includes_only_valid_live_matches(service):
    invalid_cases = [
        {"hidden": None},
        {"replay": True},
        {"contenttype": "sport_live"},
        {"title": "A v B"},
    ]
    invalid_cases += [
        {"shortsummary": "a MOCK run"},
        {"shortsummary": None},
        {"gamename": " cricket"},
        {"origin": "clip"},
    ]
    service.add(
        "cms_records",
        *(make_live_match("dropped", **overrides) for overrides in invalid_cases),
    )
    service.add(
        "cms_records",
        make_live_match("m2", title="A VS B", sportsseasonname=None, startdate=None),
    )
    assert rows(
        run(
            service,
            "live_match_catalog",
            "content_id",
            "shortsummary",
            "start_date",
            "focal",
        )
    ) == [
        ("m1", "live", DAY, True),
        ("m2", "live", None, False),
        ("m2", "live", DAY, True),
    ]


def test_match_audience_by_tier(service):
    service.add(
        "daily_watch",
        *[make_viewing_row("a", "GracePeriod", 120.0)] * 2,
        *(
            make_viewing_row("a", ""),
            make_viewing_row("b", " active", -30.0),
            make_viewing_row(None, "free", 150.0),
            make_viewing_row("c", "free", None),
        ),
        *(
            make_viewing_row("d", None),
            make_viewing_row("d", None, content_id="m2"),
            make_viewing_row("e", "free", cd=NEXT_DAY),
        ),
    )
    assert rows(run(service, "match_audience")) == [
        (DAY, "m1", 3, 1, 1.0, 4.0),
        (DAY, "m2", 0, 0, None, None),
    ]


def test_preroll_facts_distinguish_null_from_empty_string(service):
    attributes = {
        "demo_gender": "Male,female",
        "content_language": "HIN",
        "device_carrier": "ZUVO 4G",
    }
    service.add(
        "ad_requests",
        *(preroll(device_id, **attributes) for device_id in ("a", "a", "b", None)),
    )
    service.add(
        "ad_requests",
        preroll(None),
        preroll("a", demo_gender="", content_language="Tamil"),
    )
    service.add(
        "ad_requests",
        preroll("x", content_type="movie"),
        preroll("x", ad_placement="midroll"),
    )
    assert rows(
        run(
            service,
            "preroll_cohort_facts",
            "gender",
            "language",
            "carrier",
            "inventory",
            "reach",
        )
    ) == [
        (None, "unknown", "other", 0, 0),
        ("", "tamil", "other", 1, 1),
        ("male", "hindi", "vo", 3, 2),
    ]


def test_preroll_shares_merge_null_empty_and_duplicate_requests_into_known_cohorts(
    service,
):
    job_args = (
        "preroll_cohort_shares",
        "gender",
        "age_bucket",
        "city",
        "inventory_share",
        "reach_share",
    )
    assert rows(run(service, *job_args)) == []
    service.add("cms_records", make_live_match("m3", day=1))
    service.add(
        "ad_requests",
        *[preroll("a", demo_gender="f")] * 3,
        preroll("b"),
        preroll(None, demo_gender=""),
    )
    service.add(
        "ad_requests", preroll("c", demo_gender="m", cd=NEXT_DAY, content_id="m3")
    )
    assert_rows(
        run(service, *job_args),
        [("f", "", "", 0.1875, 0.15), ("m", "", "", 0.21, 0.24)],
    )


def test_preroll_sessions_by_tier(service):
    common_fields = {"dw_p_id": "p", "request_id": "r", "break_slot_count": 2}
    service.add(
        "ad_requests",
        *[preroll("a", break_id="1", user_account_type="", **common_fields)] * 2,
    )
    service.add(
        "ad_requests",
        preroll(
            "b", break_id="2", user_account_type="x_SUBSCRIBED_FREE", **common_fields
        ),
        preroll(None),
    )
    service.add(
        "daily_watch", *(make_viewing_row(profile_id, "free") for profile_id in "pqrs")
    )
    assert rows(run(service, "preroll_session_stats")) == [
        (DAY, "m1", "free", 2, 1, 1, 2, 6, 3.0, 2.0, 0.25),
        (DAY, "m1", "sub", 0, 0, 0, 0, 0, None, None, None),
    ]


def test_inventory_uses_concurrency_at_each_break_start(service):
    service.add(
        "playout_log",
        make_broadcast_log_row(30, 55),
        make_broadcast_log_row(600, 610),
        make_broadcast_log_row(900, 910),
    )
    service.add(
        "live_concurrency",
        sample(0, "a", "4"),
        sample(0, "a", "4"),
        sample(59, "b", "2.0"),
        sample(600, "a", "1"),
    )
    service.add(
        "live_concurrency",
        sample(0, "", "9"),
        sample(0, "c", "-1"),
        sample(0, "c", "n/a"),
        sample(60, "a", "9"),
    )
    assert rows(run(service, "concurrency_break_inventory")) == [
        (DAY, "m1", 2, 35, 11, 26)
    ]


def test_tags_are_ranked_in_every_minute_even_when_absent(service):
    service.add(
        "live_concurrency",
        sample(0, "a", "2"),
        sample(1, "b", "1"),
        sample(1, "b", "1"),
        sample(60, "b", "5"),
    )
    service.add("live_concurrency", sample(120, None, "9"), sample(120, "a", "many"))
    assert rows(run(service, "cohort_rank_over_time")) == [
        (DAY, "m1", "a", 2, 2, 1, 2, 1.5),
        (DAY, "m1", "b", 2, 7, 1, 2, 1.5),
    ]


@pytest.fixture
def accounts(service):
    past_date = date(2020, 1, 1)
    future_date = date(2099, 1, 1)
    service.add(
        "user_accounts",
        *[account("a", (past_date, DAY, 0, "x"), (DAY, DAY, 0, None), gender=" F")] * 2,
        account(
            "b",
            (NEXT_DAY, future_date, 1, "x"),
            (DAY, past_date, 0, "x"),
            (None, future_date, 0, "x"),
        ),
        *(
            account("c", joined="2024-06-01T18:30:00.000Z"),
            account("c", joined="2024-06-09T00:00:00.000Z"),
        ),
        *(
            account("d", joined="2024-06-01T18:29:59.000Z"),
            account("e", status="guest"),
            account("f", joined="soon"),
        ),
    )
    return service


def test_subscribers_and_registrations_per_day(accounts):
    assert rows(run(accounts, "active_subscribers")) == [(DAY, 1), (NEXT_DAY, 1)]
    assert rows(run(accounts, "registered_users")) == [(DAY, 1, 3), (NEXT_DAY, 1, 4)]


def test_visiting_subscribers_are_counted_per_active_plan(accounts):
    accounts.add(
        "daily_watch",
        *(
            make_viewing_row(hash_profile_id(pid), None, cd=day)
            for pid in "aab"
            for day in (DAY, NEXT_DAY)
        ),
    )
    assert rows(
        run(accounts, "visiting_subscribers_by_plan", "cd", "partner", "profiles")
    ) == [(DAY, None, 1), (DAY, "x", 1)]


def test_audience_funnel_excludes_viewers_of_other_matches(accounts):
    accounts.add(
        "daily_watch",
        *(make_viewing_row(profile_id, "free", dw_d_id="tv") for profile_id in "aab"),
    )
    accounts.add(
        "daily_watch",
        make_viewing_row("c", "free", content_id="m2"),
        make_viewing_row("d", "free", content_id=None),
    )
    accounts.add(
        "daily_watch",
        make_viewing_row("e", "free", content_id="film"),
        make_viewing_row("s", "active", content_id="film"),
    )
    assert rows(run(accounts, "audience_funnel").filter("content_id = 'm1'")) == [
        (DAY, "m1", "free", 2, 4, 2, 1, 2.0, 0.5, 2.0),
        (DAY, "m1", "sub", 1, 1, 0, 0, 1.0, 0.0, None),
    ]


def test_agreement_between_declared_and_tagged_gender(accounts):
    tags = [
        ("a", "R_F1"),
        ("a", "R_F1"),
        ("a", "R_F1"),
        ("a", "X_MALE_1"),
        ("b", "other"),
        ("stranger", "R_M1"),
    ]
    accounts.add(
        "watch_events",
        *(tagged(0, "d", tag, dw_p_id=hash_profile_id(pid)) for pid, tag in tags),
    )
    assert rows(run(accounts, "gender_agreement")) == [
        ("", "", 1, 1, 1.0),
        ("f", "f", 3, 1, 0.75),
        ("f", "m", 1, 1, 0.25),
    ]


def test_viewer_average_and_uplift_use_only_distinct_match_days(service):
    service.add(
        "daily_watch",
        *(make_viewing_row(profile_id, "free") for profile_id in "aabc"),
        make_viewing_row("a", "active", cd=NEXT_DAY),
    )
    service.add(
        "ad_requests",
        *(
            preroll("d", dw_p_id=profile_id, device_carrier="My Zuvo")
            for profile_id in "aab"
        ),
    )
    service.add(
        "booking_requests",
        make_booking_request(
            1, DAY, *(booked(i, str(day)) for i, day in enumerate([DAY, DAY, NEXT_DAY]))
        ),
    )
    assert rows(run(service, "tournament_daily_viewers")) == [
        ("world cup 2024", 2, 1.5, 0.5)
    ]
    assert_rows(
        run(service, "viewer_uplift"),
        [(DAY, 3, 2, 1, 0.26, 3.26), (NEXT_DAY, 1, 1, 0, 0, 1)],
    )


def test_feed_is_selected_by_break_count_then_duration(service):
    service.add(
        "playout_log",
        *[
            make_broadcast_log_row(
                0,
                30,
                break_id="1",
                delivered_time="0:00:30",
                playout_id="B",
                platform="a|b",
            )
        ]
        * 2,
        make_broadcast_log_row(
            0, 120, break_id="1", delivered_time="00:01:00", playout_id="C"
        ),
        make_broadcast_log_row(
            0, 30, break_id="1", delivered_time="junk", playout_id="A"
        ),
        make_broadcast_log_row(0, 30, delivered_time="1:00:00", playout_id="D"),
        make_broadcast_log_row(
            0, 30, break_id="2", playout_id="A", creative_path="aston"
        ),
    )
    assert rows(run(service, "break_statistics")) == [
        ("m1", "a", 1, 0, 0.0, 0.5, False),
        ("m1", "b", 1, 60, 60.0, 0.5, True),
        ("m1", "c", 1, 60, 60.0, 2.0, False),
        ("m1", "d", 0, 3600, None, 0.5, False),
    ]


@pytest.fixture
def watched(service):
    service.add("cms_records", make_live_match("unseen"))
    service.add(
        "playout_log",
        make_broadcast_log_row(0, 100),
        make_broadcast_log_row(200, 230, language="english"),
        make_broadcast_log_row(0, 40, content_id="m2"),
    )
    service.add(
        "watch_events",
        event(0, 300, "a"),
        event(0, 10, "a", city="x"),
        event(200, 210, "b"),
        event(0, 10, None),
    )
    service.add(
        "watch_events",
        *(event(0, 40, device_id, content_id="m2") for device_id in "acd"),
    )
    return service


def test_multi_feed_inventory_uses_mean_per_match_and_max_per_season(watched):
    # For m1, the three break lists yield 16, 12 and 4 slots and reach 2, 1 and 2 devices.
    assert rows(
        run(watched, "multi_feed_inventory", "content_id", "inventory", "reach")
    ) == [
        (None, 28, 4),
        ("m1", 10, 1),
        ("m2", 12, 3),
        ("unseen", -1, -1),
    ]


def test_season_reach_counts_distinct_devices(watched):
    assert [row[2:] for row in rows(run(watched, "tournament_reach_rate"))] == [
        ("m1", 2, 4, 2, 0.5),
        ("m2", 3, 4, 2, 0.75),
    ]


def test_reach_overcounts_device_in_multiple_cohorts(watched):
    assert rows(run(watched, "reach_overcount_audit"))[0] == (
        DAY,
        "m1",
        2,
        1,
        2.0,
        120.0,
        160,
        2,
        0.75,
        0.5,
    )


def test_languages_and_platforms_are_normalized(service):
    raw_values = [('["HIN", "tamil",""]', "TvAndroid"), (" Hindi ", "MB"), (None, "")]
    service.add(
        "watch_events",
        *(
            event(0, 1, language=language, platform=platform)
            for language, platform in raw_values
        ),
    )
    service.add(
        "watch_events", event(0, 1, content_id="m2", language=None, platform=None)
    )
    assert rows(run(service, "content_availability")) == [
        (DAY, "m1", ["hindi", "tamil"], ["android", "mobile"]),
        (DAY, "m2", [], []),
    ]


def test_delivery_tag_change_metrics(service):
    tag_a, tag_b = "SSAI::G_F:M_A", "SSAI::G_F:M_B"
    service.add(
        "watch_events",
        tagged(10, "a", tag_a),
        tagged(10, "a", tag_a),
        tagged(20, "a", tag_b),
        tagged(20, "a", tag_a),
    )
    service.add(
        "watch_events",
        tagged(10, "b", "x", tag_a),
        tagged(10, "c"),
        tagged(10, "d"),
        tagged(10, None, tag_b),
    )
    assert rows(run(service, "delivery_tag_volatility")) == [
        (DAY, 0, 2, 0.5),
        (DAY, 1, 1, 0.25),
        (DAY, 2, 1, 0.25),
    ]
    assert rows(run(service, "delivery_tag_changes")) == [
        ("M_A", "removed", 1, 1),
        ("M_B", "added", 1, 1),
    ]
    assert rows(run(service, "last_tag_share_bias")) == [
        ("event", "M_A", 3, 30.0, 0.75, 0.75),
        ("event", "M_B", 1, 10.0, 0.25, 0.25),
        ("last", "M_B", 4, 40.0, 1.0, 1.0),
    ]


def test_tag_and_platform_coverage(service):
    service.add(
        "watch_events",
        tagged(1, "a", "NCCS_A"),
        tagged(2, "a"),
        tagged(1, "b", "P_1"),
        tagged(1, None),
    )
    service.add("watch_events", tagged(1, "c"), tagged(1, "d"))
    service.add(
        "ad_requests",
        preroll("c", user_segment="NCCS_B"),
        preroll("d", user_segment="junk"),
    )
    service.add(
        "playout_log",
        *(
            make_broadcast_log_row(0, 1, platform=platform)
            for platform in (" NA", None, "", "web")
        ),
    )
    assert [row[1:] for row in rows(run(service, "coverage_report"))] == [
        ("any_tags", 4, 1, 0.25),
        ("break_platform", 4, 3, 0.75),
        ("event_tags", 4, 2, 0.5),
        ("social_class", 4, 2, 0.5),
    ]


def test_segment_lifetimes_flag_memberships_expiring_after_run_date(service):
    device_ttls = [("a", 2), ("a", 2), (None, 2), ("a", 3), ("a", None)]
    base_row = {"cd": DAY, "origin": "rule", "segment": "s"}
    end_of_day = datetime(2024, 6, 1, 23, 59, tzinfo=timezone.utc)
    service.add(
        "segment_members",
        *(
            base_row
            | {
                "dw_d_id": device_id,
                "expiry_time": days and end_of_day + timedelta(days=days),
            }
            for device_id, days in device_ttls
        ),
    )
    assert [row[4:] for row in rows(run(service, "segment_lifetimes"))] == [
        (None, 1, 1, False),
        (2, 3, 1, False),
        (3, 1, 1, True),
    ]


def test_carrier_names_shorter_than_prefix_length_are_used_in_full(service):
    service.add(
        "ad_requests",
        *(
            preroll("d", device_carrier=name)
            for name in ("Zévo", "ZÉVO", "zév", "", None)
        ),
    )
    assert rows(run(service, "carrier_prefix_weights")) == [
        ("", 7, 1),
        ("zév", 9, 2),
        ("zévo", 12, 1),
    ]


def test_column_profile(service):
    service.add(
        "ad_requests",
        *(
            preroll("d", city=city)
            for city in ("B", "b", "a", "A", "", None, None, None)
        ),
    )
    assert rows(
        run(service, "request_column_profile").filter("attribute IN ('city', 'state')")
    ) == [
        ("city", 3, 1, 3, "a", 0.25, 4, 4.0),
        ("state", 8, 0, 0, None, None, 1, 1.0),
    ]


def test_match_sequence_numbers_matches_and_marks_last_three_as_knockouts(service):
    service.add_lookups(team_short={"arvenia": "arv"})
    service.add(
        "cms_records",
        make_live_match("m3", 1, title="Final: Zed vs ARV, Day 1"),
        make_live_match("m4", 2),
        make_live_match("m4", -1),
    )
    service.add("cms_records", make_live_match("m5", 3, title="Warm-up: A vs B"))
    service.add(
        "playout_log",
        make_broadcast_log_row(-1820, 0),
        make_broadcast_log_row(-1821, 0, content_id="m2"),
    )
    columns = (
        "match_no",
        "content_id",
        "matchup",
        "stage",
        "knockout_rank",
        "start_slot",
    )
    assert rows(run(service, "match_sequence", *columns)) == [
        (1, "m4", "arvenia vs belmora", "group", 100, None),
        (2, "m1", "arvenia vs belmora", "semi-final", 3, 3),
        (3, "m2", "arvenia vs belmora", "semi-final", 2, 2),
        (4, "m3", "arvenia vs zed", "final", 1, None),
    ]
