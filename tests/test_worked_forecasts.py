"""Test cohort analyses, baselines and forecast evaluation against hand-calculated results. All data is synthetic."""

import json
from datetime import date, timedelta

import pytest

from slotcast import Settings
from slotcast.models import engagement
from slotcast.operators import evaluation, smoothing
from slotcast.sources.targeting import ATTRIBUTES
from tests.support import (
    DAY,
    JOBS,
    make_broadcast_log_row,
    assert_rows,
    booked,
    make_booking_request,
    event,
    make_frame,
    make_live_match,
    make_past_match,
    rows,
)

RATE = "frees_watching_match_rate"
MINUTES = "watch_time_per_free_per_match"
LAST_YEAR_OFFSET_DAYS = -200


def run(workspace, job, *columns, **settings):
    result_df = JOBS[job](workspace.spark, workspace.data, Settings(**settings))
    return result_df.select(*columns) if columns else result_df


def day(offset):
    return DAY + timedelta(days=offset)


def write_match_day(workspace, offset, **devices_by_city):
    """Write a match with one 10-second ad break, watched by the given number of devices per city."""
    workspace.add("cms_records", make_live_match(day=offset))
    workspace.add("playout_log", make_broadcast_log_row(0, 10, offset))
    devices = [
        (city, i) for city, count in devices_by_city.items() for i in range(count)
    ]
    workspace.add(
        "watch_events",
        *(
            event(0, 10, f"{city}{i}", offset, city=city, state="s")
            for city, i in devices
        ),
    )


@pytest.fixture
def service(workspace):
    base_rule = {
        "enabled": True,
        "order": 2,
        "defaultValue": "U",
        "prefix": "X_",
        "acceptableValues": [],
        "metaData": {},
    }
    audiences = {
        "on": {"groupNumber": 6, "priority": 1},
        "off": {"groupNumber": 6, "priority": 2, "enabled": False},
    }
    rules = dict.fromkeys(ATTRIBUTES, base_rule) | {
        "city": base_rule
        | {"order": 1, "prefix": "M_", "metaData": {"a": "A", "aa": "A", "b": "B"}},
        "custom": base_rule | {"metaData": {"customCohort": audiences}},
    }
    workspace.add_lookups(
        focal={"world cup": "yes"},
        targeting={name: json.dumps(rule) for name, rule in rules.items()},
    )
    return workspace


@pytest.fixture
def cohorts(service):
    service.add_lookups(age_tag={"R_F2": "25-34"}, price_tag={"CHEAP": "low"})
    service.add_lookups(
        platform_group={"android": "mobile"}, city_state={"big": "north"}
    )
    service.add("cms_records", make_live_match())
    service.add(
        "playout_log",
        make_broadcast_log_row(0, 10, platform="na"),
        make_broadcast_log_row(0, 10, language="english hd"),
    )
    service.add(
        "watch_events",
        event(
            0,
            10,
            "a",
            city="Big",
            state="wrong",
            user_segments='["R_M1", "R_F2", "NCCS_B", "NCCS_A", "CHEAP"]',
        ),
        event(
            0,
            4,
            "a",
            city="big",
            state="wrong",
            user_segments='["R_F2", "NCCS_A", "CHEAP"]',
        ),
        event(0, 4, "b", platform="web", user_segments='["A_MALE_1"]'),
        event(0, 2, "c", language="English HD"),
    )
    return service


def test_cohort_attributes_are_decoded_from_first_matching_tag(cohorts):
    assert [row[2:] for row in rows(run(cohorts, "cohort_rollup"))] == [
        ("android", "", "", "english", "", "", "", "", 2.0, 1),
        ("android", "big", "wrong", "hindi", "f", "25-34", "NCCS_A", "CHEAP", 14.0, 2),
        ("web", "", "", "hindi", "m", "", "", "", 4.0, 1),
    ]


def test_collapsing_cohorts_corrects_states_and_drops_unmapped_platforms(cohorts):
    assert rows(run(cohorts, "collapsed_cohorts")) == [
        ("mobile", "big", "north", "hindi", "f", "NCCS_A", 14.0, 2, 1),
        ("mobile", "other", "other", "english", "other", "other", 2.0, 1, 1),
    ]


def test_top_cohorts_break_ties_alphabetically_and_report_share_of_daily_total(cohorts):
    assert rows(
        run(cohorts, "top_cohort_series", "cohort_rank", "cohort", "day_share")
    ) == [
        (1, "CHEAP|NCCS_A|NCCS_B|R_F2|R_M1", 0.5),
        (2, "A_MALE_1", 0.2),
        (3, "CHEAP|NCCS_A|R_F2", 0.2),
    ]


def test_cohort_stability_tracks_top_quintile_year_over_year(service):
    write_match_day(service, LAST_YEAR_OFFSET_DAYS, a=1, z=3)
    write_match_day(service, 0, a=3, b=3, c=2, d=1, z=1)
    assert rows(run(service, "top_cohort_stability")) == [
        ("entered", 1, 0.25, 0.3),
        ("left", 1, 0.75, 0.1),
        ("stayed", 0, 0, 0),
    ]


@pytest.fixture
def two_days(service):
    write_match_day(service, 0, a=3, b=1)
    write_match_day(service, 1, aa=1, b=4, c=3)
    return service


def test_delivery_tags_prefix_only_non_default_values(two_days):
    assert rows(
        run(two_days, "delivery_tag_export", "tag", "custom_code", "reach", "density")
    ) == [
        ("SSAI::M_A:U:U:U:U:U:U", "C_6_1", 4, "sparse"),
        ("SSAI::M_B:U:U:U:U:U:U", "C_6_1", 5, "dense"),
        ("SSAI::U:U:U:U:U:U:U", "C_6_1", 3, "sparse"),
    ]


def test_density_classes_are_compared_with_baseline_day(two_days):
    assert_rows(
        run(two_days, "density_baseline_check", density_baseline_day=DAY),
        [
            ("dense", "sparse", 1, 5, 1, 5 / 12, 0.25, True),
            ("sparse", "absent", 2, 4, 0, 4 / 12, 0.0, True),
            ("sparse", "dense", 1, 3, 3, 3 / 12, 0.75, True),
        ],
    )


def test_density_classes_are_backtested_using_prior_days(two_days):
    assert rows(run(two_days, "density_replay")) == [
        (day(1), "dense", "sparse", 1, 4, 0.5, 1.0),
        (day(1), "sparse", "absent", 1, 3, 0.375, 0.5),
        (day(1), "sparse", "dense", 1, 1, 0.125, 0.5),
    ]


def test_higher_smoothing_alpha_reduces_error_after_level_shift(spark):
    records = [(day(0), "a", 10.0), (day(1), "b", 10.0), (day(2), "b", 30.0)]
    errors_df = smoothing.compute_smoothing_errors(
        make_frame(spark, "cd date, city string, ad_time double", records),
        ["city"],
        [1, 9],
        1,
    )
    # The error is 2 on the second day and 2 * (1 - alpha) on the third, with weights 1 and 3.
    assert_rows(
        errors_df.filter("attribute = 'city'"),
        [("city", 1, 2, 1.85), ("city", 9, 2, 0.65)],
    )


def test_preroll_is_allocated_within_booked_languages(service):
    service.add("cms_records", make_live_match())
    records = [
        ("a", "hindi", "big"),
        ("a", "hindi", "big"),
        ("a", "hindi", "big"),
        ("b", "hindi", "x"),
        ("c", "tamil", None),
    ]
    request = {
        "cd": DAY,
        "content_id": "m1",
        "ad_placement": "preroll",
        "content_type": "sport_live",
    }
    service.add(
        "ad_requests",
        *(
            request | dict(zip(("dw_d_id", "content_language", "city"), row))
            for row in records
        ),
    )
    service.add("training_matches", make_past_match())
    bookings = (
        booked(1),
        booked(2, contentLanguages=["hindi", "hindi"]),
        booked(3, contentLanguages=["welsh"]),
    )
    service.add("booking_requests", make_booking_request(1, DAY, *bookings))
    # Each match has 600 viewers and 800 sessions. The single-letter city is filtered out after its share is allocated.
    assert rows(
        run(service, "preroll_allocation", "match_id", "city", "inventory", "reach")
    ) == [
        (1, "", 32, 40),
        (1, "big", 96, 40),
        (2, "big", 120, 60),
    ]


def test_peer_floor_requires_upcoming_peer_and_applies_to_all_matches(spark):
    peer_features = {"tournament_name": ["cup"], "if_contain_home_team": ["0"]}
    past_matches = [
        make_past_match(**peer_features, **{MINUTES: value})
        for value in (10.0, 30.0, -1.0)
    ] + [make_past_match(**{MINUTES: 900.0})]
    upcoming_df = make_frame(
        spark,
        "training_matches",
        [make_past_match("1", **peer_features), make_past_match("2")],
    )
    upcoming_df = upcoming_df.selectExpr(
        "*", "1L AS tournament_id", "bigint(content_id) AS match_id"
    )
    estimates = [(1, 1, MINUTES, 20.0), (1, 2, MINUTES, 3.0), (1, 2, RATE, 0.1)]
    estimates = make_frame(
        spark,
        "tournament_id bigint, match_id bigint, label string, estimate double",
        estimates,
    )
    assert_rows(
        engagement.apply_peer_floor(
            estimates,
            upcoming_df,
            make_frame(spark, "training_matches", past_matches),
            "cup",
        ),
        [
            (1, 1, MINUTES, 20, 10, 20),
            (1, 2, MINUTES, 3, 10, 10),
            (1, 2, RATE, 0.1, None, 0.1),
        ],
    )


def test_scorecard_uses_first_and_last_run_on_or_before_match_date(spark):
    actuals = {
        "match_active_free_num": 30,
        "match_active_sub_num": 10,
        "total_inventory": 7,
        "total_reach": 8,
    }
    actuals_df = make_frame(
        spark, "training_matches", [make_past_match("m", match_date=day(2), **actuals)]
    )
    key_exprs = ("1L AS tournament_id", "1L AS match_id")
    runs_df = make_frame(
        spark,
        "run_date date, n double",
        [(day(0), 10.0), (day(1), 11.0), (day(2), 20.0), (day(3), 99.0)],
    )
    runs_df = runs_df.selectExpr(
        *key_exprs,
        "run_date",
        *(
            f"n * {int(metric != 'sub_viewers')} AS {metric}"
            for metric in evaluation.METRICS
        ),
    )
    scorecard_df = evaluation.scorecard(actuals_df.selectExpr("*", *key_exprs), runs_df)
    assert_rows(
        scorecard_df.select(
            "source",
            "run_date",
            "free_minutes",
            "inventory",
            "viewer_ratio",
            "free_reach",
            "sub_reach",
        ),
        [
            ("actual", None, 600, 7, 3, 6, 2),
            ("dynamic", day(2), 20, 20, None, 20, 0),
            ("dynamic_1.3", day(2), 26, 26, None, 26, 0),
            ("static", day(0), 10, 10, None, 10, 0),
            ("static_1.3", day(0), 13, 13, None, 13, 0),
        ],
    )


@pytest.fixture
def fixtures(workspace):
    workspace.add(
        "training_matches",
        make_past_match(**{RATE: 0.2, MINUTES: 10.0}),
        make_past_match(teams=["zed", "belmora"], **{RATE: 0.4, MINUTES: -1.0}),
        make_past_match(
            teams=["zed", None], match_stage=["final"], **{RATE: 0.95, MINUTES: 40.0}
        ),
        make_past_match(
            tournament="other format",
            match_date=date(2023, 1, 1),
            match_type=["odi"],
            teams=None,
        ),
    )
    matches = [
        booked(1, teams=("Belmora", "Arvenia")),
        booked(2, "2024-07-20", ("Arvenia", "Newland"), matchType="Final"),
        booked(3, teams=("Newland", "Newland")),
    ]
    workspace.add("booking_requests", make_booking_request(1, DAY, *matches))
    return workspace


def test_unseen_feature_values_count_each_match_once(fixtures):
    unseen_df = run(fixtures, "unseen_feature_values").filter(
        "feature IN ('teams', 'match_stage')"
    )
    assert rows(unseen_df) == [("teams", "newland", 2, date(2024, 7, 20))]


def test_features_are_indexed_by_frequency_and_crossed(fixtures):
    encoded_df = run(fixtures, "encoded_features").filter(
        "feature = 'teams' OR feature = 'cross_match_stage' AND match_id = 2"
    )
    assert rows(encoded_df, "match_id", "width", "indexes", "counts") == [
        (1, 4, [1, 3], [0, 1, 0, 1]),
        (2, 3, [2], [0, 0, 1]),
        (2, 4, [3, 0], [1, 0, 0, 1]),
        (3, 4, [0, 0], [2, 0, 0, 0]),
    ]


def test_stage_baselines_use_most_specific_group_and_apply_home_knockout_uplift(
    fixtures,
):
    assert_rows(
        run(
            fixtures,
            "stage_baseline_forecast",
            "match_id",
            "label",
            "basis",
            "estimate",
        ).filter(f"label IN {RATE, MINUTES}"),
        [
            *((1, RATE, "same_teams", 0.2), (1, MINUTES, "same_teams", 10)),
            *((2, RATE, "knockout", 1.0), (2, MINUTES, "knockout", 60)),
            *((3, RATE, "stage", 0.3), (3, MINUTES, "stage", 10)),
        ],
    )


def test_augmentation_adds_knockout_rows_with_masked_teams(workspace):
    final_match = make_past_match(
        "f", match_stage=["final"], teams=["b", None], tournament_name=["x world cup"]
    )
    workspace.add(
        "training_matches", final_match, make_past_match("unlabelled", **{RATE: -1.0})
    )
    augmented_df = run(workspace, "augmented_training_rows").filter(f"label = '{RATE}'")
    assert rows(augmented_df, "ordering", "masked", "teams", "tournament_name") == [
        ("ascending", False, [None, "b"], ["world cup"]),
        ("ascending", True, ["<unk>", "<unk>"], ["world cup"]),
        ("descending", False, ["b", None], ["world cup"]),
        ("descending", True, ["<unk>", "<unk>"], ["world cup"]),
    ]


def test_subscribers_are_projected_by_growth_between_and_within_seasons(workspace):
    start_offsets = [0, 2, 3, 4, 4, 4, 5]
    orders_per_user = (
        [{"order_start_date": day(offset), "actual_order_end_date": day(999)}]
        for offset in start_offsets
    )
    workspace.add(
        "user_accounts",
        *(
            {"pid": str(i), "subscriptions": orders}
            for i, orders in enumerate(orders_per_user)
        ),
    )
    for season, match_offsets in enumerate([(0, 1), (3, 5), (40, 43)]):
        matches = (booked(offset, str(day(offset))) for offset in match_offsets)
        workspace.add(
            "booking_requests",
            make_booking_request(season, DAY, *matches, seasonName=f"season {season}"),
        )
    # The subscriber count is 1, 3 and 7 on days 1, 3 and 5.
    assert [row[1:] for row in rows(run(workspace, "user_base_projection"))] == [
        (40, day(40), 1, 2, 42),
        (43, day(43), 1, 2, 48),
    ]


def test_bias_is_actual_minus_fitted_minutes(workspace):
    workspace.add(
        "training_matches",
        *[
            make_past_match(
                tournament="a",
                vod_type=None,
                match_active_free_num=100,
                **{RATE: 0.1, MINUTES: 10.0},
            )
        ]
        * 2,
        make_past_match(
            tournament="b",
            vod_type=None,
            match_active_free_num=400,
            **{RATE: 0.4, MINUTES: 40.0},
        ),
        make_past_match(tournament="b", vod_type=None, match_active_free_num=-1),
    )
    assert_rows(
        run(workspace, "residual_bias"),
        [("a", "free", 2, 1000, 4000, -3000), ("b", "free", 1, 16000, 4000, 12000)],
    )


def test_open_access_engagement_is_separated_from_paid(workspace):
    workspace.add(
        "training_matches",
        make_past_match(free_timer=["5"], **{RATE: 0.2, MINUTES: 40.0}),
        make_past_match(
            free_timer=["1000"], vod_type=["avod"], **{RATE: 0.5, MINUTES: 8.0}
        ),
        make_past_match(free_timer=["5"], match_stage=["final"], **{RATE: -1.0}),
        make_past_match(match_stage=[None]),
    )
    assert_rows(
        run(workspace, "access_adjusted_engagement"),
        [
            ("t20", "final", None, None, None, 20, None, 20),
            ("t20", "group", 0.2, 0.5, 0.6, 40, 8, 32),
        ],
    )


def test_forecast_errors_cancel_in_aggregate_but_not_per_match(workspace):
    inventories = [("a", 50), ("a", 150), ("b", 100), ("b", 0)]
    workspace.add(
        "training_matches",
        *(
            make_past_match(tournament=name, total_inventory=value)
            for name, value in inventories
        ),
    )
    workspace.add(
        "training_matches",
        make_past_match(tournament="c", match_type=["odi"], total_inventory=5),
    )
    assert_rows(
        run(workspace, "forecast_error_report"),
        [
            ("a", "total_inventory", 2, 200, 200, 0, 2 / 3, 0.5),
            ("b", "total_inventory", 1, 100, 100, 0, 0, 0),
        ],
    )
