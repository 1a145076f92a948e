"""Tests for forecast monitors, share ratios, ad set supply and weighted trees, with hand-computed results."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from slotcast.models import trees
from slotcast.operators import (
    campaigns,
    concentration,
    evaluation,
    features,
    segments,
    targeting,
)
from slotcast.operators.features import CORE_LABELS
from slotcast.operators.samples import TARGETING_ATTRIBUTES
from slotcast.plans import engagement
from tests.support import (
    DAY,
    JOBS,
    assert_rows,
    booked,
    make_booking_request,
    make_frame,
    make_past_match,
    rows,
)


def day(offset):
    return DAY + timedelta(days=offset)


def make_standing_forecasts(spark, *records):
    columns = ("origin", "run_date", "content_id", "inventory")
    data = [
        {"forecast_id": n, "match_date": day(3), **dict(zip(columns, record))}
        for n, record in enumerate(records)
    ]
    return evaluation.get_latest_forecasts(make_frame(spark, "forecast_runs", data))


def test_drift_compares_consecutive_runs_using_latest_write(spark):
    inventories = {
        "leaps": (10, 21, 10),
        "doubles": (10, 20, 10),
        "zero": (0, 50, None),
        None: (1, 9, 1),
    }
    forecasts = make_standing_forecasts(
        spark,
        ("model", day(1), "doubles", 999),
        *(
            ("model", day(n), match, value)
            for match, values in inventories.items()
            for n, value in enumerate(values)
        ),
        *(
            ("model", day(0), "skips a run", 1),
            ("model", day(2), "skips a run", 99),
            ("outside", day(1), "leaps", 1),
        ),
    )
    assert rows(
        evaluation.detect_forecast_drift(forecasts),
        "content_id",
        "baseline_date",
        "run_date",
        "ratio",
    ) == [
        ("leaps", day(0), day(1), 2.1),
        ("leaps", day(1), day(2), 10 / 21),
    ]


def test_scoring_excludes_forecasts_made_after_match_date(spark):
    forecasts = make_standing_forecasts(
        spark,
        *(
            ("model", day(n), "m", value)
            for n, value in ((0, 50), (1, 60), (3, None), (4, 100))
        ),
        *(("outside", day(n), "m", value) for n, value in ((0, 10), (2, 150))),
        ("model", day(0), "not played", 1),
    )
    actuals = make_frame(
        spark,
        "training_matches",
        [{"content_id": "m", "match_date": day(3), "total_inventory": 100}],
    )
    scores = evaluation.score_forecasts(forecasts, actuals)
    assert scores.count() == 3 * 6
    assert rows(
        scores.where("measure = 'inventory'"),
        "monitor",
        "run_date",
        "forecast",
        "baseline",
        "ratio",
    ) == [
        ("dynamic", day(3), None, 100.0, None),
        ("outside", day(2), 150.0, 100.0, 1.5),
        ("static", day(0), 50.0, 100.0, 0.5),
    ]


def test_splits_shares_by_custom_audience_using_cricket_viewing(spark):
    shares = make_frame(
        spark,
        "city string, ad_time_share double, reach_share double",
        [("a", 0.2, 0.5), ("b", 0.8, 0.5)],
    )
    usage = [
        (True, "C1", 20.0, 1),
        (None, "C1", 10.0, 0),
        (True, None, 5.0, 3),
        (True, "", 5.0, 1),
        (False, "C2", 9.0, 9),
    ]
    usage = make_frame(
        spark,
        "is_cricket boolean, segments string, watch_time double, reach bigint",
        usage,
    )
    assert_rows(
        segments.split_by_custom_audience(shares, usage, "ad_time_share"),
        [
            ("a", "", 0.05, 0.4),
            ("a", "C1", 0.15, 0.1),
            ("b", "", 0.2, 0.4),
            ("b", "C1", 0.6, 0.1),
        ],
    )


def test_share_ratios_skip_cohorts_without_reach(spark):
    cohorts = [
        ("a", 0.1, 0.1),
        ("a", 0.1, 0.1),
        ("a", 0.3, 0.1),
        ("", 0.35, 0.7),
        ("", 0.05, 0.0),
        ("z", 0.1, 0.0),
    ]
    shares = make_frame(
        spark,
        "city string, ad_time_share double, reach_share double",
        [*cohorts, ("a", 0.0, 0.1)],
    )
    assert_rows(
        concentration.summarize_ratios_by_attribute(
            concentration.with_share_ratio(shares), ["city"]
        ),
        [
            ("all", "", 7, 1.0, 1.1, 1 / 1.1, 1.1, 0.0, 1.0, 3.0),
            ("city", "", 2, 0.4, 0.7, 4 / 7, 0.5, 0.5, 0.5, 0.5),
            ("city", "a", 4, 0.5, 0.4, 1.25, 1.25, 0.0, 1.0, 3.0),
            ("city", "z", 1, 0.1, 0.0, None, None, None, None, None),
        ],
    )
    two_cohorts = concentration.with_share_ratio(shares.where("ad_time_share >= 0.3"))
    assert rows(
        concentration.summarize_ratios_by_attribute(two_cohorts, []), "median_ratio"
    ) == [(pytest.approx(1.75),)]


def test_supply_is_the_targeted_share_of_the_forecast(spark):
    sampled = [
        ("MIDROLL", "a", "x,y", 1),
        ("MIDROLL", "b", "y", 2),
        ("MIDROLL", "b", "z", 4),
        ("PREROLL", "a", "x", 8),
    ]
    columns = ", ".join(f"{name} string" for name in TARGETING_ATTRIBUTES)
    samples_with_ids = make_frame(
        spark,
        f"cd date, row_id bigint, user_key bigint, slots bigint, break_num bigint, {columns}",
        [
            {
                "cd": day(n // 3),
                "row_id": row_id,
                **dict(zip(("ad_placement", "city", "ibt", "break_num"), row)),
            }
            for n, (row_id, row) in enumerate(zip((1, 63, 65, 1), sampled))
        ],
    )
    series = [
        ("MIDROLL", day(1), 5, 9.0),
        ("MIDROLL", day(2), None, 700.0),
        ("MIDROLL", day(3), None, -5.0),
    ]
    series += [("PREROLL", day(3), None, 100.0), ("OTHERS", day(3), None, 1.0)]
    rules_by_id = {
        1: None,
        2: [("ibt", "x", False), ("ibt", "y", False), ("ibt", "y", False)],
        3: [("ibt", "y", False), ("city", "b", False)],
        4: [("ibt", "x", True)],
        5: [("ibt", "y", False), ("ibt", "y", True), ("ibt", "z", False)],
        6: [("city", "A", False)],
        7: [("pincode", "1", True)],
        8: [("city", None, False)],
    }
    ad_sets = [
        {"ad_set_id": n, "impression_target": 100 * (n != 6), "targeting": rules}
        for n, rules in rules_by_id.items()
    ]
    ad_sets += [
        {"ad_set_id": 9, "end_date": day(2)},
        {"ad_set_id": 10, "start_date": day(3), "end_date": day(2)},
    ]
    supply = campaigns.supply(
        make_frame(spark, "ad_sets", ad_sets),
        targeting.build_inverted_index(samples_with_ids),
        targeting.forward_table(samples_with_ids),
        make_frame(
            spark, "ad_placement string, ds date, y bigint, yhat double", series
        ),
    )
    assert_rows(
        supply.select(
            "ad_set_id",
            "ad_placement",
            "days",
            "selected_breaks",
            "supply",
            "target_cover",
        ),
        [
            *((1, "MIDROLL", 2, 7, 700, 8), (1, "PREROLL", 1, 8, 100, 8)),
            *((2, "MIDROLL", 2, 3, 300, 4), (2, "PREROLL", 1, 8, 100, 4)),
            *((3, "MIDROLL", 2, 2, 200, 2), (3, "PREROLL", 1, 0, 0, 2)),
            *((4, "MIDROLL", 2, 6, 600, 6), (4, "PREROLL", 1, 0, 0, 6)),
            *((5, "MIDROLL", 2, 4, 400, 4), (5, "PREROLL", 1, 0, 0, 4)),
            *((6, "MIDROLL", 2, 0, 0, None), (6, "PREROLL", 1, 0, 0, None)),
            (9, "MIDROLL", 1, 7, 700, None),
        ],
    )
    assert rows(
        campaigns.rejected(make_frame(spark, "ad_sets", ad_sets)), "ad_set_id"
    ) == [(7,), (8,)]


def test_tree_inputs_encode_binary_features_and_overridden_tiers(spark):
    tiers = {
        "a": ["tier3", "tier2"],
        "b": ["tier1", "tier1"],
        "c": ["tier1", None],
        "d": None,
    }
    training = [
        make_past_match(
            name, teams_tier=pair, vod_type=["avod" if name == "a" else "svod"]
        )
        for name, pair in tiers.items()
    ]
    training[1].update(match_date=DAY, teams=["arvenia", "x"])
    training[3].update(teams=["x", "x"], match_stage=None)
    training = make_frame(spark, "training_matches", training)
    overridden = features.override_tiers(training, {(DAY, "arvenia"): "tier3"})
    rows_by_id = {
        row.content_id: row
        for row in features.with_tree_inputs(overridden, training).collect()
    }
    assert [rows_by_id[name].tier_code for name in "abcd"] == [4, 2, None, None]
    common_inputs = {
        "match_stage=group": 1,
        "match_type=t20": 1,
        "teams=arvenia": 1,
        "teams=belmora": 1,
    }
    assert rows_by_id["a"].inputs == {**common_inputs, "vod_type": 1, "tier_code": 4}
    assert rows_by_id["d"].inputs == {
        "match_type=t20": 1,
        "teams=x": 2,
        "vod_type": 0,
        "tier_code": None,
    }


def test_upweights_landmark_matches_and_holds_out_later_matches(spark, workspace):
    label = "watch_time_per_free_per_match"
    landmark = make_past_match(
        "a",
        tournament="meridian world cup 2019",
        if_contain_home_team=["1"],
        **{label: 201.0},
    )
    holdout = make_past_match("c", match_date=date(2022, 1, 1), **{label: 402.0})
    workspace.add(
        "training_matches",
        landmark,
        make_past_match("b", **{label: 0.0}),
        make_past_match("x", **{label: -1.0}),
        holdout,
    )
    workspace.add("booking_requests", make_booking_request(1, DAY, booked(1)))
    params_by_label = {label: trees.TreeParams(3, 2, 0.1)}
    result = engagement.weighted_tree_forecast(
        spark, workspace.data, workspace.settings(), params_by_label
    )
    assert_rows(
        result.select("split", "weight", "actual", "estimate"),
        [
            ("fitted", 200, 201, 200),
            ("fitted", 1, 0, 200),
            ("holdout", 1, 402, 200),
            ("upcoming", None, None, 201),
        ],
    )
    assert workspace.stored("tree_model_inputs").count() == 5


def test_weighted_trees_beat_mean_baseline_on_holdout(spark, data_root):
    result: pd.DataFrame = JOBS["weighted_tree_forecast"](
        spark, str(data_root / "sf0.001")
    ).toPandas()
    assert np.isfinite(result["estimate"]).all()
    for label in CORE_LABELS:
        fitted, holdout = (
            result[(result["label"] == label) & (result["split"] == split)]
            for split in ("fitted", "holdout")
        )
        baseline_mae = (holdout["actual"] - fitted["actual"].mean()).abs().mean()
        assert (
            holdout["actual"] - holdout["estimate"]
        ).abs().mean() < 0.5 * baseline_mae


@pytest.mark.parametrize(
    "job",
    [
        "campaign_supply_forecast",
        "inventory_reach_ratio",
        "live_forecast_monitors",
        "weighted_tree_forecast",
    ],
)
def test_reports_are_empty_for_empty_input(workspace, job):
    assert rows(workspace.run(job)) == []
