"""Unit tests for cohort imputation, smoothing, allocation and classification, with hand-computed results."""

import random
from collections import Counter
from datetime import timedelta
from itertools import product

import pytest

from slotcast.operators import concentration, density, smoothing
from slotcast.operators.allocation import allocate_to_cohorts
from slotcast.operators.cohorts import COHORT_ATTRIBUTES, ProportionalImputer
from slotcast.sources.targeting import ATTRIBUTES
from tests.support import DAY, assert_rows, make_frame, rows

FACTS_SCHEMA = "cd date, gender string, reach double"


def make_daily_share_facts(spark, shares):
    """Build facts with the given daily shares for gender ``f``, omitting rows with a zero share."""
    records = [
        (DAY + timedelta(days=3 * n), gender, gender_share * (n + 1))
        for n, share in enumerate(shares)
        for gender, gender_share in (("f", share), ("m", 1 - share))
        if gender_share
    ]
    return make_frame(spark, FACTS_SCHEMA, records)


def smoothed(facts, **options):
    return smoothing.compute_smoothed_shares(
        facts, ["gender"], ProportionalImputer(facts, ["gender"], ["reach"]), **options
    )


def test_imputes_blanks_unless_attribute_has_no_known_values(spark):
    facts = make_frame(
        spark,
        "gender string, age string, reach bigint",
        [("f", "", 30), ("m", "", 10), ("", "", 20)],
    )
    assert_rows(
        ProportionalImputer(facts, ["gender", "age"], ["reach"]).spread(facts),
        [("f", "", 45.0), ("m", "", 15.0)],
    )


def test_weights_are_computed_before_imputation(spark):
    facts = make_frame(
        spark,
        "gender string, age string, reach bigint",
        [("f", "young", 3), ("m", "old", 1), ("", "", 16)],
    )
    imputed = ProportionalImputer(facts, ["gender", "age"], ["reach"]).spread(facts)
    assert_rows(
        imputed,
        [
            ("f", "young", 12.0),
            ("f", "old", 3.0),
            ("m", "young", 3.0),
            ("m", "old", 2.0),
        ],
    )


def test_imputation_preserves_totals_and_forecast_shares_sum_to_one(spark):
    rng = random.Random(6)
    records = [
        (
            DAY + timedelta(days=rng.randrange(6)),
            *rng.choices(["", "a", "b"], k=2),
            rng.randrange(50),
        )
        for _ in range(80)
    ]
    facts = make_frame(
        spark, "cd date, gender string, language string, reach bigint", records
    )
    attributes = ["gender", "language"]
    imputer = ProportionalImputer(facts, attributes, ["reach"])
    assert_rows(
        imputer.spread(facts).groupBy("cd").sum(), rows(facts.groupBy("cd").sum())
    )

    shares = smoothing.compute_smoothed_shares(facts, attributes, imputer)
    seeded = rows(
        smoothing.seed_missing_values(shares, "language", ["a", "c"], ["reach_share"])
    )
    assert [cohort[:2] for cohort in seeded] == list(product("ab", "abc"))
    assert sum(share for *_, share in seeded) == pytest.approx(1)


def test_smoothing_excludes_latest_day_by_default(spark):
    facts = make_daily_share_facts(spark, [0.3, 0, 0.5, 0.1, 0, 0.9])
    assert_rows(smoothed(facts), [("f", 0.20288), ("m", 0.79712)])
    assert_rows(
        smoothed(facts, include_latest=True), [("f", 0.342304), ("m", 0.657696)]
    )


def test_smoothing_requires_two_days_and_keeps_new_cohorts(spark):
    assert rows(smoothed(make_daily_share_facts(spark, [0.5]))) == []
    assert_rows(
        smoothed(make_daily_share_facts(spark, [0, 0.5])), [("f", 0.0), ("m", 1.0)]
    )


def test_measure_is_not_redistributed_when_known_values_sum_to_zero(spark):
    facts = make_frame(
        spark,
        FACTS_SCHEMA,
        [(DAY, "f", 0.0), (DAY, "", 5.0), (DAY + timedelta(days=1), "", 1.0)],
    )
    assert rows(smoothed(facts)) == [("f", 0.0)]


def test_gaps_do_not_decay_a_sparse_cohort(spark):
    shares = smoothing.compute_decayed_shares(
        make_daily_share_facts(spark, [0.25, 0, 0, 0.5]), ["gender"], ["reach"]
    )
    assert dict(rows(shares))["f"] == pytest.approx(0.14)


def test_missing_values_are_seeded_from_minimum_of_each_measure(spark):
    records = [("a", "p", 0.75, 0.5), ("b", "q", 0.25, 0.5)]
    shares = make_frame(
        spark, "language string, city string, x double, y double", records
    )
    assert_rows(
        smoothing.seed_missing_values(shares, "language", ["b", "c"], ["x", "y"]),
        [
            ("a", "p", 0.6, 1 / 3),
            ("b", "q", 0.2, 1 / 3),
            ("c", "q", 0.2, 0.0),
            ("c", "p", 0.0, 1 / 3),
        ],
    )


def test_constant_shares_have_zero_smoothing_error(spark):
    facts = make_daily_share_facts(spark, [0.3] * 5).withColumnRenamed(
        "reach", "ad_time"
    )
    errors = smoothing.compute_smoothing_errors(facts, ["gender"], [2], warm_up=2)
    assert rows(errors) == [("all", 2, 3, 0.0), ("gender", 2, 3, 0.0)]


def test_allocation_rescales_to_the_allowed_cohorts(spark):
    shares = make_frame(
        spark,
        "language string, platform string, city string, time_share double, reach_share double",
        [
            ("a", "tv", "", 0.6, 0.6),
            ("b", "web", "", 0.2, 0.2),
            ("c", "tv", "x", 0.2, 0.2),
            ("*", "tv", "", 0.0, 0.0),
        ],
    )
    bookings = {
        1: (100, ["a", "b", "a"], []),
        2: (100, [], []),
        3: (100, ["a", "b"], ["web"]),
        4: (2, [], []),
        5: (100, ["a"], ["web"]),
        6: (100, ["*"], []),
        7: (100, [None], []),
    }
    totals = make_frame(
        spark,
        "tournament_id int, season_id int, request_id string, match_id int, inventory bigint, reach bigint, "
        "content_languages array<string>, platforms_supported array<string>",
        [
            (1, 1, "r", match_id, 1000, *booking)
            for match_id, booking in bookings.items()
        ],
    )
    assert rows(
        allocate_to_cohorts(totals, shares, "MIDROLL", "time_share"),
        "match_id",
        "language",
        "inventory",
        "reach",
    ) == [
        (1, "a", 750, 75),
        (1, "b", 250, 25),
        (2, "a", 600, 60),
        (2, "b", 200, 20),
        (3, "b", 1000, 100),
        (4, "a", 600, 1),
    ]


def make_cohorts_by_size(spark, attributes, sizes):
    schema = ", ".join(f"{name} string" for name in attributes) + ", reach bigint"
    return make_frame(
        spark,
        schema,
        [(*[f"{n:03d}"] * len(attributes), size) for n, size in enumerate(sizes)],
    )


def test_density_thresholds_are_inclusive_and_ties_break_deterministically(spark):
    classes = rows(
        density.classify_density(make_cohorts_by_size(spark, ATTRIBUTES, [7] * 100)),
        "age",
        "density",
    )
    assert Counter(name for _, name in classes) == {
        "super_dense": 2,
        "dense": 50,
        "sparse": 48,
    }
    assert classes[1:3] == [("001", "super_dense"), ("002", "dense")]


def test_deciles_exist_even_for_few_cohorts(spark):
    curve = concentration.compute_concentration_curve(
        make_cohorts_by_size(spark, COHORT_ATTRIBUTES, [1, 6, 3])
    )
    deciles = rows(
        concentration.compute_curve_deciles(curve), "decile", "cumulative_share"
    )
    assert deciles == list(zip(range(1, 11), [0.6] * 3 + [0.9] * 3 + [1.0] * 4))


def test_cardinality_counts_top_values_until_coverage_threshold_is_exceeded(spark):
    facts = make_frame(
        spark,
        "city string, brand string, inventory bigint",
        [("a", "x", 6), (None, "y", 3), ("c", "x", 1)],
    )
    assert rows(
        concentration.compute_cardinality_by_coverage(
            facts, {"city": (80, 90), "brand": (69, 70)}
        )
    ) == [
        (1, "all", None, 3, 1),
        (1, "brand", 69, 2, 1),
        (1, "city", 80, 3, 2),
        (2, "all", None, 3, 3),
        (2, "brand", 70, 2, 2),
        (2, "city", 90, 3, 3),
    ]
