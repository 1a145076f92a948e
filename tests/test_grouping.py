"""Tests for distributed ranking, shares and cross joins against local reference results."""

import random
from datetime import date
from itertools import accumulate, product

import pytest
from pyspark.sql import functions as F

from slotcast import Settings
from slotcast.operators import grouping
from slotcast.operators.grouping import (
    compare_distributions,
    with_distributed_rank,
    filter_to_allowed,
    with_shares,
)
from slotcast.plans.run import RunContext
from tests.support import assert_rows, make_frame, rows


@pytest.mark.parametrize(
    ("by", "slices"), [((), 7), (("group",), 7), (("group",), None)]
)
def test_distributed_rank_is_contiguous_across_slices(spark, by, slices):
    rng = random.Random(1)
    records = [(rng.choice("aaab"), row_id, rng.randrange(4)) for row_id in range(200)]
    expected = []
    for group in "ab" if by else ["ab"]:
        group_rows = sorted(
            (row for row in records if row[0] in group),
            key=lambda row: (-row[2], row[1]),
        )
        running_totals = list(accumulate(row[2] for row in group_rows))
        expected += [
            (*row, i + 1, running_totals[i], len(group_rows), running_totals[-1])
            for i, row in enumerate(group_rows)
        ]

    df = make_frame(spark, "group string, id int, size bigint", records)
    result = with_distributed_rank(
        df, [F.desc("size"), "id"], by, running="size", slices=slices
    )
    assert_rows(
        result.select(
            *df.columns, "position", "running_total", "group_size", "group_total"
        ),
        expected,
    )


def test_share_is_null_when_total_is_zero(spark):
    df = make_frame(spark, "group string, size bigint", [("a", 1), ("a", 3), ("b", 0)])
    assert rows(with_shares(df, {"share": "size"}, ["group"])) == [
        ("a", 1, 0.25),
        ("a", 3, 0.75),
        ("b", 0, None),
    ]
    assert rows(with_shares(df, {"share": "size"}), "share") == [
        (0.0,),
        (0.25,),
        (0.75,),
    ]


@pytest.mark.parametrize("variants", [0, 9])
def test_cross_join_variants_returns_cartesian_product(spark, variants):
    result = grouping.cross_join_variants(
        spark.range(3), spark.range(variants).toDF("variant")
    )
    assert rows(result) == list(product(range(3), range(variants)))


@pytest.mark.parametrize("max_listed", [1, 10])
def test_filter_to_allowed_gives_same_result_with_list_or_join(spark, max_listed):
    df = make_frame(
        spark, "id int, name string", [(1, "a"), (2, "b"), (3, None), (4, "a")]
    )
    allowed_df = make_frame(spark, "name string", [("a",), ("a",), (None,)])
    assert rows(filter_to_allowed(df, allowed_df, "name", max_listed)) == [
        (1, "a"),
        (4, "a"),
    ]


def test_recent_selects_available_typical_days_before_run_date(spark):
    days = [date(2024, 1, day) for day in (1, 5, 5, 9, 20)]

    def get_recent_days(**settings):
        context = RunContext(spark, "", Settings(run_date=days[-1], **settings))
        return [
            day.day
            for (day,) in rows(
                context.recent(
                    lambda _: make_frame(spark, "cd date", zip(days)), days[3:], 2
                )
            )
        ]

    assert get_recent_days() == [5, 5, 9]
    assert get_recent_days(untypical_days=[days[1]]) == [1, 9]


def test_compare_distributions_uses_union_of_items(spark):
    schema = "group int, item string, weight double"
    left_df = make_frame(
        spark, schema, [(1, "a", 1.0), (1, "b", 0.5), (1, "b", 0.5), (2, "a", 1.0)]
    )
    right_df = make_frame(spark, schema, [(1, "b", 7.0), (1, "c", 7.0)])
    for inputs in ((left_df, right_df), (right_df, left_df)):
        assert_rows(
            compare_distributions(*inputs, ["group"], "item"), [(1, 3, 0.5, 0.5, 1.0)]
        )
