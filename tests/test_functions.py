"""Tests for column expressions on valid and edge-case values. The malformed JSON and time strings are synthetic."""

import hashlib
from datetime import date

from pyspark.sql import functions as F

from slotcast.functions import clock, identity, numbers, tags, text
from slotcast.operators.catalog import normalize_matchup
from tests.support import LOCAL_UTC_OFFSET, make_frame, rows


def assert_expression_results(
    spark, expression, expected: dict, data_type: str = "string"
) -> None:
    input_df = make_frame(spark, f"value {data_type}", [(value,) for value in expected])
    assert dict(rows(input_df.select("value", expression(F.col("value"))))) == expected


def test_parse_clock_accepts_12_and_24_hour_formats(spark):
    valid = {
        "0:00:01": 1,
        " 23:59:59 ": 86399,
        "12:00:00 AM": 0,
        "12:30:00 pm": 45000,
        "01:02:03 Pm": 46923,
    }
    invalid = [
        "24:00:00",
        "13:00:00 PM",
        "0:10:00 AM",
        "1:2:3",
        "10:60:00",
        "1:00:00PM",
        "1:00:00\n",
        "",
        None,
    ]
    assert_expression_results(spark, clock.parse_clock, valid | dict.fromkeys(invalid))


def test_parse_duration_rejects_am_pm_suffix(spark):
    assert_expression_results(
        spark,
        clock.parse_duration,
        {"00:01:30": 90, "1:00:00": 3600, "1:00:00 PM": None, "90": None},
    )


def test_parse_date_requires_valid_iso_date(spark):
    invalid = dict.fromkeys(
        ["2023-02-29", "2024-2-9", "2024", "2024-02-29 10:00", "TBD", None]
    )
    assert_expression_results(
        spark, clock.parse_date, {"2024-02-29": date(2024, 2, 29), **invalid}
    )


def test_parse_instant_requires_utc_with_milliseconds(spark):
    invalid = dict.fromkeys(
        ["1970-01-02T00:00:01Z", "1970-02-30T00:00:01.000Z", "0000-00-00"]
    )
    assert_expression_results(
        spark, clock.parse_instant, {"1970-01-02T00:00:01.999Z": 86401, **invalid}
    )


def test_local_date_and_hour_roll_over_at_local_midnight(spark):
    expected_dates = {
        66599: date(1970, 1, 1),
        66600: date(1970, 1, 2),
        -19801: date(1969, 12, 31),
    }
    assert_expression_results(
        spark,
        lambda epoch: clock.epoch_to_date(epoch, LOCAL_UTC_OFFSET),
        expected_dates,
        "bigint",
    )
    assert_expression_results(
        spark,
        lambda epoch: clock.epoch_to_hour(epoch, LOCAL_UTC_OFFSET),
        {66599: 23, 66600: 0, -19801: 23},
        "bigint",
    )


def test_date_range_always_includes_anchor(spark):
    before, anchor, after = (date(2024, 3, day) for day in (1, 2, 3))
    expected = {
        -2: [anchor, before],
        -1: [anchor],
        0: [anchor],
        1: [anchor],
        2: [anchor, after],
    }
    assert_expression_results(
        spark,
        lambda num_days: clock.date_range_from_anchor(F.lit(anchor), num_days),
        expected,
        "int",
    )


def test_plain_decimal_rejects_other_formats(spark):
    invalid = dict.fromkeys(["", "n/a", "1e3", "NaN", " 1", "1d", None])
    assert_expression_results(
        spark, numbers.plain_decimal, {"12": 12.0, "12.5": 12.5, "-1": -1.0, **invalid}
    )


def test_whole_rounds_down_with_floating_point_tolerance(spark):
    assert_expression_results(
        spark,
        numbers.whole,
        {2.9999999996: 3, 2.999999: 2, 3.0: 3, 0.4: 0, None: None},
        "double",
    )


def test_normalize_language_uses_longest_prefix_match(spark):
    prefixes = {"ma": "marathi", "mal": "malayalam", "தமிழ்": "tamil", "a.": "dotted"}
    expected = {
        "MALayalam": "malayalam",
        "mar": "marathi",
        "தமிழ் HD": "tamil",
        "ab": "ab",
    }
    assert_expression_results(
        spark,
        lambda value: text.normalize_language(value, prefixes),
        expected | {"": "unknown", None: "unknown"},
    )
    assert_expression_results(
        spark, lambda value: text.normalize_language(value, {}), {"Hin": "hin"}
    )


def test_normalize_carrier_returns_first_match(spark):
    expected = {
        "ORBIFONE": "orbifone",
        "Zuvo Corp": "or",
        "zuvo": "zuvo",
        "x": "other",
        None: "other",
    }
    assert_expression_results(
        spark,
        lambda value: text.normalize_carrier(value, ["orbifone", "or", "zuvo"]),
        expected,
    )


def test_fuzzy_match_breaks_ties_by_candidate_order(spark):
    assert_expression_results(
        spark,
        lambda value: text.fuzzy_match_name(value, ["ba", "ab"]),
        {"aa": "ba", "abc": "ab", "ab": "ab", "": "ba"},
    )


def test_normalize_matchup_strips_extra_text_and_sorts_teams(spark):
    expected = dict.fromkeys(
        ["Final: Day 1: BLM vs Arvenia, Live ", "arvenia vs belmora"],
        "arvenia vs belmora",
    )
    assert_expression_results(
        spark, lambda title: normalize_matchup(title, {"belmora": "blm"}), expected
    )


def test_user_hash_matches_hashlib_md5(spark):
    hashes = {
        user_id: int(hashlib.md5(user_id.encode()).hexdigest()[:15], 16)
        for user_id in ("a", "A ", "", "é")
    }
    assert_expression_results(
        spark, identity.user_hash, {**hashes, identity.OPTED_OUT_ID: None, None: None}
    )


# Synthetic malformed JSON strings that would parse if they were wrapped in brackets.
MALFORMED_JSON = [
    '{"data":["NCCS_A"],"ssaiTag":"SSAI::1"},{"data":[]}',
    '{"data":["NCCS_A"],"ssaiTag":"SSAI::1"}]junk',
    '["NCCS_A","SSAI::1"]}]',
    '["NCCS_A","SSAI::1"]]',
    '["NCCS_A","SSAI::1"],"x":1',
    '["NCCS_A","SSAI::1"],["0"]',
]


def test_extract_event_cohort(spark):
    expected = {
        '["NCCS_B","x","CITY_Z","NCCS_B"]': "CITY_Z|NCCS_B",
        '\n [ "PRICE", 1, null, ["A_MALE_1"], {"k": "A_MALE_2"}, "nccs_a" ]': "PRICE",
        '{"ssaiTag": "P_1", "data": ["A_FEMALE_1", "P_\\u00e9"]}': "A_FEMALE_1|P_é",
    }
    no_cohort = [
        '["x"]',
        "[]",
        '{"data": "NCCS_A"}',
        '"NCCS_A"',
        "17",
        "null",
        "",
        None,
    ]
    malformed = [
        '["NCCS_A","R_M',
        '["NCCS_A"] x',
        "['NCCS_A']",
        '{"data": ["NCCS_A"], "ssaiTag": "S',
        '{"data": ["P_1"]',
    ]
    assert_expression_results(
        spark,
        lambda value: tags.extract_event_cohort(value, ["PRICE"]),
        expected | dict.fromkeys(no_cohort + malformed + MALFORMED_JSON),
    )


def test_extract_request_cohort_expands_short_codes(spark):
    expected = {"Q1,NCCS_A,,R_M1,junk": "NCCS_A|R_M1", " NCCS_A": "", None: None}
    assert_expression_results(
        spark,
        lambda value: tags.extract_request_cohort(value, {"Q1": "R_M1"}, []),
        expected,
    )


def test_decode_tags_uses_first_matching_tag_per_attribute(spark):
    def decode_cohort(cohort):
        return F.array(
            *tags.decode_tags(
                tags.split_cohort_tags(cohort), {"R_F2": "25-34"}, ["PRICE"]
            ).values()
        )

    expected = {
        "A_MALE_1|NCCS_A|NCCS_B|PRICE|R_F2": ["m", "25-34", "NCCS_A", "PRICE"],
        "R_M_FEMALE_": ["f", "", "", ""],
        None: ["", "", "", ""],
    }
    assert_expression_results(spark, decode_cohort, expected)


def test_delivery_tag_extraction(spark):
    expected = {
        '["a", "SSAI::1", "SSAI::2"]': "SSAI::1",
        '{"data": ["SSAI::1"], "ssaiTag": "own"}': "own",
    }
    expected['{"data": 5, "ssaiTag": "despite odd data"}'] = "despite odd data"
    no_tag = [
        '{"data": ["SSAI::1"]}',
        '{"ssaiTag": 17}',
        '{"ssaiTag": null}',
        '"SSAI::1"',
        '["SSAI::1"',
        "",
        None,
    ]
    assert_expression_results(
        spark, tags.delivery_tag, expected | dict.fromkeys(no_tag + MALFORMED_JSON)
    )
