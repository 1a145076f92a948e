"""Test booking requests, match features and forecasts. The malformed requests are synthetic."""

import random
from datetime import date

import duckdb

from slotcast.operators.bookings import find_spelling_corrections
from slotcast.operators.evaluation import drift_alerts
from tests.support import (
    assert_matches_sql,
    booked,
    make_booking_request,
    make_frame,
    make_live_match,
    make_past_match,
    rows,
)

MAY = date(2024, 5, 1)
JUNE = date(2024, 6, 1)
JULY = date(2024, 7, 1)


def test_parses_schema_variants_and_rejects_invalid_records(workspace):
    variant_match = booked(
        2,
        tournamentType="AVOD",
        contentLanguages="",
        fixedBreak="many",
        matchType="Knockout 1",
    )
    variant_match["teamResponses"] = [{"name": "Solo", "tier": "Tier2"}]
    del variant_match["teams"]
    workspace.add(
        "booking_requests",
        make_booking_request(
            1,
            MAY,
            booked(None),
            booked(1, contentLanguages=["Hindi", "HINDI"]),
            booked(3, "TBD"),
        ),
        make_booking_request(
            2, MAY, matchDetails=None, matchDetailsResponses=[variant_match]
        ),
        {
            "fetch_id": 3,
            "cd": MAY,
            "body": make_booking_request(3, MAY, booked(4))["body"][:-1],
        },
        {"fetch_id": 4, "cd": MAY},
    )
    columns = (
        "match_id",
        "entry",
        "tournament_type",
        "stage",
        "team2",
        "tier1",
        "break_seconds",
        "content_languages",
    )
    assert rows(workspace.run("booking_history"), *columns) == [
        (1, 2, "svod", "group", "belmora", "tier1", 600, ["hindi", "hindi"]),
        (2, 1, "avod", "final", None, "tier2", None, []),
    ]
    assert rows(
        workspace.stored("booking_history_rejects"), "fetch_id", "entry", "reason"
    ) == [
        (1, 1, "no match id"),
        (1, 3, "no valid match date"),
        (3, None, "body is not a JSON object"),
        (4, None, "no body"),
    ]


def test_incremental_merge_matches_full_recompute(workspace):
    workspace.add(
        "booking_requests",
        make_booking_request(9, MAY, booked(1), booked(2), booked(2, fixedBreak=1)),
    )
    workspace.run("booking_snapshot", run_date=MAY)
    workspace.add(
        "booking_requests",
        make_booking_request(10, MAY, booked(3, "2024-06-20")),
        make_booking_request(5, JUNE, booked(1, fixedBreak=None)),
        make_booking_request(6, JULY, booked(4)),
        make_booking_request(7, date(2024, 7, 2), booked(5)),
    )
    workspace.run("booking_snapshot", run_date=JUNE)
    workspace.run("booking_snapshot")
    snapshot = workspace.run("booking_snapshot")

    assert_matches_sql(snapshot, "booking_snapshot", workspace.data)
    assert rows(snapshot, "match_id", "break_seconds", "finished", "should_update") == [
        (1, None, False, False),
        (2, 200, False, False),
        (3, 600, True, False),
        (4, 600, False, True),
    ]


def test_all_upcoming_matches_are_updated_the_day_after_a_match(workspace):
    workspace.add(
        "booking_requests",
        make_booking_request(1, MAY, booked(1, "2024-06-30"), booked(2)),
    )
    assert rows(workspace.run("booking_snapshot"), "match_id", "should_update") == [
        (1, False),
        (2, True),
    ]


def test_spelling_corrections_match_brute_force(spark):
    rng = random.Random(3)
    names, known_names = (
        {"".join(rng.choices("abé", k=rng.randrange(6))) for _ in range(count)}
        for count in (150, 12)
    )
    expected = duckdb.execute(
        """
        SELECT name, arg_min(known, (levenshtein(replace(name, 'é', 'c'), replace(known, 'é', 'c')), known))
        FROM unnest(?) n(name), unnest(?) k(known)
        WHERE levenshtein(replace(name, 'é', 'c'), replace(known, 'é', 'c')) <= 1 GROUP BY name ORDER BY name
        """,
        [list(names), list(known_names)],
    ).fetchall()
    corrections = find_spelling_corrections(
        make_frame(spark, "name string", zip(names)),
        make_frame(spark, "known string", zip(known_names)),
    )
    assert rows(corrections) == expected


def test_features_use_corrected_and_overridden_teams(workspace):
    workspace.add("training_matches", make_past_match())
    workspace.add(
        "cms_records",
        make_live_match("m2", title="Final: BLM vs ARV"),
        make_live_match("m3"),
    )
    workspace.add_lookups(
        team_short={"arvenia": "arv", "belmora": "blm"},
        team_override={"2024-08-03": "belmora|zandrel"},
        continent={"belmora": "OC"},
    )
    matches = [
        booked(1, "2024-06-01", ("Arvenja", "Belmora")),
        booked(2, "2024-08-02", ("Avrenia", "Unknown")),
        booked(3, "2024-08-03"),
    ]
    workspace.add("booking_requests", make_booking_request(1, JULY, *matches))

    assert rows(
        workspace.run("match_features"),
        "content_id",
        "teams",
        "continents",
        "if_contain_home_team",
    ) == [
        ("2024-08-02#-#2", ["avrenia", "<unk>"], ["AS", "AS"], ["<unk>"]),
        ("2024-08-03#-#3", ["belmora", "zandrel"], ["OC", "AS"], ["0"]),
        ("m2", ["arvenia", "belmora"], ["AS", "OC"], ["1"]),
    ]
    assert rows(workspace.stored("corrected_team_names"), "booked1", "team1") == [
        ("arvenja", "arvenia")
    ]
    assert rows(workspace.stored("prediction_matches"), "match_id") == [(2,), (3,)]


def test_forecasts_match_totals_and_reports_skipped_bookings(workspace):
    workspace.add(
        "training_matches",
        make_past_match(vod_type=["svod", "avod"]),
        make_past_match(total_frees_number=-1.0),
    )
    matches = [
        booked(1),
        booked(2, tournamentType="AVOD"),
        booked(3, adhocBreak=None),
        booked(4, estimatedMatchDuration=0),
        booked(5, matchCategory="Test"),
    ]
    workspace.add("booking_requests", make_booking_request(1, MAY, *matches))

    columns = ("match_id", "concurrency", "inventory", "reach", "preroll_inventory")
    assert rows(workspace.run("match_total_forecast"), *columns) == [
        (1, 100, 6000, 600, 800),
        (2, 100, 6000, 600, 1800),
    ]
    assert rows(
        workspace.stored("baseline_match_totals_skipped"), "match_id", "reason"
    ) == [
        (3, "no break plan"),
        (4, "no match duration"),
        (5, "no estimate"),
    ]
    adjusted = workspace.run(
        "tournament_total_forecast", retention=0.5, viewer_uplift=3.0
    )
    assert rows(adjusted, "inventory", "summed_reach", "tournament_reach") == [
        (18000, 1800, 3600.0)
    ]


def test_drift_alerts_only_when_thresholds_are_exceeded(spark):
    inventory_pairs = [(100, 49), (100, 50), (100, 200), (100, 201), (0, 5)]
    runs = [
        (1, match_id, run_date, JULY, inventory)
        for match_id, pair in enumerate(inventory_pairs)
        for run_date, inventory in zip((MAY, JUNE), pair)
    ]
    forecasts = make_frame(
        spark,
        "tournament_id int, match_id int, run_date date, match_date date, inventory bigint",
        runs,
    )
    assert rows(drift_alerts(forecasts), "ratio") == [(0.49,), (2.01,)]
