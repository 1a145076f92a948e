"""Tests for downstream outputs: allocations, messages, density classes and pivoted reports."""

import json
from datetime import date

import pytest

from slotcast.plans.midroll import forecast_messages
from slotcast.sources.targeting import ATTRIBUTES
from tests.support import (
    DAY,
    make_broadcast_log_row,
    booked,
    make_booking_request,
    list_data_files,
    event,
    make_live_match,
    make_past_match,
    rows,
)


@pytest.fixture
def service(workspace):
    """Return a workspace with two match days, each watched in one city, and one upcoming booking."""
    rule = {
        "enabled": True,
        "order": 1,
        "defaultValue": "NA",
        "prefix": "M_",
        "metaData": {"île": "WEST"},
    }
    targeting = dict.fromkeys(ATTRIBUTES, json.dumps(rule | {"acceptableValues": []}))
    workspace.add_lookups(focal={"world cup": "yes"}, targeting=targeting)
    for day, city in enumerate(["Île", "Elsewhere"]):
        workspace.add("cms_records", make_live_match(day=day))
        workspace.add("playout_log", make_broadcast_log_row(0, 10, day))
        workspace.add("watch_events", event(0, 10, day=day, city=city, state=""))
    workspace.add("training_matches", make_past_match())
    workspace.add(
        "booking_requests",
        make_booking_request(
            1, DAY, booked(1, contentLanguages=["Hindi"]), seasonId=None
        ),
    )
    return workspace


def read_output_lines(directory) -> list[str]:
    return [
        line
        for path in list_data_files(directory)
        for line in path.read_text("utf-8").splitlines()
    ]


def test_messages_use_custom_sink_and_withdrawn_forecast_clears_allocation(
    spark, service
):
    received = []
    forecast_messages(
        spark,
        service.data,
        service.settings(),
        sink=lambda messages: received.extend(rows(messages)),
    )
    [(key, value)] = received
    assert key.startswith("1|in|android|île|")
    assert {
        "city": "île",
        "state": "",
        "seasonId": None,
        "inventory": 6000,
    }.items() < json.loads(value).items()
    assert not (service.output / "forecast_messages").exists()

    service.add(
        "booking_requests", make_booking_request(2, DAY, booked(1, fixedBreak=None))
    )
    assert rows(service.run("midroll_allocation")) == []
    assert not list_data_files(service.output / "baseline_midroll_allocation")


def test_density_delivery_is_overwritten_and_snapshots_are_retained(service):
    def run_and_read_delivery(**settings):
        service.run("cohort_density", **settings)
        records = map(
            json.loads, read_output_lines(service.output / "cohort_density_delivery")
        )
        return {record["city"]: record["density"] for record in records}

    assert run_and_read_delivery() == {"NA": "dense", "île": "sparse"}
    assert run_and_read_delivery(run_date=date(2024, 7, 2), untypical_days=[DAY]) == {
        "NA": "sparse"
    }
    assert rows(service.stored("cohort_density").groupBy("run").count(), "count") == [
        (2,),
        (4,),
    ]


def test_metro_report_pivots_by_metro_and_fills_nulls_with_zero(service):
    tags = [
        (1, "SSAI::G_F:M_KOR", "3"),
        (1, "SSAI::M_T2", "1.0"),
        (2, "SSAI::M_T2:C6_1", "5"),
    ]
    samples = (
        {"cd": date(2024, 6, day), "content_id": "m1", "ssai_tag": tag, "no_user": n}
        for day, tag, n in tags
    )
    service.add("live_concurrency", *samples)
    service.run("delivery_tag_shares")
    assert set(read_output_lines(service.output / "metro_share_report")) == {
        "cd,content_id,M_KOR,M_T2",
        "2024-06-01,m1,0.75,0.25",
        "2024-06-02,m1,0.0,1.0",
    }
