"""Tests that streaming jobs match the batch result regardless of micro-batch boundaries and restarts."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from slotcast import Source
from slotcast.streaming import state
from tests.support import (
    DAY,
    NOON,
    make_broadcast_log_row,
    assert_matches_sql,
    booked,
    make_booking_request,
    list_data_files,
    event,
    make_live_match,
    rows,
)


def some_events(draw):
    def make_record():
        end = draw.randrange(-3700, 3700)
        duration = draw.choice([1, 60, 61, 500.5, 4000, 10**6])
        return event(
            end - duration,
            end,
            draw.choice(["d1", "d2", f"d{end}", None]),
            day=draw.choice([0, 9]),
        )

    return "watch_events", [make_record() for _ in range(12)]


def some_requests(draw):
    def make_record():
        return {
            "cd": DAY + timedelta(days=draw.choice([0, 9])),
            "ad_placement": draw.choice(["preroll", "PREROLL", "unsold"]),
            "content_type": draw.choice([None, "movie", "SPORT_LIVE"]),
            "break_id": draw.choice([None, "b1", "b2"]),
        }

    return "ad_requests", [make_record() for _ in range(25)]


def some_bookings(draw):
    def make_record():
        cd = DAY + timedelta(days=draw.choice([0, 50]))
        return make_booking_request(
            draw.getrandbits(40),
            cd,
            booked(draw.randrange(3), fixedBreak=draw.choice([None, 1])),
        )

    return "booking_requests", [make_record() for _ in range(3)]


INPUT_FACTORIES = {
    "stream_match_inventory": some_events,
    "stream_minute_concurrency": some_events,
    "stream_placement_inventory": some_requests,
    "stream_booking_upsert": some_bookings,
}


@pytest.fixture
def service(workspace):
    workspace.add("cms_records", make_live_match(), make_live_match(day=9))
    workspace.add(
        "playout_log",
        *(
            make_broadcast_log_row(start, start + 95, day)
            for day in (0, 9)
            for start in (-900, 0, 2000)
        ),
    )
    workspace.add_lookups(placement={"PREROLL": "PREROLL"})
    return workspace


@pytest.mark.parametrize("job", INPUT_FACTORIES)
def test_micro_batches_and_restarts_do_not_change_result(service, job):
    rng = random.Random(job)
    assert rows(service.run(job)) == []
    for num_files in (2, 1):
        for _ in range(num_files):
            table_name, records = INPUT_FACTORIES[job](rng)
            service.add(table_name, *records)
        result = service.run(job, files_per_batch=1)
        assert rows(result)
        assert_matches_sql(result, job, service.data)


def viewing(device, day=0):
    return "watch_events", event(0, 15, device, day)


def ad_break(name, day=0):
    return "ad_requests", {
        "cd": DAY + timedelta(days=day),
        "ad_placement": "PREROLL",
        "break_id": name,
    }


# Maps each job to a row factory that takes an ID, and the expected first-day result after ingesting IDs a, a and b.
AGGREGATION_CASES = {
    "stream_match_inventory": (viewing, (DAY, "m1", 45, 4, 2)),
    "stream_minute_concurrency": (viewing, (DAY, "m1", NOON, 2)),
    "stream_placement_inventory": (ad_break, (DAY, "PREROLL", 2)),
}


@pytest.mark.parametrize("job", AGGREGATION_CASES)
def test_batch_replay_after_crash_is_idempotent(service, monkeypatch, job):
    (make_input, expected), original_commit = (
        AGGREGATION_CASES[job],
        state.AggregationState.commit,
    )
    service.add(*make_input("a"))
    service.run(job)

    def crash_during_commit(*_):
        (service.output / job / "ledger-1.json").write_text('{"batch": 1, "ids')
        raise RuntimeError("power cut")

    def crash_after_commit(*args):
        original_commit(*args)
        raise RuntimeError("power cut")

    service.add(*make_input("a"), make_input("b")[1])
    for failing_commit in (crash_during_commit, crash_after_commit):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(state.AggregationState, "commit", failing_commit)
            service.run(job)
    assert rows(service.run(job)) == [expected]


@pytest.mark.parametrize("job", AGGREGATION_CASES)
def test_compaction_rewrites_only_affected_date_partition(service, monkeypatch, job):
    monkeypatch.setattr(state, "MAX_PARTS", 2)
    make_input = AGGREGATION_CASES[job][0]
    state_dir = service.output / job
    service.add(*make_input("a"), make_input("z", day=9)[1])
    service.run(job)
    other_partition_files = {
        path for path in list_data_files(state_dir) if "cd=2024-06-10" in path.parts
    }

    for record_id in "bcda":
        service.add(*make_input(record_id))
    assert [row[-1] for row in rows(service.run(job, files_per_batch=1))] == [4, 1]
    assert len(other_partition_files) == 2 and other_partition_files < list_data_files(
        state_dir
    )
    assert len(list((state_dir / "ids" / f"cd={DAY}").glob("part=*"))) == 3


def test_reads_events_from_date_partitioned_source(spark, service, tmp_path):
    events_df = spark.read.parquet(
        str(service.add("watch_events", event(0, 15), event(0, 20, day=9)))
    )
    events_df.write.orc(str(tmp_path / "by_day"), partitionBy="cd")
    result = service.run(
        "stream_match_inventory",
        sources={"watch_events": Source("orc", str(tmp_path / "by_day"))},
    )
    assert rows(result, "cd", "ad_seconds") == [
        (DAY, 15),
        (DAY + timedelta(days=9), 20),
    ]


def test_malformed_booking_requests_are_quarantined(service):
    # The second body is a synthetic error response.
    service.add(
        "booking_requests",
        make_booking_request(1, DAY, booked(7)),
        {"fetch_id": 2, "cd": DAY, "body": "timeout"},
    )
    assert rows(service.run("stream_booking_upsert"), "match_id") == [(7,)]
    assert rows(service.stored("stream_bookings/rejects"), "fetch_id", "text") == [
        (2, "timeout")
    ]
