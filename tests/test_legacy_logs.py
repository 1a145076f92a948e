"""Tests for manually maintained logs, from ingestion to break alignment. The files and their errors are synthetic."""

import pytest

from slotcast import Source
from tests.support import DAY, NOON, make_live_match, rows

LEGACY_LOG_FILES = {
    "b-c_Engish_web_in_1.csv": (
        "Report,,,,,\r\n,,,,,,\r\n"
        ' Creative ,Playout ID,Local Time,Dur,"Duration",Notes\r\n'
        '"Café ""Noir"", 20s", PL1 ,5:30:00 PM,00:01:30,1,x\r\n'
        " , ,\r\n"
        ",PL1,02:59:59,20\r\n"
        "short,PL1\r\n"
    ),
    "a-b_hindi_web_in_2.csv": "Playout ID,Local Time,Dur\nPL2,20:00:00,15\nPL2,20:10:00,n/a",
    "wrong_hindi_web_in_3.csv": "Spot,Aired\n1,2\n",
    "empty_hindi_web_in_4.csv": "",
    "blank_hindi_web_in_5.csv": "Report,,,,,",
}


@pytest.fixture
def run(workspace, tmp_path):
    log_dir = tmp_path / "raw" / str(DAY)
    log_dir.mkdir(parents=True)
    for file_name, content in LEGACY_LOG_FILES.items():
        (log_dir / file_name).write_bytes(content.encode("latin-1"))
    header_mapping = {
        "playout id": "playout_id",
        "local time": "start_time",
        "creative": "creative",
    }
    workspace.add_lookups(
        log_header=header_mapping | dict.fromkeys(("dur", "duration"), "duration")
    )
    return lambda job: workspace.run(
        job, sources={"legacy_logs": Source("raw", str(log_dir.parent))}
    )


def test_ingest_maps_columns_by_header_and_records_rejected_files(workspace, run):
    assert rows(run("legacy_log_ingest").drop("file_path", "break_id")) == [
        *[(0, "rejected", None, None, None, None)] * 3,
        (2, "ok", "PL2", "20:00:00", "15", None),
        (3, "ok", "PL2", "20:10:00", "n/a", None),
        (4, "ok", "PL1", "5:30:00 PM", "00:01:30", 'Café "Noir", 20s'),
        (6, "ok", "PL1", "02:59:59", "20", None),
        (7, "ok", "PL1", None, None, "short"),
    ]
    assert rows(workspace.stored("legacy_log_rows"), "log_date") == [(DAY,)] * 5
    reasons = [
        reason
        for (reason,) in rows(workspace.stored("legacy_rejected_files"), "reason")
    ]
    assert reasons == ["header lacks Playout ID", "no header", "no header"]


def test_repair_rolls_times_after_midnight_over_to_next_day(workspace, run):
    assert rows(run("legacy_log_repair"), "break_start", "seconds", "language") == [
        (NOON, 90, "english"),
        (NOON + 9000, 15, "hindi"),
        (NOON + 34199, 20, "english"),
    ]
    rejected_rows = rows(workspace.stored("legacy_rejected_rows"), "line_no", "reason")
    assert rejected_rows == [(3, "unreadable duration"), (7, "unreadable start time")]


def test_alignment_assigns_content_ids_in_chronological_order(workspace, run):
    workspace.add("cms_records", make_live_match("m1"), make_live_match("m0", day=1))
    assert rows(run("legacy_log_alignment"), "matchup", "content_id") == [
        ("a-b", None),
        ("b-c", "m1"),
    ]
    assert rows(workspace.stored("legacy_breaks"), "seconds", "content_id") == [
        (15, None),
        (20, "m1"),
        (90, "m1"),
    ]
