"""Tests for request sampling, the targeting index, archiving and file exports."""

import hashlib
import json
from collections import Counter
from datetime import timedelta
from itertools import count

import pytest

from slotcast.operators import targeting
from slotcast.operators.allocation import MESSAGE_FIELDS
from slotcast.plans import archive
from slotcast.settings import Settings, Source
from tests.support import DAY, JOBS, list_data_files, event, rows


def user(remainder: int) -> str:
    """Return an advertising ID whose hash modulo 300 equals `remainder`."""
    candidates = (f"user{n}" for n in count())
    return next(
        adv_id
        for adv_id in candidates
        if int(hashlib.md5(adv_id.encode()).hexdigest()[:15], 16) % 300 == remainder
    )


def request(adv_id=user(1), **overrides):
    return {
        "cd": DAY,
        "hr": 0,
        "adv_id": adv_id,
        "ad_placement": "midroll",
        "break_slot_count": 2,
        **overrides,
    }


@pytest.fixture
def shop(workspace):
    workspace.add_lookups(
        placement={"MIDROLL": "MIDROLL", "PREROLL": "PREROLL", "FOOTER": "OTHERS"}
    )
    return workspace


def test_samples_are_nested_and_catalog_join_does_not_duplicate_rows(shop):
    shop.add(
        "cms_records",
        *(
            {"contentid": "c", "origin": "movie", "deleted": False, "title": title}
            for title in "BA"
        ),
    )
    shop.add(
        "ad_requests",
        *(
            request(adv_id, content_id="c")
            for adv_id in (user(1), user(101), user(5), user(2), None)
        ),
    )
    assert shop.run("request_backup_sample").count() == 3
    assert rows(shop.run("enriched_request_sample"), "title") == [("a",), ("a",)]
    assert rows(
        shop.stored("enriched_request_summary"), "ad_placement", "row_count", "users"
    ) == [("MIDROLL", 2, 2)]
    assert rows(shop.run("compact_vod_sample"), "break_num", "slots") == [(1, 2)]


def test_preroll_with_null_content_type_is_counted_but_not_sampled(shop):
    content_types = (None, "SPORT_LIVE", "movie", "MOVIE")
    shop.add(
        "ad_requests",
        *(
            request(ad_placement="Preroll", content_type=content_type, break_id="b")
            for content_type in content_types
        ),
    )
    assert rows(shop.run("placement_inventory")) == [(DAY, "PREROLL", 3, 0)]
    assert rows(shop.run("enriched_request_sample"), "content_type") == [
        ("movie",),
        ("movie",),
    ]


def test_placement_inventory_preserves_history_beyond_log_retention(shop):
    shop.add("ad_requests", request(break_id="old"))
    shop.run("placement_inventory")
    retained_path = shop.add(
        "ad_requests", request(break_id="new", cd=DAY + timedelta(days=1))
    )
    inventory_df = shop.run(
        "placement_inventory",
        sources={"ad_requests": Source("parquet", str(retained_path))},
    )
    assert rows(inventory_df, "cd", "inventory") == [
        (DAY, 1),
        (DAY + timedelta(days=1), 1),
    ]


def test_targeting_index_reflects_rebuilt_sample(shop):
    for expected_breaks in (1, 2):
        shop.add("ad_requests", request())
        shop.run("compact_vod_sample")
        assert set(rows(shop.run("targeting_index"), "breaks")) == {(expected_breaks,)}


def test_row_ids_are_stable_and_posting_block_size_does_not_affect_results(shop):
    interests = ["a,b", "b", "b,c,c", "", None]
    shop.add(
        "ad_requests",
        *(
            request(ibt=interests[n % 5], city=f"c{n}", cd=DAY + timedelta(days=n % 2))
            for n in range(20)
        ),
    )
    sample_df = shop.run("compact_vod_sample")
    numbered_df = targeting.with_row_ids(sample_df)
    first_day_rows = rows(numbered_df.filter(numbered_df.cd == DAY), "row_id", "city")
    assert [row_id for row_id, _ in first_day_rows] == list(range(1, 11))
    assert (
        rows(
            targeting.with_row_ids(
                sample_df.filter(sample_df.cd == DAY).repartition(3)
            ),
            "row_id",
            "city",
        )
        == first_day_rows
    )

    forward_index = targeting.forward_table(numbered_df)
    default_index = targeting.build_inverted_index(numbered_df)
    small_block_index = targeting.build_inverted_index(numbered_df, block_size=3)
    assert max(len(row_ids) for (row_ids,) in rows(small_block_index, "row_ids")) == 3
    assert rows(
        targeting.aggregate_tag_volumes(small_block_index, forward_index)
    ) == rows(targeting.aggregate_tag_volumes(default_index, forward_index))
    result = targeting.search(
        small_block_index, forward_index, {"ibt": ["a", "b"], "premium": ["None"]}
    )
    assert rows(result, "users", "breaks", "slots") == [(300, 1800, 3600)] * 2
    with pytest.raises(ValueError, match="age_bucket"):
        targeting.search(small_block_index, forward_index, {"age_bucket": ["18-24"]})


def test_archive_keeps_selected_columns_and_skips_completed_days(spark, workspace):
    def run_archive():
        return archive.watch_event_archive(
            spark, workspace.data, workspace.settings(), ["dw_p_id", "watch_time"]
        )

    workspace.add(
        "watch_events",
        *(
            event(0, 10, dw_p_id=profile_id)
            for profile_id in ("1a", "1a", "2a", "1A", "13", None)
        ),
    )
    assert rows(run_archive()) == [(DAY, 12, "a", 3, 2, 30.0)]
    initial_files = list_data_files(workspace.output)
    assert workspace.stored("watch_event_archive").columns == [
        "dw_p_id",
        "watch_time",
        "cd",
        "hr",
        "suffix",
    ]

    workspace.add("watch_events", event(0, 10, day=1, dw_p_id="8"))
    assert rows(run_archive(), "suffix", "events") == [("8", 1), ("a", 3)]
    assert initial_files < list_data_files(workspace.output)


def test_partial_archive_reports_correct_totals_and_is_not_reused_as_full_archive(
    spark, workspace
):
    workspace.add("watch_events", event(0, 10, dw_p_id="1a"))
    summary_df = archive.watch_event_archive(
        spark, workspace.data, workspace.settings(), ["dw_d_id"]
    )
    assert rows(summary_df, "profiles", "watch_time") == [(1, 10.0)]
    with pytest.raises(ValueError, match="other columns"):
        workspace.run("watch_event_archive")
    workspace.run("watch_event_archive", redo_days=[DAY])
    assert rows(workspace.stored("watch_event_archive"), "language") == [("hindi",)]


def test_conversion_validates_all_formats_before_writing(spark, workspace):
    with pytest.raises(ValueError, match="Unknown file format"):
        archive.daily_watch_conversion(
            spark, workspace.data, workspace.settings(), ["orc", "xlsx"]
        )
    assert not workspace.output.exists()


def test_conversion_scans_source_once_and_leaves_it_unpersisted(
    spark, workspace, monkeypatch
):
    workspace.add("daily_watch", *[{"cd": DAY}] * 3)
    rows_scanned = spark.sparkContext.accumulator(0)
    source_df = archive.RunContext(spark, workspace.data).read("daily_watch")
    instrumented_df = source_df.rdd.map(lambda row: rows_scanned.add(1) or row).toDF(
        source_df.schema
    )
    monkeypatch.setattr(archive.RunContext, "read", lambda *_: instrumented_df)
    summary_df = workspace.run("daily_watch_conversion")
    assert rows(summary_df, "row_count") == [(3,)] * len(archive.EXCHANGE_FORMATS)
    assert rows_scanned.value == 3 and not instrumented_df.storageLevel.useDisk


def test_conversion_picks_up_new_files_and_preserves_nulls_empty_strings_and_duplicates(
    workspace,
):
    assert rows(workspace.run("daily_watch_conversion")) == []
    padded_row = {
        "cd": DAY,
        "dw_p_id": "",
        "subscription_status": "",
        "cms_genre": " a,b ",
        "watch_time": 1.5,
    }
    workspace.add("daily_watch", padded_row, padded_row, {"cd": DAY})
    expected = [
        (file_format, DAY, 3, 1, 1, 2, 10, 3.0)
        for file_format in sorted(archive.EXCHANGE_FORMATS)
    ]
    assert rows(workspace.run("daily_watch_conversion")) == expected


def test_exported_messages_deserialize_to_allocation_rows(spark, data_root, tmp_path):
    stale_output_dir = tmp_path / "forecast_messages" / "run=2024-07-01"
    stale_output_dir.mkdir(parents=True)
    (stale_output_dir / "part-0.txt").write_text("{}")
    result = JOBS["forecast_messages"](
        spark, str(data_root / "sf0.001"), Settings(output_dir=str(tmp_path))
    )
    files = list_data_files(tmp_path / "forecast_messages")
    exported_lines = [
        line for path in files for line in path.read_text("utf-8").splitlines()
    ]
    assert exported_lines and sorted(exported_lines) == [
        message for (message,) in rows(result, "message")
    ]

    messages = [json.loads(line) for line in exported_lines]
    assert {message.pop("version") for message in messages} == {"2024-07-01"}
    assert {tuple(message) for message in messages} == {tuple(MESSAGE_FIELDS.values())}
    allocation_rows = rows(
        spark.read.parquet(str(tmp_path / "baseline_midroll_allocation")),
        *MESSAGE_FIELDS,
    )
    assert Counter(tuple(message.values()) for message in messages) == Counter(
        allocation_rows
    )
