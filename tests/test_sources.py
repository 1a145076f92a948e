"""Tests for reading inputs and writing files. The edge-case and malformed strings are synthetic."""

import json
from types import SimpleNamespace

import pytest

from slotcast import Source
from slotcast.sources import scratch
from slotcast.sources.formats import (
    TABLE_FORMATS,
    conform_to_schema,
    read_table,
    write_table,
)
from slotcast.sources.inputs import InputReader
from slotcast.sources.targeting import ATTRIBUTES, Targeting
from tests.support import DAY, NOON, make_frame, rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " a, b ",
    '"',
    'say "hi"',
    "a\nb",
    "a\r\nb",
    "\\",
    r"\N",
    r"\\N",
    "#x",
    "null",
    "தமிழ்",
]


@pytest.mark.parametrize("name", TABLE_FORMATS)
def test_table_format_round_trip(spark, tmp_path, name):
    records = [(text, text, DAY, 0.1 + 0.2) for text in EDGE_CASE_TEXTS] + [
        (None,) * 4,
        ("x", "x", None, float("inf")),
    ]
    df = make_frame(
        spark, "first string, `dotted.name` string, day date, size double", records
    )
    write_table(df, str(tmp_path / "table"), name)
    assert rows(read_table(spark, str(tmp_path / "table"), df.schema, name)) == rows(df)


def test_write_table_rejects_unknown_format(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown file format 'jason'"):
        write_table(spark.range(1), str(tmp_path / "table"), "jason")
    assert not (tmp_path / "table").exists()


def test_conform_to_schema_renames_casts_adds_and_drops_columns(spark):
    source_df = make_frame(spark, "_c0 string, KEPT string, extra int", [("7", "k", 1)])
    assert rows(
        conform_to_schema(source_df, "id int, kept string, missing date", {"_c0": "id"})
    ) == [(7, "k", None)]


def test_playout_logs_are_parsed_with_per_file_headers(workspace, tmp_path):
    log_dir = tmp_path / "raw logs" / "2024-06-01"
    log_dir.mkdir(parents=True)
    (log_dir / "feed 1+.csv").write_text(
        "Sr. No.,Start Date,Start Time,End Date,End Time,Content ID,Platform\r\n"
        '1,2024-06-01,17:30:00,2024-06-01,5:30:20 PM,m1,"Web|iOS"\r\n'
    )
    (log_dir / "feed2.csv").write_text(
        "Content ID,End Time,End Date,Start Time,Start Date\n"
        "m2,17:31:00,2024-06-01,17:30:30,2024-06-01\nm2,soon,2024-06-01,17:30:30,2024-06-01\n"
    )
    (log_dir / "empty.csv").touch()

    breaks_df = workspace.run(
        "playout_breaks", sources={"playout_log": Source("raw", str(log_dir.parent))}
    )
    assert rows(
        breaks_df, "cd", "content_id", "platform", "break_start", "break_end"
    ) == [
        (DAY, "m1", "ios", NOON, NOON + 20),
        (DAY, "m1", "web", NOON, NOON + 20),
        (DAY, "m2", None, NOON + 30, NOON + 60),
    ]
    assert rows(workspace.stored("playout_rejects"), "file_name", "reason") == [
        ("2024-06-01/feed2.csv", "unreadable end")
    ]


def test_catalog_table_is_refreshed_on_read(spark, tmp_path):
    location = str(tmp_path / "table")
    make_frame(spark, "kind string, term string", [("a", "old")]).write.saveAsTable(
        "dictionary", path=location
    )
    reader = InputReader(spark, "", {"lookups": Source("table", "dictionary")})
    assert rows(reader.read("lookups")) == [("a", "old", None)]
    make_frame(spark, "kind string, term string", [("a", "new")]).write.parquet(
        location, mode="overwrite"
    )
    assert rows(reader.read("lookups")) == [("a", "new", None)]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(scratch.collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        scratch.collect_bounded(spark.range(3), 2, "rows")


def rule(**overrides) -> str:
    defaults = {
        "enabled": True,
        "order": 1,
        "defaultValue": "U",
        "prefix": "",
        "acceptableValues": [],
        "metaData": {},
    }
    return json.dumps(defaults | overrides)


def test_parses_targeting_rules():
    audiences = {
        "a": {"groupNumber": 6, "priority": 1},
        "b": {"groupNumber": 6, "priority": 2, "enabled": False},
    }
    targeting = Targeting.parse(
        dict.fromkeys(ATTRIBUTES, rule(enabled=False, acceptableValues=["x"]))
        | {
            "age": rule(
                acceptableValues=["YNG"], metaData={"type": "map", "18-24": "YNG"}
            ),
            "gender": rule(metaData={"type": "gender", "male": "m", "ignored": []}),
            "custom": rule(metaData={"customCohort": audiences}),
        }
    )
    assert targeting.rules["age"].groups == {"18-24": "YNG", "YNG": "YNG"}
    assert targeting.rules["gender"].groups == {"male": "m"}
    assert targeting.rules["city"].groups == {}
    assert targeting.custom_codes == ("C_6_1",)


@pytest.mark.parametrize(
    ("age", "message"),
    [({}, "no rule"), ({"age": "{"}, "not JSON"), ({"age": rule(order="1")}, "order")],
)
def test_rejects_invalid_targeting_rules(age, message):
    with pytest.raises(ValueError, match=message):
        Targeting.parse(dict.fromkeys(ATTRIBUTES[1:], rule()) | age)
