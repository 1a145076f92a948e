"""Parsing of manually maintained legacy break logs: small CSV files without ids, dates or a fixed schema."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    date_to_epoch,
    parse_clock,
    parse_date,
    parse_duration,
)
from slotcast.functions.text import fuzzy_match_name, evaluate_once, translate

FIELDS = ("playout_id", "break_id", "start_time", "duration", "creative")

# Spreadsheet exports pad title lines with empty cells, and every valid header contains this column.
PREAMBLE_MARK = ",,,,,"
HEADER_MARK = "Playout ID"

# Legacy feed languages. Order matters: fuzzy match ties resolve to the earlier entry.
LANGUAGES = (
    "hindi",
    "english",
    "bengali",
    "dugout",
    "tamil",
    "telugu",
    "malayalam",
    "kannada",
    "marathi",
)

# A broadcast day runs until 03:00 the next morning.
DAY_ROLLOVER = 3 * SECONDS_PER_HOUR

# DATE/MATCHUP_LANGUAGE_PLATFORM_COUNTRY_SERIAL.csv
_FILE_PATH_PATTERN = r"\A([^/]+)/([^/_]+)_([^/_]+)_([^/_]+)_([^/_]+)_[^/_]+\.csv\z"
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'


def _split_csv_line(line: Column) -> Column:
    """Split a CSV line into raw cells, preserving commas inside quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",((?:{_QUOTED_FIELD_PATTERN})?[^,]*+)"), 1
    )


def _value(cell: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(cell, rf"\A{_QUOTED_FIELD_PATTERN}", "$1"),
        F.lit('""'),
        F.lit('"'),
    )
    return F.trim(F.when(cell.startswith('"'), unquoted).otherwise(cell))


def _with_header(files: DataFrame) -> DataFrame:
    """Extract each file's ``lines``, ``header`` and header line number, plus a rejection ``reason`` if invalid."""
    lines = F.split(F.decode("body", "ISO-8859-1"), r"\r?\n")
    header_no = F.array_position(
        F.transform("lines", lambda line: line.contains(PREAMBLE_MARK)), False
    ).cast("int")
    rejection_reason = F.when(F.coalesce("header", F.lit("")) == "", "no header").when(
        ~F.col("header").contains(HEADER_MARK), f"header lacks {HEADER_MARK}"
    )
    return (
        files.select("file_path", evaluate_once(lines).alias("lines"))
        .withColumn("header_no", evaluate_once(header_no))
        .withColumn("header", F.get("lines", F.col("header_no") - 1))
        .withColumn("reason", rejection_reason)
    )


def get_rejected_files(files: DataFrame) -> DataFrame:
    """Return the files without a valid header."""
    return (
        _with_header(files)
        .dropna(subset="reason")
        .select("file_path", "reason", "header")
    )


def parse_log_files(files: DataFrame, header_mapping: Mapping[str, str]) -> DataFrame:
    """Parse the data lines of all valid files into a common schema, keeping their line numbers.

    Field positions are resolved once per file, before its lines are exploded into rows.
    """
    field_names = F.transform(
        _split_csv_line(F.col("header")),
        lambda cell: translate(F.lower(_value(cell)), header_mapping),
    )
    field_indexes = F.transform(
        F.lit(list(FIELDS)),
        lambda name: F.array_position("named", name).cast("int") - 1,
    )
    field_values = (
        F.nullif(_value(F.get("cells", F.get("places", i))), F.lit(""))
        for i in range(len(FIELDS))
    )
    return (
        _with_header(files)
        .filter(F.isnull("reason"))
        .withColumn("named", evaluate_once(field_names))
        .withColumn("places", evaluate_once(field_indexes))
        .select("*", F.posexplode("lines").alias("index", "line"))
        .filter(
            (F.col("index") >= F.col("header_no"))
            & (F.btrim("line", F.lit(", ")) != "")
        )
        .withColumn("cells", _split_csv_line(F.col("line")))
        .select("file_path", (F.col("index") + 1).alias("line_no"), *field_values)
        .toDF("file_path", "line_no", *FIELDS)
    )


def parse_folder_date() -> Column:
    """Parse a file's folder name as a date, returning null if it is not one."""
    return parse_date(F.substring_index("file_path", "/", 1))


def repair_log_rows(log_rows: DataFrame, utc_offset: timedelta) -> DataFrame:
    """Normalize log rows into breaks with feed attributes, setting a rejection ``reason`` on unparseable rows."""

    def extract_path_part(group_index: int) -> Column:
        return F.lower(F.regexp_extract("file_path", _FILE_PATH_PATTERN, group_index))

    duration = F.col("duration")
    seconds = F.when(
        duration.rlike(r"\A\d{1,5}\z"), duration.try_cast("int")
    ).otherwise(parse_duration(duration))
    parsed = F.struct(
        parse_date(extract_path_part(1)).alias("log_date"),
        extract_path_part(3).alias("language"),
        parse_clock(F.col("start_time")).alias("clock"),
        seconds.alias("seconds"),
    )
    time_of_day = F.col("clock")
    break_start = date_to_epoch("log_date", utc_offset) + F.when(
        time_of_day < DAY_ROLLOVER, time_of_day + SECONDS_PER_DAY
    ).otherwise(time_of_day)
    rejection_reason = (
        F.when(F.isnull("log_date"), "unreadable file name")
        .when(F.isnull(time_of_day), "unreadable start time")
        .when(F.isnull("seconds"), "unreadable duration")
    )
    return (
        log_rows.withColumn("parsed", evaluate_once(parsed))
        .select("file_path", "line_no", "start_time", "duration", "parsed.*")
        .select(
            "file_path",
            "line_no",
            "log_date",
            extract_path_part(2).alias("matchup"),
            fuzzy_match_name(F.col("language"), LANGUAGES).alias("language"),
            extract_path_part(4).alias("platform"),
            extract_path_part(5).alias("country"),
            break_start.alias("break_start"),
            "seconds",
            "start_time",
            "duration",
            rejection_reason.alias("reason"),
        )
    )


def filter_usable_breaks(repaired_rows: DataFrame) -> DataFrame:
    """Keep the rows from :func:`repair_log_rows` that have no rejection reason."""
    return repaired_rows.filter(F.isnull("reason")).drop(
        "start_time", "duration", "reason"
    )


def assign_content_ids(breaks: DataFrame, matches: DataFrame) -> DataFrame:
    """Assign each day's content ids to its matchups by first break time, as ids are issued in playing order."""
    ranked_matchups = (
        breaks.groupBy("log_date", "matchup")
        .agg(
            F.min("break_start").alias("first_break"),
            F.count_distinct("file_path").alias("files"),
            F.count("*").alias("break_rows"),
        )
        .withColumn(
            "day_rank",
            F.row_number().over(
                Window.partitionBy("log_date").orderBy("first_break", "matchup")
            ),
        )
    )
    ranked_content_ids = matches.select(
        F.col("cd").alias("log_date"),
        F.row_number()
        .over(Window.partitionBy("cd").orderBy("content_id"))
        .alias("day_rank"),
        "content_id",
    )
    return ranked_matchups.join(
        ranked_content_ids, ["log_date", "day_rank"], "left"
    ).select(
        "log_date",
        "matchup",
        "day_rank",
        "first_break",
        "files",
        "break_rows",
        "content_id",
    )
