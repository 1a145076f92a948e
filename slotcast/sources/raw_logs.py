"""Readers for raw CSV files delivered by broadcasters and operators."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotcast.functions.clock import parse_date
from slotcast.functions.text import evaluate_once
from slotcast.sources.formats import to_struct_type, conform_to_schema
from slotcast.sources.scratch import create_small_dataframe


def _extract_day_and_file(path: Column) -> Column:
    return F.substring_index(path, "/", -2)


def _normalize_column_name(header: Column) -> Column:
    return F.btrim(F.regexp_replace(F.lower(header), "[^a-z0-9]+", "_"), F.lit("_"))


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read CSV files recursively, one row per file, with ``file_path`` (``DAY/NAME.csv``) and a binary ``body``."""
    files_df = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    file_path = _extract_day_and_file(F.col("path")).alias("file_path")
    # Spark skips empty files when scanning, so recover them from its file listing.
    paths_df = create_small_dataframe(
        spark, "path string", [[unquote(uri)] for uri in files_df.inputFiles()]
    )
    empty_files_df = (
        paths_df.select(file_path)
        .subtract(files_df.select(file_path))
        .withColumn("body", F.lit(b""))
    )
    return files_df.select(file_path, F.col("content").alias("body")).unionByName(
        empty_files_df
    )


def read_csv_by_header(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    separator: str = ",",
    header: bool = True,
) -> DataFrame:
    """Read UTF-8 CSV files with varying column sets and order in one scan, using each file's header.

    Headers are normalized, so ``Start Time`` maps to ``start_time``. Empty fields and missing columns
    are null. If ``header`` is false, files must contain all data columns in schema order.
    ``file_name`` is ``DAY/NAME.csv`` and ``cd`` is the date parsed from it. Files are read whole, so
    each must fit in a task's memory.
    """
    data_columns = F.lit(
        [
            name
            for name in to_struct_type(schema).names
            if name not in ("file_name", "cd")
        ]
    )
    sep_regex = rf"\x{{{ord(separator):x}}}"
    quoted_regex = r'"(?:[^"]++|"")*+"'
    field_regex = rf"(?:{quoted_regex}(?![^{sep_regex}\r\n])|[^{sep_regex}\r\n]*+)"

    def split_fields(record: Column) -> Column:
        def unquote_field(field: Column) -> Column:
            unescaped = F.replace(
                F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
            )
            return F.when(field.rlike(rf"\A{quoted_regex}\z"), unescaped).otherwise(
                field
            )

        terminated = F.concat(record, F.lit(separator))
        return F.transform(
            F.regexp_extract_all(terminated, F.lit(f"({field_regex}){sep_regex}")),
            unquote_field,
        )

    text = F.regexp_replace("value", "\\A\ufeff", "")
    uri = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    files_df = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.csv"
    ).select(
        _extract_day_and_file(F.url_decode(uri)).alias("file_name"),
        evaluate_once(
            F.regexp_extract_all(
                text,
                F.lit(rf"(?=[^\r\n]){field_regex}(?:{sep_regex}{field_regex})*+"),
                0,
            )
        ).alias("records"),
    )
    records_df = (
        files_df.withColumn(
            "columns",
            evaluate_once(
                F.transform(split_fields(F.get("records", 0)), _normalize_column_name)
                if header
                else data_columns
            ),
        )
        .select("file_name", "columns", F.posexplode("records").alias("line", "record"))
        .filter(F.col("line") >= int(header))
        .withColumn("cells", evaluate_once(split_fields(F.col("record"))))
    )
    column_exprs = {
        name: F.nullif(
            F.get("cells", F.array_position("columns", name).cast("int") - 1), F.lit("")
        )
        for name in to_struct_type(schema).names
    }
    column_exprs |= {
        "file_name": F.col("file_name"),
        "cd": parse_date(F.regexp_extract("file_name", r"\d{4}-\d\d-\d\d", 0)),
    }
    return conform_to_schema(
        records_df.select([expr.alias(name) for name, expr in column_exprs.items()]),
        schema,
    )
