"""Readers and writers for the supported file formats."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

# Distinguish nulls from empty strings, and preserve whitespace, commas, quotes and line breaks.
_CSV_OPTIONS = {
    "header": "true",
    "nullValue": r"\N",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and its options. Positional formats name their columns ``_col0``, ..."""

    source: str
    options: Mapping[str, str] = field(default_factory=dict)
    positional: bool = False


TABLE_FORMATS = {
    "parquet": FileFormat("parquet"),
    "parquet_gzip": FileFormat("parquet", {"compression": "gzip"}),
    "parquet_plain": FileFormat("parquet", {"compression": "none"}),
    "orc": FileFormat("orc"),
    "orc_positional": FileFormat("orc", positional=True),
    "json": FileFormat("json"),
    "csv": FileFormat("csv", _CSV_OPTIONS),
    "csv_gzip": FileFormat("csv", {**_CSV_OPTIONS, "compression": "gzip"}),
}

# The text format stores serialized documents, one per row of a single column.
FILE_FORMATS = {**TABLE_FORMATS, "text": FileFormat("text")}


def file_format(name: str) -> FileFormat:
    if name not in FILE_FORMATS:
        raise ValueError(
            f"Unknown file format {name!r}; choose from {', '.join(FILE_FORMATS)}"
        )
    return FILE_FORMATS[name]


def to_struct_type(schema: StructType | str) -> StructType:
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)


def _to_positional_schema(schema: StructType) -> StructType:
    return StructType(
        [StructField(f"_col{i}", column.dataType) for i, column in enumerate(schema)]
    )


def _quoted_column(name: str) -> Column:
    """Reference a column by its literal name; report headers come from data and may contain dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def _transform_string_columns(
    df: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    string_columns = [
        column.name for column in df.schema if column.dataType == StringType()
    ]
    return df.withColumns(
        {name: transform(_quoted_column(name)) for name in string_columns}
    )


def _escape_null_marker(text: Column) -> Column:
    return F.regexp_replace(text, r"\A(\\+N)\z", r"\\$1")


def _restore_null_marker(text: Column) -> Column:
    return F.regexp_replace(text, r"\A\\(\\+N)\z", "$1")


def _load(
    reader: DataFrameReader | DataStreamReader,
    location: str,
    schema: StructType | str,
    format_name: str,
    **options,
) -> DataFrame:
    spec = file_format(format_name)
    schema = to_struct_type(schema)
    file_schema = _to_positional_schema(schema) if spec.positional else schema
    df = reader.load(location, spec.source, file_schema, **{**spec.options, **options})
    if spec.positional:
        df = df.toDF(*schema.names)
    if spec.source == "csv":
        df = _transform_string_columns(df, _restore_null_marker)
    return df if df.columns == schema.names else df.select(schema.names)


def read_table(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    format_name: str = "parquet",
    **options,
) -> DataFrame:
    """Read a file or folder with an explicit schema. Columns missing from a file are null."""
    return _load(spark.read, location, schema, format_name, **options)


def stream_table(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    format_name: str,
    files_per_batch: int,
    **options,
) -> DataFrame:
    """Read incoming files as a streaming DataFrame. See :func:`read_table`."""
    return _load(
        spark.readStream,
        location,
        schema,
        format_name,
        maxFilesPerTrigger=files_per_batch,
        **options,
    )


def write_table(
    df: DataFrame,
    location: str,
    format_name: str = "parquet",
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
    **options: str,
) -> None:
    """Write a table, rebalancing so that small partitions get one file and skewed ones get several."""
    spec = file_format(format_name)
    if spec.positional:
        if partition_by:
            raise ValueError(
                "Files without column names cannot be partitioned by a column"
            )
        df = df.toDF(*_to_positional_schema(df.schema).names)
    if spec.source == "csv":
        df = _transform_string_columns(df, _escape_null_marker)
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    df.write.save(
        location,
        spec.source,
        mode,
        list(partition_by) or None,
        **spec.options,
        **options,
    )


def conform_to_schema(
    df: DataFrame, schema: StructType | str, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename columns using ``aliases``, cast to the schema, add missing columns as null and drop extra ones."""
    df = df.withColumnsRenamed(dict(aliases or {}))
    existing_columns = {name.lower() for name in df.columns}
    return df.select(
        [
            (
                F.col(column.name)
                if column.name.lower() in existing_columns
                else F.lit(None)
            )
            .cast(column.dataType)
            .alias(column.name)
            for column in to_struct_type(schema)
        ]
    )
