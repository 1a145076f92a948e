"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotcast.session import is_local
from slotcast.sources.folders import StoragePath

# Maximum row count for broadcasting a narrow table; larger tables use a shuffle join.
BROADCAST_ROWS = 500_000


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if is_local(sc.master):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can reach"
    )


@lru_cache(maxsize=16)
def _get_session_folder(spark: SparkSession, root: str) -> StoragePath:
    return StoragePath(spark, root).temporary_child("slotcast")


def create_scratch_folder(spark: SparkSession) -> StoragePath:
    """A new location under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return _get_session_folder(spark, _get_checkpoint_root(spark)) / uuid.uuid4().hex


def materialize(df: DataFrame, folder: StoragePath | None = None) -> DataFrame:
    """Write a DataFrame to ``folder`` (by default a new scratch folder) and read it back.

    This truncates the lineage and gives the planner accurate size statistics, so that it
    broadcasts the table only if it is actually small.
    """
    spark = df.sparkSession
    location = str(folder or create_scratch_folder(spark))
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it has at most ``BROADCAST_ROWS`` rows."""
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= BROADCAST_ROWS
        else materialized_df
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame. Raise ``ValueError`` rather than truncate if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return rows


def create_small_dataframe(
    spark: SparkSession, schema: str, records: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from a few records, using Arrow so that later scans need no Python worker."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct_type.names, record)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type))
    )
