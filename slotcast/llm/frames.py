"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotcast.llm.texts import iter_text_chunks
from slotcast.sources.folders import StoragePath
from slotcast.sources.scratch import BROADCAST_ROWS, materialize

# Join keys with more rows than this are salted across multiple tasks.
HOT_ROWS = 100_000
ARROW_BATCH_BYTES = 4 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = Mapping[str, object]


def row_key() -> Column:
    """Return a 64-bit document key that uses the text to distinguish rows with null or duplicate ids."""
    return F.xxhash64("doc_id", "text")


def temp_column_name() -> str:
    """Return a temporary column name that does not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def store(rows: DataFrame, folder: StoragePath | None = None) -> DataFrame:
    """Materialize a DataFrame in the shared scratch folder and let Spark clean up its upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, folder)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Shuffle-join a lookup table with one row per key, salting hot keys to avoid skew.

    Hot keys are detected by counting rows per key. Their rows are salted by the hash of
    ``salt_by``, and the matching lookup row is replicated for each salt.
    """
    salt_col = temp_column_name()
    n_salts_col = temp_column_name()
    salt_counts = rows.groupBy(key).agg(
        F.ceil(F.count("*") / HOT_ROWS).alias(n_salts_col)
    )
    hot_keys = store(
        salt_counts.where(F.col(n_salts_col) > 1)
        .orderBy(F.desc(n_salts_col))
        .limit(BROADCAST_ROWS)
    )

    def add_salt(df: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        return (
            df.join(F.broadcast(hot_keys), key, "left")
            .withColumn(salt_col, salt_fn(F.coalesce(n_salts_col, F.lit(1))))
            .drop(n_salts_col)
        )

    salted_df = add_salt(rows, lambda n_salts: F.pmod(F.xxhash64(salt_by), n_salts))
    replicated_df = add_salt(
        lookup_df, lambda n_salts: F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [key, salt_col], how).drop(salt_col)


def look_up(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join a narrow, materialized table with one row per key: broadcast if its row count allows, otherwise salted."""
    if lookup_df.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup_df), key, how)
    return salted_join(rows, lookup_df, key, salt_by, how)


class _PickleByValue:
    """A wrapper that unpickles as the wrapped object, even where its class is not installed."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size together with its code."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batch size so long texts reach Python in small batches, unless the session sets its own limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(ARROW_BATCH_BYTES))


def with_text_columns(
    docs: DataFrame, func: Callable[..., Columns], ddl: str, *extra_cols: str
) -> DataFrame:
    """Add or replace columns computed from ``text``, without a shuffle.

    ``func`` receives a chunk of ``Texts`` and the corresponding rows of ``extra_cols``. No other column
    leaves the JVM.
    """
    _limit_arrow_batch_size(docs.sparkSession)
    schema = ddl_to_arrow_schema(ddl)

    def evaluate(*columns: pa.Array) -> pa.Array:
        results = [
            func(texts, *(column[rows] for column in columns[1:]))
            for rows, texts in iter_text_chunks(columns[0])
        ]
        return pa.concat_arrays(
            [
                pa.record_batch(dict(result), schema).to_struct_array()
                for result in results
            ]
        )

    # Marked as non-deterministic only so that a filter on its result does not evaluate it twice.
    text_udf = F.arrow_udf(evaluate, StructType.fromDDL(ddl)).asNondeterministic()
    result_col = temp_column_name()
    result_df = docs.withColumn(
        result_col, text_udf(F.col("text").cast("string"), *extra_cols)
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def map_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], ddl: str
) -> DataFrame:
    """Apply ``func`` to each non-empty batch with ``mapInArrow``. It must yield name-to-column mappings."""
    _limit_arrow_batch_size(rows.sparkSession)
    schema = ddl_to_arrow_schema(ddl)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(dict(result), schema)
            for batch in batches
            if len(batch)
            for result in func(batch)
        )

    return rows.mapInArrow(evaluate, ddl)


def map_groups(
    rows: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], ddl: str
) -> DataFrame:
    """Apply ``func`` to each group with ``applyInArrow``. It must return a name-to-column mapping.

    The caller is responsible for bounding group sizes.
    """
    _limit_arrow_batch_size(rows.sparkSession)
    schema = ddl_to_arrow_schema(ddl)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: pa.table(dict(func(group)), schema), ddl
    )
