"""Ranking, share and cross join helpers that stay distributed under data skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.functions.numbers import sum_or_zero
from slotcast.sources.scratch import (
    collect_bounded,
    materialize,
    create_small_dataframe,
)

MAX_SLICES = 1_000_000
MAX_BROADCAST_VARIANTS = 10_000


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_variants(*variants: Mapping[str, Column | str]) -> Column:
    """Return a generator column that emits one row per mapping of column names to values."""
    structs = (
        F.struct(
            *(
                (F.col(value) if isinstance(value, str) else value).alias(name)
                for name, value in row.items()
            )
        )
        for row in variants
    )
    return F.inline(F.array(*structs))


def global_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over the whole DataFrame as a scalar subquery."""
    return df.agg(agg_expr).scalar()


def salt_null_key(key: Column, df: DataFrame) -> Column:
    """Replace nulls in a string join key with a hash of the row to avoid skew in an outer join.

    Real keys must not be numeric strings, or they could collide with a hash. Salted rows stay
    unmatched but are spread across tasks.
    """
    return F.coalesce(key, F.hash(*df.columns).cast("string"))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate to the first row per key. Spark applies the limit within each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .filter(F.col("_position") == 1)
        .drop("_position")
    )


def filter_to_allowed(
    df: DataFrame, allowlist: DataFrame, column: str, max_isin_values: int = 1000
) -> DataFrame:
    """Keep rows whose ``column`` value occurs in ``allowlist``.

    A small allowlist becomes an ``isin`` filter to enable partition pruning; a larger one uses a semi join.
    """
    allowed_rows = allowlist.select(column).take(max_isin_values + 1)
    if len(allowed_rows) <= max_isin_values:
        return df.filter(F.col(column).isin([row[0] for row in allowed_rows]))
    return df.join(allowlist, column, "left_semi").select(df.columns)


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], split: int = 1
) -> DataFrame:
    """Repartition by a subset of the keys of a downstream aggregation or window to avoid a second shuffle.

    Use this for rows that fan out later or compress very well. Their shuffle size understates each
    task's load, so the partition count is set explicitly to prevent coalescing: ``split`` times the
    session's shuffle partitions.
    """
    return df.repartition(
        split * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def with_shares(
    df: DataFrame,
    shares: Mapping[str, str],
    by: Sequence[str] = (),
    few_groups: bool = False,
) -> DataFrame:
    """Add each measure's share of its group total, or null where the total is 0.

    ``shares`` maps output columns to measures, and the ``by`` columns must not contain nulls. Totals
    are aggregated and joined back, because a window would move each whole group to one task. ``df``
    is evaluated twice, so materialize it first if it is expensive. Set ``few_groups`` if the number of
    groups does not grow with the data: the totals are then broadcast to avoid shuffling ``df``.
    """
    if not by:
        return df.withColumns(
            {
                share: F.try_divide(measure, global_aggregate(df, F.sum(measure)))
                for share, measure in shares.items()
            }
        )
    totals = df.groupBy(*by).agg(
        *(F.sum(measure).alias(share) for share, measure in shares.items())
    )
    share_cols = [
        F.try_divide(measure, share).alias(share) for share, measure in shares.items()
    ]
    return df.join(F.broadcast(totals) if few_groups else totals, list(by)).select(
        *df.columns, *share_cols
    )


def compare_distributions(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    item_col: str,
    keep_left: bool = False,
) -> DataFrame:
    """Compute the cosine similarity and the max and total absolute difference of item shares per group.

    By default, only groups with ``weight`` on both sides are compared. ``keep_left`` also keeps groups
    with no weight on the right; their right-side shares are 0 and their cosine similarity is null.
    """
    weights = materialize(
        union_all(
            left.withColumnRenamed("weight", "left"),
            right.withColumnRenamed("weight", "right"),
        )
        .groupBy(*by, item_col)
        .agg(sum_or_zero("left").alias("left"), sum_or_zero("right").alias("right"))
    )
    shares = with_shares(weights, {"p": "left", "q": "right"}, by)
    p = F.col("p")
    q = F.col("q")
    return (
        (shares.fillna(0.0, "q") if keep_left else shares)
        .dropna(subset=["p", "q"])
        .groupBy(*by)
        .agg(
            F.count("*").alias("items"),
            F.try_divide(F.sum(p * q), F.sqrt(F.sum(p * p) * F.sum(q * q))).alias(
                "cosine"
            ),
            F.max(F.abs(p - q)).alias("max_gap"),
            F.sum(F.abs(p - q)).alias("total_gap"),
        )
    )


def _compute_slice_offsets(slice_sizes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each slice's row and weight offsets within its group, along with the group totals."""
    if by:
        group_window = Window.partitionBy(*by)
        running_window = group_window.orderBy("_slice")
        return slice_sizes.select(
            *by,
            "_slice",
            (F.sum("rows").over(running_window) - F.col("rows")).alias("_rows_before"),
            (F.sum("weight").over(running_window) - F.col("weight")).alias(
                "_weight_before"
            ),
            F.sum("rows").over(group_window).alias("group_size"),
            F.sum("weight").over(group_window).alias("group_total"),
        )
    slices = sorted(collect_bounded(slice_sizes, MAX_SLICES, "shuffle partitions"))
    row_offsets, weight_offsets = (
        list(accumulate((row[name] for row in slices), initial=0))
        for name in ("rows", "weight")
    )
    return create_small_dataframe(
        slice_sizes.sparkSession,
        "_slice int, _rows_before bigint, _weight_before bigint, group_size bigint, group_total bigint",
        [
            (
                row["_slice"],
                row_offsets[i],
                weight_offsets[i],
                row_offsets[-1],
                weight_offsets[-1],
            )
            for i, row in enumerate(slices)
        ],
    )


def with_distributed_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    running: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Rank each group's rows from 1 without moving the whole group to one task.

    Adds ``position`` and ``group_size``, plus the ``running_total`` and ``group_total`` of the
    integer measure ``running``. ``order_by`` must have no ties, and the ``by`` columns must not contain nulls.

    Rows are range-partitioned into slices, which are materialized so that task retries cannot change
    their boundaries. Each slice is ranked independently, then offset by the preceding slices.
    """
    partitioned = df.repartitionByRange(*([slices] if slices else []), *by, *order_by)
    sliced = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
    weight = F.col(running) if running else F.lit(0)
    slice_sizes = sliced.groupBy(*by, "_slice").agg(
        F.count("*").alias("rows"), F.sum(weight).alias("weight")
    )
    slice_window = (
        Window.partitionBy(*by, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced.withColumns(
            {
                "_row": F.row_number().over(slice_window),
                "_weight": F.sum(weight).over(slice_window),
            }
        )
        .join(_compute_slice_offsets(slice_sizes, by), [*by, "_slice"])
        .select(
            *df.columns,
            (F.col("_rows_before") + F.col("_row")).alias("position"),
            (F.col("_weight_before") + F.col("_weight")).alias("running_total"),
            "group_size",
            "group_total",
        )
    )


def cross_join_variants(df: DataFrame, variants: DataFrame) -> DataFrame:
    """Cross join ``df`` with ``variants``, for results that require the full Cartesian product.

    The variants are materialized and counted. Small sets are broadcast; larger ones use a
    shuffle-and-replicate nested loop join.
    """
    variants = materialize(variants)
    if variants.count() <= MAX_BROADCAST_VARIANTS:
        return df.crossJoin(F.broadcast(variants))
    return materialize(df).crossJoin(variants.hint("shuffle_replicate_nl"))
