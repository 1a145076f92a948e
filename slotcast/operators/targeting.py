"""An inverted index over the compact sample for querying targeted inventory."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.functions.numbers import sum_or_zero
from slotcast.functions.text import camel_case, split_distinct
from slotcast.operators.grouping import with_distributed_rank
from slotcast.operators.samples import COMPACT_MODULUS, TARGETING_ATTRIBUTES

# Posting lists are split into blocks of this many row ids to bound the array size for frequent tags.
BLOCK_SIZE = 32_768

# Attribute names as used by the index and the ad server.
INDEXED_ATTRIBUTES = tuple(map(camel_case, TARGETING_ATTRIBUTES))

_ROW_KEYS = ["cd", "row_id"]


def _format_index_value(attribute: str) -> Column:
    """Format an attribute as an index string, with null as ``None`` and booleans as ``True`` or ``False``."""
    text = (
        F.initcap(F.col(attribute).cast("string"))
        if attribute == "premium"
        else attribute
    )
    return F.coalesce(text, F.lit("None"))


def _scaled_volumes(scale: int = 1) -> dict[str, Column]:
    volumes = {
        "users": F.count_distinct("user_key"),
        "breaks": F.sum("break_num"),
        "slots": sum_or_zero("slots"),
    }
    return {name: (volume * scale).alias(name) for name, volume in volumes.items()}


def with_row_ids(sample: DataFrame) -> DataFrame:
    """Add a 1-based ``row_id`` per day. It depends only on that day's rows, so it is stable across reruns."""
    return with_distributed_rank(
        sample, ["user_key", "slots_per_break", *TARGETING_ATTRIBUTES], ["cd"]
    ).select(*sample.columns, F.col("position").alias("row_id"))


def forward_table(sample_with_ids: DataFrame) -> DataFrame:
    """Build the forward index from row id to user, breaks and slots."""
    return sample_with_ids.select(*_ROW_KEYS, "user_key", "break_num", "slots")


def build_inverted_index(
    sample_with_ids: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Map each attribute and tag to its sorted ``row_ids``, with one row per ``block`` of ids."""
    attribute_map = F.map_from_arrays(
        F.lit(list(INDEXED_ATTRIBUTES)),
        F.array(*map(_format_index_value, TARGETING_ATTRIBUTES)),
    )
    return (
        sample_with_ids.select(
            *_ROW_KEYS, F.explode(attribute_map).alias("attribute", "cell")
        )
        .withColumn("tag", F.explode(split_distinct("cell")))
        .groupBy(
            "cd",
            "attribute",
            "tag",
            F.floor(F.col("row_id") / block_size).alias("block"),
        )
        .agg(F.sort_array(F.collect_list("row_id")).alias("row_ids"))
    )


def explode_postings(index: DataFrame) -> DataFrame:
    """Explode posting lists into one row per tag and row id."""
    return index.select("cd", "attribute", "tag", F.explode("row_ids").alias("row_id"))


def aggregate_tag_volumes(index: DataFrame, forward_index: DataFrame) -> DataFrame:
    """Aggregate rows, users, breaks and slots per day, attribute and tag."""
    return (
        explode_postings(index)
        .join(forward_index, _ROW_KEYS)
        .groupBy("cd", "attribute", "tag")
        .agg(F.count("*").alias("row_count"), *_scaled_volumes().values())
    )


def search(
    index: DataFrame, forward_index: DataFrame, filters: Mapping[str, Collection[str]]
) -> DataFrame:
    """Estimate daily users, breaks and slots for rows matching at least one tag of every filter attribute.

    Only the posting lists of the requested tags are read.
    """
    if not filters or not set(filters) <= set(INDEXED_ATTRIBUTES):
        raise ValueError(
            f"Search by one or more of {', '.join(INDEXED_ATTRIBUTES)}, not by {sorted(filters)}"
        )
    predicate = reduce(
        or_,
        (
            (F.col("attribute") == name) & F.col("tag").isin(*tags)
            for name, tags in filters.items()
        ),
    )
    matching_rows = (
        explode_postings(index.filter(predicate))
        .groupBy(*_ROW_KEYS)
        .agg(F.size(F.collect_set("attribute")).alias("attributes"))
        .filter(F.col("attributes") == len(filters))
    )
    return (
        forward_index.join(matching_rows, _ROW_KEYS, "left_semi")
        .groupBy("cd")
        .agg(*_scaled_volumes(COMPACT_MODULUS).values())
    )


def estimate_availability(sample: DataFrame, attributes: Collection[str]) -> DataFrame:
    """Estimate breaks, slots and users for each tag combination of the given attributes."""
    for name in attributes:
        sample = sample.withColumn(
            name, F.explode(split_distinct(_format_index_value(name)))
        )
    volumes = _scaled_volumes(COMPACT_MODULUS)
    return sample.groupBy(*attributes).agg(
        volumes["breaks"], volumes["slots"], volumes["users"]
    )
