"""An exact Jaccard self-join on word shingles, using the size-aware join of Deng, Tao and Li (2018).

Shingles are globally ordered by frequency, rarest first. Two sets that share at least ``a`` shingles
share ``c`` of them among the first ``size - a + c`` of each. *Small* sets enumerate the two-element
subsets of that prefix, which unrelated sets rarely share. *Large* sets have too many subsets and use an
inverted index of single shingles instead. The size boundary is chosen to minimise estimated cost.

Candidate pairs are never shuffled:

- Identical sets are deduplicated first, and sets with too many exclusive shingles are pruned.
- Each subset or posting list is keyed by its *leader*, its most representative set, and a set is sent
  once to each of its leaders. Near-duplicates share most posting lists and therefore most leaders.
- A leader's followers are partitioned into blocks. Each task counts the overlaps between two blocks
  and returns a spanning forest of the matching pairs.

Shingles and sets are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.llm.arrays import from_list_array, to_list_array
from slotcast.llm.components import connected_components
from slotcast.llm.frames import (
    Columns,
    look_up,
    map_batches,
    map_groups,
    row_key,
    salted_join,
    store,
    temp_column_name,
    with_text_columns,
)
from slotcast.llm.parcels import ShuffleBlockCodec, shard_count
from slotcast.llm.shingle_sets import (
    SHARED_OWNER,
    ShingleSets,
    find_component_roots,
    overlaps,
    build_shingle_sets,
    resolve_shingle_owners,
)
from slotcast.llm.texts import Texts, iter_text_chunks
from slotcast.sources.scratch import broadcast_if_small

# Target number of shingles per block; each set counts as at least MIN_SET_LOAD.
BLOCK_SHINGLES = 1 << 18
MIN_SET_LOAD = 256
# Candidate size boundaries, and the cost of shuffling one signature, measured in posting list entries scanned.
SIZE_BOUNDARIES = (1, 4, 8, 16, 32, 64, 128, 256)
SIGNATURE_COST = 50


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    boundary: int | None = None,
) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) by the Jaccard similarity of their ``width``-word shingle sets.

    Two documents are linked when intersection >= ``threshold`` * union. Returns one row per input row:
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the connected component. A text that
    is null or has no words has an empty set and no links. Repeated rows are duplicates of each other; a
    component with only null ids has a null id. Other columns are ignored.

    ``count_links`` adds ``n_links``, the number of linked documents. This requires comparing all
    near-duplicates in a group pairwise, whereas components only require comparing them with a leader.
    ``boundary`` overrides the minimum size of a large set; it affects performance, not results.
    """
    members = _assign_components(docs, width, threshold, count_links, boundary)
    return members.select(
        "doc_id", "n_shingles", "component_id", *(["n_links"] if count_links else [])
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_join`` component, preserving all columns.

    Null ids sort last, and repeated rows are deduplicated.
    """
    key_col = temp_column_name()
    members = _assign_components(docs, width, threshold, False, None)
    key_stats = members.groupBy(F.col("row").alias(key_col)).agg(
        F.count("*").alias("rows"),
        F.bool_and(F.col("row") == F.col("first_row")).alias("first"),
    )
    duplicate_keys = store(key_stats.filter((F.col("rows") > 1) | ~F.col("first")))
    keyed_docs = docs.withColumn(key_col, row_key())
    deduped = keyed_docs.join(
        broadcast_if_small(duplicate_keys.select(key_col)), key_col, "left_anti"
    )
    canonical_keys = duplicate_keys.filter("first").select(key_col)
    if not canonical_keys.isEmpty():
        deduped = deduped.union(
            keyed_docs.join(
                broadcast_if_small(canonical_keys), key_col, "left_semi"
            ).dropDuplicates([key_col])
        )
    return deduped.drop(key_col)


def _assign_components(
    docs: DataFrame,
    width: int,
    threshold: float,
    count_links: bool,
    boundary: int | None,
) -> DataFrame:
    """Label each input row with its component's smallest id and first row key, and optionally its link count."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive and threshold in (0, 1]")
    limit = Fraction(threshold).limit_denominator(1_000_000)
    keyed_docs = docs.select(
        "doc_id", row_key().alias("row"), F.col("text").cast("string")
    )

    def fingerprint_texts(texts: Texts) -> Columns:
        shingle_sets = build_shingle_sets(texts, width)
        return {"set_id": shingle_sets.fingerprints(), "size": shingle_sets.sizes}

    members = store(
        with_text_columns(keyed_docs, fingerprint_texts, "set_id long, size long").drop(
            "text"
        )
    )
    sets = store(_find_candidate_sets(keyed_docs, members, width, limit))
    prefixes = store(_build_prefixes(sets, limit))
    assignments = store(
        _assign_leaders(
            _build_signatures(
                prefixes, limit, boundary or _choose_size_boundary(prefixes)
            )
        )
    )
    edges = store(
        _find_edges_and_degrees(assignments, sets, limit)
        if count_links
        else _find_spanning_edges(assignments, sets, limit)
    )

    roots = connected_components(edges.select("set_id", "other")).withColumnRenamed(
        "node", "set_id"
    )
    root = F.when(F.col("size") == 0, F.col("row")).otherwise(
        F.coalesce("root", "set_id")
    )
    members = look_up(members, roots, "set_id", "row", "left").withColumn("root", root)
    canonical_rows = members.groupBy("root").agg(
        F.count("*").alias("rows"),
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("first"),
    )
    canonical_rows = store(
        canonical_rows.filter(F.col("rows") > 1).select("root", "first")
    )
    members = look_up(members, canonical_rows, "root", "row", "left").withColumns(
        {
            "n_shingles": F.col("size"),
            "component_id": F.coalesce("first.doc_id", "doc_id"),
            "first_row": F.coalesce("first.row", "row"),
        }
    )
    if not count_links:
        return members
    same_set_links = members.filter(F.col("size") > 0).select(
        "set_id", F.lit(1).alias("links")
    )
    link_counts = (
        same_set_links.union(edges.select("set_id", "links"))
        .groupBy("set_id")
        .agg((F.sum("links") - 1).alias("n_links"))
    )
    return look_up(members, store(link_counts), "set_id", "row", "left").fillna(
        {"n_links": 0}
    )


def _min_overlap(limit: Fraction) -> Column:
    """Return the minimum number of shingles a set must share with another to meet the threshold."""
    return F.expr(
        f"(size * {limit.numerator} + {limit.denominator - 1}) div {limit.denominator}"
    )


def _meets_jaccard_threshold(overlap, size, other_size, limit: Fraction):
    """Check the Jaccard threshold with integer arithmetic, on either Spark columns or NumPy arrays."""
    return (
        overlap * limit.denominator >= (size + other_size - overlap) * limit.numerator
    )


def _count_exclusive_shingles(
    keyed_docs: DataFrame, width: int, n_shards: int
) -> DataFrame:
    """Count the shingles in each set that appear in no other set.

    Only 32 bits of each hash are shuffled; a collision can only lower a count, which is safe for pruning.
    """
    owner_codec = ShuffleBlockCodec(
        n_shards, {"shingles": np.uint32, "owners": np.int64}
    )
    sum_codec = ShuffleBlockCodec.of_sums(n_shards)

    def pack_shingle_owners(batch: pa.RecordBatch) -> Iterator[Columns]:
        chunk_sets = [
            build_shingle_sets(texts, width)
            for _, texts in iter_text_chunks(batch["text"])
        ]
        shingles, owners = resolve_shingle_owners(
            np.concatenate([sets.values for sets in chunk_sets]),
            np.concatenate(
                [np.repeat(sets.fingerprints(), sets.sizes) for sets in chunk_sets]
            ),
        )
        yield owner_codec.pack(shingles, shingles.astype(np.uint32), owners)

    def count_by_owner(_: int, shingles: np.ndarray, owners: np.ndarray) -> Columns:
        owners = resolve_shingle_owners(shingles, owners)[1]
        owners, counts = np.unique(owners[owners != SHARED_OWNER], return_counts=True)
        return sum_codec.pack(owners, owners, counts)

    shuffle_blocks = map_batches(
        keyed_docs.select("text"), pack_shingle_owners, owner_codec.schema
    )
    return sum_codec.totals(
        owner_codec.map_shards(shuffle_blocks, count_by_owner, sum_codec.schema),
        "set_id",
        "own",
    )


def _find_candidate_sets(
    keyed_docs: DataFrame, members: DataFrame, width: int, limit: Fraction
) -> DataFrame:
    """Return the distinct sets, with their shingles, that overlap the rest of the corpus enough to possibly match."""
    n_shards = shard_count(
        keyed_docs.sparkSession, members.agg(F.sum("size")).first()[0] or 0
    )
    candidates = store(
        members.filter(F.col("size") > 0)
        .groupBy("set_id")
        .agg(
            F.min("row").alias("row"),
            F.min("size").alias("size"),
            F.count("*").alias("copies"),
        )
        .join(_count_exclusive_shingles(keyed_docs, width, n_shards), "set_id", "left")
        .fillna({"own": 0})
        .filter(F.col("size") - F.col("own") >= _min_overlap(limit))
    )

    def compute_shingles(texts: Texts) -> Columns:
        shingle_sets = build_shingle_sets(texts, width)
        return {
            "shingles": to_list_array(
                shingle_sets.values.view(np.int64), shingle_sets.offsets
            )
        }

    candidate_docs = (
        keyed_docs.join(broadcast_if_small(candidates), "row")
        .drop("doc_id", "row")
        .distinct()
    )
    return with_text_columns(
        candidate_docs, compute_shingles, "shingles array<long>"
    ).drop("text")


def _build_prefixes(sets: DataFrame, limit: Fraction) -> DataFrame:
    """Build each set's prefix for two-element subsets, omitting shingles exclusive to that set."""
    postings = sets.select("set_id", F.explode("shingles").alias("shingle"))
    frequencies = store(
        postings.groupBy("shingle")
        .agg(F.count("*").alias("sets"))
        .filter(F.col("sets") > 1)
    )
    length = F.size("shared") - _min_overlap(limit) + 2
    return (
        look_up(postings, frequencies, "shingle", "set_id")
        .groupBy("set_id")
        .agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("shared"))
        .join(sets.select("set_id", "size", "own"), "set_id")
        .filter(length >= 2)
        .select(
            "set_id",
            "size",
            "own",
            length.alias("length"),
            F.slice("shared", 1, length).alias("prefix"),
        )
    )


def _choose_size_boundary(prefixes: DataFrame) -> int:
    """Choose the lowest-cost size boundary, based on signature counts and expected signature collisions."""
    length = F.col("length").cast("double")
    scan_cost = F.aggregate(
        "prefix.sets", F.lit(0.0), lambda acc, frequency: acc + frequency
    )
    size_bucket = F.greatest(
        *(F.when(F.col("size") >= boundary, boundary) for boundary in SIZE_BOUNDARIES)
    )
    bucket_stats = (
        prefixes.groupBy(size_bucket.alias("least_size"))
        .agg(
            F.count("*").alias("sets"),
            F.sum(SIGNATURE_COST * (length - 1) + scan_cost).alias("lists"),
            F.sum(SIGNATURE_COST * length * (length - 1) / 2).alias("subsets"),
            F.sum(scan_cost * scan_cost / 2).alias("coincidences"),
        )
        .collect()
    )
    n_sets = sum(row.sets for row in bucket_stats)
    return min(
        SIZE_BOUNDARIES,
        key=lambda boundary: sum(
            (
                row.subsets + row.coincidences / n_sets
                if row.least_size < boundary
                else row.lists
            )
            for row in bucket_stats
        ),
    )


def _build_signatures(prefixes: DataFrame, limit: Fraction, boundary: int) -> DataFrame:
    """Build blocking keys so matching sets share at least one: subsets for small sets, shingles for large ones.

    A small set also gets single-shingle keys if it can match a large set, or match on a single shingle.
    """
    prefix = F.col("prefix")
    empty_array = F.array().cast("array<long>")

    def hash_pairs(first: Column, idx: Column) -> Column:
        return F.transform(
            F.slice(prefix, idx + 2, F.size(prefix)),
            lambda second: F.xxhash64(first, second),
        )

    pair_hashes = F.flatten(F.transform(prefix, hash_pairs))
    needs_postings = (
        F.col("size") * limit.denominator >= boundary * limit.numerator
    ) | (_min_overlap(limit) < 2)
    signatures = F.concat(
        F.when(F.col("size") < boundary, pair_hashes).otherwise(empty_array),
        F.when(needs_postings, F.slice(prefix, 1, F.col("length") - 1)).otherwise(
            empty_array
        ),
    )
    # Rank sets by their fraction of exclusive shingles, with the set id in the low bits to break ties.
    leader_rank = F.shiftleft(F.expr("own * 1000 div size"), 52) + F.shiftrightunsigned(
        "set_id", 12
    )
    return prefixes.withColumns(
        {"prefix": F.col("prefix.shingle"), "oddness": leader_rank}
    ).select("set_id", "oddness", F.explode(signatures).alias("signature"))


def _assign_leaders(signatures: DataFrame) -> DataFrame:
    """Assign each set to the leader of every signature it shares with another set."""
    leader = F.min_by("set_id", "oddness").alias("leader")
    signature_stats = signatures.groupBy("signature").agg(
        F.count("*").alias("sets"), leader
    )
    leaders = store(signature_stats.filter(F.col("sets") > 1).drop("sets"))
    return (
        look_up(signatures, leaders, "signature", "set_id")
        .select("leader", "set_id")
        .distinct()
    )


def _find_spanning_edges(
    assignments: DataFrame, sets: DataFrame, limit: Fraction
) -> DataFrame:
    """Find enough edges to span every component, skipping pairs in which both sets match their leader."""
    leaders = sets.select(
        F.col("set_id").alias("leader"), F.col("shingles").alias("led_by")
    )
    overlap = F.size(F.array_intersect("shingles", "led_by")).cast("long")
    followers = assignments.filter(F.col("set_id") != F.col("leader")).join(
        sets, "set_id"
    )
    matches_leader = _meets_jaccard_threshold(
        overlap, F.col("size"), F.size("led_by"), limit
    ).alias("settled")
    assignments = store(
        salted_join(followers, leaders, "leader", "set_id").select(
            "leader", "set_id", "size", matches_leader
        )
    )
    leader_edges = assignments.filter("settled").select(
        "set_id", F.col("leader").alias("other"), F.lit(0).alias("links")
    )
    return leader_edges.union(
        _compare_blocks(
            assignments,
            sets.withColumn("leaders", F.array().cast("array<long>")),
            limit,
        )
    )


def _find_edges_and_degrees(
    assignments: DataFrame, sets: DataFrame, limit: Fraction
) -> DataFrame:
    """Find spanning edges and, for each set, count the linked documents in other sets."""
    assignments = store(
        assignments.join(sets.select("set_id", "size"), "set_id").withColumn(
            "settled", F.lit(False)
        )
    )
    leaders = assignments.groupBy("set_id").agg(
        F.collect_list("leader").alias("leaders")
    )
    return _compare_blocks(assignments, sets.join(leaders, "set_id"), limit)


def _compare_blocks(
    assignments: DataFrame, sets: DataFrame, limit: Fraction
) -> DataFrame:
    """Compare each leader's unmatched (not ``settled``) followers with all its followers, two blocks per task."""
    matches_leader = F.col("settled")
    load = F.least(F.greatest("size", F.lit(MIN_SET_LOAD)), F.lit(BLOCK_SHINGLES))
    groups = assignments.groupBy("leader").agg(
        F.count("*").alias("followers"),
        F.ceil(F.sum(F.when(matches_leader, 0).otherwise(load)) / BLOCK_SHINGLES).alias(
            "open_blocks"
        ),
        F.ceil(F.sum(F.when(matches_leader, load).otherwise(0)) / BLOCK_SHINGLES).alias(
            "settled_blocks"
        ),
    )
    n_unmatched = F.col("open_blocks")
    n_matched = F.col("settled_blocks")
    groups = store(groups.filter((F.col("followers") > 1) & (n_unmatched > 0)))
    tiles = (
        look_up(assignments.drop("size"), groups, "leader", "set_id")
        .join(sets, "set_id")
        .select(
            *("leader", "set_id", "copies", "shingles"),
            F.filter("leaders", lambda other: other < F.col("leader")).alias(
                "earlier_leaders"
            ),
            F.when(matches_leader, n_unmatched + F.pmod("set_id", n_matched))
            .otherwise(F.pmod("set_id", n_unmatched))
            .alias("block"),
            F.explode(
                F.sequence(
                    F.lit(0),
                    n_unmatched - 1 + F.when(matches_leader, 0).otherwise(n_matched),
                )
            ).alias("partner"),
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )
    compare = partial(_compare_block_pair, limit=limit)
    return map_groups(
        tiles, ["leader", "low", "high"], compare, "set_id long, other long, links long"
    )


def _compare_block_pair(tile: pa.Table, limit: Fraction) -> Columns:
    """Link matching sets across two blocks. Pairs that share an earlier leader are handled in that leader's group."""
    left, right = (
        np.flatnonzero(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
    )

    def split_by_block(column: str) -> list[ShingleSets]:
        return [
            ShingleSets(*from_list_array(tile[column].take(rows)))
            for rows in (left, right)
        ]

    left_sets, right_sets = split_by_block("shingles")
    is_match = _meets_jaccard_threshold(
        overlaps(left_sets, right_sets),
        left_sets.sizes[:, None],
        right_sets.sizes,
        limit,
    ) & (left[:, None] != right)
    if tile["low"][0] == tile["high"][0]:
        is_match = np.triu(is_match)
    row_idx, col_idx = np.nonzero(
        is_match & (overlaps(*split_by_block("earlier_leaders")) == 0)
    )
    left, right = left[row_idx], right[col_idx]
    set_ids = tile["set_id"].to_numpy()
    doc_counts = tile["copies"].to_numpy()
    link_counts = np.bincount(left, doc_counts[right], len(set_ids)) + np.bincount(
        right, doc_counts[left], len(set_ids)
    )
    root_ids = set_ids[find_component_roots(len(set_ids), left, right)]
    has_links = link_counts > 0
    return {
        "set_id": set_ids[has_links],
        "other": root_ids[has_links],
        "links": link_counts[has_links].astype(np.int64),
    }
