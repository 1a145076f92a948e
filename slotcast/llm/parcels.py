"""Shuffle word-level records without creating one Spark row per word.

Each task packs all its records for the same shard into one row, a shuffle block, with one compressed
column per field. Spark shuffles and groups the blocks as usual, at a fraction of the cost of separate rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from slotcast.llm.arrays import (
    mix64,
    counts_to_offsets,
    run_offsets,
    slices,
    sum_by_key,
)
from slotcast.llm.frames import Columns, map_batches, map_groups

# Number of records that one task holds in memory at a time.
SHARD_RECORDS = 1_000_000
# Maximum number of blocks those records are split into. Avoids tiny blocks when there are many shards.
FAN_OUT = 4096


def shard_count(spark: SparkSession, records: int) -> int:
    """Return a shard count large enough to bound the records per shard and use every core."""
    return max(
        math.ceil(records / SHARD_RECORDS), spark.sparkContext.defaultParallelism
    )


@dataclass(frozen=True)
class ShuffleBlockCodec:
    """Encode and decode shuffle blocks of records with the given fields and NumPy types.

    With more shards than ``FAN_OUT``, a block initially holds the records for a range of shards, and
    an additional shuffle repacks it into narrower ranges. ``in_planes`` stores each field as byte planes,
    so that small values compress well even in a wide type. The integer fields named in ``as_gaps``
    are delta-encoded, which keeps them small if the values are mostly ascending.
    """

    shards: int
    fields: Mapping[str, type]
    in_planes: bool = False
    as_gaps: tuple[str, ...] = ()

    @classmethod
    def of_sums(cls, shards: int) -> ShuffleBlockCodec:
        """Create a codec for partial sums by 64-bit key."""
        return cls(shards, {"keys": np.int64, "sums": np.int64})

    @property
    def schema(self) -> str:
        return ", ".join(
            [
                "shard int, records int",
                *(f"{name} binary" for name in ("targets", *self.fields)),
            ]
        )

    def pack(self, by: np.ndarray, *values: np.ndarray) -> Columns:
        """Pack records, given as one array per field, into blocks hash-partitioned on the 64-bit keys in ``by``."""
        targets = ((mix64(by) >> 32) * self.shards >> 32).astype(np.int32)
        return self._pack(self._widths()[0], targets, *values)

    def unpack(self, blocks: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
        """Decode blocks into one array per field. A block of nulls contains no records."""
        fields = {
            name: _decompress(blocks[name], dtype, self.in_planes)
            for name, dtype in self.fields.items()
        }
        for name in self.as_gaps:
            fields[name] = _delta_decode(
                fields[name], blocks["records"].drop_null().to_numpy()
            )
        return list(fields.values())

    def map_shards(
        self, blocks: DataFrame, func: Callable[..., Columns], ddl: str
    ) -> DataFrame:
        """Call ``func(shard, *fields)`` once per shard with all its records, even if the shard is empty."""
        all_shards = blocks.sparkSession.range(self.shards).selectExpr(
            "int(id) AS shard"
        )
        routed = self._relay(blocks).unionByName(all_shards, allowMissingColumns=True)
        return map_groups(routed, ["shard"], partial(self._apply, func), ddl)

    def map_part(
        self,
        blocks: DataFrame,
        part: int,
        num_parts: int,
        func: Callable[..., Columns],
        ddl: str,
    ) -> DataFrame:
        """Like ``map_shards``, for one of ``num_parts`` disjoint subsets of shards. Only its blocks are shuffled."""
        predicate = f"shard div {self._widths()[0]} % {num_parts} = {part}"
        shards = (
            blocks.sparkSession.range(self.shards)
            .selectExpr("int(id) AS shard")
            .filter(predicate)
        )
        routed = self._relay(blocks.filter(predicate)).unionByName(
            shards, allowMissingColumns=True
        )
        return map_groups(routed, ["shard"], partial(self._apply, func), ddl)

    def map_portions(
        self, blocks: DataFrame, func: Callable[..., Columns], ddl: str
    ) -> DataFrame:
        """Call ``func(shard, *fields)`` on bounded chunks of each shard. A skewed shard can be split across tasks."""
        return _map_shard_chunks(self._relay(blocks), partial(self._apply, func), ddl)

    def totals(self, blocks: DataFrame, key: str, value: str) -> DataFrame:
        """Aggregate blocks of partial sums into one row per key."""
        ddl = f"{key} long, {value} long"
        return self.map_shards(
            blocks, lambda _, *fields: dict(zip((key, value), sum_by_key(*fields))), ddl
        )

    def _apply(
        self, func: Callable[..., Columns], blocks: pa.Table | pa.RecordBatch
    ) -> Columns:
        return func(blocks["shard"][0].as_py(), *self.unpack(blocks))

    def _widths(self) -> list[int]:
        """Return the number of shards a block covers at each shuffle stage."""
        widths = [1]
        while widths[0] * FAN_OUT < self.shards:
            widths.insert(0, widths[0] * FAN_OUT)
        return widths

    def _pack(self, width: int, targets: np.ndarray, *values: np.ndarray) -> Columns:
        """Pack records in order so runs still compress. A checksum picks the intermediate shard to balance load."""
        range_ids = (targets // width).astype(np.min_scalar_type(self.shards))
        order = np.argsort(range_ids, kind="stable")
        offsets = run_offsets(range_ids[order])
        salt = sum(int(field.view(np.uint32).sum()) for field in values) % width
        return {
            "shard": range_ids[order[offsets[:-1]]].astype(np.int32) * width + salt,
            "records": np.diff(offsets),
            "targets": (
                _compress(targets[order], offsets)
                if width > 1
                else [None] * (len(offsets) - 1)
            ),
            **{
                name: self._deflate_field(name, field[order], offsets)
                for name, field in zip(self.fields, values, strict=True)
            },
        }

    def _deflate_field(
        self, name: str, values: np.ndarray, offsets: np.ndarray
    ) -> list[bytes]:
        return _compress(
            _delta_encode(values, offsets) if name in self.as_gaps else values,
            offsets,
            self.in_planes,
        )

    def _repack(self, width: int, blocks: pa.RecordBatch) -> Columns:
        return self._pack(
            width, _decompress(blocks["targets"], np.int32), *self.unpack(blocks)
        )

    def _relay(self, blocks: DataFrame) -> DataFrame:
        for width in self._widths()[1:]:
            blocks = _map_shard_chunks(
                blocks, partial(self._repack, width), self.schema
            )
        return blocks


def _map_shard_chunks(
    blocks: DataFrame, func: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    def process_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for start, end in pairwise(run_offsets(batch["shard"].to_numpy()).tolist()):
            run = batch[start:end]
            yield from (
                func(run[chunk])
                for chunk in slices(run["records"].to_numpy(), SHARD_RECORDS)
            )

    return map_batches(
        blocks.hint("rebalance", "shard").sortWithinPartitions("shard"),
        process_batch,
        ddl,
    )


def _delta_encode(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Delta-encode each block, keeping its first value absolute so that blocks can be decoded in any order."""
    deltas = values - np.roll(values, 1)
    deltas[offsets[:-1]] = values[offsets[:-1]]
    return deltas


def _delta_decode(deltas: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    sums = np.cumsum(deltas, dtype=deltas.dtype)
    starts = counts_to_offsets(sizes)[:-1]
    sums -= np.repeat(sums[starts] - deltas[starts], sizes)
    return sums


def _compress(
    values: np.ndarray, offsets: np.ndarray, in_planes: bool = False
) -> list[bytes]:
    codec, parts = pa.Codec("zstd", 1), (
        values[start:end] for start, end in pairwise(offsets.tolist())
    )
    if in_planes:
        parts = (
            part.view(np.uint8).reshape(-1, values.itemsize).T.ravel() for part in parts
        )
    return [
        part.nbytes.to_bytes(4, "little") + codec.compress(part, asbytes=True)
        for part in parts
    ]


def _decompress(
    column: pa.Array | pa.ChunkedArray, dtype: type, in_planes: bool = False
) -> np.ndarray:
    codec = pa.Codec("zstd")
    parts = (
        codec.decompress(blob[4:], int.from_bytes(blob[:4], "little"))
        for blob in column.drop_null().to_pylist()
    )
    if in_planes:
        size = np.dtype(dtype).itemsize
        planes = np.hstack(
            [np.frombuffer(part, np.uint8).reshape(size, -1) for part in (b"", *parts)]
        )
        return np.stack(planes, axis=1).ravel().view(dtype)
    return np.frombuffer(b"".join(parts), dtype)
