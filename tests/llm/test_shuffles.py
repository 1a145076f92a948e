"""Exercise the large-corpus shuffle and join strategies on small inputs."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from slotcast.llm import frames, parcels
from slotcast.llm.frames import look_up, map_batches
from slotcast.llm.parcels import ShuffleBlockCodec


@pytest.mark.parametrize("fan_out, shuffles", [(4096, 1), (3, 3)])
def test_single_and_multi_stage_shuffles_preserve_totals(
    spark, monkeypatch, capsys, fan_out, shuffles
):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    monkeypatch.setattr(parcels, "SHARD_RECORDS", 500)
    codec = ShuffleBlockCodec.of_sums(20)

    def pack_batch(batch):
        values = batch["id"].to_numpy()
        yield codec.pack(values % 777, values % 777, values)

    blocks = map_batches(spark.range(10_000, numPartitions=5), pack_batch, codec.schema)
    totals = codec.totals(blocks, "key", "total")
    totals.explain()
    assert capsys.readouterr().out.count(
        "Exchange"
    ) == shuffles and blocks.count() == 5 * min(fan_out, 20)
    assert sorted(totals.collect()) == list(
        enumerate(np.bincount(np.arange(10_000) % 777, np.arange(10_000)))
    )


def test_delta_encoding_compresses_sorted_values_and_round_trips_reordered_blocks():
    plain_codec, delta_codec = (
        ShuffleBlockCodec(20, {"rows": np.int64}, in_planes=True, as_gaps=columns)
        for columns in ((), ("rows",))
    )

    def pack_blocks(codec, values):
        return pa.table(codec.pack(np.arange(len(values)), values)).sort_by(
            [("shard", "descending")]
        )

    ascending = 2**40 + np.arange(100_000) // 10
    for values in (
        ascending,
        ascending[:1],
        np.random.default_rng(0).integers(-(2**63), 2**63, 1000),
    ):
        assert (
            delta_codec.unpack(pack_blocks(delta_codec, values))[0].tolist()
            == plain_codec.unpack(pack_blocks(plain_codec, values))[0].tolist()
        )
    assert (
        pack_blocks(delta_codec, ascending).nbytes
        < 0.6 * pack_blocks(plain_codec, ascending).nbytes
    )


def test_skewed_key_is_salted_when_lookup_table_is_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 5)
    monkeypatch.setattr(frames, "HOT_ROWS", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(10_000).withColumn(
        "key", F.when(F.col("id") < 9000, 0).when(F.col("id") < 9900, F.col("id") % 100)
    )
    joined_df = look_up(
        skewed_df,
        session.range(50).selectExpr("id AS key", "id * 2 AS fact"),
        "key",
        "id",
        "left",
    )
    rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.id for row in rows) == list(range(10_000))
    assert all(
        row.fact == (2 * row.key if row.key in range(50) else None) for row in rows
    )
    assert np.bincount([row.task for row in rows]).max() < 2500
