"""Resharding: cheapest transfers, equal shards and gapless slots."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from dualsite.llm import sharding


def test_transfers_move_only_what_is_above_capacity():
    rng = random.Random(7)
    for _ in range(200):
        held = {s: rng.randint(0, 99) for s in range(rng.randint(1, 9))}
        total, new = sum(held.values()), rng.randint(1, 9)
        capacity = {s: -(-total // new) for s in range(new)}
        flow = sharding.transfers(held, capacity)
        after = dict(held)
        for sender, receiver, moved in flow:
            assert moved > 0 and sender != receiver
            after[sender] -= moved
            after[receiver] = after.get(receiver, 0) + moved
        assert all(0 <= n <= capacity.get(s, 0) for s, n in after.items())
        # Nothing cheaper exists: a shard must lose what its capacity does not hold.
        assert sum(f[2] for f in flow) == sum(max(0, n - capacity.get(s, 0)) for s, n in held.items())
    with pytest.raises(ValueError):
        sharding.transfers({0: 5}, {0: 4})


def test_equal_shards_with_few_moves(spark, documents, scratch):
    rng = random.Random(8)
    rows = [(i, "é" * rng.choice([0, 5, 50, 500, 4000]), "s") for i in range(4000)]
    rows += [(None, None, None), *rows[:9], (5, "another text", "s")]
    docs = documents(rows)
    sizes = sharding.document_sizes(docs).withColumn("shard", sharding.first_shard(7))
    placed = sharding.reshard(sizes, 10).collect()
    assert len(placed) == len(rows)
    held = {}
    for r in placed:
        held[r.shard] = held.get(r.shard, 0) + r.size
    total = sum(r.size for r in placed)
    assert set(held) == set(range(10))
    assert max(held.values()) - min(held.values()) <= 0.002 * total
    moved = sum(r.size for r in placed if r.shard != r.old_shard)
    assert moved <= 0.302 * total
    changed = sharding.write_changed(docs, sharding.reshard(sizes, 10), f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").count() == sum(r.shard in changed for r in placed)


def test_plan_of_table(spark, sf001):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = sharding.shard_plan(spark, sf001).collect()
    assert len(rows) == len(docs)
    slots = {}
    for r in rows:
        data = docs[r.doc_id].encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 8, zlib.crc32(data), "bytes", None)
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(slots) == set(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_table(spark, documents):
    sizes = sharding.document_sizes(documents([])).withColumn("shard", F.lit(0))
    assert sharding.reshard(sizes).collect() == []
