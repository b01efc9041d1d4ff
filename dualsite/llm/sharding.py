"""Reshard a corpus by the transfers between shards that move the fewest bytes.

Old shards and new capacities form a flow network: bytes that stay cost nothing, bytes that change
their shard cost one each. As no shard needs to both send and receive, the cheapest flow sends exactly
what each shard holds above its capacity, and links senders to receivers in any order. The planner
walks both in step, which also uses the fewest links: fewer than there are shards.

A sender gives up its smallest documents first, so the moved block ends within one small document of
the planned bytes. Only shards that send or receive are written again.

Defined results: a null text has no bytes, but every document counts eight bytes of overhead; a null id
is an id like any other; repeated rows share a shard, and each is written once; other columns are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from dualsite.llm.common import numbered, running_total, stored, table
from dualsite.sources.storage import new_run_dir

SHARDS = 24
OVERHEAD_BYTES = 8


def transfers(held: dict[int, int], capacity: dict[int, int]) -> list[tuple[int, int, int]]:
    """Cheapest flow as (sender, receiver, bytes). Capacities must sum to at least what is held."""
    if sum(held.values()) > sum(capacity.values()):
        raise ValueError("the shards hold more than the capacities allow")
    surplus = {s: held.get(s, 0) - capacity.get(s, 0) for s in sorted({*held, *capacity})}
    receivers = [[s, -over] for s, over in surplus.items() if over < 0]
    flow = []
    for sender, left in ((s, over) for s, over in surplus.items() if over > 0):
        while left:
            moved = min(left, receivers[0][1])
            flow.append((sender, receivers[0][0], moved))
            left -= moved
            receivers[0][1] -= moved
            if not receivers[0][1]:
                receivers.pop(0)
    return flow


def _measures() -> dict[str, Column]:
    text = F.coalesce(F.col("text"), F.lit(""))
    return {"size": (F.octet_length(text) + OVERHEAD_BYTES).cast("long"), "text_crc32": F.crc32(text.cast("binary"))}


def document_sizes(docs: DataFrame, *others: str) -> DataFrame:
    """(doc_id, size, text_crc32) of each document, and the other columns named."""
    return docs.select("doc_id", *[value.alias(name) for name, value in _measures().items()], *others)


def first_shard(shards: int = SHARDS) -> Column:
    """Shard of a document by its id alone, the layout of a corpus that has none yet."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")


def reshard(sizes: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``sizes`` (shard, doc_id, size, ...) with equal bytes in shards 0 to ``shards`` - 1.

    The old shard stays as ``old_shard``; ``shard`` is the new one.
    """
    held = {r.shard: r.bytes for r in sizes.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()}
    total = sum(held.values())
    capacity = {s: total * (s + 1) // shards - total * s // shards for s in range(shards)}
    flow = transfers(held, capacity)

    # Documents in order of size class, then shuffled; the running sum of a shard is cut into the
    # blocks that it sends, and the rest stays.
    key = F.xxhash64("doc_id", "size", "text_crc32") if "text_crc32" in sizes.columns else F.xxhash64("doc_id", "size")
    size_class = F.floor(F.log2(F.col("size").cast("double"))).cast("int")
    order = F.struct(size_class.alias("size_class"), key.alias("key"))
    part = size_class * 64 + F.floor(key / 2.0 ** 58).cast("int")
    summed = running_total(sizes, F.col("size"), ["shard"], order, "upto", part=part)
    sent: dict[int, int] = {}
    blocks = []
    for sender, receiver, moved in flow:
        start = sent.get(sender, 0)
        sent[sender] = start + moved
        blocks.append((sender, start, start + moved, receiver))
    middle = F.col("upto") - F.col("size") / 2
    target = F.col("shard")
    for sender, start, end, receiver in blocks:
        target = F.when((F.col("shard") == sender) & (middle >= start) & (middle < end), receiver).otherwise(target)
    return (summed.withColumn("new_shard", target).drop("upto")
            .withColumnRenamed("shard", "old_shard").withColumnRenamed("new_shard", "shard"))


def write_changed(docs: DataFrame, placed: DataFrame, path: str) -> list[int]:
    """Write the shards that differ from the old layout below ``path``, one folder each.

    ``placed`` comes from :func:`reshard` over the documents' :func:`document_sizes`. Returns the shards
    written. The files of all others stay right as they are.
    """
    moves = placed.where("shard != old_shard")
    changed = sorted({s for r in moves.select("old_shard", "shard").distinct().collect() for s in r})
    # Rows equal in all three always share a shard.
    rows = (placed.where(F.col("shard").isin(changed)).dropDuplicates(["doc_id", "size", "text_crc32"])
            .select(F.struct("doc_id", "size", "text_crc32").alias("_place"), "shard"))
    same = [own.eqNullSafe(F.col("_place")[name])
            for name, own in {"doc_id": F.col("doc_id"), **_measures()}.items()]
    docs.drop("shard").join(rows, same).drop("_place").write.partitionBy("shard").parquet(path)
    return changed


def shard_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard the documents by equal bytes, and return shard and place in it of each one.

    The changed shards are written, and their part of the result comes from the files read back.
    """
    docs = table(spark, tables_dir, "documents")
    sizes = document_sizes(docs).withColumn("shard", first_shard())
    placed = stored(reshard(stored(sizes, "shard-sizes")), "shards")
    path = new_run_dir(spark, "changed-shards")
    changed = write_changed(docs, placed, path)
    schema = StructType([*docs.drop("shard").schema, StructField("shard", IntegerType())])
    files = spark.read.schema(schema).parquet(path)
    columns = ["doc_id", "size", "text_crc32", "shard"]
    shards = document_sizes(files, "shard").select(*columns).union(
        placed.where(~F.col("shard").isin(changed)).select(*columns))
    slots = numbered(shards, ["shard"], F.xxhash64("doc_id", "size", "text_crc32"), "slot")
    return slots.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
