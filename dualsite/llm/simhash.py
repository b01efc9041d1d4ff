"""Near-duplicate documents by SimHash fingerprints that differ in at most three of 64 bits.

Fingerprints meet in the middle. Every distinct fingerprint emits variants of itself within half the
radius, one or two flipped bits, and two fingerprints within the radius share a variant. Three flips
can be shared as one and two, and then one fingerprint has an even number of set bits, the other an
odd one; so those with an odd number emit single flips only. Of three flipped bits two lie in the same
half of the fingerprint, so pairs across the halves are not needed. That leaves about 560 variants a
fingerprint on average.

At a variant, a fingerprint one flip away is within the radius of all others there. It becomes their
hub, and only links to it are made, so a group of copies of any size gives links in proportion to its
size. Links are joined into components by repeated contraction.

Defined results: upper-case A-Z count as lower-case; a text of fewer words than a shingle is one
shingle; a text without words, or null, has fingerprint zero, which is linked like any other; other
columns are kept.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from dualsite.llm.common import connected, stored, table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RADIUS = 3
SHINGLE_WORDS = 3
#: Words hashed, and fingerprints expanded, at a time.
WORD_BATCH, FINGERPRINT_BATCH = 100_000, 8192
#: Bits that number a flip, and most variants in a bucket.
FLIP_BITS, BUCKET_VARIANTS = 11, 4_000_000
ONE = np.uint64(1)
SINGLES = ONE << np.arange(64, dtype=np.uint64)
#: No flip, single flips, then pairs within the lower and within the upper half.
FLIPS = np.array([0, *SINGLES, *(SINGLES[i] | SINGLES[j] for half in (0, 32)
                                 for i in range(half, half + 32) for j in range(half, i))], np.uint64)
#: An invertible mix of 64 bits, so that near-equal variants go to different buckets.
MIX, SHIFT = 0x9E3779B97F4A7C15, np.uint64(32)
UNMIX = np.uint64(pow(MIX, -1, 2 ** 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(MIX)
    x ^= x >> SHIFT
    x *= np.uint64(MIX)
    return x


def _unmixed(x: np.ndarray) -> np.ndarray:
    x = x * UNMIX
    x ^= x >> SHIFT
    x *= UNMIX
    return x


def _bit_sums(words: list[bytes], shingle: int) -> tuple[np.ndarray, int]:
    """How many shingle hashes have each bit set, and the number of shingles."""
    from xxhash import xxh64_intdigest

    sums, n = np.zeros(64, np.int64), 0
    starts = max(1, len(words) - shingle + 1) if words else 0
    for at in range(0, starts, WORD_BATCH):
        part = words[at:at + WORD_BATCH + shingle - 1]
        shingles = (map(b" ".join, zip(*(part[i:] for i in range(shingle))))
                    if len(part) >= shingle else [b" ".join(part)])
        hashes = np.array([xxh64_intdigest(s, 42) for s in shingles], np.uint64)
        sums += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            0, dtype=np.int64)
        n += len(hashes)
    return sums, n


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text's word shingles as a 64-bit integer."""
    @F.arrow_udf(LongType())
    def simhash(texts: pa.Array) -> pa.Array:
        bits = np.zeros((len(texts), 64), np.uint8)
        for row, text in enumerate(texts):
            sums, n = _bit_sums((text.as_py() or "").encode().lower().split(), shingle)
            bits[row] = 2 * sums > n
        return pa.array(np.packbits(bits, axis=1, bitorder="little").view(np.int64).reshape(-1))

    return simhash(text)


def _variants(batches: Iterator[pa.RecordBatch], bucket_bits: int) -> Iterator[pa.RecordBatch]:
    """Variants of fingerprints by bucket: the variant's low bits and the flip that made it."""
    def packed(prints: np.ndarray) -> pa.RecordBatch:
        even = np.bitwise_count(prints) % 2 == 0
        flips = np.arange(len(FLIPS), dtype=np.uint64)
        points = np.concatenate([(prints[even][:, None] ^ FLIPS).ravel(),
                                 (prints[~even][:, None] ^ SINGLES).ravel()])
        made_by = np.concatenate([np.tile(flips, even.sum()), np.tile(flips[1:65], (~even).sum())])
        points = _mixed(points)
        bucket = (points >> np.uint64(64 - bucket_bits)).astype(np.uint32 if bucket_bits > 16 else np.uint16)
        order = np.argsort(bucket, kind="stable")
        items = ((points << np.uint64(FLIP_BITS)) | made_by)[order]
        sizes = np.bincount(bucket)
        own = np.flatnonzero(sizes)
        ends = np.concatenate([[0], np.cumsum(sizes[own])]).astype(np.int32) * 8
        blobs = pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer(ends), pa.py_buffer(items)])
        return pa.RecordBatch.from_arrays([pa.array(own.astype(np.int32)), blobs], ["bucket", "variants"])

    waiting, n = [], 0
    for batch in batches:
        waiting.append(np.asarray(batch.column(0)).view(np.uint64))
        n += len(waiting[-1])
        if n >= FINGERPRINT_BATCH:
            prints = np.concatenate(waiting)
            for at in range(0, n, FINGERPRINT_BATCH):
                yield packed(prints[at:at + FINGERPRINT_BATCH])
            waiting, n = [], 0
    if n:
        yield packed(np.concatenate(waiting))


def _links(bucket: int, blobs: pa.ChunkedArray, bucket_bits: int) -> pa.Table:
    """(a, b) for fingerprints within the radius that meet at the bucket's variants."""
    items = np.concatenate([np.frombuffer(blob.as_buffer(), np.uint64) for blob in blobs])
    items.sort()
    low = items >> np.uint64(FLIP_BITS)
    new = np.concatenate([[True], low[1:] != low[:-1]])
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(items)))
    met = np.repeat(sizes > 1, sizes)
    items, low = items[met], low[met]
    sizes = sizes[sizes > 1]
    if not len(sizes):
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    starts = np.cumsum(sizes) - sizes
    flip = items & np.uint64(2 ** FLIP_BITS - 1)
    high = np.uint64(bucket >> (bucket_bits - FLIP_BITS)) << np.uint64(64 - FLIP_BITS)
    prints = _unmixed(low | high) ^ FLIPS[flip]
    none = np.uint64(2 ** 64 - 1)
    near = flip <= 64
    hubs = np.repeat(np.minimum.reduceat(np.where(near, prints, none), starts), sizes)
    has_hub = np.repeat(np.logical_or.reduceat(near, starts), sizes)
    linked = has_hub & (hubs != prints) & (np.bitwise_count(hubs ^ prints) <= RADIUS)
    pairs = np.unique(np.stack([hubs[linked], prints[linked]], axis=1), axis=0).view(np.int64)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def near_pairs(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints within the radius; ``prints`` has each once."""
    variants = prints.count() * (len(FLIPS) + 64) // 2
    bits = max(FLIP_BITS, (variants // BUCKET_VARIANTS).bit_length())
    emitted = prints.select("fingerprint").mapInArrow(
        lambda batches: _variants(batches, bits), "bucket int, variants binary")

    def links(key, group):
        return _links(key[0].as_py(), group.column("variants"), bits)

    return emitted.groupBy("bucket").applyInArrow(links, "a long, b long").distinct()


def _grouped(docs: DataFrame, shingle: int, *own: Column) -> DataFrame:
    """(fingerprint, doc_id, ``own`` columns, root, component_id) of every row.

    Fingerprints of one component share their root, also where ids are missing or repeated.
    """
    marked = stored(docs.select("doc_id", *own, fingerprint(F.col("text"), shingle).alias("fingerprint")), "simhash")
    prints = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = connected(stored(near_pairs(prints), "near-pairs"), "a", "b")
    linked = prints.join(roots, F.col("fingerprint") == F.col("node"))
    firsts = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = linked.join(firsts, "root").select("node", "root", "component_id")
    component_of = (prints.join(components, F.col("fingerprint") == F.col("node"), "left")
                    .select("fingerprint", F.coalesce("root", "fingerprint").alias("root"),
                            F.coalesce("component_id", "first_id").alias("component_id")))
    return marked.join(stored(component_of, "components"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row; the component is its smallest doc_id."""
    return _grouped(docs, shingle).select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, that of the smallest doc_id.

    Documents without an id stand last. Texts that share an id, or have none, are told apart by a hash;
    of several rows with the kept id and text, one stays.
    """
    text_hash = F.xxhash64("text")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash"))
    chosen = (_grouped(docs, SHINGLE_WORDS, text_hash.alias("text_hash")).groupBy("root").agg(first.alias("first"))
              .select(F.col("first.doc_id").alias("_kept_id"), F.col("first.text_hash").alias("_kept_hash")))
    return (docs.withColumn("_hash", text_hash)
            .join(chosen, F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.col("_hash") == F.col("_kept_hash")),
                  "left_semi")
            .dropDuplicates(["doc_id", "_hash"]).drop("_hash"))


def component_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint in hexadecimal and component of every document."""
    found = near_duplicates(table(spark, tables_dir, "documents").select("doc_id", "text"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
