"""Remove passages of several lines that repeat across documents, by content-defined chunks.

A line goes if it stands in a run of two lines or more that occurs earlier in the corpus, in order of
document and place. Blank lines play no part in that, so a heading that repeats alone between them stays.

A rolling hash over the hashes of two lines cuts a document into chunks of a few lines. It sees only
the lines themselves, so a passage is cut at the same lines wherever it stands. Neighbouring chunks share the
line at the cut, so every two neighbouring lines lie in one chunk. Equal chunks are found first: most
of a repeated passage goes with them, and only one of each is looked at further. What surrounds a
passage changes the chunks at its ends; there the matches are extended line by line, by looking up the pairs of
lines of the chunks that are left. Matches are found by digests, but a passage is removed only after its
bytes have been compared with those of its first occurrence.

Defined results: a null text stays null and an empty one empty; a document that is all repeats keeps
an empty text; a single line never goes; blank lines go with the passage around them; a run that overlaps its own
first occurrence is no repeat of it; documents are ordered by doc_id, null first, then by a hash of the
text; whole repeated rows are judged as one document and keep the same text; other columns are kept.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructType

from dualsite.llm.common import stored, table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: One in so many lines ends a chunk.
CUTS = 4
DIGEST_BYTES = 16
RUN = StructType().add("at", IntegerType()).add("lines", IntegerType())
CHUNK = StructType(RUN.fields).add("digest", BinaryType()).add("pairs", ArrayType(BinaryType()))
PASSAGE = StructType(RUN.fields).add("bytes", BinaryType())
CUT = StructType().add("text", StringType()).add("n_removed", LongType())


def filled_lines(text: str) -> tuple[list[str], list[int]]:
    """All lines, and the places of those that aren't blank."""
    lines = text.split("\n")
    return lines, [i for i, line in enumerate(lines) if line and not line.isspace()]


def cuts(digests: list[bytes]) -> list[int]:
    """Places of the lines at which chunks end and start, the first and the last line included."""
    hashes = np.frombuffer(b"".join(digests), np.uint64)[::DIGEST_BYTES // 8]
    rolled = hashes[1:-1] + (hashes[:-2] << np.uint64(1))
    inner = np.flatnonzero((rolled >> np.uint64(32)) % np.uint64(CUTS) == 0) + 1
    return [0, *inner.tolist(), len(digests) - 1]


def chunks(text: str) -> Iterator[dict]:
    """Chunks of two lines or more; ``at`` counts lines that aren't blank."""
    lines, filled = filled_lines(text)
    digests = [sha256(lines[i].encode()).digest()[:DIGEST_BYTES] for i in filled]
    if len(digests) < 2:
        return
    bounds = cuts(digests)
    for start, end in zip(bounds, bounds[1:]):
        own = digests[start:end + 1]
        yield {"at": start, "lines": len(own), "digest": sha256(b"".join(own)).digest()[:DIGEST_BYTES],
               "pairs": [a + b for a, b in zip(own, own[1:])]}


@F.arrow_udf(ArrayType(CHUNK))
def _chunks(texts: pa.Array) -> pa.Array:
    found = [list(chunks(text.as_py() or "")) for text in texts]
    return pa.array(found, pa.list_(pa.struct([
        ("at", pa.int32()), ("lines", pa.int32()), ("digest", pa.binary()), ("pairs", pa.list_(pa.binary()))])))


@F.arrow_udf(ArrayType(PASSAGE))
def _passages(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    """The bytes of the wanted runs of lines in each text."""
    out = []
    for text, runs in zip(texts, wanted):
        lines, filled = filled_lines(text.as_py())
        out.append([run | {"bytes": "\n".join([lines[i] for i in filled[run["at"]:run["at"] + run["lines"]]]).encode()}
                    for run in runs.as_py()])
    return pa.array(out, pa.list_(pa.struct([("at", pa.int32()), ("lines", pa.int32()), ("bytes", pa.binary())])))


@F.arrow_udf(CUT)
def _cut(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    """What is left of each text without the runs whose bytes are equal, and the number of lines that went."""
    out = []
    for text, runs in zip(texts, repeats):
        if not runs.is_valid:
            out.append(None)
            continue
        lines, filled = filled_lines(text.as_py())
        gone = set()
        for run in runs.as_py():
            places = filled[run["at"]:run["at"] + run["lines"]]
            if "\n".join([lines[i] for i in places]).encode() == run["bytes"]:
                gone.update(range(places[0], places[-1] + 1))
        kept = [line for i, line in enumerate(lines) if i not in gone]
        out.append({"text": "\n".join(kept), "n_removed": len(gone)})
    return pa.array(out, pa.struct([("text", pa.string()), ("n_removed", pa.int64())]))


def _with_first(rows: DataFrame, key: str, label: str) -> DataFrame:
    """``rows`` (doc_id, text_hash, at, lines and ``key``) with ``first``, the place where the key occurs first.

    It is null where this is the first place or overlaps it.
    """
    place = F.struct("doc_id", "text_hash", "at")
    twice = rows.groupBy(key).agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # A stored join side lets Spark split a frequent key. The hint keeps one plan at every size.
    joined = rows.join(stored(twice, label).hint("shuffle_hash"), key, "left")
    overlaps = (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
                & (F.col("at") < F.col("first.at") + 2))
    return joined.withColumn("first", F.when(~overlaps, F.col("first")))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, at, lines, first) of runs of lines that occur earlier, at ``first``."""
    found = stored(docs.where("text is not null").select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.explode(_chunks("text")).alias("chunk"))
        .select("doc_id", "text_hash", "chunk.*"), "line-chunks")
    judged = stored(_with_first(found, "digest", "repeated-chunks"), "judged-chunks", done=[found])
    pairs = judged.where("first is null").select(
        "doc_id", "text_hash", F.posexplode("pairs").alias("offset", "pair"), (F.col("at") + F.col("offset")).alias("at"),
        F.lit(2).alias("lines"))
    extended = _with_first(pairs, "pair", "repeated-pairs")
    columns = ["doc_id", "text_hash", "at", "lines", "first"]
    return judged.select(*columns).union(extended.select(*columns)).where("first is not null")


def _by_document(docs: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    """``docs`` with ``_runs``, the collected ``run`` of each of its rows in ``runs``."""
    collected = (runs.groupBy("doc_id", "text_hash").agg(F.collect_set("run").alias("_runs"))
                 .withColumnsRenamed({"doc_id": "_run_id", "text_hash": "_run_hash"}))
    same = F.col("doc_id").eqNullSafe(F.col("_run_id")) & (F.xxhash64("text") == F.col("_run_hash"))
    return docs.join(collected.hint("shuffle_hash"), same, how).drop("_run_id", "_run_hash")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without the repeated passages, and ``n_removed``, the number of lines that went."""
    repeats = stored(repeated_runs(docs), "repeated-runs")
    firsts = repeats.select("first.doc_id", "first.text_hash", F.struct("first.at", "lines").alias("run"))
    compared = (_by_document(docs.select("doc_id", "text"), firsts, "inner")
                .select(F.col("doc_id").alias("first_id"), F.xxhash64("text").alias("first_hash"),
                        F.explode(_passages("text", "_runs")).alias("passage"))
                .dropDuplicates(["first_id", "first_hash", "passage"]))
    same = (F.col("first.doc_id").eqNullSafe(F.col("first_id")) & (F.col("first.text_hash") == F.col("first_hash"))
            & (F.col("first.at") == F.col("passage.at")) & (F.col("lines") == F.col("passage.lines")))
    gone = repeats.join(stored(compared, "first-passages").hint("shuffle_hash"), same).select(
        "doc_id", "text_hash", F.struct("at", "lines", "passage.bytes").alias("run"))
    joined = _by_document(docs, gone, "left")
    repeated = F.col("_runs").isNotNull()
    out = joined.withColumn("_left", _cut(F.when(repeated, F.col("text")), F.col("_runs")))
    new = {"n_removed": F.coalesce("_left.n_removed", F.lit(0).cast("long")),
           "text": F.when(repeated, F.col("_left.text")).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length(new["text"]).cast(docs.schema["n_chars"].dataType)
    return out.withColumns(new).drop("_runs", "_left")


def clean_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages, in its own columns."""
    return remove_repeats(docs).select(*docs.columns)


def repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the lines removed and the text that is left."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_removed", "text")
