"""Remove byte passages that occur earlier in the corpus, by prefix-free parsing.

A byte goes if some string of 100 bytes that covers it also starts earlier. Strings are not compared
one by one. Every string has a trigger, the place with the least rolling hash among 60 places in its
middle. Strings next to each other mostly share their trigger; together they form a phrase. As the
hash sees only the string itself, equal strings have the same trigger wherever they stand, and equal
passages are parsed into equal phrases.

Equal phrases make the dictionary: all strings of a phrase but its first occurrence are repeats. Only
where different phrases agree around their triggers can they share strings in part, at the ends of
repeated passages. There the dictionary's phrases are opened and their strings ordered with their
places. Phrases and strings are ordered by hashes of 128 and 96 bits rather than by alphabet, since only equality
over 100 bytes counts; so all orders are plain Spark groupings, and no task holds a suffix array.

Defined results: a null text is empty; texts shorter than a string lose nothing; places are ordered by
doc_id, null first and by a hash of the text, then position; ids must be unique where given, but whole
repeated rows may occur, which are judged as one document; other columns are kept.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dualsite.llm.common import stored, table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LENGTH = 100
#: Bytes before the trigger places of a string, the places, and the bytes that a rolling hash sees.
LEAD, PLACES, GRAM = 20, 60, 8
#: Bytes from LEAD before a trigger that all its strings hold.
CONTEXT = LENGTH - PLACES + 1
#: Strings parsed at a time, so few that their hashes stay in a core's cache; a phrase across the end of
#: a slice is cut in two.
SLICE = 100_000
ODD_A, ODD_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
STRING = "id long, start int, plain long, placed int"
PHRASE = "id long, start int, strings int, around long, phrase long"


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * ODD_A
    x ^= x >> np.uint64(29)
    x *= ODD_B
    x ^= x >> np.uint64(32)
    return x


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the 8 bytes from each place."""
    data = np.ascontiguousarray(data)
    return _mix(np.ndarray(len(data) - GRAM + 1, np.uint64, data, strides=(1,)))


class Hashes:
    """Hashes of all parts of a run of bytes, from sums over its 8-byte grams."""

    def __init__(self, grams: np.ndarray):
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(grams)])
        turned = grams ^ ODD_A
        self.turned = np.concatenate([[np.uint64(0)], np.cumsum(turned)])
        turned *= np.arange(len(grams), dtype=np.uint64)
        self.weighted = np.concatenate([[np.uint64(0)], np.cumsum(turned)])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Two hashes of each part: the sum of its grams, and the sum weighted by their places."""
        end = start + length - GRAM + 1
        plain = self.sums[end] - self.sums[start]
        placed = self.weighted[end] - self.weighted[start] - start.astype(np.uint64) * (
            self.turned[end] - self.turned[start])
        return _mix(plain), _mix(placed)


def _around(grams: np.ndarray, trigger: np.ndarray) -> np.ndarray:
    """A hash of the bytes that all strings of a trigger hold."""
    found = np.zeros(len(trigger), np.uint64)
    for place in (*range(0, CONTEXT - GRAM, GRAM), CONTEXT - GRAM):
        found = _mix(found ^ grams[trigger - LEAD + place])
    return found


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """The phrases of each slice: its grams, then each phrase's id, start in the document, start in the
    slice, number of strings and hash around the trigger."""
    for batch in batches:
        ids = np.asarray(batch.column(0))
        texts = batch.column(1).cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        if offsets[-1] - offsets[0] < LENGTH:
            continue
        data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        for at in range(0, len(data) - LENGTH + 1, SLICE):
            part = data[at:at + SLICE + LENGTH - 1]
            n = len(part) - LENGTH + 1
            # The documents' strings in the slice.
            first, last = np.clip(offsets[:-1] - at, 0, n), np.clip(offsets[1:] - LENGTH + 1 - at, 0, n)
            row = np.flatnonzero(first < last)
            if not len(row):
                continue
            first, last = first[row], last[row]
            grams = _grams(part)
            # The place is in the low bits, so the first of equal hashes leads.
            least = (grams >> np.uint64(21) << np.uint64(21)) | np.arange(len(grams), dtype=np.uint64)
            for width in (1, 2, 4, 8, 16):
                least = np.minimum(least[:-width], least[width:])
            least = np.minimum(least[LEAD:LEAD + n], least[LEAD + PLACES - 32:LEAD + PLACES - 32 + n])
            new = np.flatnonzero(least[1:] != least[:-1]) + 1
            start = np.union1d(first, new)
            own = np.searchsorted(first, start, "right") - 1
            inside = (own >= 0) & (start < last[own])
            start, own = start[inside], own[inside]
            # A document's last strings end its last phrase.
            strings = np.minimum(np.append(start[1:], n), last[own]) - start
            trigger = (least[start] & np.uint64(2 ** 21 - 1)).astype(np.int64)
            yield grams, ids[row[own]], start + at - offsets[row[own]], start, strings, _around(grams, trigger)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Only the hashes around the triggers, which tell what phrases can meet."""
    for *_, around in _parsed(batches):
        yield pa.RecordBatch.from_arrays([pa.array(around.view(np.int64))], ["around"])


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for grams, ids, place, start, strings, around in _parsed(batches):
        plain, placed = Hashes(grams).of(start, strings + LENGTH - 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array(place.astype(np.int32)), pa.array(strings.astype(np.int32)),
             pa.array(around.view(np.int64)), pa.array((plain ^ (placed * ODD_A)).view(np.int64))],
            ["id", "start", "strings", "around", "phrase"])


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strings of chosen phrases: their places and two hashes."""
    for batch in batches:
        for own_id, text, phrases in zip(*(batch.column(i) for i in range(3))):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            first = np.asarray(phrases.values.field("start"), np.int64)
            n = np.asarray(phrases.values.field("strings"), np.int64)
            start = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
            for at in range(0, len(data), SLICE):
                own = start[(start >= at) & (start < at + SLICE)]
                if len(own):
                    plain, placed = Hashes(_grams(data[at:at + SLICE + LENGTH - 1])).of(own - at, LENGTH)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(own), own_id.as_py())), pa.array(own.astype(np.int32)),
                         pa.array(plain.view(np.int64)), pa.array(placed.astype(np.uint32).view(np.int32))],
                        ["id", "start", "plain", "placed"])


def _meeting(rows: DataFrame, key: list[str], label: str, done: tuple[DataFrame, ...] = (),
             keys: DataFrame | None = None) -> DataFrame:
    """Rows whose key occurs more than once. ``keys`` has the keys of all rows, where these alone cost less."""
    twice = (rows if keys is None else keys).groupBy(*key).agg(F.count("*").alias("n")).where("n > 1").select(*key)
    # A stored side frees its shuffle files first, and lets Spark split a frequent key in the join.
    twice = stored(twice, f"{label}-keys")
    return stored(rows.join(twice.hint("shuffle_hash"), key), label, done=[twice, *done])


def _repeats(rows: DataFrame, key: list[str], first: DataFrame) -> DataFrame:
    """Rows that are not the ``first`` of their key; the stored ``rows`` are used up."""
    first = stored(first, "firsts")
    return stored(rows.join(first, key).where(
        (F.col("id") != F.col("first.id")) | (F.col("start") != F.col("first.start")))
        .select("id", "start", *(["strings"] if "strings" in rows.columns else [])), "repeats",
        done=[first, rows])


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(id, spans) of documents with repeated bytes, spans as an array of (start, end) that may
    overlap. ``texts`` has id long and text string, both without nulls."""
    phrases = _meeting(texts.mapInArrow(_phrases, PHRASE), ["around"], "phrases",
                       keys=texts.mapInArrow(_contexts, "around long"))
    key = ["around", "phrase"]
    dictionary = stored(phrases.groupBy(*key).agg(
        F.min(F.struct("id", "start", "strings")).alias("first"), F.count("*").alias("n")), "dictionary")
    whole = _repeats(phrases, key, dictionary.where("n > 1").select(*key, "first"))

    # Stored as well, since one frequent trigger can stand in very many different phrases.
    differing = stored(dictionary.groupBy("around").agg(F.count("*").alias("n")).where("n > 1").select("around"),
                       "differing")
    opened = stored(dictionary.join(differing, "around").select("first.*"), "opened", done=[dictionary, differing])
    by_text = opened.groupBy(F.col("id").alias("own_id")).agg(
        F.collect_set(F.struct("start", "strings")).alias("phrases"))
    strings = stored(texts.join(by_text.hint("shuffle_hash"), F.col("id") == F.col("own_id"))
                     .select("id", F.col("text").cast("binary"), "phrases").mapInArrow(_strings, STRING),
                     "strings", done=[opened])
    key = ["plain", "placed"]
    strings = _meeting(strings, key, "equal-strings", done=(strings,))
    single = _repeats(strings, key, strings.groupBy(*key).agg(F.min(F.struct("id", "start")).alias("first")))

    spans = whole.select("id", "start", (F.col("start") + F.col("strings") + LENGTH - 1).alias("end")).union(
        single.select("id", "start", (F.col("start") + LENGTH).alias("end")))
    return stored(spans.groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "spans",
                  done=[whole, single])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds what is left of each text, the bytes removed and the number of removed runs."""
    for batch in batches:
        kept, counts = [], []
        for text, spans in zip(batch.column("_text"), batch.column("_spans")):
            data = text.as_buffer() if text.is_valid else b""
            if not spans.is_valid:
                kept.append(data)
                counts.append((0, 0))
                continue
            data = np.frombuffer(data, np.uint8)
            depth = np.zeros(len(data) + 1, np.int64)
            np.add.at(depth, np.asarray(spans.values.field("start")), 1)
            np.add.at(depth, np.asarray(spans.values.field("end")), -1)
            gone = np.cumsum(depth[:-1]) > 0
            kept.append(data[~gone].tobytes())
            counts.append((int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum())))
        own = batch.drop_columns(["_text", "_spans"])
        removed, runs = zip(*counts) if counts else ((), ())
        yield pa.RecordBatch.from_arrays(
            [*own.columns, pa.array([bytes(k) for k in kept], pa.binary()), pa.array(removed, pa.int64()),
             pa.array(runs, pa.int64())], [*own.schema.names, "kept_bytes", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, and with ``kept_bytes``, ``n_removed`` (bytes) and ``n_spans``.

    What is left is binary, as a cut may part a character's bytes.
    """
    # Without an id, a hash of the text tells documents apart, in a range before all ids.
    own_id = F.coalesce(F.col("doc_id").cast("long"),
                        F.xxhash64("text").bitwiseAND(F.lit(2 ** 62 - 1)) + F.lit(-2 ** 63))
    texts = docs.where("text is not null").select(own_id.alias("id"), "text")
    spans = repeated_spans(texts).toDF("_id", "_spans")
    results = ["kept_bytes", "n_removed", "n_spans"]
    joined = (docs.withColumns({"_text": F.col("text").cast("binary"), "_own_id": own_id}).drop("text", *results)
              .join(spans.hint("shuffle_hash"), F.col("_own_id") == F.col("_id"), "left").drop("_id", "_own_id"))
    own = joined.drop("_text", "_spans")
    schema = own.schema
    for name, kind in zip(results, ("binary", "long", "long")):
        schema = schema.add(name, kind)
    return joined.mapInArrow(_cut, schema)


def repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its bytes, the bytes and runs removed, and the SHA-256 of the rest."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    rest = F.length("kept_bytes").cast("long")
    return remove_repeats(docs).select("doc_id", (rest + F.col("n_removed")).alias("n_bytes"), "n_removed",
                                       "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
