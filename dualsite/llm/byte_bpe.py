"""Byte-level BPE: encode texts to token ids and decode ids back to the exact bytes.

Texts go through the ``tokenizers`` library in Arrow batches. Its vocabulary is made from a rank
file (one ``base64-token rank`` pair a line), in which every byte is written as one printable
character. Decoding goes the other way, from ids through that byte table to bytes, so a character
that was split over several tokens comes back whole.

Defined results: a null or empty text has no tokens; special-token strings in a text are ordinary
text; other columns are kept, and a column that has the name of a result is replaced.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import sys
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dualsite.llm.common import once_per_worker, table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Bytes that byte-level vocabularies write as the character of the same number.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
#: A space between two other characters starts a token, whatever stands further away.
BREAK = re.compile(r"(?<=\S)(?= \S)")
WIDE_SPACE = re.compile(r"\s | \s")
#: Parts of texts whose ids a worker remembers, and their greatest length in characters.
REMEMBERED, REMEMBERED_LENGTH = 1_000_000, 64
#: New parts that are encoded as one string.
JOINED = 500
SLICE_BYTES = 4_000_000


def byte_characters() -> list[str]:
    """The character that stands for each byte; the others follow from U+0100 on."""
    own = set(PRINTABLE)
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


class Codec:
    """Token ids of texts and bytes of token ids for one rank file."""

    def __init__(self, rank_file: bytes):
        from tokenizers import Tokenizer, models, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in (line.split() for line in rank_file.splitlines() if line)}
        letters = byte_characters()
        written = {token: "".join(letters[b] for b in token) for token in ranks}
        merges = []
        for token in sorted(ranks, key=ranks.get):
            halves = ((token[:i], token[i:]) for i in range(1, len(token)))
            known = [(a, b) for a, b in halves if a in ranks and b in ranks]
            known.sort(key=lambda pair: (ranks[pair[0]], ranks[pair[1]]))
            merges += [(written[a], written[b]) for a, b in known]
        self.tokenizer = Tokenizer(models.BPE(
            vocab={written[token]: rank for token, rank in ranks.items()}, merges=merges,
            ignore_merges=True))
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.seen: dict[str, bytes] = {}

        table_size = max(ranks.values(), default=-1) + 1
        self.lengths = np.zeros(table_size, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as packed 32-bit integers."""
        parts = [BREAK.split(t) if WIDE_SPACE.search(t) else spaced(t) for t in texts]
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        new = set(chain.from_iterable(parts)).difference(self.seen)
        self.seen.update(self._encode_parts(new))
        out = [b"".join(map(self.seen.__getitem__, text)) for text in parts]
        for part in new:
            if len(part) > REMEMBERED_LENGTH:
                del self.seen[part]
        return out

    def _encode_parts(self, parts: set[str]) -> Iterator[tuple[str, bytes]]:
        """Parts with their ids. Those that a token can't reach across go through in long strings."""
        spaced_parts = [p for p in parts if p[:1] == " " and not p[-1].isspace()]
        groups = [spaced_parts[i:i + JOINED] for i in range(0, len(spaced_parts), JOINED)]
        groups += [[p] for p in parts.difference(spaced_parts)]
        coded = self.tokenizer.encode_batch_fast(["".join(g) for g in groups],
                                                 add_special_tokens=False)
        for group, encoding in zip(groups, coded):
            ids = np.array(encoding.ids, np.int32)
            token_ends = np.cumsum(self.lengths[ids])
            part_ends = np.cumsum([len(p.encode()) for p in group])
            cuts = [0, *(4 * np.searchsorted(token_ends, part_ends, side="right")).tolist()]
            packed = ids.tobytes()
            yield from zip(group, (packed[a:b] for a, b in pairwise(cuts)))

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """Bytes of a run of ids."""
        n = self.lengths[ids]
        ends = np.cumsum(n)
        at = np.repeat(self.starts[ids] - (ends - n), n)
        at += np.arange(len(at))
        return self.bytes[at]


def spaced(text: str) -> list[str]:
    """``text`` cut before each space; only for texts without two white spaces in a row."""
    first, *rest = text.split(" ")
    return [first, *[" " + part for part in rest]]


def _codec(rank_file: bytes) -> Codec:
    return once_per_worker(f"bpe-{hashlib.sha256(rank_file).hexdigest()}", lambda: Codec(rank_file))


def _row_ranges(sizes: np.ndarray, limit: int):
    """Consecutive row ranges of about ``limit`` each; a larger row stands alone."""
    start = 0
    ends = np.cumsum(sizes)
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, stop
        start = stop


class ByteBpe:
    """Column functions for one vocabulary.

    ``rank_path`` names a rank file that the driver can read; it goes to the executors as a
    broadcast of under a megabyte.
    """

    def __init__(self, spark: SparkSession, rank_path: str):
        with open(rank_path, "rb") as file:
            self.ranks = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Token ids of a text, ``array<int>``; empty for a null text."""
        ranks = self.ranks

        @F.arrow_udf("array<int>")
        def token_ids(texts: pa.Array) -> pa.Array:
            codec = _codec(ranks.value)
            sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64)
            packed, lengths = [], [0]
            for start, stop in _row_ranges(sizes, SLICE_BYTES):
                rows = [t or "" for t in texts.slice(start, stop - start).to_pylist()]
                ids = codec.encode(rows)
                packed.append(b"".join(ids))
                lengths += [len(x) // 4 for x in ids]
            values = pa.array(np.frombuffer(b"".join(packed), np.int32))
            return pa.ListArray.from_arrays(pa.array(np.cumsum(lengths), pa.int32()), values)

        return token_ids(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that token ids stand for, ``binary``; null ids give null."""
        ranks = self.ranks

        @F.arrow_udf("binary")
        def token_bytes(rows: pa.Array) -> pa.Array:
            codec = _codec(ranks.value)
            values = np.asarray(rows.flatten(), np.int64)
            sizes = np.asarray(pc.fill_null(pc.list_value_length(rows), 0), np.int64)
            steps = range(0, len(values), SLICE_BYTES // 16)
            data = b"".join(codec.decode(values[i:i + steps.step]).tobytes() for i in steps)
            size_before = np.concatenate([[0], np.cumsum(codec.lengths[values])])
            ends = size_before[np.concatenate([[0], np.cumsum(sizes)])]
            whole = pa.Array.from_buffers(pa.large_binary(), len(rows),
                                          [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(data)])
            return pc.if_else(rows.is_valid(), whole, None).cast(pa.binary())

        return token_bytes(ids)

    def offsets(self, text: Column, ids: Column) -> Column:
        """The character of ``text`` in which each token starts, ``array<int>``, from 0.

        Tokens that share a split character have the same offset.
        """
        ranks = self.ranks

        @F.arrow_udf("array<int>")
        def starts(texts: pa.Array, rows: pa.Array) -> pa.Array:
            codec = _codec(ranks.value)
            out = []
            for text, own in zip(texts, rows):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                character = np.cumsum((data & 0xC0) != 0x80) - 1
                n = codec.lengths[np.asarray(own.values, np.int64)] if own.is_valid else []
                out.append(character[np.cumsum(n, dtype=np.int64) - n] if len(n) else [])
            return pa.array(out, pa.list_(pa.int32()))

        return starts(text, ids)


def encode_documents(docs: DataFrame, rank_path: str) -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded``, the bytes that the ids give back."""
    bpe = ByteBpe(docs.sparkSession, rank_path)
    coded = docs.withColumn("token_ids", bpe.encode(F.col("text")))
    return coded.withColumn("decoded", bpe.decode(F.col("token_ids")))


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document, the number and SHA-256 of its token ids and the SHA-256 of the decoded bytes.

    ``tokenizer_dir`` holds the rank file; it defaults to the environment's TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = encode_documents(docs, os.path.join(folder, RANK_FILE))
    listed = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
