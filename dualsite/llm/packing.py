"""Pack tokenised documents into sequences of fixed length with no padding, cutting few of them.

Documents are encoded word by word: the tokenizer drops white space, so a worker encodes each distinct word
once and remembers its ids. Whole windows of a document fill a sequence alone; its remainder, shorter
than a window, is packed with others by minimum bin slack. The largest remainder opens a window; subset sums
over the lengths that are left, a bitset with one bit for each total, show how close the rest can come to
the window's end; going back through the sums gives how many of each length to take. Windows that
can't be filled, few unless most lengths are alike, are joined and cut anew: into full windows, and
the last one into sequences whose lengths are powers of two, which need no padding either.

A task packs the documents it reads, a bounded number of tokens at a time, so nothing is shuffled.

Defined results: a null or empty text is only the end-of-document token; special-token strings in a text are
ordinary text; repeated rows and rows without an id are documents of their own.
"""

from __future__ import annotations

import hashlib
import os
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dualsite.llm.common import once_per_worker, table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOKENIZER_FILE = "word_bpe_49k.json"
WINDOW = 4096
END_ID = 2
#: Tokens packed together.
BATCH_TOKENS = 8_000_000
#: Words that a worker remembers, and new ones that are encoded as one string.
REMEMBERED, JOINED = 1_000_000, 500
#: A character that is a token of its own; it stands between words that are encoded together.
BETWEEN = b"\x01"
#: The same as byte-level vocabularies write it.
BETWEEN_WRITTEN = chr(0x101).encode()
#: A letter a-z and the marks after it never share a token. Apostrophes can start one with letters.
ENDED = re.compile(rb"(.*[a-z])([!-&(-/:-@\[-`{-~]+)", re.S)
PIECE = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


class WordEncoder:
    """Ids of texts, for a tokenizer in which no token reaches across white space."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        # Words of a-z need no normalising and no splitting, which take most of the time.
        self.of_letters = Tokenizer.from_str(tokenizer_file)
        self.of_letters.normalizer = None
        self.of_letters.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        (self.between,) = self.tokenizer.encode(BETWEEN.decode(), add_special_tokens=False).ids
        self.seen: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers."""
        # The tokenizer lower-cases as well; doing so for A-Z leaves fewer distinct words.
        words = [text.encode().lower().replace(b"\n", b" ").split(b" ") for text in texts]
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        new = set().union(*words).difference(self.seen)
        ended = {word: parts.groups() for word in new if (parts := ENDED.fullmatch(word))}
        self._learn(new.difference(ended).union(*ended.values()).difference(self.seen))
        self.seen.update((word, self.seen[start] + self.seen[end]) for word, (start, end) in ended.items())
        return [b"".join(map(self.seen.__getitem__, text)) for text in words]

    def _learn(self, new: set[bytes]) -> None:
        self.seen.update(dict.fromkeys(new, b""))
        letters = [w for w in new if w.isalpha()]
        others = [w for w in new if not w.isalpha() and BETWEEN not in w and w.strip()]
        single = [w for w in new if BETWEEN in w]
        for tokenizer, words, between, size in ((self.of_letters, letters, BETWEEN_WRITTEN, JOINED),
                                                (self.tokenizer, others, BETWEEN, JOINED), (self.tokenizer, single, b"", 1)):
            groups = [words[i:i + size] for i in range(0, len(words), size)]
            coded = tokenizer.encode_batch_fast([(b" " + between + b" ").join(g).decode() for g in groups],
                                                add_special_tokens=False)
            for group, encoding in zip(groups, coded):
                ids = np.array(encoding.ids, "<u4")
                cuts = (4 * np.flatnonzero(ids == self.between)).tolist() if size > 1 else []
                packed, start = ids.tobytes(), 0
                for word, cut in zip(group, [*cuts, len(packed)]):
                    self.seen[word] = packed[start:cut]
                    start = cut + 4


def fullest(counts: list[int], window: int = WINDOW) -> dict[int, int]:
    """How many pieces of each length to take so that they, the longest among them, fill the window best.

    ``counts`` has the number of pieces of each length up to the window's.
    """
    longest = max(length for length, n in enumerate(counts) if n)
    sums, mask = 1 << longest, (1 << window + 1) - 1
    steps = []
    for length in range(longest, 0, -1):
        left = min(counts[length] - (length == longest), (window - longest) // length)
        taken = 1
        while left > 0 and not sums >> window:
            taken = min(taken, left)
            steps.append((sums, length, taken))
            sums |= (sums << length * taken) & mask
            left -= taken
            taken *= 2
        if sums >> window:
            break
    total, chosen = sums.bit_length() - 1, {longest: 1}
    for before, length, taken in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + taken
            total -= length * taken
    return chosen


def windows(lengths: list[int], window: int = WINDOW) -> Iterator[tuple[list[int], bool]]:
    """Pieces, by their place in ``lengths``, of each window, and whether they fill it."""
    waiting: list[list[int]] = [[] for _ in range(window + 1)]
    for piece, length in enumerate(lengths):
        waiting[length].append(piece)
    counts = [len(pieces) for pieces in waiting]
    counts[0] = 0
    while any(counts):
        chosen = fullest(counts, window)
        full = sum(length * n for length, n in chosen.items()) == window
        for _ in range(min(counts[length] // n for length, n in chosen.items())):
            yield [waiting[length].pop() for length, n in chosen.items() for _ in range(n)], full
            for length, n in chosen.items():
                counts[length] -= n


def _sequences(sizes: list[int], window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length) that hold all tokens of documents of these sizes."""
    for doc, size in enumerate(sizes):
        for start in range(0, size - window + 1, window):
            yield [(doc, start, window)]
    rest = [(doc, size - size % window, size % window) for doc, size in enumerate(sizes) if size % window]
    loose = []
    for pieces, full in windows([length for *_, length in rest], window):
        if full:
            yield [rest[piece] for piece in pieces]
        else:
            loose += [rest[piece] for piece in pieces]
    left, sequence, room = sum(length for *_, length in loose), [], 0
    for doc, start, length in loose:
        while length:
            if not room:
                room = min(window, 1 << left.bit_length() - 1)
            taken = min(room, length)
            sequence.append((doc, start, taken))
            start, length, room, left = start + taken, length - taken, room - taken, left - taken
            if not room:
                yield sequence
                sequence = []


def _packed(ids: list[int | None], tokens: list[bytes], first: int, window: int) -> tuple[pa.RecordBatch, int]:
    """The pieces of all sequences over these documents, and the number of the next sequence."""
    sizes = [len(t) // 4 for t in tokens]
    rows, data = [], []
    for first, sequence in enumerate(_sequences(sizes, window), first):
        offset = 0
        for doc, start, length in sequence:
            rows.append((ids[doc], start, length, sizes[doc], first, offset))
            data.append(tokens[doc][4 * start:4 * (start + length)])
            offset += length
    doc_id, start, length, doc_tokens, sequence_id, offset = (pa.array(c, pa.int64()) for c in zip(*rows))
    return pa.RecordBatch.from_arrays(
        [doc_id, start, length, pa.array(data, pa.binary()), doc_tokens, sequence_id, offset],
        ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]), first + 1


def pack(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """The documents' tokens as pieces of sequences, in the columns of PIECE.

    ``docs`` has doc_id and text; ``ids`` holds a piece's ids as little-endian 32-bit integers.
    ``tokenizer_path`` names a file that the driver can read; it is broadcast, a few megabytes.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hashlib.sha256(tokenizer.value.encode()).hexdigest()
        encoder = once_per_worker(f"words-{key}", lambda: WordEncoder(tokenizer.value))
        sequence_id = TaskContext.get().partitionId() << 40
        ids, tokens, n = [], [], 0
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch.slice(at, 100)
                coded = [t + end for t in encoder.encode([t or "" for t in part.column("text").to_pylist()])]
                ids += part.column("doc_id").to_pylist()
                tokens += coded
                n += sum(map(len, coded)) // 4
                if n >= BATCH_TOKENS:
                    pieces, sequence_id = _packed(ids, tokens, sequence_id, window)
                    yield pieces
                    ids, tokens, n = [], [], 0
        if ids:
            yield _packed(ids, tokens, sequence_id, window)[0]

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(packed, PIECE)


def token_sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, ids, doc_ids): each sequence's ids as one binary, and the documents in it."""
    in_place = F.sort_array(F.collect_list(F.struct("offset", "ids", "doc_id")))
    return pieces.groupBy("sequence_id").agg(in_place.alias("_pieces")).select(
        "sequence_id", F.aggregate("_pieces", F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"])).alias("ids"),
        F.transform("_pieces", lambda piece: piece["doc_id"]).alias("doc_ids"))


def packing_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of every document, with a checksum of its ids.

    ``tokenizer_dir`` holds the tokenizer file; it defaults to the environment's TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack(table(spark, tables_dir, "documents"), os.path.join(folder, TOKENIZER_FILE))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
