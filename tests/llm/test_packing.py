"""Packing: same ids as the tokenizer gives, every token in one place, and no padding."""

import os
import random

import numpy as np
import pytest

from dualsite.llm import packing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), packing.TOKENIZER_FILE)


def tokenizer():
    from tokenizers import Tokenizer

    if not os.path.exists(TOKENIZER):
        pytest.skip("TOKENIZER_DIR has no tokenizer")
    made = Tokenizer.from_file(TOKENIZER)
    made.encode_special_tokens = True
    return made


def plain_ids(made, text):
    return [*made.encode(text or "", add_special_tokens=False).ids, packing.END_ID]


def test_word_by_word_gives_the_tokenizers_ids():
    made = tokenizer()
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    rng = random.Random(3)
    parts = [*"aZ é É ß İ Σ ΑΣ 日本 ١ ½ ' 're don't 's . ... !? \x00 \x01 \x1c \x85     　 ́ \U0001f600".split(" "),
             " ", "  ", "\n", "\t", "\r\n", "<|endoftext|>", "</w>"]
    texts = ["", " ", "\n", "́", " ́a"] + ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(5000)]
    for start in (0, 0, 2500):  # again with remembered words
        got = encoder.encode(texts[start:])
        assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [
            made.encode(t, add_special_tokens=False).ids for t in texts[start:]]


def test_fullest_window_equals_trying_all_subsets():
    rng = random.Random(4)
    for _ in range(300):
        window = rng.randint(5, 40)
        lengths = [rng.randint(1, window - 1) for _ in range(rng.randint(1, 9))]
        counts = [lengths.count(n) for n in range(window + 1)]
        chosen = packing.fullest(counts, window)
        assert chosen[max(lengths)] >= 1 and all(counts[n] >= k for n, k in chosen.items())
        others = sorted(lengths)
        sums = {others.pop()}
        for n in others:
            sums |= {s + n for s in sums if s + n <= window}
        assert sum(n * k for n, k in chosen.items()) == max(sums)


@pytest.mark.parametrize("sizes", [[], [1], [64], [63, 1], [40] * 50, [5, 700, 64, 128, 3, 3, 61], list(range(1, 200))])
def test_sequences_hold_every_token_once_without_padding(sizes):
    places = []
    for sequence in packing._sequences(sizes, 64):
        length = sum(n for *_, n in sequence)
        assert length <= 64 and length & (length - 1) == 0
        places += [(doc, at) for doc, start, n in sequence for at in range(start, start + n)]
    assert sorted(places) == [(doc, at) for doc, size in enumerate(sizes) for at in range(size)]


def test_documents_are_rebuilt_from_their_pieces(spark, documents, monkeypatch):
    made = tokenizer()
    monkeypatch.setattr(packing, "BATCH_TOKENS", 3000)
    rng = random.Random(5)
    words = ["word", "Être", "2024", "don't", "日本", "x."]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([1, 9, 90, 900]))), "s") for i in range(80)]
    rows += [(100, None, None), (101, "", "s"), (102, " \n ", "s"), (None, "no id", "s"), (103, "same", "s"), (103, "same", "s")]
    pieces = packing.pack(documents(rows), TOKENIZER, window=256)
    found = {}
    for p in pieces.collect():
        assert p.length * 4 == len(p.ids)
        found.setdefault(p.doc_id, []).append((p.start, np.frombuffer(p.ids, "<u4").tolist(), p.doc_tokens))
    for doc_id, text, _ in rows:
        want = plain_ids(made, text)
        if doc_id == 103:
            assert sorted(x for _, ids, _ in found[doc_id] for x in ids) == sorted(want * 2)
            continue
        assert [x for _, ids, _ in sorted(found[doc_id]) for x in ids] == want
        assert {n for *_, n in found[doc_id]} == {len(want)}
    sequences = packing.token_sequences(pieces).collect()
    lengths = [len(s.ids) // 4 for s in sequences]
    assert all(n <= 256 and n & (n - 1) == 0 for n in lengths)
    assert sum(lengths) == sum(len(plain_ids(made, text)) for _, text, _ in rows)
    assert packing.pack(documents([]), TOKENIZER).collect() == []
