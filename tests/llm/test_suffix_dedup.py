"""Removed bytes against a plain search for earlier strings."""

import random

import pytest

from dualsite.llm import suffix_dedup


def plain(docs):
    """Bytes kept, bytes removed and runs, by document."""
    seen, out = set(), {}
    for doc_id in sorted(docs):
        data = (docs[doc_id] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[doc_id] = bytes(b for b, g in zip(data, gone) if not g), sum(gone), runs
    return out


@pytest.mark.parametrize("slice_", [suffix_dedup.SLICE, 700])
def test_against_plain_search(spark, documents, monkeypatch, slice_):
    monkeypatch.setattr(suffix_dedup, "SLICE", slice_)
    rng = random.Random(slice_)

    def prose(n):
        return "".join(rng.choice("abcdefgh é\n") for _ in range(n))

    passages = [prose(n) for n in (90, 97, 98, 99, 100, 101, 130, 181, 400, 1500)]
    texts = {i: "".join(rng.choice([*passages, prose(rng.randint(0, 300))]) for _ in range(rng.randint(0, 6)))
             for i in range(80)}
    changed = list(texts[5] + passages[9])
    for _ in range(6):
        changed[rng.randrange(len(changed))] = "X"
    texts |= {100: None, 101: "", 102: "a" * 99, 103: "a" * 350, 104: "ab" * 200, 105: "abc" * 70 + "ab" * 90,
              106: texts[5], 107: "".join(changed), 108: "x" + texts[7] * 3}
    docs = documents([(i, t, "s") for i, t in texts.items()]).repartition(3)
    rows = suffix_dedup.remove_repeats(docs).collect()
    assert {r.doc_id: (bytes(r.kept_bytes), r.n_removed, r.n_spans) for r in rows} == plain(texts)
    assert all(r.kept == "own" for r in rows)


def test_odd_rows_and_empty_table(spark, documents):
    text = " ".join(map(str, range(200)))
    rows = suffix_dedup.remove_repeats(documents([(None, text, None), (4, text, "s"), (4, text, "s")])).collect()
    assert sorted(((r.doc_id or 0), r.n_removed) for r in rows) == [(0, 0), (4, len(text)), (4, len(text))]
    assert suffix_dedup.remove_repeats(documents([])).collect() == []


def test_different_texts_without_id(spark, documents):
    shared = "".join(f"shared {k} " for k in range(30))
    own = ["".join(f"{name}{k} " for k in range(90)) for name in "ab"]
    texts = [own[0] + shared, own[1], "short", shared]
    rows = suffix_dedup.remove_repeats(documents([(None, t, "s") for t in texts])).collect()
    kept = [bytes(r.kept_bytes).decode() for r in rows]
    assert own[1] in kept and "short" in kept
    assert sum(r.n_removed for r in rows) in range(len(shared), len(shared) + 2)
    assert sum(k.count("shared 7 ") for k in kept) == 1
