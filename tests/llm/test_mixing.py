"""Mixing: targets against a plain water-filling loop, shares against the targets."""

import random

import pytest

from dualsite.llm import mixing


def plain_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, open_, target = 1.5 * sum(sizes.values()), set(order), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > 2 * sizes[s]]
        for s in full or list(open_):
            target[s] = 2 * sizes[s] if full else unit * weight[s]
            open_.discard(s)
            left -= target[s]
    return target


@pytest.fixture
def rows():
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 40), rng.choice(["a", "a", "a", "a", "b", "ä", "Z", "10", None]))
            for i in range(3000)]
    return [*rows, (3000, None, "a"), (3001, "one", "tiny"), *rows[:20]]


@pytest.mark.parametrize("sorted_rows, slots", [(mixing.SORTED_ROWS, mixing.SLOTS), (3, 4)])
def test_targets_and_shares(spark, documents, rows, monkeypatch, sorted_rows, slots):
    monkeypatch.setattr(mixing, "SORTED_ROWS", sorted_rows)
    monkeypatch.setattr(mixing, "SLOTS", slots)
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    target = plain_targets(sizes)
    got = mixing.mix(mixing.document_sizes(documents(rows))).collect()
    assert len(got) == len(rows)
    taken = {}
    for r in got:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(target[r.source])
        assert r.taken in (0, r.size, 2 * r.size)
        taken[r.source] = taken.get(r.source, 0) + r.taken
    total = 1.5 * sum(sizes.values())
    assert total - 40 * len(sizes) <= sum(taken.values()) <= total
    for source, words in taken.items():
        assert abs(words - target[source]) <= 81, source
    again = mixing.mix(mixing.document_sizes(documents(rows).repartition(5))).collect()
    assert sorted((r.doc_id, r.taken) for r in got) == sorted((r.doc_id, r.taken) for r in again)


def test_mixed_documents_repeat_as_planned(spark, documents, rows):
    docs = documents(rows)
    words = sum(r.taken for r in mixing.mix(mixing.document_sizes(docs)).collect())
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == words


def test_no_words_at_all(spark, documents):
    for rows in ([], [(1, None, None), (2, "", "a")]):
        got = mixing.mix(mixing.document_sizes(documents(rows))).collect()
        assert [r.taken for r in got] == [0] * len(rows)
        assert mixing.mix_documents(documents(rows)).collect() == []
