"""SimHash fingerprints and components against plain versions."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from dualsite.llm import common, simhash


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_components(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            root[n] = root[root[n]]
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_links_of_random_and_clustered_fingerprints(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(300)} | {0, 2 ** 64 - 1, 1}
    for centre in list(prints)[:60]:
        for _ in range(8):
            for k in rng.sample(range(64), rng.randint(1, 5)):
                centre ^= 1 << k
            prints.add(centre)
    prints = sorted(prints)
    signed = [(int(np.uint64(p).astype(np.int64)),) for p in prints]
    pairs = simhash.near_pairs(spark.createDataFrame(signed, "fingerprint long").repartition(5))
    got = [(r.a % 2 ** 64, r.b % 2 ** 64) for r in pairs.collect()]
    near = [(a, b) for i, a in enumerate(prints) for b in prints[:i] if (a ^ b).bit_count() <= 3]
    assert len(near) > 50 and all((a ^ b).bit_count() <= 3 for a, b in got)
    assert plain_components(got, prints) == plain_components(near, prints)


def test_documents(spark, documents):
    rng = random.Random(6)
    base = [f"w{rng.randint(0, 999)}" for _ in range(400)]
    texts = {7: None, 3: "", 9: " \n ", 11: "Two words", 12: "two WORDS", 13: "É", 14: "é"}
    for i in range(40):
        words = list(base if i % 4 else [f"v{i}{k}" for k in range(60)])
        words[rng.randrange(60)] = f"new{i}"
        texts[100 - i] = " ".join(words)
    rows = simhash.near_duplicates(documents([(i, t, "s") for i, t in texts.items()])).collect()
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert {r.doc_id: r.fingerprint % 2 ** 64 for r in rows} == prints
    near = [(i, k) for i in prints for k in prints if (prints[i] ^ prints[k]).bit_count() <= 3]
    assert {r.doc_id: r.component_id for r in rows} == plain_components(near, prints)


def test_one_document_of_each_group_stays(spark, documents):
    docs = documents([(5, "a b c d", "s"), (2, "A b c d", "s"), (2, "a b c d", "s"), (8, "other text here", "s"),
                      (None, "third text of all", None)])
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 2, 8]
    assert simhash.keep_one(documents([])).collect() == []


def test_different_texts_without_id_or_under_one_id_stay(spark, documents):
    texts = [" ".join(f"{name}{k}" for k in range(60)) for name in "abcde"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (4, texts[2]), (4, texts[3]), (None, texts[3]),
            (4, texts[4]), (3, texts[4])]
    kept = simhash.keep_one(documents([(i, t, "s") for i, t in rows])).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == list(zip(texts, [None, None, 4, 4, 3]))


@pytest.mark.parametrize("links", [[], [(i, i + 1) for i in range(200)], [(0, i) for i in range(1, 99)],
                                   [(1, 1), (4, 2), (2, 4)]])
def test_connected(spark, links):
    rows = common.connected(spark.createDataFrame(links, "x long, y long"), "x", "y").collect()
    nodes = {n for a, b in links if a != b for n in (a, b)}
    want = plain_components([x for x in links if x[0] != x[1]], nodes)
    groups = {}
    for r in rows:
        groups.setdefault(r.root, set()).add(want[r.node])
    assert {r.node for r in rows} == nodes and all(len(g) == 1 for g in groups.values())
    assert len(groups) == len(set(want.values()))
