"""Merkle manifests against a plain recursive version, and proofs of single rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from dualsite.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*fields):
    return digest(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def plain_root(level):
    while len(level) > 1:
        level = [digest(*level[i:i + 3]) for i in range(0, len(level), 3)]
    return level[0]


def plain_proof(level, at):
    proof = []
    while len(level) > 1:
        first = at // 3 * 3
        proof += [d for i, d in enumerate(level[first:first + 3], first) if i != at]
        level, at = [digest(*level[i:i + 3]) for i in range(0, len(level), 3)], at // 3
    return proof


@pytest.mark.parametrize("block_levels", [1, 2, 8])
def test_copy_is_audited_as_in_plain_python(spark, documents, monkeypatch, block_levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", block_levels)
    monkeypatch.setattr(merkle, "BLOCK", 3 ** block_levels)
    rows = [(i * 7 % 101, f"line {i}\nnext é {i % 5}", ["a", "b", "b", "b", None, "é", "z"][i % 7]) for i in range(101)]
    rows += [(900, None, "alone"), (901, "", "two"), (902, "x\ny", "two"), (903, "x\ny", "two"), (904, "q", "two")]
    damaged = F.replace("text", F.lit("\n"), F.lit(""))
    got = {r.doc_id: r for r in merkle.audited(documents(rows).withColumn("found_text", damaged)).collect()}
    assert len(got) == len(rows)
    trees = {}
    for doc_id, text, source in sorted(rows):
        trees.setdefault(source, []).append(
            (doc_id, text, plain_leaf(doc_id, source, "en", None if text is None else len(text), text)))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    roots = [plain_root([leaf for *_, leaf in trees[s]]) for s in order]
    root = plain_root(roots)
    for place, source in enumerate(order):
        leaves = [leaf for *_, leaf in trees[source]]
        for at, (doc_id, text, leaf) in enumerate(trees[source]):
            r = got[doc_id]
            siblings = plain_proof(leaves, at) + plain_proof(roots, place)
            assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaf, roots[place], root, digest(*siblings))
            assert r.verified == ("\n" not in (text or "")) == (r.folded_root == root)


def test_proofs_of_a_few_rows_fetch_what_their_block_lacks(spark, documents, monkeypatch):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", 2)
    monkeypatch.setattr(merkle, "BLOCK", 9)
    docs = documents([(i, f"t{i}", "s" if i % 4 else "other") for i in range(60)])
    made = merkle.manifest(docs.select("source", "doc_id", merkle.row_digest(*map(F.col, merkle.FIELDS)).alias("leaf")))
    some = made.proofs(made.leaves.where("doc_id % 13 = 1"))
    rows = some.select("doc_id", "root", merkle.folded(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    assert sorted(r.doc_id for r in rows) == [1, 14, 27, 40, 53]
    assert {r.root for r in rows} == {r.folded for r in rows} and len({r.root for r in rows}) == 1


def test_repeated_rows_missing_ids_and_empty_tables(spark, documents):
    rows = [(None, "a", None)] * 5 + [(1, "b\n", "s")] * 4 + [(None, None, None)]
    got = merkle.audited(documents(rows).withColumn("found_text", F.col("text"))).collect()
    assert len(got) == 10 and all(r.verified for r in got)
    assert merkle.audited(documents([]).withColumn("found_text", F.col("text"))).collect() == []
