"""Repeated passages against plain repeated runs of lines over small documents."""

import random
from hashlib import sha256

from dualsite.llm import line_dedup


def plain(docs):
    """Texts without the lines of any run of two lines or more that occurs earlier, by all runs."""
    seen, out = {}, {}
    for doc_id in sorted(docs):
        lines = docs[doc_id].split("\n")
        filled = [i for i, line in enumerate(lines) if line.strip()]
        gone = set()
        for start in range(len(filled)):
            for end in range(start + 2, len(filled) + 1):
                run = tuple(lines[i] for i in filled[start:end])
                first = seen.setdefault(run, (doc_id, end))
                if first[0] != doc_id or first[1] <= start:
                    gone |= {*range(filled[start], filled[end - 1] + 1)}
        out[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    return out


def test_against_plain_runs(spark, documents):
    rng = random.Random(4)
    passages = [[f"passage {i} line {k}" for k in range(rng.randint(1, 9))] for i in range(12)]
    texts = {}
    for i in range(120):
        lines = [f"own {i} {k}" for k in range(rng.randint(0, 5))] + rng.choice([[], *passages])
        texts[i] = "\n".join(lines + [f"end {i}"] * rng.randint(0, 5))
    texts |= {200: "", 201: "\n\n\n", 202: "\n\n\n", 203: "one line", 204: "one line", 205: texts[3],
              206: "a\n\n\n\nb\nc", 207: "x\na\n\n\n\nb\ny"}
    docs = documents([*((i, t, "s") for i, t in texts.items()), (300, None, None)]).repartition(4)
    rows = {r.doc_id: r for r in line_dedup.remove_repeats(docs).collect()}
    assert {i: rows[i].text for i in texts} == plain(texts)
    assert rows[300].text is None and rows[300].n_removed == 0 and rows[0].kept == "own"
    assert all(rows[i].n_chars == len(rows[i].text) for i in texts)
    assert rows[207].text == "x\ny" and rows[207].n_removed == 5
    assert line_dedup.clean_documents(docs).columns == docs.columns


def test_repeated_headings_between_blank_lines_stay(spark, documents):
    texts = {i: f"own {i}\n\nReferences\n\nwork {i}\n\nConclusion\n \nend {i}" for i in range(20)}
    texts |= {i: f"{texts[i - 20]}\n\nshared one\n\nshared two\n\n{i}" for i in range(20, 40)}
    found = {r.doc_id: r.text for r in line_dedup.clean_documents(documents([(i, t, "s") for i, t in texts.items()])).collect()}
    assert found == plain(texts)
    assert all(found[i] == texts[i] for i in range(20))


def test_a_passage_whose_bytes_differ_stays(spark, documents, monkeypatch):
    monkeypatch.setattr(line_dedup, "sha256", lambda data: sha256(b"\n" * data.count(b"x")))  # digests that collide
    docs = documents([(1, "ax\nbx\nc", "s"), (2, "dx\nex\nf", "s"), (3, "ax\nbx\ng", "s")])
    assert [r.text for r in line_dedup.clean_documents(docs).orderBy("doc_id").collect()] == [
        "ax\nbx\nc", "dx\nex\nf", "g"]


def test_short_passage_in_different_surroundings(spark, documents):
    docs = documents([(i, f"before {i}\nshared one\nshared two\nafter {i}", "s") for i in range(50)])
    texts = {r.doc_id: r.text for r in line_dedup.clean_documents(docs).collect()}
    assert texts == {i: f"before {i}\nafter {i}" if i else "before 0\nshared one\nshared two\nafter 0"
                     for i in range(50)}


def test_rows_without_id_and_rows_that_share_one(spark, documents):
    docs = documents([(None, "a\nb\nc", "s"), (None, "d\ne\nf\ng", "s"), (5, "x\nd\ne\ny", "s"), (5, "b\nc\nz", "s")])
    texts = sorted(r.text for r in line_dedup.clean_documents(docs).collect())
    assert texts == ["a\nb\nc", "d\ne\nf\ng", "x\ny", "z"]


def test_repeated_rows_and_empty_table(spark, documents):
    text = "\n".join(f"line {k}" for k in range(20))
    rows = line_dedup.clean_documents(documents([(1, text, "s"), (1, text, "s"), (None, "a", None)])).collect()
    assert sorted((r.text for r in rows), key=len) == ["a", text, text]
    assert line_dedup.clean_documents(documents([])).collect() == []
