"""The corpus pipeline over a small table and over rows with odd values."""

import corpus_pipeline


def test_stages_over_table(spark, sf0001):
    docs = corpus_pipeline.table(spark, sf0001, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf0001), name)
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] >= counts[2] > counts[3] > 0
    rows = corpus_pipeline.run(spark, sf0001).collect()
    assert len(rows) == counts[-1]
    assert all(bytes(r.decoded).decode() == r.text and len(r.token_ids) for r in rows)


def test_odd_and_no_rows(spark, documents):
    prose = " ".join(f"word{i} of{i} a" for i in range(40))
    odd = [(1, prose, None), (1, prose, None), (None, prose, "s"), (3, None, "s"), (4, "", "t"),
           (5, "long " * 50_000, "t")]
    for rows in (odd, []):
        docs = documents(rows)
        for name, stage in corpus_pipeline.STAGES:
            docs = corpus_pipeline.stored(stage(spark, docs, ""), name)
        assert {r.doc_id for r in docs.collect()} == ({1} if rows else set())
