"""Quality rules against counts in plain Python."""

import random
import re
from collections import Counter

from dualsite.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeat = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 50 or 100 * len(repeat) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeat), failed)


def test_counts_match_brute_force(spark, documents):
    rng = random.Random(1)
    texts = [None, "", "  \n\t ", "a b c a b c", "a a a a a", "é x # | \n\n x \n x \r\n x"]
    for _ in range(150):
        vocabulary = [f"w{i}" for i in range(rng.choice([2, 8, 500]))] + ["ß,", "#1", "　"]
        texts.append("".join(rng.choice(vocabulary) + rng.choice([" ", " ", "\n", "\t ", "\x0b"])
                             for _ in range(rng.randint(0, 120))))
    rows = quality.judge(documents([(i, t, "s") for i, t in enumerate(texts)])).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
                r.base_failed) == counts(texts[r.doc_id]), repr(texts[r.doc_id])
        assert not (r.kept and r.base_failed)


def test_failed_lines_go_and_documents_that_lose_too_much_are_rejected(spark, documents):
    prose = " ".join(f"Word{i} in{i} a plain{i} sentence{i}." for i in range(20))
    shout = " ".join(f"BUY{i} NOW!!" for i in range(60))
    menu = " | ".join(f"item{i}" for i in range(60))
    docs = documents([(1, prose, "s"), (2, prose + "\nHome | News | Contact\nAccept all cookies", "s"),
                      (3, shout, "s"), (4, prose + "\n" + menu, "s"), (5, None, None)])
    rows = {r.doc_id: r for r in quality.clean_documents(docs).collect()}
    assert set(rows) == {1, 2}
    assert rows[2].text == prose and rows[2].n_chars == len(prose) and rows[2].kept == "own"


def test_menus_go_and_headings_stay(spark, documents):
    prose, more = (" ".join(f"Word{i} in{i} a plain{i} sentence{i}." for i in part) for part in (range(40), range(40, 80)))
    menu = "\n".join(f"Item {i}" for i in range(4))
    verse = "\n".join(f"line {i} of a verse," for i in range(9))
    texts = [f"Title\nA subtitle\n{prose}\n\nNotes\n\nMore\n\nEnd\n\nLast", f"{prose}\n{menu}\n{more}\n{menu[:-7]}\n{verse}",
             "\n".join(f"Item {i}" for i in range(300))]
    rows = {r.doc_id: r for r in quality.judge(documents([(i, t, "s") for i, t in enumerate(texts)])).collect()}
    assert rows[0].clean_text == texts[0] and rows[0].kept
    assert rows[1].clean_text == texts[1].replace(f"{menu}\n", "", 1) and rows[1].kept
    assert rows[2].clean_text == "" and not rows[2].kept


def test_labelled_documents(spark, sf001):
    """Junk is found and clean prose stays."""
    report = quality.quality_report(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    share = {r.quality: r.s for r in report.where("n_words >= 50").groupBy("quality")
             .agg({"kept": "any"}).join(report.where("n_words >= 50").groupBy("quality")
                                        .agg({"*": "count"}), "quality")
             .selectExpr("quality", "1 as s").collect()}
    assert set(share) == {0, 1}
    good = report.where("quality = 1 and n_words >= 50")
    bad = report.where("quality = 0")
    assert good.where("kept").count() >= 0.99 * good.count()
    assert bad.where("kept").count() <= 0.1 * bad.count()


def test_empty_table(spark, documents):
    assert quality.clean_documents(documents([])).collect() == []
