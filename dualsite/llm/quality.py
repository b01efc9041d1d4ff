"""Line-first quality rules, in built-in SQL functions only.

Lines fail for symbols among their words, shouting, menu separators and phrases of site furniture, and
where several short lines without a closing mark follow each other, as in menus and lists of links.
Failed lines go. A document is kept if it passes the base rules (enough words, not
mostly repeated word triples) and its failed lines hold at most a set share of its characters.

Defined results: a null or empty text has no words and fails; blank lines pass; a column that has
the name of a result is replaced, all others stay.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dualsite.llm.common import WORD, bind, table

SYMBOL = r"[#*$%&|<>]"
#: A line fails if it has more than this many symbols or doubled exclamation marks a word.
MAX_MARKS_PER_WORD = 0.25
#: A line of some length fails if more than this share of its characters are capital letters.
MAX_CAPITALS = 0.5
#: Phrases of menus, notices and forms; a short line that holds one fails.
FURNITURE = (r"(?i)\b(all rights reserved|cookie (policy|settings)|accept (all )?cookies|"
             r"privacy policy|terms of (use|service)|sign (in|up)|log ?in|subscribe (now|to our)|"
             r"share (this|on)|skip to (main )?content|read more|enable javascript)\b")
FURNITURE_WORDS = 12

#: Words and characters of a short line, what closes a sentence, and how many short lines make a menu.
SHORT_WORDS, SHORT_CHARACTERS = 5, 60
CLOSED = r"[.!?:;,\u2026\u3002\uFF01\uFF1F][\"')\]\u2019\u201D]*\s*$"
MENU_LINES = 4

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_LOST = 0.3


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a three-word window found twice or more."""
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("h"),
                                 i.alias("at")))

    def covered(starts: Column) -> Column:
        own = F.transform(starts, lambda at, i: F.least(
            F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3))))
        return F.aggregate(own, F.lit(0), lambda total, n: total + n)

    def of_sorted(found: Column) -> Column:
        twice = F.filter(found, lambda x, i: (
            F.get(found, i - 1)["h"].eqNullSafe(x["h"]) | F.get(found, i + 1)["h"].eqNullSafe(x["h"])))
        return bind(F.sort_array(F.transform(twice, lambda x: x["at"])), covered)

    return bind(F.sort_array(windows), of_sorted)


def line_fails(line: Column) -> Column:
    n_words = F.regexp_count(line, F.lit(WORD))
    marks = F.regexp_count(line, F.lit(SYMBOL + "|!!"))
    capitals = F.regexp_count(line, F.lit(r"\p{Lu}"))
    return ((marks > MAX_MARKS_PER_WORD * n_words)
            | ((n_words >= 5) & (capitals > MAX_CAPITALS * F.length(line)))
            | ((n_words <= FURNITURE_WORDS) & line.rlike(FURNITURE)))


def in_menu(lines: Column, at: Column, line: Column) -> Column:
    """Whether a line stands among ``MENU_LINES`` short ones; blank lines end such a run."""
    def short(text: Column) -> Column:
        return ((F.length(text) <= SHORT_CHARACTERS) & F.regexp_count(text, F.lit(WORD)).between(1, SHORT_WORDS)
                & ~text.rlike(CLOSED))

    def run(first: int) -> Column:
        others = [F.coalesce(short(F.get(lines, at + step)), F.lit(False))
                  for step in range(first, first + MENU_LINES) if step]
        return reduce(Column.__and__, others)

    return short(line) & reduce(Column.__or__, [run(first) for first in range(1 - MENU_LINES, 1)])


def judge(docs: DataFrame, max_lost: float = MAX_LOST) -> DataFrame:
    """``docs`` with counts, the two verdicts, and ``clean_text``: the text without failed lines."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.split(text, "\n", -1)
    with_words = F.filter(lines, lambda line: line.rlike(WORD))
    counts = bind(F.regexp_extract_all(text, F.lit(WORD), 0), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        repeated_words(words).cast("long").alias("n_repeat_words")))
    out = docs.withColumns({
        "_counts": counts,
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
        "n_dup_lines": bind(with_words, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "clean_text": F.array_join(F.filter(
            lines, lambda line, at: ~(line_fails(line) | in_menu(lines, at, line))), "\n")})
    out = out.withColumns({name: F.col("_counts")[name]
                           for name in ("n_words", "word_chars", "n_repeat_words")}).drop("_counts")
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    lost = F.length(text) - F.length("clean_text")
    return out.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (lost <= max_lost * F.length(text)))


def clean_documents(docs: DataFrame) -> DataFrame:
    """Kept documents without their failed lines, in the columns of ``docs``."""
    own = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_own"))
    new = {"text": F.col("clean_text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("clean_text").cast(docs.schema["n_chars"].dataType)
    return judge(own).where("kept").select(
        *[new.get(c, F.col("_own")[c]).alias(c) for c in docs.columns])


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdicts of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                              "n_repeat_words", "base_failed", "kept")
