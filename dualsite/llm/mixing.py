"""Mix sources to target weights by weighted fair queueing.

Every source queues its documents in a shuffled order and may be read several times. A document's
virtual finish time is the number of words its source has sent by its end, divided by the source's
target. Served in finish order and cut off at the total budget, all sources run out of budget
together, each close to its target.

Defined results: a null text has no words and is never taken; a null source is a source of its own,
ordered last; rows that agree in id, source and size share one finish time and fate.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dualsite.llm.common import WORD, running_total, stored, table

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MOST_PASSES = 2
#: Finish times are summed in this many slots. The slot at the cut is cut into slots again until it holds
#: so few rows that one task can sort them.
SLOTS, SORTED_ROWS = 4096, 100_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...], budget: float, passes: int) -> DataFrame:
    """Words to take from each source: its weighted share of the budget, at most ``passes`` times
    its size. What full sources leave goes to the others by weight."""
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(in_order) - 1) % len(weights)
    ranked = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1))
              .withColumn("full", (passes * F.col("source_size")).cast("double")))
    # Sources fill up in the order of full / weight. The level, words per unit of weight, is right
    # at the first source that it doesn't fill.
    filling = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    later = filling.rowsBetween(0, Window.unboundedFollowing)
    level = ((budget * F.sum("source_size").over(everything)
              - F.coalesce(F.sum("full").over(earlier), F.lit(0.0))) / F.sum("weight").over(later))
    ratio = F.col("full") / F.col("weight")
    levels = ranked.withColumn("level", level).withColumn(
        "level", F.min(F.when(F.col("level") <= ratio, F.struct(ratio, F.col("level")))).over(everything)["level"])
    return levels.select("source", "source_size", F.least(
        "full", F.coalesce(F.col("level") * F.col("weight"), F.col("full"))).alias("target"))


def last_finish(queue: DataFrame, total: float) -> float:
    """Finish time up to which the sizes in ``queue`` (size, finish) sum to ``total`` at most."""
    sums = [F.sum("size").alias("words"), F.count("*").alias("n"), F.min("finish").alias("first"),
            F.max("finish").alias("last")]
    cut, before = queue.agg(*sums).first(), 0
    if not cut.n or cut.words <= total:
        return math.inf
    while cut.n > SORTED_ROWS and cut.first < cut.last:
        slot = F.floor((F.col("finish") - cut.first) / ((cut.last - cut.first) / SLOTS))
        upto = F.sum("words").over(Window.orderBy("slot")) + before
        cut = (queue.where(F.col("finish").between(cut.first, cut.last)).groupBy(slot.alias("slot")).agg(*sums)
               .withColumn("upto", upto).where(F.col("upto") > total).orderBy("slot").first())
        before = cut.upto - cut.words
    sent = F.sum("words").over(Window.orderBy("finish")) + before
    last = (queue.where(F.col("finish").between(cut.first, cut.last)).groupBy("finish").agg(sums[0])
            .withColumn("sent", sent).where(F.col("sent") <= total).agg(F.max("finish")).first()[0])
    return math.nextafter(cut.first, -math.inf) if last is None else last


def mix(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET,
        passes: int = MOST_PASSES, seed: int = 0) -> DataFrame:
    """Rows of ``sizes`` (doc_id, source, size) with ``source_size``, ``target``, ``finish`` (of the
    first pass), ``times`` (how often the mix takes the document) and ``taken`` (words)."""
    targets = source_targets(sizes, weights, budget, passes)
    shuffled = F.xxhash64(F.lit(seed), "doc_id", "size")
    queued = running_total(sizes, F.col("size"), ["source"], shuffled, "sent")
    timed = (queued.join(targets.withColumnRenamed("source", "source_of_target"),
                         F.col("source").eqNullSafe(F.col("source_of_target")), "left")
             .drop("source_of_target")
             .withColumn("finish", F.col("sent") / F.nullif("target", F.lit(0.0)))
             .withColumn("pass_time", F.col("source_size") / F.nullif("target", F.lit(0.0))))
    timed = stored(timed, "mix-queue")

    every_pass = (timed.where("size > 0 and target > 0")
                  .select("size", "finish", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))).alias("pass"),
                          "pass_time")
                  .select("size", (F.col("finish") + F.col("pass") * F.col("pass_time")).alias("finish")))
    last = last_finish(every_pass, budget * (timed.agg(F.sum("size")).first()[0] or 0))
    served = [F.when((F.col("size") > 0) & (F.col("finish") + i * F.col("pass_time") <= last), 1).otherwise(0)
              for i in range(passes)]
    return timed.withColumn("times", sum(served[1:], served[0])).withColumn(
        "taken", F.col("times") * F.col("size"))


def document_sizes(docs: DataFrame) -> DataFrame:
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", words.alias("size"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix in finish order, a document once for each time it is taken."""
    plan = mix(stored(document_sizes(docs), "mix-sizes")).where("times > 0")
    plan = plan.groupBy("doc_id", "source", "size").agg(
        F.first("times").alias("times"), F.first("finish").alias("finish"),
        F.first("pass_time").alias("pass_time"))
    plan = plan.select(F.struct("doc_id", "source", "size").alias("_key"),
                       F.transform(F.sequence(F.lit(0), F.col("times") - 1),
                                   lambda i: F.col("finish") + i * F.col("pass_time")).alias("_finish"))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    keyed = docs.withColumn("_key", F.struct("doc_id", "source", size.alias("size")))
    return (keyed.join(plan, "_key").withColumn("_finish", F.explode("_finish"))
            .orderBy("_finish").select(*docs.columns))


def mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its size, its source's size and target, and the words that the mix takes."""
    sizes = stored(document_sizes(table(spark, tables_dir, "documents")), "mix-sizes")
    return mix(sizes).select("doc_id", "size", "source_size", "target", "taken")
