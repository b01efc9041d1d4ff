"""Helpers shared by the text operators."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterable
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dualsite.sources.storage import Storage, new_run_dir

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed, return.
WORD = r"[^\x20\x09-\x0D]+"

#: Removes a query's shuffle files when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


#: Folders that ``stored`` made, by the DataFrame that reads them.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, label: str, done: Iterable[DataFrame] = ()) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps read files instead of computing ``df`` again, also after executors are lost. The
    files stay, because the returned DataFrame reads them lazily; the folder belongs to the
    session's scratch space. ``done`` names results of earlier calls that nothing reads from now on;
    their files go once ``df`` is written.
    """
    path = new_run_dir(df.sparkSession, label)
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")  # the files that are read from now on hold it all
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    for table_read in done:
        Storage(df.sparkSession).delete_own(_folders.pop(table_read))
    result = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[result] = path
    return result


def once_per_worker(key: str, build: Callable[[], Any]) -> Any:
    """``build()``, kept for the life of the Python worker so that its later tasks reuse it."""
    kept = sys.modules.setdefault("_dualsite_worker", types.ModuleType("_dualsite_worker")).__dict__
    if key not in kept:
        kept[key] = build()
    return kept[key]


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def running_total(df: DataFrame, value: Column, group: list[str], order: Column, name: str,
                  part: Column | None = None, parts: int = 4096) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over rows of the group up to this one in ``order``.

    No task gets a whole group. Rows are cut into ranges ``part``, which must not fall where
    ``order`` rises; sums of the ranges (at most ``parts`` a group) give each range its start.
    Without ``part``, ``order`` must be a 64-bit hash. Rows equal in ``order`` have equal totals.
    """
    if part is None:
        part = F.floor(order / (2.0 ** 64 / parts)).cast("int")
    cut = df.withColumns({"_part": part, "_order": order, "_value": value})
    keys = [*group, "_part"]
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cut.groupBy(*keys).agg(F.sum("_value").alias("_sum"))
              .withColumn("_start", F.coalesce(F.sum("_sum").over(before), F.lit(0))))
    starts = starts.select(*[F.col(k).alias(f"{k}_of_start") for k in keys], "_start")
    same = [F.col(k).eqNullSafe(F.col(f"{k}_of_start")) for k in keys]
    upto = Window.partitionBy(*keys).orderBy("_order").rangeBetween(Window.unboundedPreceding, 0)
    return (cut.join(starts, same, "left")
            .withColumn(name, F.col("_start") + F.sum("_value").over(upto))
            .drop("_part", "_order", "_value", "_start", *[f"{k}_of_start" for k in keys]))


def numbered(df: DataFrame, group: list[str], order: Column, name: str, parts: int = 4096) -> DataFrame:
    """``df`` with ``name``: the row's number in its group from 0, without gaps.

    ``order`` is a 64-bit hash; no task gets a whole group.
    """
    part = F.floor(order / (2.0 ** 64 / parts)).cast("int")
    cut = df.withColumns({"_part": part, "_order": order})
    keys = [*group, "_part"]
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy(*keys).agg(F.count("*").alias("_n")).select(
        *[F.col(k).alias(f"{k}_of_start") for k in keys],
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    same = [F.col(k).eqNullSafe(F.col(f"{k}_of_start")) for k in keys]
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("_order")) - 1
    return (cut.join(starts, same, "left").withColumn(name, F.col("_start") + place)
            .drop("_part", "_order", "_start", *[f"{k}_of_start" for k in keys]))


def in_order(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """``df``, stored, with ``name``: the row's number from 0 in the order of the columns, nulls first.

    Tasks sort ranges of rows; equal rows may be parted, so no task gets all of them. Only the sizes of
    the ranges, one row each, are summed up and broadcast.
    """
    by = [*map(F.col, order), F.monotonically_increasing_id()]
    ranges = stored(df.repartitionByRange(*by).sortWithinPartitions(*order)
                    .withColumn("_row", F.monotonically_increasing_id()), "in-order")
    part = F.shiftright("_row", 33).alias("_part")  # Spark puts the partition above, the row below
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy(part).agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_row").bitwiseAND(F.lit(2 ** 33 - 1))
    return (ranges.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn(name, place).drop("_part", "_row", "_start"))


def connected(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) of every linked node; nodes have the same root if links connect them.

    Each round, every node joins the neighbour, or itself, that comes first in a fresh random order,
    and the nodes that were joined become one. A constant share of the nodes goes each round, however
    long the chains or large the hubs.
    """
    pairs = stored(links.select(F.col(a).alias("a"), F.col(b).alias("b"))
                   .union(links.select(F.col(b), F.col(a))).where("a != b").distinct(), "links")
    rounds: list[DataFrame] = []
    while not rounds or not pairs.isEmpty():
        drawn = [F.struct(F.xxhash64(F.lit(len(rounds)), node).alias("drawn"), F.col(node).alias("node"))
                 for node in ("a", "b")]
        joined = stored(pairs.groupBy("a").agg(F.min(drawn[1]).alias("first"))
                        .select(F.col("a").alias("node"), F.least("first", drawn[0])["node"].alias("root")),
                        "joined")
        rounds.append(joined)
        pairs = stored(pairs.join(joined.toDF("a", "root_a"), "a").join(joined.toDF("b", "root_b"), "b")
                       .where("root_a != root_b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
                       .distinct(), "links")
    roots = rounds.pop()
    while rounds:
        later = roots.toDF("root", "last_root")
        roots = rounds.pop().join(later, "root", "left").select(
            "node", F.coalesce("last_root", "root").alias("root"))
    return roots
