"""Sequences of transaction types that many accounts go through within a day.

An account-day is a string with one digit per transaction. Patterns grow by one type at a time: what is
left of a day behind the first place where a pattern fits decides which longer ones it contains. Days
with the same rest are counted together, so a level holds few rows however many account-days there are.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dualsite.functions.rules import TRANSACTION_TYPES
from dualsite.operators.cleaning import CLEAN_SQL
from dualsite.sources.storage import join, new_run_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PART_SCHEMA = "account_number string, day string, first_at string, first_id string, types string"


def shorten(types: str, longest: int) -> str:
    """``types`` without the places that no pattern of up to ``longest`` types needs.

    A pattern is matched from the left, each type at its next place. A place that takes more than
    ``longest`` such steps to reach is never the end of a match. The rest holds the same patterns of that
    length, also when it is joined to other parts of the day, and its length no longer grows with the day.
    """
    if len(types) <= longest:
        return types
    fewest = dict.fromkeys(types, 0)  # steps to any place from a type's last one on
    kept = []
    for kind in types:
        steps = fewest[kind] + 1
        for other, so_far in fewest.items():
            fewest[other] = min(so_far, steps)
        fewest[kind] = steps
        if steps <= longest:
            kept.append(kind)
    return "".join(kept)


def day_parts(batches: Iterator[pd.DataFrame], longest: int) -> Iterator[pd.DataFrame]:
    """The account-days in a stream of sorted rows; a task's first and last one may be parts of a day."""
    names = ["account_number", "day", "transaction_timestamp", "transaction_id"]
    current, types = None, ""
    for rows in batches:
        if rows.empty:
            continue
        done = []
        same = (rows[names[:2]] == rows[names[:2]].shift()).all(axis=1)
        letters = "".join(rows["type"])
        for start, end in pairwise([*np.flatnonzero(~same).tolist(), len(rows)]):
            first = tuple(rows[name].iat[start] for name in names)
            if current is None or current[:2] != first[:2]:
                if current is not None:
                    done.append((*current, types))
                current, types = first, ""
            types = shorten(types + letters[start:end], longest)
        yield pd.DataFrame(done, columns=["account_number", "day", "first_at", "first_id", "types"])
    if current is not None:
        yield pd.DataFrame([(*current, types)], columns=["account_number", "day", "first_at", "first_id", "types"])


def _stored(df: DataFrame, uri: str) -> DataFrame:
    df.write.parquet(uri)
    return df.sparkSession.read.schema(df.schema).parquet(uri)


def frequent_type_sequences(clean: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Type sequences of any length found, with or without gaps, in at least ``min_share`` of all
    account-days; none for an empty table.

    Rows are range-partitioned by account, time and id, so that a busy account's day spreads over many
    tasks. No reported pattern is longer than the shortest of the ``min_share`` longest days, which bounds
    what has to be kept of a day.
    """
    spark = clean.sparkSession
    run = new_run_dir(spark, "type-sequences")
    kind = F.array_position(F.array(*map(F.lit, TRANSACTION_TYPES)), F.col("transaction_type")).cast("string")
    rows = _stored(clean.select("account_number", F.substring("transaction_timestamp", 1, 10).alias("day"),
                                "transaction_timestamp", "transaction_id", kind.alias("type")), join(run, "rows"))

    lengths = rows.groupBy("account_number", "day").count().groupBy("count").agg(F.count("*").alias("days"))
    at_least = F.sum("days").over(Window.orderBy(F.desc("count")))  # one row for each length of a day
    lengths = lengths.select("count", at_least.alias("n"), F.sum("days").over(Window.partitionBy()).alias("all_days"))
    bounds = lengths.agg(F.max("all_days").alias("days"),
                         F.max(F.when(F.col("n") / F.col("all_days") >= min_share, F.col("count"))).alias("longest")).first()
    all_days, longest = bounds["days"] or 0, bounds["longest"] or 0

    @F.pandas_udf("string")
    def shortened(types: pd.Series) -> pd.Series:
        return types.map(lambda t: shorten(t, longest))

    in_order = rows.repartitionByRange("account_number", "transaction_timestamp", "transaction_id").sortWithinPartitions(
        "account_number", "transaction_timestamp", "transaction_id")
    parts = in_order.mapInPandas(lambda batches: day_parts(batches, longest), _PART_SCHEMA)
    days = parts.groupBy("account_number", "day").agg(
        F.array_sort(F.collect_list(F.struct("first_at", "first_id", "types"))).alias("parts"))
    days = days.select(shortened(F.array_join("parts.types", "")).alias("rest"))
    level = days.groupBy("rest").agg(F.count("*").alias("n")).select(F.lit(None).cast("string").alias("pattern"), "rest", "n")

    reports = [spark.createDataFrame([], "pattern string, day_count bigint")]
    types = F.array(*[F.struct(F.lit(str(i)).alias("digit"), F.lit(name).alias("name"))
                      for i, name in enumerate(TRANSACTION_TYPES, 1)])
    for size in range(1, longest + 1):
        place = F.instr("rest", F.col("next.digit"))
        grown = (level.withColumn("next", F.explode(types)).where(place > 0)
                 .groupBy(F.concat_ws(">", "pattern", "next.name").alias("pattern"),
                          F.substr("rest", place + 1).alias("rest")).agg(F.sum("n").alias("n")))
        grown = _stored(grown, join(run, f"grown-{size}"))
        found = grown.groupBy("pattern").agg(F.sum("n").alias("day_count"))
        found = _stored(found.where(F.col("day_count") / all_days >= min_share), join(run, f"found-{size}"))
        if found.isEmpty():
            break
        reports.append(found)
        level = grown.where("rest <> ''").join(found, "pattern", "left_semi")
    result = reports[0]
    for found in reports[1:]:
        result = result.unionByName(found)
    return result.withColumn("day_share", F.col("day_count") / F.lit(float(all_days or 1)))


# DuckDB reference SQL over bank_transactions: account-days as strings, patterns grown type by type.
FREQUENT_TYPE_SEQUENCES_SQL = CLEAN_SQL.replace("WITH", "WITH RECURSIVE", 1) + """,
days AS (SELECT string_agg(left(transaction_type, 1), '' ORDER BY transaction_timestamp, transaction_id) AS types
         FROM clean GROUP BY account_number, left(transaction_timestamp, 10)),
kinds AS (SELECT DISTINCT transaction_type AS name, left(transaction_type, 1) AS letter FROM clean),
grown AS (
  SELECT '' AS pattern, types AS rest, count(*)::BIGINT AS n FROM days GROUP BY types
  UNION ALL
  SELECT pattern, rest, n FROM (
    SELECT *, sum(n) OVER (PARTITION BY pattern) AS day_count FROM (
      SELECT pattern || '>' || name AS pattern, substr(rest, instr(rest, letter) + 1) AS rest, sum(n)::BIGINT AS n
      FROM grown, kinds WHERE instr(rest, letter) > 0 GROUP BY 1, 2))
  WHERE day_count / (SELECT count(*) FROM days) >= 0.01)
SELECT substr(pattern, 2) AS pattern, sum(n)::BIGINT AS day_count,
       sum(n)::DOUBLE / (SELECT count(*) FROM days) AS day_share
FROM grown WHERE pattern <> '' GROUP BY pattern
"""
