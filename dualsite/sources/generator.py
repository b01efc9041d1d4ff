"""Synthetic bank transactions, generated on the executors.

Rows are a pure function of (seed, row index), so any partition count, task retry or session
time zone gives the same rows. The defaults reproduce the ingest job's domains: ids
``TXN0001`` .., 20 accounts, four types, amounts 10,000.00 .. 500,000.00 in whole cents and times
in the 13 days from 2025-06-01.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from dualsite.functions.columns import (draw, format_timestamp, pick, pool_key, random_timestamp,
                                        sequence_id, uniform_amount)
from dualsite.functions.rules import TRANSACTION_TYPES

# The published transaction schema: five nullable columns in this order.
TRANSACTIONS = StructType([
    StructField("transaction_id", StringType(), True),
    StructField("account_number", StringType(), True),
    StructField("transaction_type", StringType(), True),
    StructField("amount", DoubleType(), True),
    StructField("transaction_timestamp", StringType(), True),
])


def bind_schema(df: DataFrame, schema: StructType = TRANSACTIONS) -> DataFrame:
    """Give the columns of ``df``, by position, the names and types of ``schema``."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{len(df.columns)} columns for a {len(schema.fields)}-column schema")
    renamed = df.toDF(*[f.name for f in schema.fields])
    return renamed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def transactions_from_index(index: Column, seed: int, accounts: int = 20,
                            types: Sequence[str] = TRANSACTION_TYPES, start: str = "2025-06-01",
                            days: int = 13, low: float = 10000.0,
                            high: float = 500000.0) -> list[Column]:
    """The five transaction columns for the 0-based row number ``index``."""
    return [
        sequence_id(index).alias("transaction_id"),
        pool_key(draw(seed, "account", index), accounts).alias("account_number"),
        pick(draw(seed, "type", index), types).alias("transaction_type"),
        uniform_amount(draw(seed, "amount", index), low, high).alias("amount"),
        format_timestamp(random_timestamp(draw(seed, "day", index), draw(seed, "second", index),
                                          start, days)).alias("transaction_timestamp"),
    ]


def new_seed() -> int:
    """A seed chosen once on the driver, so every task and retry of a run agrees on it."""
    return random.SystemRandom().randrange(1 << 31)


# Rows per generated partition: at most this many, and no partition smaller than the minimum
# unless the whole run is.
MAX_ROWS_PER_PARTITION = 2_000_000
MIN_ROWS_PER_PARTITION = 10_000


def default_partitions(spark: SparkSession, n: int) -> int:
    """Enough partitions to keep every core busy and each partition bounded in size."""
    by_size = math.ceil(n / MAX_ROWS_PER_PARTITION)
    by_cores = min(spark.sparkContext.defaultParallelism, math.ceil(n / MIN_ROWS_PER_PARTITION))
    return max(1, by_size, by_cores)


def generate_transactions(spark: SparkSession, n: int = 100, seed: int | None = None,
                          accounts: int = 20, partitions: int | None = None) -> DataFrame:
    """``n`` synthetic transactions with the published schema, spread over ``partitions``
    (by default enough to use every core, with bounded partitions)."""
    seed = new_seed() if seed is None else seed
    ids = spark.range(0, n, 1, partitions or default_partitions(spark, n))
    return bind_schema(ids.select(*transactions_from_index(F.col("id"), seed, accounts)))
