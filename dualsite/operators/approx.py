"""Cheap estimates for very large snapshots: distinct counts, quantiles and hot keys.

Each estimate is a single aggregation with mergeable partial state (HyperLogLog++ registers,
quantile summaries, per-key counters), so the shuffle carries sketches or per-key partial
counts, never rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dualsite.functions.rules import txn_date

# Relative standard deviation of the HyperLogLog++ distinct counts (1%).
DISTINCT_RSD = 0.01

# Rank accuracy of the quantile summaries: rank error at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def approx_distinct_accounts_per_day(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per transaction date: estimated number of distinct account numbers."""
    return (clean.groupBy(txn_date().alias("txn_date"))
            .agg(F.approx_count_distinct("account_number", rsd).cast("double")
                 .alias("approx_accounts")))


def approx_amount_quantiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per type: estimated median, 90th and 99th percentile amount."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (clean.groupBy("transaction_type").agg(q.alias("q"))
            .select("transaction_type", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def heavy_hitters(transactions: DataFrame, share: float = 0.01,
                  key: str = "account_number") -> DataFrame:
    """Keys holding at least ``share`` of all rows (null keys count in the total only).

    Per-key counts are combined map-side, so a hot key costs one partial counter per task; the
    total row count is a scalar subquery over the same scan.
    """
    total = transactions.agg(F.count(F.lit(1))).scalar()
    counts = (transactions.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias("n")))
    return (counts.where(F.col("n") >= F.lit(share) * total)
            .select(key, F.col("n").cast("double").alias("approx_rows")))
