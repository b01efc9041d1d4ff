"""How accounts and ingest batches behave over time: sessions, holding times, shifts and drift.

Inputs are clean rows (see ``cleaning.clean_transactions``). An account may hold a large share of all
rows, so none of these jobs puts one account's history into one task: rows are summed up by slices of
time, money or amounts first, and only the slices' sums are put in order.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from dualsite.functions.rules import cents, cents_to_decimal, epoch_seconds, signed_cents, txn_date, txn_ts
from dualsite.operators.cleaning import CLEAN_SQL

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Seconds of an account's time, cents of its money (some ten thousand deposits), and cents of the
# amount scale that one window partition covers.
SLICE_SECONDS = 3600
MONEY_SLICE = 1 << 38
AMOUNT_SLICE = 1 << 14

# The days on which accounts are watched for shifts.
FIRST_DAY, DAYS = "2025-06-01", 13


def account_sessions(clean: DataFrame, gap: int = 3600) -> DataFrame:
    """Sessions of activity per account: transactions less than ``gap`` seconds after the one before.

    Transactions in one slice of ``gap`` seconds always share a session, so sessions are put together
    from one row per account and slice.
    """
    deposit = F.greatest(signed_cents(), F.lit(0))
    slices = clean.groupBy("account_number", F.floor(epoch_seconds() / F.lit(gap)).alias("slice")).agg(
        F.min(epoch_seconds()).alias("from"), F.max(epoch_seconds()).alias("to"),
        F.min(txn_ts()).alias("session_start"), F.max(txn_ts()).alias("session_end"),
        F.count("*").alias("txn_count"), F.sum(deposit).alias("deposits"), F.sum(cents()).alias("all"))
    in_order = Window.partitionBy("account_number").orderBy("slice")
    opens = F.coalesce(F.col("from") - F.lag("to").over(in_order) >= gap, F.lit(True))
    numbered = slices.withColumn("opens", opens.cast("int")).withColumn("session", F.sum("opens").over(in_order))
    return numbered.groupBy("account_number", "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("txn_count").alias("txn_count"), cents_to_decimal(F.sum("deposits")).alias("deposit_amount"),
        cents_to_decimal(F.sum("all") - F.sum("deposits")).alias("outflow_amount")).drop("session")


def deposit_holding_times(clean: DataFrame, slice_seconds: int = SLICE_SECONDS,
                          money_slice: int = MONEY_SLICE) -> DataFrame:
    """Per deposit, how much of it was spent and when, if money leaves in the order in which it came.

    All money that came into an account lies on one scale, in cents; a deposit is a stretch of it, and
    outgoing money is taken from the scale's start on. What was taken by some time is the sum of outgoing
    money, less what the account could not cover, which is how far its balance would have sunk below
    zero. A deposit is touched by the first transaction that takes beyond its first cent.
    """
    upto = (Window.unboundedPreceding, Window.currentRow)
    before = (Window.unboundedPreceding, -1)
    in_slice = Window.partitionBy("account_number", "slice").orderBy("txn_ts", "transaction_id").rowsBetween(*upto)
    rows = clean.select(
        "transaction_id", "account_number", txn_ts().alias("txn_ts"), signed_cents().alias("signed"),
        F.floor(epoch_seconds() / F.lit(slice_seconds)).alias("slice"))
    rows = rows.withColumns({"net": F.sum("signed").over(in_slice),
                             "paid_in": F.sum(F.greatest("signed", F.lit(0))).over(in_slice)})
    rows = rows.withColumn("lowest", F.min("net").over(in_slice))

    slices = Window.partitionBy("account_number").orderBy("slice").rowsBetween(*before)
    starts = rows.groupBy("account_number", "slice").agg(
        F.sum("signed").alias("net"), F.sum(F.greatest("signed", F.lit(0))).alias("paid_in"),
        F.min("net").alias("lowest"))
    starts = starts.withColumns({"net_before": F.coalesce(F.sum("net").over(slices), F.lit(0)),
                                 "paid_in_before": F.coalesce(F.sum("paid_in").over(slices), F.lit(0))})
    starts = starts.select("account_number", "slice", "net_before", "paid_in_before", F.least(
        F.lit(0), F.min(F.col("net_before") + F.col("lowest")).over(slices)).alias("lowest_before"))

    paid_in = F.col("paid_in_before") + F.col("paid_in")
    uncovered = F.least("lowest_before", F.col("net_before") + F.col("lowest"))
    taken = paid_in - (F.col("net_before") + F.col("net") - uncovered)
    # Places on the scale: where an outgoing transaction stopped, and a deposit's first and last cent.
    places = F.when(F.col("signed") < 0, F.array(F.struct(taken.alias("at"), F.lit(0).alias("kind")))).otherwise(
        F.array(F.struct((paid_in - F.col("signed") + 1).alias("at"), F.lit(1).alias("kind")),
                F.struct(paid_in.alias("at"), F.lit(2).alias("kind"))))
    placed = (rows.join(starts, ["account_number", "slice"])
              .select("transaction_id", "account_number", "txn_ts", "signed", F.inline(places))
              .withColumn("part", F.floor(F.col("at") / F.lit(money_slice))))

    spends = F.when(F.col("kind") == 0, F.struct("at", "txn_ts"))
    parts = placed.groupBy("account_number", "part").agg(
        F.min(spends).alias("first"), F.max(spends).alias("last"))
    account = Window.partitionBy("account_number")
    parts = parts.select(
        "account_number", "part", F.max("last").over(account)["at"].alias("taken"),
        F.last("first", ignorenulls=True).over(account.orderBy(F.desc("part")).rowsBetween(*before))["txn_ts"]
        .alias("later"))
    downwards = (Window.partitionBy("account_number", "part")
                 .orderBy(F.desc("at"), "kind", F.desc("txn_ts"), F.desc("transaction_id")).rowsBetween(*upto))
    reached = (placed.withColumn("next", F.last(spends["txn_ts"], ignorenulls=True).over(downwards))
               .where("kind > 0").join(parts, ["account_number", "part"])
               .withColumn("reached_at", F.coalesce("next", "later")))
    first_cent = F.max(F.when(F.col("kind") == 1, F.col("at")))
    amount = F.max("signed")
    spent = F.least(amount, F.greatest(F.lit(0), F.coalesce(F.max("taken"), F.lit(0)) - first_cent + 1))
    return reached.groupBy("transaction_id", "account_number", "txn_ts").agg(
        cents_to_decimal(amount, 18).alias("amount"), cents_to_decimal(spent, 18).alias("spent_amount"),
        F.max(F.when(F.col("kind") == 1, F.col("reached_at"))).alias("first_spent_at"),
        F.max(F.when(F.col("kind") == 2, F.col("reached_at"))).alias("emptied_at"))


def batch_amount_drift(clean: DataFrame) -> DataFrame:
    """Per ingest batch, the greatest difference between its distribution of amounts and the others'.

    That is the two-sample Kolmogorov-Smirnov distance, computed exactly. Rows are counted per batch and
    amount first; shares can differ most only at a batch's own amounts or just below them.
    """
    part = F.floor(F.col("c") / F.lit(AMOUNT_SLICE))
    counts = (clean.groupBy("ingest_batch", cents().alias("c")).agg(F.count("*").alias("n"))
              .withColumn("part", part))
    batch = Window.partitionBy("ingest_batch")
    before = (Window.unboundedPreceding, -1)
    starts = counts.groupBy("part", "ingest_batch").agg(F.sum("n").alias("n"))
    totals = starts.groupBy("part").agg(F.sum("n").alias("n_all"))  # one row for each slice of the amount scale
    totals = totals.select("part", F.coalesce(F.sum("n_all").over(Window.orderBy("part").rowsBetween(*before)), F.lit(0))
                           .alias("all_before"), F.sum("n_all").over(Window.partitionBy()).alias("all_rows"))
    starts = starts.join(totals, "part").select(
        "part", "ingest_batch", "all_before", "all_rows", F.sum("n").over(batch).alias("batch_rows"),
        F.coalesce(F.sum("n").over(batch.orderBy("part").rowsBetween(*before)), F.lit(0)).alias("own_before"))

    amounts = Window.partitionBy("part").orderBy("c")
    own = Window.partitionBy("part", "ingest_batch").orderBy("c").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumns({
        "all_upto": F.sum("n").over(amounts.rangeBetween(Window.unboundedPreceding, 0)),
        "all_below": F.coalesce(F.sum("n").over(amounts.rangeBetween(*before)), F.lit(0)),
        "own_upto": F.sum("n").over(own)})
    other_rows = F.col("all_rows") - F.col("batch_rows")

    def difference(own_rows, all_rows):
        own_rows, all_rows = F.col("own_before") + own_rows, F.col("all_before") + all_rows
        return F.abs(own_rows / F.col("batch_rows") - F.try_divide(all_rows - own_rows, other_rows))

    furthest = F.max(F.greatest(difference(F.col("own_upto"), F.col("all_upto")),
                                difference(F.col("own_upto") - F.col("n"), F.col("all_below"))))
    found = counts.join(starts, ["part", "ingest_batch"]).groupBy("ingest_batch").agg(
        F.max("batch_rows").alias("batch_rows"), F.max(other_rows).alias("other_rows"), furthest.alias("distance"))
    limit = 1.63 * F.sqrt(1 / F.col("batch_rows") + F.try_divide(F.lit(1), "other_rows")) + 0.005
    return found.withColumn("drifted", F.coalesce(F.col("distance") > limit, F.lit(False)))


def best_cuts(counts: np.ndarray, penalty: float) -> list[list[int]]:
    """Where to cut each row of daily counts into periods of even activity.

    The cuts make the sum of n * ln(n / days) over the periods greatest, less ``penalty`` a cut. Of
    sums that differ by less than 1e-6, the one with the fewest and then the earliest cuts counts.
    """
    n_rows, days = counts.shape
    upto = np.concatenate([np.zeros((n_rows, 1)), counts.cumsum(axis=1)], axis=1)
    period = np.full((n_rows, days + 1, days + 1), -np.inf)  # by first day and the day after the last
    for first in range(days):
        for end in range(first + 1, days + 1):
            n = upto[:, end] - upto[:, first]
            period[:, first, end] = n * np.log(np.maximum(n, 1) / (end - first))
    rest = [period[:, :, days]]  # greatest sums from a day on, with 0, 1, 2 ... cuts
    for _ in range(days - 1):
        rest.append((period + rest[-1][:, None, :]).max(axis=2))
    totals = np.stack([sums[:, 0] - penalty * n for n, sums in enumerate(rest)], axis=1)
    enough = totals.max(axis=1) - 1e-6
    n_cuts = (totals > enough[:, None]).argmax(axis=1)
    rows, found = np.arange(n_rows), [[] for _ in range(n_rows)]
    day, total = np.zeros(n_rows, int), -penalty * n_cuts
    rest = np.stack(rest)
    for cut in range(1, days):
        rows = rows[n_cuts[rows] >= cut]
        sums = total[rows, None] + period[rows, day[rows]] + rest[n_cuts[rows] - cut, rows]
        at = (sums > enough[rows, None]).argmax(axis=1)
        total[rows] += period[rows, day[rows], at]
        day[rows] = at
        for row, place in zip(rows.tolist(), at.tolist()):
            found[row].append(place)
    return found


def account_activity_shifts(clean: DataFrame, penalty: float = 6.0, first_day: str = FIRST_DAY,
                            days: int = DAYS) -> DataFrame:
    """Days on which an account's daily number of transactions changed to a lastingly different level."""
    @F.arrow_udf(ArrayType(IntegerType()))
    def cuts(counts: pa.Array) -> pa.Array:
        rows = counts.flatten().to_numpy().reshape(-1, days).astype(float)
        found = [c for at in range(0, len(rows), 1000) for c in best_cuts(rows[at:at + 1000], penalty)]
        return pa.array(found, pa.list_(pa.int32()))

    day = F.datediff(txn_date(), F.lit(first_day).cast("date"))
    daily = clean.groupBy("account_number").agg(F.array(*[F.count_if(day == d) for d in range(days)]).alias("counts"))
    bounds = F.concat(F.array(F.lit(0)), cuts("counts"), F.array(F.lit(days)))
    cut = F.explode(F.sequence(F.lit(1), F.size("bounds") - 2)).alias("i")

    def rate(first, end):
        return F.aggregate(F.slice("counts", first + 1, end - first), F.lit(0).cast("long"), lambda a, b: a + b) / (end - first)

    before, at, after = (F.get("bounds", F.col("i") + step) for step in (-1, 0, 1))
    return (daily.withColumn("bounds", bounds).where(F.size("bounds") > 2).select("*", cut)
            .select("account_number", F.date_add(F.lit(first_day).cast("date"), at).alias("change_date"),
                    rate(before, at).alias("rate_before"), rate(at, after).alias("rate_after")))


# DuckDB reference SQL over bank_transactions, each starting from the clean rows.
ACCOUNT_SESSIONS_SQL = CLEAN_SQL + """,
seq AS (SELECT account_number, transaction_timestamp::TIMESTAMP AS t, transaction_type, amount::DECIMAL(18,2) AS a,
               coalesce(transaction_timestamp::TIMESTAMP - lag(transaction_timestamp::TIMESTAMP) OVER w
                        >= INTERVAL 3600 SECOND, true)::INT AS opens, transaction_id
        FROM clean WINDOW w AS (PARTITION BY account_number ORDER BY transaction_timestamp::TIMESTAMP, transaction_id)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY account_number ORDER BY t, transaction_id) AS session FROM seq)
SELECT account_number, min(t) AS session_start, max(t) AS session_end, count(*)::BIGINT AS txn_count,
       coalesce(sum(a) FILTER (transaction_type = 'DEPOSIT'), 0)::DECIMAL(22,2) AS deposit_amount,
       coalesce(sum(a) FILTER (transaction_type <> 'DEPOSIT'), 0)::DECIMAL(22,2) AS outflow_amount
FROM numbered GROUP BY account_number, session
"""

BATCH_AMOUNT_DRIFT_SQL = CLEAN_SQL + """,
batches AS (SELECT ingest_batch, count(*) AS n, (SELECT count(*) FROM clean) - count(*) AS m FROM clean GROUP BY 1),
counts AS (SELECT b.ingest_batch, b.n, b.m, c.amount, count(*) FILTER (c.ingest_batch = b.ingest_batch) AS own,
                  count(*) FILTER (c.ingest_batch <> b.ingest_batch) AS other
           FROM batches b CROSS JOIN clean c GROUP BY ALL),
shares AS (SELECT *, abs(sum(own) OVER w / n - sum(other) OVER w / nullif(m, 0)) AS difference
           FROM counts WINDOW w AS (PARTITION BY ingest_batch ORDER BY amount))
SELECT ingest_batch, n::BIGINT AS batch_rows, m::BIGINT AS other_rows, max(difference)::DOUBLE AS distance,
       coalesce(max(difference) > 1.63 * sqrt(1 / n + 1 / nullif(m, 0)) + 0.005, false) AS drifted
FROM shares GROUP BY ingest_batch, n, m
"""
