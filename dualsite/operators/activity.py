"""Account and period analytics over the clean transaction snapshot.

Inputs are clean rows (see ``cleaning.clean_transactions``). Amounts are summed as whole cents in
``bigint`` and shown as decimals, so totals are exact and the sums stay in fast fixed-width
aggregation buffers.

Per-account sequence jobs (running balance, gaps, bursts, repeats) never put one account's whole
history into one task: an account may hold a large share of all rows. They split each account's
timeline into fixed time slices, work inside a slice, and connect slices through a small
per-(account, slice) summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dualsite.functions.rules import (OUTFLOW_TYPES, cents, cents_to_decimal, epoch_seconds,
                                      signed_cents, txn_date, txn_ts)
from dualsite.operators.cleaning import CLEAN_SQL

# Width in seconds of the time slices that split an account's timeline.
SLICE_SECONDS = 3600


def daily_account_summary(clean: DataFrame) -> DataFrame:
    """Per (account, day): transactions, money in, money out and net flow, exact to the cent."""
    c = cents()
    deposit = F.sum(F.when(F.col("transaction_type") == "DEPOSIT", c).otherwise(0))
    outflow = F.sum(F.when(F.col("transaction_type").isin(*OUTFLOW_TYPES), c).otherwise(0))
    agg = (clean.groupBy("account_number", txn_date().alias("txn_date"))
           .agg(F.count(F.lit(1)).alias("txn_count"), deposit.alias("d"), outflow.alias("o")))
    return agg.select("account_number", "txn_date", "txn_count",
                      cents_to_decimal(F.col("d"), 20).alias("deposit_amount"),
                      cents_to_decimal(F.col("o"), 20).alias("outflow_amount"),
                      cents_to_decimal(F.col("d") - F.col("o"), 20).alias("net_amount"))


def daily_type_totals(clean: DataFrame) -> DataFrame:
    """Per (day, type): count, exact total, least, greatest and mean amount."""
    return (clean.groupBy(txn_date().alias("txn_date"), "transaction_type")
            .agg(F.count(F.lit(1)).alias("txn_count"), F.sum(cents()).alias("c"),
                 F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"))
            .select("txn_date", "transaction_type", "txn_count",
                    cents_to_decimal(F.col("c"), 20).alias("total_amount"),
                    "min_amount", "max_amount",
                    (F.col("c") / F.col("txn_count") / 100).alias("avg_amount")))


def hourly_volume(clean: DataFrame) -> DataFrame:
    """Per (hour of day as written, type): count and exact total."""
    hour = F.substring("transaction_timestamp", 12, 2).cast("int").alias("hour_of_day")
    return (clean.groupBy(hour, "transaction_type")
            .agg(F.count(F.lit(1)).alias("txn_count"), F.sum(cents()).alias("c"))
            .select("hour_of_day", "transaction_type", "txn_count",
                    cents_to_decimal(F.col("c")).alias("total_amount")))


def amount_histogram(clean: DataFrame, width: int = 10000) -> DataFrame:
    """Per (type, fixed-width amount bucket): count and exact total."""
    bucket = (F.floor(cents() / F.lit(width * 100)) * width).cast("long").alias("bucket_start")
    return (clean.groupBy("transaction_type", bucket)
            .agg(F.count(F.lit(1)).alias("txn_count"), F.sum(cents()).alias("c"))
            .select("transaction_type", "bucket_start", "txn_count",
                    cents_to_decimal(F.col("c")).alias("total_amount")))


def type_mix_by_account(clean: DataFrame) -> DataFrame:
    """Per account: transaction count and the share of each type."""
    typ = F.col("transaction_type")
    n = F.count(F.lit(1))
    shares = [(F.count_if(typ == t) / n).alias(f"{t.lower()}_share")
              for t in ("DEPOSIT", "WITHDRAWAL", "TRANSFER", "PAYMENT")]
    return clean.groupBy("account_number").agg(n.alias("txn_count"), *shares)


def top_accounts_by_volume(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the greatest total amount moved (every type positive).

    Totals are pre-aggregated per account; the top k are taken per partition and merged
    (``TakeOrderedAndProject``), so only k rows per partition reach the final sort.
    """
    totals = (clean.groupBy("account_number")
              .agg(F.sum(cents()).alias("c"), F.count(F.lit(1)).alias("txn_count")))
    top = totals.orderBy(F.col("c").desc(), F.col("account_number").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("c").desc(), F.col("account_number").asc()))
    return top.select(rank.cast("int").alias("rank"), "account_number",
                      cents_to_decimal(F.col("c")).alias("total_amount"), "txn_count")


def _timeline(clean: DataFrame, slice_seconds: int) -> DataFrame:
    s = epoch_seconds()
    return clean.select("transaction_id", "account_number", "transaction_type", "amount",
                        txn_ts().alias("txn_ts"), s.alias("s"),
                        F.floor(s / F.lit(slice_seconds)).cast("long").alias("slice"))


def account_running_balance(clean: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Net position of the account after each transaction, in (time, id) order.

    Slice totals are prefix-summed per account (a few rows per account), joined back as the
    opening offset of each slice, and the running sum inside a slice is a window partitioned by
    (account, slice), the same keys as the join, so no further shuffle is needed.
    """
    base = _timeline(clean, slice_seconds).withColumn("signed", signed_cents())
    before = Window.partitionBy("account_number").orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (base.groupBy("account_number", "slice").agg(F.sum("signed").alias("slice_total"))
               .withColumn("offset", F.coalesce(F.sum("slice_total").over(before), F.lit(0)))
               .select("account_number", "slice", "offset"))
    inside = Window.partitionBy("account_number", "slice").orderBy("txn_ts", "transaction_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.col("offset") + F.sum("signed").over(inside)
    return (base.join(offsets, ["account_number", "slice"])
            .select("transaction_id", "account_number", "txn_ts",
                    cents_to_decimal(F.col("signed"), 18).alias("signed_amount"),
                    cents_to_decimal(running, 22).alias("running_net")))


def end_of_day_positions(clean: DataFrame, end_date: str = "2025-06-13") -> DataFrame:
    """Per account and calendar day from its first transaction through ``end_date``: position
    (net of all signed amounts up to that day) and that day's transaction count.

    Transactions are pre-aggregated per (account, day) before the calendar is built, so the
    window that carries positions over quiet days sees one row per account-day.
    """
    daily = (clean.groupBy("account_number", txn_date().alias("position_date"))
             .agg(F.sum(signed_cents()).alias("net"), F.count(F.lit(1)).alias("n")))
    end = F.lit(end_date).cast("date")
    calendar = (daily.groupBy("account_number").agg(F.min("position_date").alias("first"))
                .where(F.col("first") <= end)
                .select("account_number",
                        F.explode(F.sequence("first", end, F.expr("interval 1 day")))
                        .alias("position_date")))
    upto = Window.partitionBy("account_number").orderBy("position_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (calendar.join(daily, ["account_number", "position_date"], "left")
            .select("account_number", "position_date",
                    cents_to_decimal(F.sum(F.coalesce("net", F.lit(0))).over(upto))
                    .alias("position"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("day_count")))


def account_inactivity_gaps(clean: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Per account with two or more transactions: the longest gap between consecutive
    transactions (earliest such gap on ties), with its two ends.

    Gaps inside a time slice come from ``lag`` within (account, slice); gaps that cross slices
    join the last transaction of one non-empty slice to the first of the next, from a
    per-(account, slice) summary.
    """
    base = _timeline(clean, slice_seconds).select("account_number", "txn_ts", "s", "slice")
    w = Window.partitionBy("account_number", "slice").orderBy("s")
    inside = (base.withColumn("ps", F.lag("s").over(w)).withColumn("pt", F.lag("txn_ts").over(w))
              .where(F.col("ps").isNotNull())
              .select("account_number", (F.col("s") - F.col("ps")).alias("gap"),
                      F.col("pt").alias("gap_start"), F.col("txn_ts").alias("gap_end")))
    bounds = base.groupBy("account_number", "slice").agg(
        F.min("s").alias("lo"), F.max("s").alias("hi"),
        F.min("txn_ts").alias("lo_t"), F.max("txn_ts").alias("hi_t"))
    ws = Window.partitionBy("account_number").orderBy("slice")
    across = (bounds.withColumn("phi", F.lag("hi").over(ws))
              .withColumn("phi_t", F.lag("hi_t").over(ws))
              .where(F.col("phi").isNotNull())
              .select("account_number", (F.col("lo") - F.col("phi")).alias("gap"),
                      F.col("phi_t").alias("gap_start"), F.col("lo_t").alias("gap_end")))
    best = F.min(F.struct((-F.col("gap")).alias("neg"), "gap_start", "gap_end")).alias("b")
    return (inside.unionByName(across).groupBy("account_number").agg(best)
            .select("account_number", (-F.col("b.neg")).cast("long").alias("longest_gap_seconds"),
                    F.col("b.gap_start").alias("gap_start"), F.col("b.gap_end").alias("gap_end")))


def velocity_alerts(clean: DataFrame, window: int = 3600, min_count: int = 5) -> DataFrame:
    """Per account and distinct transaction time t: transactions in [t, t + window), reported
    when at least ``min_count``.

    Time is cut into slices of ``window`` seconds. A window starting in slice k ends inside
    slice k + 1, so each second with transactions is copied once into the previous slice; a range frame partitioned by
    (account, slice) then counts exactly, without one account's history in one task.
    """
    base = (_timeline(clean, window).groupBy("account_number", "txn_ts", "s", "slice")
            .agg(F.count(F.lit(1)).alias("n")))
    copies = F.explode(F.array(
        F.struct(F.col("slice").alias("k"), F.lit(True).alias("own")),
        F.struct((F.col("slice") - 1).alias("k"), F.lit(False).alias("own")))).alias("c")
    placed = base.select("account_number", "txn_ts", "s", "n", copies).select(
        "account_number", "txn_ts", "s", "n", "c.k", "c.own")
    frame = Window.partitionBy("account_number", "k").orderBy("s").rangeBetween(0, window - 1)
    counted = placed.withColumn("txn_count", F.sum("n").over(frame))
    return (counted.where(F.col("own") & (F.col("txn_count") >= min_count))
            .select("account_number", F.col("txn_ts").alias("window_start"), "txn_count"))


def rapid_repeat_payments(clean: DataFrame, max_gap: int = 120) -> DataFrame:
    """Pairs of transactions with equal account, type and amount, different ids, at most
    ``max_gap`` seconds apart; each pair once, earlier one first (by time, then id).

    A band join: rows are keyed by (account, type, cents, time slice of ``max_gap`` seconds) and
    each right-hand row is offered to its own and the previous slice, so only neighbours within
    one slice width meet, never all pairs of an account.
    """
    width = max(int(max_gap), 1)
    base = _timeline(clean, width).withColumn("c", cents())
    left = base.select(F.col("transaction_id").alias("first_id"), "account_number",
                       "transaction_type", "c", F.col("s").alias("ls"), "slice")
    right = base.select(F.col("transaction_id").alias("second_id"), "account_number",
                        "transaction_type", "c", F.col("s").alias("rs"),
                        F.explode(F.array(F.col("slice"), F.col("slice") - 1)).alias("slice"))
    pairs = left.join(right, ["account_number", "transaction_type", "c", "slice"])
    earlier = (F.col("ls") < F.col("rs")) | (
        (F.col("ls") == F.col("rs")) & (F.col("first_id") < F.col("second_id")))
    return (pairs.where(earlier & (F.col("rs") - F.col("ls") <= max_gap))
            .select("first_id", "second_id", "account_number",
                    (F.col("rs") - F.col("ls")).cast("long").alias("seconds_apart")))


# DuckDB reference SQL over bank_transactions, each starting from the clean rows.
DAILY_ACCOUNT_SUMMARY_SQL = CLEAN_SQL + """
SELECT account_number, substr(transaction_timestamp, 1, 10)::DATE AS txn_date, count(*)::BIGINT AS txn_count,
       coalesce(sum(amount::DECIMAL(18,2)) FILTER (transaction_type = 'DEPOSIT'), 0)::DECIMAL(20,2) AS deposit_amount,
       coalesce(sum(amount::DECIMAL(18,2)) FILTER (transaction_type <> 'DEPOSIT'), 0)::DECIMAL(20,2) AS outflow_amount,
       (coalesce(sum(amount::DECIMAL(18,2)) FILTER (transaction_type = 'DEPOSIT'), 0)
        - coalesce(sum(amount::DECIMAL(18,2)) FILTER (transaction_type <> 'DEPOSIT'), 0))::DECIMAL(20,2) AS net_amount
FROM clean GROUP BY 1, 2
"""

DAILY_TYPE_TOTALS_SQL = CLEAN_SQL + """
SELECT substr(transaction_timestamp, 1, 10)::DATE AS txn_date, transaction_type, count(*)::BIGINT AS txn_count,
       sum(amount::DECIMAL(18,2))::DECIMAL(20,2) AS total_amount, min(amount) AS min_amount,
       max(amount) AS max_amount, (sum(amount::DECIMAL(18,2)) / count(*))::DOUBLE AS avg_amount
FROM clean GROUP BY 1, 2
"""

HOURLY_VOLUME_SQL = CLEAN_SQL + """
SELECT substr(transaction_timestamp, 12, 2)::INT AS hour_of_day, transaction_type, count(*)::BIGINT AS txn_count,
       sum(amount::DECIMAL(18,2))::DECIMAL(22,2) AS total_amount
FROM clean GROUP BY 1, 2
"""

AMOUNT_HISTOGRAM_SQL = CLEAN_SQL + """
SELECT transaction_type, (floor(amount::DECIMAL(18,2) / 10000) * 10000)::BIGINT AS bucket_start,
       count(*)::BIGINT AS txn_count, sum(amount::DECIMAL(18,2))::DECIMAL(22,2) AS total_amount
FROM clean GROUP BY 1, 2
"""

TYPE_MIX_BY_ACCOUNT_SQL = CLEAN_SQL + """
SELECT account_number, count(*)::BIGINT AS txn_count,
       avg((transaction_type = 'DEPOSIT')::INT)::DOUBLE AS deposit_share,
       avg((transaction_type = 'WITHDRAWAL')::INT)::DOUBLE AS withdrawal_share,
       avg((transaction_type = 'TRANSFER')::INT)::DOUBLE AS transfer_share,
       avg((transaction_type = 'PAYMENT')::INT)::DOUBLE AS payment_share
FROM clean GROUP BY 1
"""

TOP_ACCOUNTS_BY_VOLUME_SQL = CLEAN_SQL + """
SELECT row_number() OVER (ORDER BY sum(amount::DECIMAL(18,2)) DESC, account_number)::INT AS rank,
       account_number, sum(amount::DECIMAL(18,2))::DECIMAL(22,2) AS total_amount, count(*)::BIGINT AS txn_count
FROM clean GROUP BY account_number
ORDER BY rank LIMIT 10
"""

_SIGNED_SQL = """,
signed AS (
  SELECT transaction_id, account_number, transaction_timestamp::TIMESTAMP AS txn_ts,
         CASE WHEN transaction_type = 'DEPOSIT' THEN amount::DECIMAL(18,2) ELSE -amount::DECIMAL(18,2) END AS signed_amount
  FROM clean)
"""

ACCOUNT_RUNNING_BALANCE_SQL = CLEAN_SQL + _SIGNED_SQL + """
SELECT transaction_id, account_number, txn_ts, signed_amount,
       sum(signed_amount) OVER (PARTITION BY account_number ORDER BY txn_ts, transaction_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(22,2) AS running_net
FROM signed
"""

END_OF_DAY_POSITIONS_SQL = CLEAN_SQL + _SIGNED_SQL + """,
daily AS (SELECT account_number, txn_ts::DATE AS d, sum(signed_amount) AS net, count(*) AS n
          FROM signed GROUP BY 1, 2),
cal AS (SELECT account_number, unnest(generate_series(min(d), DATE '2025-06-13', INTERVAL 1 DAY))::DATE AS position_date
        FROM daily GROUP BY 1)
SELECT c.account_number, c.position_date,
       sum(coalesce(net, 0)) OVER (PARTITION BY c.account_number ORDER BY c.position_date)::DECIMAL(22,2) AS position,
       coalesce(n, 0)::BIGINT AS day_count
FROM cal c LEFT JOIN daily ON daily.account_number = c.account_number AND daily.d = c.position_date
"""

ACCOUNT_INACTIVITY_GAPS_SQL = CLEAN_SQL + """,
seq AS (SELECT account_number, transaction_timestamp::TIMESTAMP AS t,
               lead(transaction_timestamp::TIMESTAMP) OVER (PARTITION BY account_number ORDER BY transaction_timestamp::TIMESTAMP) AS nt
        FROM clean)
SELECT account_number, date_diff('second', t, nt)::BIGINT AS longest_gap_seconds, t AS gap_start, nt AS gap_end
FROM seq WHERE nt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_number ORDER BY date_diff('second', t, nt) DESC, t) = 1
"""

VELOCITY_ALERTS_SQL = CLEAN_SQL + """,
ts AS (SELECT account_number, transaction_timestamp::TIMESTAMP AS t FROM clean),
starts AS (SELECT DISTINCT account_number, t FROM ts)
SELECT s.account_number, s.t AS window_start, count(*)::BIGINT AS txn_count
FROM starts s JOIN ts ON ts.account_number = s.account_number
  AND ts.t >= s.t AND ts.t < s.t + INTERVAL 3600 SECOND
GROUP BY 1, 2 HAVING count(*) >= 5
"""

RAPID_REPEAT_PAYMENTS_SQL = CLEAN_SQL + """,
ts AS (SELECT transaction_id, account_number, transaction_type, amount, transaction_timestamp::TIMESTAMP AS t FROM clean)
SELECT a.transaction_id AS first_id, b.transaction_id AS second_id, a.account_number,
       date_diff('second', a.t, b.t)::BIGINT AS seconds_apart
FROM ts a JOIN ts b ON a.account_number = b.account_number AND a.transaction_type = b.transaction_type
  AND a.amount = b.amount AND a.transaction_id <> b.transaction_id
  AND (a.t < b.t OR (a.t = b.t AND a.transaction_id < b.transaction_id))
  AND b.t <= a.t + INTERVAL 120 SECOND
"""
