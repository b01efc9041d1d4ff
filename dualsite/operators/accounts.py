"""Jobs that combine transactions with the account master list.

Transactions are aggregated to the grain the report needs before they meet the account list,
so the join sees at most one row per account (or account-day) instead of every transaction, and a
hot account cannot skew it. Where every transaction must be kept (enrichment, issue flags), adaptive
execution broadcasts the account side if its measured size allows, and else splits hot accounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dualsite.functions.rules import (OUTFLOW_TYPES, cents, cents_to_decimal, normalized_status,
                                      txn_date, txn_ts)
from dualsite.functions.text import normalize_text
from dualsite.operators.cleaning import CLEAN_SQL, SNAPSHOT_COLUMNS


def enrich_transactions(clean: DataFrame, accounts: DataFrame) -> DataFrame:
    """Clean transactions with holder, branch, kind and normalised status of their account."""
    attrs = accounts.select("account_number", "holder_name", "branch_code", "account_kind",
                            normalized_status().alias("account_status"))
    return clean.join(attrs, "account_number", "left").select(
        *SNAPSHOT_COLUMNS, "holder_name", "branch_code", "account_kind", "account_status")


def branch_type_rollup(clean: DataFrame, accounts: DataFrame) -> DataFrame:
    """Counts and exact totals per (branch, type), per branch and overall.

    Transactions are first reduced to (account, type) totals, joined to the branch of each
    account, then rolled up with grouping sets.
    """
    per_account = (clean.groupBy("account_number", "transaction_type")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum(cents()).alias("c")))
    branches = accounts.select("account_number", "branch_code")
    joined = per_account.join(branches, "account_number")
    rolled = (joined.rollup("branch_code", "transaction_type")
              .agg(F.sum("n").alias("txn_count"), F.sum(F.col("c").cast("decimal(38,0)")).alias("c"),
                   F.grouping_id().alias("g")))
    level = (F.when(F.col("g") == 0, "branch_type").when(F.col("g") == 1, "branch")
             .otherwise("total"))
    return rolled.select(level.alias("level"), "branch_code", "transaction_type", "txn_count",
                         cents_to_decimal(F.col("c")).alias("total_amount"))


def daily_limit_breaches(clean: DataFrame, accounts: DataFrame) -> DataFrame:
    """Account-days whose money out (exact) exceeds the account's daily limit."""
    out = (clean.where(F.col("transaction_type").isin(*OUTFLOW_TYPES))
           .groupBy("account_number", txn_date().alias("txn_date"))
           .agg(F.sum(cents()).alias("c")))
    limits = accounts.where(F.col("daily_limit").isNotNull()).select("account_number",
                                                                       "daily_limit")
    outflow = cents_to_decimal(F.col("c"))
    return (out.join(limits, "account_number")
            .where(outflow.cast("double") > F.col("daily_limit"))
            .select("account_number", "txn_date", outflow.alias("outflow_amount"), "daily_limit"))


def inactive_account_activity(clean: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per (clean transaction, issue): before_open, after_close or frozen."""
    acc = accounts.select("account_number", normalized_status().alias("status"), "opened_at",
                          "closed_at")
    joined = clean.select("transaction_id", "account_number", txn_ts().alias("t")).join(acc, "account_number")
    status = F.col("status")
    issues = F.array(
        F.when(F.col("t") < F.col("opened_at"), F.lit("before_open")),
        F.when((status == "CLOSED") & F.col("closed_at").isNotNull()
               & (F.col("t") > F.col("closed_at")), F.lit("after_close")),
        F.when(status == "FROZEN", F.lit("frozen")))
    return (joined.select("transaction_id", "account_number", "status",
                          F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue")))


def orphan_account_rows(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Account numbers used by transactions that the account list lacks (exact text).

    Transactions are reduced per account number first, so the anti join compares one row per
    distinct number with the account list.
    """
    used = (transactions.where(F.col("account_number").isNotNull())
            .groupBy("account_number")
            .agg(F.count(F.lit(1)).alias("row_count"), F.min("landed_at").alias("first_landed_at")))
    return used.join(accounts.select("account_number"), "account_number", "left_anti")


def _shortened(text: Column, n: int) -> Column:
    """The distinct texts left after taking up to ``n`` characters out of ``text``."""
    def without_one(t: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1)))
        return F.transform(places, lambda i: F.concat(t.substr(F.lit(1), i - 1), t.substr(i + 1, F.length(t))))

    texts = F.array(text)
    for _ in range(n):
        texts = F.array_distinct(F.flatten(F.transform(texts, lambda t: F.array_append(without_one(t), t))))
    return texts


def suggest_account_numbers(transactions: DataFrame, accounts: DataFrame, max_distance: int = 2) -> DataFrame:
    """Accounts probably meant by the account numbers that the account list lacks.

    Two texts at most d edits apart become equal when up to d characters are taken out of each. So numbers
    meet accounts in an equality join on their shortened texts, and only those pairs are compared.
    A number that is only badly written meets its account as it stands. Numbers longer than any account
    could explain are not shortened.
    """
    known = accounts.where(F.col("account_number").isNotNull()).select(F.col("account_number").alias("known"))
    longest = known.agg(F.max(F.length("known"))).scalar()
    unknown = (orphan_account_rows(transactions, accounts).select("account_number", "row_count")
               .withColumn("text", normalize_text(F.col("account_number"))))
    tried = F.when(F.col("known").isNotNull() | (F.length("text") > longest + max_distance), F.array("text")
                   ).otherwise(_shortened(F.col("text"), max_distance))
    tries = unknown.join(known, F.col("text") == F.col("known"), "left").select(
        "account_number", "row_count", "text", F.explode(tried).alias("short"))
    shortened = known.select("known", F.explode(_shortened(F.col("known"), max_distance)).alias("short"))
    distance = F.levenshtein("text", "known")
    found = tries.join(shortened, "short", "left").groupBy("account_number", "row_count").agg(
        F.collect_set(F.when(distance <= max_distance, F.struct(distance.alias("distance"), "known"))).alias("found"))
    nearest = F.filter("found", lambda f: f["distance"] == F.array_min("found")["distance"])
    return found.select("account_number", "row_count", F.explode_outer(nearest).alias("f")).select(
        "account_number", F.col("f.known").alias("suggested_account"), F.col("f.distance").alias("distance"), "row_count")


# DuckDB reference SQL; TRIM_STATUS trims Unicode white space and upper-cases.
TRIM_STATUS_SQL = ("upper(regexp_replace(status, '^[\\s\\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}"
                   "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+|[\\s\\x{0085}\\x{00A0}\\x{1680}"
                   "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+$', '', 'g'))")

ENRICH_TRANSACTIONS_SQL = CLEAN_SQL + f"""
SELECT c.*, a.holder_name, a.branch_code, a.account_kind, {TRIM_STATUS_SQL} AS account_status
FROM clean c LEFT JOIN accounts a ON a.account_number = c.account_number
"""

BRANCH_TYPE_ROLLUP_SQL = CLEAN_SQL + """
SELECT CASE grouping(branch_code, transaction_type) WHEN 0 THEN 'branch_type' WHEN 1 THEN 'branch' ELSE 'total' END AS level,
       branch_code, transaction_type, count(*)::BIGINT AS txn_count,
       sum(amount::DECIMAL(18,2))::DECIMAL(22,2) AS total_amount
FROM clean c JOIN accounts a USING (account_number)
GROUP BY ROLLUP (branch_code, transaction_type)
"""

DAILY_LIMIT_BREACHES_SQL = CLEAN_SQL + """
SELECT c.account_number, substr(transaction_timestamp, 1, 10)::DATE AS txn_date,
       sum(amount::DECIMAL(18,2))::DECIMAL(22,2) AS outflow_amount, any_value(a.daily_limit) AS daily_limit
FROM clean c JOIN accounts a USING (account_number)
WHERE transaction_type IN ('WITHDRAWAL', 'TRANSFER', 'PAYMENT') AND a.daily_limit IS NOT NULL
GROUP BY 1, 2
HAVING sum(amount::DECIMAL(18,2))::DOUBLE > any_value(a.daily_limit)
"""

INACTIVE_ACCOUNT_ACTIVITY_SQL = CLEAN_SQL + f""",
j AS (SELECT c.transaction_id, c.account_number, {TRIM_STATUS_SQL} AS status, a.opened_at, a.closed_at,
             c.transaction_timestamp::TIMESTAMP AS t
      FROM clean c JOIN accounts a USING (account_number))
SELECT transaction_id, account_number, status, 'before_open' AS issue FROM j WHERE t < opened_at
UNION ALL
SELECT transaction_id, account_number, status, 'after_close' FROM j
  WHERE status = 'CLOSED' AND closed_at IS NOT NULL AND t > closed_at
UNION ALL
SELECT transaction_id, account_number, status, 'frozen' FROM j WHERE status = 'FROZEN'
"""

ORPHAN_ACCOUNT_ROWS_SQL = """
SELECT account_number, count(*)::BIGINT AS row_count, min(landed_at) AS first_landed_at
FROM bank_transactions t
WHERE account_number IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_number = t.account_number)
GROUP BY 1
"""
