"""Suggested accounts against all pairs, and what masked tables keep and hide."""

import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from dualsite.functions.text import normalize_value
from dualsite.operators import accounts, masking
from dualsite.plans import jobs


def edits(a, b):
    """Edit distance by the plain table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def all_pairs(transactions, known, most):
    found = set()
    for number in {t for t in transactions if t is not None} - {*known}:
        distances = {k: edits(normalize_value(number), k) for k in known}
        least = min(distances.values(), default=most + 1)
        n = transactions.count(number)
        found |= ({(number, k, d, n) for k, d in distances.items() if d == least} if least <= most
                  else {(number, None, None, n)})
    return found


def test_suggestions_for_the_table(spark, odd):
    used = [r[0] for r in jobs.table(spark, odd, "bank_transactions").select("account_number").collect()]
    known = [r[0] for r in jobs.table(spark, odd, "accounts").select("account_number").collect()]
    rows = jobs.suggest_account_numbers(spark, odd).collect()
    assert {tuple(r) for r in rows} == all_pairs(used, known, 2) and len({*rows}) == len(rows)


@pytest.mark.parametrize("most", [0, 1, 3])
def test_suggestions_for_odd_numbers(spark, most):
    """Numbers made up for the test, some deliberately corrupted."""
    known = ["ACCT00001", "ACCT00002", "ACCT10", "", "AB", "ÄÖ😀1"]
    used = ["acct00001", " ACCT00003", "ACCT0001", "TCCA00001", "ACCT00001", None, "x", "A" * 5000, "ACT0003",
            "\uff21CCT10", "äö1", "   ", "acct00001"]
    got = accounts.suggest_account_numbers(
        spark.createDataFrame([(u, None) for u in used], "account_number string, landed_at timestamp_ntz"),
        spark.createDataFrame([(k,) for k in known], "account_number string"), most).collect()
    assert {tuple(r) for r in got} == all_pairs(used, known, most) and len({*got}) == len(got)


def test_masked_tables_join_as_before(spark, odd):
    secret = "made up for the test"
    masked = jobs.publish_masked_snapshot(spark, odd, secret)
    folder = os.path.dirname(os.path.dirname(masked.inputFiles()[0]))
    master = spark.read.parquet(f"{folder}/masked_accounts")
    clean, accounts_table = jobs.clean_transactions(spark, odd), jobs.table(spark, odd, "accounts")
    assert "holder_name" not in master.columns and master.count() == accounts_table.count()
    columns = ["amount", "transaction_timestamp", "branch_code", "opened_at"]
    joined = masked.join(master, "account_token", "left").select(*columns)
    plain = clean.join(accounts_table, "account_number", "left").select(*columns)
    assert joined.exceptAll(plain).isEmpty() and plain.exceptAll(joined).isEmpty()
    assert masked.select("transaction_token").distinct().count() == clean.count()
    numbers = [r[0] for r in master.select("account_token").collect()]
    assert numbers == [r[0] for r in masking.mask_accounts(accounts_table, secret).select("account_token").collect()]


def test_tokens(spark):
    values = spark.createDataFrame([("ACCT00001",), ("ä",), ("",), (None,)], "v string")
    got = [r[0] for r in values.select(masking.token(F.col("v"), "account", "s")).collect()]
    key = hashlib.pbkdf2_hmac("sha256", b"s", masking.SALT + b"account", masking.ROUNDS)
    assert got == [hmac.new(key, v.encode(), "sha256").hexdigest() for v in ("ACCT00001", "ä", "")] + [None]
    other = [r[0] for r in values.select(masking.token(F.col("v"), "transaction", "s")).collect()]
    assert not {*got[:3]} & {*other}
    for missing in ("", None):
        with pytest.raises(ValueError):
            masking.token(F.col("v"), "account", missing)
