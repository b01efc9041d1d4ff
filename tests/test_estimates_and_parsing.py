"""Approximate jobs against exact answers, and text parsing against a plain-Python version."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import re
import unicodedata

import pytest

from comparing import duck
from dualsite.functions.text import STRIP_CHARS
from dualsite.plans import jobs

@pytest.mark.parametrize("tables_fixture", ["sf001", "odd"])
def test_distinct_accounts_within_five_percent(spark, request, tables_fixture):
    from dualsite.operators.cleaning import CLEAN_SQL
    tables = request.getfixturevalue(tables_fixture)
    exact = dict(duck(tables).execute(CLEAN_SQL + """
        SELECT substr(transaction_timestamp, 1, 10)::DATE, count(DISTINCT account_number)
        FROM clean GROUP BY 1""").fetchall())
    got = {r.txn_date: r.approx_accounts for r in
           jobs.approx_distinct_accounts_per_day(spark, tables).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("tables_fixture", ["sf001", "odd"])
def test_quantiles_within_two_percent(spark, request, tables_fixture):
    from dualsite.operators.cleaning import CLEAN_SQL
    tables = request.getfixturevalue(tables_fixture)
    amounts: dict[str, list[float]] = {}
    for t, a in duck(tables).execute(CLEAN_SQL + "SELECT transaction_type, amount FROM clean").fetchall():
        amounts.setdefault(t, []).append(a)
    got = {r.transaction_type: r for r in jobs.approx_amount_quantiles_by_type(spark, tables).collect()}
    assert set(got) == set(amounts)
    for t, values in amounts.items():
        values.sort()
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = values[max(0, math.ceil(q * len(values)) - 1)]
            assert abs(got[t][col] - exact) <= 0.02 * exact


@pytest.mark.parametrize("tables_fixture", ["sf001", "odd"])
def test_heavy_hitters_bounds(spark, request, tables_fixture):
    tables = request.getfixturevalue(tables_fixture)
    con = duck(tables)
    total = con.execute("SELECT count(*) FROM bank_transactions").fetchall()[0][0]
    counts = dict(con.execute("SELECT account_number, count(*) FROM bank_transactions "
                              "WHERE account_number IS NOT NULL GROUP BY 1").fetchall())
    got = {r.account_number: r.approx_rows for r in jobs.heavy_hitter_accounts(spark, tables).collect()}
    for acct, n in counts.items():
        if n >= 0.01 * total:
            assert acct in got
        if n < 0.009 * total:
            assert acct not in got
    for acct, est in got.items():
        assert abs(est - counts[acct]) <= 0.01 * counts[acct]
    assert "ACCT00007" in got


@pytest.mark.parametrize("tables_fixture", ["sf001", "odd"])
def test_fingerprints_agree_with_exact_comparison(spark, request, tables_fixture):
    tables = request.getfixturevalue(tables_fixture)
    exact = {r.ingest_batch: r.in_sync for r in jobs.batch_sync_status(spark, tables).collect()}
    approx = {r.ingest_batch: r.in_sync for r in jobs.approx_batch_fingerprints(spark, tables).collect()}
    assert exact == approx


def test_fingerprints_separate_swapped_nulls(spark):
    from dualsite.operators.compare import batch_fingerprints
    a = spark.createDataFrame([("b1", "x", None)], "ingest_batch string, p string, q string")
    b = spark.createDataFrame([("b1", None, "x")], "ingest_batch string, p string, q string")
    assert not batch_fingerprints(a, b).first()["in_sync"]
    assert batch_fingerprints(a, a).first()["in_sync"]


_ID = re.compile(r"TXN[0-9]{4,}\Z")
_ACCT = re.compile(r"ACCT[0-9]{5,}\Z")
_TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\Z")
_TYPES = {"DEPOSIT", "WITHDRAWAL", "TRANSFER", "PAYMENT"}


def _norm(v):
    return None if v is None else unicodedata.normalize("NFKC", v).strip(STRIP_CHARS).upper()


def _expected(row):
    tid, acct, typ, amount, ts = (_norm(row[0]), _norm(row[1]), _norm(row[2]), row[3], _norm(row[4]))
    ok_amount = (amount is not None and not math.isnan(amount) and 10000 <= amount <= 500000
                 and round(amount, 2) == amount)
    when = None
    if ts is not None and _TS.match(ts):
        try:
            when = dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            when = None
    return (tid if tid and _ID.match(tid) else None,
            acct if acct and _ACCT.match(acct) else None,
            typ if typ in _TYPES else None,
            decimal.Decimal(f"{amount:.2f}") if ok_amount else None,
            when, row[5], row[6])


def test_parse_matches_plain_python(spark, odd):
    import pyarrow.parquet as pq
    raw = pq.read_table(os.path.join(odd, "bank_transactions.parquet")).to_pylist()
    cols = ["transaction_id", "account_number", "transaction_type", "amount",
            "transaction_timestamp", "ingest_batch", "landed_at"]
    want = sorted((_expected([r[c] for c in cols]) for r in raw), key=repr)
    got = sorted((tuple(r) for r in jobs.parse_transactions(spark, odd).collect()), key=repr)
    assert len(got) == len(want) == len(raw)
    assert got == want


def test_parse_accepts_padding_and_full_width_forms(spark):
    from dualsite.operators.cleaning import parse_transactions
    # Made-up raw values for the test: padded, lower-case and full-width forms of valid fields.
    df = spark.createDataFrame(
        [(" txn0042​", " acct00012 ", "ｐａｙｍｅｎｔ", 10000.0, "２０２５-06-01 00:00:00 ",
          "2025-06-01", dt.datetime(2025, 6, 1, 10))],
        "transaction_id string, account_number string, transaction_type string, amount double, "
        "transaction_timestamp string, ingest_batch string, landed_at timestamp_ntz")
    r = parse_transactions(df).first()
    assert (r.transaction_id, r.account_number, r.transaction_type) == ("TXN0042", "ACCT00012", "PAYMENT")
    assert r.transaction_ts == dt.datetime(2025, 6, 1)


def test_column_profile_counts_against_duckdb(spark, odd):
    con = duck(odd)
    got = {r.column_name: r for r in jobs.column_profile(spark, odd).collect()}
    assert set(got) == {"transaction_id", "account_number", "transaction_type", "amount",
                        "transaction_timestamp", "ingest_batch", "landed_at"}
    for col in got:
        nulls, distinct = con.execute(
            f"SELECT count(*) - count({col}), count(DISTINCT {col}) FROM bank_transactions").fetchall()[0]
        assert (got[col].null_count, got[col].distinct_count) == (nulls, distinct), col
    lo, hi = con.execute("SELECT min(transaction_id), max(transaction_id) FROM bank_transactions").fetchall()[0]
    assert (got["transaction_id"].min_value, got["transaction_id"].max_value) == (lo, hi)
    lo, hi = con.execute("SELECT min(amount), max(amount) FROM bank_transactions WHERE NOT isnan(amount)").fetchall()[0]
    assert (float(got["amount"].min_value), float(got["amount"].max_value)) == (lo, hi)
