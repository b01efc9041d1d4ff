"""Generator properties and the rows seed 42 gives."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from comparing import assert_same_rows, rows_of_spark
from dualsite.functions.rules import TRANSACTION_TYPES
from dualsite.operators.cleaning import validate_transactions
from dualsite.sources.generator import TRANSACTIONS, bind_schema, generate_transactions

SEEDED_SQL = """
WITH idx AS (SELECT id FROM range(100) t(id)),
draws AS (
  SELECT id,
         ('0x' || substr(md5('42:account:' || id), 1, 15))::BIGINT AS d_account,
         ('0x' || substr(md5('42:type:'    || id), 1, 15))::BIGINT AS d_type,
         ('0x' || substr(md5('42:amount:'  || id), 1, 15))::BIGINT AS d_amount,
         ('0x' || substr(md5('42:day:'     || id), 1, 15))::BIGINT AS d_day,
         ('0x' || substr(md5('42:second:'  || id), 1, 15))::BIGINT AS d_second
  FROM idx)
SELECT printf('TXN%04d', id + 1), printf('ACCT%05d', d_account % 20 + 1),
       ['DEPOSIT', 'WITHDRAWAL', 'TRANSFER', 'PAYMENT'][d_type % 4 + 1],
       (1000000 + d_amount % 49000001)::DOUBLE / 100,
       strftime(TIMESTAMP '2025-06-01' + to_days((d_day % 13)::INT) + to_seconds(d_second % 86400),
                '%Y-%m-%d %H:%M:%S')
FROM draws
"""


def test_seeded_rows_match_reference_sql(spark):
    got = rows_of_spark(generate_transactions(spark, 100, seed=42))
    want = [tuple(r) for r in duckdb.connect().execute(SEEDED_SQL).fetchall()]
    assert_same_rows(got, want)
    first = sorted(got)[:3]
    assert first[0] == ("TXN0001", "ACCT00018", "PAYMENT", 358807.58, "2025-06-12 07:11:30")
    assert first[2] == ("TXN0003", "ACCT00008", "PAYMENT", 456624.78, "2025-06-09 14:09:18")


def test_seed_42_totals(spark):
    df = generate_transactions(spark, 100, seed=42)
    r = df.agg(F.sum(F.col("amount").cast("decimal(18,2)")).alias("s"),
               F.min("amount").alias("lo"), F.max("amount").alias("hi"),
               F.count_distinct("account_number").alias("a"),
               F.count_distinct("transaction_type").alias("t")).first()
    assert str(r["s"]) == "25012753.69" and r["lo"] == 14261.18 and r["hi"] == 499189.04
    assert (r["a"], r["t"]) == (20, 4)


def test_same_rows_for_any_partition_count_and_time_zone(spark):
    one = rows_of_spark(generate_transactions(spark, 500, seed=7, partitions=1))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        seven = rows_of_spark(generate_transactions(spark, 500, seed=7, partitions=7))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    assert sorted(one) == sorted(seven)


def test_different_seeds_differ(spark):
    a = set(rows_of_spark(generate_transactions(spark, 100, seed=1)))
    b = set(rows_of_spark(generate_transactions(spark, 100, seed=2)))
    assert len(a & b) < 5


def test_domains_and_unique_ids_past_four_digits(spark):
    df = generate_transactions(spark, 12000, seed=11, partitions=4)
    assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in TRANSACTIONS]
    report = {r.rule: r.violations for r in validate_transactions(df, 12000).collect()}
    assert all(v == 0 for v in report.values()), report
    assert df.where(F.col("transaction_id") == "TXN12000").count() == 1
    share = {r.transaction_type: r["count"] / 12000 for r in df.groupBy("transaction_type").count().collect()}
    assert set(share) == set(TRANSACTION_TYPES) and all(0.2 < v < 0.3 for v in share.values())


def test_bind_schema_by_position(spark):
    raw = spark.createDataFrame([(1, 2, "x", 3.5, "2025-06-01 00:00:00")],
                                "a bigint, b bigint, c string, d double, e string")
    bound = bind_schema(raw)
    assert [(f.name, f.dataType) for f in bound.schema] == [(f.name, f.dataType) for f in TRANSACTIONS]
    assert bound.first()["account_number"] == "2"
