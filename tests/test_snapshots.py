"""Publication and replication edge cases: first copy, replacement, refusals and failures."""

from __future__ import annotations

import decimal
import os
import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DateType, DecimalType,
                               IntegerType, MapType, StringType, StructField, StructType)

from comparing import rows_of_spark
from dualsite.operators.compare import SchemaMismatch, compare
from dualsite.plans import replication
from dualsite.sources.generator import TRANSACTIONS, generate_transactions
from dualsite.sources.snapshot import count_rows, preview, read_back, scan, write_snapshot
from dualsite.sources.storage import Storage


def _rows(df):
    return sorted(rows_of_spark(df), key=repr)


def test_first_copy_and_replacement(spark, scratch):
    src = os.path.join(scratch, "primary", "t.parquet")
    dst = os.path.join(scratch, "secondary", "t.parquet")
    generate_transactions(spark, 50, seed=1).write.parquet(src)
    first = replication.replicate(spark, src, dst)
    assert (first.replaced, first.row_count) == (False, 50)
    spark.createDataFrame([(1, "x")], "a int, b string").write.mode("overwrite").parquet(src + "2")
    other = replication.replicate(spark, src + "2", dst)
    assert other.replaced and other.row_count == 1
    back = scan(spark, dst)
    assert back.columns == ["a", "b"] and _rows(back) == [(1, "x")]
    assert Storage(spark).exists(other.previous_uri)


def test_missing_source_leaves_target_untouched(spark, scratch):
    dst = os.path.join(scratch, "secondary")
    spark.range(3).write.parquet(dst)
    with pytest.raises(FileNotFoundError):
        replication.replicate(spark, os.path.join(scratch, "absent"), dst)
    assert scan(spark, dst).count() == 3


def test_empty_source_keeps_its_schema(spark, scratch):
    src, dst = os.path.join(scratch, "src"), os.path.join(scratch, "dst")
    spark.createDataFrame([], TRANSACTIONS).write.parquet(src)
    result = replication.replicate(spark, src, dst)
    assert result.row_count == 0
    back = scan(spark, dst)
    assert back.count() == 0 and [f.name for f in back.schema] == TRANSACTIONS.names


def test_wide_types_round_trip(spark, scratch):
    schema = StructType([
        StructField("d", DecimalType(18, 2)), StructField("day", DateType()),
        StructField("b", BinaryType()), StructField("ok", BooleanType()),
        StructField("s", StructType([StructField("x", IntegerType())])),
        StructField("a", ArrayType(StringType())), StructField("m", MapType(StringType(), IntegerType())),
    ])
    rows = [(decimal.Decimal("1.25"), dt.date(2025, 6, 1), b"\x00\x01", True, (7,), ["x", None],
             {"k": 1}),
            (None, None, None, None, None, None, None)]
    src, dst = os.path.join(scratch, "src"), os.path.join(scratch, "dst")
    spark.createDataFrame(rows, schema).write.parquet(src)
    replication.replicate(spark, src, dst, verify_rows=True)
    back = scan(spark, dst)
    assert back.schema.simpleString() == scan(spark, src).schema.simpleString()
    assert compare(scan(spark, src), back).first()["in_sync"]


def test_repeats_nulls_nan_and_non_ascii_keep_multiplicity(spark, scratch):
    rows = [("a", 1.0), ("a", 1.0), (None, None), ("ß ü 日本", float("nan")), ("ß ü 日本", float("nan"))]
    src, dst = os.path.join(scratch, "src"), os.path.join(scratch, "dst")
    spark.createDataFrame(rows, "s string, v double").write.parquet(src)
    replication.replicate(spark, src, dst, verify_rows=True)
    report = compare(scan(spark, src), scan(spark, dst)).first()
    assert (report["source_rows"], report["replica_rows"], report["in_sync"]) == (5, 5, True)


def test_swapped_null_is_one_missing_and_one_extra(spark):
    a = spark.createDataFrame([("a", None)], "x string, y string")
    b = spark.createDataFrame([(None, "a")], "x string, y string")
    r = compare(a, b).first()
    assert (r["missing_rows"], r["extra_rows"], r["in_sync"]) == (1, 1, False)


def test_stale_replica_with_equal_counts_is_not_in_sync(spark):
    r = compare(generate_transactions(spark, 100, seed=42),
                generate_transactions(spark, 100, seed=43)).first()
    assert r["source_rows"] == r["replica_rows"] == 100 and not r["in_sync"]


def test_drifted_orders_replica_is_detected(spark, sf001):
    orders = spark.read.parquet(os.path.join(sf001, "orders.parquet"))
    key = F.col("o_orderkey")
    replica = (orders.where(key % 100 != 0)
               .withColumn("o_totalprice", F.when(key % 100 == 1, F.col("o_totalprice") + 1)
                           .otherwise(F.col("o_totalprice")))
               .unionByName(orders.where(key % 100 == 2)))
    r = compare(orders, replica).first()
    assert tuple(r) == (15000, 15000, 300, 300, False)


def test_schema_mismatch_fails_before_rows(spark):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(1,)], "x bigint")
    with pytest.raises(SchemaMismatch):
        compare(a, b)


def test_mixed_file_schemas_are_merged(spark, scratch):
    src = os.path.join(scratch, "mixed")
    spark.createDataFrame([(1,)], "a int").write.mode("append").parquet(src)
    spark.createDataFrame([(2, "b")], "a int, b string").write.mode("append").parquet(src)
    spark.createDataFrame([(3, 1.5)], "a int, c double").write.mode("append").parquet(src)
    df = scan(spark, src)
    assert sorted(df.columns) == ["a", "b", "c"] and df.count() == 3
    dst = os.path.join(scratch, "mixed-copy")
    replication.replicate(spark, src, dst, verify_rows=True)
    assert sorted(scan(spark, dst).columns) == ["a", "b", "c"]


def test_partition_text_survives_with_an_explicit_schema(spark, scratch):
    src = os.path.join(scratch, "parted")
    spark.createDataFrame([(1,)], "v int").write.parquet(os.path.join(src, "p=007"))
    df = scan(spark, src, schema="v int, p string")
    assert df.collect()[0]["p"] == "007"
    dst = os.path.join(scratch, "parted-copy")
    replication.replicate(spark, src, dst, schema=StructType.fromDDL("v int, p string"),
                          partition_by=("p",))
    assert scan(spark, dst, schema="v int, p string").collect()[0]["p"] == "007"


@pytest.mark.parametrize("where", ["same", "inside", "above"])
def test_overlapping_paths_are_rejected(spark, scratch, where):
    src = os.path.join(scratch, "data", "t")
    spark.range(2).write.parquet(src)
    dst = {"same": src, "inside": os.path.join(src, "copy"), "above": os.path.join(scratch, "data")}[where]
    with pytest.raises(ValueError):
        replication.replicate(spark, src, dst)
    assert scan(spark, src).count() == 2


def test_failed_write_keeps_previous_snapshot(spark, scratch):
    dst = os.path.join(scratch, "dst")
    write_snapshot(spark.range(5), dst)
    bad = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("boom")))
                                 .otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        write_snapshot(bad, dst)
    assert sorted(r.id for r in scan(spark, dst).collect()) == [0, 1, 2, 3, 4]
    leftovers = [e.path for e in Storage(spark).list_dir(scratch) if "staging" in e.path]
    assert leftovers == []


def test_failed_check_keeps_previous_snapshot(spark, scratch):
    dst = os.path.join(scratch, "dst")
    write_snapshot(spark.range(5), dst)

    def refuse(staged):
        raise RuntimeError("refused")

    with pytest.raises(RuntimeError):
        write_snapshot(spark.range(9), dst, check=refuse)
    assert scan(spark, dst).count() == 5


def test_unfinished_source_is_rejected(spark, scratch):
    src, dst = os.path.join(scratch, "src"), os.path.join(scratch, "dst")
    spark.range(4).write.parquet(src)
    os.remove(os.path.join(src, "_SUCCESS"))
    spark.range(2).write.parquet(dst)
    with pytest.raises(replication.ReplicationError):
        replication.replicate(spark, src, dst, require_marker=True)
    assert scan(spark, dst).count() == 2


def test_count_rows_reads_fresh_storage(spark, scratch):
    dst = os.path.join(scratch, "dst")
    write_snapshot(spark.range(3), dst)
    assert count_rows(spark, dst).first()["row_count"] == 3
    write_snapshot(spark.range(8), dst)
    assert count_rows(spark, dst).first()["row_count"] == 8


def test_preview_is_repeatable(spark):
    df = generate_transactions(spark, 200, seed=5, partitions=7)
    first = preview(df, 5, ["transaction_id"]).collect()
    assert [r.transaction_id for r in first] == ["TXN0001", "TXN0002", "TXN0003", "TXN0004",
                                                 "TXN0005"]


def test_failed_validation_stops_before_the_replica(spark, scratch):
    primary, secondary = os.path.join(scratch, "p"), os.path.join(scratch, "s")
    write_snapshot(generate_transactions(spark, 10, seed=9), secondary)
    # Seven planted faults, made up for the test: a repeated id, a malformed id, an unknown
    # type, an amount below range, an impossible date, a missing amount, an extra row count.
    faults = spark.createDataFrame([
        ("TXN0001", "ACCT00001", "DEPOSIT", 10000.00, "2025-06-01 00:00:00"),
        ("T-102", "ACCT00001", "DEPOSIT", 10000.00, "2025-06-01 00:00:00"),
        ("TXN0103", "ACCT00021", "DEPOSIT", 10000.00, "2025-06-01 00:00:00"),
        ("TXN0104", "ACCT00001", "REFUND", 10000.00, "2025-06-01 00:00:00"),
        ("TXN0105", "ACCT00001", "DEPOSIT", 9999.99, "2025-06-01 00:00:00"),
        ("TXN0106", "ACCT00001", "DEPOSIT", 10000.00, "2025-06-31 00:00:00"),
        ("TXN0107", "ACCT00001", "DEPOSIT", None, "2025-06-13 23:59:59")], TRANSACTIONS)
    rows = generate_transactions(spark, 100, seed=42).unionByName(faults)
    stages = replication.ingest_and_replicate(spark, primary, secondary, n=100,
                                              generated=rows).collect()
    assert [(s.stage, s.ok) for s in stages] == [("ingest", True), ("validate_ingest", False)]
    assert scan(spark, secondary).count() == 10


def test_ingest_and_replicate_happy_path(spark, scratch):
    primary, secondary = os.path.join(scratch, "p"), os.path.join(scratch, "s")
    stages = replication.ingest_and_replicate(spark, primary, secondary, n=120, seed=3).collect()
    assert [s.stage for s in stages] == ["ingest", "validate_ingest", "replicate",
                                         "validate_replica"]
    assert all(s.ok for s in stages) and all(s.row_count == 120 for s in stages)


def test_failback_keeps_damaged_primary_aside(spark, scratch):
    replica, primary = os.path.join(scratch, "secondary"), os.path.join(scratch, "primary")
    write_snapshot(generate_transactions(spark, 30, seed=2), replica)
    write_snapshot(spark.createDataFrame([("junk",)], "x string"), primary)
    result = replication.failback_restore(spark, replica, primary)
    assert result.replaced and result.row_count == 30
    assert compare(scan(spark, replica), scan(spark, primary)).first()["in_sync"]
    assert scan(spark, result.previous_uri).collect()[0]["x"] == "junk"


def test_differing_staged_replica_is_never_published(spark, scratch, monkeypatch):
    primary, secondary = os.path.join(scratch, "p"), os.path.join(scratch, "s")
    write_snapshot(generate_transactions(spark, 10, seed=9), secondary)
    real = replication.compare

    def drifted(source, staged):
        return real(source, staged.limit(1))

    monkeypatch.setattr(replication, "compare", drifted)
    stages = replication.ingest_and_replicate(spark, primary, secondary, n=50, seed=3).collect()
    assert [(s.stage, s.ok) for s in stages][-2:] == [("replicate", False), ("validate_replica", False)]
    assert scan(spark, secondary).count() == 10


def test_partitioned_publication_keeps_rows_and_types(spark, sf0001, scratch):
    accounts = spark.read.parquet(os.path.join(sf0001, "accounts.parquet"))
    target = os.path.join(scratch, "accounts")
    write_snapshot(spark.createDataFrame([(1,)], "other int"), target)
    result = write_snapshot(accounts, target, partition_by=("account_kind",))
    assert result.replaced and result.row_count == accounts.count()
    back = read_back(spark, result, accounts.schema)
    assert back.dtypes == accounts.dtypes
    assert compare(accounts, back).first()["in_sync"]


def test_publication_report_as_a_dataframe(spark, scratch):
    target = os.path.join(scratch, "t")
    first = write_snapshot(spark.range(4), target).to_df(spark).first()
    second = write_snapshot(spark.range(6), target).to_df(spark).first()
    assert (first.replaced, first.row_count, second.replaced, second.row_count) == (False, 4, True, 6)


def test_a_source_that_went_missing_is_not_replaced_by_an_old_version(spark, scratch):
    src, dst = os.path.join(scratch, "src"), os.path.join(scratch, "dst")
    write_snapshot(spark.range(3), src)
    write_snapshot(spark.range(5), src)
    write_snapshot(spark.range(7), dst)
    os.rename(src, os.path.join(scratch, "elsewhere"))
    for job in (lambda: replication.replicate(spark, src, dst), lambda: scan(spark, src),
                lambda: replication.merge_batch(spark, src, spark.range(1))):
        with pytest.raises(FileNotFoundError):
            job()
    assert not os.path.exists(src) and scan(spark, dst).count() == 7


def test_a_reader_between_the_renames_changes_nothing(spark, scratch, monkeypatch):
    dst = os.path.join(scratch, "dst")
    write_snapshot(spark.range(3), dst)
    rename, read = Storage.rename, []

    def read_after(self, source, target):
        rename(self, source, target)
        if ".replaced-" in target:
            with pytest.raises(FileNotFoundError):
                scan(spark, dst)
            read.append(target)

    monkeypatch.setattr(Storage, "rename", read_after)
    assert write_snapshot(spark.range(5), dst).row_count == 5
    assert read and scan(spark, dst).count() == 5


def test_next_publication_finishes_one_killed_between_its_renames(spark, scratch, monkeypatch):
    dst = os.path.join(scratch, "dst")
    write_snapshot(spark.range(3), dst)
    rename = Storage.rename

    def killed(self, source, target):
        if ".staging-" in source or ".replaced-" in source:
            raise KeyboardInterrupt
        rename(self, source, target)

    with monkeypatch.context() as patch:
        patch.setattr(Storage, "rename", killed)
        with pytest.raises(KeyboardInterrupt):
            write_snapshot(spark.range(5), dst)
    assert not os.path.exists(dst)

    def refuse(staged):
        raise RuntimeError("refused")

    with pytest.raises(RuntimeError):
        write_snapshot(spark.range(9), dst, check=refuse)
    assert scan(spark, dst).count() == 5


def test_every_dataset_and_attempt_is_reported_when_a_source_is_unreadable(spark, scratch):
    good, bad = os.path.join(scratch, "good"), os.path.join(scratch, "bad")
    spark.range(4).write.parquet(good)
    spark.range(4).write.parquet(bad)
    for name in os.listdir(bad):
        if name.endswith(".parquet"):
            with open(os.path.join(bad, name), "r+b") as file:  # deliberately corrupted for the test
                file.write(b"\0" * 16)
                file.truncate(16)
    report = replication.multi_dataset_replication(
        spark, {"good": good, "bad": bad, "absent": bad + "-absent"}, os.path.join(scratch, "secondary"))
    assert {tuple(r) for r in report.collect()} == {
        ("good", 4, 4, True), ("bad", None, None, False), ("absent", None, None, False)}
    attempts = replication.retry_until_consistent(spark, bad, os.path.join(scratch, "copy"), max_attempts=2)
    assert [tuple(r) for r in attempts.collect()] == [(1, None, 0, False), (2, None, 0, False)]
