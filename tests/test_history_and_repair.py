"""Transaction history, replayed quarantine and the site program, on whole tables and small made-up rows."""

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from comparing import assert_same_rows, rows_of_spark
from dualsite.operators import cleaning, ledger
from dualsite.plans import jobs, site_jobs

ROW = ("transaction_id string, account_number string, transaction_type string, amount double, "
       "transaction_timestamp string, ingest_batch string, landed_at timestamp_ntz")


@pytest.mark.parametrize("tables_fixture", ["sf001", "odd"])
def test_history_gives_every_snapshot(spark, request, tables_fixture):
    tables = request.getfixturevalue(tables_fixture)
    bt, feed = (jobs.table(spark, tables, t) for t in ("bank_transactions", "txn_corrections"))
    history = jobs.transaction_history(spark, tables).cache()
    for at in ("2025-06-03 11:00:00", "2025-06-10 00:00:00", "2099-01-01 00:00:00"):
        t = F.lit(at).cast("timestamp_ntz")
        held = history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))
        assert_same_rows(rows_of_spark(held.drop("valid_from", "valid_to")),
                         rows_of_spark(ledger.as_of_snapshot(bt, feed, at)))


def test_history_of_one_transaction(spark):
    """Made-up rows: a redelivered row, a change, a late older change, a delete and an insert."""
    day = [dt.datetime(2025, 6, d) for d in range(1, 10)]
    image = ("ACCT00001", "DEPOSIT", 20000.0, "2025-06-01 00:00:00")
    rows = [("TXN0001", *image, "2025-06-01", day[0]), ("TXN0001", *image, "2025-06-02", day[1])]
    changes = [(5, "UPDATE", "ACCT00002", day[2]), (4, "UPDATE", "ACCT00003", day[3]),
               (6, "DELETE", None, day[4]), (7, "INSERT", "ACCT00004", day[6])]
    feed = spark.createDataFrame(
        [(i, "TXN0001", op, account, "DEPOSIT", 20000.0, image[3], at) for i, op, account, at in changes],
        "change_id long, transaction_id string, op string, account_number string, transaction_type string, "
        "amount double, transaction_timestamp string, changed_at timestamp_ntz")
    got = ledger.transaction_history(spark.createDataFrame(rows, ROW), feed).orderBy("valid_from").collect()
    assert [(r.account_number, r.last_change_id, r.valid_from, r.valid_to) for r in got] == [
        ("ACCT00001", None, day[0], day[2]), ("ACCT00002", 5, day[2], day[4]), ("ACCT00004", 7, day[6], None)]


def test_deleted_transactions_stay_deleted(spark, odd):
    clean = jobs.clean_transactions(spark, odd)
    feed = jobs.table(spark, odd, "txn_corrections")
    middle = feed.approxQuantile("change_id", [0.5], 0)[0]
    older, newer = feed.where(F.col("change_id") < middle), feed.where(F.col("change_id") >= middle)
    deletes = ledger.standing_deletes(newer)
    assert not deletes.join(older.where("op <> 'DELETE'"), "transaction_id", "left_semi").isEmpty()
    late = older.unionByName(deletes, allowMissingColumns=True)
    got = ledger.apply_corrections(ledger.apply_corrections(clean, newer), late)
    assert_same_rows(rows_of_spark(got), rows_of_spark(ledger.apply_corrections(clean, feed)))


def test_replay_repairs_only_badly_written_rows(spark):
    """Made-up rows, some deliberately badly written."""
    first, later = dt.datetime(2025, 6, 1), dt.datetime(2025, 6, 2)
    good = ("ACCT00001", "DEPOSIT", 20000.0, "2025-06-01 00:00:00", "2025-06-01")
    rows = spark.createDataFrame([
        ("TXN0001", *good, first), (" txn0001\u00a0", *good, later),
        ("TXN0002", *good, first), ("txn0002", *good, first),
        ("\uff34XN0003", *good, first), ("TXN0004", "ACCT1", *good[1:], first)], ROW)
    repairs = cleaning.repair_quarantined(rows)
    got = {r.transaction_id: (r.landed_at, r.repaired) for r in cleaning.replay_quarantine(rows, repairs).collect()}
    assert got == {"TXN0001": (later, True), "TXN0002": (first, False), "TXN0003": (first, True)}


def test_replay_keeps_every_clean_id(spark, odd):
    ids = {r.transaction_id for r in cleaning.clean_transactions(jobs.table(spark, odd, "bank_transactions")).collect()}
    replayed = [r.transaction_id for r in jobs.replay_quarantine(spark, odd).collect()]
    assert len(replayed) == len(set(replayed)) and ids <= set(replayed)


def test_site_jobs_refuse_before_writing(spark, scratch, odd):
    settings = {"PRIMARY_DC": f"{scratch}/p/", "SECONDARY_DC": f"{scratch}/s", "HDFS_PATH": "/a/b/", "FILENAME": "/t"}
    assert site_jobs.dataset_uri(settings, "PRIMARY_DC") == f"{scratch}/p/a/b/t"
    with pytest.raises(FileNotFoundError):
        site_jobs.run(spark, ["ingest", "sync"], settings, f"{scratch}/absent")
    with pytest.raises(FileNotFoundError):
        site_jobs.run(spark, ["sync"], settings)
    with pytest.raises(ValueError, match="FILENAME"):
        site_jobs.run(spark, ["ingest"], settings | {"FILENAME": ""}, jobs.table_uri(odd, "bank_transactions"))
    assert os.listdir(scratch) == []


def test_settings_file_and_exit_status(scratch):
    path = os.path.join(scratch, "sites.env")
    with open(path, "w") as file:
        file.write("# sites\nPRIMARY_DC = /p  # first\nHDFS_PATH=/a\n\nFILENAME=t=1\n")
    assert site_jobs.read_settings(path) == {"PRIMARY_DC": "/p", "HDFS_PATH": "/a", "FILENAME": "t=1"}
    program = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "run_site_jobs.py")
    done = subprocess.run([sys.executable, program, "sync", "--settings", path], capture_output=True, text=True)
    assert done.returncode != 0 and "SECONDARY_DC" in done.stderr
