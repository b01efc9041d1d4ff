"""Multi-step jobs: incremental sync, compaction, batch merge, corrections, multi-dataset copy."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from dualsite.functions.text import normalize_text
from dualsite.operators.cleaning import SNAPSHOT_COLUMNS, clean_transactions
from dualsite.operators.compare import apply_change_set, change_set, compare, schema_drift
from dualsite.operators.ledger import apply_corrections
from dualsite.plans import jobs, replication
from dualsite.sources.snapshot import scan, write_snapshot
from dualsite.sources.storage import Storage


def _bank(spark, tables):
    return spark.read.parquet(os.path.join(tables, "bank_transactions.parquet"))


def _replica(spark, tables):
    return spark.read.parquet(os.path.join(tables, "replica_transactions.parquet"))


def test_incremental_sync_rewrites_only_changed_batches(spark, sf0001, scratch):
    primary, replica = _bank(spark, sf0001), _replica(spark, sf0001)
    uri = os.path.join(scratch, "replica")
    write_snapshot(replica, uri, partition_by=("ingest_batch",))
    storage = Storage(spark)
    before = {f.path: f.modified_ms for f in storage.data_files(uri)}
    actions = {r.ingest_batch: r.action for r in
               replication.incremental_sync(spark, primary, uri).collect()}
    assert {"copied", "unchanged"} <= set(actions.values())
    after = spark.read.schema(primary.schema).parquet(uri)
    assert compare(primary, after).first()["in_sync"]
    for path, mtime in before.items():
        batch = path.split("ingest_batch=")[1].split("/")[0]
        if actions.get(batch) == "unchanged":
            assert storage.exists(path)
    again = replication.incremental_sync(spark, primary, uri).collect()
    assert all(r.action == "unchanged" for r in again)


def test_incremental_sync_removes_batches_gone_from_primary(spark, sf0001, scratch):
    primary = _bank(spark, sf0001)
    uri = os.path.join(scratch, "replica")
    write_snapshot(primary, uri, partition_by=("ingest_batch",))
    trimmed = primary.where(F.col("ingest_batch") != "2025-06-03")
    actions = {r.ingest_batch: (r.action, r.rows_after) for r in
               replication.incremental_sync(spark, trimmed, uri).collect()}
    assert actions["2025-06-03"] == ("removed", 0)
    assert compare(trimmed, spark.read.schema(primary.schema).parquet(uri)).first()["in_sync"]


def test_compaction_keeps_rows_and_bounds_files(spark, sf0001, scratch):
    rows = _bank(spark, sf0001)
    uri = os.path.join(scratch, "small")
    write_snapshot(rows.repartition(20), uri)
    assert len(Storage(spark).data_files(uri)) == 20
    replication.compact(spark, uri, target_bytes=64 * 1024)
    files = Storage(spark).data_files(uri)
    total = sum(f.size for f in files)
    assert len(files) <= -(-total // (64 * 1024)) + 1
    assert compare(rows, scan(spark, uri)).first()["in_sync"]


def test_partitioned_compaction(spark, sf0001, scratch):
    rows = _bank(spark, sf0001)
    uri = os.path.join(scratch, "parted")
    write_snapshot(rows.repartition(12), uri, partition_by=("ingest_batch",))
    replication.compact(spark, uri, partition_by=("ingest_batch",), schema=rows.schema)
    files = Storage(spark).data_files(uri)
    parts = {f.path.split("ingest_batch=")[1].split("/")[0] for f in files}
    assert len(files) <= 1 + len(parts)
    assert compare(rows, spark.read.schema(rows.schema).parquet(uri)).first()["in_sync"]


def test_batch_merge_equals_clean_over_all_batches(spark, sf0001, scratch):
    rows = _bank(spark, sf0001)
    batch = "2025-06-05"
    uri = os.path.join(scratch, "clean")
    write_snapshot(clean_transactions(rows.where(F.col("ingest_batch") < batch)), uri)
    replication.merge_batch(spark, uri, rows.where(F.col("ingest_batch") == batch))
    want = clean_transactions(rows.where(F.col("ingest_batch") <= batch))
    assert compare(want, spark.read.parquet(uri)).first()["in_sync"]
    replication.merge_batch(spark, uri, rows.where(F.col("ingest_batch") == batch))
    assert compare(want, spark.read.parquet(uri)).first()["in_sync"]


def test_corrections_are_idempotent(spark, odd):
    clean = clean_transactions(_bank(spark, odd))
    feed = spark.read.parquet(os.path.join(odd, "txn_corrections.parquet"))
    once = apply_corrections(clean, feed)
    twice = apply_corrections(once, feed)
    assert compare(once, twice).first()["in_sync"]
    shuffled = feed.unionByName(feed).repartition(5)
    assert compare(once, apply_corrections(clean, shuffled)).first()["in_sync"]


def test_change_set_turns_replica_into_primary(spark, odd):
    p = clean_transactions(_bank(spark, odd))
    r = clean_transactions(_replica(spark, odd))
    keep = ["transaction_id", "account_number", "transaction_type", "amount", "transaction_timestamp"]
    upserted = apply_change_set(r.select(*keep), change_set(p, r))
    assert compare(p.select(*keep), upserted).first()["in_sync"]
    assert change_set(p, upserted).count() == 0


def test_multi_dataset_copy_reports_failures_and_keeps_old_replicas(spark, sf0001, scratch):
    secondary = os.path.join(scratch, "secondary")
    names = {"accounts": os.path.join(sf0001, "accounts.parquet"),
             "sync_runs": os.path.join(sf0001, "sync_runs.parquet"),
             "missing": os.path.join(scratch, "no-such-dataset")}
    write_snapshot(spark.range(3), os.path.join(secondary, "missing"))
    out = {r.dataset: r for r in
           replication.multi_dataset_replication(spark, names, secondary).collect()}
    assert out["accounts"].in_sync and out["sync_runs"].in_sync
    assert not out["missing"].in_sync and out["missing"].replica_rows == 3
    assert scan(spark, os.path.join(secondary, "missing")).count() == 3


def test_retry_stops_at_first_consistent_attempt(spark, sf0001, scratch):
    target = os.path.join(scratch, "replica")
    replication.replicate(spark, os.path.join(sf0001, "replica_transactions.parquet"), target)
    rows = replication.retry_until_consistent(
        spark, os.path.join(sf0001, "bank_transactions.parquet"), target).collect()
    assert [tuple(r) for r in rows] == [(1, 0, 0, True)]


def test_retry_reports_every_failed_attempt(spark, scratch, monkeypatch):
    src, target = os.path.join(scratch, "src"), os.path.join(scratch, "dst")
    spark.range(4).write.parquet(src)
    spark.range(2).write.parquet(target)

    def failing(*args, **kwargs):
        raise OSError("copy stopped")

    monkeypatch.setattr(replication, "replicate", failing)
    rows = replication.retry_until_consistent(spark, src, target, max_attempts=3).collect()
    assert [(r.attempt, r.in_sync) for r in rows] == [(1, False), (2, False), (3, False)]
    assert scan(spark, target).count() == 2


def test_replication_rejects_an_unfinished_source_on_request(spark, scratch):
    src = os.path.join(scratch, "src")
    spark.range(2).write.parquet(src)
    os.remove(os.path.join(src, "_SUCCESS"))
    with pytest.raises(replication.ReplicationError):
        replication.replicate(spark, src, os.path.join(scratch, "dst"), require_marker=True)


def test_incremental_sync_finishes_after_a_stop(spark, sf0001, scratch, monkeypatch):
    primary, replica = _bank(spark, sf0001), _replica(spark, sf0001)
    uri = os.path.join(scratch, "replica")
    write_snapshot(replica, uri, partition_by=("ingest_batch",))
    real_rename = Storage.rename
    calls = {"n": 0}

    def stop_after_three(self, src, dst):
        calls["n"] += 1
        if calls["n"] > 3:
            raise OSError("stopped")
        return real_rename(self, src, dst)

    monkeypatch.setattr(Storage, "rename", stop_after_three)
    with pytest.raises(OSError):
        replication.incremental_sync(spark, primary, uri)
    monkeypatch.setattr(Storage, "rename", real_rename)
    replication.incremental_sync(spark, primary, uri)
    assert compare(primary, spark.read.schema(primary.schema).parquet(uri)).first()["in_sync"]


def test_failed_compaction_keeps_the_old_files(spark, sf0001, scratch, monkeypatch):
    rows = _bank(spark, sf0001)
    uri = os.path.join(scratch, "small")
    write_snapshot(rows.repartition(6), uri)
    before = sorted(f.path for f in Storage(spark).data_files(uri))

    def refuse(source):
        def check(staged):
            raise replication.ReplicationError("refused")
        return check

    monkeypatch.setattr(replication, "replica_check", refuse)
    with pytest.raises(replication.ReplicationError):
        replication.compact(spark, uri, target_bytes=1 << 30)
    assert sorted(f.path for f in Storage(spark).data_files(uri)) == before


def test_corrections_job_rerun_is_a_no_op(spark, odd):
    from dualsite.plans import jobs
    first = jobs.apply_corrections(spark, odd)
    second = jobs.apply_corrections(spark, odd)
    assert compare(first, second).first()["in_sync"]


def test_incremental_sync_handles_a_null_batch(spark, scratch):
    rows = spark.createDataFrame([("a", "b1"), ("b", None), ("c", None)], "v string, ingest_batch string")
    uri = os.path.join(scratch, "replica")
    write_snapshot(rows.where(F.col("v") == "a"), uri, partition_by=("ingest_batch",))
    actions = {r.ingest_batch: r.action for r in replication.incremental_sync(spark, rows, uri).collect()}
    assert actions == {"b1": "unchanged", None: "copied"}
    assert compare(rows, spark.read.schema(rows.schema).parquet(uri)).first()["in_sync"]


def test_retry_never_publishes_a_differing_copy(spark, scratch, monkeypatch):
    src, target = os.path.join(scratch, "src"), os.path.join(scratch, "dst")
    spark.range(4).write.parquet(src)
    spark.range(2).write.parquet(target)
    write = replication.write_snapshot
    monkeypatch.setattr(replication, "write_snapshot",
                        lambda df, *args, **kwargs: write(df.selectExpr("id + 1 AS id"), *args, **kwargs))
    rows = replication.retry_until_consistent(spark, src, target, max_attempts=2).collect()
    assert [tuple(r) for r in rows] == [(1, 1, 1, False), (2, 1, 1, False)]
    assert sorted(r.id for r in scan(spark, target).collect()) == [0, 1]


@pytest.mark.parametrize("job", ["replicate_snapshot", "replicate_lineitem"])
def test_copy_jobs_refuse_an_altered_row(spark, sf0001, monkeypatch, job):
    write = replication.write_snapshot

    def altered(df, *args, **kwargs):
        first = df.columns[0]
        return write(df.withColumn(first, F.lit(None).cast(df.schema[first].dataType)), *args, **kwargs)

    monkeypatch.setattr(replication, "write_snapshot", altered)
    with pytest.raises(replication.ReplicationError):
        getattr(jobs, job)(spark, sf0001)


@pytest.mark.parametrize("step", ["merge", "compact", "overwrite"])
def test_rerun_after_a_kill_between_the_renames(spark, sf0001, scratch, step):
    target = os.path.join(scratch, "snapshot")
    rows = clean_transactions(_bank(spark, sf0001))
    write_snapshot(rows.select(*SNAPSHOT_COLUMNS), target)
    before = scan(spark, target).count()
    # Between its renames a publication leaves the old snapshot set aside and the new one staged.
    shutil.copytree(target, os.path.join(scratch, ".snapshot.staging-0123456789ab"))
    os.rename(target, os.path.join(scratch, ".snapshot.replaced-0123456789ab"))
    if step == "merge":
        replication.merge_batch(spark, target, _bank(spark, sf0001).limit(0))
    elif step == "compact":
        replication.compact(spark, target)
    else:
        assert write_snapshot(spark.range(before), target).replaced
    assert scan(spark, target).count() == before


def test_later_feeds_keep_later_changes(spark):
    image = "account_number string, transaction_type string, amount double, transaction_timestamp string"
    clean = spark.createDataFrame([(f"TXN000{i}", "A", "PAYMENT", 1.0, "t") for i in range(3)],
                                  f"transaction_id string, {image}")
    schema = f"change_id long, transaction_id string, op string, {image}"
    late = spark.createDataFrame([(9, "TXN0000", "UPDATE", "B", "PAYMENT", 9.0, "t")], schema)
    early = spark.createDataFrame([(5, "TXN0000", "UPDATE", "C", "PAYMENT", 5.0, "t"),
                                   (6, "TXN0001", "DELETE", None, None, None, None)], schema)
    one = apply_corrections(apply_corrections(clean, late), early)
    other = apply_corrections(apply_corrections(clean, early), late)
    rows = sorted(map(tuple, one.collect()))
    assert rows == sorted(map(tuple, other.collect()))
    assert [(r[0], r[3], r[5]) for r in rows] == [("TXN0000", 9.0, 9), ("TXN0002", 1.0, None)]


def test_line_separators_are_white_space(spark):
    values = [("TXN0042" + c,) for c in ("\u0085", "\u2028", "\u2029", "\n", "")]
    df = spark.createDataFrame(values, "v string").select(normalize_text(F.col("v")).alias("v"))
    assert {r.v for r in df.collect()} == {"TXN0042"}


def test_schema_drift(spark):
    primary = spark.createDataFrame([], "a int, b string, c double").schema
    replica = spark.createDataFrame([], "c double, a long, d date").schema
    rows = {r.column_name: (r.primary_type, r.replica_type, r.status)
            for r in schema_drift(primary, replica, spark).collect()}
    assert {name: row[2] for name, row in rows.items()} == {
        "a": "type_changed", "b": "only_primary", "c": "same", "d": "only_replica"}
    assert rows["b"][1] is None and rows["d"][0] is None
