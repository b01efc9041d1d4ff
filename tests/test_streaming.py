"""Streaming jobs on small landing folders built by the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from comparing import rows_of_spark
from dualsite.operators.cleaning import clean_transactions, quarantine
from dualsite.operators.compare import compare
from dualsite.operators.ledger import apply_corrections
from dualsite.streaming import streams

COLUMNS = ("transaction_id string, account_number string, transaction_type string, amount double, "
           "transaction_timestamp string, ingest_batch string, landed_at timestamp_ntz")


def _land(spark, landing, batches):
    for rows in batches:
        spark.createDataFrame(rows, COLUMNS).coalesce(1).write.mode("append").parquet(landing)


def _row(tid, ts, batch, minute, acct="ACCT00001", typ="DEPOSIT", amount=10000.0):
    """A made-up transaction for the tests, landed ``minute`` minutes after its batch run."""
    landed = dt.datetime.fromisoformat(batch) + dt.timedelta(hours=10, minutes=minute)
    return (tid, acct, typ, amount, ts, batch, landed)


def test_replication_stream_restarts_without_loss_or_repeats(spark, scratch):
    landing, replica, ck = (os.path.join(scratch, p) for p in ("landing", "replica", "ck"))
    first = [[_row("TXN0001", "2025-06-01 01:00:00", "2025-06-01", 1)] * 2,
             [_row("TXN0002", "2025-06-01 02:00:00", "2025-06-02", 1)]]
    _land(spark, landing, first)
    schema = spark.read.parquet(landing).schema
    streams.replicate_stream(spark, landing, schema, replica, ck, files_per_trigger=1)
    assert spark.read.parquet(replica).count() == 3
    _land(spark, landing, [[_row(None, None, "2025-06-03", 1)]])
    streams.replicate_stream(spark, landing, schema, replica, ck, files_per_trigger=1)
    assert compare(spark.read.parquet(landing), spark.read.parquet(replica)).first()["in_sync"]


def test_ingest_stream_matches_batch_cleaning(spark, odd, scratch):
    rows = spark.read.parquet(os.path.join(odd, "bank_transactions.parquet"))
    landing = os.path.join(scratch, "landing")
    for batch in sorted(r[0] for r in rows.select("ingest_batch").distinct().collect()):
        rows.where(F.col("ingest_batch") == batch).coalesce(1).write.mode("append").parquet(landing)
    accepted, held = os.path.join(scratch, "accepted"), os.path.join(scratch, "quarantine")
    streams.ingest_stream(spark, landing, rows.schema, accepted, held, os.path.join(scratch, "ck"),
                          files_per_trigger=3)
    assert compare(clean_transactions(rows), streams.accepted_table(spark, accepted)).first()["in_sync"]
    assert compare(quarantine(rows), spark.read.parquet(held)).first()["in_sync"]


def test_corrections_stream_is_order_and_split_independent(spark, odd, scratch):
    feed = spark.read.parquet(os.path.join(odd, "txn_corrections.parquet"))
    clean = clean_transactions(spark.read.parquet(os.path.join(odd, "bank_transactions.parquet")))
    landing = os.path.join(scratch, "landing")
    shuffled = feed.unionByName(feed.sample(0.3, seed=3)).orderBy(F.rand(5))
    shuffled.repartition(5).write.parquet(landing)
    log = os.path.join(scratch, "log")
    streams.corrections_stream(spark, landing, feed.schema, log, os.path.join(scratch, "ck"),
                               files_per_trigger=1)
    got = streams.corrected_snapshot(spark, clean, log)
    assert compare(apply_corrections(clean, feed), got).first()["in_sync"]


def test_daily_totals_drop_rows_of_closed_days(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(spark, landing, [
        [_row("TXN0001", "2025-06-01 10:00:00", "2025-06-01", 1)],
        [_row("TXN0002", "2025-06-03 00:00:00", "2025-06-03", 1),
         _row("TXN0001", "2025-06-04 09:00:00", "2025-06-03", 2, amount=20000.0)],
        # Day 2025-06-01 ends at the watermark (06-03 00:00 minus one day): dropped.
        [_row("TXN0003", "2025-06-01 23:00:00", "2025-06-04", 1),
         _row("TXN0004", "2025-06-02 01:00:00", "2025-06-04", 2)],
        # TXN0003 was seen (and dropped), so this later delivery is ignored too.
        [_row("TXN0003", "2025-06-03 05:00:00", "2025-06-05", 1)],
    ])
    kept = os.path.join(scratch, "kept")
    schema = spark.read.parquet(landing).schema
    streams.daily_totals_stream(spark, landing, schema, kept, os.path.join(scratch, "ck"))
    got = sorted(rows_of_spark(streams.daily_totals(spark, kept)))
    assert got == [("ACCT00001", "2025-06-01", 1, "10000"), ("ACCT00001", "2025-06-02", 1, "10000"),
                   ("ACCT00001", "2025-06-03", 1, "10000")]


def test_velocity_alerts_flag_bursts(spark, scratch):
    landing = os.path.join(scratch, "landing")
    burst = [_row(f"TXN{i:04d}", f"2025-06-01 10:{i:02d}:00", "2025-06-01", i) for i in range(6)]
    calm = [_row("TXN0100", "2025-06-01 18:00:00", "2025-06-01", 30, acct="ACCT00002")]
    _land(spark, landing, [burst + calm])
    log = os.path.join(scratch, "alerts")
    schema = spark.read.parquet(landing).schema
    streams.velocity_alert_stream(spark, landing, schema, log, os.path.join(scratch, "ck"))
    alerts = streams.velocity_alerts(spark, log).collect()
    assert alerts and {a.account_number for a in alerts} == {"ACCT00001"}
    assert max(a.txn_count for a in alerts) == 6
    assert (dt.datetime(2025, 6, 1, 10, 0), dt.datetime(2025, 6, 1, 11, 0)) in {
        (a.window_start, a.window_end) for a in alerts}


def test_daily_totals_restart_gives_the_same_totals(spark, scratch):
    batches = [
        [_row("TXN0001", "2025-06-01 10:00:00", "2025-06-01", 1)],
        [_row("TXN0002", "2025-06-03 00:00:00", "2025-06-03", 1),
         _row("TXN0001", "2025-06-04 09:00:00", "2025-06-03", 2, amount=20000.0)],
        [_row("TXN0003", "2025-06-01 23:00:00", "2025-06-04", 1),
         _row("TXN0004", "2025-06-02 01:00:00", "2025-06-04", 2)],
        [_row("TXN0003", "2025-06-03 05:00:00", "2025-06-05", 1)],
    ]
    landing, kept, ck = (os.path.join(scratch, p) for p in ("landing", "kept", "ck"))
    _land(spark, landing, batches[:2])
    schema = spark.read.parquet(landing).schema
    streams.daily_totals_stream(spark, landing, schema, kept, ck)
    _land(spark, landing, batches[2:])
    streams.daily_totals_stream(spark, landing, schema, kept, ck)
    got = sorted(rows_of_spark(streams.daily_totals(spark, kept)))
    assert got == [("ACCT00001", "2025-06-01", 1, "10000"), ("ACCT00001", "2025-06-02", 1, "10000"),
                   ("ACCT00001", "2025-06-03", 1, "10000")]


def test_ingest_stream_restart_loses_and_repeats_nothing(spark, odd, scratch):
    rows = spark.read.parquet(os.path.join(odd, "bank_transactions.parquet"))
    batches = sorted(r[0] for r in rows.select("ingest_batch").distinct().collect())
    landing, accepted, held, ck = (os.path.join(scratch, p) for p in
                                   ("landing", "accepted", "quarantine", "ck"))
    half = len(batches) // 2
    for part in (batches[:half], batches[half:]):
        for batch in part:
            rows.where(F.col("ingest_batch") == batch).coalesce(1).write.mode("append").parquet(landing)
        streams.ingest_stream(spark, landing, rows.schema, accepted, held, ck, files_per_trigger=4)
    assert compare(clean_transactions(rows), streams.accepted_table(spark, accepted)).first()["in_sync"]
    assert compare(quarantine(rows), spark.read.parquet(held)).first()["in_sync"]


def test_corrections_stream_restart_keeps_deletes(spark, odd, scratch):
    feed = spark.read.parquet(os.path.join(odd, "txn_corrections.parquet"))
    clean = clean_transactions(spark.read.parquet(os.path.join(odd, "bank_transactions.parquet")))
    landing, log, ck = (os.path.join(scratch, p) for p in ("landing", "log", "ck"))
    n = feed.count()
    # Newest changes land first, so older changes (including older ones for deleted ids) arrive
    # after a restart and must not bring rows back.
    ranked = feed.withColumn("r", F.row_number().over(
        Window.orderBy(F.col("change_id").desc())))
    for lo, hi in ((0, n // 2), (n // 2, n + 1)):
        part = ranked.where((F.col("r") > lo) & (F.col("r") <= hi)).drop("r")
        part.coalesce(1).write.mode("append").parquet(landing)
        streams.corrections_stream(spark, landing, feed.schema, log, ck, files_per_trigger=1)
    got = streams.corrected_snapshot(spark, clean, log)
    assert compare(apply_corrections(clean, feed), got).first()["in_sync"]


def test_velocity_stream_matches_batch_windows(spark, sf0001, scratch):
    rows = clean_transactions(spark.read.parquet(os.path.join(sf0001, "bank_transactions.parquet")))
    landing = os.path.join(scratch, "landing")
    rows.coalesce(1).write.parquet(landing)
    log = os.path.join(scratch, "alerts")
    streams.velocity_alert_stream(spark, landing, rows.schema, log, os.path.join(scratch, "ck"),
                                  min_count=3)
    got = sorted(tuple(r) for r in streams.velocity_alerts(spark, log).collect())
    pdf = rows.select("account_number", "transaction_timestamp").toPandas()
    pdf["t"] = pdf["transaction_timestamp"].map(dt.datetime.fromisoformat)
    counts: dict[tuple, int] = {}
    for acct, t in zip(pdf["account_number"], pdf["t"]):
        minute = t.replace(second=0, microsecond=0)
        first_start = minute - dt.timedelta(minutes=minute.minute % 10)
        for k in range(6):
            start = first_start - dt.timedelta(minutes=10 * k)
            if start <= t < start + dt.timedelta(hours=1):
                counts[(acct, start)] = counts.get((acct, start), 0) + 1
    want = sorted((a, s, s + dt.timedelta(hours=1), n) for (a, s), n in counts.items() if n >= 3)
    assert got == want


def test_replica_is_readable_while_the_stream_runs(spark, scratch):
    landing, replica, ck = (os.path.join(scratch, p) for p in ("landing", "replica", "ck"))
    _land(spark, landing, [[_row("TXN0001", "2025-06-01 01:00:00", "2025-06-01", 1)]])
    schema = spark.read.parquet(landing).schema
    query = streams.replicate_stream(spark, landing, schema, replica, ck, available_now=False)
    try:
        query.processAllAvailable()
        assert spark.read.parquet(replica).count() == 1
        _land(spark, landing, [[_row("TXN0002", "2025-06-01 02:00:00", "2025-06-02", 1)]])
        query.processAllAvailable()
        assert spark.read.parquet(replica).count() == 2
    finally:
        query.stop()


def test_ingest_goes_on_as_data_lands(spark, odd, scratch):
    landing, rows = f"{scratch}/landing", spark.read.parquet(f"{odd}/bank_transactions.parquet")
    rows.where("ingest_batch < '2025-06-08'").write.parquet(landing)
    queries = streams.ingest_stream(spark, landing, rows.schema, f"{scratch}/accepted", f"{scratch}/quarantine",
                                    f"{scratch}/checkpoint", available_now=False)
    try:
        for query in queries:
            query.processAllAvailable()
        rows.where("ingest_batch >= '2025-06-08'").write.mode("append").parquet(landing)
        for query in queries:
            query.processAllAvailable()
            assert query.isActive
        got = rows_of_spark(streams.accepted_table(spark, f"{scratch}/accepted"))
        assert sorted(got, key=repr) == sorted(rows_of_spark(clean_transactions(rows)), key=repr)
    finally:
        for query in queries:
            query.stop()


def test_daily_totals_state_is_off_the_heap_and_first_deliveries_win(spark, scratch):
    """Made-up repeats of few ids, read in many small pieces."""
    rows = [_row(f"TXN{i % 7:04d}", f"2025-06-01 10:{i % 60:02d}:00", "2025-06-01", 400 - i, amount=10000.0 + i)
            for i in range(400)]
    landing, kept = os.path.join(scratch, "landing"), os.path.join(scratch, "kept")
    _land(spark, landing, [rows])
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        query = streams.daily_totals_stream(spark, landing, spark.read.parquet(landing).schema, kept,
                                            os.path.join(scratch, "ck"))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    states = query.lastProgress["stateOperators"]
    assert states and all(any(m.startswith("rocksdb") for m in s["customMetrics"]) for s in states)
    # The last seven rows landed first.
    assert rows_of_spark(streams.daily_totals(spark, kept)) == [
        ("ACCT00001", "2025-06-01", 7, str(sum(10000 + i for i in range(393, 400))))]
