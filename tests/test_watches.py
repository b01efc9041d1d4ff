"""Streams that report missing ingests and copies, on small made-up rows that land in steps."""

import datetime as dt
import math
import os

from dualsite.streaming import watches

RUNS = "dataset string, job_name string, scheduled_for timestamp_ntz, state string, finished_at timestamp_ntz"
ROWS = ("transaction_id string, account_number string, transaction_type string, amount double, "
        "transaction_timestamp string, ingest_batch string, landed_at timestamp_ntz")


def at(day, minute=0, micros=0):
    return dt.datetime(2025, 3, day, 10, minute, 0, micros)


def land(spark, landing, rows, columns):
    spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(landing)


def test_alarms_change_as_the_log_grows(spark, scratch):
    landing, log, progress = (os.path.join(scratch, name) for name in ("landing", "log", "progress"))
    steps = [
        # Day 8 has no try at all, day 9 only a failed one.
        ([("a", "ingest", at(7), "success", at(7, 10)), ("a", "ingest", at(9), "failed", at(9, 1))],
         {(at(8), "absent", None), (at(9), "absent", None)}),
        # Day 8 came late. A copy job alone moves the clock on to day 10.
        ([("a", "ingest", at(8), "success", at(8, 11)), ("a", "sync", at(10), "success", at(10, 1))],
         {(at(8), "late", at(8, 11)), (at(9), "absent", None), (at(10), "absent", None)}),
        # The log tells only now that day 9 was in time; a success without an end doesn't count.
        ([("a", "ingest", at(9), "success", at(9, 5)), ("a", "ingest", at(10), "success", None)] * 2,
         {(at(8), "late", at(8, 11)), (at(10), "absent", None)})]
    for rows, want in steps:
        land(spark, landing, rows, RUNS)
        schema = spark.read.parquet(landing).schema
        for _ in range(2):  # the second start finds nothing new
            watches.ingest_alarm_stream(spark, landing, schema, log, progress, state_partitions=2)
        assert {tuple(r)[1:] for r in watches.ingest_alarms(spark, log).collect()} == want
    # Each alarm was written once, and again only when it changed.
    assert spark.read.parquet(log).count() == 2 + 2 + 1


def test_unmatched_copies_are_reported_once_after_the_wait(spark, scratch):
    primary, secondary, reports, progress = (os.path.join(scratch, n) for n in ("p", "s", "reports", "progress"))

    def row(name, landed, amount=1.0):
        return name, None, "DEPOSIT", amount, "", str(landed.date()), landed

    def run():
        schema = spark.read.parquet(primary).schema
        watches.unmatched_copies_stream(spark, primary, secondary, schema, reports, progress, state_partitions=2)
        return sorted((r.transaction_id, r.site) for r in spark.read.schema(ROWS + ", site string").parquet(reports).collect())

    land(spark, primary, [row("both", at(1), math.nan), row("lost", at(1)), row("lost", at(1)), row("slow", at(1, 0, 7)),
                          row("edge", at(1, 0, 5))], ROWS)
    land(spark, secondary, [row("both", at(1), math.nan), row("extra", at(1)), row("lost", at(1), 2.0)], ROWS)
    assert run() == []
    # The clock stands exactly one day after "edge"; the copy of "slow" comes just in time.
    land(spark, primary, [row("new", at(2, 0, 5))], ROWS)
    land(spark, secondary, [row("slow", at(1, 0, 7))], ROWS)
    want = [("extra", "secondary"), ("lost", "primary"), ("lost", "secondary")]
    assert run() == want and run() == want
    land(spark, primary, [row("new", at(2, 0, 6))], ROWS)
    assert run() == sorted([*want, ("edge", "primary")])


def test_overdue_slots_send_nothing_through_the_driver(spark, capsys):
    slots = spark.createDataFrame([("a", at(7), at(7, 11)), ("a", at(9), at(9, 10)), ("b", at(8), None)],
                                  "dataset string, scheduled_for timestamp_ntz, ingested_at timestamp_ntz")
    found = watches.overdue_slots(slots)
    assert {tuple(r) for r in found.collect()} == {
        ("a", at(7), "late", at(7, 11)), ("a", at(8), "absent", None), ("b", at(8), "absent", None), ("b", at(9), "absent", None)}
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
