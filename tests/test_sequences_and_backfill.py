"""Type sequences against plain matching, and backfills that stop halfway."""

import glob
import itertools
import os
import random

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from comparing import duck, rows_of_duck, rows_of_spark
from dualsite.operators.cleaning import clean_transactions
from dualsite.operators.compare import compare
from dualsite.operators.sequences import day_parts, frequent_type_sequences, shorten
from dualsite.plans import backfill
from dualsite.sources.storage import Storage


def patterns(types, longest):
    """All patterns of up to ``longest`` types that a day holds."""
    found = {""}
    for kind in types:
        found |= {p + kind for p in found if len(p) < longest}
    return found


def test_shortened_days_hold_the_same_patterns():
    rng = random.Random(5)
    for longest, kinds in itertools.product((1, 2, 4), ("1", "12", "1234")):
        for _ in range(40):
            day = "".join(rng.choices(kinds, weights=range(1, len(kinds) * 8, 8), k=rng.randrange(60)))
            cut = rng.randrange(len(day) + 1)
            whole, parts = shorten(day, longest), shorten(day[:cut], longest) + shorten(day[cut:], longest)
            assert patterns(day, longest) == patterns(whole, longest) == patterns(parts, longest)
    assert len(shorten("1234" * 5000, 3)) < 100


def test_days_go_on_across_batches():
    rows = pd.DataFrame([(a, d, f"{d} 0{i}", f"T{i}", t) for a, d, types in
                         (("A", "1", "123"), ("A", "2", "4"), ("B", "2", "11")) for i, t in enumerate(types)],
                        columns=["account_number", "day", "transaction_timestamp", "transaction_id", "type"])
    for size in (1, 2, 4, 6):
        batches = [rows[i:i + size].reset_index(drop=True) for i in range(0, len(rows), size)]
        found = pd.concat(day_parts(iter([rows[:0], *batches]), 10))
        assert found[["account_number", "day", "types"]].values.tolist() == [["A", "1", "123"], ["A", "2", "4"], ["B", "2", "11"]]


def test_no_sequences_in_an_empty_table(spark, odd):
    rows = spark.read.parquet(os.path.join(odd, "bank_transactions.parquet"))
    assert frequent_type_sequences(clean_transactions(rows.limit(0))).collect() == []


def test_backfill_goes_on_after_a_stop(spark, odd, scratch, monkeypatch):
    tables, root = os.path.join(scratch, "tables"), os.path.join(scratch, "sites")
    landed = spark.read.parquet(os.path.join(odd, "bank_transactions.parquet")).where("ingest_batch <= '2025-06-03'")
    os.mkdir(tables)
    landed.toPandas().to_parquet(os.path.join(tables, "bank_transactions.parquet"), coerce_timestamps="us")
    copies, copy = [], backfill.replicate

    def fails_second(*args, **options):
        copies.append(args)
        if len(copies) == 2:
            raise OSError("the secondary site is away")
        return copy(*args, **options)

    monkeypatch.setattr(backfill, "replicate", fails_second)
    with pytest.raises(OSError, match="is away"):
        backfill.backfill_daily_runs(landed, root)
    want = sorted(rows_of_duck(duck(tables), backfill.BACKFILL_DAILY_RUNS_SQL))
    assert sorted(rows_of_spark(backfill.backfill_daily_runs(landed, root))) == want and len(want) == 3
    assert len(copies) == 4  # the first day isn't copied again

    files = [f.path for f in Storage(spark).list_files(root)]
    assert sorted(rows_of_spark(backfill.backfill_daily_runs(landed, root))) == want
    assert [f.path for f in Storage(spark).list_files(root)] == files
    for site in ("primary-dc", "secondary-dc"):
        rows = spark.read.parquet(os.path.join(root, site, "clean_transactions"))
        assert compare(clean_transactions(landed), rows).first()["in_sync"]
    held = spark.read.parquet(os.path.join(root, "quarantine"))
    assert held.count() == sum(r[2] for r in want) and held.where(F.size("reasons") == 0).isEmpty()


def test_backfill_writes_each_row_once_and_takes_in_later_days(spark, odd, scratch):
    rows = spark.read.parquet(os.path.join(odd, "bank_transactions.parquet"))
    landed = rows.where("ingest_batch <= '2025-06-03'")
    runs = backfill.backfill_daily_runs(landed, scratch).collect()
    for site in ("primary-dc", "secondary-dc"):
        files = glob.glob(os.path.join(scratch, site, "**", "*.parquet"), recursive=True, include_hidden=True)
        written = sum(pq.read_metadata(f).num_rows for f in files)  # also those replaced since
        assert written == sum(r.new_ids + r.replaced_ids for r in runs)
    later = rows.where("ingest_batch = '2025-06-04'")
    backfill.backfill_daily_runs(later, scratch)
    for site in ("primary-dc", "secondary-dc"):
        snapshot = spark.read.parquet(os.path.join(scratch, site, "clean_transactions"))
        assert compare(clean_transactions(landed.union(later)), snapshot).first()["in_sync"]
