"""Models and sampled audits against brute-force versions and planted structure."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from pyspark.sql import functions as F

from dualsite.operators import compare, models
from dualsite.operators.cleaning import clean_transactions
from dualsite.plans import jobs


def _clean_pdf(spark, tables):
    rows = spark.read.parquet(os.path.join(tables, "bank_transactions.parquet"))
    return clean_transactions(rows).toPandas()


def test_anomaly_scores_match_pandas(spark, odd):
    pdf = _clean_pdf(spark, odd)
    pdf["part"] = pdf["transaction_timestamp"].str[11:13].astype(int) // 6
    g = pdf.groupby("account_number")
    pdf["mean"] = g["amount"].transform("mean")
    pdf["sd"] = g["amount"].transform(lambda s: s.std(ddof=0))
    pdf["z"] = np.where(pdf["sd"] > 0, (pdf["amount"] - pdf["mean"]) / pdf["sd"].replace(0, 1), 0.0)
    pdf["type_share"] = pdf.groupby(["account_number", "transaction_type"])["amount"].transform("size") / g["amount"].transform("size")
    pdf["part_share"] = pdf.groupby(["account_number", "part"])["amount"].transform("size") / g["amount"].transform("size")
    limits = spark.read.parquet(os.path.join(odd, "accounts.parquet")).select(
        "account_number", "daily_limit").toPandas()
    pdf = pdf.merge(limits, on="account_number", how="left")
    outflow = pdf["transaction_type"].isin(["WITHDRAWAL", "TRANSFER", "PAYMENT"]) & (pdf["daily_limit"] > 0)
    pdf["excess"] = np.where(outflow, np.maximum(pdf["amount"] / pdf["daily_limit"] - 1, 0), 0.0)
    pdf["excess"] = pdf["excess"].fillna(0.0)
    want = dict(zip(pdf["transaction_id"],
                    np.abs(pdf["z"]) + 2 - pdf["type_share"] - pdf["part_share"] + pdf["excess"]))
    got = {r.transaction_id: r.score for r in jobs.transaction_anomaly_scores(spark, odd).collect()}
    assert set(got) == set(want)
    for tid, score in want.items():
        assert got[tid] == pytest.approx(score, rel=1e-9, abs=1e-9)


def test_forecast_matches_least_squares(spark, sf001):
    pdf = _clean_pdf(spark, sf001)
    pdf["d"] = pd.to_datetime(pdf["transaction_timestamp"].str[:10])
    first, last = pdf["d"].min(), pdf["d"].max()
    days = pd.date_range(first, last)
    got = jobs.daily_volume_forecast(spark, sf001).toPandas()
    assert len(got) == 7 * pdf["transaction_type"].nunique()
    for typ, sub in pdf.groupby("transaction_type"):
        counts = sub.groupby("d").size().reindex(days, fill_value=0).to_numpy(dtype=float)
        x = np.arange(len(days), dtype=float)
        slope, intercept = np.polyfit(x, counts, 1)
        mine = got[got.transaction_type == typ].sort_values("forecast_date")
        want = np.maximum(intercept + slope * (len(days) - 1 + np.arange(1, 8)), 0)
        assert np.allclose(mine["forecast_count"].to_numpy(), want, rtol=1e-9)
        assert mine["forecast_date"].iloc[0] == (last + pd.Timedelta(days=1)).date()


def test_full_sample_audit_equals_exact_key_diff(spark, sf001):
    p = spark.read.parquet(os.path.join(sf001, "bank_transactions.parquet"))
    r = spark.read.parquet(os.path.join(sf001, "replica_transactions.parquet"))
    exact = compare.key_diff(p, r).count()
    ids = p.select("transaction_id").unionByName(r.select("transaction_id")).distinct().count()
    full = compare.sampled_audit(p, r, rate=1.0).first()
    assert (full.sampled_ids, full.differing_ids) == (ids, exact)
    part = compare.sampled_audit(p, r, rate=0.2).first()
    assert part.share_low <= exact / ids <= part.share_high
    assert 0.15 * ids < part.sampled_ids < 0.25 * ids


def test_segments_recover_planted_groups(spark):
    # Made-up accounts for the test: three behaviour groups that differ in volume, value and
    # type mix, each of 30 accounts.
    rows = []
    rng = np.random.default_rng(4)
    groups = {"small_deposits": (2, 12000, "DEPOSIT"), "mid_payments": (8, 90000, "PAYMENT"),
              "big_transfers": (30, 400000, "TRANSFER")}
    for g, (n, amount, typ) in groups.items():
        for a in range(30):
            acct = f"ACCT{len(rows):05d}"
            for i in range(n):
                ts = dt.datetime(2025, 6, 1 + i % 13, int(rng.integers(0, 24)), 0, 0)
                rows.append((f"TXN{len(rows):06d}", acct, typ, float(amount + a), ts.strftime("%Y-%m-%d %H:%M:%S"), g))
    pdf = pd.DataFrame(rows, columns=["transaction_id", "account_number", "transaction_type", "amount",
                                      "transaction_timestamp", "group"])
    firsts = pdf.drop_duplicates("account_number")[["account_number", "group"]]
    clean = spark.createDataFrame(pdf.drop(columns="group"))
    accounts = spark.createDataFrame(firsts.assign(account_kind="CHECKING")[["account_number", "account_kind"]])
    seg = models.account_segments(clean, accounts, k=3).toPandas().merge(firsts, on="account_number")
    assert seg.groupby("group")["segment"].nunique().max() == 1
    assert seg.groupby("segment")["group"].nunique().max() == 1


def test_failure_prediction_learns_a_planted_rule(spark):
    # Made-up job log for the test: a sync fails exactly when that day's ingest finished after
    # the 600-second wait.
    rows, run = [], 1
    for day in range(1, 41):
        slot = dt.datetime(2025, 5, 1, 10) + dt.timedelta(days=day)
        for ds in ("/data/a.parquet", "/data/b.parquet"):
            late = (day * 7 + len(ds)) % 3 == 0
            done = slot + dt.timedelta(seconds=900 if late else 120)
            rows.append((run, "ingest", ds, None, "primary-dc", slot, 1, slot, done, "success", 10, None))
            run += 1
            state = "failed" if late else "success"
            rows.append((run, "sync", ds, "primary-dc", "secondary-dc", slot, 1, done, done + dt.timedelta(seconds=60),
                         state, None, "SensorTimeout: waited" if late else None))
            run += 1
    schema = ("run_id bigint, job_name string, dataset string, source_site string, target_site string, "
              "scheduled_for timestamp_ntz, try_number int, started_at timestamp_ntz, finished_at timestamp_ntz, "
              "state string, rows_written bigint, error_message string")
    runs = spark.createDataFrame(rows, schema)
    files = spark.createDataFrame(
        [(1, 1, "primary-dc", "/data/a.parquet", "x", None, 10, 1, dt.datetime(2025, 5, 1), False)],
        "file_id bigint, run_id bigint, site string, dataset string, file_path string, partition_value string, "
        "size_bytes bigint, row_count bigint, modified_at timestamp_ntz, is_marker boolean")
    out = models.sync_failure_prediction(runs, files).toPandas()
    assert len(out) == 80 and out["failure_probability"].between(0, 1).all()
    test = out[out.split == "test"]
    assert len(test) > 0 and (test["predicted_failure"] == (test["state"] == "failed")).mean() >= 0.9


def test_later_facts_do_not_change_features(spark, sf001):
    runs = spark.read.parquet(os.path.join(sf001, "sync_runs.parquet"))
    files = spark.read.parquet(os.path.join(sf001, "dataset_files.parquet"))
    begins = F.coalesce("started_at", "scheduled_for")
    now = F.lit(runs.agg(F.percentile_approx(begins.cast("timestamp"), 0.5)).first()[0]).cast("timestamp_ntz")
    ended = F.col("finished_at") <= now
    seen = runs.where(begins <= now).withColumns({
        "state": F.when(ended, F.col("state")).otherwise("running"), "finished_at": F.when(ended, F.col("finished_at"))})

    def features(runs, files):
        known = models.sync_try_features(runs, files).drop("state", "label")
        return {r.run_id: r for r in known.collect()}

    then, later = features(seen, files.where(F.col("modified_at") <= now)), features(runs, files)
    assert then and all(later[run_id] == row for run_id, row in then.items())
