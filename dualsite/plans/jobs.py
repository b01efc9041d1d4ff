"""One entry point per named job, each taking a session and a tables folder.

A tables folder holds one Parquet dataset per table, ``<tables_dir>/<name>.parquet``:
``bank_transactions`` (primary snapshot), ``replica_transactions`` (secondary copy),
``accounts``, ``txn_corrections``, ``sync_runs``, ``dataset_files`` and ``file_checksums``. Jobs that publish data
write under a fresh folder below the session's ``spark.checkpoint.dir`` and return what they
published, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dualsite.functions.columns import format_timestamp
from dualsite.functions.rules import is_valid
from dualsite.operators import accounts as acc
from dualsite.operators import activity, approx, behaviour, cleaning, compare, files, ledger, masking, models, runs, sequences
from dualsite.plans import backfill, replication, site_jobs
from dualsite.sources.snapshot import count_rows, preview, read_back, scan, write_snapshot
from dualsite.sources.storage import join, new_run_dir

PROJECT_TABLES = ("bank_transactions", "replica_transactions", "accounts", "txn_corrections",
                  "sync_runs", "dataset_files")


def table_uri(tables_dir: str, name: str) -> str:
    return join(tables_dir, f"{name}.parquet")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_uri(tables_dir, name))


def _clean(spark: SparkSession, tables_dir: str, name: str = "bank_transactions") -> DataFrame:
    return cleaning.clean_transactions(table(spark, tables_dir, name))


def _publish(df: DataFrame, uri: str) -> DataFrame:
    result = write_snapshot(df, uri)
    return read_back(df.sparkSession, result, df.schema)


# Validation and cleaning -------------------------------------------------------------------

def validate_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule violations in the primary snapshot."""
    return cleaning.validate_transactions(table(spark, tables_dir, "bank_transactions"))


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the clean snapshot (valid rows, one per id) and return it read back."""
    out = join(new_run_dir(spark, "clean"), "clean_transactions")
    return _publish(_clean(spark, tables_dir), out)


def quarantine_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write valid rows to an accepted location and failing rows, with reasons, to a quarantine
    location; both counts must add up to the input. Returns the quarantine read back."""
    bt = table(spark, tables_dir, "bank_transactions")
    run = new_run_dir(spark, "quarantine")
    marked = cleaning.with_reasons(bt)
    accepted = write_snapshot(marked.where(F.size("reasons") == 0).drop("reasons"),
                              join(run, "accepted"))
    quarantined = marked.where(F.size("reasons") > 0)
    held = write_snapshot(quarantined, join(run, "quarantine"))
    total = bt.count()
    if accepted.row_count + held.row_count != total:
        raise RuntimeError(f"{accepted.row_count} accepted + {held.row_count} quarantined "
                           f"rows != {total} input rows")
    return read_back(spark, held, quarantined.schema)


def parse_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with its text normalised and typed; unreadable values become null."""
    return cleaning.parse_transactions(table(spark, tables_dir, "bank_transactions"))


def replay_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the clean snapshot with badly written transactions repaired, and a quarantine of the
    rows that stay invalid, as stored and with their reasons. Returns the snapshot read back."""
    bt = table(spark, tables_dir, "bank_transactions")
    run = new_run_dir(spark, "replay")
    repairs = cleaning.repair_quarantined(bt)
    write_snapshot(repairs.where(~is_valid()).select("stored.*", "reasons"), join(run, "quarantine"))
    return _publish(cleaning.replay_quarantine(bt, repairs), join(run, "clean_transactions"))


def conflicting_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids delivered with more than one distinct content."""
    return cleaning.conflicting_ids(table(spark, tables_dir, "bank_transactions"))


def missing_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps in the sequence of transaction numbers seen."""
    return cleaning.missing_id_ranges(table(spark, tables_dir, "bank_transactions"))


def batch_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingest batch: rows, invalid rows, repeats, late rows, accounts."""
    return cleaning.batch_quality(table(spark, tables_dir, "bank_transactions"))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column: nulls, distinct values, least and greatest value."""
    return cleaning.column_profile(table(spark, tables_dir, "bank_transactions"))


def arrival_delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per ingest batch and days between transaction and landing."""
    return cleaning.arrival_delays(table(spark, tables_dir, "bank_transactions"))


# Analytics over the clean snapshot --------------------------------------------------------

def daily_account_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and day: count, money in, money out, net."""
    return activity.daily_account_summary(_clean(spark, tables_dir))


def daily_type_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and type: count, exact total, least, greatest and mean amount."""
    return activity.daily_type_totals(_clean(spark, tables_dir))


def hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of day and type: count and exact total."""
    return activity.hourly_volume(_clean(spark, tables_dir))


def amount_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per type and 10,000-wide amount bucket: count and exact total."""
    return activity.amount_histogram(_clean(spark, tables_dir))


def type_mix_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: count and the share of each transaction type."""
    return activity.type_mix_by_account(_clean(spark, tables_dir))


def top_accounts_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten accounts that moved the most money."""
    return activity.top_accounts_by_volume(_clean(spark, tables_dir))


def account_running_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net position of the account after each transaction."""
    return activity.account_running_balance(_clean(spark, tables_dir))


def end_of_day_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and calendar day: position and that day's count."""
    return activity.end_of_day_positions(_clean(spark, tables_dir))


def account_inactivity_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: the longest gap between consecutive transactions."""
    return activity.account_inactivity_gaps(_clean(spark, tables_dir))


def velocity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with five or more transactions within an hour of a start time."""
    return activity.velocity_alerts(_clean(spark, tables_dir))


def rapid_repeat_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of equal transactions under different ids within two minutes."""
    return activity.rapid_repeat_payments(_clean(spark, tables_dir))


def approx_distinct_accounts_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: estimated distinct accounts (HyperLogLog)."""
    return approx.approx_distinct_accounts_per_day(_clean(spark, tables_dir))


def approx_amount_quantiles_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per type: estimated median, 90th and 99th percentile amount."""
    return approx.approx_amount_quantiles(_clean(spark, tables_dir))


def heavy_hitter_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts holding at least one percent of all rows."""
    return approx.heavy_hitters(table(spark, tables_dir, "bank_transactions"))


def frequent_type_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of transaction types found in at least one percent of all account-days."""
    return sequences.frequent_type_sequences(_clean(spark, tables_dir))


# Joins with the account master list ------------------------------------------------------

def enrich_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean transactions with account attributes; return the table read back."""
    enriched = acc.enrich_transactions(_clean(spark, tables_dir),
                                       table(spark, tables_dir, "accounts"))
    return _publish(enriched, join(new_run_dir(spark, "enrich"), "enriched_transactions"))


def branch_type_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and totals per branch and type, branch subtotals, grand total."""
    return acc.branch_type_rollup(_clean(spark, tables_dir), table(spark, tables_dir, "accounts"))


def daily_limit_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account-days whose outflow exceeded the account's daily limit."""
    return acc.daily_limit_breaches(_clean(spark, tables_dir), table(spark, tables_dir, "accounts"))


def inactive_account_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions on accounts not yet open, already closed or frozen."""
    return acc.inactive_account_activity(_clean(spark, tables_dir),
                                         table(spark, tables_dir, "accounts"))


def orphan_account_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account numbers used by transactions but missing from the account list."""
    return acc.orphan_account_rows(table(spark, tables_dir, "bank_transactions"),
                                   table(spark, tables_dir, "accounts"))


# Ledger corrections ------------------------------------------------------------------------

def apply_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the clean snapshot, then replace it with the change feed applied. The deletes in force are
    kept beside it for later feeds."""
    run = new_run_dir(spark, "corrections")
    uri = join(run, "clean_transactions")
    write_snapshot(_clean(spark, tables_dir), uri)
    feed = table(spark, tables_dir, "txn_corrections")
    write_snapshot(ledger.standing_deletes(feed), join(run, "standing_deletes"))
    merged = ledger.apply_corrections(scan(spark, uri), feed)
    return _publish(merged, uri)


def as_of_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean, corrected snapshot as it stood at 2025-06-10 00:00:00."""
    return ledger.as_of_snapshot(table(spark, tables_dir, "bank_transactions"),
                                 table(spark, tables_dir, "txn_corrections"))


def transaction_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every transaction with the period in which it held."""
    return ledger.transaction_history(table(spark, tables_dir, "bank_transactions"),
                                      table(spark, tables_dir, "txn_corrections"))


def correction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corrected transaction: changes, first and last time, final op, deletes."""
    return ledger.correction_audit(table(spark, tables_dir, "txn_corrections"))


# Primary versus replica --------------------------------------------------------------------

def _sites(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (table(spark, tables_dir, "bank_transactions"),
            table(spark, tables_dir, "replica_transactions"))


def validate_replica(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema check, then counts and missing and extra row copies of the replica."""
    return compare.compare(*_sites(spark, tables_dir))


def replica_row_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct row whose copies differ between primary and replica."""
    return compare.row_diff(*_sites(spark, tables_dir))


def replica_key_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction id whose rows differ: missing, extra or changed."""
    return compare.key_diff(*_sites(spark, tables_dir))


def batch_sync_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingest batch: counts, missing and extra copies, in sync or not."""
    return compare.batch_sync_status(*_sites(spark, tables_dir))


def approx_batch_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingest batch: counts and a hash-fingerprint comparison."""
    return compare.batch_fingerprints(*_sites(spark, tables_dir))


def cross_site_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and type as stored: rows and amount totals on both sites."""
    return compare.cross_site_totals(*_sites(spark, tables_dir))


def replica_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the replica trails the primary in landed data."""
    return compare.replica_freshness(*_sites(spark, tables_dir))


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names and types of primary and replica, side by side."""
    p, r = _sites(spark, tables_dir)
    return compare.schema_drift(p.schema, r.schema, spark)


def snapshot_change_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts, updates and deletes turning the replica's clean rows into the primary's."""
    p, r = _sites(spark, tables_dir)
    return compare.change_set(cleaning.clean_transactions(p), cleaning.clean_transactions(r))


def upsert_replica(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the replica's clean rows at the secondary site, then replace them with the
    change set from the primary applied by key."""
    p, r = _sites(spark, tables_dir)
    uri = join(new_run_dir(spark, "upsert"), "secondary-dc", "clean_transactions")
    keep = ["transaction_id", *compare.VALUE_COLUMNS]
    write_snapshot(cleaning.clean_transactions(r).select(*keep), uri)
    current = spark.read.parquet(uri)
    changes = compare.change_set(cleaning.clean_transactions(p), current)
    return _publish(compare.apply_change_set(current, changes), uri)


# Snapshots and replication -----------------------------------------------------------------

def replicate_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the primary snapshot to a secondary location; return the replica read back."""
    target = join(new_run_dir(spark, "replicate"), "secondary-dc", "bank_transactions.parquet")
    src = table_uri(tables_dir, "bank_transactions")
    result = replication.replicate(spark, src, target, verify_rows=True)
    return read_back(spark, result, scan(spark, src).schema)


def backfill_daily_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild both sites from nothing, day by day; returns the report of each day."""
    return backfill.backfill_daily_runs(table(spark, tables_dir, "bank_transactions"), new_run_dir(spark, "backfill"))


def merge_diverged_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the transactions of both sites after a failover and publish the result at both.

    The merged snapshot is a dataset of its own, so the diverged ones stay as they are and a rerun
    starts from the same rows."""
    merged = cleaning.merge_sites(table(spark, tables_dir, "bank_transactions"),
                                  table(spark, tables_dir, "replica_transactions"))
    run = new_run_dir(spark, "merge-sites")
    primary, secondary = (join(run, site, "merged_transactions") for site in ("primary-dc", "secondary-dc"))
    result = write_snapshot(merged, primary)
    replication.replicate(spark, primary, secondary, verify_rows=True)
    return read_back(spark, result, merged.schema)


def submit_site_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest and sync as the command-line program runs them, with bank_transactions as the source."""
    run = new_run_dir(spark, "sites")
    settings = {"PRIMARY_DC": join(run, "primary-dc"), "SECONDARY_DC": join(run, "secondary-dc"),
                "HDFS_PATH": "/data/finance/", "FILENAME": "bank_transactions.parquet"}
    return site_jobs.run(spark, ["ingest", "sync"], settings, table_uri(tables_dir, "bank_transactions"))


def failback_restore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild a primary location from the replica; return the restored primary read back."""
    primary = join(new_run_dir(spark, "failback"), "primary-dc", "bank_transactions.parquet")
    src = table_uri(tables_dir, "replica_transactions")
    result = replication.failback_restore(spark, src, primary)
    return read_back(spark, result, scan(spark, src).schema)


def overwrite_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the account list as a snapshot; return it read back."""
    src = table_uri(tables_dir, "accounts")
    df = scan(spark, src)
    target = join(new_run_dir(spark, "overwrite"), "accounts")
    return read_back(spark, write_snapshot(df, target, source_uri=src), df.schema)


def read_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row and column of the replica dataset, file schemas merged."""
    return scan(spark, table_uri(tables_dir, "replica_transactions"))


def snapshot_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the replica dataset from a fresh read."""
    return count_rows(spark, table_uri(tables_dir, "replica_transactions"))


def preview_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five primary rows in landing, then column order."""
    order = ["landed_at", "transaction_id", "account_number", "transaction_type", "amount",
             "transaction_timestamp"]
    return preview(table(spark, tables_dir, "bank_transactions"), 5, order)


def multi_dataset_replication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the six project tables to a secondary root; one outcome row per table."""
    secondary = join(new_run_dir(spark, "multi"), "secondary-dc")
    datasets = {name: table_uri(tables_dir, name) for name in PROJECT_TABLES}
    return replication.multi_dataset_replication(spark, datasets, secondary)


def retry_until_consistent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place the current replica at a secondary location, then replicate and validate until the
    replica matches the primary."""
    target = join(new_run_dir(spark, "retry"), "secondary-dc", "bank_transactions.parquet")
    replication.replicate(spark, table_uri(tables_dir, "replica_transactions"), target)
    return replication.retry_until_consistent(spark, table_uri(tables_dir, "bank_transactions"),
                                              target)


def incremental_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the current replica partitioned by ingest batch, then rewrite only the batches
    that differ from the primary."""
    target = join(new_run_dir(spark, "incremental"), "secondary-dc", "bank_transactions.parquet")
    replica = table(spark, tables_dir, "replica_transactions")
    write_snapshot(replica, target, partition_by=("ingest_batch",))
    return replication.incremental_sync(spark, table(spark, tables_dir, "bank_transactions"),
                                        target)


# Models and estimates ---------------------------------------------------------------------

def account_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K-means behavioural segment of every account."""
    return models.account_segments(_clean(spark, tables_dir), table(spark, tables_dir, "accounts"))


def transaction_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unusual each clean transaction is for its account."""
    return models.transaction_anomaly_scores(_clean(spark, tables_dir),
                                             table(spark, tables_dir, "accounts"))


def daily_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next seven days of count and amount per type, linear trend."""
    return models.daily_volume_forecast(_clean(spark, tables_dir))


def sync_failure_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure probability of every sync try, trained on earlier slots."""
    return models.sync_failure_prediction(table(spark, tables_dir, "sync_runs"),
                                          table(spark, tables_dir, "dataset_files"))


def sampled_replica_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated share of ids that differ, from a hash sample of ids."""
    return compare.sampled_audit(*_sites(spark, tables_dir))


# Job log and file listings -----------------------------------------------------------------

def failure_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed tries per job and exception class."""
    return runs.failure_reasons(table(spark, tables_dir, "sync_runs"))


def runs_to_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slots whose latest try did not succeed."""
    return runs.runs_to_restart(table(spark, tables_dir, "sync_runs"))


def run_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job and dataset: tries, successes, failures, run times."""
    return runs.run_duration_stats(table(spark, tables_dir, "sync_runs"))


def ingest_gate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per slot: did ingest finish within the wait, did a sync run ungated."""
    return runs.ingest_gate_check(table(spark, tables_dir, "sync_runs"))


def replication_lag_by_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: newest ingested and synced slot, slots behind."""
    return runs.replication_lag_by_dataset(table(spark, tables_dir, "sync_runs"))


def sync_sla_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per slot: when primary and replica were ready and the delay."""
    return runs.sync_sla_report(table(spark, tables_dir, "sync_runs"))


def dataset_storage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset and site: files, bytes, rows, partitions, newest write."""
    return files.dataset_storage_summary(table(spark, tables_dir, "dataset_files"))


def compaction_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions with more files than their bytes need."""
    return files.compaction_candidates(table(spark, tables_dir, "dataset_files"))


def file_listing_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per relative path: sizes at both sites and a status."""
    return files.file_listing_reconcile(table(spark, tables_dir, "dataset_files"))


def unfinished_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset and site: whether the write is provably complete."""
    return files.unfinished_datasets(table(spark, tables_dir, "dataset_files"))


def file_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset, site and writing run: files, bytes and the run's state."""
    return files.file_lineage(table(spark, tables_dir, "dataset_files"),
                              table(spark, tables_dir, "sync_runs"))


def replica_repair_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File copies, deletions and checks that make the secondary site equal the primary."""
    return files.replica_repair_plan(table(spark, tables_dir, "dataset_files"),
                                     table(spark, tables_dir, "file_checksums"))


def data_loss_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset, how long the replica lacked the newest primary data."""
    return runs.data_loss_exposure(table(spark, tables_dir, "sync_runs"))


def group_restore_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group of datasets, the latest period to which most of them can be restored together."""
    return runs.group_restore_points(table(spark, tables_dir, "sync_runs"))


def untrusted_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data files from tries that did not succeed or are not in the log."""
    return files.untrusted_files(table(spark, tables_dir, "dataset_files"),
                                 table(spark, tables_dir, "sync_runs"))


def suggest_account_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts probably meant by account numbers missing from the master list."""
    return acc.suggest_account_numbers(table(spark, tables_dir, "bank_transactions"),
                                       table(spark, tables_dir, "accounts"))


def publish_masked_snapshot(spark: SparkSession, tables_dir: str, secret: str) -> DataFrame:
    """Publish clean transactions and the account master with tokens in place of numbers and without
    names. Returns the transactions read back; ``masked_accounts`` lies beside them."""
    run = new_run_dir(spark, "masked")
    accounts = masking.mask_accounts(table(spark, tables_dir, "accounts"), secret)
    transactions = masking.mask_transactions(_clean(spark, tables_dir), secret)
    write_snapshot(accounts, join(run, "masked_accounts"))
    return _publish(transactions, join(run, "masked_transactions"))


# Behaviour over time -------------------------------------------------------------------------

def account_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of activity of every account."""
    return behaviour.account_sessions(_clean(spark, tables_dir))


def deposit_holding_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the money of every deposit was first touched and used up."""
    return behaviour.deposit_holding_times(_clean(spark, tables_dir))


def account_activity_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which an account's activity changed to another level."""
    return behaviour.account_activity_shifts(_clean(spark, tables_dir))


def batch_amount_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest batches whose amounts are distributed differently from all others."""
    return behaviour.batch_amount_drift(_clean(spark, tables_dir))


# Generic snapshot operators over any table -------------------------------------------------

def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row and column of the orders dataset."""
    return scan(spark, table_uri(tables_dir, "orders"))


def readback_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the lineitem dataset from a fresh read."""
    return count_rows(spark, table_uri(tables_dir, "lineitem"))


def preview_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five orders by order key."""
    return preview(table(spark, tables_dir, "orders"), 5, ["o_orderkey"])


def format_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event times as ``YYYY-MM-DD HH:MM:SS`` text."""
    events = table(spark, tables_dir, "events")
    return events.select("event_id", format_timestamp(F.col("ts")).alias("ts_text"))


def replicate_lineitem(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy lineitem, whose rows repeat, to a secondary location; return the replica."""
    src = table_uri(tables_dir, "lineitem")
    target = join(new_run_dir(spark, "replicate"), "secondary-dc", "lineitem.parquet")
    result = replication.replicate(spark, src, target, verify_rows=True)
    return read_back(spark, result, scan(spark, src).schema)


# DuckDB reference SQL for the jobs above that return whole tables or simple counts.
REPLICATE_SNAPSHOT_SQL = "SELECT * FROM bank_transactions"
FAILBACK_RESTORE_SQL = "SELECT * FROM replica_transactions"
OVERWRITE_SNAPSHOT_SQL = "SELECT * FROM accounts"
READ_SNAPSHOT_SQL = "SELECT * FROM replica_transactions"
SNAPSHOT_ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS row_count FROM replica_transactions"
PREVIEW_SNAPSHOT_SQL = """
SELECT * FROM bank_transactions
ORDER BY landed_at NULLS FIRST, transaction_id NULLS FIRST, account_number NULLS FIRST,
         transaction_type NULLS FIRST, amount NULLS FIRST, transaction_timestamp NULLS FIRST
LIMIT 5
"""
MULTI_DATASET_REPLICATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS dataset, count(*)::BIGINT AS source_rows, count(*)::BIGINT AS replica_rows, "
    f"true AS in_sync FROM {t}" for t in PROJECT_TABLES)
RETRY_UNTIL_CONSISTENT_SQL = ("SELECT 1::INT AS attempt, 0::BIGINT AS missing_rows, "
                              "0::BIGINT AS extra_rows, true AS in_sync")
INCREMENTAL_SYNC_SQL = compare.ROW_COPIES_SQL + """
SELECT ingest_batch,
       CASE WHEN NOT bool_or(p <> q) THEN 'unchanged' WHEN sum(p) > 0 THEN 'copied' ELSE 'removed' END AS action,
       sum(p)::BIGINT AS rows_after
FROM copies GROUP BY ingest_batch
"""
PARQUET_SCAN_SQL = "SELECT * FROM orders"
READBACK_COUNT_SQL = "SELECT count(*)::BIGINT AS row_count FROM lineitem"
PREVIEW_ORDERS_SQL = "SELECT * FROM orders ORDER BY o_orderkey LIMIT 5"
FORMAT_EVENT_TIMES_SQL = "SELECT event_id, strftime(ts, '%Y-%m-%d %H:%M:%S') AS ts_text FROM events"
REPLICATE_LINEITEM_SQL = "SELECT * FROM lineitem"

SUBMIT_SITE_JOBS_SQL = """
SELECT unnest(['ingest', 'sync']) AS job, count(*)::BIGINT AS row_count FROM bank_transactions
"""
