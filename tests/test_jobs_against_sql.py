"""Every job with reference SQL returns exactly what its DuckDB SQL returns.

Run over the sf0.01 tables and over the small odd-row copy (nulls, repeated rows and keys).
"""

from __future__ import annotations

import pytest

from comparing import assert_same_rows, duck, rows_of_duck, rows_of_spark
from dualsite.operators import accounts, activity, behaviour, cleaning, compare, files, ledger, runs, sequences
from dualsite.plans import jobs

CASES = {
    "validate_ingest": (jobs.validate_ingest, cleaning.VALIDATE_INGEST_SQL),
    "clean_transactions": (jobs.clean_transactions, cleaning.CLEAN_TRANSACTIONS_SQL),
    "quarantine_transactions": (jobs.quarantine_transactions, cleaning.QUARANTINE_TRANSACTIONS_SQL),
    "conflicting_transaction_ids": (jobs.conflicting_transaction_ids,
                                    cleaning.CONFLICTING_TRANSACTION_IDS_SQL),
    "missing_transaction_ids": (jobs.missing_transaction_ids, cleaning.MISSING_TRANSACTION_IDS_SQL),
    "batch_quality_report": (jobs.batch_quality_report, cleaning.BATCH_QUALITY_REPORT_SQL),
    "arrival_delay_histogram": (jobs.arrival_delay_histogram, cleaning.ARRIVAL_DELAY_HISTOGRAM_SQL),
    "daily_account_summary": (jobs.daily_account_summary, activity.DAILY_ACCOUNT_SUMMARY_SQL),
    "daily_type_totals": (jobs.daily_type_totals, activity.DAILY_TYPE_TOTALS_SQL),
    "hourly_volume": (jobs.hourly_volume, activity.HOURLY_VOLUME_SQL),
    "amount_histogram": (jobs.amount_histogram, activity.AMOUNT_HISTOGRAM_SQL),
    "type_mix_by_account": (jobs.type_mix_by_account, activity.TYPE_MIX_BY_ACCOUNT_SQL),
    "top_accounts_by_volume": (jobs.top_accounts_by_volume, activity.TOP_ACCOUNTS_BY_VOLUME_SQL),
    "account_running_balance": (jobs.account_running_balance, activity.ACCOUNT_RUNNING_BALANCE_SQL),
    "end_of_day_positions": (jobs.end_of_day_positions, activity.END_OF_DAY_POSITIONS_SQL),
    "account_inactivity_gaps": (jobs.account_inactivity_gaps, activity.ACCOUNT_INACTIVITY_GAPS_SQL),
    "velocity_alerts": (jobs.velocity_alerts, activity.VELOCITY_ALERTS_SQL),
    "rapid_repeat_payments": (jobs.rapid_repeat_payments, activity.RAPID_REPEAT_PAYMENTS_SQL),
    "enrich_transactions": (jobs.enrich_transactions, accounts.ENRICH_TRANSACTIONS_SQL),
    "branch_type_rollup": (jobs.branch_type_rollup, accounts.BRANCH_TYPE_ROLLUP_SQL),
    "daily_limit_breaches": (jobs.daily_limit_breaches, accounts.DAILY_LIMIT_BREACHES_SQL),
    "inactive_account_activity": (jobs.inactive_account_activity,
                                  accounts.INACTIVE_ACCOUNT_ACTIVITY_SQL),
    "orphan_account_rows": (jobs.orphan_account_rows, accounts.ORPHAN_ACCOUNT_ROWS_SQL),
    "apply_corrections": (jobs.apply_corrections, ledger.APPLY_CORRECTIONS_SQL),
    "as_of_snapshot": (jobs.as_of_snapshot, ledger.AS_OF_SNAPSHOT_SQL),
    "correction_audit": (jobs.correction_audit, ledger.CORRECTION_AUDIT_SQL),
    "validate_replica": (jobs.validate_replica, compare.VALIDATE_REPLICA_SQL),
    "replica_row_diff": (jobs.replica_row_diff, compare.REPLICA_ROW_DIFF_SQL),
    "replica_key_diff": (jobs.replica_key_diff, compare.REPLICA_KEY_DIFF_SQL),
    "batch_sync_status": (jobs.batch_sync_status, compare.BATCH_SYNC_STATUS_SQL),
    "approx_batch_fingerprints": (jobs.approx_batch_fingerprints,
                                  compare.APPROX_BATCH_FINGERPRINTS_SQL),
    "cross_site_totals": (jobs.cross_site_totals, compare.CROSS_SITE_TOTALS_SQL),
    "replica_freshness": (jobs.replica_freshness, compare.REPLICA_FRESHNESS_SQL),
    "snapshot_change_set": (jobs.snapshot_change_set, compare.SNAPSHOT_CHANGE_SET_SQL),
    "upsert_replica": (jobs.upsert_replica, compare.UPSERT_REPLICA_SQL),
    "replicate_snapshot": (jobs.replicate_snapshot, jobs.REPLICATE_SNAPSHOT_SQL),
    "failback_restore": (jobs.failback_restore, jobs.FAILBACK_RESTORE_SQL),
    "overwrite_snapshot": (jobs.overwrite_snapshot, jobs.OVERWRITE_SNAPSHOT_SQL),
    "read_snapshot": (jobs.read_snapshot, jobs.READ_SNAPSHOT_SQL),
    "snapshot_row_count": (jobs.snapshot_row_count, jobs.SNAPSHOT_ROW_COUNT_SQL),
    "preview_snapshot": (jobs.preview_snapshot, jobs.PREVIEW_SNAPSHOT_SQL),
    "multi_dataset_replication": (jobs.multi_dataset_replication,
                                  jobs.MULTI_DATASET_REPLICATION_SQL),
    "retry_until_consistent": (jobs.retry_until_consistent, jobs.RETRY_UNTIL_CONSISTENT_SQL),
    "incremental_sync": (jobs.incremental_sync, jobs.INCREMENTAL_SYNC_SQL),
    "failure_reasons": (jobs.failure_reasons, runs.FAILURE_REASONS_SQL),
    "runs_to_restart": (jobs.runs_to_restart, runs.RUNS_TO_RESTART_SQL),
    "run_duration_stats": (jobs.run_duration_stats, runs.RUN_DURATION_STATS_SQL),
    "ingest_gate_check": (jobs.ingest_gate_check, runs.INGEST_GATE_CHECK_SQL),
    "replication_lag_by_dataset": (jobs.replication_lag_by_dataset,
                                   runs.REPLICATION_LAG_BY_DATASET_SQL),
    "sync_sla_report": (jobs.sync_sla_report, runs.SYNC_SLA_REPORT_SQL),
    "dataset_storage_summary": (jobs.dataset_storage_summary, files.DATASET_STORAGE_SUMMARY_SQL),
    "compaction_candidates": (jobs.compaction_candidates, files.COMPACTION_CANDIDATES_SQL),
    "file_listing_reconcile": (jobs.file_listing_reconcile, files.FILE_LISTING_RECONCILE_SQL),
    "unfinished_datasets": (jobs.unfinished_datasets, files.UNFINISHED_DATASETS_SQL),
    "replica_repair_plan": (jobs.replica_repair_plan, files.REPLICA_REPAIR_PLAN_SQL),
    "data_loss_exposure": (jobs.data_loss_exposure, runs.DATA_LOSS_EXPOSURE_SQL),
    "group_restore_points": (jobs.group_restore_points, runs.GROUP_RESTORE_POINTS_SQL),
    "account_sessions": (jobs.account_sessions, behaviour.ACCOUNT_SESSIONS_SQL),
    "frequent_type_sequences": (jobs.frequent_type_sequences, sequences.FREQUENT_TYPE_SEQUENCES_SQL),
    "batch_amount_drift": (jobs.batch_amount_drift, behaviour.BATCH_AMOUNT_DRIFT_SQL),
    "merge_diverged_sites": (jobs.merge_diverged_sites, cleaning.MERGE_DIVERGED_SITES_SQL),
    "submit_site_jobs": (jobs.submit_site_jobs, jobs.SUBMIT_SITE_JOBS_SQL),
    "untrusted_files": (jobs.untrusted_files, files.UNTRUSTED_FILES_SQL),
    "file_lineage": (jobs.file_lineage, files.FILE_LINEAGE_SQL),
    "parquet_scan": (jobs.parquet_scan, jobs.PARQUET_SCAN_SQL),
    "readback_count": (jobs.readback_count, jobs.READBACK_COUNT_SQL),
    "preview_orders": (jobs.preview_orders, jobs.PREVIEW_ORDERS_SQL),
    "format_event_times": (jobs.format_event_times, jobs.FORMAT_EVENT_TIMES_SQL),
    "replicate_lineitem": (jobs.replicate_lineitem, jobs.REPLICATE_LINEITEM_SQL),
}

_CONNECTIONS: dict[str, object] = {}


def _con(tables: str):
    if tables not in _CONNECTIONS:
        _CONNECTIONS[tables] = duck(tables)
    return _CONNECTIONS[tables]


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables_fixture", ["sf001", "odd"])
def test_job_matches_sql(spark, request, tables_fixture, name):
    tables = request.getfixturevalue(tables_fixture)
    job, sql = CASES[name]
    got = rows_of_spark(job(spark, tables))
    want = rows_of_duck(_con(tables), sql)
    assert_same_rows(got, want)


def test_column_names_follow_the_published_order(spark, sf0001):
    assert jobs.daily_type_totals(spark, sf0001).columns == [
        "txn_date", "transaction_type", "txn_count", "total_amount", "min_amount", "max_amount",
        "avg_amount"]
    assert jobs.account_running_balance(spark, sf0001).dtypes == [
        ("transaction_id", "string"), ("account_number", "string"), ("txn_ts", "timestamp_ntz"),
        ("signed_amount", "decimal(18,2)"), ("running_net", "decimal(22,2)")]
    assert jobs.validate_replica(spark, sf0001).columns == [
        "source_rows", "replica_rows", "missing_rows", "extra_rows", "in_sync"]
