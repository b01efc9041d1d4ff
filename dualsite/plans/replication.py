"""Publication and replication jobs between a primary and a secondary site.

Every job that replaces a dataset goes through ``write_snapshot``: the new copy is staged, read
back and checked before it is swapped in, so a failed or stopped job leaves the previous copy as
it was. Copies are a scan feeding a write with no shuffle, one task per input split, so they
scale with the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dualsite.operators.cleaning import (SNAPSHOT_COLUMNS, latest_per_id, valid_rows,
                                         validate_transactions)
from dualsite.operators.compare import batch_sync_status, compare
from dualsite.sources.generator import generate_transactions
from dualsite.sources.snapshot import SnapshotResult, finish_swap, scan, write_snapshot
from dualsite.sources.storage import Storage, join, overlaps, unique_name


class ReplicationError(RuntimeError):
    """A copy was refused or did not verify; the target was left as it was."""


def replica_check(source: DataFrame):
    """A staged-copy check that requires the copy to equal ``source`` as a multiset of rows."""
    def check(staged: DataFrame) -> None:
        report = compare(source, staged).first()
        if not report["in_sync"]:
            raise ReplicationError(f"staged copy differs: {report['missing_rows']} missing, "
                                   f"{report['extra_rows']} extra rows")
    return check


def replicate(spark: SparkSession, source: str, target: str, schema: StructType | None = None,
              partition_by: tuple[str, ...] = (), require_marker: bool = False,
              verify_rows: bool = False,
              check: Callable[[DataFrame], None] | None = None) -> SnapshotResult:
    """Copy the dataset at ``source`` to ``target`` as a full replacement.

    Refused before the target is touched when the source is missing, unfinished (no completion
    marker, with ``require_marker``) or overlaps the target. ``verify_rows`` compares the staged
    copy row by row with the source before it replaces the old one; ``check`` is a check of the
    caller's own in its place.
    """
    storage = Storage(spark)
    if not storage.exists(source):
        raise FileNotFoundError(f"source dataset does not exist: {source}")
    if overlaps(storage, source, target):
        raise ValueError(f"source {source} and target {target} overlap")
    if require_marker and not storage.has_marker(source):
        raise ReplicationError(f"source {source} has no completion marker")
    df = scan(spark, source, schema)
    check = check or (replica_check(df) if verify_rows else None)
    return write_snapshot(df, target, partition_by, source_uri=source, check=check)


def _copy_checked(spark: SparkSession, source: str, target: str, check) -> SnapshotResult:
    """``replicate`` of a finished source with a caller's check of the staged copy."""
    storage = Storage(spark)
    if overlaps(storage, source, target):
        raise ValueError(f"source {source} and target {target} overlap")
    if not storage.has_marker(source):
        raise ReplicationError(f"source {source} has no completion marker")
    return write_snapshot(scan(spark, source), target, source_uri=source, check=check)


def failback_restore(spark: SparkSession, replica: str, primary: str,
                     schema: StructType | None = None) -> SnapshotResult:
    """Rebuild the primary snapshot from the secondary replica, with the same safety rules as
    replication in the other direction; a damaged primary is kept aside, not deleted."""
    return replicate(spark, replica, primary, schema, verify_rows=True)


def ingest(spark: SparkSession, uri: str, n: int = 100, seed: int | None = None,
           partitions: int | None = None) -> SnapshotResult:
    """Generate ``n`` transactions and publish them as the snapshot at ``uri``."""
    return write_snapshot(generate_transactions(spark, n, seed, partitions=partitions), uri)


def ingest_and_replicate(spark: SparkSession, primary: str, secondary: str, n: int = 100,
                         seed: int | None = None, partitions: int | None = None,
                         generated: DataFrame | None = None) -> DataFrame:
    """Ingest, validate, replicate, validate the replica; stop at the first failed stage.

    The replica changes only after the ingest and its validation succeed. The replica is
    validated on its staged copy, before it replaces the previous one, so a differing copy is
    never published. Returns one row per stage run: ``stage``, ``row_count``, ``ok``.
    """
    stages: list[tuple[str, int, bool]] = []
    rows = generated if generated is not None else generate_transactions(spark, n, seed,
                                                                         partitions=partitions)
    published = write_snapshot(rows, primary)
    stages.append(("ingest", published.row_count, True))
    written = scan(spark, primary)
    report = {r["rule"]: r["violations"] for r in
              validate_transactions(written, expected_rows=n).collect()}
    ok = all(v == 0 for v in report.values())
    stages.append(("validate_ingest", published.row_count, ok))
    if ok:
        source = scan(spark, primary)
        reports = []

        def validate_staged(staged: DataFrame) -> None:
            reports.append(compare(source, staged).first())
            if not reports[-1]["in_sync"]:
                raise ReplicationError("staged replica differs from the primary")

        try:
            copied = _copy_checked(spark, primary, secondary, validate_staged)
            stages.append(("replicate", copied.row_count, True))
        except ReplicationError:
            stages.append(("replicate", 0, False))
        if reports:
            stages.append(("validate_replica", int(reports[-1]["replica_rows"]),
                           bool(reports[-1]["in_sync"])))
    return spark.createDataFrame(stages, "stage string, row_count bigint, ok boolean")


@dataclass(frozen=True)
class DatasetOutcome:
    dataset: str
    source_rows: int | None
    replica_rows: int | None
    in_sync: bool
    error: str | None


def _rows_if_readable(spark: SparkSession, uri: str) -> int | None:
    """Rows of a dataset, null if it is missing or has a file that can't be read."""
    try:
        return scan(spark, uri).count()
    except Exception:  # why it can't be read is the copy's error
        return None


def _copy_one(spark: SparkSession, name: str, source: str, target: str) -> DatasetOutcome:
    try:
        result = replicate(spark, source, target, verify_rows=True)
        return DatasetOutcome(name, result.row_count, scan(spark, target).count(), True, None)
    except Exception as exc:  # one dataset's failure must not stop the others
        return DatasetOutcome(name, _rows_if_readable(spark, source), _rows_if_readable(spark, target), False,
                              f"{type(exc).__name__}: {exc}")


def multi_dataset_replication(spark: SparkSession, datasets: Mapping[str, str],
                              secondary_root: str, max_parallel: int = 4) -> DataFrame:
    """Copy each named dataset to ``<secondary_root>/<name>``; one outcome row per dataset.

    Copies run as concurrent Spark jobs (at most ``max_parallel`` at once). Each is its own
    staged replacement, so one failure leaves every replica, its own included, as it was.
    """
    with ThreadPoolExecutor(max_workers=max(1, max_parallel)) as pool:
        futures = [pool.submit(_copy_one, spark, name, src, join(secondary_root, name))
                   for name, src in datasets.items()]
        outcomes = [f.result() for f in futures]
    return spark.createDataFrame(
        [(o.dataset, o.source_rows, o.replica_rows, o.in_sync) for o in outcomes],
        "dataset string, source_rows bigint, replica_rows bigint, in_sync boolean")


def retry_until_consistent(spark: SparkSession, source: str, target: str,
                           max_attempts: int = 3) -> DataFrame:
    """Copy and validate, up to ``max_attempts`` times, until a copy is consistent.

    Each copy is validated before it is published, so copies that differ or fail leave the last
    good replica in place. Every attempt is reported; one that gave no copy misses all rows, or null if
    the source can't be counted.
    """
    attempts = []
    reports: list[Row] = []

    def validate(staged: DataFrame) -> None:
        reports.append(compare(scan(spark, source), staged).first())
        if not reports[-1]["in_sync"]:
            raise ReplicationError("the copy differs from the source")

    for attempt in range(1, max_attempts + 1):
        reports.clear()
        try:
            replicate(spark, source, target, check=validate)
            in_sync = True
        except (FileNotFoundError, ValueError):
            raise
        except Exception:  # a failed copy is an attempt
            in_sync = False
        if reports:
            missing, extra = int(reports[-1]["missing_rows"]), int(reports[-1]["extra_rows"])
        else:
            missing, extra = _rows_if_readable(spark, source), 0
        attempts.append((attempt, missing, extra, in_sync))
        if in_sync:
            break
    return spark.createDataFrame(attempts,
                                 "attempt int, missing_rows bigint, extra_rows bigint, in_sync boolean")


def incremental_sync(spark: SparkSession, primary: DataFrame, replica_uri: str,
                     key: str = "ingest_batch") -> DataFrame:
    """Bring a replica partitioned by ``key`` level with ``primary`` by rewriting only the
    batches whose rows differ (action ``copied``) or that the primary no longer has
    (``removed``); unchanged batches' files are not touched.

    Changed batches are written in one job to a hidden staging folder, then each batch folder is
    swapped in whole, so a stop midway leaves every batch either old or new and a rerun finishes
    the rest. The per-batch status rows are small (one per batch) and drive the swaps.
    """
    storage = Storage(spark)
    schema = primary.schema
    if storage.exists(replica_uri):
        replica = spark.read.schema(schema).parquet(replica_uri)
        status = batch_sync_status(primary, replica, key).collect()
    else:
        status = [r.asDict() | {"in_sync": False, "replica_rows": 0} for r in
                  primary.groupBy(key).agg(F.count(F.lit(1)).alias("primary_rows")).collect()]
    actions = {}
    for r in status:
        if r["in_sync"]:
            actions[r[key]] = ("unchanged", int(r["primary_rows"]))
        elif r["primary_rows"] > 0:
            actions[r[key]] = ("copied", int(r["primary_rows"]))
        else:
            actions[r[key]] = ("removed", 0)
    copied = [b for b, (a, _) in actions.items() if a == "copied"]
    storage.mkdirs(replica_uri)
    staging = join(replica_uri, "." + unique_name("sync-staging"))
    if copied:
        chosen = F.col(key).isin([b for b in copied if b is not None])
        if None in copied:
            chosen = chosen | F.col(key).isNull()
        primary.where(chosen).write.partitionBy(key).parquet(staging)
    staged_dirs = {}
    if copied:
        for entry in storage.list_dir(staging):
            name = entry.path.rstrip("/").rsplit("/", 1)[-1]
            if entry.is_dir and name.startswith(f"{key}="):
                staged_dirs[name] = entry.path
    live_dirs = {e.path.rstrip("/").rsplit("/", 1)[-1]: e.path
                 for e in storage.list_dir(replica_uri) if e.is_dir}
    values = {b: f"{key}=" + ("__HIVE_DEFAULT_PARTITION__" if b is None
                              else storage.escape_path_name(str(b))) for b in actions}
    for batch, (action, _) in actions.items():
        if action == "unchanged":
            continue
        name = values[batch]
        if name in live_dirs:
            storage.rename(live_dirs[name], join(replica_uri, "." + unique_name(f"replaced-{name}")))
        if action == "copied":
            storage.rename(staged_dirs[name], join(replica_uri, name))
    if copied and storage.exists(staging):
        storage.delete_own(staging)
    rows = [(b, a, n) for b, (a, n) in actions.items()]
    return spark.createDataFrame(rows, f"{key} string, action string, rows_after bigint")


def compact(spark: SparkSession, uri: str, target_bytes: int = 128 * 1024 * 1024,
            partition_by: tuple[str, ...] = (), schema: StructType | None = None,
            verify_rows: bool = True) -> SnapshotResult:
    """Rewrite the dataset at ``uri`` into about ``total bytes / target_bytes`` files.

    An unpartitioned dataset is coalesced into that many tasks without a shuffle: the scan
    already packs small files into splits of about the target size, and neighbouring splits are
    concatenated. A
    partitioned one gets, per partition value, as many files as its own bytes need, by hashing
    rows into that many buckets, so a large partition is spread over several tasks. The
    compacted copy must read back equal to the old rows before it replaces them.
    """
    storage = Storage(spark)
    finish_swap(storage, uri)
    files = storage.data_files(uri)
    total = sum(f.size for f in files)
    df = scan(spark, uri, schema)
    if not partition_by:
        out = df.coalesce(max(1, math.ceil(total / target_bytes)))
    else:
        root = storage.qualify(uri).rstrip("/")
        sizes: dict[tuple, int] = {}
        for f in files:
            dirs = tuple(storage.qualify(f.path)[len(root):].strip("/").split("/")[:-1])
            sizes[dirs] = sizes.get(dirs, 0) + f.size
        rows = []
        for dirs, size in sizes.items():
            values = [storage.partition_value(d) for d in dirs]
            rows.append(tuple(values) + (max(1, math.ceil(size / target_bytes)),))
        per_part = spark.createDataFrame(
            rows, ", ".join(f"__p{i} string" for i in range(len(partition_by))) + ", __files int")
        cond = [df[c].cast("string").eqNullSafe(per_part[f"__p{i}"])
                for i, c in enumerate(partition_by)]
        keyed = df.join(per_part, cond, "left")
        salt = F.pmod(F.xxhash64(*[df[c] for c in df.columns]),
                      F.coalesce(F.col("__files"), F.lit(1)))
        n_files = sum(r[-1] for r in rows)
        out = (keyed.withColumn("__salt", salt)
               .repartition(max(1, n_files), *[df[c] for c in partition_by], "__salt")
               .select(*[df[c] for c in df.columns]))
    check = replica_check(df) if verify_rows else None
    return write_snapshot(out, uri, partition_by, check=check)


def merge_batch(spark: SparkSession, snapshot_uri: str, batch_rows: DataFrame) -> SnapshotResult:
    """Merge one newly landed batch into the clean snapshot at ``snapshot_uri``.

    Reads only the current snapshot and the new rows: valid new rows join the snapshot's rows and
    one row per id is kept by the snapshot's rule (latest landing, then its tie order). The merged
    snapshot replaces the old one only once it is complete; merging the same batch again gives
    the same snapshot.
    """
    finish_swap(Storage(spark), snapshot_uri)
    current = scan(spark, snapshot_uri)
    incoming = valid_rows(batch_rows.select(*SNAPSHOT_COLUMNS)).select(*SNAPSHOT_COLUMNS)
    merged = latest_per_id(current.select(*SNAPSHOT_COLUMNS).unionByName(incoming))
    return write_snapshot(merged.select(*SNAPSHOT_COLUMNS), snapshot_uri)
