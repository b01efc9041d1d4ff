"""Rebuilds both sites from landed data, one daily run after the other."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dualsite.operators.cleaning import SNAPSHOT_COLUMNS, TIE_ORDER, flagged_sql, quarantine, valid_rows
from dualsite.plans.replication import replicate
from dualsite.sources.snapshot import finish_swap, scan, write_snapshot
from dualsite.sources.storage import Storage, join, unique_name

ROWS_PER_FILE = 1_000_000
MERGE_COUNTS = "new_ids bigint, replaced_ids bigint, clean_rows bigint"
REPORT = ("ingest_batch string, landed_rows bigint, quarantined_rows bigint, new_ids bigint, "
          "replaced_ids bigint, clean_rows bigint, replica_rows bigint")


def _versions(current: DataFrame, landed: DataFrame, first_day: str) -> DataFrame:
    """Every row that the daily merges put into the clean snapshot, by the snapshot's rule.

    ``since`` is the day that adds it, ``until`` the day that replaces it, if any. Rows of the ``current``
    snapshot have no ``day`` and stand before all days; ``is_new`` tells that the id had no row before.
    """
    row = F.struct(*TIE_ORDER)
    rows = current.select(*SNAPSHOT_COLUMNS, F.lit(None).cast("string").alias("day")).union(
        valid_rows(landed).select(*SNAPSHOT_COLUMNS, F.col("ingest_batch").alias("day")))
    days = Window.partitionBy("transaction_id").orderBy("day")
    best_first = Window.partitionBy("transaction_id").orderBy("day", row.desc())
    best = rows.withColumn("old", F.max(row).over(best_first.rowsBetween(Window.unboundedPreceding, -1)))
    best = best.where(F.col("old").isNull() | (row > F.col("old")))
    return best.select(*SNAPSHOT_COLUMNS, "day", F.coalesce("day", F.lit(first_day)).alias("since"),
                       F.lead("day").over(days).alias("until"), F.col("old").isNull().alias("is_new"))


class _Site:
    """A site's clean snapshot in files whose rows are all replaced on the same day, so that a day adds
    files and takes others away, but rewrites none. Files taken away are kept aside."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.storage = Storage(spark)
        self.root, self.uri = join(root, name), join(root, name, "clean_transactions")
        self.files: dict[str, list[str]] | None = None
        finish_swap(self.storage, self.uri)

    def _take_in(self, arrived: str, folder: str) -> None:
        for file in self.storage.data_files(arrived):
            until = self.storage.partition_value(file.path.split("/")[-2])
            name = unique_name("part") + ".parquet"
            self.storage.rename(file.path, join(folder, name))
            self.files.setdefault(until, []).append(join(self.uri, name))
        self.storage.delete_own(arrived)

    def publish(self, day: str, arrived: str, empty: DataFrame) -> None:
        """Add the files of ``arrived`` and take away those replaced on ``day``. The first time, they
        are the whole snapshot and take the place of the one there."""
        swap_id = unique_name("")
        aside = join(self.root, f".clean_transactions.replaced{swap_id}")
        if self.files is not None:
            self._take_in(arrived, self.uri)
            replaced = self.files.pop(day, [])
            if replaced:
                self.storage.mkdirs(aside)
            for path in replaced:
                self.storage.rename(path, join(aside, path.rsplit("/", 1)[1]))
            return
        self.files = {}
        staging = join(self.root, f".clean_transactions.staging{swap_id}")
        empty.coalesce(1).write.parquet(staging)  # a snapshot without rows still has its columns
        self._take_in(arrived, staging)
        if self.storage.exists(self.uri):
            self.storage.rename(self.uri, aside)
        self.storage.rename(staging, self.uri)


def backfill_daily_runs(landed: DataFrame, root: str) -> DataFrame:
    """Run every ingest batch of ``landed`` in ascending order and report each run.

    A run keeps the invalid rows with their reasons in ``<root>/quarantine``, merges the valid ones into
    the clean snapshot at ``<root>/primary-dc`` and brings that at ``<root>/secondary-dc`` level with it.
    An error ends the backfill, and neither snapshot changes before the day's copy is verified. Each
    finished run leaves its report under ``<root>/runs``. A later call with the same ``root`` goes on with
    the first run that has none, even if that was stopped halfway, and leaves finished ones alone.

    Which day adds and which replaces a row is found for all days at once, so every row is written once at
    each site. Only the first run of a later call writes the whole snapshot again.
    """
    spark = landed.sparkSession
    storage = Storage(spark)
    landed = landed.select(*SNAPSHOT_COLUMNS)
    sizes = landed.groupBy("ingest_batch").count().orderBy("ingest_batch").collect()  # one row for each day
    runs = {batch: join(root, "runs", "batch=" + storage.escape_path_name(batch)) for batch, _ in sizes}
    todo = [(batch, n) for batch, n in sizes if not storage.exists(join(runs[batch], "report"))]
    if todo:
        plan = join(root, "." + unique_name("versions"))
        try:
            _run_days(landed, root, todo, runs, plan)
        finally:
            if storage.exists(plan):
                storage.delete_own(plan)
    reports = [join(run, "report") for run in runs.values()]
    return spark.read.schema(REPORT).parquet(*reports) if reports else spark.createDataFrame([], REPORT)


def _run_days(landed: DataFrame, root: str, todo: list[tuple[str, int]], runs: dict[str, str], plan: str) -> None:
    spark, first_day = landed.sparkSession, todo[0][0]
    storage, empty = Storage(spark), landed.limit(0)
    primary, secondary = (_Site(spark, root, name) for name in ("primary-dc", "secondary-dc"))
    current = scan(spark, primary.uri, landed.schema) if storage.exists(primary.uri) else empty
    versions = _versions(current, landed.where(F.col("ingest_batch").isin([day for day, _ in todo])), first_day)
    versions.sortWithinPartitions("since").write.parquet(plan)  # sorted, so that a day reads little else
    versions = spark.read.schema(versions.schema).parquet(plan)
    counts = versions.groupBy("day", "since", "until", "is_new").count().collect()  # a few rows for each day
    for day, landed_rows in todo:
        name = runs[day].rsplit("/", 1)[1]
        held = write_snapshot(quarantine(landed.where(F.col("ingest_batch") == day)), join(root, "quarantine", name))
        added = sum(c["count"] for c in counts if c["since"] == day)
        rows = (versions.where((F.col("since") == day) & ~F.col("until").eqNullSafe(F.col("since")))
                .select(*SNAPSHOT_COLUMNS, "until").coalesce(math.ceil((added + 1) / ROWS_PER_FILE)))
        arrived = [join(site.root, "arrivals", name) for site in (primary, secondary)]
        write_snapshot(rows, arrived[0], ("until",))
        replicate(spark, *arrived, schema=rows.schema, partition_by=("until",), verify_rows=True)
        # Recorded before the snapshot changes, because a repeated merge would find nothing left to change.
        if not storage.exists(join(runs[day], "merge")):
            merge = [sum(c["count"] for c in counts if c["day"] == day and c["is_new"] == new) for new in (True, False)]
            clean = sum(c["count"] for c in counts if c["since"] <= day and (c["until"] is None or c["until"] > day))
            write_snapshot(spark.createDataFrame([(*merge, clean)], MERGE_COUNTS), join(runs[day], "merge"))
        for site, rows_there in zip((primary, secondary), arrived):
            site.publish(day, rows_there, empty)
        run = (day, landed_rows, held.row_count, *scan(spark, join(runs[day], "merge")).first(),
               scan(spark, secondary.uri, landed.schema).count())
        write_snapshot(spark.createDataFrame([run], REPORT), join(runs[day], "report"))


# DuckDB reference SQL over bank_transactions: each day's snapshot is worked out from all rows up to it.
BACKFILL_DAILY_RUNS_SQL = "WITH " + flagged_sql("bank_transactions") + """,
marked AS (SELECT *, null_value OR bad_id OR bad_account OR bad_type OR bad_amount OR bad_timestamp AS invalid FROM flagged),
days AS (SELECT ingest_batch, count(*) AS landed_rows, count(*) FILTER (invalid) AS quarantined_rows FROM marked GROUP BY 1),
snapshots AS (
  SELECT d.ingest_batch AS day, m.transaction_id,
         max(struct_pack(a := m.landed_at, b := m.transaction_timestamp, c := m.amount, d := m.account_number,
                         e := m.transaction_type, f := m.ingest_batch)) AS best
  FROM days d JOIN marked m ON m.ingest_batch <= d.ingest_batch WHERE NOT invalid GROUP BY ALL),
changes AS (SELECT day, best, lag(best) OVER (PARTITION BY transaction_id ORDER BY day) AS old FROM snapshots),
counts AS (SELECT day, count(*) FILTER (old IS NULL) AS new_ids, count(*) FILTER (old <> best) AS replaced_ids,
                  count(*) AS clean_rows FROM changes GROUP BY day)
SELECT ingest_batch, landed_rows, quarantined_rows, coalesce(new_ids, 0) AS new_ids,
       coalesce(replaced_ids, 0) AS replaced_ids, coalesce(clean_rows, 0) AS clean_rows, coalesce(clean_rows, 0) AS replica_rows
FROM days LEFT JOIN counts ON day = ingest_batch
"""
