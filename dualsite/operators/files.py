"""Reports over the file listings of both sites.

Listings can hold millions of files for one dataset, so every report is a grouped aggregation
with map-side combine; per-file detail never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRIMARY_SITE = "primary-dc"
SECONDARY_SITE = "secondary-dc"

# Default size of one compacted data file.
TARGET_FILE_BYTES = 134217728


def relative_path(file_path: str = "file_path") -> Column:
    """The path without scheme and authority: from the first '/' after '://'."""
    return F.regexp_replace(F.col(file_path), "^.*?://[^/]*", "")


def _data_files(files: DataFrame) -> DataFrame:
    return files.where(~F.col("is_marker"))


def dataset_storage_summary(files: DataFrame) -> DataFrame:
    """Per (dataset, site): data files, bytes, rows (null if any count is unknown), partitions,
    newest write."""
    rows = F.when(F.count_if(F.col("row_count").isNull()) == 0, F.sum("row_count"))
    return (_data_files(files).groupBy("dataset", "site")
            .agg(F.count(F.lit(1)).alias("data_files"), F.sum("size_bytes").alias("total_bytes"),
                 rows.cast("long").alias("total_rows"),
                 F.count_distinct("partition_value").alias("partitions"),
                 F.max("modified_at").alias("last_modified_at")))


def compaction_candidates(files: DataFrame, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Partitions (null is one partition) holding more files than their bytes need."""
    groups = (_data_files(files).groupBy("dataset", "site", "partition_value")
              .agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("total_bytes")))
    target = F.greatest(F.ceil(F.col("total_bytes") / F.lit(target_bytes)), F.lit(1)).cast("long")
    return (groups.withColumn("target_files", target)
            .where(F.col("files") > F.col("target_files")))


def file_listing_reconcile(files: DataFrame) -> DataFrame:
    """Per (dataset, relative path) at either site: sizes at each site and a status."""
    site = F.col("site")
    listed = (files.groupBy("dataset", relative_path().alias("relative_path"))
              .agg(F.max(F.when(site == PRIMARY_SITE, F.col("size_bytes"))).alias("primary_bytes"),
                   F.max(F.when(site == SECONDARY_SITE, F.col("size_bytes"))).alias("secondary_bytes"),
                   F.max(site == PRIMARY_SITE).alias("on_p"),
                   F.max(site == SECONDARY_SITE).alias("on_s")))
    status = (F.when(~F.col("on_s"), "missing_copy").when(~F.col("on_p"), "orphan_copy")
              .when(~F.col("primary_bytes").eqNullSafe(F.col("secondary_bytes")), "size_mismatch")
              .otherwise("ok"))
    return listed.select("dataset", "relative_path", status.alias("status"), "primary_bytes",
                         "secondary_bytes")


def replica_repair_plan(files: DataFrame, checksums: DataFrame) -> DataFrame:
    """Copies and deletions that make the secondary site equal the primary byte for byte.

    Each site's newest entry for a path counts. Files of equal size are equal only if both checksums
    are known and agree; an unknown one asks for verification. All entries of a path meet in one
    aggregation, after one join with the checksums.
    """
    known = checksums.groupBy("file_id").agg(F.max(F.lower("checksum")).alias("checksum"))
    entry = F.struct("modified_at", "file_id", "size_bytes", "checksum")
    listed = (files.join(known, "file_id", "left")
              .groupBy("dataset", relative_path().alias("relative_path"))
              .agg(F.max(F.when(F.col("site") == PRIMARY_SITE, entry)).alias("p"),
                   F.max(F.when(F.col("site") == SECONDARY_SITE, entry)).alias("s")))
    action = (F.when(F.col("s").isNull(), "copy").when(F.col("p").isNull(), "delete")
              .when(~F.col("p.size_bytes").eqNullSafe(F.col("s.size_bytes")), "recopy")
              .when(F.col("p.checksum") != F.col("s.checksum"), "recopy")
              .when(F.col("p.checksum").isNull() | F.col("s.checksum").isNull(), "verify"))
    size = F.when(F.col("p").isNull(), F.col("s.size_bytes")).otherwise(F.col("p.size_bytes"))
    return (listed.where(F.col("p").isNotNull() | F.col("s").isNotNull())
            .select("dataset", "relative_path", action.alias("action"), size.alias("bytes"),
                    F.col("p.file_id").alias("primary_file_id"), F.col("s.file_id").alias("secondary_file_id"))
            .where(F.col("action").isNotNull()))


def unfinished_datasets(files: DataFrame) -> DataFrame:
    """Per (dataset, site) with data files: whether a completion marker exists and no data file
    was written after it."""
    markers = (files.where(F.col("is_marker")).groupBy("dataset", "site")
               .agg(F.max("modified_at").alias("marker_at")))
    data = _data_files(files).join(markers, ["dataset", "site"], "left")
    after = F.when(F.col("marker_at").isNotNull(), (F.col("modified_at") > F.col("marker_at")).cast("long"))
    summary = (data.groupBy("dataset", "site")
               .agg(F.count(F.lit(1)).alias("data_files"),
                    F.max(F.col("marker_at").isNotNull()).alias("has_marker"),
                    F.sum(after).alias("files_after_marker")))
    return summary.withColumn("ready", F.col("has_marker") & F.coalesce(
        F.col("files_after_marker") == 0, F.lit(False)))


def untrusted_files(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Data files whose writing try did not succeed, or whose try is not in the job log.

    A file left by a failed, killed or skipped try may be partial; a sync should neither copy
    nor count it. The job log is reduced to one state per run id and joined on that id.
    """
    states = runs.dropDuplicates(["run_id"]).select("run_id", F.col("state").alias("run_state"))
    data = _data_files(files).select("dataset", "site", "file_path", "run_id", "size_bytes")
    joined = data.join(states, "run_id", "left")
    return (joined.where(~F.col("run_state").eqNullSafe(F.lit("success")))
            .select("dataset", "site", "file_path", "run_id",
                    F.coalesce("run_state", F.lit("unknown")).alias("run_state"), "size_bytes"))



def file_lineage(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Per (dataset, site, writing run): data files and bytes, with that run's job, slot and
    state; files with no run id, or one missing from the log, form one group with nulls.

    Listings are reduced to one row per (dataset, site, run) before meeting the job log, so the
    join sees one row per run rather than per file.
    """
    per_run = (_data_files(files).groupBy("dataset", "site", "run_id")
               .agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("total_bytes")))
    log = runs.dropDuplicates(["run_id"]).select("run_id", "job_name", "scheduled_for", "state")
    return (per_run.join(log, "run_id", "left")
            .select("dataset", "site", "run_id", "job_name", "scheduled_for", "state", "files",
                    "total_bytes"))

# DuckDB reference SQL over dataset_files and sync_runs.
DATASET_STORAGE_SUMMARY_SQL = """
SELECT dataset, site, count(*)::BIGINT AS data_files, sum(size_bytes)::BIGINT AS total_bytes,
       CASE WHEN count(*) = count(row_count) THEN sum(row_count) END::BIGINT AS total_rows,
       count(DISTINCT partition_value)::BIGINT AS partitions, max(modified_at) AS last_modified_at
FROM dataset_files WHERE NOT is_marker GROUP BY 1, 2
"""

COMPACTION_CANDIDATES_SQL = """
SELECT dataset, site, partition_value, count(*)::BIGINT AS files, sum(size_bytes)::BIGINT AS total_bytes,
       greatest(ceil(sum(size_bytes) / 134217728), 1)::BIGINT AS target_files
FROM dataset_files WHERE NOT is_marker GROUP BY 1, 2, 3
HAVING count(*) > greatest(ceil(sum(size_bytes) / 134217728), 1)
"""

FILE_LISTING_RECONCILE_SQL = """
WITH f AS (SELECT dataset, regexp_replace(file_path, '^.*?://[^/]*', '') AS relative_path, site, size_bytes
           FROM dataset_files)
SELECT dataset, relative_path,
       CASE WHEN NOT bool_or(site = 'secondary-dc') THEN 'missing_copy'
            WHEN NOT bool_or(site = 'primary-dc') THEN 'orphan_copy'
            WHEN max(size_bytes) FILTER (site = 'primary-dc') IS DISTINCT FROM max(size_bytes) FILTER (site = 'secondary-dc') THEN 'size_mismatch'
            ELSE 'ok' END AS status,
       max(size_bytes) FILTER (site = 'primary-dc') AS primary_bytes,
       max(size_bytes) FILTER (site = 'secondary-dc') AS secondary_bytes
FROM f GROUP BY 1, 2
"""

REPLICA_REPAIR_PLAN_SQL = """
WITH c AS (SELECT file_id, max(lower(checksum)) AS checksum FROM file_checksums GROUP BY 1),
newest AS (
  SELECT f.*, regexp_replace(file_path, '^.*?://[^/]*', '') AS relative_path, c.checksum
  FROM dataset_files f LEFT JOIN c ON c.file_id = f.file_id
  QUALIFY row_number() OVER (PARTITION BY dataset, relative_path, site ORDER BY modified_at DESC NULLS LAST, f.file_id DESC NULLS LAST) = 1),
p AS (SELECT * FROM newest WHERE site = 'primary-dc'),
s AS (SELECT * FROM newest WHERE site = 'secondary-dc'),
work AS (
  SELECT dataset, relative_path, 'copy' AS action, size_bytes AS bytes, file_id AS primary_file_id, NULL::BIGINT AS secondary_file_id
  FROM p WHERE NOT EXISTS (FROM s WHERE s.dataset = p.dataset AND s.relative_path = p.relative_path)
  UNION ALL
  SELECT dataset, relative_path, 'delete', size_bytes, NULL, file_id
  FROM s WHERE NOT EXISTS (FROM p WHERE s.dataset = p.dataset AND s.relative_path = p.relative_path)
  UNION ALL
  SELECT p.dataset, p.relative_path,
         CASE WHEN p.size_bytes IS DISTINCT FROM s.size_bytes OR p.checksum <> s.checksum THEN 'recopy' ELSE 'verify' END,
         p.size_bytes, p.file_id, s.file_id
  FROM p JOIN s ON s.dataset = p.dataset AND s.relative_path = p.relative_path
  WHERE p.size_bytes IS DISTINCT FROM s.size_bytes OR p.checksum IS NULL OR s.checksum IS NULL OR p.checksum <> s.checksum)
SELECT * FROM work
"""

UNFINISHED_DATASETS_SQL = """
WITH m AS (SELECT dataset, site, max(modified_at) AS marker_at FROM dataset_files WHERE is_marker GROUP BY 1, 2)
SELECT d.dataset, d.site, count(*)::BIGINT AS data_files, bool_or(m.marker_at IS NOT NULL) AS has_marker,
       CASE WHEN any_value(m.marker_at) IS NOT NULL THEN count(*) FILTER (d.modified_at > m.marker_at) END::BIGINT AS files_after_marker,
       coalesce(any_value(m.marker_at) IS NOT NULL AND count(*) FILTER (d.modified_at > m.marker_at) = 0, false) AS ready
FROM dataset_files d LEFT JOIN m USING (dataset, site)
WHERE NOT d.is_marker GROUP BY 1, 2
"""


UNTRUSTED_FILES_SQL = """
WITH states AS (SELECT run_id, any_value(state) AS state FROM sync_runs GROUP BY run_id)
SELECT f.dataset, f.site, f.file_path, f.run_id, coalesce(s.state, 'unknown') AS run_state, f.size_bytes
FROM dataset_files f LEFT JOIN states s ON s.run_id = f.run_id
WHERE NOT f.is_marker AND s.state IS DISTINCT FROM 'success'
"""

FILE_LINEAGE_SQL = """
WITH log AS (SELECT run_id, any_value(job_name) AS job_name, any_value(scheduled_for) AS scheduled_for,
                    any_value(state) AS state FROM sync_runs GROUP BY run_id),
per_run AS (SELECT dataset, site, run_id, count(*)::BIGINT AS files, sum(size_bytes)::BIGINT AS total_bytes
            FROM dataset_files WHERE NOT is_marker GROUP BY 1, 2, 3)
SELECT p.dataset, p.site, p.run_id, l.job_name, l.scheduled_for, l.state, p.files, p.total_bytes
FROM per_run p LEFT JOIN log l ON l.run_id = p.run_id
"""
