"""Reports over the job log (one row per ingest or sync try).

A try logged twice repeats its ``run_id`` with identical values, so each report first keeps one
row per ``run_id``. Everything after that aggregates per slot or per dataset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dualsite.functions.rules import trim_space

# How long a sync waits for the day's ingest, in seconds.
INGEST_WAIT_SECONDS = 600


def unique_tries(runs: DataFrame) -> DataFrame:
    return runs.dropDuplicates(["run_id"])


def _seconds(later: str, earlier: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, {earlier}, {later})") / 1e6


def error_class(message: str = "error_message") -> Column:
    """The exception class: the first line's text before its first ':', white space trimmed."""
    first_line = F.split(F.col(message), "\n", 2).getItem(0)
    return trim_space(F.split(first_line, ":", 2).getItem(0))


def failure_reasons(runs: DataFrame) -> DataFrame:
    """Failed tries per (job, exception class): tries and datasets affected."""
    failed = unique_tries(runs).where(F.col("state") == "failed")
    return (failed.groupBy("job_name", error_class().alias("error_class"))
            .agg(F.count(F.lit(1)).alias("tries"),
                 F.count_distinct("dataset").alias("datasets")))


def runs_to_restart(runs: DataFrame) -> DataFrame:
    """Slots (job, dataset, scheduled_for) whose latest try did not succeed.

    The latest try has the greatest try number, then the later start (a missing start counts
    as earliest), then the greater run id.
    """
    latest = F.max(F.struct("try_number", "started_at", "run_id", "state")).alias("last")
    slots = (unique_tries(runs).groupBy("job_name", "dataset", "scheduled_for")
             .agg(latest, F.count(F.lit(1)).alias("tries")))
    return (slots.where(~F.col("last.state").eqNullSafe(F.lit("success")))
            .select("job_name", "dataset", "scheduled_for",
                    F.col("last.state").alias("last_state"), "tries",
                    F.col("last.run_id").alias("last_run_id")))


def run_duration_stats(runs: DataFrame) -> DataFrame:
    """Per (job, dataset): tries, successes, failures, success rate, mean and longest run time."""
    t = unique_tries(runs)
    ok = (F.col("started_at").isNotNull() & F.col("finished_at").isNotNull()
          & (F.col("finished_at") >= F.col("started_at")))
    seconds = F.when(ok, _seconds("finished_at", "started_at"))
    return (t.groupBy("job_name", "dataset")
            .agg(F.count(F.lit(1)).alias("tries"),
                 F.count_if(F.col("state") == "success").alias("successes"),
                 F.count_if(F.col("state") == "failed").alias("failures"),
                 F.avg(seconds).alias("avg_seconds"), F.max(seconds).alias("max_seconds"))
            .select("job_name", "dataset", "tries", "successes", "failures",
                    (F.col("successes") / F.col("tries")).alias("success_rate"),
                    "avg_seconds", "max_seconds"))


def _slot_flags(runs: DataFrame) -> DataFrame:
    job, state = F.col("job_name"), F.col("state")
    return unique_tries(runs).withColumns({
        "ingest_ok": (job == "ingest") & (state == "success"),
        "sync_ok": (job == "sync") & (state == "success"),
    })


def ingest_gate_check(runs: DataFrame, wait_seconds: int = INGEST_WAIT_SECONDS) -> DataFrame:
    """Per (dataset, slot): whether ingest succeeded within the wait, whether a sync succeeded,
    and a violation when a sync succeeded without an open gate."""
    deadline = F.col("scheduled_for") + F.make_dt_interval(secs=F.lit(wait_seconds))
    in_time = F.col("ingest_ok") & F.col("finished_at").isNotNull() & (F.col("finished_at") <= deadline)
    slots = (_slot_flags(runs).groupBy("dataset", "scheduled_for")
             .agg(F.coalesce(F.max(in_time), F.lit(False)).alias("gate_open"),
                  F.max("sync_ok").alias("sync_succeeded")))
    return slots.withColumn("violation", F.col("sync_succeeded") & ~F.col("gate_open"))


def replication_lag_by_dataset(runs: DataFrame) -> DataFrame:
    """Per dataset: newest slot ingested, newest slot synced, and ingested slots not yet synced."""
    flags = _slot_flags(runs)
    slots = (flags.groupBy("dataset", "scheduled_for")
             .agg(F.max("ingest_ok").alias("i"), F.max("sync_ok").alias("s")))
    per_ds = Window.partitionBy("dataset")
    last_sync = F.max(F.when(F.col("s"), F.col("scheduled_for"))).over(per_ds)
    marked = slots.withColumn("last_sync_slot", last_sync)
    behind = F.col("i") & (F.col("last_sync_slot").isNull()
                           | (F.col("scheduled_for") > F.col("last_sync_slot")))
    return (marked.groupBy("dataset")
            .agg(F.max(F.when(F.col("i"), F.col("scheduled_for"))).alias("last_ingest_slot"),
                 F.max("last_sync_slot").alias("last_sync_slot"),
                 F.count_if(behind).alias("slots_behind")))


def sync_sla_report(runs: DataFrame) -> DataFrame:
    """Per (dataset, slot): when ingest and replica first finished, delay after schedule, tries."""
    flags = _slot_flags(runs)
    slots = (flags.groupBy("dataset", "scheduled_for")
             .agg(F.min(F.when(F.col("ingest_ok"), F.col("finished_at"))).alias("ingest_done_at"),
                  F.min(F.when(F.col("sync_ok"), F.col("finished_at"))).alias("replica_done_at"),
                  F.count(F.lit(1)).alias("attempts")))
    return slots.select("dataset", "scheduled_for", "ingest_done_at", "replica_done_at",
                        _seconds("replica_done_at", "scheduled_for").alias("delay_seconds"),
                        "attempts")


def _micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a time without zone, free of the session's zone."""
    seconds = F.datediff(ts, F.lit("1970-01-01").cast("date")).cast("long") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60
    return seconds * 1000000 + (F.date_part(F.lit("SECOND"), ts) * 1000000).cast("long")


def data_loss_exposure(runs: DataFrame) -> DataFrame:
    """Per dataset, how long the replica lacked the newest primary data, up to the log's end.

    Successful tries are reduced to one row per dataset and moment, and then to the moments at which
    exposure begins or ends; windows see one row per finished try of a dataset.
    """
    done = unique_tries(runs).where((F.col("state") == "success") & F.col("finished_at").isNotNull())
    slots = {job: F.when(F.col("job_name") == job, F.struct("scheduled_for")) for job in ("ingest", "sync")}
    moments = done.groupBy("dataset", F.col("finished_at").alias("at")).agg(
        *[F.max(slot).alias(job) for job, slot in slots.items()])
    by_time = Window.partitionBy("dataset").orderBy("at")
    upto = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = moments.select("dataset", "at", *[F.max(job).over(upto).alias(job) for job in slots])
    state = state.where(F.col("ingest").isNotNull()).withColumn(
        "exposed", F.col("sync").isNull() | (F.col("ingest") > F.col("sync")))
    turns = (state.withColumn("before", F.lag("exposed").over(by_time))
             .where(~F.col("exposed").eqNullSafe(F.col("before"))))
    log_end = done.agg(F.max("finished_at")).scalar()
    lasting = _micros(F.coalesce(F.lead("at").over(by_time), log_end)) - _micros(F.col("at"))
    periods = turns.withColumn("lasting", F.when(F.col("exposed"), lasting).otherwise(F.lit(0)))
    longest = F.max(F.when(F.col("lasting") > 0, F.struct(
        "lasting", (-_micros(F.col("at"))).alias("earlier"), "at")))
    return periods.groupBy("dataset").agg(
        (F.sum("lasting") / 1e6).alias("exposed_seconds"), (F.max("lasting") / 1e6).alias("longest_seconds"),
        longest["at"].alias("longest_from"), F.max_by("exposed", "at").alias("exposed_at_end"))


def group_restore_points(runs: DataFrame) -> DataFrame:
    """Per group of datasets, the latest period to which most of them can be restored together.

    A dataset can be restored to a moment if the newest slot it held then was also copied. Tries are
    reduced to the moments at which that begins or ends, and those to one row per group and moment.
    """
    group = F.regexp_extract("dataset", "(?s)^(.*)/", 1).alias("dataset_group")
    done = runs.where((F.col("state") == "success") & F.col("finished_at").isNotNull())
    copied = done.where("job_name = 'sync'").select("dataset", F.col("scheduled_for").alias("slot"),
                                                    F.lit(True).alias("copied")).distinct()
    by_time = Window.partitionBy("dataset").orderBy("at")
    held = (done.where("job_name = 'ingest'").groupBy("dataset", F.col("finished_at").alias("at"))
            .agg(F.max("scheduled_for").alias("slot")).withColumn("slot", F.max("slot").over(by_time)))
    restorable = held.join(copied, ["dataset", "slot"], "left").select(
        group, "dataset", "at", F.col("copied").isNotNull().cast("int").alias("now"))
    turns = restorable.withColumn("step", F.col("now") - F.coalesce(F.lag("now").over(by_time), F.lit(0)))
    steps = (turns.where("step != 0").groupBy("dataset_group", "at").agg(F.sum("step").alias("step"))
             .where("step != 0"))
    in_group = Window.partitionBy("dataset_group").orderBy("at")
    periods = steps.select("dataset_group", "at", F.sum("step").over(in_group).alias("n"),
                           F.lead("at").over(in_group).alias("until"))
    best = periods.groupBy("dataset_group").agg(F.max(F.struct("n", "at", "until")).alias("best"))
    return (runs.groupBy(group).agg(F.countDistinct("dataset").alias("datasets"))
            .join(best, "dataset_group", "left")
            .select("dataset_group", "datasets", F.coalesce("best.n", F.lit(0)).cast("long").alias("restorable_datasets"),
                    F.col("best.at").alias("restore_from"), F.col("best.until").alias("restore_to")))


# DuckDB reference SQL over sync_runs.
_TRIES_SQL = "WITH tries AS (SELECT * FROM sync_runs QUALIFY row_number() OVER (PARTITION BY run_id) = 1)\n"
_WS = "[\\s\\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"

FAILURE_REASONS_SQL = _TRIES_SQL + f"""
SELECT job_name,
       regexp_replace(split_part(split_part(error_message, chr(10), 1), ':', 1), '^{_WS}+|{_WS}+$', '', 'g') AS error_class,
       count(*)::BIGINT AS tries, count(DISTINCT dataset)::BIGINT AS datasets
FROM tries WHERE state = 'failed' GROUP BY 1, 2
"""

RUNS_TO_RESTART_SQL = _TRIES_SQL + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY job_name, dataset, scheduled_for
                                        ORDER BY try_number DESC, started_at DESC NULLS LAST, run_id DESC) AS rn,
                     count(*) OVER (PARTITION BY job_name, dataset, scheduled_for) AS n
           FROM tries)
SELECT job_name, dataset, scheduled_for, state AS last_state, n::BIGINT AS tries, run_id AS last_run_id
FROM ranked WHERE rn = 1 AND state IS DISTINCT FROM 'success'
"""

RUN_DURATION_STATS_SQL = _TRIES_SQL + """
SELECT job_name, dataset, count(*)::BIGINT AS tries,
       count(*) FILTER (state = 'success')::BIGINT AS successes,
       count(*) FILTER (state = 'failed')::BIGINT AS failures,
       (count(*) FILTER (state = 'success'))::DOUBLE / count(*) AS success_rate,
       avg(date_diff('microsecond', started_at, finished_at) / 1e6) FILTER (finished_at >= started_at) AS avg_seconds,
       max(date_diff('microsecond', started_at, finished_at) / 1e6) FILTER (finished_at >= started_at) AS max_seconds
FROM tries GROUP BY 1, 2
"""

INGEST_GATE_CHECK_SQL = _TRIES_SQL + """
SELECT dataset, scheduled_for,
       coalesce(bool_or(job_name = 'ingest' AND state = 'success' AND finished_at <= scheduled_for + INTERVAL 600 SECOND), false) AS gate_open,
       bool_or(job_name = 'sync' AND state = 'success') AS sync_succeeded,
       bool_or(job_name = 'sync' AND state = 'success')
         AND NOT coalesce(bool_or(job_name = 'ingest' AND state = 'success' AND finished_at <= scheduled_for + INTERVAL 600 SECOND), false) AS violation
FROM tries GROUP BY 1, 2
"""

REPLICATION_LAG_BY_DATASET_SQL = _TRIES_SQL + """,
per AS (SELECT dataset,
               max(scheduled_for) FILTER (job_name = 'ingest' AND state = 'success') AS last_ingest_slot,
               max(scheduled_for) FILTER (job_name = 'sync' AND state = 'success') AS last_sync_slot
        FROM tries GROUP BY 1)
SELECT p.dataset, p.last_ingest_slot, p.last_sync_slot,
       (SELECT count(DISTINCT scheduled_for) FROM tries t
        WHERE t.dataset = p.dataset AND t.job_name = 'ingest' AND t.state = 'success'
          AND (p.last_sync_slot IS NULL OR t.scheduled_for > p.last_sync_slot))::BIGINT AS slots_behind
FROM per p
"""

SYNC_SLA_REPORT_SQL = _TRIES_SQL + """
SELECT dataset, scheduled_for,
       min(finished_at) FILTER (job_name = 'ingest' AND state = 'success') AS ingest_done_at,
       min(finished_at) FILTER (job_name = 'sync' AND state = 'success') AS replica_done_at,
       date_diff('microsecond', scheduled_for, min(finished_at) FILTER (job_name = 'sync' AND state = 'success')) / 1e6 AS delay_seconds,
       count(*)::BIGINT AS attempts
FROM tries GROUP BY 1, 2
"""

DATA_LOSS_EXPOSURE_SQL = _TRIES_SQL + """,
done AS (SELECT * FROM tries WHERE state = 'success' AND finished_at IS NOT NULL),
moments AS (SELECT DISTINCT dataset, finished_at AS moment FROM done),
state AS (
  SELECT m.dataset, m.moment, coalesce(max(d.scheduled_for) FILTER (job_name = 'ingest')
           > max(d.scheduled_for) FILTER (job_name = 'sync'),
           bool_or(job_name = 'ingest') AND NOT bool_or(job_name = 'sync')) AS exposed
  FROM moments m JOIN done d ON d.dataset = m.dataset AND d.finished_at <= m.moment GROUP BY 1, 2),
pieces AS (
  SELECT dataset, moment, exposed, lead(moment, 1, (SELECT max(finished_at) FROM done)) OVER w AS till,
         count(*) FILTER (NOT exposed) OVER w AS period
  FROM state WINDOW w AS (PARTITION BY dataset ORDER BY moment)),
periods AS (
  SELECT dataset, min(moment) AS since, sum(date_diff('microsecond', moment, till)) AS lasting
  FROM pieces WHERE exposed GROUP BY dataset, period HAVING lasting > 0)
SELECT d.dataset, coalesce((SELECT sum(lasting) FROM periods p WHERE p.dataset = d.dataset), 0) / 1e6 AS exposed_seconds,
       coalesce((SELECT max(lasting) FROM periods p WHERE p.dataset = d.dataset), 0) / 1e6 AS longest_seconds,
       (SELECT arg_min(since, (-lasting, since)) FROM periods p WHERE p.dataset = d.dataset) AS longest_from,
       (SELECT arg_max(exposed, moment) FROM state s WHERE s.dataset = d.dataset) AS exposed_at_end
FROM (SELECT DISTINCT dataset FROM done WHERE job_name = 'ingest') d
"""

GROUP_RESTORE_POINTS_SQL = """
WITH grouped AS (SELECT *, regexp_extract(dataset, '(?s)^(.*)/', 1) AS dataset_group FROM sync_runs),
done AS (SELECT * FROM grouped WHERE state = 'success' AND finished_at IS NOT NULL),
moments AS (SELECT DISTINCT dataset_group, finished_at AS moment FROM done WHERE job_name = 'ingest'),
held AS (SELECT m.dataset_group, m.moment, d.dataset, max(d.scheduled_for) AS slot
         FROM moments m JOIN done d ON d.dataset_group = m.dataset_group AND d.finished_at <= m.moment
         WHERE d.job_name = 'ingest' GROUP BY ALL),
counted AS (SELECT dataset_group, moment, count(*) FILTER (EXISTS (
                     SELECT 1 FROM done s WHERE s.job_name = 'sync' AND s.dataset = held.dataset AND s.scheduled_for = slot)) AS n
            FROM held GROUP BY ALL),
best AS (SELECT dataset_group, max(n) AS n FROM counted GROUP BY 1),
after AS (SELECT c.dataset_group, b.n, max(moment) AS last_moment FROM counted c JOIN best b USING (dataset_group)
          WHERE c.n = b.n GROUP BY ALL)
SELECT g.dataset_group, count(DISTINCT g.dataset)::BIGINT AS datasets, coalesce(a.n, 0)::BIGINT AS restorable_datasets,
       CASE WHEN a.n > 0 THEN (SELECT min(moment) FROM counted c WHERE c.dataset_group = g.dataset_group AND moment > coalesce(
         (SELECT max(moment) FROM counted d WHERE d.dataset_group = g.dataset_group AND d.n <> a.n AND d.moment < a.last_moment),
         TIMESTAMP '0001-01-01')) END AS restore_from,
       CASE WHEN a.n > 0 THEN (SELECT min(moment) FROM counted c
         WHERE c.dataset_group = g.dataset_group AND moment > a.last_moment) END AS restore_to
FROM grouped g LEFT JOIN after a ON a.dataset_group = g.dataset_group
GROUP BY g.dataset_group, a.n, a.last_moment
"""
