"""Streams that report what has not come: overdue ingests, and rows without a copy at the other site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dualsite.operators.cleaning import SNAPSHOT_COLUMNS
from dualsite.streaming.streams import _launch, _schema, _state_settings, epoch_log_writer, latest_per_epoch, source_stream

# Overdue ingests --------------------------------------------------------------------------

SLOT_HOUR = 10
ALARM_SCHEMA = _schema("dataset string, slot timestamp_ntz, status string, ingested_at timestamp_ntz")
WITHDRAWN = "withdrawn"


def overdue_slots(slots: DataFrame, allowed_seconds: int = 600) -> DataFrame:
    """Daily slots without an ingest in time, from each dataset's first logged day to the log's last one.

    ``slots`` has one row per ``dataset`` and ``scheduled_for`` with the earliest ``ingested_at``, if any.
    """
    days = slots.groupBy("dataset").agg(F.min("scheduled_for").alias("first"), F.max("scheduled_for").alias("last"))
    last = F.max("last").over(Window.partitionBy())  # one row for each dataset
    due = days.select("dataset", "first", last.alias("last")).select(
        "dataset", F.explode(F.sequence(F.to_date("first"), F.to_date("last"))).alias("day"))
    due = due.select("dataset", (F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(SLOT_HOUR))).alias("slot"))
    # Grouped instead of joined: a join would send one side through the driver in every micro-batch.
    found = slots.select("dataset", F.col("scheduled_for").alias("slot"), "ingested_at", F.lit(False).alias("is_due"))
    both = found.union(due.select("dataset", "slot", F.lit(None).cast("timestamp_ntz"), F.lit(True)))
    limit = F.col("slot") + F.make_dt_interval(secs=F.lit(allowed_seconds))
    return (both.groupBy("dataset", "slot").agg(F.min("ingested_at").alias("ingested_at"), F.max("is_due").alias("is_due"))
            .where(F.col("is_due") & (F.col("ingested_at").isNull() | (F.col("ingested_at") > limit)))
            .select("dataset", "slot", F.when(F.col("ingested_at").isNull(), "absent").otherwise("late").alias("status"),
                    "ingested_at"))


def ingest_alarm_stream(spark: SparkSession, landing: str, schema: StructType, log_uri: str, checkpoint: str,
                        allowed_seconds: int = 600, files_per_trigger: int | None = None,
                        state_partitions: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Watch the job log and write an alarm as soon as it reaches a day whose ingest is overdue.

    The state is one row per dataset and slot. Every micro-batch logs only alarms that are new or have
    changed: absent ones whose ingest came late, and those withdrawn because a success in time was logged
    later. A batch repeated after a stop finds its epoch written and adds nothing.
    """
    ingested = (F.col("job_name") == "ingest") & (F.col("state") == "success")
    slots = (source_stream(spark, landing, schema, files_per_trigger).groupBy("dataset", "scheduled_for")
             .agg(F.min(F.when(ingested, F.col("finished_at"))).alias("ingested_at")))
    write = epoch_log_writer(log_uri)

    def raise_alarms(batch: DataFrame, epoch_id: int) -> None:
        now = overdue_slots(batch, allowed_seconds).alias("now")
        raised = latest_per_epoch(batch.sparkSession, log_uri, ALARM_SCHEMA, ["dataset", "slot"]).alias("raised")
        both = now.join(raised, ["dataset", "slot"], "full").select(
            "dataset", "slot", F.coalesce("now.status", F.lit(WITHDRAWN)).alias("status"), "now.ingested_at",
            F.struct("raised.status", "raised.ingested_at").alias("before"))
        write(both.where(~F.struct("status", "ingested_at").eqNullSafe(F.col("before"))).drop("before"), epoch_id)

    writer = (slots.writeStream.outputMode("complete").foreachBatch(raise_alarms)
              .option("checkpointLocation", checkpoint))
    return _launch(spark, _state_settings(state_partitions), writer, available_now)


def ingest_alarms(spark: SparkSession, log_uri: str) -> DataFrame:
    """The alarms in force: one row per overdue dataset and slot."""
    latest = latest_per_epoch(spark, log_uri, ALARM_SCHEMA, ["dataset", "slot"])
    return latest.where(F.col("status") != WITHDRAWN).select(*ALARM_SCHEMA.names)


# Rows without a copy at the other site ----------------------------------------------------

def _stretched(time: Column) -> Column:
    """A ``timestamp_ntz`` with its microseconds as milliseconds, the unit in which Spark keeps watermarks."""
    days = F.datediff(time, F.lit("1970-01-01").cast("date")).cast("long")
    seconds = days * 86_400 + F.hour(time) * 3600 + F.minute(time) * 60
    return F.timestamp_millis(seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), time) * 1_000_000).cast("long"))


def unmatched_copies_stream(spark: SparkSession, primary_landing: str, secondary_landing: str, schema: StructType,
                            reports: str, checkpoint: str, wait_seconds: int = 86_400,
                            files_per_trigger: int | None = 1, state_partitions: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Report rows whose equal has not landed at the other site within ``wait_seconds``.

    Both sites' rows are grouped by all their columns, so nulls and NaN match themselves and copies count
    once. The newest landing time at either site is the clock: once it is more than the wait past a row's
    own time, the row leaves the state, and is reported through the exactly-once file sink if only one
    site had it. A row that lands more than the wait behind the clock comes too late and is left out.
    """
    sites = [source_stream(spark, landing, schema, files_per_trigger).select(*SNAPSHOT_COLUMNS, F.lit(site).alias("site"))
             for landing, site in ((primary_landing, "primary"), (secondary_landing, "secondary"))]
    rows = (sites[0].union(sites[1]).withColumn("time", _stretched(F.col("landed_at")))
            .withWatermark("time", f"{wait_seconds * 1000} seconds 1 millisecond"))
    single = (rows.groupBy(*SNAPSHOT_COLUMNS, "time").agg(F.min("site").alias("site"), F.max("site").alias("other"))
              .where(F.col("site") == F.col("other")).select(*SNAPSHOT_COLUMNS, "site"))
    writer = (single.writeStream.format("parquet").option("path", reports)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _launch(spark, _state_settings(state_partitions), writer, available_now)


# DuckDB reference SQL: the state of both reports after the whole stream.
INGEST_ALARMS_SQL = """
WITH slots AS (
  SELECT dataset, unnest(generate_series(min(scheduled_for)::DATE::TIMESTAMP, (SELECT max(scheduled_for)::DATE FROM sync_runs)::TIMESTAMP,
                                         INTERVAL 1 DAY)) + INTERVAL 10 HOUR AS slot
  FROM sync_runs GROUP BY dataset),
ingests AS (SELECT dataset, scheduled_for AS slot, min(finished_at) AS ingested_at FROM sync_runs
            WHERE job_name = 'ingest' AND state = 'success' GROUP BY ALL)
SELECT dataset, slot, CASE WHEN ingested_at IS NULL THEN 'absent' ELSE 'late' END AS status, ingested_at
FROM slots LEFT JOIN ingests USING (dataset, slot)
WHERE ingested_at IS NULL OR ingested_at > slot + INTERVAL 600 SECOND
"""

UNMATCHED_COPIES_SQL = """
WITH both_sites AS (SELECT *, 'primary' AS site FROM bank_transactions
                    UNION ALL BY NAME SELECT *, 'secondary' AS site FROM replica_transactions)
SELECT transaction_id, account_number, transaction_type, amount, transaction_timestamp, ingest_batch, landed_at,
       min(site) AS site
FROM both_sites GROUP BY 1, 2, 3, 4, 5, 6, 7 HAVING count(DISTINCT site) = 1
   AND landed_at < (SELECT max(landed_at) FROM both_sites) - INTERVAL 86400 SECOND
"""
