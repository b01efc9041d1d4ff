"""Structured Streaming jobs: continuous ingest, replication, corrections and daily totals.

Sources are folders that receive Parquet files as data lands; each query keeps its progress and
state in a checkpoint folder, so a stopped query restarts where it left off. Sinks are either
Spark's exactly-once Parquet file sink (append-only outputs) or an epoch log written from
``foreachBatch``: every micro-batch's rows go to ``<log>/epoch=<id>`` through a staged rename,
and a replayed epoch whose folder already exists is skipped, so each epoch lands exactly once.

Tables "updated by key" are read as the latest row per key over their log (merge on read):
plain Parquet has no in-place upsert, and rewriting a whole table per micro-batch would cost
the table's size every trigger.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (BooleanType, DateType, DoubleType, LongType, StringType,
                               StructField, StructType, TimestampNTZType, TimestampType)

from dualsite.functions import rules
from dualsite.operators.cleaning import SNAPSHOT_COLUMNS, latest_per_id, with_reasons
from dualsite.operators.ledger import IMAGE_COLUMNS, apply_corrections
from dualsite.sources.storage import Storage, join, unique_name

_TYPES = {"string": StringType(), "bigint": LongType(), "double": DoubleType(),
          "date": DateType(), "timestamp": TimestampType(), "timestamp_ntz": TimestampNTZType(),
          "boolean": BooleanType()}

# Python workers receive this module's functions by value, so they need only pyarrow, not
# this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _schema(columns: str) -> StructType:
    """A schema from ``"name type, name type"`` text, without a session."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


# Lateness accepted by the daily totals: rows may arrive up to one day behind the newest time.
DAILY_LATENESS = "24 hours"


def source_stream(spark: SparkSession, landing: str, schema: StructType,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Files landing in ``landing``, oldest first, as a stream."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def event_time(ts: str = "transaction_timestamp") -> Column:
    """The written transaction time as an instant, read as UTC wall time, so event-time windows
    align with the written calendar days in any session time zone."""
    return F.timestamp_seconds(rules.epoch_seconds(ts))


def _wall_time(instant: Column) -> Column:
    """An ``event_time`` instant back as the written wall time (``timestamp_ntz``)."""
    micros = F.unix_micros(instant)
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        secs=(micros / 1_000_000).cast("decimal(18,6)"))


def epoch_log_writer(log_uri: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each micro-batch once to ``<log>/epoch=<id>``."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        storage = Storage(batch.sparkSession)
        final = join(log_uri, f"epoch={epoch_id}")
        if storage.exists(final):
            return
        staging = join(log_uri, "." + unique_name(f"epoch-{epoch_id}"))
        batch.write.parquet(staging)
        storage.rename(staging, final)
    return write


def read_epoch_log(spark: SparkSession, log_uri: str, schema: StructType) -> DataFrame:
    """Every row of an epoch log with its ``epoch`` number."""
    full = StructType(schema.fields + [StructField("epoch", LongType(), True)])
    if not Storage(spark).exists(log_uri):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(log_uri)


def latest_per_epoch(spark: SparkSession, log_uri: str, schema: StructType,
                     keys: list[str]) -> DataFrame:
    """For an update-mode log: each key's row from the newest epoch that emitted it."""
    log = read_epoch_log(spark, log_uri, schema)
    newest = F.max(F.struct("epoch", *[c for c in schema.names if c not in keys])).alias("r")
    return log.groupBy(*keys).agg(newest).select(
        *keys, *[F.col(f"r.{c}").alias(c) for c in schema.names if c not in keys])


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _start_with(spark: SparkSession, settings: dict[str, str], writer) -> StreamingQuery:
    """Start ``writer`` with ``settings`` in force; the query keeps them, the session is
    restored. A query runs on a copy of the session's settings taken at start."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return writer.start()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _launch(spark: SparkSession, settings: dict[str, str], writer,
            available_now: bool) -> StreamingQuery:
    """Run the query over all data available now and wait for it, or start it continuously
    (micro-batches as data lands) and return the running query."""
    if available_now:
        return _run(_start_with(spark, settings, writer.trigger(availableNow=True)))
    return _start_with(spark, settings, writer)


def _state_settings(state_partitions: int | None) -> dict[str, str]:
    """Settings fixed at a stateful query's first start: the number of state partitions."""
    return {} if state_partitions is None else {"spark.sql.shuffle.partitions": str(state_partitions)}


# Replication ------------------------------------------------------------------------------

def replicate_stream(spark: SparkSession, landing: str, schema: StructType, replica: str,
                     checkpoint: str, files_per_trigger: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Append every landed row, unchanged, to the replica through the exactly-once file sink.

    The replica is readable while the stream runs: readers use the sink's commit log, so they
    never see files of an unfinished micro-batch.
    """
    stream = source_stream(spark, landing, schema, files_per_trigger)
    writer = (stream.writeStream.format("parquet").option("path", replica)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    return _run(query) if available_now else query


# Ingest: validate, quarantine, keep the accepted table by id -------------------------------

def ingest_stream(spark: SparkSession, landing: str, schema: StructType, accepted_log: str,
                  quarantine: str, checkpoint_root: str, files_per_trigger: int | None = None,
                  available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Two exactly-once queries over the landing folder: valid rows go to the accepted log,
    rows that break a row rule go, with their reasons, to the quarantine sink.

    They run over what has landed and end, or go on as data lands with ``available_now`` off."""
    queries = []
    for name, path, rows in (
            ("accepted", accepted_log,
             lambda s: s.where(rules.is_valid()).select(*SNAPSHOT_COLUMNS)),
            ("quarantine", quarantine,
             lambda s: with_reasons(s.select(*SNAPSHOT_COLUMNS)).where(F.size("reasons") > 0))):
        stream = rows(source_stream(spark, landing, schema, files_per_trigger))
        writer = (stream.writeStream.format("parquet").option("path", path)
                  .option("checkpointLocation", join(checkpoint_root, name)).outputMode("append"))
        queries.append(_launch(spark, {}, writer, available_now))
    return queries[0], queries[1]


def accepted_table(spark: SparkSession, accepted_log: str) -> DataFrame:
    """The accepted table: one row per transaction id by the clean snapshot's rule."""
    return latest_per_id(spark.read.parquet(accepted_log)).select(*SNAPSHOT_COLUMNS)


# Ledger corrections -----------------------------------------------------------------------

def corrections_stream(spark: SparkSession, landing: str, schema: StructType, log_uri: str,
                       checkpoint: str, files_per_trigger: int | None = None,
                       state_partitions: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Keep, in streaming state, the change with the greatest ``change_id`` per transaction id.

    Out-of-order and repeated changes cannot lower a key's state, so a delete stays in force
    against older changes. Each micro-batch emits the keys whose latest change moved.
    """
    stream = source_stream(spark, landing, schema, files_per_trigger)
    latest = (stream.groupBy("transaction_id")
              .agg(F.max(F.struct("change_id", "op", *IMAGE_COLUMNS)).alias("c"))
              .select("transaction_id", "c.change_id", "c.op", *[f"c.{c}" for c in IMAGE_COLUMNS]))
    writer = (latest.writeStream.outputMode("update").foreachBatch(epoch_log_writer(log_uri))
              .option("checkpointLocation", checkpoint))
    return _launch(spark, _state_settings(state_partitions), writer, available_now)


CHANGE_SCHEMA = _schema(
    "transaction_id string, change_id bigint, op string, account_number string, "
    "transaction_type string, amount double, transaction_timestamp string")


def corrected_snapshot(spark: SparkSession, clean: DataFrame, log_uri: str) -> DataFrame:
    """The clean snapshot with the streamed latest changes applied."""
    changes = read_epoch_log(spark, log_uri, CHANGE_SCHEMA).drop("epoch")
    return apply_corrections(clean, changes)


# Daily totals with a watermark ------------------------------------------------------------

KEPT_SCHEMA = _schema(
    "transaction_id string, account_number string, transaction_type string, amount double, "
    "transaction_timestamp string, ingest_batch string, landed_at timestamp_ntz")

_FIRST_SCHEMA = StructType(KEPT_SCHEMA.fields + [StructField("late", BooleanType(), True)])

# An id's deliveries within a micro-batch, earliest landing first, then the clean snapshot's tie order.
_TIE_ORDER = [("landed_at", "ascending"), ("transaction_timestamp", "descending"), ("amount", "descending"),
              ("account_number", "descending"), ("transaction_type", "descending")]

# Keeps state off the heap, on the executors' disks, and saves only its changes with each
# micro-batch: for state that grows with every id ever seen.
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"}


def _earliest_per_id(rows: pa.Table) -> pa.Table:
    """Each id's earliest delivery; only rows of repeated ids are sorted."""
    ids = rows["transaction_id"].combine_chunks().dictionary_encode().indices.to_numpy()
    repeated = np.bincount(ids)[ids] > 1
    if not repeated.any():
        return rows
    ordered = rows.filter(pa.array(repeated)).sort_by([("transaction_id", "ascending"), *_TIE_ORDER])
    own = ordered["transaction_id"].to_numpy()
    first = np.append(True, own[1:] != own[:-1])
    return pa.concat_tables([rows.filter(pa.array(~repeated)), ordered.filter(pa.array(first))])


def _first_in_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each id's earliest delivery among the rows of a partition. Rows are reduced whenever as many
    new ones have come as are kept, so memory follows the distinct ids and the work the rows."""
    kept, new, n_new = [], [], 0
    for batch in batches:
        new.append(pa.Table.from_batches([batch]))
        n_new += len(batch)
        if n_new > sum(map(len, kept)):
            kept, new, n_new = [_earliest_per_id(pa.concat_tables(kept + new))], [], 0
    if kept or new:
        yield from _earliest_per_id(pa.concat_tables(kept + new)).to_batches()


def _firsts_writer(kept: str, lateness: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each micro-batch's first deliveries, marked ``late``
    if their day was closed, once to ``<kept>/epoch=<id>``.

    The newest time up to each micro-batch is kept beside them, where readers of the log don't look.
    It is taken from the written rows, so a replayed micro-batch finds or writes the same."""
    times = join(kept, "_newest")
    write_rows, write_time = epoch_log_writer(kept), epoch_log_writer(times)

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark, newest, late = batch.sparkSession, None, F.lit(False)
        if epoch_id > 0:
            newest = spark.read.schema("newest string").parquet(join(times, f"epoch={epoch_id - 1}")).first()[0]
        if newest is not None:
            watermark = F.lit(newest).cast("timestamp_ntz") - F.expr(f"INTERVAL {lateness}")
            late = F.date_add(rules.txn_date(), 1).cast("timestamp_ntz") <= watermark
        write_rows(batch.withColumn("late", late), epoch_id)
        written = spark.read.schema(KEPT_SCHEMA).parquet(join(kept, f"epoch={epoch_id}"))
        write_time(written.agg(F.greatest(F.lit(newest).cast("string"), F.max("transaction_timestamp"))
                               .alias("newest")), epoch_id)
    return write


def daily_totals_stream(spark: SparkSession, landing: str, schema: StructType, kept: str,
                        checkpoint: str, lateness: str = DAILY_LATENESS,
                        files_per_trigger: int | None = 1, state_partitions: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Log the first delivery of every valid id once, marked late if its day was already closed;
    ``daily_totals`` sums those in time per account and day.

    1. Rows are dealt out by id, and each id's earliest delivery in the micro-batch is picked; a
       stateless step, so the choice never depends on how the rows were split into files.
    2. Spark's deduplication state drops ids seen in earlier micro-batches. It holds one key per
       id, in a RocksDB state store on the executors' disks.
    3. The watermark is the newest time of the first deliveries of earlier micro-batches minus
       ``lateness``. A first delivery is late if its day ended at or before it; it still counts
       for deduplication and the watermark.
    """
    partitions = state_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    valid = source_stream(spark, landing, schema, files_per_trigger).where(rules.is_valid())
    firsts = (valid.select(*KEPT_SCHEMA.names).repartition(partitions, "transaction_id")
              .mapInArrow(_first_in_batch, KEPT_SCHEMA).dropDuplicates(["transaction_id"]))
    writer = (firsts.writeStream.outputMode("append").foreachBatch(_firsts_writer(kept, lateness))
              .option("checkpointLocation", checkpoint))
    return _launch(spark, _STATE_ON_DISK | _state_settings(state_partitions), writer, available_now)


def daily_totals(spark: SparkSession, kept: str) -> DataFrame:
    """Per (account, day): first deliveries in time and their exact total."""
    rows = read_epoch_log(spark, kept, _FIRST_SCHEMA).where(~F.col("late"))
    return (rows.groupBy("account_number", rules.txn_date().alias("txn_date"))
            .agg(F.count(F.lit(1)).alias("txn_count"), F.sum(rules.cents()).alias("c"))
            .select("account_number", "txn_date", "txn_count",
                    rules.cents_to_decimal(F.col("c")).alias("total_amount")))


# Velocity alerts --------------------------------------------------------------------------

ALERT_SCHEMA = _schema(
    "account_number string, window_start timestamp_ntz, window_end timestamp_ntz, txn_count bigint")


def velocity_alert_stream(spark: SparkSession, landing: str, schema: StructType, log_uri: str,
                          checkpoint: str, window: str = "1 hour", slide: str = "10 minutes",
                          min_count: int = 5, lateness: str = DAILY_LATENESS,
                          files_per_trigger: int | None = 1,
                          state_partitions: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Burst alerts: accounts with at least ``min_count`` valid transactions in a sliding
    event-time window. Repeated ids are dropped within the watermark, and windows older than
    the watermark are evicted, so both state stores stay bounded."""
    stream = source_stream(spark, landing, schema, files_per_trigger)
    valid = (stream.where(rules.is_valid()).withColumn("event_time", event_time())
             .withWatermark("event_time", lateness)
             .dropDuplicatesWithinWatermark(["transaction_id"]))
    counts = (valid.groupBy("account_number", F.window("event_time", window, slide))
              .agg(F.count(F.lit(1)).alias("txn_count"))
              .where(F.col("txn_count") >= min_count)
              .select("account_number", _wall_time(F.col("window.start")).alias("window_start"),
                      _wall_time(F.col("window.end")).alias("window_end"), "txn_count"))
    writer = (counts.writeStream.outputMode("update").foreachBatch(epoch_log_writer(log_uri))
              .option("checkpointLocation", checkpoint))
    return _launch(spark, _state_settings(state_partitions), writer, available_now)


def velocity_alerts(spark: SparkSession, log_uri: str) -> DataFrame:
    """Latest count of every alerted (account, window)."""
    latest = latest_per_epoch(spark, log_uri, ALERT_SCHEMA, ["account_number", "window_start"])
    return latest.select("account_number", "window_start", "window_end", "txn_count")

