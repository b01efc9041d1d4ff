"""Parquet snapshots: scan, staged replacement, read-back count and preview.

A snapshot is a Parquet directory that each publication replaces whole. ``write_snapshot``
never writes into the live target: it writes a hidden sibling, checks that the staged copy reads
back with the number of rows the write produced (and any caller check), and only then swaps it in.
The replaced snapshot is kept aside under a hidden sibling name, so a failed write or failed check
leaves the previous snapshot untouched and a completed one can still be rolled back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation
from pyspark.sql.types import StructType

from dualsite.sources.storage import Storage, join, overlaps, parent_and_name, unique_name


@dataclass(frozen=True)
class SnapshotResult:
    uri: str
    replaced: bool
    row_count: int
    previous_uri: str | None

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(self.replaced, self.row_count)],
                                     "replaced boolean, row_count bigint")


def finish_swap(storage: Storage, uri: str) -> None:
    """Put the new snapshot in place if its publication was killed between its two renames.

    The names record the swap: the staged copy and the one set aside for it end in the same id, and
    only between the renames do both exist without a snapshot at ``uri``. For jobs that write the
    snapshot; a reader never renames anything, and a snapshot that someone removed stays missing.
    """
    parent, name = parent_and_name(storage.qualify(uri))
    if storage.exists(uri) or not storage.exists(parent):
        return
    names = {parent_and_name(f.path)[1] for f in storage.list_dir(parent)}
    staged = f".{name}.staging-"
    ready = [n for n in names if n.startswith(staged) and f".{name}.replaced-{n[len(staged):]}" in names]
    if ready:
        storage.rename(join(parent, ready[0]), join(parent, name))


def scan(spark: SparkSession, uri: str, schema: StructType | str | None = None,
         merge_schema: bool = True) -> DataFrame:
    """Every row and column of the Parquet dataset at ``uri``.

    Differing file schemas are merged (the union of their columns); an explicit ``schema`` fixes
    the types, which also keeps directory partition values such as ``p=007`` as text.
    """
    if not Storage(spark).exists(uri):
        raise FileNotFoundError(f"no dataset at {uri}")
    reader = spark.read.option("mergeSchema", str(merge_schema).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(uri)


def count_rows(spark: SparkSession, uri: str) -> DataFrame:
    """One row, ``row_count``: the rows in every data file at ``uri``, from a fresh read."""
    return scan(spark, uri).agg(F.count(F.lit(1)).alias("row_count"))


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str | Column] = ()) -> DataFrame:
    """The first ``n`` rows; in a repeatable order when ``order_by`` names a total order."""
    ordered = df.orderBy(*[F.col(c).asc_nulls_first() if isinstance(c, str) else c
                           for c in order_by]) if order_by else df
    return ordered.limit(n)


def write_snapshot(df: DataFrame, uri: str, partition_by: Sequence[str] = (),
                   source_uri: str | None = None,
                   check: Callable[[DataFrame], None] | None = None) -> SnapshotResult:
    """Publish ``df`` as the snapshot at ``uri``, wholly replacing any earlier one.

    * ``source_uri`` (the location ``df`` was read from) must neither equal, contain nor lie
      inside ``uri``; overlapping paths are rejected before anything is written.
    * The rows are written to a hidden staging sibling while being counted. The staged copy is
      read back and must hold exactly that many rows; ``check`` may inspect it further and raise.
    * Only then is the old snapshot moved aside and the staged one renamed into place. If the
      second rename fails, the old snapshot is moved back; if the process is killed there, the next
      publication puts the new snapshot in place first (see ``finish_swap``).
    """
    spark = df.sparkSession
    storage = Storage(spark)
    if source_uri is not None and overlaps(storage, source_uri, uri):
        raise ValueError(f"source {source_uri} and target {uri} overlap")
    parent, name = parent_and_name(storage.qualify(uri))
    storage.mkdirs(parent)
    finish_swap(storage, uri)
    swap_id = unique_name("")
    staging = join(parent, f".{name}.staging{swap_id}")

    observation = Observation(unique_name("rows"))
    counted = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    try:
        writer = counted.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(staging)
        written = int(observation.get["rows"])
        staged = spark.read.schema(df.schema).parquet(staging).select(*df.columns)
        readback = staged.count()
        if readback != written:
            raise OSError(f"staged copy holds {readback} rows, {written} were written")
        if check is not None:
            check(staged)
    except BaseException:
        if storage.exists(staging):
            storage.delete_own(staging)
        raise

    target = join(parent, name)
    replaced = storage.exists(target)
    previous = None
    if replaced:
        previous = join(parent, f".{name}.replaced{swap_id}")
        storage.rename(target, previous)
    try:
        storage.rename(staging, target)
    except BaseException:
        if previous is not None and not storage.exists(target):
            storage.rename(previous, target)
        raise
    return SnapshotResult(target, replaced, written, previous)


def read_back(spark: SparkSession, result: SnapshotResult, schema: StructType) -> DataFrame:
    """The published snapshot, read fresh from storage with the schema it was written with, in
    its column order (a partitioned read would otherwise put partition columns last)."""
    return spark.read.schema(schema).parquet(result.uri).select(*schema.names)
