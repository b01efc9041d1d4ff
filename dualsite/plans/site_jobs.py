"""Ingest and sync between two sites as a program of its own.

    spark-submit run_site_jobs.py ingest sync --settings sites.env --FILENAME transactions.parquet

A site's dataset lies at its DC setting, HDFS_PATH and FILENAME. The settings file has KEY=VALUE
lines, ``#`` starts a comment, and arguments win over it. Nothing is written if a setting or the source
is missing; a failed ingest ends the program before the sync, with an exit status other than zero.
"""

from __future__ import annotations

import argparse
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from dualsite.plans.replication import ingest, replicate
from dualsite.sources.snapshot import scan
from dualsite.sources.storage import Storage

SETTINGS = ("PRIMARY_DC", "SECONDARY_DC", "HDFS_PATH", "FILENAME")


def read_settings(path: str) -> dict[str, str]:
    settings = {}
    with open(path, encoding="utf-8") as file:
        for line in file:
            key, equals, value = line.partition("#")[0].partition("=")
            if equals:
                settings[key.strip()] = value.strip()
    return settings


def dataset_uri(settings: Mapping[str, str], site: str) -> str:
    parts = (settings[name].strip("/") for name in ("HDFS_PATH", "FILENAME"))
    return "/".join([settings[site].rstrip("/"), *filter(None, parts)])


def run(spark: SparkSession, jobs: Sequence[str], settings: Mapping[str, str], source: str | None = None,
        rows: int = 100) -> DataFrame:
    """Run ``jobs``, ingest before sync: one row (job, row_count) each, counted from what it wrote.

    ``source`` is the dataset to ingest; without one, ``rows`` transactions are generated.
    """
    missing = [name for name in SETTINGS if not settings.get(name)]
    if missing:
        raise ValueError(f"settings missing: {', '.join(missing)}")
    primary, secondary = dataset_uri(settings, "PRIMARY_DC"), dataset_uri(settings, "SECONDARY_DC")
    needed = source if "ingest" in jobs else primary
    if needed and not Storage(spark).exists(needed):
        raise FileNotFoundError(f"source dataset does not exist: {needed}")
    done = []
    if "ingest" in jobs:
        if source:
            replicate(spark, source, primary, verify_rows=True)
        else:
            ingest(spark, primary, rows)
        done.append(("ingest", scan(spark, primary).count()))
    if "sync" in jobs:
        replicate(spark, primary, secondary, verify_rows=True)
        done.append(("sync", scan(spark, secondary).count()))
    return spark.createDataFrame(done, "job string, row_count bigint")


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Publish a dataset at the primary site and copy it to the secondary.")
    parser.add_argument("jobs", nargs="+", choices=["ingest", "sync"])
    parser.add_argument("--settings", help="file of KEY=VALUE lines")
    parser.add_argument("--source", help="dataset to ingest; generated transactions if absent")
    parser.add_argument("--rows", type=int, default=100, help="number of generated transactions")
    for name in SETTINGS:
        parser.add_argument(f"--{name}")
    given = parser.parse_args(arguments)
    settings = read_settings(given.settings) if given.settings else {}
    settings |= {name: value for name in SETTINGS if (value := getattr(given, name)) is not None}
    if missing := [name for name in SETTINGS if not settings.get(name)]:
        parser.error(f"settings missing: {', '.join(missing)}")
    spark = SparkSession.builder.appName("site-jobs").getOrCreate()
    try:
        for row in run(spark, given.jobs, settings, given.source, given.rows).collect():
            print(f"{row.job}: {row.row_count} rows")
    finally:
        spark.stop()
