"""The core ledger's change feed applied to the clean transaction snapshot.

The feed arrives out of commit order and sometimes twice; rows sharing a ``change_id`` are
copies. Per transaction id only the change with the greatest ``change_id`` counts, found with a
keyed ``max`` over a struct led by ``change_id``, so arrival order and ``changed_at`` ties never
matter and redelivered copies cannot change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dualsite.operators.cleaning import CLEAN_SQL, TIE_ORDER, clean_transactions, flagged_sql, valid_rows

IMAGE_COLUMNS = ("account_number", "transaction_type", "amount", "transaction_timestamp")
CORRECTED_COLUMNS = ("transaction_id",) + IMAGE_COLUMNS + ("last_change_id",)


def latest_changes(feed: DataFrame) -> DataFrame:
    """One row per transaction id: its change with the greatest ``change_id``."""
    best = F.max(F.struct("change_id", "op", *IMAGE_COLUMNS)).alias("c")
    return feed.groupBy("transaction_id").agg(best).select(
        "transaction_id", F.col("c.change_id").alias("change_id"), F.col("c.op").alias("op"),
        *[F.col(f"c.{c}").alias(c) for c in IMAGE_COLUMNS])


def apply_corrections(clean: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the feed into the clean rows: the latest change per id wins; DELETE removes it.

    ``clean`` may be corrected already: a change applied earlier, in its ``last_change_id``, stays
    unless the feed has a later one. Idempotent: applying the same feed again changes nothing.
    """
    applied = (F.col("last_change_id") if "last_change_id" in clean.columns else F.lit(None)).cast("long")
    old = clean.select("transaction_id", *[F.col(c).alias(f"old_{c}") for c in IMAGE_COLUMNS],
                       applied.alias("applied"), F.lit(True).alias("present"))
    both = old.join(latest_changes(feed), "transaction_id", "full")
    stays = F.col("change_id").isNull() | F.coalesce(F.col("applied") > F.col("change_id"), F.lit(False))
    return both.where((stays & F.col("present")) | (~stays & (F.col("op") != "DELETE"))).select(
        "transaction_id", *[F.when(stays, F.col(f"old_{c}")).otherwise(F.col(c)).alias(c) for c in IMAGE_COLUMNS],
        F.when(stays, F.col("applied")).otherwise(F.col("change_id")).alias("last_change_id"))


def standing_deletes(feed: DataFrame) -> DataFrame:
    """The deletes in force after ``feed``, themselves a feed.

    A corrected snapshot no longer shows what was deleted from it. Keep these rows beside it and add them
    to the next feed, or an older change in that one brings a deleted transaction back.
    """
    return latest_changes(feed).where(F.col("op") == "DELETE")


def as_of_snapshot(transactions: DataFrame, feed: DataFrame,
                   as_of: str = "2025-06-10 00:00:00") -> DataFrame:
    """The clean, corrected snapshot as it stood at ``as_of``: rows landed and changes committed
    at or before that moment."""
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    clean = clean_transactions(transactions.where(F.col("landed_at") <= cutoff))
    return apply_corrections(clean, feed.where(F.col("changed_at") <= cutoff))


def transaction_history(transactions: DataFrame, feed: DataFrame) -> DataFrame:
    """Every version of every transaction with the period in which it held.

    The rows that hold at a moment are those of :func:`as_of_snapshot` for it. Landed rows and
    changes are first reduced to one row per id and moment; from a running maximum of both follows
    the version at each moment, and only moments at which it differs from the one before stay.
    """
    landed = valid_rows(transactions).where(F.col("landed_at").isNotNull()).groupBy(
        "transaction_id", F.col("landed_at").alias("at")).agg(F.max(F.struct(*TIE_ORDER)).alias("row"))
    changes = feed.where(F.col("changed_at").isNotNull() & F.col("change_id").isNotNull()).groupBy(
        "transaction_id", F.col("changed_at").alias("at")).agg(
        F.max(F.struct("change_id", "op", *IMAGE_COLUMNS)).alias("change"))
    by_time = Window.partitionBy("transaction_id").orderBy("at")
    upto = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = (landed.unionByName(changes, allowMissingColumns=True).groupBy("transaction_id", "at")
             .agg(F.max("row").alias("row"), F.max("change").alias("change"))
             .select("transaction_id", "at", F.max("row").over(upto).alias("row"),
                     F.max("change").over(upto).alias("change")))

    def version(source: str, change_id) -> F.Column:
        return F.struct(*[F.col(source)[c].alias(c) for c in IMAGE_COLUMNS], change_id.alias("last_change_id"))

    held = (F.when(F.col("change").isNull(), version("row", F.lit(None).cast("long")))
            .when(F.col("change.op") != "DELETE", version("change", F.col("change.change_id"))))
    turns = (known.select("transaction_id", "at", held.alias("held"))
             .withColumn("before", F.lag("held").over(by_time))
             .where(~F.col("held").eqNullSafe(F.col("before"))))
    return (turns.withColumn("valid_to", F.lead("at").over(by_time)).where(F.col("held").isNotNull())
            .select("transaction_id", "held.*", F.col("at").alias("valid_from"), "valid_to"))


def correction_audit(feed: DataFrame) -> DataFrame:
    """Per transaction id in the feed: distinct changes, first and last commit time, the op of
    its latest change and the number of deletes."""
    changes = (feed.groupBy("transaction_id", "change_id")
               .agg(F.any_value("op").alias("op"), F.any_value("changed_at").alias("changed_at")))
    return (changes.groupBy("transaction_id")
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.min("changed_at").alias("first_changed_at"),
                 F.max("changed_at").alias("last_changed_at"),
                 F.max(F.struct("change_id", "op")).getField("op").alias("final_op"),
                 F.count_if(F.col("op") == "DELETE").alias("deletes")))


# DuckDB reference SQL over bank_transactions and txn_corrections.
_LATEST_SQL = """,
latest AS (
  SELECT transaction_id, change_id, op, account_number, transaction_type, amount, transaction_timestamp
  FROM {feed}
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY change_id DESC) = 1)
SELECT transaction_id, account_number, transaction_type, amount, transaction_timestamp, NULL::BIGINT AS last_change_id
FROM clean WHERE transaction_id NOT IN (SELECT transaction_id FROM latest)
UNION ALL
SELECT transaction_id, account_number, transaction_type, amount, transaction_timestamp, change_id
FROM latest WHERE op <> 'DELETE'
"""

APPLY_CORRECTIONS_SQL = CLEAN_SQL + _LATEST_SQL.replace("{feed}", "txn_corrections")

AS_OF_SNAPSHOT_SQL = ("WITH " + flagged_sql(
    "(SELECT * FROM bank_transactions WHERE landed_at <= TIMESTAMP '2025-06-10 00:00:00')")
    + CLEAN_SQL[CLEAN_SQL.index(",\nclean AS"):]
    + _LATEST_SQL.replace(
        "{feed}", "(SELECT * FROM txn_corrections WHERE changed_at <= TIMESTAMP '2025-06-10 00:00:00')"))

CORRECTION_AUDIT_SQL = """
WITH changes AS (SELECT DISTINCT change_id, transaction_id, op, changed_at FROM txn_corrections)
SELECT transaction_id, count(*)::BIGINT AS changes, min(changed_at) AS first_changed_at,
       max(changed_at) AS last_changed_at, arg_max(op, change_id) AS final_op,
       count(*) FILTER (op = 'DELETE')::BIGINT AS deletes
FROM changes GROUP BY 1
"""
