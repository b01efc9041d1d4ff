"""Primary-versus-replica comparison.

Rows are compared whole, as multisets: one aggregation groups both sides by every column and
counts each side's copies, so null equals null, NaN equals NaN and -0.0 equals 0.0 (Spark
normalises floating-point grouping keys). Partial aggregation collapses repeated rows before
the shuffle. Keyed variants (per transaction id, per ingest batch) roll those counts up once more.

``batch_fingerprints`` is the cheap alternative: per batch it exchanges only a row count and
sums of two 64-bit row hashes, never the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, MapType, StructType

from dualsite.operators.cleaning import CLEAN_SQL, flagged_sql

SRC, REP = "__source_copies", "__replica_copies"


class SchemaMismatch(ValueError):
    """The two sides differ in column names or types."""


def schema_pairs(schema: StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def check_schemas(source: DataFrame, replica: DataFrame) -> None:
    """Raise ``SchemaMismatch`` unless names and types agree (nullability ignored)."""
    a, b = schema_pairs(source.schema), schema_pairs(replica.schema)
    if a != b:
        raise SchemaMismatch(f"schemas differ: source {a}, replica {b}")


def row_copies(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Every distinct row value with its number of copies on each side."""
    cols = source.columns
    s = source.select(*cols, F.lit(1).alias(SRC), F.lit(0).alias(REP))
    r = replica.select(*cols, F.lit(0).alias(SRC), F.lit(1).alias(REP))
    return (s.unionByName(r).groupBy(*cols)
            .agg(F.sum(SRC).cast("long").alias(SRC), F.sum(REP).cast("long").alias(REP)))


def _missing() -> Column:
    return F.greatest(F.col(SRC) - F.col(REP), F.lit(0))


def _extra() -> Column:
    return F.greatest(F.col(REP) - F.col(SRC), F.lit(0))


def compare(source: DataFrame, replica: DataFrame) -> DataFrame:
    """One row: row counts, copies missing from and extra in the replica, and ``in_sync``.

    Fails with ``SchemaMismatch`` before reading any row when the schemas differ.
    """
    check_schemas(source, replica)
    totals = row_copies(source, replica).agg(
        F.coalesce(F.sum(SRC), F.lit(0)).alias("source_rows"),
        F.coalesce(F.sum(REP), F.lit(0)).alias("replica_rows"),
        F.coalesce(F.sum(_missing()), F.lit(0)).alias("missing_rows"),
        F.coalesce(F.sum(_extra()), F.lit(0)).alias("extra_rows"))
    return totals.select(*[F.col(c).cast("long").alias(c) for c in
                           ("source_rows", "replica_rows", "missing_rows", "extra_rows")],
                         ((F.col("missing_rows") == 0) & (F.col("extra_rows") == 0))
                         .alias("in_sync"))


def row_diff(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Each distinct row whose copy count differs: ``side`` (missing or extra) and ``copies``."""
    check_schemas(source, replica)
    copies = row_copies(source, replica).where(F.col(SRC) != F.col(REP))
    return copies.select(*source.columns,
                         F.when(F.col(SRC) > F.col(REP), "missing").otherwise("extra")
                         .alias("side"),
                         F.abs(F.col(SRC) - F.col(REP)).alias("copies"))


def keyed_diff(source: DataFrame, replica: DataFrame, key: str) -> DataFrame:
    """Per value of ``key`` (null is one group): rows on each side, missing and extra copies."""
    check_schemas(source, replica)
    return (row_copies(source, replica).groupBy(key)
            .agg(F.sum(SRC).alias("primary_rows"), F.sum(REP).alias("replica_rows"),
                 F.sum(_missing()).alias("missing_rows"), F.sum(_extra()).alias("extra_rows")))


def key_diff(source: DataFrame, replica: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Per key whose rows differ: status missing, extra or changed, and rows on each side."""
    diff = keyed_diff(source, replica, key).where(
        (F.col("missing_rows") > 0) | (F.col("extra_rows") > 0))
    status = (F.when(F.col("replica_rows") == 0, "missing")
              .when(F.col("primary_rows") == 0, "extra").otherwise("changed"))
    return diff.select(key, status.alias("status"), "primary_rows", "replica_rows")


def batch_sync_status(source: DataFrame, replica: DataFrame,
                      key: str = "ingest_batch") -> DataFrame:
    """Per batch on either side: counts, missing and extra copies, and ``in_sync``."""
    diff = keyed_diff(source, replica, key)
    return diff.select(key, "primary_rows", "replica_rows", "missing_rows", "extra_rows",
                       ((F.col("missing_rows") == 0) & (F.col("extra_rows") == 0))
                       .alias("in_sync"))


def _hashable(df: DataFrame) -> list[Column]:
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = F.when(c == 0, F.lit(0.0).cast(f.dataType)).otherwise(c)
        elif isinstance(f.dataType, MapType):
            c = F.array_sort(F.map_entries(c))
        out.append(c)
    return out


def row_hashes(df: DataFrame) -> list[Column]:
    """Two independent 64-bit hashes of the whole row; a null mask keeps (a, null) and
    (null, a) apart, since hashing skips null values."""
    cols = _hashable(df)
    mask = F.array(*[F.col(f).isNull() for f in df.columns])
    return [F.xxhash64(F.lit(tag), mask, *cols) for tag in ("fingerprint-a", "fingerprint-b")]


def batch_fingerprints(source: DataFrame, replica: DataFrame,
                       key: str = "ingest_batch") -> DataFrame:
    """Per batch: exact row counts and whether the two multisets of rows look equal.

    A batch's fingerprint is its row count and the sums of two 64-bit row hashes, kept exact by
    summing the 16-bit quarters of each hash in ``bigint``. Equal multisets always agree; unequal
    ones collide only if both 64-bit hash sums do.
    """
    check_schemas(source, replica)

    def prints(df: DataFrame, side: str) -> DataFrame:
        parts = []
        for i, h in enumerate(row_hashes(df)):
            parts += [F.sum(F.shiftrightunsigned(F.col(f"h{i}"), 16 * q).bitwiseAND(F.lit(0xFFFF)))
                      .alias(f"q{i}{q}_{side}") for q in range(4)]
        hashed = df.select(F.col(key).alias(f"key_{side}"),
                           *[h.alias(f"h{i}") for i, h in enumerate(row_hashes(df))])
        return hashed.groupBy(f"key_{side}").agg(F.count(F.lit(1)).alias(f"rows_{side}"), *parts)

    p, r = prints(source, "p"), prints(replica, "r")
    joined = p.join(r, F.col("key_p").eqNullSafe(F.col("key_r")), "full")
    same = F.lit(True)
    for name in ("rows", *[f"q{i}{q}" for i in range(2) for q in range(4)]):
        same = same & F.col(f"{name}_p").eqNullSafe(F.col(f"{name}_r"))
    return joined.select(F.coalesce("key_p", "key_r").alias(key),
                         F.coalesce("rows_p", F.lit(0)).alias("primary_rows"),
                         F.coalesce("rows_r", F.lit(0)).alias("replica_rows"),
                         same.alias("in_sync"))


def cross_site_totals(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Per (batch, type as stored, null its own group): rows and amount totals on each side."""
    keys = ["ingest_batch", "transaction_type"]
    both = (source.select(*keys, "amount", F.lit(True).alias("p"))
            .unionByName(replica.select(*keys, "amount", F.lit(False).alias("p"))))
    usable = F.col("amount").isNotNull() & ~F.isnan("amount")
    return both.groupBy(*keys).agg(
        F.count_if(F.col("p")).alias("primary_rows"),
        F.count_if(~F.col("p")).alias("replica_rows"),
        F.coalesce(F.sum(F.when(F.col("p") & usable, F.col("amount"))), F.lit(0.0))
        .alias("primary_amount"),
        F.coalesce(F.sum(F.when(~F.col("p") & usable, F.col("amount"))), F.lit(0.0))
        .alias("replica_amount"))


def replica_freshness(source: DataFrame, replica: DataFrame) -> DataFrame:
    """One row: newest landing on each side, lag in seconds, batches and rows behind."""
    r_last = replica.agg(F.max("landed_at")).scalar()
    p_last = source.agg(F.max("landed_at")).scalar()
    behind = source.agg(F.count_if(r_last.isNull() | (F.col("landed_at") > r_last))).scalar()
    missing = (source.select("ingest_batch").distinct()
               .join(replica.select("ingest_batch").distinct(), "ingest_batch", "left_anti")
               .agg(F.count(F.lit(1)))).scalar()
    lag = F.expr("timestampdiff(MICROSECOND, r, p)") / 1e6
    one = source.sparkSession.range(1)
    return (one.select(p_last.alias("p"), r_last.alias("r"), missing.alias("b"), behind.alias("n"))
            .select(F.col("p").alias("primary_last_landed_at"),
                    F.col("r").alias("replica_last_landed_at"),
                    lag.alias("lag_seconds"), F.col("b").cast("long").alias("batches_behind"),
                    F.col("n").cast("long").alias("rows_behind")))


def schema_drift(source: StructType, replica: StructType, spark) -> DataFrame:
    """One row per column name on either side: the two type names and a status."""
    a, b = schema_pairs(source), schema_pairs(replica)
    rows = []
    for name in list(a) + [n for n in b if n not in a]:
        pa, pb = a.get(name), b.get(name)
        status = ("only_replica" if pa is None else "only_primary" if pb is None
                  else "same" if pa == pb else "type_changed")
        rows.append((name, pa, pb, status))
    return spark.createDataFrame(
        rows, "column_name string, primary_type string, replica_type string, status string")


VALUE_COLUMNS = ("account_number", "transaction_type", "amount", "transaction_timestamp")


def change_set(primary_clean: DataFrame, replica_clean: DataFrame) -> DataFrame:
    """Inserts, updates and deletes that turn the replica's clean rows into the primary's."""
    p = primary_clean.select("transaction_id", *VALUE_COLUMNS, F.lit(True).alias("in_p"))
    r = replica_clean.select("transaction_id", *[F.col(c).alias(f"r_{c}") for c in VALUE_COLUMNS],
                             F.lit(True).alias("in_r"))
    j = p.join(r, "transaction_id", "full")
    differs = F.lit(False)
    for c in VALUE_COLUMNS:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"r_{c}"))
    op = (F.when(F.col("in_r").isNull(), "INSERT").when(F.col("in_p").isNull(), "DELETE")
          .when(differs, "UPDATE"))
    return (j.withColumn("op", op).where(F.col("op").isNotNull())
            .select("transaction_id", "op", *VALUE_COLUMNS))


def apply_change_set(replica_clean: DataFrame, changes: DataFrame) -> DataFrame:
    """The replica's clean rows after applying ``changes`` by transaction id."""
    kept = replica_clean.select("transaction_id", *VALUE_COLUMNS).join(
        changes.select("transaction_id"), "transaction_id", "left_anti")
    upserts = changes.where(F.col("op") != "DELETE").select("transaction_id", *VALUE_COLUMNS)
    return kept.unionByName(upserts)


# DuckDB reference SQL over the views bank_transactions and replica_transactions.
ROW_COPIES_SQL = """
WITH copies AS (
  SELECT transaction_id, account_number, transaction_type, amount, transaction_timestamp, ingest_batch, landed_at,
         sum(s)::BIGINT AS p, sum(r)::BIGINT AS q
  FROM (SELECT *, 1 AS s, 0 AS r FROM bank_transactions UNION ALL SELECT *, 0, 1 FROM replica_transactions)
  GROUP BY ALL)
"""

VALIDATE_REPLICA_SQL = ROW_COPIES_SQL + """
SELECT sum(p)::BIGINT AS source_rows, sum(q)::BIGINT AS replica_rows,
       sum(greatest(p - q, 0))::BIGINT AS missing_rows, sum(greatest(q - p, 0))::BIGINT AS extra_rows,
       sum(greatest(p - q, 0)) = 0 AND sum(greatest(q - p, 0)) = 0 AS in_sync
FROM copies
"""

REPLICA_ROW_DIFF_SQL = ROW_COPIES_SQL + """
SELECT transaction_id, account_number, transaction_type, amount, transaction_timestamp, ingest_batch, landed_at,
       CASE WHEN p > q THEN 'missing' ELSE 'extra' END AS side, abs(p - q)::BIGINT AS copies
FROM copies WHERE p <> q
"""

REPLICA_KEY_DIFF_SQL = ROW_COPIES_SQL + """
SELECT transaction_id,
       CASE WHEN sum(q) = 0 THEN 'missing' WHEN sum(p) = 0 THEN 'extra' ELSE 'changed' END AS status,
       sum(p)::BIGINT AS primary_rows, sum(q)::BIGINT AS replica_rows
FROM copies GROUP BY transaction_id HAVING bool_or(p <> q)
"""

BATCH_SYNC_STATUS_SQL = ROW_COPIES_SQL + """
SELECT ingest_batch, sum(p)::BIGINT AS primary_rows, sum(q)::BIGINT AS replica_rows,
       sum(greatest(p - q, 0))::BIGINT AS missing_rows, sum(greatest(q - p, 0))::BIGINT AS extra_rows,
       NOT bool_or(p <> q) AS in_sync
FROM copies GROUP BY ingest_batch
"""

APPROX_BATCH_FINGERPRINTS_SQL = ROW_COPIES_SQL + """
SELECT ingest_batch, sum(p)::BIGINT AS primary_rows, sum(q)::BIGINT AS replica_rows,
       NOT bool_or(p <> q) AS in_sync
FROM copies GROUP BY ingest_batch
"""

CROSS_SITE_TOTALS_SQL = """
SELECT ingest_batch, transaction_type,
       count(*) FILTER (s)::BIGINT AS primary_rows, count(*) FILTER (NOT s)::BIGINT AS replica_rows,
       coalesce(sum(amount) FILTER (s AND NOT isnan(amount)), 0)::DOUBLE AS primary_amount,
       coalesce(sum(amount) FILTER (NOT s AND NOT isnan(amount)), 0)::DOUBLE AS replica_amount
FROM (SELECT ingest_batch, transaction_type, amount, true AS s FROM bank_transactions
      UNION ALL SELECT ingest_batch, transaction_type, amount, false FROM replica_transactions)
GROUP BY ALL
"""

REPLICA_FRESHNESS_SQL = """
WITH p AS (SELECT max(landed_at) AS m FROM bank_transactions),
     r AS (SELECT max(landed_at) AS m FROM replica_transactions)
SELECT p.m AS primary_last_landed_at, r.m AS replica_last_landed_at,
       date_diff('microsecond', r.m, p.m) / 1e6 AS lag_seconds,
       (SELECT count(*) FROM (SELECT DISTINCT ingest_batch FROM bank_transactions
                              EXCEPT SELECT DISTINCT ingest_batch FROM replica_transactions))::BIGINT AS batches_behind,
       (SELECT count(*) FROM bank_transactions WHERE r.m IS NULL OR landed_at > r.m)::BIGINT AS rows_behind
FROM p, r
"""

_CLEAN_BOTH_SQL = (CLEAN_SQL + ", " + flagged_sql("replica_transactions").replace("flagged AS", "rflagged AS", 1)
                   + """,
rclean AS (
  SELECT transaction_id, account_number, transaction_type, amount, transaction_timestamp
  FROM rflagged
  WHERE NOT (null_value OR bad_id OR bad_account OR bad_type OR bad_amount OR bad_timestamp)
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC,
          transaction_timestamp DESC, amount DESC, account_number DESC, transaction_type DESC,
          ingest_batch DESC) = 1)
""")

SNAPSHOT_CHANGE_SET_SQL = _CLEAN_BOTH_SQL + """
SELECT coalesce(p.transaction_id, r.transaction_id) AS transaction_id,
       CASE WHEN r.transaction_id IS NULL THEN 'INSERT' WHEN p.transaction_id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS op,
       p.account_number, p.transaction_type, p.amount, p.transaction_timestamp
FROM clean p FULL JOIN rclean r ON p.transaction_id = r.transaction_id
WHERE p.transaction_id IS NULL OR r.transaction_id IS NULL
   OR p.account_number IS DISTINCT FROM r.account_number OR p.transaction_type IS DISTINCT FROM r.transaction_type
   OR p.amount IS DISTINCT FROM r.amount OR p.transaction_timestamp IS DISTINCT FROM r.transaction_timestamp
"""

UPSERT_REPLICA_SQL = CLEAN_SQL + """
SELECT transaction_id, account_number, transaction_type, amount, transaction_timestamp FROM clean
"""


def sampled_audit(source: DataFrame, replica: DataFrame, rate: float = 0.05, seed: int = 17,
                  key: str = "transaction_id", z: float = 1.96) -> DataFrame:
    """Estimate the share of ids whose rows differ between the sites from a sample of ids.

    An id is sampled when a seeded hash of it falls below ``rate``, so both sites pick the same
    ids and the filter runs before any shuffle; only sampled rows are compared (whole rows, as
    multisets per id). Returns the sample size, differing ids, the estimated share with a
    Wilson interval at ``z`` standard errors, and the estimated number of differing ids (the
    share times a HyperLogLog estimate of all ids, so no full distinct is shuffled).
    """
    check_schemas(source, replica)
    scale = 1 << 20
    picked = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(scale)) < F.lit(int(rate * scale))
    s, r = source.where(picked), replica.where(picked)
    per_id = keyed_diff(s, r, key)
    total_ids = (source.select(key).unionByName(replica.select(key))
                 .agg(F.approx_count_distinct(key, 0.01))).scalar()
    counted = per_id.agg(F.count(F.lit(1)).alias("sampled_ids"),
                         F.count_if((F.col("missing_rows") > 0) | (F.col("extra_rows") > 0))
                         .alias("differing_ids"))
    n, k = F.col("sampled_ids"), F.col("differing_ids")
    p = F.when(n > 0, k / n)
    centre = (p + z * z / (2 * n)) / (1 + z * z / n)
    half = z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n)
    return counted.select(
        F.lit(rate).alias("sample_rate"), "sampled_ids", "differing_ids",
        p.alias("estimated_share"), F.greatest(centre - half, F.lit(0.0)).alias("share_low"),
        F.least(centre + half, F.lit(1.0)).alias("share_high"),
        (p * total_ids).alias("estimated_differing_ids"))
