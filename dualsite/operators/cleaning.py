"""Validation, quarantine and the clean transaction snapshot.

Every job that reports on "clean" transactions starts from ``clean_transactions``: rows that break
no row rule, reduced to one row per transaction id. The reduction is a keyed ``max`` over a struct
of the tie-break columns, so each id's rows meet in one aggregation group and nothing is sorted
globally.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StructType, VariantType

from dualsite.functions import rules
from dualsite.functions.rules import (ACCOUNT_PATTERN, ID_PATTERN, ROW_RULES, TRANSACTION_TYPES,
                                      full_match, rule_flags)
from dualsite.functions.text import normalize_text

SNAPSHOT_COLUMNS = ("transaction_id", "account_number", "transaction_type", "amount",
                    "transaction_timestamp", "ingest_batch", "landed_at")

# Order in which rules are reported by validate_transactions.
REPORT_RULES = ("row_count", "duplicate_id") + ROW_RULES


def validate_transactions(df: DataFrame, expected_rows: int | None = None) -> DataFrame:
    """One row per rule with the number of rows breaking it (``rule``, ``violations``).

    Table rules: ``row_count`` is the distance of the row count from ``expected_rows`` (0 when
    not given); ``duplicate_id`` is non-null ids minus distinct non-null ids. Row rules as in
    ``dualsite.functions.rules``. One pass with map-side partial aggregation; only the distinct
    id count shuffles, and only distinct ids per partition.
    """
    flags = rule_flags()
    totals = df.agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count("transaction_id") - F.count_distinct("transaction_id")).alias("duplicate_id"),
        *[F.coalesce(F.sum(flags[r].cast("long")), F.lit(0)).alias(r) for r in ROW_RULES])
    expected = F.lit(0) if expected_rows is None else F.abs(F.col("rows") - F.lit(expected_rows))
    totals = totals.withColumn("row_count", expected.cast("long"))
    pairs = ", ".join(f"'{r}', cast({r} as bigint)" for r in REPORT_RULES)
    return totals.selectExpr(f"stack({len(REPORT_RULES)}, {pairs}) as (rule, violations)")


def with_reasons(df: DataFrame) -> DataFrame:
    """``df`` plus ``reasons``: the sorted names of the row rules each row breaks."""
    return df.withColumn("reasons", rules.broken_rules())


def quarantine(df: DataFrame) -> DataFrame:
    """Rows breaking at least one row rule, as stored, with their ``reasons``."""
    return with_reasons(df).where(F.size("reasons") > 0)


def valid_rows(df: DataFrame) -> DataFrame:
    return df.where(rules.is_valid())


#: The greatest row of an id in this order is kept.
TIE_ORDER = ("landed_at", "transaction_timestamp", "amount", "account_number", "transaction_type", "ingest_batch")


def latest_per_id(df: DataFrame) -> DataFrame:
    """One row per ``transaction_id``: latest ``landed_at``, then the greatest
    ``transaction_timestamp``, ``amount``, ``account_number``, ``transaction_type``."""
    order = list(TIE_ORDER)
    extra = [c for c in df.columns if c not in order and c != "transaction_id"]
    best = F.max(F.struct(*order, *extra)).alias("best")
    out = df.groupBy("transaction_id").agg(best)
    return out.select("transaction_id", *[F.col("best")[c].alias(c) for c in order + extra])


def clean_transactions(df: DataFrame) -> DataFrame:
    """Valid rows, one per transaction id, values exactly as stored."""
    return latest_per_id(valid_rows(df).select(*SNAPSHOT_COLUMNS)).select(*SNAPSHOT_COLUMNS)


def merge_sites(primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """The clean snapshot over the rows of both sites, with each id's ``origin`` and whether the sites
    disagree on it (``conflict``). One aggregation by id holds the best row overall and of each site."""
    rest = [c for c in SNAPSHOT_COLUMNS if c not in ("transaction_id", *TIE_ORDER)]
    row = F.struct(*TIE_ORDER, *rest)
    both = valid_rows(primary).select(*SNAPSHOT_COLUMNS, F.lit(True).alias("at_primary")).union(
        valid_rows(secondary).select(*SNAPSHOT_COLUMNS, F.lit(False)))
    best = both.groupBy("transaction_id").agg(
        F.max(row).alias("best"), F.max(F.when(F.col("at_primary"), row)).alias("p"),
        F.max(F.when(~F.col("at_primary"), row)).alias("s"))
    differs = [F.col("p")[c] != F.col("s")[c] for c in rules.TRANSACTION_COLUMNS[1:]]
    return best.select(
        "transaction_id", *[F.col("best")[c].alias(c) for c in SNAPSHOT_COLUMNS[1:]],
        F.when(F.col("s").isNull(), "primary").when(F.col("p").isNull(), "secondary").otherwise("both").alias("origin"),
        F.coalesce(F.greatest(*differs), F.lit(False)).alias("conflict"))


def repair_quarantined(df: DataFrame) -> DataFrame:
    """Rows that break a row rule: as ``stored``, with their ``reasons``, and with normalised text in
    the snapshot's columns. Only these rows go through text normalisation."""
    text = ("transaction_id", "account_number", "transaction_type", "transaction_timestamp")
    held = quarantine(df.select(*SNAPSHOT_COLUMNS))
    return held.select(F.struct(*SNAPSHOT_COLUMNS).alias("stored"), "reasons", *[
        (normalize_text(F.col(c)) if c in text else F.col(c)).alias(c) for c in SNAPSHOT_COLUMNS])


def replay_quarantine(df: DataFrame, repairs: DataFrame) -> DataFrame:
    """The clean snapshot of ``df`` with the rows that ``repairs`` made valid. ``repaired`` tells that
    no row was valid from the start in just this form."""
    rows = valid_rows(df).select(*SNAPSHOT_COLUMNS, F.lit(True).alias("as_stored")).union(
        valid_rows(repairs).select(*SNAPSHOT_COLUMNS, F.lit(False)))
    # The flag comes last in the tie order, so among equal rows the one valid from the start is kept.
    return latest_per_id(rows).select(*SNAPSHOT_COLUMNS, (~F.col("as_stored")).alias("repaired"))


def parse_transactions(df: DataFrame) -> DataFrame:
    """Typed, normalised columns for every row (repeats kept); unreadable values become null.

    Text is NFKC-normalised, stripped of surrounding white space and upper-cased before the
    pattern checks, so case and padding never change a non-null result.
    """
    norm = {c: normalize_text(F.col(c)) for c in
            ("transaction_id", "account_number", "transaction_type", "transaction_timestamp")}
    staged = df.select(*[norm[c].alias(c) if c in norm else F.col(c) for c in SNAPSHOT_COLUMNS])
    tid, acct, typ, ts = (F.col(c) for c in norm)
    amount = F.col("amount")
    return staged.select(
        F.when(full_match(tid, ID_PATTERN), tid).alias("transaction_id"),
        F.when(full_match(acct, ACCOUNT_PATTERN), acct).alias("account_number"),
        F.when(typ.isin(*TRANSACTION_TYPES), typ).alias("transaction_type"),
        F.when(rules.amount_ok(amount), amount.cast("decimal(18,2)")).alias("amount"),
        rules.parse_timestamp_text(ts).alias("transaction_ts"),
        "ingest_batch", "landed_at")


def conflicting_ids(df: DataFrame) -> DataFrame:
    """Ids delivered with at least two distinct contents, with version and row counts.

    Two-level aggregation: first per (id, content), which collapses exact repeats map-side, then
    per id over the few versions each id has.
    """
    content = ["account_number", "transaction_type", "amount", "transaction_timestamp"]
    versions = (df.where(F.col("transaction_id").isNotNull())
                .groupBy("transaction_id", *content)
                .agg(F.count(F.lit(1)).alias("n"), F.min("landed_at").alias("lo"),
                     F.max("landed_at").alias("hi")))
    return (versions.groupBy("transaction_id")
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("n").alias("row_count"),
                 F.min("lo").alias("first_landed_at"), F.max("hi").alias("last_landed_at"))
            .where(F.col("versions") >= 2))


GAP_BUCKET_BITS = 20


def missing_id_ranges(df: DataFrame) -> DataFrame:
    """Ranges of transaction numbers absent between the lowest and highest number seen.

    Gaps are sought between neighbours in buckets of 2^20 numbers. Each bucket leaves one row, from its
    lowest to its highest number, for buckets 2^20 times as wide, and so on. After the third level at
    most eight rows are left for the last window, however sparse the numbers. A number beyond
    ``bigint`` is an error, as the gap before it can't be reported.
    """
    tid = F.col("transaction_id")
    number = F.coalesce(F.substring(tid, 4, 1 << 20).try_cast("long"),
                        F.raise_error(F.concat(F.lit("transaction number beyond bigint: "), tid)).cast("long"))
    spans = df.where(full_match(tid, ID_PATTERN)).select(number.alias("lo")).distinct().withColumn("hi", F.col("lo"))
    gaps = []
    for level in range(1, 5):
        # The fourth shift would pass 63 bits: all rows that are left share one bucket.
        bucket = F.shiftright("lo", GAP_BUCKET_BITS * level) if level < 4 else F.lit(0)
        bucketed = spans.withColumn("bucket", bucket)
        gaps.append(bucketed.withColumn("next", F.lead("lo").over(Window.partitionBy("bucket").orderBy("lo")))
                    .where(F.col("next") > F.col("hi") + 1))
        spans = bucketed.groupBy("bucket").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).select("lo", "hi")
    return reduce(DataFrame.unionByName, gaps).select(
        (F.col("hi") + 1).alias("gap_start"), (F.col("next") - 1).alias("gap_end"),
        (F.col("next") - F.col("hi") - 1).alias("missing_count"))


def batch_quality(df: DataFrame) -> DataFrame:
    """Per ingest batch: rows, invalid rows, repeated rows, late valid rows, accounts touched.

    The first aggregation groups whole rows (repeats collapse map-side); the second rolls the
    distinct rows up per batch, so repeated rows cost nothing extra to count.
    """
    valid = rules.is_valid()
    late = valid & (F.datediff(F.col("ingest_batch").try_cast("date"), rules.txn_date()) >= 2)
    rows = (df.select(*SNAPSHOT_COLUMNS).groupBy(*SNAPSHOT_COLUMNS)
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("invalid", (~valid).cast("long"))
            .withColumn("late", F.coalesce(late, F.lit(False)).cast("long")))
    return (rows.groupBy("ingest_batch")
            .agg(F.sum("n").alias("row_count"),
                 F.sum(F.col("n") * F.col("invalid")).alias("invalid_rows"),
                 (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
                 F.sum(F.col("n") * F.col("late")).alias("late_rows"),
                 F.count_distinct("account_number").alias("distinct_accounts")))


def arrival_delays(df: DataFrame) -> DataFrame:
    """Rows per (ingest batch, days between transaction date and landing batch)."""
    ts = F.col("transaction_timestamp")
    delay = F.datediff(F.col("ingest_batch").try_cast("date"), rules.txn_date()).cast("int")
    return (df.where(ts.isNotNull() & rules.timestamp_ok(ts))
            .groupBy("ingest_batch", delay.alias("delay_days"))
            .agg(F.count(F.lit(1)).alias("row_count")))


def _has_order(kind: DataType) -> bool:
    """Whether Spark orders values of this type; it has no order for maps and variants."""
    if isinstance(kind, ArrayType):
        return _has_order(kind.elementType)
    if isinstance(kind, StructType):
        return all(_has_order(f.dataType) for f in kind.fields)
    return not isinstance(kind, (MapType, VariantType))


def _as_text(value: Column, kind: DataType) -> Column:
    """Text that differs for different values; hexadecimal for binary, JSON for nested types."""
    if isinstance(kind, BinaryType):
        return F.hex(value)
    if isinstance(kind, (ArrayType, StructType, MapType)):
        return F.to_json(value.cast(kind), {"ignoreNullFields": "false"})
    return value.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: nulls, distinct non-null values (NaN is one value, -0.0 equals 0.0), least and
    greatest value.

    Counts and ranges come from one wide aggregation. Distinct counts use a long form of
    (column, value text) pairs deduplicated map-side, instead of one distinct aggregate per
    column, which would replicate every row once per column.
    """
    fields = df.schema.fields
    aggs = []
    for f in fields:
        c = F.col(f"`{f.name}`")
        ranged = F.when(~F.isnan(c), c) if f.dataType.typeName() in ("double", "float") else c
        least, greatest = (F.min(ranged), F.max(ranged)) if _has_order(f.dataType) else (F.lit(None), F.lit(None))
        aggs += [F.count_if(c.isNull()).alias(f"{f.name}__nulls"),
                 _as_text(least, f.dataType).alias(f"{f.name}__min"),
                 _as_text(greatest, f.dataType).alias(f"{f.name}__max")]
    wide = df.agg(*aggs)
    ranges = wide.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.col(f"`{f.name}__nulls`").alias("null_count"),
                 F.col(f"`{f.name}__min`").alias("min_value"),
                 F.col(f"`{f.name}__max`").alias("max_value")) for f in fields])).alias("r")
    ).select("r.*")

    def distinct_text(f) -> Column:
        c = F.col(f"`{f.name}`")
        if f.dataType.typeName() in ("double", "float"):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        return _as_text(c, f.dataType)

    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), distinct_text(f).alias("v"))
        for f in fields])).alias("p")).select("p.*").where(F.col("v").isNotNull())
    distinct = (pairs.distinct().groupBy("column_name")
                .agg(F.count(F.lit(1)).alias("distinct_count")))
    return (ranges.join(distinct, "column_name", "left")
            .select("column_name", "null_count",
                    F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"),
                    "min_value", "max_value"))


# DuckDB reference SQL over a view named bank_transactions. FLAGGED marks each row with the six
# row rules; CLEAN keeps valid rows, one per id, by the snapshot's tie order.
FLAGGED_SQL = """
flagged AS (
  SELECT *,
    (transaction_id IS NULL OR account_number IS NULL OR transaction_type IS NULL
     OR amount IS NULL OR transaction_timestamp IS NULL) AS null_value,
    coalesce(NOT regexp_full_match(transaction_id, 'TXN[0-9]{4,}'), false) AS bad_id,
    coalesce(NOT regexp_full_match(account_number, 'ACCT[0-9]{5,}'), false) AS bad_account,
    coalesce(transaction_type NOT IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER', 'PAYMENT'), false) AS bad_type,
    coalesce(isnan(amount) OR amount < 10000 OR amount > 500000 OR amount <> round(amount, 2), false) AS bad_amount,
    coalesce(NOT regexp_full_match(transaction_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             OR try_strptime(transaction_timestamp, '%Y-%m-%d %H:%M:%S') IS NULL
             OR transaction_timestamp NOT BETWEEN '2025-06-01 00:00:00' AND '2025-06-13 23:59:59',
             false) AS bad_timestamp
  FROM {source})"""


def flagged_sql(source: str) -> str:
    """The FLAGGED common table expression over the view or subquery ``source``."""
    return FLAGGED_SQL.replace("{source}", source)

CLEAN_SQL = ("WITH " + flagged_sql("bank_transactions") + """,
clean AS (
  SELECT transaction_id, account_number, transaction_type, amount, transaction_timestamp,
         ingest_batch, landed_at
  FROM flagged
  WHERE NOT (null_value OR bad_id OR bad_account OR bad_type OR bad_amount OR bad_timestamp)
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC,
          transaction_timestamp DESC, amount DESC, account_number DESC, transaction_type DESC,
          ingest_batch DESC) = 1)
""")

CLEAN_TRANSACTIONS_SQL = CLEAN_SQL + "SELECT * FROM clean"

VALIDATE_INGEST_SQL = "WITH " + flagged_sql("bank_transactions") + """,
totals AS (
  SELECT 0::BIGINT AS row_count,
         (count(transaction_id) - count(DISTINCT transaction_id))::BIGINT AS duplicate_id,
         count(*) FILTER (bad_id)::BIGINT AS bad_id,
         count(*) FILTER (bad_account)::BIGINT AS bad_account,
         count(*) FILTER (bad_type)::BIGINT AS bad_type,
         count(*) FILTER (bad_amount)::BIGINT AS bad_amount,
         count(*) FILTER (bad_timestamp)::BIGINT AS bad_timestamp,
         count(*) FILTER (null_value)::BIGINT AS null_value
  FROM flagged)
UNPIVOT totals ON COLUMNS(*) INTO NAME rule VALUE violations
"""

QUARANTINE_TRANSACTIONS_SQL = "WITH " + flagged_sql("bank_transactions") + """
SELECT transaction_id, account_number, transaction_type, amount, transaction_timestamp,
       ingest_batch, landed_at,
       list_filter(['bad_account', 'bad_amount', 'bad_id', 'bad_timestamp', 'bad_type', 'null_value'],
         lambda r, i: [bad_account, bad_amount, bad_id, bad_timestamp, bad_type, null_value][i]) AS reasons
FROM flagged
WHERE null_value OR bad_id OR bad_account OR bad_type OR bad_amount OR bad_timestamp
"""

CONFLICTING_TRANSACTION_IDS_SQL = """
SELECT transaction_id, count(DISTINCT (account_number, transaction_type, amount, transaction_timestamp))::BIGINT AS versions,
       count(*)::BIGINT AS row_count, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM bank_transactions
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING count(DISTINCT (account_number, transaction_type, amount, transaction_timestamp)) >= 2
"""

MISSING_TRANSACTION_IDS_SQL = """
WITH nums AS (
  SELECT DISTINCT substr(transaction_id, 4)::BIGINT AS n FROM bank_transactions
  WHERE regexp_full_match(transaction_id, 'TXN[0-9]{4,}')),
pairs AS (SELECT n, lead(n) OVER (ORDER BY n) AS nxt FROM nums)
SELECT n + 1 AS gap_start, nxt - 1 AS gap_end, nxt - n - 1 AS missing_count
FROM pairs WHERE nxt > n + 1
"""

MERGE_DIVERGED_SITES_SQL = "WITH " + flagged_sql("""(
    SELECT *, 'primary' AS site FROM bank_transactions
    UNION ALL BY NAME SELECT *, 'secondary' AS site FROM replica_transactions)""") + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id, site ORDER BY landed_at DESC, transaction_timestamp DESC,
              amount DESC, account_number DESC, transaction_type DESC, ingest_batch DESC) AS place
  FROM flagged
  WHERE NOT (null_value OR bad_id OR bad_account OR bad_type OR bad_amount OR bad_timestamp)),
firsts AS (SELECT * FROM ranked WHERE place = 1),
sites AS (
  SELECT transaction_id, CASE WHEN count(*) = 2 THEN 'both' ELSE min(site) END AS origin,
         count(DISTINCT (account_number, transaction_type, amount, transaction_timestamp)) > 1 AS conflict
  FROM firsts GROUP BY 1)
SELECT transaction_id, account_number, transaction_type, amount, transaction_timestamp, ingest_batch, landed_at,
       origin, conflict
FROM firsts JOIN sites USING (transaction_id)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC, transaction_timestamp DESC,
          amount DESC, account_number DESC, transaction_type DESC, ingest_batch DESC) = 1
"""

BATCH_QUALITY_REPORT_SQL = "WITH " + flagged_sql("bank_transactions") + """,
marked AS (
  SELECT *, (null_value OR bad_id OR bad_account OR bad_type OR bad_amount OR bad_timestamp) AS invalid
  FROM flagged)
SELECT ingest_batch,
       count(*)::BIGINT AS row_count,
       count(*) FILTER (invalid)::BIGINT AS invalid_rows,
       (count(*) - count(DISTINCT (transaction_id, account_number, transaction_type, amount,
                                    transaction_timestamp, ingest_batch, landed_at)))::BIGINT AS repeated_rows,
       count(*) FILTER (NOT invalid AND ingest_batch::DATE - TRY_CAST(substr(transaction_timestamp, 1, 10) AS DATE) >= 2)::BIGINT AS late_rows,
       count(DISTINCT account_number)::BIGINT AS distinct_accounts
FROM marked GROUP BY ingest_batch
"""

ARRIVAL_DELAY_HISTOGRAM_SQL = "WITH " + flagged_sql("bank_transactions") + """
SELECT ingest_batch, (ingest_batch::DATE - substr(transaction_timestamp, 1, 10)::DATE)::INT AS delay_days,
       count(*)::BIGINT AS row_count
FROM flagged
WHERE transaction_timestamp IS NOT NULL AND NOT bad_timestamp
GROUP BY ALL
"""
