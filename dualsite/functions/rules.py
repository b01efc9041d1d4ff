"""Row rules of the transaction domain and the typed views of valid rows.

A transaction row is valid when it breaks none of the six row rules below. The rules compare
values exactly as stored: case and white space matter, and a null breaks only ``null_value``.
All rules are built-in column expressions, so they run inside whole-stage codegen and push no
Python into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The transaction columns a row rule reads, in publication order.
TRANSACTION_COLUMNS = ("transaction_id", "account_number", "transaction_type", "amount",
                       "transaction_timestamp")

# The four transaction types; DEPOSIT is money in, the other three are money out.
TRANSACTION_TYPES = ("DEPOSIT", "WITHDRAWAL", "TRANSFER", "PAYMENT")
OUTFLOW_TYPES = ("WITHDRAWAL", "TRANSFER", "PAYMENT")

# Amount domain, inclusive, in currency units with whole cents.
AMOUNT_MIN = 10000.0
AMOUNT_MAX = 500000.0

# Transaction time window, inclusive, as written in transaction_timestamp.
WINDOW_START = "2025-06-01 00:00:00"
WINDOW_END = "2025-06-13 23:59:59"

# Identifier and timestamp layouts (ASCII digits only).
ID_PATTERN = "TXN[0-9]{4,}"
ACCOUNT_PATTERN = "ACCT[0-9]{5,}"
TIMESTAMP_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

# Row rules in report order, after the two table-level rules (row_count, duplicate_id).
ROW_RULES = ("bad_id", "bad_account", "bad_type", "bad_amount", "bad_timestamp", "null_value")


def full_match(col: Column, pattern: str) -> Column:
    """True when the whole text matches ``pattern`` (``\\z``: no trailing newline slips through)."""
    return col.rlike("^(?:" + pattern + ")\\z")


def _broken(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def parse_timestamp_text(col: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text naming a real date and time, as ``timestamp_ntz``; else null."""
    return F.when(full_match(col, TIMESTAMP_PATTERN), col.try_cast("timestamp_ntz"))


def amount_ok(amount: Column) -> Column:
    """Amount inside the domain with whole cents; null for a null amount."""
    return (~F.isnan(amount) & (amount >= AMOUNT_MIN) & (amount <= AMOUNT_MAX)
            & (amount == F.round(amount, 2)))


def timestamp_ok(ts: Column) -> Column:
    return (full_match(ts, TIMESTAMP_PATTERN) & parse_timestamp_text(ts).isNotNull()
            & ts.between(WINDOW_START, WINDOW_END))


def rule_flags() -> dict[str, Column]:
    """One boolean column per row rule; true when the row breaks the rule."""
    tid, acct, typ, amt, ts = (F.col(c) for c in TRANSACTION_COLUMNS)
    return {
        "bad_id": _broken(~full_match(tid, ID_PATTERN)),
        "bad_account": _broken(~full_match(acct, ACCOUNT_PATTERN)),
        "bad_type": _broken(~typ.isin(*TRANSACTION_TYPES)),
        "bad_amount": _broken(~amount_ok(amt)),
        "bad_timestamp": _broken(~timestamp_ok(ts)),
        "null_value": F.greatest(*[F.col(c).isNull() for c in TRANSACTION_COLUMNS]),
    }


def is_valid() -> Column:
    """True when the row breaks no row rule."""
    flags = rule_flags()
    return ~F.greatest(*flags.values())


def broken_rules() -> Column:
    """Sorted names of the rules a row breaks (``ROW_RULES`` sorted by name), as an array."""
    flags = rule_flags()
    return F.filter(F.array(*[F.when(flags[r], F.lit(r)) for r in sorted(ROW_RULES)]),
                    lambda x: x.isNotNull())


def txn_ts(ts: str = "transaction_timestamp") -> Column:
    """Transaction time of a valid row as ``timestamp_ntz``."""
    return F.col(ts).try_cast("timestamp_ntz")


def txn_date(ts: str = "transaction_timestamp") -> Column:
    """Calendar date written in the first ten characters of the transaction time."""
    return F.substring(F.col(ts), 1, 10).try_cast("date")


def epoch_seconds(ts: str = "transaction_timestamp") -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of the written time, free of any session zone."""
    c = F.col(ts)
    days = F.datediff(F.substring(c, 1, 10).try_cast("date"), F.lit("1970-01-01").cast("date"))
    return (days.cast("long") * 86400 + F.substring(c, 12, 2).cast("long") * 3600
            + F.substring(c, 15, 2).cast("long") * 60 + F.substring(c, 18, 2).cast("long"))


def cents(amount: str | Column = "amount") -> Column:
    """A whole-cent amount as a ``bigint`` number of cents."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.round(a * 100).cast("long")


def cents_to_decimal(total_cents: Column, precision: int = 22) -> Column:
    """An exact sum of cents as ``decimal(precision, 2)``."""
    return (total_cents.cast("decimal(38,0)") / F.lit(100)).cast(f"decimal({precision},2)")


def signed_cents() -> Column:
    """Cents with DEPOSIT positive and the outflow types negative."""
    c = cents()
    return F.when(F.col("transaction_type") == "DEPOSIT", c).otherwise(-c)


def trim_space(col: Column) -> Column:
    """Text without surrounding Unicode white space (``\\h`` and ``\\v`` in Java patterns)."""
    return F.regexp_replace(col, "^[\\h\\v]+|[\\h\\v]+$", "")


def normalized_status(col: str = "status") -> Column:
    """Account status compared after trimming white space and upper-casing."""
    return F.upper(trim_space(F.col(col)))
