"""Replace transaction and account numbers by tokens that only the holder of a secret can make.

A token is the HMAC-SHA256 of a value, so equal values have equal tokens, now and in later runs with the
same secret, and tables still join. Each kind of number has its own tokens. The key is derived from
the secret slowly, to make guessing the secret costly. It stands in the job's query plan: keep plans and
event logs of these jobs as safe as the secret.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT, ROUNDS, BLOCK = b"number tokens", 200_000, 64


def token(value: Column, kind: str, secret: str) -> Column:
    """The token, 64 hex digits, of a number of this kind; null for null."""
    if not secret:
        raise ValueError("masking needs a secret")
    key = hashlib.pbkdf2_hmac("sha256", secret.encode(), SALT + kind.encode(), ROUNDS).ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def mask_transactions(transactions: DataFrame, secret: str) -> DataFrame:
    """Transactions with tokens in place of both numbers, sorted so that their order tells nothing."""
    others = [c for c in transactions.columns if c not in ("transaction_id", "account_number")]
    return transactions.select(
        token(F.col("transaction_id"), "transaction", secret).alias("transaction_token"),
        token(F.col("account_number"), "account", secret).alias("account_token"), *others,
    ).sortWithinPartitions("transaction_token")


def mask_accounts(accounts: DataFrame, secret: str) -> DataFrame:
    """The account master without names, shuffled because it may be stored in order of the numbers."""
    others = [c for c in accounts.columns if c not in ("account_number", "holder_name")]
    masked = accounts.select(token(F.col("account_number"), "account", secret).alias("account_token"), *others)
    return masked.repartition("account_token").sortWithinPartitions("account_token")
