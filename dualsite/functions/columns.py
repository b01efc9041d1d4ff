"""Seeded, partition-independent column builders for synthetic transactions.

``draw(seed, tag, index)`` is the first 15 hex digits of ``md5('<seed>:<tag>:<index>')`` read as a
non-negative ``bigint``. It depends only on the row index, so the same seed gives the same rows
for any partition count, retry or session time zone, which ``rand(seed)`` does not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(seed: int, tag: str, index: Column) -> Column:
    key = F.concat(F.lit(f"{seed}:{tag}:"), index.cast("string"))
    return F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("bigint")


def sequence_id(index: Column, prefix: str = "TXN", width: int = 4) -> Column:
    """Prefix plus the 1-based row number, zero-padded to at least ``width`` digits.

    ``format_string`` widens past ``width`` digits where ``lpad`` would truncate and repeat ids.
    """
    return F.format_string(f"{prefix}%0{width}d", index + 1)


def pool_key(d: Column, size: int, prefix: str = "ACCT", width: int = 5) -> Column:
    """Uniform pick among ``size`` keys ``<prefix>00001`` .. ``<prefix><size>``."""
    return F.format_string(f"{prefix}%0{width}d", d % size + 1)


def pick(d: Column, values: Sequence[str]) -> Column:
    """Uniform pick from ``values``."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (d % len(values) + 1).cast("int"))


def uniform_amount(d: Column, low: float = 10000.0, high: float = 500000.0, scale: int = 2) -> Column:
    """Uniform amount in ``[low, high]`` with ``scale`` decimals, drawn as a whole number of units.

    Drawing whole cents avoids engine-specific rounding of a random double.
    """
    unit = 10 ** scale
    lo, hi = round(low * unit), round(high * unit)
    return (F.lit(lo) + d % (hi - lo + 1)).cast("double") / unit


def random_timestamp(day_draw: Column, second_draw: Column, start: str = "2025-06-01",
                     days: int = 13) -> Column:
    """``start`` plus 0 .. ``days``-1 days plus 0 .. 86,399 seconds, as ``timestamp_ntz``."""
    base = F.lit(start).cast("timestamp_ntz")
    return base + F.make_dt_interval((day_draw % days).cast("int"), F.lit(0), F.lit(0),
                                     (second_draw % 86400).cast("decimal(18,6)"))


def format_timestamp(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text of a timestamp, at second precision.

    Casting to text is used instead of ``date_format``, which shifts ``timestamp_ntz`` values
    through the session time zone.
    """
    return F.substring(ts.cast("timestamp_ntz").cast("string"), 1, 19)
