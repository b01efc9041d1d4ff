"""Unicode text normalisation for raw transaction fields.

Spark has no built-in Unicode compatibility normalisation, so that one step is an Arrow-batched
pandas UDF, used only for values that hold a non-ASCII character; everything else (ASCII
stripping and upper-casing, pattern checks, casts) is built-in.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Characters with the Unicode White_Space property, plus ZERO WIDTH SPACE (U+200B).
STRIP_CHARS = ("\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000"
               "\u200b")

# Python workers receive this module's functions by value, so they need only pandas, not
# this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_value(value: str | None) -> str | None:
    """NFKC, strip surrounding white space (and U+200B), upper-case."""
    if value is None:
        return None
    return unicodedata.normalize("NFKC", value).strip(STRIP_CHARS).upper()


@pandas_udf(StringType())
def _normalize_batch(values: pd.Series) -> pd.Series:
    return values.map(normalize_value, na_action="ignore")


# ASCII members of STRIP_CHARS, as a Java character class.
_ASCII_SPACE = "[\\t\\n\\x0B\\f\\r ]"


def normalize_text(col: Column) -> Column:
    """``normalize_value`` as a column. Compatibility normalisation leaves ASCII text unchanged,
    so ASCII values are stripped and upper-cased by built-in expressions; only values with a
    non-ASCII character are sent to Python (the others reach it as nulls)."""
    ascii_only = col.rlike("^[\\x00-\\x7F]*\\z")
    jvm = F.upper(F.regexp_replace(col, f"^{_ASCII_SPACE}+|{_ASCII_SPACE}+\\z", ""))
    return F.when(ascii_only, jvm).otherwise(_normalize_batch(F.when(~ascii_only, col)))
