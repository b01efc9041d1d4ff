"""Column profile of every type, and gaps between far-apart transaction numbers, on made-up rows."""

import pytest

from dualsite.operators import cleaning


def test_profile_has_every_column(spark):
    df = spark.sql("""SELECT * FROM VALUES
        (X'01', array(1, 2), named_struct('a', 1), map('k', 1), 1.0D),
        (X'FF', array(1, 3), named_struct('a', 1), map('k', 2), -0.0D),
        (NULL, array(1, 3), NULL, map('k', 2), 0.0D) AS t(b, `l.x`, s, m, d)""")
    got = {r.column_name: (r.null_count, r.distinct_count, r.min_value, r.max_value)
           for r in cleaning.column_profile(df).collect()}
    assert got.pop("d")[:2] == (0, 2)
    assert got == {"b": (1, 2, "01", "FF"), "l.x": (0, 2, "[1,2]", "[1,3]"), "s": (1, 1, '{"a":1}', '{"a":1}'),
                   "m": (0, 2, None, None)}


def test_gaps_at_every_distance(spark):
    numbers = [5, 6, 8, 2 ** 20 - 1, 2 ** 20, 2 ** 41, 2 ** 61, 2 ** 62 + 3, 2 ** 63 - 1]
    df = spark.createDataFrame([(f"TXN{n:04d}",) for n in numbers + [8]], "transaction_id string")
    got = sorted(tuple(r) for r in cleaning.missing_id_ranges(df).collect())
    assert got == [(a + 1, b - 1, b - a - 1) for a, b in zip(numbers, numbers[1:]) if b > a + 1]


def test_number_beyond_bigint_is_an_error(spark):
    df = spark.createDataFrame([(f"TXN{2 ** 63}",), ("TXN0001",)], "transaction_id string")
    with pytest.raises(Exception, match="beyond bigint"):
        cleaning.missing_id_ranges(df).collect()
