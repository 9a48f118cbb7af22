"""Test array expressions against a pure-Python reference."""

from __future__ import annotations

from itertools import accumulate

from notevigil.functions.arrays import prefix_sums


def test_prefix_sums_carry_across_block_boundaries(spark):
    arrays = [
        [i % 7 for i in range(size)] for size in (0, 1, 15, 16, 17, 32, 4_000, 50_001)
    ]
    df = spark.createDataFrame(
        [(values,) for values in [*arrays, None]], "numbers array<int>"
    )
    actual = [row[0] for row in df.selectExpr(prefix_sums("numbers")).collect()]
    assert actual == [*(list(accumulate(values, initial=0)) for values in arrays), None]
