"""Exact order statistics against sorting in Python."""

import random

from keymend.operators.selection import kth_smallest


def test_kth_smallest_matches_sorting(spark):
    rng = random.Random(5)
    # Made-up ids: wide range, negatives, repeats and nulls.
    values = [rng.randint(-(2**62), 2**62) for _ in range(300)] + [7] * 40 + [None] * 5
    df = spark.createDataFrame([(v,) for v in values], "id bigint")
    ordered = sorted(v for v in values if v is not None)
    for k in (0, 1, 150, 299, len(ordered) - 1, (9 * len(ordered)) // 10):
        assert kth_smallest(df, "id", k, buckets=64) == ordered[k]
    assert kth_smallest(df, "id", len(ordered)) is None


def test_kth_smallest_single_value(spark):
    df = spark.createDataFrame([(3,), (3,), (3,)], "id bigint")
    assert kth_smallest(df, "id", 2) == 3
