"""The packed order key sorts exactly as its integral columns do, extremes included."""

import itertools

from kinemetrics.operators.ordered import packed_order

LONGS = [-(2**63), -(2**63) + 1, -1, 0, 1, 2**31, 2**63 - 2, 2**63 - 1]
INTS = [-(2**31), -1, 0, 1, 2**31 - 1]


def test_packed_key_orders_like_the_columns(spark):
    rows = list(itertools.product(LONGS, INTS))
    df = spark.createDataFrame(rows, "seq bigint, side int")
    keyed = df.select("seq", "side", packed_order(df, ["seq", "side"]).alias("k")).collect()
    by_key = [(r["seq"], r["side"]) for r in sorted(keyed, key=lambda r: r["k"])]
    assert by_key == sorted(rows)
    assert len({r["k"] for r in keyed}) == len(rows)


def test_too_wide_or_non_integral_orders_are_not_packed(spark):
    df = spark.createDataFrame([(1, 2, 1.0)], "a bigint, b bigint, c double")
    assert packed_order(df, ["a", "b"]) is None
    assert packed_order(df, ["a", "c"]) is None
