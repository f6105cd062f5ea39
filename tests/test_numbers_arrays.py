import math

from pyspark.sql import functions as F

from polytab.functions import arrays, numbers


def test_round_decimal(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (0.285 * 100,), (float("nan"),), (1e21,), (None,)], "x double")
    got = [r[0] for r in df.select(numbers.round_decimal(F.col("x"), 0)).collect()]
    assert got[:3] == [3.0, -3.0, 29.0] and math.isnan(got[3]) and got[4] == 1e21 and got[5] is None


def test_percent_and_int(spark):
    df = spark.createDataFrame([(1, 3), (0, 0), (-1, 0), (None, 5), (1, 8), (1, 0)], "a bigint, b bigint")
    p = [r[0] for r in df.select(numbers.percent(F.col("a"), F.col("b"), 2)).collect()]
    assert p == [33.33, 0.0, float("inf"), 0.0, 12.5, float("inf")]
    pi = [r[0] for r in df.select(numbers.percent_int(F.col("a"), F.col("b"))).collect()]
    assert pi == [33, 0, None, 0, 13, None]


def test_array_helpers(spark):
    df = spark.createDataFrame([(["1", "2", "3"],), (["1"],), ([],), (None,), (["3", None, "1", "3"],),
                                (["a", "b", "a"],)], "a array<string>")
    tails = [r[0] for r in df.select(arrays.array_tail(F.col("a"))).collect()]
    assert tails == [["2", "3"], [], [], None, [None, "1", "3"], ["b", "a"]]
    uniq = [r[0] for r in df.select(arrays.array_distinct_sorted(F.col("a"))).collect()]
    assert uniq[4] == ["1", "3", None] and uniq[2] is None and uniq[3] is None
    nonnull = [r[0] for r in df.select(arrays.array_distinct_sorted(F.col("a"), ignore_nulls=True)).collect()]
    assert nonnull[4] == ["1", "3"]
    idx = [r[0] for r in df.select(arrays.array_index_map(F.col("a"))).collect()]
    assert idx[5] == {"a": 3, "b": 2} and idx[4] == {"3": 4, "1": 3} and idx[2] is None
