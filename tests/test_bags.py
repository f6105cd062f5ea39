from pyspark.sql import functions as F

from polytab.functions import bags as fb
from polytab.operators import bags as ob

A = '{"a": 2, "b": 1}'
B = '{"a": 1, "c": 4}'


def pair(spark, a, b):
    return spark.createDataFrame([(a, b)], "a string, b string").select(
        fb.parse_bag(F.col("a")).alias("a"), fb.parse_bag(F.col("b")).alias("b"))


def test_pairwise_vectors(spark):
    r = pair(spark, A, B).select(fb.intersect("a", "b").alias("i"), fb.union_max("a", "b").alias("u"),
                                 fb.union_sum("a", "b").alias("s"), fb.is_sub("a", "b").alias("sub"),
                                 fb.cardinality("a").alias("card"), fb.scale("a", 3).alias("x3")).first()
    assert r.i == {"a": 1} and r.u == {"a": 2, "b": 1, "c": 4} and r.s == {"a": 3, "b": 1, "c": 4}
    assert r.sub is False and r.card == 3 and r.x3 == {"a": 6, "b": 3}
    r2 = pair(spark, "{}", '{"z": 1}').select(fb.intersect("a", "b").alias("i"), fb.is_sub("a", "b").alias("sub"),
                                               fb.cardinality("a").alias("card")).first()
    assert r2.i is None and r2.sub is True and r2.card is None


def test_parse_bag_odd_inputs(spark):
    # made-up bags: truncated JSON, a JSON null entry, a non-object, zero and negative counts
    df = spark.createDataFrame([('{"a": 1',), ('{"a": null, "b": 0, "c": -2}',), ("[1]",), (None,)], "t string")
    got = [r[0] for r in df.select(fb.parse_bag(F.col("t"))).collect()]
    assert got == [None, {"b": 0, "c": -2}, None, None]


def test_group_forms_on_small_rows(spark):
    rows = [(1, "o", 1, A), (2, "o", 2, B), (3, "p", 1, A), (4, "p", 2, "{}"), (5, "q", 1, None)]
    bags = spark.createDataFrame(rows, "bag_id bigint, owner string, seq bigint, bag string") \
        .withColumn("bag", fb.parse_bag(F.col("bag")))
    inter = {(r.owner, r.term): r.m for r in ob.intersect_all(bags).collect()}
    assert inter == {("o", "a"): 1}
    summed = {(r.owner, r.term): r.m for r in ob.sum_all(bags).collect()}
    assert summed[("o", "a")] == 3 and summed[("o", "c")] == 4
    merged = {r.owner: r.merged for r in ob.merge_last_wins(bags).collect()}
    assert merged == {"o": {"a": 1, "b": 1, "c": 4}, "p": {"a": 2, "b": 1}, "q": {}}
    sub = {r.owner: (r.latest_bag_id, r.is_sub) for r in ob.latest_is_sub_of_rest(bags).collect()}
    assert sub == {"o": (2, False), "p": (4, True)}
