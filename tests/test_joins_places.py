import unicodedata

from pyspark.sql import functions as F

from polytab.operators.ordering import rank_within
from polytab.plans import joins, places


def test_three_way_join_matches_sql(spark, data_dir, duck):
    for scale in ("sf0.001", "odd"):
        got = sorted(map(tuple, joins.join_three_way(spark, f"{data_dir}/{scale}").collect()), key=str)
        want = sorted(duck(scale).sql(joins.JOIN_THREE_WAY_SQL).fetchall(), key=str)
        assert got == want and got


def test_three_way_join_is_sorted(spark, data_dir):
    langs = [r.lang for r in joins.join_three_way(spark, f"{data_dir}/sf0.001").collect()]
    assert langs == sorted(langs)


def test_join_datasets_matches_sql(spark, data_dir, duck):
    got = sorted(map(tuple, joins.join_datasets(spark, f"{data_dir}/odd").collect()), key=str)
    assert got == sorted(duck("odd").sql(joins.JOIN_DATASETS_SQL).fetchall(), key=str)


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_fuzzy_match_equals_brute_force(spark, data_dir, duck):
    con = duck("odd")
    addr = con.sql("SELECT address_id, city_text, state FROM addresses").fetchall()
    loc = con.sql("SELECT locality_id, name, state FROM localities").fetchall()
    norm = lambda s: unicodedata.normalize("NFC", s).strip().lower()
    want = set()
    for aid, city, st in addr:
        if city is None or st is None:
            continue
        for lid, name, ls in loc:
            if st.strip().upper() == ls:
                d = _lev(norm(city), norm(name))
                if d <= 2:
                    want.add((aid, lid, d))
    got = set(map(tuple, places.fuzzy_match(spark, f"{data_dir}/odd").collect()))
    assert got == want


def test_range_lookup_equals_brute_force(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = set(map(tuple, places.range_lookup(spark, folder).collect()))
    from polytab.plans import columns
    iv = [tuple(r) for r in columns.ranges_explode(spark, folder).select("locality_id", "lo", "hi").collect()]
    addr = spark.read.parquet(f"{folder}/addresses.parquet").select("address_id", "postal_code").collect()
    want = set()
    for a in addr:
        code = (a.postal_code or "").strip().replace("-", "")
        v = int(code) if code.isdigit() and 1 <= len(code) <= 8 else None
        hits = {lid for lid, lo, hi in iv if v is not None and lo <= v < hi}
        want |= {(a.address_id, v, h) for h in hits} or {(a.address_id, v, None)}
    assert got == want


def test_address_match_methods(spark, data_dir):
    out = places.address_locality_match(spark, f"{data_dir}/odd")
    n_addr = spark.read.parquet(f"{data_dir}/odd/addresses.parquet").count()
    assert out.count() == n_addr == out.select("address_id").distinct().count()
    assert out.where((F.col("method") == "none") != F.col("locality_id").isNull()).count() == 0


def test_rank_within_matches_row_number(spark):
    from pyspark.sql import Window
    df = spark.range(5000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7 % 5000).alias("k"))
    ranked = rank_within(df, ["g"], ["k"], num_partitions=7)
    ref = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy("k")))
    assert ranked.exceptAll(ref.select(*ranked.columns)).count() == 0
