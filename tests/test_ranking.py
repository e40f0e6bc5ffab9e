from pyspark.sql import functions as F

from rowsmith.operators.ranking import number_rows, top_n, top_n_per_group


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_n_ties_cut_at_n(spark):
    df = spark.createDataFrame([("k", 31), ("l", 7), ("m", 31), ("n", 12), ("o", 2)], "item string, value int")
    got = top_n(df, 3, [F.col("value").desc(), F.col("item")]).collect()
    assert [(r.rank, r.item, r.value) for r in got] == [(1, "k", 31), (2, "m", 31), (3, "n", 12)]
    assert "TakeOrderedAndProject" in _plan(top_n(df, 3, [F.col("value").desc(), F.col("item")]))


def test_top_n_per_group_keeps_equal_prices(spark):
    # made-up shops: 1 has a tie across the cut, 5 a refund, 6 fewer rows than n
    rows = [(1, "x", 80.0), (1, "y", 60.0), (1, "z", 60.0), (1, "w", 50.0),
            (5, "lamp", 14.5), (5, "rug", -3.0), (5, "vase", 22.25), (6, "kettle", 35.9)]
    df = spark.createDataFrame(rows, "id long, item string, price double")
    ranked = top_n_per_group(df, ["id"], 2, [F.col("price").desc(), F.col("item")])
    got = sorted((r.id, r.rank, r.price, r.item) for r in ranked.collect())
    assert got == [(1, 1, 80.0, "x"), (1, 2, 60.0, "y"), (5, 1, 22.25, "vase"), (5, 2, 14.5, "lamp"),
                   (6, 1, 35.9, "kettle")]
    assert "WindowGroupLimit" in _plan(ranked)


def test_number_rows_is_a_permutation_of_the_order(spark):
    rows = [(i % 7, f"i{(i * 13) % 50}", float(i % 11) if i % 9 else None) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, item string, price double").repartition(6)
    order = [F.col("id"), F.col("price").desc_nulls_last(), F.col("item")]
    got = number_rows(df, order).orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(1, 501))
    keys = [(r.id, -(r.price if r.price is not None else float("-inf")), r.item) for r in got]
    assert keys == sorted(keys)


def test_hot_group_of_identical_rows_is_split(spark):
    rows = [(1, "same", 5.0)] * 3000 + [(i, f"x{i}", float(i)) for i in range(2, 500)]
    df = spark.createDataFrame(rows, "id long, item string, price double").repartition(8)
    order = [F.col("id"), F.col("price").desc_nulls_last(), F.col("item")]
    from rowsmith.operators.ranking import sort_within_groups

    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")  # keep the range partitions visible on tiny input
    try:
        sizes = sort_within_groups(df, order).rdd.glom().map(len).collect()
    finally:
        spark.conf.set(key, before)
    assert max(sizes) < 3000
    numbered = number_rows(df, order).orderBy("pos").collect()
    assert [r.pos for r in numbered] == list(range(1, 3499))
    assert all(r.id == 1 for r in numbered[:3000])
