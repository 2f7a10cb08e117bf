from pyspark.sql import functions as F

from starweave.operators.numbering import (expand_counts, index_rows, number_by_hash,
                                           number_by_value)


def test_hash_numbering_is_gapless_and_split_independent(spark):
    df = spark.range(5000).select((F.col("id") * 7 % 5003).alias("k"), F.lit("x").alias("s"))
    a = number_by_hash(df, ["k", "s"], "key", base=100, bits=6)
    b = number_by_hash(df.repartition(13), ["k", "s"], "key", base=100, bits=10)
    ra = sorted((r.k, r.key) for r in a.collect())
    rb = sorted((r.k, r.key) for r in b.collect())
    assert ra == rb
    assert sorted(k for _, k in ra) == list(range(101, 5101))


def test_value_numbering_keeps_order(spark):
    keys = [5, 1, 1000000, 3, -4, 2 ** 40]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    out = {r.k: r.n for r in number_by_value(df, ["k"], "n", base=10, max_buckets=3).collect()}
    assert [out[k] for k in sorted(keys)] == list(range(11, 17))
    sparse = spark.createDataFrame([(k,) for k in [-(2 ** 62), 2 ** 62, 0, 5]], "k long")
    out = {r.k: r.n for r in number_by_value(sparse, ["k"], "n").collect()}
    assert [out[k] for k in sorted(out)] == [1, 2, 3, 4]


def test_expand_counts_splits_hot_rows(spark):
    df = spark.createDataFrame([("hot", 70), ("cold", 1), ("warm", 3)], "v string, n long")
    out = expand_counts(df, "n", "copy", chunk=8).collect()
    got = sorted((r.v, r.copy) for r in out)
    want = sorted([("hot", i) for i in range(70)] + [("cold", 0)] + [("warm", i) for i in range(3)])
    assert got == want


def test_index_rows_counts_repeats(spark):
    df = spark.createDataFrame([(v,) for v in [3, 3, 3, 9, None, 1]], "v long")
    out = index_rows(df, ["v"], "idx").collect()
    assert sorted(r.idx for r in out) == list(range(6))
    assert sorted((r.v is None, r.v) for r in out) == sorted((v is None, v) for v in [3, 3, 3, 9, None, 1])


def test_union_positional_and_seed_table(spark):
    from starweave.operators.shape import seed_table, union_positional
    a = spark.createDataFrame([(1, "x")], "k long, v string")
    b = spark.createDataFrame([("y", 2)], "v string, k int")
    out = union_positional([a, b], "k bigint, v string, extra string").collect()
    assert sorted((r.k, r.v, r.extra) for r in out) == [(1, "x", None), (2, "y", None)]
    seeds = seed_table(spark, [("EUR", "Euro"), ("JPY", "Yen")], "code string, name string")
    assert [(r.code, r.ordinal) for r in seeds.orderBy("ordinal").collect()] == [("EUR", 1), ("JPY", 2)]


def test_stamp_run_date(spark):
    import datetime as dt

    from starweave.functions.dates import render_date, stamp_run_date
    row = spark.range(1).select(stamp_run_date("2024-01-25", 10).alias("d"),
                                render_date(stamp_run_date("2024-01-25", -3)).alias("t")).first()
    assert row.d == dt.date(2024, 2, 4) and row.t == "2024-01-22"


def test_tune_for_input(spark, sf001):
    from starweave.session import input_bytes, tune_for_input
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        size = input_bytes(spark, [f"{sf001}/fact_reseller_sales.parquet"])
        assert size > 0
        assert tune_for_input(spark, 100 * 2 ** 40) == 100 * 2 ** 40 // (256 * 2 ** 20)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(128 * 2 ** 20))


def test_only_repeated_rows_are_grouped(spark):
    from starweave.operators.numbering import count_copies, split_repeated
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "a"), (None, "a"), (1, None), (2, "b")]
    df = spark.createDataFrame(rows, "k long, s string")
    once, others = split_repeated(df)
    assert sorted(map(str, once.collect())) == sorted(map(str, df.where("k = 2 OR s IS NULL").collect()))
    assert others.count() == 5
    counted = {(r.k, r.s): r.copies for r in count_copies(df).collect()}
    assert counted == {(1, "a"): 2, (None, "a"): 3, (1, None): 1, (2, "b"): 1}
    once, others = split_repeated(df, most=1)
    assert once is None and others.count() == 7


def test_numbering_shuffles_only_columns_that_are_kept(spark, tmp_path):
    import re
    spark.range(10).select("id", F.lit("x").alias("dropped"), F.lit("y").alias("kept")).write.parquet(f"{tmp_path}/t")
    numbered = number_by_hash(spark.read.parquet(f"{tmp_path}/t"), ["id", "dropped"], "key").select("key", "kept")
    plan = numbered._jdf.queryExecution().optimizedPlan().toString()
    window = re.search(r"Window .*\n\W*(Project \[[^\n]*)", plan).group(1)
    assert "kept" in window and "dropped" not in window


def test_shuffle_partitions_follow_the_rows_in_memory(spark, sf001):
    from starweave.session import ensure_partitions, input_bytes, row_bytes
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        table = [f"{sf001}/fact_reseller_sales.parquet"]
        assert row_bytes(spark, table) > 10 * input_bytes(spark, table)
        assert ensure_partitions(spark, 1000 * 2 ** 28) == 1000
        assert ensure_partitions(spark, 1) == 1000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
