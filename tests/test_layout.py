"""Spreading inputs that arrive in too few splits."""

from __future__ import annotations

import collections

from triplespan.sources.layout import spread


def test_few_splits_are_spread_and_rows_kept(spark):
    df = spark.range(0, 1000, 1, 1).selectExpr("id", "cast(id % 7 as string) as k")
    out = spread(df)
    assert out.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert collections.Counter(map(tuple, out.collect())) == collections.Counter(map(tuple, df.collect()))


def test_enough_splits_are_left_alone(spark):
    n = spark.sparkContext.defaultParallelism * 2
    df = spark.range(0, 1000, 1, n)
    assert spread(df) is df
    assert spread(df, min_partitions=n + 1).rdd.getNumPartitions() == n + 1


def test_one_row_group_is_spread(spark, scratch):
    spark.range(0, 20000, 1, 1).selectExpr("id", "sha2(cast(id as string), 256) as k").write.parquet(f"{scratch}/t")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        df = spark.read.parquet(f"{scratch}/t")
        assert df.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        rows = [len(part) for part in spread(df, row_groups=True).rdd.glom().collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sum(rows) == 20000 and max(rows) < 10000
