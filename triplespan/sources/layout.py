"""Input layout: enough tasks for CPU-bound per-row work.

A table stored in a few large files (or one Parquet row group) is read as a few splits, and
every narrow stage after it runs in that many tasks.  Parsing dump lines and tokenizing
contexts are regex work per row, and FP-growth runs on as many partitions as its input has,
so such an input is dealt out row by row over the session's default parallelism first.  An
input that already arrives in at least that many splits is returned as it is, without a
shuffle; at scale this is the usual case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame, min_partitions: int | None = None, row_groups: bool = False) -> DataFrame:
    """``df`` over at least ``min_partitions`` partitions (default: the default parallelism).

    Spark cuts Parquet files by size, but a row group is read by one task whole, and the other
    splits are empty.  ``row_groups`` counts only splits that have rows, which reads no column.

    Rows are dealt by their place in the input, which a retried task finds again.  A plain
    ``repartition`` would sort each input partition for that, in the memory of one task.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    splits = df.select(F.spark_partition_id()).distinct().count() if row_groups else df.rdd.getNumPartitions()
    if splits >= target:
        return df
    return df.withColumn("_place", F.monotonically_increasing_id()).repartition(target, "_place").drop("_place")
