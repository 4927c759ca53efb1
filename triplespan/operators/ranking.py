"""Importance of the nodes of a graph by the links that lead to them (PageRank)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplespan.session import run_folder
from triplespan.vocab import DEFAULT, Vocab


def links(store: DataFrame, vocab: Vocab = DEFAULT) -> DataFrame:
    """Distinct (source, target) of all statements between resources, types left out."""
    rows = store.filter((F.col("obj_kind") != "literal") & (F.col("pred") != vocab.type))
    return rows.select(F.col("subj").alias("source"), F.col("obj").alias("target")).distinct()


def rank_nodes(edges: DataFrame, damping: float = 0.85, error: float = 1e-3) -> DataFrame:
    """(node, rank) of every end of the distinct ``edges`` (source, target); the ranks add up to 1.

    The rank of a node is the share of walks that are at it when each step follows a random
    link with probability ``damping``, and else, or where no link leaves, starts anywhere.
    Such walks restart alike from all nodes, so the ranks are in proportion to how often each
    node is met by walks that start once at every node and end at their first restart.  One
    round adds the visits after one more link.  When no node has more than d visits in a round,
    all rounds from there on add no more than d times all visits of a node: d walks started at
    every node would do as much.  So the rounds end when d is a third of ``error``.

    Every round is written and read back, so lineage and plans do not grow with the rounds.  The
    rounds know nodes by number, as every link passes a shuffle in each of them.
    """
    spark = edges.sparkSession
    folder = run_folder(spark, "rank_nodes")

    def stage(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    edges = stage(edges.select("source", "target"), "edges")
    ends = edges.select(F.col("source").alias("node")).union(edges.select("target")).distinct()
    nodes = stage(ends.withColumn("id", F.monotonically_increasing_id()), "nodes")
    for end in ("source", "target"):
        edges = edges.join(nodes.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("id", end)
    edges = stage(edges, "links")
    leaving = edges.groupBy("source").agg((F.lit(damping) / F.count(F.lit(1))).alias("share"))
    weighted = stage(edges.join(leaving, "source"), "weighted")
    # All visits so far, and those of the last round.
    visits = stage(nodes.select("id", F.lit(1.0).alias("total"), F.lit(1.0).alias("last")), "round-0")
    most, number = 1.0, 0
    while most > error / 3:
        number += 1
        moving = visits.filter("last > 0").select(F.col("id").alias("source"), "last")
        arriving = (
            weighted.join(moving, "source")
            .groupBy(F.col("target").alias("id"))
            .agg(F.sum(F.col("last") * F.col("share")).alias("arrived"))
        )
        arrived = F.coalesce("arrived", F.lit(0.0))
        added = visits.join(arriving, "id", "left").select("id", (F.col("total") + arrived).alias("total"), arrived.alias("last"))
        visits = stage(added, f"round-{number}")
        most = visits.agg(F.max("last")).first()[0] or 0.0
    total = visits.agg(F.sum("total")).first()[0] or 1.0
    return visits.join(nodes, "id").select("node", (F.col("total") / F.lit(total)).alias("rank"))
