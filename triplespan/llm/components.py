"""Connected components of a large link table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplespan.llm.common import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node that occurs in ``links`` (a, b); the component is its
    smallest node.

    Each pass gives a node the smallest label among its neighbours and then the label of
    that label (pointer jumping), so chains of links shorten by half in a pass.  Labels are
    written after each pass; only the number of changes reaches the driver.  Empty links
    give an empty result; repeated links and links of a node to itself do no harm.

    Links and labels compress so well that Spark takes large ones for small and would build
    hash tables of them on the driver in every pass, so they are merged instead.
    """
    both = staged(
        links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
        "links",
    )
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("label")), "labels")
    while True:
        nearest = (
            both.join(labels.hint("merge"), both.b == labels.node)
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("label").alias("near"))
        )
        hooked = labels.join(nearest.hint("merge"), "node").select("node", "label", F.least("label", "near").alias("next"))
        parents = labels.select(F.col("node").alias("next"), F.col("label").alias("above"))
        step = staged(
            hooked.join(parents.hint("merge"), "next").select("node", F.least("next", "above").alias("new"), "label"), "labels"
        )
        changed = step.filter(F.col("new") != F.col("label")).limit(1).count()
        labels = step.select("node", F.col("new").alias("label"))
        if not changed:
            return labels.withColumnRenamed("label", "component")
