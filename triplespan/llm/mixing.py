"""A training mixture with target weights for domains, their languages and their sources.

A budget of tokens is handed down the tree of domains, languages and sources in proportion to
the weights.  No node gets more than its documents can give in the allowed epochs; what it
cannot take goes to its siblings first, and only what they cannot take either counts as a
shortage of the parent.  Each source then uses whole epochs of its documents, and of one more
epoch, in its own seeded order, the beginning that fills the budget.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplespan.llm.common import staged

LEVELS = ("domain", "lang", "source")
# Documents of a source are summed in parts of about this many, which then follow each other.
_PART = 1000


def _share_out(nodes: DataFrame, parent: tuple[str, ...]) -> DataFrame:
    """Add ``quota``: the parent's ``budget`` in proportion to ``weight``, at most ``most`` for each node.

    Sorted by most / weight, the nodes that are filled come first; the others divide the rest."""
    siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    before = siblings.orderBy(F.col("most") / F.col("weight"), *LEVELS[: len(parent) + 1]).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def earlier(c: str) -> Column:
        return F.coalesce(F.sum(c).over(before), F.lit(0.0))

    level = (F.col("budget") - earlier("most")) / (F.sum("weight").over(siblings) - earlier("weight"))
    marked = nodes.withColumn("full", F.col("most") / F.col("weight") <= level)
    taken = F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(siblings)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(siblings)
    return marked.withColumn(
        "quota",
        F.when(F.col("full"), F.col("most")).otherwise((F.col("budget") - taken) * F.col("weight") / open_weight),
    ).drop("full")


def quotas(leaves: DataFrame, budget: float, weights: Mapping[str, Mapping[str, float]], epochs: int) -> DataFrame:
    """(domain, lang, source, tokens, rows, quota) of every source of ``leaves``.

    ``weights`` has positive weights by level and name; names that are not listed weigh 1.
    """

    def weight(level: str) -> Column:
        out = F.lit(1.0)
        for name, w in weights.get(level, {}).items():
            out = F.when(F.col(level) == name, F.lit(float(w))).otherwise(out)
        return out

    above = None
    for depth, level in enumerate(LEVELS, 1):
        keys, parent = LEVELS[:depth], LEVELS[: depth - 1]
        nodes = leaves.groupBy(*keys).agg(
            (F.sum("tokens") * F.lit(float(epochs))).alias("most"), F.sum("tokens").alias("tokens"), F.sum("rows").alias("rows")
        )
        nodes = nodes.withColumn("weight", weight(level))
        if above is None:
            nodes = nodes.withColumn("budget", F.lit(float(budget)))
        else:
            nodes = nodes.join(above.select(*parent, F.col("quota").alias("budget")), list(parent))
        above = _share_out(nodes, parent)
    return above.select(*LEVELS, "tokens", "rows", "quota")


def mix(
    docs: DataFrame,
    domain: Column,
    weights: Mapping[str, Mapping[str, float]],
    share: float = 0.5,
    epochs: int = 4,
    seed: int = 17,
) -> DataFrame:
    """One row per document: doc_id, domain, lang, source, tokens, epochs (how often it is used, 0 for not).

    The budget is ``share`` of the words of all documents.  ``domain`` names a document's
    domain from the columns of ``docs``.  Tokens are words between blanks.  Null names count
    as ``unknown``; documents without words are never used.  Repeated rows are documents of
    their own and are used alike.
    """
    return _used(docs, domain, weights, share, epochs, seed).drop("version")


def _used(
    docs: DataFrame, domain: Column, weights: Mapping[str, Mapping[str, float]], share: float, epochs: int, seed: int = 17
) -> DataFrame:
    """``mix`` with the column ``version``, the hash of the text."""
    words = F.size(F.array_remove(F.split("text", r"\s+"), ""))
    sized = staged(
        docs.select(
            "doc_id",
            *[F.coalesce(c.cast("string"), F.lit("unknown")).alias(n) for n, c in zip(LEVELS, (domain, F.col("lang"), F.col("source")))],
            F.greatest(F.coalesce(words, F.lit(0)), F.lit(0)).cast("long").alias("tokens"),
            F.xxhash64("text").alias("version"),
        ),
        "tokens",
    )
    leaves = staged(
        sized.filter("tokens > 0").groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")),
        "sources",
    )
    total = leaves.agg(F.sum("tokens").alias("n")).first()["n"] or 0
    planned = quotas(leaves, total * share, weights, epochs).select(
        *LEVELS,
        F.floor(F.col("quota") / F.col("tokens")).cast("int").alias("whole"),
        (F.col("quota") % F.col("tokens")).alias("rest"),
        F.ceil(F.col("rows") / _PART).alias("parts"),
    )
    # Place of a document in the order of the epoch that is used in part.
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "version", F.lit(seed), "whole"), 11) * F.lit(2.0**-53)
    placed = sized.join(planned, list(LEVELS), "left").withColumn("place", place)
    # Dealt out anew by the parts, as a source can hold a large share of all documents.
    placed = placed.withColumn("part", F.floor(F.col("place") * F.col("parts"))).repartition(*LEVELS, "part")
    part_sums = placed.groupBy(*LEVELS, "part").agg(F.sum("tokens").alias("n"))
    earlier = Window.partitionBy(*LEVELS).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = part_sums.select(*LEVELS, "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    upto = F.sum("tokens").over(Window.partitionBy(*LEVELS, "part").orderBy("place", "doc_id"))
    # The document in which the budget ends is used when at least half of it fits.
    used = F.col("whole") + F.when(F.col("start") + F.col("upto") - F.col("tokens") / 2 <= F.col("rest"), 1).otherwise(0)
    return (
        placed.withColumn("upto", upto)
        .join(starts, [*LEVELS, "part"], "left")
        .select("doc_id", "version", *LEVELS, "tokens", F.when(F.col("tokens") > 0, F.coalesce(used, F.lit(0))).otherwise(0).alias("epochs"))
    )


def keep_mixture(docs: DataFrame, domain: Column, weights: Mapping[str, Mapping[str, float]], share: float) -> DataFrame:
    """``docs`` that a mixture of one epoch uses."""
    used = _used(docs, domain, weights, share, epochs=1).filter("epochs > 0").select("doc_id", "version").distinct().alias("u")
    same = F.col("d.doc_id").eqNullSafe(F.col("u.doc_id")) & (F.xxhash64("d.text") == F.col("u.version"))
    return docs.alias("d").join(used.hint("merge"), same, "left_semi").select(*docs.columns)
