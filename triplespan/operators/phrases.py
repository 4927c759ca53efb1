"""Phrases beside a mention that signal how its node relates to the text's subject."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LONGEST = 3


def _phrases(context: str, side: str) -> list[Column]:
    """The 1 to ``LONGEST`` tokens next to the mention on one side, null where there are fewer."""
    tokens = F.filter(F.split(F.lower(context), " "), lambda t: t != "")

    def phrase(k: int) -> Column:
        part = F.slice(tokens, -k, k) if side == "left" else F.slice(tokens, 1, k)
        return F.when(F.size(tokens) >= k, F.struct(F.lit(side).alias("side"), F.array_join(part, " ").alias("phrase")))

    return [phrase(k) for k in range(1, LONGEST + 1)]


def relation_phrases(
    corpus: DataFrame, support: Fraction = Fraction(1, 50), confidence: Fraction = Fraction(1, 5)
) -> DataFrame:
    """relation, side, phrase, rows, support and confidence of the phrases of a relation corpus.

    ``support`` is the share of the relation's rows that have the phrase, ``confidence`` the
    share of the rows with the phrase that belong to the relation; both are compared as exact
    fractions.  Case does not matter.
    """
    per_relation = corpus.groupBy("relation").agg(F.count(F.lit(1)).alias("of_relation"))
    found = corpus.select(
        "relation", F.explode(F.array_compact(F.array(*_phrases("leftcsv", "left"), *_phrases("rightcsv", "right")))).alias("p")
    )
    counted = found.groupBy("relation", "p.side", "p.phrase").agg(F.count(F.lit(1)).alias("rows"))
    # A phrase has one row per relation here, however often it occurs.
    counted = counted.withColumn("of_phrase", F.sum("rows").over(Window.partitionBy("side", "phrase")))

    def at_least(part: str, whole: str, share: Fraction) -> Column:
        return F.col(part) * share.denominator >= F.col(whole) * share.numerator

    return (
        counted.filter(at_least("rows", "of_phrase", confidence))
        .join(per_relation, "relation")
        .filter(at_least("rows", "of_relation", support))
        .select(
            "relation",
            "side",
            "phrase",
            "rows",
            (F.col("rows") / F.col("of_relation")).alias("support"),
            (F.col("rows") / F.col("of_phrase")).alias("confidence"),
        )
    )
