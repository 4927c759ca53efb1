"""Pairs of mentions in one sentence: the relations that join them, and facts still unknown.

Pairs are built within a sentence and meet the facts in a join on both ends, so a node with
many facts or many mentions adds no rows beside the pairs that the texts hold.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplespan.functions.text import local_name
from triplespan.operators.graph import anti_join_rows
from triplespan.operators.linking import node_id
from triplespan.operators.matching import may_be_among, with_tokens
from triplespan.vocab import DEFAULT, Vocab

PAIR_COLUMNS = ["leftcsv", "first", "middlecsv", "second", "rightcsv", "relation", "forward", "head", "tail"]


def known_facts(statements: DataFrame, picks: DataFrame, vocab: Vocab = DEFAULT) -> DataFrame:
    """(head, tail, relation): distinct relations between nodes, ``tail`` being a node struct.

    Mere links, and the rows of ``picks`` (the names and texts chosen for display), are no facts.
    """
    rows = statements.filter(~F.col("pred").isin(vocab.link, vocab.see_also))
    may_be_picked = F.col("pred").isin(vocab.label, vocab.abstract)
    rows = rows.filter(~may_be_picked).unionByName(anti_join_rows(rows.filter(may_be_picked), picks))
    tail = F.struct(F.col("obj").alias("node"), F.col("obj_kind").alias("node_kind"), "lang", "datatype")
    return rows.select(F.col("subj").alias("head"), tail.alias("tail"), local_name("pred").alias("relation")).distinct()


def mention_pairs(mentions: DataFrame) -> DataFrame:
    """Any two mentions of one sentence, once in each direction.

    ``st`` to ``en`` is the left one and ``st2`` to ``en2`` the right one; ``forward`` tells
    whether ``head`` is the left one.  ``head`` and ``tail`` are the nodes as ``mentions`` has
    them (``linking.node_id``).  No literal is a head."""

    def end(name: str) -> DataFrame:
        place = F.struct("st", "en").alias(f"{name}_at")
        return mentions.select("subj", "sent_id", place, F.col("node").alias(name), F.col("node_kind").alias(f"{name}_kind"))

    pairs = end("head").filter("head_kind != 'literal'").join(end("tail"), ["subj", "sent_id"]).filter("head_at.st != tail_at.st")
    left, right = F.least("head_at", "tail_at"), F.greatest("head_at", "tail_at")
    return pairs.select(
        "subj", "sent_id", left["st"].alias("st"), left["en"].alias("en"), right["st"].alias("st2"), right["en"].alias("en2"),
        (F.col("head_at.st") < F.col("tail_at.st")).alias("forward"), "head", "head_kind", "tail", "tail_kind",
    )


def _text(first: Column, last: Column) -> Column:
    """The tokens from ``first`` to ``last`` joined by blanks; empty when there are none."""
    return F.array_join(F.slice("tokens", first, F.greatest(last - first + 1, F.lit(0))), " ")


def pair_relations(pairs: DataFrame, facts: DataFrame, sents: DataFrame) -> DataFrame:
    """The corpus of pairs that a fact joins: one row per pair, direction and relation, with the
    words before, between and after the two mentions."""
    known = facts.select(
        "head", node_id("tail.node", "tail.node_kind", "tail.lang", "tail.datatype").alias("tail"), F.col("tail.node").alias("value"), "relation"
    )
    found = pairs.filter(may_be_among(known.select("head", "tail"))).join(known, ["head", "tail"])
    st, en, st2, en2 = (F.col(c) for c in ("st", "en", "st2", "en2"))
    return with_tokens(found, sents, ["subj", "sent_id"]).select(
        _text(F.lit(1), st - 1).alias("leftcsv"),
        _text(st, en).alias("first"),
        _text(en + 1, st2 - 1).alias("middlecsv"),
        _text(st2, en2).alias("second"),
        _text(en2 + 1, F.size("tokens")).alias("rightcsv"),
        "relation",
        "forward",
        "head",
        F.col("value").alias("tail"),
    )


def pair_sightings(pairs: DataFrame, sents: DataFrame) -> DataFrame:
    """(head, tail, pattern, n): how often two different IRI nodes stand in one sentence with the
    same words between them and in the same order.  ``pattern`` is a digest of both."""
    between = F.lower(_text(F.col("en") + 1, F.col("st2") - 1))
    named = pairs.filter("head_kind = 'iri' and tail_kind = 'iri' and head != tail")
    return (
        with_tokens(named, sents, ["subj", "sent_id"])
        .select(
            "head",
            "tail",
            F.unhex(F.md5(F.concat(F.col("forward").cast("string"), F.lit(" "), between))).alias("pattern"),
        )
        .groupBy("head", "tail", "pattern")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def new_facts(sightings: DataFrame, facts: DataFrame, stage: Callable[[str, DataFrame], DataFrame] = lambda _, df: df) -> DataFrame:
    """head, tail, relation, confidence and sightings of pairs that no fact joins.

    The confidence of a pattern for a relation is the share of its distinct pairs that the
    relation joins.  A pair takes the relation with the highest confidence over its patterns,
    the smallest name among equals; pairs without such a relation are left out.  ``sightings``
    is read several times and should be a written table; ``stage(name, df)`` writes others.

    Most sightings are of pairs that no fact joins, with patterns that signal nothing.  They are
    told by bitmaps where they are read, and take part in no join."""
    links = facts.filter("tail.node_kind = 'iri'").select("head", F.col("tail.node").alias("tail"), "relation").distinct()
    may_be_joined = may_be_among(links.select("head", "tail"))
    near = sightings.filter(may_be_joined)
    joined = stage("joined_sightings", near.join(links, ["head", "tail"]).select("pattern", "relation"))
    free = sightings.filter(~may_be_joined).unionByName(near.join(links, ["head", "tail"], "left_anti"))
    size = (
        sightings.filter(may_be_among(joined.select("pattern").distinct())).groupBy("pattern").agg(F.count(F.lit(1)).alias("pairs"))
    )
    # A pattern's other relations are never the best of a pair.
    best = stage(
        "signals",
        joined.groupBy("pattern", "relation")
        .agg(F.count(F.lit(1)).alias("joined"))
        .groupBy("pattern")
        .agg(F.min(F.struct((-F.col("joined")).alias("less"), "relation")).alias("best"))
        .join(size, "pattern")
        .select("pattern", F.struct((F.col("best.less") / F.col("pairs")).alias("less"), "best.relation").alias("best")),
    )
    signalled = free.filter(may_be_among(best.select("pattern"))).join(best, "pattern")
    found = stage("signalled_pairs", signalled.groupBy("head", "tail").agg(F.min("best").alias("best")))
    sums = free.filter(may_be_among(found.select("head", "tail"))).groupBy("head", "tail").agg(F.sum("n").alias("sightings"))
    return found.join(sums, ["head", "tail"]).select(
        "head", "tail", "best.relation", (-F.col("best.less")).alias("confidence"), "sightings"
    )
