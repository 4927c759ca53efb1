"""Which node a name in a text means, and what the found nodes say about the graph.

Many nodes can share a name.  ``link_mentions`` chooses by what surrounds the text's subject in
the graph; ``suggested_relations`` proposes statements for mentioned nodes that the graph does
not relate to the subject; ``shadowed_relations`` explains related nodes whose mention was lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplespan.functions.text import local_name
from triplespan.operators.graph import node_types
from triplespan.operators.matching import NODE_COLUMNS, label_patterns, may_be_among
from triplespan.vocab import DEFAULT, Vocab


def node_id(value: str, kind: str, lang: str = "lang", datatype: str = "datatype") -> Column:
    """A text that only equal nodes share: IRIs and blank nodes stand for themselves, literals
    are written out with a digest in place of their text, which may be a whole article."""
    literal = F.concat(
        F.lit('"'),
        F.sha2(F.col(value), 256),
        F.coalesce(F.concat(F.lit("@"), F.col(lang)), F.lit("")),
        F.coalesce(F.concat(F.lit("^"), F.col(datatype)), F.lit("")),
    )
    return F.when(F.col(kind) == "literal", literal).otherwise(F.col(value))


def edges(triples: DataFrame) -> DataFrame:
    """(subj, pred, other, literal): the statements with the ``node_id`` of their object."""
    return triples.select("subj", "pred", node_id("obj", "obj_kind").alias("other"), (F.col("obj_kind") == "literal").alias("literal"))


def adjacent(graph: DataFrame) -> DataFrame:
    """Distinct (subj, other): nodes that one of the ``edges`` joins, in both directions.
    Literals appear as ``other`` only."""
    back = graph.filter(~F.col("literal")).select(F.col("other").alias("subj"), F.col("subj").alias("other"))
    return graph.select("subj", "other").union(back).distinct()


def link_mentions(mentions: DataFrame, cloud: DataFrame, graph: DataFrame, stage, vocab: Vocab = DEFAULT) -> DataFrame:
    """The ``mentions`` (subj, sent_id, st, en, key) with the node that each most likely means, and
    ``candidates``, how many nodes have that name.  ``cloud`` has the named nodes, and ``graph``
    the ``edges`` around them.

    Of all nodes with the name, these come first, each rule deciding what those before leave
    open: the subject itself; nodes that a statement joins to the subject; those that share more
    neighbours with it; the dictionary's order.  ``stage(name, df)`` writes a shared stage.

    The work is done once per subject and name.  Candidates that share no neighbour never meet
    the subject: they can only win as the dictionary's choice.  So a common name costs a row per
    shared neighbour, not one for each of its nodes in each text.  Until the end a node is known by
    its number in the dictionary's order of the name, as its own text can be a whole article.
    """
    named = label_patterns(cloud.select(*NODE_COLUMNS, "label").distinct()).select("key", *NODE_COLUMNS)
    number = F.row_number().over(Window.partitionBy("key").orderBy(*NODE_COLUMNS))
    named = stage("named_nodes", named.distinct().withColumn("id", node_id("node", "node_kind")).withColumn("number", number))
    counts = named.groupBy("key").agg(F.count(F.lit(1)).alias("candidates"))
    mentions = stage("keyed_mentions", mentions.join(counts, "key"))
    # One row per subject and ambiguous name.
    open_names = stage("open_names", mentions.filter("candidates > 1").select("subj", "key").distinct())
    groups = open_names.select("subj", "key")
    ambiguous = named.join(groups.select("key").distinct(), "key", "left_semi")
    subjects = groups.select("subj").distinct()

    joined = adjacent(graph).join(subjects, "subj", "left_semi").withColumnRenamed("other", "id")
    near = joined.join(ambiguous, "id").join(groups, ["subj", "key"], "left_semi").withColumn("distance", F.lit(1))
    own = groups.withColumn("id", F.col("subj")).join(ambiguous, ["key", "id"]).withColumn("distance", F.lit(0))
    columns = ["subj", "key", "number"]
    close = stage("close_nodes", own.select(*columns, "distance").unionByName(near.select(*columns, "distance")))

    decided = close.groupBy("subj", "key").agg(F.min("distance").alias("least"), F.count(F.lit(1)).alias("n"))
    undecided = groups.join(decided.filter("least = 0 or n = 1"), ["subj", "key"], "left_anti")
    resources = graph.filter(~F.col("literal") & (F.col("pred") != vocab.type))
    neighbours = stage("neighbours", adjacent(resources))
    around_node = stage(
        "around_nodes", ambiguous.join(neighbours.withColumnRenamed("subj", "id"), "id").select("key", "number", "other")
    )
    # Most neighbours of a subject are none of the nodes that have the name.
    may_be_shared = may_be_among(around_node.select("key", "other"))
    around_subject = undecided.join(neighbours, "subj").select("subj", "key", "other").filter(may_be_shared)
    shared = around_subject.join(around_node, ["key", "other"]).groupBy(*columns).agg(F.count(F.lit(1)).alias("shared"))

    far = F.lit(2).alias("distance")
    none = F.lit(0).cast("long").alias("shared")
    every = (
        close.select(*columns, "distance", none)
        .union(shared.select(*columns, far, "shared"))
        .union(open_names.select("subj", "key", F.lit(1).alias("number"), far, none))
    )
    judged = every.groupBy(*columns).agg(F.min("distance").alias("distance"), F.max("shared").alias("shared"))
    best = judged.groupBy("subj", "key").agg(
        F.min(F.struct("distance", (-F.col("shared")).alias("apart"), "number")).alias("best")
    )
    chosen = mentions.join(best, ["subj", "key"], "left").withColumn("number", F.coalesce("best.number", F.lit(1)))
    return chosen.join(named.select("key", "number", *NODE_COLUMNS), ["key", "number"]).select(
        "subj", "sent_id", "st", "en", *NODE_COLUMNS, "candidates"
    )


def class_relations(store: DataFrame, types: DataFrame, vocab: Vocab = DEFAULT) -> DataFrame:
    """(subject_type, object_type, pred, used): the predicate that joins instances of the two
    classes in most distinct statements (the smallest of equally frequent ones)."""
    left_out = [vocab.type, vocab.label, vocab.see_also, vocab.abstract, vocab.link]
    facts = store.filter((F.col("obj_kind") == "iri") & ~F.col("pred").isin(left_out)).select("subj", "pred", "obj").distinct()
    # Statements are counted per object before they meet its types, so a hub costs few rows.
    per_object = (
        facts.join(types.select(F.col("node").alias("subj"), F.col("type").alias("subject_type")), "subj")
        .groupBy("subject_type", "pred", "obj")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    uses = (
        per_object.join(types.select(F.col("node").alias("obj"), F.col("type").alias("object_type")), "obj")
        .groupBy("subject_type", "object_type", "pred")
        .agg(F.sum("n").alias("used"))
    )
    best = F.min(F.struct((-F.col("used")).alias("less"), "pred")).alias("best")
    return uses.groupBy("subject_type", "object_type").agg(best).select(
        "subject_type", "object_type", F.col("best.pred").alias("pred"), (-F.col("best.less")).alias("used")
    )


def suggested_relations(linked: DataFrame, meaningful: DataFrame, store: DataFrame, vocab: Vocab = DEFAULT) -> DataFrame:
    """For each subject and IRI node ``linked`` to its text that the graph does not relate to it:
    subj, node, mentions, the relation most used between their classes, and its uses (evidence).

    Pairs whose classes no statement joins are left out."""
    known = meaningful.filter("obj_kind = 'iri'").select("subj", F.col("obj").alias("node")).distinct()
    pairs = (
        linked.filter((F.col("node_kind") == "iri") & (F.col("node") != F.col("subj")))
        .groupBy("subj", "node")
        .agg(F.count(F.lit(1)).alias("mentions"))
        .join(known, ["subj", "node"], "left_anti")
    )
    types = node_types(store, vocab).select("node", "type")
    typed = pairs.join(types.select(F.col("node").alias("subj"), F.col("type").alias("subject_type")), "subj").join(
        types.withColumnRenamed("type", "object_type"), "node"
    )
    best = F.min(F.struct((-F.col("used")).alias("less"), "pred")).alias("best")
    return (
        typed.join(class_relations(store, types, vocab), ["subject_type", "object_type"])
        .groupBy("subj", "node", "mentions")
        .agg(best)
        .select("subj", "node", "mentions", local_name("best.pred").alias("relation"), (-F.col("best.less")).alias("evidence"))
    )


def related_mentions(places: DataFrame, related: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Every place in a subject's text that has the name of a node it relates to (``related``, see
    ``matching.related_names``), one row per place, node and relation.  ``owner`` is the node that
    the dictionary gives the name to, where it is another one."""
    owners = gazetteer.select("key", F.col("node").alias("owner"))
    ties = related.filter(~F.col("wins")).join(owners, "key")
    names = related.filter("wins").withColumn("owner", F.lit(None).cast("string")).unionByName(ties)
    return places.join(names.drop("scope"), ["subj", "key"]).select(
        "subj", "sent_id", "st", "en", *NODE_COLUMNS, F.explode("relations").alias("relation"), "wins", "owner"
    )


def shadowed_relations(mentions: DataFrame, kept: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """The ``related_mentions`` that give no row of the relation corpus, and why.

    ``reason`` is ``tie`` when another node owns the name, which is then the ``blocker``; else
    ``overlap``, and the blocker is the longest of the ``kept`` places that share a token with
    the place (the leftmost of equally long ones)."""
    place = ["subj", "sent_id", "st", "en"]
    ties = mentions.filter(~F.col("wins")).select(
        *place, *NODE_COLUMNS, "relation", F.lit("tie").alias("reason"), F.col("owner").alias("blocker")
    )
    lost = mentions.filter("wins").join(kept.select(*place), place, "left_anti")
    others = kept.select("subj", "sent_id", F.col("st").alias("_st"), F.col("en").alias("_en"), "key")
    overlapping = lost.select(*place).distinct().join(others, ["subj", "sent_id"]).filter("_st <= en and st <= _en")
    longest = overlapping.groupBy(*place).agg(F.min(F.struct(F.expr("_st - _en"), "_st", "key")).alias("by"))
    blockers = longest.select(*place, "by.key").join(gazetteer.select("key", F.col("node").alias("blocker")), "key")
    overlaps = lost.join(blockers, place).select(
        *place, *NODE_COLUMNS, "relation", F.lit("overlap").alias("reason"), "blocker"
    )
    return ties.union(overlaps)


def mention_outcomes(spans: DataFrame, shadowed: DataFrame) -> DataFrame:
    """Per relation, how many mentions of related nodes were kept, lost to a tie, and lost to an overlap."""
    outcomes = spans.select("relation", F.lit("kept").alias("reason")).union(shadowed.select("relation", "reason"))
    return outcomes.groupBy("relation").agg(
        *[F.count(F.when(F.col("reason") == r, 1)).alias(name) for r, name in (("kept", "kept"), ("tie", "lost_to_tie"), ("overlap", "lost_to_overlap"))]
    )
