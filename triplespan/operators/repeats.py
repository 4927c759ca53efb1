"""Later mentions of an entity by a part of the name that a text gave in full before."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplespan.operators.matching import MAX_WINDOW, NODE_COLUMNS, mark_names, may_be_among, resolve_overlaps

ARTICLES = ["the", "a", "an"]


def short_forms(full: DataFrame) -> DataFrame:
    """(scope, subj, sent_id, st, name, key): every beginning and every end of the name of each full
    mention, without a leading article.

    The name itself is left out: the dictionary has it, so where it stands again is a full mention
    or a part of one.  So names of one word, by far the most, have no short forms."""
    words = F.split("name", " ", -1)
    bare = F.when(words[0].isin(ARTICLES), F.slice(words, F.lit(2), F.size(words) - 1)).otherwise(words)
    lengths = F.sequence(F.lit(1), F.size("words"))
    parts = F.concat(
        F.transform(lengths, lambda k: F.array_join(F.slice("words", F.lit(1), k), " ")),
        F.transform(lengths, lambda k: F.array_join(F.slice("words", -k, k), " ")),
    )
    mention = ["scope", "subj", "sent_id", "st", "name"]
    return (
        full.withColumnRenamed("key", "name")
        .filter(F.contains("name", F.lit(" ")))
        .select(*mention, bare.alias("words"))
        .select(*mention, F.explode(F.array_distinct(parts)).alias("key"))
        .filter("key != name")
    )


def repeated_mentions(
    sents: DataFrame,
    full: DataFrame,
    gaz: DataFrame,
    stage: Callable[[str, DataFrame], DataFrame],
    max_window: int = MAX_WINDOW,
) -> DataFrame:
    """Mentions by a beginning or end of a name that stands in full further up in the same text.

    ``full`` are the places (scope, subj, sent_id, st, en, key) in the sentences ``sents`` that have
    a name of the dictionary ``gaz``, overlaps resolved.  A short mention shares no token with
    them; of overlapping ones the longest stays, then the leftmost.  It takes the node of the
    latest full mention before it that has this short form, whose place is ``full_sent_id`` and
    ``full_st``.  ``stage(name, df)`` writes a table and reads it back.
    """
    forms = stage("short_forms", short_forms(full))
    # One dictionary per text.  Which mention a form belongs to is settled by its place below.
    texts = sents.withColumn("scope", F.col("subj"))
    names = forms.select(F.col("subj").alias("scope"), "key").distinct().withColumn("pattern", F.split("key", " ", -1))
    marked = mark_names(texts, names.withColumn("n", F.size("pattern")), max_window, lambda name, df: stage(f"short_{name}", df))
    places = stage("short_places", marked.select("subj", "sent_id", "st", "en", "key"))
    near = full.filter(may_be_among(places.select("subj", "sent_id")))
    taken = near.select(F.col("subj").alias("_subj"), F.col("sent_id").alias("_sent_id"), F.col("st").alias("_st"), F.col("en").alias("_en"))
    free = places.join(taken, F.expr("subj = _subj and sent_id = _sent_id and _st <= en and st <= _en"), "left_anti")
    # Full and short mentions of one form in the order of the text: the last full one counts.
    source = F.struct("scope", "name", F.col("sent_id").alias("full_sent_id"), F.col("st").alias("full_st"))
    events = free.unionByName(forms.select("subj", "sent_id", "st", "key", source.alias("source")), allowMissingColumns=True)
    before = Window.partitionBy("subj", "key").orderBy("sent_id", "st").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = stage(
        "short_mentions",
        events.withColumn("source", F.last("source", ignorenulls=True).over(before))
        .filter("en is not null and source is not null")
        .select("subj", "sent_id", "st", "en", "key", "source.*"),
    )
    kept = resolve_overlaps(found.select("subj", "sent_id", "st", "en", "key")).select("subj", "sent_id", "st", "en")
    owners = gaz.select("scope", F.col("key").alias("name"), *NODE_COLUMNS)
    return found.join(kept, ["subj", "sent_id", "st", "en"]).join(owners, ["scope", "name"]).select(
        "subj", "sent_id", "st", "en", *NODE_COLUMNS, "full_sent_id", "full_st"
    )
