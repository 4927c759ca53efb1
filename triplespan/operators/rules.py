"""Rules of the graph: where one or two links lead from a node to another, which link joins them too."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplespan.vocab import DEFAULT, Vocab


def rule_links(store: DataFrame, vocab: Vocab = DEFAULT) -> DataFrame:
    """Distinct (x, pred, y) of all statements between resources but types and mere links."""
    left_out = [vocab.type, vocab.see_also, vocab.link]
    rows = store.filter((F.col("obj_kind") != "literal") & ~F.col("pred").isin(left_out))
    return rows.select(F.col("subj").alias("x"), "pred", F.col("obj").alias("y")).distinct()


def graph_rules(links: DataFrame, stage) -> DataFrame:
    """first, second, head, pairs, holds, confidence of every rule that holds at least once.

    A rule says that where a path leads from x to y, so does the link ``head``.  The path is one
    link (``second`` is null) or two.  ``pairs`` counts the distinct (x, y) of the path, ``holds``
    those with the head.  A path of two links costs one row for each pair that it joins, which is
    what has to be counted; node by node its links meet in a join that splits hubs.
    ``stage(name, df)`` writes a shared stage.
    """
    links = stage("links", links)
    second = links.select(F.col("x").alias("z"), F.col("pred").alias("second"), "y")
    none = F.lit(None).cast("string").alias("second")
    single = links.select(F.col("pred").alias("first"), none, "x", "y")
    double = links.select("x", F.col("pred").alias("first"), F.col("y").alias("z")).join(second, "z")
    paths = stage("paths", single.unionByName(double.select("first", "second", "x", "y").distinct()))
    pairs = paths.groupBy("first", "second").agg(F.count(F.lit(1)).alias("pairs"))
    holds = (
        paths.join(links.withColumnRenamed("pred", "head"), ["x", "y"])
        .filter("second is not null or first != head")
        .groupBy("first", "second", "head")
        .agg(F.count(F.lit(1)).alias("holds"))
    )
    # Both sides have at most a row for a few predicates each.
    same = (F.col("h.first") == F.col("p.first")) & F.col("h.second").eqNullSafe(F.col("p.second"))
    return holds.alias("h").join(pairs.alias("p"), same).select(
        "h.first", "h.second", "head", "pairs", "holds", (F.col("holds") / F.col("pairs")).alias("confidence")
    )


# ---- reference SQL (DuckDB dialect; input tables as views under their names) --------------

GRAPH_RULES_SQL = """
with l as (select distinct subj as x, pred, obj as y from kg_triples
           where obj_kind <> 'literal' and pred not in (
             'http://www.w3.org/1999/02/22-rdf-syntax-ns#type', 'http://www.w3.org/2000/01/rdf-schema#seeAlso',
             'http://kb.invalid/ontology/wikiPageWikiLink')),
     p as (select pred as first, null::varchar as second, x, y from l
           union all
           select distinct a.pred, b.pred, a.x, b.y from l a join l b on a.y = b.x)
select first, second, head, any_value(pairs) as pairs, count(*) as holds, count(*) / any_value(pairs) as confidence
from (select p.*, count(*) over (partition by first, second) as pairs from p) q
join (select x, y, pred as head from l) h using (x, y)
where second is not null or first <> head
group by first, second, head
"""
