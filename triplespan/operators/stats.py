"""Profiles of the graph store and of the relation corpus.

All are grouped aggregations.  Distinct counts are computed by grouping on the distinct
pairs first (so a relation or class holding a third of all rows is spread over many tasks
by its second key), and top-k lists use a row-number filter that Spark turns into a
per-partition limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplespan.functions.contexts import normalise_entity
from triplespan.functions.text import local_name
from triplespan.operators.matching import label_patterns
from triplespan.vocab import DEFAULT, RELATION_COLUMNS, TRIPLE_COLUMNS, Vocab


# ---- corpus ------------------------------------------------------------------------------


def relation_counts(df: DataFrame) -> DataFrame:
    """Per relation: rows, distinct subjects, distinct normalised entities (nulls not counted)."""
    return df.groupBy("relation").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("subject").cast("bigint").alias("subjects"),
        F.count_distinct(normalise_entity("entity")).cast("bigint").alias("entities"),
    )


def entity_relation_counts(df: DataFrame) -> DataFrame:
    """(entity_norm, relation, rows) over rows whose entity is not null or blank."""
    norm = normalise_entity("entity")
    return (
        df.filter(F.col("entity").isNotNull())
        .select(norm.alias("entity_norm"), "relation")
        .filter(F.col("entity_norm") != "")
        .groupBy("entity_norm", "relation")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )


def top_per_group(df: DataFrame, group: str, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= k)


def top_entities_per_relation(counts: DataFrame, k: int = 10) -> DataFrame:
    out = top_per_group(counts, "relation", [F.desc("rows"), F.asc("entity_norm")], k)
    return out.select("relation", "rank", "entity_norm", "rows")


def distinct_context_rows(df: DataFrame) -> DataFrame:
    """Exact distinct rows (null equal to null) with their number of copies."""
    return df.groupBy(*RELATION_COLUMNS).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))


def entity_type_counts(rows: DataFrame) -> DataFrame:
    """Per type (relation): rows, distinct subjects, distinct lower-cased mentions."""
    return rows.groupBy("relation").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("subject").cast("bigint").alias("subjects"),
        F.count_distinct(F.lower("entity")).cast("bigint").alias("mentions"),
    )


def distinct_terms(tokens: DataFrame) -> DataFrame:
    """Per relation, the number of distinct left and of distinct right tokens.

    Terms are reduced to distinct (relation, side, term) before they are counted, so a
    frequent relation is spread over its terms."""
    sides = F.array(
        *[F.struct(F.lit(s).alias("side"), F.coalesce(s, F.array().cast("array<string>")).alias("terms")) for s in ("left", "right")]
    )
    terms = (
        tokens.select("relation", F.explode(sides).alias("s"))
        .select("relation", "s.side", F.explode_outer("s.terms").alias("term"))
        .distinct()
    )
    return terms.groupBy("relation").agg(
        *[F.count(F.when(F.col("side") == s, F.col("term"))).cast("bigint").alias(f"{s}_terms") for s in ("left", "right")]
    )


def approx_length_quantiles(tokens: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per relation: exact rows and approximate median / 90th percentile of context lengths."""
    q = [0.5, 0.9]
    agg = tokens.groupBy("relation").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.percentile_approx(F.size("left"), q, accuracy).alias("l"),
        F.percentile_approx(F.size("right"), q, accuracy).alias("r"),
    )
    return agg.select(
        "relation",
        "rows",
        F.col("l")[0].cast("int").alias("median_left"),
        F.col("l")[1].cast("int").alias("p90_left"),
        F.col("r")[0].cast("int").alias("median_right"),
        F.col("r")[1].cast("int").alias("p90_right"),
    )


# ---- graph store -------------------------------------------------------------------------


def predicate_counts(store: DataFrame) -> DataFrame:
    """Per predicate: stored rows, distinct statements, distinct subjects, short name."""
    stmts = store.groupBy(*TRIPLE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return stmts.groupBy("pred").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("statements"),
        F.count_distinct("subj").cast("bigint").alias("subjects"),
    ).select("pred", local_name("pred").alias("name"), "rows", "statements", "subjects")


def duplicate_triples(store: DataFrame) -> DataFrame:
    return (
        store.groupBy(*TRIPLE_COLUMNS)
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def _typed(store: DataFrame, vocab: Vocab) -> DataFrame:
    return store.filter(F.col("pred") == vocab.type).select(F.col("obj").alias("class"), "subj").distinct()


def class_instance_counts(store: DataFrame, vocab: Vocab = DEFAULT) -> DataFrame:
    return (
        _typed(store, vocab)
        .groupBy("class")
        .agg(F.count(F.lit(1)).cast("bigint").alias("instances"))
        .select("class", local_name("class").alias("class_name"), "instances")
    )


def label_coverage(store: DataFrame, vocab: Vocab = DEFAULT) -> DataFrame:
    labelled = store.filter(F.col("pred") == vocab.label).select("subj").distinct().withColumn("has", F.lit(1))
    t = _typed(store, vocab).join(labelled, "subj", "left")
    return t.groupBy("class").agg(
        F.count(F.lit(1)).cast("bigint").alias("instances"),
        F.count("has").cast("bigint").alias("labelled"),
    ).withColumn("share", F.col("labelled") / F.col("instances"))


def top_linked_nodes(store: DataFrame, k: int = 100, vocab: Vocab = DEFAULT) -> DataFrame:
    """The ``k`` IRIs pointed at by the most distinct subjects (any predicate but rdf:type)."""
    pairs = (
        store.filter((F.col("obj_kind") == "iri") & (F.col("pred") != vocab.type))
        .select(F.col("obj").alias("node"), "subj", "pred")
        .distinct()
    )
    per_node = pairs.groupBy("node").agg(
        F.count_distinct("subj").cast("bigint").alias("in_subjects"),
        F.count(F.lit(1)).cast("bigint").alias("in_rows"),
    )
    order = [F.desc("in_subjects"), F.desc("in_rows"), F.asc("node")]
    top = per_node.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "node", "in_subjects", "in_rows")


def multilingual_labels(store: DataFrame, vocab: Vocab = DEFAULT) -> DataFrame:
    labels = store.filter(F.col("pred") == vocab.label)
    return (
        labels.groupBy(F.col("subj").alias("node"))
        .agg(
            F.array_sort(F.collect_set("lang")).alias("langs"),
            F.count_distinct("obj").cast("bigint").alias("labels"),
        )
        .filter(F.size("langs") >= 2)
    )


def orphan_abstracts(dump: DataFrame, store: DataFrame, vocab: Vocab = DEFAULT) -> DataFrame:
    """Dump subjects (IRIs) with abstracts that never occur as a subject of the store."""
    abstracts = dump.filter((F.col("pred") == vocab.abstract) & ~F.col("subj").startswith("_:"))
    counts = abstracts.select(*TRIPLE_COLUMNS).distinct().groupBy("subj").agg(
        F.count(F.lit(1)).cast("bigint").alias("abstracts")
    )
    return counts.join(store.select("subj").distinct(), "subj", "left_anti")


def ambiguous_surface_forms(picked_labels: DataFrame) -> DataFrame:
    """Keys shared by several nodes (one picked label per node), with the smallest node."""
    keyed = label_patterns(picked_labels.select("node", "label"))
    return (
        keyed.groupBy("key")
        .agg(F.count_distinct("node").cast("bigint").alias("nodes"), F.min("node").alias("winner"))
        .filter(F.col("nodes") >= 2)
    )


# ---- reference SQL (DuckDB dialect; input tables as views under their names) --------------

RELATION_COUNTS_SQL = """
select relation, count(*) as rows, count(distinct subject) as subjects,
       count(distinct lower(regexp_replace(trim(entity, ' \t\n\r'), '\\s+', ' ', 'g'))) as entities
from context_rows group by relation
"""

ENTITY_RELATION_COUNTS_SQL = """
select lower(regexp_replace(trim(entity, ' \t\n\r'), '\\s+', ' ', 'g')) as entity_norm, relation, count(*) as rows
from context_rows
where entity is not null and trim(entity, ' \t\n\r') <> ''
group by 1, 2
"""

TOP_ENTITIES_PER_RELATION_SQL = """
select relation, rank, entity_norm, rows from (
  select relation, entity_norm, rows,
         row_number() over (partition by relation order by rows desc, entity_norm) as rank
  from (""" + ENTITY_RELATION_COUNTS_SQL + """) c) t
where rank <= 10
"""

DISTINCT_CONTEXT_ROWS_SQL = """
select leftcsv, entity, rightcsv, relation, subject, count(*) as copies
from context_rows group by all
"""

PREDICATE_COUNTS_SQL = """
with s as (select subj, pred, obj, obj_kind, lang, datatype, count(*) as copies from kg_triples group by all)
select pred,
       coalesce(nullif(regexp_extract(pred, '([\\p{L}_][\\p{L}\\p{N}._\\-]*)$', 1), ''), pred) as name,
       sum(copies) as rows, count(*) as statements, count(distinct subj) as subjects
from s group by pred
"""

DUPLICATE_TRIPLES_SQL = """
select subj, pred, obj, obj_kind, lang, datatype, count(*) as copies
from kg_triples group by all having count(*) >= 2
"""

CLASS_INSTANCE_COUNTS_SQL = """
select obj as class,
       coalesce(nullif(regexp_extract(obj, '([\\p{L}_][\\p{L}\\p{N}._\\-]*)$', 1), ''), obj) as class_name,
       count(distinct subj) as instances
from kg_triples where pred = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' group by obj
"""

LABEL_COVERAGE_SQL = """
with t as (select distinct obj as class, subj from kg_triples
           where pred = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'),
     l as (select distinct subj from kg_triples where pred = 'http://www.w3.org/2000/01/rdf-schema#label')
select class, count(*) as instances, count(l.subj) as labelled, count(l.subj) / count(*) as share
from t left join l using (subj) group by class
"""

TOP_LINKED_NODES_SQL = """
with p as (select distinct obj as node, subj, pred from kg_triples
           where obj_kind = 'iri' and pred <> 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'),
     n as (select node, count(distinct subj) as in_subjects, count(*) as in_rows from p group by node)
select * from (
  select row_number() over (order by in_subjects desc, in_rows desc, node) as rank, node, in_subjects, in_rows
  from n) where rank <= 100
"""

MULTILINGUAL_LABELS_SQL = """
select subj as node, list_sort(list_distinct(list(lang) filter (where lang is not null))) as langs,
       count(distinct obj) as labels
from kg_triples where pred = 'http://www.w3.org/2000/01/rdf-schema#label'
group by subj having count(distinct lang) >= 2
"""
