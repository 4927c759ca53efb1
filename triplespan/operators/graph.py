"""Graph lookups over triple tables: describe, merge, label fetch, pruning, picks.

A triple table has the columns ``subj, pred, obj, obj_kind, lang, datatype`` and, inside
the extraction pipeline, an extra ``scope`` column.  A scope is the unit within which labels
are looked up and dictionaries are built: one constant for the whole input, one page of
subjects, or one subject.  Every operator joins on ``scope`` as well, so scoped and global
runs share one code path and results never depend on how Spark partitions the data.

All operators are joins, semi/anti joins and aggregations that Catalyst plans; nothing is
collected to the driver.  Joins on object IRIs meet the hub nodes of the graph (one place
can be the object of a tenth of all rows); they are written so that the hub side is first
reduced to distinct keys, and the remaining large joins rely on adaptive skew-join
splitting rather than on broadcasting data whose size grows with the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplespan.functions.text import local_name, namespace
from triplespan.vocab import BIRTH_PLACE, DEFAULT, DEFAULT_NODE, TRIPLE_COLUMNS, Vocab

SCOPED = ["scope", *TRIPLE_COLUMNS]
NODE_FIELDS = ["obj", "obj_kind", "lang", "datatype"]


def subjects_with_property(triples: DataFrame, pred: str = DEFAULT.abstract) -> DataFrame:
    """Distinct subjects that carry predicate ``pred`` (the driving set of extraction)."""
    return triples.filter(F.col("pred") == pred).select("subj").distinct()


def describe_subjects(store: DataFrame, subjects: DataFrame) -> DataFrame:
    """All distinct stored statements of the given subjects (``subjects`` has ``subj`` and
    optionally ``scope``).  One hop only: blank-node objects are not expanded."""
    keys = ["subj"] + (["scope"] if "scope" in subjects.columns else [])
    rows = store.select(*TRIPLE_COLUMNS).join(subjects.select(*keys).distinct(), "subj", "inner")
    return rows.select(*keys[1:], *TRIPLE_COLUMNS).distinct()


def merge_graphs(described: DataFrame, dump: DataFrame, vocab: Vocab = DEFAULT) -> DataFrame:
    """Stored statements without stored abstracts, united with the dump's statements as a set."""
    cols = [c for c in SCOPED if c in described.columns]
    return described.filter(F.col("pred") != vocab.abstract).select(*cols).unionByName(dump.select(*cols)).distinct()


def object_label_rows(graph: DataFrame, store: DataFrame, vocab: Vocab = DEFAULT) -> DataFrame:
    """Stored label statements of every IRI object of ``graph``, per scope.

    Objects are first reduced to distinct (scope, node) pairs, so a hub object costs one
    row however many statements point at it.  A label statement stored twice comes out
    twice: the store's label rows are joined as they are, without a de-duplicating shuffle
    of all of them, and callers take the distinct union with their graph.
    """
    objects = (
        graph.filter(F.col("obj_kind") == "iri")
        .select(*(["scope"] if "scope" in graph.columns else []), F.col("obj").alias("subj"))
        .distinct()
    )
    labels = store.filter(F.col("pred") == vocab.label).select(*TRIPLE_COLUMNS)
    out = labels.join(objects, "subj", "inner")
    return out.select(*[c for c in SCOPED if c in out.columns])


def labelled_nodes(graph: DataFrame, vocab: Vocab = DEFAULT) -> DataFrame:
    """Distinct (scope, node) having a label statement in ``graph``."""
    keys = ["scope"] if "scope" in graph.columns else []
    return graph.filter(F.col("pred") == vocab.label).select(*keys, F.col("subj").alias("node")).distinct()


def prune_unlabelled(graph: DataFrame, vocab: Vocab = DEFAULT) -> DataFrame:
    """Drop every statement whose subject, or IRI / blank-node object, has no label in its
    scope.  Literals never cause a drop.  One pass: no cascade.  ``graph`` is a set of
    statements, and so is the result."""
    keys = ["scope"] if "scope" in graph.columns else []
    labelled = labelled_nodes(graph, vocab)
    by_subj = graph.join(labelled.withColumnRenamed("node", "subj"), [*keys, "subj"], "left_semi")
    literals = by_subj.filter(F.col("obj_kind") == "literal")
    resources = by_subj.filter(F.col("obj_kind") != "literal").join(
        labelled.withColumnRenamed("node", "obj"), [*keys, "obj"], "left_semi"
    )
    return literals.unionByName(resources)


def unlabelled_nodes(graph: DataFrame, vocab: Vocab = DEFAULT) -> DataFrame:
    """Resources of ``graph`` (subjects, IRI and blank-node objects) without a label.

    ``kind`` is ``bnode`` for blank nodes (``_:`` labels), else ``iri``.
    """
    keys = ["scope"] if "scope" in graph.columns else []
    subjects = graph.select(*keys, F.col("subj").alias("node"))
    objects = graph.filter(F.col("obj_kind") != "literal").select(*keys, F.col("obj").alias("node"))
    nodes = subjects.unionByName(objects).distinct()
    out = nodes.join(labelled_nodes(graph, vocab), [*keys, "node"], "left_anti")
    return out.withColumn("kind", F.when(F.col("node").startswith("_:"), "bnode").otherwise("iri"))


def _pick(rows: DataFrame, key: str, vocab: Vocab) -> DataFrame:
    """One row per (scope, key): preferred language first, then smallest text by code point."""
    keys = ["scope"] if "scope" in rows.columns else []
    best = F.min(
        F.struct(
            (~F.col("lang").eqNullSafe(vocab.preferred_lang)).alias("other_lang"),
            F.col("obj").alias("text"),
            F.col("lang").alias("lang"),
            F.col("datatype").alias("datatype"),
            F.col("obj_kind").alias("obj_kind"),
        )
    ).alias("best")
    return rows.groupBy(*keys, F.col("subj").alias(key)).agg(best).select(
        *keys, key, "best.text", "best.lang", "best.datatype", "best.obj_kind"
    )


def pick_label(triples: DataFrame, vocab: Vocab = DEFAULT) -> DataFrame:
    """One display label per labelled node: ``node, label, lang`` (+ ``datatype, obj_kind``,
    + ``scope`` when present)."""
    return _pick(triples.filter(F.col("pred") == vocab.label), "node", vocab).withColumnRenamed("text", "label")


def pick_abstract(triples: DataFrame, vocab: Vocab = DEFAULT) -> DataFrame:
    """One abstract per subject: ``subj, text, lang`` (+ ``datatype, obj_kind``, ``scope``)."""
    return _pick(triples.filter(F.col("pred") == vocab.abstract), "subj", vocab)


def picked_rows(label: DataFrame, abstract: DataFrame, vocab: Vocab = DEFAULT) -> DataFrame:
    """The statements behind the picked label and picked abstract, as triple rows."""
    keys = ["scope"] if "scope" in label.columns else []
    lab = label.select(
        *keys,
        F.col("node").alias("subj"),
        F.lit(vocab.label).alias("pred"),
        F.col("label").alias("obj"),
        "obj_kind",
        "lang",
        "datatype",
    )
    ab = abstract.select(
        *keys,
        "subj",
        F.lit(vocab.abstract).alias("pred"),
        F.col("text").alias("obj"),
        "obj_kind",
        "lang",
        "datatype",
    )
    return lab.unionByName(ab)


def anti_join_rows(rows: DataFrame, remove: DataFrame) -> DataFrame:
    """Rows of ``rows`` not equal (null equal to null, on all common columns) to a row of
    ``remove``."""
    cols = [c for c in rows.columns if c in remove.columns]
    other = remove.select(*[F.col(c).alias("_rm_" + c) for c in cols])
    cond = [F.col(c).eqNullSafe(F.col("_rm_" + c)) for c in cols]
    return rows.join(other, cond, "left_anti")


def subject_rows(pruned: DataFrame, articles: DataFrame, picks: DataFrame, vocab: Vocab = DEFAULT) -> DataFrame:
    """Statements of the article subjects minus their picked label and abstract rows."""
    keys = ["scope"] if "scope" in pruned.columns else []
    rows = pruned.join(articles.select(*keys, "subj").distinct(), [*keys, "subj"], "left_semi")
    may_be_picked = F.col("pred").isin(vocab.label, vocab.abstract)
    return rows.filter(~may_be_picked).unionByName(anti_join_rows(rows.filter(may_be_picked), picks))


def meaningful_relations(rows: DataFrame, vocab: Vocab = DEFAULT) -> DataFrame:
    """Per subject and distinct object: the sorted distinct relation names linking them.

    ``rows`` are a subject's statements without its picked label and abstract
    (``subject_rows``); link-only and see-also statements are left out here.
    """
    keys = ["scope"] if "scope" in rows.columns else []
    return (
        rows.filter(~F.col("pred").isin(vocab.link, vocab.see_also))
        .groupBy(*keys, "subj", *NODE_FIELDS)
        .agg(F.array_sort(F.collect_set(local_name("pred"))).alias("relations"))
    )


def node_types(store: DataFrame, vocab: Vocab = DEFAULT) -> DataFrame:
    """(node, type, type_name) where node and type both have a label and node has that type."""
    labelled = store.filter(F.col("pred") == vocab.label).select(F.col("subj").alias("node")).distinct()
    types = (
        store.filter((F.col("pred") == vocab.type) & (F.col("obj_kind") == "iri"))
        .select(F.col("subj").alias("node"), F.col("obj").alias("type"))
        .distinct()
    )
    types = types.join(labelled, "node", "left_semi").join(
        labelled.withColumnRenamed("node", "type"), "type", "left_semi"
    )
    return types.select("node", "type", local_name("type").alias("type_name"))


def describe_one(store: DataFrame, uri: str, vocab: Vocab = DEFAULT) -> DataFrame:
    """Statements of one subject with the labels of its IRI objects, unlabelled resources
    removed.  The labels of its objects stay even when the subject itself has none."""
    own = store.filter(F.col("subj") == uri).select(*TRIPLE_COLUMNS).distinct()
    return prune_unlabelled(own.unionByName(object_label_rows(own, store, vocab)).distinct(), vocab)


def inverse_lookup(
    store: DataFrame, node: str = DEFAULT_NODE, pred: str = BIRTH_PLACE
) -> DataFrame:
    """Subjects pointing at ``node`` by ``pred``, with their namespace and local name."""
    subs = (
        store.filter((F.col("pred") == pred) & (F.col("obj") == node) & (F.col("obj_kind") == "iri"))
        .select("subj")
        .distinct()
    )
    return subs.select("subj", namespace("subj").alias("namespace"), local_name("subj").alias("local_name"))


def relation_names(store: DataFrame, vocab: Vocab = DEFAULT) -> DataFrame:
    """Short name of every predicate and every class IRI."""
    preds = store.select(F.col("pred").alias("iri"))
    classes = store.filter(F.col("pred") == vocab.type).select(F.col("obj").alias("iri"))
    return preds.unionByName(classes).distinct().select("iri", local_name("iri").alias("name"))


def store_abstract_upsert(store: DataFrame, dump: DataFrame, vocab: Vocab = DEFAULT) -> DataFrame:
    """Store with each dump subject's stored abstracts replaced by its dump abstracts; all
    other dump statements added.  One row per distinct statement."""
    replaced = dump.filter(F.col("pred") == vocab.abstract).select("subj").distinct()
    kept_abstracts = store.filter(F.col("pred") == vocab.abstract).join(replaced, "subj", "left_anti")
    others = store.filter(F.col("pred") != vocab.abstract)
    return (
        others.select(*TRIPLE_COLUMNS)
        .unionByName(kept_abstracts.select(*TRIPLE_COLUMNS))
        .unionByName(dump.select(*TRIPLE_COLUMNS))
        .distinct()
    )


# ---- reference SQL (DuckDB dialect; input tables as views under their names) --------------

SUBJECTS_WITH_PROPERTY_SQL = """
select distinct subj from kg_triples where pred = 'http://kb.invalid/ontology/abstract'
"""

PICK_LABEL_SQL = """
select node, w.label as label, w.lang as lang from (
  select subj as node,
         arg_min({'label': obj, 'lang': lang},
                 (lang is distinct from 'en', obj, lang is not null, coalesce(lang, ''))) as w
  from kg_triples where pred = 'http://www.w3.org/2000/01/rdf-schema#label' group by subj)
"""

NODE_TYPES_SQL = """
with l as (select distinct subj from kg_triples where pred = 'http://www.w3.org/2000/01/rdf-schema#label')
select distinct t.subj as node, t.obj as type,
       coalesce(nullif(regexp_extract(t.obj, '([\\p{L}_][\\p{L}\\p{N}._\\-]*)$', 1), ''), t.obj) as type_name
from kg_triples t
where t.pred = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' and t.obj_kind = 'iri'
  and t.subj in (select subj from l) and t.obj in (select subj from l)
"""

INVERSE_LOOKUP_SQL = """
with s as (select distinct subj from kg_triples
           where pred = 'http://kb.invalid/ontology/birthPlace'
             and obj = 'http://kb.invalid/resource/Ardenmoor' and obj_kind = 'iri'),
     n as (select subj, regexp_extract(subj, '([\\p{L}_][\\p{L}\\p{N}._\\-]*)$', 1) as ln from s)
select subj,
       case when ln = '' then '' else left(subj, length(subj) - length(ln)) end as namespace,
       case when ln = '' then subj else ln end as local_name
from n
"""

RELATION_NAMES_SQL = """
with i as (select pred as iri from kg_triples
           union select obj from kg_triples where pred = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type')
select iri, coalesce(nullif(regexp_extract(iri, '([\\p{L}_][\\p{L}\\p{N}._\\-]*)$', 1), ''), iri) as name from i
"""
