"""Extraction plans: distant-supervision relation and named-entity corpora.

A plan is built from two tables, the parsed abstracts dump and the graph store, and exposes
each stage as a DataFrame so the stages can be inspected and tested on their own.  Stages
that several later stages read (graph, pruned graph, picks, sentences, dictionary, spans)
are written once as Parquet under the plan's run folder; everything between them is one
lazy Catalyst plan.

Scopes.  Labels are looked up and dictionaries are built within a scope:

* ``global``: one scope for the whole input (``extract_relations``, ``extract_entities``);
* ``subject``: pruning is global, but every subject has its own dictionary, so a subject's
  rows depend only on its own statements (``extract_relations_subject_scope``);
* ``page``: subjects are numbered in code-point order and cut into pages; graph, labels,
  pruning and dictionary are per page (``extract_relations_batched``).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplespan.operators import graph as G
from triplespan.operators import linking as L
from triplespan.operators import matching as M
from triplespan.operators.pages import subject_batches
from triplespan.operators.pairs import known_facts, mention_pairs
from triplespan.operators.repeats import repeated_mentions
from triplespan.session import run_folder
from triplespan.vocab import DEFAULT, PAGE_SIZE, TRIPLE_COLUMNS, Vocab

Splitter = Callable[[DataFrame], DataFrame]


@dataclass
class RelationPlan:
    """Stages of relation extraction over a dump and a store.

    ``dump`` may be None for store-only extraction (``scope='page'``), where the abstracts
    come from the store itself.  ``splitter`` cuts the texts into sentences of tokens:
    ``matching.sentence_table`` or ``matching.sentence_words``.
    """

    store: DataFrame
    dump: DataFrame | None
    scope: str = "global"
    vocab: Vocab = DEFAULT
    page_size: int = PAGE_SIZE
    max_window: int = M.MAX_WINDOW
    workdir: str | None = None
    splitter: Splitter = M.sentence_table

    def __post_init__(self) -> None:
        if self.workdir is None:
            self.workdir = run_folder(self.store.sparkSession, "extraction")

    def _stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write a stage that later stages read several times to ``workdir`` and read it back.

        This cuts the lineage (a retried task re-reads the written stage instead of
        recomputing the graph from the scans) and keeps each later plan small enough for the
        optimizer; a fully lazy plan repeats every shared stage in each consumer.
        """
        path = f"{self.workdir}/{name}"
        df.write.mode("errorifexists").parquet(path, compression="zstd")
        return df.sparkSession.read.parquet(path)

    # ---- texts -------------------------------------------------------------------------
    def _is_text(self) -> Column:
        """True for statements that hold an article text."""
        return F.coalesce((F.col("pred") == self.vocab.abstract) & (F.col("obj_kind") == "literal"), F.lit(False))

    def _without_texts(self, triples: DataFrame) -> DataFrame:
        """``triples`` with empty article texts.  The graph stages only need to know that a
        subject has one, so the texts stay out of their shuffles and files."""
        return triples.withColumn("obj", F.when(self._is_text(), F.lit("")).otherwise(F.col("obj")))

    @cached_property
    def texts(self) -> DataFrame:
        """The subjects' statements that hold article texts, with ``scope``."""
        if self.dump is not None:
            return self.dump.filter(self._is_text()).select(F.lit("").alias("scope"), *TRIPLE_COLUMNS)
        return self.store.filter(self._is_text()).join(self.subjects, "subj").select("scope", *TRIPLE_COLUMNS)

    def with_texts(self, rows: DataFrame) -> DataFrame:
        """Rows of a graph stage with their article texts put back."""
        holders = rows.filter(self._is_text()).select("scope", "subj").distinct()
        texts = self.texts.join(holders, ["scope", "subj"], "left_semi")
        return rows.filter(~self._is_text()).unionByName(texts)

    # ---- graph -------------------------------------------------------------------------
    @cached_property
    def subjects(self) -> DataFrame:
        """Distinct subjects driving the run (with ``scope``)."""
        if self.scope == "page":
            pages = subject_batches(self.store, self.page_size, vocab=self.vocab)
            return pages.select(F.col("page").cast("string").alias("scope"), "subj")
        subs = G.subjects_with_property(self.dump, self.vocab.abstract)
        return subs.withColumn("scope", F.lit(""))

    @cached_property
    def merged(self) -> DataFrame:
        """Graph of the subjects: stored statements, dump abstracts replacing stored ones.
        Article texts are left empty, here and in the stages built on it (see ``with_texts``).

        Written once: the graph stage reads it twice (its statements and the objects whose
        labels are fetched), and recomputing it would scan and join the store again."""
        described = G.describe_subjects(self._without_texts(self.store), self.subjects)
        if self.dump is not None:
            dump = self._without_texts(self.dump.select(*TRIPLE_COLUMNS)).withColumn("scope", F.lit(""))
            described = G.merge_graphs(described, dump, self.vocab)
        return self._stage("merged", described)

    @cached_property
    def graph(self) -> DataFrame:
        """Merged graph plus label statements of its IRI objects."""
        labels = G.object_label_rows(self.merged, self.store, self.vocab)
        is_label = F.col("pred") == self.vocab.label
        # Only label statements can be there twice.
        named = self.merged.filter(is_label).unionByName(labels).distinct()
        return self._stage("graph", self.merged.filter(~is_label).unionByName(named))

    @cached_property
    def pruned(self) -> DataFrame:
        return self._stage("pruned", G.prune_unlabelled(self.graph, self.vocab))

    @cached_property
    def unlabelled(self) -> DataFrame:
        return G.unlabelled_nodes(self.graph, self.vocab)

    # ---- picks and per-subject relations ---------------------------------------------
    @cached_property
    def labels(self) -> DataFrame:
        """Picked label of every labelled node, per scope."""
        return self._stage("labels", G.pick_label(self.pruned, self.vocab))

    @cached_property
    def articles(self) -> DataFrame:
        """(scope, subj, text, lang): labelled driving subjects with their picked abstract.

        The subjects are settled first, so that the texts are shuffled once.  Pruning keeps all
        texts of a labelled subject."""
        lab = self.labels.select("scope", F.col("node").alias("subj"))
        subs = lab.join(self.subjects.select("scope", "subj"), ["scope", "subj"], "left_semi")
        others = self.pruned.filter((F.col("pred") == self.vocab.abstract) & ~self._is_text())
        picked = G.pick_abstract(self.texts.unionByName(others.select(*self.texts.columns)), self.vocab)
        return self._stage("articles", picked.join(subs, ["scope", "subj"]))

    @cached_property
    def subject_rows(self) -> DataFrame:
        """Statements of the articles' subjects without picked label and abstract rows."""
        lab = self.labels.join(
            self.articles.select("scope", F.col("subj").alias("node")), ["scope", "node"], "left_semi"
        )
        picks = G.picked_rows(lab, self.articles, self.vocab).filter(~self._is_text())
        rows = G.subject_rows(self.pruned.filter(~self._is_text()), self.articles, picks, self.vocab)

        def identity(text: str) -> Column:
            return F.struct(F.sha2(text, 256).alias("digest"), "lang", "datatype", "obj_kind")

        picked = self.articles.select("scope", "subj", identity("text").alias("picked"))
        # Few subjects have more than the picked text; the texts of the others stay where they are.
        texts = self.texts.select("scope", "subj", identity("obj").alias("text")).groupBy("scope", "subj")
        several = texts.agg(F.min("text").alias("first"), F.max("text").alias("last")).filter("first != last")
        may_differ = M.may_be_among(self._stage("several_texts", several.select("scope", "subj")))
        other_texts = self.texts.filter(may_differ).join(picked, ["scope", "subj"]).filter(~identity("obj").eqNullSafe(F.col("picked")))
        return self._stage("subject_rows", rows.unionByName(other_texts.drop("picked")))

    @cached_property
    def meaningful(self) -> DataFrame:
        return self._stage("meaningful", G.meaningful_relations(self.subject_rows, self.vocab))

    @cached_property
    def skipped(self) -> DataFrame:
        return self.articles.select("scope", "subj").join(self.meaningful, ["scope", "subj"], "left_anti")

    @cached_property
    def active(self) -> DataFrame:
        """Articles with at least one meaningful relation: the texts that are matched."""
        return self.articles.join(self.meaningful.select("subj").distinct(), "subj", "left_semi")

    # ---- dictionary --------------------------------------------------------------------
    def _dictionary_scope(self, df: DataFrame, subj_col: str = "subj") -> DataFrame:
        if self.scope == "subject":
            return df.withColumn("scope", F.col(subj_col))
        return df

    @cached_property
    def cloud(self) -> DataFrame:
        rows = self._dictionary_scope(self.subject_rows)
        subs = self._dictionary_scope(self.articles.select("scope", "subj"))
        labels = self.labels.drop("scope") if self.scope == "subject" else self.labels
        return M.label_cloud(rows, labels, subs)

    @cached_property
    def gazetteer(self) -> DataFrame:
        return self._stage("gazetteer", M.gazetteer(self.cloud))

    # ---- text and matching -------------------------------------------------------------
    @cached_property
    def related_names(self) -> DataFrame:
        """The names of the nodes that each subject relates to."""
        meaningful = self._dictionary_scope(self.meaningful)
        return self._stage("related_names", M.related_names(meaningful, self.cloud, self.gazetteer))

    @cached_property
    def sentences(self) -> DataFrame:
        sents = M.mark_related(self.splitter(self._dictionary_scope(self.active)), self.related_names)
        return self._stage("sentences", M.with_sentence_ids(sents))

    @cached_property
    def names(self) -> DataFrame:
        """Every place in the sentences that has a name of the dictionary."""
        return M.mark_names(self.sentences, self.gazetteer, self.max_window, self._stage)

    @cached_property
    def candidates(self) -> DataFrame:
        return M.described(self.names, self.sentences, self.gazetteer)

    @cached_property
    def kept(self) -> DataFrame:
        return M.described(self.names.filter("kept"), self.sentences, self.gazetteer)

    @cached_property
    def names_near_related(self) -> DataFrame:
        """The ``names`` in sentences that have a name of a related node."""
        sents = self.sentences.filter("related")
        places = M.mark_names(sents, self.gazetteer, self.max_window, lambda name, df: self._stage(f"related_{name}", df))
        return self._stage("related_places", places)

    @cached_property
    def kept_near_related(self) -> DataFrame:
        return self.names_near_related.filter("kept").drop("kept")

    @cached_property
    def spans(self) -> DataFrame:
        return self._stage("spans", M.relation_spans(self.kept_near_related, self.related_names))

    @cached_property
    def contexts(self) -> DataFrame:
        return M.split_context(self.spans, self.sentences.filter("related"))

    @cached_property
    def rows(self) -> DataFrame:
        """The relation corpus: leftcsv, entity, rightcsv, relation, subject."""
        return M.relation_rows(self.contexts)

    # ---- meaning of the mentions ---------------------------------------------------------
    @cached_property
    def edges(self) -> DataFrame:
        """Statements of the pruned graph with comparable objects, article texts included."""
        texts = self.pruned.filter(self._is_text()).select("subj").distinct()
        articles = L.edges(self.texts).join(texts, "subj", "left_semi")
        return self._stage("edges", L.edges(self.pruned.filter(~self._is_text())).unionByName(articles))

    @cached_property
    def linked(self) -> DataFrame:
        """The kept mentions, each with the node that it most likely means."""
        keyed = self.names.filter("kept").drop("scope", "kept")
        return self._stage("linked", L.link_mentions(keyed, self.cloud, self.edges, self._stage, self.vocab))

    @cached_property
    def shadowed(self) -> DataFrame:
        """Mentions of related nodes that give no row, with the node that took their place."""
        places = self.names_near_related.drop("kept")
        mentions = self._stage("related_mentions", L.related_mentions(places, self.related_names, self.gazetteer))
        return self._stage("shadowed", L.shadowed_relations(mentions, self.kept_near_related, self.gazetteer))

    @cached_property
    def repeated(self) -> DataFrame:
        """Mentions by a part of a name that the text gave in full before."""
        full = self._stage("full_mentions", self.names.filter("kept").drop("kept"))
        return repeated_mentions(self.sentences, full, self.gazetteer, self._stage, self.max_window)

    # ---- pairs of mentions ---------------------------------------------------------------
    @cached_property
    def all_sentences(self) -> DataFrame:
        """Sentences of every text of the dump, those of subjects without relations included."""
        texts = G.pick_abstract(self.dump, self.vocab).withColumn("scope", F.lit(""))
        return self._stage("all_sentences", M.with_sentence_ids(self.splitter(texts)))

    @cached_property
    def pairs(self) -> DataFrame:
        """Any two mentions of one sentence, in both directions."""
        found = M.mark_names(
            self.all_sentences, self.gazetteer, self.max_window, lambda name, df: self._stage(f"all_{name}", df)
        )
        short = self.gazetteer.withColumn("node", L.node_id("node", "node_kind"))
        return mention_pairs(self._stage("all_mentions", M.described(found.filter("kept"), self.all_sentences, short)))

    @cached_property
    def facts(self) -> DataFrame:
        """Relations of the store with the dump's statements merged in."""
        statements = G.store_abstract_upsert(self.store, self.dump, self.vocab)
        picks = G.picked_rows(G.pick_label(self.store, self.vocab), G.pick_abstract(self.dump, self.vocab), self.vocab)
        return self._stage("facts", known_facts(statements, picks, self.vocab))

    # ---- report ------------------------------------------------------------------------
    def metrics(self) -> DataFrame:
        """One-row run report with exact counts (no accumulators, so retries never count
        twice).  Each figure is its own aggregation; they are united and folded into one
        row by a final aggregation."""
        parts = {
            "subjects": self.subjects.select("scope", "subj").distinct(),
            "labelled": self.articles.select("scope", "subj"),
            "unlabelled_nodes": self.unlabelled.select("scope", "node"),
            "skipped": self.skipped,
            "sentences": self.sentences.select("subj", "sent_id"),
            "sentences_with_relation": self.spans.select("subj", "sent_id").distinct(),
            "rows": self.spans.select("subj"),
        }
        counts = None
        for name, df in parts.items():
            c = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("metric"), "n")
            counts = c if counts is None else counts.unionByName(c)
        return counts.groupBy().agg(
            *[F.max(F.when(F.col("metric") == k, F.col("n"))).cast("bigint").alias(k) for k in parts]
        )


@dataclass
class EntityPlan:
    """Named-entity extraction: mentions of typed, labelled nodes, one row per type.

    ``scope`` is ``global`` (one dictionary for all subjects) or ``subject`` (pruning and
    labels as in the global run, but each subject's text is matched against a dictionary of
    its own objects and itself only, so a subject's rows never depend on which other
    subjects are processed with it)."""

    store: DataFrame
    dump: DataFrame
    vocab: Vocab = DEFAULT
    max_window: int = M.MAX_WINDOW
    workdir: str | None = None
    scope: str = "global"
    splitter: Splitter = M.sentence_table

    def __post_init__(self) -> None:
        if self.scope not in ("global", "subject"):
            raise ValueError(f"entity extraction scope must be 'global' or 'subject', not {self.scope!r}")

    @cached_property
    def base(self) -> RelationPlan:
        return RelationPlan(
            self.store, self.dump, self.scope, self.vocab, max_window=self.max_window, workdir=self.workdir
        )

    @cached_property
    def typed(self) -> DataFrame:
        """IRI nodes with at least one label and one type statement in the store."""
        s = self.store
        has_label = s.filter(F.col("pred") == self.vocab.label).select(F.col("subj").alias("node")).distinct()
        has_type = s.filter(F.col("pred") == self.vocab.type).select(F.col("subj").alias("node")).distinct()
        return has_label.join(has_type, "node", "left_semi")

    @cached_property
    def cloud(self) -> DataFrame:
        b = self.base
        rows = b.subject_rows.filter(F.col("obj_kind") == "iri").join(
            self.typed.withColumnRenamed("node", "obj"), "obj", "left_semi"
        )
        subs = b.articles.select("scope", "subj")
        labels = b.labels.drop("scope") if self.scope == "subject" else b.labels
        return M.label_cloud(b._dictionary_scope(rows), labels, b._dictionary_scope(subs), literals=False)

    @cached_property
    def gazetteer(self) -> DataFrame:
        return self.base._stage("entity_gazetteer", M.gazetteer(self.cloud))

    def _entity_stage(self, name: str, df: DataFrame) -> DataFrame:
        return self.base._stage("entity_" + name, df)

    @cached_property
    def sentences(self) -> DataFrame:
        articles = self.base._dictionary_scope(self.base.articles)
        return self.base._stage("entity_sentences", M.with_sentence_ids(self.splitter(articles)))

    @cached_property
    def kept(self) -> DataFrame:
        names = M.mark_names(self.sentences, self.gazetteer, self.max_window, self._entity_stage)
        return M.described(names.filter("kept"), self.sentences, self.gazetteer)

    @cached_property
    def rows(self) -> DataFrame:
        types = G.node_types(self.store, self.vocab).select("node", F.col("type_name").alias("relation"))
        spans = self.kept.join(types, "node", "inner")
        return M.relation_rows(M.split_context(spans, self.sentences))


def relation_coverage(plan: RelationPlan) -> DataFrame:
    """Per relation: meaningful (subject, object) pairs, how many of them the corpus mentions
    at least once, and the share; how much of the graph distant supervision recovers."""
    node = F.struct(
        F.col("obj").alias("node"), F.col("obj_kind").alias("node_kind"), F.col("lang"), F.col("datatype")
    )
    pairs = plan.meaningful.select("subj", node.alias("nd"), F.explode("relations").alias("relation")).distinct()
    mentioned = (
        plan.spans.select("subj", M.node_struct().alias("nd"), "relation")
        .distinct()
        .withColumn("hit", F.lit(1))
    )
    joined = pairs.join(mentioned, ["subj", "nd", "relation"], "left")
    return joined.groupBy("relation").agg(
        F.count(F.lit(1)).cast("bigint").alias("pairs"),
        F.count("hit").cast("bigint").alias("mentioned"),
    ).withColumn("share", F.col("mentioned") / F.col("pairs"))
