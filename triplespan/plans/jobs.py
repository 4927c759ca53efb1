"""Named jobs over a folder of tables.

Each job takes a session and the folder holding the input tables (``abstract_lines``,
``kg_triples``, ``context_rows`` as Parquet) and returns a DataFrame.  Jobs that produce
files (the corpus exports, the dump load) write them into a fresh folder under the
session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplespan.operators import classification as CL
from triplespan.operators import graph as G
from triplespan.operators import matching as M
from triplespan.operators import mining as MI
from triplespan.operators import stats as S
from triplespan.operators import pages as P
from triplespan.operators import ranking, recognition
from triplespan.operators.linking import mention_outcomes, suggested_relations
from triplespan.operators.pairs import PAIR_COLUMNS, new_facts, pair_relations, pair_sightings
from triplespan.operators.patterns import SAME_BIRTH_PLACE, Pattern, match_patterns
from triplespan.operators.phrases import relation_phrases
from triplespan.operators.rules import graph_rules, rule_links
from triplespan.plans.extraction import EntityPlan, RelationPlan, Splitter
from triplespan.session import export_folder, run_folder
from triplespan.sources import ntriples as NT
from triplespan.sources.layout import spread
from triplespan.sources.store import write_store
from triplespan.streaming import jobs as ST
from triplespan.sources.tsv import read_partitioned_relation_tsv, read_relation_tsv, write_tsv
from triplespan.sources.versions import current, publish
from triplespan.vocab import DEFAULT, DEFAULT_NODE, PAGE_SIZE, RELATION_COLUMNS, TRIPLE_COLUMNS


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table ``{base}/{name}.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def lines(spark: SparkSession, base: str) -> DataFrame:
    """Dump lines, spread over enough tasks for the per-line parsing."""
    return spread(table(spark, base, "abstract_lines"), row_groups=True)


def store(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "kg_triples")


def contexts(spark: SparkSession, base: str) -> DataFrame:
    """Relation-context rows, spread over enough tasks for tokenizing and FP-growth."""
    return spread(table(spark, base, "context_rows"), row_groups=True)


def dump(spark: SparkSession, base: str) -> DataFrame:
    """Parsed statements of the abstracts dump."""
    return NT.parse_triples(lines(spark, base))


# ---- load --------------------------------------------------------------------------------


def load_dump(spark: SparkSession, source: DataFrame, out: str) -> dict[str, DataFrame]:
    """Load job: parse the dump lines, write the statements and the quarantine as Parquet
    under ``out``, and return them with a one-row count of parsed, skipped and rejected
    lines.  Lines are classified once; both tables are written from that one pass."""
    # Only rejected lines are kept as they came; the others are there as statements.
    classified = NT.classify_lines(source).withColumn("line", F.when(F.col("status") == "rejected", F.col("line")))
    written = f"{out}/classified"
    classified.write.mode("errorifexists").parquet(written, compression="zstd")
    c = spark.read.parquet(written)
    c.filter(F.col("status") == "parsed").select(*TRIPLE_COLUMNS).distinct().write.mode("errorifexists").parquet(
        f"{out}/triples", compression="zstd"
    )
    c.filter(F.col("status") == "rejected").select("line_id", "line").write.mode("errorifexists").parquet(
        f"{out}/rejects"
    )
    c.agg(
        F.count(F.when(F.col("status") == "parsed", 1)).alias("parsed"),
        F.count(F.when(F.col("status").isin("empty", "comment"), 1)).alias("skipped"),
        F.count(F.when(F.col("status") == "rejected", 1)).alias("rejected"),
    ).write.mode("errorifexists").parquet(f"{out}/counts")
    return {
        "triples": spark.read.parquet(f"{out}/triples"),
        "rejects": spark.read.parquet(f"{out}/rejects"),
        "counts": spark.read.parquet(f"{out}/counts"),
    }


def load_triples(spark: SparkSession, base: str) -> DataFrame:
    out = run_folder(spark, "load_triples")
    return load_dump(spark, lines(spark, base), out)["triples"]


def load_store(spark: SparkSession, base: str) -> DataFrame:
    """Load the graph store: its distinct statements written in (pred, subj) order to a fresh
    folder, read back from there."""
    out = f"{run_folder(spark, 'load_store')}/store"
    write_store(store(spark, base), out)
    return spark.read.parquet(out)


def load_rejects(spark: SparkSession, base: str) -> DataFrame:
    return NT.reject_lines(lines(spark, base))


def dump_quality_report(spark: SparkSession, base: str) -> DataFrame:
    return NT.dump_quality_report(lines(spark, base), DEFAULT.abstract)


# ---- graph lookups -----------------------------------------------------------------------


def subjects_with_property(spark: SparkSession, base: str) -> DataFrame:
    return G.subjects_with_property(store(spark, base), DEFAULT.abstract)


def _plan(spark: SparkSession, base: str, scope: str = "global", job: str = "relations") -> RelationPlan:
    """Relation plan over the tables in ``base`` whose shared stages are written to a fresh
    run folder."""
    out = run_folder(spark, job)
    parsed = dump(spark, base)
    parsed.write.mode("errorifexists").parquet(f"{out}/dump", compression="zstd")
    return RelationPlan(store(spark, base), spark.read.parquet(f"{out}/dump"), scope, workdir=out)


def describe_subjects(spark: SparkSession, base: str) -> DataFrame:
    return G.describe_subjects(store(spark, base), G.subjects_with_property(dump(spark, base), DEFAULT.abstract))


def describe_one(spark: SparkSession, base: str) -> DataFrame:
    return G.describe_one(store(spark, base), DEFAULT_NODE)


def inverse_lookup(spark: SparkSession, base: str) -> DataFrame:
    return G.inverse_lookup(store(spark, base))


def merge_graphs(spark: SparkSession, base: str) -> DataFrame:
    p = _plan(spark, base)
    return p.with_texts(p.merged).select(*TRIPLE_COLUMNS).distinct()


def object_labels(spark: SparkSession, base: str) -> DataFrame:
    p = _plan(spark, base)
    rows = G.object_label_rows(p.merged.drop("scope"), p.store)
    return rows.select(F.col("subj").alias("node"), F.col("obj").alias("label"), "lang").distinct()


def object_labels_types(spark: SparkSession, base: str) -> DataFrame:
    p = _plan(spark, base)
    s = p.store
    objects = p.merged.filter(F.col("obj_kind") == "iri").select(F.col("obj").alias("subj")).distinct()
    has_label = s.filter(F.col("pred") == DEFAULT.label).select("subj").distinct()
    has_type = s.filter(F.col("pred") == DEFAULT.type).select("subj").distinct()
    kept = objects.join(has_label, "subj", "left_semi").join(has_type, "subj", "left_semi")
    rows = s.filter(F.col("pred").isin(DEFAULT.label, DEFAULT.type)).join(kept, "subj", "left_semi")
    return rows.select(
        F.col("subj").alias("node"), "pred", F.col("obj").alias("value"), "lang"
    ).distinct()


def prune_unlabelled(spark: SparkSession, base: str) -> DataFrame:
    p = _plan(spark, base)
    return p.with_texts(p.pruned).select(*TRIPLE_COLUMNS).distinct()


def unlabelled_nodes(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).unlabelled.select("node", "kind")


def pick_label(spark: SparkSession, base: str) -> DataFrame:
    return G.pick_label(store(spark, base)).select("node", "label", "lang")


def pick_abstract(spark: SparkSession, base: str) -> DataFrame:
    return G.pick_abstract(dump(spark, base)).select("subj", "text", "lang")


def meaningful_relations(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).meaningful.select("subj", "obj", "obj_kind", "lang", "datatype", "relations")


def skipped_subjects(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).skipped.select("subj")


def node_types(spark: SparkSession, base: str) -> DataFrame:
    return G.node_types(store(spark, base))


def subject_page(spark: SparkSession, base: str) -> DataFrame:
    return P.subject_page(store(spark, base), 0, PAGE_SIZE)


def subject_batches(spark: SparkSession, base: str) -> DataFrame:
    return P.subject_batches(store(spark, base), PAGE_SIZE)


def relation_names(spark: SparkSession, base: str) -> DataFrame:
    return G.relation_names(store(spark, base))


def store_abstract_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge the dump's abstracts into the store and publish the merged store as the current
    version of its folder; the returned frame reads that version."""
    merged = G.store_abstract_upsert(store(spark, base), dump(spark, base))
    return spark.read.parquet(publish(spark, export_folder(spark, "store_abstract_upsert"), merged.write.parquet))


def export_store_dump(spark: SparkSession, base: str) -> DataFrame:
    """Write the store with the dump's abstracts as N-Triples text, which replaces the export
    before it.  Statements without such a form go to a table beside it (``dump_quarantine``)."""
    merged = G.store_abstract_upsert(store(spark, base), dump(spark, base))
    written = f"{run_folder(spark, 'export_store_dump')}/lines"
    NT.statement_lines(merged).write.parquet(written)
    checked = spark.read.parquet(written)
    rejected = checked.filter(~F.col("valid")).select(*TRIPLE_COLUMNS)
    publish(spark, export_folder(spark, "dump_quarantine"), rejected.write.parquet)
    lines = checked.filter("valid").select("line")
    return NT.read_dump_text(spark, publish(spark, export_folder(spark, "store_dump"), lines.write.text)).select("line")


def match_graph_pattern(spark: SparkSession, base: str, patterns: list[Pattern] = SAME_BIRTH_PLACE) -> DataFrame:
    """Answer a graph query over the store; by default, films whose director and star were born
    in the same place."""
    return match_patterns(store(spark, base), patterns)


def rank_nodes(spark: SparkSession, base: str) -> DataFrame:
    """Rank of every node of the store by the links that lead to it."""
    return ranking.rank_nodes(ranking.links(store(spark, base)))


def mine_graph_rules(spark: SparkSession, base: str) -> DataFrame:
    """Rules such as: who was born in a place has the nationality of its country."""
    out = run_folder(spark, "mine_graph_rules")

    def stage(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    return graph_rules(rule_links(store(spark, base)), stage)


# ---- dictionary and matching stages ------------------------------------------------------


def label_cloud(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).cloud.select(
        "node", "node_kind", "lang", "datatype", "label"
    )


def label_cloud_iri(spark: SparkSession, base: str) -> DataFrame:
    p = _plan(spark, base, job="label_cloud_iri")
    return EntityPlan(p.store, p.dump, workdir=p.workdir).cloud.select("node", "label")


def gazetteer(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).gazetteer.select("key", "n", *M.NODE_COLUMNS)


def label_patterns(spark: SparkSession, base: str) -> DataFrame:
    labels = store(spark, base).filter(F.col("pred") == DEFAULT.label).select(F.col("obj").alias("label")).distinct()
    return M.label_patterns(labels).select("label", "pattern", "n", "key")


def sentence_table(spark: SparkSession, base: str) -> DataFrame:
    texts = G.pick_abstract(dump(spark, base))
    return M.sentence_table(texts).select("subj", "sent_id", "tokens")


def token_table(spark: SparkSession, base: str) -> DataFrame:
    from triplespan.functions.text import tokens

    return G.pick_abstract(dump(spark, base)).select("subj", tokens("text").alias("tokens"))


def clean_tokens(spark: SparkSession, base: str) -> DataFrame:
    from triplespan.functions.text import quote_to_apostrophes

    return sentence_table(spark, base).select("subj", "sent_id", quote_to_apostrophes("tokens").alias("tokens"))


def sentence_words(spark: SparkSession, base: str) -> DataFrame:
    """Alternative splitter: Spark's locale word-break ``sentences`` (punctuation dropped)."""
    return M.sentence_words(G.pick_abstract(dump(spark, base))).withColumnRenamed("tokens", "words")


def match_candidates(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).candidates.select("subj", "sent_id", "st", "en", *M.NODE_COLUMNS)


def resolve_overlaps(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).kept.select("subj", "sent_id", "st", "en", *M.NODE_COLUMNS)


def relation_spans(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).spans.select("subj", "sent_id", "st", "en", "node", "relation")


def link_entities(spark: SparkSession, base: str) -> DataFrame:
    """Every mention in the texts with the node that it most likely means."""
    return _plan(spark, base, job="link_entities").linked


def suggest_relations(spark: SparkSession, base: str) -> DataFrame:
    """Relations that the graph lacks between subjects and nodes that their texts mention."""
    p = _plan(spark, base, job="suggest_relations")
    return suggested_relations(p.linked, p.meaningful, p.store)


def shadowed_relations(spark: SparkSession, base: str) -> DataFrame:
    """Mentions of related nodes that the relation corpus lacks.  ``relation_losses`` counts them
    per relation."""
    return _plan(spark, base, job="shadowed_relations").shadowed


def relation_losses(spark: SparkSession, base: str) -> DataFrame:
    """Per relation, the mentions of related nodes that were kept and those lost, by reason."""
    p = _plan(spark, base, job="relation_losses")
    return mention_outcomes(p.spans, p.shadowed)


def link_repeated_mentions(spark: SparkSession, base: str) -> DataFrame:
    """Later mentions of an entity by the beginning or end of the name it was given before."""
    return _plan(spark, base, job="link_repeated_mentions").repeated


def split_context(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).contexts.select(
        "subj", "sent_id", "st", "relation", "left", F.col("entity_tokens").alias("entity"), "right"
    )


def relation_rows(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).rows


# ---- corpus jobs -------------------------------------------------------------------------


def _export(spark: SparkSession, rows: DataFrame, job: str, **kw) -> DataFrame:
    """Write a corpus as tab-separated files, which replace the ones ``job`` wrote before for all
    readers of its current version, and read them back."""
    out = publish(spark, export_folder(spark, job), lambda path: write_tsv(rows, path, **kw))
    if kw.get("partition_by"):
        back = read_partitioned_relation_tsv(spark, out)
    else:
        back = read_relation_tsv(spark, out, line_breaks=False)
    # An empty context is written as "" and read back as ""; null never occurs in the export.
    return back.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in RELATION_COLUMNS])


def run_relation_job(spark: SparkSession, base: str, scope: str, job: str) -> dict[str, DataFrame]:
    """Full relation job: load the dump (statements + quarantine), extract, write the corpus
    as TSV with header (replacing earlier output) and the run report."""
    out = run_folder(spark, job)
    loaded = load_dump(spark, lines(spark, base), f"{out}/load")
    plan = RelationPlan(store(spark, base), loaded["triples"], scope, workdir=out)
    rows = _export(spark, plan.rows, job)
    metrics = plan.metrics()
    metrics.write.mode("errorifexists").json(f"{out}/metrics")
    return {"rows": rows, "metrics": spark.read.json(f"{out}/metrics"), "load": loaded["counts"]}


def extract_relations(spark: SparkSession, base: str) -> DataFrame:
    return run_relation_job(spark, base, "global", "extract_relations")["rows"]


def extract_relations_subject_scope(spark: SparkSession, base: str) -> DataFrame:
    out = run_folder(spark, "extract_relations_subject_scope")
    loaded = load_dump(spark, lines(spark, base), f"{out}/load")
    plan = RelationPlan(store(spark, base), loaded["triples"], "subject", workdir=out)
    return _export(spark, plan.rows, "extract_relations_subject_scope")


def extract_relations_batched(spark: SparkSession, base: str) -> DataFrame:
    out = run_folder(spark, "extract_relations_batched")
    plan = RelationPlan(store(spark, base), None, "page", workdir=out)
    return _export(spark, plan.rows, "extract_relations_batched", compression="gzip", partition_by="relation")


def extract_entities(spark: SparkSession, base: str) -> DataFrame:
    out = run_folder(spark, "extract_entities")
    loaded = load_dump(spark, lines(spark, base), f"{out}/load")
    plan = EntityPlan(store(spark, base), loaded["triples"], workdir=out)
    return _export(spark, plan.rows, "extract_entities")


def extract_entities_subject_scope(spark: SparkSession, base: str) -> DataFrame:
    """Named-entity corpus with one dictionary per subject: each subject's text is matched
    against its own typed objects and itself, so its rows do not depend on batching."""
    out = run_folder(spark, "extract_entities_subject_scope")
    loaded = load_dump(spark, lines(spark, base), f"{out}/load")
    plan = EntityPlan(store(spark, base), loaded["triples"], workdir=out, scope="subject")
    return _export(spark, plan.rows, "extract_entities_subject_scope")


def extraction_metrics(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).metrics()


def extract_from_text(
    spark: SparkSession, dump_files: str | list[str], triples: DataFrame, export: str, splitter: Splitter = M.sentence_table
) -> str:
    """Extract the relation corpus from N-Triples text files and a triple table, and write it to
    the folder ``export``, where it replaces the corpus before it.  Returns the path of its files."""
    out = run_folder(spark, "extract_from_text")
    loaded = load_dump(spark, spread(NT.read_dump_text(spark, dump_files)), f"{out}/load")
    plan = RelationPlan(triples, loaded["triples"], workdir=out, splitter=splitter)
    return publish(spark, export, lambda path: write_tsv(plan.rows, path))


def mine_phrases(spark: SparkSession, exports: str | list[str]) -> DataFrame:
    """Phrases that signal each relation, mined from the current corpora of some export folders."""
    folders = [exports] if isinstance(exports, str) else exports
    return relation_phrases(read_relation_tsv(spark, [current(spark, f) for f in folders], line_breaks=False))


def mine_relation_phrases(spark: SparkSession, base: str, splitter: Splitter = M.sentence_table) -> DataFrame:
    """From the dump as text files to the phrases next to a mention that signal each relation."""
    files = f"{run_folder(spark, 'mine_relation_phrases')}/dump"
    lines(spark, base).select("line").write.text(files)
    export = export_folder(spark, "mine_relation_phrases")
    extract_from_text(spark, files, store(spark, base), export, splitter)
    return mine_phrases(spark, export)


def extract_pairs_from_text(
    spark: SparkSession, dump_files: str | list[str], triples: DataFrame, export: str, splitter: Splitter = M.sentence_table
) -> DataFrame:
    """Extract the corpus of related pairs from N-Triples text files and a triple table.  It is
    written as tab-separated text to the folder ``export``, where it replaces the one before."""
    out = run_folder(spark, "extract_pairs")
    loaded = load_dump(spark, spread(NT.read_dump_text(spark, dump_files)), f"{out}/load")
    plan = RelationPlan(triples, loaded["triples"], workdir=out, splitter=splitter)
    pair_relations(plan.pairs, plan.facts, plan.all_sentences).select(*PAIR_COLUMNS).write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    publish(spark, export, lambda path: write_tsv(rows, path))
    return rows


def extract_pair_relations(spark: SparkSession, base: str, splitter: Splitter = M.sentence_table) -> DataFrame:
    """Every two mentions of one sentence that a fact joins, with the words around them."""
    files = f"{run_folder(spark, 'extract_pair_relations')}/dump"
    lines(spark, base).select("line").write.text(files)
    return extract_pairs_from_text(spark, files, store(spark, base), export_folder(spark, "extract_pair_relations"), splitter)


def discover_facts(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of entities that the store does not join, with the relation that the words between
    them signal."""
    p = _plan(spark, base, job="discover_facts")

    def stage(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{p.workdir}/{name}")
        return spark.read.parquet(f"{p.workdir}/{name}")

    return new_facts(stage("sightings", pair_sightings(p.pairs, p.all_sentences)), p.facts, stage)


def classify_relations(spark: SparkSession, base: str) -> DataFrame:
    """Relation of each mention in the texts of every fifth subject, foretold from its text by a
    model learned from the others.  The model and its accuracy per relation are saved in the
    folders ``relation_model`` and ``relation_model_accuracy``."""
    out = run_folder(spark, "classify_relations")
    extract_relations(spark, base).write.parquet(f"{out}/corpus")
    corpus = spark.read.parquet(f"{out}/corpus")
    held_out = CL.held_out_subjects(corpus)
    training = corpus.join(held_out, "subject", "left_anti")
    if training.isEmpty():
        return corpus.limit(0).withColumn("predicted", F.col("relation"))
    model = publish(spark, export_folder(spark, "relation_model"), CL.train(training).save)
    new = corpus.join(held_out, "subject", "left_semi").select(*RELATION_COLUMNS)
    CL.predict(PipelineModel.load(model), new).write.parquet(f"{out}/predicted")
    predicted = spark.read.parquet(f"{out}/predicted")
    publish(spark, export_folder(spark, "relation_model_accuracy"), CL.accuracy(predicted).write.parquet)
    return predicted


def recognise_entities(spark: SparkSession, base: str) -> DataFrame:
    """Names in the texts of every fifth subject of the named-entity corpus, each with a type, found
    from the text alone by models learned from the other subjects.  The models are saved in the
    folders ``name_tagger`` and ``name_types``, to be applied to other texts."""
    out = run_folder(spark, "recognise_entities")
    extract_entities(spark, base).write.parquet(f"{out}/corpus")
    sentence_table(spark, base).write.parquet(f"{out}/sentences")
    corpus, sentences = spark.read.parquet(f"{out}/corpus"), spark.read.parquet(f"{out}/sentences")
    held_out = CL.held_out_subjects(corpus)
    training = corpus.join(held_out, "subject", "left_anti")
    if training.isEmpty():
        return corpus.select(*RELATION_COLUMNS).limit(0)
    tagger = publish(spark, export_folder(spark, "name_tagger"), recognition.train(sentences, training).save)
    types = publish(spark, export_folder(spark, "name_types"), CL.train(training).save)
    new = sentences.join(held_out.withColumnRenamed("subject", "subj"), "subj", "left_semi")
    recognise(spark, new, tagger, types).write.parquet(f"{out}/found")
    return spark.read.parquet(f"{out}/found")


def recognise(spark: SparkSession, sentences: DataFrame, tagger: str, types: str) -> DataFrame:
    """The names in ``sentences`` (subj, sent_id, tokens) with their types, in the columns of the
    corpora, by the models saved at the paths ``tagger`` and ``types``."""
    found = recognition.find_names(PipelineModel.load(tagger), sentences)
    return CL.predict(PipelineModel.load(types), found).withColumnRenamed("predicted", "relation").select(*RELATION_COLUMNS)


# ---- corpus mining -----------------------------------------------------------------------

LEFT_SUPPORT = 0.3
RULE_CONFIDENCE = 0.8
CUSTOM_SUPPORT = 0.02
CUSTOM_CONFIDENCE = 0.2


def context_tokens(spark: SparkSession, base: str) -> DataFrame:
    return MI.with_tokens(contexts(spark, base))


def context_sets(spark: SparkSession, base: str) -> DataFrame:
    return MI.with_sets(contexts(spark, base))


def _sets(spark: SparkSession, base: str) -> DataFrame:
    """Token sets of the contexts, written once so both FP-growth fits read the same input."""
    out = run_folder(spark, "context_sets")
    MI.with_sets(contexts(spark, base)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def freq_itemsets_left(spark: SparkSession, base: str) -> DataFrame:
    return MI.frequent_itemsets(_sets(spark, base), "leftset", LEFT_SUPPORT)


def freq_itemsets_right(spark: SparkSession, base: str) -> DataFrame:
    return MI.frequent_itemsets(_sets(spark, base), "rightset", LEFT_SUPPORT)


def assoc_rules_left(spark: SparkSession, base: str) -> DataFrame:
    return MI.association_rules(_sets(spark, base), "leftset", LEFT_SUPPORT, RULE_CONFIDENCE)


def assoc_rules_right(spark: SparkSession, base: str) -> DataFrame:
    return MI.association_rules(_sets(spark, base), "rightset", LEFT_SUPPORT, RULE_CONFIDENCE)


def freq_itemsets_custom(spark: SparkSession, base: str) -> DataFrame:
    return MI.frequent_itemsets(_sets(spark, base), "leftset", CUSTOM_SUPPORT)


def assoc_rules_custom(spark: SparkSession, base: str) -> DataFrame:
    return MI.association_rules(_sets(spark, base), "leftset", CUSTOM_SUPPORT, CUSTOM_CONFIDENCE)


def mine_contexts(spark: SparkSession, base: str) -> DataFrame:
    """Mining run over the relation contexts as tab-separated files (see ``mine_export``)."""
    exported = f"{run_folder(spark, 'mine_contexts')}/contexts"
    write_tsv(contexts(spark, base).select(*RELATION_COLUMNS), exported)
    return mine_export(spark, exported)


def mine_export(spark: SparkSession, base: str) -> DataFrame:
    """Mine the tab-separated relation files in the folder ``base``, as extraction writes them.

    Token sets of both sides, frequent itemsets at support 0.3 and rules at confidence 0.8
    per side are written under one run folder; returns the itemsets."""
    out = run_folder(spark, "mine_export")
    sets = MI.with_sets(spread(read_relation_tsv(spark, base)))
    sets.write.mode("errorifexists").parquet(f"{out}/sets")
    sets = spark.read.parquet(f"{out}/sets")
    itemsets = None
    for side, col in (("left", "leftset"), ("right", "rightset")):
        model = MI.fp_growth(sets, col, LEFT_SUPPORT, RULE_CONFIDENCE)
        items = model.freqItemsets.select(
            F.lit(side).alias("side"), F.array_sort("items").alias("items"), F.col("freq").cast("bigint")
        )
        items.write.mode("errorifexists").parquet(f"{out}/itemsets/{side}")
        model.associationRules.select(
            F.array_sort("antecedent").alias("antecedent"), "consequent", "confidence", "lift", "support"
        ).write.mode("errorifexists").parquet(f"{out}/rules/{side}")
        part = spark.read.parquet(f"{out}/itemsets/{side}")
        itemsets = part if itemsets is None else itemsets.unionByName(part)
    return itemsets


def _vocab(spark: SparkSession, base: str, side: str) -> DataFrame:
    return MI.vocabulary(MI.with_tokens(contexts(spark, base)), side)


def vocabulary_left(spark: SparkSession, base: str) -> DataFrame:
    return _vocab(spark, base, "left")


def vocabulary_right(spark: SparkSession, base: str) -> DataFrame:
    return _vocab(spark, base, "right")


def count_vectors(spark: SparkSession, base: str) -> DataFrame:
    terms = MI.vocabulary_terms(_vocab(spark, base, "left"))
    t = MI.with_tokens(contexts(spark, base))
    return MI.with_count_vector(t, "left", terms, "left_counts").select(*RELATION_COLUMNS, "left_counts")


def _filtered(spark: SparkSession, base: str, side: str) -> DataFrame:
    rare = MI.rare_terms(MI.vocabulary_terms(_vocab(spark, base, side)))
    t = MI.with_tokens(contexts(spark, base))
    return t.select(*RELATION_COLUMNS, MI.remove_rare_terms(side, rare).alias(f"{side}_filtered"))


def filtered_left(spark: SparkSession, base: str) -> DataFrame:
    return _filtered(spark, base, "left")


def filtered_right(spark: SparkSession, base: str) -> DataFrame:
    return _filtered(spark, base, "right")


def dedupe_by_entity(spark: SparkSession, base: str) -> DataFrame:
    return MI.dedupe_by_entity(contexts(spark, base))


def vocabulary_report(spark: SparkSession, base: str) -> DataFrame:
    return MI.vocabulary_report(_vocab(spark, base, "left"), _vocab(spark, base, "right"))


def sample_preview(spark: SparkSession, base: str) -> DataFrame:
    return MI.sample_preview(MI.with_sets(contexts(spark, base)))


# ---- profiles ----------------------------------------------------------------------------


def relation_counts(spark: SparkSession, base: str) -> DataFrame:
    return S.relation_counts(contexts(spark, base))


def entity_relation_counts(spark: SparkSession, base: str) -> DataFrame:
    return S.entity_relation_counts(contexts(spark, base))


def top_entities_per_relation(spark: SparkSession, base: str) -> DataFrame:
    return S.top_entities_per_relation(S.entity_relation_counts(contexts(spark, base)))


def distinct_context_rows(spark: SparkSession, base: str) -> DataFrame:
    return S.distinct_context_rows(contexts(spark, base))


def approx_distinct_context_terms(spark: SparkSession, base: str) -> DataFrame:
    return S.distinct_terms(MI.with_tokens(contexts(spark, base)))


def approx_context_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return S.approx_length_quantiles(MI.with_tokens(contexts(spark, base)))


def predicate_counts(spark: SparkSession, base: str) -> DataFrame:
    return S.predicate_counts(store(spark, base))


def class_instance_counts(spark: SparkSession, base: str) -> DataFrame:
    return S.class_instance_counts(store(spark, base))


def top_linked_nodes(spark: SparkSession, base: str) -> DataFrame:
    return S.top_linked_nodes(store(spark, base))


def duplicate_triples(spark: SparkSession, base: str) -> DataFrame:
    return S.duplicate_triples(store(spark, base))


def label_coverage(spark: SparkSession, base: str) -> DataFrame:
    return S.label_coverage(store(spark, base))


def multilingual_labels(spark: SparkSession, base: str) -> DataFrame:
    return S.multilingual_labels(store(spark, base))


def orphan_abstracts(spark: SparkSession, base: str) -> DataFrame:
    return S.orphan_abstracts(dump(spark, base), store(spark, base))


def ambiguous_surface_forms(spark: SparkSession, base: str) -> DataFrame:
    return S.ambiguous_surface_forms(G.pick_label(store(spark, base)))


def entity_type_counts(spark: SparkSession, base: str) -> DataFrame:
    return S.entity_type_counts(extract_entities(spark, base))


# ---- export round trips ------------------------------------------------------------------


def tsv_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    rows = contexts(spark, base).select(*RELATION_COLUMNS)
    return read_relation_tsv(spark, publish(spark, export_folder(spark, "contexts"), lambda path: write_tsv(rows, path)))


def tsv_partitioned_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    rows = contexts(spark, base).select(*RELATION_COLUMNS)

    def write(path: str) -> None:
        write_tsv(rows, path, compression="gzip", partition_by="relation")

    return read_partitioned_relation_tsv(spark, publish(spark, export_folder(spark, "contexts_by_relation"), write))


# ---- incremental jobs --------------------------------------------------------------------


def _source(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load_triples_stream(spark: SparkSession, base: str) -> DataFrame:
    return ST.load_triples_stream(spark, _source(base, "abstract_lines"), run_folder(spark, "load_triples_stream"))


def extract_relations_stream(spark: SparkSession, base: str) -> DataFrame:
    out = run_folder(spark, "extract_relations_stream")
    return ST.extract_relations_stream(spark, _source(base, "abstract_lines"), store(spark, base), out)


def term_counts_stream(spark: SparkSession, base: str) -> DataFrame:
    return ST.term_counts_stream(spark, _source(base, "context_rows"), run_folder(spark, "term_counts_stream"))


def relation_counts_stream(spark: SparkSession, base: str) -> DataFrame:
    return ST.relation_counts_stream(spark, _source(base, "context_rows"), run_folder(spark, "relation_counts_stream"))


def relation_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per relation, the meaningful (subject, object) pairs and how many the corpus mentions."""
    from triplespan.plans.extraction import relation_coverage as coverage

    return coverage(_plan(spark, base, job="relation_coverage"))
