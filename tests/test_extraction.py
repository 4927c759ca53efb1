"""Extraction plans against the plain-Python rules, on hand-made graphs and on the small
test tables, plus invariants that must hold for any input."""

from __future__ import annotations

import collections

import pandas as pd
import pytest
from brute_force import relation_corpus
from pyspark.sql import functions as F

from triplespan.plans import jobs
from triplespan.plans.extraction import RelationPlan
from triplespan.session import run_folder
from triplespan.sources.ntriples import parse_triples

R = "http://kb.invalid/resource/"
O = "http://kb.invalid/ontology/"
LABEL = "http://www.w3.org/2000/01/rdf-schema#label"
TRIPLE = "subj string, pred string, obj string, obj_kind string, lang string, datatype string"


def _abstract(subj: str, text: str, lang: str = "en") -> str:
    return f'<{R}{subj}> <{O}abstract> "{text}"@{lang} .'


def _label(node: str, text: str, lang: str | None = "en"):
    return (R + node, LABEL, text, "literal", lang, None)


def _rel(s: str, p: str, o: str):
    return (R + s, O + p, R + o, "iri", None, None)


def _run(spark, lines, store, scope="global"):
    ldf = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")
    sdf = spark.createDataFrame(store, TRIPLE)
    plan = RelationPlan(sdf, parse_triples(ldf), scope, workdir=run_folder(spark, "test"))
    return collections.Counter(tuple(r) for r in plan.rows.collect())


def test_shadowing_by_longer_label(spark):
    # A relates to York; B (same scope) relates to New York; A's text says "New York".
    lines = [_abstract("A", "A was born in New York."), _abstract("B", "B is in New York.")]
    store = [
        _label("A", "A"), _label("B", "B"), _label("York", "York"), _label("New_York", "New York"),
        _rel("A", "birthPlace", "York"), _rel("B", "location", "New_York"),
    ]
    global_rows = _run(spark, lines, store, "global")
    assert not any(r[4] == R + "A" and r[1] == "York" for r in global_rows)
    subject_rows = _run(spark, lines, store, "subject")
    assert (("A was born in New", "York", ".", "birthPlace", R + "A")) in subject_rows
    assert global_rows == collections.Counter(relation_corpus(lines, store, "global"))
    assert subject_rows == collections.Counter(relation_corpus(lines, store, "subject"))


def test_same_surface_form_smallest_node_wins(spark):
    lines = [_abstract("A", "A met Paris.")]
    store = [
        _label("A", "A"), _label("Paris_1", "Paris"), _label("Paris_2", "Paris (town)"),
        _rel("A", "spouse", "Paris_2"), _rel("A", "hometown", "Paris_1"),
    ]
    rows = _run(spark, lines, store)
    assert rows == collections.Counter({("A met", "Paris", ".", "hometown", R + "A"): 1})


def test_case_insensitive_match_keeps_text_case(spark):
    lines = [_abstract("A", "A plays ROCK music. A plays rock.")]
    store = [_label("A", "A"), _label("Rock", "Rock (genre)"), _rel("A", "genre", "Rock")]
    rows = _run(spark, lines, store)
    assert rows[("A plays", "ROCK", "music .", "genre", R + "A")] == 1
    assert rows[("A plays", "rock", ".", "genre", R + "A")] == 1


def test_unlabelled_subject_yields_nothing(spark):
    lines = [_abstract("A", "A was born in Rome.")]
    store = [_label("Rome", "Rome"), _rel("A", "birthPlace", "Rome")]
    assert _run(spark, lines, store) == collections.Counter()


def _tables(base):
    lines = pd.read_parquet(f"{base}/abstract_lines.parquet")["line"].tolist()
    st = pd.read_parquet(f"{base}/kg_triples.parquet")
    cols = ["subj", "pred", "obj", "obj_kind", "lang", "datatype"]
    store = [tuple(None if v is None or (isinstance(v, float)) else v for v in r) for r in st[cols].itertuples(index=False)]
    return lines, store


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_relation_corpus_matches_rules(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    lines, store = _tables(base)
    want = collections.Counter(relation_corpus(lines, store, "global"))
    got = collections.Counter(tuple(r) for r in jobs.extract_relations(spark, base).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_subject_scope_matches_rules(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    lines, store = _tables(base)
    want = collections.Counter(relation_corpus(lines, store, "subject"))
    got = collections.Counter(tuple(r) for r in jobs.extract_relations_subject_scope(spark, base).collect())
    assert got == want


def test_result_does_not_depend_on_partitioning(spark, sf001):
    base = sf001
    one = RelationPlan(
        jobs.store(spark, base).repartition(1), jobs.dump(spark, base).repartition(1), workdir=run_folder(spark, "t")
    ).rows
    many = RelationPlan(
        jobs.store(spark, base).repartition(13), jobs.dump(spark, base).repartition(7), workdir=run_folder(spark, "t")
    ).rows
    assert collections.Counter(map(tuple, one.collect())) == collections.Counter(map(tuple, many.collect()))


def test_spans_never_overlap_and_contexts_rebuild_sentence(spark, sf001):
    plan = jobs._plan(spark, sf001)
    kept = plan.kept.collect()
    by_sentence = collections.defaultdict(list)
    for r in kept:
        by_sentence[(r.subj, r.sent_id)].append((r.st, r.en))
    for spans in by_sentence.values():
        spans.sort()
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
    ctx = plan.contexts.join(plan.sentences.select("subj", "sent_id", "tokens"), ["subj", "sent_id"])
    bad = ctx.filter(F.concat("left", "entity_tokens", "right") != F.col("tokens")).count()
    assert bad == 0


def test_metrics_are_consistent(spark, sf001):
    m = jobs.extraction_metrics(spark, sf001).first()
    rows = jobs.extract_relations(spark, sf001).count()
    assert m.rows == rows
    assert m.labelled <= m.subjects
    assert m.sentences_with_relation <= m.sentences
    assert m.skipped <= m.labelled


def test_entities_have_labelled_types(spark, sf001):
    rows = jobs.extract_entities(spark, sf001)
    types = {r.type_name for r in jobs.node_types(spark, sf001).collect()}
    assert rows.count() > 0
    assert {r.relation for r in rows.select("relation").distinct().collect()} <= types


def test_batched_pages_cover_all_subjects(spark, sf001):
    pages = jobs.subject_batches(spark, sf001)
    n = jobs.subjects_with_property(spark, sf001).count()
    positions = sorted(r.position for r in pages.collect())
    assert positions == list(range(n))
    assert jobs.extract_relations_batched(spark, sf001).count() > 0


def test_describe_one_drops_unlabelled_resources(spark):
    from triplespan.operators.graph import describe_one

    store = spark.createDataFrame(
        [_label("A", "A"), _rel("A", "team", "T"), _label("T", "T"), _rel("A", "team", "U"), _rel("B", "team", "T")],
        TRIPLE,
    )
    got = {(r.subj, r.obj) for r in describe_one(store, R + "A").collect()}
    assert got == {(R + "A", "A"), (R + "A", R + "T"), (R + "T", "T")}
    # B has no label, so its own statements go; the label of its object stays.
    assert [(r.subj, r.obj) for r in describe_one(store, R + "B").collect()] == [(R + "T", "T")]
    assert describe_one(store, R + "unknown").count() == 0


def test_relation_coverage_counts(spark, sf001):
    plan = jobs._plan(spark, sf001)
    from triplespan.plans.extraction import relation_coverage

    cov = {r.relation: (r.pairs, r.mentioned) for r in relation_coverage(plan).collect()}
    spans = {(r.subj, r.node, r.node_kind, r.lang, r.datatype, r.relation) for r in plan.spans.collect()}
    per_rel = collections.Counter(s[-1] for s in spans)
    assert {k: v[1] for k, v in cov.items() if v[1]} == dict(per_rel)
    assert all(m <= p for p, m in cov.values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_entity_corpus_matches_rules(spark, data_root, folder):
    from brute_force import entity_corpus

    base = f"{data_root}/{folder}"
    lines, store = _tables(base)
    want = collections.Counter(entity_corpus(lines, store))
    got = collections.Counter(tuple(r) for r in jobs.extract_entities(spark, base).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_paged_corpus_matches_rules(spark, data_root, folder):
    from brute_force import page_corpus

    base = f"{data_root}/{folder}"
    _, store = _tables(base)
    want = collections.Counter(page_corpus(store))
    got = collections.Counter(tuple(r) for r in jobs.extract_relations_batched(spark, base).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_entity_corpus_subject_scope_matches_rules(spark, data_root, folder):
    from brute_force import entity_corpus

    base = f"{data_root}/{folder}"
    lines, store = _tables(base)
    want = collections.Counter(entity_corpus(lines, store, "subject"))
    got = collections.Counter(tuple(r) for r in jobs.extract_entities_subject_scope(spark, base).collect())
    assert got == want


def test_entity_subject_scope_uses_only_own_objects(spark):
    # Two subjects; only A relates to X, but B's text names X too.  With one dictionary
    # per subject, B's mention of X is not tagged; A's own name is.
    T = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
    lines = [_abstract("A", "Alpha met Xeno here."), _abstract("B", "Beta saw Xeno there.")]
    store = [
        _label("A", "Alpha"), _label("B", "Beta"), _label("X", "Xeno"), _label("Person", "Person"),
        _rel("A", "knows", "X"),
        (R + "X", T, R + "Person", "iri", None, None),
        (R + "A", T, R + "Person", "iri", None, None),
        (R + "B", T, R + "Person", "iri", None, None),
    ]
    from triplespan.plans.extraction import EntityPlan

    ldf = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")
    sdf = spark.createDataFrame(store, TRIPLE)
    rows = {}
    for scope in ("global", "subject"):
        plan = EntityPlan(sdf, parse_triples(ldf), workdir=run_folder(spark, "test"), scope=scope)
        rows[scope] = collections.Counter(tuple(r) for r in plan.rows.collect())
    xeno_b = ("Beta saw", "Xeno", "there .", "Person", R + "B")
    assert rows["global"][xeno_b] == 1
    assert rows["subject"][xeno_b] == 0
    assert rows["subject"][("", "Alpha", "met Xeno here .", "Person", R + "A")] == 1
    assert rows["subject"][("Alpha met", "Xeno", "here .", "Person", R + "A")] == 1


def test_compact_sentence_ids_give_the_same_candidates(spark, sf001):
    plan = RelationPlan(jobs.store(spark, sf001), jobs.dump(spark, sf001), workdir=run_folder(spark, "t"))
    from triplespan.operators import matching as M

    with_ids = plan.sentences
    assert "sid" in with_ids.columns
    assert with_ids.select("sid").distinct().count() == with_ids.count()
    plain = with_ids.drop("sid")
    compact = M.match_candidates(with_ids, plan.gazetteer, plan.max_window)
    direct = M.match_candidates(plain, plan.gazetteer, plan.max_window)
    got = collections.Counter(map(tuple, compact.collect()))
    assert got == collections.Counter(map(tuple, direct.collect()))
    assert sum(got.values()) > 0


def test_overlap_components(spark):
    from triplespan.operators.matching import overlap_components

    # One sentence: [1,3] and [2,5] overlap, [5,5] touches [2,5], [7,8] stands alone.
    rows = [("s", 1, 1, 3), ("s", 1, 2, 5), ("s", 1, 5, 5), ("s", 1, 7, 8), ("s", 2, 1, 1)]
    df = spark.createDataFrame(rows, "subj string, sent_id int, st int, en int")
    got = {(r["sent_id"], r["st"], r["en"]): r["comp"] for r in overlap_components(df).collect()}
    assert got == {(1, 1, 3): 1, (1, 2, 5): 1, (1, 5, 5): 1, (1, 7, 8): 2, (2, 1, 1): 1}
