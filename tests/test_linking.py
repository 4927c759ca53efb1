"""Links between texts and graph, against the plain-Python rules on made-up graphs and small tables."""

from __future__ import annotations

from collections import Counter

import pytest
from brute_force import Mentions, Pairs
from test_extraction import TRIPLE, O, R, _abstract, _label, _rel, _tables

from triplespan.operators.linking import mention_outcomes, suggested_relations
from triplespan.operators.pairs import new_facts, pair_relations, pair_sightings
from triplespan.operators.repeats import short_forms
from triplespan.plans import jobs
from triplespan.plans.extraction import RelationPlan
from triplespan.session import run_folder
from triplespan.sources.ntriples import parse_triples

TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"


def _check(plan: RelationPlan, rules: Mentions) -> None:
    linked = [tuple(r) for r in plan.linked.collect()]
    assert len(linked) == plan.kept.count() and set(linked) == rules.linked()
    suggested = [tuple(r) for r in suggested_relations(plan.linked, plan.meaningful, plan.store).collect()]
    assert len(suggested) == len(set(suggested)) and set(suggested) == rules.suggested()
    shadowed = [tuple(r) for r in plan.shadowed.collect()]
    assert len(shadowed) == len(set(shadowed)) and set(shadowed) == rules.shadowed()
    counts = {r.relation: r for r in mention_outcomes(plan.spans, plan.shadowed).collect()}
    assert sum(r.kept for r in counts.values()) == plan.spans.count()
    assert sum(r.lost_to_tie + r.lost_to_overlap for r in counts.values()) == len(shadowed)


def _type(node: str, name: str):
    return (R + node, TYPE, O + name, "iri", None, None)


def test_ambiguous_names(spark):
    lines = [
        _abstract("Ann", "Ann met Bo in York. Bo lives in New York, not far from Kim."),
        _abstract("Bo_1", "Bo knows Ann and Kim, and 1990 was long ago."),
        _abstract("Cy", "Cy likes Bo. Kim Lee and Kim sang in York."),
        _abstract("Di", "Di wrote Kim. Bo helped."),
    ]
    people = ["Ann", "Bo_1", "Bo_2", "Bo_3", "Cy", "Di", "Kim_1", "Kim_2", "Kim_Lee"]
    store = [_label(p, p.split("_")[0] if p[-1].isdigit() else p.replace("_", " ")) for p in people]
    store += [_label("York", "York"), _label("New_York", "New York"), _label("Hub", "Hub"), _label("Old_York", "York (old)")]
    store += [(O + c, "http://www.w3.org/2000/01/rdf-schema#label", c, "literal", "en", None) for c in ("Person", "Place")]
    store += [_type(p, "Person") for p in people] + [_type(p, "Place") for p in ("York", "New_York", "Old_York", "Hub")]
    store += [_rel(p, "birthPlace", "Hub") for p in ("Cy", "Bo_2", "Kim_2", "Kim_1", "Ann")]
    store += [
        _rel("Ann", "spouse", "Bo_3"),
        _rel("Ann", "residence", "York"),
        _rel("Ann", "residence", "Old_York"),
        _rel("Bo_1", "friend", "Kim_1"),
        _rel("Bo_1", "friend", "Kim_2"),
        _rel("Bo_1", "team", "New_York"),
        _rel("Cy", "team", "Kim_Lee"),
        _rel("Cy", "friend", "Kim_1"),
        _rel("Di", "friend", "Bo_2"),
        _rel("Di", "friend", "Kim_2"),
        _rel("Bo_2", "friend", "Kim_2"),
        (R + "Bo_1", O + "year", "1990", "literal", None, "http://www.w3.org/2001/XMLSchema#gYear"),
        (R + "Cy", O + "year", "1990", "literal", None, None),
        (R + "Cy", O + "year", "1990", "literal", "en", None),
    ]
    dump = parse_triples(spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string"))
    plan = RelationPlan(spark.createDataFrame(store + store[:5], TRIPLE), dump, workdir=run_folder(spark, "test"))
    rules = Mentions(lines, store)
    assert {r[9] for r in rules.shadowed()} == {"tie", "overlap"} and len({r[4] for r in rules.linked() if "Bo" in r[4]}) == 3
    _check(plan, rules)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_small_tables(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    _check(jobs._plan(spark, base), Mentions(*_tables(base)))


def _check_pairs(plan: RelationPlan, rules: Pairs) -> None:
    rows = [tuple(r) for r in pair_relations(plan.pairs, plan.facts, plan.all_sentences).collect()]
    assert Counter(rows) == Counter(rules.relations())
    sightings = plan._stage("sightings", pair_sightings(plan.pairs, plan.all_sentences))
    found = [tuple(r) for r in new_facts(sightings, plan.facts).collect()]
    assert len(found) == len(set(found)) and set(found) == rules.unknown()


def test_short_names_and_pairs(spark):
    lines = [
        _abstract("Ann", "Ann Lee studied at The University of Minnesota. Minnesota liked Lee. The University of Bern is old. A university of Ann."),
        _abstract("Bo", "Lee came first. Bo Lee met Ann Lee in Bern, and Lee sang. Bo Lee met Cy Lee."),
        _abstract("Cy", "Bern is in 1990. Cy Lee met Ann Lee. Cy Lee met Ann Lee. Cy Lee met Bo Lee."),
        _abstract("Nobody", "Bo Lee met Ann Lee in 1990."),
    ]
    names = {"Ann": "Ann Lee", "Bo": "Bo Lee", "Cy": "Cy Lee", "UM": "The University of Minnesota", "UB": "University of Bern", "Bern": "Bern"}
    store = [_label(node, name) for node, name in names.items()]
    store += [_rel("Ann", "school", "UM"), _rel("Ann", "school", "UB"), _rel("Bo", "friend", "Ann"), _rel("Bo", "spouse", "Ann")]
    store += [_rel("Cy", "home", "Bern"), _rel("Ann", "friend", "Ann"), (R + "Cy", O + "born", "1990", "literal", None, None)]
    store += [(R + "Bo", O + "born", "1990", "literal", None, None), (R + "Bo", O + "age", "1990", "literal", "en", None)]
    dump = parse_triples(spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string"))
    plan = RelationPlan(spark.createDataFrame(store + store[:5], TRIPLE), dump, workdir=run_folder(spark, "test"))
    repeated = [tuple(r) for r in plan.repeated.collect()]
    assert len(repeated) == len(set(repeated)) and set(repeated) == Mentions(lines, store).repeated()
    assert {(r[1], r[2], r[4]) for r in repeated if r[0] == R + "Bo"} == {(2, 10, R + "Ann")}
    rules = Pairs(lines, store)
    assert rules.relations() and rules.unknown()
    _check_pairs(plan, rules)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_short_names_and_pairs_of_small_tables(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    tables = _tables(base)
    plan = jobs._plan(spark, base)
    repeated = [tuple(r) for r in plan.repeated.collect()]
    assert len(repeated) == len(set(repeated)) and set(repeated) == Mentions(*tables).repeated()
    _check_pairs(plan, Pairs(*tables))


def test_names_of_one_word_have_no_short_forms(spark):
    rows = [("", "s", 1, st, st + name.count(" "), name) for st, name in ((1, "the"), (2, "ann"), (4, "the bank of bern"))]
    full = spark.createDataFrame(rows, "scope string, subj string, sent_id int, st int, en int, key string")
    assert {(r.name, r.key) for r in short_forms(full).collect()} == {
        ("the bank of bern", form) for form in ("bank", "bank of", "bank of bern", "of bern", "bern")
    }
