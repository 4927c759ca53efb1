"""Graph patterns, node ranks and the text dump on small graphs made up for the tests."""

from __future__ import annotations

from itertools import permutations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from triplespan.operators.patterns import SAME_BIRTH_PLACE, Literal, match_patterns
from triplespan.operators.ranking import links, rank_nodes
from triplespan.plans import jobs
from triplespan.sources.ntriples import parse_triples, statement_lines

TRIPLE = "subj string, pred string, obj string, obj_kind string, lang string, datatype string"


def _iri(s: str, p: str, o: str) -> tuple:
    return (s, p, o, "bnode" if o.startswith("_:") else "iri", None, None)


GRAPH = [
    *[_iri(s, "knows", o) for s, o in ("ab", "bc", "ca", "aa", "cb")],
    _iri("a", "likes", "b"), _iri("b", "likes", "_:x"), _iri("_:x", "knows", "a"), _iri("knows", "type", "a"),
    ("a", "name", "b", "literal", None, None), ("b", "name", "b", "literal", "en", None),
    ("c", "name", "b", "literal", "en", None), ("c", "name", "b", "literal", None, "t"), ("c", "name", "b", "literal", "en", None),
]
QUERIES = [
    [("?x", "knows", "?y"), ("?y", "knows", "?z"), ("?z", "knows", "?x")],
    [("?x", "knows", "?x"), ("?x", "name", "?n")],
    [("?x", "name", "?n"), ("?y", "name", "?n")],
    [("?x", "name", "?n"), ("?n", "knows", "?y")],
    [("?x", "?p", "?y"), ("?p", "type", "?x")],
    [("?x", "name", Literal("b", "en")), ("?x", "?p", "b")],
    [("?x", "likes", "?y"), ("?y", "knows", "?z"), ("a", "knows", "?x")],
]


def _plain(patterns: list[tuple]) -> list[tuple]:
    """Every choice of one statement per pattern under which each variable is one node."""
    statements = {((s, False, None, None), (p, False, None, None), (o, k == "literal", lang, t)) for s, p, o, k, lang, t in GRAPH}
    found = set()
    for chosen in product(statements, repeat=len(patterns)):
        values: dict[str, tuple] = {}
        if all(
            values.setdefault(term, node) == node
            if isinstance(term, str) and term.startswith("?")
            else node == ((term.text, True, term.lang, term.datatype) if isinstance(term, Literal) else (term, False, None, None))
            for pattern, statement in zip(patterns, chosen)
            for term, node in zip(pattern, statement)
        ):
            names = dict.fromkeys(t for p in patterns for t in p if isinstance(t, str) and t.startswith("?"))
            found.add(tuple(values[n] for n in names))
    return sorted(tuple(node[0] for node in row) for row in found)


@pytest.mark.parametrize("patterns", QUERIES)
def test_patterns_equal_a_plain_search(spark, patterns):
    store = spark.createDataFrame(GRAPH, TRIPLE)
    expected = _plain(patterns)
    assert sorted(tuple(r) for r in match_patterns(store, patterns).collect()) == expected
    for order in list(permutations(patterns))[1:3]:
        found = match_patterns(store, list(order))
        names = list(dict.fromkeys(t[1:] for p in patterns for t in p if isinstance(t, str) and t.startswith("?")))
        assert sorted(tuple(r) for r in found.select(*names).collect()) == expected


def test_patterns_join_on_shared_variables_only(spark, sf001):
    store = spark.createDataFrame(GRAPH, TRIPLE)
    with pytest.raises(ValueError):
        match_patterns(store, [("?a", "knows", "?b"), ("?c", "knows", "?d")])
    plan = match_patterns(jobs.store(spark, sf001), SAME_BIRTH_PLACE)._jdf.queryExecution().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def _exact_ranks(edges: set[tuple]) -> dict[str, float]:
    nodes = sorted({n for e in edges for n in e})
    at, size = {n: i for i, n in enumerate(nodes)}, len(nodes)
    step = np.zeros((size, size))
    for s, t in edges:
        step[at[t], at[s]] = 1.0
    leaving = step.sum(axis=0)
    step = np.where(leaving > 0, step / np.maximum(leaving, 1), 1 / size)
    ranks = np.linalg.solve(np.eye(size) - 0.85 * step, np.full(size, 0.15 / size))
    return dict(zip(nodes, ranks))


def test_ranks_equal_the_exact_solution(spark, sf001):
    # A hub and its leaves that point at each other, a chain, a ring, a node linked to itself.
    rows = [_iri(f"leaf{i}", "p", "hub") for i in range(30)] + [_iri("hub", "p", f"leaf{i}") for i in range(30)]
    rows += [_iri(f"c{i}", "p", f"c{i + 1}") for i in range(12)] + [_iri(f"r{i}", "q", f"r{(i + 1) % 5}") for i in range(5)]
    rows += [_iri("self", "p", "self"), _iri("c3", "p", "_:b"), _iri("c3", "q", "_:b"), _iri("hub", "p", "c0"), _iri("c0", "p", "r0")]
    made_up = spark.createDataFrame(rows + rows[:9], TRIPLE)
    for edges in (links(made_up), links(jobs.store(spark, sf001))):
        exact = _exact_ranks({tuple(r) for r in edges.collect()})
        found = {r.node: r["rank"] for r in rank_nodes(edges).collect()}
        assert found.keys() == exact.keys() and abs(sum(found.values()) - 1) < 1e-9
        assert max(abs(found[n] / exact[n] - 1) for n in exact) < 1e-3
    assert rank_nodes(links(made_up.limit(0))).count() == 0


def test_statements_survive_their_text_form(spark, odd):
    # Literals and names as they hardly occur, made up to break the text form.
    texts = ['say "hi"\\', "two\nlines\r\n", "tab\t \\u0041 \\n", "", "Ünï\U0001f600\x0b\x85 ", " x . "]
    good = [("s", "p", t, "literal", lang, None) for t in texts for lang in (None, "en", "de-AT")]
    good += [("_:b", "p", "_:c.d", "bnode", None, None), ("s", "p", "_x", "iri", None, None), ("s", "p", "1", "literal", None, "int")]
    bad = [
        ("s t", "p", "o", "iri", None, None), ("s", "p", "a{b", "iri", None, None), ("s", "p", "x", "literal", "en", "int"),
        ("s", "p", "x", "literal", "en_US", None), ("s", "p", "x", "literal", "", None), ("_:a b", "p", "o", "iri", None, None),
        ("s", "p", "_:a b", "bnode", None, None), ("s", "p", "o", "iri", "en", None), ("s", "p^", "o", "iri", None, None),
        ("s", "p", "x", "literal", None, "a`b"), ("s", "p", "o\\", "iri", None, None),
    ]
    checked = statement_lines(spark.createDataFrame(good + bad, TRIPLE)).cache()
    assert {tuple(r)[:6] for r in checked.filter("valid").collect()} == set(good)
    assert all("\n" not in r.line and "\r" not in r.line for r in checked.filter("valid").collect())
    assert {tuple(r) for r in parse_triples(checked.filter("valid")).collect()} == set(good)

    written = parse_triples(jobs.export_store_dump(spark, odd))
    merged = jobs.store_abstract_upsert(spark, odd)
    assert written.exceptAll(merged).isEmpty()
    left = merged.exceptAll(written)
    assert left.exceptAll(statement_lines(merged).filter(~F.col("valid")).select(*left.columns)).isEmpty()
