"""Profiles and lookups against their DuckDB reference SQL on the same tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from triplespan.operators import graph, mining, pages, rules, stats
from triplespan.plans import jobs

CASES = {
    "mine_graph_rules": rules.GRAPH_RULES_SQL,
    "subjects_with_property": graph.SUBJECTS_WITH_PROPERTY_SQL,
    "pick_label": graph.PICK_LABEL_SQL,
    "node_types": graph.NODE_TYPES_SQL,
    "inverse_lookup": graph.INVERSE_LOOKUP_SQL,
    "relation_names": graph.RELATION_NAMES_SQL,
    "subject_page": pages.SUBJECT_PAGE_SQL,
    "subject_batches": pages.SUBJECT_BATCHES_SQL,
    "vocabulary_left": mining.VOCABULARY_LEFT_SQL,
    "vocabulary_right": mining.VOCABULARY_RIGHT_SQL,
    "relation_counts": stats.RELATION_COUNTS_SQL,
    "entity_relation_counts": stats.ENTITY_RELATION_COUNTS_SQL,
    "top_entities_per_relation": stats.TOP_ENTITIES_PER_RELATION_SQL,
    "distinct_context_rows": stats.DISTINCT_CONTEXT_ROWS_SQL,
    "predicate_counts": stats.PREDICATE_COUNTS_SQL,
    "duplicate_triples": stats.DUPLICATE_TRIPLES_SQL,
    "class_instance_counts": stats.CLASS_INSTANCE_COUNTS_SQL,
    "label_coverage": stats.LABEL_COVERAGE_SQL,
    "top_linked_nodes": stats.TOP_LINKED_NODES_SQL,
    "multilingual_labels": stats.MULTILINGUAL_LABELS_SQL,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(base: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    for t in ("abstract_lines", "kg_triples", "context_rows"):
        con.execute(f"create view {t} as select * from read_parquet('{base}/{t}.parquet')")
    rel = con.execute(f"select {', '.join(columns)} from ({sql})")
    return sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, base)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)
    assert got == _duck(base, CASES[name], df.columns)
