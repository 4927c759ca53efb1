"""Mining operators against brute-force counts on hand-made and small test rows."""

from __future__ import annotations

import collections
import itertools
import math

from pyspark.sql import functions as F

from triplespan.functions.contexts import context_tokens
from triplespan.operators import mining as MI
from triplespan.operators.stats import distinct_terms
from triplespan.plans import jobs

COLS = "leftcsv string, entity string, rightcsv string, relation string, subject string"


def _ctx(spark, rows):
    return spark.createDataFrame(rows, COLS)


def _brute_itemsets(transactions, support):
    need = math.ceil(support * len(transactions))
    items = sorted({i for t in transactions for i in t})
    out = {}
    for k in range(1, len(items) + 1):
        found = False
        for combo in itertools.combinations(items, k):
            f = sum(1 for t in transactions if set(combo) <= t)
            if f >= need:
                out[combo] = f
                found = True
        if not found:
            break
    return out


ROWS = [
    ("a b c", "X", "c d", "r1", "s1"),
    ("a b", "X", "d", "r1", "s2"),
    ("a  c", "Y", None, "r2", "s1"),
    ("b c c", "Y", "", "r2", "s3"),
    (None, "Z", "d d e", "r1", "s3"),
    ("a b c", "X", "c d", "r1", "s1"),
    (" a", None, "e", "r3", "s4"),
]


def test_itemsets_and_rules_match_brute_force(spark):
    sets = MI.with_sets(_ctx(spark, ROWS))
    transactions = [set(r.leftset) for r in sets.collect()]
    want = _brute_itemsets(transactions, 0.3)
    got = {tuple(r.items): r.freq for r in MI.frequent_itemsets(sets, "leftset", 0.3).collect()}
    assert got == want
    n = len(transactions)
    rules = {
        (tuple(r.antecedent), tuple(r.consequent)): (r.confidence, r.lift, r.support)
        for r in MI.association_rules(sets, "leftset", 0.3, 0.5).collect()
    }
    expect = {}
    for items, f in want.items():
        if len(items) < 2:
            continue
        for c in items:
            ante = tuple(i for i in items if i != c)
            conf = f / want[ante]
            if conf >= 0.5:
                expect[(ante, (c,))] = (conf, conf * n / want[(c,)], f / n)
    assert rules.keys() == expect.keys()
    for k, v in expect.items():
        assert all(abs(a - b) < 1e-9 for a, b in zip(rules[k], v))


def test_vocabulary_ties_and_rare_part(spark):
    rows = [("b a c", "e", "", "r", "s"), ("a b", "e", "", "r", "s"), ("d e f g", "e", "", "r", "s")]
    t = MI.with_tokens(_ctx(spark, rows))
    v = MI.vocabulary(t, "left").orderBy("rank").collect()
    assert [(r.term, r["count"], r["rank"]) for r in v] == [
        ("a", 2, 1), ("b", 2, 2), ("c", 1, 3), ("d", 1, 4), ("e", 1, 5), ("f", 1, 6), ("g", 1, 7),
    ]
    terms = [r.term for r in v]
    assert MI.rare_terms(terms) == ["e", "f", "g"]  # ranks above floor(0.7 * 7) = 4


def test_vocabulary_cut_at_hundred(spark):
    rows = [(" ".join(f"w{i:03d}" for i in range(150)), "e", "", "r", "s")]
    v = MI.vocabulary(MI.with_tokens(_ctx(spark, rows)), "left")
    assert v.count() == 100
    assert v.filter("rank = 100").first().term == "w099"


def test_count_vectors_and_filter(spark):
    rows = [("a a B x", "e", "", "r", "s"), (None, "e", "", "r", "s")]
    t = MI.with_tokens(_ctx(spark, rows))
    got = [r.c for r in MI.with_count_vector(t, "left", ["a", "b"], "c").collect()]
    assert got == [{"a": 2}, {}]
    kept = [r.f for r in t.select(MI.remove_rare_terms("left", ["b"]).alias("f")).collect()]
    assert kept == [["a", "a", "x"], []]


def test_dedupe_by_entity_keeps_whole_rows(spark):
    df = _ctx(spark, ROWS)
    out = MI.dedupe_by_entity(df).collect()
    assert len(out) == len({r[1] for r in ROWS})
    originals = set(ROWS)
    assert all(tuple(r) in originals for r in out)


def test_sample_is_bernoulli_subset(spark, data_root):
    base = f"{data_root}/sf0.01"
    sets = MI.with_sets(jobs.contexts(spark, base))
    n = sets.count()
    sample = MI.sample_preview(sets)
    k = sample.count()
    assert abs(k - 0.2 * n) <= 4 * math.sqrt(0.16 * n) + 1
    src = collections.Counter(tuple(map(str, r)) for r in sets.collect())
    got = collections.Counter(tuple(map(str, r)) for r in sample.collect())
    assert all(got[k] <= src[k] for k in got)


def test_custom_itemsets_on_table_match_brute_force(spark, sf001):
    sets = jobs._sets(spark, sf001)
    transactions = [set(r.leftset) for r in sets.collect()]
    need = math.ceil(0.02 * len(transactions))
    got = {tuple(r.items): r.freq for r in jobs.freq_itemsets_custom(spark, sf001).collect()}
    # Every reported set really has that support, and every frequent single item is reported.
    for items, f in got.items():
        assert f == sum(1 for t in transactions if set(items) <= t) and f >= need
    singles = collections.Counter(i for t in transactions for i in t)
    assert {(i,) for i, c in singles.items() if c >= need} == {k for k in got if len(k) == 1}


def test_distinct_terms_and_trailing_blanks(spark):
    rows = spark.createDataFrame(
        [("r", "a b \n", "x"), ("r", "a  ", None), ("q", None, "y y")], "relation string, l string, r string"
    ).select("relation", context_tokens("l").alias("left"), context_tokens("r").alias("right"))
    assert rows.first()["left"] == ["a", "b", "\n"]
    found = {r.relation: (r.left_terms, r.right_terms) for r in distinct_terms(rows).collect()}
    assert found == {"r": (3, 1), "q": (0, 1)}


def test_larger_inputs_have_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(MI, "PARTITION_ROWS", 10)
    seen = []
    monkeypatch.setattr(MI, "spread", lambda df, parts: seen.append(parts) or df)
    rows = spark.range(0, 200, 1, 1).select(F.array(F.lit("a"), F.col("id").cast("string")).alias("items"))
    assert [tuple(r) for r in MI.frequent_itemsets(rows, "items", 0.5).collect()] == [(["a"], 200)]
    assert seen == [20]
