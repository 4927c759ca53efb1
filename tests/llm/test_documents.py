"""The document operators against brute force, on small tables made up for the tests.

``ODD`` holds what real tables hold now and then: null texts, languages and ids, empty and
very long texts, and repeated rows; ``odd_docs`` adds a column that clashes with an inner name."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from triplespan.llm import benchmarks, fingerprints, language, lines, mixing, perplexity, shards, simhash, tokens, toxicity
from triplespan.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG = " ".join(f"w{i % 977}" for i in range(30_000))
ODD = [
    (1, None, "en", "a", None),
    (2, "", None, "a", 0),
    (3, "one two three four five six", "en", None, 27),
    (4, "one two three four five six", "en", "a", 27),
    (4, "one two three four five six", "en", "a", 27),
    (5, LONG, "en", "b", len(LONG)),
    (6, "\n\n \t\n", "de", "b", 5),
    (7, "12 34 !?", "de", "b", 8),
    (None, "ein Text ohne Nummer", "de", "b", 20),
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, SCHEMA).withColumn("size", F.lit("x")).withColumn("part", F.lit(0))


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components(spark):
    chain = [(i, i + 1) for i in range(10, 40)] + [(3, 90), (90, 91), (5, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 41)} | {3: 3, 90: 3, 91: 3, 5: 5}


def test_near_copies_equal_brute_force(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", 3)
    base = [f"u{i}" for i in range(300)]
    copies = [(100 + k, " ".join(base[:k] + ["X"] + base[k + 1 :]), "en", "a", 0) for k in range(0, 300, 5)]
    docs = odd_docs.select(*no_docs.columns).unionByName(spark.createDataFrame(copies, SCHEMA))
    rows = [r for r in simhash.near_copies(docs).collect() if r.doc_id is not None]
    prints = [int(r.fingerprint, 16) for r in rows]
    group = [r.doc_id for r in rows]
    for _ in rows:
        new = [min(g for g, q in zip(group, prints) if (p ^ q).bit_count() <= 2) for p in prints]
        if new == group:
            break
        group = new
    assert [r.component_id for r in rows] == group and len(set(group)) < len(rows)
    assert {r.fingerprint for r in rows if r.doc_id in (1, 2, 6)} == {"0" * 16}
    assert simhash.near_copies(no_docs).count() == 0


def test_token_counts_equal_the_library(odd_docs, no_docs, spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [" a", "a ", "  a  b\n\n c", "\n", " \n ", "<s> x</s>", "▁▁ a▁b", "é中\U0001f600\t x", "a" * 5000]
    docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in enumerate(texts, 50)], SCHEMA)
    docs = docs.unionByName(odd_docs.select(*no_docs.columns))
    expected = Counter((r.doc_id, len(library.encode(r.text or ""))) for r in docs.collect())
    assert Counter((r.doc_id, r.n_tokens) for r in tokens.count_tokens(docs, path).collect()) == expected


def test_repeated_lines(spark, odd_docs, no_docs):
    docs = [(1, "a\nb\nc\nd\ne"), (2, "x\nb\nc\nd\ny"), (3, "r\n" * 6 + "r"), (4, "b\nc\nd"), (5, "a\nb"), (6, "a\nb")]
    table = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in docs], SCHEMA)
    found = {r.doc_id: (r.text, r.removed_lines) for r in lines.drop_repeated_lines(table).collect()}
    assert found == {1: (docs[0][1], 0), 2: ("x\ny", 3), 3: ("r\nr\nr", 4), 4: ("", 3), 5: ("a\nb", 0), 6: ("", 2)}
    blank = [(1, "a\r\n\r\n\r\n\r\nb"), (2, "c\r\n\r\n\t\r\n\r\n\r\n\r\nd")]
    kept = lines.drop_repeated_lines(spark.createDataFrame([(i, t, "en", "a", 0) for i, t in blank], SCHEMA))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == blank
    # The text of document 3 comes again as document 4, which two equal rows hold.
    expected = Counter("" if r[0] == 4 else r[1] for r in ODD)
    assert Counter(r.text for r in lines.drop_repeated_lines(odd_docs).collect()) == expected
    assert lines.drop_repeated_lines(no_docs).count() == 0


def test_benchmark_items(spark, odd_docs, no_docs):
    item = " ".join(f"q{i}" for i in range(40))
    near = item.replace("q20", "other")
    docs = [(10, f"Before it, {item.upper()}! And after."), (11, f"some words {near} more"), (12, " ".join(f"q{i}" for i in range(15)))]
    table = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in docs], SCHEMA).unionByName(odd_docs.select(*no_docs.columns))
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (1, item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.start) for r in benchmarks.find_items(table, items).collect()}
    # One changed word of 40 changes 5 of 36 shingles: 31 / 41 is below the similarity.
    assert found == {(10, 1, 2)}
    # Without an id, a document goes by its own text only.
    more = table.unionByName(table.filter("doc_id = 10").withColumn("doc_id", F.lit(None).cast("long")))
    kept = benchmarks.drop_contaminated(more, items)
    assert kept.count() == table.count() - 1 and kept.filter("doc_id is null").count() == 1
    assert benchmarks.find_items(no_docs, items).count() == 0


def test_near_copies_broadcast_no_table(spark, odd_docs, capsys):
    simhash.near_copies(odd_docs).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_near_copies_of_items_equal_brute_force(spark):
    def shingles(words: list[str]) -> Counter:
        return Counter(zip(*(words[k:] for k in range(5))))

    items, docs, expected = [], [], set()
    for i in range(900):
        item = [f"i{i}w{k}" for k in range(15 + i % 45)]
        # As many other words at the end as leave a similarity of 0.8, and one more in some texts.
        other = (len(item) - 4) // 9 + (i % 10 == 0)
        text = ["before", *item[: len(item) - other], *(f"d{i}x{k}" for k in range(other + 3))]
        items.append((i, " ".join(item)))
        docs.append((i, " ".join(text), "en", "a", 0))
        windows = [shingles(text[at : at + len(item)]) for at in range(len(text) - len(item) + 1)]
        own = shingles(item)
        if max((w & own).total() / (w | own).total() for w in windows) >= 0.8:
            expected.add((i, i))
    found = benchmarks.find_items(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and 700 < len(expected) < 900


def test_fingerprints_estimate_weighted_similarity(spark, odd_docs, no_docs):
    rng = np.random.default_rng(1)
    texts = [" ".join(f"v{x}" for x in rng.zipf(1.5, 800) % 500) for _ in range(30)]
    docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in fingerprints.edited_fingerprints(docs).collect()}
    errors = []
    for i, t in enumerate(texts):
        a, b = Counter(t.split()), Counter(texts[i - 1].split())
        errors.append(found[i].near_next - (a & b).total() / (a | b).total())
    assert abs(np.mean(errors)) < 0.05 and np.std(errors) < 0.065
    odd = fingerprints.edited_fingerprints(odd_docs).collect()
    assert len(odd) == 8 and len({r.fingerprint for r in odd if r.doc_id in (3, 4)}) == 1
    assert fingerprints.edited_fingerprints(no_docs).count() == 0


def test_shards_have_equal_bytes_and_gapless_slots(spark, odd_docs, no_docs):
    docs = [(i, f"t{i % 900} " * (5 + i % 40), "en", f"s{i % 3}", 0) for i in range(4000)]
    rows = shards.shard_documents(spark.createDataFrame(docs, SCHEMA), 7).toPandas()
    assert sorted(rows["doc_id"]) == list(range(4000))
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() / sizes.min() < 1.05
    for _, slots in rows.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert rows.groupby("text_hash")["shard"].nunique().max() == 1
    assert shards.add_shard(odd_docs, 3).count() == len(ODD)
    # Names that begin alike are told apart.
    alike = [(i, f"text {i:04}", "en", f"encyclopedia_{'ab'[i % 2]}", 0) for i in range(400)]
    found = shards.add_shard(spark.createDataFrame(alike, SCHEMA), 2).groupBy("shard").agg(F.collect_set("source").alias("s"))
    assert sorted(len(r.s) for r in found.collect()) == [1, 1]
    assert shards.shard_documents(no_docs, 3).count() == 0


def test_mixture_moves_shortages_to_siblings_first(spark, odd_docs, no_docs):
    leaves = [("x", "en", "a", 100), ("x", "en", "b", 1000), ("x", "de", "c", 1000), ("y", "en", "d", 1000)]
    table = spark.createDataFrame([(*r, 1) for r in leaves], "domain string, lang string, source string, tokens long, rows long")
    found = {r.source: r.quota for r in mixing.quotas(table, 1600.0, {"domain": {"x": 1.0, "y": 1.0}}, 1).collect()}
    assert found == pytest.approx({"a": 100.0, "b": 300.0, "c": 400.0, "d": 800.0})
    docs = spark.createDataFrame([(i, "w " * 10, "en", f"s{i % 2}", 0) for i in range(3000)], SCHEMA)
    rows = mixing.mix(docs, F.lit("all"), {"source": {"s0": 3.0}}, share=1.0, epochs=2).toPandas()
    used = rows.groupby("source")["epochs"].sum()
    assert abs(used["s0"] - 2250) <= 2 and abs(used["s1"] - 750) <= 2
    assert mixing.mix(odd_docs, F.lit(None), {}, 0.5).count() == len(ODD)
    assert mixing.mix(no_docs, F.lit("all"), {}, 0.5).count() == 0


def test_mixture_keeps_documents_without_id(spark, odd_docs):
    kept = mixing.keep_mixture(odd_docs, F.lit("all"), {}, share=1.0)
    assert kept.columns == odd_docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([3, 4, 4, 5, 7, None])


def test_exchange_clustering_and_probabilities(spark, odd_docs, no_docs):
    pairs = np.zeros((6, 6))
    pairs[np.ix_([0, 1, 2], [3, 4, 5])] = 50
    pairs[np.ix_([3, 4, 5], [0, 1, 2])] = 50
    member = perplexity.exchange(pairs, classes=2)
    assert len(set(member[:3])) == len(set(member[3:])) == 1 and member[0] != member[3]
    assert np.allclose(perplexity.transitions(pairs).sum(axis=1), 1)
    words = [[*(r[1] or "").lower().split(), None] for r in ODD if r[0] not in (5, None)]
    counts = Counter(w for text in words for w in text)
    total = counts.total() + len(counts) + 1
    for r in perplexity.score_texts(odd_docs, F.col("doc_id") != 5).filter("doc_id != 5").collect():
        text = next([*(o[1] or "").lower().split(), None] for o in ODD if o[0] == r.doc_id)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / total) for w in text))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(text), len(text), counts.total())
    assert perplexity.score_texts(odd_docs, F.lit(None)).count() == len(ODD)
    assert perplexity.score_texts(no_docs, F.lit(True)).count() == 0


@pytest.mark.parametrize("common", [30, 1000])
def test_class_model_equals_plain_version(spark, monkeypatch, common):
    """Classes split words of two kinds that take turns, whose endings tell nothing; scores are
    those of a plain bigram model over the same classes, and probabilities of words sum to 1."""
    for name, value in (("CLASSES", 4), ("FREQUENT", 20), ("COMMON", common)):
        monkeypatch.setattr(perplexity, name, value)
    made = []
    monkeypatch.setattr(perplexity, "cluster", lambda *a, of=perplexity.cluster: made.append(of(*a)) or made[-1])
    rng = np.random.default_rng(5)
    texts = [" ".join(f"{'pq'[k % 2]}{rng.zipf(1.3) % 400}end" for k in range(100)) for _ in range(300)]
    rows = [(i, t, "en", "a", 0) for i, t in enumerate([*texts, "p1end new p2end other other", ""])]
    found = {r.doc_id: r for r in perplexity.score_texts(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") < 300).collect()}

    member, table = made[0]
    counts = Counter(w for t in texts for w in t.split())
    top = sorted(counts, key=lambda w: (-counts[w], w))[:common]
    numbers = perplexity.Numbers({w.encode(): i for i, w in enumerate(top, 1)}, common + 1)
    of = {w: int(member[numbers[w.encode()]]) for w in counts} | {None: int(member[0])}
    assert not {of[w] for w in counts if w[0] == "p"} & {of[w] for w in counts if w[0] == "q"}
    plain = Counter((of[a], of[b]) for t in texts for a, b in zip([None, *t.split()], [*t.split(), None]))
    assert {(a, b): n for a in range(4) for b in range(4) if (n := table[a, b])} == plain

    counts[None] = 300
    tokens, kinds = Counter(), Counter(of.values())
    for w, n in counts.items():
        tokens[of[w]] += n
    follow = perplexity.transitions(table)

    def probability(before: str | None, word: str | None) -> float:
        row = follow[of.get(before, 4)]
        classes = [of[word]] if word in of else range(4)
        return sum(row[c] * (counts[word] + 1) / (tokens[c] + kinds[c] + 1) for c in classes)

    for before in (None, "p1end", "new"):
        assert sum(probability(before, w) for w in [*of, "new"]) == pytest.approx(1)
    for i, text, *_ in rows:
        words = text.split()
        expected = sum(math.log10(probability(a, b)) for a, b in zip([None, *words], [*words, None]))
        assert found[i].score == pytest.approx(expected)
        assert found[i].n_known == sum(w in of for w in [*words, None])


def test_toxicity_on_held_out_documents(spark, odd_docs, no_docs):
    rng = np.random.default_rng(2)
    common, rude = [f"{a}{b}" for a in ("ka", "lo", "mi", "tu") for b in ("ra", "se", "no", "pi")], ["zugh", "vexx", "zugho"]
    texts = [" ".join(rng.choice(common, 60)) + (" " + " ".join(rng.choice(rude, 4)) if i % 4 == 0 else "") for i in range(400)]
    docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in enumerate(texts)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(1, None)], "doc_id long, toxic int")
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, labels).collect()}
    assert all(found[i] == (i % 4 == 0) for i in range(300, 400))
    assert toxicity.score_toxicity(odd_docs, labels).count() == len(ODD)
    assert toxicity.score_toxicity(no_docs, labels.limit(0)).count() == 0


def test_toxicity_does_not_fade_with_length(spark):
    rng = np.random.default_rng(6)
    common, rude = [f"{a}{b}" for a in ("ka", "lo", "mi", "tu") for b in ("ra", "se", "no", "pi")], ["zugh", "vexx", "zugho"]

    def text(size: int, toxic: int) -> str:
        return " ".join([*rng.choice(common, size - toxic), *rng.choice(rude, toxic)])

    rows = [(i, text(64, 4 * (i % 4 == 0)), "en", "a", 0) for i in range(300)]
    longest = [(1000, text(20_000, 1250), "en", "a", 0), (1001, text(20_000, 0), "en", "a", 0)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(spark.createDataFrame(rows + longest, SCHEMA), labels).collect()}
    assert found[1000].predicted == 1 and found[1001].predicted == 0
    assert found[1000].score == pytest.approx(np.mean([found[i].score for i in range(0, 300, 4)]), abs=0.05)


def test_language_of_held_out_documents(spark, odd_docs, no_docs):
    rng = np.random.default_rng(4)
    parts = {"one": ["tha", "ing", "er"], "two": ["ção", "lho", "os"]}
    rows = [(i, " ".join("".join(rng.choice(parts[k], 2)) for _ in range(60)), k, "a", 0) for i, k in enumerate(["one", "two"] * 60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    network = language.train(docs.filter("doc_id < 80"))
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, network).collect()}
    assert all(found[i] == k for i, _, k, _, _ in rows[80:])
    odd = {r.doc_id: r.lang_pred for r in language.identify(odd_docs, network).collect()}
    assert [odd[i] for i in (1, 2, 6, 7)] == ["und"] * 4 and odd[5] != "und"
    kept = language.drop_undetermined(odd_docs.withColumn("lang", F.expr("nullif(lang, 'de')")), network)
    assert kept.columns == odd_docs.columns and kept.count() == len(ODD) - 4
    assert all(r.lang == "en" if r.doc_id else r.lang in ("one", "two") for r in kept.collect())
    signs = spark.createDataFrame([(1, "½ ² ① 7"), (2, "½ x")], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in language.identify(signs, network).orderBy("doc_id").collect()] == [True, False]
    assert language.train(no_docs) is None and language.identify(no_docs, None).count() == 0


def test_documents_stay_when_no_language_is_known(odd_docs):
    unlabelled = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = language.drop_undetermined(unlabelled, language.train(unlabelled))
    assert Counter(r.doc_id for r in kept.collect()) == Counter([3, 4, 4, 5, None])
