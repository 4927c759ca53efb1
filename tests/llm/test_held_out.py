"""The document jobs learn nothing from held-out rows."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pytest

from triplespan.llm import jobs

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def held_out(doc_id: int, folds: int, fold: int) -> bool:
    return crc32(str(doc_id).encode()) % folds == fold


@pytest.fixture(scope="module")
def rows():
    """Made-up documents in two languages, every fourth with rude words, which are made up too."""
    rng = np.random.default_rng(8)
    parts = {"one": ["tha", "ing", "er"], "two": ["ção", "lho", "os"]}
    texts = []
    for i, lang in enumerate(["one", "two"] * 80):
        words = ["".join(rng.choice(parts[lang], 2)) for _ in range(40)]
        texts.append((i, " ".join(words + ["zugh", "vexx"] * (i % 8 < 2)), lang, "a", 0))
    return texts


def written(spark, folder: str, docs: list[tuple], labels: list[tuple]) -> str:
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_toxicity_does_not_depend_on_held_out_labels(spark, scratch, rows):
    def scores(name: str, flipped: bool) -> dict:
        labels = [(i, int((i % 8 < 2) != (flipped and held_out(i, 3, 1)))) for i, *_ in rows]
        found = jobs.toxicity_scores(spark, written(spark, f"{scratch}/{name}", rows, labels))
        assert found.columns == ["doc_id", "held_out", "score", "predicted"]
        return {r.doc_id: r for r in found.collect()}

    true, flipped = scores("true", False), scores("flipped", True)
    assert {i: r.held_out for i, r in true.items()} == {i: held_out(i, 3, 1) for i, *_ in rows}
    assert all(r.score == pytest.approx(flipped[i].score) and r.predicted == (i % 8 < 2) for i, r in true.items())


def test_languages_do_not_depend_on_held_out_labels(spark, scratch, rows):
    swapped = [(i, text, "three" if held_out(i, 4, 2) else lang, "a", 0) for i, text, lang, *_ in rows]
    found = jobs.document_languages(spark, written(spark, scratch, swapped, [])).collect()
    assert {r.doc_id: r.held_out for r in found} == {i: held_out(i, 4, 2) for i, *_ in rows}
    assert {r.doc_id: r.lang_pred for r in found} == {i: lang for i, _, lang, *_ in rows}


def test_word_counts_do_not_depend_on_held_out_texts(spark, scratch, rows):
    found = jobs.text_probabilities(spark, written(spark, scratch, rows, [])).collect()
    learned = [text.split() for i, text, *_ in rows if not held_out(i, 7, 2)]
    words = {w for text in learned for w in text}
    texts = {i: text.split() for i, text, *_ in rows}
    assert {r.doc_id: r.held_out for r in found} == {i: held_out(i, 7, 2) for i in texts}
    assert all(r.train_tokens == sum(map(len, learned)) + len(learned) for r in found)
    assert all(r.n_known == sum(w in words for w in texts[r.doc_id]) + 1 for r in found)
