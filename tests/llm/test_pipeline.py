"""The corpus pipeline from end to end on a small folder of made-up documents."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from triplespan.llm.common import staged

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_all_stages(spark, scratch):
    rng = np.random.default_rng(9)
    parts = {"en": ["tha", "ing", "er"], "de": ["sch", "ung", "ei"]}

    def text(lang: str, words: int) -> str:
        return " ".join("".join(rng.choice(parts[lang], 4)) for _ in range(words))

    rows = [(i, text(lang, 80), lang if i % 5 else None, f"s{i % 3}", None) for i, lang in enumerate(["en", "de"] * 60)]
    item = text("en", 40)
    leaked = [(500, f"{rows[0][1]} {item} {rows[2][1]}", "en", "s0", 1), (None, f"{rows[4][1]} {item}", "en", "s0", 1)]
    copies = [(600 + i, rows[i][1], "en", "s1", 1) for i in range(0, 40, 2)]
    odd = [(700, None, "en", "s0", None), (701, "", None, None, 0), (702, "12 34", "de", "s1", 5)]
    spark.createDataFrame(rows + leaked + copies + odd, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, scratch), "test")
        kept[name] = docs.collect()
    ids = {name: {r.doc_id for r in found} for name, found in kept.items()}
    assert ids["language"] == {r[0] for r in rows + leaked + copies}
    # Missing languages are filled in.
    assert {r.doc_id: r.lang for r in kept["language"] if r.doc_id in range(120)} == {i: ["en", "de"][i % 2] for i in range(120)}
    assert ids["near copies"] == {r[0] for r in rows + leaked}
    assert ids["benchmarks"] == {r[0] for r in rows}
    assert ids["mixture"] == ids["shards"] < ids["benchmarks"] and 40 <= len(ids["mixture"]) <= 80
    assert docs.columns == [*SCHEMA.replace(" long", "").replace(" string", "").split(", "), "shard"]
    assert {r.shard for r in kept["shards"]} <= set(range(24))
    assert corpus_pipeline.run(spark, scratch).count() == len(kept["shards"])
