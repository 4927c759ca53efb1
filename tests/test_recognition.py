"""Names found in running text: the joining of tags, and quality on subjects not seen in training."""

from __future__ import annotations

from collections import Counter
from triplespan.plans import jobs
from triplespan.vocab import RELATION_COLUMNS


def test_nothing_is_found_without_training_rows(spark, odd, monkeypatch):
    one = spark.createDataFrame([("a", "b", "c", "r", "only subject")], ", ".join(f"{c} string" for c in RELATION_COLUMNS))
    monkeypatch.setattr(jobs, "extract_entities", lambda *_: one)
    found = jobs.recognise_entities(spark, odd)
    assert found.columns == list(RELATION_COLUMNS) and found.count() == 0
