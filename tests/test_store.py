"""Loading the graph store in (pred, subj) order."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from triplespan.plans import jobs
from triplespan.session import run_folder
from triplespan.sources.store import write_store

TRIPLE = "subj string, pred string, obj string, obj_kind string, lang string, datatype string"


def test_store_is_the_set_of_statements(spark, odd):
    src = jobs.store(spark, odd)
    got = jobs.load_store(spark, odd)
    want = collections.Counter(map(tuple, src.distinct().collect()))
    assert collections.Counter(map(tuple, got.select(*src.columns).collect())) == want


def test_files_hold_disjoint_sorted_runs(spark):
    # Made-up statements: one predicate holds most rows, some rows repeat, nulls in lang.
    rows = [(f"s{i % 97}", "link" if i % 3 else f"p{i % 5}", f"o{i}", "iri", None, None) for i in range(3000)]
    rows += rows[:50] + [("s1", "label", "A", "literal", "en", None), ("s1", "label", "A", "literal", "en", None)]
    df = spark.createDataFrame(rows, TRIPLE)
    out = run_folder(spark, "test_store")
    write_store(df, out, partitions=6)
    back = spark.read.parquet(out)
    assert back.count() == df.distinct().count()
    per_file = (
        back.groupBy(F.input_file_name().alias("f"))
        .agg(F.min(F.struct("pred", "subj")).alias("lo"), F.max(F.struct("pred", "subj")).alias("hi"))
        .collect()
    )
    runs = sorted((tuple(r["lo"]), tuple(r["hi"])) for r in per_file)
    assert len(runs) > 1
    assert all(a[1] <= b[0] for a, b in zip(runs, runs[1:]))
    assert sum(1 for lo, hi in runs if lo[0] == "link") > 1
