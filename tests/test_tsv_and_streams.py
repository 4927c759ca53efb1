"""Export round trips and restartable streaming jobs."""

from __future__ import annotations

import collections
import os

import pandas as pd

from triplespan.operators import stats as S
from triplespan.operators.mining import with_tokens
from triplespan.plans import jobs
from triplespan.sources.ntriples import parse_triples

COLS = "leftcsv string, entity string, rightcsv string, relation string, subject string"

# Context rows made up for the test: blanks at the ends, double blanks, quotes, tabs, nulls.
ODD_ROWS = [
    (" a  b ", "New  York", "c ", "2010", "s1"),
    ("", "x", None, "birthPlace", "s2"),
    ('say "hi"', "y\tz", "end", "birthPlace", "s2"),
    ("p/q", None, "r", "odd/name", "s3"),
]


def _norm(rows):
    return collections.Counter(tuple("" if v is None else v for v in r) for r in rows)


def test_table_round_trips(spark, odd):
    src = _norm(jobs.contexts(spark, odd).collect())
    assert _norm(jobs.tsv_roundtrip(spark, odd).collect()) == src
    assert _norm(jobs.tsv_partitioned_roundtrip(spark, odd).collect()) == src


def _split_into_files(base: str, name: str, folder: str, parts: int) -> list[str]:
    df = pd.read_parquet(f"{base}/{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    paths = []
    size = len(df) // parts + 1
    for i in range(parts):
        p = f"{folder}/part-{i:03d}.parquet"
        df.iloc[i * size:(i + 1) * size].to_parquet(p, index=False)
        paths.append(p)
    return paths


def _stage_files(paths, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for p in paths[:upto]:
        target = f"{folder}/{os.path.basename(p)}"
        if not os.path.exists(target):
            os.link(p, target)
