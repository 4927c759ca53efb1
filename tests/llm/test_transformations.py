"""Byte-level tokens, fill-in-middle texts and the filter audit against plain versions.

All texts are made up for the tests; they hold what real tables hold now and then."""

from __future__ import annotations

import hashlib
import os
import re
from itertools import permutations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from triplespan.llm import byte_tokens, filters, infilling

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG = "".join(f"wörd{i % 977}" + " \n\t "[i % 4] * (i % 3 + 1) for i in range(9_000))
TEXTS = [
    None,
    "",
    " ",
    "one two  three\n\n four",
    "one two  three\n\n four",
    "it's O'Neil's  'll!?'s   \n",
    "<|endoftext|> holds <P> a marker",
    LONG,
    LONG,
    "x" * 50_000 + " y " + "1" * 3_000,
    " " * 40_000 + "end",
    "日本語のテキスト、" * 4_000,
    "՘new \U000323b0\U000323b1 letters's",
    ("՘'s t " * 3_000),
    "x" * 5_000 + "1",
    "x" * 5_000 + "2",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(2**60 + i, t, "en" if i % 2 else None, "a", 0) for i, t in enumerate(TEXTS)]
    rows += [(None, "without a number", "de", "a", 0), (3, TEXTS[3], "en", "a", 0), (3, TEXTS[3], "en", "a", 0)]
    return spark.createDataFrame(rows, SCHEMA).withColumn("row", F.lit("x")).withColumn("part", F.lit(0))


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ranks():
    return byte_tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def key(row: tuple) -> str:
    return repr(tuple(row))


def test_byte_tokens_equal_the_library(docs, no_docs, ranks, monkeypatch):
    library = tiktoken.Encoding("whole", pat_str=byte_tokens.PATTERN, mergeable_ranks=ranks, special_tokens={})
    monkeypatch.setattr(byte_tokens, "CHUNK_CHARS", 3_000)
    found = byte_tokens.decode(byte_tokens.encode(docs, ranks), ranks).collect()
    expected = [
        (r.doc_id, np.array(library.encode_ordinary(r.text or ""), "<u4").tobytes(), (r.text or "").encode())
        for r in docs.collect()
    ]
    assert sorted(((r.doc_id, bytes(r.ids), bytes(r.data)) for r in found), key=key) == sorted(expected, key=key)
    assert byte_tokens.encode(no_docs, ranks).count() == 0


def rearranged(doc_id: int | None, text: str) -> tuple:
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_equals_a_plain_version_and_can_be_undone(spark, docs, no_docs, monkeypatch):
    monkeypatch.setattr(infilling, "FRAME_CHARS", 700)
    many = [(i, TEXTS[k], "en", "a", 0) for k in (2, 3, 7, 9, 10) for i in range(k * 100, k * 100 + 30)]
    table = docs.select(*no_docs.columns).unionByName(spark.createDataFrame(many, SCHEMA))
    filled = infilling.fill_in_middle(infilling.framed(table)).cache()
    expected = [rearranged(r.doc_id, r.text or "") for r in table.collect()]
    texts = [(r.doc_id, r.text) for r in infilling.output_texts(filled).collect()]
    assert sorted(texts, key=key) == sorted(((e[0], e[-1]) for e in expected), key=key)

    def sha(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    originals = [(*rearranged(r.doc_id, r.text or "")[:5], sha(rearranged(r.doc_id, r.text or "")[5]), sha(r.text or "")) for r in table.collect()]
    assert sorted(map(tuple, infilling.digests(filled).collect()), key=key) == sorted(originals, key=key)
    assert {e[2] for e in expected} == {"plain", "spm", "psm"}
    assert infilling.framed(no_docs).count() == 0


def test_filter_audit_equals_a_plain_version(spark, no_docs, monkeypatch):
    # Small ranges, so that the beginnings of the texts must grow to divide them.
    monkeypatch.setattr(filters, "RANGE_BYTES", 20_000)
    same = "The same long beginning. " * 40
    texts = [*TEXTS, *(f"{same}{i % 70} word {'#' * (i % 5 == 0)}" for i in range(400)), *(f"SHOUT {i % 9}" for i in range(60))]
    rows = [(i * 7 % 1_000, t, [None, "", "en", "de"][i % 4], "a", 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    labels = spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(0, 1_000, 3)], "doc_id long, quality int, toxic int")
    first: dict[str, int] = {}
    for doc_id, text, *_ in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    judged = []
    for doc_id, text, lang, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": doc_id > first[text],
        }
        good, toxic = (doc_id % 3 == 0 and doc_id % 2 == 1), (doc_id % 3 == 0 and doc_id % 5 == 0)
        judged.append((lang or "", "".join(f for f in failed if failed[f]), good, toxic))
    expected = {}
    for part in {j[0] for j in judged}:
        of_part = [j[1:] for j in judged if j[0] == part]
        for order in map("".join, permutations("ABCDE")):
            for k, own in enumerate(order):
                left = [j for j in of_part if not set(j[0]) & set(order[:k])]
                removed = [j for j in left if own in j[0]]
                redundant = sum(own in f for f, *_ in of_part) - len(removed)
                counts = len(left) - len(removed), len(removed), redundant, sum(f == own for f, *_ in of_part)
                expected[part, order, k + 1] = (*counts, sum(j[1] for j in removed), sum(j[2] for j in removed))
    found = filters.audit(filters.failed_filters(docs, F.coalesce("lang", F.lit(""))), labels).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:9] for r in found} == expected
    for r in found:
        same_filter = [v[1] for (part, order, k), v in expected.items() if part == r.part and order[k - 1] == r.filter_order[r.step - 1]]
        assert r.shapley == sum(same_filter)
    assert filters.audit(filters.failed_filters(no_docs, F.col("lang")), labels).count() == 0


def test_repeated_texts_without_ids_and_in_small_tries(spark, monkeypatch):
    monkeypatch.setattr(filters, "RANGE_BYTES", 50)
    rows = [(None, "a text"), (None, "a text"), (4, "a text"), (4, "a text"), (9, "a text"), (None, "other"), (5, "a"), (6, "a te"), (7, None), (8, "")]
    found = filters.failed_filters(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), F.lit("x")).collect()
    repeated = {}
    for r in found:
        k = (r.doc_id, bool(r.failed & filters.REPEATED))
        repeated[k] = repeated.get(k, 0) + r.n
    assert repeated == {(None, True): 2, (None, False): 1, (4, False): 2, (9, True): 1, (5, False): 1, (6, False): 1, (7, False): 1, (8, True): 1}
