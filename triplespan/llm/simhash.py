"""Near-duplicate documents by SimHash fingerprints of word shingles.

Fingerprints of 64 bits link when they differ in at most two bits.  Of the two 32-bit
segments of a linked pair, one differs in at most one bit, so the pair shares a variant of
that segment with one bit deleted.  Every distinct fingerprint is indexed under its 64
one-wildcard variants; fingerprints that share a variant are joined on it and verified.

A group of near copies can put very many fingerprints under one variant.  Fingerprints of
such crowded variants are linked without listing pairs: two fingerprints differ in at most
two bits exactly when flipping at most one bit of each can give the same value, and at most
65 fingerprints reach one value.  All of them link to the smallest of them.

Tables of fingerprints grow with the documents but take little room in files, so their joins
are merged: the driver never gathers one of them to broadcast it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplespan.llm.common import staged
from triplespan.llm.components import connected_components

MAX_BITS = 2
# A variant with more fingerprints than this is linked through shared neighbours instead of pairs.
CROWDED = 40
_BLOCK = 1 << 16


def simhash(text: bytes | None, shingle: int) -> int:
    """Signed 64-bit SimHash of the ASCII-lower-cased words of a UTF-8 text.

    A bit is set when it is set in more than half of the shingle hashes, repeats included.
    Fewer words than a shingle give one shingle; a null or blank text gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in map(b" ".join, runs)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), _BLOCK):
        block = hashes[i : i + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fp) of every row of ``docs``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "fp": [simhash(t, shingle) for t in b["text"]]})

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(run, "doc_id long, fp long")


def _variants(fps: DataFrame) -> DataFrame:
    """(key, fp): the 64 one-wildcard variants of the two segments of each fingerprint."""
    keys = []
    for segment in (0, 1):
        value = F.shiftrightunsigned("fp", 32 * segment).bitwiseAND(F.lit(0xFFFFFFFF))
        for bit in range(32):
            tag = (segment * 32 + bit) << 32
            keys.append(value.bitwiseAND(F.lit(0xFFFFFFFF ^ (1 << bit))).bitwiseOR(F.lit(tag)))
    return fps.select(F.explode(F.array(*keys)).alias("key"), "fp")


def _neighbours(fps: DataFrame) -> DataFrame:
    """(value, fp): each fingerprint itself and with each of its bits flipped."""
    flips = [0, *((1 << b) - (1 << 64 if b == 63 else 0) for b in range(64))]
    return fps.select(F.explode(F.array(*[F.lit(f).cast("long") for f in flips])).alias("flip"), "fp").select(
        F.col("fp").bitwiseXOR(F.col("flip")).alias("value"), "fp"
    )


def link_fingerprints(fps: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column fp) at two or fewer differing bits."""
    variants = _variants(fps)
    shared = variants.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = staged(variants.join(shared.hint("merge"), "key"), "variants")
    few = members.filter(F.col("n") <= CROWDED)
    pairs = (
        few.select("key", F.col("fp").alias("a"))
        .join(few.select("key", F.col("fp").alias("b")).hint("merge"), "key")
        .filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS))
        .select("a", "b")
    )
    crowded = members.filter(F.col("n") > CROWDED).select("fp").distinct()
    stars = (
        _neighbours(crowded)
        .groupBy("value")
        .agg(F.min("fp").alias("a"), F.collect_list("fp").alias("all"))
        .select("a", F.explode("all").alias("b"))
        .filter(F.col("a") < F.col("b"))
    )
    return pairs.unionByName(stars).distinct()


def near_copies(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 lower-case hex digits), component_id.

    ``component_id`` is the smallest doc_id that links lead to, the document's own included.
    Blank and null texts have fingerprint zero and link to each other like any others.
    Rows with a null doc_id get the component of their fingerprint, null when no row of it
    has an id.  Repeated rows stay repeated.  An empty table gives an empty result.
    """
    prints = staged(fingerprints(docs, shingle), "fingerprints")
    groups = staged(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "groups")
    links = link_fingerprints(groups.select("fp"))
    linked = connected_components(links)
    # The smallest document of a component, from the fingerprints that belong to it.
    members = groups.join(linked.hint("merge"), groups.fp == linked.node, "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")
    )
    roots = members.groupBy("component").agg(F.min("first").alias("component_id"))
    by_print = members.join(roots.hint("merge"), "component").select("fp", "component_id")
    return prints.join(by_print.hint("merge"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` with one document of each near-copy component: the one with the smallest doc_id.

    Rows without an id cannot be named as a duplicate and stay.
    """
    copies = near_copies(docs.filter("doc_id is not null"), shingle).filter("doc_id != component_id").select("doc_id")
    return docs.join(staged(copies.distinct(), "copies").hint("merge"), "doc_id", "left_anti").select(*docs.columns)
