"""Byte-level BPE: texts to token ids, and ids back to the bytes of the text.

A split pattern cuts a text into pre-tokens, each of which is encoded for itself.  Long texts
are cut into chunks that overlap and spread over the cluster, which finds their pre-tokens side
by side.  The pattern may start in the middle of a pre-token there, but from the first boundary
on which two neighbouring chunks agree they go on alike: there they are stitched.  Every overlap
reaches to the end of a word before a blank, where pre-tokens always end, so one is never missing.
"""

from __future__ import annotations

import base64
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplespan.llm.common import map_rows, staged

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 16_384
OVERLAP_CHARS = 256
# Pre-tokens whose ids a task keeps from one batch to the next.
_KEPT = 400_000
_PRETOKEN = regex.compile(PATTERN)
_WORD_END = regex.compile(r"\S(?=\s)")


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file (base64 and number on each line) with their ids."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def newer_characters() -> frozenset[str]:
    """Letters and digits that ``regex`` knows and the Unicode tables of Python do not.  The
    library may not know them either, so what holds one is left to it as a whole."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    return frozenset(c for c in regex.findall(r"[\p{L}\p{N}]", every) if unicodedata.category(c) == "Cn")


class NewerCharacter(Exception):
    """A pre-token holds a character that the library may class otherwise."""


class Encoder(dict):
    """Ids of pre-tokens, as little-endian 32-bit numbers, each worked out once."""

    def __init__(self, ranks: dict[bytes, int], newer: frozenset[str]):
        self.library = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.newer = newer

    def __missing__(self, pretoken: str) -> bytes:
        if not self.newer.isdisjoint(pretoken):
            raise NewerCharacter
        if len(self) > _KEPT:
            self.clear()
        ids = self[pretoken] = packed(self.library.encode_ordinary(pretoken))
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text that starts and ends with whole pre-tokens."""
        try:
            return b"".join([self[p] for p in _PRETOKEN.findall(text)])
        except NewerCharacter:
            return packed(self.library.encode_ordinary(text))


def packed(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


def chunks_of(text: str) -> Iterator[tuple[int, str]]:
    """Start and text of the chunks of a text.  Each but the last ends one character behind the
    end of a word, and the next one starts ``OVERLAP_CHARS`` before that."""
    start, stop = 0, 0
    while stop < len(text):
        start = max(stop - OVERLAP_CHARS, 0)
        end = _WORD_END.search(text, start + CHUNK_CHARS)
        stop = end.end() + 1 if end else len(text)
        yield start, text[start:stop]


def boundaries(chunk: str, newer: frozenset[str]) -> tuple[list[int], list[int]]:
    """Starts of pre-tokens near the beginning and near the end of a chunk that others follow."""
    starts = [m.start() for m in _PRETOKEN.finditer(chunk)]
    head, tail = bisect_right(starts, OVERLAP_CHARS), bisect_left(starts, len(chunk) - OVERLAP_CHARS)
    return tuple([at for at in near if newer.isdisjoint(chunk[max(at - 1, 0) : at + 1])] for near in (starts[:head], starts[tail:]))


def stitched(chunks: DataFrame) -> DataFrame:
    """row, chunk, and the characters of the chunk from the first boundary on which it and the
    chunk before agree (``first``) to the one on which it and the next agree (``last``)."""
    in_order = Window.partitionBy("row").orderBy("chunk")

    def places(name: str) -> Column:
        return F.transform(name, lambda at: at + F.col("start"))

    agreed = F.array_min(F.array_intersect(F.lag("tail").over(in_order), "head"))
    # Only boundaries travel here, not the texts.
    small = chunks.select("row", "chunk", "start", places("head").alias("head"), places("tail").alias("tail"))
    found = small.withColumn("agreed", agreed)
    return found.select(
        "row",
        "chunk",
        F.coalesce(F.col("agreed") - F.col("start"), F.lit(0)).alias("first"),
        (F.lead("agreed").over(in_order) - F.col("start")).alias("last"),
    )


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """One row per document: doc_id and ``ids``, its token ids as little-endian 32-bit numbers.

    The ids are those of the tiktoken library with ``PATTERN`` and without special tokens.
    Null and empty texts have none.  Repeated rows stay repeated.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    in_chunks = F.length("text") > CHUNK_CHARS
    shared = docs.sparkSession.sparkContext.broadcast((ranks, newer_characters()))

    def whole(batches: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        encoder = Encoder(*shared.value)
        for b in batches:
            yield [(doc_id, encoder.encode(text)) for doc_id, text in b]

    def cut(batches: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        for b in batches:
            for row, doc_id, text in b:
                yield [(row, doc_id, n, start, chunk) for n, (start, chunk) in enumerate(chunks_of(text))]

    def split(batches: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        newer = shared.value[1]
        for b in batches:
            yield [(*row, *boundaries(row[-1], newer)) for row in b]

    def pieces(batches: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        encoder = Encoder(*shared.value)
        for b in batches:
            yield [(row, doc_id, n, encoder.encode(text[first:last])) for row, doc_id, n, text, first, last in b]

    short = map_rows(docs.filter(~in_chunks), whole, "doc_id long, ids binary")
    long = docs.filter(in_chunks).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    columns = "row long, doc_id long, chunk int, start int, text string"
    # The chunks of one text go to many tasks.
    spread = map_rows(long, cut, columns).repartition("row", "chunk")
    chunks = staged(map_rows(spread, split, columns + ", head array<int>, tail array<int>"), "chunks")
    ready = chunks.join(stitched(chunks), ["row", "chunk"]).select("row", "doc_id", "chunk", "text", "first", "last")
    encoded = map_rows(ready, pieces, "row long, doc_id long, chunk int, ids binary")
    joined = encoded.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.expr("listagg(ids) within group (order by chunk)").alias("ids")
    )
    return short.unionByName(joined.select("doc_id", "ids"))


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The rows of ``encode`` with ``data``, the bytes that the ids stand for (UTF-8 of the text)."""
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)

    def run(batches: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        token = shared.value.__getitem__
        for b in batches:
            yield [(doc_id, ids, b"".join(map(token, np.frombuffer(ids, dtype="<u4").tolist()))) for doc_id, ids in b]

    return map_rows(encoded.select("doc_id", "ids"), run, "doc_id long, ids binary, data binary")
