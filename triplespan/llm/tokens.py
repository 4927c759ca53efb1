"""Token counts of whole texts under a SentencePiece BPE model.

Pieces never reach over a line break, nor from a word into the blanks after it, so the count
of a text is the sum over its pre-tokens (a word with the blanks before it, or a run of line
breaks).  Each task counts the pieces of a distinct pre-token once, joins the counts to the
pre-token frequencies of its documents and sums; the ids of a document never exist.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PRETOKEN = re.compile(r" +[^ \n]*|[^ \n]+|\n+")
# Distinct pre-tokens whose counts a task keeps from one batch to the next.
_KEPT = 400_000
# Documents whose new pre-tokens are counted in one call.
_TOGETHER = 200


class PieceCounter:
    """Counts tokens of texts, remembering the number of pieces of each distinct pre-token."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces: dict[str, int] = {}

    def learn(self, pretokens: list[str]) -> None:
        """Count the pieces of pre-tokens not met before.  A line break before each keeps the
        blank that the library puts in front of every text apart from it."""
        encoded = self.processor.encode(["\n" + p for p in pretokens], num_threads=1)
        self.pieces.update(zip(pretokens, (len(ids) - 2 for ids in encoded)))

    def count(self, texts: list[str | None]) -> list[int]:
        totals = []
        for start in range(0, len(texts), _TOGETHER):
            if len(self.pieces) > _KEPT:
                self.pieces.clear()
            # The library writes blanks as U+2581 and puts one before a text that is not empty.
            frequencies = [
                Counter(_PRETOKEN.findall(" " + t.replace("\u2581", " ")) if t else ())
                for t in texts[start : start + _TOGETHER]
            ]
            pieces = self.pieces
            self.learn(list({p for f in frequencies for p in f if p not in pieces}))
            totals += [sum(pieces[p] * n for p, n in f.items()) for f in frequencies]
        return totals


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit`` tokens).

    Counts equal those of the library for the whole text, without begin and end tokens, for
    models that keep texts as they are (no normalisation).  Null and empty texts have none.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = PieceCounter(model.value)
        for b in batches:
            yield pd.DataFrame(
                {"doc_id": b["doc_id"], "n_bytes": b["n_bytes"], "n_tokens": counter.count(b["text"].tolist())}
            )

    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = sized.mapInPandas(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
