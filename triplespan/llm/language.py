"""Languages of documents by a bidirectional gated recurrent network over bytes.

The network reads a text in segments of bytes, once forwards and once backwards, labels every
position with a probability per language and averages them over the document.  It is trained
here by backpropagation through time on a bounded sample of labelled segments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplespan.llm.common import in_bounded_sample

UNDETERMINED = "und"
HIDDEN = 8
SEGMENT = 48
# Documents per language that segments for training are taken from, and training steps.
SAMPLE = 400
STEPS = 240
_BATCH = 192
_BLOCK = 2048
_SPAN = 1600


def has_letter(text: str | None) -> bool:
    """Whether a text holds a letter; number signs such as ½ and ① are none."""
    return any(map(str.isalpha, text or ""))


def segments(text: bytes) -> np.ndarray:
    """Bytes of a text as rows of ``SEGMENT`` positions, the last row padded with zeros."""
    row = np.frombuffer(text, dtype=np.uint8)
    return np.pad(row, (0, -len(row) % SEGMENT)).reshape(-1, SEGMENT)


def _squash(x: np.ndarray, scratch: np.ndarray) -> np.ndarray:
    """x / (1 + |x|) in place: between -1 and 1, with slope (1 - |result|) squared."""
    np.abs(x, out=scratch)
    scratch += 1
    x /= scratch
    return x


class ByteNetwork:
    """Weights by direction d: ``x<d>`` maps a byte to its part of the gates (update, reset,
    candidate), ``u<d>`` a state to its part, ``o<d>`` a state to the languages."""

    def __init__(self, languages: list[str], seed: int = 5):
        self.languages = languages
        rng = np.random.default_rng(seed)
        shapes = {"x": (3 * HIDDEN, 256), "u": (3 * HIDDEN, HIDDEN), "o": (len(languages), HIDDEN)}
        self.weights = {
            f"{k}{d}": (rng.standard_normal(shape) * 0.3).astype(np.float32) for d in (0, 1) for k, shape in shapes.items()
        }

    def _read(self, d: int, columns: np.ndarray, kept: list | None = None) -> np.ndarray:
        """Scores (position, language, row) from reading the positions ``columns`` in direction ``d``.

        ``kept`` receives what backpropagation needs of every step."""
        x, u, o = (self.weights[f"{k}{d}"] for k in "xuo")
        n, kind = columns.shape[1], x.dtype
        h, scratch = np.zeros((HIDDEN, n), kind), np.empty((2 * HIDDEN, n), kind)
        given, own = np.empty((3 * HIDDEN, n), kind), np.empty((3 * HIDDEN, n), kind)
        scores = np.empty((SEGMENT, len(self.languages), n), kind)
        for t in range(SEGMENT) if d == 0 else range(SEGMENT - 1, -1, -1):
            np.take(x, columns[t], axis=1, out=given, mode="clip")
            np.matmul(u, h, out=own)
            gates, candidate = own[: 2 * HIDDEN], own[2 * HIDDEN :]
            recurrent = candidate.copy() if kept is not None else None
            gates += given[: 2 * HIDDEN]
            _squash(gates, scratch)
            gates += 1  # twice the gates
            candidate *= gates[HIDDEN:]
            candidate += given[2 * HIDDEN :]
            _squash(candidate, scratch[:HIDDEN])
            if kept is not None:
                kept.append((t, h.copy(), gates.copy(), candidate.copy(), recurrent))
            h -= candidate
            h *= gates[:HIDDEN]
            h *= kind.type(0.5)
            h += candidate
            np.matmul(o, h, out=scores[t])
            if kept is not None:
                kept[-1] += (h.copy(),)
        return scores

    @staticmethod
    def _labels(scores: np.ndarray) -> np.ndarray:
        """Probabilities of the languages (second axis); states are below 1, so scores stay small."""
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def gradients(self, rows: np.ndarray, language: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over all positions, and its gradients by backpropagation through time."""
        columns = np.ascontiguousarray(rows.T)
        steps: list[list] = [[], []]
        error = self._labels(self._read(0, columns, steps[0]) + self._read(1, columns, steps[1]))
        real = columns != 0
        total = max(int(real.sum()), 1)
        each = np.arange(len(rows))
        loss = float(-(np.log(error[:, language, each] + 1e-9) * real).sum() / total)
        error[:, language, each] -= 1
        error *= real[:, None, :] / error.dtype.type(total)
        grads = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for d in (0, 1):
            flow = np.zeros((HIDDEN, len(rows)), error.dtype)
            for t, before, gates, candidate, recurrent, after in reversed(steps[d]):
                grads[f"o{d}"] += error[t] @ after.T
                dh = flow + self.weights[f"o{d}"].T @ error[t]
                z, r = gates[:HIDDEN], gates[HIDDEN:]
                dc = dh * (1 - z / 2) * (1 - np.abs(candidate)) ** 2
                dz = dh * (before - candidate) / 2 * (1 - np.abs(z - 1)) ** 2
                dr = dc * recurrent * (1 - np.abs(r - 1)) ** 2
                np.add.at(grads[f"x{d}"].T, columns[t], np.concatenate([dz, dr, dc]).T)
                at_state = np.concatenate([dz, dr, dc * r])
                grads[f"u{d}"] += at_state @ before.T
                flow = dh * z / 2 + self.weights[f"u{d}"].T @ at_state
        return loss, grads

    def fit(self, rows: np.ndarray, language: np.ndarray, steps: int = STEPS, rate: float = 0.02) -> float:
        """Train with Adam on random batches; returns the last loss."""
        rng = np.random.default_rng(3)
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second = {k: np.zeros_like(w) for k, w in self.weights.items()}
        loss = 0.0
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(rows), _BATCH)
            loss, grads = self.gradients(rows[pick], language[pick])
            for k, g in grads.items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                change = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
                self.weights[k] = (self.weights[k] - rate * (1 - 0.8 * step / steps) * change).astype(np.float32)
        return loss

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Mean probability per language over all positions of each text; zeros for an empty text."""
        sums = np.zeros((len(texts), len(self.languages)))
        waiting: list[np.ndarray] = []
        owners: list[np.ndarray] = []
        rows = 0

        def flush() -> None:
            block, owner = np.concatenate(waiting), np.concatenate(owners)
            for i in range(0, len(block), _BLOCK):
                columns = np.ascontiguousarray(block[i : i + _BLOCK].T)
                scores = self._read(0, columns)
                scores += self._read(1, columns)
                labels = np.einsum("tln,tn->nl", self._labels(scores), (columns != 0).astype(np.float32))
                np.add.at(sums, owner[i : i + _BLOCK], labels)
            waiting.clear()
            owners.clear()

        for k, text in enumerate(texts):
            if text:
                waiting.append(segments(text))
                owners.append(np.full(len(waiting[-1]), k))
                rows += len(waiting[-1])
                if rows >= 8 * _BLOCK:
                    flush()
                    rows = 0
        if waiting:
            flush()
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)


def train(labelled: DataFrame) -> ByteNetwork | None:
    """A network fitted on text segments of about ``SAMPLE`` documents of each language of
    ``labelled`` (text, lang); None when no text with a language is there.

    It learns from one span of at most ``_SPAN`` characters of each of these texts; however many
    copies a text has, it counts once."""
    usable = labelled.filter("lang is not null and length(text) > 0")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return None
    chosen = F.lit(False)
    for lang, rows in sizes.items():
        chosen = chosen | ((F.col("lang") == lang) & in_bounded_sample(F.col("text"), rows, SAMPLE))
    # A span from anywhere in the text, by its hash.
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - _SPAN, F.lit(0)) + 1).cast("int") + 1
    sample = usable.filter(chosen).select("lang", F.substring("text", start, F.lit(_SPAN)).alias("text")).distinct().toPandas()
    sample = sample.sort_values(["lang", "text"])
    languages = sorted(sizes)
    cut = [segments(t.encode()) for t in sample["text"]]
    number = np.repeat([languages.index(x) for x in sample["lang"]], [len(c) for c in cut])
    rows = np.concatenate(cut)
    # Each language fills an equal share of the batches.
    even = [np.flatnonzero(number == k) for k in range(len(languages))]
    most = max(map(len, even))
    order = np.concatenate([np.resize(e, most) for e in even if len(e)])
    network = ByteNetwork(languages)
    network.fit(rows[order], number[order])
    return network


def label(text: Column, network: ByteNetwork | None) -> Column:
    """Struct of ``lang_pred`` and ``score``, the pooled probability of that language.

    ``lang_pred`` is ``und`` with score 0 when the text is null or has no letter, or when
    there is no trained network.  Texts of any length are read to their end.
    """
    if network is None:
        return F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))

    @F.pandas_udf("lang_pred string, score double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array([*network.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            texts = [t.encode() if has_letter(t) else b"" for t in batch]
            pooled = network.pooled(texts)
            best = np.where([bool(t) for t in texts], pooled.argmax(axis=1), len(names) - 1)
            yield pd.DataFrame({"lang_pred": names[best], "score": np.clip(pooled.max(axis=1), 0.0, 1.0)})

    # A filter on the result would otherwise run the network a second time.
    return run.asNondeterministic()(text)


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """One row per document: doc_id, lang_pred, score (see ``label``)."""
    return docs.select("doc_id", label(F.col("text"), network).alias("found")).select("doc_id", "found.*")


def drop_undetermined(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``docs`` without the documents whose language cannot be determined.  Where ``lang`` is
    missing, it is filled with the predicted language.

    Without a trained network, only null texts and texts without a letter go, and ``lang`` stays."""
    if network is None:

        @F.pandas_udf("boolean")
        def kept(texts: pd.Series) -> pd.Series:
            return pd.Series([has_letter(t) for t in texts], dtype=bool)

        return docs.filter(kept("text"))
    predicted = F.col("found.lang_pred")
    columns = [F.coalesce("d.lang", predicted).alias(c) if c == "lang" else F.col(f"d.`{c}`") for c in docs.columns]
    labelled = docs.select(F.struct("*").alias("d"), label(F.col("text"), network).alias("found"))
    return labelled.filter(predicted != UNDETERMINED).select(*columns)
