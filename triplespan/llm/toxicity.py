"""Toxic documents by class-conditional Kneser-Ney letter models.

Two models give the likelihood of a word, letter by letter: one learned from toxic, one from
ordinary documents.  Their highest order counts are their own; where a class has seen little
after a context, both back off to the same continuation counts of shorter contexts, so an
expression that is rare everywhere speaks for neither.  A document's score compares its two
log-likelihoods, divided by its length.  Toxic documents consist of ordinary words for the
most part, so words that the toxic model does not find far likelier carry only topic and
sampling noise, and are taken as equally likely.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from collections.abc import Set as AbstractSet
from dataclasses import dataclass
from math import exp, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplespan.llm.common import in_bounded_sample, staged

ORDER = 5
DISCOUNT = 0.75
# A word differs when the toxic model finds it this much likelier (natural logarithm).
MARGIN = 4.0
# A difference per word that is usual in toxic documents.
USUAL = 0.2
# Labelled documents per class that the models are fitted on, chosen by the hash of the text.
SAMPLE = 20_000
# Parts of the sample; each is compared by models of the others to set the scale of the score.
PARTS = 3
_WORD = re.compile(r"[^\W\d_]+")
_LONGEST = 64
_KEPT = 400_000


def words_of(text: str | None) -> list[str]:
    """Lower-case runs of letters; longer runs than 64 letters are cut into pieces."""
    found = _WORD.findall((text or "").lower())
    if found and max(map(len, found)) > _LONGEST:
        return [w[i : i + _LONGEST] for w in found for i in range(0, len(w), _LONGEST)]
    return found


def grams(word: str) -> list[str]:
    """The letter n-grams of the highest order of a word, shorter ones where it begins."""
    s = f"^{word}$"
    return [s[max(0, i - ORDER + 1) : i + 1] for i in range(1, len(s))]


class LetterModels:
    """Kneser-Ney letter models of ordinary and toxic words with shared shorter contexts.

    ``ratio`` holds the log-likelihood ratio (toxic over ordinary) of each n-gram met,
    ``unseen`` that of a letter which neither class has seen after a context.
    """

    def __init__(self, counts: list[Counter]):
        """``counts``: n-gram counts of ordinary and of toxic documents."""
        met = counts[0].keys() | counts[1].keys()
        self.shared = self._continuations(met)
        self.after: list[dict] = [defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])]
        for c in (0, 1):
            for g, n in counts[c].items():
                total = self.after[c][g[:-1]]
                total[0] += n
                total[1] += 1
        self.backed_off: dict[str, float] = {}
        self.ratio = {g: log(self._given(counts[1], 1, g) / self._given(counts[0], 0, g)) for g in met}
        ordinary, toxic = self.after
        # After such a letter only the weights of the shared backoff differ.
        self.unseen = {
            h: log(toxic[h][1] / toxic[h][0] * ordinary[h][0] / ordinary[h][1])
            for h in ordinary.keys() & toxic.keys()
        }

    @staticmethod
    def _continuations(longest: AbstractSet[str]) -> tuple[Counter, Counter, Counter]:
        """For each shorter n-gram the number of distinct letters before it; sums and kinds by context."""
        before: Counter = Counter()
        level: AbstractSet[str] = longest
        while level:
            shorter = [g[1:] for g in level if len(g) > 1]
            before.update(shorter)
            level = set(shorter)
        total: Counter = Counter()
        kinds: Counter = Counter()
        for g, n in before.items():
            total[g[:-1]] += n
            kinds[g[:-1]] += 1
        return before, total, kinds

    def _backoff(self, g: str) -> float:
        """Shared probability of the last letter of ``g`` after the letters before it."""
        if not g:
            return 1 / 1000
        if g not in self.backed_off:
            before, total, kinds = self.shared
            lower, h = self._backoff(g[1:]), g[:-1]
            seen = total[h]
            self.backed_off[g] = (max(before[g] - DISCOUNT, 0) + DISCOUNT * kinds[h] * lower) / seen if seen else lower
        return self.backed_off[g]

    def _given(self, counts: Counter, c: int, g: str) -> float:
        total, kinds = self.after[c].get(g[:-1], (0, 0))
        lower = self._backoff(g[1:])
        return (max(counts[g] - DISCOUNT, 0) + DISCOUNT * kinds * lower) / total if total else lower


class Comparison:
    """Compares texts by the ratios that ``LetterModels`` learned; remembers words it has met."""

    def __init__(self, ratio: dict[str, float], unseen: dict[str, float]):
        self.ratio, self.unseen = ratio, unseen
        self.known: dict[str, float] = {}

    def word(self, word: str) -> float:
        """Log-likelihood of a word in toxic over that in ordinary documents, 0 within the margin."""
        ratio, unseen = self.ratio, self.unseen
        value = sum(ratio[g] if g in ratio else unseen.get(g[:-1], 0.0) for g in grams(word))
        return value if value > MARGIN else 0.0

    def compare(self, texts: list[str | None]) -> list[float]:
        """Difference of the length-normalised log-likelihoods of each text; 0 without words.

        Every use of a word counts, so a long text compares like a short one with the same
        share of toxic words.
        """
        known, out = self.known, []
        for text in texts:
            words = words_of(text)
            if len(known) > _KEPT:
                known.clear()
            value = 0.0
            for w, n in Counter(words).items():
                v = known.get(w)
                if v is None:
                    v = known[w] = self.word(w)
                if v:
                    value += v * n
            mean = value / len(words) if words else 0.0
            # Below 1, so that a text of a few words cannot outweigh many on the scale.
            out.append(mean / (mean + USUAL))
        return out


@dataclass
class Scale:
    """Logistic scale from the compared log-likelihoods to a score between 0 and 1."""

    slope: float
    offset: float

    @staticmethod
    def fit(x: np.ndarray, toxic: np.ndarray) -> Scale:
        """Logistic regression by Newton steps with a light penalty on the slope."""
        rows = np.stack([x, np.ones_like(x)], axis=1)
        w = np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
            gradient = rows.T @ (toxic - p) - [0.01 * w[0], 0]
            hessian = (rows * (p * (1 - p))[:, None]).T @ rows + np.diag([0.01, 1e-6])
            step = np.linalg.solve(hessian, gradient)
            w += np.clip(step, -2, 2)
        return Scale(max(float(w[0]), 1e-6), float(w[1]))

    def __call__(self, x: float) -> float:
        return 1 / (1 + exp(-min(max(self.slope * x + self.offset, -30), 30)))


def _gram_counts(sample: DataFrame) -> list[list[Counter]]:
    """N-gram counts of the ordinary and the toxic documents of each part of the bounded sample."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: Counter = Counter()
        for b in batches:
            for part, toxic, text in zip(b["part"], b["toxic"], b["text"]):
                words.update((part, toxic, w) for w in words_of(text))
        counts: Counter = Counter()
        for (part, toxic, word), n in words.items():
            for g in grams(word):
                counts[part, toxic, g] += n
        yield pd.DataFrame(list(counts), columns=["part", "toxic", "gram"]).assign(n=list(counts.values()))

    summed = (
        sample.mapInPandas(run, "part int, toxic int, gram string, n long")
        .groupBy("part", "toxic", "gram")
        .agg(F.sum("n").alias("n"))
    )
    counts = [[Counter(), Counter()] for _ in range(PARTS)]
    for batch in summed.toArrow().to_batches():
        for part, toxic, gram, n in zip(*(column.to_pylist() for column in batch.columns)):
            counts[part][toxic][gram] = n
    return counts


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document of ``docs``: doc_id, score (0 to 1), predicted (1 from a score of 0.7).

    ``labels`` (doc_id, toxic 0 or 1) names the documents to learn from; at most about
    ``SAMPLE`` of each class are used.  The scale of the score is set on documents of the
    sample that were compared by models of its other parts.  Null labels and null texts teach
    nothing.  Texts without a letter get the score of an undecided comparison.  Without
    labelled documents of both classes every score is 0.
    """
    usable = labels.filter("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int")).distinct()
    sizes = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    chosen = F.lit(False)
    for toxic, rows in sizes.items():
        chosen = chosen | ((F.col("toxic") == toxic) & in_bounded_sample(F.col("doc_id"), rows, SAMPLE))
    part = F.pmod(F.xxhash64("text", F.lit(11)), F.lit(PARTS)).cast("int").alias("part")
    # The ids of the sample are few by its bound, so the texts need no shuffle to meet them.
    of_sample = docs.filter("text is not null").select("doc_id", "text").join(F.broadcast(usable.filter(chosen)), "doc_id")
    sample = staged(of_sample.select("toxic", "text", part), "toxicity")
    counts = _gram_counts(sample)

    def ratios(left_out: int | None) -> tuple[dict[str, float], dict[str, float]]:
        used: list[Counter] = [Counter(), Counter()]
        for k, of_part in enumerate(counts):
            for c in (0, 1):
                if k != left_out:
                    used[c].update(of_part[c])
        models = LetterModels(used)
        return models.ratio, models.unseen

    # Bounded by the sample: n-grams of at most five letters.
    broadcast = docs.sparkSession.sparkContext.broadcast
    partial, whole = broadcast([ratios(k) for k in range(PARTS)]), broadcast(ratios(None))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        comparisons = [Comparison(*r) for r in partial.value]
        for b in batches:
            x = [comparisons[k].compare([t])[0] for k, t in zip(b["part"], b["text"])]
            yield pd.DataFrame({"toxic": b["toxic"], "x": x})

    fitted = sample.mapInPandas(compare, "toxic int, x double").toPandas()
    scale = Scale.fit(fitted["x"].to_numpy(), fitted["toxic"].to_numpy())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        comparison = Comparison(*whole.value)
        for b in batches:
            scores = [scale(x) for x in comparison.compare(b["text"].tolist())]
            yield pd.DataFrame({"doc_id": b["doc_id"], "score": scores})

    scored = docs.select("doc_id", "text").mapInPandas(run, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
