"""Log-probabilities of documents under a class-based bigram model.

Exchange clustering assigns words to classes so that the class of a word predicts the class
of the next one best.  A token's probability is that of its class after the previous class,
times that of the word within its class.  The most frequent words are exchanged one by one.
From there on sweeps over all training words move each word to the class under which it fits
the classes around it best, as long as the likelihood rises.

All words take part in the sweeps.  Common words have a number each; any other word has one of
``PLACES`` places by its hash, and words at one place share a class.  So the classes are a table
of fixed size, whatever the size of the vocabulary.  Counts of words are exact: those of common
words are sent to the tasks, a bounded number, and all others meet theirs in a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplespan.llm.common import staged

CLASSES = 40
# Words that are exchanged one by one before all words are.
FREQUENT = 1200
# Words that have a number of their own.
COMMON = 50_000
PLACES = 1 << 24
# Parts in which the classes of all numbers are worked out.
RANGES = 1024
SWEEPS = 3
DISCOUNT = 0.75
_KEPT = 400_000


def tokens_of(text: bytes | None) -> list[bytes]:
    """ASCII-lower-cased words between ASCII white space."""
    return (text or b"").lower().split()


def hash_of(word: bytes) -> int:
    """The hash that Spark's ``xxhash64`` gives, unsigned."""
    return xxhash.xxh64_intdigest(word, 42)


class Numbers(dict):
    """Numbers of words: 0 ends a document, common words follow, and from ``places`` on all others."""

    def __init__(self, common: dict[bytes, int], places: int):
        super().__init__(common)
        self.common, self.places = common, places

    def __missing__(self, word: bytes) -> int:
        if len(self) > _KEPT:
            self.clear()
            self.update(self.common)
        self[word] = number = self.places + hash_of(word) % PLACES
        return number


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) of all words of the column ``text`` (binary)."""

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for b in batches:
            for text in b.column("text"):
                counts.update(tokens_of(text.as_py()))
                if len(counts) > _KEPT:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return texts.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def numbered(docs: DataFrame, common: dict[bytes, int]) -> DataFrame:
    """``docs`` with its column ``text`` (binary, the last one) replaced by ``words``, the numbers of
    its words and of the end as 32-bit integers, and ``rare``, the hashes of words not common."""
    kept = docs.columns[:-1]
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = Numbers(shared.value, COMMON + 1)
        for b in batches:
            words, rare = [], []
            for text in b.column("text"):
                found = tokens_of(text.as_py())
                own = np.fromiter(map(numbers.__getitem__, found), np.int32, len(found))
                words.append(np.append(own, np.int32(0)).tobytes())
                rare.append(np.array([hash_of(found[i]) for i in np.flatnonzero(own > COMMON)], np.uint64).view(np.int64))
            columns = [b.column(c) for c in kept] + [pa.array(words, pa.binary()), pa.array(rare, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "words", "rare"])

    types = [f"{f.name} {f.dataType.simpleString()}" for f in docs.schema.fields[:-1]]
    return docs.mapInArrow(run, ", ".join([*types, "words binary", "rare array<long>"]))


def _sequence(b: pa.RecordBatch) -> np.ndarray:
    """The words of all texts of a batch, one text after the other, with an end before and after each."""
    return np.frombuffer(b"".join([bytes(4), *b.column("words").to_pylist()]), np.int32)


def _summed(df: DataFrame, run, size: int) -> np.ndarray:
    """Sum of the arrays of this size that ``run`` makes of the record batches."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, dtype=np.int64)
        for b in batches:
            counts += run(b)
        met = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(counts[met])], ["cell", "n"])

    found = df.mapInArrow(cells, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size)
    counts[found["cell"].to_numpy()] = found["n"].to_numpy()
    return counts


def _pairs(first: np.ndarray, firsts: int, second: np.ndarray, seconds: int) -> np.ndarray:
    """How often each value of ``first`` stands beside each one of ``second``, as one row."""
    return np.bincount(first.astype(np.int64) * seconds + second, minlength=firsts * seconds)


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Class of every unit: each unit in turn moves to the class that raises the likelihood of
    the class bigrams most, until no unit moves or ``sweeps`` are done."""

    def xlogx(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1e-12))

    size = len(pairs)
    order = np.argsort(-pairs.sum(axis=1), kind="stable")
    member = np.empty(size, dtype=np.int64)
    member[order] = np.arange(size) % classes
    one = np.eye(classes)[member]
    after, before = pairs @ one, pairs.T @ one  # counts of each unit with the classes around it
    table = one.T @ after
    for _ in range(sweeps):
        moved = 0
        for u in order:
            old, own = member[u], pairs[u, u]
            row, column = after[u].copy(), before[u].copy()
            row[old] -= own
            column[old] -= own
            table[old] -= row
            table[:, old] -= column
            table[old, old] -= own
            # Tokens that follow and precede the other members of each class, whichever class the unit is in.
            sums = table.sum(axis=1) + column, table.sum(axis=0) + row
            # Change of the likelihood for each class that the unit may join.
            gain = (xlogx(table + row) - xlogx(table)).sum(axis=1) + (xlogx(table.T + column) - xlogx(table.T)).sum(axis=1)
            corner = table.diagonal()
            gain += xlogx(corner + row + column + own) + xlogx(corner) - xlogx(corner + row) - xlogx(corner + column)
            for total, part in zip(sums, (row, column)):
                gain -= xlogx(total + part.sum() + own) - xlogx(total)
            new = int(np.argmax(gain))
            table[new] += row
            table[:, new] += column
            table[new, new] += own
            if new != old:
                moved += 1
                member[u] = new
                for counts, around in ((after, pairs[:, u]), (before, pairs[u])):
                    counts[:, old] -= around
                    counts[:, new] += around
        if not moved:
            break
    return member


def transitions(table: np.ndarray) -> np.ndarray:
    """Probability of each class after each class, discounted and smoothed by the classes' own.

    ``table`` counts each class after each class.  The last row is for a word without a class."""
    alone = (table.sum(axis=0) + 1) / (table.sum() + len(table))
    table = np.pad(table, ((0, 1), (0, 0)))
    kept = np.maximum(table - DISCOUNT, 0) / np.maximum(table.sum(axis=1, keepdims=True), 1)
    return kept + (1 - kept.sum(axis=1, keepdims=True)) * alone


def likelihood(table: np.ndarray) -> float:
    """What the classes add to the log-likelihood of the words: their mutual information times the pairs."""

    def total(x: np.ndarray) -> float:
        return float((x * np.log(np.maximum(x, 1))).sum())

    return total(table) - total(table.sum(axis=0)) - total(table.sum(axis=1))


def fit_of_classes(table: np.ndarray) -> np.ndarray:
    """What one neighbour adds to the fit of a word to each class (columns).  Rows: the class of
    the word after it, then the class of the word before it.

    This is the change of ``likelihood`` for each occurrence that joins a class."""
    kept = table + 0.5
    return np.vstack([np.log(kept / kept.sum(axis=1, keepdims=True)).T, np.log(kept / kept.sum(axis=0))])


def cluster(texts: DataFrame, common: int) -> tuple[np.ndarray, np.ndarray]:
    """Exchange clustering of all words of the ``numbered`` texts, of which ``common`` are common.

    Returns the class of every number, ``CLASSES`` where no word has it, and the counts of each
    class after each class."""
    texts, context = texts.select("words"), texts.sparkSession.sparkContext
    none, wide = CLASSES, CLASSES + 1
    units = min(FREQUENT, common) + 1
    # Number w is at w // RANGES in range w % RANGES, so common words are dealt to all ranges.
    width = -(-(COMMON + 1 + PLACES) // RANGES)

    def beside(b: pa.RecordBatch) -> np.ndarray:
        own = np.minimum(_sequence(b), units)
        return _pairs(own[:-1], units + 1, own[1:], units + 1)

    member = np.full(width * RANGES, none, dtype=np.uint8)
    member[:units] = exchange(_summed(texts, beside, (units + 1) ** 2).reshape(units + 1, -1)[:-1, :-1], CLASSES)

    def neighbours(member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of each frequent word with the classes after and before it, and of all classes."""
        shared = context.broadcast(member)

        def run(b: pa.RecordBatch) -> np.ndarray:
            words = _sequence(b)
            own, classes = np.minimum(words, units), shared.value[words]
            after = _pairs(own[:-1], units + 1, classes[1:], wide)
            before = _pairs(own[1:], units + 1, classes[:-1], wide)
            return np.concatenate([after, before, _pairs(classes[:-1], wide, classes[1:], wide)])

        counts = _summed(texts, run, (2 * (units + 1) + wide) * wide).reshape(-1, wide)[:, :none]
        shared.destroy()
        after, before, table = np.split(counts, [units + 1, 2 * (units + 1)])
        return np.hstack([after[:-1], before[:-1]]), table[:-1]

    def moved(member: np.ndarray, table: np.ndarray) -> np.ndarray:
        """``member`` with the best class for every word that is not frequent."""
        fit = np.pad(fit_of_classes(table).reshape(2, none, none), ((0, 0), (0, 1), (0, 0))).reshape(2 * wide, none)
        shared = context.broadcast(member)

        def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Every use of a word as 4 bytes, by range: where it is, the class before and after it."""
            for b in batches:
                words = _sequence(b)
                at, classes = np.flatnonzero(words >= units), shared.value[words].astype(np.int64)
                own = words[at].astype(np.int64)
                uses = np.sort((own % RANGES << 32) | (own // RANGES << 16) | (classes[at - 1] << 8) | classes[at + 1])
                met, starts = np.unique(uses >> 32, return_index=True)
                offsets = np.append(starts, len(uses)).astype(np.int32) * 4
                data = pa.py_buffer(uses.astype(np.uint32).tobytes())
                cells = pa.Array.from_buffers(pa.binary(), len(met), [None, pa.py_buffer(offsets.tobytes()), data])
                yield pa.RecordBatch.from_arrays([pa.array(met, pa.int32()), cells], ["range", "uses"])

        def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """The classes of each range, whose rows follow each other."""
            counts, met = np.zeros((width, 2 * wide)), np.zeros(width, dtype=bool)

            def classes(part: int) -> pa.RecordBatch:
                at, found = np.flatnonzero(met), np.full(width, none, dtype=np.uint8)
                found[at] = (counts[at] @ fit).argmax(axis=1)
                counts[at], met[at] = 0, False
                return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([found.tobytes()])], ["range", "classes"])

            now = None
            for b in batches:
                for part, uses in zip(b.column("range").to_pylist(), b.column("uses").to_pylist()):
                    if now is not None and part != now:
                        yield classes(now)
                    now, use = part, np.frombuffer(uses, np.uint32)
                    at = use >> 16
                    met[at] = True
                    np.add.at(counts, (at, use & 255), 1)
                    np.add.at(counts, (at, wide + (use >> 8 & 255)), 1)
            if now is not None:
                yield classes(now)

        uses = texts.mapInArrow(places, "range int, uses binary").repartition("range").sortWithinPartitions("range")
        new = np.full((width, RANGES), none, dtype=np.uint8)
        for r in uses.mapInArrow(best, "range int, classes binary").toArrow().to_pylist():
            new[:, r["range"]] = np.frombuffer(r["classes"], np.uint8)
        shared.destroy()
        new = new.ravel()
        new[:units] = member[:units]
        return new

    best = None
    around, table = neighbours(member)
    for _ in range(SWEEPS):
        if best:
            # Frequent words move first, then the others beside them.
            member = np.append((around @ fit_of_classes(table)).argmax(axis=1).astype(np.uint8), member[units:])
        member = moved(member, table)
        around, table = neighbours(member)
        if best and likelihood(table) <= likelihood(best[1]):
            break
        best = member, table
    return best


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    Tokens are the words and one end.  ``score`` is the log10 probability of the text under
    the model learned from the texts for which ``learn`` is true, ``base_score`` that under
    add-one smoothed word frequencies.  Both give words that training lacks the probability of
    one more word: of the class at the word's place or, where that has none, of any class.
    Null texts count as empty, and an empty text is its end alone.  Repeated rows stay repeated.
    """
    docs = docs.select("doc_id", F.coalesce(learn, F.lit(False)).alias("learn"), F.col("text").cast("binary").alias("text"))
    counted = staged(word_counts(docs.filter("learn")), "words")
    ends = docs.filter("learn").count()
    totals = counted.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("kinds")).first()
    train_tokens, kinds = (totals["n"] or 0) + ends, totals["kinds"] + (ends > 0)
    top = counted.orderBy(F.desc("n"), "word").limit(COMMON).toArrow().to_pylist()
    common = {r["word"]: i for i, r in enumerate(top, 1)}
    texts = staged(numbered(docs, common).withColumn("row", F.monotonically_increasing_id()), "numbered")
    member, table = cluster(texts.filter("learn"), len(common))

    last = top[-1] if top else {"word": b"", "n": 0}
    is_rare = (F.col("n") < last["n"]) | ((F.col("n") == last["n"]) & (F.col("word") > F.lit(last["word"])))
    others = counted.filter(is_rare).select(F.xxhash64("word").alias("word"), "n")
    shared = docs.sparkSession.sparkContext.broadcast(member)

    def classes_of(b: pa.RecordBatch) -> np.ndarray:
        places = b.column("word").to_numpy().view(np.uint64) % np.uint64(PLACES)
        return np.bincount(shared.value[COMMON + 1 + places.astype(np.int64)], minlength=CLASSES + 1)

    words = _summed(others.select("word"), classes_of, CLASSES + 1)[:-1]
    words += np.bincount(member[(ends == 0) : len(common) + 1], minlength=CLASSES + 1)[:-1]
    # Tokens, distinct words and one more word of each class.
    held = table.sum(axis=0) + words + 1
    follow = transitions(table) / held
    follow = np.log10(np.hstack([follow, follow.sum(axis=1, keepdims=True)]))
    # Uses of the end and of common words; those of other words are joined.
    uses = np.array([ends, *(r["n"] for r in top)])
    model = docs.sparkSession.sparkContext.broadcast((follow, np.append(np.log10(uses + 1), 0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        member, (follow, single) = shared.value, model.value
        for b in batches:
            words = _sequence(b)
            classes, own = member[words], np.minimum(words[1:], len(single) - 1)
            # Every text has an end, so none is without tokens.
            starts = np.append(0, np.flatnonzero(words[1:] == 0)[:-1] + 1)
            sums = [np.add.reduceat(x, starts) for x in (np.ones(len(own), np.int64), (single[own] > 0).astype(np.int64), single[own], follow[classes[:-1], classes[1:]])]
            yield pa.RecordBatch.from_arrays([b.column("row"), b.column("doc_id"), *map(pa.array, sums)], ["row", "doc_id", "n_tokens", "known", "seen", "classes"])

    scored = texts.select("row", "doc_id", "words").mapInArrow(run, "row long, doc_id long, n_tokens long, known long, seen double, classes double")
    rare = (
        texts.select("row", F.explode("rare").alias("word"))
        .join(others, "word")
        .groupBy("row")
        .agg(F.count(F.lit(1)).alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_seen"))
    )
    seen = F.col("seen") + F.coalesce("rare_seen", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(int(train_tokens)).cast("long").alias("train_tokens"),
        (seen - F.col("n_tokens") * F.log10(F.lit(float(train_tokens + kinds + 1)))).alias("base_score"),
        (seen + F.col("classes")).alias("score"),
    )
