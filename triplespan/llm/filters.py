"""How document filters interact: what each removes, in every order in which they may run.

Four filters judge a text by itself; the fifth finds texts that an earlier document has.  For
it, texts meet in ranges of the alphabet, which beginnings of texts divide: short ones where
texts differ soon, longer ones where many begin alike.  Each range fills a compressed trie with
its full texts; the end of a text holds the least id that has it, and every other document with
the text is a repetition.  Tasks do the same with their own texts before the shuffle, so however
many copies a text has, each task sends it on once.

All counts come from how many documents fail each combination of filters.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplespan.llm.common import map_rows

FILTERS = "ABCDE"
SHORT, MONOTONOUS, LOUD, MARKED, REPEATED = (1 << k for k in range(len(FILTERS)))
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MARKS = b"#$%&*|"
# Bytes of text in one range, which one trie holds, and of a task's own texts before the shuffle.
RANGE_BYTES = 32_000_000
# Texts by whose beginnings a range is bounded.
_SAMPLES = 16
_NO_ID = 1 << 63


def failures(text: str) -> int:
    """The filters that a text fails by itself, as a sum of ``SHORT`` (under 200 words),
    ``MONOTONOUS`` (fewer than half of the words distinct), ``LOUD`` (over 3 % capitals A to Z)
    and ``MARKED`` (holds one of # $ % & * |)."""
    data = text.encode()
    words = data.split()
    return (
        SHORT * (len(words) < 200)
        + MONOTONOUS * (100 * len(set(words)) < 50 * len(words))
        + LOUD * (100 * (len(data) - len(data.translate(None, _CAPITALS))) > 3 * len(text))
        + MARKED * (len(data.translate(None, _MARKS)) < len(data))
    )


class Node:
    """A place in the trie.  ``holders`` counts the rows with the least id whose text ends here."""

    __slots__ = ("edges", "least", "holders")

    def __init__(self) -> None:
        self.edges: dict[str, tuple[str, Node]] = {}
        self.least = -1
        self.holders: Counter | None = None


def common_length(label: str, text: str, at: int) -> int:
    """Length of the longest beginning of ``label`` that ``text`` has from ``at`` on."""
    low, high = 0, 1
    while high < len(label) and text.startswith(label[low:high], at + low):
        low, high = high, 2 * high
    high = min(high, len(label))
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """Compressed trie of full texts."""

    def __init__(self) -> None:
        self.root, self.size = Node(), 0

    def end_of(self, text: str) -> Node:
        """The node where a text ends, made if the text is new."""
        node, at = self.root, 0
        while at < len(text):
            edge = node.edges.get(text[at])
            if edge is None:
                new = Node()
                node.edges[text[at]] = (text[at:], new)
                self.size += len(text) - at
                return new
            label, following = edge
            if not text.startswith(label, at):
                shared = common_length(label, text, at)
                split = Node()
                split.edges[label[shared]] = (label[shared:], following)
                node.edges[text[at]] = (label[:shared], split)
                label, following = label[:shared], split
            node, at = following, at + len(label)
        return node

    def add(self, text: str, doc_id: int, row: tuple, n: int) -> Counter:
        """Add ``n`` equal rows; returns the rows that are now known to repeat a smaller id's text."""
        node = self.end_of(text)
        if node.holders is None or doc_id < node.least:
            repeated, node.least, node.holders = node.holders, doc_id, Counter({row: n})
            return repeated or Counter()
        if doc_id > node.least:
            return Counter({row: n})
        node.holders[row] += n
        return Counter()

    def texts(self) -> Iterator[tuple[str, Counter]]:
        """Every text with the rows that hold it first."""
        waiting = [("", self.root)]
        while waiting:
            text, node = waiting.pop()
            if node.holders:
                yield text, node.holders
            waiting.extend((text + label, following) for label, following in node.edges.values())


def range_bounds(docs: DataFrame) -> list[str]:
    """Beginnings of texts, in order, that cut the texts into ranges of about ``RANGE_BYTES``.

    They come from a sample by bytes, which decides only where a text is compared.  A beginning
    that is too common for one range gives way to longer ones, unless one whole text is."""
    size = F.octet_length("text") + 8
    total = docs.agg(F.sum(size)).first()[0] or 0
    if total <= RANGE_BYTES:
        return []
    chance = size * (_SAMPLES * 2.0**31 / RANGE_BYTES)
    open_texts = docs.filter(F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(2**31)) < chance).select("text")
    counts, length = {}, 32
    while open_texts is not None:
        beginning = F.substring("text", 1, length).alias("beginning")
        found = open_texts.groupBy(beginning).agg(F.count(F.lit(1)).alias("n"), F.max(F.length("text")).alias("longest"))
        common = []
        for r in found.collect():
            if r["n"] > _SAMPLES and r["longest"] > length:
                common.append(r["beginning"])
            else:
                counts[r["beginning"]] = r["n"]
        open_texts = open_texts.filter(beginning.isin(common)) if common else None
        length *= 8
    bounds, seen = [], 0
    for beginning in sorted(counts):
        if seen >= _SAMPLES:
            bounds.append(beginning)
            seen = 0
        seen += counts[beginning]
    return bounds


def failed_filters(docs: DataFrame, part: Column) -> DataFrame:
    """part, doc_id, ``failed`` (the sum of all filters that the document fails) and ``n``, the
    number of rows that are alike in all three.

    Null texts count as empty, and an empty text can repeat another.  A document without an id
    repeats any with an id, but no other one without.
    """
    docs = docs.select(part.alias("part"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    bounds = range_bounds(docs)
    ranges = len(bounds) + 1
    spark = docs.sparkSession
    tasks = min(ranges, max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism))
    shared = spark.sparkContext.broadcast(bounds)

    def own_texts(batches: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        """Judge each text, and find the repetitions among those of the task."""
        bounds, trie = shared.value, TextTrie()

        def first_ones() -> Iterator[list[tuple]]:
            for text, holders in trie.texts():
                yield [(*row, n, bisect_right(bounds, text), text) for row, n in holders.items()]

        for b in batches:
            done = []
            for part, doc_id, text in b:
                row = (part, doc_id, failures(text))
                for (*known, failed), n in trie.add(text, _NO_ID if doc_id is None else doc_id, row, 1).items():
                    done.append((*known, failed | REPEATED, n, (doc_id or 0) % ranges, None))
            yield done
            if trie.size > RANGE_BYTES:
                yield from first_ones()
                trie = TextTrie()
        yield from first_ones()

    def of_ranges(batches: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        """Find the repetitions among the texts of each range; ranges come one after another."""
        trie, at = TextTrie(), None
        for b in batches:
            done = []
            for *row, n, number, text in b:
                if number != at:
                    done += [(*first, k) for _, holders in trie.texts() for first, k in holders.items()]
                    trie, at = TextTrie(), number
                if text is None:
                    done.append((*row, n))
                    continue
                doc_id = _NO_ID if row[1] is None else row[1]
                for (*known, failed), k in trie.add(text, doc_id, tuple(row), n).items():
                    done.append((*known, failed | REPEATED, k))
            yield done
        yield [(*first, k) for _, holders in trie.texts() for first, k in holders.items()]

    columns = "part string, doc_id long, failed int, n long"
    judged = map_rows(docs, own_texts, columns + ", range int, text string")
    in_ranges = judged.repartitionById(tasks, F.floor(F.col("range") * tasks / ranges).cast("int"))
    return map_rows(in_ranges.sortWithinPartitions("range"), of_ranges, columns)


def audit(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of every order of the filters, per part.

    One row per part, filter_order and step, with the numbers of documents that are left after
    the step (kept), that it removes, that fail it but were removed before (redundant) and that
    fail no other filter (unique_fails); how many of the removed ones ``labels`` (doc_id,
    quality, toxic) calls good and toxic; and ``shapley``, what the filter removes in all orders.
    """
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    combinations = (
        failed.join(known, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.when(F.col("quality") == 1, F.col("n")).otherwise(0)).alias("good"),
            F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
        )
    )
    orders = F.lit(["".join(p) for p in permutations(FILTERS)])
    steps = combinations.withColumn("filter_order", F.explode(orders)).select(
        "*", F.posexplode(F.split("filter_order", "")).alias("before", "letter")
    )

    def fails(letter: Column) -> Column:
        return F.get(F.lit([1 << k for k in range(len(FILTERS))]), F.instr(F.lit(FILTERS), letter) - 1).bitwiseAND(F.col("failed")) > 0

    removed_before = F.exists(F.slice(F.split("filter_order", ""), F.lit(1), F.col("before")), fails)
    judged = steps.select("*", fails(F.col("letter")).alias("fails"), removed_before.alias("gone"))

    def total(condition: Column, name: str, of: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0)).alias(name)

    removed = F.col("fails") & ~F.col("gone")
    per_step = judged.groupBy("part", "filter_order", (F.col("before") + 1).alias("step"), "letter").agg(
        total(~F.col("fails") & ~F.col("gone"), "kept"),
        total(removed, "removed"),
        total(F.col("fails") & F.col("gone"), "redundant"),
        total(F.col("fails") & (F.bit_count("failed") == 1), "unique_fails"),
        total(removed, "good_lost", "good"),
        total(removed, "toxic_lost", "bad"),
    )
    in_all_orders = Window.partitionBy("part", "letter")
    return per_step.withColumn("shapley", F.sum("removed").over(in_all_orders)).drop("letter")
