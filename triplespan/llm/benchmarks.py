"""Documents that contain benchmark items, by SimHash of item-sized windows.

Windows of a document as long as an item are fingerprinted and compared with the items'
fingerprints.  A fingerprint is cut into more blocks than bits may differ, so two within the
radius agree in one block at least: an equality join on the blocks finds all of them.  The
weighted similarity of the five-word shingles of window and item then decides.

A window that reaches the similarity shares most of the item's shingles.  So windows are laid
only where the text holds a shingle of an item, aligned as the shingle lies in the item; the
text elsewhere cannot match and is not fingerprinted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplespan.llm.common import staged

SHINGLE = 5
SIMILARITY = 0.8
# Bits in which the fingerprints of window and item may differ, and one block more.
RADIUS = 20
BLOCKS = RADIUS + 1
# Item shingles that are sent to every task; with more of them both sides are shuffled.
SENT_TO_TASKS = 200_000


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingles(tokens: Column) -> Column:
    """64-bit hash of every run of five words of at least five ``tokens``."""
    starts = F.sequence(F.lit(0), F.size(tokens) - SHINGLE)
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(SHINGLE)]))


def _simhash(hashes: Column) -> Column:
    """Array of the ``BLOCKS`` blocks, of three or four bits, of the SimHash of an array of hashes."""

    def bit(k: int, first: int) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda s, h: s + F.getbit(h, F.lit(k)))
        return F.when(ones * 2 > F.size(hashes), 1 << (k - first)).otherwise(0)

    edges = [64 * b // BLOCKS for b in range(BLOCKS + 1)]
    return F.array(*[sum((bit(k, a) for k in range(a + 1, b)), bit(a, a)) for a, b in zip(edges, edges[1:])])


def _similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two arrays of shingles; repeats count as often as they occur."""
    kinds = F.array_distinct(a)

    def count(hashes: Column, x: Column) -> Column:
        return F.size(F.filter(hashes, lambda y: y == x))

    shared = F.aggregate(kinds, F.lit(0), lambda s, x: s + F.least(count(a, x), count(b, x)))
    return shared / (F.size(a) + F.size(b) - shared)


def _differing(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, n: s + n)


def _version() -> Column:
    """What tells documents apart: their id and text."""
    return F.xxhash64("doc_id", "text")


def _matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc, doc_id, item_id, start, similarity): the windows of documents that match an item;
    ``doc`` is the ``_version``."""
    parsed = items.select("item_id", words(F.col("text")).alias("tokens")).filter(F.size("tokens") >= SHINGLE)
    known = staged(
        parsed.distinct()
        .select("item_id", F.size("tokens").alias("n"), _shingles(F.col("tokens")).alias("item"))
        .select("*", _simhash(F.col("item")).alias("item_print")),
        "items",
    )
    anchors = staged(known.select("n", F.posexplode("item").alias("offset", "h")).distinct(), "anchors")
    if anchors.count() <= SENT_TO_TASKS:
        anchors = F.broadcast(anchors)

    texts = docs.select(_version().alias("doc"), "doc_id", "text")
    tokens = texts.select("doc", words(F.col("text")).alias("tokens")).filter(F.size("tokens") >= SHINGLE)
    laid = (
        tokens.select("doc", F.size("tokens").alias("length"), F.posexplode(_shingles(F.col("tokens"))).alias("at", "h"))
        .join(anchors, "h")
        .select("doc", "n", F.greatest(F.least(F.col("at") - F.col("offset"), F.col("length") - F.col("n")), F.lit(0)).alias("start"))
    )
    places = staged(
        laid.groupBy("doc").agg(F.collect_set(F.struct("start", "n")).alias("places")), "places"
    )

    def content(p: Column) -> Column:
        return F.struct(p["start"].alias("start"), p["n"].alias("n"), F.slice("tokens", p["start"] + 1, p["n"]).alias("tokens"))

    windows = (
        texts.join(places.hint("merge"), "doc")
        .select("doc", "doc_id", "places", words(F.col("text")).alias("tokens"))
        .select("doc", "doc_id", F.explode(F.transform("places", content)).alias("w"))
        .select("doc", "doc_id", "w.start", "w.n", _shingles(F.col("w.tokens")).alias("window"))
        .select("*", _simhash(F.col("window")).alias("print"))
    )
    blocks = windows.select("*", F.posexplode("print").alias("block", "value"))
    of_items = known.select("*", F.posexplode("item_print").alias("block", "value"))
    # A pair that agrees in several blocks counts in the first of them.
    agreeing = F.array_position(F.zip_with("print", "item_print", lambda x, y: x == y), True)
    return (
        blocks.join(of_items, ["n", "block", "value"])
        .filter(agreeing == F.col("block") + 1)
        .filter(_differing(F.col("print"), F.col("item_print")) <= RADIUS)
        .select("doc", "doc_id", "item_id", "start", _similarity(F.col("window"), F.col("item")).alias("similarity"))
        .filter(F.col("similarity") >= SIMILARITY)
    )


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, similarity, start): every benchmark item that a document contains.

    ``items`` has item_id and text.  ``start`` is the word of the document at which the most
    similar window begins, counted from 0; the first of equal ones counts.  Words are runs of
    letters and digits, compared without case.  Null texts, and texts and items of fewer than
    five words, match nothing.  Repeated rows give one result; a null id is an id of its own.
    """
    return (
        _matches(docs, items)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", -F.col("start"))).alias("best"))
        .select("doc_id", "item_id", "best.similarity", (-F.col("best.col2")).alias("start"))
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item, those without an id included."""
    found = staged(_matches(docs, items).select("doc").distinct(), "contaminated")
    return docs.join(found.hint("merge"), _version() == found["doc"], "left_anti").select(*docs.columns)
