"""Shards of nearly equal bytes by a k-d tree over the documents' metadata.

A node of the tree that stands for several shards is split at a weighted median: along the
dimension in which its documents lie widest apart (source, language or text size), at the
place that divides its bytes as its shards are divided.  Medians are found by counting bytes
in ever finer ranges of the sorting key, so no step sorts or gathers the documents; only the
few numbers of each node reach the driver.

Equal texts lie at one point and stay in one shard, unless they hold more bytes than an
eighth of a shard; those are spread over neighbouring places by their ids.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplespan.llm.common import staged

DIMENSIONS = ("by_source", "by_lang", "by_size")
# A key has 16 bits for the place along a dimension and 32 that order documents at one place.
_RANGE_BITS = 16
_KEY_BITS = 48


@dataclass
class Node:
    """Part of the tree that holds the shards ``first`` to ``first + shards - 1``."""

    first: int
    shards: int
    dimension: str = DIMENSIONS[0]
    low: float = 0.0
    width: float = 1.0
    cut: int = 0
    parts: list[Node] = field(default_factory=list)

    def key(self) -> Column:
        """Sorting key of a document along the node's dimension."""
        place = (F.col(self.dimension) - F.lit(self.low)) / F.lit(self.width) * F.lit(65535.0)
        return F.shiftleft(place.cast("long"), 32).bitwiseOR(F.col("tie"))

    def leaf(self) -> Column:
        """First shard of the undivided node that a document belongs to."""
        if not self.parts:
            return F.lit(self.first)
        left, right = self.parts
        return F.when(self.key() < F.lit(self.cut), left.leaf()).otherwise(right.leaf())


def _as_number(name: Column) -> Column:
    """Place of a name along its dimension: its hash, as names have no distances; 0 for null."""
    return F.when(name.isNull(), 0.0).otherwise(F.xxhash64(name).bitwiseAND(F.lit((1 << 48) - 1)).cast("double"))


def points(docs: DataFrame, shards: int) -> DataFrame:
    """(doc_id, size, text_crc32, text_hash, tie) and the dimensions of every document.

    ``size`` is the UTF-8 bytes of the text plus 8."""
    text = F.coalesce("text", F.lit(""))
    rows = staged(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
            _as_number(F.col("source").cast("string")).alias("by_source"),
            _as_number(F.col("lang").cast("string")).alias("by_lang"),
        ),
        "sizes",
    )
    total = rows.agg(F.sum("size").alias("n")).first()["n"] or 0
    groups = rows.groupBy("text_hash").agg(
        F.min("by_source").alias("by_source"),
        F.min("by_lang").alias("by_lang"),
        (F.sum("size") > total / shards / 8).alias("spread"),
    )
    own = F.when(F.col("spread"), F.xxhash64("text_hash", "doc_id")).otherwise(F.xxhash64("text_hash"))
    return staged(
        rows.drop("by_source", "by_lang")
        .join(groups, "text_hash")
        .select("*", F.log2("size").alias("by_size"), own.bitwiseAND(F.lit(0xFFFFFFFF)).alias("tie"))
        .drop("spread"),
        "points",
    )


def _place_cuts(placed: DataFrame, wanted: dict[int, tuple[Node, float]], tolerance: float) -> None:
    """Set ``cut`` of each node so that about the wanted bytes have smaller keys."""
    rest = {first: (node, bytes_left, 0) for first, (node, bytes_left) in wanted.items()}
    for shift in range(_KEY_BITS - _RANGE_BITS, -1, -_RANGE_BITS):
        key, inside, need = F.lit(None).cast("long"), F.lit(False), F.lit(0.0)
        for first, (node, bytes_left, prefix) in rest.items():
            here = F.col("node") == first
            key = F.when(here, F.shiftright(node.key(), shift)).otherwise(key)
            inside = inside | (here & (F.shiftright(node.key(), shift + _RANGE_BITS) == F.lit(prefix)))
            need = F.when(here, F.lit(bytes_left)).otherwise(need)
        ranges = placed.filter(inside).groupBy("node", key.alias("range")).agg(F.sum("size").alias("size"))
        upto = F.sum("size").over(Window.partitionBy("node").orderBy("range"))
        reached = (
            ranges.withColumn("upto", upto)
            .filter(F.col("upto") >= need)
            .groupBy("node")
            .agg(F.min(F.struct("range", "upto", "size")).alias("r"))
            .select("node", "r.*")
        )
        for row in reached.collect():
            node, bytes_left, _ = rest.pop(row["node"])
            before = row["upto"] - row["size"]
            if row["size"] > tolerance and shift:
                rest[node.first] = (node, bytes_left - before, row["range"])
            else:
                nearer = row["range"] if bytes_left - before < row["upto"] - bytes_left else row["range"] + 1
                node.cut = nearer << shift
        if not rest:
            return


def grow_tree(placed: DataFrame, shards: int) -> Node:
    """The k-d tree of ``shards`` leaves over the documents ``placed`` (see ``points``)."""
    root = Node(0, shards)
    widest: dict[str, float] = {}
    open_nodes = [root] if shards > 1 else []
    while open_nodes:
        firsts = [n.first for n in open_nodes]
        here = placed.withColumn("node", root.leaf()).filter(F.col("node").isin(firsts))
        spans = [f(d).alias(f"{name}_{d}") for d in DIMENSIONS for name, f in (("low", F.min), ("high", F.max))]
        found = {r["node"]: r for r in here.groupBy("node").agg(F.sum("size").alias("size"), *spans).collect()}
        wanted = {}
        for node in open_nodes:
            left = node.shards // 2
            if node.first in found:
                row = found[node.first]
                width = {d: row[f"high_{d}"] - row[f"low_{d}"] for d in DIMENSIONS}
                widest = widest or width
                node.dimension = max(DIMENSIONS, key=lambda d: width[d] / (widest[d] or 1.0))
                node.low, node.width = row[f"low_{node.dimension}"], width[node.dimension] or 1.0
                wanted[node.first] = (node, row["size"] * left / node.shards)
        if wanted:
            share = sum(r["size"] for r in found.values()) / sum(n.shards for n in open_nodes)
            _place_cuts(here, wanted, share / 1000)
        grown = []
        for node in open_nodes:
            left = node.shards // 2
            node.parts = [Node(node.first, left), Node(node.first + left, node.shards - left)]
            grown += [n for n in node.parts if n.shards > 1]
        open_nodes = grown
    return root


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, text_hash, shard (from 0), slot.

    ``slot`` numbers the documents of a shard from 0 without gaps.  Null texts count as
    empty, null sources and languages as the smallest.  Repeated rows are documents of their
    own.  With fewer texts than shards some shards stay empty.
    """
    placed = points(docs, shards)
    sharded = placed.withColumn("shard", grow_tree(placed, shards).leaf())
    # Slots are counted in parts of a shard, which then follow each other.
    parts = 8 + placed.count() // (shards * 20_000)
    in_parts = sharded.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        in_parts.groupBy("shard", "part")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    numbered = in_parts.withColumn("at", F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_hash")))
    return numbered.join(starts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "text_hash", "shard", (F.col("start") + F.col("at") - 1).cast("long").alias("slot")
    )


def add_shard(docs: DataFrame, shards: int = 24) -> DataFrame:
    """``docs`` with the column ``shard``; a column of that name is replaced."""
    kept = [c for c in docs.columns if c != "shard"]
    where = shard_documents(docs, shards).select("doc_id", "text_hash", "shard").distinct().alias("w")
    same = F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.xxhash64(F.coalesce("d.text", F.lit(""))) == F.col("w.text_hash"))
    return docs.alias("d").join(where.hint("merge"), same).select(*[f"d.`{c}`" for c in kept], "w.shard")
