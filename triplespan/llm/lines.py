"""Removal of passages that documents repeat: overlapping windows of three lines.

Each run of three consecutive lines is hashed.  A window that occurs elsewhere before is a
repetition, and the lines that repetitions cover are removed.  Windows overlap, so a repeated
passage of three lines or more is covered whole.  A text of fewer lines is one window.  Texts
are joined only with the positions to remove.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplespan.llm.common import staged

WINDOW = 3


def _windows(docs: DataFrame) -> DataFrame:
    """(doc_id, version, at, high, low): the 128-bit hash of every window with a visible character."""
    lines = F.split("text", "\n", -1)

    def hashed(i: Column) -> Column:
        run = [F.get("lines", i + k) for k in range(WINDOW)]
        return F.struct(i.alias("at"), F.xxhash64(*run).alias("high"), F.xxhash64(F.lit(1), *run).alias("low"))

    starts = F.sequence(F.lit(0), F.greatest(F.size("lines") - WINDOW, F.lit(0)))
    return (
        docs.filter("text is not null")
        .select("doc_id", "version", lines.alias("lines"))
        .select("doc_id", "version", F.explode(F.transform(starts, hashed)).alias("w"), "lines")
        .filter(F.array_join(F.slice("lines", F.col("w.at") + 1, WINDOW), "").rlike(r"[^\p{IsWhite_Space}]"))
        .select("doc_id", "version", "w.at", "w.high", "w.low")
    )


def _kept_lines(starts: Column, lines: Column) -> Column:
    """``lines`` without those that windows at the sorted ``starts`` cover."""
    ends = F.concat(F.array(F.lit(0)), F.transform(starts, lambda s: s + WINDOW))
    nexts = F.concat(starts, F.array(F.size(lines)))
    gaps = F.zip_with(ends, nexts, lambda a, b: F.slice(lines, a + 1, F.greatest(b - a, F.lit(0))))
    return F.flatten(gaps)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, text without repeated passages, n_lines, removed_lines.

    Documents come in the order of their ids; the first occurrence of a window stays, and so
    do occurrences that overlap it in the same document.  Windows without a visible character
    are no passages.  A text of fewer than three lines repeats only an equal text.  Null texts
    stay as they are.  Rows with equal id and text are one document and get equal results; a
    null id comes last.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    windows = _windows(keyed)
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "version", "at")
    firsts = (
        windows.groupBy("high", "low")
        .agg(F.min(order).alias("first"), F.max(order).alias("final"))
        .filter(F.col("first") != F.col("final"))
        .select("high", "low", "first")
    )
    same = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("version") == F.col("first.version"))
    repeated = staged(
        windows.join(firsts, ["high", "low"])
        .filter(~same | (F.col("at") >= F.col("first.at") + WINDOW))
        .groupBy("doc_id", "version")
        .agg(F.sort_array(F.collect_set("at")).alias("starts")),
        "repeated",
    )
    lines = F.split("text", "\n", -1)
    # Texts and positions grow together: the same join at every size keeps needs in proportion.
    joined = keyed.alias("d").join(
        repeated.hint("merge").alias("r"),
        F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.col("d.version") == F.col("r.version")),
        "left",
    )
    cut = joined.select(
        "d.doc_id",
        "text",
        F.coalesce(F.size(F.when(F.col("text").isNotNull(), lines)), F.lit(0)).alias("n_lines"),
        F.when(F.col("starts").isNotNull(), _kept_lines(F.col("starts"), lines)).alias("kept"),
    )
    return cut.select(
        "doc_id",
        F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n")).alias("text"),
        "n_lines",
        F.when(F.col("kept").isNull(), 0).otherwise(F.col("n_lines") - F.size("kept")).alias("removed_lines"),
    )
