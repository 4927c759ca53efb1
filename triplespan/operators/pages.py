"""Global numbering of subjects in code-point order, and pages of them.

A global row number is usually written as ``row_number()`` over an unpartitioned window,
which moves every row into one task.  Here the subjects are range-partitioned by a sort,
each row gets its position inside its partition, and a tiny table of per-partition counts
(one row per partition) gives each partition its starting offset.  Only that count table is
small enough to combine in one place; the subjects themselves never leave their partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplespan.operators.graph import subjects_with_property
from triplespan.session import checkpoint_root
from triplespan.vocab import DEFAULT, PAGE_SIZE, Vocab

_LOW_BITS = (1 << 33) - 1


def number_rows(df: DataFrame, order_col: str) -> DataFrame:
    """Add ``position`` (0-based, global) in ascending ``order_col`` order.

    ``df`` must be distinct in ``order_col``.  The sorted frame is checkpointed (written to the
    session's checkpoint folder, see ``checkpoint_root``) so that counts and rows come from
    the same partitioning even when tasks are retried.
    """
    spark = df.sparkSession
    ordered = df.repartitionByRange(order_col).sortWithinPartitions(order_col)
    ordered = ordered.withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_idx", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    )
    checkpoint_root(spark)
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: bounded by the partition count, not by the data.
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")
    )
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn("position", (F.col("_offset") + F.col("_idx")).cast("bigint"))
        .drop("_mid", "_part", "_idx", "_offset")
    )


def abstract_subjects(store: DataFrame, vocab: Vocab = DEFAULT) -> DataFrame:
    """(position, subj) for every subject with an abstract, in code-point order from 0."""
    return number_rows(subjects_with_property(store, vocab.abstract), "subj").select("position", "subj")


def subject_page(store: DataFrame, page: int = 0, batch: int = PAGE_SIZE, vocab: Vocab = DEFAULT) -> DataFrame:
    """Subjects numbered page*batch .. page*batch+batch-1."""
    lo = page * batch
    return abstract_subjects(store, vocab).filter((F.col("position") >= lo) & (F.col("position") < lo + batch))


def subject_batches(
    store: DataFrame, batch: int = PAGE_SIZE, pages: int | None = None, vocab: Vocab = DEFAULT
) -> DataFrame:
    """(subj, position, page) for every abstract-carrying subject; ``page < pages`` if given."""
    out = abstract_subjects(store, vocab).withColumn("page", F.floor(F.col("position") / batch).cast("bigint"))
    if pages is not None:
        out = out.filter(F.col("page") < pages)
    return out.select("subj", "position", "page")


# ---- reference SQL (DuckDB dialect; input tables as views under their names) --------------

SUBJECT_BATCHES_SQL = """
select subj, position, position // 50 as page from (
  select subj, row_number() over (order by subj) - 1 as position
  from (select distinct subj from kg_triples where pred = 'http://kb.invalid/ontology/abstract'))
"""

SUBJECT_PAGE_SQL = """
select position, subj from (""" + SUBJECT_BATCHES_SQL + """) where position < 50
"""
