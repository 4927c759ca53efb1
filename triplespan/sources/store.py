"""Load the graph store: the triple table written once in a layout for the graph lookups.

The extraction jobs select store rows by predicate (labels, types, abstracts) and by
subject (the statements of a set of subjects).  Written range-partitioned and sorted by
(pred, subj), every file holds one contiguous run of that order, so the Parquet min/max
statistics of each file and row group let a ``pred = ...`` filter skip everything else, and
a predicate holding a third of all rows (the link-only edges) is cut into many files by its
subjects.  The store is a set of statements: repeated rows are written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from triplespan.vocab import TRIPLE_COLUMNS

ORDER = ["pred", "subj"]


def write_store(triples: DataFrame, path: str, partitions: int | None = None, mode: str = "errorifexists") -> None:
    """Write the distinct statements of ``triples`` to ``path`` in (pred, subj) order.

    The range partitioning also clusters equal statements, so the de-duplication needs no
    shuffle of its own.  ``partitions`` defaults to the session's shuffle partitions.
    """
    rows = triples.select(*TRIPLE_COLUMNS)
    ranged = rows.repartitionByRange(partitions, *ORDER) if partitions else rows.repartitionByRange(*ORDER)
    ranged.dropDuplicates().sortWithinPartitions(*ORDER).write.mode(mode).parquet(path)
