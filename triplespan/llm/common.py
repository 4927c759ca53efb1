"""Helpers that the document operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from triplespan.session import run_folder


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table ``documents`` (doc_id, text, lang, source, n_chars)."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts lineage: a lost executor costs its running tasks, not the work behind the stage.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, name)}/{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(folds: int, key: str = "doc_id") -> Column:
    """Fold of a document: CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def in_bounded_sample(row_key: Column, rows: int, bound: int) -> Column:
    """True for about ``bound`` of ``rows`` rows, chosen by the hash of ``row_key``; for all
    rows when there are no more than ``bound``."""
    if rows <= bound:
        return F.lit(True)
    return F.pmod(F.xxhash64(row_key, F.lit(7)), F.lit(1_000_000)) < F.lit(int(1_000_000 * bound / rows))


def map_rows(df: DataFrame, run: Callable[[Iterator[list[tuple]]], Iterable[list[tuple]]], schema: str) -> DataFrame:
    """``df`` through ``run``, which takes the rows of a task in lists and yields lists of rows
    of ``schema``.  Nulls stay None and long numbers exact, which pandas does not promise."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def batches(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in run(list(zip(*(c.to_pylist() for c in b.columns))) for b in arrow):
            columns = zip(*rows) if rows else [()] * len(fields)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, fields.types)], schema=fields)

    return df.mapInArrow(batches, schema)
