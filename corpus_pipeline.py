"""The pipeline that turns raw documents into a sharded training corpus.

Every stage works on all documents that the one before it kept, and is written before the
next one reads it, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplespan.llm import benchmarks, language, mixing, shards, simhash
from triplespan.llm.common import documents, staged
from triplespan.llm.jobs import LENGTH_DOMAIN, TARGET_WEIGHTS


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be determined, such as those without a letter, and
    fill in missing languages, by which the mixture is weighted."""
    return language.drop_undetermined(docs, language.train(docs))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    return simhash.drop_near_copies(docs, shingle=3)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the table ``benchmark``."""
    return benchmarks.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def target_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep half of all words, mixed by target weights; each document is used once at most,
    as repetitions would undo the removal of copies."""
    return mixing.keep_mixture(docs, F.expr(LENGTH_DOMAIN), TARGET_WEIGHTS, share=0.5)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard, from 0 to 23, in which each document is stored."""
    return shards.add_shard(docs, 24)


STAGES = [
    ("language", known_language),
    ("near copies", one_of_near_copies),
    ("benchmarks", free_of_benchmarks),
    ("mixture", target_mixture),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of the folder ``sf_dir`` after all stages."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
