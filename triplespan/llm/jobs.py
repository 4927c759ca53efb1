"""The document jobs: each takes (spark, folder of input tables) and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplespan.llm import (
    benchmarks,
    byte_tokens,
    filters,
    fingerprints,
    infilling,
    language,
    lines,
    mixing,
    perplexity,
    shards,
    simhash,
    tokens,
    toxicity,
)
from triplespan.llm.common import documents, fold


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents of two of three folds."""
    docs = documents(spark, tables_dir)
    held_out = fold(3) == 1
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~held_out)
    scores = toxicity.score_toxicity(docs, labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the 32k SentencePiece model in the folder TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return tokens.count_tokens(documents(spark, tables_dir), model)


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-copy component of every document."""
    return simhash.near_copies(documents(spark, tables_dir), shingle=3)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents of three of four folds."""
    docs = documents(spark, tables_dir)
    held_out = fold(4) == 2
    network = language.train(docs.filter(~held_out))
    found = language.identify(docs, network)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited version of it, with their likeness."""
    return fingerprints.edited_fingerprints(documents(spark, tables_dir))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of three or more lines, or shorter whole texts, that occur before."""
    return lines.drop_repeated_lines(documents(spark, tables_dir))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents contain, by document and item."""
    return benchmarks.find_items(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    return shards.shard_documents(documents(spark, tables_dir), 24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


# Long texts are a domain of their own: they teach the use of long contexts.
LENGTH_DOMAIN = "case when length(text) >= 8000 then 'long' else 'short' end"
TARGET_WEIGHTS = {"domain": {"long": 0.4, "short": 0.6}, "lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}}


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document is used in a mixture of half of all words, in up to four epochs."""
    return mixing.mix(documents(spark, tables_dir), F.expr(LENGTH_DOMAIN), TARGET_WEIGHTS, share=0.5, epochs=4)


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a class model learned from six of seven folds."""
    docs = documents(spark, tables_dir)
    held_out = fold(7) == 2
    scored = perplexity.score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def byte_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the multilingual byte-level BPE in the folder TOKENIZER_DIR,
    with digests of the ids and of the bytes that they decode to."""
    ranks = byte_tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    decoded = byte_tokens.decode(byte_tokens.encode(documents(spark, tables_dir), ranks), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )


def infilled_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half of all documents rearranged for filling in their middle, with digests of the new and
    of the restored texts."""
    return infilling.digests(infilling.fill_in_middle(infilling.framed(documents(spark, tables_dir))))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters remove in every order, for each language."""
    failed = filters.failed_filters(documents(spark, tables_dir), F.coalesce("lang", F.lit("")))
    return filters.audit(failed, spark.read.parquet(f"{tables_dir}/labels.parquet"))
