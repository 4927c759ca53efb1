"""Mining of relation-context exports: token sets, frequent itemsets, rules, vocabularies.

Input is a context table with the five export columns.  Itemsets and rules come from Spark
ML's parallel FP-growth; vocabularies are a count per term and a top-100 that Spark computes
with per-partition top-k before one small merge.  The vocabulary (at most 100 terms) is the
only thing ever brought to the driver, to turn it into a literal for the row-wise filters.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplespan.functions.contexts import context_tokens, token_set
from triplespan.sources.layout import spread
from triplespan.vocab import RELATION_COLUMNS

VOCABULARY_SIZE = 100
RARE_FRACTION = 0.7
# Most transactions in one partition of an FP-growth run, on average.
PARTITION_ROWS = 50_000


def with_tokens(df: DataFrame) -> DataFrame:
    """Add ``left`` and ``right`` token arrays of the two context strings."""
    return df.select(
        *RELATION_COLUMNS,
        context_tokens("leftcsv").alias("left"),
        context_tokens("rightcsv").alias("right"),
    )


def with_sets(df: DataFrame) -> DataFrame:
    """Add ``leftset`` and ``rightset``: distinct tokens, sorted by code point."""
    t = with_tokens(df)
    return t.select(*RELATION_COLUMNS, token_set("left").alias("leftset"), token_set("right").alias("rightset"))


def fp_growth(transactions: DataFrame, items_col: str, support: float, confidence: float = 0.8):
    """Fit FP-growth on a column of distinct-item arrays.

    FP-growth keeps its input in memory, a partition at a time, and item sets take far more room
    there than in files.  So partitions are bounded by rows: a larger input has more of them."""
    items = transactions.select(items_col)
    parts = max(items.sparkSession.sparkContext.defaultParallelism, math.ceil(items.count() / PARTITION_ROWS))
    return FPGrowth(itemsCol=items_col, minSupport=support, minConfidence=confidence).fit(spread(items, parts))


def frequent_itemsets(transactions: DataFrame, items_col: str, support: float) -> DataFrame:
    """Itemsets contained in at least ceil(support * n) transactions, items sorted."""
    model = fp_growth(transactions, items_col, support)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint"))


def association_rules(transactions: DataFrame, items_col: str, support: float, confidence: float) -> DataFrame:
    """Rules I - {c} -> {c} with confidence >= ``confidence`` among frequent itemsets."""
    model = fp_growth(transactions, items_col, support, confidence)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        "consequent",
        F.col("confidence").cast("double"),
        F.col("lift").cast("double"),
        F.col("support").cast("double"),
    )


def min_count(n: int, support: float) -> int:
    """Smallest count that meets ``support`` over ``n`` transactions."""
    return int(math.ceil(support * n))


def term_counts(tokens: DataFrame, col: str) -> DataFrame:
    """(term, count) over every occurrence in array column ``col``."""
    return tokens.select(F.explode(col).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("count"))


def vocabulary(tokens: DataFrame, col: str, size: int = VOCABULARY_SIZE) -> DataFrame:
    """(term, count, rank): the ``size`` most frequent terms, ties by term, rank from 1."""
    top = term_counts(tokens, col).orderBy(F.desc("count"), F.asc("term")).limit(size)
    # At most ``size`` rows reach this window.
    w = Window.orderBy(F.desc("count"), F.asc("term"))
    return top.select("term", F.col("count").cast("bigint"), F.row_number().over(w).cast("int").alias("rank"))


def vocabulary_terms(vocab: DataFrame) -> list[str]:
    """The vocabulary terms in rank order (bounded by the vocabulary size)."""
    return [r["term"] for r in vocab.orderBy("rank").select("term").collect()]


def with_count_vector(df: DataFrame, tokens_col: str, terms: list[str], out_col: str) -> DataFrame:
    """Add ``out_col``: map from each vocabulary term occurring in ``tokens_col`` to its
    number of occurrences.  The in-vocabulary tokens are projected first, so the per-term
    counts scan that short array rather than re-filtering the whole context."""
    kept = F.filter(tokens_col, lambda t: t.isin(terms)) if terms else F.slice(tokens_col, 1, 0)
    entries = F.transform(
        F.array_distinct("_kept"),
        lambda t: F.struct(
            t.alias("key"), F.size(F.filter("_kept", lambda x: x == t)).cast("bigint").alias("value")
        ),
    )
    return df.withColumn("_kept", kept).withColumn(out_col, F.map_from_entries(entries)).drop("_kept")


def rare_terms(vocab_terms: list[str], fraction: float = RARE_FRACTION) -> list[str]:
    """Terms of rank above floor(fraction * v): the least frequent part of the vocabulary."""
    return vocab_terms[int(math.floor(fraction * len(vocab_terms))):]


def remove_rare_terms(tokens_col: str, rare: list[str]):
    """Drop every token equal to a rare term, ignoring case; order of the rest kept."""
    low = sorted({t.lower() for t in rare})
    if not low:
        return F.col(tokens_col)
    return F.filter(tokens_col, lambda t: ~F.lower(t).isin(low))


def dedupe_by_entity(df: DataFrame) -> DataFrame:
    """One row per distinct entity value (null entities form one group); the other columns
    come together from one row of the group (the smallest by value)."""
    best = F.min(F.struct("leftcsv", "rightcsv", "relation", "subject")).alias("r")
    return df.groupBy("entity").agg(best).select("r.leftcsv", "entity", "r.rightcsv", "r.relation", "r.subject")


def vocabulary_report(left: DataFrame, right: DataFrame) -> DataFrame:
    """Two rows (left, right): vocabulary size and terms in rank order joined by '|'."""

    def one(v: DataFrame, side: str) -> DataFrame:
        return v.agg(
            F.count(F.lit(1)).cast("bigint").alias("size"),
            F.array_join(
                F.transform(F.array_sort(F.collect_list(F.struct("rank", "term"))), lambda x: x["term"]), "|"
            ).alias("terms"),
        ).select(F.lit(side).alias("side"), "size", F.coalesce("terms", F.lit("")).alias("terms"))

    return one(left, "left").unionByName(one(right, "right"))


def sample_preview(sets: DataFrame, fraction: float = 0.2, seed: int = 17) -> DataFrame:
    """Bernoulli sample: every row kept independently with probability ``fraction``."""
    return sets.sample(withReplacement=False, fraction=fraction, seed=seed)


# ---- reference SQL (DuckDB dialect; input tables as views under their names) --------------


def _vocabulary_sql(col: str) -> str:
    """Top-100 terms of one context side; tokens split at single blanks, trailing empties
    dropped, null and blank-only values giving no token."""
    return f"""
with t as (
  select unnest(case when {col} is null then []::varchar[]
                     when {col} <> '' and rtrim({col}, ' ') = '' then []::varchar[]
                     else string_split(rtrim({col}, ' '), ' ') end) as term
  from context_rows),
c as (select term, count(*) as count from t group by term)
select term, count, rank from (
  select term, count, row_number() over (order by count desc, term) as rank from c) where rank <= 100
"""


VOCABULARY_LEFT_SQL = _vocabulary_sql("leftcsv")
VOCABULARY_RIGHT_SQL = _vocabulary_sql("rightcsv")
