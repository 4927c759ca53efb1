"""Document fingerprints by consistent weighted sampling.

A document is a set of words weighted by how often they occur.  Each sample draws, from the
hash of a word alone, two gamma variates and a uniform one; they turn the word's weight into a
level and a priority, and the word of the smallest priority with its level is the sample.
Two documents have equal samples with the probability of their generalised Jaccard
similarity: the summed smaller over the summed larger weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplespan.llm.common import staged

SAMPLES = 44
_FIRST = -(2**63)


def _samples() -> list[Column]:
    """For each sample the smallest priority (upper bits) and, in the lower 16 bits, the word and
    level it belongs to.

    Reads the columns ``term`` (hash of a word) and ``weight`` (logarithm of its count)."""
    out = []
    for k in range(SAMPLES):
        bits = F.xxhash64("term", F.lit(k))

        def gamma(at: int, bits: Column = bits) -> Column:
            """Gamma variate of shape 2: minus the logarithm of a product of two uniform ones."""
            first, second = (F.shiftrightunsigned(bits, at + 12 * i).bitwiseAND(F.lit(4095)) + F.lit(0.5) for i in (0, 1))
            return -F.log(first * second * F.lit(2.0**-24))

        r, c = gamma(0), gamma(24)
        beta = F.shiftrightunsigned(bits, 24) * F.lit(2.0**-40)
        level = F.floor(F.col("weight") / r + beta)
        priority = F.log(c) - r * (level - beta + 1)
        # Priorities lie between -128 and 4 for counts below 10^40; 38 bits keep their fraction.
        upper = F.shiftleft(((priority + 128) * F.lit(2.0**38)).cast("long"), 16)
        out.append(F.min(upper.bitwiseOR(F.xxhash64("term", level).bitwiseAND(F.lit(0xFFFF)))).alias(f"s{k}"))
    return out


def signatures(texts: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and the column ``samples``, an array of ``SAMPLES`` numbers of 16 bits, of each text.

    Words are lower-case runs of other characters than white space.  A text without words has
    one empty word.  Rows with equal keys count as one text.
    """
    terms = (
        texts.select(*keys, F.explode(F.split(F.lower("text"), r"\s+")).alias("word"))
        .select(*keys, F.xxhash64("word").alias("term"))
        .groupBy(*keys, "term")
        .agg(F.log(F.count(F.lit(1)).cast("double")).alias("weight"))
    )
    sampled = terms.groupBy(*keys).agg(*_samples())
    parts = [F.col(f"s{k}").bitwiseAND(F.lit(0xFFFF)).cast("int") for k in range(SAMPLES)]
    return sampled.select(*keys, F.array(*parts).alias("samples"))


def as_text(samples: Column) -> Column:
    """A fingerprint as four hexadecimal digits per sample."""
    return F.array_join(F.transform(samples, lambda s: F.lower(F.lpad(F.hex(s), 4, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples: the estimated similarity of two documents."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(float(SAMPLES))


def next_ids(ids: DataFrame) -> DataFrame:
    """(id, next_id) of each distinct id: the next smaller one, after the smallest the largest.

    Ids are sorted by ranges; only the first id of each range meets those of the others."""
    ranged = staged(
        ids.distinct().repartitionByRange(F.desc("id")).select("id", F.spark_partition_id().alias("part")), "ids"
    )
    firsts = ranged.groupBy("part").agg(F.max("id").alias("first"))
    by_part = Window.orderBy("part")
    everything = by_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = firsts.select(
        "part", F.coalesce(F.lead("first").over(by_part), F.first("first").over(everything)).alias("after")
    )
    inside = Window.partitionBy("part").orderBy(F.desc("id"))
    return (
        ranged.withColumn("next_id", F.lead("id").over(inside))
        .join(after, "part")
        .select("id", F.coalesce("next_id", "after").alias("next_id"))
    )


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version, and what they tell about likeness.

    The edited text keeps the first half of the document and replaces the second by the
    beginning of the next document in descending order of doc_id.  One row per doc_id:
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next.
    Null texts count as empty.  Of rows with one id the smallest text counts; a null id comes last.
    """
    texts = docs.select(F.coalesce("doc_id", F.lit(_FIRST)).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    order = staged(next_ids(texts.select("id")), "order")
    unique = texts.groupBy("id").agg(F.min("text").alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    beginnings = (
        unique.select("id", half.alias("half"))
        .join(order, "id")
        .select(F.col("id").alias("before"), F.col("next_id").alias("id"), "half")
        .join(unique, "id")
        .select(F.col("before").alias("id"), F.col("id").alias("next_id"), F.expr("left(text, half)").alias("beginning"))
    )
    kept = F.expr("left(text, length(text) - cast(floor(length(text) / 2) as int))")
    edited = unique.join(beginnings, "id").select("id", "next_id", "text", F.concat(kept, "beginning").alias("edited"))

    both = F.array(*[F.struct(F.lit(e).alias("is_edited"), F.col(c).alias("text")) for e, c in ((False, "text"), (True, "edited"))])
    sampled = signatures(edited.select("id", F.explode(both).alias("t")).select("id", "t.*"), "id", "is_edited")
    paired = sampled.groupBy("id").agg(
        F.max(F.when(~F.col("is_edited"), F.col("samples"))).alias("own"),
        F.max(F.when(F.col("is_edited"), F.col("samples"))).alias("other"),
    )
    described = edited.select(
        "id", "next_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256")
    )
    marked = staged(described.join(paired, "id"), "fingerprints")
    following = marked.select(F.col("id").alias("next_id"), F.col("own").alias("following"))
    return marked.join(following, "next_id").select(
        F.nullif("id", F.lit(_FIRST)).alias("doc_id"),
        "n_chars",
        "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("other")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("other")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
    )
