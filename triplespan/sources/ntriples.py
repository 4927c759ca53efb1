"""Load an N-Triples dump (one statement per text line) into a triple table.

Each line is classified and parsed on its own with column expressions, so the load is a
single map stage over the lines followed by one de-duplicating shuffle; a bad line never
fails the job, it lands in a quarantine table instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplespan.vocab import TRIPLE_COLUMNS

_IRI = r"<([^<>\"\s]*)>"
_BNODE = r"(_:\S+?)"
# Escapes that stand for a character: a backslash with another letter, a code unit that is no
# surrogate, a pair of surrogates, or a code point up to 10FFFF that is no surrogate.
_ESCAPE = (
    r"\\(?:[^uU]|u(?![dD][89a-fA-F])[0-9A-Fa-f]{4}|u[dD][89abAB][0-9A-Fa-f]{2}\\u[dD][c-fC-F][0-9A-Fa-f]{2}"
    r"|U(?:0000(?![dD][89a-fA-F])|000[1-9A-Fa-f]|0010)[0-9A-Fa-f]{4})"
)
_LITERAL = r"\"([^\"\\]*+(?:" + _ESCAPE + r"[^\"\\]*+)*+)\"(?:@([A-Za-z]+(?:-[A-Za-z0-9]+)*)|\^\^<([^<>\"\s]*)>)?"

# One N-Triples statement: subject, predicate, object, final dot.  The literal body is
# written as an unrolled loop with possessive quantifiers, so matching a literal of many
# thousand words needs no backtracking stack.  Groups:
# 1 subject IRI, 2 subject blank node, 3 predicate, 4 object IRI, 5 object blank node,
# 6 literal body (still escaped), 7 language tag, 8 datatype IRI.
STATEMENT_REGEX = (
    r"^(?:" + _IRI + r"|(_:\S+))[ \t]+" + _IRI + r"[ \t]+"
    r"(?:" + _IRI + r"|" + _BNODE + r"|" + _LITERAL + r")[ \t]*\.\z"
)

# Pieces of an escaped literal body: runs of \uXXXX escapes, \UXXXXXXXX, other escapes,
# plain text.
_PIECE_REGEX = r"(?:\\u[0-9A-Fa-f]{4})+|\\U[0-9A-Fa-f]{8}|\\.|[^\\]+"

# Single-character escapes and what they stand for.
_ESCAPES = {"\\n": "\n", "\\t": "\t", "\\r": "\r", "\\b": "\b", "\\f": "\f", '\\"': '"', "\\'": "'", "\\\\": "\\"}


def read_dump_text(spark, paths: str | list[str]) -> DataFrame:
    """Read N-Triples text files as dump lines ``(line_id, line)``.

    ``line_id`` is unique across the input (Spark assigns it per partition), not the line's
    position in the file, which a distributed text reader does not know.
    """
    return spark.read.text(paths).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line")
    )


def strip_blanks(c: Column) -> Column:
    """Remove blanks and tabs at both ends of a line."""
    return F.trim(c, F.lit(" \t"))


def unescape_literal(body: Column) -> Column:
    """Decode backslash escapes of an N-Triples literal (quote, backslash, n, t, r, b, f,
    \\uXXXX including surrogate pairs, \\UXXXXXXXX)."""
    pieces = F.regexp_extract_all(body, F.lit(_PIECE_REGEX), 0)

    def decode(p: Column) -> Column:
        expr = F.when(
            p.startswith("\\u"),
            F.decode(F.unhex(F.regexp_replace(p, r"\\u", "")), "UTF-16BE"),
        ).when(
            p.startswith("\\U"),
            F.decode(F.unhex(F.substring(p, 3, 8)), "UTF-32"),
        )
        for esc, char in _ESCAPES.items():
            expr = expr.when(p == esc, F.lit(char))
        return expr.when(p.startswith("\\"), F.substring(p, 2, 1)).otherwise(p)

    return F.when(F.instr(body, "\\") == 0, body).otherwise(F.array_join(F.transform(pieces, decode), ""))


# Subject and predicate at the start of a valid statement; the match stops after them, so
# it never scans a long literal.
_HEAD_REGEX = r"^(<[^<>\"\s]*>|_:\S+)[ \t]+<([^<>\"\s]*)>[ \t]+"


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``status`` (empty, comment, parsed, rejected) and the parsed triple columns.

    The full statement pattern is matched once to validate a line.  The parts of a valid
    line are then cut out with cheap operations: the head (subject, predicate) by a
    pattern anchored at the start, the object as the rest of the line, and for a literal
    its language tag or datatype from the short text after the closing quote (which is the
    last quote of the line, as tags and datatype IRIs contain none).  Triple columns are
    null unless status is parsed.
    """
    stripped = strip_blanks(F.col(line_col))
    status = (
        F.when(stripped == "", "empty")
        .when(stripped.startswith("#"), "comment")
        .when(stripped.rlike(STATEMENT_REGEX), "parsed")
        .otherwise("rejected")
    )
    staged = lines.select("*", status.alias("status"), stripped.alias("_s"))
    return _cut_statement(staged, F.col("status") == "parsed", [*lines.columns, "status"])


def _cut_statement(staged: DataFrame, valid: Column | None, keep: list[str]) -> DataFrame:
    """``keep`` plus the triple columns cut from ``_s``, a stripped line that matches the
    statement pattern where ``valid`` holds (every row when ``valid`` is None); the triple
    columns are null where it does not."""

    def only(c: Column) -> Column:
        return c if valid is None else F.when(valid, c)

    s = F.col("_s")
    head = F.regexp_extract(s, _HEAD_REGEX, 0)
    staged = staged.select(
        "*",
        only(F.regexp_extract(s, _HEAD_REGEX, 1)).alias("_subj"),
        only(F.regexp_extract(s, _HEAD_REGEX, 2)).alias("pred"),
        only(s.substr(F.length(head) + 1, F.length(s))).alias("_o"),
    )
    o = F.col("_o")
    kind = (
        F.when(o.isNull(), F.lit(None).cast("string"))
        .when(o.startswith("<"), "iri")
        .when(o.startswith("_:"), "bnode")
        .otherwise("literal")
    )
    # Text after the closing quote of a literal: "@tag ." or "^^<datatype> ." or " .".
    suffix = F.substring_index(o, '"', -1)
    body = F.expr("substring(_o, 2, length(_o) - length(substring_index(_o, '\"', -1)) - 2)")
    staged = staged.select("*", kind.alias("_kind"), suffix.alias("_suffix"))
    lit = F.col("_kind") == "literal"
    return staged.select(
        *keep,
        F.when(F.col("_subj").startswith("<"), F.expr("substring(_subj, 2, length(_subj) - 2)"))
        .otherwise(F.col("_subj"))
        .alias("subj"),
        "pred",
        F.when(F.col("_kind") == "iri", F.regexp_extract(o, r"^<([^<>\"\s]*)>", 1))
        .when(F.col("_kind") == "bnode", F.regexp_extract(o, r"^(_:\S+?)[ \t]*\.$", 1))
        .when(lit, unescape_literal(body))
        .alias("obj"),
        F.col("_kind").alias("obj_kind"),
        F.when(lit, F.nullif(F.regexp_extract("_suffix", r"^@([A-Za-z0-9-]+)", 1), F.lit(""))).alias("lang"),
        F.when(lit, F.nullif(F.regexp_extract("_suffix", r"^\^\^<([^<>\"\s]*)>", 1), F.lit(""))).alias(
            "datatype"
        ),
    )


def parse_triples(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct statements of the parsable lines (subj, pred, obj, obj_kind, lang, datatype).

    Lines are filtered by the statement pattern first and then cut without a status column:
    a filter on a computed status would be pushed below its projection and match the
    pattern a second time."""
    stripped = lines.select(strip_blanks(F.col(line_col)).alias("_s"))
    valid = stripped.filter(F.col("_s").rlike(STATEMENT_REGEX))
    return _cut_statement(valid, None, []).select(*TRIPLE_COLUMNS).distinct()


def reject_lines(lines: DataFrame, line_col: str = "line", id_col: str = "line_id") -> DataFrame:
    """Lines that are neither empty, comments nor valid statements, copied unchanged."""
    return classify_lines(lines, line_col).filter(F.col("status") == "rejected").select(id_col, line_col)


def dump_quality_report(lines: DataFrame, vocab_abstract: str) -> DataFrame:
    """One-row validation report of a dump.

    lines, empty, comments, parsed, rejected, statements, repeated_lines, blank_subjects,
    non_english.  Each figure is an exact aggregate; the three distinct counts are computed
    by separate aggregations combined in one union and one final aggregation, never by a
    cross join.
    """
    classified = classify_lines(lines)
    per_line = classified.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("status") == "empty", 1)).alias("empty"),
        F.count(F.when(F.col("status") == "comment", 1)).alias("comments"),
        F.count(F.when(F.col("status") == "parsed", 1)).alias("parsed"),
        F.count(F.when(F.col("status") == "rejected", 1)).alias("rejected"),
        F.count(F.when((F.col("status") == "parsed") & F.col("subj").startswith("_:"), 1)).alias(
            "blank_subjects"
        ),
        F.count(
            F.when(
                (F.col("status") == "parsed")
                & (F.col("pred") == vocab_abstract)
                & ~F.col("lang").eqNullSafe("en"),
                1,
            )
        ).alias("non_english"),
    ).withColumn("part", F.lit("lines"))
    statements = (
        classified.filter(F.col("status") == "parsed")
        .select(*TRIPLE_COLUMNS)
        .distinct()
        .agg(F.count(F.lit(1)).alias("statements"))
        .withColumn("part", F.lit("statements"))
    )
    texts = (
        classified.select("line").distinct().agg(F.count(F.lit(1)).alias("distinct_lines"))
        .withColumn("part", F.lit("texts"))
    )
    combined = per_line.unionByName(statements, allowMissingColumns=True).unionByName(
        texts, allowMissingColumns=True
    )
    agg = combined.agg(
        *[F.max(c).alias(c) for c in ["lines", "empty", "comments", "parsed", "rejected", "statements"]],
        (F.max("lines") - F.max("distinct_lines")).alias("repeated_lines"),
        F.max("blank_subjects").alias("blank_subjects"),
        F.max("non_english").alias("non_english"),
    )
    return agg.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in agg.columns])


# Characters that an IRI cannot hold: blanks and everything before them, and these marks.
_NOT_IN_IRI = r"[\x00-\x20<>\"{}|^`\\]"


def statement_lines(triples: DataFrame) -> DataFrame:
    """The statements with ``line``, their N-Triples form, and ``valid``: whether they have one.

    A line is valid when its IRIs are and ``classify_lines`` reads the same statement back from
    it; a literal with both language and datatype, for instance, has no such line.
    """
    literal = F.col("obj")
    for char, escape in (("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r")):
        literal = F.replace(literal, F.lit(char), F.lit(escape))

    def iri(c: str) -> Column:
        return F.concat(F.lit("<"), F.col(c), F.lit(">"))

    obj = (
        F.when(F.col("obj_kind") == "iri", iri("obj"))
        .when(F.col("obj_kind") == "bnode", F.col("obj"))
        .otherwise(
            F.concat(
                F.lit('"'),
                literal,
                F.lit('"'),
                F.coalesce(F.concat(F.lit("@"), F.col("lang")), F.lit("")),
                F.coalesce(F.concat(F.lit("^^"), iri("datatype")), F.lit("")),
            )
        )
    )
    subj = F.when(F.col("subj").startswith("_:"), F.col("subj")).otherwise(iri("subj"))
    statement = F.struct(*TRIPLE_COLUMNS)
    written = triples.select(statement.alias("statement"), F.concat_ws(" ", subj, iri("pred"), obj, F.lit(".")).alias("line"))
    iris = [
        F.when(~F.col("statement.subj").startswith("_:"), F.col("statement.subj")),
        F.col("statement.pred"),
        F.when(F.col("statement.obj_kind") == "iri", F.col("statement.obj")),
        F.col("statement.datatype"),
    ]
    sound = ~F.concat_ws("", *iris).rlike(_NOT_IN_IRI)
    same = (F.col("status") == "parsed") & F.col("statement").eqNullSafe(statement)
    return classify_lines(written).select("statement.*", "line", (sound & same).alias("valid"))
