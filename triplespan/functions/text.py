"""Column expressions for text: sentences, tokens, label patterns, IRI local names.

Everything here is a plain ``Column`` built from Spark SQL built-ins and higher-order
functions, so it runs inside whole-stage code generation with no Python worker.
Regular expressions are Java regexes (as Spark evaluates them).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any white space character, no-break and other special blanks included.
SPACE = r"\p{IsWhite_Space}"

# A token is, at each point: a number with inner separators (3,000 or 2.5); else a run of
# letters, digits, underscore, '#', apostrophe or hyphen; else one other non-blank character.
TOKEN_REGEX = rf"\p{{N}}+(?:[.,]\p{{N}}+)+|[\p{{L}}\p{{N}}_#'-]+|[^{SPACE}\p{{L}}\p{{N}}_#'-]"

# A sentence is a maximal run of characters other than . ! ? and line breaks, with the run
# of . ! ? right after it.  A dot between two digits ends none.
SENTENCE_REGEX = r"(?:[^.!?\r\n]++|(?<=\p{N})\.(?=\p{N}))++[.!?]*"

# Longest IRI suffix that starts with a letter or underscore and continues with letters,
# digits, dot, underscore or hyphen.
LOCAL_NAME_REGEX = r"([\p{L}_][\p{L}\p{N}._\-]*)$"

# A parenthesised part of a label: '(' up to the next ')' or to the end.
PARENTHESIS_REGEX = r"\([^)]*(?:\)|$)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: str | Column) -> Column:
    """Remove white space (blanks, tabs, line breaks) at both ends."""
    return F.regexp_replace(_col(c), rf"^{SPACE}+|{SPACE}+$", "")


def tokens(c: str | Column) -> Column:
    """Cut a text into its tokens, in order, case kept; white space is dropped."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_REGEX), 0)


def sentences(c: str | Column) -> Column:
    """Split a text into trimmed, non-empty sentences (array<string>, text order)."""
    raw = F.regexp_extract_all(_col(c), F.lit(SENTENCE_REGEX), 0)
    trimmed = F.transform(raw, trim_space)
    return F.filter(trimmed, lambda s: s != "")


def local_name(c: str | Column) -> Column:
    """Short name of an IRI: its local-name suffix, or the whole IRI if there is none."""
    col = _col(c)
    name = F.regexp_extract(col, LOCAL_NAME_REGEX, 1)
    return F.when(name == "", col).otherwise(name)


def namespace(c: str | Column) -> Column:
    """IRI without its local-name suffix (empty when there is no suffix)."""
    col = _col(c)
    name = F.regexp_extract(col, LOCAL_NAME_REGEX, 1)
    return F.when(name == "", F.lit("")).otherwise(F.left(col, F.length(col) - F.length(name)))


def label_tokens(c: str | Column) -> Column:
    """Tokens of a label with its parenthesised parts blanked and stray ')' tokens dropped."""
    toks = tokens(F.regexp_replace(_col(c), PARENTHESIS_REGEX, " "))
    return F.filter(toks, lambda t: t != ")")


def cut_at_comma(toks: str | Column) -> Column:
    """The tokens before the first ',' token (all of them when there is none)."""
    col = _col(toks)
    end = F.array_position(F.concat(col, F.array(F.lit(","))), ",") - 1
    return F.slice(col, F.lit(1), end.cast("int"))


def label_pattern(c: str | Column) -> Column:
    """Token pattern of a label: parenthesised parts blanked, stray ')' dropped,
    cut before the first ',' token.  May be an empty array."""
    return cut_at_comma(label_tokens(c))


def pattern_key(pattern: str | Column) -> Column:
    """Case-free lookup key of a token pattern: lower-cased tokens joined by one blank."""
    return F.lower(F.array_join(_col(pattern), " "))


def quote_to_apostrophes(toks: str | Column) -> Column:
    """Rewrite every double quote inside each token as two apostrophes."""
    return F.transform(_col(toks), lambda t: F.replace(t, F.lit('"'), F.lit("''")))
