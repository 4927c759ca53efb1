"""Graph queries of several statement patterns that share variables.

A pattern is (subject, predicate, object), each a variable such as ``?film``, an IRI or, as an
object, a ``Literal``.  Every pattern is a filtered scan of the triple table; patterns are joined
on all variables they share with those before, starting with the one that says most.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplespan.vocab import BIRTH_PLACE, ONTOLOGY


@dataclass(frozen=True)
class Literal:
    """A literal object, equal only to one with the same text, language and datatype."""

    text: str
    lang: str | None = None
    datatype: str | None = None


Term = str | Literal
Pattern = tuple[Term, Term, Term]

# Films whose director and star were born in the same place.
SAME_BIRTH_PLACE: list[Pattern] = [
    ("?film", ONTOLOGY + "director", "?director"),
    ("?film", ONTOLOGY + "starring", "?star"),
    ("?director", BIRTH_PLACE, "?place"),
    ("?star", BIRTH_PLACE, "?place"),
]


def variables(pattern: Pattern) -> set[str]:
    return {t[1:] for t in pattern if isinstance(t, str) and t.startswith("?")}


def join_order(patterns: list[Pattern]) -> list[Pattern]:
    """The patterns in an order in which each shares a variable with those before it: first the
    one with the fewest variables, then always the one that adds the fewest."""
    left, order, bound = sorted(patterns, key=repr), [], set()
    while left:
        connected = [p for p in left if variables(p) & bound] if bound else left
        if not connected:
            raise ValueError(f"no variable connects {left} with the other patterns")
        best = min(connected, key=lambda p: len(variables(p) - bound))
        left.remove(best)
        order.append(best)
        bound |= variables(best)
    return order


def _node(value: Column | str, kind: Column | str, lang: Column | str | None = None, datatype: Column | str | None = None) -> Column:
    """A node by which rows are joined.  The kind tells literals from resources."""
    none = F.lit(None).cast("string")
    return F.struct(
        (F.col(value) if isinstance(value, str) else value).alias("value"),
        (kind == "literal" if isinstance(kind, Column) else F.lit(kind == "literal")).alias("literal"),
        F.coalesce(F.col(lang), none).alias("lang") if lang else none.alias("lang"),
        F.coalesce(F.col(datatype), none).alias("datatype") if datatype else none.alias("datatype"),
    )


def matches(store: DataFrame, pattern: Pattern, resources: set[str]) -> DataFrame:
    """One column of nodes for each variable of the pattern.  Variables in ``resources`` never
    stand for literals, and their columns are plain texts."""
    subj, pred, obj = pattern
    found = {}
    for term, column in ((subj, "subj"), (pred, "pred"), (obj, "obj")):
        if isinstance(term, Literal):
            if column != "obj":
                raise ValueError(f"a literal is no {column} of a statement: {pattern}")
            store = store.filter(
                (F.col("obj_kind") == "literal")
                & (F.col("obj") == term.text)
                & F.col("lang").eqNullSafe(F.lit(term.lang))
                & F.col("datatype").eqNullSafe(F.lit(term.datatype))
            )
        elif not term.startswith("?"):
            store = store.filter(F.col(column) == term)
            if column == "obj":
                store = store.filter(F.col("obj_kind") != "literal")
        else:
            name = term[1:]
            if column == "obj" and name in resources:
                store = store.filter(F.col("obj_kind") != "literal")
            if name in found:
                store = store.filter(F.col(column) == F.col(found[name]))
            found.setdefault(name, column)
    return store.select(
        *[
            (F.col(column) if name in resources else _node("obj", F.col("obj_kind"), "lang", "datatype")).alias(name)
            for name, column in found.items()
        ]
    )


def match_patterns(store: DataFrame, patterns: list[Pattern]) -> DataFrame:
    """Distinct assignments of nodes to all variables under which every pattern is a statement.

    One column of text per variable, named as in the patterns without the question mark, in
    order of appearance.  Two literals that differ only in language or datatype give two rows.
    Patterns must connect through variables: unconnected ones would pair all their matches.
    """
    if any(not variables(p) for p in patterns) or not patterns:
        raise ValueError("each pattern needs a variable")
    resources = {t[1:] for s, p, _ in patterns for t in (s, p) if isinstance(t, str) and t.startswith("?")}
    bound: set[str] = set()
    rows = None
    for pattern in join_order(patterns):
        found = matches(store, pattern, resources)
        rows = found if rows is None else rows.join(found, sorted(bound & variables(pattern)))
        bound |= variables(pattern)
    names = reduce(lambda seen, t: seen if t in seen else [*seen, t], (t[1:] for p in patterns for t in p if isinstance(t, str) and t.startswith("?")), [])
    return rows.distinct().select(*[F.col(n) if n in resources else F.col(f"{n}.value").alias(n) for n in names])
