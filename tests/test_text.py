"""Token, sentence, label-pattern, local-name and context-token rules on hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from triplespan.functions.contexts import context_tokens, normalise_entity, token_set
from triplespan.functions.text import label_pattern, local_name, namespace, sentences, tokens


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_tokens_keep_numbers_whole(spark):
    assert _one(spark, tokens, "In 3,000 years, 2.5 km's-long U.S. road") == [
        "In", "3,000", "years", ",", "2.5", "km's-long", "U", ".", "S", ".", "road",
    ]


def test_tokens_unicode_letters(spark):
    assert _one(spark, tokens, "Mündel (Ærø) #tag") == ["Mündel", "(", "Ærø", ")", "#tag"]


def test_sentences_split_and_trim(spark):
    text = "First one. Second?! \n Third without end"
    assert _one(spark, sentences, text) == ["First one.", "Second?!", "Third without end"]


def test_sentences_leading_dots_and_blank_runs(spark):
    # Leading dots belong to no run; a blank run followed by '.' trims to the sentence '.'.
    assert _one(spark, sentences, "... .  A b.") == [".", "A b."]
    assert _one(spark, sentences, "...") == []


def test_dots_between_digits_end_no_sentence(spark):
    assert _one(spark, sentences, "It is 2.5 km long. In 1990.It grew 3.5.") == ["It is 2.5 km long.", "In 1990.", "It grew 3.5."]
    long = "word 1.5 " * 50_000
    assert _one(spark, sentences, long) == [long.strip()]


def test_label_patterns(spark):
    cases = {
        "Mercury (planet)": ["Mercury"],
        "Paris, Texas": ["Paris"],
        "A (b (c) d": ["A", "d"],
        "(x)": [],
        "1,000 Days": ["1,000", "Days"],
        "Nor Pop ": ["Nor", "Pop"],
    }
    for label, want in cases.items():
        assert _one(spark, label_pattern, label) == want, label


def test_local_names(spark):
    cases = {
        "http://kb.invalid/ontology/birthPlace": "birthPlace",
        "http://kb.invalid/resource/123abc": "abc",
        "http://kb.invalid/resource/2010": "http://kb.invalid/resource/2010",
        "http://www.w3.org/1999/02/22-rdf-syntax-ns#type": "type",
    }
    for iri, want in cases.items():
        assert _one(spark, local_name, iri) == want
    assert _one(spark, namespace, "http://kb.invalid/resource/A_b") == "http://kb.invalid/resource/"
    assert _one(spark, namespace, "http://kb.invalid/resource/2010") == ""


def test_context_tokens_rules(spark):
    cases = [
        (None, []),
        ("", [""]),
        ("a b  ", ["a", "b"]),
        (" a", ["", "a"]),
        ("a  b", ["a", "", "b"]),
        ("   ", []),
        ("a\tb", ["a\tb"]),
        ("the the", ["the", "the"]),
    ]
    df = spark.createDataFrame(cases, "v string, want array<string>")
    for r in df.select(context_tokens("v").alias("got"), "want").collect():
        assert r["got"] == r["want"]


def test_token_set_sorted_distinct(spark):
    df = spark.createDataFrame([(["b", "a", "b", "", "B"],)], "v array<string>")
    assert df.select(token_set("v")).first()[0] == ["", "B", "a", "b"]


def test_normalise_entity(spark):
    assert _one(spark, normalise_entity, "  New \t York  ") == "new york"
