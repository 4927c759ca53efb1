"""Line parsing of the dump: good, bad, escaped and odd lines (lines made up for the test)."""

from __future__ import annotations

from triplespan.plans import jobs
from triplespan.sources.ntriples import classify_lines, dump_quality_report, parse_triples, reject_lines

A = "<http://kb.invalid/ontology/abstract>"
LINES = [
    (1, "# a comment"),
    (2, ""),
    (3, f'<http://kb.invalid/resource/X> {A} "X is a town."@en .'),
    (4, f'   <http://kb.invalid/resource/X> {A} "X is a town."@en .\t'),
    (5, f'<http://kb.invalid/resource/Y> {A} "Y \\"quoted\\" caf\\u00E9 \\\\ end"@en .'),
    (6, f'<http://kb.invalid/resource/Y> {A} "no final dot"@en'),
    (7, f'<http://kb.invalid/resource/Y> {A} "an "unescaped" quote"@en .'),
    (8, f'_:b1 {A} "blank subject"@en .'),
    (9, f'<http://kb.invalid/resource/Z> {A} "typed"^^<http://www.w3.org/2001/XMLSchema#string> .'),
    (10, f'<http://kb.invalid/resource/Z> {A} "cut in the mid'),
    (11, "<http://kb.invalid/resource/Z> <http://kb.invalid/ontology/team> <http://kb.invalid/resource/T> ."),
    (12, "<http://kb.invalid/resource/Z> <http://kb.invalid/ontology/career> _:cs1 ."),
    (13, f'<http://kb.invalid/resource/Z> {A} "emoji \\uD83D\\uDE00 and tab\\t"@de-CH .'),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "line_id bigint, line string")


def test_statuses(spark):
    got = {r.line_id: r.status for r in classify_lines(_lines(spark)).collect()}
    assert got[1] == "comment" and got[2] == "empty"
    assert {k for k, v in got.items() if v == "rejected"} == {6, 7, 10}


def test_parsed_statements(spark):
    rows = {(r.subj, r.obj, r.obj_kind, r.lang, r.datatype) for r in parse_triples(_lines(spark)).collect()}
    assert ("http://kb.invalid/resource/X", "X is a town.", "literal", "en", None) in rows
    assert ("http://kb.invalid/resource/Y", 'Y "quoted" café \\ end', "literal", "en", None) in rows
    assert ("_:b1", "blank subject", "literal", "en", None) in rows
    assert ("http://kb.invalid/resource/Z", "typed", "literal", None, "http://www.w3.org/2001/XMLSchema#string") in rows
    assert ("http://kb.invalid/resource/Z", "http://kb.invalid/resource/T", "iri", None, None) in rows
    assert ("http://kb.invalid/resource/Z", "_:cs1", "bnode", None, None) in rows
    assert ("http://kb.invalid/resource/Z", "emoji \U0001F600 and tab\t", "literal", "de-CH", None) in rows
    # lines 3 and 4 are the same statement
    assert len(rows) == 7


def test_rejects_keep_line(spark):
    got = sorted((r.line_id, r.line) for r in reject_lines(_lines(spark)).collect())
    assert [g[0] for g in got] == [6, 7, 10]
    assert got[0][1] == LINES[5][1]


def test_quality_report_law(spark):
    r = dump_quality_report(_lines(spark), "http://kb.invalid/ontology/abstract").first()
    assert r.lines == 13
    assert r.empty + r.comments + r.parsed + r.rejected == r.lines
    assert (r.empty, r.comments, r.parsed, r.rejected) == (1, 1, 8, 3)
    assert r.statements == 7
    assert r.blank_subjects == 1
    assert r.non_english == 2  # typed literal (no tag) and de-CH


def test_long_literal_does_not_overflow(spark):
    body = "word " * 40000
    df = spark.createDataFrame([(1, f'<http://x/s> {A} "{body}"@en .')], "line_id bigint, line string")
    assert parse_triples(df).count() == 1


def test_read_dump_text(spark, scratch):
    from triplespan.sources.ntriples import read_dump_text

    path = f"{scratch}/dump.nt"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(line for _, line in LINES) + "\n")
    df = read_dump_text(spark, path)
    assert df.count() == len(LINES)
    assert df.select("line_id").distinct().count() == len(LINES)
    assert parse_triples(df).count() == 7


def test_escapes_decode_or_go_to_the_quarantine(spark, scratch):
    # Statements made up for the test: good and broken character escapes, a stray line end.
    head = "<http://x/s> <http://x/p> "
    good = {'"a \\U0001F600"': "a \U0001f600", '"\\uD83D\\uDE00!"': "\U0001f600!", '"\\\\uD83D"': "\\uD83D", '"\\u00e9"': "é"}
    bad = ['"\\uD83D"', '"\\uDE00\\uD83D"', '"\\U00110000"', '"\\U0000D83D"', '"\\u12"']
    rows = [f"{head}{t} ." for t in [*good, *bad]] + [f'{head}"x" .\r', "# comment", ""]
    lines = spark.createDataFrame(list(enumerate(rows)), "line_id long, line string")
    out = jobs.load_dump(spark, lines, f"{scratch}/load")
    assert {r.obj for r in out["triples"].collect()} == set(good.values())
    assert {r.line_id for r in out["rejects"].collect()} == {4, 5, 6, 7, 8, 9}
    assert out["counts"].first().asDict() == {"parsed": 4, "skipped": 2, "rejected": 6}
