"""Line splitting and integer parsing against a direct model of Java's String.split."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from logtally.functions.fields import has_fields, leading_fields, parse_long, split_ws

WS = " \t\n\x0b\f\r"


def java_split(line: str) -> list[str]:
    """String.split("\\s") as the JDK defines it: trailing empty strings removed."""
    if line == "":
        return [""]
    parts = re.split(r"[ \t\n\x0b\f\r]", line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


GOLDEN = [
    ("a  a", ["a", "", "a"]), (" a", ["", "a"]), ("", [""]), ("a ", ["a"]), (" ", []),
    ("a\tb\r", ["a", "b"]), ("x\u00a0y z", ["x\u00a0y", "z"]), ("\x0b", []), ("a\x0bb", ["a", "b"]),
    ("\u3000a b", ["\u3000a", "b"]), ("a\u0085b", ["a\u0085b"]),
]


def test_split_golden(spark):
    df = spark.createDataFrame([(s,) for s, _ in GOLDEN], "line string")
    got = {r.line: list(r.f) for r in df.select("line", split_ws("line").alias("f")).collect()}
    for line, want in GOLDEN:
        assert got[line] == want, line


lines = st.text(alphabet=st.sampled_from(list(WS) + ["a", "b", " ", "é"]), max_size=12)


@settings(max_examples=60, deadline=None)
@given(st.lists(lines, min_size=1, max_size=25))
def test_split_matches_java_model(spark, batch):
    df = spark.createDataFrame([(s,) for s in batch], "line string")
    rows = df.select(
        "line", split_ws("line").alias("f"), has_fields("line", 1).alias("h1"),
        has_fields("line", 2).alias("h2"), leading_fields("line", 2).alias("lead"),
    ).collect()
    for r in rows:
        want = java_split(r.line)
        assert list(r.f) == want
        assert r.h1 == (len(want) >= 1)
        assert r.h2 == (len(want) >= 2)
        if len(want) >= 2:
            assert list(r.lead)[:2] == want[:2]


def test_parse_long(spark):
    cases = {"+5": 5, "007": 7, "-3": -3, " 7": None, "7 ": None, "5.0": None, "": None,
             "n/a": None, "7\r": None, "9223372036854775807": 9223372036854775807,
             "9223372036854775808": None, "-9223372036854775808": -9223372036854775808,
             "１２": None, "12345678901234567890": None}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.n for r in df.select("v", parse_long("v").alias("n")).collect()}
    assert got == cases


def test_long_blank_runs_split_in_linear_time(spark):
    import time

    # Made-up lines with very long runs of blanks inside and at the end.
    lines = ["a" + " " * 200_000 + "b", " " * 100_000, "x" + "\t" * 50_000]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    start = time.time()
    got = [list(r.f) for r in df.select(split_ws("line").alias("f")).collect()]
    assert time.time() - start < 60
    assert [len(f) for f in got] == [200_001, 0, 1]
    assert got[0][0] == "a" and got[0][-1] == "b" and got[2] == ["x"]
