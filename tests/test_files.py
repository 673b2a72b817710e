"""File sources and sinks: exact bytes, round trips, empty input, overwrite rules."""

import os

import pytest
from pyspark.sql import functions as F

from logtally.sources.seqfile import scan_sequence_file, sink_sequence_file
from logtally.sources.textfiles import (
    scan_key_value_text, scan_text_lines, sink_delimited_text, sink_overwrite,
)


def read_bytes(folder):
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    return b"".join(open(os.path.join(folder, p), "rb").read() for p in parts)


def test_delimited_text_is_verbatim(spark, scratch):
    df = spark.createDataFrame([("", 3), ('a"b', -7), ("x,y", 0)], "user_name string, cnt long").coalesce(1)
    out = scratch + "/t"
    sink_delimited_text(df, out, ["user_name", "cnt"])
    assert read_bytes(out) == b'\t3\na"b\t-7\nx,y\t0\n'


def test_delimited_text_rejects_null(spark, scratch):
    df = spark.createDataFrame([("a", None)], "user_name string, cnt long")
    with pytest.raises(Exception, match="null value"):
        sink_delimited_text(df, scratch + "/n", ["user_name", "cnt"])


def test_overwrite_leaves_no_stale_files_and_refuses_inputs(spark, scratch):
    out = scratch + "/o"
    big = spark.range(0, 100, numPartitions=4).select(F.col("id").cast("string").alias("v"))
    sink_overwrite(big, out, lambda w, p: w.text(p))
    small = spark.createDataFrame([("z",)], "v string").coalesce(1)
    sink_overwrite(small, out, lambda w, p: w.text(p))
    assert [r.value for r in spark.read.text(out).collect()] == ["z"]
    again = spark.read.text(out)
    with pytest.raises(ValueError, match="overlaps input"):
        sink_overwrite(again, out, lambda w, p: w.text(p))
    with pytest.raises(ValueError, match="overlaps input"):
        sink_overwrite(small, scratch, lambda w, p: w.text(p), inputs=[out])
    assert [r.value for r in spark.read.text(out).collect()] == ["z"]


def test_text_scan_line_endings_and_marks(spark, scratch):
    folder = scratch + "/in"
    os.makedirs(folder)
    with open(folder + "/a.txt", "wb") as f:
        f.write(b"\xef\xbb\xbfone\r\ntwo\rthree\nbad\xffbyte\n\xef\xbb\xbfkept-mark\n")
    with open(folder + "/_skip.txt", "wb") as f:
        f.write(b"hidden\n")
    with open(folder + "/.skip.txt", "wb") as f:
        f.write(b"hidden\n")
    got = [r.line for r in scan_text_lines(spark, folder).collect()]
    assert sorted(got) == sorted(["one", "two", "three", "bad\ufffdbyte", "\ufeffkept-mark"])


def test_key_value_scan(spark, scratch):
    folder = scratch + "/kv"
    os.makedirs(folder)
    with open(folder + "/a.tsv", "w") as f:
        f.write("a\t1\nno tab\n\t\nk\tv\tw\n")
    got = sorted((r.k, r.v) for r in scan_key_value_text(spark, folder).collect())
    assert got == sorted([("a", "1"), ("no tab", ""), ("", ""), ("k", "v\tw")])


def test_sequence_file_round_trip_and_limits(spark, scratch):
    rows = [(2147483647, "ops"), (-5, ""), (1, "é")]
    df = spark.createDataFrame(rows, "cnt long, user_name string")
    sink_sequence_file(df, scratch + "/s")
    back = scan_sequence_file(spark, scratch + "/s")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    assert back.schema["cnt"].dataType.simpleString() == "int"
    empty = spark.createDataFrame([], "cnt long, user_name string")
    sink_sequence_file(empty, scratch + "/e")
    assert scan_sequence_file(spark, scratch + "/e").count() == 0
    wide = spark.createDataFrame([(2147483648, "x")], "cnt long, user_name string")
    with pytest.raises(Exception, match="beyond 32 bits"):
        sink_sequence_file(wide, scratch + "/w")


def test_sequence_file_header_names_writable_classes(spark, scratch):
    df = spark.createDataFrame([(3, "al")], "cnt long, user_name string")
    sink_sequence_file(df, scratch + "/h")
    head = read_bytes(scratch + "/h")[:120]
    assert head.startswith(b"SEQ")
    assert b"org.apache.hadoop.io.IntWritable" in head and b"org.apache.hadoop.io.Text" in head


def test_key_sorted_shard_files_hold_whole_keys(spark, scratch):
    from logtally.operators.ordering import key_sorted_shards

    # Made-up key/value rows with one hot key.
    rows = [("hot", i) for i in range(50)] + [(f"k{i % 7}", i) for i in range(40)]
    df = spark.createDataFrame(rows, "k string, v long")
    out = scratch + "/shards"
    sink_delimited_text(key_sorted_shards(df, "k", "v", 3), out, ["k", "v"])
    files = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(files) <= 3
    seen = {}
    for f in files:
        lines = open(os.path.join(out, f)).read().splitlines()
        keys = [ln.split("\t")[0] for ln in lines]
        runs = [k for i, k in enumerate(keys) if i == 0 or keys[i - 1] != k]
        assert len(runs) == len(set(runs)), "a key's lines are not contiguous"
        for k in set(keys):
            assert k not in seen, "a key is split across files"
            seen[k] = f
            vals = [int(ln.split("\t")[1]) for ln in lines if ln.split("\t")[0] == k]
            assert vals == sorted(vals)
