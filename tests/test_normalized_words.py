"""Normalized word count against a direct Python computation over the same lines."""

import re
import unicodedata
from collections import Counter

from logtally.plans import reports as r
from logtally.sources.tables import read_table

# The Unicode White_Space characters.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B)))
               + "\u2028\u2029\u202f\u205f\u3000")
SPLIT = re.compile("[" + re.escape(WHITE_SPACE) + "]+")
PUNCT = "".join(ch for ch in map(chr, range(0x110000)) if unicodedata.category(ch).startswith("P"))


def normalize(tok):
    return unicodedata.normalize("NFC", tok).lower().strip(PUNCT)


def test_normalized_word_count_brute_force(spark, data_root):
    import os

    for sub in ("sf0.01", "odd"):
        d = os.path.join(data_root, sub)
        if not os.path.isdir(d):
            continue
        rows = {(x.file_name, x.line_no): x.line for x in read_table(spark, d, "text_lines").collect()}
        want = Counter()
        for line in rows.values():
            for raw in SPLIT.split(line.replace("\ufeff", "")):
                w = normalize(raw) if raw else ""
                if w:
                    want[w] += 1
        got = {x.word: x.cnt for x in r.normalized_word_count(spark, d).collect()}
        assert got == dict(want)


def test_normalization_merges_variants(spark):
    from logtally.operators.corpus import normalized_word_count

    # Made-up lines: one word in NFC and NFD, with case and punctuation variants.
    lines = ["Caf\u00e9, CAFE\u0301!", "\u00abcafe\u0301\u00bb cafe", "STRASSE stra\u00dfe", "\ufeffend."]
    df = spark.createDataFrame([(f"f{i}", 1, s) for i, s in enumerate(lines)],
                               "file_name string, line_no long, line string")
    got = {x.word: x.cnt for x in normalized_word_count(df).collect()}
    assert got == {"caf\u00e9": 3, "cafe": 1, "strasse": 1, "stra\u00dfe": 1, "end": 1}
