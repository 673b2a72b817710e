"""Operators on texts, against plain Python over small rows made up for the tests."""

import collections
import itertools
import os
import random
import re
import zlib

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logtally.llm import (
    decontamination,
    license_scan,
    line_dedup,
    mixing_lm,
    packing,
    pairwise_quality,
    queries,
    shingle_join,
    statistics,
    textarrays,
    token_output,
    tree_rules,
)
from logtally.llm.tokenizing import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path
from logtally.session import work_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, n_words string"


def _prose(rng, words):
    parts = ["ka", "lo", "Mi", "nü", "sta", "ter", "vo", "ß", "rin", "qua"]
    out = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 5))) for _ in range(words)]
    return "".join(w + rng.choice([" ", " ", " ", ". ", "\n", "  "]) for w in out)


@pytest.fixture(scope="module")
def texts():
    """Prose with copies, near copies, shared long lines, blank and null texts and repeated rows."""
    rng = random.Random(5)
    shared = "This long line is one that many of these documents have in common."
    rows = []
    for i in range(60):
        text = _prose(rng, rng.choice([3, 30, 200]))
        if i % 4 == 0:
            text += f"\n  {shared.upper() if i % 8 else shared}\t\nshort line\nshort line"
        rows.append((i, text))
    for i in range(60, 75):
        words = rows[i - 60 if i % 2 else 5][1].split(" ")
        words[len(words) // 2] = "changed"
        rows.append((i, " ".join(words)))
    long_text = _prose(rng, 20_000)
    rows += [(75, rows[1][1]), (76, rows[1][1]), (77, long_text), (78, ""), (79, None), (80, " \t\n "), (81, "x" * 5000)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "odd") for i, t in [*texts, texts[3]]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_statistics_match_a_direct_count(texts):
    found = statistics.count_column(pa.array([t for _, t in texts]))
    for at, (_, text) in enumerate(texts):
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = collections.Counter(windows)
        repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(int(found[name][at]) for name in statistics.COUNTS[:5]) == want


def test_quality_models_tell_made_up_junk_from_prose(spark, empty):
    rng = random.Random(8)
    good = [_prose(rng, 150) for _ in range(150)]
    poor = [" ".join(w + "$$$" for w in _prose(rng, 150).split()) for _ in range(150)]
    x = statistics.features(statistics.count_column(pa.array(good + poor)))
    y = np.repeat([1, 0], 150)
    train = np.arange(300) % 3 != 1
    strengths = pairwise_quality.fit_strengths(x[train], y[train], pairs=2000)
    assert ((strengths.score(x[~train]) >= 0.5) == y[~train]).mean() > 0.97
    trees = tree_rules.fit_quality_rules(x[train], y[train])
    assert ((trees.log_odds(x[~train]) >= 0) == y[~train]).mean() > 0.97
    more = x.copy()
    more[:, statistics.FEATURES.index("symbol_words")] += 0.3
    assert (trees.log_odds(more) <= trees.log_odds(x) + 1e-9).all()
    none = pairwise_quality.fit_strengths(x[:0], y[:0])
    assert pairwise_quality.score_quality(empty, none).count() == 0
    assert tree_rules.apply_quality_rules(empty, tree_rules.fit_quality_rules(x[:0], y[:0])).count() == 0


def test_quality_rules_replace_columns_of_the_same_name(docs):
    model = tree_rules.fit_quality_rules(np.zeros((0, len(statistics.FEATURES))), np.zeros(0))
    rows = {r["doc_id"]: r for r in tree_rules.apply_quality_rules(docs, model).collect()}
    assert rows[79]["n_words"] == 0 and rows[79]["base_failed"] and not rows[79]["kept"]
    assert len(rows) == 82 and rows[0]["lang"] == "en"


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_token_files_hold_what_the_tokenizer_gives(spark, docs, texts, encoding):
    from tokenizers import Tokenizer

    path = work_path(spark, "test-tokens")
    token_output.write_token_files(docs, path, tokenizer_path(WORD_TOKENIZER), encoding=encoding)
    rows = token_output.read_token_files(spark, path).orderBy("doc_id", "start").collect()
    tokenizer, start = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER)), 0
    assert [r["doc_id"] for r in rows] == sorted([i for i, _ in texts] + [3])
    for row in rows:
        want = tokenizer.encode(dict(texts)[row["doc_id"]] or "", add_special_tokens=False).ids + [1]
        assert (row["start"], row["n_tokens"], row["tokens"]) == (start, len(want), want)
        start += len(want)


def test_odd_white_space_is_encoded_like_the_whole_text():
    from tokenizers import Tokenizer

    from logtally.llm.tokenizing import WordEncoder

    rng = random.Random(1)
    pieces = ["a", "B", "é", " ", "　", " ", "  ", "\n", "\t", ".", "'s", "12", "漢", "ひ", "́", "\x85", "\r\n", "\x1c", "😀"]
    column = pa.array(["".join(rng.choice(pieces) for _ in range(rng.randrange(30))) for _ in range(1500)])
    for name in (WORD_TOKENIZER, BYTE_TOKENIZER):
        encoder, tokenizer = WordEncoder(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name))
        found = []
        for part in textarrays.text_slices(column, 4000):
            encoded = encoder.encode(part, 1)
            found += [encoded.ids[a:b].tolist() for a, b in zip(encoded.offsets, encoded.offsets[1:])]
        assert found == [tokenizer.encode(t, add_special_tokens=False).ids + [1] for t in column.to_pylist()]


def test_packed_pieces_rebuild_every_document(docs, texts, empty):
    from tokenizers import Tokenizer

    file = tokenizer_path(BYTE_TOKENIZER)
    pieces = packing.pack_documents(docs.where("doc_id <> 3"), file, size=256).toPandas()
    tokenizer = Tokenizer.from_file(file)
    for doc_id, group in pieces.sort_values("start").groupby("doc_id"):
        want = tokenizer.encode(dict(texts)[doc_id] or "", add_special_tokens=False).ids + [1]
        assert np.concatenate(group["tokens"].to_list()).tolist() == want
        assert (group["doc_tokens"] == len(want)).all()
        assert group["start"].tolist() == (group["length"].cumsum() - group["length"]).tolist()
    lengths = pieces.groupby("sequence_id")["length"].sum()
    gaps = pieces.sort_values("offset").groupby("sequence_id")[["length", "offset"]].apply(
        lambda g: (g["offset"] == g["length"].cumsum() - g["length"]).all()
    )
    assert gaps.all() and lengths.max() <= 256
    padding = np.where((lengths & (lengths - 1)) == 0, 0, 256 - lengths).sum()
    assert padding < 0.05 * lengths.sum()
    assert packing.pack_documents(empty, file).count() == 0


def test_cuts_cost_no_more_than_any_other_choice():
    rng = np.random.default_rng(2)
    for _ in range(20):
        places = np.unique(np.concatenate(([0], np.cumsum(rng.integers(1, 9, 10)))))
        penalties = rng.integers(0, 5, len(places)).astype(float)

        def cost(cuts):
            total = 0.0
            for a, b in zip(cuts, cuts[1:]):
                length = places[b] - places[a]
                if length > 16:
                    return np.inf
                total += (0 if length & (length - 1) == 0 else 16 - length) + penalties[b] + packing.SEQUENCE_COST
            return total

        inner = range(1, len(places) - 1)
        every = (c for n in range(len(places) - 1) for c in itertools.combinations(inner, n))
        best = min(cost((0, *c, len(places) - 1)) for c in every)
        assert cost(np.searchsorted(places, packing.choose_cuts(places, penalties, 16)).tolist()) == best


def test_repeated_lines_match_the_sql(spark, docs, texts, empty):
    found = line_dedup.drop_repeated_lines(docs, work_path(spark, "test-lines"))
    found = found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")).distinct()
    documents = pd.DataFrame(texts, columns=["doc_id", "text"])
    con = duckdb.connect()
    con.register("documents", documents)
    want = {r[0]: r for r in con.execute(queries.REPEATED_LINE_REMOVAL_SQL).fetchall()}
    assert {r[0]: tuple(r) for r in found.collect()} == want
    assert sum(r[2] for r in want.values()) > 10
    assert line_dedup.drop_repeated_lines(empty, work_path(spark, "test-lines")).count() == 0


def test_line_runs_are_compacted(spark):
    runs = line_dedup.LineRuns(spark, work_path(spark, "test-runs"))
    for batch in range(5):
        runs.add(spark.createDataFrame([("common", 10 * batch + k) for k in range(2)] + [(f"own-{batch}", 10 * batch)], "key string, doc_id long"))
    assert [len(level) for level in runs.levels] == [1, 1]
    assert [tuple(r) for r in runs.repeated().collect()] == [("common", 10, 41)]


def _components(texts, size, percent):
    sets = {}
    for i, text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    label = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = {i: low if c == high else c for i, c in label.items()}
    return {i: (len(s), label[i]) for i, s in sets.items()}


@pytest.mark.parametrize("room", [1 << 20, 900])
def test_linked_documents_match_all_pairs(spark, docs, texts, empty, monkeypatch, room):
    monkeypatch.setattr(shingle_join, "GROUP_SHINGLES", room)
    found = shingle_join.link_documents(docs, work_path(spark, "test-join"), 4, 85).collect()
    want = _components(texts, 4, 85)
    assert len(found) == 83 and {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == want
    kept = [r["doc_id"] for r in shingle_join.keep_one_of_each(docs, work_path(spark, "test-join"), 4, 85).collect()]
    assert sorted(kept) == sorted({c for _, c in want.values()})
    if room > 900:
        assert shingle_join.link_documents(empty, work_path(spark, "test-join")).count() == 0


def test_language_model_scores(spark, docs, texts, empty):
    training = F.col("doc_id") % 5 != 1
    rows = mixing_lm.score_texts(docs.where("doc_id <> 3"), training, work_path(spark, "test-lm"), "lang").toPandas().set_index("doc_id")
    tokens = {i: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["\n"] for i, t in texts if i != 3}
    counts = collections.Counter(w for i, ws in tokens.items() if i % 5 != 1 for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    for i, words in tokens.items():
        want = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words)
        assert rows.loc[i, "base_score"] == pytest.approx(want)
        assert (rows.loc[i, "n_tokens"], rows.loc[i, "n_known"]) == (len(words), sum(counts[w] > 0 for w in words))
    assert (rows["train_tokens"] == total).all() and (rows["score"] < 0).all()
    assert mixing_lm.score_texts(empty, training, work_path(spark, "test-lm")).count() == 0


def test_language_model_looks_across_words(spark):
    """Made-up texts in which each word tells the next."""
    circle = ["ka", "lo", "mi", "nu", "sta"]
    known = [" ".join(circle[(i + k) % 5] for k in range(40)) for i in range(40)]
    asked = ["ka lo mi nu sta ka lo", "ka nu lo sta mi lo ka"]
    pairs = ["", *(" ".join(p) for n in (1, 2) for p in itertools.product(circle, repeat=n))]
    docs = spark.createDataFrame([*enumerate(known + asked + pairs)], "doc_id long, text string")
    rows = mixing_lm.score_texts(docs, F.col("doc_id") < len(known), work_path(spark, "test-lm")).orderBy("doc_id").collect()
    in_order, shuffled, *scores = [r["score"] for r in rows[len(known) :]]
    assert in_order > shuffled + 3
    assert sum(10**s for s in scores) <= 1


def _spelled(spark, known, others):
    """Log2 of the probability of each of ``others``, learned from ``known``."""
    rows = [(bytearray(w), i, int(i < len(known))) for i, w in enumerate([*known, *others])]
    words = spark.createDataFrame(rows, "word binary, hash long, n long")
    found, _ = mixing_lm.spell(words, work_path(spark, "test-spelling"))
    return np.array([r["log2"] for r in found.orderBy("hash").collect()][len(known) :])


def test_spelled_words_have_a_total_probability_of_one(spark):
    known = [w.encode() for w in ("ab", "abc", "ba", "é")]
    single = [bytes([b]) for b in range(256) if b != 10]
    found = _spelled(spark, known, [*single, b"zz", b"ab"])
    assert np.exp2(found[:-2]).sum() < 1
    assert found[-1] > found[-2]


def test_spelling_keeps_the_counts_of_every_context(spark, monkeypatch):
    letters = np.frombuffer(b"abcdefghijklmnopqrstuvwxyz0123456789", np.uint8)
    starts = np.random.default_rng(3).permutation(36**4)[:30_000]
    fours = letters[np.stack([starts // 36**k % 36 for k in range(4)], 1)]
    followed = [bytes(w) + bytes([letters[int(w @ [1, 3, 5, 7]) % 36]]) for w in fours]
    known = [first + w for first in (b"A", b"B", b"C") for w in followed]
    others = [b"D" + w for w in followed[:500]]
    found = _spelled(spark, known, others)
    assert -found.mean() < 46
    monkeypatch.setattr(mixing_lm, "COMMON_GRAMS", 1000)
    assert _spelled(spark, known, others) == pytest.approx(found, rel=0.01)


def test_benchmark_passages_are_found_with_edits(spark, docs, texts, empty):
    rng = random.Random(4)
    passages = [" ".join(_prose(rng, 30).split()) for _ in range(4)]
    edited = list(passages[1])
    for at in (20, 60, 90):
        edited[at] = "#"
    filler = _prose(rng, 100)
    rows = [(200, f"{filler} {passages[0]}"), (201, filler + "".join(c if c == "ß" else c.upper() for c in edited) + filler), (202, passages[2][: len(passages[2]) // 2])]
    planted = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    items = [*enumerate(passages), (7, None), (8, "short")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in decontamination.find_leaks(planted, benchmark).collect()}
    assert set(found) == {(200, 0), (201, 1)}
    exact = found[200, 0]
    assert rows[0][1][exact["start"] : exact["end"]].split() == passages[0].split() and exact["edits"] == 0
    assert 0 < found[201, 1]["edits"] <= 4
    assert decontamination.drop_leaking(planted, benchmark).where("doc_id in (200, 201)").count() == 0
    assert decontamination.find_leaks(empty, benchmark).count() == 0
    assert decontamination.drop_leaking(docs, benchmark.limit(0)).count() == docs.count()


def test_license_notices_are_found(spark, docs, empty):
    rng = random.Random(6)
    rows = [
        (1, _prose(rng, 80) + "\nReleased under the MIT license\n" + _prose(rng, 50)),
        (2, "é " + _prose(rng, 9) + "\nThis work is licensed under the GNU General Public License, version 3.\n"),
        (3, "The MIT license is one of many."),
    ]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {(1, "MIT"), (2, "GPL-3.0")}
    place = next(r for r in found if r["doc_id"] == 2)
    assert rows[1][1].encode()[place["start"] : place["end"]].startswith(b"This work")
    assert license_scan.scan_licenses(docs).count() == 0 and license_scan.scan_licenses(empty).count() == 0


def test_license_texts_headers_and_changed_words_are_found(spark):
    rng = random.Random(9)
    gpl = license_scan.license_texts()["GPL-3.0"][0].split(" ")
    gpl[100] = gpl[2000] = "changed"
    header = (
        "# This library is free software; you can redistribute it and/or modify it\n# under the terms of the GNU Lesser General "
        "Public License as published by\n# the Free Software Foundation; either version 2.1 of the License, or later."
    )
    notices = {
        "All rights reserved": "All rights reserved.", "GPL-3.0": " ".join(gpl), "LGPL-2.1": header, "MIT": "Licensed under the MIT License.",
        "ISC": license_scan.license_texts()["ISC"][0], "CC-BY-SA-4.0": "Shared under CC BY-SA 4.0.",
        "BSD": "Redistribution and use in source and compiled forms, with or without modification, are permitted",
    }
    rows = [(name, f"{_prose(rng, 40)}\n{text}\n{_prose(rng, 40)}") for name, text in notices.items()]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == sorted((name, name) for name in notices)


def test_ids_crc32_is_of_little_endian_words():
    column = pa.array([[1, 70000], [], [5]], pa.list_(pa.int32()))
    want = [zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in column.to_pylist()]
    assert packing.ids_crc32(column).tolist() == want


def test_held_out_accuracy_on_the_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    scores = queries.pairwise_quality_scores(spark, folder).where("held_out").join(labels, "doc_id")
    assert scores.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95


def test_only_the_most_used_rows_are_collected(spark):
    rows = spark.createDataFrame([(i, n) for i, n in enumerate([9, 7, 7, 3, 3, 3, 1])], "id long, n long")
    for most, ids in [(0, []), (1, [0]), (2, [0]), (3, [0, 1, 2]), (5, [0, 1, 2]), (6, [0, 1, 2, 3, 4, 5]), (99, [*range(7)])]:
        assert sorted(mixing_lm.most_used(rows, "n", most)["id"].to_pylist()) == ids
