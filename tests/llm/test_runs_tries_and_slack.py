"""Periodic runs, conversation tries and slack packing, against plain Python over rows made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtally.llm import periodic_runs, prefix_trie, slack_packing
from logtally.llm.tokenizing import WORD_TOKENIZER, tokenizer_path
from logtally.session import work_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _runs(words, min_words=6, min_periods=4):
    """Every maximal stretch with a period, by trying all of them."""
    found = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_words, min_periods * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def _looping_words(rng, alphabet):
    words = []
    for _ in range(rng.randrange(1, 5)):
        words += [rng.choice(alphabet) for _ in range(rng.choice([0, 1, 30]))]
        phrase = [rng.choice(alphabet) for _ in range(rng.choice([1, 2, 7, 15, 16, 31, 32, 70]))]
        words += [phrase[i % len(phrase)] for i in range(rng.randrange(2 * len(phrase), 7 * len(phrase)))]
    return words


def test_runs_and_collapsed_texts_match_a_direct_search(spark):
    rng = random.Random(3)
    texts = [" ".join(_looping_words(rng, "ab" if i % 3 else ["Ab", "ü", "c,"])) + " \n"[: i % 3] for i in range(150)]
    texts += [None, "", " \t\n", "one", "x " * 5, "x " * 6, "a\n" * 3000, "x" * 9000]
    rows = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = periodic_runs.collapse_runs(rows.unionByName(rows.where("doc_id = 3")).repartition(3)).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        words = WORD.findall(texts[row["doc_id"]] or "")
        want = _runs(words)
        assert [tuple(r) for r in row["runs"]] == want
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row["text"] == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs.collapse_runs(rows.where("doc_id < 0")).count() == 0


def test_closing_parentheses_are_found():
    rng = random.Random(1)
    for size in (1, 2, 50, 3000):
        opening, depth, left = [], 0, size
        while left or depth:
            up = left and (not depth or rng.random() < 0.55)
            opening.append(bool(up))
            depth, left = depth + (1 if up else -1), left - bool(up)
        stack, want = [], {}
        for place, up in enumerate(opening):
            if up:
                stack.append(place)
            else:
                want[stack.pop()] = place
        places = np.array(sorted(want))
        assert prefix_trie.Parentheses(np.array(opening)).find_close(places).tolist() == [want[p] for p in places.tolist()]


def _trie(conversations):
    """``{(conv_id, depth): (parent, n_convs, n_children, n_leaves, saved_tokens, ids that end here)}``."""
    nodes = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    out = {}
    for node, members in nodes.items():
        below = [n for n in nodes if n[: len(node)] == node]
        parents = {n[:-1] for n in nodes if n}
        saved = sum((len(nodes[n]) - 1) * len(WORD.findall(n[-1][1])) for n in below if n)
        ends = sorted(m for m in members if len(conversations[m]) == len(node))
        children = sum(len(n) == len(node) + 1 for n in below)
        parent = min(nodes[node[:-1]]) if node else None
        out[min(members), len(node)] = (parent, len(members), children, sum(n not in parents for n in below), saved, ends)
    return out


@pytest.mark.parametrize("parts", [1, 5])
def test_trie_equals_one_built_directly(spark, parts):
    rng = random.Random(parts)
    said = [("user", "hello there"), ("user", None), ("bot", "hello there"), (None, "ok"), ("user", "a b  c\nd")]
    conversations = {c: [rng.choice(said[: rng.choice([1, 5])]) for _ in range(rng.randrange(0, 6))] for c in range(200)}
    conversations |= {c: [said[0], said[2]] for c in range(200, 260)}
    rows = [(c, None if i == 0 else i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "belongs to no conversation", "x"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string").repartition(3)
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    adaptive = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        nodes, ends = prefix_trie.build_trie(turns, work_path(spark, "test-trie"), everyone)
        digests = {r["end_key"]: r["sha256"] for r in prefix_trie.ids_sha256(ends, "end_key", "conv_id").collect()}
        found = nodes.collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", adaptive)
    plain = {c: [(role or "", text or "") for role, text in turns] for c, turns in conversations.items()}
    want = _trie(plain)
    assert len(found) == len(want)
    for r in found:
        *facts, ids = want[r["conv_id"], r["depth"]]
        assert [r[c] for c in ("parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")] == facts
        digest = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() if ids else None
        assert digests.get(r["end_key"]) == digest


def test_trie_of_no_conversations_is_empty(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    nodes, ends = prefix_trie.build_trie(none, work_path(spark, "test-trie"))
    assert nodes.count() == 0 and ends.count() == 0
    assert prefix_trie.ids_sha256(ends, "end_key", "conv_id").count() == 0


def test_plans_fill_sequences_as_well_as_possible():
    rng = random.Random(2)
    for size, lengths in ((4096, [min(4096, int(rng.lognormvariate(5, 1.5)) + 1) for _ in range(20_000)]), (10, [6, 4, 3, 3, 2, 2, 5, 5, 10]), (8, [5] * 7), (8, [])):
        counts = {n: lengths.count(n) for n in set(lengths)}
        plan = slack_packing.plan_sequences(counts, size)
        each = np.array([(n, rank) for n, count in counts.items() for rank in range(count)], np.int64).reshape(-1, 2)
        sequences, offsets = plan.place(each[:, 0], each[:, 1]) if len(each) else (np.zeros(0, int),) * 2
        best = 7 if size == 8 and lengths else -(-sum(lengths) // size)
        assert len(set(sequences.tolist())) == best
        filled = {}
        for sequence, offset, length in sorted(zip(sequences.tolist(), offsets.tolist(), each[:, 0].tolist())):
            assert offset == filled.get(sequence, 0)
            filled[sequence] = offset + length
        assert max(filled.values(), default=0) <= size


def test_packed_pieces_hold_the_documents(spark):
    from tokenizers import Tokenizer

    rng = random.Random(4)
    texts = [" ".join(rng.choice(["Alpha", "beta,", "ß", "gam ma"]) for _ in range(rng.choice([0, 3, 40, 400]))) for _ in range(80)]
    texts += [None, "", texts[3], "word " * 700]
    docs = spark.createDataFrame([(i if i != 5 else None, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, part int")
    packed = slack_packing.pack_tightly(docs.repartition(4), tokenizer_path(WORD_TOKENIZER), work_path(spark, "test-slack"), size=256)
    rows = packed.orderBy("doc_id", "piece").collect()
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    pieces = {}
    for r in rows:
        assert r["start"] == 256 * r["piece"] and r["length"] == len(r["tokens"]) <= 256
        pieces.setdefault(r["doc_id"], []).extend(r["tokens"])
    want = {i if i != 5 else None: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    assert pieces == want
    assert len({r["sequence_id"] for r in rows}) <= 1.05 * sum(map(len, want.values())) / 256
    filled = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 256
    none = slack_packing.pack_tightly(docs.where(F.lit(False)), tokenizer_path(WORD_TOKENIZER), work_path(spark, "test-slack"))
    assert none.count() == 0


def test_token_ids_pass_through_python_once(spark):
    docs = spark.createDataFrame([(i, "made up text " * i) for i in range(40)], "doc_id long, text string")
    packed = slack_packing.pack_tightly(docs, tokenizer_path(WORD_TOKENIZER), work_path(spark, "test-slack"), size=64)
    assert "MapInArrow" not in packed._jdf.queryExecution().executedPlan().toString()
    assert packed.agg(F.sum("length")).first()[0] == packed.agg(F.sum(F.size("tokens"))).first()[0]
