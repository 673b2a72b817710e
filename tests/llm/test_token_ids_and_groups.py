"""Token ids of odd white space, similarity search groups, clashing columns and broken pages, over made-up rows."""

import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logtally.llm import decontamination, line_dedup, page_text, shingle_join, textarrays, tokenizing
from logtally.session import work_path


@pytest.mark.parametrize("name", [tokenizing.WORD_TOKENIZER, tokenizing.BYTE_TOKENIZER])
def test_ids_equal_the_tokenizers_whatever_is_remembered(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "MAX_KNOWN", 3000)
    monkeypatch.setattr(textarrays, "SLICE_BYTES", 1 << 14)
    rng = random.Random(6)
    parts = ["a", "B", "é", "é", " ", "  ", "\n", "\t", " ", "　", " ", "\x85", ".", "…", "“", "İ", "Σ", "1",
             "don't", "<|endoftext|>", "中文", "́", "\x1c", "😀", "\r\n", "​", "ﬁ"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(50))) for _ in range(8000)] + ["", "x" * 30_000, " " * 9000]
    encoder = tokenizing.WordEncoder(tokenizing.tokenizer_path(name))
    tokenizer = Tokenizer.from_file(tokenizing.tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    got = []
    for some in textarrays.text_slices(pa.array(texts), 1 << 14):
        encoded = encoder.encode(some, 7)
        got += [encoded.ids[a:b].tolist() for a, b in zip(encoded.offsets, encoded.offsets[1:])]
    assert got == [e.ids + [7] for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def test_search_groups_are_bounded_by_shingles_and_keep_every_meeting(spark):
    rng = np.random.default_rng(5)
    rows = [(i, int(n), [0] * int(n)) for i, n in enumerate(rng.choice([3, 40, 400], 600))]
    sets = spark.createDataFrame(rows, "set_id long, n_shingles long, shingles array<long>")
    components = sets.select("set_id", F.when(F.col("set_id") < 400, 0).otherwise(F.col("set_id").cast("int") % 50).cast("long").alias("component"))
    groups = {}
    for r in shingle_join._with_groups(sets, components, room=8000).collect():
        groups.setdefault((r["_group"], r["_row"], r["_column"]), {})[r["set_id"]] = r["n_shingles"]
    assert max(sum(g.values()) for g in groups.values()) <= 2 * 8000
    together = {frozenset((a, b)) for g in groups.values() for a in g for b in g}
    members = {}
    for r in components.collect():
        members.setdefault(r["component"], []).append(r["set_id"])
    assert all(frozenset((a, b)) in together for m in members.values() if len(m) > 1 for a in m for b in m)


def test_columns_with_working_names_stay(spark):
    names = ["_surplus", "_doc", "_kept", "_row_key", "_leaking", "row", "id", "_host", "_key", "_blocks", "_shared", "others"]
    said = "This line of more than forty characters stands in every document."
    docs = spark.createDataFrame([(i, f"{said}\n{i}") for i in range(6)], "doc_id long, text string")
    docs = docs.select("*", *(F.concat(F.lit(n), F.col("doc_id").cast("string")).alias(n) for n in names))
    benchmark = spark.createDataFrame([(1, "nothing that any of the documents has in it at all")], "item_id long, text string")
    pages = docs.select("*", F.lit("http://d.example/a").alias("url"), F.col("text").alias("html"))
    for result, count in [
        (line_dedup.drop_repeated_lines(docs, work_path(spark, "test-names")), 6),
        (shingle_join.keep_one_of_each(docs, work_path(spark, "test-names"), percent=70), 1),
        (decontamination.drop_leaking(docs, benchmark), 6),
        (page_text.extract_main_text(pages, work_path(spark, "test-names")), 6),
    ]:
        rows = result.collect()
        assert len(rows) == count and all(r[n] == f"{n}{r['doc_id']}" for r in rows for n in names)


def test_tags_without_an_end_take_time_in_proportion():
    def seconds(size, piece):
        start = time.process_time()
        page_text.page_blocks(piece * (size // len(piece)))
        return time.process_time() - start

    for piece in ("<a ", '<a "', "<a '\"", "<!x", "<a", "<b></i>"):
        assert seconds(1 << 19, piece) < 8 * (seconds(1 << 17, piece) + 0.05)


def test_texts_are_not_shuffled_to_drop_near_copies(spark):
    said = "these words are made up for this test and are the same in many of its texts"
    rows = [(i, f"{said} {i // 3}") for i in range(30)] + [(40, "alone"), (40, "alone"), (41, None), (41, None), (None, "x y"), (None, "x y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).checkpoint()
    kept = shingle_join.keep_one_of_each(docs, work_path(spark, "test-copies"), 4, 85)
    assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {(None, "x y"), (0, f"{said} 0"), (40, "alone"), (41, None)}
    assert kept.count() == 4


def test_links_are_worked_out_once_to_drop_near_copies(spark, monkeypatch):
    looked_up, plans = shingle_join._looked_up, []
    monkeypatch.setattr(shingle_join, "_looked_up", lambda rows: plans.append(rows._jdf.queryExecution().toString()) or looked_up(rows))
    docs = spark.createDataFrame([(i, f"made up words for this test {i // 2}") for i in range(8)], "doc_id long, text string")
    assert shingle_join.keep_one_of_each(docs, work_path(spark, "test-once"), 4, 85).count() == 4
    assert "set_id" in plans[0] and "set_id" not in plans[-1]


def test_memory_of_earlier_batches_goes_back_to_the_system():
    def held():
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * 4096

    # Made-up batches of 1 MB each.
    batches = [pa.array(["word " * 200] * 1000) for _ in range(200)]
    full = held()
    del batches
    list(textarrays.text_slices(pa.array(["some words"])))
    assert full - held() > 150 << 20
