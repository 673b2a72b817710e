"""The operators applied to the whole tables of a folder, each a function of (spark, tables_dir)."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.llm import (
    decontamination,
    license_scan,
    line_dedup,
    mixing_lm,
    packing,
    page_text,
    pairwise_quality,
    shingle_join,
    slack_packing,
    statistics,
    token_output,
    tree_rules,
)
from logtally.llm.labelled import fold, labelled_features
from logtally.llm.tokenizing import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path
from logtally.session import work_path

LABEL_FOLDS = 3
MODEL_FOLDS = 5
HELD_OUT = 1

#: What ``repeated_line_removal`` returns, for texts whose words hold no line feed.
REPEATED_LINE_REMOVAL_SQL = r"""
WITH lines AS (
    SELECT doc_id, text, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), repeated AS (
    SELECT key, max(doc_id) AS last_doc FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines,
       count(*) FILTER (last_doc IS NOT NULL AND doc_id <> last_doc) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place)
              FILTER (last_doc IS NULL OR doc_id = last_doc), '')) AS kept_sha256
FROM keyed LEFT JOIN repeated USING (key) GROUP BY doc_id
"""


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _with_ids_crc32(rows: DataFrame) -> DataFrame:
    """``ids_crc32`` in place of ``tokens``."""
    names = [c for c in rows.columns if c != "tokens"]
    schema = T.StructType([*(rows.schema[c] for c in names), T.StructField("ids_crc32", T.LongType())])

    def run(batches):
        for batch in batches:
            crc = packing.ids_crc32(batch.column(len(names)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(crc)], schema.names)

    return rows.select(*names, "tokens").mapInArrow(run, schema)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents written as token ids, and what a reader of the files finds for each."""
    path = work_path(spark, "token-files")
    token_output.write_token_files(_table(spark, tables_dir, "documents"), path, tokenizer_path(WORD_TOKENIZER))
    found = _with_ids_crc32(token_output.read_token_files(spark, path))
    return found.select("doc_id", "start", "n_tokens", "ids_crc32")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in documents, with their places."""
    return license_scan.scan_licenses(_table(spark, tables_dir, "documents"))


def pairwise_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document by preferences learned from two thirds of the labels."""
    docs, held_out = _table(spark, tables_dir, "documents"), fold("doc_id", LABEL_FOLDS) == HELD_OUT
    labels = _table(spark, tables_dir, "labels").where(~held_out)
    model = pairwise_quality.fit_strengths(*labelled_features(docs, labels, "quality"))
    scored = pairwise_quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def tree_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the quality rules keep, with the statistics behind the verdict."""
    docs = _table(spark, tables_dir, "documents")
    model = tree_rules.fit_quality_rules(*labelled_features(docs, _table(spark, tables_dir, "labels"), "quality"))
    return tree_rules.apply_quality_rules(docs.select("doc_id", "text"), model).select(
        "doc_id", *statistics.COUNTS[:5], "base_failed", "kept", "tree_score"
    )


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    texts = page_text.extract_main_text(_table(spark, tables_dir, "pages"), work_path(spark, "page-text"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def similar_document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose four-word shingles agree by 85% or more, directly or through others."""
    docs = _table(spark, tables_dir, "documents")
    linked = shingle_join.link_documents(docs, work_path(spark, "shingle-join"), size=4, percent=85)
    return linked.select("doc_id", "n_shingles", "component_id")


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the long lines that five or more of them share."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = line_dedup.drop_repeated_lines(docs, work_path(spark, "line-runs"))
    return kept.select("doc_id", "n_lines", F.col("n_dropped").cast("long").alias("n_dropped"), F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 ids."""
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_path(BYTE_TOKENIZER))
    return _with_ids_crc32(pieces).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of each document under a model of four fifths of them."""
    training = fold("doc_id", MODEL_FOLDS) != HELD_OUT
    docs = _table(spark, tables_dir, "documents")
    scored = mixing_lm.score_texts(docs, training, work_path(spark, "language-model"), "lang")
    held_out = F.coalesce(fold("doc_id", MODEL_FOLDS) == HELD_OUT, F.lit(False)).alias("held_out")
    return scored.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in documents, with their places and edits."""
    return decontamination.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def tightly_packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in as few sequences of 4096 ids as possible."""
    docs = _table(spark, tables_dir, "documents")
    pieces = slack_packing.pack_tightly(docs, tokenizer_path(WORD_TOKENIZER), work_path(spark, "slack-packing"))
    return _with_ids_crc32(pieces).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
