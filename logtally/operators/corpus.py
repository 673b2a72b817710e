"""Operators over a free-text corpus held as ``(file_name, line_no, line)`` rows.

Tokens are the fields of a line split at single ASCII whitespace characters,
kept exactly as written.  Word frequencies are heavily skewed, so every count
is a ``groupBy`` whose partial aggregate collapses common words before the
shuffle.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.functions.fields import is_blank, non_empty_tokens, split_ws, strip_first_line_bom

# Unicode White_Space characters, the separators of the normalized word count.
UNICODE_WS = r"\p{IsWhite_Space}"


def corpus_lines(text_lines: DataFrame, distinct: bool = False, strip_bom: bool = True) -> DataFrame:
    """Corpus rows with a byte-order mark that starts line 1 removed.

    ``distinct=True`` keeps one row per ``(file_name, line_no)``; repeated rows
    of the table are exact copies.
    """
    df = text_lines.select("file_name", "line_no", "line")
    if distinct:
        df = df.distinct()
    if strip_bom:
        df = df.withColumn("line", strip_first_line_bom("line", "line_no"))
    return df


def explode_tokens(lines: DataFrame, keep_empty: bool = True) -> DataFrame:
    """One row per token: ``file_name, line_no, idx`` (0-based) and ``word``."""
    arr = split_ws("line") if keep_empty else non_empty_tokens("line")
    return lines.select("file_name", "line_no", F.posexplode(arr).alias("idx", "word"))


def words(lines: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Just the ``word`` column of every token (the narrowest input for counting)."""
    arr = split_ws("line") if keep_empty else non_empty_tokens("line")
    return lines.select(F.explode(arr).alias("word"))


def word_count(lines: DataFrame, keep_empty: bool = True) -> DataFrame:
    """``(word, cnt)``: occurrences of each token."""
    return words(lines, keep_empty).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_per_file(lines: DataFrame) -> DataFrame:
    """``(file_name, word, cnt)`` over non-empty tokens."""
    toks = lines.select("file_name", F.explode(non_empty_tokens("line")).alias("word"))
    return toks.groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("cnt"))


def document_frequency(lines: DataFrame) -> DataFrame:
    """``(word, files)``: number of distinct files each non-empty token occurs in."""
    pairs = lines.select("file_name", F.explode(non_empty_tokens("line")).alias("word")).distinct()
    return pairs.groupBy("word").agg(F.count(F.lit(1)).alias("files"))


def inverted_index(lines: DataFrame) -> DataFrame:
    """``(word, file_name, occurrences, line_nos)`` with the line numbers ascending.

    The line list of one (word, file) pair is bounded by the length of that
    file, so it is safe to build as an array.
    """
    toks = lines.select("file_name", "line_no", F.explode(non_empty_tokens("line")).alias("word"))
    return toks.groupBy("word", "file_name").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.array_sort(F.collect_set("line_no")).alias("line_nos"),
    )


def bigram_count(lines: DataFrame) -> DataFrame:
    """``(word1, word2, cnt)`` over adjacent non-empty tokens within a line."""
    toks = lines.select(non_empty_tokens("line").alias("t"))
    n = F.size("t")
    pairs = toks.filter(n >= 2).select(
        F.explode(F.arrays_zip(F.slice("t", 1, n - 1).alias("word1"),
                               F.slice("t", 2, n - 1).alias("word2"))).alias("p")
    )
    return pairs.groupBy(F.col("p.word1").alias("word1"), F.col("p.word2").alias("word2")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def repeated_lines(lines: DataFrame, min_files: int = 2) -> DataFrame:
    """Line texts (not blank) found in at least ``min_files`` distinct files."""
    kept = lines.filter(~is_blank("line"))
    return (
        kept.groupBy("line")
        .agg(F.countDistinct("file_name").alias("files"), F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("files") >= min_files)
    )


def text_file_stats(lines: DataFrame) -> DataFrame:
    """Per file: lines, blank lines, non-empty tokens, code points and longest line."""
    n_chars = F.length("line")
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(is_blank("line").cast("long")).alias("blank_lines"),
        F.sum(F.size(non_empty_tokens("line"))).cast("long").alias("tokens"),
        F.sum(n_chars).cast("long").alias("chars"),
        F.max(n_chars).cast("long").alias("max_line_chars"),
    )


_PUNCT: str | None = None


def _punctuation() -> str:
    """All characters of Unicode general category P, built once per Python worker."""
    global _PUNCT
    if _PUNCT is None:
        _PUNCT = "".join(
            ch for ch in map(chr, range(0x110000)) if unicodedata.category(ch).startswith("P")
        )
    return _PUNCT


@F.pandas_udf(T.StringType())
def normalize_token(tokens: pd.Series) -> pd.Series:
    """NFC, Unicode default lower-casing, then leading/trailing punctuation stripped."""
    punct = _punctuation()
    return tokens.map(lambda t: unicodedata.normalize("NFC", t).lower().strip(punct))


def _raw_tokens(lines: DataFrame, *keep: str) -> DataFrame:
    """``raw`` tokens between Unicode white space, without byte-order marks."""
    cleaned = lines.select(*keep, F.regexp_replace("line", "\ufeff", "").alias("line"))
    raw = cleaned.select(*keep, F.explode(F.split("line", UNICODE_WS + "+", -1)).alias("raw"))
    return raw.filter(F.length("raw") > 0)


def normalized_word_count(lines: DataFrame) -> DataFrame:
    """Word counts after NFC, lower-casing and punctuation stripping.

    Raw tokens are counted first on the JVM side; only the distinct raw tokens
    (the vocabulary, not the corpus) go through the Python normalizer, and
    their counts are summed per normalized word.
    """
    raw_counts = _raw_tokens(lines).groupBy("raw").agg(F.count(F.lit(1)).alias("n"))
    normed = raw_counts.select(normalize_token("raw").alias("word"), "n")
    return (
        normed.filter(F.length("word") > 0)
        .groupBy("word")
        .agg(F.sum("n").cast("long").alias("cnt"))
    )


def file_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that set each file apart: ``file_name, rank, word, occurrences, files, score``.

    Words are those of ``normalized_word_count``.  The score is a word's occurrences in the
    file times the logarithm of all files over those with the word, rounded to 6 decimals;
    words of score 0 are left out and ties go by word.  Raw tokens are counted per file
    before they are normalized, and each partition forwards at most ``k`` words of a file.
    """
    from pyspark.sql.window import Window

    total = lines.select("file_name").distinct().count()
    raw = _raw_tokens(lines, "file_name").groupBy("file_name", "raw").agg(F.count(F.lit(1)).alias("n"))
    normed = raw.select("file_name", normalize_token("raw").alias("word"), "n").filter(F.length("word") > 0)
    held = normed.groupBy("file_name", "word").agg(F.sum("n").cast("long").alias("occurrences")).checkpoint()
    files = held.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    score = F.round(F.col("occurrences") * F.log(F.lit(float(total)) / F.col("files")), 6)
    scored = held.join(files, "word").withColumn("score", score).filter(F.col("score") > 0)
    best = Window.partitionBy("file_name").orderBy(F.col("score").desc(), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("file_name", "rank", "word", "occurrences", "files", "score")
