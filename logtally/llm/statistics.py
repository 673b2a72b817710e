"""Counts that describe a text's form: words, symbols, repeated lines and repeated phrases."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from logtally.llm import textarrays as ta

SYMBOLS = "#*$%&|<>"
PHRASE_WORDS = 5
ROWS_OUT = 1000

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_lower",
    "n_digits",
    "n_marks",
    "n_pipes",
    "n_symbol_words",
    "n_capital_words",
    "n_same_words",
    "n_distinct_words",
)

_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_LOWER = ((np.arange(256) >= 97) & (np.arange(256) <= 122)) | (np.arange(256) >= 192)
_DIGIT = (np.arange(256) >= 48) & (np.arange(256) <= 57)
_MARK = np.isin(np.arange(256), list(b"!?"))
_PIPE = np.arange(256) == ord("|")
_CODE_POINT = (np.arange(256) & 0xC0) != 0x80


def _repeated(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items equal another of the same text, and which equal an earlier one."""
    keys = ta.mix(hashes + text.astype(np.uint64) * ta.BASE)
    _, first, inverse, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(keys), bool)
    later[first] = False
    return counts[inverse] > 1, later


def count_texts(texts: ta.Texts) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of each text; all are 0 for an empty one."""
    n = len(texts)
    per_text = lambda index, weights=None: np.bincount(index, weights, n).astype(np.int64)
    owner = np.repeat(np.arange(n), np.diff(texts.offsets))
    of_bytes = lambda table: per_text(owner[table[texts.data]])

    found = ta.words(texts)
    prefix = ta.prefix_hashes(texts.data)
    hashes = ta.span_hashes(prefix, found.starts, found.ends)
    windows, at = ta.shingles(hashes, found.text, PHRASE_WORDS)
    twice, _ = _repeated(found.text[at], windows)
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, at[twice], 1)
    np.add.at(cover, at[twice] + PHRASE_WORDS, -1)

    split = ta.lines(texts)
    words_before = np.searchsorted(found.starts, np.stack((split.starts, split.ends)))
    with_word = words_before[1] > words_before[0]
    line_hashes = ta.span_hashes(prefix, split.starts[with_word], split.ends[with_word])
    _, later_line = _repeated(split.text[with_word], line_hashes)
    _, later_word = _repeated(found.text, hashes)

    in_word = lambda table: np.concatenate(([0], np.cumsum(table[texts.data])))
    symbols, lowers, uppers = in_word(_SYMBOL), in_word(_LOWER), in_word(_UPPER)
    within = lambda sums: sums[found.ends] - sums[found.starts]
    same = (hashes[1:] == hashes[:-1]) & (found.text[1:] == found.text[:-1])
    return {
        "n_words": per_text(found.text),
        "word_chars": of_bytes(_CODE_POINT & ~ta.SPACES),
        "n_symbols": of_bytes(_SYMBOL),
        "n_dup_lines": per_text(split.text[with_word][later_line]),
        "n_repeat_words": per_text(found.text[np.cumsum(cover[:-1]) > 0]),
        "n_lines": per_text(split.text[with_word]),
        "n_upper": of_bytes(_UPPER),
        "n_lower": of_bytes(_LOWER),
        "n_digits": of_bytes(_DIGIT),
        "n_marks": of_bytes(_MARK),
        "n_pipes": of_bytes(_PIPE),
        "n_symbol_words": per_text(found.text[within(symbols) > 0]),
        "n_capital_words": per_text(found.text[(within(uppers) > 1) & (within(lowers) == 0)]),
        "n_same_words": per_text(found.text[1:][same]),
        "n_distinct_words": per_text(found.text[~later_word]),
    }


def count_column(column: pa.Array) -> dict[str, np.ndarray]:
    """``count_texts`` over a whole Arrow column."""
    parts = [count_texts(texts) for texts in ta.text_slices(column)]
    return {name: np.concatenate([p[name] for p in parts] or [np.zeros(0, np.int64)]) for name in COUNTS}


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Scale-free features, one row per text, in the order of ``FEATURES``."""
    words = np.maximum(counts["n_words"], 1)
    chars = np.maximum(counts["word_chars"], 1)
    letters = np.maximum(counts["n_upper"] + counts["n_lower"], 1)
    return np.column_stack(
        [
            np.log1p(counts["n_words"]),
            counts["word_chars"] / words,
            counts["n_symbol_words"] / words,
            counts["n_symbols"] / chars,
            counts["n_repeat_words"] / words,
            counts["n_dup_lines"] / np.maximum(counts["n_lines"], 1),
            counts["n_upper"] / letters,
            counts["n_capital_words"] / words,
            counts["n_marks"] / chars,
            counts["n_pipes"] / words,
            counts["n_same_words"] / words,
            counts["n_digits"] / chars,
            counts["n_distinct_words"] / words,
        ]
    ).astype(np.float64)


FEATURES = (
    "log_words",
    "word_length",
    "symbol_words",
    "symbols",
    "repeated_words",
    "repeated_lines",
    "upper_case",
    "capital_words",
    "marks",
    "pipes",
    "same_words",
    "digits",
    "distinct_words",
)


def with_text_columns(docs: DataFrame, fields: list[T.StructField], compute, text: str = "text") -> DataFrame:
    """Append columns that ``compute(text column)`` returns as a dict of numpy or Arrow arrays, batch by batch.

    Names already present in ``docs`` are replaced.
    """
    names = [f.name for f in fields]
    kept = [f for f in docs.schema.fields if f.name not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = compute(batch.column(batch.schema.get_field_index(text)))
            added = [new[n] if isinstance(new[n], pa.Array) else pa.array(new[n]) for n in names]
            columns = [batch.column(batch.schema.get_field_index(f.name)) for f in kept]
            whole = pa.RecordBatch.from_arrays([*columns, *added], [*(f.name for f in kept), *names])
            for at in range(0, len(whole), ROWS_OUT):
                yield whole.slice(at, ROWS_OUT)

    return docs.mapInArrow(run, T.StructType([*kept, *fields]))
