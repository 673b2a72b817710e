"""Stretches of a text that repeat one phrase over and over, found and reduced to one phrase.

A run is a stretch of words with a period: words that far apart are identical.  Short
periods are found by comparing every word with the one that far before it.  For longer ones,
the text is looked at on several scales.  On each, the smallest hash of word groups in every
window marks a place, and in a run these places recur at the distance of the period.  Two
neighbouring places with equal groups therefore propose a period, which prefix hashes extend
to both sides; what is long enough is confirmed word by word.

On the scale ``s``, for periods from ``s`` to ``2 * s - 1``, groups have ``2 * s`` words and
windows ``s`` groups.  A group longer than the period recurs in a run only at multiples of
it, and four periods have room for a window and its copy, so no run of four periods escapes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from logtally.llm import textarrays as ta
from logtally.llm.statistics import with_text_columns

MIN_WORDS = 6
MIN_PERIODS = 4
FIRST_SCALE = 16

RUN = T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")])
_LAST = np.uint64(2**64 - 1)


def _window_ends(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every window of ``size`` values, from running picks within blocks."""
    blocks = -(-len(values) // size)
    padded = np.concatenate((values, np.repeat(values[-1:], blocks * size - len(values)))).reshape(blocks, size)
    upward = pick.accumulate(padded, axis=1).ravel()
    downward = pick.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - size + 1
    return pick(downward[:count], upward[size - 1 : size - 1 + count])


class _Words:
    """Words of consecutive texts as hashes, with sums that compare stretches of them in one step."""

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray):
        self.hashes, self.bounds = hashes, bounds
        self.powers = np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(len(hashes), ta.BASE))))
        self.prefix = np.concatenate(([np.uint64(0)], np.cumsum(hashes * self.powers[:-1])))

    def groups(self, size: int) -> np.ndarray:
        """A hash for each run of ``size`` words, the largest number where it leaves its text."""
        count = len(self.hashes) - size + 1
        sums = (self.prefix[size:] - self.prefix[:-size]) * self.powers[count - 1 :: -1]
        out = np.minimum(ta.mix(sums), _LAST - np.uint64(1))
        ends = np.repeat(self.bounds[1:], np.diff(self.bounds))[:count]
        out[np.arange(count) + size > ends] = _LAST
        return out

    def same(self, at: np.ndarray, lag: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether the ``size`` words from ``at`` equal those ``lag`` words later."""
        here, there = self.prefix[at + size] - self.prefix[at], self.prefix[at + lag + size] - self.prefix[at + lag]
        return here * self.powers[lag] == there

    def reach(self, at: np.ndarray, lag: np.ndarray, room: np.ndarray, back: bool) -> np.ndarray:
        """How many words from ``at`` on, or before it, equal those ``lag`` later; at most ``room``."""
        low, high = np.zeros_like(room), room
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = self.same(at - middle if back else at, lag, middle)
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low


def _stretches(equal: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of unbroken stretches of at least ``least`` true values."""
    edges = np.flatnonzero(np.diff(equal, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    return starts[lengths >= least], lengths[lengths >= least]


def _proposals(words: _Words, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of neighbouring equal minimizers, for periods from ``scale`` on."""
    groups = words.groups(2 * scale)
    smallest = _window_ends(groups, scale, np.minimum)
    padding = np.zeros(scale - 1, np.uint64)
    covering = _window_ends(np.concatenate((padding, smallest, padding)), scale, np.maximum)
    places = np.flatnonzero((covering == groups) & (groups != _LAST))
    places = places[np.argsort(groups[places], kind="stable")]
    lags = np.diff(places)
    alike = (groups[places[1:]] == groups[places[:-1]]) & (lags >= scale) & (lags < 2 * scale)
    at, lags = places[:-1][alike], lags[alike]
    inside = np.searchsorted(words.bounds, at, "right") == np.searchsorted(words.bounds, at + lags, "right")
    return at[inside], lags[inside]


def find_runs(
    hashes: np.ndarray, bounds: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS
) -> np.ndarray:
    """Rows of first word, length and smallest period of every run, by first word and period.

    ``hashes`` stand for the words of consecutive texts, text ``i`` at ``bounds[i:i + 2]``.  A run
    has at least ``min_words`` words and ``min_periods`` (4 or more) periods, and no word next to
    it continues its period.
    """
    if min_periods < 4:
        raise ValueError("runs of fewer than four periods are not searched for")
    longest = int(np.diff(bounds).max(initial=0))
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    rows = []
    for lag in range(1, min(FIRST_SCALE, longest // min_periods + 1)):
        equal = (hashes[lag:] == hashes[:-lag]) & (text_of[lag:] == text_of[:-lag])
        starts, lengths = _stretches(equal, max(min_words, min_periods * lag) - lag)
        rows.append(np.column_stack((starts, lengths + lag, np.full(len(starts), lag))))
    scale = FIRST_SCALE
    while longest >= min_periods * scale:
        sizes = np.diff(bounds)
        long_enough = sizes >= min_periods * scale
        taken = np.repeat(long_enough, sizes)
        words = _Words(hashes[taken], np.concatenate(([0], np.cumsum(sizes[long_enough]))))
        at, lags = _proposals(words, scale)
        text = np.searchsorted(words.bounds, at, "right") - 1
        first, last = words.bounds[text], words.bounds[text + 1]
        length = lags + words.reach(at, lags, last - at - lags, back=False) + words.reach(at, lags, at - first, back=True)
        likely = length >= np.maximum(min_words, min_periods * lags)
        for t, lag in np.unique(np.column_stack((text[likely], lags[likely])), axis=0).tolist():
            a, b = words.bounds[t], words.bounds[t + 1]
            mine = words.hashes[a:b]
            starts, lengths = _stretches(mine[lag:] == mine[:-lag], max(min_words, min_periods * lag) - lag)
            starts = starts + bounds[:-1][long_enough][t]
            rows.append(np.column_stack((starts, lengths + lag, np.full(len(starts), lag))))
        scale *= 2
    found = np.concatenate(rows).astype(np.int64) if rows else np.zeros((0, 3), np.int64)
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    multiple = np.zeros(len(found), bool)
    multiple[1:] = (found[1:, :2] == found[:-1, :2]).all(axis=1)
    found = found[~multiple]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _joined(texts: ta.Texts, found: ta.Spans, stays: np.ndarray) -> pa.Array:
    """The words that stay, joined by one space, for each text."""
    starts, text = found.starts[stays], found.text[stays]
    sizes = found.ends[stays] - starts + 1
    before = np.cumsum(sizes) - sizes
    data = texts.data[np.minimum(np.repeat(starts - before, sizes) + np.arange(sizes.sum()), len(texts.data) - 1)]
    data[before + sizes - 1] = 0x20
    last = np.flatnonzero(text != np.append(text[1:], -1))
    data = np.delete(data, (before + sizes - 1)[last])
    per_text = np.bincount(text, sizes, len(texts)).astype(np.int64)
    offsets = np.concatenate(([0], np.cumsum(np.maximum(per_text - 1, 0))))
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def _collapse(texts: ta.Texts, min_words: int, min_periods: int) -> dict[str, pa.Array]:
    found = ta.words(texts)
    hashes = ta.span_hashes(ta.prefix_hashes(texts.data), found.starts, found.ends)
    bounds = np.searchsorted(found.text, np.arange(len(texts) + 1))
    runs = find_runs(hashes, bounds, min_words, min_periods)
    start, length, period = runs.T
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, start + period, 1)
    np.add.at(cover, start + length, -1)
    of_text = np.searchsorted(bounds, start, "right") - 1
    fields = [pa.array(v) for v in (start - bounds[of_text], length, period)]
    held = pa.StructArray.from_arrays(fields, [f.name for f in RUN])
    offsets = np.searchsorted(of_text, np.arange(len(texts) + 1)).astype(np.int32)
    return {
        "runs": pa.ListArray.from_arrays(pa.array(offsets), held),
        "text": _joined(texts, found, np.cumsum(cover[:-1]) == 0) if len(hashes) else pa.array([""] * len(texts), pa.string()),
    }


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Add ``runs``, each text's periodic runs, and reduce them in ``text`` to their first period.

    Words are separated by ASCII white space and numbered from 0.  A run starts at word
    ``start``, has ``length`` words and repeats its first ``period`` words.  A word goes when any
    run contains it after that run's first period; the others are joined by one space.  A null,
    empty or blank text has no runs and becomes empty.  An existing column ``runs`` is replaced;
    all other columns and repeated rows stay.
    """

    def compute(column: pa.Array) -> dict[str, pa.Array]:
        slices = list(ta.text_slices(column)) or [ta.Texts(0, np.zeros(0, np.uint8), np.zeros(1, np.int64))]
        parts = [_collapse(texts, min_words, min_periods) for texts in slices]
        return {name: pa.concat_arrays([part[name] for part in parts]) for name in ("runs", "text")}

    fields = [T.StructField("runs", T.ArrayType(RUN, False)), T.StructField("text", T.StringType())]
    return with_text_columns(docs, fields, compute)
