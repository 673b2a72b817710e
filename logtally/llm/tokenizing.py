"""Whole texts to token ids, encoding each distinct word once per worker.

Both supported tokenizer kinds cut a text into pieces before merging bytes, and never
across the start of a white-space run that follows other characters.  The ids of a text
are therefore the ids of its stretches between such places.  A stretch met before is looked
up instead of encoded again, and new ones are encoded together.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
from tokenizers import Tokenizer

from logtally.llm import textarrays as ta

MAX_KNOWN = 600_000
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

#: White-space characters outside ASCII, as the numbers that their two or three UTF-8 bytes make.
BLANKS_2, BLANKS_3 = (
    [int.from_bytes(chr(c).encode(), "big") for c in codes]
    for codes in ((0x85, 0xA0), (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)


class Encoded(NamedTuple):
    """``ids`` of consecutive texts, text ``i`` at ``offsets[i:i + 2]``; ``sentence_ends`` are cuts between ids."""

    ids: np.ndarray
    offsets: np.ndarray
    sentence_ends: np.ndarray


def _blanks(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to white-space characters, also to those outside ASCII."""
    blank = ta.SPACES[data]
    if data.max(initial=0) < 0x80:
        return blank
    two, three = data[:-1].astype(np.int32) << 8 | data[1:], np.zeros(0, np.int32)
    if len(data) > 2:
        three = two[:-1] << 8 | data[2:]
    for codes, size in ((np.isin(two, BLANKS_2), 2), (np.isin(three, BLANKS_3), 3)):
        for at in range(size):
            blank[np.flatnonzero(codes) + at] = True
    return blank


def _stretches(texts: ta.Texts) -> tuple[ta.Spans, np.ndarray]:
    """Cover the texts with stretches, each a white-space run and the word after it.

    Also tells which stretches have both, and so keep their ids between any two others.
    """
    if not len(texts.data):
        return ta.Spans(*(np.zeros(0, np.int64),) * 3), np.zeros(0, bool)
    blank = _blanks(texts.data)
    cut = np.zeros(len(blank), bool)
    cut[1:] = blank[1:] & ~blank[:-1]
    cut[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(blank))
    return ta.Spans(starts, ends, np.searchsorted(texts.offsets, starts, "right") - 1), blank[starts] & ~blank[ends - 1]


class WordEncoder:
    """Encodes texts with one tokenizer file; remembers about ``MAX_KNOWN`` stretches."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.normalized = Tokenizer(self.tokenizer.model)
        self.normalized.pre_tokenizer = self.tokenizer.pre_tokenizer
        self.keeps_space = bool(self.tokenizer.encode(" ", add_special_tokens=False).ids)
        suffix = self.tokenizer.model.end_of_word_suffix or ""
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.id_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self.id_bytes[number] = len(token.removesuffix(suffix))
        self.keys, self.codes = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.met_again = np.zeros(0, bool)

    def _forget_rare(self) -> None:
        """Forget the stretches not met again since they were encoded or last looked through."""
        stays = self.met_again[self.codes]
        kept = self.codes[stays]
        lengths = self.lengths[kept]
        starts = np.cumsum(lengths) - lengths
        self.ids = self.ids[np.repeat(self.starts[kept] - starts, lengths) + np.arange(lengths.sum())]
        self.keys, self.codes = self.keys[stays], np.arange(len(kept))
        self.starts, self.lengths, self.met_again = starts, lengths, np.zeros(len(kept), bool)

    def _one_by_one(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.int32, int(lengths.sum())), lengths

    def _joined(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces that each start with white space and end with a word, encoded as one text.

        The bytes that each id stands for tell where the ids of one piece end.
        """
        text = "".join(pieces)
        if self.tokenizer.normalizer is not None:
            text = self.tokenizer.normalizer.normalize_str(text)
        ids = np.array(self.normalized.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)
        data = np.frombuffer(text.encode(), np.uint8)
        blank = _blanks(data)
        starts = np.flatnonzero(blank & ~np.concatenate(([False], blank[:-1])))
        if not self.keeps_space:
            starts = starts - np.cumsum(blank)[starts] + 1
            data = data[~blank]
        id_ends = np.cumsum(self.id_bytes[ids])
        stops = np.searchsorted(id_ends, np.append(starts[1:], len(data))) + 1
        if len(starts) != len(pieces) or not len(ids) or (id_ends[np.minimum(stops, len(ids)) - 1] != np.append(starts[1:], len(data))).any():
            return self._one_by_one(pieces)
        return ids, np.diff(stops, prepend=0)

    def _codes(self, texts: ta.Texts, found: ta.Spans, whole: np.ndarray) -> np.ndarray:
        hashes = ta.span_hashes(ta.prefix_hashes(texts.data), found.starts, found.ends)
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) > MAX_KNOWN:
            self._forget_rare()
        at = np.searchsorted(self.keys, distinct)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == distinct[known]
        codes = np.zeros(len(distinct), np.int64)
        codes[known] = self.codes[at[known]]
        self.met_again[codes[known]] = True
        new = np.flatnonzero(~known)
        raw = texts.data.tobytes()
        for some, encode in ((new[whole[first[new]]], self._joined), (new[~whole[first[new]]], self._one_by_one)):
            if len(some):
                spans = zip(found.starts[first[some]].tolist(), found.ends[first[some]].tolist())
                ids, lengths = encode([raw[a:b].decode("utf-8", "replace") for a, b in spans])
                codes[some] = len(self.starts) + np.arange(len(some))
                self.starts = np.append(self.starts, len(self.ids) + np.cumsum(lengths) - lengths)
                self.lengths = np.append(self.lengths, lengths)
                self.ids = np.append(self.ids, ids)
        self.met_again = np.append(self.met_again, np.zeros(len(new), bool))
        self.keys, self.codes = np.insert(self.keys, at[new], distinct[new]), np.insert(self.codes, at[new], codes[new])
        return codes[inverse]

    def encode(self, texts: ta.Texts, end_id: int) -> Encoded:
        """Ids of each text followed by ``end_id``; an empty text has that id alone."""
        found, whole = _stretches(texts)
        codes = self._codes(texts, found, whole) if len(found.starts) else np.zeros(0, np.int64)
        lengths = self.lengths[codes]
        before = np.cumsum(lengths) - lengths
        ids = self.ids[np.repeat(self.starts[codes] - before, lengths) + np.arange(lengths.sum())]
        per_text = np.bincount(found.text, lengths, len(texts)).astype(np.int64)
        stops = np.cumsum(per_text)
        last = texts.data[np.maximum(found.starts - 1, 0)]
        sentence = np.isin(last, list(b".!?")) | (texts.data[found.starts] == 10)
        sentence &= ~np.isin(found.starts, texts.offsets)
        return Encoded(
            np.insert(ids, stops, end_id).astype(np.int32),
            np.concatenate(([0], stops + np.arange(1, len(texts) + 1))),
            (before + found.text)[sentence],
        )


@lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The worker's encoder for a file, kept between tasks."""
    return WordEncoder(tokenizer_file)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
