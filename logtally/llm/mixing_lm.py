"""A language model that mixes bit predictors, and its log-probability of every text.

A text is read as running codes: its end and the most used words have codes of one byte, the
next ``LONG_CODES`` words codes of two, and all other words share one code.  Such a word is then
spelled as bytes with an end mark.  Every byte of either kind is eight binary choices.  Each
choice is predicted from four contexts by the bits seen there in training: the last 1 to
``ORDERS`` bytes of a word, or the language and the codes before.  A logistic mixer combines the
predictions; its weights are learned online, one set for each bit place and highest context
that has been seen.  A last table corrects the mixed probability by what followed such
probabilities before.

A word without a code that training has met need not be spelled: with the probability that
such a training token is not the only one of its kind, it is drawn from the training counts.
Codes and counts are kept by language; a text's probability is the sum over the languages it
may be in, so the language itself is never an input of a score.  Nothing adds up to more than one.

A byte's probability depends on its gram alone, the byte and the ``ORDERS`` before it.  The
distinct grams are a Spark table that grows with the corpus, like the vocabulary; grams that
agree in the two bytes before the last stand in one row, so that the row holds all counts of
their contexts but those of a single byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.llm import textarrays as ta
from logtally.llm.sums import STEP, summed

ORDERS = 4
END_MARK = 10
#: The end of a word without bytes; where a word has no byte yet, its grams hold end marks.
END_GRAM = int.from_bytes([END_MARK] * (ORDERS + 1), "big")
PIECE_GRAMS = 1 << 16
BATCH_GRAMS = 512
BATCH_USES = 4096
COMMON_GRAMS = 1 << 17
GATES = 8 * (ORDERS + 1)
CELLS = 33
PRIOR = 0.2
RATE = 0.02
PASSES = 4
COMMON_SCORES = 1 << 18
LANGUAGES = 8
OTHER_CODE = 0
END_CODE = 1
SHORT_CODES = 126
LONG_CODES = 128 << 8
#: Set in grams of a code's second byte, above the language.
SECOND = LANGUAGES << 8
#: Second bytes tell apart only the codes below this one before them.
NEAR_CODES = 8
MERGED_BYTES = 16 << 20
OWN_LANGUAGE = 0.97


@dataclass(frozen=True)
class Codes:
    """Sorted hashes of words with codes of their own, and each code's first byte and second, if any."""

    hashes: np.ndarray
    first: np.ndarray
    second: np.ndarray


@dataclass(frozen=True)
class Mixer:
    singles: np.ndarray
    weights: np.ndarray
    refined: np.ndarray


def _grams(column: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The gram of each byte and end mark of all words, and the word it is in."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    lengths = np.diff(offsets) + 1
    ends = np.cumsum(lengths)
    codes = np.full(int(ends[-1]), END_MARK, np.int64)
    inside = np.ones(len(codes), bool)
    inside[ends - 1] = False
    codes[inside] = raw
    place = np.arange(len(codes)) - np.repeat(ends - lengths, lengths)
    grams = codes.copy()
    for back in range(1, ORDERS + 1):
        before = np.full(len(codes), END_MARK, np.int64)
        before[back:] = codes[:-back]
        grams |= np.where(place >= back, before, END_MARK) << (8 * back)
    return grams, np.repeat(np.arange(len(column)), lengths)


def write_grams(words: DataFrame, path: str) -> None:
    """Count the grams of distinct words: ``uses`` in all, and ``n`` in those whose own ``n`` is above 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            grams, word = _grams(batch.column(0))
            distinct, inverse = np.unique(grams, return_inverse=True)
            trained = np.bincount(inverse, batch.column(1).to_numpy()[word] > 0, len(distinct)).astype(np.int64)
            columns = [pa.array(distinct), pa.array(trained), pa.array(np.bincount(inverse, minlength=len(distinct)))]
            yield pa.RecordBatch.from_arrays(columns, ["gram", "n", "uses"])

    zero = F.lit(0).cast("long")
    end = words.sparkSession.range(1).select(F.lit(END_GRAM).alias("gram"), zero.alias("n"), zero.alias("uses"))
    grams = words.select("word", "n").mapInArrow(run, "gram long, n long, uses long").union(end)
    _write_by_pair(grams.groupBy("gram").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")), path)


def _write_by_pair(grams: DataFrame, path: str) -> None:
    """Write distinct grams, those that agree in the two bytes before the last in one row."""
    pair = F.shiftright("gram", 8).bitwiseAND(0xFFFF)
    parts = int(grams.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = grams.withColumn("pair", pair).repartition(parts, "pair").groupBy("pair")
    rows.agg(F.collect_list(F.struct("gram", "n", "uses")).alias("grams")).write.parquet(path)


def _pieces(column: pa.ListArray) -> Iterator[list[np.ndarray]]:
    """``gram``, ``n`` and ``uses`` of whole rows, about ``PIECE_GRAMS`` at a time."""
    piece = np.cumsum(column.value_lengths().to_numpy()) // PIECE_GRAMS
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(column)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield [field.to_numpy() for field in column.slice(start, end - start).flatten().flatten()]


def _trained(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``gram`` and ``n`` of the grams met in training, in an order that has nothing to do with their bytes."""
    for gram, n, _ in _pieces(column):
        gram, n = gram[n > 0], n[n > 0]
        order = np.argsort(ta.mix(gram.astype(np.uint64)))
        if len(order):
            yield gram[order], n[order]


def _bits(gram: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each bit place of the grams' last bytes, highest first: the bits, and the bits before them after a leading one."""
    for place in range(8):
        yield place, (gram >> (7 - place)) & 1, ((gram & 255) | 256) >> (8 - place)


def _inputs(
    gram: np.ndarray, n: np.ndarray, singles: np.ndarray, own: bool
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each bit place: the bits, stretched predictions and a constant, and the weight set.

    With ``own``, each bit is first taken out of the counts that predict it.
    """
    for place, bit, node in _bits(gram):
        seen = np.empty((ORDERS, len(gram), 2))
        seen[0] = singles[(gram >> 8) & 255, node]
        for order in range(2, ORDERS + 1):
            context = (gram >> 8) & ((1 << 8 * order) - 1)
            distinct, inverse = np.unique(context << 8 | node, return_inverse=True)
            seen[order - 1] = np.bincount(inverse * 2 + bit, n, 2 * len(distinct)).reshape(-1, 2)[inverse]
        if own:
            seen[:, np.arange(len(gram)), bit] -= 1
        x = np.empty((len(gram), ORDERS + 1))
        x[:, :ORDERS] = (np.log(seen[:, :, 1] + PRIOR) - np.log(seen[:, :, 0] + PRIOR)).T
        x[:, ORDERS] = 0.3
        yield bit, x, place * (ORDERS + 1) + (seen.sum(2) > 0).sum(0)


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -12, 12)))


def _cell(x: np.ndarray) -> np.ndarray:
    return np.round((np.clip(x, -8, 8) + 8) * (CELLS - 1) / 16).astype(np.int64)


def fit_mixer(grams: DataFrame) -> Mixer:
    """Learn from what ``write_grams`` wrote.

    While weights are learned, each word's own bits are taken out of the counts, so a word
    counts as one not seen before.  Partitions learn side by side and their weights are averaged.
    """
    grams = grams.select("grams")

    def count(out: np.ndarray, column: pa.ListArray) -> None:
        for gram, n in _trained(column):
            for _, bit, node in _bits(gram):
                cell = (((gram >> 8) & 255) << 8 | node) * 2 + bit
                out += np.bincount(cell, n, out.size).reshape(out.shape)

    singles = summed(grams, (256, 256, 2), count)
    start = np.full((GATES, ORDERS + 1), 1 / ORDERS)

    def learn(out: np.ndarray, column: pa.ListArray) -> None:
        """``out`` holds the partition's weights, less where they started, times its steps; and the steps."""
        for gram, n in _trained(column):
            steps = out[GATES, 0]
            weights = start + out[:GATES] / max(steps, 1)
            for bit, x, gate in _inputs(gram, n, singles, True):
                for at in [*range(0, len(bit), BATCH_GRAMS)] * PASSES:
                    part = slice(at, at + BATCH_GRAMS)
                    error = n[part] * (bit[part] - _squash(np.einsum("ij,ij->i", x[part], weights[gate[part]])))
                    uses = np.maximum(np.bincount(gate[part], n[part], GATES), 1)
                    rate = RATE * np.sqrt(np.minimum(uses, BATCH_USES)) / uses
                    for k in range(ORDERS + 1):
                        weights[:, k] += rate * np.bincount(gate[part], error * x[part, k], GATES)
            steps += len(gram)
            out[:GATES] = (weights - start) * steps
            out[GATES, 0] = steps

    learned = summed(grams, (GATES + 1, ORDERS + 1), learn)
    weights = start + learned[:GATES] / max(learned[GATES, 0], 1)

    def follow(out: np.ndarray, column: pa.ListArray) -> None:
        for gram, n in _trained(column):
            for bit, x, gate in _inputs(gram, n, singles, True):
                cell = (gate * CELLS + _cell(np.einsum("ij,ij->i", x, weights[gate]))) * 2 + bit
                out += np.bincount(cell, n, out.size).reshape(out.shape)

    followed = summed(grams, (GATES, CELLS, 2), follow)
    expected = _squash(np.linspace(-8, 8, CELLS))
    refined = (followed[:, :, 1] + 20 * expected) / (followed.sum(2) + 20)
    return Mixer(singles, weights, refined)


def most_used(rows: DataFrame, uses: str, most: int) -> pa.Table:
    """The rows with the highest ``uses``, ``most`` of them at most and none without its equals.

    How many rows there are of each number tells where to stop, so no others are collected.
    """
    sizes = rows.groupBy(uses).count().toArrow().sort_by([(uses, "descending")])
    fit = int(np.searchsorted(np.cumsum(sizes["count"].to_numpy()), most, "right"))
    least = sizes[uses][fit - 1].as_py() if fit else None
    return rows.where(F.col(uses) >= F.lit(least)).toArrow()


def gram_log2(grams: DataFrame, model: Mixer) -> DataFrame:
    """``gram``, ``uses`` and ``log2``, the log2 of the probability of each gram's last byte after the others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for gram, n, uses in _pieces(batch.column(0)):
                total = np.zeros(len(gram))
                for bit, x, gate in _inputs(gram, n, model.singles, False):
                    mixed = np.einsum("ij,ij->i", x, model.weights[gate])
                    p = (_squash(mixed) + model.refined[gate, _cell(mixed)]) / 2
                    total += np.log2(np.where(bit == 1, p, 1 - p))
                yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(uses), pa.array(total)], ["gram", "uses", "log2"])

    return grams.select("grams").mapInArrow(run, "gram long, uses long, log2 double")


def spell(words: DataFrame, folder: str) -> tuple[DataFrame, float]:
    """``log2``, the log2 of the probability that a word is spelled, in place of ``word``; and that of an empty word.

    ``words`` are distinct, with a ``hash`` and ``n``, which is above 0 for words to learn from.
    The ``COMMON_GRAMS`` most used grams are looked up in memory, all others by a join.
    """
    spark = words.sparkSession
    write_grams(words, f"{folder}/grams")
    grams = spark.read.parquet(f"{folder}/grams")
    gram_log2(grams, fit_mixer(grams)).write.parquet(f"{folder}/gram_log2")
    known = spark.read.parquet(f"{folder}/gram_log2")
    common = most_used(known, "uses", COMMON_GRAMS).sort_by("gram")
    keys = np.append(common["gram"].to_numpy(), np.iinfo(np.int64).max)
    table = spark.sparkContext.broadcast((keys, np.append(common["log2"].to_numpy(), 0.0)))
    names = [c for c in words.columns if c != "word"]
    found_here = [T.StructField("log2", T.DoubleType()), T.StructField("rare", T.ArrayType(T.LongType()))]
    schema = T.StructType([*(words.schema[c] for c in names), *found_here])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = table.value
        for batch in batches:
            if not len(batch):
                continue
            gram, word = _grams(batch.column(len(names)))
            at = np.searchsorted(keys, gram)
            hit = keys[at] == gram
            rare = np.concatenate(([0], np.cumsum(np.bincount(word[~hit], minlength=len(batch)))))
            rare = pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(gram[~hit]))
            log2 = pa.array(np.bincount(word[hit], values[at[hit]], len(batch)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], log2, rare], schema.names)

    words.select(*names, "word").mapInArrow(look_up, schema).write.parquet(f"{folder}/spelled")
    found = spark.read.schema(schema).parquet(f"{folder}/spelled")
    rest = found.select("hash", F.explode("rare").alias("gram")).join(known.select("gram", F.col("log2").alias("_log2")), "gram")
    rest = rest.groupBy("hash").agg(F.sum("_log2").alias("_rest"))
    whole = found.join(rest, "hash", "left").withColumn("log2", F.col("log2") + F.coalesce("_rest", F.lit(0.0)))
    return whole.select(*names, "log2"), known.where(F.col("gram") == END_GRAM).first()["log2"]


def _word_column(texts: ta.Texts, found: ta.Spans, which: np.ndarray) -> pa.BinaryArray:
    data = texts.data.copy()
    upper = (data >= 65) & (data <= 90)
    data[upper] += 32
    lengths = (found.ends - found.starts)[which]
    stops = np.concatenate(([0], np.cumsum(lengths)))
    at = np.repeat(found.starts[which] - stops[:-1], lengths) + np.arange(stops[-1])
    return pa.BinaryArray.from_buffers(pa.binary(), len(which), [None, pa.py_buffer(stops.astype(np.int32)), pa.py_buffer(data[at])])


def _words(texts: ta.Texts) -> tuple[ta.Spans, np.ndarray]:
    found = ta.words(texts)
    return found, ta.span_hashes(ta.prefix_hashes(texts.data, ta.LOWER_CODES), found.starts, found.ends).view(np.int64)


def vocabulary(docs: DataFrame, language: Column, languages: int) -> DataFrame:
    """``word`` as bytes, its 64-bit ``hash`` and ``n_0, n_1, ...``, its counts in each language's training texts.

    ``language`` numbers the language of a training text and is null elsewhere; words of
    those other texts have counts of 0.  Text ends are left out.
    """
    names = ["word", "hash", *(f"n_{k}" for k in range(languages))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0

        def merged() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            _, first, inverse = np.unique(table["hash"].to_numpy(), return_index=True, return_inverse=True)
            sums = [np.bincount(inverse, table[name].to_numpy(), len(first)).astype(np.int64) for name in names[2:]]
            kept = table.select(["word", "hash"]).take(first).combine_chunks().to_batches()[0]
            return pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, sums)], names)

        for batch in batches:
            number = batch.column(1).fill_null(languages).to_numpy()
            for texts in ta.text_slices(batch.column(0)):
                found, hashes = _words(texts)
                if not len(hashes):
                    continue
                distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
                cell = inverse * (languages + 1) + number[texts.first + found.text]
                n = np.bincount(cell, minlength=len(distinct) * (languages + 1)).reshape(len(distinct), -1)
                columns = [_word_column(texts, found, first), pa.array(distinct), *(pa.array(n[:, k].copy()) for k in range(languages))]
                held.append(pa.RecordBatch.from_arrays(columns, names))
                size += len(texts.data)
                if size > MERGED_BYTES:
                    yield merged()
                    held, size = [], 0
        if held:
            yield merged()

    schema = "word binary, hash long, " + ", ".join(f"{name} long" for name in names[2:])
    rows = docs.select("text", language.cast("int").alias("_language")).mapInArrow(run, schema)
    return rows.groupBy("word", "hash").agg(*(F.sum(name).alias(name) for name in names[2:]))


def _codes(words: pa.Table) -> Codes:
    """Codes of words with a ``hash`` and ``n``; the most used have the shortest."""
    words = words.sort_by([("n", "descending"), ("hash", "ascending")])
    hashes, rank = words["hash"].to_numpy(), np.arange(len(words))
    long = rank - SHORT_CODES
    first = np.where(long < 0, rank + END_CODE + 1, 128 + (long >> 8))
    order = np.argsort(hashes)
    return Codes(hashes[order], first[order], (long & 255)[order])


def _running_grams(found: ta.Spans, hashes: np.ndarray, texts: int, codes: Codes) -> tuple[np.ndarray, np.ndarray]:
    """The grams of the code bytes of all texts, and the text each is in.

    From the last byte on, a gram holds a token's first code byte, room for the language, the
    codes of the two tokens before, and whether the third before has no short code; long codes
    count as one there.  A second byte's gram holds it, the same room, its first byte and
    roughly the token before.
    Ends stand before a text's first token.
    """
    lengths = np.bincount(found.text, minlength=texts) + 1
    ends = np.cumsum(lengths)
    inside = np.ones(int(ends[-1]), bool)
    inside[ends - 1] = False
    at = np.searchsorted(codes.hashes, hashes)
    own = np.append(codes.hashes, 0)[at] == hashes
    own &= at < len(codes.hashes)
    first = np.full(len(inside), END_CODE, np.int64)
    first[inside] = np.where(own, np.append(codes.first, 0)[at], OTHER_CODE)
    second = np.zeros(len(inside), np.int64)
    second[inside] = np.append(codes.second, 0)[at]
    place = np.arange(len(first)) - np.repeat(ends - lengths, lengths)
    before = np.full((3, len(first)), END_CODE, np.int64)
    for back in range(1, 4):
        before[back - 1, back:] = np.where(place[back:] >= back, np.minimum(first[:-back], 128), END_CODE)
    far = (before[2] == OTHER_CODE) | (before[2] == 128)
    grams = first | before[0] << 16 | before[1] << 24 | far.astype(np.int64) << 32
    text, long = np.repeat(np.arange(texts), lengths), np.flatnonzero(first >= 128)
    seconds = second[long] | SECOND | first[long] << 16 | np.minimum(before[0, long], NEAR_CODES) << 24
    return np.concatenate((grams, seconds)), np.concatenate((text, text[long]))


def running_log2(docs: DataFrame, language: Column, languages: int, codes: Codes, folder: str) -> DataFrame:
    """``gram``, ``uses`` and ``log2_0, log2_1, ...``, the log2 of the probability of each gram's code byte in each language.

    ``language`` is as in ``vocabulary``.
    """
    names = ["gram", "uses", *(f"n_{k}" for k in range(languages))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column(1).fill_null(languages).to_numpy()
            for texts in ta.text_slices(batch.column(0)):
                grams, text = _running_grams(*_words(texts), len(texts), codes)
                distinct, inverse = np.unique(grams, return_inverse=True)
                cell = inverse * (languages + 1) + number[texts.first + text]
                n = np.bincount(cell, minlength=len(distinct) * (languages + 1)).reshape(len(distinct), -1)
                columns = [distinct, n.sum(1), *(n[:, k].copy() for k in range(languages))]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names)

    rows = docs.select("text", language.cast("int").alias("_language")).mapInArrow(run, ", ".join(f"{name} long" for name in names))
    rows = rows.groupBy("gram").agg(*(F.sum(name).alias(name) for name in names[1:]))
    each = F.explode(F.array(*(F.struct(F.lit(k).alias("k"), F.col(f"n_{k}").alias("n")) for k in range(languages))))
    rows = rows.select("gram", "uses", each.alias("_of"))
    in_language = F.col("gram").bitwiseOR(F.shiftleft(F.col("_of.k").cast("long"), 8)).alias("gram")
    _write_by_pair(rows.select(in_language, F.col("_of.n").alias("n"), "uses"), f"{folder}/running")
    grams = docs.sparkSession.read.parquet(f"{folder}/running")
    found = gram_log2(grams, fit_mixer(grams)).withColumn("_k", F.shiftright("gram", 8).bitwiseAND(LANGUAGES - 1))
    found = found.withColumn("gram", F.col("gram").bitwiseAND(~(SECOND - 256)))
    own = (F.max(F.when(F.col("_k") == k, F.col("log2"))).alias(f"log2_{k}") for k in range(languages))
    return found.groupBy("gram").agg(F.max("uses").alias("uses"), *own)


def score_texts(docs: DataFrame, training: Column, folder: str, language: str | None = None) -> DataFrame:
    """Score every text by a model of the ``training`` rows (a null there means no).

    Tokens are the words of a text, A-Z in lower case, and one end.  Returned are ``doc_id``,
    ``training``, ``n_tokens``, ``n_known`` (tokens met in training), ``train_tokens``,
    ``base_score`` (log10 by smoothed token counts alone), ``score`` (log10 by the model) and
    ``bits_per_byte``.  ``language`` names a column that parts the training texts; its
    ``LANGUAGES`` - 1 most frequent values are told apart.  A null or empty text is one end.
    With no training rows, all texts are spelled by untrained predictors.  Working tables go
    to ``folder``, a new one that all executors reach.
    """
    spark, folder = docs.sparkSession, folder.rstrip("/")
    training = F.coalesce(training, F.lit(False))
    value = F.coalesce(F.col(language).cast("string"), F.lit("")) if language else F.lit("")
    sizes = docs.where(training).groupBy(value.alias("value")).count().orderBy(F.desc("count"), "value")
    ends = docs.where(training).count()
    known = sizes.limit(LANGUAGES - 1).collect()
    per_language = np.array([row["count"] for row in known] + [ends - sum(row["count"] for row in known)])
    kinds, number = len(per_language), F.lit(len(known))
    for k, row in enumerate(known):
        number = F.when(value == row["value"], k).otherwise(number)
    vocabulary(docs, F.when(training, number), kinds).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    counts = [f"n_{k}" for k in range(kinds)]
    words = words.withColumn("n", sum((F.col(c) for c in counts), F.lit(0)))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    totals = words.where("n > 0").agg(F.count("*"), F.count(F.when(F.col("n") == 1, 1)), *map(total, counts)).first()
    tokens = np.array(totals[2:]) + per_language
    n_tokens, n_kinds = int(tokens.sum()), totals[0] + (ends > 0)
    often = most_used(words.where("n > 1").select("hash", "n", *counts), "n", SHORT_CODES + LONG_CODES)
    codes = _codes(often)
    others = np.array(totals[2:]) - np.array([often[c].to_numpy().sum() for c in counts])
    n_others = int(others.sum())
    spelled = (totals[1] + 1) / (n_others + 2)
    shares = (per_language + 1e-3) / (ends + 1e-3 * kinds)
    spelled_words, _ = spell(words.select("word", "hash", "n", *counts), folder)

    def base_score(n: np.ndarray | int) -> np.ndarray:
        return np.log10((n + 0.5) / max(n_tokens + 0.5 * (n_kinds + 1), 0.5))

    def word_scores(n: np.ndarray, log2_spelled: np.ndarray) -> np.ndarray:
        """Which of the words without a code it is, in each language; ``n`` has a row for each language."""
        drawn = OWN_LANGUAGE * n / np.maximum(others, 1)[:, None] + (1 - OWN_LANGUAGE) * n.sum(0) / max(n_others, 1)
        return np.log10((1 - spelled) * drawn + spelled * np.exp2(np.maximum(log2_spelled, -1000)))

    fields = ["known", "base", *(f"own_{k}" for k in range(kinds))]

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), STEP):
                part = batch.slice(at, STEP)
                n = np.stack([part.column(2 + k).to_numpy() for k in range(kinds)])
                own = np.where(np.isin(part.column(0).to_numpy(), codes.hashes), 0.0, word_scores(n, part.column(1).to_numpy()))
                scores = [(n.sum(0) > 0).astype(float), base_score(n.sum(0)), *own]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n.sum(0)), *map(pa.array, scores)], ["hash", "n", *fields])

    schema = "hash long, n long, " + ", ".join(f"{field} double" for field in fields)
    running = running_log2(docs, F.when(training, number), kinds, codes, folder).select(
        F.col("gram").alias("hash"), F.col("uses").alias("n"), F.lit(0.0).alias("known"), F.lit(0.0).alias("base"),
        *((F.col(f"log2_{k}") * float(np.log10(2))).alias(f"own_{k}") for k in range(kinds)))
    scored_words = spelled_words.select("hash", "log2", *counts).mapInArrow(score_words, schema)
    scored_words.union(running).write.parquet(f"{folder}/scores")
    scores = spark.read.schema(schema).parquet(f"{folder}/scores")
    common = most_used(scores, "n", COMMON_SCORES).sort_by("hash")
    keys = np.append(common["hash"].to_numpy(), np.iinfo(np.int64).max)
    values = np.column_stack([common[field].to_numpy() for field in fields])
    table = spark.sparkContext.broadcast((keys, np.vstack((values, np.zeros((1, values.shape[1]))))))
    at_end = [float(ends > 0), float(base_score(ends)), *[0.0] * kinds]
    names = ["row", "doc_id", "training", "n_tokens", "n_bytes", *fields, "rare"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = table.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for texts in ta.text_slices(batch.column(2)):
                found, hashes = _words(texts)
                grams, text = _running_grams(found, hashes, len(texts), codes)
                wanted, owner = np.concatenate((hashes, grams)), np.concatenate((found.text, text))
                at = np.searchsorted(keys[:-1], wanted)
                hit = (keys[at] == wanted) & (at < len(keys) - 1)
                missed = np.flatnonzero(~hit)
                missed = missed[np.argsort(owner[missed], kind="stable")]
                rare = np.concatenate(([0], np.cumsum(np.bincount(owner[missed], minlength=len(texts)))))
                owner, at = owner[hit], at[hit]
                columns = [
                    pa.array(row + np.arange(len(texts))),
                    *(batch.column(k).slice(texts.first, len(texts)) for k in (0, 1)),
                    pa.array(np.bincount(found.text, minlength=len(texts)) + 1),
                    pa.array(np.diff(texts.offsets) + 1),
                    *(pa.array(np.bincount(owner, values[at, k], len(texts)) + at_end[k]) for k in range(len(fields))),
                    pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(wanted[missed])),
                ]
                row += len(texts)
                yield pa.RecordBatch.from_arrays(columns, names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    types = ["long", id_type, "boolean", "long", "long", *("double" for _ in fields), "array<long>"]
    schema = ", ".join(f"{name} {kind}" for name, kind in zip(names, types))
    docs.select("doc_id", training.alias("training"), "text").mapInArrow(look_up, schema).write.parquet(f"{folder}/texts")
    texts = spark.read.schema(schema).parquet(f"{folder}/texts")
    rest = texts.select("row", F.explode("rare").alias("hash")).join(scores, "hash")
    rest = rest.groupBy("row").agg(*(F.sum(c).alias(f"_{c}") for c in fields))
    whole = texts.drop("rare").join(rest, "row", "left")
    whole = whole.withColumns({c: F.col(c) + F.coalesce(f"_{c}", F.lit(0.0)) for c in fields})
    parts = [F.col(f"own_{k}") + float(np.log10(shares[k])) for k in range(kinds)]
    best = F.greatest(*parts) if kinds > 1 else parts[0]
    score = best + F.log10(sum((F.pow(F.lit(10.0), part - best) for part in parts), F.lit(0.0)))
    return whole.select(
        "doc_id",
        "training",
        "n_tokens",
        F.col("known").cast("long").alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"),
        score.alias("score"),
        (score * float(-np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"),
    )
