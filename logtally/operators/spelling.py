"""Likely misspellings: rare words one typing slip away from a much more frequent one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def misspelled_words(counts: DataFrame, times: int = 10, least_chars: int = 4) -> DataFrame:
    """``word, cnt, suggestion, suggestion_cnt`` for words (``word, cnt``) with a likely correction.

    A slip inserts, drops or replaces one character or swaps two neighbours.  The suggestion
    is the most frequent word one slip away, on ties the first in byte order, if it occurs at
    least ``times`` (two or more) as often.  Words under ``least_chars`` characters or with
    digits don't take part.

    Words one slip apart share a form: the same rest without the character at one place
    (replaced), the same text with a pair of neighbours in sorted order (swapped), or one word
    is the other without a character.  Each form keeps only its most frequent word, so words
    are never paired with each other.
    """
    words = counts.where((F.char_length("word") >= least_chars) & ~F.col("word").rlike(r"\p{N}"))
    at = lambda first, n=1: F.substring("word", first, F.lit(n))
    end = F.char_length("word")
    before = lambda p: F.substring("word", F.lit(1), p - 1)
    form = lambda kind, place, text, asks=True, offers=True: F.struct(
        F.lit(kind).alias("kind"), place.cast("int").alias("place"), text.alias("text"), F.lit(asks).alias("asks"), F.lit(offers).alias("offers"))
    without = lambda p: F.concat(before(p), F.substring("word", p + 1, end))
    swapped = lambda p: F.concat(before(p), F.least(at(p), at(p + 1)), F.greatest(at(p), at(p + 1)), F.substring("word", p + 2, end))
    places, none = F.sequence(F.lit(1), end), F.lit(0)
    forms = F.concat(
        F.transform(places, lambda p: form("replaced", p, without(p))),
        F.transform(F.sequence(F.lit(1), end - 1), lambda p: form("swapped", p, swapped(p))),
        F.transform(places, lambda p: form("longer", none, without(p), asks=False)),
        F.transform(places, lambda p: form("shorter", none, without(p), offers=False)),
        F.array(form("longer", none, F.col("word"), offers=False), form("shorter", none, F.col("word"), asks=False)),
    )
    held = words.select("word", "cnt", F.explode(forms).alias("f")).select("word", "cnt", "f.*")
    most = F.min(F.when(F.col("offers"), F.struct((-F.col("cnt")).alias("less"), F.col("word").alias("suggestion"))))
    best = held.withColumn("best", most.over(Window.partitionBy("kind", "place", "text")))
    found = best.where(F.col("asks") & (-F.col("best.less") >= times * F.col("cnt")))
    return found.groupBy("word", "cnt").agg(F.min("best").alias("best")).select(
        "word", "cnt", F.col("best.suggestion").alias("suggestion"), (-F.col("best.less")).alias("suggestion_cnt")
    )
