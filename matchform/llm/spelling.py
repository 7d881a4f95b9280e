"""Group the spelling variants of a corpus's words.

Every word is marked with an end sign and turned: all its rotations are written
out, once whole and once without their last character. Sorted by what is left,
words one edit apart lie side by side: two words that lack a character each
differ by a replacement there, and a whole one beside one that lacks a character
by an insertion. A group holds one word for each character at most, so its size is
bounded by the alphabet, and a scan tells each word its neighbours' number and the
most frequent one without writing out pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.session import stage_table

LETTERS = "a-zÀ-ÿ"
#: Sorts before every letter and is part of no word.
END = "\x00"
#: Distinct words that a task holds while it counts.
HELD = 200_000


def count_words(docs: DataFrame, least_length: int, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``: every run of Latin letters (up to U+00FF) of at least
    ``least_length`` characters, with A-Z lower-cased, and how often it occurs."""
    word = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def rows(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())],
                                          ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                lower = (text.as_py() or b"").lower().decode("utf-8", "replace")  # bytes: A-Z only
                seen.update(map(itemgetter(0), word.finditer(lower)))
                if len(seen) > HELD:
                    yield rows(seen)
                    seen = Counter()
        yield rows(seen)

    texts = docs.select(F.encode(F.col(text_col), "UTF-8").alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """Per ``word`` with others one inserted, deleted or replaced character away:
    their number ``n_near`` and ``best``, the one with the largest ``n`` (ties: the
    first in code-point order). ``words`` are distinct and hold no end sign."""
    size = F.length("word")
    turned = lambda start, end: F.concat(F.substr("word", start), F.lit(END), F.substr("word", F.lit(1), end))
    # Of a run of equal characters only the first counts as the missing one.
    new = lambda i: (i == 1) | (F.substr("word", i, F.lit(1)) != F.substr("word", i - 1, F.lit(1)))
    whole = F.transform(F.sequence(F.lit(1), size + 1), lambda i: F.struct(
        turned(i, i - 1).alias("rest"), F.lit(0).alias("lacks"), F.lit(0).alias("new")))
    lacking = F.transform(F.sequence(F.lit(1), size), lambda i: F.struct(
        turned(i + 1, i - 1).alias("rest"), F.lit(1).alias("lacks"), new(i).cast("int").alias("new")))
    rotations = words.where("word != ''").select("word", "n", F.inline(F.concat(whole, lacking)))

    group = Window.partitionBy("rest")
    sort = group.orderBy(F.desc("n"), "word")
    me = F.struct((-F.col("n")).alias("minus_n"), F.col("word").alias("word"))
    lacks, new_ones, all_ = F.sum("lacks").over(group), F.sum("new").over(group), F.count("*").over(group)
    scanned = rotations.select(
        "word", F.when(F.row_number().over(sort) == 1, F.lead(me).over(sort)).otherwise(F.first(me).over(sort)).alias("best"),
        F.when(F.col("lacks") == 1, lacks - 1 + (all_ - lacks) * F.col("new")).otherwise(new_ones).alias("near"))
    return (scanned.where("best is not null").groupBy("word")
            .agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
            .select("word", "n_near", F.struct(F.col("best.word").alias("word"), (-F.col("best.minus_n")).alias("n")).alias("best")))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``word`` -> ``form`` from each word to the last form, ``root``.

    Every round doubles the steps that a row has taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        roots = stage_table(roots, "roots")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, least_length: int = 5, least_n: int = 3, ratio: int = 2,
                      text_col: str = "text") -> DataFrame:
    """Every word of at least ``least_length`` characters and ``least_n``
    occurrences, with its usual spelling.

    ``n`` counts the word, ``n_near`` the words one edit away. ``form`` is the most
    frequent of these, if it is at least ``ratio`` (above 1) times as frequent as
    the word, and ``form_n`` its count; else both are null. ``root`` is where the
    forms lead in the end, or the word itself. Null and empty texts have no words;
    other columns are not looked at.
    """
    words = stage_table(count_words(docs, least_length, text_col).where(F.col("n") >= least_n), "words")
    common = F.col("best.n") >= ratio * F.col("n")
    forms = stage_table(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.word")).alias("form"),
        F.when(common, F.col("best.n")).alias("form_n")), "forms")
    roots = last_forms(forms.where("form is not null"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
