"""A class-based bigram language model for scoring texts.

Words are sorted into classes so that the class of a word says much about the
class of the next. A text's probability is the product, over its words, of the
class given the previous word's class and of the word given its class.

Frequent words are clustered one by one; rarer words are grouped by their last
letters, and each group moves as one. So the clustering works on a table of
bounded size, however many words the corpus has, while the counts behind every
word's probability cover the whole training text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.dictionary import block_words, in_blocks, with_dictionary
from matchform.session import stage_table

END = b"\n"  # no word holds white space
#: Distinct words that a task holds while it counts.
HELD = 300_000
CLASSES, FREQUENT, ENDINGS, ROUNDS = 64, 8_000, 1_000, 12


def tokens_of(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) words between ASCII white space in UTF-8, then the end mark."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


class Units:
    """The unit of clustering of every word: its own, or that of its ending."""

    def __init__(self, frequent: list[bytes]):
        self.of = {w: i for i, w in enumerate(frequent)}
        self.count = len(frequent) + ENDINGS

    def __call__(self, word: bytes) -> int:
        unit = self.of.get(word)
        if unit is None:
            unit = len(self.of) + crc32(word.decode("utf-8", "replace")[-3:].encode()) % ENDINGS
        return unit


class KnownUnits(dict):
    """Words' units, each worked out once."""

    def __init__(self, units: Units):
        super().__init__()
        self.units = units

    def __missing__(self, word: bytes) -> int:
        self[word] = unit = self.units(word)
        return unit


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``n``, counted within each task before the shuffle."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(tokens_of(text))
                if len(seen) > HELD:
                    yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                    seen = Counter()
        if seen:
            yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
    return texts.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_pairs(texts: DataFrame, units: Units) -> DataFrame:
    """How often each unit follows each other one: ``a``, ``b`` and ``n``. A
    text's first word follows the end mark."""
    size = units.count

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = KnownUnits(units)
        for batch in batches:
            for at in range(0, len(batch), 1_000):
                pairs = []
                for text in batch["text"].iloc[at:at + 1_000]:
                    words = tokens_of(text)
                    u = np.fromiter(map(known.__getitem__, words), "i8", len(words))
                    pairs.append(np.roll(u, 1) * size + u)
                if len(known) > HELD:
                    known.clear()
                pair, n = np.unique(np.concatenate(pairs), return_counts=True)
                yield pd.DataFrame({"a": pair // size, "b": pair % size, "n": n})
    return texts.select("text").mapInPandas(count, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def neighbours_of_units(pairs: DataFrame, size: int) -> DataFrame:
    """One row per unit with all units it stands next to and how often: those
    after it under their own number, those before it under theirs plus ``size``.
    A row is bounded by twice the number of units."""
    near = pairs.select(F.col("a").alias("unit"), F.col("b").alias("near"), "n").union(
        pairs.select("b", F.col("a") + size, "n"))
    return near.groupBy("unit").agg(F.collect_list("near").alias("near"), F.collect_list("n").alias("n"))


def exchange(units: DataFrame, size: int, classes: int = CLASSES, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Sort units into classes by exchange: in each round every unit moves to the
    class that makes the class bigrams most likely, the others held in place.

    ``units`` (see ``neighbours_of_units``) stays distributed: a round sends out
    the classes and their bigram counts and brings back one class for each unit.
    Half of the units move at a time, so that like units do not change places for
    ever. Returns the class of each unit and the class bigram counts.
    """
    rng = np.random.default_rng(1)
    of = np.arange(size) % classes

    def tally(batch: pd.DataFrame, now: np.ndarray) -> np.ndarray:
        """How often each class follows a unit, then how often it comes before."""
        near, n = np.concatenate(batch["near"].tolist()), np.concatenate(batch["n"].tolist())
        row = np.repeat(np.arange(len(batch)), [len(x) for x in batch["near"]])
        at = row * 2 * classes + now[near % size] + near // size * classes
        return np.bincount(at, n, len(batch) * 2 * classes).reshape(-1, 2 * classes)

    def bigrams() -> np.ndarray:
        now = of.copy()

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            out = np.zeros((classes, classes))
            for batch in batches:
                np.add.at(out, now[batch["unit"]], tally(batch, now)[:, :classes])
            at = np.nonzero(out)
            yield pd.DataFrame({"a": at[0], "b": at[1], "n": out[at]})
        out = np.zeros((classes, classes))
        for r in units.mapInPandas(add, "a int, b int, n double").groupBy("a", "b").agg(F.sum("n").alias("n")).collect():
            out[r["a"], r["b"]] = r["n"]
        return out

    for _ in range(rounds):
        now, joint = of.copy(), bigrams() + 0.5
        share, total = np.log(joint / joint.sum(1)[:, None]), np.log(joint.sum(0))

        def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                n = tally(batch, now)
                after, before = n[:, :classes], n[:, classes:]
                gain = after @ share.T + before @ share - before.sum(1)[:, None] * total
                yield pd.DataFrame({"unit": batch["unit"], "class": gain.argmax(1)})
        for r in sorted(units.mapInPandas(choose, "unit int, class int").collect()):
            if rng.random() < 0.5:
                of[r["unit"]] = r["class"]
    return of, bigrams()


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text of ``docs`` by a model of the texts of ``training``.

    Returns the id, ``n_tokens`` (words and one end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under add-one
    word frequencies) and ``score`` (under the class model). A null text counts
    as empty; without training texts every word is unseen. Every row of ``docs``
    gives one row.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    training = training.select(F.col(text_col).alias("text"))
    counts = stage_table(count_words(training), "word-counts")
    total, types = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    frequent = [r["word"] for r in counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()]
    units = Units(frequent)
    pairs = stage_table(count_pairs(training, units), "unit-pairs")
    of, joint = exchange(stage_table(neighbours_of_units(pairs, units.count), "unit-neighbours"), units.count)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(**{"class": [int(of[units(w)]) for w in batch["word"]]})

    sums = np.zeros((2, CLASSES))
    for r in counts.mapInPandas(weigh, "word binary, n long, class int").groupBy("class").agg(
            F.sum("n").alias("n"), F.count("*").alias("types")).collect():
        sums[:, r["class"]] = r["n"], r["types"]
    share = (joint.sum(0) + 1) / (joint.sum() + CLASSES)
    follow = np.log10((joint + 5 * share) / (joint.sum(1) + 5)[:, None])
    room = np.log10(sums[0] + sums[1] + 1)  # one more word for all that are unseen

    def score(rows: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        at = {w: i for i, w in enumerate(words["word"])}
        n = words["n"].to_numpy()
        own = np.array([of[units(w)] for w in words["word"]], int)
        emit = np.log10(n + 1) - room[own]
        base = np.log10((n + 1) / (total + types + 1))
        out = []
        for i, text in zip(rows["id"], rows["text"]):
            words = tokens_of(text)
            w = np.fromiter(map(at.__getitem__, words), "i8", len(words))
            c = own[w]
            out.append((i, len(w), int((n[w] > 0).sum()), total, base[w].sum(),
                        emit[w].sum() + follow[np.roll(c, 1), c].sum()))
        return pd.DataFrame(out, columns=["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    blocks = in_blocks(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text")
    entries = block_words(blocks, tokens_of, "binary").join(counts, "word", "left").fillna(0, ["n"])
    return with_dictionary(blocks, entries, score, f"id {kind}, n_tokens long, n_known long, train_tokens long, "
                           "base_score double, score double").withColumnRenamed("id", id_col)
