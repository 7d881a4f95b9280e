"""Toxic documents, by weak supervision.

Labelled texts give a lexicon of words and word beginnings that go with toxic
labels. Its entries are dealt to voters; each votes when a text holds one of its
entries. How the votes of all documents vary together tells how accurate each
voter is and which of them repeat each other, without looking at labels. The
voters' joint verdict then trains a linear classifier over the entries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from string import punctuation
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.session import stage_table

VOTERS, MAX_ENTRIES, STEMS = 16, 2_000, (4, 5, 6)


def entries_of(text: str | None) -> set[str]:
    """A text's lower-cased words and, marked ``*``, their beginnings."""
    out = set()
    for word in set((text or "").lower().split()):
        word = word.strip(punctuation)
        if word:
            out.add(word)
            out.update(word[:n] + "*" for n in STEMS if len(word) > n)
    return out


def learn_lexicon(labelled: DataFrame) -> tuple[list[str], float]:
    """Entries of at least five toxic ``text``s that are 20 times as frequent in
    toxic as in other ones, most frequent first, and the share of toxic texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n = [Counter(), Counter()]
            for text, toxic in zip(batch["text"], batch["toxic"]):
                n[int(toxic)].update(entries_of(text))
            words = list(n[0] | n[1])
            yield pd.DataFrame({"entry": words, "clean": [n[0][w] for w in words], "toxic": [n[1][w] for w in words]})

    total, toxic = (x or 0 for x in labelled.agg(F.count("*"), F.sum("toxic")).first())
    if not 0 < toxic < total:
        return [], toxic / total if total else 0.0
    rows = (labelled.mapInPandas(count, "entry string, clean long, toxic long").groupBy("entry")
            .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic >= 5")
            .where((F.col("toxic") / toxic) >= 20 * (F.col("clean") + 0.5) / (total - toxic))
            .orderBy(F.desc("toxic"), "entry").limit(MAX_ENTRIES).collect())
    return [r["entry"] for r in rows], toxic / total


def label_model(mean: np.ndarray, both: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each voter's rate of votes on toxic and on clean texts, and its weight.

    ``mean`` and ``both`` are the voters' and pairs of voters' shares of votes.
    Were voters independent given the label, their covariances would form a
    product of two numbers per pair. The numbers that fit best are found with the
    pairs left out that vary together far more than that; a voter's weight falls
    with such correlations, so that repeated evidence counts once."""
    cov = both - np.outer(mean, mean)
    n, use = len(mean), ~np.eye(len(mean), dtype=bool)
    spread = np.sqrt(np.maximum(np.diag(cov), 1e-12))
    factor = spread * 0.7
    extra = np.zeros((n, n))
    for _ in range(5):
        for _ in range(50):
            for i in range(n):
                o = use[i]
                factor[i] = max(0.0, cov[i, o] @ factor[o] / max(factor[o] @ factor[o], 1e-12))
        extra = np.where(np.eye(n, dtype=bool), 0, (cov - np.outer(factor, factor)) / np.outer(spread, spread))
        use = (np.abs(extra) < 0.2) & ~np.eye(n, dtype=bool)
        use |= (use.sum(1) < 2)[:, None] & ~np.eye(n, dtype=bool)
    lift = factor / np.sqrt(share * (1 - share))
    toxic = np.clip(mean + (1 - share) * lift, 1e-4, 1 - 1e-4)
    clean = np.clip(mean - share * lift, 1e-4, 1 - 1e-4)
    return toxic, clean, 1 / (1 + np.maximum(extra, 0).sum(1))


def fit_linear(x: list[np.ndarray], y: np.ndarray, size: int, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on sets of entry numbers with soft labels."""
    rows = np.repeat(np.arange(len(x)), [len(i) for i in x])
    cols = np.concatenate([*x, np.zeros(0, int)]).astype(int)
    w, b, vw, vb = np.zeros(size), 0.0, np.zeros(size), 0.0
    for _ in range(steps):
        p = 1 / (1 + np.exp(-(np.bincount(rows, w[cols], len(x)) + b)))
        err = (p - y) / max(len(x), 1)
        vw = 0.9 * vw - 2.0 * (np.bincount(cols, err[rows], size) + 1e-5 * w)
        vb = 0.9 * vb - 2.0 * err.sum()
        w, b = w + vw, b + vb
    return w, b


def score_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, max_fitted: int = 20_000,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs`` its id, ``score`` (0 to 1, higher: likelier toxic) and
    ``predicted`` (1 from a score of 0.5).

    ``labels`` has the id column and ``toxic`` (0 or 1; null is ignored). The
    lexicon is learnt from at most ``max_labelled`` labelled texts and the
    classifier from at most ``max_fitted`` texts with votes and as many without,
    both picked by the hash of their ids; the voters' accuracies rest on all
    documents. Null and empty texts get the score of a text without entries, and
    without labels of both kinds every text gets the labels' mean.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.where("toxic in (0, 1)").select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic"))
    known = known.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(max_labelled)
    lexicon, share = learn_lexicon(stage_table(rows.join(known, "id").select("text", "toxic"), "labelled-texts"))
    number = {entry: i for i, entry in enumerate(lexicon)}

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "entries": [
                sorted(number[e] for e in entries_of(t) if e in number) for t in batch["text"]]})

    kind = docs.schema[id_col].dataType.simpleString()
    found = stage_table(rows.mapInPandas(find, f"id {kind}, entries array<int>"), "lexicon-hits")
    if not lexicon:
        weights, bias = np.zeros(1), float(np.log((share + 1e-6) / (1 - share + 1e-6)))
    else:
        voter = np.array([crc32(e.encode()) % VOTERS for e in lexicon])

        def votes(entries: pd.Series) -> np.ndarray:
            out = np.zeros((len(entries), VOTERS))
            for i, e in enumerate(entries):
                out[i, voter[np.asarray(e, int)]] = 1
            return out

        def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total, n = np.zeros((VOTERS, VOTERS)), 0
            for batch in batches:
                v = votes(batch["entries"])
                total, n = total + v.T @ v, n + len(v)
            a, b = np.indices(total.shape)
            yield pd.DataFrame({"a": a.ravel(), "b": b.ravel(), "n": total.ravel(), "rows": n})

        both, count = np.zeros((VOTERS, VOTERS)), 1
        for r in found.mapInPandas(moments, "a int, b int, n double, rows long").groupBy("a", "b").agg(
                F.sum("n").alias("n"), F.sum("rows").alias("rows")).collect():
            both[r["a"], r["b"]], count = r["n"], max(1, r["rows"])
        both /= count
        toxic, clean, weight = label_model(np.diag(both).copy(), both, share)
        pick = lambda test: found.where(test).orderBy(F.xxhash64("id"), "id").limit(max_fitted).select("entries")
        sample = pick("size(entries) > 0").union(pick("size(entries) = 0")).toPandas()["entries"]
        v = votes(sample)
        odds = v @ (weight * np.log(toxic / clean)) + (1 - v) @ (weight * np.log((1 - toxic) / (1 - clean)))
        odds = np.clip(odds + np.log(share / (1 - share)), -30, 30)
        weights, bias = fit_linear([np.asarray(e, int) for e in sample], 1 / (1 + np.exp(-odds)), len(lexicon))

    table = F.array(*[F.lit(float(w)) for w in weights])
    total = F.aggregate("entries", F.lit(float(bias)), lambda s, e: s + F.get(table, e))
    score = 1 / (1 + F.exp(-total))
    return found.select(F.col("id").alias(id_col), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep the documents that are not predicted to be toxic, columns unchanged.

    Each text is judged by itself: documents that share an id, or have none, don't
    share a verdict unless their texts are equal too."""
    key = F.md5(F.concat_ws("\n", F.coalesce(F.col(id_col).cast("string"), F.lit("null")), F.col(text_col)))
    rows = docs.select(id_col, key.alias("document"), F.col(text_col).alias("text"))
    known = rows.join(labels.select(id_col, "toxic"), id_col).select("document", "toxic")
    gone = score_toxicity(rows, known, id_col="document", text_col="text").where("predicted = 1").select("document")
    return docs.join(gone.distinct(), key == F.col("document"), "left_anti").select(docs.columns)
