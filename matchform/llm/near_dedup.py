"""Near-duplicate documents: MinHash banding, Bayesian pruning, exact checks.

Documents are sets of word shingles. Equal sets are one class from the start.
Class members whose signatures agree in a whole band meet in a candidate
cluster; within a cluster, signatures are compared batch by batch, a pair is
dropped as soon as its similarity is almost surely too low, and what survives
is checked on the full sets. Only links that join something new leave a task,
so a large group of copies never becomes a list of all its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.components import connected_components
from matchform.session import stage_table

BANDS, ROWS = 40, 7
BATCH = 40
#: An odd factor for each hash of the signature, from a fixed seed.
FACTORS = np.random.default_rng(2024).integers(1, 2**31, BANDS * ROWS, dtype="u4") * np.uint32(2) + np.uint32(1)
#: Shingles that one side of a comparison task holds, on average at most.
CHUNK_SHINGLES = 1_000_000


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct shingles of ``words``
    consecutive words, lower-cased (A-Z) and split at ASCII white space. A
    shorter text is one shingle; a text without words has none."""
    split = [t.encode("utf-8", "replace").lower().split() if t else [] for t in texts]
    flat = np.array([w for ws in split for w in ws], dtype=object)
    codes, names = pd.factorize(flat)
    hashes = pd.util.hash_array(names, categorize=False)[codes] if len(flat) else np.zeros(0, "u8")
    out, at = [], 0
    for ws in split:
        h = hashes[at:at + len(ws)]
        at += len(ws)
        n = max(1, len(h) - words + 1)
        acc = np.full(n if len(h) else 0, len(h) if len(h) < words else words, "u8")
        for i in range(min(words, len(h))):
            acc = (acc ^ h[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
            acc ^= acc >> np.uint64(29)
        out.append(np.unique(acc))
    return out


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each factor the smallest product with any of the shingles."""
    low = np.full(len(FACTORS), 0xFFFFFFFF, "u4")
    x = (shingles >> np.uint64(32)).astype("u4")
    for i in range(0, len(x), 1024):
        np.minimum(low, (FACTORS[:, None] * x[None, i:i + 1024]).min(axis=1), out=low)
    return low


@lru_cache
def least_matches(threshold: float, miss: float) -> tuple[int, ...]:
    """After each batch, the fewest equal hashes with which a pair goes on: with
    fewer, a similarity of ``threshold`` or more has a posterior probability
    below ``miss`` under a uniform prior."""
    out = []
    for n in range(BATCH, len(FACTORS) + 1, BATCH):
        tail, m = 0.0, -1
        while tail < miss:  # P(similarity >= t | m of n equal) = P(Binomial(n + 1, t) <= m)
            m += 1
            tail += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return tuple(out)


def _describe(words: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                sets = shingle_sets(part["text"].tolist(), words)
                bands = [[int.from_bytes(hashlib.blake2b(b.tobytes(), digest_size=8).digest(), "little", signed=True)
                          for b in signature(s).reshape(BANDS, ROWS)] if len(s) else None for s in sets]
                yield pd.DataFrame({
                    "id": part["id"].to_numpy(), "n_shingles": [len(s) for s in sets],
                    "fingerprint": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                                    for s in sets], "bands": bands})
    return run


def links_between(texts: list[str], chunk: np.ndarray, words: int, threshold: float, miss: float) -> list[tuple[int, int]]:
    """Positions of similar texts, as links that connect each similar group.

    ``chunk`` parts the texts (sorted by it) into one or two sides; with two,
    only pairs across them are compared, since other tasks compare each side."""
    sets = shingle_sets(texts, words)
    marks = np.array([signature(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    least = least_matches(threshold, miss)
    root = list(range(len(texts)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    links = []
    side = int(np.searchsorted(chunk, chunk[0], side="right"))
    for i in range(side if side < len(texts) else len(texts)):
        live = np.arange(max(i + 1, side if side < len(texts) else 0), len(texts))
        live = live[np.minimum(sizes[live], sizes[i]) >= threshold * np.maximum(sizes[live], sizes[i]) - 1e-9]
        equal = np.zeros(len(live), int)
        for k, m in enumerate(least):
            cols = slice(k * BATCH, (k + 1) * BATCH)
            equal += (marks[live, cols] == marks[i, cols]).sum(axis=1)
            live, equal = live[equal >= m], equal[equal >= m]
        for j in live[np.argsort(-equal, kind="stable")]:
            a, b = find(i), find(int(j))
            if a != b:
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 1000 * shared >= round(1000 * threshold) * (sizes[i] + sizes[j] - shared):
                    root[max(a, b)] = min(a, b)
                    links.append((i, int(j)))
    return links


def _compare(words: int, threshold: float, miss: float):
    """Link the documents of each task group; groups arrive one after another."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def linked(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values("chunk", kind="stable")
            ids = group["id"].to_numpy()
            found = links_between(group["text"].tolist(), group["chunk"].to_numpy(), words, threshold, miss)
            return pd.DataFrame({"a": [ids[i] for i, _ in found], "b": [ids[j] for _, j in found]})

        held = None
        for batch in batches:
            batch = batch if held is None else pd.concat([held, batch])
            last = batch["task"] == batch["task"].iloc[-1]
            done, held = batch[~last], batch[last]
            out = [linked(g) for _, g in done.groupby("task", sort=False)]
            if out:
                yield pd.concat(out)
        if held is not None and len(held):
            yield linked(held)
    return run


def near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8, miss: float = 1e-4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and
    ``component_id``, the smallest id reachable through links of Jaccard
    similarity ``threshold`` or more (itself included).

    ``miss`` is the chance at which signatures may rule out a pair that is
    similar enough. Texts without words (null, empty, blank) link to nothing,
    and so do rows with a null id, whose ``component_id`` is null. Rows that
    share an id are one document.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sets = stage_table(source.mapInPandas(
        _describe(words), f"id {kind}, n_shingles long, fingerprint binary, bands array<long>"), "shingle-sets")
    classes = sets.where("id is not null and fingerprint is not null").groupBy("fingerprint").agg(
        F.min_by(F.struct("id", "n_shingles", "bands"), "id").alias("first"), F.count("*").alias("n"))
    classes = stage_table(classes.select("fingerprint", "n", "first.*"), "shingle-classes")

    in_band = classes.select("id", F.posexplode("bands").alias("band", "hash"))
    met = in_band.groupBy("band", "hash").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1")
    clusters = connected_components(in_band.join(met, ["band", "hash"]).select(F.col("id").alias("a"), "b"))
    clusters = clusters.join(classes.select("id", "n_shingles"), "id")
    parts = clusters.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / CHUNK_SHINGLES).cast("int").alias("parts"))
    chunk = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    tasks = (clusters.join(parts, "component").withColumn("chunk", chunk)
             .select("id", "component", "chunk", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
             .select("id", "chunk", F.xxhash64("component", F.least("chunk", "other"), F.greatest("chunk", "other"))
                     .alias("task")))
    links = (source.join(tasks, "id").repartition("task").sortWithinPartitions("task")
             .mapInPandas(_compare(words, threshold, miss), f"a {kind}, b {kind}"))
    joined = connected_components(links).withColumnRenamed("component", "low")
    moved = (classes.join(joined, "id", "left").where("n > 1 or low is not null")
             .select("fingerprint", F.coalesce("low", "id").alias("low")))
    return (sets.join(moved, "fingerprint", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("low", "id")).alias("component_id")))


def drop_near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near
    duplicates. Documents without words or id stay; columns are unchanged."""
    found = near_duplicates(docs, words, threshold, id_col=id_col, text_col=text_col)
    gone = found.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(gone, id_col, "left_anti").select(docs.columns)
