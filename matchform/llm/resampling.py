"""Draw the documents of a corpus that look most like a target collection.

Runs of one to three words are hashed to buckets. How much more frequent a bucket
is in the target than in the corpus is its gain; a document's weight is the sum of
its runs' gains, looked up in an array. The highest weights plus Gumbel noise are
a draw without replacement in proportion to importance. Where the draw ends is
found without sorting the corpus: a quantile sketch brackets the cutoff, exact
counts outside the bracket confirm or widen it, and only the bracket is sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.operators.ranges import in_ranges, running_totals
from matchform.session import stage_table

BUCKETS = 10_000
LONGEST_RUN = 3
#: ASCII letters, lower-cased, digits and all of UTF-8's other bytes make words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: Bytes of a text that are split into words at once.
SLICE = 1_000_000


def word_runs(text: bytes | None) -> Iterator[tuple[int, np.ndarray]]:
    """A text's word count and the buckets of its runs of words, slice by slice."""
    text = (text or b"").translate(WORD_BYTES)
    at, before = 0, []
    while at < len(text):
        end = text.find(b" ", at + SLICE)
        end = len(text) if end < 0 else end
        new = text[at:end].split()
        words = before + new
        spaced = [b" " + w for w in words]
        sums, out = list(map(crc32, words)), []
        for longer in range(LONGEST_RUN):
            if longer:
                sums = list(map(crc32, spaced[longer:], sums))
            out += sums[max(0, len(before) - longer):]  # the others ended in the slice before
        yield len(new), np.array(out, "u4") % BUCKETS
        at, before = end, words[max(0, len(words) - LONGEST_RUN + 1):]


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all of ``text``, a binary column."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(BUCKETS, "i8")
        for batch in batches:
            for text in batch["text"]:
                for _, buckets in word_runs(text.as_py()):
                    n += np.bincount(buckets, minlength=BUCKETS)
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(n[at])], ["bucket", "n"])

    out = np.zeros(BUCKETS, "i8")
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of each bucket's smoothed share of the target over that of
    the corpus, rounded down."""
    a, b = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * a / ((s + 1) * b)))
                     for s, t in zip(corpus.tolist(), target.tolist())], "i8")


def gumbel_noise(key: Column) -> Column:
    """Noise in thousandths that depends on the key alone."""
    h = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(4294967296.0))))


def highest(scored: DataFrame, k: int, error: float = 0.001) -> DataFrame:
    """The rows of ``scored`` (``id``, ``score`` and others) with the ``k`` highest
    scores, ties to smaller ids, without sorting the others. Rows that tie with the
    last one in score and id come too."""
    n = scored.count()
    if k >= n or k <= 0:
        return scored.limit(0) if k <= 0 else scored
    while True:
        shares = [max(0.0, 1 - k / n - error), min(1.0, 1 - k / n + error)]
        low, high = scored.agg(F.percentile_approx("score", shares, 10_000)).first()[0]
        above, reached = scored.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") >= low)).first()
        if above < k <= reached:
            break
        error *= 4
    order = [F.col("score").desc(), F.col("id").asc_nulls_last()]
    bracket = in_ranges(scored.where(F.col("score").between(low, high)).select("score", "id"), order)
    last = running_totals(bracket, order, {"place": F.lit(1)}).where(F.col("place") == k - above).first()
    smaller = F.lit(True) if last["id"] is None else F.col("id") <= F.lit(last["id"])
    return scored.where((F.col("score") > last["score"]) | ((F.col("score") == last["score"]) & smaller))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs`` its id, ``n_features`` (runs of words), ``weight``,
    ``score`` (weight plus noise) and ``rank`` in the draw, null if not drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn.
    Words are runs of letters, digits and non-ASCII characters, compared with A-Z
    lower-cased. Null and empty texts have no words and weight 0; a null id gets
    the noise of an empty one and loses ties. Rows that repeat an id draw the same
    noise. Other columns of both tables are not looked at.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.encode(F.col(text_col), "UTF-8").alias("text"))
    gains = bucket_gains(bucket_counts(rows.select("text")),
                         bucket_counts(target.select(F.encode(F.col(text_col), "UTF-8").alias("text"))))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((len(batch), 3), "i8")
            for i, text in enumerate(batch["text"]):
                for words, buckets in word_runs(text.as_py()):
                    sums[i] += words, len(buckets), gains[buckets].sum()
            yield pa.RecordBatch.from_arrays([batch["id"], *map(pa.array, sums.T)],
                                             ["id", "n_words", "n_features", "weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    noise = gumbel_noise(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))))
    scored = stage_table(
        rows.mapInArrow(weigh, f"id {kind}, n_words long, n_features long, weight long")
        .withColumn("score", F.col("weight") + noise).withColumn("row", F.monotonically_increasing_id()), "weights")
    fit = scored.where(F.col("n_words") >= least_words)
    k = fit.count() * percent // 100
    order = [F.col("score").desc(), F.col("id").asc_nulls_last(), F.col("row")]
    drawn = running_totals(in_ranges(highest(fit, k), order), order, {"rank": F.lit(1)}).where(F.col("rank") <= k)
    return (scored.join(drawn.select("row", "rank"), "row", "left")
            .select(F.col("id").alias(id_col), "n_features", "weight", "score", F.col("rank").cast("long")))
