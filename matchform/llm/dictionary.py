"""Join every word of a corpus with a table of words, at the cost of a block's
distinct words instead of all its words.

Documents are dealt into blocks of a few megabytes. Each block sends its
distinct words, numbered, to the join and gets a dictionary back, so common
words do not pile up in one task, and a document's words are put back in order
where the document is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 12_000_000


def in_blocks(docs: DataFrame, text_col: str) -> DataFrame:
    """Add ``block``, dealing rows out evenly by the hash of their text and id."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return docs.withColumn("block", F.pmod(F.xxhash64(*docs.columns), F.lit(size // BLOCK_BYTES + 1)).cast("int"))


def block_words(blocks: DataFrame, words: Callable[[str | None], Iterable], kind: str = "string") -> DataFrame:
    """``block`` and ``word``: the distinct words of every block's ``text``."""
    def distinct(rows: pd.DataFrame) -> pd.DataFrame:
        seen: set = set()
        for text in rows["text"]:
            seen.update(words(text))
        return pd.DataFrame({"block": rows["block"].iloc[0], "word": sorted(seen)})
    return blocks.groupBy("block").applyInPandas(distinct, f"block int, word {kind}")


def with_dictionary(blocks: DataFrame, entries: DataFrame,
                    rows: Callable[[pd.DataFrame, pd.DataFrame], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """Bring every block together with its dictionary, the rows of ``entries``
    (with ``block`` and ``word``), and apply ``rows`` to both."""
    def run(own: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        return rows(own, words)
    return blocks.groupBy("block").cogroup(entries.groupBy("block")).applyInPandas(run, schema)
