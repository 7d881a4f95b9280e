"""Byte-level BPE over a corpus: every distinct word is encoded once.

Each text is split into pre-tokens once, by the tokenizer's pattern. A block of
documents numbers its distinct pre-tokens and keeps the numbers in text order. The
pre-tokens of all blocks meet by their hash and are encoded there, each one once
per task. Their ids return to the blocks, where the numbers put them in order.
Decoding looks ids up in the table of token bytes, whose size is that of the
vocabulary.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the tokenizer parts a text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Text that one block of documents holds, unless a single text is longer.
BLOCK_CHARACTERS = 12_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: on each line a token in base64 and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _Numbers(dict):
    """Numbers words from 0 in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


def _pack(numbers: np.ndarray) -> bytes:
    """32-bit numbers, compressed: first all their lowest bytes, then the next ones."""
    return zstandard.compress(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<i4").ravel()


def _pack_words(words: list[str]) -> bytes:
    return zstandard.compress(json.dumps(words, ensure_ascii=False).encode())


def _unpack_words(packed: bytes) -> list[str]:
    return json.loads(zstandard.decompress(packed))


def _ends(sizes: np.ndarray) -> np.ndarray:
    """Where runs of these sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` with these starts and sizes, one after another."""
    ends = _ends(sizes)
    return values[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every whole text: the id column and ``tokens``.

    No special tokens are recognised or added. Null and empty texts have no
    tokens. Every row of ``docs`` gives one row, repeated ones too.

    A block is named by its place in ``docs`` and a checksum of its words. Should a
    lost task be repeated on rows in another order, which tables never cause, its
    words are missed and the job fails instead of mixing up tokens.
    """
    spark, kind = docs.sparkSession, docs.schema[id_col].dataType.simpleString()
    shared = spark.sparkContext.broadcast(ranks)
    split = regex.compile(pattern)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, serial = TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch.column("text").to_pylist()
            block_of = _ends(np.array([len(t or "") for t in texts]))[:-1] // BLOCK_CHARACTERS
            cuts = [0, *(np.flatnonzero(np.diff(block_of)) + 1), len(texts)]
            for start, stop in zip(cuts, cuts[1:]):
                if start == stop:
                    continue
                numbers, places = _Numbers(), []
                for text in texts[start:stop]:
                    words = split.findall(text or "")
                    places.append(np.fromiter(map(numbers.__getitem__, words), "<i4", len(words)))
                checksum = zlib.crc32("\n".join(numbers).encode())
                serial += 1
                yield pa.RecordBatch.from_pydict({
                    "block": [f"{task}-{serial}-{checksum}"],
                    "ids": pa.ListArray.from_arrays([0, stop - start], batch.column("id")[start:stop]),
                    "sizes": [_pack(np.array([len(p) for p in places]))],
                    "places": [_pack(np.concatenate(places))],
                    "words": [_pack_words(list(numbers))]})

    def deal(block: pa.Table) -> pa.Table:
        words = _unpack_words(block["words"][0].as_py())
        part = np.array([zlib.crc32(w.encode()) % parts for w in words], np.int64)
        order = np.argsort(part, kind="stable")
        found, starts = np.unique(part[order], return_index=True)
        ends = [*starts, len(order)]
        return pa.table({
            "part": pa.array(found, pa.int32()), "block": pa.array([block["block"][0].as_py()] * len(found), pa.string()),
            "places": pa.array([_pack(order[a:b]) for a, b in zip(ends, ends[1:])], pa.binary()),
            "words": pa.array([_pack_words([words[i] for i in order[a:b]]) for a, b in zip(ends, ends[1:])], pa.binary())})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=shared.value, special_tokens={})
        known: dict[str, list[int]] = {}
        for batch in batches:
            sizes, tokens = [], []
            for words in map(_unpack_words, batch.column("words").to_pylist()):
                known.update((w, whole.encode_ordinary(w)) for w in words if w not in known)
                sizes.append(_pack(np.array([len(known[w]) for w in words])))
                tokens.append(_pack(np.array([token for w in words for token in known[w]])))
            yield pa.RecordBatch.from_pydict({
                "block": batch.column("block"), "places": batch.column("places"),
                "sizes": pa.array(sizes, pa.binary()), "tokens": pa.array(tokens, pa.binary())})

    def assemble(block: pa.Table, encoded: pa.Table) -> pa.Table:
        columns = [[_unpack(x) for x in encoded[c].to_pylist()] for c in ("places", "sizes", "tokens")]
        places, sizes, tokens = (np.concatenate([np.empty(0, "<i4"), *c]) for c in columns)
        order = np.argsort(places)  # every place from 0 occurs once
        in_text = order[_unpack(block["places"][0].as_py())]
        ends = _ends(sizes[in_text])[_ends(_unpack(block["sizes"][0].as_py()))]
        ids = _runs(tokens, _ends(sizes)[in_text], sizes[in_text])
        return pa.table({"id": block["ids"].combine_chunks().flatten(),
                         "tokens": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))})

    blocks = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        number, f"block string, ids array<{kind}>, sizes binary, places binary, words binary").groupBy("block")
    # Whole blocks go to both steps, so that one shuffle and one splitting serve them.
    dealt = blocks.applyInArrow(deal, "part int, block string, places binary, words binary")
    encoded = dealt.repartition("part").mapInArrow(encode, "block string, places binary, sizes binary, tokens binary")
    return blocks.cogroup(encoded.groupBy("block")).applyInArrow(
        assemble, f"id {kind}, tokens array<int>").withColumnRenamed("id", id_col)


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int], tokens_col: str = "tokens") -> DataFrame:
    """Add ``decoded``, the bytes that a row's token ids stand for. Null tokens
    give null; an id outside the vocabulary is an error."""
    spark = encoded.sparkSession
    table = spark.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def decode(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = table.value.__getitem__
        for ids in columns:
            yield pd.Series([None if x is None else b"".join(map(token, x.tolist())) for x in ids], dtype=object)

    return encoded.withColumn("decoded", F.pandas_udf(decode, "binary")(tokens_col))
