"""Exact duplicates, found by sorting a corpus by content.

Sampled splitters cut the corpus into ranges of texts, every range is sorted, and
each text is compared in full with the one before it. Splitters go down to single
rows, so that the copies of one text can fill many ranges. Such a group comes out
in pieces, which are put together by their text's digest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.session import stage_table

SPACES = r"[\x20\x09-\x0D]+"
#: Leading characters of a text that go into splitters, which the driver holds.
HEAD = 24
#: Copies of one text that a task holds before it writes them out as a piece.
PIECE = 50_000


def runs_of_copies(rows: Iterable[tuple]) -> Iterator[tuple[list[tuple], bool]]:
    """Runs of consecutive rows (text, digest, id) with the same text.

    With each comes whether there may be more copies: in the range before or
    after, for the first and last run, or in this one, for runs over ``PIECE`` rows."""
    held: list[tuple] = []
    more = True
    for _, copies in groupby(rows, key=itemgetter(0)):
        if held:
            yield held, more
            more = False
        held = list(islice(copies, PIECE))
        while len(held) == PIECE:
            yield held, True
            held, more = list(islice(copies, PIECE)), True
    if held:
        yield held, True


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per sorted row its id, the first id of its run, the run's length, whether it
    is the run's first row, the digest, and the run's number if it is a piece."""
    kind = []

    def rows() -> Iterator[tuple]:
        for batch in batches:
            kind[:] = [batch.schema.field("id").type]
            yield from zip(*(batch[name].to_pylist() for name in ("text", "digest", "id")))

    def found() -> Iterator[tuple]:
        number = TaskContext.get().partitionId() << 32
        for run, more in runs_of_copies(rows()):
            number += 1
            for i, (_, digest, id) in enumerate(run):
                yield id, run[0][2], len(run), i == 0, digest, number if more else None

    out = found()
    while part := list(islice(out, 10_000)):
        types = [*kind, *kind, pa.int64(), pa.bool_(), pa.binary(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)],
                                         ["id", "keep_id", "n", "first", "digest", "piece"])


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs`` its id, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``, the digest of the normalised text.

    Texts are equal when they are identical after every run of ASCII white space
    became one space; null is an empty text. Of equal texts the row with the
    smallest id is kept, a null id only if there is no other, and of rows that
    repeat an id exactly one. Other columns of ``docs`` are not looked at.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), SPACES, " ")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.monotonically_increasing_id().alias("row"))
    order = [F.col("head"), F.col("digest"), F.col("id").asc_nulls_last(), F.col("row")]
    ranges = (rows.select("*", F.substring("text", 1, HEAD).alias("head"), F.unhex(F.sha2("text", 256)).alias("digest"))
              .repartitionByRange(*order).sortWithinPartitions(*order).select("id", "text", "digest"))
    kind = docs.schema[id_col].dataType.simpleString()
    found = stage_table(ranges.mapInArrow(
        compare_neighbours, f"id {kind}, keep_id {kind}, n long, first boolean, digest binary, piece long"), "copies")

    same_text = Window.partitionBy("digest")
    groups = found.where("first and piece is not null").select(
        "piece", F.sum("n").over(same_text).alias("n"), F.min("piece").over(same_text).alias("first_piece"),
        F.min_by("keep_id", "piece").over(same_text).alias("keep_id"))
    pieces = (found.select("id", "first", "digest", "piece").join(groups, "piece")
              .withColumn("first", F.col("first") & (F.col("piece") == F.col("first_piece"))))
    return found.where("piece is null").unionByName(pieces, allowMissingColumns=True).select(
        F.col("id").alias(id_col), "keep_id", F.col("n").alias("group_size"), F.col("first").alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
