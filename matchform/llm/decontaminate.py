"""Benchmark passages in training documents: find them, cut them out.

Benchmark items become windows of consecutive words. A document is probed at
every few words only: whichever window occurs in it, one of the probed
stretches lies inside that window, so nothing is missed. Around each probe that
hits, the full windows are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.texts import let, lower_ascii, row_key
from matchform.session import stage_table

#: Characters between words, and those of words: ASCII letters and digits, and
#: all characters beyond ASCII.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
SIDE_ROWS = 2_000_000


def words_of(text: Column) -> Column:
    """Lower-cased (A-Z) runs of ASCII letters, digits and non-ASCII characters."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), GAP + "+"), "")


def _windows(benchmark: DataFrame, item_col: str, text_col: str, window: int) -> DataFrame:
    """Distinct windows as ``size``, ``words`` and the ``items`` they occur in."""
    w = F.col("w")
    size = F.least(F.size(w), F.lit(window))
    starts = F.sequence(F.lit(1), F.size(w) - size + 1)
    return (benchmark.select(F.col(item_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("w"))
            .where(F.size("w") > 0)
            .select("item", size.alias("size"),
                    F.explode(F.transform(starts, lambda i: F.slice(w, i, size))).alias("words"))
            .groupBy("size", "words").agg(F.collect_set("item").alias("items")))


def _side(df: DataFrame, rows: int) -> DataFrame:
    """Broadcast a table whose row count was checked; a larger one is joined as
    the optimiser sees fit, with the same result."""
    return F.broadcast(df) if rows <= SIDE_ROWS else df


def _hash_at(words: Column, size: int, length: int):
    """Position to the hash of so many words there, for windows of ``size``."""
    return lambda i: F.xxhash64(F.lit(size), F.slice(words, i, length))


def _probe_at(words: Column, size: int, length: int):
    gram = _hash_at(words, size, length)
    return lambda i: F.struct(i.alias("at"), F.lit(size).alias("size"), gram(i).alias("gram"))


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document in which a benchmark window occurs: ``id``, ``key``
    (see ``row_key``), ``hit`` (sorted positions, from 1, of the words inside
    any occurrence) and ``items`` (ids as strings, sorted).

    An item shorter than the window, but not empty, is one window. Repeated
    rows give one result; a null id counts as a value.
    """
    windows = stage_table(_windows(benchmark, item_col, item_text, window), "benchmark-windows")
    sizes = {r["size"]: r["count"] for r in windows.groupBy("size").count().collect()} or {window: 0}
    step = {n: (n + 1) // 2 for n in sizes}
    stretch = {n: n - step[n] + 1 for n in sizes}
    total = sum(sizes.values())

    grams = [windows.where(F.col("size") == n).select(F.explode(F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.lit(step[n])),
        _hash_at(F.col("words"), n, stretch[n])))).alias("gram")) for n in sizes]
    probes = grams[0]
    for g in grams[1:]:
        probes = probes.union(g)
    w = F.col("w")
    looked = [F.when(F.size(w) >= n, F.transform(
        F.sequence(F.lit(1), F.size(w) - stretch[n] + 1, F.lit(step[n])),
        _probe_at(w, n, stretch[n])))
              .otherwise(F.array().cast("array<struct<at:int,size:int,gram:bigint>>")) for n in sizes]
    near = (docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("key"),
                        F.explode(F.array(words_of(F.col(text_col)))).alias("w"))
            .withColumn("looked", F.concat(*looked))
            .select("id", "key", "w", F.explode("looked").alias("p"))
            .select("id", "key", "w", "p.at", "p.size", "p.gram")
            .join(_side(probes.distinct(), total * window), "gram"))
    back = F.expr("size - (size + 1) div 2 + 1")  # length of a probed stretch
    first = F.greatest(F.lit(1), F.col("at") - (F.col("size") - back))
    last = F.least(F.col("at"), F.size("w") - F.col("size") + 1)
    found = (near.select("id", "key", "size", F.explode(F.when(first <= last, F.transform(
        F.sequence(first, last), lambda i: F.struct(
            i.alias("start"), F.slice(F.col("w"), i, F.col("size")).alias("words"))))).alias("x"))
        .select("id", "key", "size", "x.start", "x.words")
        .join(_side(windows, total), ["size", "words"]))
    inside = F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["size"] - 1))
    return (found.groupBy("id", "key")
            .agg(F.collect_set(F.struct("start", "size")).alias("spans"), F.collect_set("items").alias("items"))
            .select("id", "key", F.array_sort(F.array_distinct(F.flatten(inside))).alias("hit"),
                    F.array_sort(F.array_distinct(F.flatten("items"))).alias("items")))


def _with_passages(docs: DataFrame, found: DataFrame, id_col: str, text_col: str) -> DataFrame:
    found = found.select(F.col("id").alias("_id"), F.col("key").alias("_key"),
                         F.col("hit").alias("_hit"), F.col("items").alias("_items"))
    return (docs.withColumn("_row", row_key(id_col, text_col))
            .join(found, (F.col("_row") == F.col("_key")) & F.col(id_col).eqNullSafe(F.col("_id")), "left"))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Per document its words, the words inside benchmark passages (``n_hit``)
    and the sorted ``items`` they come from; null and wordless texts have none."""
    found = find_passages(docs, benchmark, window, id_col, text_col)
    counts = docs.select(id_col, text_col, F.size(words_of(F.col(text_col))).cast("long").alias("n_words"))
    counts = counts.select(id_col, "n_words", row_key(id_col, text_col).alias("_row"))
    found = found.select(F.col("id").alias("_id"), F.col("key").alias("_key"),
                         F.size("hit").alias("_hits"), F.col("items").alias("_items"))
    return (counts.join(found, (F.col("_row") == F.col("_key")) & F.col(id_col).eqNullSafe(F.col("_id")), "left")
            .select(id_col, "n_words", F.coalesce("_hits", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("_items", F.array().cast("array<string>")).alias("items")))


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_share: float = 1.0,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut the words of benchmark passages out of the texts.

    Documents whose share of such words exceeds ``max_share`` go as a whole
    (never, by default). Everything between words stays, clean documents are
    unchanged, and the columns are those of ``docs``.
    """
    text, hit = F.col(text_col), F.col("_hit")
    pieces = F.regexp_extract_all(text, F.lit(f"{WORD}+|{GAP}+"), F.lit(0))
    lead = F.when(text.rlike(f"^{GAP}"), 1).otherwise(0)

    def stays(lead: Column):
        def test(piece: Column, i: Column) -> Column:
            word = F.floor((i - lead) / 2).cast("int") + 1
            both = F.array_contains(hit, word) & F.array_contains(hit, word + 1)
            return F.when((i - lead) % 2 == 0, ~F.array_contains(hit, word)).otherwise(~both)
        return test

    joined = _with_passages(docs, find_passages(docs, benchmark, window, id_col, text_col), id_col, text_col)
    share = F.coalesce(F.size("_hit") / F.size(words_of(text)), F.lit(0.0))
    cut = F.when(hit.isNull(), text).otherwise(F.array_join(let(lead, lambda x: F.filter(pieces, stays(x))), ""))
    return joined.where(share <= max_share).withColumn(text_col, cut).select(docs.columns)
