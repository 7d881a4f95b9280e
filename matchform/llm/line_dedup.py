"""Lines that repeat across documents, exactly or within a few edits.

Two lines within ``k`` edits share at least one of the ``k + 1`` segments that
the shorter one is cut into, at nearly the same place. So lines meet through
hashes of segments and of the few substrings that can match them, and only
lines that meet are compared, by a bit-parallel edit distance over the diagonal
band that ``k`` edits can reach.

Sentences are compared like lines, so a passage that repeats inside a longer or
changed line is found too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.components import connected_components
from matchform.llm.texts import let, row_key
from matchform.session import stage_table


def _sentences(line: Column, min_length: int) -> Column:
    """A line cut after its sentences, white space included. Shorter sentences
    than ``min_length`` stay with the next one, or with the one before at the end."""
    more = f"(?=.{{{min_length}}})"
    ends = rf"[.!?…]+[\"'”’)\]]*\s+{more}|[。！？]+{more}|\z"
    return F.regexp_extract_all(line, F.lit(f"(?s).{{{min_length},}}?(?:{ends})"), F.lit(0))


def _lines(docs: DataFrame, id_col: str, text_col: str, min_length: int) -> DataFrame:
    """Lines and sentences with letters or digits, as ``doc``, ``key`` (see
    ``row_key``), ``line_no`` (from 0), ``part`` (the sentence's number, or -1 for
    the whole line), ``parts`` (sentences in the line), ``line`` and ``line_id``,
    a hash of it. The only sentence of a line is not listed again."""
    def units(cut: Column) -> Column:
        return F.when(F.size(cut) > 1, F.transform(cut, lambda x, i: F.struct(
            i.alias("part"), F.size(cut).alias("parts"), F.rtrim(x).alias("line"))))
    whole = F.array(F.struct(F.lit(-1).alias("part"), F.lit(0).alias("parts"), F.col("line").alias("line")))
    return (docs.select(F.col(id_col).alias("doc"), row_key(id_col, text_col).alias("key"),
                        F.posexplode(F.split(text_col, "\n")).alias("line_no", "line"))
            .select("doc", "key", "line_no", F.explode(F.concat(whole, F.coalesce(
                let(_sentences(F.col("line"), min_length), units),
                F.array().cast("array<struct<part:int,parts:int,line:string>>")))).alias("unit"))
            .select("doc", "key", "line_no", "unit.*")
            .where(F.col("line").rlike(r"[\p{L}\p{N}]"))
            .withColumn("line_id", F.xxhash64("line")))


def _segment(length: Column, i: int, k: int) -> tuple[Column, Column]:
    """Start (from 0) and length of segment ``i`` of a line cut into k + 1."""
    cut = lambda j: F.expr("0").cast("int") + F.floor(length * j / (k + 1)).cast("int")
    return cut(i), cut(i + 1) - cut(i)


def _meeting_keys(line: Column, i: int, k: int) -> list[Column]:
    """Hashes of the line's segment ``i``, then of its other substrings that can
    equal that segment of a line of the same or a smaller length within ``k`` edits."""
    n = F.length(line)
    start, size = _segment(n, i, k)
    keys = [F.xxhash64(n, F.lit(i), F.substring(line, start + 1, size))]
    for less in range(k + 1):
        start, size = _segment(n - less, i, k)
        for shift in range(max(-i, less - (k - i)), min(i, less + (k - i)) + 1):
            if less or shift:
                keys.append(F.xxhash64(n - less, F.lit(i), F.substring(line, start + shift + 1, size)))
    return keys


def _letters(line: Column) -> Column:
    """64 bits that tell which characters a line holds an odd number of times,
    characters 64 code points apart sharing a bit. An edit flips two at most."""
    one = F.lit(1).cast("long")
    return F.aggregate(F.split(line, ""), F.lit(0).cast("long"),
                       lambda bits, c: bits.bitwiseXOR(F.call_function("shiftleft", one, F.ascii(c))))


def edits_within(long: Column, short: Column, k: int) -> Column:
    """The edit distance of two lines (``long`` not the shorter) if it is at
    most ``k``, else some number above ``k``.

    One 64-bit word holds a column of the band: bit ``b`` stands for row
    ``j - k + b`` in column ``j``, and two words tell where the distance rises or
    falls by one from row to row. The distance is summed up along the diagonal
    that ends in the last cell, where each step adds nothing or one. ``k`` is at
    most 30.
    """
    width = 2 * k + 1
    mask = F.lit((1 << width) - 1)
    last = F.length(long) - F.length(short) + k

    def equal_rows(rows: Column):
        def bits(c: Column, j: Column) -> Column:
            out = F.lit(0).cast("long")
            for b in range(width):
                out = out + F.when(F.get(rows, j - k + b) == c, F.lit(1 << b).cast("long")).otherwise(
                    F.lit(0).cast("long"))
            return out
        return bits

    def step(s: Column, x: Column) -> Column:
        up, down = s["up"], s["down"]
        flat = ((x.bitwiseAND(up) + up).bitwiseXOR(up)).bitwiseOR(x).bitwiseOR(down).bitwiseAND(mask)

        def after(d: Column) -> Column:
            right_up = down.bitwiseOR(F.bitwise_not(d.bitwiseOR(up))).bitwiseAND(mask)
            right_down = d.bitwiseAND(up)
            moved = F.shiftright(d, 1)
            return F.struct(
                right_down.bitwiseOR(F.bitwise_not(moved.bitwiseOR(right_up))).bitwiseAND(mask).alias("up"),
                moved.bitwiseAND(right_up).alias("down"),
                (s["cost"] + 1 - F.getbit(d, last)).alias("cost"))
        return let(flat, after)

    start = F.struct(F.lit(((1 << width) - 1) ^ ((1 << (k + 1)) - 1) | (1 << k)).cast("long").alias("up"),
                     F.lit(0).cast("long").alias("down"),
                     (F.length(long) - F.length(short)).cast("int").alias("cost"))
    return let(F.split(long, ""), lambda rows: F.aggregate(
        F.transform(F.split(short, ""), equal_rows(rows)), start, step, lambda s: s["cost"]))


def _past_shared_start(pair: Column, steps: tuple[int, ...] = (2048, 1024, 512, 256, 128, 64, 32, 16, 8)) -> Column:
    """Both lines of a pair, reversed, without most of the start they share."""
    x, y = pair["x"], pair["y"]
    same = lambda at, n: (at + n <= F.length(y)) & (F.substring(x, at + 1, n) == F.substring(y, at + 1, n))
    shared = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, n: F.when(same(at, n), at + n).otherwise(at))
    return let(shared, lambda at: F.struct(F.reverse(F.substring(x, at + 1, F.length(x))).alias("x"),
                                           F.reverse(F.substring(y, at + 1, F.length(y))).alias("y")))


def within(long: Column, short: Column, k: int, ends: int = 16) -> Column:
    """Whether two lines (``long`` not the shorter) are within ``k`` edits.

    What they share at both ends adds nothing to the distance and is left out.
    Along a diagonal the distance never falls, so lines whose first or last few
    remaining characters differ too much are told apart by those alone."""
    def compare(pair: Column) -> Column:
        x, y = pair["x"], pair["y"]
        size = F.length(y)
        more = F.length(x) - size
        head = edits_within(F.substring(x, F.lit(1), more + ends), F.substring(y, 1, ends), k)
        tail = edits_within(F.substring(F.reverse(x), F.lit(1), more + ends), F.substring(F.reverse(y), 1, ends), k)
        whole = edits_within(x, y, k)
        return F.when(size == 0, more <= k).when(size <= 2 * ends, whole <= k).otherwise(
            F.when(head > k, False).otherwise(F.when(tail > k, False).otherwise(whole <= k)))
    pair = F.struct(long.alias("x"), short.alias("y"))
    return let(let(let(pair, _past_shared_start), _past_shared_start), compare)


def _shared_segments(lines: DataFrame, edits: int) -> DataFrame:
    """``seg``, ``line_id`` and ``indexed`` (a segment of the line, else another
    substring that may match one) of the hashes that different lines share.

    Lines meet segment by segment, so that the hashes of one are freed before the
    next one's are sent. ``lines`` are distinct."""
    met = []
    for i in range(edits + 1):
        keyed = (lines.select("line_id", F.posexplode(F.array(*_meeting_keys(F.col("line"), i, edits))).alias("at", "seg"))
                 .select("seg", "line_id", (F.col("at") == 0).alias("indexed")).repartition("seg"))
        shared = (keyed.groupBy("seg").agg(F.min("line_id").alias("low"), F.max("line_id").alias("high"),
                                           F.max("indexed").alias("indexed"))
                  .where("low < high and indexed").select("seg"))
        met.append(stage_table(keyed.join(shared.hint("shuffle_hash"), "seg", "left_semi"), "line-segments"))
    return reduce(DataFrame.union, met)


def _texts_of(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """Those of the distinct ``lines`` with these ids. A table of bits, of the same size for
    any number of ids, keeps most other lines from being shuffled."""
    bit = F.shiftright("line_id", 18).bitwiseAND(63).cast("int")
    slot = F.pmod("line_id", F.lit(1 << 18)).alias("slot")
    bits = ids.groupBy(slot).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    likely = (lines.select("line_id", "line", slot).join(F.broadcast(bits), "slot")
              .where(F.getbit("bits", bit) == 1).select("line_id", "line"))
    return likely.join(ids, "line_id", "left_semi")


def similar_lines(lines: DataFrame, edits: int = 2, min_length: int = 20) -> DataFrame:
    """Links between different lines within ``edits`` of each other, as
    ``line_id`` pairs ``a`` and ``b``. Lines under ``min_length`` characters
    match only when equal, so they link to nothing here.

    Of lines that meet, most differ by whole words; their letters tell them
    apart before they become pairs.
    """
    lines = stage_table(lines.where(F.length("line") >= min_length).select("line_id", "line")
                        .dropDuplicates(["line_id"]), "distinct-lines")
    met = _shared_segments(lines, edits)
    texts = stage_table(
        _texts_of(lines, met.select("line_id").distinct())
        .withColumn("size", F.length("line")).withColumn("letters", _letters(F.col("line"))),
        "line-texts")
    sides = met.join(texts.drop("line"), "line_id")
    short = sides.where("indexed").select("seg", *[F.col(c).alias(f"b_{c}") for c in ("line_id", "size", "letters")])
    long = sides.select("seg", *[F.col(c).alias(f"a_{c}") for c in ("line_id", "size", "letters")])
    pairs = (long.join(short, "seg")
             .where("(a_size > b_size or (a_size = b_size and a_line_id > b_line_id))")
             .where(F.bit_count(F.col("a_letters").bitwiseXOR(F.col("b_letters"))) <= 2 * edits)
             .select(F.col("a_line_id").alias("a"), F.col("b_line_id").alias("b")).distinct())
    both = (pairs.join(texts.select(F.col("line_id").alias("a"), F.col("line").alias("x")), "a")
            .join(texts.select(F.col("line_id").alias("b"), F.col("line").alias("y")), "b"))
    return both.where(within(F.col("x"), F.col("y"), edits)).select("a", "b")


def repeated_lines(docs: DataFrame, edits: int = 2, min_length: int = 20, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Every line or sentence that repeats an earlier one: ``doc``, ``key``,
    ``line_no``, ``part`` and ``parts`` (see ``_lines``), and ``class_id``, the
    hash naming its class.

    Classes join equal lines and lines linked by ``similar_lines``, also through
    others; the occurrence with the smallest document id and line number is the
    one that is not listed. Lines without letters or digits never count. Only rows
    equal in both id and text are one document; a null id comes first.
    """
    place = ["doc", "key", "line_no", "part"]
    lines = _lines(docs, id_col, text_col, min_length)
    classes = connected_components(similar_lines(lines, edits, min_length))
    placed = stage_table(
        lines.select(*place, "parts", "line_id")
        .join(classes.select(F.col("id").alias("line_id"), "component"), "line_id", "left")
        .select(*place, "parts", F.coalesce("component", "line_id").alias("class_id")), "line-places")
    first = (placed.groupBy("class_id").agg(F.count("*").alias("n"), F.min(F.struct(*place)).alias("first"))
             .where("n > 1").drop("n"))
    return (placed.join(first, "class_id")
            .where(~F.struct(*place).eqNullSafe(F.col("first"))).select(*place, "parts", "class_id"))


def _with_repeats(docs: DataFrame, repeats: DataFrame, id_col: str) -> DataFrame:
    """``docs``, whose ``_row`` is their ``row_key``, with ``_repeats``, the
    sorted numbers of a row's repeated lines, and ``_parts``, the repeated
    sentences of its other lines."""
    whole = F.array_contains("sentences", -1) | (F.size("sentences") == F.col("parts"))
    by_doc = (repeats.groupBy(F.col("doc").alias("_doc"), F.col("key").alias("_key"), "line_no")
              .agg(F.array_sort(F.collect_set("part")).alias("sentences"), F.max("parts").alias("parts"))
              .groupBy("_doc", "_key")
              .agg(F.array_sort(F.collect_list(F.when(whole, F.col("line_no")))).alias("_repeats"),
                   F.array_sort(F.collect_list(F.when(~whole, F.struct("line_no", "sentences")))).alias("_parts")))
    return docs.join(by_doc, (F.col("_row") == F.col("_key")) & F.col(id_col).eqNullSafe(F.col("_doc")), "left")


def line_report(docs: DataFrame, edits: int = 2, min_length: int = 20, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Per document its number of lines, how many repeat an earlier line, and
    their sorted numbers (from 0). ``repeated_sentences`` has the numbers of the
    sentences that repeat in its other lines. Null texts have no lines."""
    repeats = repeated_lines(docs, edits, min_length, id_col, text_col)
    n_lines = F.greatest(F.coalesce(F.size(F.split(text_col, "\n")), F.lit(0)), F.lit(0)).cast("long")
    counts = docs.select(id_col, n_lines.alias("n_lines"), row_key(id_col, text_col).alias("_row"))
    return (_with_repeats(counts, repeats, id_col)
            .select(id_col, "n_lines",
                    F.greatest(F.coalesce(F.size("_repeats"), F.lit(0)), F.lit(0)).cast("long").alias("n_repeated"),
                    F.coalesce("_repeats", F.array().cast("array<int>")).alias("repeated_lines"),
                    F.coalesce("_parts", F.array().cast("array<struct<line_no:int,sentences:array<int>>>"))
                    .alias("repeated_sentences")))


def drop_repeated_lines(docs: DataFrame, edits: int = 2, min_length: int = 20, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Cut repeated lines and sentences out of the texts, keeping each one's first occurrence.
    All documents and columns stay."""
    repeats = repeated_lines(docs, edits, min_length, id_col, text_col)

    def rest(line: Column, i: Column) -> Column:
        cut = F.flatten(F.transform(F.filter("_parts", lambda p: p["line_no"] == i), lambda p: p["sentences"]))
        return let(cut, lambda cut: F.when(F.size(cut) == 0, line).otherwise(F.rtrim(F.array_join(
            F.filter(_sentences(line, min_length), lambda x, j: ~F.array_contains(cut, j)), ""))))

    kept = F.array_join(F.transform(F.split(text_col, "\n"), lambda line, i: F.when(
        ~F.array_contains("_repeats", i), rest(line, i))), "\n")  # nulls are left out
    cut = F.when(F.col("_repeats").isNull(), F.col(text_col)).otherwise(kept)
    keyed = docs.withColumn("_row", row_key(id_col, text_col))
    return _with_repeats(keyed, repeats, id_col).withColumn(text_col, cut).select(docs.columns)
