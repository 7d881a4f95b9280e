"""URL rules applied through a cascade of Bloom filters.

A single Bloom filter of the listed keys also admits some keys that are not
listed. Because every key that the corpus can ask about is known, those false
positives can be found once and put in a second filter, the listed keys that
the second filter wrongly admits in a third, and so on until a level admits
nothing wrong. Walking the levels then answers exactly, and judging a page
needs no join: the levels are a few arrays of bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.texts import let, lower_ascii
from matchform.session import stage_table

BITS_PER_KEY = 12
HASHES = 6


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL. The host runs from the first ``://`` to the next
    ``/``, ``?``, ``#`` or the end and is lower-cased (A-Z); the path runs from
    there to ``?``, ``#`` or the end. Both are empty without ``://`` or URL."""
    url = F.coalesce(url, F.lit(""))
    part = lambda group: F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group)
    return lower_ascii(part(1)), part(2)


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url",
               default: str = "allow", max_rules: int = 1_000_000) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``rules`` has ``host``, ``path`` and ``action`` (allow or block). A rule
    fits its host and all subdomains when the page's path starts with the
    rule's path; the longest fitting rule decides (of equally long ones, the
    one with the longer host), and of two rules with one key, block. Pages no
    rule fits get a null ``rule`` and the default verdict. Rules with a null
    part or an empty host are ignored. Columns of ``pages`` with the added
    names are replaced.

    The filters travel with the plan, so the rule list is bounded by
    ``max_rules``; a longer list raises ``ValueError``.
    """
    keys = (rules.where("host != '' and path is not null and action in ('allow', 'block')")
            .groupBy(F.concat(lower_ascii(F.col("host")), F.lit("\n"), "path").alias("key"),
                     F.length("path").alias("depth"))
            .agg(F.max(F.col("action") == "block").alias("block")))
    keys = stage_table(keys, "url-rules")
    count, depths = keys.agg(F.count("*"), F.collect_set("depth")).first()
    if count > max_rules:
        raise ValueError(f"{count} URL rules exceed the bound of {max_rules}")
    host, path = split_url(F.col(url_col))
    pages = pages.withColumns({"host": host, "path": path})
    if not count:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    fits = let(F.struct("host", "path"), lambda u: _candidates(
        u["host"], u["path"], sorted(depths, reverse=True)))
    universe = pages.select(F.explode(fits).alias("key"))
    listed = Cascade.build(keys.select("key"), universe)
    blocked = Cascade.build(keys.where("block").select("key"), keys.select("key"))
    hit = F.filter(fits, listed.contains)
    order = lambda x, y: (F.length(y) - F.length(x)) * 2 + F.signum(F.instr(y, "\n") - F.instr(x, "\n"))
    best = F.get(F.array_sort(hit, lambda x, y: order(x, y).cast("int")), F.lit(0))
    pages = pages.withColumn("rule", best)
    action = F.when(blocked.contains(F.col("rule")), "block").otherwise("allow")
    return pages.withColumns({
        "verdict": F.when(F.col("rule").isNull(), default).otherwise(action),
        "rule": F.replace(F.col("rule"), F.lit("\n"), F.lit(""))})


def _candidates(host: Column, path: Column, depths: list[int]) -> Column:
    """Every key a rule fitting this page could have: the host and its parent
    domains, each with the path's prefixes of the lengths that rules use."""
    labels = F.split(host, r"\.", -1)
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.filter(F.transform(F.array(*map(F.lit, depths)), lambda n: F.when(
        F.length(path) >= n, F.substring(path, F.lit(1), n))), lambda p: p.isNotNull())
    keys = F.flatten(F.transform(F.filter(hosts, lambda h: h != ""), lambda h: F.transform(
        prefixes, lambda p: F.concat(h, F.lit("\n"), p))))
    return F.when(host != "", keys).otherwise(F.array().cast("array<string>"))


class Cascade:
    """Exact membership of the keys of one universe in a listed set."""

    def __init__(self, levels: list[bytes]):
        self.levels = levels

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame) -> Cascade:
        """``listed`` and ``universe`` have one column, ``key``. The universe
        is scanned once, for the keys that the first level wrongly admits."""
        levels = [_bloom(listed, 0)]
        inside = listed
        outside = stage_table(universe.where(_admits(levels[0], 0, F.col("key"))).distinct()
                              .join(listed, "key", "left_anti"), "url-admitted")
        while not outside.isEmpty():
            k = len(levels)
            levels.append(_bloom(outside, k))
            wrong = inside.where(_admits(levels[k], k, F.col("key")))
            inside, outside = outside, stage_table(wrong, "url-admitted")
        return cls(levels)

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed. Levels encode listed and
        unlisted keys in turn, so the first that does not admit the key tells."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for k in reversed(range(len(self.levels))):
            answer = F.when(_admits(self.levels[k], k, key), answer).otherwise(F.lit(k % 2 == 1))
        return answer


def _spots(key: Column, level: int, bits: int) -> list[Column]:
    """The key's bit numbers in a filter of so many bits."""
    h, step = (F.pmod(x, F.lit(bits)) for x in (F.xxhash64(F.lit(level), key), F.xxhash64(key, F.lit(level))))
    return [F.pmod(h + step * i, F.lit(bits)) for i in range(HASHES)]


def _bloom(keys: DataFrame, level: int) -> bytes:
    """The filter, seven bits a byte so that each byte reads as an ASCII
    character. Its length is bounded by the number of keys."""
    size = keys.count() * BITS_PER_KEY // 7 + 1
    rows = (keys.select(F.explode(F.array(*_spots(F.col("key"), level, size * 7))).alias("bit"))
            .groupBy(F.expr("bit div 7").alias("at"))
            .agg(F.bit_or(F.expr("shiftleft(1, cast(bit % 7 as int))")).alias("bits")).collect())
    out = bytearray(size)
    for r in rows:
        out[r["at"]] = r["bits"]
    return bytes(out)


def _admits(bloom: bytes, level: int, key: Column) -> Column:
    bits = F.lit(bytearray(bloom))
    out = F.lit(True)
    for spot in _spots(key, level, len(bloom) * 7):
        byte = F.ascii(F.substring(bits, F.floor(spot / 7).cast("int") + 1, F.lit(1)).cast("string"))
        out = out & (F.getbit(byte, (spot % 7).cast("int")) == 1)
    return out
