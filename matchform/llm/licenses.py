"""Licenses in texts, by patience alignment with license texts and notices.

Words that occur once in the text and once in the template anchor the
alignment; the longest run of anchors in the same order is kept, and the gaps
between them are aligned the same way. A gap without such words is aligned by
its longest common subsequence. The share of the template's words that are
matched is its coverage.

In a template, braces mark the words that tell a license from its siblings.
They have to be matched, whatever the coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

#: Notices by which works name their license.
NOTICES = {
    "Apache-2.0": ["Licensed under the {Apache} License, {Version 2.0}.", "Licensed under the {Apache} License {2.0}."],
    "MIT": ["Released under the {MIT} License."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the {Mozilla} Public License, {v. 2.0}.",
                "Licensed under the {Mozilla} Public License, {version 2.0}.",
                "Licensed under the {Mozilla} Public License {2.0}."],
    "BSD": ["Use of this source code is governed by a {BSD}-style license.", "Released under the {BSD} License."],
    "BSD-2-Clause": ["Released under the {BSD 2-Clause} License.", "Released under the {2-Clause BSD} License."],
    "BSD-3-Clause": ["Released under the {BSD 3-Clause} License.", "Released under the {3-Clause BSD} License."],
    "ISC": ["Released under the {ISC} License."],
    "Zlib": ["Released under the {zlib} License."],
    "all-rights-reserved": ["{All rights reserved}."],
}
for _short, _long, _versions in (("GPL", "General", ("1.0", "2.0", "3.0")), ("LGPL", "Lesser General", ("2.1", "3.0")),
                                 ("LGPL", "Library General", ("2.0",)), ("AGPL", "Affero General", ("3.0",))):
    for _v in _versions:
        NOTICES[f"{_short}-{_v}"] = [
            f"Licensed under the GNU {{{_long}}} Public License, {{version {_v}}}.",
            f"Licensed under the GNU {{{_long}}} Public License {{{_v}}}.",
            f"redistribute it and/or modify it under the terms of the GNU {{{_long}}} Public License as published by "
            f"the Free Software Foundation; either {{version {_v}}} of the License, or (at your option) any later version.",
            f"under the {{{_short} version {_v}}}", f"under the {{{_short} {_v}}}", f"under the {{{_short}v{_v.removesuffix('.0')}}}"]
for _short, _long in (("BY", ""), ("BY-SA", "ShareAlike"), ("BY-ND", "NoDerivatives"), ("BY-NC", "NonCommercial"),
                      ("BY-NC-SA", "NonCommercial-ShareAlike"), ("BY-NC-ND", "NonCommercial-NoDerivatives")):
    for _v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        NOTICES[f"CC-{_short}-{_v}"] = [
            f"Licensed under {{CC {_short} {_v}}}.",
            f"This work is licensed under a Creative Commons {{Attribution {_long} {_v}}} International License."]

WORD = re.compile(r"(?:version|v\.?)\s*\d+(?:\.\d+)*|\w+(?:\.\w+)*")
VERSION = re.compile(r"(?:version|v\.?)\s*(\d+(?:\.\d+)*?)(?:\.0)*")
#: Words by which a match may be longer than twice its template.
ROOM = 4


def words_of(text: str | None) -> list[str]:
    """Words without case. A version with its number is one word, however it is
    written: "Version 2.0", "v. 2" and "v2" are equal."""
    words = WORD.findall((text or "").lower())
    return ["v" + m[1] if w[0] == "v" and w[-1].isdigit() and (m := VERSION.fullmatch(w)) else w for w in words]


class Template(NamedTuple):
    name: str
    words: list[str]
    count: Counter
    marked: set[str]


def template(name: str, text: str) -> Template:
    words = words_of(re.sub("[{}]", "", text))
    return Template(name, words, Counter(words), {w for part in re.findall(r"\{(.*?)\}", text) for w in words_of(part)})


def license_templates() -> list[Template]:
    """The texts of common licenses, the notices above, and SPDX identifiers."""
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8")
             for f in files("matchform.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")}
    out = [template(name, text) for name, text in sorted(texts.items())]
    out += [template(name, text) for name, notices in NOTICES.items() for text in notices]
    return out + [template(name, f"SPDX-License-Identifier: {{{name}}}")
                  for name in sorted({*texts, *NOTICES} - {"BSD", "all-rights-reserved"})]


def _rows(text: list[str], template: list[str]) -> Iterator[int]:
    """The table of longest common subsequences, a number for each word of the
    text: a bit is 0 where the length grows with the template's word."""
    where: dict[str, int] = {}
    for j, w in enumerate(template):
        where[w] = where.get(w, 0) | 1 << j
    full = row = (1 << len(template)) - 1
    for w in text:
        hit = row & where.get(w, 0)
        row = (row + hit | row - hit) & full
        yield row


def _common(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """A longest common subsequence, as late in the text as it can be."""
    if set(template).isdisjoint(text):
        return []
    rows, out = list(_rows(text, template)), []
    i, j = len(text) - 1, len(template) - 1
    while i >= 0 and j >= 0:
        if text[i] == template[j]:
            out.append((i, j))
            i, j = i - 1, j - 1
        elif rows[i] >> j & 1:
            j -= 1
        else:
            i -= 1
    return out[::-1]


def align(text: list[str], template: list[str], start: int = 0, origin: int = 0,
          early: bool = False) -> list[tuple[int, int]]:
    """Positions (in text, in template) of the matched words, in order.

    Before the first and after the last anchor the text is searched only as far
    as the template's own gap is long, twice over, so that stray words far from
    the notice do not count. Where words can be matched at several places, the
    last ones count, or the first ones if ``early``."""
    if not text or not template:
        return []
    once = lambda words: {w: i for i, w in enumerate(words) if count[w] == 1} if (count := Counter(words)) else {}
    there = once(text)
    anchors = [(there[w], i) for w, i in once(template).items() if w in there]
    anchors.sort(key=lambda a: a[1])
    ends, chain, before = [], [], {}
    for n, (at, _) in enumerate(anchors):  # patience sorting: the smallest end of each length
        k = bisect_left(ends, at)
        before[n] = chain[k - 1] if k else None
        ends[k:k + 1], chain[k:k + 1] = [at], [n]
    run, n = [], chain[-1] if chain else None
    while n is not None:
        run.append(anchors[n])
        n = before[n]
    if not run:
        if early:
            a, b = start + len(text) - 1, origin + len(template) - 1
            return [(a - i, b - j) for i, j in reversed(_common(text[::-1], template[::-1]))]
        return [(start + i, origin + j) for i, j in _common(text, template)]
    run.reverse()
    out, (a, b) = [], run[0]
    low = max(0, a - 2 * b)
    out += align(text[low:a], template[:b], start + low, origin)
    for (a, b), (c, d) in zip(run, run[1:] + [(None, None)]):
        out.append((start + a, origin + b))
        high, rest = (c, template[b + 1:d]) if c is not None else (a + 1 + 2 * (len(template) - b - 1), template[b + 1:])
        out += align(text[a + 1:high], rest, start + a + 1, origin + b + 1, early=True)
    return out


def _copies(words: list[str], count: Counter, t: Template, coverage: float) -> Iterator[list[tuple[int, int]]]:
    """The alignment of every place where the text holds enough of a template.

    A copy misses so few words that it holds one of the words chosen here, the
    rarest in the text that make up more than can be missed. Around each
    occurrence of these, the text is cut where the next copy's begins."""
    least = coverage * len(t.words)
    if len(words) < least or not all(w in count for w in t.marked):
        return
    if sum(min(n, count[w]) for w, n in t.count.items() if w in count) < least:
        return
    if not t.marked:  # no place can match more than the whole text does
        for row in _rows(words, t.words):
            pass
        if len(t.words) - row.bit_count() < least:
            return
    spare, chosen = 0 if t.marked else len(t.words) - least, []
    for w in sorted(t.marked or t.count, key=lambda w: (count[w] * t.count[w], w)):
        chosen.append(w)
        spare -= t.count[w]
        if spare < 0:
            break
    places: dict[str, list[int]] = {w: [] for w in chosen}
    for i, w in enumerate(words):
        if w in places:
            places[w].append(i)
    used: set[int] = set()
    for w in chosen:
        spots = [p for p, x in enumerate(t.words) if x == w]
        bounds = [-1, *places[w], len(words)]
        for before, i, after in zip(bounds, bounds[1:], bounds[2:]):
            for p in spots:
                if i in used:
                    break
                rest = len(t.words) - p - 1
                low, high = max(0, i - 2 * p - ROOM), i + 1 + 2 * rest + ROOM
                if len(spots) == 1:
                    low, high = max(low, before + 1), min(high, after)
                pairs = (align(words[low:i], t.words[:p], low) + [(i, p)]
                         + align(words[i + 1:high], t.words[p + 1:], i + 1, p + 1, early=True))
                if (len(pairs) >= least and pairs[-1][0] - pairs[0][0] < 2 * len(t.words) + ROOM
                        and t.marked <= {words[a] for a, _ in pairs}):
                    used.update(range(pairs[0][0], pairs[-1][0] + 1))
                    yield pairs


def find_licenses(text: str | None, templates: list[Template], coverage: float = 0.8) -> list[tuple]:
    """Name, coverage, first and last word of every license in a text, by name.

    A match whose telling words all belong to a longer match is a part of that
    one: the notice of a license with more terms, or a license's text that names
    another. Without marked words, most of its words decide."""
    words = words_of(text)
    count = Counter(words)
    found = [(len(pairs) ** 2 / len(t.words), t, pairs) for t in templates for pairs in _copies(words, count, t, coverage)]
    found.sort(key=lambda f: (-f[0], f[2][-1][0] - f[2][0][0], f[1].name))
    taken: set[int] = set()
    best: dict[str, tuple] = {}
    for _, t, pairs in found:
        telling = [a for a, _ in pairs if not t.marked or words[a] in t.marked]
        if sum(a not in taken for a in telling) > (0 if t.marked else len(telling) / 2):
            taken.update(a for a, _ in pairs)
            best.setdefault(t.name, (t.name, len(pairs) / len(t.words), pairs[0][0], pairs[-1][0]))
    return sorted(best.values())


def scan_licenses(docs: DataFrame, notices: dict[str, str] | None = None, coverage: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every license that a text holds or names: its id, ``license``,
    ``coverage``, and the first and last matched word's number (see
    ``words_of``), one row for each license.

    A license counts when at least ``coverage`` of a template's words, all
    marked ones among them, are matched within about twice its length; the
    longest match is given. Other texts, null and empty ones included, have one
    row with a null license and coverage 0. ``notices`` replaces the templates;
    it is a list kept by hand, small enough to go to every task.
    """
    templates = [template(*n) for n in notices.items()] if notices else license_templates()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, *found) for i, text in zip(batch["id"], batch["text"])
                    for found in find_licenses(text, templates, coverage) or [(None, 0.0, None, None)]]
            yield pd.DataFrame(rows, columns=["id", "license", "coverage", "first_word", "last_word"])

    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.selectExpr(f"`{id_col}` id", f"`{text_col}` text").mapInPandas(
        scan, f"id {kind}, license string, coverage double, first_word int, last_word int")
    return found.withColumnRenamed("id", id_col)
