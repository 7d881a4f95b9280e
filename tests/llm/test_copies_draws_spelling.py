import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

from matchform.llm import exact_dedup, resampling
from matchform.llm.exact_dedup import exact_duplicates
from matchform.llm.resampling import highest, resample
from matchform.llm.spelling import spelling_variants
from matchform.session import setting


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def copies_by_grouping(rows):
    """(id, keep id, group size, digest) of every row, from a plain dictionary."""
    groups = {}
    for id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(id)
    return sorted(((i, min((x for x in ids if x is not None), default=None), len(ids), sha256(t.encode()).hexdigest())
                   for t, ids in groups.items() for i in ids), key=str)


def test_long_runs_come_in_pieces(monkeypatch):
    monkeypatch.setattr(exact_dedup, "PIECE", 3)
    rows = [(text, i) for i, text in enumerate("abbccccccdddde")]
    found = [("".join(r[0] for r in run), more) for run, more in exact_dedup.runs_of_copies(rows)]
    assert found == [("a", True), ("bb", False), ("ccc", True), ("ccc", True), ("ddd", True), ("d", True), ("e", True)]
    assert list(exact_dedup.runs_of_copies([])) == []


def test_copies_equal_a_plain_grouping(spark):
    rng = random.Random(1)
    texts = [None, "", " ", "\t \n", "a b", "a  b", "a b", "A b", "same start of a text, then x", "x" * 300_000]
    rows = [(i, rng.choice(texts)) for i in range(400)] + [(1000 + i, "hot \n copy") for i in range(900)]
    rows += [(None, "a b"), (None, "only without an id"), (5000, "twice"), (5000, "twice")]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n long, piece string")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        found = exact_duplicates(docs.repartition(9)).cache()
    assert rows_of(found.select("doc_id", "keep_id", "group_size", "text_sha256")) == copies_by_grouping(rows)
    kept = found.where("kept").collect()
    assert len(kept) == len({r.text_sha256 for r in kept}) == found.select("text_sha256").distinct().count()
    assert all(r.doc_id == r.keep_id for r in kept)
    assert exact_duplicates(docs.limit(0)).count() == 0


def drawn_by_hand(docs, target):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        return len(words), [crc32(r.encode()) % 10_000 for r in runs]
    found = {i: features(t) for i, t in docs}
    s = Counter(b for _, bs in found.values() for b in bs)
    t = Counter(b for text in target for b in features(text)[1])
    a, b = s.total() + 10_000, t.total() + 10_000
    out = {}
    for i, (n, buckets) in found.items():
        weight = sum(math.floor(1000 * math.log((t[x] + 1) * a / ((s[x] + 1) * b))) for x in buckets)
        h = int(sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n]
    fit = sorted((i for i in out if out[i][3] >= 20), key=lambda i: (-out[i][2], i))
    ranks = {i: r + 1 for r, i in enumerate(fit[:len(fit) * 5 // 100])}
    return sorted(((i, *v[:3], ranks.get(i)) for i, v in out.items()), key=str)


def test_slices_of_a_text_have_the_same_runs_of_words(monkeypatch):
    text = ("The sea, the old café! " * 40 + "x " * 30).encode()
    whole = [(n, sorted(buckets)) for n, buckets in resampling.word_runs(text)]
    for size in (1, 7, 50):
        monkeypatch.setattr(resampling, "SLICE", size)
        parts = list(resampling.word_runs(text))
        assert len(parts) > 1
        assert [(sum(n for n, _ in parts), sorted(b for _, bs in parts for b in bs))] == whole


def test_draw_equals_a_plain_sort(spark):
    rng = random.Random(2)
    word = lambda: rng.choice(["Tea", "café", "rain2", "old", "x", "日本", "run", "sea"]) + rng.choice(["", "s", "-on", "."])
    docs = [(i, " ".join(word() for _ in range(rng.randrange(60)))) for i in range(800)]
    docs += [(900, None), (901, ""), (902, "--- !"), (903, "tea " * 50_000)]
    target = ["Tea on the sea, old tea", None, "rain2 rain2"]
    found = resample(spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, weight int"),
                     spark.createDataFrame([(t, i) for i, t in enumerate(target)], "text string, doc_id long"))
    assert rows_of(found) == drawn_by_hand(docs, target)


def test_draw_with_ties_and_few_rows(spark):
    scored = spark.createDataFrame([(i if i % 9 else None, i // 300) for i in range(3000)], "id long, score long")
    for k in (0, 1, 299, 300, 1234, 3000, 5000):
        for error in (0.001, 1e-9):
            expected = sorted(scored.collect(), key=lambda r: (-r.score, r.id is None, r.id))[:k]
            found = highest(scored, k, error).collect()
            assert set(found) == set(expected)
    one = spark.createDataFrame([(None, "a b c"), (3, "d"), (3, "d")], "doc_id long, text string")
    assert [r["rank"] for r in resample(one, one, percent=100, least_words=1).orderBy("rank").collect()] == [1, 2, 3]
    assert resample(one.limit(0), one.limit(0)).count() == 0


def test_variants_equal_comparison_of_all_words(spark):
    rng = random.Random(4)
    base = ["letter", "aabbaa", "cafésé", "mmmmmm"]
    words = Counter()
    for w in base:
        words[w] += 200
        for _ in range(60):
            v, at = w, 0
            for _ in range(rng.randrange(1, 3)):
                at = rng.randrange(len(v))
                v = v[:at] + rng.choice(["", rng.choice("aelmé"), v[at] + rng.choice("aelmé")]) + v[at + 1:]
            words[v] += rng.randrange(1, 30)
    texts = [" ".join([w] * n) for w, n in words.items()] + [None, "", "1234 5678", "LETTER, Letter; cafÉsé"]
    words["letter"] += 2
    words["cafÉsé"] += 1
    found = {r.word: r for r in spelling_variants(
        spark.createDataFrame([(t, 1) for t in texts], "text string, word int")).collect()}
    words = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}

    def near(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return a in {b[:i] + b[i + 1:] for i in range(len(b))}
    forms = {}
    for w, n in words.items():
        others = [v for v in words if near(v, w)]
        best = min(others, key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= 2 * n else None
        assert found[w][3:5] == (n, len(others))
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        assert found[w][:3] == (w, forms[w], root) and found[w].form_n == words.get(forms[w])
    assert found.keys() == words.keys()
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
