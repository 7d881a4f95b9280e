import random
import re

from pyspark.sql import functions as F

from matchform.llm.decontaminate import contamination, remove_passages
from matchform.llm.line_dedup import drop_repeated_lines, edits_within, line_report, similar_lines, within


def test_edit_distance_agrees_with_the_full_table(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(1500):
        a = [rng.choice("abé") for _ in range(rng.randint(3, 70))]
        b = list(a)
        for _ in range(rng.randint(0, 4)):
            i = rng.randrange(len(b))
            b[i:i + 1] = rng.choice([[], ["c"], [b[i], "a"]])
            b = b or ["a"]
        rows.append(tuple(sorted(("".join(a), "".join(b)), key=len, reverse=True)))
    for k in (1, 2, 4):
        df = spark.createDataFrame(rows, "a string, b string").where(F.length("a") - F.length("b") <= k)
        near, true = F.levenshtein("a", "b") <= k, F.levenshtein("a", "b")
        wrong = df.where((within(F.col("a"), F.col("b"), k) != near)
                         | (near & (edits_within(F.col("a"), F.col("b"), k) != true)))
        assert wrong.count() == 0


def test_later_copies_of_lines_go(spark):
    long = "A line that is long enough to be compared by its letters"
    docs = spark.createDataFrame([
        (1, f"{long}.\nfirst"), (2, f"second\n{long}!\n\nfirst"), (3, "---\n---"), (4, None), (5, ""),
        (6, long.replace("letters", "numbers"))], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert texts == {1: f"{long}.\nfirst", 2: "second\n", 3: "---\n---", 4: None, 5: "",
                     6: long.replace("letters", "numbers")}
    report = {r.doc_id: (r.n_lines, r.n_repeated, r.repeated_lines) for r in line_report(docs).collect()}
    assert report[2] == (4, 2, [1, 3]) and report[4] == (0, 0, [])
    assert line_report(docs.limit(0)).count() == 0


def test_rows_without_or_with_shared_ids_lose_only_their_own_lines(spark):
    line = "A line that is long enough to be compared"
    texts = [f"clean one\n{line}", f"clean two\n{line}", "clean three\nclean four"]
    for ids in ([None] * 3, [7] * 3):
        docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
        found = sorted(r.text for r in drop_repeated_lines(docs).collect())
        assert found in (sorted([texts[0], "clean two", texts[2]]), sorted(["clean one", texts[1], texts[2]]))
        assert sorted(r.n_repeated for r in line_report(docs).collect()) == [0, 0, 1]


def test_a_changed_word_spares_one_sentence_of_a_long_line(spark):
    said = ["The river rose over the old bridge. ", "Nobody in the village had seen it so high! ", "Yes. ",
            "By noon the mill stood in the water. ", "They carried the flour up the hill."]
    other = said[:1] + ["Nobody in the whole village had seen it so high! "] + said[2:]
    docs = spark.createDataFrame([(1, "".join(said)), (2, "New words come first in this one. " + "".join(other)),
                                  (3, "Yes. It is a line of its own.\nplain")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()} == {
        1: "".join(said), 2: "New words come first in this one. " + other[1].strip(), 3: docs.collect()[2].text}
    report = {r.doc_id: r for r in line_report(docs).collect()}
    assert report[2].n_repeated == 0 and report[2].repeated_sentences[0].sentences == [1, 3, 4]


def passages(text, items, window=10):
    """Hit positions and items by comparing every window with every item's."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item, t in items:
        ws = split(t)
        n = min(window, len(ws))
        for i in range(len(ws) - n + 1 if n else 0):
            for j in range(len(words) - n + 1):
                if words[j:j + n] == ws[i:i + n]:
                    hit.update(range(j, j + n))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_passages_agree_with_comparison_of_all_windows(spark):
    rng = random.Random(8)
    word = lambda: rng.choice(["Tree", "owl", "été", "x1", "sun", "moon", "É"])
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([25, 10, 14, 3, 6, 0])] + [(9, None)]
    texts = [None, "", "--", items[0][1]]
    for _ in range(60):
        texts.append(" ".join(word() for _ in range(rng.randint(1, 60))) + "; " + rng.choice(items[:5])[1])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for r in contamination(docs, bench).collect():
        assert (r.n_words, r.n_hit, r["items"]) == passages(texts[r.doc_id], items)
    assert contamination(docs, bench.limit(0)).where("n_hit > 0").count() == 0


def test_passages_are_cut_and_the_rest_stays(spark):
    item = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"Before, {item.upper()}! After."), (2, "Clean: text."), (3, None)],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    texts = {r.doc_id: r.text for r in remove_passages(docs, bench).collect()}
    assert texts == {1: "Before, ! After.", 2: "Clean: text.", 3: None}
    assert {r.doc_id for r in remove_passages(docs, bench, max_share=0.5).collect()} == {2, 3}


def test_links_agree_with_comparison_of_all_lines(spark):
    rng = random.Random(5)
    base = ["".join(rng.choice("abcde é") for _ in range(n)) for n in (19, 20, 21, 33, 50)]
    lines = set(base)
    for line in base * 14:
        chars = list(line)
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(len(chars))
            chars[at:at + 1] = rng.choice(["", "z", chars[at] + "y"])
        lines.add("".join(chars))
    rows = spark.createDataFrame([(x,) for x in sorted(lines)] * 2, "line string").withColumn(
        "line_id", F.xxhash64("line"))
    ids = {r.line_id: r.line for r in rows.collect()}
    got = {frozenset((ids[r.a], ids[r.b])) for r in similar_lines(rows).collect()}
    long = rows.distinct().where("length(line) >= 20")
    want = {frozenset((r.x, r.y)) for r in long.select(F.col("line").alias("x")).crossJoin(
        long.select(F.col("line").alias("y"))).where("x < y and levenshtein(x, y) <= 2").collect()}
    assert want and got == want
