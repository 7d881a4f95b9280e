import random

from matchform.llm.components import connected_components
from matchform.llm.near_dedup import drop_near_duplicates, near_duplicates, shingle_sets


def brute_force(texts: dict[int, str | None], words: int) -> dict[int, int]:
    """Smallest reachable id by comparing every pair of plain Python sets."""
    def shingles(text):
        ws = (text or "").lower().split()
        return {tuple(ws[i:i + words]) for i in range(max(1, len(ws) - words + 1))} if ws else set()
    sets, comp = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    pairs = [(i, j) for i in sets for j in sets if i < j and sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    for _ in texts:
        for i, j in pairs:
            comp[i] = comp[j] = min(comp[i], comp[j])
    return comp


def corpus() -> dict[int, str | None]:
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    texts: dict[int, str | None] = {1: None, 2: "", 3: "  \n", 4: "one", 5: "One", 6: "two words", 7: "a b " * 9000}
    for base in range(100, 700, 100):
        first = [word() for _ in range(60)]
        for copy in range(12):
            ws = list(first)
            for _ in range(copy // 2):
                ws[rng.randrange(len(ws))] = word()
            texts[base + copy] = " ".join(ws)
    return texts


def test_groups_equal_comparison_of_all_pairs(spark):
    texts = corpus()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for words in (2, 5):
        found = near_duplicates(docs, words=words).toPandas()
        assert dict(zip(found.doc_id, found.component_id)) == brute_force(texts, words)


def test_one_document_of_each_group_stays_with_its_columns(spark):
    docs = spark.createDataFrame([(3, "a b c d e f g", "x"), (1, "a b c d e f g", None), (2, None, "y"), (None, "q", "z")],
                                 "doc_id long, text string, component_id string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.component_id or "" for r in kept.collect()) == ["", "y", "z"]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_shingles_keep_word_order():
    a, b, c = shingle_sets(["x y z", "z y x", "X  y\tz"], 2)
    assert set(a) == set(c) and not set(a) & set(b)


def test_components_of_a_path_a_star_and_self_links(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 200), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).toPandas()
    expected = {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 160)}
    assert dict(zip(found.id, found.component)) == expected and len(found) == len(expected)
