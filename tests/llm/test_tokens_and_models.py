import os
import random

import pytest
import tiktoken

from matchform.llm import bpe
from matchform.llm.bpe import SPLIT_PATTERN, decode_tokens, encode_texts, read_ranks
from matchform.llm.class_lm import score_texts
from matchform.llm.licenses import align, find_licenses, license_templates, scan_licenses
from matchform.llm.toxicity import drop_toxic, score_toxicity


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of public tokenizers")
def test_token_ids_equal_the_library_and_decode_to_the_text(spark):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    whole = tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [None, "", " ", "  a\n\n b's ", "<|endoftext|>", "naïve 東京 🙂 12345", "word " * 20_000, "  a\n\n b's "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = decode_tokens(encode_texts(docs, ranks), ranks).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.tokens == whole.encode_ordinary(text) and bytes(r.decoded).decode() == text
    assert encode_texts(docs.limit(0), ranks).count() == 0
    blank = spark.createDataFrame([(None, None), (1, "")], "doc_id long, text string")
    assert sorted(map(str, encode_texts(blank, ranks).collect())) == [
        "Row(doc_id=1, tokens=[])", "Row(doc_id=None, tokens=[])"]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of public tokenizers")
def test_token_ids_do_not_depend_on_the_blocks(spark, monkeypatch):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.range(60).selectExpr("id as doc_id", "repeat(concat(id % 7, ' shared words ', id), 9) as text").coalesce(2)
    wide = sorted(encode_texts(docs, ranks).collect())
    monkeypatch.setattr(bpe, "BLOCK_CHARACTERS", 500)
    assert sorted(encode_texts(docs, ranks).collect()) == wide


def test_classes_predict_held_out_texts_better_than_word_counts(spark):
    rng = random.Random(4)
    sides = [[f"{side}{i}" for i in range(30)] for side in ("left", "right")]
    text = lambda: " ".join(rng.choice(sides[i % 2]) for i in range(40))
    train = spark.createDataFrame([(i, text()) for i in range(300)], "doc_id long, text string")
    held = spark.createDataFrame([(i, text()) for i in range(50)] + [(98, None), (99, "unseen")], "doc_id long, text string")
    found = score_texts(held, train).toPandas().set_index("doc_id")
    assert (found.score[:50] > found.base_score[:50] + 5).all()
    assert found.n_tokens[98] == 1 and found.n_known[99] == 1 and (found.train_tokens == 300 * 41).all()
    long = spark.createDataFrame([(1, "left1 right2 " * 300_000), (1, " ".join(f"w{i}" for i in range(400_000)))],
                                 "doc_id long, text string")
    assert sorted((r.n_tokens, r.n_known) for r in score_texts(long, train.union(long)).collect()) == [
        (400_001, 400_001), (600_001, 600_001)]
    assert score_texts(held, train.limit(0)).where("score is null or score > 0").count() == 0


def test_toxic_texts_are_found_by_words_they_share(spark):
    rng = random.Random(6)
    # Made-up insults stand for the toxic vocabulary.
    clean, bad = [f"word{i}x" for i in range(200)], ["grumbok", "zorfid", "plimtak", "quorbex", "vandrul", "sneeble"]
    rows = []
    for i in range(900):
        toxic = i % 6 == 0
        rows.append((i, " ".join(rng.choices(clean, k=30) + (rng.sample(bad, 3) if toxic else [])), int(toxic)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 5] + [(2000, None)], "doc_id long, toxic int")
    found = {r.doc_id: r.predicted for r in score_toxicity(docs, labels).collect()}
    right = sum(found[i] == toxic for i, _, toxic in rows if i % 5 == 0)
    assert right >= 0.97 * 180 and found[1000] == found[1001] == 0
    assert drop_toxic(docs, labels.limit(0)).count() == docs.count()
    insult = " ".join(bad)
    mixed = docs.union(spark.createDataFrame([(1, insult), (None, insult), (None, "word1x word2x")], docs.schema))
    kept = drop_toxic(mixed, labels).collect()
    assert sum(r.doc_id == 1 for r in kept) == 1 and [r.text for r in kept if r.doc_id is None] == ["word1x word2x"]


def test_notices_are_aligned_across_small_changes(spark):
    assert align("a b x c d".split(), "a b c d".split()) == [(0, 0), (1, 1), (3, 2), (4, 3)]
    docs = spark.createDataFrame([
        (1, "Text before. Licensed under the Apache License, version 2.0, and the license is long."),
        (2, "The license under discussion was released."), (3, None), (4, "the " * 5000 + "Released under the MIT License.")],
        "doc_id long, text string")
    assert {r.doc_id: r.license for r in scan_licenses(docs).collect()} == {1: "Apache-2.0", 2: None, 3: None, 4: "MIT"}


def names(text):
    return [found[0] for found in find_licenses(text, license_templates())]


def test_every_copy_of_a_notice_is_looked_at():
    assert names("All rights reserved. All rights reserved.") == ["all-rights-reserved"]
    notice = "Licensed under the Apache License, 2.0. "
    assert names(notice * 2 + "word " * 100 + "version") == ["Apache-2.0"]


def test_licenses_are_told_from_their_siblings():
    for text, name in {"Released under the BSD License": "BSD", "Licensed under CC BY 4.0": "CC-BY-4.0",
                       "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
                       "This work is licensed under the GNU General Public License, version 2": "GPL-2.0"}.items():
        assert names(text) == [name]


def test_license_texts_and_second_licenses_are_found(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
        NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
        EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY."""
    docs = spark.createDataFrame([(1, mit), (2, "Licensed under the Apache License, Version 2.0, or the MIT License.")],
                                 "doc_id long, text string")
    assert sorted((r.doc_id, r.license) for r in scan_licenses(docs).collect()) == [
        (1, "MIT"), (2, "Apache-2.0"), (2, "MIT")]
