import os
import random

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of public tokenizers")
def test_clean_texts_survive_all_stages(spark, tmp_path):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("aeioklmnrst") for _ in range(7))
    text = lambda n=40: " ".join(word() for _ in range(n)).capitalize() + "."
    # Made-up insults stand for the toxic vocabulary.
    bad = ["grumbok", "zorfid", "plimtak", "quorbex", "vandrul", "sneeble"]
    toxic = lambda: text(10) + " " + " ".join(rng.sample(bad, 4))
    rows = [(i, toxic() if i % 6 == 0 else text()) for i in range(600)]
    labels = [(i, int(i % 6 == 0)) for i in range(600) if i % 5]
    clean = [t for i, t in rows if i % 6]

    shared, repeated, passage, near = text(), text(), text(12), text(60)
    leaked = [text(), text()]
    rows += [(1000, shared), (1000, toxic()), (None, toxic()), (None, clean[0] + " " + word()), (1001, None), (1002, " ")]
    rows += [(1003, repeated), (1004, repeated), (1005, near), (1006, near.replace(near.split()[30], word()))]
    rows += [(1007, f"{leaked[0]}\n{passage}\n{leaked[1]}")]
    docs = spark.createDataFrame([(i, t, None, k) for k, (i, t) in enumerate(rows)],
                                 "doc_id long, text string, had_text string, component_id int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts = [r.text for r in found]
    assert not any(b in t for t in texts for b in bad)
    for t in [*clean[1:], shared, repeated, near]:
        assert texts.count(t) == 1, t
    assert sorted(r.text for r in found if r.doc_id in (1001, 1002)) in (["", " "], ["", ""])
    mixed = next(r.text for r in found if r.doc_id == 1007)
    assert passage not in mixed and all(part in mixed for part in leaked)
    assert {r.doc_id for r in found} >= {1000, 1003, 1005} and not {1004, 1006} & {r.doc_id for r in found if len(r.text) > 60}

    empty = tmp_path / "empty"
    for name, table in (("documents", docs), ("labels", spark.read.parquet(f"{tmp_path}/labels.parquet")),
                        ("benchmark", spark.read.parquet(f"{tmp_path}/benchmark.parquet"))):
        table.limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(empty)).count() == 0
