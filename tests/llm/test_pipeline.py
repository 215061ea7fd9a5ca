"""The stages one after another on small rows with known fates."""

from __future__ import annotations

import random

import corpus_pipeline
from kfoodtext.llm.shared import take_rows


def test_stages_act_on_what_is_left(spark, scratch):
    rnd = random.Random(12)
    word = lambda: rnd.choice("ka lo mi ne pu ra si to".split()) + rnd.choice("ban den fin gol hum".split())
    clean = {i: " ".join(word() for _ in range(80)) for i in range(120)}
    # Made-up toxic texts: "vile" marks them.
    toxic = {1000 + i: " ".join([word() for _ in range(40)] + ["vile"] * 4 + [word() for _ in range(40)]) for i in range(40)}
    copies = {2000 + i: clean[i] for i in range(10)}
    near = {3000 + i: clean[20 + i].replace(" ", "\n") for i in range(10)}
    texts = clean | toxic | copies | near | {4000: None, 4001: ""}
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "extra") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, copies string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.columns, stage(spark, docs, scratch).cache()
        assert docs.columns == before
        left[name] = [r.doc_id for r in docs.collect()]
    assert not set(left["toxicity"]) & set(toxic) and len(left["toxicity"]) == len(texts) - len(toxic)
    assert sorted(left["exact duplicates"]) == sorted(set(texts) - set(toxic) - set(range(10)) - {4000})
    assert len(left["near duplicates"]) == len(clean) + 1 and not set(left["near duplicates"]) & set(near)
    mixed = left["source mix"]
    assert max(mixed.count(i) for i in mixed) == 2
    result = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in result.select("doc_id").collect()} == set(mixed)


def test_rows_are_taken_with_all_their_columns(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, "b", "y"), (2, "c", "z")], "doc_id long, text string, _row string")
    hashes = take_rows.__globals__["text_hash"](docs.text).alias("text_hash")
    wanted = docs.select("doc_id", hashes).distinct().selectExpr("doc_id", "text_hash", "if(doc_id = 1, 3, if(doc_id = 2, 0, 1)) as copies")
    got = sorted(map(tuple, take_rows(docs, wanted).collect()), key=str)
    assert got == [(1, "a", "x")] * 3 + [(None, "b", "y")]
