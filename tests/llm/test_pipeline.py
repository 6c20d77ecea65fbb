"""The corpus pipeline over small tables: what each stage must drop, change and keep."""

import random

import corpus_pipeline
from tests.llm.texts import odd_documents, odd_texts, prose


def write_tables(spark, folder):
    rng, labels = random.Random(12), []
    texts = odd_texts()
    question = prose(rng, 30)
    good = [prose(rng, rng.randrange(40, 200)) for _ in range(300)]
    marked = {"copy": good[0], "leak": prose(rng, 30) + " " + question, "mail": prose(rng, 50) + " write to ann.lee@example.org today"}
    texts += good + [t.upper().replace(" ", "## ") for t in good[:80]] + list(marked.values())
    first = len(odd_texts())
    labels = [(first + i, int(i < 300), 0) for i in range(380)]
    odd_documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return first, {name: len(texts) - 3 + k for k, name in enumerate(marked)}


def test_stages(spark, tmp_path):
    first, marked = write_tables(spark, str(tmp_path))
    docs, ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns, name
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
    poor = set(range(first + 300, first + 380))
    good = set(range(first, first + 300))
    assert not ids[0] & poor and good <= ids[0]
    assert marked["copy"] in ids[0] - ids[1] and good <= ids[1]
    assert ids[1] - ids[2] == {marked["leak"]}
    assert ids[3] == ids[2]
    text = docs.where(docs.doc_id == marked["mail"]).first().text
    assert "ann.lee" not in text and "@example.org today" in text
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == ids[3]
