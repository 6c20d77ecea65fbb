"""The quality classifier and language identification, by their accuracy on documents kept from training."""

import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.language import fit_language_model, identify_language
from tessera.llm.quality_model import (
    chosen_labels, document_statistics, isotonic, keep_good_documents, labelled_texts, quality_scores)
from tests.llm.texts import odd_documents, odd_texts, prose

ENDINGS = {"aa": ["on", "er", "ity", "ness"], "bb": ["ung", "lich", "heit", "ß"], "cc": ["ção", "ões", "ñar", "é"]}


def invented(rng, language, n):
    """Words of a made-up language: shared stems, endings of its own."""
    return " ".join(rng.choice("ta re mi ko lu sen dor gal".split()) + rng.choice(ENDINGS[language]) for _ in range(n))


def test_quality_of_held_out_documents(spark):
    rng, texts, labels = random.Random(7), odd_texts(), []
    for i in range(len(texts), 900):
        good = rng.random() < 0.7
        text = prose(rng, rng.randrange(20, 300))
        texts.append(text if good else rng.choice([text.upper(), text.replace(" ", "## "), " ".join(
            w + " " + w for w in text.split())]))
        labels.append((i, int(good)))
    docs = odd_documents(spark, texts, score="clashes", x="clashes")
    table = spark.createDataFrame(labels + [(None, 1), (20, None)], "doc_id long, quality int")
    scores = {r.doc_id: r for r in quality_scores(docs, table).collect()}
    assert len(scores) == len(texts) and all(0 <= r.score <= 1 for r in scores.values())
    held = [(i, y) for i, y in labels if zlib.crc32(str(i).encode()) % 5 == 0]
    assert len(held) > 100
    assert np.mean([scores[i].predicted == y for i, y in held]) > 0.95
    kept = keep_good_documents(docs, table)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in scores.items() if r.predicted}


def test_quality_without_labels_or_documents(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    docs = odd_documents(spark)
    assert {r.score for r in quality_scores(docs, none).collect()} == {0.5}
    assert keep_good_documents(docs.limit(0), none).count() == 0
    assert document_statistics(docs.limit(0)).count() == 0


def test_texts_for_the_fit_are_chosen_without_a_shuffle_of_texts(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "concat('text ', id) as text")
    labels = spark.range(2000).selectExpr("id as doc_id", "1 as quality")
    chosen = chosen_labels(labels, fit_rows=200)
    ids = {r.doc_id for r in chosen.collect()}
    assert 100 < len(ids) < 300 and chosen_labels(labels).count() == 2000
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the labels were a large table
    try:
        texts = labelled_texts(docs, chosen)
        assert {(r.doc_id, r.text) for r in texts.collect()} == {(i, f"text {i}") for i in ids}
        assert "SortMergeJoin" not in texts._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_isotonic_against_the_closest_of_many_sequences():
    values, weights = np.array([0.3, 0.1, 0.5, 0.4, 0.4, 0.9]), np.array([1.0, 3, 1, 1, 2, 1])
    fit = isotonic(values, weights)
    error = lambda x: (weights * (x - values) ** 2).sum()
    rng = np.random.default_rng(0)
    assert (np.diff(fit) >= 0).all()
    assert all(error(fit) <= error(np.sort(fit + rng.normal(0, 0.1, 6))) for _ in range(2000))


def test_language_of_held_out_documents(spark):
    rng, rows = random.Random(9), []
    for i in range(600):
        language = rng.choice("aa aa aa bb cc".split())
        rows.append((i, invented(rng, language, rng.randrange(3, 40)).capitalize(), language))
    rows += [(600, None, "aa"), (601, "123 ...", "bb"), (602, invented(rng, "bb", 20), None), (603, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    model = fit_language_model(docs.where("doc_id % 4 <> 0"))
    found = {r.doc_id: r for r in identify_language(docs.withColumn("speaks", F.lit("clashes")), model).collect()}
    assert len(found) == len(rows)
    assert np.mean([found[i].lang_pred == language for i, _, language in rows[:600] if i % 4 == 0]) > 0.97
    assert [found[i].lang_pred for i in (600, 601, 602, 603)] == ["und", "und", "bb", "und"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_unseen_words_are_told_by_their_letters(spark):
    rows = [(i, f"stem{i}ung blick{i}heit" if i % 2 else f"stem{i}ness quick{i}ity", "bb" if i % 2 else "aa") for i in range(80)]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = spark.createDataFrame([(1, "wendung"), (2, "witness")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in identify_language(new, model).collect()} == {1: "bb", 2: "aa"}


def test_language_without_labels(spark):
    docs = odd_documents(spark).withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in identify_language(docs, fit_language_model(docs)).collect()} == {"und"}
