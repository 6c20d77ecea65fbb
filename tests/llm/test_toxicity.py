"""The toxicity score: automata against plain edit distances, context, and accuracy on texts kept from training."""

import random

import numpy as np

from tessera.llm.toxicity import (
    Lexicon, context_score, fit_toxicity_model, labelled_texts, score_toxicity, text_features, toxicity_job)
from tests.llm.texts import odd_documents, odd_texts, prose

# Mild made-up insults for the test texts.
INSULTS = "dunderhead nitwit blockhead numbskull scoundrel".split()


def distance(a, b):
    """Edits between two words: insertions, deletions, replacements and swaps of neighbours."""
    rows = [list(range(len(b) + 1))]
    for i, x in enumerate(a, 1):
        rows.append([i])
        for j, y in enumerate(b, 1):
            best = min(rows[i - 1][j] + 1, rows[i][j - 1] + 1, rows[i - 1][j - 1] + (x != y))
            if i > 1 and j > 1 and x == b[j - 2] and a[i - 2] == y:
                best = min(best, rows[i - 2][j - 2] + 1)
            rows[i].append(best)
    return rows[-1][-1]


def test_matches_are_the_nearest_terms():
    rng = random.Random(2)
    make = lambda low, high: "".join(rng.choice("abcé") for _ in range(rng.randrange(low, high)))
    weights = {make(2, 9): rng.random() + 1 for _ in range(60)}
    for edits in (0, 1, 2):
        lexicon = Lexicon(weights, frozenset(["abcab"]), edits)
        for word in [make(1, 10) for _ in range(1500)] + list(weights) + ["abcab"]:
            near = [(distance(word, t), -w, t) for t, w in weights.items()
                    if word == t or distance(word, t) <= edits and len(t) >= 5 and word != "abcab"]
            assert lexicon.match(word) == ((min(near)[2], min(near)[0]) if near else None)


def test_quoted_reports_count_less_than_abuse():
    score = lambda text: context_score(text, text.index("nitwit"), text.index("nitwit") + 6)
    plain, abuse = score("what a nitwit he is"), score("you are a nitwit")
    quoted, report = score('the label "nitwit" is old'), score('he said "nitwit" to him')
    assert report < quoted < plain < abuse <= 1
    assert score('one "word"\nand a nitwit "more"') > quoted
    lexicon = Lexicon({"nitwit": 3.0})
    assert text_features('he said "nitwit"', lexicon)[0] < text_features("you nitwit", lexicon)[0]
    assert text_features("you nitwti", lexicon)[1] > 0 == text_features("you nitwti", lexicon)[0]


def labelled(rng, first, n):
    texts, labels = [], []
    for i in range(first, first + n):
        words, toxic = prose(rng, rng.randrange(20, 200)).split(" "), rng.random() < 0.3
        for _ in range(rng.randrange(2, 5) if toxic else 0):
            insult = rng.choice(INSULTS)
            at = rng.randrange(len(insult))
            words.insert(rng.randrange(len(words)), rng.choice([insult, insult, insult.upper(), insult[:at] + "x" + insult[at + 1:]]))
        texts.append(" ".join(words))
        labels.append((i, int(toxic)))
    return texts, labels


def test_toxicity_of_held_out_documents(spark, tmp_path):
    odd = odd_texts()
    texts, labels = labelled(random.Random(7), len(odd), 900)
    docs = odd_documents(spark, odd + texts, toxic="clashes", x="clashes", word="clashes")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels + [(None, 1), (3, None), (30, 0), (30, 0)], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    found = {r.doc_id: r for r in toxicity_job(spark, str(tmp_path)).collect()}
    assert len(found) == len(odd) + len(texts) and all(0 <= r.score <= 1 for r in found.values())
    held = [(i, y) for i, y in labels if found[i].held_out]
    assert len(held) > 150 and np.mean([found[i].predicted == y for i, y in held]) > 0.97
    assert not any(found[i].predicted for i in range(len(odd)))


def test_without_labels_of_both_classes(spark):
    docs = odd_documents(spark)
    for rows in ([], [(4, 1)], [(4, 0), (5, 0)]):
        labels = spark.createDataFrame(rows, "doc_id long, toxic int")
        assert {r.score for r in score_toxicity(docs, fit_toxicity_model(docs, labels)).collect()} == {0.0}
    assert score_toxicity(docs.limit(0), fit_toxicity_model(docs, labels)).count() == 0


def test_training_texts_are_bounded_per_class(spark):
    docs = odd_documents(spark, [f"text {i}" for i in range(3000)])
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(3000)], "doc_id long, toxic int")
    texts, sizes = labelled_texts(docs, labels, 300)
    count = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    assert sizes == {0: 2700, 1: 300} and count[1] == 300 and 200 < count[0] < 400
