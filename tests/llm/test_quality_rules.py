from collections import Counter

import numpy as np
import pytest

from tessera.llm.quality_rules import BASE_MEASURES, BASE_RULES, RULES, Measures, apply_rules, cascade, order_rules
from tessera.llm.textbatch import TextBatch
from tests.llm.texts import odd_documents, odd_texts, spaced_words


def measures_of(text):
    """Words, their characters, symbols, repeated lines and words in repeated five-word windows, counted plainly."""
    words, seen, repeated = spaced_words(text), set(), 0
    for line in (text or "").split("\n"):
        if spaced_words(line):
            repeated += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    inside = {k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(i, i + 5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), repeated, len(inside))


def test_measures_and_verdicts_of_odd_texts(spark):
    docs = odd_documents(spark, kept="clashes", n_words="clashes", mark="stays")
    got = {r.doc_id: r for r in apply_rules(docs, measured=("n_words", *BASE_MEASURES)).collect()}
    assert len(got) == len(odd_texts())
    for i, text in enumerate(odd_texts()):
        row = got[i]
        want = measures_of(text)
        assert (row.n_words, *[row[m] for m in BASE_MEASURES]) == want, repr(text and text[:40])
        assert row.mark == "stays"
        assert row.kept == (row.rejected_by is None)
        if want[0] < 10 or 100 * want[4] > 20 * want[0]:
            assert not row.kept


def test_verdicts_do_not_depend_on_the_order_of_rules():
    texts = [t.encode() for t in odd_texts() if t is not None] + [b"GO NOW " * 30, b"a ## b ** " * 20]
    batch = TextBatch(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    alone = np.any([rule.rejects(Measures(batch)) for rule in RULES], axis=0)
    for rules in (RULES, RULES[::-1], RULES[3:] + RULES[:3]):
        assert ((cascade(batch, list(rules)) >= 0) == alone).all()


def test_rules_that_reject_much_go_first(spark):
    docs = odd_documents(spark, ["short text"] * 300 + ["Copper lanterns by the river shine when winter comes to us all"] * 5)
    assert order_rules(docs)[0].name in {rule.name for rule in RULES if rule.name in ("few_words",)}


@pytest.mark.parametrize("rules", [RULES, BASE_RULES])
def test_empty_table(spark, rules):
    assert apply_rules(odd_documents(spark).limit(0), rules).count() == 0
