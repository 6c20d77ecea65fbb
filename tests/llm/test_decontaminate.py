import random
import re

from tessera.llm.decontaminate import mark_contamination, remove_contaminated, remove_spans
from tests.llm.texts import lower_ascii, odd_documents, odd_texts, prose

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text):
    return re.findall(WORD, lower_ascii(text or ""))


def expected(text, items, size=10):
    """Words, hit words and item ids of a text, by comparing every window with every item's."""
    words, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        own = plain_words(item)
        n = min(size, len(own))
        windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if n and tuple(words[i:i + n]) in windows:
                hit.update(range(i, i + n))
                if item_id is not None:
                    found.add(item_id)
    return len(words), len(hit), sorted(found)


def some_documents():
    rng = random.Random(8)
    items = [(f"q{i}", prose(rng, n)) for i, n in enumerate((10, 14, 40, 25))]
    items += [("short", "Falcon, and: ember?"), ("odd", None), ("blank", " .. "), (None, "an item without id has seven words"),
              ("q1", items[1][1]), ("twin", items[1][1])]
    texts = odd_texts() + [
        prose(rng, 20) + " " + items[0][1].upper() + " " + prose(rng, 20), "a " + items[1][1], items[2][1][20:], "FALCON and--ember",
        "Here " + items[3][1] + "; " + items[1][1] + " falcon and ember", "say an item without id has seven words!"]
    return items, texts


def test_hits_against_plain_comparison_in_one_block_and_in_many(spark):
    items, texts = some_documents()
    docs = odd_documents(spark, texts, n_hit="clashes")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block_bytes in (1 << 24, 400):
        for row in mark_contamination(docs, benchmark, block_bytes=block_bytes).collect():
            assert (row.n_words, row.n_hit, row.item_ids) == expected(texts[row.doc_id], items)


def test_removal_of_documents_and_of_spans(spark):
    items, texts = some_documents()
    docs, benchmark = odd_documents(spark, texts), spark.createDataFrame(items[:7], "item_id string, text string")
    clean = {i for i, t in enumerate(texts) if not expected(t, items[:7])[1]}
    kept = remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == clean
    for row in remove_spans(docs, benchmark).collect():
        if row.doc_id in clean:
            assert row.text == texts[row.doc_id]
        else:
            n, hit, _ = expected(texts[row.doc_id], items[:7])
            assert len(plain_words(row.text)) == n - hit


def test_empty_tables(spark):
    docs, benchmark = odd_documents(spark), spark.createDataFrame([], "item_id string, text string")
    assert remove_contaminated(docs, benchmark).count() == docs.count()
    assert remove_contaminated(docs.limit(0), benchmark).count() == 0
