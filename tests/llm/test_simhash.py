import random

import numpy as np
from xxhash import xxh64_intdigest

from tessera.llm import simhash
from tessera.llm.simhash import (
    BKTree, fingerprint_links, keep_one_of_each_group, near_duplicate_groups, shingle_hashes, text_fingerprints)
from tests.llm.texts import lower_ascii, odd_documents, odd_texts, prose, spaced_words


def plain_fingerprint(text):
    words = spaced_words(lower_ascii(text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_groups(values, radius=2):
    """Smallest number reachable from each value over links of at most ``radius`` bits, comparing all pairs."""
    root = list(range(len(values)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= radius:
                x, y = top(i), top(j)
                root[max(x, y)] = min(x, y)
    return [top(i) for i in range(len(values))]


def near_copies():
    """Odd texts, and long ones of which copies change a word or a letter's case."""
    rng, texts = random.Random(6), odd_texts()
    for _ in range(6):
        words = prose(rng, 900).split(" ")
        for _ in range(4):
            words[rng.randrange(900)] = "changed"
            texts.append(" ".join(words))
    return texts + [texts[-1].upper(), texts[-2]]


def test_groups_against_all_pairs(spark):
    texts = near_copies()
    prints = [plain_fingerprint(t) for t in texts]
    want = plain_groups(prints)
    assert len(set(want)) < len(set(prints))  # some groups hold different fingerprints
    rows = near_duplicate_groups(odd_documents(spark, texts, fingerprint="clashes", root="clashes")).collect()
    assert {r.doc_id: (r.fingerprint & (1 << 64) - 1, r.component_id) for r in rows} == dict(enumerate(zip(prints, want)))


def test_links_in_crowded_shards_join_what_all_pairs_join(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LARGE_SHARD", 20)
    rng = random.Random(2)
    values = {0}
    while len(values) < 400:  # few differing bits, so most values share their blocks
        value = rng.choice(sorted(values))
        for _ in range(rng.choice([1, 2, 5])):
            value ^= 1 << rng.randrange(64)
        values.add(value)
    values = sorted(values)
    frame = spark.createDataFrame([(int(np.uint64(v).astype(np.int64)),) for v in values], "fingerprint long")
    place, root = {v: i for i, v in enumerate(values)}, list(range(len(values)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in fingerprint_links(frame).collect():
        x, y = top(place[a & (1 << 64) - 1]), top(place[b & (1 << 64) - 1])
        root[max(x, y)] = min(x, y)
    assert [top(i) for i in range(len(values))] == plain_groups(values)


def test_tree_finds_all_within_the_radius():
    rng, tree = random.Random(3), BKTree()
    values = [rng.getrandbits(10) for _ in range(200)]
    for value in values:
        tree.add(value)
    for query in range(0, 1024, 37):
        assert sorted(tree.within(query, 2)) == [i for i, v in enumerate(values) if (v ^ query).bit_count() <= 2]


def test_long_texts_are_hashed_in_parts(monkeypatch):
    text = prose(random.Random(1), 300).encode()
    whole = list(shingle_hashes(text, 3))
    monkeypatch.setattr(simhash._parts, "__defaults__", (17,))
    parts = list(shingle_hashes(text, 3))
    assert len(whole) == 1 < len(parts) and whole[0] == [h for part in parts for h in part]
    assert text_fingerprints([text, b"a b"]).tolist() == [plain_fingerprint(text.decode()), plain_fingerprint("a b")]


def test_one_document_of_each_group_stays(spark):
    texts = near_copies()
    docs = odd_documents(spark, texts, component_id="stays")
    again = docs.union(docs.where("doc_id = 3"))
    kept = keep_one_of_each_group(again)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(plain_groups([plain_fingerprint(t) for t in texts])))
    assert keep_one_of_each_group(docs.limit(0)).count() == 0
