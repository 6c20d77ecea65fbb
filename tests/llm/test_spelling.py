"""Spelling variants against a plain comparison of all pairs of words."""

import random
import re
from collections import Counter

from tessera.llm.spelling import LONG, count_words, group_variants, rotations
from tests.llm.texts import lower_ascii, odd_documents, odd_texts


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_words(texts):
    counts = Counter()
    for text in texts:
        counts.update(lower_ascii(run) for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    return {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}


def plain_variants(counts):
    # Words one edit apart agree once each has lost a letter or none; long words are compared with all.
    lost = {}
    for w in counts:
        for part in {w, *(w[:i] + w[i + 1:] for i in range(len(w)))} if len(w) < 100 else {""}:
            lost.setdefault(part, set()).add(w)
    near = {w: {v for part in ([w, *(w[:i] + w[i + 1:] for i in range(len(w)))] if len(w) < 100 else [""])
                for v in lost[part] if one_edit(w, v)} for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_words_and_their_neighbours_in_whole_texts(spark):
    rng, stems = random.Random(3), ["colouring", "measurement", "straßenbahn", "aaaaaaaa", "bananana", "évènement"]
    texts = odd_texts()
    for _ in range(300):
        words = [rng.choice(stems) for _ in range(rng.randrange(1, 60))]
        if rng.random() < 0.5:
            w = rng.choice(words)
            at = rng.randrange(len(w))
            words.append(w[:at] + rng.choice(["", "a", "n", "ñ", w[at] * 2]) + w[at + 1:])
        texts.append(rng.choice([" ", "1", "\n×÷Ÿ"]).join(words).replace("colour", rng.choice(["Colour", "colour"])))
    docs = odd_documents(spark, texts, word="clashes", n="clashes")
    found = [tuple(r) for r in group_variants(count_words(docs)).collect()]
    want = plain_variants(plain_words(texts))
    assert len(found) == len(want) and set(found) == want


def test_dense_neighbourhoods_and_long_words(spark):
    rng = random.Random(4)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(7, 11))) for _ in range(1500)}
    for size in (LONG - 1, LONG, LONG + 1, LONG + 2, 3000):
        base = "".join(rng.choice("xyz") for _ in range(size))
        words |= {base, base[1:], base[:-1], base + "a", base + "b", base[:30] + "ñ" + base[31:], "q" + base, base[:9] + base[8:]}
    counts = {w: rng.choice([2, 2, 3, 20, 30, 400, 5000]) for w in words}
    table = spark.createDataFrame([(w.encode("latin-1"), n) for w, n in counts.items()], "word binary, n long")
    groups = [rotations(w.encode("latin-1")) for w in list(words)[:5]]
    assert all(len(prefixes) == len(skipped) for prefixes, skipped in groups)
    found = [tuple(r) for r in group_variants(table).collect()]
    assert len(found) == len(counts) and set(found) == plain_variants(counts)
    assert any(root != form for _, form, root, *_ in found if form)


def test_no_words(spark):
    docs = odd_documents(spark, [None, "", "short 123"])
    assert group_variants(count_words(docs)).count() == 0
    assert group_variants(count_words(docs.limit(0))).count() == 0
