"""Small documents made up for these tests, odd ones included, and plain versions of shared text rules."""

from __future__ import annotations

import random
import re
import zlib

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = ("river stone lantern copper meadow winter harbor signal thunder velvet orchard compass "
              "marble falcon ember glacier prairie saffron timber willow").split()


def prose(rng: random.Random, n_words: int) -> str:
    return " ".join(rng.choice(VOCABULARY) + rng.choice(["", "", "", ",", ".", ".\n"]) for _ in range(n_words))


def odd_texts() -> list[str | None]:
    """NULL, empty, blank, one word, odd white space and characters, long words, repeats, a long text."""
    rng = random.Random(5)
    long = prose(rng, 30_000)
    return [None, "", "   \n\t", "word", "two words", "Ünïcödé Straße ÇA Ωμέγα 漢字かな 🎉 d'été", "a b c\x0bd\x1fe",
            "x" * 5000, "1234567890 3.14 -- && ## <|x|>", "İstanbul IS ΣΑΣ", "same line\nsame line\n\nsame line\n", long, long,
            *[prose(rng, n) for n in (3, 9, 10, 11, 60, 400)], *["repeated text of seven words in all"] * 5]


def odd_documents(spark, texts=None, **more):
    """A documents table with these texts, NULLs in other columns, and extra columns with the given values."""
    rows = [(i, t, None if i % 3 else "en", None if i % 2 else "s", None if t is None else len(t), *more.values())
            for i, t in enumerate(odd_texts() if texts is None else texts)]
    names = "".join(f", {name} string" for name in more)
    return spark.createDataFrame(rows, SCHEMA + names).repartition(3)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def crc32_of(ids: list[int]) -> int:
    return zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
