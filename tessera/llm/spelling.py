"""Spelling variants: words one edit apart, grouped under their most frequent form.

Finding the neighbours.  A word is marked with a terminator and rotated, so that
any place in it can come last.  ``colour`` read from behind its second letter is
``lour$c`` followed by the ``o`` that was skipped.  Words that differ in one
replaced character share everything before it, and a word that lacks the
character is that shared part itself.  Sorted rotations therefore bring all
neighbours of one kind together: the words below one prefix, each with another
skipped character.  Such a group has at most as many members as the alphabet has
letters, however large the corpus is.  An inserted or deleted character inside a
run of equal ones could be any of the run; only the first one counts.

Rotations of words of over ``LONG`` characters are named by a hash of their two
parts, which is carried from place to place, so that a word of a million letters
costs a million short rows and not a million copies.

Choosing the form.  A word's form is its most frequent neighbour, if that is at
least ``RATIO`` times as frequent.  Frequency grows along a chain of forms, which
is therefore short, and ends in the word's root.

NULL and wordless texts have no words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.textbatch import PIECE_BYTES
from tessera.session import cut_lineage, run_folder
from tessera.sources.tables import write_parquet

SHORTEST = 7
FEWEST = 2
RATIO = 10
LONG = 64
END = b"$"
_MODULUS = (1 << 127) - 1
_BASE = 0x5DEECE66D1F3A9B7C2E84F6095B1D37
_BASE_INVERSE = pow(_BASE, -1, _MODULUS)


def letter_runs(text: str, shortest: int) -> Iterator[list[bytes]]:
    """Runs of the letters A-Z, a-z and U+00C0 to U+00FF in Latin-1, A-Z in lower case, part by part of a long text."""
    letters = text.encode("latin-1", "replace")
    wanted = re.compile(rb"[A-Za-z\xc0-\xff]{%d,}" % shortest)
    other, at = re.compile(rb"[^A-Za-z\xc0-\xff]"), 0
    while at < len(letters):
        stop = other.search(letters, at + PIECE_BYTES)
        end = stop.start() if stop else len(letters)
        yield [run.lower() for run in wanted.findall(letters, at, end)]
        at = end


def count_words(docs: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST) -> DataFrame:
    """word (in Latin-1 bytes) and n, its occurrences in all texts, for words long and frequent enough."""
    schema = pa.schema([("word", pa.binary()), ("n", pa.int64())])

    def rows(counts):
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()))], schema=schema)

    def count(batches):
        total = Counter()
        for batch in batches:
            for text in batch.column(0):
                for runs in letter_runs(text.as_py() or "", shortest):
                    total.update(runs)
                if len(total) > 1 << 19:
                    yield rows(total)
                    total = Counter()
        yield rows(total)

    return docs.select(F.col("text").cast("string")).mapInArrow(
        count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def word_name(word: bytes) -> bytes:
    """What stands for a word in rows that are not to repeat it: the word, or a digest of a long one."""
    return word if len(word) <= LONG else b"\0" + sha256(word).digest()


def rotations(word: bytes) -> tuple[list[bytes], list[int]]:
    """All rotations that end in a skipped character, as the part before it and the character.

    The rotations of the whole word follow, with nothing skipped (0).
    """
    n = len(word)
    twice = word + END + word
    skipped = [*word, *[0] * (n + 1)]
    if n <= LONG:
        return [twice[i + 1:i + 1 + n] for i in range(n)] + [twice[i:i + 1 + n] for i in range(n + 1)], skipped
    head, power, tail = 0, pow(_BASE, n - 1, _MODULUS), 0
    for letter in word:
        tail = (tail * _BASE + letter) % _MODULUS
    without, whole = [], []
    for i, letter in enumerate(word):
        whole.append(_part_names(i, head, n, tail, word[i - 1:i]))
        tail = (tail - letter * power) % _MODULUS
        without.append(_part_names(i, head, n - 1, tail, word[i - 1:i]))
        head, power = (head * _BASE + letter) % _MODULUS, power * _BASE_INVERSE % _MODULUS
    whole.append(_part_names(n, head, n, tail, word[-1:]))
    if n == LONG + 1:
        without = [twice[i + 1:i + 1 + n] for i in range(n)]
    return without + whole, skipped


def _part_names(at: int, head: int, length: int, tail: int, last: bytes) -> bytes:
    """A short name of a rotation: place, length and hashes of both parts, ending like the rotation itself."""
    parts = b"%d %d %d %d" % (at, length, head, tail)
    return b"\0" + blake2b(parts, digest_size=16).digest() + (last or END)


def _spell(prefix: bytes, skipped: int) -> bytes:
    """The word of a rotation."""
    at = prefix.index(END)
    return prefix[at + 1:] + (bytes([skipped]) if skipped else b"") + prefix[:at]


def group_neighbours(prefix: bytes, members: list[tuple[int, int, bytes | None]]) -> Iterator[tuple[bytes, int, int, bytes]]:
    """For each word of one prefix: the word, how many neighbours it has here, and the most frequent one of them.

    Members are a skipped character, the word's count, and its name if it cannot
    be spelt from the prefix.
    """
    named = [(-n, skipped, name or _spell(prefix, skipped)) for skipped, n, name in members]
    replaced = sorted(m for m in named if m[1])
    for place, (_, skipped, word) in enumerate(replaced):
        if len(replaced) > 1:
            best = replaced[place == 0]
            yield word, len(replaced) - 1, -best[0], best[2]
    longer = [m for m in replaced if m[1] != prefix[-1]]
    for count, _, word in [m for m in named if not m[1]]:
        if longer:
            yield word, len(longer), -longer[0][0], longer[0][2]
        for _, _, other in longer:
            yield other, 1, -count, word


def find_neighbours(words: DataFrame) -> DataFrame:
    """word, n_near, and near with its count near_n: partial results that add up to each word's neighbours.

    ``words`` has the columns word and n.  Words are named as by ``word_name``.
    """
    turned = pa.schema([("prefix", pa.binary()), ("skipped", pa.int16()), ("n", pa.int64()), ("name", pa.binary())])
    found = pa.schema([("word", pa.binary()), ("n_near", pa.int64()), ("near_n", pa.int64()), ("near", pa.binary())])

    def rotate(batches):
        def rows():
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, turned.types)], schema=turned)

        columns = [[], [], [], []]
        for batch in batches:
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                prefixes, skipped = rotations(word)
                columns[0] += prefixes
                columns[1] += skipped
                columns[2] += [n] * len(prefixes)
                columns[3] += [None if len(word) <= LONG else word_name(word)] * len(prefixes)
                if len(columns[0]) > 1 << 16:
                    yield rows()
                    columns = [[], [], [], []]
        yield rows()

    def scan(batches):
        def neighbours(table):
            prefix = table.column(0)
            same = pc.equal(prefix.slice(1), prefix.slice(0, len(prefix) - 1)).to_numpy(zero_copy_only=False)
            shared = np.flatnonzero(np.append(same, False) | np.insert(same, 0, False))
            part = [column.to_pylist() for column in table.take(pa.array(shared)).columns]
            out = [row for key, group in groupby(zip(*part), lambda row: row[0])
                   for row in group_neighbours(key, [row[1:] for row in group])]
            return pa.RecordBatch.from_arrays(
                [pa.array([row[k] for row in out], kind) for k, kind in enumerate(found.types)], schema=found)

        waiting = None
        for batch in batches:
            table = pa.RecordBatch.from_arrays(batch.columns, schema=turned)
            if waiting is not None:
                table = pa.Table.from_batches([waiting, table]).combine_chunks().to_batches()[0]
            # The last prefix of a batch may go on in the next one.
            cut = pc.index(table.column(0), table.column(0)[-1]).as_py() if table.num_rows else 0
            if cut:
                yield neighbours(table.slice(0, cut))
            waiting = table.slice(cut)
        if waiting is not None and waiting.num_rows:
            yield neighbours(waiting)

    return words.select("word", "n").mapInArrow(rotate, "prefix binary, skipped short, n long, name binary").repartition(
        "prefix").sortWithinPartitions("prefix").mapInArrow(scan, "word binary, n_near long, near_n long, near binary")


def follow_forms(forms: DataFrame) -> DataFrame:
    """word and root for every row word, form: the end of the chain of forms, found in steps of doubling length."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def group_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """word, form, root, n, n_near and form_n for a table of distinct words (Latin-1 bytes) and their counts n.

    Among neighbours of equal frequency the first in code-point order wins.  A
    word without a frequent enough neighbour has no form and is its own root.
    """
    words = words.sparkSession.read.parquet(write_parquet(words.select("word", "n"), run_folder(words.sparkSession, "words")))
    near = find_neighbours(words)
    long = words.where(F.length("word") > LONG).select(
        F.concat(F.lit(b"\0"), F.unhex(F.sha2("word", 256))).alias("name"), F.col("word").alias("spelt"))
    if not long.isEmpty():
        for column in ("word", "near"):
            near = near.join(long, F.col(column) == F.col("name"), "left").withColumn(
                column, F.coalesce("spelt", column)).drop("name", "spelt")
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    best = best.select("word", "n_near", (-F.col("best.less")).alias("form_n"), F.col("best.near").alias("form"))
    frequent = F.coalesce(F.col("form_n") >= ratio * F.col("n"), F.lit(False))
    chosen = words.join(best, "word", "left").withColumn("frequent", frequent)
    chosen = cut_lineage(chosen.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                       *[F.when(F.col("frequent"), F.col(c)).alias(c) for c in ("form", "form_n")]))
    roots = follow_forms(chosen.where("form is not null"))
    read = lambda name: F.decode(F.col(name), "ISO-8859-1").alias(name)
    return chosen.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word")).select(
        read("word"), read("form"), read("root"), "n", "n_near", "form_n")
