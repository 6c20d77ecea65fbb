"""Texts made to look alike, rows without ids of their own, clashing column names, and values that stay apart."""

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tessera.llm.decontaminate import mark_contamination
from tessera.llm.pseudonyms import pseudonym_key, pseudonymise
from tessera.llm.quality_model import keep_good_documents
from tessera.llm.quality_rules import Measures
from tessera.llm.simhash import keep_one_of_each_group
from tessera.llm.textbatch import NOT_SPACE, pieces
from tests.llm.texts import SCHEMA, prose


def test_words_built_to_share_a_polynomial_hash_differ():
    # Two words that every polynomial hash modulo a power of two confuses.
    signs = [bin(i).count("1") % 2 for i in range(1024)]
    one, other = ("".join("ab"[bit ^ flip] for bit in signs) for flip in (0, 1))
    (_, _, batch), = pieces(pa.array([f"{one} {other}\n{one} x", f"{other}\n{one}\n{other}", "word" * 200 + " " + "word" * 200]))
    starts, ends, first = batch.runs(NOT_SPACE)
    hashes = batch.hashes(starts, ends)
    assert hashes[0] == hashes[2] == hashes[5] != hashes[1] == hashes[4] == hashes[6] and hashes[7] == hashes[8]
    assert Measures(batch).n_dup_lines.tolist() == [0, 1, 0]


def test_hashes_tell_ranges_of_all_lengths_apart():
    rng = random.Random(1)
    words = list({"".join(rng.choice("ab") for _ in range(rng.choice([1, 7, 8, 9, 16, 17, 255, 256, 257]))) for _ in range(3000)})
    (_, _, batch), = pieces(pa.array([" ".join(words), " ".join(words[::-1])]), 1 << 30)
    starts, ends, first = batch.runs(NOT_SPACE)
    hashes = batch.hashes(starts, ends)
    assert len(np.unique(hashes)) == len(words) and (hashes[:len(words)] == hashes[len(words):][::-1]).all()


def test_documents_are_kept_by_row(spark):
    rng = random.Random(3)
    a, b, c = (prose(rng, 300) for _ in range(3))
    rows = [(1, a), (1, b), (2, c), (None, c), (None, a + " more"), (None, None), (None, ""), (7, b)]
    docs = spark.createDataFrame([(i, t, None, None, None, "clash", "clash") for i, t in rows], SCHEMA + ", _row string, __row string")
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    texts = sorted(r.text or "" for r in kept.collect())
    assert texts in (sorted([a, b, c, ""]), sorted([a, a + " more", b, c, ""]))
    assert [r.doc_id for r in kept.where(F.col("text") == c).collect()] == [2]


def test_poor_documents_go_whatever_their_id(spark):
    rng = random.Random(4)
    poor = lambda: prose(rng, 80).upper().replace(" ", "## ")
    rows = [(i, poor() if i % 3 == 0 else prose(rng, 80)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)], "doc_id long, quality int")
    more = [(None, poor()), (None, prose(rng, 80)), (1, poor())]
    docs = spark.createDataFrame([(i, t, None, None, None, "clash") for i, t in rows + more], SCHEMA + ", _poor string")
    kept = {r.text for r in keep_good_documents(docs, labels).collect()}
    assert more[1][1] in kept and not {more[0][1], more[2][1]} & kept


def test_blocks_of_the_benchmark_find_what_one_pass_finds(spark):
    rng = random.Random(5)
    items = [prose(rng, 30) for _ in range(12)]
    texts = [" ".join([prose(rng, 20), *rng.sample(items, rng.randrange(3)), prose(rng, 5)]) for _ in range(40)] + [None, ""]
    docs = spark.createDataFrame([(i % 30, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, _row string")
    benchmark = spark.createDataFrame([(str(i), t) for i, t in enumerate(items)], "item_id string, text string")
    once, often = (sorted(mark_contamination(docs, benchmark, block_bytes=size).collect(), key=str) for size in (1 << 20, 500))
    assert once == often and any(len(r.item_ids) > 1 for r in once)


def test_short_addresses_and_valid_numbers_stay_apart(spark):
    names = spark.range(30_000).select(F.concat(F.lit("u"), "id", F.lit("@example.org")).alias("text"))
    assert pseudonymise(names, "k").distinct().count() == 30_000
    # Made-up numbers of the valid form.
    numbers = spark.range(3000).select(F.format_string("%03d-%02d-%04d", F.col("id") % 665 + 1, F.col("id") % 99 + 1, F.col("id") + 1).alias("text"))
    made = [r.text for r in pseudonymise(numbers, "k").collect()]
    assert len(set(made)) == 3000 and all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", m) for m in made)


def test_without_a_setting_the_key_is_random_and_lasts(spark):
    assert pseudonym_key(spark) == pseudonym_key(spark) and len(pseudonym_key(spark)) == 64
