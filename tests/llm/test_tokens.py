"""Token ids, framed token files, packing and the separator scan, each against the tokenizer's own ids."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm import frames
from tessera.llm.frames import FrameReader, FrameWriter, read_documents, read_token_files, write_token_files
from tessera.llm.packing import combinations, nonnegative_least_squares, pack_documents, pack_lengths
from tessera.llm.textbatch import pieces
from tessera.llm.token_counts import count_document_tokens, list_token_files
from tessera.llm.tokens import default_tokenizer, read_definition, word_tokenizer
from tests.llm.texts import crc32_of, odd_documents, odd_texts


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def ids_of(texts, path=None):
    out = []
    for _, _, batch in pieces(pa.array(texts, pa.string())):
        ids, bounds = word_tokenizer(read_definition(path)).encode(batch)
        out += [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
    return out


def test_ids_of_odd_texts(plain):
    texts = odd_texts() + ["<|endoftext|> in a text", "it's we'LL they're l'été", "a1b22c333", "É÷È×", "xİy", "Łódź Дом"]
    assert ids_of(texts) == [plain(t) for t in texts]


def test_ids_from_a_tokenizer_with_other_rules(tmp_path):
    texts = odd_texts() + ["Two  Spaces and CAPITALS\n", "<|endoftext|> in a text"]
    path = os.path.join(os.path.dirname(default_tokenizer()), "byte_bpe_50k.json")
    other = Tokenizer.from_file(path)
    want = [other.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert ids_of(texts, path) == want
    other.enable_truncation(3)
    other.save(str(tmp_path / "cut.json"))
    assert ids_of(texts, str(tmp_path / "cut.json")) == want
    assert word_tokenizer(read_definition()).word_by_word


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(max_size=30), max_size=4))
def test_ids_of_any_text(texts):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    assert ids_of(texts) == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_token_files_round_trip(spark, tmp_path, plain):
    texts = odd_texts()
    folder = f"file://{tmp_path}/files"
    files = write_token_files(odd_documents(spark, texts, path="clashes"), folder, end_id=2)
    rows = sorted(read_token_files(files).collect())
    start = 0
    for row, text in zip(rows, texts, strict=True):
        ids = plain(text) + [2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), crc32_of(ids))
        start += len(ids)
    wanted = {r.doc_id: r.ids for r in read_documents(spark, folder, [0, 5, 11]).collect()}
    assert wanted == {i: plain(texts[i]) + [2] for i in (0, 5, 11)}


def test_token_files_hold_documents_without_id(spark, tmp_path, plain):
    docs = spark.createDataFrame([(0, "zero"), (None, "river stone"), (-5, "below"), (None, None)], "doc_id long, text string")
    folder = f"file://{tmp_path}/files"
    rows = sorted(read_token_files(write_token_files(docs, folder, end_id=2)).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, None, -5, 0]
    found = [(r.doc_id, r.ids) for r in read_documents(spark, folder, [None]).collect()]
    assert sorted(found, key=lambda f: len(f[1])) == [(None, [2]), (None, plain("river stone") + [2])]
    assert [r.ids for r in read_documents(spark, folder, [0]).collect()] == [plain("zero") + [2]]


def test_token_files_of_an_empty_table(spark, tmp_path):
    files = write_token_files(odd_documents(spark).limit(0), f"file://{tmp_path}/none", end_id=2)
    assert read_token_files(files).count() == 0


def test_reader_fetches_only_frames_it_needs_and_notices_damage(tmp_path, monkeypatch):
    path = tmp_path / "some.zst"
    with open(path, "wb") as file:
        writer = FrameWriter(file, frame_bytes=400)
        for i in range(20):
            writer.add(i, np.full(100 + i, i, np.uint32))
        assert writer.close() == sum(100 + i for i in range(20))
    reader, fetched = FrameReader(str(path)), []
    monkeypatch.setattr(reader, "frame", lambda k, f=reader.frame: fetched.append(k) or f(k))
    assert [(i, ids.tolist()) for i, ids in reader.read({7})] == [(7, [7] * 107)]
    assert fetched == [7]
    raw = bytearray(path.read_bytes())
    table = frames._FRAMES.itemsize * 20 + frames._DOCUMENTS.itemsize * 20 + frames._FOOTER.size
    raw[len(raw) - table + 8] ^= 1  # made up for this test: one flipped bit in the first frame's checksum
    path.write_bytes(raw)
    with pytest.raises(ValueError, match="damaged"):
        list(FrameReader(str(path)).read({0}))


def test_packing_holds_every_id_once(spark, plain):
    texts = odd_texts() * 4
    rows = pack_documents(odd_documents(spark, texts), end_id=1).collect()
    documents, sequences = {}, {}
    for r in rows:
        documents.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(texts):
        own, ids = sorted(documents[i], key=lambda r: r.start), plain(text) + [1]
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == ids
        at = 0
        for r in own:
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), crc32_of(ids[at:at + r.length]))
            at += r.length
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048


def test_packing_leaves_little_padding():
    rng = np.random.default_rng(4)
    lengths = np.minimum(rng.lognormal(6, 1, 20_000).astype(int) + 1, 2048)
    groups = pack_lengths(lengths, 2048)
    assert sorted(i for g in groups for i in g) == list(range(len(lengths)))
    assert max(lengths[g].sum() for g in groups) <= 2048
    assert lengths.sum() / (2048 * len(groups)) > 0.98


def test_least_squares_is_optimal():
    rng = np.random.default_rng(9)
    for table in (rng.normal(size=(12, 7)), combinations(8)):
        target = rng.uniform(0, 10, len(table))
        x = nonnegative_least_squares(table, target)
        slope = table.T @ (target - table @ x)
        assert (x >= 0).all() and (slope < 1e-6).all() and np.abs(slope[x > 0]).max() < 1e-6


@pytest.mark.parametrize("block", [1, 3, 7, 1000])
def test_separator_scan(spark, tmp_path, block):
    rng, want = random.Random(block), []
    contents = [[], [9], [1, 2], [9, 9, 9], [rng.choice([1, 2, 3, 9]) for _ in range(60)], [5] * 40 + [9], [9] + [5] * 40]
    for name, ids in enumerate(contents):
        np.array(ids, "<u2").tofile(os.path.join(tmp_path, f"{name}.bin"))
        start = document = 0
        for at in [i for i, v in enumerate(ids) if v == 9]:
            want.append((f"{name}.bin", document, start, at - start, True))
            start, document = at + 1, document + 1
        if start < len(ids):
            want.append((f"{name}.bin", document, start, len(ids) - start, False))
    got = count_document_tokens(list_token_files(spark, str(tmp_path)), end_id=9, block_ids=block).collect()
    assert sorted((r.path.rsplit("/", 1)[1], *r[1:]) for r in got) == sorted(want)
