"""Token ids of whole texts from a tokenizer file, remembered word by word where its rules allow.

The default tokenizer drops white space and treats every white-space separated
word on its own, so a text's ids are its words' ids end to end.  Each task
remembers the ids of the words it has met in a hash table of NumPy arrays and
calls the tokenizer only for new ones, many times faster than encoding every text
in full.  Texts are encoded in full for tokenizers with any other rules.
"""

from __future__ import annotations

import json
import os

import numpy as np

from tessera.llm.textbatch import NOT_SPACE, TextBatch, per_range

SLOT_BITS = 22
POOL_IDS = 12_000_000
_loaded: dict[int, WordTokenizer] = {}

# Kinds of lower-case bytes: letters, digits, other ASCII.
_LETTER, _DIGIT, _OTHER = 0, 1, 2
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[0x61:0x7B] = _LETTER
_KIND[0x41:0x5B] = _LETTER
_KIND[0x80:] = _LETTER
_KIND[0x30:0x3A] = _DIGIT
# First bytes of two-byte Latin and Cyrillic letters.  Words with other characters beyond ASCII are
# encoded on their own, as are those with an apostrophe, which may begin a part of its own, a
# multiplication or division sign, a dotted capital I, or the beginning of a special token.
_LEADS = np.isin(np.arange(256), [0xC3, 0xC4, 0xC5, 0xD0, 0xD1])
_ODD_ASCII = np.arange(256) == 0x27
_ODD = (np.arange(256) >= 0x80) & ~_LEADS | _ODD_ASCII
_ODD_PAIRS = ((0xC3, 0x97), (0xC3, 0xB7), (0xC4, 0xB0), (0x3C, 0x7C))
# Byte-level vocabularies write every byte as one printable character: itself, or the next one from 256 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_LETTERS = dict(zip([b for b in range(256) if b not in _PRINTABLE], range(256, 512)))

# The rules that encoding word by word is written for.
_WORD_RULES = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
         "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}}


def _word_by_word(definition: str) -> bool:
    """Whether a text's ids are its words' ids by the rules above, and special tokens are written as expected."""
    rules = json.loads(definition)
    return all(rules.get(part) == rule for part, rule in _WORD_RULES.items()) and rules["model"]["type"] == "BPE" and all(
        token["content"].startswith("<|") and token["content"] == "".join(token["content"].lower().split())
        and not (token["lstrip"] or token["rstrip"] or token["single_word"] or token["normalized"])
        for token in rules.get("added_tokens") or [])


def default_tokenizer() -> str:
    """The word tokenizer in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_definition(path: str | None = None) -> str:
    """A tokenizer file's content, which travels with the tasks so that executors need no copy of the file."""
    with open(path or default_tokenizer(), encoding="utf-8") as file:
        return file.read()


class WordTokenizer:
    """Encodes batches of texts; holds a bounded table of the words met so far.

    A slot of the table keeps the last word that fell into it, and the table is
    emptied when its ids outgrow ``POOL_IDS``.  Neither changes the ids.
    """

    def __init__(self, definition: str, plain_text: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = plain_text
        # A file may ask for cut or padded texts; here every text has all its ids and no others.
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.word_by_word = _word_by_word(definition)
        self._empty()

    def _empty(self) -> None:
        self.keys = np.zeros(1 << SLOT_BITS, np.uint64)
        self.places = np.zeros(1 << SLOT_BITS, np.int32)
        self.sizes = np.zeros(1 << SLOT_BITS, np.int32)
        self.pool, self.used = np.zeros(1 << 16, np.uint32), 0

    def _keep(self, ids: np.ndarray) -> int:
        while self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros(len(self.pool), np.uint32)])
        self.pool[self.used:self.used + len(ids)] = ids
        self.used += len(ids)
        return self.used - len(ids)

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _learn(self, texts: TextBatch, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode new words; returns where each word's ids lie in the pool and how many they are."""
        places, sizes = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        joined, begin = _gather(texts.data, starts, ends)
        odd = _ODD[joined]
        odd[1:] &= ~_LEADS[joined[:-1]] | _ODD_ASCII[joined[1:]]
        for first, second in _ODD_PAIRS:
            odd[:-1] |= (joined[:-1] == first) & (joined[1:] == second)
        alone = per_range(odd, begin) > 0
        if alone.any():
            for i in np.flatnonzero(alone).tolist():
                ids = self._whole(joined[begin[i]:begin[i + 1]].tobytes().decode())
                places[i], sizes[i] = self._keep(ids), len(ids)
        plain = np.flatnonzero(~alone)
        joined, begin = _gather(joined, begin[:-1][plain], begin[1:][plain])
        # The tokenizer takes words apart into runs of letters, single digits and runs of other characters.
        kind = _KIND[joined]
        part = np.ones(len(joined), bool)
        part[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
        part[begin[:-1]] = True
        cuts = np.append(np.flatnonzero(part), len(joined))
        text = joined.tobytes().decode().lower().encode().decode("latin-1")
        known, ids, counts = {}, [], []
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            piece = text[a:b]
            found = known.get(piece)
            if found is None:
                found = known[piece] = [token.id for token in self.tokenizer.model.tokenize(
                    piece if piece.isascii() and piece.isprintable() else piece.translate(_BYTE_LETTERS))]
            ids += found
            counts.append(len(found))
        at = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)[np.searchsorted(cuts, begin)]
        places[plain], sizes[plain] = self._keep(np.array(ids, np.uint32)) + at[:-1], np.diff(at)
        return places, sizes

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a batch of texts end to end, and where each text's ids begin (one more entry than texts)."""
        if not self.word_by_word:
            ids = [self._whole(texts.data[a:b].tobytes().decode())
                   for a, b in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())]
            return (np.concatenate([np.zeros(0, np.uint32), *ids]),
                    np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int64))
        if b"<|" not in texts.data.tobytes():  # special tokens are written in one case only
            texts = texts.lowered()
        if self.used > POOL_IDS:
            self._empty()
        starts, ends, first = texts.runs(NOT_SPACE)
        hashes = texts.hashes(starts, ends)
        slots = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        places, sizes = self.places[slots], self.sizes[slots]
        missing = np.flatnonzero(self.keys[slots] != hashes)
        if len(missing):
            new, which, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            at = missing[which]
            place, size = self._learn(texts, starts[at], ends[at])
            self.keys[slots[at]], self.places[slots[at]], self.sizes[slots[at]] = new, place, size
            places[missing], sizes[missing] = place[back], size[back]
        begin = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.pool[np.repeat(places - begin[:-1], sizes) + np.arange(begin[-1])]
        return ids, begin[first]


def _gather(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges copied end to end, and where each begins (one more entry than ranges)."""
    begin = np.concatenate([[0], np.cumsum(ends - starts)])
    return data[np.repeat(starts - begin[:-1], ends - starts) + np.arange(begin[-1])], begin


def word_tokenizer(definition: str, plain_text: bool = False) -> WordTokenizer:
    """This Python worker's tokenizer for a definition, kept from task to task.

    With ``plain_text``, the names of special tokens in a text are text like any
    other, so a text can't hold an end-of-document id.
    """
    key = hash((definition, plain_text))
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = WordTokenizer(definition, plain_text)
    return _loaded[key]
