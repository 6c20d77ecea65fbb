"""Quality rules in a short-circuit cascade: cheap rules that reject much go first.

Each rule looks at measures of a text (words, symbols, repeated lines, ...),
which are computed only when a rule asks for them.  On a small sample every rule
is timed alone and its rejections are noted; the rules are then ordered by
rejections per second among the texts that the rules before them let pass.  A
text that one rule rejects is not shown to the next ones.  The order decides the
cost and which rule is named, never whether a text is kept.

Words are what stands between ASCII white space.  NULL and empty texts have no
words and fail the rule on few words.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.textbatch import (
    NOT_SPACE, TextBatch, byte_class, covered, mix, per_range, pieces, window_starts, windows)
from tessera.sources.tables import read_table

SAMPLE_ROWS = 2000
SAMPLE_PARTITIONS = 8
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER, _LOWER = byte_class((0x41, 0x5A)), byte_class((0x61, 0x7A))
_IN_LINE = ~byte_class((0x0A, 0x0A))
_NEW_CHARACTER = ~byte_class((0x80, 0xBF))


def _texts_of(first: np.ndarray) -> np.ndarray:
    """The text that each entry belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def _repeats(values: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries equal another one of their text, and which equal an earlier one."""
    keys = values ^ mix(texts.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(values), bool), np.zeros(len(values), bool)
    later[order[1:][same]] = True
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice, later


class Measures:
    """Measures of a batch of texts, one array entry per text, each computed when first asked for."""

    def __init__(self, batch: TextBatch):
        self.batch = batch

    @cached_property
    def _words(self):
        return self.batch.runs(NOT_SPACE)

    @cached_property
    def _word_hashes(self):
        return self.batch.hashes(*self._words[:2])

    @cached_property
    def _lines(self):
        """Non-empty lines that hold a word: their hashes and each text's first one."""
        starts, ends, first = self.batch.runs(_IN_LINE)
        words = self._words[0]
        has = np.searchsorted(words, ends) > np.searchsorted(words, starts)
        return self.batch.hashes(starts[has], ends[has]), np.concatenate([[0], np.cumsum(has)])[first]

    @cached_property
    def n_words(self):
        return np.diff(self._words[2])

    @cached_property
    def word_chars(self):
        data = self.batch.data
        return self.batch.count(NOT_SPACE[data] & _NEW_CHARACTER[data])

    @cached_property
    def n_symbols(self):
        return self.batch.count(_SYMBOLS[self.batch.data])

    @cached_property
    def n_lines(self):
        return np.diff(self._lines[1])

    @cached_property
    def n_dup_lines(self):
        hashes, first = self._lines
        return per_range(_repeats(hashes, _texts_of(first))[1], first)

    @cached_property
    def n_repeat_words(self):
        first = self._words[2]
        inside = np.flatnonzero(window_starts(first, 5))
        twice, _ = _repeats(windows(self._word_hashes, 5)[inside], _texts_of(first)[inside])
        return per_range(covered(inside[twice], 5, int(first[-1])), first)

    @cached_property
    def n_stutters(self):
        """Words equal to the one before them."""
        hashes, first = self._word_hashes, self._words[2]
        same = np.zeros(len(hashes), bool)
        same[1:] = hashes[1:] == hashes[:-1]
        same[first[:-1][first[:-1] < len(hashes)]] = False
        return per_range(same, first)

    @cached_property
    def n_capitals(self):
        return self.batch.count(_UPPER[self.batch.data])

    @cached_property
    def n_small(self):
        return self.batch.count(_LOWER[self.batch.data])


@dataclass(frozen=True)
class Rule:
    """A named rule; ``rejects`` says for each text of some measures whether it fails."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


BASE_RULES = (
    Rule("few_words", lambda m: m.n_words < 10),
    Rule("repeated_passages", lambda m: 100 * m.n_repeat_words > 20 * m.n_words),
)
RULES = BASE_RULES + (
    Rule("symbols", lambda m: 100 * m.n_symbols > 10 * m.n_words),
    Rule("word_length", lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 20 * m.n_words)),
    Rule("repeated_lines", lambda m: (m.n_dup_lines > 2) & (100 * m.n_dup_lines > 30 * m.n_lines)),
    Rule("stutter", lambda m: 100 * m.n_stutters > 10 * m.n_words),
    Rule("capitals", lambda m: 100 * m.n_capitals > 30 * (m.n_capitals + m.n_small)),
)
BASE_MEASURES = ("word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def cascade(batch: TextBatch, rules: list[Rule], measures: Measures | None = None) -> np.ndarray:
    """For each text the number of the rule that rejects it, or -1.

    Rejected texts leave the batch once they make up a fifth of it.
    """
    verdict = np.full(batch.rows, -1, np.int64)
    rows, open_ = np.arange(batch.rows), np.ones(batch.rows, bool)
    measures = measures or Measures(batch)
    for number, rule in enumerate(rules):
        rejected = rule.rejects(measures) & open_
        verdict[rows[rejected]] = number
        open_ &= ~rejected
        if not open_.any():
            break
        if open_.sum() < 0.8 * len(rows) and number + 1 < len(rules):
            left = np.flatnonzero(open_)
            rows, open_ = rows[left], np.ones(len(left), bool)
            batch = batch.take(left)
            measures = Measures(batch)
    return verdict


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejections per second on about ``sample_rows`` rows, the first ones of a few partitions."""
    share = -(-sample_rows // SAMPLE_PARTITIONS)

    def trial(batches):
        seconds, rejected, left = np.zeros(len(rules)), [], share
        for batch in batches:
            for _, _, texts in pieces(batch.column(0).slice(0, left)):
                verdicts = []
                for k, rule in enumerate(rules):
                    began = time.perf_counter()
                    verdicts.append(rule.rejects(Measures(TextBatch(texts.data, texts.offsets))))
                    seconds[k] += time.perf_counter() - began
                rejected.append(np.array(verdicts))
            left -= batch.num_rows
            if left <= 0:
                break
        if rejected:
            rejected = np.concatenate(rejected, axis=1)
            yield pa.RecordBatch.from_pydict({
                "rows": [rejected.shape[1]], "seconds": [seconds.tolist()],
                "rejected": [[np.packbits(row).tobytes() for row in rejected]]})

    # Each partition answers with one row, and no more partitions are asked than it takes.
    found = docs.select(F.col("text").cast("string")).mapInArrow(
        trial, "rows long, seconds array<double>, rejected array<binary>").take(SAMPLE_PARTITIONS)
    if not found:
        return list(rules)
    seconds = np.sum([r.seconds for r in found], axis=0)
    rejected = np.concatenate([
        np.array([np.unpackbits(np.frombuffer(b, np.uint8), count=r.rows) for b in r.rejected]) for r in found], axis=1)
    order, open_, left = [], np.ones(rejected.shape[1], bool), list(range(len(rules)))
    while left:
        best = max(left, key=lambda k: ((rejected[k] & open_).sum() / seconds[k], -seconds[k]))
        order.append(best)
        open_ &= rejected[best] == 0
        left.remove(best)
    return [rules[k] for k in order]


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, measured: tuple[str, ...] = (),
                sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Keep the columns of ``docs`` but text, and add kept, rejected_by and the asked-for measures of every text.

    rejected_by names the first rule of the cascade that a text fails, or is NULL.
    """
    ordered = order_rules(docs, rules, sample_rows)
    names = np.array([rule.name for rule in ordered] + [None], object)
    new = {"kept": "boolean", "rejected_by": "string", **{m: "long" for m in measured}}
    rest = [c for c in docs.columns if c != "text" and c not in new]
    source = docs.select(*rest, F.col("text").cast("string"))
    schema = source.drop("text").select("*", *[F.lit(None).cast(t).alias(n) for n, t in new.items()]).schema

    def judge(batches):
        for table in batches:
            out = {name: [] for name in new}
            for _, _, texts in pieces(table.column(len(rest))):
                measures = Measures(texts)
                for name in measured:
                    out[name].append(getattr(measures, name))
                verdict = cascade(texts, ordered, measures)
                out["kept"].append(verdict < 0)
                out["rejected_by"].append(names[verdict])
            added = [pa.array(np.concatenate(v) if v else [], {"boolean": pa.bool_(), "string": pa.string()}.get(
                new[n], pa.int64())) for n, v in out.items()]
            yield pa.RecordBatch.from_arrays(table.columns[:-1] + added, rest + list(new))

    return source.mapInArrow(judge, schema)


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The base measures of every document, whether it fails a base rule, and the cascade's verdict."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    judged = apply_rules(docs, measured=("n_words", *BASE_MEASURES))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", "n_words", *BASE_MEASURES, failed.alias("base_failed"), "kept", "rejected_by")
