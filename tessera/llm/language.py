"""Language identification, word first: known words speak for themselves, others through their letters.

For every language the model holds the log frequency of words and of character
n-grams.  A known word adds its log frequencies to the languages' totals.  An
unseen word falls back to the longest character n-grams of it that are known,
from ``LONGEST`` characters down to one.  The language with the highest total
wins; its share among the totals' exponentials is the score.

Counts come from about ``FIT_ROWS`` labelled documents at most, whole texts each,
an equal share per language; that bounds the model, which travels to every task.
Of a language with fewer documents than its share all are used.
NULL texts and texts without any letter are ``und`` with score 0; so is every
text if no document is labelled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.quality_model import held_out
from tessera.llm.textbatch import TextBatch, byte_class, mix, pieces
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

FIT_ROWS = 10_000
LONGEST = 5
_LETTERS = byte_class((0x61, 0x7A), (0x80, 0xFF))
_NEW_CHARACTER = ~byte_class((0x80, 0xBF))


def character_grams(texts: TextBatch, starts: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` characters in some words, and the word that each belongs to."""
    characters = np.append(np.flatnonzero(_NEW_CHARACTER[texts.data]), len(texts.data))
    low, high = np.searchsorted(characters, starts), np.searchsorted(characters, ends)
    counts = np.maximum(high - low - size + 1, 0)
    word = np.repeat(np.arange(len(starts)), counts)
    at = np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts) + low[word]
    return texts.hashes(characters[at], characters[at + size]) + np.uint64(size), word


@dataclass
class LanguageModel:
    """Log frequencies per language (columns) of the known words and n-grams (rows, in order of their hashes)."""

    languages: list[str]
    keys: list[np.ndarray]
    logs: list[np.ndarray]

    def find(self, order: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row of each hash among the words (order 0) or n-grams, and whether it is known."""
        keys = self.keys[order]
        if not len(keys):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        row = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        return row, keys[row] == hashes

    def totals(self, texts: TextBatch) -> np.ndarray:
        """Summed log frequencies: a row per text, a column per language."""
        starts, ends, first = texts.runs(_LETTERS)
        _, which, back = np.unique(texts.hashes(starts, ends), return_index=True, return_inverse=True)
        starts, ends = starts[which], ends[which]
        row, known = self.find(0, texts.hashes(starts, ends))
        scores = np.zeros((len(which), len(self.languages)))
        scores[known] = self.logs[0][row[known]]
        left = np.flatnonzero(~known)
        for size in range(LONGEST, 0, -1):
            if not len(left):
                break
            grams, word = character_grams(texts, starts[left], ends[left], size)
            row, known = self.find(size, grams)
            row, word = row[known], word[known]
            hits = np.bincount(word, minlength=len(left))
            for column in range(len(self.languages)):
                sums = np.bincount(word, self.logs[size][row, column], len(left))
                scores[left, column] = sums / np.maximum(hits, 1)
            left = left[hits == 0]
        sums = np.vstack([np.zeros(len(self.languages)), np.cumsum(scores[back], axis=0)])
        return sums[first[1:]] - sums[first[:-1]]

    def predict(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Number of the likeliest language and its score, per text."""
        totals = self.totals(texts)
        share = np.exp(totals - totals.max(axis=1, keepdims=True))
        return totals.argmax(axis=1), 1 / share.sum(axis=1)


def fit_language_model(docs: DataFrame, fit_rows: int = FIT_ROWS) -> LanguageModel:
    """Learn from the columns text and lang of ``docs``; rows without a lang are left out."""
    labelled = docs.where("lang is not null")
    per_language = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(per_language)
    bound = F.lit(0)
    for name, rows_ in per_language.items():
        share = min(1.0, fit_rows / len(languages) / rows_)
        bound = F.when(F.col("lang") == name, F.lit(int(share * (1 << 30)))).otherwise(bound)
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < bound)
    number = {name: k for k, name in enumerate(languages)}
    schema = pa.schema([("size", pa.int64()), ("hash", pa.int64()), ("language", pa.int64()), ("n", pa.int64())])

    def count(batches):
        for batch in batches:
            spoken = np.array([number[v] for v in batch.column(1).to_pylist()], np.int64)
            for low, high, texts in pieces(batch.column(0)):
                starts, ends, first = texts.runs(_LETTERS)
                language = np.repeat(spoken[low:high], np.diff(first))
                hashes = texts.hashes(starts, ends)
                _, which, times = np.unique(hashes ^ mix(language.astype(np.uint64) + np.uint64(1)),
                                            return_index=True, return_counts=True)
                starts, ends, language = starts[which], ends[which], language[which]
                yield rows(0, hashes[which], language, times)
                for size in range(1, LONGEST + 1):
                    grams, word = character_grams(texts, starts, ends, size)
                    _, at, back = np.unique(grams ^ mix(language[word].astype(np.uint64) + np.uint64(1)),
                                            return_index=True, return_inverse=True)
                    yield rows(size, grams[at], language[word[at]], np.bincount(back, times[word], len(at)))

    def rows(size, hashes, language, times):
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(hashes), size)), pa.array(hashes.view(np.int64)), pa.array(language),
             pa.array(times.astype(np.int64))], schema=schema)

    counted = cut_lineage(chosen.select(F.lower("text").alias("text"), "lang").mapInArrow(
        count, "size long, hash long, language long, n long").groupBy("size", "hash", "language").agg(F.sum("n").alias("n")))
    keys, logs = [], []
    for size in range(LONGEST + 1):
        own = counted.where(F.col("size") == size).select("hash", F.col("language").cast("short"), "n").toPandas()
        found, row = np.unique(own["hash"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
        table = np.full((len(found), len(languages)), 0.5)
        table[row, own["language"].to_numpy(np.int64)] += own["n"].to_numpy()
        keys.append(found)
        logs.append(np.log(table / table.sum(axis=0)) if len(found) else table)
    return LanguageModel(languages, keys, logs)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def identify(batches):
        model = shared.value
        names = np.array([*model.languages, "und"], object)
        for batch in batches:
            which, scores = np.full(batch.num_rows, len(model.languages)), np.zeros(batch.num_rows)
            if model.languages:
                for low, high, texts in pieces(batch.column(1)):
                    which[low:high], scores[low:high] = model.predict(texts)
            silent = ~batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            which[silent], scores[silent] = len(model.languages), 0.0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[which], pa.string()), pa.array(scores)], schema=schema)

    return docs.select(
        F.col("doc_id").cast("long"), F.lower("text").alias("text"),
        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("speaks")).mapInArrow(
        identify, "doc_id long, lang_pred string, score double")


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents outside the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = fit_language_model(docs.where(~held_out(F.col("doc_id"), 4, 2)))
    return identify_language(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "lang_pred", "score")
