"""Packing token sequences: fill fixed windows with pieces of documents, with little padding.

Whole windows are cut from the front of long documents.  What remains of each
document is shorter than a window; its length is rounded up to a multiple of a
grid step.  All combinations of at most three grid lengths that fill a window
exactly are enumerated, and non-negative least squares finds how often to use
each so that together they use up the histogram of lengths.  The repeat counts
are rounded down, and the pieces they leave over are packed greedily, longest
first, into the first of the open windows that has room.

The histogram is that of a block of a few million tokens within one task, so
nothing is shuffled, memory is bounded, and a lost task repeats its own work
alone.  Windows that a block leaves under-filled pass their pieces on to the
next block; each task ends with at most a few padded windows.
"""

from __future__ import annotations

import functools
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.textbatch import pieces
from tessera.llm.tokens import read_definition, word_tokenizer
from tessera.sources.tables import read_table

GRID = 128
BLOCK_TOKENS = 8_000_000


@functools.cache
def combinations(grid: int = GRID) -> np.ndarray:
    """Every multiset of one to three grid lengths with the sum ``grid``: a row per length, a column each."""
    found = [(grid,)]
    found += [(a, grid - a) for a in range((grid + 1) // 2, grid)]
    found += [(a, b, grid - a - b) for a in range(grid) for b in range(1, a + 1) if 0 < grid - a - b <= b]
    table = np.zeros((grid + 1, len(found)))
    for column, lengths in enumerate(found):
        for length in lengths:
            table[length, column] += 1
    return table


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 400) -> np.ndarray:
    """The x >= 0 with the least |a x - b|, by the active-set method.

    One unknown at a time joins the free set, the one whose growth lowers the
    error fastest; unknowns that the unconstrained solution would make negative
    return to zero.  Stops early after ``rounds`` steps with a feasible x.
    """
    gram, right = a.T @ a, a.T @ b
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    slope = right.copy()
    for _ in range(rounds):
        slope[free] = 0
        best = int(np.argmax(slope))
        if slope[best] <= 1e-7 * max(1.0, float(np.abs(right).max())):
            break
        free[best] = True
        while True:
            some = np.flatnonzero(free)
            wish = np.linalg.lstsq(gram[np.ix_(some, some)], right[some], rcond=1e-10)[0]
            if wish.min(initial=1) > 0:
                x[:] = 0
                x[some] = wish
                break
            low = wish <= 0
            step = np.min(x[some][low] / np.maximum(x[some][low] - wish[low], 1e-300))
            x[some] += step * (wish - x[some])
            free[some[low & (x[some] <= 1e-9)]] = False
            x[~free] = 0
            if not free.any():
                break
        slope = right - gram @ x
    return x


def pack_lengths(lengths: np.ndarray, window: int, grid: int = GRID) -> list[list[int]]:
    """Group pieces of 1 to ``window`` tokens into windows; each group lists indexes of ``lengths``."""
    step = -(-window // grid)
    size = np.minimum(-(-lengths // step), grid)
    shelves = [[] for _ in range(grid + 1)]
    for i in np.argsort(lengths, kind="stable").tolist():
        shelves[size[i]].append(i)
    table = combinations(grid)
    counts = nonnegative_least_squares(table, np.bincount(size, minlength=grid + 1).astype(float))
    groups = []
    for column in np.argsort(-counts, kind="stable"):
        if counts[column] < 1:
            break
        needs = [(k, int(table[k, column])) for k in np.flatnonzero(table[:, column]).tolist()]
        for _ in range(int(counts[column])):
            if any(len(shelves[k]) < n for k, n in needs):
                break
            groups.append([shelves[k].pop() for k, n in needs for _ in range(n)])
    # Best fit: rooms[r] holds the open windows with r tokens left.
    rooms: dict[int, list[list[int]]] = {}
    free = np.zeros(window + 1, np.int64)
    for i in sorted((i for shelf in shelves for i in shelf), key=lambda i: (-lengths[i], i)):
        n = int(lengths[i])
        fits = np.flatnonzero(free[n:])
        if len(fits):
            room = n + int(fits[0])
            group = rooms[room].pop()
            free[room] -= 1
        else:
            room, group = window, []
            groups.append(group)
        group.append(i)
        rooms.setdefault(room - n, []).append(group)
        free[room - n] += 1
    return groups


def pack_documents(docs: DataFrame, end_id: int, window: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """Pack ``doc_id`` and ``text`` (NULL: empty) into sequences of at most ``window`` tokens.

    Each document's ids are closed by ``end_id``.  Returns one row per piece:
    doc_id, start (its document's ids before it), length, ids_crc32, doc_tokens,
    sequence_id, offset (its place in the sequence) and ids.  Every id lies in
    exactly one piece; other columns are ignored, and repeated rows are packed
    like different documents.
    """
    definition = read_definition(tokenizer)
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                        ("offset", pa.int64()), ("ids", pa.binary())])

    def pack(batches):
        from pyspark import TaskContext

        encoder, sequence = word_tokenizer(definition), TaskContext.get().partitionId() << 36
        waiting, tokens = [], 0

        def emit(groups):
            nonlocal sequence
            rows = []
            for group in groups:
                offset = 0
                for doc_id, start, ids, total in group:
                    raw = ids.tobytes()
                    rows.append((doc_id, start, len(ids), zlib.crc32(raw), total, sequence, offset, raw))
                    offset += len(ids)
                sequence += 1
            columns = list(zip(*rows)) or [[]] * len(schema)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

        def settle(last):
            nonlocal waiting, tokens
            groups = [[waiting[i] for i in group]
                      for group in pack_lengths(np.array([len(p[2]) for p in waiting]), window)]
            filled = [last or sum(len(p[2]) for p in g) >= 0.97 * window for g in groups]
            waiting = [p for g, full in zip(groups, filled) if not full for p in g]
            tokens = sum(len(p[2]) for p in waiting)
            return emit([g for g, full in zip(groups, filled) if full])

        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for low, high, texts in pieces(batch.column(1)):
                ids, bounds = encoder.encode(texts)
                whole = []
                for i in range(high - low):
                    own = np.append(ids[bounds[i]:bounds[i + 1]], np.uint32(end_id))
                    at = len(own) - len(own) % window
                    whole += [[(doc_ids[low + i], k, own[k:k + window], len(own))] for k in range(0, at, window)]
                    if at < len(own):
                        waiting.append((doc_ids[low + i], at, own[at:].copy() if at else own, len(own)))
                        tokens += len(own) - at
                if whole:
                    yield emit(whole)
                if tokens >= BLOCK_TOKENS:
                    yield settle(False)
        if waiting:
            yield settle(True)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        pack, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
              "offset long, ids binary")


def packed_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens, each document closed by id 1."""
    return pack_documents(read_table(spark, tables_dir, "documents"), end_id=1).drop("ids")
