"""Find and remove benchmark passages in training documents.

The benchmark's texts are normalised into windows of ten words; their hashes
form a small table that is broadcast to every task.  Tasks hash the windows of their
documents, look them up, and compare the words of every hit with the benchmark's
own, so an agreeing hash alone never counts.  A benchmark text of fewer words is
one shorter window.

Benchmarks larger than ``BLOCK_BYTES`` are taken in blocks, so what is broadcast at
a time stays bounded however large the benchmark is.  The documents are stored
once with a row number, and from block to block only the finds are kept.

NULL and wordless texts have no words and no hits.  A benchmark row with a NULL
id takes part in the hits, but has no id to report.  Repeated ids count once.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import free_names
from tessera.llm.textbatch import ALPHANUMERIC, TextBatch, covered, pieces, window_starts, windows
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

WINDOW = 10
BLOCK_BYTES = 16 << 20
TABLE_BITS = 22


class BenchmarkWindows:
    """The windows of some benchmark texts, sorted by hash, with their words for comparison.

    Everything lies in a few flat arrays, about six times the size of the texts.
    """

    def __init__(self, items: list[tuple], window: int):
        self.ids = [item_id for item_id, _ in items]
        words, hashes, counts = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, _, batch in pieces(pa.array([text for _, text in items], pa.large_string())):
            batch = batch.lowered()
            raw = batch.data.tobytes()
            starts, ends, first = batch.runs(ALPHANUMERIC)
            words += [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
            hashes.append(batch.hashes(starts, ends))
            counts.append(np.diff(first))
        self.text, counts = b" ".join(words), np.concatenate(counts)
        self.ends = np.cumsum(np.array([len(w) + 1 for w in words], np.int64)) - 1
        self.starts = np.concatenate([[0], self.ends + 1]).astype(np.int64)
        first = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        self.item = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        self.by_size = {}
        for size in np.unique(np.minimum(counts, window)).tolist():
            if size:
                each = windows(np.concatenate(hashes), size)
                own = window_starts(first, size) & (np.minimum(counts, window)[self.item[:len(each)]] == size)
                places = np.flatnonzero(own).astype(np.int32)
                places = places[np.argsort(each[places], kind="stable")]
                likely = np.zeros(1 << TABLE_BITS, bool)
                likely[each[places] >> np.uint64(64 - TABLE_BITS)] = True
                self.by_size[size] = likely, each[places], places

    def items_with(self, words: bytes, size: int, places: list[int]) -> set:
        """Ids of the items that have exactly these words at one of the places."""
        return {self.ids[self.item[p]] for p in places if self.text[self.starts[p]:self.ends[p + size - 1]] == words}

    def scan(self, batch: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, dict[int, set]]:
        """Words of a batch of texts (start, end, each text's first), which of them are hit, and the ids per text."""
        starts, ends, first = batch.runs(ALPHANUMERIC)
        hashes, raw = batch.hashes(starts, ends), batch.data.tobytes()
        hit, owners, compared = np.zeros(len(starts), bool), {}, {}
        for size, (table, keys, places) in self.by_size.items():
            each = windows(hashes, size)
            at = np.flatnonzero(table[(each >> np.uint64(64 - TABLE_BITS)).astype(np.int64)])
            at = at[window_starts(first, size)[at]]
            low, high = np.searchsorted(keys, each[at]), np.searchsorted(keys, each[at], "right")
            sure = []
            for k in np.flatnonzero(high > low).tolist():
                here = int(at[k])
                words = b" ".join([raw[a:b] for a, b in zip(starts[here:here + size], ends[here:here + size])])
                if words not in compared:
                    compared[words] = self.items_with(words, size, places[low[k]:high[k]].tolist())
                if compared[words]:
                    sure.append(here)
                    owners.setdefault(int(np.searchsorted(first, here, "right")) - 1, set()).update(compared[words])
            if sure:
                hit |= covered(np.array(sure), size, len(hit))
        return starts, ends, first, hit, owners

    def report(self, batch: TextBatch, old_spans: list, old_ids: list) -> list[tuple]:
        """For each text its words, hit words, hit spans and item ids, with what an earlier block found."""
        starts, ends, first, hit, owners = self.scan(batch)
        rows = []
        for i in range(batch.rows):
            a, b = int(first[i]), int(first[i + 1])
            words, spans, ids = hit[a:b], [], {*(old_ids[i] or []), *owners.get(i, ())} - {None}
            for start, end in old_spans[i] or []:
                low, high = np.searchsorted(starts[a:b], [start + batch.offsets[i], end + batch.offsets[i]])
                words[low:high] = True
            if words.any():
                edges = np.flatnonzero(np.diff(np.concatenate([[0], words, [0]]))).reshape(-1, 2)
                spans = [[int(starts[a + p] - batch.offsets[i]), int(ends[a + q - 1] - batch.offsets[i])] for p, q in edges.tolist()]
            rows.append((b - a, int(words.sum()), spans, sorted(ids)))
        return rows


def _blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """The benchmark's distinct items in parts of about ``block_bytes`` of text each."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias(
        "text")).where("text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(-(-total // block_bytes), 1)
    return [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k) for k in range(parts)]


ADDED = ("n_words", "n_hit", "hit_spans", "item_ids")


def mark_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                       block_bytes: int = BLOCK_BYTES, added: tuple[str, ...] = ADDED) -> DataFrame:
    """Keep the columns of ``docs`` and add n_words, n_hit, hit_spans and item_ids (or the names in ``added``).

    hit_spans lists the parts of ``text`` that benchmark windows cover, as first
    and last byte of the UTF-8 text (end exclusive); n_hit counts their words;
    item_ids lists the benchmark rows found there, as text.  Columns of ``docs``
    that have one of the added names are replaced.
    """
    kinds = dict(zip(added, ("long", "long", "array<array<long>>", "array<string>")))
    blank = lambda df, names: df.select("*", *[F.lit(None).cast(kinds[n]).alias(n) for n in names])
    docs, (*others, last) = docs.drop(*added), _blocks(benchmark, block_bytes)
    if not others:
        return _scan(blank(docs, added), last, window, added)
    # Rows get a stored number, and only numbers and finds of hit rows are kept between blocks.
    row, = free_names(docs, "row")
    numbered = cut_lineage(docs.withColumn(row, F.monotonically_increasing_id()))
    texts = blank(numbered.select(row, "text"), added)
    found = reduce(DataFrame.unionByName, [_scan(texts, part, window, added).where(F.size(added[2]) > 0).select(
        row, *added[2:]) for part in others])
    found = found.groupBy(row).agg(*[F.flatten(F.collect_list(c)).alias(c) for c in added[2:]])
    return _scan(blank(numbered.join(found, row, "left"), added[:2]), last, window, added).select(*docs.columns, *added)


def _scan(docs: DataFrame, items: DataFrame, window: int, added: tuple[str, ...]) -> DataFrame:
    """Fill the columns ``added``; spans and ids that they hold already are kept."""
    shared = docs.sparkSession.sparkContext.broadcast(BenchmarkWindows([tuple(r) for r in items.collect()], window))
    place = {name: k for k, name in enumerate(docs.columns)}

    def scan(batches):
        for table in batches:
            columns = list(table.columns)
            before = [columns[place[name]].to_pylist() for name in added[2:]]
            rows = []
            for low, _, batch in pieces(columns[place["text"]]):
                rows += shared.value.report(batch.lowered(), before[0][low:], before[1][low:])
            for k, name in enumerate(added):
                columns[place[name]] = pa.array([r[k] for r in rows], table.schema.types[place[name]])
            yield pa.RecordBatch.from_arrays(columns, schema=table.schema)

    return docs.mapInArrow(scan, docs.schema)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Only the documents that hold no benchmark window, with all their columns."""
    names = free_names(docs, *ADDED)
    marked = mark_contamination(docs, benchmark, window, added=names)
    return marked.where(F.size(names[2]) == 0).select(*docs.columns)


def remove_spans(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """All documents, with each benchmark passage in ``text`` replaced by a line break."""
    names = free_names(docs, *ADDED)
    marked = mark_contamination(docs, benchmark, window, added=names)
    raw, spans, end = F.encode("text", "utf-8"), F.col(names[2]), F.octet_length("text").cast("long")
    # Clean parts lie between one span's end and the next one's start.
    zero = F.lit(0).cast("long")
    bounds = F.concat(F.array(F.array(zero, zero)), spans, F.array(F.array(end, end)))
    clean = F.transform(F.sequence(F.lit(0), F.size(spans)), lambda i: F.decode(F.substring(
        raw, (bounds[i][1] + 1).cast("int"), (bounds[i + 1][0] - bounds[i][1]).cast("int")), "utf-8"))
    return marked.withColumn("text", F.when(F.size(spans) > 0, F.array_join(clean, "\n")).otherwise(
        F.col("text"))).select(*docs.columns)


def contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words, hit words and benchmark items found in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return mark_contamination(docs, read_table(spark, tables_dir, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
