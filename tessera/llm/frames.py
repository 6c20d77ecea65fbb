"""Token-id files made of independent compressed frames with a seek table.

A file holds zstandard frames, one after the other, each with the ids of some
whole documents as little-endian unsigned 32-bit integers.  A last, skippable
frame holds the seek table, so any zstandard tool can still decompress the file:

* per frame: compressed bytes, decompressed bytes, CRC-32 of the decompressed bytes, documents in it
* per document: its id (64 bits), its number of token ids, and whether its id is missing (NULL)
* footer: number of frames, number of documents, magic number

A reader fetches the footer and the table, then only the frames that hold the
documents it wants, and checks each frame's CRC-32.

``write_token_files`` writes documents in ascending order of their ids, one file
per range of ids.  Documents with equal ids stand next to each other; those with
a NULL id come first.  NULL and empty texts become documents with the end id alone.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.storage import WholeFile, locate, read_range
from tessera.llm.textbatch import pieces
from tessera.llm.tokens import read_definition, word_tokenizer
from tessera.session import run_folder
from tessera.sources.tables import read_table

FRAME_BYTES = 1 << 20
SKIPPABLE = 0x184D2A5E
MAGIC = 0x544B4653
_FOOTER = struct.Struct("<III")
_FRAMES = np.dtype([("compressed", "<u4"), ("plain", "<u4"), ("crc", "<u4"), ("documents", "<u4")])
_DOCUMENTS = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("missing", "?")])


class FrameWriter:
    """Writes documents' ids to an open stream, a frame at a time."""

    def __init__(self, stream, frame_bytes: int = FRAME_BYTES, level: int = 1):
        import zstandard

        self.stream, self.frame_bytes = stream, frame_bytes
        self.compressor = zstandard.ZstdCompressor(level=level)
        self.frames, self.documents, self.waiting, self.size = [], [], [], 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.documents.append((0 if doc_id is None else doc_id, len(ids), doc_id is None))
        self.waiting.append(ids.astype("<u4", copy=False))
        self.size += 4 * len(ids)
        if self.size >= self.frame_bytes:
            self._flush()

    def _flush(self) -> None:
        if self.waiting:
            raw = np.concatenate(self.waiting).tobytes()
            packed = self.compressor.compress(raw)
            self.frames.append((len(packed), len(raw), zlib.crc32(raw), len(self.waiting)))
            self.stream.write(packed)
            self.waiting, self.size = [], 0

    def close(self) -> int:
        """Write the seek table; returns how many ids the file holds."""
        self._flush()
        table = np.array(self.frames, _FRAMES).tobytes() + np.array(self.documents, _DOCUMENTS).tobytes()
        table += _FOOTER.pack(len(self.frames), len(self.documents), MAGIC)
        self.stream.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        return sum(n for _, n, _ in self.documents)


class FrameReader:
    """Random access to the documents of one file."""

    def __init__(self, uri: str):
        import zstandard

        self.uri = uri
        self.store, self.path = locate(uri)
        size = self.store.get_file_info(self.path).size
        n_frames, n_documents, magic = _FOOTER.unpack(
            read_range(self.store, self.path, size - _FOOTER.size, _FOOTER.size))
        if magic != MAGIC:
            raise ValueError(f"{uri} has no seek table")
        length = n_frames * _FRAMES.itemsize + n_documents * _DOCUMENTS.itemsize
        table = read_range(self.store, self.path, size - _FOOTER.size - length, length)
        self.frames = np.frombuffer(table, _FRAMES, n_frames)
        self.documents = np.frombuffer(table, _DOCUMENTS, n_documents, n_frames * _FRAMES.itemsize)
        self.places = np.concatenate([[0], np.cumsum(self.frames["compressed"], dtype=np.int64)])
        self.first = np.concatenate([[0], np.cumsum(self.frames["documents"], dtype=np.int64)])
        self.decompressor = zstandard.ZstdDecompressor()

    def frame(self, k: int) -> np.ndarray:
        """The ids of frame k, checked against its CRC-32."""
        packed = read_range(self.store, self.path, int(self.places[k]), int(self.frames["compressed"][k]))
        raw = self.decompressor.decompress(packed, max_output_size=int(self.frames["plain"][k]))
        if zlib.crc32(raw) != self.frames["crc"][k]:
            raise ValueError(f"frame {k} of {self.uri} is damaged")
        return np.frombuffer(raw, "<u4")

    def read(self, wanted: set[int | None] | None = None):
        """Yield (document id, ids) for the wanted documents, or all; other frames are not fetched.

        The id is None for documents without one.
        """
        for k in range(len(self.frames)):
            documents = self.documents[self.first[k]:self.first[k + 1]]
            doc_ids = documents["doc_id"].tolist()
            for i in np.flatnonzero(documents["missing"]).tolist():
                doc_ids[i] = None
            if wanted is not None and not wanted.intersection(doc_ids):
                continue
            ids = self.frame(k)
            ends = np.cumsum(documents["n_tokens"], dtype=np.int64)
            for doc_id, n, end in zip(doc_ids, documents["n_tokens"].tolist(), ends.tolist()):
                if wanted is None or doc_id in wanted:
                    yield doc_id, ids[end - n:end]


def write_token_files(docs: DataFrame, folder: str, end_id: int, tokenizer: str | None = None) -> DataFrame:
    """Encode and write ``doc_id`` and ``text`` in ascending order of doc_id; other columns are ignored.

    Returns one row per file, in file order: file (its number), path, n_tokens
    and start (ids in all files before it).  Documents are dealt out by ranges of
    doc_id, so each task sorts and writes a share of its own.
    """
    definition = read_definition(tokenizer)

    def write(batches):
        from pyspark import TaskContext

        encoder, number = word_tokenizer(definition), TaskContext.get().partitionId()
        path = f"{folder}/tokens-{number:06d}.zst"
        with WholeFile(path) as stream:
            writer = FrameWriter(stream)
            for batch in batches:
                doc_ids = batch.column(0).to_pylist()
                for low, high, texts in pieces(batch.column(1)):
                    ids, bounds = encoder.encode(texts)
                    for i in range(high - low):
                        writer.add(doc_ids[low + i], np.append(ids[bounds[i]:bounds[i + 1]], np.uint32(end_id)))
            total = writer.close()
        yield pa.RecordBatch.from_pydict({"file": [number], "path": [path], "n_tokens": [total]},
                                         schema=pa.schema([("file", pa.int64()), ("path", pa.string()),
                                                           ("n_tokens", pa.int64())]))

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    width = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    by = ["doc_id", F.xxhash64("text")]  # repeated ids keep one order however often a task runs
    ordered = ordered.repartitionByRange(width, *by).sortWithinPartitions(*by)
    files = ordered.mapInArrow(write, "file long, path string, n_tokens long")
    manifest = f"{folder}/manifest"
    files.write.parquet(manifest)
    # One row per file, so the running sum is over a short table.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return docs.sparkSession.read.parquet(manifest).withColumn(
        "start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Read back every document of the listed files (columns path and start).

    Returns doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32, the CRC-32 of the document's ids as stored.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids_crc32", pa.int64())])

    def read(batches):
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = []
                for doc_id, ids in FrameReader(path).read():
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                    start += len(ids)
                columns = list(zip(*rows)) or [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

    spark = files.sparkSession
    width = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    return files.select("path", "start").repartition(width).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_documents(spark: SparkSession, folder: str, doc_ids: list[int | None]) -> DataFrame:
    """The token ids of some documents: doc_id, ids.  Only the frames that hold them are decompressed."""
    wanted = set(doc_ids)

    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                for doc_id, ids in FrameReader(path).read(wanted):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([doc_id], pa.int64()), pa.array([ids.astype(np.int64)], pa.list_(pa.int64()))], ["doc_id", "ids"])

    return spark.read.parquet(f"{folder}/manifest").select("path").mapInArrow(read, "doc_id long, ids array<long>")


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as framed token files, end id 2, and return each one's place read from the files."""
    folder = run_folder(spark, "token-frames")
    return read_token_files(write_token_files(read_table(spark, tables_dir, "documents"), folder, end_id=2))
