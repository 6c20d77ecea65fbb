"""Tokens per document of flat token files that have no index.

A flat file is nothing but token ids, with one id that ends each document.  The
files are cut into blocks of equal size, which tasks search for that id with
NumPy, in any order.  A document may begin in one block and end in a later one:
a prefix scan over one short row per block carries the last end seen so far, and
the number of documents before it, into every block.

A document without tokens counts as one of length 0.  Ids after a file's last
end belong to an unfinished document, reported with ``complete`` false.  An empty
file has no documents.  A file's size must be a whole number of ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.storage import locate, read_range
from tessera.session import cut_lineage

BLOCK_IDS = 4 << 20


def list_token_files(spark, folder: str, pattern: str = "*.bin") -> DataFrame:
    """path and n_bytes of the token files in a folder; contents are not read."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
            .select("path", F.col("length").alias("n_bytes")))


def count_document_tokens(files: DataFrame, end_id: int, id_type: str = "<u2", block_ids: int = BLOCK_IDS) -> DataFrame:
    """Find every document of the files (columns path and n_bytes).

    Returns path, document (0 for the first of a file), start (its first id's
    place in the file), n_tokens (without the end id) and complete.
    """
    width = np.dtype(id_type).itemsize
    blocks = files.where("n_bytes > 0").select("path", F.expr(f"n_bytes div {width}").alias("n_ids")).select(
        "path", "n_ids", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(n_ids - 1) div {block_ids}"))).alias("block"))

    def search(batches):
        for batch in batches:
            found = []
            for path, n_ids, block in zip(*[c.to_pylist() for c in batch.columns]):
                at = block * block_ids
                store, inner = locate(path)
                raw = read_range(store, inner, at * width, min(block_ids, n_ids - at) * width)
                found.append(np.flatnonzero(np.frombuffer(raw, id_type) == end_id) + at)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.list_(pa.int64()))], ["path", "n_ids", "block", "ends"])

    tasks = max(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    found = cut_lineage(blocks.repartition(tasks, "path", "block").mapInArrow(
        search, "path string, n_ids long, block long, ends array<long>"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    scan = found.select("path", "block", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "path", "block", F.coalesce(F.max("last").over(before) + 1, F.lit(0)).alias("open_from"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"))
    stitched = found.join(scan, ["path", "block"])
    begins = F.concat(F.array("open_from"), F.transform("ends", lambda e: e + 1))
    each = F.zip_with(begins, "ends", lambda start, end: F.struct(start.alias("start"), end.alias("end")))
    complete = stitched.select("path", "n_before", F.posexplode(each).alias("k", "each")).where("each.end is not null").select(
        "path", (F.col("n_before") + F.col("k")).alias("document"), "each.start",
        (F.col("each.end") - F.col("each.start")).alias("n_tokens"), F.lit(True).alias("complete"))
    rest = stitched.where(f"block = (n_ids - 1) div {block_ids}").select(
        "path", (F.col("n_before") + F.size("ends")).alias("document"),
        F.element_at(begins, -1).alias("start"), (F.col("n_ids") - F.element_at(begins, -1)).alias("n_tokens"),
        F.lit(False).alias("complete")).where("n_tokens > 0")
    return complete.unionByName(rest)
