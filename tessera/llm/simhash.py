"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint takes a majority vote, bit by bit, over the 64-bit
hashes of its word shingles.  Documents whose fingerprints differ in at most
``RADIUS`` bits are linked, and linked documents form groups.

Finding the links.  Equal fingerprints are made one first.  Two fingerprints
that differ in at most two bits agree in at least two of their four 16-bit
blocks, so each is sent to the six shards named by a pair of its blocks, and
every link lies within a shard.  A shard with very many fingerprints is dealt
out again by pairs of the four bytes that its fingerprints may still differ in;
those parts agree in 48 bits, so none can hold more than 65,536.  Each shard is
searched with a BK-tree: a node's children are keyed by their Hamming distance
to it, and a search follows only the edges within the radius.  The trees are
built where their shard's rows arrive instead of being broadcast, since their
total size grows with the corpus.  A shard reports one link per fingerprint, to
the first of its group, never all pairs.

NULL, empty and wordless texts have fingerprint 0.  A row with a NULL id has a
fingerprint, and a group's id where another row of the group has one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import free_names
from tessera.llm.components import connected_components
from tessera.llm.textbatch import PIECE_BYTES, pieces
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

SHINGLE = 3
RADIUS = 2
LARGE_SHARD = 512


def _parts(text: bytes, most: int = PIECE_BYTES) -> Iterator[bytes]:
    """A text cut at white space into parts of about ``most`` bytes."""
    at = 0
    while at < len(text):
        space = re.compile(rb"\s").search(text, at + most)
        end = space.start() if space else len(text)
        yield text[at:end]
        at = end


def shingle_hashes(text: bytes, shingle: int) -> Iterator[list[int]]:
    """XXH64 of all word shingles, in lists of bounded length; a text of fewer words is one shingle."""
    from xxhash import xxh64_intdigest

    words, short = [], True
    for part in _parts(text):
        words += part.split()
        if len(words) >= shingle:
            yield [xxh64_intdigest(s, 42) for s in map(b" ".join, zip(*[words[k:] for k in range(shingle)]))]
            words, short = words[len(words) - shingle + 1:], False
    if short and words:
        yield [xxh64_intdigest(b" ".join(words), 42)]


def text_fingerprints(texts: list[bytes], shingle: int = SHINGLE) -> np.ndarray:
    """SimHash fingerprints of lower-case UTF-8 texts, as unsigned 64-bit integers."""
    votes, counts = np.zeros((len(texts), 64), np.int64), np.zeros(len(texts), np.int64)
    hashes, owners = [], []

    def vote():
        begin = np.flatnonzero(np.diff(owners, prepend=-1))
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        who = np.array(owners)[begin]
        votes[who] += np.add.reduceat(bits, begin, axis=0, dtype=np.int32)
        counts[who] += np.diff(np.append(begin, len(owners)))
        hashes.clear()
        owners.clear()

    for i, text in enumerate(texts):
        for some in shingle_hashes(text, shingle):
            hashes.extend(some)
            owners.extend([i] * len(some))
            if len(hashes) > 1 << 18:
                vote()
    if hashes:
        vote()
    return np.packbits(2 * votes > counts[:, None], axis=1).view(">u8")[:, 0].astype(np.uint64)


def fingerprint_documents(docs: DataFrame, shingle: int = SHINGLE, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The integer columns ``keys`` and the fingerprint (signed, 64 bits) of whole texts, A-Z taken as lower case."""
    schema = pa.schema([(key, pa.int64()) for key in (*keys, "fingerprint")])

    def fingerprint(batches):
        for batch in batches:
            out = []
            for _, _, texts in pieces(batch.column(len(keys))):
                raw = texts.lowered().data.tobytes()
                places = texts.offsets.tolist()
                out.append(text_fingerprints([raw[a:b] for a, b in zip(places[:-1], places[1:])], shingle))
            values = np.concatenate(out).view(np.int64) if out else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(values)], schema=schema)

    return docs.select(*[F.col(key).cast("long").alias(key) for key in keys], F.col("text").cast("string")).mapInArrow(
        fingerprint, ", ".join(f"{name} long" for name in schema.names))


class BKTree:
    """Fingerprints in a tree whose edges carry the Hamming distance between parent and child."""

    def __init__(self):
        self.values, self.children = [], []

    def add(self, value: int) -> None:
        node, at = len(self.values), 0
        self.values.append(value)
        self.children.append({})
        while node:
            nearer = self.children[at].setdefault((value ^ self.values[at]).bit_count(), node)
            if nearer == node:
                return
            at = nearer

    def within(self, value: int, radius: int) -> list[int]:
        """Numbers of the nodes at most ``radius`` bits away."""
        found, todo = [], [0] if self.values else []
        while todo:
            at = todo.pop()
            distance = (value ^ self.values[at]).bit_count()
            if distance <= radius:
                found.append(at)
            children = self.children[at]
            if children:
                for edge in range(distance - radius, distance + radius + 1):
                    child = children.get(edge)
                    if child is not None:
                        todo.append(child)
        return found


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join the groups of one shard: each fingerprint with the first of its group."""
    tree, parent = BKTree(), []

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, value in enumerate(values):
        parent.append(i)
        for near in tree.within(value, radius):
            a, b = top(i), top(near)
            parent[max(a, b)] = min(a, b)
        tree.add(value)
    return [(value, values[top(i)]) for i, value in enumerate(values) if top(i) != i]


def _pairs(value, bits: int):
    """Keys made of two of the four parts of a number of ``4 * bits`` bits, with what the other two parts hold."""
    part = [F.shiftrightunsigned(value, bits * k).bitwiseAND(F.lit((1 << bits) - 1)) for k in range(4)]
    both = lambda i, j: F.shiftleft(part[i], bits).bitwiseOR(part[j])
    return F.array(*[F.struct(F.lit(n).alias("pair"), both(i, j).alias("key"),
                              both(*[k for k in range(4) if k not in (i, j)]).alias("rest"))
                     for n, (i, j) in enumerate(combinations(range(4), 2))])


def fingerprint_links(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links a, b between distinct values of the column fingerprint that join all within ``radius`` <= 2 bits."""
    if not 0 <= radius <= 2:
        raise ValueError("shards of two agreeing blocks find at most two differing bits")
    sent = fingerprints.select("fingerprint").distinct().select(
        "fingerprint", F.explode(_pairs(F.col("fingerprint"), 16)).alias("shard")).select("fingerprint", "shard.*")
    sizes = sent.groupBy("pair", "key").count().where("count > 1")
    again = F.transform(_pairs(F.col("rest"), 8), lambda s: s["pair"] * (1 << 16) + s["key"])
    shards = sent.join(sizes, ["pair", "key"]).select(
        "fingerprint", "pair", "key",
        F.explode(F.when(F.col("count") > LARGE_SHARD, again).otherwise(F.array(F.lit(-1).cast("long")))).alias("part"))
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def search(batches):
        def links(table):
            values = table.column(0).to_numpy()
            names = [table.column(k).to_numpy() for k in (1, 2, 3)]
            cuts = np.flatnonzero(np.any([n[1:] != n[:-1] for n in names], axis=0)) + 1
            cuts = np.concatenate([[0], cuts, [len(values)]])
            out = []
            for k in np.flatnonzero(np.diff(cuts) > 1).tolist():
                group = [v & 0xFFFFFFFFFFFFFFFF for v in values[cuts[k]:cuts[k + 1]].tolist()]
                out += shard_links(group, radius)
            both = np.array(out, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], schema=schema)

        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if waiting is not None:
                table = pa.concat_tables([waiting, table])
            # The last shard of a batch may go on in the next one.
            same = np.all([table.column(k).to_numpy() == table.column(k)[-1].as_py() for k in (1, 2, 3)], axis=0)
            cut = len(same) - int(np.argmin(same[::-1])) if not same.all() else 0
            yield links(table.slice(0, cut))
            waiting = table.slice(cut)
        if waiting is not None:
            yield links(waiting)

    return shards.repartition("pair", "key", "part").sortWithinPartitions("pair", "key", "part").mapInArrow(
        search, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """doc_id, fingerprint and component_id, the smallest doc_id that links can reach, for every document."""
    prints = cut_lineage(fingerprint_documents(docs, shingle))
    roots = connected_components(fingerprint_links(prints, radius)).withColumnRenamed("node", "fingerprint")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    linked = first.join(roots, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    groups = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    named = linked.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """The document with the smallest doc_id of each group, with all its columns; a NULL id comes last.

    Rows are told apart by a number that is stored with them, so neither repeated
    nor missing ids matter.
    """
    row, = free_names(docs, "row")
    numbered = cut_lineage(docs.withColumn(row, F.monotonically_increasing_id()))
    prints = cut_lineage(fingerprint_documents(numbered, shingle, (row, "doc_id")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row"))).alias("first")
    roots = connected_components(fingerprint_links(prints, radius)).withColumnRenamed("node", "fingerprint")
    # One row per fingerprint before groups are put together, so a large group of copies is never gathered.
    leaders = prints.groupBy("fingerprint").agg(first).join(roots, "fingerprint", "left").groupBy(
        F.coalesce("root", "fingerprint").alias("root")).agg(F.min("first").alias("first"))
    return numbered.join(leaders.select(F.col("first.row").alias(row)), row, "left_semi").select(*docs.columns)


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, at most 2 differing bits."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
