"""A trie of conversation prefixes, with totals of every subtree.

A node stands for a distinct sequence of first turns; every conversation that
starts so is its member.  Totals over whole subtrees (leaves, and the text that
shared prefixes save) are rolled up by centroid decomposition: a component is
split at the node that has about half of it below, the total below that node is
added to every node on the path to the component's top, and the parts are split
in turn.  No part is visited more than a logarithmic number of times, whether
the trie is one long chain or one wide star.

At scale the first splits are made by Spark.  A node's weight, the number of
turns in and below it, is a plain sum over conversations.  *Separators* are the
lowest nodes of each multiple of ``part_rows`` in weight.  There are at most a
few per ``part_rows`` turns, and without them no component has more than
``part_rows`` turns.  So each component fits in a task, whatever prefix is
shared by however many conversations, and the separators themselves form a small
tree that is rolled up last.  A conversation is followed turn by turn in one
task, which keeps none of it.

Rows with a NULL conv_id are left out.  Turns are ordered by number, NULL first;
turns of one number by role and text.  NULL roles and texts are empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import groupby
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

ROOT = bytes(16)
PART_ROWS = 2_000
BATCH = 10_000


def ordered_turns(conversations: DataFrame, silent: DataFrame | None = None) -> DataFrame:
    """conv_id, turns (of the conversation), digest and text_bytes, each conversation in one partition and in order.

    A conversation in ``silent`` without any turn gets one row without a digest.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(" "), role, text), 256)
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.left(text, F.lit(32)).alias("start"),
        F.substring(F.unhex(content), 1, 16).alias("digest"), F.octet_length(text).cast("long").alias("text_bytes"))
    if silent is not None:
        turns = turns.unionByName(silent.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    counted = turns.where("conv_id is not null").repartition("conv_id").withColumn(
        "turns", F.count("digest").over(Window.partitionBy("conv_id")))
    return counted.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "start", "digest").select(
        "conv_id", "turns", "digest", "text_bytes")


def _rows(batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    waiting = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting), schema.types)], schema=schema)
            waiting = []
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting), schema.types)], schema=schema)


def walk(turns: Iterator[tuple]) -> Iterator[tuple[int, int, int, bytes, bytes | None, int]]:
    """Follow each conversation from the root: conv_id, its length, and depth, node, parent and text_bytes at every step."""
    last = None
    for conv_id, length, digest, size in turns:
        if conv_id != last:
            last, node, depth = conv_id, ROOT, 0
            yield conv_id, length, 0, ROOT, None, 0
        if digest is not None:
            parent, node, depth = node, blake2b(node + digest, digest_size=16).digest(), depth + 1
            yield conv_id, length, depth, node, parent, size


def subtree_sums(parent: list[int], weight: list[int], values: list[list[int]]) -> list[list[int]]:
    """Sums of each list of values over every node's subtree, by centroid decomposition.

    ``parent`` holds a number per node, -1 for tops.  ``weight`` grows towards
    the top: a node's is more than that of its children together.
    """
    children = [[] for _ in parent]
    for node, above in enumerate(parent):
        if above >= 0:
            children[above].append(node)
    sums, weight, cut = [list(v) for v in values], list(weight), [False] * len(parent)
    tops = [node for node, above in enumerate(parent) if above < 0]
    while tops:
        top = tops.pop()
        centre, half = top, weight[top] / 2
        while True:
            heavy = next((c for c in children[centre] if weight[c] > half and not cut[c]), None)
            if heavy is None:
                break
            centre = heavy
        below = [centre]
        for node in below:
            below += [c for c in children[node] if not cut[c]]
        cut[centre] = True
        tops += [c for c in children[centre] if not cut[c]]
        totals = [sum(v[node] for node in below) for v in values]
        for total, v in zip(sums, values):
            total[centre] -= v[centre]
        node = centre
        while True:
            for total, more in zip(sums, totals):
                total[node] += more
            if node == top:
                break
            node = parent[node]
            weight[node] -= weight[centre]
        if centre != top:
            tops.append(top)
    return sums


def heavy_nodes(turns: DataFrame, part_rows: int) -> DataFrame:
    """Nodes with at least ``part_rows`` turns in and below them, and the root, with what their members add up to."""
    schema = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()),
                        ("text_bytes", pa.int64()), ("below", pa.int64())])

    def steps(batches):
        return _batches(((node, parent, conv_id, depth, size, length - depth + 1)
                         for conv_id, length, depth, node, parent, size in walk(_rows(batches))), schema)

    nodes = turns.mapInArrow(steps, "node binary, parent binary, conv_id long, depth long, text_bytes long, below long")
    return nodes.groupBy("node").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        F.max("text_bytes").alias("text_bytes"), F.count("*").alias("n_convs"), F.sum("below").alias("weight")).where(
        (F.col("weight") >= part_rows) | (F.col("depth") == 0))


def separators(heavy: DataFrame, part_rows: int) -> list[Row]:
    """The heavy nodes of which no child lies in the same multiple of ``part_rows``, and the root, top down."""
    heavy = heavy.withColumn("step", F.floor(F.col("weight") / part_rows))
    lower = heavy.select(F.col("parent").alias("node"), "step", F.lit(True).alias("goes_on")).where("node is not null")
    above = heavy.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    chosen = heavy.join(lower, ["node", "step"], "left").where("goes_on is null or depth = 0")
    return chosen.join(above, "parent", "left").orderBy("depth").collect()


_NODE = ("node binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string, above binary, hanging binary")


def roll_up_parts(turns: DataFrame, weights: dict[bytes, int]) -> DataFrame:
    """Roll up every component that is left without the separators, whose weights are given.

    Returns its nodes.  ``above`` is the separator over a component's top,
    ``hanging`` the one below a node in its component, whose totals are still to
    be added.  Separators come with ``ends_sha256`` only.
    """
    known = turns.sparkSession.sparkContext.broadcast(weights)
    sent = pa.schema([("part", pa.binary()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()),
                      ("conv_id", pa.int64()), ("text_bytes", pa.int64()), ("below", pa.int64()), ("ends", pa.bool_())])
    made = pa.schema([(f.split()[0], {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}[f.split()[1]])
                      for f in _NODE.split(", ")])

    def deal(batches):
        def steps():
            weights, told, part = known.value, set(), None
            for conv_id, length, depth, node, parent, size in walk(_rows(batches)):
                if node not in weights:
                    part = part or node
                    yield part, depth, node, parent, conv_id, size, length - depth + 1, depth == length
                    continue
                if part and depth and node not in told:
                    told.add(node)
                    yield part, depth, node, parent, None, 0, 0, False
                if depth == length:
                    yield node, depth, node, parent, conv_id, 0, 0, True
                part = None
        return _batches(steps(), sent)

    def add(batches):
        def nodes():
            for part, rows in groupby(_rows(batches), lambda row: row[0]):
                if part in known.value:
                    yield part, *[None] * 7, _ends(row[4] for row in rows), None, None
                else:
                    yield from _part_nodes(rows, known.value)
        return _batches(nodes(), made)

    dealt = turns.mapInArrow(
        deal, "part binary, depth long, node binary, parent binary, conv_id long, text_bytes long, below long, ends boolean")
    return dealt.repartition("part").sortWithinPartitions("part", "depth", "conv_id").mapInArrow(add, _NODE)


def _ends(conv_ids: Iterator[int]) -> str:
    """SHA-256 of ascending ids, joined by commas, taken one after another."""
    digest, comma = sha256(), b""
    for conv_id in conv_ids:
        digest.update(b"%s%d" % (comma, conv_id))
        comma = b","
    return digest.hexdigest()


def _part_nodes(rows: Iterator[tuple], separator_weights: dict[bytes, int]) -> Iterator[tuple]:
    """The nodes of one component from its rows, parents first and members by id."""
    number, parents, members, sizes, weight, depths, ends, hanging = {}, [], [], [], [], [], [], {}
    top = None
    for _, depth, node, parent, conv_id, size, below, last in rows:
        top = top or parent
        if node in separator_weights:
            hanging[node] = number[parent]
            continue
        at = number.setdefault(node, len(parents))
        if at == len(parents):
            parents.append(number.get(parent, -1))
            members.append([conv_id, 0])
            sizes.append(size)
            weight.append(0)
            depths.append(depth)
            ends.append([])
        members[at][1] += 1
        weight[at] += below
        if last:
            ends[at].append(conv_id)
    children, held = [0] * len(parents), {}
    for above in parents:
        if above >= 0:
            children[above] += 1
    for separator, at in hanging.items():
        children[at] += 1
        while at >= 0:
            held[at] = separator
            weight[at] -= separator_weights[separator]
            at = parents[at]
    leaves, saved = subtree_sums(parents, weight, [
        [int(not n) for n in children], [(n - 1) * size for (_, n), size in zip(members, sizes)]])
    for node, at in number.items():
        above = parents[at]
        yield (node, members[at][0], depths[at], members[above][0] if above >= 0 else None, members[at][1], children[at],
               leaves[at], saved[at], _ends(ends[at]), top if above < 0 else None, held.get(at))


def roll_up_separators(parts: DataFrame, splits: list[Row]) -> DataFrame:
    """The separators' own nodes, with the totals of the components and separators below them.

    Their tree is small: it has a few nodes for every ``part_rows`` turns.
    """
    number = {bytes(r.node): k for k, r in enumerate(splits)}
    tops = parts.where("above is not null")
    below = {number[bytes(r.above)]: r for r in tops.groupBy("above").agg(
        F.count("*").alias("n"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")).collect()}
    over = {bytes(r.hanging): bytes(r.above) for r in tops.where("hanging is not null").select("above", "hanging").collect()}
    parents = [-1 if r.parent is None else number[over.get(bytes(r.node), bytes(r.parent))] for r in splits]
    children = [below[k].n if k in below else 0 for k in range(len(splits))]
    for r in splits:
        if r.parent is not None and bytes(r.parent) in number:
            children[number[bytes(r.parent)]] += 1
    leaves, saved = subtree_sums(parents, [r.weight for r in splits], [
        [below[k].leaves if k in below else int(not n) for k, n in enumerate(children)],
        [(r.n_convs - 1) * r.text_bytes + (below[k].saved if k in below else 0) for k, r in enumerate(splits)]])
    return parts.sparkSession.createDataFrame(
        [(r.node, r.conv_id, r.depth, r.parent_conv_id, r.n_convs, *totals) for r, totals in zip(
            splits, zip(children, leaves, saved))],
        "node binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long")


def prefix_trie(conversations: DataFrame, silent: DataFrame | None = None, part_rows: int = PART_ROWS) -> DataFrame:
    """One row per node of the trie of conversations, given as turns with conv_id, turn, role and text.

    conv_id is the smallest member, depth the number of turns, parent_conv_id the
    parent's conv_id, n_convs the number of members and n_children that of child
    nodes.  n_leaves counts the childless nodes in the subtree, and saved_tokens
    the bytes of text that its members share.  ends_sha256 is the SHA-256 of the
    ids of the members that end there, ascending and joined by commas.  ``silent``
    may name conversations (conv_id) without turns, which are members of the root.
    """
    turns = cut_lineage(ordered_turns(conversations, silent))
    part_rows = max(part_rows, isqrt(turns.count()))
    heavy = cut_lineage(heavy_nodes(turns, part_rows))
    splits = separators(heavy, part_rows)
    parts = cut_lineage(roll_up_parts(turns, {bytes(r.node): r.weight for r in splits}))
    joints = F.broadcast(roll_up_separators(parts, splits))
    over, under = (joints.select(F.col("node").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in (
        "conv_id", "n_leaves", "saved_tokens")]) for name in ("above", "hanging"))
    nodes = parts.where("depth is not null").join(over, "above", "left").join(under, "hanging", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
        *[(F.col(c) + F.coalesce(f"hanging_{c}", F.lit(0))).alias(c) for c in ("n_leaves", "saved_tokens")], "ends_sha256")
    ends = parts.where("depth is null").select("node", "ends_sha256")
    return nodes.unionByName(joints.join(ends, "node", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(sha256().hexdigest()))).drop("node"))
