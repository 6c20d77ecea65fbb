"""The prefix trie of conversations against a plain dictionary of prefixes."""

import random
from hashlib import sha256

import pytest

from tessera.llm.prefix_trie import PART_ROWS, prefix_trie, subtree_sums

SCHEMA = "conv_id long, turn long, role string, text string, digest string, node string"


def plain_trie(rows, silent=()):
    talks = {c: [] for c in silent}
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            talks.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    built = {c: [t[2:] for t in sorted(turns)] for c, turns in talks.items()}
    members, children = {}, {}
    for c, turns in sorted(built.items()):
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children.get(node, [])]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = sum(b[0] for b in below) or 1, own + sum(b[1] for b in below)
    return sorted((m[0], len(node), members[node[:-1]][0] if node else -1, len(m), len(children.get(node, [])), *totals[node],
                   sha256(",".join(str(c) for c in m if built[c] == list(node)).encode()).hexdigest())
                  for node, m in members.items())


def found(nodes):
    return sorted((*r[:2], -1 if r[2] is None else r[2], *r[3:]) for r in nodes.collect())


def conversations():
    """Made-up talks: shared first turns, copies, one long talk, families without their first talk, odd rows."""
    rng, rows = random.Random(8), []
    for c in range(260):
        if c % 35 == 0:
            continue
        n = 300 if c in (40, 41, 43) else rng.randrange(1, 13)
        for turn in range(n):
            text = "hello" if turn == 0 and c % 3 else rng.choice(["yes", "no", "né", "", None]) if turn < 4 else f"{c // 2} {turn}"
            rows.append((c, turn, rng.choice(["user", "user", "user", None]), text, "clashes", "clashes"))
    for c in range(300, 420):
        rows += [(c, turn, "user", f"copied {turn}", None, None) for turn in range(14)]
    rows += [(7, None, "system", "first", None, None), (7, None, "system", "also first", None, None), (8, 0, "user", "hello", None, None),
             (None, 0, "user", "nobody's", None, None), (10 ** 12, 0, "user", "hello", None, None)]
    return rows


@pytest.mark.parametrize("part_rows", [60, 500, PART_ROWS])
def test_nodes_of_odd_conversations(spark, part_rows):
    rows, silent = conversations(), [5, 7, 10 ** 9]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    quiet = spark.createDataFrame([(c,) for c in [*silent, None]], "conv_id long")
    assert found(prefix_trie(table, quiet, part_rows)) == plain_trie(rows, silent)
    assert found(prefix_trie(table, part_rows=part_rows)) == plain_trie(rows)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_subtree_sums_of_chains_stars_and_random_trees():
    rng = random.Random(1)
    shapes = [[-1] + list(range(3000)), [-1] + [0] * 3000, [-1], [], [-1, -1, 0, 1, 1]]
    shapes += [[-1] + [rng.randrange(max(0, i - spread), i) for i in range(1, 400)] for spread in (2, 10, 400)]
    for parent in shapes:
        values = [[rng.randrange(100) for _ in parent], [1] * len(parent)]
        want = [list(v) for v in values]
        for node in range(len(parent) - 1, -1, -1):
            if parent[node] >= 0:
                for v in want:
                    v[parent[node]] += v[node]
        assert subtree_sums(parent, want[1], values) == want
