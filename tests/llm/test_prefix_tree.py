import hashlib
import random
from collections import defaultdict

import pytest

from ledgerspark.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, node string, words string"


def frame(spark, turns):
    """The turns as a table whose further columns have names that the operator uses."""
    return spark.createDataFrame([(*t, "n", None) for t in turns], SCHEMA).repartition(6)


def plainly(turns, ids=()):
    talks = defaultdict(list, {i: [] for i in ids})
    for conv_id, turn, role, text in turns:
        talks[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv_id, own in talks.items():
        said = [(r, t) for *_, r, t in sorted(own)]
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append((conv_id, len(said)))
    out = []
    for node, own in members.items():
        under = [n for n in members if n[: len(node)] == node]
        ends = sorted(c for c, n in own if n == len(node))
        leaves = [n for n in under if not any(len(m) == len(n) + 1 and m[:-1] == n for m in under)]
        out.append((min(own)[0], len(node), min(members[node[:-1]])[0] if node else None, len(own),
                    sum(len(n) == len(node) + 1 for n in under), len(leaves),
                    sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in under if n),
                    hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=str)


def conversations(n):
    """Made-up chats that share beginnings, with null parts, copies, and a long one."""
    dice = random.Random(8)
    turns = [(c, t, dice.choice(["user", "assistant", None]) if dice.random() < 0.3 else "user",
              dice.choice(["yes", "no  thanks", "", None, "tell me more"]))
             for c in range(n) for t in range(dice.randint(1, 5))]
    turns += [(c, t, "user", f"the same {t}") for c in range(n, n + 60) for t in range(3)]
    turns += [(-5, t, "user", "yes") for t in range(40)]
    return turns + [(n + 70, None, "user", "no number"), (n + 70, 0, "user", "yes")]


@pytest.mark.parametrize("bits", [1 << 28, 50])
def test_nodes_equal_a_plain_calculation(spark, bits):  # with few bits, a shard has a few conversations at most
    turns = conversations(150)
    silent = spark.createDataFrame([(900,), (901,), (3,)], "conv_id long")
    found = prefix_tree(frame(spark, turns), silent, bits).collect()
    assert sorted((tuple(r) for r in found), key=str) == plainly(turns, [900, 901])


def test_repeated_turns_rows_without_id_and_no_rows(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a"), (None, 0, "user", "b")]
    found = prefix_tree(frame(spark, rows)).collect()
    assert sorted((r.depth, r.conv_id, r.n_convs) for r in found) == [(0, 1, 2), (1, 1, 2), (2, 1, 1)]
    assert prefix_tree(frame(spark, [])).collect() == []
