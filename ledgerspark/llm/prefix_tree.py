"""The tree of all conversation beginnings: which conversations share how many of their first turns.

Conversations are taken in shards, in the order of their ids.  A shard indexes
its turns by vertical bitmaps: for every position and turn, a bitset of the
conversations that have this turn there.  A depth-first walk intersects each
node's bitset with those of the turns that follow, which gives its children,
their sizes and the conversations that end at it.  Nodes of several shards meet
by a digest of their turns.  Each then belongs to the shard of its smallest
conversation, so sums over a subtree are added up shard by shard and no node's
conversations are ever gathered.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.materialize import materialize

_NODES = ("shard long, number long, size long, parent long, node binary, depth long, conv_id long, n_convs long, "
          "words long, ends string")


def digest_turns(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, turn, is_turn, key, words``: turns without their texts, and a row for each further conversation."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.lit(True).alias("is_turn"),
                        F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text))).alias("key"),
                        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(False).alias("is_turn")), allowMissingColumns=True)
    return rows.where(F.col("conv_id").isNotNull())


class Shard:
    """Some conversations in the order of their ids, with the bitmaps of their turns."""

    def __init__(self):
        self.ids: list[int] = []
        self.turns: list[list[tuple[bytes, int]]] = []
        self.having: dict[int, dict[bytes, int]] = defaultdict(lambda: defaultdict(int))
        self.ending: dict[int, int] = defaultdict(int)
        self.size = 0

    def add(self, conv_id: int, turns: list[tuple[bytes, int]]) -> None:
        own = 1 << len(self.ids)
        for position, (key, _) in enumerate(turns):
            self.having[position][key] |= own
        self.ending[len(turns)] |= own
        self.ids.append(conv_id)
        self.turns.append(turns)
        self.size += len(turns)

    def _lowest(self, bits: int) -> int:
        return (bits & -bits).bit_length() - 1

    def _ends(self, bits: int) -> Iterator[str]:
        while bits:
            yield str(self.ids[self._lowest(bits)])
            bits &= bits - 1

    def nodes(self) -> list[tuple]:
        """The shard's tree, every node before its children: ``parent, node, depth, conv_id, n_convs, words, ends``.

        ``parent`` is the parent's place in the list; ``ends`` lists the conversations that end at the node.
        """
        out: list[tuple] = []
        todo = [((1 << len(self.ids)) - 1, 0, -1, bytes(16), 0)]
        while todo:
            members, depth, parent, node, words = todo.pop()
            ends = members & self.ending[depth]
            rest = members ^ ends
            while rest:
                key, n = self.turns[self._lowest(rest)][depth]
                child = rest & self.having[depth][key]
                rest ^= child
                todo.append((child, depth + 1, len(out), hashlib.blake2b(node + key, digest_size=16).digest(), n))
            out.append((parent, node, depth, self.ids[self._lowest(members)], members.bit_count(), words,
                        ",".join(self._ends(ends)) if ends else None))
        return out


def shard_trees(rows: DataFrame, shard_bits: int) -> DataFrame:
    """The nodes of every shard's own tree."""

    def written(shard: Shard, number: int) -> pa.RecordBatch:
        parent, *columns = zip(*shard.nodes(), strict=True)
        sizes = [1] * len(parent)
        for i in range(len(parent) - 1, 0, -1):
            sizes[parent[i]] += sizes[i]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(parent), number)), pa.array(np.arange(len(parent))), pa.array(sizes), pa.array(parent),
             pa.array(columns[0], pa.binary()), *map(pa.array, columns[1:-1]), pa.array(columns[-1], pa.string())],
            ["shard", "number", "size", "parent", "node", "depth", "conv_id", "n_convs", "words", "ends"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, number = Shard(), TaskContext.get().partitionId() << 32
        last, turns = None, []
        rows = chain.from_iterable(
            zip(*(b.column(c).to_pylist() for c in ("conv_id", "is_turn", "key", "words")), strict=True) for b in batches)
        for conv_id, is_turn, key, words in chain(rows, [(None, False, None, None)]):
            if conv_id != last:
                if last is not None:
                    shard.add(last, turns)
                if shard.ids and (conv_id is None or shard.size * len(shard.ids) > shard_bits):
                    yield written(shard, number)
                    shard, number = Shard(), number + 1
                last, turns = conv_id, []
            if is_turn:
                turns.append((key, words))

    ordered = rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "key")
    return ordered.mapInArrow(run, _NODES)


def subtree_sums(shard: pa.Table) -> pa.Table:
    """A shard's share of each node's children, leaves and saved words, from the nodes that belong to the shard."""
    shard = shard.sort_by("number")
    column = {c: shard.column(c).to_numpy() for c in
              ("size", "parent", "conv_id", "first_conv", "all_convs", "words", "is_leaf")}
    own, last = column["conv_id"] == column["first_conv"], np.arange(len(shard)) + column["size"]

    def below(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(values)))
        return sums[last] - sums[:-1]

    children = np.bincount(column["parent"][own & (column["parent"] >= 0)], minlength=len(shard))
    parents = np.where(own & (column["parent"] >= 0), column["first_conv"][column["parent"]], -1)
    return pa.table({
        "node": shard.column("node"), "depth": shard.column("depth"), "conv_id": column["first_conv"],
        "n_convs": column["all_convs"], "parent_conv_id": pa.array(parents, mask=~own | (column["parent"] < 0)),
        "n_children": children, "n_leaves": below(own & column["is_leaf"]),
        "saved_tokens": below(np.where(own, (column["all_convs"] - 1) * column["words"], 0))})


def digest_ends(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: the lists of each node's shards are hashed one after another."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            found = []
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist(), strict=True):
                if node != last:
                    if last is not None:
                        found.append((last, digest.hexdigest()))
                    last, digest = node, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], ["node", "ends_sha256"])
        if last is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    return (ends.repartition("node").sortWithinPartitions("node", "conv_id")
            .mapInArrow(run, "node binary, ends_sha256 string"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, shard_bits: int = 1 << 28) -> DataFrame:
    """One row for each different beginning of the conversations, from the empty one.

    ``turns`` has ``conv_id, turn, role, text``.  A conversation's turns are
    ordered by ``turn``, null first, those of one number by a digest of role and
    text; a null role or text equals an empty one.  ``conversations`` may name
    conversations (``conv_id``) that count even without turns.  Rows without
    ``conv_id`` are left out, other columns are ignored, and no rows give no rows.

    A beginning of ``depth`` turns is a node: ``conv_id`` is its smallest
    conversation, ``parent_conv_id`` that of the beginning one turn shorter,
    ``n_convs`` the number of its conversations, ``n_children`` that of the
    beginnings one turn longer.  Over the node and all longer beginnings,
    ``n_leaves`` counts those that none continues, and ``saved_tokens`` adds up
    the words that need not be stored or computed again: those of a beginning's
    last turn for all its conversations but one.  ``ends_sha256`` is the SHA-256
    of the ids of the conversations that have no further turn, ascending and
    joined by commas.

    A shard's bitmaps hold ``shard_bits`` bits, its conversations times its
    turns.  One conversation's turns, as digests, are held by one task.
    """
    local = materialize(shard_trees(digest_turns(turns, conversations), shard_bits))
    everywhere = Window.partitionBy("node")  # a row for each shard
    merged = local.drop("ends").withColumns({
        "first_conv": F.min("conv_id").over(everywhere), "all_convs": F.sum("n_convs").over(everywhere),
        "is_leaf": F.max("size").over(everywhere) == 1})
    shares = merged.groupBy("shard").applyInArrow(
        subtree_sums, "node binary, depth long, conv_id long, n_convs long, parent_conv_id long, n_children long, "
                      "n_leaves long, saved_tokens long")
    nodes = shares.groupBy("node", "depth", "conv_id", "n_convs").agg(
        F.max("parent_conv_id").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    ends = digest_ends(local.where("ends is not null").select("node", "conv_id", "ends"))
    return nodes.join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
