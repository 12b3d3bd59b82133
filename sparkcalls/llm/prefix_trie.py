"""Conversations that begin alike, as a tree of their shared turns.

Every sequence of turns that some conversation starts with is a node. Equal
conversations are one path with a count. Paths are sorted, so those with a
prefix in common lie together, and cut into shards. A task packs a shard into a
double-array trie: turns have dense numbers, the child of node ``s`` by turn
``t`` lies in slot ``base[s] + t``, and ``check`` of that slot names ``s``.
Traversing it gives the shard's nodes with the sums over their subtrees.

Only nodes on a shard's first or last path can have members in other shards.
Those upper nodes are merged over all shards, and their subtrees are summed by
pointers to ancestors twice as far away each round. A beginning that most
conversations share is thus spread over as many shards as its paths fill.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkcalls.llm.storage import stored

#: A trie holds at least one path, and no more once it has so many turns.
SHARD_TURNS = 200_000
#: Ids of one stretch of numbers that are written into one text to be hashed.
IDS_AT_ONCE = 1 << 14
#: Upper nodes up to this number are sent to every executor; more are joined by a shuffle.
MOST_BROADCAST = 100_000
_TRIES = 64


class DoubleArrayTrie:
    """Paths of turn numbers (from 0), in ascending order, packed into ``base`` and ``check``.

    Slot 0 is the root. ``levels`` holds the slots of every depth, ``turn`` the
    last turn of the slot's node.
    """

    def __init__(self, paths: list[np.ndarray]):
        self.base = np.zeros(1024, np.int64)
        self.check = np.full(1024, -1, np.int64)
        self.turn = np.full(1024, -1, np.int64)
        self.free = self.end = 1
        self.levels = [np.zeros(1, np.int64)]
        lengths = np.array([len(p) for p in paths], np.int64)
        at = np.zeros(len(paths), np.int64)
        longer = np.arange(len(paths))
        while len(longer := longer[lengths[longer] >= len(self.levels)]):
            depth = len(self.levels)
            turns = np.array([paths[i][depth - 1] for i in longer])
            first = np.r_[True, (np.diff(at[longer]) != 0) | (np.diff(turns) != 0)]
            parents, children = at[longer][first], turns[first]
            starts = np.flatnonzero(np.r_[True, np.diff(parents) != 0])
            slots = np.concatenate([self._place(p, c) for p, c in zip(parents[starts].tolist(), np.split(children, starts[1:]))])
            self.levels.append(slots)
            at[longer] = slots[np.cumsum(first) - 1]

    def _place(self, parent: int, turns: np.ndarray) -> np.ndarray:
        """Slots for the children of ``parent``, in the first gap found that has room for all, or else at the end."""
        away = turns - turns[0]
        while self.free < len(self.check) and self.check[self.free] >= 0:
            self.free += 1
        first = self.free
        for _ in range(_TRIES):
            self._grow(first + away[-1] + 1)
            if (self.check[first + away] < 0).all():
                break
            first += 1
        else:
            first = self.end
            self._grow(first + away[-1] + 1)
        self.end = max(self.end, first + away[-1] + 1)
        self.base[parent] = first - turns[0]
        self.check[first + away] = parent
        self.turn[first + away] = turns
        return first + away

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])
            self.turn = np.concatenate([self.turn, np.full(more, -1, np.int64)])

    def walk(self, paths: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """By depth, the places of the paths that go on so far, and the slots they reach."""
        lengths = np.array([len(p) for p in paths], np.int64)
        places, slots = np.arange(len(paths)), np.zeros(len(paths), np.int64)
        for depth in range(lengths.max(initial=0) + 1):
            going = lengths[places] >= depth
            places, slots = places[going], slots[going]
            if depth:
                before = slots
                slots = self.base[slots] + np.array([paths[i][depth - 1] for i in places])
                if (self.check[slots] != before).any():
                    raise KeyError("a path is not in the trie")
            yield places, slots


def path_key(turns) -> F.Column:
    """A name for the node that an array of turn codes leads to: digests chained over the turns."""
    return F.aggregate(turns, F.lit(""), lambda key, turn: F.sha2(F.concat(key, turn), 256))


NODE = "key string, parent string, depth long, chars long, n_convs long, conv long, parent_conv long, n_children long, n_leaves long, saved long, shared boolean"


def shard_nodes(paths: pd.DataFrame) -> pd.DataFrame:
    """The nodes of sorted ``paths`` (``turns``, ``n``, ``conv``), with sums over their subtrees.

    Nodes on the first and last path are ``shared``: their sums leave out
    themselves and each other.
    """
    codes = sorted(set().union(*paths["turns"]))
    number = {c: i for i, c in enumerate(codes)}
    numbered = [np.array([number[c] for c in turns], np.int64) for turns in paths["turns"]]
    trie = DoubleArrayTrie(numbered)
    size = len(trie.check)
    n, conv = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max)
    shared = np.zeros(size, bool)
    for places, slots in trie.walk(numbered):
        np.add.at(n, slots, paths["n"].to_numpy()[places])
        np.minimum.at(conv, slots, paths["conv"].to_numpy()[places])
        shared[slots[(places == 0) | (places == len(numbered) - 1)]] = True
    chars = np.array([int(c.split(":")[1]) for c in codes] + [0], np.int64)
    children, leaves, saved = (np.zeros(size, np.int64) for _ in range(3))
    for slots in reversed(trie.levels[1:]):
        own = slots[~shared[slots]]
        leaves[own] += children[own] == 0
        saved[own] += (n[own] - 1) * chars[trie.turn[own]]
        for sums, more in ((children, 1), (leaves, leaves[own]), (saved, saved[own])):
            np.add.at(sums, trie.check[own], more)
    keys = {0: ""}
    for slots in trie.levels[1:]:
        for slot, parent, turn in zip(slots.tolist(), trie.check[slots].tolist(), trie.turn[slots].tolist()):
            keys[slot] = hashlib.sha256((keys[parent] + codes[turn]).encode()).hexdigest()
    slots = np.concatenate(trie.levels)
    parents = trie.check[slots]
    return pd.DataFrame(
        {
            "key": [keys[s] for s in slots.tolist()],
            "parent": [keys.get(p) for p in parents.tolist()],
            "depth": np.repeat(np.arange(len(trie.levels)), [len(x) for x in trie.levels]),
            "chars": chars[trie.turn[slots]],
            "n_convs": n[slots],
            "conv": conv[slots],
            "parent_conv": pd.Series(conv[parents], dtype="Int64").mask(shared[parents] | (parents < 0)),
            "n_children": children[slots],
            "n_leaves": leaves[slots],
            "saved": saved[slots],
            "shared": shared[slots],
        }
    )


def _nodes_of_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            shard = (batch["turns"].map(len).cumsum() // SHARD_TURNS).to_numpy()
            for _, paths in batch.groupby(shard):
                yield shard_nodes(paths)


def _merge_shared(nodes: DataFrame) -> DataFrame:
    """Nodes that several shards may know, each once and with the sums of its whole subtree."""
    sums = ("n_convs", "n_children", "n_leaves", "saved")
    merged = stored(
        nodes.where("shared").groupBy("key", "parent", "depth", "chars").agg(F.min("conv").alias("conv"), *[F.sum(c).alias(c) for c in sums]),
        "shared-nodes",
    )
    below = merged.groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("more"))
    whole = merged.join(below, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    state = stored(
        whole.select(
            *[c for c in merged.columns if c not in ("n_leaves", "saved")],
            F.col("parent").alias("above"),
            (F.col("n_leaves") + (F.col("n_children") == 0).cast("int")).alias("n_leaves"),
            (F.col("saved") + (F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
        ),
        "subtree-sums",
    )
    deepest = state.agg(F.max("depth")).first()[0] or 0
    for _ in range(deepest.bit_length()):
        given = state.groupBy(F.col("above").alias("key")).agg(F.sum("n_leaves").alias("leaves"), F.sum("saved").alias("more"))
        farther = state.select(F.col("key").alias("above"), F.col("above").alias("next"))
        state = stored(
            state.join(given, "key", "left")
            .join(farther, "above", "left")
            .withColumns(
                {
                    "n_leaves": F.col("n_leaves") + F.coalesce("leaves", F.lit(0)),
                    "saved": F.col("saved") + F.coalesce("more", F.lit(0)),
                    "above": F.col("next"),
                }
            )
            .select(*state.columns),
            "subtree-sums",
        )
    return state


def _ends(paths: DataFrame) -> DataFrame:
    """For every node where conversations end, a digest over their ids in ascending order."""
    texts = (
        paths.groupBy("key", F.floor(F.col("conv") / IDS_AT_ONCE).alias("part"))
        .agg(F.array_join(F.array_sort(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))
        .repartition("key")
        .sortWithinPartitions("key", "part")
    )

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, so_far = None, None
        for batch in batches:
            done = []
            for k, ids in zip(batch["key"], batch["ids"]):
                if k == key:
                    so_far.update(f",{ids}".encode())
                    continue
                if so_far:
                    done.append((key, so_far.hexdigest()))
                key, so_far = k, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["key", "ends_sha256"], dtype="object")
        if so_far:
            yield pd.DataFrame([(key, so_far.hexdigest())], columns=["key", "ends_sha256"])

    return texts.mapInPandas(digest, "key string, ends_sha256 string")


def prefix_nodes(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per different beginning of the conversations in ``turns``, the empty one included.

    ``conv_id`` is the smallest id of the conversations that begin so and
    ``depth`` the number of turns; ``parent_conv_id`` is the ``conv_id`` of the
    beginning without its last turn. ``n_convs`` counts the conversations,
    ``n_children`` the beginnings that are one turn longer, ``n_leaves`` those
    of any length, or this one, that no conversation carries on.
    ``saved_chars`` is what sharing saves below and at this node: each text once
    instead of once for every conversation. ``ends_sha256`` is a digest of the
    ids, comma-joined in ascending order, of the conversations that end here.

    Turns are equal if role and text are, NULL counting as empty. They are in
    the order of ``turn_col``, NULL first; ties follow a digest of the turn.
    Ids are whole numbers; rows without one are left out. ``conversations`` may
    hold further ids in ``conv_col``, of conversations without a turn. No
    conversations have no nodes. Other columns are ignored. A conversation's
    turns meet in one task, as digests and not as texts.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    code = F.concat(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), F.lit(":"), F.char_length(text))
    said = turns.select(F.col(conv_col).cast("long").alias("conv"), F.struct(F.col(turn_col).alias("turn"), code.alias("code")).alias("said"))
    if conversations is not None:
        said = said.union(conversations.select(F.col(conv_col).cast("long"), F.lit(None).cast(said.schema["said"].dataType)))
    whole = said.where("conv IS NOT NULL").groupBy("conv").agg(F.sort_array(F.collect_list("said"))["code"].alias("turns"))
    paths = stored(whole.withColumn("key", path_key(F.col("turns"))), "turn-paths")
    nodes = stored(
        paths.groupBy("turns")
        .agg(F.count("*").alias("n"), F.min("conv").alias("conv"))
        .repartitionByRange("turns")
        .sortWithinPartitions("turns")
        .mapInPandas(_nodes_of_shards, NODE),
        "trie-nodes",
    )
    upper = _merge_shared(nodes)
    named = upper.select(F.col("key").alias("parent"), F.col("conv").alias("upper_conv"))
    named = F.broadcast(named) if upper.count() <= MOST_BROADCAST else named
    facts = ["key", "parent", "depth", "conv", "parent_conv", "n_convs", "n_children", "n_leaves", "saved"]
    every = nodes.where("NOT shared").select(facts).union(upper.withColumn("parent_conv", F.lit(None).cast("long")).select(facts))
    return (
        every.join(named, "parent", "left")
        .join(_ends(paths), "key", "left")
        .select(
            F.col("conv").alias("conv_id"),
            "depth",
            F.coalesce("parent_conv", "upper_conv").alias("parent_conv_id"),
            "n_convs",
            "n_children",
            "n_leaves",
            F.col("saved").alias("saved_chars"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
