"""A prefix trie over conversations: how many share each beginning, and what storing it once would save.

Conversations are sorted by their turns and cut into shards.  A shard's trie is a sequence of balanced parentheses,
one pair for each node (Navarro and Sadakane, 2014): the matching closing one delimits a subtree, counted leaf pairs
and running sums give its totals.  Only the first and the last conversation of a shard can share nodes with other
shards.  The nodes along these two, the shard's spines, are merged in a trie of spines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchpulse.llm.columns import equal_spans
from matchpulse.llm.common import arrow_rows, stored

BLOCK = 32
NOTHING = hashlib.sha256().hexdigest()
#: A turn's digest.
TURN = np.dtype([("a", "<u8"), ("b", "<u8")])


class Parentheses:
    """A tree as balanced parentheses (1 opens), with the least excess of each block and of pairs of blocks, and so on."""

    def __init__(self, opens: np.ndarray):
        self.opens = opens.astype(bool)
        self.excess = np.cumsum(np.where(self.opens, 1, -1))
        size = 1 << max(0, int(-(-len(opens) // BLOCK) - 1).bit_length())
        padded = np.full(size * BLOCK, np.iinfo(np.int64).max)
        padded[:len(opens)] = self.excess
        self.padded, self.least = padded, [padded.reshape(-1, BLOCK).min(axis=1)]
        while len(self.least[-1]) > 1:
            self.least.append(self.least[-1].reshape(-1, 2).min(axis=1))
        self.leaves = np.concatenate([[0], np.cumsum(self.opens & ~np.append(self.opens[1:], True))])
        self.opened = np.concatenate([[0], np.cumsum(self.opens)])

    def find_close(self, at: np.ndarray) -> np.ndarray:
        """The closing parenthesis of each opening one: the next place at which the excess is lower."""
        goal, out = self.excess[at] - 1, np.full(len(at), -1)
        block = at // BLOCK
        for step in range(1, BLOCK):  # in the same block
            todo = np.flatnonzero((out < 0) & (at % BLOCK + step < BLOCK))
            here = at[todo] + step
            hit = self.padded[here] <= goal[todo]
            out[todo[hit]] = here[hit]
        todo = np.flatnonzero(out < 0)
        node, goal, level = block[todo], goal[todo], np.zeros(len(todo), dtype=np.int64)
        open_ = np.arange(len(todo))
        for depth, least in enumerate(self.least):  # up, to the first block to the right that goes low enough
            right = node[open_] % 2 == 0
            beside = np.minimum(node[open_] + 1, len(least) - 1)
            hit = right & (beside > node[open_]) & (least[beside] <= goal[open_])
            node[open_[hit]] += 1
            level[open_[hit]] = depth
            open_ = open_[~hit]
            node[open_] //= 2
        for depth in range(len(self.least) - 1, 0, -1):  # down to that block
            rows = np.flatnonzero(level == depth)
            left = 2 * node[rows]
            node[rows] = left + (self.least[depth - 1][left] > goal[rows])
            level[rows] = depth - 1
        found = np.full(len(todo), -1)
        for step in range(BLOCK):
            rows = np.flatnonzero(found < 0)
            here = node[rows] * BLOCK + step
            hit = self.padded[here] <= goal[rows]
            found[rows[hit]] = here[hit]
        out[todo] = found
        return out


class PathTrie:
    """The trie of sorted sequences; nodes are numbered in the order in which they open, and the root is 0.

    ``keys`` holds the elements of all sequences one after another, ``lengths`` how many each has.
    """

    def __init__(self, keys: np.ndarray, lengths: np.ndarray):
        count, starts = len(lengths), np.cumsum(lengths) - lengths
        shared = np.zeros(count, dtype=np.int64)  # elements in common with the sequence before
        shared[1:] = np.minimum(lengths[1:], lengths[:-1])
        row = np.repeat(np.arange(count), shared)
        step = np.arange(len(row)) - np.repeat(np.cumsum(shared) - shared, shared)
        differ = keys[starts[row] + step] != keys[starts[row - 1] + step]
        np.minimum.at(shared, row[differ], step[differ])
        # Each sequence closes what it doesn't share and opens its own nodes; the root is around all.
        closes = np.append(np.append(0, lengths[:-1]) - shared, lengths[-1:])
        runs = np.stack([closes, np.append(lengths - shared, 0)], axis=1).ravel()
        place = np.repeat(np.arange(len(runs)), runs)
        self.tree = Parentheses(np.concatenate([[1], place % 2, [0]]))
        owner = np.concatenate([[0], place // 2, [count]])
        at = np.flatnonzero(self.tree.opens)
        close = self.tree.find_close(at)
        self.first, self.end = owner[at], owner[close]  # the sequences that run through a node
        self.depth = self.tree.excess[at] - 1
        self.below = self.tree.opened[close]  # the numbers of a subtree's nodes end before this one
        self.leaves = self.tree.leaves[close] - self.tree.leaves[at]
        self.element = np.append(-1, (starts[self.first] + self.depth - 1)[1:])  # where in ``keys`` a node's own one is
        self.ends_at = np.cumsum(lengths - shared)  # the node at which each sequence ends
        number = np.arange(len(at))
        by_depth = np.lexsort((number, self.depth))
        ranks = self.depth[by_depth] * (len(at) + 1) + number[by_depth]
        above = np.searchsorted(ranks, (self.depth - 1) * (len(at) + 1) + number) - 1
        self.parent = np.where(self.depth > 0, by_depth[above], -1)

    def __len__(self) -> int:
        return len(self.depth)

    def total(self, values: np.ndarray) -> np.ndarray:
        """The sum of ``values`` over each node's subtree."""
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[self.below] - sums[:-1]

    def children(self, counted: np.ndarray) -> np.ndarray:
        """How many of the ``counted`` nodes hang directly below each node."""
        return np.bincount(self.parent[1:][counted[1:]], minlength=len(self))

    def path(self, sequence: int) -> np.ndarray:
        """The nodes from the root to the end of a sequence."""
        return np.flatnonzero((self.first <= sequence) & (self.end > sequence))


def least_within(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The smallest of ``values[first:end]`` for each pair, from minima over powers of two."""
    power, out, table = np.frexp(end - first)[1] - 1, np.zeros(len(first), dtype=values.dtype), values
    for level in range(power.max() + 1):
        if level:
            half = 1 << level - 1
            table = np.minimum(table[:-half], table[half:])
        rows = power == level
        out[rows] = np.minimum(table[first[rows]], table[end[rows] - (1 << level)])
    return out


_COUNTS = ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE = ", ".join(f"{name} long" for name in _COUNTS)


def _decimals(ids: np.ndarray) -> bytes:
    return ",".join(map(str, ids.tolist())).encode()


def _shard_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes of a shard's trie.  Those on its spines are numbered and hold what the shard adds to them."""
    held = [rows for rows in batches if len(rows)]
    if not held:
        return
    rows = pd.concat(held)
    keys = np.frombuffer(b"".join(map(bytes, rows["turns"])), dtype=TURN)
    sizes = np.frombuffer(b"".join(map(bytes, rows["sizes"])), dtype=">u4").astype(np.int64)
    ids = rows["conv_id"].to_numpy(np.int64)
    trie = PathTrie(keys, np.array([len(t) // TURN.itemsize for t in rows["turns"]], dtype=np.int64))
    first, last = trie.path(0), trie.path(len(ids) - 1)
    spine = np.zeros(len(trie), dtype=bool)
    spine[first] = spine[last] = True
    number = np.where(spine, np.cumsum(spine) - 1, -1)
    members, smallest = trie.end - trie.first, least_within(ids, trie.first, trie.end)
    size = np.append(0, sizes[trie.element[1:]])
    leaf = trie.below == np.arange(len(trie)) + 1
    out = pd.DataFrame({
        "shard": TaskContext.get().partitionId(), "spine": number, "above": np.append(-1, number[trie.parent[1:]]),
        "depth": trie.depth, "conv_id": smallest, "parent_conv_id": np.append(0, smallest[trie.parent[1:]]),
        "n_convs": members, "n_children": trie.children(~spine), "n_leaves": trie.leaves - trie.total(leaf & spine),
        "saved_tokens": trie.total(np.where(spine, 0, (members - 1) * size)), "size": size, "ends_sha256": NOTHING})
    out["turn"], out["leads"], out["trails"], out["ends"] = None, False, False, None
    for a, b in zip(*equal_spans(trie.ends_at), strict=True):  # ids ascend among equal sequences
        node = trie.ends_at[a]
        if spine[node]:
            out.at[node, "ends"] = ids[a:b].astype("<i8").tobytes()
        else:
            out.at[node, "ends_sha256"] = hashlib.sha256(_decimals(ids[a:b])).hexdigest()
    for node in np.flatnonzero(spine)[1:]:
        out.at[node, "turn"] = keys[trie.element[node]].tobytes()
    out.loc[first, "leads"] = True
    out.loc[last, "trails"] = True
    yield out


def _merge_spines(rows: pd.DataFrame) -> pd.DataFrame:
    """What all shards together say of the nodes on their spines, one row for each shard and node."""
    rows = rows.sort_values(["shard", "depth", "spine"]).reset_index(drop=True)
    paths = [part for _, shard in rows.groupby("shard") for part in (shard[shard["leads"]], shard[shard["trails"]])]
    keys = np.frombuffer(b"".join(bytes(t) for p in paths for t in p["turn"][1:]), dtype=TURN)
    trie = PathTrie(keys, np.array([len(p) - 1 for p in paths], dtype=np.int64))
    node = np.zeros(len(rows), dtype=np.int64)
    for i, path in enumerate(paths):
        node[path.index] = trie.path(i)

    def summed(name: str) -> np.ndarray:
        out = np.zeros(len(trie), dtype=np.int64)
        np.add.at(out, node, rows[name].to_numpy(np.int64))
        return out

    members, smallest, size = summed("n_convs"), np.full(len(trie), np.iinfo(np.int64).max), np.zeros(len(trie), np.int64)
    np.minimum.at(smallest, node, rows["conv_id"].to_numpy(np.int64))
    size[node] = rows["size"]
    children = summed("n_children") + trie.children(np.ones(len(trie), dtype=bool))
    merged = pd.DataFrame({
        "depth": trie.depth, "conv_id": smallest, "parent_conv_id": np.append(0, smallest[trie.parent[1:]]),
        "n_convs": members, "n_children": children, "n_leaves": summed("n_leaves") + trie.total(children == 0),
        "saved_tokens": summed("saved_tokens") + trie.total((members - 1) * size)}).iloc[node].reset_index(drop=True)
    merged.insert(0, "shard", rows["shard"])
    merged.insert(1, "spine", rows["spine"])
    merged.insert(2, "node", node)
    return merged.assign(chief=~pd.Series(node).duplicated())


def _hash_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 over the ids of each node, whose rows follow one another."""
    node, known = None, None
    for rows in batches:
        out = []
        for n, ends in zip(rows["node"], rows["ends"], strict=True):
            text = _decimals(np.frombuffer(bytes(ends), dtype="<i8"))
            if n == node:
                known.update(b"," + text)
                continue
            if known:
                out.append((node, known.hexdigest()))
            node, known = n, hashlib.sha256(text)
        yield pd.DataFrame(out, columns=["node", "ends_sha256"])
    if known:
        yield pd.DataFrame({"node": [node], "ends_sha256": [known.hexdigest()]})


def shared_beginnings(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                      text_col: str = "text", shard_turns: int = 250_000) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    Beginnings are equal if their roles and texts are.  ``conv_id`` is the smallest conversation that begins so, ``depth`` the
    number of turns, and ``parent_conv_id`` belongs to the beginning that is one turn shorter.  ``n_convs`` counts
    conversations, ``n_children`` the ways to go on by a turn, and ``n_leaves`` those that nobody goes on from.  ``saved_tokens``
    are the characters saved if each turn from here on is stored once.  ``ends_sha256`` is a digest of the ids, ascending, of
    the conversations that end here.

    A null role or text is empty, and a null turn number comes first.  Turns with equal numbers are ordered by a digest.  A row
    without number, role and text only says that the conversation exists.  An empty table gives no row.  A task must
    hold the digests of a conversation's turns, 20 bytes each, but no texts.
    """
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text).cast("binary"))
    real = F.coalesce(F.col(turn_col).cast("string"), F.col(role_col), F.col(text_col)).isNotNull()
    turn = F.when(real, F.struct(F.col(turn_col).alias("turn"), F.unhex(digest).alias("digest"),
                                 F.unhex(F.lpad(F.hex(F.char_length(text)), 8, "0")).alias("size")))
    paths = turns.select(F.col(conv_col).cast("long").alias("conv_id"), turn.alias("turn")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"))

    def joined(field: str):
        return F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t[field])), ""))

    paths = stored(paths.select("conv_id", joined("digest").alias("turns"), joined("size").alias("sizes")), "conversation-paths")
    total = paths.agg(F.sum(F.octet_length("sizes"))).first()[0] or 0
    shards = paths.repartitionByRange(max(8, total // 4 // shard_turns), "turns", "conv_id").sortWithinPartitions(
        "turns", "conv_id")
    nodes = stored(shards.mapInPandas(_shard_nodes, f"shard int, spine int, above int, {_NODE}, size long, ends_sha256 string, "
                                      "turn binary, leads boolean, trails boolean, ends binary"), "shard-nodes")
    on_spine = nodes.filter("spine >= 0")
    merged = stored(on_spine.drop("ends", "above", "parent_conv_id", "ends_sha256").groupBy().applyInPandas(
        _merge_spines, f"shard int, spine int, node long, {_NODE}, chief boolean"), "merged-spines")
    place = merged.select("shard", "spine", "node", F.col("conv_id").alias("upper_id"))
    ends = on_spine.filter("ends IS NOT NULL").select("shard", "spine", "ends").join(place, ["shard", "spine"])
    with arrow_rows(turns, 16):
        ends = stored(ends.select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard").mapInPandas(
            _hash_ends, "node long, ends_sha256 string"), "ends")
    inner = nodes.filter("spine < 0").join(place.select("shard", F.col("spine").alias("above"), "upper_id"), ["shard", "above"], "left")
    inner = inner.withColumn("parent_conv_id", F.coalesce("upper_id", "parent_conv_id"))
    outer = merged.filter("chief").join(ends, "node", "left").withColumns({
        "parent_conv_id": F.when(F.col("depth") > 0, F.col("parent_conv_id")),
        "ends_sha256": F.coalesce("ends_sha256", F.lit(NOTHING))})
    return inner.select(*_COUNTS, "ends_sha256").unionByName(outer.select(*_COUNTS, "ends_sha256"))
