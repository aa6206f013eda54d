"""A trie of conversations that start alike, packed into double arrays.

Every distinct sequence of first turns is a node.  A turn is known by the
128-bit hash of its role and text, so a conversation travels as a short binary
string, and equal conversations are folded into one before they meet:

1. The distinct sequences are sorted and dealt over tasks by range.  A task
   takes them in shards of bounded size; each holds one stretch of the order,
   which is a set of prefixes.
2. A shard numbers its turns densely and packs its trie into the arrays BASE
   and CHECK: turn t leads from node s to BASE[s] + t if CHECK there is s.
   Walking the sequences through the arrays counts the members of each node;
   walking CHECK upwards sums the subtrees.
3. Only nodes on the first and last sequence of a shard can also be in others.
   Their sums are merged by joins; all other nodes are complete at once.

So neither a first turn that most conversations share nor a group of equal
ones gathers in one task.  A task must hold the turn hashes of the longest
conversation, 16 bytes a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from careerscope.llm.arrow import ragged
from careerscope.sources.workspace import written

SHARD_TURNS = 2_000_000
TRIED_SLOTS = 4096
NO_ENDS = hashlib.sha256().hexdigest()


class DoubleArrayTrie:
    """A trie of the rows of dense ids ``turns[starts[i]:starts[i + 1]]``, which must be sorted so that equal prefixes meet.

    Node 0 is the root; ``check`` is -1 at slots without a node.
    """

    def __init__(self, turns: np.ndarray, starts: np.ndarray):
        self.base, self.check, self.size = np.zeros(1024, np.int64), np.full(1024, -1), 1
        self.check[0] = 0
        sizes = np.diff(starts)
        at = np.zeros(len(sizes), np.int64)  # the node that each sequence has reached
        for depth in range(int(sizes.max(initial=0))):
            rows = np.flatnonzero(sizes > depth)
            parent, turn = at[rows], turns[starts[rows] + depth]
            new = np.ones(len(rows), bool)
            new[1:] = (parent[1:] != parent[:-1]) | (turn[1:] != turn[:-1])
            self._add(parent[new], turn[new])
            at[rows] = self.base[parent] + turn

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1)])
        self.size = max(self.size, size)

    def _add(self, parent: np.ndarray, turn: np.ndarray) -> None:
        """Gives every parent, whose children stand side by side, a base at which all of them find free slots."""
        first = np.flatnonzero(np.diff(parent, prepend=-1))
        count = np.diff(first, append=len(parent))
        for at, n in zip(first[count > 1], count[count > 1]):
            children = turn[at:at + n]
            slots = self._fit(children - children.min())
            self.base[parent[at]] = slots[0] - children[0]
            self.check[slots] = parent[at]
        # Nodes with one child, mostly the greater part, fill what is free.
        single = first[count == 1]
        slots = np.flatnonzero(self.check[:self.size] < 0)[:len(single)]
        slots = np.concatenate([slots, np.arange(self.size, self.size + len(single) - len(slots))])
        self._reserve(int(slots.max(initial=0)) + 1)
        self.base[parent[single]] = slots - turn[single]
        self.check[slots] = parent[single]

    def _fit(self, offsets: np.ndarray) -> np.ndarray:
        """Free slots at these distances from each other."""
        span = int(offsets.max())
        self._reserve(self.size)
        low = max(1, self.size - span)
        free = low + np.flatnonzero(self.check[low:min(low + TRIED_SLOTS, self.size)] < 0)
        start = self.size
        for f in free[:64]:
            slots = f + offsets
            if (self.check[slots[slots < self.size]] < 0).all():
                start = int(f)
                break
        self._reserve(start + span + 1)
        return start + offsets

    def follow(self, node: np.ndarray, turn: np.ndarray) -> np.ndarray:
        """The node that each turn leads to, -1 for none."""
        to = self.base[node] + turn
        inside = (to > 0) & (to < self.size)
        return np.where(inside & (self.check[np.where(inside, to, 0)] == node), to, -1)


def dense_ids(sequences: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(ids, starts): the turns of all sequences as numbers from 0, in the order in which a trie meets them by depth."""
    starts = np.concatenate([[0], np.cumsum([len(s) // 16 for s in sequences], dtype=np.int64)])
    low, high = np.frombuffer(b"".join(sequences), "<u8").reshape(-1, 2).T
    order = np.lexsort((low, high))
    new = np.ones(len(order), bool)
    new[1:] = (low[order[1:]] != low[order[:-1]]) | (high[order[1:]] != high[order[:-1]])
    same = np.empty(len(order), np.int64)
    same[order] = np.cumsum(new) - 1
    by_depth = np.argsort(ragged(np.zeros(len(sequences), np.int64), np.diff(starts)), kind="stable")
    _, met = np.unique(same[by_depth], return_index=True)
    rank = np.empty(len(met), np.int64)
    rank[np.argsort(met)] = np.arange(len(met))
    return rank[same], starts


_NODES = ("node binary, parent binary, shard bigint, side int, depth bigint, conv_id bigint, parent_conv_id bigint, "
          "n_convs bigint, n_children bigint, n_leaves bigint, saved bigint, chars bigint, ends string")


def _shard_nodes(shard: int, rows: pa.Table) -> Iterator[dict[str, list | np.ndarray]]:
    """The nodes of a shard: first those that no other has, then the paths of its first and last sequence."""
    sequences = rows["turns"].to_pylist()
    turns, starts = dense_ids(sequences)
    trie = DoubleArrayTrie(turns, starts)
    sizes, lengths = np.diff(starts), rows["chars"].combine_chunks().values.to_numpy()
    copies, least = rows["n"].to_numpy(), rows["conv_id"].to_numpy()
    members, first, depth, chars = (np.zeros(trie.size, np.int64) for _ in range(4))
    first[:] = np.iinfo(np.int64).max
    at, levels = np.zeros(len(sizes), np.int64), [np.zeros(1, np.int64)]
    paths: list[list[int]] = [[0], [0]]
    members[0], first[0] = copies.sum(), least.min()
    for d in range(int(sizes.max(initial=0))):
        on = np.flatnonzero(sizes > d)
        at[on] = node = trie.follow(at[on], turns[starts[on] + d])
        np.add.at(members, node, copies[on])
        np.minimum.at(first, node, least[on])
        depth[node], chars[node] = d + 1, lengths[starts[on] + d]
        levels.append(np.unique(node))
        for path, edge in zip(paths, (0, len(sizes) - 1)):
            if sizes[edge] > d:
                path.append(int(at[edge]))
    ends = dict(zip(at.tolist(), rows["ends"].to_pylist()))
    shared = np.zeros(trie.size, bool)
    shared[paths[0] + paths[1]] = True

    nodes = np.concatenate(levels)
    children = np.bincount(trie.check[nodes[1:]], minlength=trie.size)
    leaves = np.where(shared, 0, children == 0).astype(np.int64)
    saved = np.where(shared, 0, (members - 1) * chars)
    for level in levels[:0:-1]:
        np.add.at(leaves, trie.check[level], leaves[level])
        np.add.at(saved, trie.check[level], saved[level])
    # Children that other shards may have too are counted when these are merged.
    on_path = np.flatnonzero(shared)
    np.subtract.at(children, trie.check[on_path[on_path > 0]], 1)

    names, digests = {}, []
    for path, edge in zip(paths, (0, len(sizes) - 1)):
        h = hashlib.blake2b(digest_size=16)
        digests.append([h.digest()])
        for d in range(len(path) - 1):
            h.update(sequences[edge][16 * d:16 * d + 16])
            digests[-1].append(h.digest())
        names.update(zip(path, digests[-1]))

    own = nodes[~shared[nodes]]
    up = trie.check[own]
    yield {"parent": [names.get(p) for p in up.tolist()], "depth": depth[own], "conv_id": first[own],
           "parent_conv_id": first[up], "n_convs": members[own], "n_children": children[own], "n_leaves": leaves[own],
           "saved": saved[own], "ends": [ends.get(n) for n in own.tolist()]}
    seen: set[int] = set()
    for side, path in enumerate(paths[:min(2, len(sizes))]):
        node, new = np.array(path), np.array([n not in seen for n in path])
        seen.update(path)
        yield {"node": digests[side], "parent": [None, *digests[side][:-1]], "shard": np.full(len(path), shard),
               "side": np.full(len(path), side), "depth": depth[node], "conv_id": first[node],
               "n_convs": members[node] * new, "n_children": children[node] * new, "n_leaves": leaves[node] * new,
               "saved": saved[node] * new, "chars": chars[node], "ends": [ends.get(n) for n in path]}


def _nodes(batches: Iterable[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    kinds = {"node": pa.binary(), "parent": pa.binary(), "side": pa.int32(), "ends": pa.string()}
    names = [c.split()[0] for c in _NODES.split(", ")]
    shard, waiting, turns = TaskContext.get().partitionId() << 32, [], 0

    def flush() -> Iterator[pa.RecordBatch]:
        for found in _shard_nodes(shard, pa.Table.from_batches(waiting)):
            size = len(found["depth"])
            for at in range(0, size, 50_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[c][at:at + 50_000] if c in found else [None] * min(50_000, size - at),
                              kinds.get(c, pa.int64())) for c in names], names)

    for b in batches:
        if b.num_rows:
            waiting.append(b)
            turns += b.num_rows + len(b.column("chars").flatten())
        if turns > shard_turns:
            yield from flush()
            shard, waiting, turns = shard + 1, [], 0
    if waiting:
        yield from flush()


def _hash_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(digest, ends): the hash of the ids of each group of sorted rows, read as a stream."""
    group = h = None
    done: list[tuple[bytes, str]] = []

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([g for g, _ in done], pa.string()),
                                           pa.array([e for _, e in done], pa.string())], ["digest", "ends"])
    for b in batches:
        digests, ids = b.column("digest").to_pylist(), b.column("conv_id").to_pylist()
        at = 0
        while at < len(ids):
            to = at + 1
            while to < len(ids) and digests[to] == digests[at]:
                to += 1
            text = ",".join(map(str, ids[at:to])).encode()
            if digests[at] == group:
                h.update(b"," + text)
            else:
                if h:
                    done.append((group, h.hexdigest()))
                group, h = digests[at], hashlib.sha256(text)
            at = to
        yield out()
        done.clear()
    if h:
        done.append((group, h.hexdigest()))
        yield out()


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(turns, chars, conv_id, n, ends): each distinct sequence of turns with its least conversation and their number."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    key = F.md5(F.concat_ws(":", F.length(role), role, text).cast("binary"))
    rows = turns.where("conv_id is not null").select("conv_id", F.struct(
        F.col("turn").isNotNull(), "turn", key.alias("key"), F.length(text).cast("long").alias("chars")).alias("t"))
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t")).select(
        F.col("conv_id").cast("long"), F.unhex(F.array_join("t.key", "")).alias("turns"), F.col("t.chars").alias("chars"))
    if conversations is not None:
        empty = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct().join(
            whole, "conv_id", "left_anti")
        whole = whole.unionByName(empty.select("conv_id", F.lit(b"").alias("turns"), F.expr(
            "cast(array() as array<bigint>)").alias("chars")))
    whole = written(whole.withColumn("digest", F.md5("turns")), "conversations")
    ends = whole.select("digest", "conv_id").repartition("digest").sortWithinPartitions("digest", "conv_id").mapInArrow(
        _hash_members, "digest string, ends string")
    folded = whole.groupBy("digest").agg(F.min_by(F.struct("turns", "chars"), "conv_id").alias("s"),
                                         F.min("conv_id").alias("conv_id"), F.count("*").alias("n"))
    return folded.join(ends, "digest").select("s.*", "conv_id", "n", "ends")


def _merged(parts: DataFrame) -> DataFrame:
    """The nodes that several shards may have, with their sums over all shards."""
    place = F.struct("shard", "side")
    nodes = written(parts.groupBy("node").agg(
        *[F.max(c).alias(c) for c in ("parent", "depth", "chars", "ends")], F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")], F.min(place).alias("owner")),
        "shared-nodes")
    below = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("more"))
    nodes = nodes.join(below, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    # Each node counts once, on one of the paths that hold it; that path also holds all nodes above it.
    mine = parts.select("node", "shard", "side", "depth").join(nodes.select(
        "node", "owner", (F.col("n_children") == 0).cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("own")), "node")
    counts = F.col("owner") == place
    upwards = Window.partitionBy("shard", "side").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    sums = mine.select("node", *[F.sum(F.when(counts, F.col(c)).otherwise(0)).over(upwards).alias(c)
                                 for c in ("leaf", "own")]).groupBy("node").agg(F.sum("leaf").alias("leaf"),
                                                                                F.sum("own").alias("own"))
    return written(nodes.join(sums, "node").withColumns({
        "n_leaves": F.col("n_leaves") + F.col("leaf"), "saved": F.col("saved") + F.col("own")}).select(
            "node", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends"), "shared-sums")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None,
                 shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns of the conversations in ``turns`` (conv_id, turn, role, text).

    conv_id is the least conversation that starts so, depth the number of
    turns, parent_conv_id that of the sequence without its last turn (NULL for
    the root, which has no turns).  n_convs counts the conversations that
    start so, n_children the different next turns, n_leaves the childless nodes
    below or here.  saved_tokens sums, here and below, the characters of each
    last text times the conversations that need not repeat it.  ends_sha256
    hashes the ascending ids of the conversations that end here, comma-joined.

    Turns are taken in order of ``turn``, NULL first; equal ones are ordered
    by their hash, the same in all conversations.  A NULL role or text is an
    empty one.  Rows without conv_id are left out.  ``conversations`` (conv_id)
    may name conversations without turns.  A task packs about ``shard_turns``
    turns at once.  No conversations give no nodes.
    """
    sorted_ = written(_sequences(turns, conversations), "sequences").repartitionByRange("turns").sortWithinPartitions("turns")
    found = written(sorted_.mapInArrow(partial(_nodes, shard_turns=shard_turns), _NODES), "trie")
    shared = _merged(found.where("node is not null"))
    rest = found.where("node is null").select("parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children",
                                              "n_leaves", "saved", "ends")
    above = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    whole = rest.unionByName(shared.drop("node"), allowMissingColumns=True).join(above, "parent", "left")
    return whole.select("conv_id", "depth", F.coalesce("above", "parent_conv_id").alias("parent_conv_id"), "n_convs",
                        "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
                        F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256"))
