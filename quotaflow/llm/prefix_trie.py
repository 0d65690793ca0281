"""Prefix trie of conversations: find every beginning that conversations share, and what it would save to keep it once.

Conversations are sorted by their turns, so those that share a beginning stand
next to each other. From the number of turns that neighbours have in common
(LCPs) a sparse table tells the least over any stretch in one step, and each
beginning searches for the first and the last conversation that has it, on its own.
All that is told of a beginning then adds up over this interval. Where an interval
goes on in the next sorted partition, its parts are added, less what both count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.llm.storage import stored

#: A turn in a sort key: 12 bytes of a digest of its role and text, and 4 for the length of the text.
TURN_BYTES = 16

_SUMS = ("n_convs", "n_children", "n_leaves", "saved_chars")
_NODE = "node binary, depth long, parent binary, conv_id long, n_convs long, n_children long, n_leaves long, saved_chars long"
_PART = f"{_NODE}, edge binary"


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's turns in order as one binary key: ``conv_id, turns``."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    turns = turns.select(F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text")).where("conv_id is not null")
    digest = F.substring(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")), 1, 24)
    key = F.unhex(F.concat(digest, F.lpad(F.hex(F.length("text")), 8, "0")))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    keys = turns.select("conv_id", F.row_number().over(order).alias("place"), key.alias("key"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long"), F.lit(0).alias("place"), F.lit(None).cast("binary").alias("key"))
        keys = keys.union(ids.where("conv_id is not null"))
    joined = F.expr("listagg(key) within group (order by place)")
    return keys.groupBy("conv_id").agg(F.coalesce(joined, F.lit(b"")).alias("turns"))


def _sparse_table(values: np.ndarray) -> list[np.ndarray]:
    """The least of every 1, 2, 4, ... values in a row."""
    table = [values]
    while 2 << (len(table) - 1) <= len(values):
        half = 1 << (len(table) - 1)
        table.append(np.minimum(table[-1][:-half], table[-1][half:]))
    return table


def _extent(common: list[np.ndarray], at: np.ndarray, depth: np.ndarray, step: int) -> np.ndarray:
    """The last conversation before (step -1) or after (step 1) ``at`` up to which all share ``depth`` turns."""
    end, last = at.copy(), len(common[0]) - 1
    for level in reversed(range(len(common))):
        to = end + (step << level)
        start = np.minimum(end, to) + 1
        inside = (to >= 0) & (to <= last)
        shared = common[level][np.where(inside, start, 0)] >= depth
        end = np.where(inside & shared, to, end)
    return end


def _prefixes(turns: bytes) -> list[bytes]:
    """A digest for each beginning of a conversation, the empty one first."""
    digest = hashlib.md5(usedforsecurity=False)
    found = [digest.digest()]
    for at in range(0, len(turns), TURN_BYTES):
        digest.update(turns[at : at + TURN_BYTES])
        found.append(digest.digest())
    return found


def _lengths(turns: np.ndarray) -> np.ndarray:
    """The text length that each turn's key ends with."""
    return turns.reshape(-1, TURN_BYTES)[:, -4:].copy().view(">u4")[:, 0].astype(np.int64)


def _intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The beginnings of sorted, distinct conversations, and the first and last conversation as edges."""
    held = [batch for batch in batches if len(batch)]
    if not held:
        return
    rows = pa.Table.from_batches(held)
    keys = rows.column("turns").to_pylist()
    n_convs, least_id = (rows.column(name).to_numpy() for name in ("n_convs", "conv_id"))
    turns = np.frombuffer(b"".join(keys), np.uint8)
    size = np.array([len(key) // TURN_BYTES for key in keys])
    first = np.cumsum(size) - size
    chars = np.append(0, np.cumsum(_lengths(turns)))

    # Every beginning of every conversation is a candidate; the empty one is the same for all.
    conv = np.repeat(np.arange(len(keys)), size)
    depth = np.arange(len(conv)) - first[conv] + 1
    words = turns.view(np.uint64).reshape(-1, 2)
    before = np.where((conv > 0) & (depth <= size[conv - 1]), first[conv - 1] + depth - 1, -1)
    differs = (before < 0) | (words != words[before]).any(axis=1)
    common = size.copy()
    np.minimum.at(common, conv[differs], depth[differs] - 1)
    common[0] = -1
    table = _sparse_table(common)
    conv, depth = np.append(0, conv), np.append(0, depth)
    left = _extent(table, conv, depth, -1)
    conv, depth = conv[left == conv], depth[left == conv]
    right = _extent(table, conv, depth, 1)

    total = lambda values: np.append(0, np.cumsum(values))
    over = lambda sums: sums[right + 1] - sums[conv]
    members = over(total(n_convs))
    # Texts of all members from this depth on, less one copy of each distinct one.
    above = chars[first[conv] + np.maximum(depth - 1, 0)] - chars[first[conv]]
    texts = chars[first + size] - chars[first]
    new_texts = total(chars[first + size] - chars[first + np.maximum(common, 0)])
    distinct = new_texts[right + 1] - new_texts[conv + 1] + texts[conv] - above
    leaf = np.append(common[1:] < size[:-1], True)
    branches = np.sort(common * len(keys) + np.arange(len(keys)))
    branch = lambda at: np.searchsorted(branches, depth * len(keys) + at, "right")
    lowest = _sparse_table(least_id)
    level = np.frexp(right - conv + 1)[1] - 1
    smallest = np.empty(len(conv), np.int64)
    for k in np.unique(level):
        at = np.flatnonzero(level == k)
        smallest[at] = np.minimum(lowest[k][conv[at]], lowest[k][right[at] + 1 - (1 << k)])

    order = np.argsort(conv, kind="stable")
    ends = np.searchsorted(conv[order], np.arange(len(keys) + 1))
    nodes: list[bytes | None] = [None] * len(conv)
    parents = nodes.copy()
    for key, start, end in zip(keys, ends, ends[1:]):
        if start < end:
            found = _prefixes(key)
            for at in order[start:end]:
                nodes[at] = found[depth[at]]
                parents[at] = found[depth[at] - 1] if depth[at] else None
    sums = (members, (size[conv] > depth) + branch(right) - branch(conv), over(total(leaf)), over(total(n_convs * texts)) - above * members - distinct)
    table = pa.table(
        [pa.array(nodes, pa.binary()), pa.array(depth), pa.array(parents, pa.binary()), pa.array(smallest)]
        + [pa.array(values.astype(np.int64)) for values in sums]
        + [pa.nulls(len(nodes), pa.binary())],
        ["node", "depth", "parent", "conv_id", *_SUMS, "edge"],
    )
    yield from table.to_batches(50_000)
    edges = pa.table({"edge": pa.array([keys[0], keys[-1]], pa.binary())})
    yield from pa.concat_tables([table.slice(0, 0), edges], promote_options="default").to_batches()


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What to take off the beginnings shared by the last conversation of a partition and the first of the next.

    The edges come sorted, two of each partition.
    """
    last = None
    for at, key in enumerate(key for batch in batches for key in batch.column(0).to_pylist()):
        if at % 2:
            last = key
        elif last is not None:
            one, other = (np.frombuffer(turns, np.uint8).reshape(-1, TURN_BYTES) for turns in (last, key))
            both = min(len(one), len(other))
            shared = int(np.logical_and.accumulate((one[:both] == other[:both]).all(axis=1)).sum())
            nodes = _prefixes(key[: shared * TURN_BYTES])
            depth = np.arange(shared + 1)
            texts = np.append(0, _lengths(other[:shared].copy()))
            yield pa.record_batch(
                [
                    pa.array(nodes, pa.binary()),
                    pa.array(depth),
                    pa.array([None, *nodes[:-1]], pa.binary()),
                    pa.nulls(len(nodes), pa.int64()),
                    pa.array(np.zeros(len(nodes), np.int64)),
                    pa.array(np.where(depth < shared, -1, 0)),
                    # The last conversation counted as a leaf, but the next one may go on from it.
                    pa.array(np.full(len(nodes), -1 if len(one) == shared else 0)),
                    pa.array(np.cumsum(texts[::-1])[::-1]),
                ],
                ["node", "depth", "parent", "conv_id", *_SUMS],
            )


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every beginning that conversations have, as nodes of a trie.

    ``conversations`` has the ``conv_id`` and ``turns`` of ``sequences``. Returns
    ``node, depth, parent, conv_id, parent_conv_id, n_convs, n_children, n_leaves, saved_chars``:
    ``node`` is a digest (that of a whole conversation is the MD5 of its ``turns``),
    ``depth`` its number of turns, ``conv_id`` the smallest of its ``n_convs``
    members, ``n_leaves`` how many nodes below it or itself have no children, and
    ``saved_chars`` what is saved from it downwards when each node's last text is
    kept once instead of once for each member. The root has depth 0 and no parent.
    A table without conversations has no nodes.

    Turns are equal when their roles and texts are, with null as empty. They
    follow their numbers, null first, and equal numbers roles and texts; repeated
    rows stay.
    """
    distinct = conversations.groupBy("turns").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    parts = stored(distinct.repartitionByRange("turns").sortWithinPartitions("turns").mapInArrow(_intervals, _PART), "trie-parts")
    # Two rows for each sorted partition, so one task can go through them.
    edges = parts.where("edge is not null").select("edge").repartition(1).sortWithinPartitions("edge")
    nodes = stored(
        parts.where("edge is null")
        .drop("edge")
        .union(edges.mapInArrow(_counted_twice, _NODE))
        .groupBy("node")
        .agg(F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.min("conv_id").alias("conv_id"), *(F.sum(name).alias(name) for name in _SUMS)),
        "trie-nodes",
    )
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").select("node", "depth", "parent", "conv_id", "parent_conv_id", *_SUMS)
