"""Nearest neighbours: build a graph of near vectors by NN-descent, and search it greedily.

Neighbours of a vector are often neighbours of each other. In every round the
vectors that share a neighbour meet in one group and are compared, and each
keeps the nearest it has met; pairs that met before are left out. A query then
walks the graph: it looks at the neighbours of the nearest vectors found so far
until none of these is new. Both steps use vectors rounded to a byte for each
component; the vectors found are ranked by exact distances. Equal vectors count as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.llm.storage import stored

#: Neighbours that each vector keeps, and vectors compared with each other at once when they share one.
NEIGHBOURS = 32
GROUP = 64

#: The graph starts from comparisons within blocks of vectors, in several orders along random directions.
ORDERS = 8
BLOCK = 512

#: Rounds end when this share of all links is new, or at the latest after so many.
SETTLED = 0.05
ROUNDS = 15

#: Vectors that a query keeps while it searches.
BEAM = 160

_CODE_HEAD = 4


def _round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector's factor and its components in bytes, and its places in orders that keep near vectors together."""
    for batch in batches:
        if not len(batch):
            continue
        rows = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(batch), -1)
        largest = np.abs(rows).max(axis=1, keepdims=True)
        parts = np.rint(rows / largest * 127).astype(np.int8)
        codes = np.hstack([(largest / 127).astype(np.float32).view(np.uint8), parts.view(np.uint8)])
        directions = np.random.default_rng(0).standard_normal((rows.shape[1], ORDERS * 32))
        signs = (rows / largest @ directions > 0).reshape(len(batch), ORDERS, 32)
        orders = signs @ (1 << np.arange(32, dtype=np.int64))
        offsets = lambda size: pa.array(np.arange(0, len(batch) * size + 1, size, dtype=np.int32))
        yield pa.record_batch(
            [batch.column(0), pa.array([code.tobytes() for code in codes], pa.binary()), pa.ListArray.from_arrays(offsets(ORDERS), pa.array(orders.ravel()))],
            ["node", "code", "orders"],
        )


def _vectors(codes: pa.Array) -> np.ndarray:
    rows = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), -1)
    factors = rows[:, :_CODE_HEAD].copy().view(np.float32)
    return rows[:, _CODE_HEAD:].view(np.int8) * factors


def _compare(batches: Iterator[pa.RecordBatch], size: int, most: int) -> Iterator[pa.RecordBatch]:
    """Links between rows with the same ``place`` that are nearer than the farthest neighbour of the first.

    Rows come sorted by place. Not more than ``size`` of them meet at once, and
    those of two record batches don't. As a row keeps ``most`` neighbours, it gets no more from one group.
    """
    for batch in batches:
        if not len(batch):
            continue
        place, node, fresh = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("place", "node", "fresh"))
        reach = batch.column("reach").fill_null(np.inf).to_numpy(zero_copy_only=False)
        vectors = _vectors(batch.column("code"))
        at = np.arange(len(batch))
        new = np.append(True, place[1:] != place[:-1])
        within = at - np.maximum.accumulate(np.where(new, at, 0))
        group = np.cumsum(within % size == 0) - 1
        starts = np.append(np.flatnonzero(within % size == 0), len(batch))
        step = max(1, (1 << 21) // size**2)
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for first in range(0, group[-1] + 1, step):
            last = min(first + step, group[-1] + 1)
            mine = slice(starts[first], starts[last])
            rows = np.full((last - first, size), -1)
            rows[group[mine] - first, at[mine] - starts[group[mine]]] = at[mine]
            held = rows >= 0
            met = vectors[rows]
            squares = (met**2).sum(axis=2)
            distance = squares[:, :, None] + squares[:, None, :] - 2 * (met @ met.transpose(0, 2, 1))
            wanted = (fresh[rows] & held)[:, :, None] | (fresh[rows] & held)[:, None, :]
            wanted &= held[:, :, None] & held[:, None, :] & (node[rows][:, :, None] != node[rows][:, None, :])
            wanted &= distance < reach[rows][:, :, None]
            distance = np.where(wanted, distance, np.inf)
            if most < size:
                wanted &= distance <= np.partition(distance, most - 1, axis=2)[:, :, most - 1 : most]
            of, one, other = np.nonzero(wanted)
            found.append((node[rows[of, one]], node[rows[of, other]], np.maximum(distance[of, one, other], 0)))
        yield pa.record_batch([pa.array(np.concatenate(part)) for part in zip(*found)], ["node", "near", "distance"])


_LINK = "node long, near long, distance float"


def _nearest(links: DataFrame, neighbours: int) -> DataFrame:
    """The nearest links of each node once; those that were there before are not fresh."""
    # Equal distances go by a hash, so that not everyone links to the same few.
    order = Window.partitionBy("node").orderBy("distance", F.xxhash64("node", "near"))
    once = links.repartition("node").groupBy("node", "near").agg(F.min("distance").alias("distance"), F.min("fresh").alias("fresh"))
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).drop("rank")


def rounded(vectors: DataFrame) -> DataFrame:
    """Codes of vectors that can be compared: ``node, code, orders``; ``vectors`` has ``node, vector``."""
    return vectors.mapInArrow(_round, "node long, code binary, orders array<long>")


def neighbour_graph(codes: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Links from each node to about its nearest ones: ``node, near, distance, fresh``, from codes of ``rounded``.

    ``distance`` is the square of the distance between rounded vectors.
    """
    starts = codes.select(F.posexplode("orders").alias("place", "order"), "node", "code", F.lit(True).alias("fresh"), F.lit(None).cast("float").alias("reach"))
    starts = starts.repartitionByRange("place", "order").sortWithinPartitions("place", "order").drop("order")
    links = stored(_nearest(starts.mapInArrow(partial(_compare, size=BLOCK, most=neighbours), _LINK).withColumn("fresh", F.lit(True)), neighbours), "links")
    total = links.count()
    for _ in range(ROUNDS):
        if links.where("fresh").count() <= SETTLED * total:
            break
        back = links.select(F.col("near").alias("place"), "node", "fresh")
        # A vector that very many are near to has its group in several tasks.
        crowds = back.groupBy("place").agg(F.ceil(F.count("*") / (50 * GROUP)).alias("parts")).where("parts > 1")
        met = links.select(F.col("node").alias("place"), F.col("near").alias("node"), "fresh").union(back)
        met = met.groupBy("place", "node").agg(F.max("fresh").alias("fresh"))
        met = met.join(crowds, "place", "left").withColumn("part", F.pmod(F.xxhash64("node"), F.coalesce("parts", F.lit(1))))
        reach = links.groupBy("node").agg(F.when(F.count("*") >= neighbours, F.max("distance")).alias("reach"))
        groups = met.join(codes.select("node", "code").join(reach, "node", "left"), "node").select("place", "part", "node", "code", "fresh", "reach")
        groups = groups.repartition("place", "part").sortWithinPartitions("place", "part", F.xxhash64("place", "node"))
        pairs = groups.mapInArrow(partial(_compare, size=GROUP, most=neighbours), _LINK)
        links = stored(_nearest(pairs.withColumn("fresh", F.lit(True)).union(links.withColumn("fresh", F.lit(False))), neighbours), "links")
    return links


def _advance(batches: Iterator[pa.RecordBatch], beam: int) -> Iterator[pa.RecordBatch]:
    """The nearest vectors of each query so far, from rows sorted by query.

    A query's own row has its code, rows with a distance were there before, and the others are new.
    """

    def nearest(rows: pa.Table) -> pa.Table:
        node, distance = rows.column("node").to_numpy(), rows.column("distance").to_numpy().copy()
        own = node == rows.column("query")[0].as_py()
        new = np.flatnonzero(np.isnan(distance))
        vectors = _vectors(rows.column("code").take(pa.array(np.append(np.flatnonzero(own)[:1], new))))
        distance[new] = ((vectors[1:] - vectors[0]) ** 2).sum(axis=1)
        known = rows.column("distance").is_valid().to_numpy()
        # Of a vector found again, the row that was there before counts.
        order = np.lexsort((~known, node))
        order = order[np.append(True, node[order[1:]] != node[order[:-1]])]
        order = order[np.argsort(distance[order], kind="stable")][: beam + 1]
        code = [code if mine else None for code, mine in zip(rows.column("code").take(pa.array(order)).to_pylist(), own[order])]
        return pa.table(
            [rows.column("query").take(pa.array(order)), node[order], pa.array(code, pa.binary()), distance[order], ~known[order]],
            ["query", "node", "code", "distance", "fresh"],
        )

    waiting = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if waiting is None else pa.concat_tables([waiting, pa.Table.from_batches([batch])])
        query = rows.column("query").to_numpy()
        starts = np.flatnonzero(np.append(True, query[1:] != query[:-1])) if len(query) else np.zeros(1, np.int64)
        for start, end in zip(starts, starts[1:]):
            yield from nearest(rows.slice(start, end - start)).combine_chunks().to_batches()
        waiting = rows.slice(starts[-1])
    if waiting is not None and len(waiting):
        yield from nearest(waiting).combine_chunks().to_batches()


def search(codes: DataFrame, links: DataFrame, queries: DataFrame, beam: int = BEAM) -> DataFrame:
    """The ``beam`` vectors nearest to each query that the graph leads to: ``query, node``.

    ``queries`` has the ``node`` of each query, which is where its search starts.
    """
    codes = codes.select("node", "code")
    ways = stored(links.groupBy("node").agg(F.collect_list("near").alias("near")), "ways")
    found = stored(
        queries.select("node").distinct().join(codes, "node").select(
            F.col("node").alias("query"), "node", "code", F.lit(0.0).cast("float").alias("distance"), F.lit(True).alias("fresh")
        ),
        "found",
    )
    while not found.where("fresh").isEmpty():
        seen = found.where("fresh").select("query", "node").join(ways, "node").select("query", F.explode("near").alias("node")).distinct()
        new = seen.join(codes, "node").select("query", "node", "code", F.lit(None).cast("float").alias("distance"), F.lit(True).alias("fresh"))
        rows = found.union(new.where("query != node")).repartition("query").sortWithinPartitions("query")
        found = stored(rows.mapInArrow(partial(_advance, beam=beam), "query long, node long, code binary, distance float, fresh boolean"), "found")
    return found.where("query != node").select("query", "node")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """About the ``k`` nearest other vectors of each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` (unique) and ``embedding``, a list of numbers;
    ``queries`` the ``vec_id`` of the rows to search for. ``score`` is the exact
    Euclidean distance; equal ones rank by vec_id. Vectors take no part if they
    are null, all zero, hold null or non-finite components, or are of another
    length than most. With ``k`` others or fewer, all are returned.
    """
    vector = F.col("embedding").cast("array<double>")
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long"), vector.alias("vector")).where(~odd & F.exists("vector", lambda x: x != 0))
    length = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    usable = usable.where(F.size("vector") == (length["length"] if length else 0))
    # Equal vectors are one node, under the smallest vec_id.
    digest = F.sha2(F.concat_ws(",", "vector"), 256)
    usable = stored(usable.withColumn("digest", digest), "vectors")
    nodes = usable.groupBy("digest").agg(F.min("vec_id").alias("node"), F.first("vector").alias("vector"))
    nodes = stored(nodes, "distinct-vectors")
    codes = stored(rounded(nodes.select("node", "vector")), "codes")
    asked = usable.join(queries.select(F.col("vec_id").cast("long")).distinct(), "vec_id", "left_semi")
    asked = asked.join(nodes.select("digest", "node"), "digest").select(F.col("vec_id").alias("query_id"), F.col("node").alias("query"))
    found = search(codes, neighbour_graph(codes), asked.select(F.col("query").alias("node")))
    found = found.union(asked.select("query", "query").distinct())
    gap = F.aggregate(F.zip_with("vector", "other", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, x: total + x)
    others = nodes.select(F.col("node").alias("query"), F.col("vector").alias("other"))
    scored = found.join(nodes.select("node", "vector", "digest"), "node").join(others, "query").select("query", "node", "digest", F.sqrt(gap).alias("score"))
    best = lambda keys, order, most: lambda rows: rows.withColumn("rank", F.row_number().over(Window.partitionBy(keys).orderBy(*order))).where(F.col("rank") <= most)
    # A query is no answer to itself, so one more is looked up.
    members = usable.select("digest", "vec_id").transform(best("digest", ["vec_id"], k + 1)).drop("rank")
    answers = scored.transform(best("query", ["score", "node"], k + 1)).drop("rank", "node")
    return (
        asked.join(answers.join(members, "digest"), "query")
        .where("vec_id != query_id")
        .transform(best("query_id", ["score", "vec_id"], k))
        .select("query_id", "rank", "vec_id", "score")
    )
