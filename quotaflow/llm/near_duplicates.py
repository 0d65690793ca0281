"""Near duplicates: group texts whose sets of word shingles overlap, with SuperMinHash.

Every shingle ranks the places of a signature in an order of its own, and each
place keeps the least rank; ranks of one shingle differ, which makes signatures
vary less than with independent hashes, and a text is done once no further rank
can be least. Texts that agree in a band of places, also by way of others, form
a cluster. Within it they are compared in full, each of those outside its
largest group with all others, and union-find joins what is similar. Equal sets
count once. A cluster too large for one task is cut into blocks that share a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.llm.bitmaps import may_hold, number_bitmap
from quotaflow.llm.components import components
from quotaflow.llm.storage import stored
from quotaflow.llm.words import mix, slices, text_of_word, window_numbers, word_numbers

#: 30 bands of 5 places: of pairs at a similarity of 0.8, 7 in a million agree in none.
BANDS = 30
BAND_PLACES = 5

#: Shingles that one task compares with each other, about.
BLOCK_SHINGLES = 2_000_000

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word shingles of each text as numbers, and the index of the text of each.

    A text with fewer than ``size`` words has its whole sequence as one.
    """
    words, bounds = word_numbers(texts)
    shingles, first = window_numbers(words, bounds, size)
    text = text_of_word(bounds)[first]
    n_words = np.diff(bounds)
    short = [(np.flatnonzero(n_words == n), n) for n in range(1, size)]
    for at, n in short:
        sums = np.full(len(at), n, np.uint64)
        for k in range(n):
            sums = mix(sums) + words[bounds[at] + k]
        shingles, text = np.append(shingles, mix(sums)), np.append(text, at)
    _, kept = np.unique(mix(shingles + text.astype(np.uint64) * _GOLDEN), return_index=True)
    kept = kept[np.argsort(text[kept], kind="stable")]
    return shingles[kept], text[kept]


def signatures(shingles: np.ndarray, text: np.ndarray, texts: int, places: int) -> np.ndarray:
    """SuperMinHash signatures, a row for each text; rows of texts without shingles are all ones."""
    least = np.full((texts, places), np.iinfo(np.uint64).max, np.uint64)
    flat = least.reshape(-1)
    steps = np.arange(1, places + 1, dtype=np.uint64) * _GOLDEN
    order = None
    for step in range(places):
        drawn = mix(shingles + steps[step])
        chosen = step + (drawn % np.uint64(places - step)).astype(np.int64)
        if order is None:
            place = chosen
        else:
            row = np.arange(len(order))
            place = order[row, chosen].astype(np.int64)
            order[row, chosen] = order[:, step]
            order[:, step] = place
        # A shingle's rank at its n-th place lies between n and n + 1.
        np.minimum.at(flat, text * places + place, np.uint64(step << 56) + (mix(drawn) >> np.uint64(8)))
        going_on = (least.max(axis=1) >= np.uint64((step + 1) << 56))[text]
        if not going_on.any():
            break
        if order is None:
            shingles, text, first = shingles[going_on], text[going_on], chosen[going_on]
            order = np.tile(np.arange(places, dtype=np.uint8), (len(text), 1))
            order[np.arange(len(first)), first] = 0
            order[:, 0] = first
        elif not going_on.all():
            shingles, text, order = shingles[going_on], text[going_on], order[going_on]
    return least


def _sketch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        shingles, text = shingle_sets(batch.column("text"), size)
        n = np.bincount(text, minlength=len(batch))
        sums = []
        for salt in (1, 2):
            total = np.append(0, np.cumsum(mix(shingles + np.uint64(salt))))
            ends = np.cumsum(n)
            sums.append((total[ends] - total[ends - n]).view(np.int64))
        rows = signatures(shingles, text, len(batch), BANDS * BAND_PLACES).reshape(len(batch), BANDS, BAND_PLACES)
        bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(batch), 1))
        for k in range(BAND_PLACES):
            bands = mix(bands + rows[:, :, k])
        offsets = pa.array(np.arange(0, len(batch) * BANDS + 1, BANDS, dtype=np.int32))
        bands = pa.ListArray.from_arrays(offsets, pa.array(bands.reshape(-1).view(np.int64)))
        yield pa.record_batch(
            [batch.column("doc_id"), pa.array(n), *map(pa.array, sums), bands], ["doc_id", "n_shingles", "set_a", "set_b", "bands"]
        )


def _links(rows: pa.Table, size: int, least_percent: int) -> Iterator[tuple[int, int]]:
    """Enough links between similar texts to connect all that are connected.

    ``rows`` has ``doc``, ``text`` and ``hub``. Texts with ``hub`` false are
    only compared with those that have it.
    """
    docs, hub = rows.column("doc").to_pylist(), np.array(rows.column("hub").to_pylist())
    shingles, text = shingle_sets(rows.column("text").combine_chunks(), size)
    _, shingles = np.unique(shingles, return_inverse=True)
    n = np.bincount(text, minlength=len(docs))
    starts = np.cumsum(n) - n
    group = np.arange(len(docs))
    seen = np.zeros(shingles.max(initial=0) + 1, dtype=bool)
    waiting = hub.copy()
    while True:
        # Texts of the largest group meet the others when it is the others' turn.
        outside = waiting & (group != np.bincount(group).argmax())
        if not waiting.any() or hub.all() and not outside.any():
            return
        one = int(np.argmax(outside if outside.any() else waiting))
        waiting[one] = False
        own = shingles[starts[one] : starts[one] + n[one]]
        seen[own] = True
        common = np.add.reduceat(seen[shingles], starts, dtype=np.int64)
        seen[own] = False
        similar = 100 * common >= least_percent * (n + n[one] - common)
        for other in np.flatnonzero(similar & (group != group[one])):
            if group[other] != group[one]:
                yield docs[one], docs[other]
                group[group == group[other]] = group[one]


def _compare(texts: DataFrame, keys: list[str], size: int, least_percent: int) -> DataFrame:
    """Links within each group of rows that agree in the keys."""

    def links(rows: pa.Table) -> pa.Table:
        found = list(_links(rows, size, least_percent))
        return pa.table([pa.array([link[i] for link in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return stored(texts.select(*keys, "doc", "text", "hub").groupBy(keys).applyInArrow(links, "a long, b long"), "similar-texts")


def _clustered(batches: Iterator[pa.RecordBatch], bitmap: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(may_hold(bitmap.value, batch.column("doc_id").to_numpy())))


def _similar_texts(docs: DataFrame, clusters: DataFrame, size: int, least_percent: int) -> DataFrame:
    """Links that connect all similar texts of each cluster; ``clusters`` has ``doc, component, n_shingles``."""
    sizes = clusters.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    placed = clusters.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("doc"), "blocks"))
    # The smallest text is in every block, so that what is similar to it is one group at once.
    every = F.when(F.col("doc") == F.col("component"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("block"))
    placed = stored(placed.withColumn("block", F.explode(every)).drop("n_shingles"), "cluster-blocks")
    # Most texts are like no other and stay where they are. The rest grow with the input, as do
    # their places in clusters, so neither side is broadcast.
    bitmap = docs.sparkSession.sparkContext.broadcast(number_bitmap(placed, "doc"))
    clustered = docs.mapInArrow(partial(_clustered, bitmap=bitmap), docs.schema).withColumnRenamed("doc_id", "doc")
    texts = lambda rows: rows.join(clustered.hint("merge"), "doc")
    links = _compare(texts(placed.withColumn("hub", F.lit(True))), ["component", "block"], size, least_percent)
    large = placed.where("blocks > 1")
    if large.isEmpty():
        return links
    groups = components(links).withColumnsRenamed({"node": "doc", "component": "group"})
    grouped = large.join(groups, "doc", "left").withColumn("group", F.coalesce("group", "doc"))
    largest = grouped.groupBy("component", "group").count().groupBy("component").agg(F.max_by("group", "count").alias("largest"))
    outside = stored(
        grouped.join(largest, "component").where("group != largest").select("doc", "component", "block", "blocks"), "outside-texts"
    )
    # Each block of texts outside the largest group meets every block of the cluster.
    meeting = outside.select("component", F.col("block").alias("from")).distinct()
    visits = outside.withColumn("to", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = visits.select("doc", "component", F.col("block").alias("from"), "to", F.lit(True).alias("hub")).union(
        large.join(meeting, "component").select("doc", "component", "from", F.col("block").alias("to"), F.lit(False).alias("hub"))
    )
    once = rows.groupBy("doc", "component", "from", "to").agg(F.max("hub").alias("hub"))
    return links.union(_compare(texts(once), ["component", "from", "to"], size, least_percent))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, least_percent: int = 80) -> DataFrame:
    """The group of each text: ``doc_id, n_shingles, component_id``.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored.
    Two texts are linked when their sets of shingles (runs of
    ``shingle_words`` words, A-Z as a-z) have at least ``least_percent`` % of
    their union in common; ``component_id`` is the smallest doc_id that links
    lead to. A text with fewer words has all of them as its one shingle; null
    and empty texts have none and form groups of their own.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = stored(
        docs.mapInArrow(
            partial(_sketch, size=shingle_words), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
        ),
        "sketches",
    )
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = stored(
        sketches.where("n_shingles > 0").groupBy(same_set).agg(F.min("doc_id").alias("doc"), F.first("bands").alias("bands")),
        "shingle-sets",
    )
    buckets = classes.select("doc", F.explode("bands").alias("bucket"))
    first = stored(
        buckets.groupBy("bucket").agg(F.min("doc").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "crowded-buckets"
    )
    near = components(buckets.join(first, "bucket").select(F.col("first").alias("a"), F.col("doc").alias("b")))
    clusters = near.withColumnRenamed("node", "doc").join(classes.select("doc", "n_shingles"), "doc")
    groups = components(_similar_texts(docs, clusters, shingle_words, least_percent))
    grouped = stored(
        classes.join(groups.withColumnRenamed("node", "doc"), "doc", "left").select(
            *same_set, F.coalesce("component", "doc").alias("component_id")
        ),
        "grouped-sets",
    )
    return sketches.join(grouped, same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
