"""Benchmark decontamination: find benchmark passages in texts, also with some words replaced.

Spaced seeds hash a few words of a short span and ignore the rest, so a
replaced word spoils only the seeds that look at it. Texts' seeds are tested
against a bitmap of all benchmark seeds where the text is read; only places
with many hits are joined with the benchmark and compared word by word.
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
from quotaflow.llm.storage import stored
from quotaflow.llm.words import mix, slices, text_of_word, word_numbers

#: Words of a span that a seed looks at. In any 15 words with up to 3 replaced, at least 8 of these seeds are intact.
MASKS = ("1111", "11011", "1100101", "10010101")
STRETCH = 15
LEAST_HITS = 8

#: Of shorter items with a fifth of the words replaced, so many seeds are intact by number of words. Of five words none is
#: sure to be, but all are in an exact copy. Fewer words than four occur in any text and don't tell a copy.
SHORT_HITS = {4: 1, 5: 1, 6: 1, 7: 2, 8: 4, 9: 6, 10: 3, 11: 5, 12: 7, 13: 9, 14: 12}

#: Words kept on both sides of a place with hits, for overlaps that reach further.
MARGIN = 32

_REGION = "doc_id long, start int, words array<long>, seeds array<long>, places array<int>"


def _seeds(words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask, the numbers of all its seeds and the index of their first words."""
    text = text_of_word(bounds)
    for number, mask in enumerate(MASKS, 1):
        n = max(0, len(words) - len(mask) + 1)
        first = np.flatnonzero(text[:n] == text[len(words) - n :])
        sums = np.full(n, number, np.uint64)
        for k, used in enumerate(mask):
            if used == "1":
                sums = mix(sums) + words[k : k + n]
        yield mix(sums[first]), first


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words, bounds = word_numbers(batch.column("text"))
        text = text_of_word(bounds)
        for seeds, first in _seeds(words, bounds):
            item = batch.column("item").take(pa.array(text[first]))
            place = (first - bounds[text[first]]).astype(np.int32)
            size = np.diff(bounds)[text[first]].astype(np.int32)
            yield pa.record_batch(
                [pa.array(seeds.view(np.int64)), item, pa.array(place), pa.array(size)], ["seed", "item", "item_place", "item_words"]
            )


def _spans(flags: np.ndarray) -> np.ndarray:
    """First and end of each run of set flags."""
    return np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))).reshape(-1, 2)


def _regions(batches: Iterator[pa.RecordBatch], bitmaps: Broadcast) -> Iterator[pa.RecordBatch]:
    """Stretches of texts with as many hits as some benchmark item needs; ``bitmaps`` has the seeds for each number of hits."""
    starts = STRETCH - min(map(len, MASKS)) + 1
    for batch in slices(batches, "text"):
        ids = batch.column("doc_id").to_pylist()
        words, bounds = word_numbers(batch.column("text"))
        hits = {needed: np.zeros(len(words) + starts, np.int64) for needed in bitmaps.value}
        seeds, places = [], []
        for numbers, first in _seeds(words, bounds):
            known = np.zeros(len(numbers), dtype=bool)
            for needed, bitmap in bitmaps.value.items():
                found = may_hold(bitmap, numbers)
                hits[needed][first[found]] += 1
                known |= found
            seeds.append(numbers[known])
            places.append(first[known])
        seeds, places = np.concatenate(seeds), np.concatenate(places)
        order = np.argsort(places, kind="stable")
        seeds, places = seeds[order], places[order]
        enough = np.zeros(len(words) + 1, dtype=bool)
        for needed, found in hits.items():
            sums = np.append(0, np.cumsum(found))
            enough |= sums[starts:] - sums[:-starts] >= needed
        dense = np.flatnonzero(enough)
        near = np.zeros(len(words) + 1, np.int64)
        np.add.at(near, np.minimum(dense, len(words)), 1)
        np.add.at(near, np.minimum(dense + STRETCH, len(words)), -1)
        rows = []
        for text in np.unique(np.searchsorted(bounds, dense, "right") - 1):
            if text >= len(ids):
                continue
            low, high = bounds[text], bounds[text + 1]
            for start, end in _spans(np.cumsum(near)[low:high] > 0) + low:
                inside = slice(*np.searchsorted(places, [start, end]))
                start, end = max(low, start - MARGIN), min(high, end + MARGIN)
                rows.append(
                    {
                        "doc_id": ids[text],
                        "start": start - low,
                        "words": words[start:end].view(np.int64),
                        "seeds": seeds[inside].view(np.int64),
                        "places": (places[inside] - start).astype(np.int32),
                    }
                )
        if rows:
            yield pa.RecordBatch.from_pylist(
                rows,
                pa.schema(
                    [("doc_id", pa.int64()), ("start", pa.int32()), ("words", pa.list_(pa.int64()))]
                    + [("seeds", pa.list_(pa.int64())), ("places", pa.list_(pa.int32()))]
                ),
            )


def longest_stretch(equal: np.ndarray, least_percent: int) -> tuple[int, int]:
    """First and end of the longest stretch of which at least ``least_percent`` % is true."""
    sums = np.append(0, np.cumsum(np.where(equal, 100, 0) - least_percent))
    # Of all starts, only those with a new least sum can begin the longest stretch for an end.
    least = np.minimum.accumulate(sums)
    first = np.searchsorted(-least, -sums, "left")
    end = int(np.argmax(np.arange(len(sums)) - first))
    return int(first[end]), end


def _overlaps(batches: Iterator[pa.RecordBatch], least_percent: int) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "item", "doc_start", "n_words", "n_equal"]
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            item, _ = word_numbers(pa.array([row["text"]]))
            words, shift = np.array(row["words"], np.int64).view(np.uint64), row["shift"]
            equal = np.zeros(len(item), dtype=bool)
            low, high = max(0, -shift), max(0, -shift, min(len(item), len(words) - shift))
            equal[low:high] = item[low:high] == words[low + shift : high + shift]
            first, end = longest_stretch(equal, least_percent)
            if end - first >= min(STRETCH, len(item)) and end > first:
                rows.append((row["doc_id"], row["item"], row["start"] + shift + first, end - first, int(equal[first:end].sum())))
        columns = zip(*rows) if rows else [[]] * len(names)
        yield pa.record_batch([pa.array(column, pa.int64()) for column in columns], names)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, least_percent: int = 80) -> DataFrame:
    """Texts that hold a passage of a benchmark item, one row for each such pair.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. A passage counts when at least
    ``least_percent`` % of its words are equal, place by place and with A-Z as
    a-z, over 15 words or the whole of a shorter item. Found for certain are
    passages with no more than 3 words replaced in some 15, and shorter items
    with up to a fifth of their words replaced, of five words only exact
    copies. Items of fewer than 4 words, null texts among them, are never found.

    Returns ``doc_id, item_id``, the longest overlap's first word in the text
    ``doc_start``, its length ``n_words``, and ``n_equal``.
    """
    items = stored(
        benchmark.select("item_id", "text").distinct().withColumn("item", F.xxhash64("item_id", "text")), "benchmark-items"
    )
    item_seeds = stored(
        items.select("item", "text").mapInArrow(_item_seeds, "seed long, item long, item_place int, item_words int"), "benchmark-seeds"
    )
    sizes = [row["item_words"] for row in item_seeds.where(F.col("item_words") < STRETCH).select("item_words").distinct().collect()]
    bitmaps = {LEAST_HITS: number_bitmap(item_seeds.where(F.col("item_words") >= STRETCH), "seed")}
    for needed in {SHORT_HITS[size] for size in sizes}:
        alike = [size for size in sizes if SHORT_HITS[size] == needed]
        bitmaps[needed] = number_bitmap(item_seeds.where(F.col("item_words").isin(alike)), "seed")
    bitmaps = docs.sparkSession.sparkContext.broadcast(bitmaps)
    regions = stored(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(partial(_regions, bitmaps=bitmaps), _REGION),
        "benchmark-regions",
    )
    pairs = (
        regions.select("doc_id", "start", F.inline(F.arrays_zip("seeds", "places")).alias("seed", "place"))
        .join(item_seeds, "seed")
        .select("doc_id", "start", "item", (F.col("place") - F.col("item_place")).alias("shift"))
        .distinct()
    )
    found = (
        pairs.join(regions.select("doc_id", "start", "words"), ["doc_id", "start"])
        .join(items.select("item", "text"), "item")
        .mapInArrow(partial(_overlaps, least_percent=least_percent), "doc_id long, item long, doc_start long, n_words long, n_equal long")
    )
    longest = F.max(F.struct("n_words", "n_equal", -F.col("doc_start"))).alias("best")
    best = found.groupBy("doc_id", "item").agg(longest)
    return best.join(items.select("item", "item_id"), "item").select(
        "doc_id", "item_id", (-F.col("best.col3")).alias("doc_start"), "best.n_words", "best.n_equal"
    )
