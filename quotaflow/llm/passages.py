"""Repeated passages: find long runs of words that texts share, with a sparse suffix array.

Only suffixes at minimisers are kept: in every stretch of neighbouring word
windows, the one with the least hash. Equal passages have equal minimisers, so
each keeps suffixes at the same words. Sorted suffixes stand next to those they
agree with longest; neighbours are compared word by word, to the right and then
to the left of the minimiser. As many texts can agree further on one side and
too little on the other, suffixes are sorted once by the words after the
minimiser and once by those before it. Suffixes whose first words occur once in the
whole table never reach the sort.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.llm.bitmaps import may_hold, number_bitmap
from quotaflow.llm.storage import stored
from quotaflow.llm.words import slices, text_of_word, window_numbers, word_numbers

#: Words that a minimiser hashes, and neighbouring windows of which one at least is a minimiser.
SEED_WORDS = 8
SPACING = 16

#: 32 MiB for the seeds that occur more than once.
SEED_BITS = 28

_SUFFIX = "seed long, after binary, before binary, doc_id long, place int"
_COLUMNS = ("seed", "after", "before", "doc_id", "place")
_ORDERS = (_COLUMNS, ("seed", "before", "after", "doc_id", "place"))
_MATCH = f"{_SUFFIX}, start int, end int, copy_start int, copy_end int"


def _reach(values: np.ndarray, steps: int, choose: np.ufunc) -> np.ndarray:
    """choose() over each value and the ``steps`` - 1 after it; ``steps`` is a power of 2."""
    width = 1
    while width < steps:
        values = choose(values[:-width], values[width:])
        width *= 2
    return values


def minimisers(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seed numbers and the index of their first words, in order."""
    numbers, first = window_numbers(words, bounds, SEED_WORDS)
    highest = np.iinfo(np.uint64).max
    padded = np.full(len(words) + 2 * SPACING, highest, np.uint64)
    padded[first + SPACING] = numbers
    # A window is the least of some stretch if no stretch around it has a greater least one.
    least = _reach(padded, SPACING, np.minimum)
    around = _reach(least, SPACING, np.maximum)
    chosen = around[first + 1] == numbers
    # At its ends a text has shorter stretches; what is chosen there besides does no harm.
    return numbers[chosen], first[chosen]


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        seeds, count = np.unique(minimisers(*word_numbers(batch.column("text")))[0], return_counts=True)
        yield pa.record_batch([pa.array(seeds.view(np.int64)), pa.array(count)], ["seed", "n"])


def _binary(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _suffixes(batches: Iterator[pa.RecordBatch], repeated: Broadcast, min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words, bounds = word_numbers(batch.column("text"))
        seeds, first = minimisers(words, bounds)
        known = may_hold(repeated.value, seeds)
        seeds, first = seeds[known], first[known]
        text = text_of_word(bounds)[first]
        # A byte for each word; 0 stands where the text has none.
        marks = np.append(words % np.uint64(255) + np.uint64(1), 0).astype(np.uint8)
        after = first[:, None] + np.arange(SEED_WORDS, min_words)
        before = first[:, None] - np.arange(1, SPACING + 1)
        after[after >= bounds[text + 1][:, None]] = len(words)
        before[before < bounds[text][:, None]] = len(words)
        yield pa.record_batch(
            [
                pa.array(seeds.view(np.int64)),
                _binary(marks[after]),
                _binary(marks[before]),
                batch.column("doc_id").take(pa.array(text)),
                pa.array((first - bounds[text]).astype(np.int32)),
            ],
            list(_COLUMNS),
        )


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def _common(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How many bytes each row has in common with the other from the start, up to the end of a text."""
    return np.logical_and.accumulate((rows == others) & (rows > 0), axis=1).sum(1)


def _last_smaller(seed: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """For each row, the last one before it with the same seed and a smaller doc_id, or -1."""
    found, open_rows, current = [], [], None
    for row, (number, doc) in enumerate(zip(seed.tolist(), doc_id.tolist())):
        if number != current:
            open_rows, current = [], number
        while open_rows and open_rows[-1][1] >= doc:
            open_rows.pop()
        found.append(open_rows[-1][0] if open_rows else -1)
        open_rows.append((row, doc))
    return np.array(found, np.int64)


def _matches(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Suffixes that agree with a neighbour from another text, and those that stand for the partition's ends.

    The latter have no ``end``: their other neighbours are in the next
    partitions. What a suffix has in common with texts of smaller doc_ids is a
    copy, so of every word that copies cover, one text has it outside of them.
    """
    held = [batch for batch in batches if len(batch)]
    if not held:
        return
    rows = pa.Table.from_batches(held)
    n = len(rows)
    seed, doc_id, place = (rows.column(name).to_numpy() for name in ("seed", "doc_id", "place"))
    after, before = _matrix(rows.column("after")), _matrix(rows.column("before"))

    def agreeing(mine: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the rows, those that share a passage with their other one, and its words to the left and right."""
        right = SEED_WORDS + _common(after[mine], after[other])
        left = _common(before[mine], before[other])
        enough = left + right >= min_words
        return mine[enough], left[enough], right[enough]

    # The nearest neighbours from other texts stand beyond the rows of the same text.
    runs = np.flatnonzero(np.append(True, doc_id[1:] != doc_id[:-1]))
    run = np.repeat(np.arange(len(runs)), np.diff(np.append(runs, n)))
    last = np.append(runs, n)[run + 1]
    smaller = _last_smaller(seed, doc_id), n - 1 - _last_smaller(seed[::-1], doc_id[::-1])[::-1]
    spans = [(np.full(n, np.iinfo(np.int32).max), np.zeros(n, np.int64)) for _ in range(2)]
    for other, wanted in ((runs[run] - 1, spans[:1]), (last, spans[:1]), (smaller[0], spans), (smaller[1], spans)):
        mine = np.flatnonzero((other >= 0) & (other < n))
        mine = mine[seed[mine] == seed[other[mine]]]
        mine, left, right = agreeing(mine, other[mine])
        for start, end in wanted:
            start[mine] = np.minimum(start[mine], place[mine] - left)
            end[mine] = np.maximum(end[mine], place[mine] + right)
    matched = np.flatnonzero(spans[0][1])
    for name, values in zip(("start", "end", "copy_start", "copy_end"), (*spans[0], *spans[1])):
        rows = rows.append_column(name, pa.array(values.astype(np.int32)))
    yield from rows.take(pa.array(matched)).to_batches(50_000)
    ends = {0, n - 1}
    for edge in (0, n - 1):
        # The smallest doc_id with the passage at the edge meets those of the next partition.
        like = np.flatnonzero(seed == seed[edge])
        like, _, _ = agreeing(like, np.full(len(like), edge))
        if len(like):
            ends.add(int(like[np.argmin(doc_id[like])]))
    edges = rows.take(pa.array(sorted(ends)))
    yield from edges.set_column(6, "end", pa.nulls(len(ends), pa.int32())).to_batches()


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        columns: tuple[list, list] = ([], [])
        for found in batch.column(1).to_pylist():
            for column, kind in zip(columns, ("", "copy_")):
                merged: list[dict] = []
                for start, end in sorted((x[f"{kind}start"], x[f"{kind}end"]) for x in found if x[f"{kind}end"]):
                    if merged and start <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], end)
                    else:
                        merged.append({"start": start, "end": end})
                column.append(merged)
        yield pa.record_batch([batch.column(0), *(pa.array(c, spans) for c in columns)], ["doc_id", "passages", "copies"])


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Texts that share passages of at least ``min_words`` words with other texts.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored.
    Words compare with A-Z as a-z. Null, empty and shorter texts share nothing,
    and a passage that repeats only inside one text doesn't count. Returns
    ``doc_id, passages, copies``, both lists of ``start, end`` in words of the
    text: all that is shared, and of that what a text with a smaller doc_id
    holds too, so that one text keeps each passage when all copies are removed. ``min_words`` is 32 or more. Words are compared by one
    byte each, so a passage can seem a word or two longer than it is.

    A text is compared with its neighbours in both sorted orders. A passage can
    be missed only where, at every minimiser in it, other texts agree longer to
    the right but too little to the left, and yet others the other way round.
    """
    if min_words < 2 * SPACING:
        raise ValueError(f"min_words must be at least {2 * SPACING}")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    seeds = docs.mapInArrow(_seeds, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n")).where("n > 1")
    repeated = docs.sparkSession.sparkContext.broadcast(number_bitmap(seeds, "seed", SEED_BITS))
    suffixes = stored(docs.mapInArrow(partial(_suffixes, repeated=repeated, min_words=min_words), _SUFFIX), "suffixes")
    compare = partial(_matches, min_words=min_words)
    found = []
    for order in _ORDERS:
        matches = stored(suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, _MATCH), "matches")
        # A few rows for each sorted partition, so one task can compare them.
        edges = matches.where("end is null").select(*_COLUMNS).distinct().coalesce(1).sortWithinPartitions(*order)
        found += [part.where("end is not null").drop("after", "before") for part in (matches, edges.mapInArrow(compare, _MATCH))]
    return (
        reduce(DataFrame.union, found)
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "end", "copy_start", "copy_end")).alias("found"))
        .mapInArrow(_merge, "doc_id long, passages array<struct<start:int,end:int>>, copies array<struct<start:int,end:int>>")
    )
