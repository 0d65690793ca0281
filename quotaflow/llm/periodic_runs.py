"""Periodic runs: find stretches of text that repeat the same words over and over.

Two places of a text from which the same words follow are a maximal pair when
neither the words before them agree nor the words after the common ones. If
the common words reach from the first place to the second one at least, the
pair spans a stretch that repeats with the distance as its period, and as
nothing more agrees on either side, the stretch can't be extended. So runs are
read off maximal pairs as they are. Pairs come from the tree of intervals of a
sorted suffix array, from the longest common beginnings to the shortest; each
interval holds its places in order, classed by the word to their left.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.llm.words import slices, text_bytes, text_of_word, window_numbers, word_numbers

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def repeating_texts(words: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """The indexes of the texts in which some ``size`` words in a row occur twice."""
    numbers, first = window_numbers(words, bounds, size)
    text = text_of_word(bounds)[first]
    order = np.lexsort((numbers, text))
    twice = (numbers[order[1:]] == numbers[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    return np.unique(text[order[1:]][twice])


def sorted_suffixes(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of a text ordered by the words that follow, and how many words each has in common with the one before.

    Only places that have ``least`` words in common with another one are sure to be there.
    Ranks by the first words are refined to twice as many words at a time.
    """
    n = len(words)
    _, word, count = np.unique(words, return_inverse=True, return_counts=True)
    # A place's rank is the number of places up to the first of its group; 0 stands for the end of the text.
    rank = np.append((np.cumsum(count) - count)[word] + 1, 0).astype(np.int32)
    shared = np.flatnonzero(count[word] > 1)
    ranks, size, kept = [rank], 1, shared
    while len(shared):
        if size <= least:
            kept = shared
        first, second = rank[shared], rank[np.minimum(shared + size, n)]
        order = np.lexsort((second, first))
        shared, first, second = shared[order], first[order], second[order]
        at = np.arange(len(shared))
        new_first = np.append(True, first[1:] != first[:-1])
        new = new_first | np.append(True, second[1:] != second[:-1])
        group, subgroup = np.maximum.accumulate(np.where(new_first, at, 0)), np.maximum.accumulate(np.where(new, at, 0))
        rank = rank.copy()
        rank[shared] = first + subgroup - group
        ranks.append(rank)
        shared = shared[~(new & np.append(new[1:], True))]
        size *= 2
    places = kept[np.argsort(rank[kept])]
    one, other, common = places[:-1].copy(), places[1:].copy(), np.zeros(max(len(places) - 1, 0), np.int64)
    for level in reversed(range(len(ranks))):
        same = np.flatnonzero(ranks[level][one] == ranks[level][other])
        for values in (one, other, common):
            values[same] += 1 << level
    return places, np.append(0, common)[: len(places)]


def maximal_pairs(places: list[int], common: list[int], left: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """Maximal pairs no further apart than they have words in common, as first place, distance and common words.

    ``places`` and ``common`` are those of ``sorted_suffixes``; ``left`` has the
    word before each place of the text. Pairs with fewer than ``least`` words in
    common are left out.
    """
    waiting: list[tuple[int, list[int]]] = []
    held: list[int] = []
    for place, shared in zip([*places, -1], [*common, 0]):
        while waiting and waiting[-1][0] >= shared:
            depth, others = waiting.pop()
            few, many = sorted((held, others), key=len)
            for one in few:
                # Places so near to each other are a period apart, so all but the first of them follow the same word.
                at = bisect_right(many, one)
                while at < len(many) and many[at] - one <= depth and left[many[at]] != left[one]:
                    yield one, many[at] - one, depth
                    at += 1
                at = bisect_left(many, one - depth)
                if at < len(many) and many[at] < one and left[many[at]] != left[one]:
                    yield many[at], one - many[at], depth
            for one in few:
                insort(many, one)
            held = many
        if shared >= least:
            waiting.append((shared, held))
        held = [place]


def find_runs(words: np.ndarray, min_words: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run in the words of one text, by start, then period."""
    # With a period of at most half the run, half of it at least is common to both places.
    least = -(-min_words // 2)
    places, common = sorted_suffixes(words, least)
    _, left = np.unique(words, return_inverse=True)
    periods: dict[tuple[int, int], int] = {}
    for start, period, shared in maximal_pairs(places.tolist(), common.tolist(), [-1, *left.tolist()], least):
        run = start, period + shared
        # Multiples of a run's period give the same stretch.
        if run[1] >= min_words and period < periods.get(run, run[1]):
            periods[run] = period
    return sorted(((start, length, period) for (start, length), period in periods.items()), key=lambda run: (run[0], run[2]))


def _collapse(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    words = text.split()
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def _find(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words, bounds = word_numbers(batch.column("text"), lower=False)
        runs: list[list[tuple[int, int, int]]] = [[] for _ in range(len(batch))]
        for text in repeating_texts(words, bounds, -(-min_words // 2)):
            runs[text] = find_runs(words[bounds[text] : bounds[text + 1]], min_words)
        data, offsets = text_bytes(batch.column("text"))
        collapsed = [_collapse(data[start:end].tobytes(), found) for start, end, found in zip(offsets, offsets[1:], runs)]
        as_rows = [[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs]
        yield pa.record_batch(
            [batch.column("doc_id"), pa.array(as_rows, _RUNS), pa.array(collapsed, pa.binary()).cast(pa.string())],
            ["doc_id", "runs", "collapsed"],
        )


def periodic_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """The periodic runs of each text: ``doc_id, runs, collapsed``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, and each
    row is treated on its own. A run is a stretch of at least ``min_words``
    words and twice its smallest period in which words a period apart are the
    same, case included, and which the words beside it don't continue. ``runs``
    lists ``start, length, period`` in words, by start, then period.
    ``collapsed`` is the text with one period left of each run, words parted by
    one space. Null, empty and shorter texts have no runs; ``collapsed`` is never null.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_find, min_words=min_words), "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    )
