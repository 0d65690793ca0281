"""Language-model scores: n-gram counts in a log-frequency Bloom filter that every worker holds.

An n-gram counted c times is entered once for each power of two up to c. A
lookup probes for the first power, the second and so on until one is missing,
and so learns the count to within a factor of two. Probabilities interpolate
the n-gram shares found that way with those of single tokens. The filter grows
with the training texts; one too large for every worker is held a part at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.llm.storage import stored
from quotaflow.llm.words import mix, slices, word_numbers

#: Tokens up to 1 in so many are kept with their exact counts, so there are no more of them than this.
EXACT_SHARE = 1 << 22
#: N-grams that occur less often don't enter the filter and leave it to shorter ones.
LEAST_COUNT = 2
#: Bytes of the filter that workers hold at once.
PART_BYTES = 256 << 20

_END = np.uint64(0x5EED)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PROBES = 4
_ENTRY_BITS = 8
_BLOCK_TOKENS = 1 << 20
_BUFFER_TOKENS = 1 << 22


def token_numbers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text and an end token after them, as numbers, and where each text starts (one more at the end)."""
    words, bounds = word_numbers(texts)
    return np.insert(words, bounds[1:], _END), bounds + np.arange(len(bounds))


def n_grams(tokens: np.ndarray, bounds: np.ndarray, order: int) -> list[np.ndarray]:
    """For 1 to ``order`` tokens, a number for the run that ends at each token. Before a text stand end tokens."""
    place = np.arange(len(tokens)) - np.repeat(bounds[:-1], np.diff(bounds))
    runs = [tokens]
    for back in range(1, order):
        before = np.full(len(tokens), _END)
        before[back:] = tokens[:-back]
        before[place < back] = _END
        runs.append(mix(runs[-1] + mix(before + np.uint64(back))))
    return runs


def _counted(numbers: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    values, at = np.unique(np.concatenate(numbers), return_inverse=True)
    return values, np.bincount(at, np.concatenate(counts), len(values)).astype(np.int64)


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in slices(batches, "text"):
        held.append(np.unique(token_numbers(batch.column("text"))[0], return_counts=True))
        if sum(len(values) for values, _ in held) > _BUFFER_TOKENS:
            held = [_counted(*map(list, zip(*held)))]
            if len(held[0][0]) > _BUFFER_TOKENS // 2:
                yield pa.record_batch([pa.array(held[0][0].view(np.int64)), pa.array(held[0][1])], ["token", "n"])
                held = []
    if held:
        values, counts = _counted(*map(list, zip(*held)))
        yield pa.record_batch([pa.array(values.view(np.int64)), pa.array(counts)], ["token", "n"])


def _in_block(numbers: np.ndarray, block_bits: int) -> np.ndarray:
    return (numbers >> np.uint64(63 - block_bits) >> np.uint64(1)).astype(np.int64)


def _gram_counts(batches: Iterator[pa.RecordBatch], order: int, block_bits: int) -> Iterator[pa.RecordBatch]:
    """Sorted n-grams with their counts, packed by block of the filter."""

    def packed(numbers: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(numbers), return_counts=True)
        block = _in_block(values, block_bits)
        starts = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
        ends = np.append(starts[1:], len(values))
        grams = [values[a:b].tobytes() for a, b in zip(starts, ends)]
        times = [counts[a:b].astype(np.uint32).tobytes() for a, b in zip(starts, ends)]
        return pa.record_batch([pa.array(block[starts]), pa.array(grams), pa.array(times)], ["block", "grams", "counts"])

    held: list[np.ndarray] = []
    for batch in slices(batches, "text"):
        held += n_grams(*token_numbers(batch.column("text")), order)
        if sum(map(len, held)) > _BUFFER_TOKENS:
            yield packed(held)
            held = []
    if held:
        yield packed(held)


def _places(numbers: np.ndarray, level: int, bits: np.ndarray | int) -> Iterator[np.ndarray]:
    """The bits, among a block's power of two, that stand for each n-gram at this power of its count."""
    drawn = mix(numbers + np.uint64(level) * _STEP if level < 2 else numbers + np.uint64(level * int(_STEP) % 2**64))
    step = (drawn >> np.uint64(32)) | np.uint64(1)
    for _ in range(_PROBES):
        yield (drawn & np.uint64(0xFFFFFFFF)) & np.asarray(bits - 1, np.uint64)
        drawn = drawn + step


def _filter_block(rows: pa.Table) -> pa.Table:
    """One block of the filter, from all counts of its n-grams."""
    joined = lambda name, kind: [np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)]
    numbers, counts = _counted(joined("grams", np.uint64), joined("counts", np.uint32))
    numbers, counts = numbers[counts >= LEAST_COUNT], counts[counts >= LEAST_COUNT]
    levels = np.log2(counts / LEAST_COUNT).astype(np.int64) + 1
    bits = 1 << max(6, int(levels.sum() * _ENTRY_BITS - 1).bit_length())
    flags = np.zeros(bits, dtype=bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for place in _places(numbers[levels >= level], level, bits):
            flags[place] = True
    return pa.table({"block": rows.column("block")[:1], "bits": pa.array([np.packbits(flags, bitorder="little").tobytes()])})


@dataclass
class CountFilter:
    """Blocks of the filter in a row, from number ``first`` on."""

    first: int
    block_bits: int
    starts: np.ndarray
    bits: np.ndarray
    flags: np.ndarray

    def levels(self, numbers: np.ndarray) -> np.ndarray:
        """The power of two, counted from 1, that each n-gram's count reaches; 0 for those not in these blocks."""
        level, found = 0, np.zeros(len(numbers), np.uint8)
        block = _in_block(numbers, self.block_bits) - self.first
        left = np.flatnonzero((block >= 0) & (block < len(self.starts)))
        while len(left):
            level += 1
            start, bits = self.starts[block[left]], self.bits[block[left]]
            held = np.ones(len(left), dtype=bool)
            for place in _places(numbers[left], level, bits):
                byte = self.flags[start + (place >> np.uint64(3)).astype(np.int64)]
                held &= (byte >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
            left = left[held]
            found[left] = level
        return found


def counts_of(levels: np.ndarray) -> np.ndarray:
    """Counts of n-grams to within a factor of two, 0 for those that aren't in the filter."""
    return np.where(levels > 0, LEAST_COUNT * 2.0 ** (levels.astype(float) - 1), 0)


@dataclass
class Model:
    """What every worker needs of the training texts; its size has a bound whatever theirs."""

    order: int
    tokens: int
    distinct: int
    frequent: np.ndarray
    frequent_counts: np.ndarray
    block_bits: int

    def exact_counts(self, tokens: np.ndarray) -> np.ndarray:
        """Counts of the frequent tokens, and -1 for all others."""
        if not len(self.frequent):
            return np.full(len(tokens), -1)
        at = np.minimum(np.searchsorted(self.frequent, tokens), len(self.frequent) - 1)
        return np.where(self.frequent[at] == tokens, self.frequent_counts[at], -1)

    def smoothed(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.1) / (self.tokens + 0.1 * (self.distinct + 1))


class Training(NamedTuple):
    """A model, the exact count of each token (``token, n``), and the filter's blocks (``block, bits``)."""

    model: Model
    counts: DataFrame
    blocks: DataFrame


def train(docs: DataFrame, order: int = 2) -> Training:
    """Learn from all texts of ``docs``; n-grams have up to ``order`` tokens."""
    counts = stored(
        docs.select("text").mapInArrow(_token_counts, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")), "token-counts"
    )
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.where(F.col("n") * EXACT_SHARE >= tokens).toPandas()
    numbers = frequent["token"].to_numpy(np.int64).view(np.uint64)
    by_number = np.argsort(numbers)
    block_bits = max(0, (tokens * order // _BLOCK_TOKENS).bit_length())
    blocks = (
        docs.select("text")
        .mapInArrow(partial(_gram_counts, order=order, block_bits=block_bits), "block long, grams binary, counts binary")
        .groupBy("block")
        .applyInArrow(_filter_block, "block long, bits binary")
    )
    model = Model(order, tokens, distinct, numbers[by_number], frequent["n"].to_numpy(np.int64)[by_number], block_bits)
    return Training(model, counts, stored(blocks, "filter-blocks"))


def filter_parts(training: Training, part_bytes: int) -> Iterator[CountFilter]:
    """The filter in parts of about ``part_bytes``; the driver holds one of them at a time."""
    first, size = 0, 0
    held: list[bytes] = []

    def part() -> CountFilter:
        sizes = np.array([len(bits) for bits in held], np.int64)
        flags = np.frombuffer(b"".join(held), np.uint8)
        return CountFilter(first, training.model.block_bits, np.cumsum(sizes) - sizes, sizes * 8, flags)

    for row in training.blocks.orderBy("block").toLocalIterator():
        # Blocks without n-grams are missing.
        held += [bytes(8)] * (row["block"] - first - len(held))
        if held and size + len(row["bits"]) > part_bytes:
            yield part()
            first, size, held = row["block"], 0, []
        held.append(row["bits"])
        size += len(row["bits"])
    yield part()


def _levels(texts: pa.Array, model: Model, part: CountFilter) -> np.ndarray:
    """Levels of the n-grams that end at each token, a column for each order; of single tokens only for rare ones."""
    tokens, bounds = token_numbers(texts)
    runs = n_grams(tokens, bounds, model.order)
    levels = np.zeros((len(tokens), model.order), np.uint8)
    rare = model.exact_counts(tokens) < 0
    levels[rare, 0] = part.levels(tokens[rare])
    for k, run in enumerate(runs[1:], 1):
        levels[:, k] = part.levels(run)
    return levels


def _part_levels(batches: Iterator[pa.RecordBatch], model: Broadcast, part: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        ends = np.cumsum(np.diff(token_numbers(batch.column("text"))[1]))
        each = np.split(_levels(batch.column("text"), model.value, part.value), ends[:-1])
        yield pa.record_batch([batch.column("doc_id"), pa.array([levels.tobytes() for levels in each], pa.binary())], ["doc_id", "levels"])


def _scores(batches: Iterator[pa.RecordBatch], model: Broadcast, weight: float, part: Broadcast | None = None) -> Iterator[pa.RecordBatch]:
    """Scores of texts, with the filter or with the levels that were found in its parts."""
    held: Model = model.value
    for batch in slices(batches, "text"):
        tokens, bounds = token_numbers(batch.column("text"))
        if part:
            levels = _levels(batch.column("text"), held, part.value)
        else:
            # An n-gram is in one part only.
            found = [reduce(np.add, (np.frombuffer(one, np.uint8) for one in parts)) for parts in batch.column("levels").to_pylist()]
            levels = np.concatenate(found).reshape(-1, held.order)
        exact = held.exact_counts(tokens)
        rare = exact < 0
        count = np.where(rare, counts_of(levels[:, 0]), exact)
        # The filter can't tell tokens counted less than its least count from unseen ones.
        count[count == 0] = LEAST_COUNT / 4
        chance = held.smoothed(count)
        before = np.append(1.0, count[:-1])
        before[bounds[:-1]] = max(1, int(held.exact_counts(np.array([_END]))[0]))
        for k in range(1, held.order):
            found = counts_of(levels[:, k])
            chance = (1 - weight) * chance + weight * np.minimum(1.0, found / np.maximum(before, 1.0))
            before = np.append(1.0, found[:-1])
        totals = lambda values: np.add.reduceat(values, bounds[:-1])
        known = np.where(rare, 0.0, np.log10(held.smoothed(np.maximum(exact, 0))))
        rare_ends = np.cumsum(totals(rare.astype(np.int64)))
        offsets = pa.array(np.append(0, rare_ends).astype(np.int32))
        yield pa.record_batch(
            [
                batch.column("doc_id"),
                pa.array(np.diff(bounds)),
                pa.array(totals((exact > 0).astype(np.int64))),
                pa.array(totals(known)),
                pa.array(totals(np.log10(chance))),
                pa.ListArray.from_arrays(offsets, pa.array(tokens[rare].view(np.int64))),
            ],
            ["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"],
        )


def score(docs: DataFrame, training: Training, weight: float = 0.2, part_bytes: int = PART_BYTES) -> DataFrame:
    """The log10 probability of each text: ``doc_id, n_tokens, n_known, base_score, score``.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored.
    Tokens are the words, with A-Z as a-z, and an end token, so a null or empty
    text has one. ``n_known`` of them occur in the training texts.
    ``base_score`` adds up the logarithms of single tokens' shares, from exact
    counts and with 0.1 added to each; ``score`` is the model's, in which
    ``weight`` goes to each longer n-gram. A filter of more than ``part_bytes``
    is looked up a part at a time, with the same result.
    """
    model, counts, blocks = training
    docs, broadcast = docs.select(F.col("doc_id").cast("long"), "text"), docs.sparkSession.sparkContext.broadcast
    with_model = partial(_scores, model=broadcast(model), weight=weight)
    parts = filter_parts(training, part_bytes)
    if blocks.agg(F.coalesce(F.sum(F.length("bits")), F.lit(0))).first()[0] <= part_bytes:
        with_model = partial(with_model, part=broadcast(next(parts)))
    else:
        levels = []
        for part in map(broadcast, parts):
            levels.append(stored(docs.mapInArrow(partial(_part_levels, model=with_model.keywords["model"], part=part), "doc_id long, levels binary"), "levels"))
            part.destroy()
        found = reduce(DataFrame.union, levels).groupBy("doc_id").agg(F.collect_list("levels").alias("levels"))
        docs = docs.join(found, "doc_id")
    result = "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>"
    found = stored(docs.mapInArrow(with_model, result), "scores")
    # Counts of rare tokens don't fit on every worker, so these tokens go to their counts.
    share = (F.coalesce("n", F.lit(0)) + F.lit(0.1)) / F.lit(model.tokens + 0.1 * (model.distinct + 1))
    rare = (
        found.select("doc_id", F.explode("rare").alias("token"))
        .join(counts.where(F.col("n") * EXACT_SHARE < model.tokens), "token", "left")
        .groupBy("doc_id")
        .agg(F.count("n").alias("rare_known"), F.sum(F.log10(share)).alias("rare_score"))
    )
    return found.join(rare, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"),
        "score",
    )
