"""Sequence packing: cut documents into token pieces and fill fixed-length sequences with them.

Groups of pieces are packed side by side, best fit first from the longest
piece down. Dual-feasible functions give each group a lower bound on the
sequences it needs; what a group uses beyond its bound can only be saved by
mixing its pieces with others', so its emptiest sequences are opened again and
their pieces packed together with those of the other groups.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from quotaflow.llm.storage import stored
from quotaflow.llm.words import IS_SPACE, slices, text_bytes, word_spans

#: Pieces packed at once by one task, about.
GROUP_PIECES = 20_000
#: Sequences opened again for each one that a group uses beyond its lower bound.
REOPENED = 4
#: Times that groups exchange pieces, at most; lengths that no packing can fit would go round for ever.
EXCHANGES = 4

_CACHED_WORDS = 500_000


def _packed(ids: Iterable[int]) -> bytes:
    """Ids as bytes, a quarter of the memory of a list."""
    return array("I", ids).tobytes()


class _WordTokens:
    """Token ids of whole texts, looked up word by word.

    No token crosses white space in this kind of vocabulary, which has to lower
    its input's case, so a text's ids are its words' ids in a row and each new
    word is encoded once.
    """

    def __init__(self, path: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.end_id = end_id
        self.forget()

    def forget(self) -> None:
        # Number 0 is the end of a text.
        self.known: dict[bytes, int] = {}
        self.stems: dict[str, bytes] = {}
        self.ids = np.array([self.end_id], np.uint32)
        self.starts = np.zeros(1, np.int64)
        self.counts = np.ones(1, np.int64)

    def learn(self, words: list[bytes]) -> None:
        """Encode new words; letters and a stop after them are tokens apart, so that stems are shared."""
        parts, stems = [], set()
        for word in words:
            text = word.decode()
            # A capital I with a dot becomes two characters in lower case, the second of which joins the stop.
            stopped = text[-1] in ".," and text[:-1].isalpha() and text[:-1].lower().isalpha()
            stem, mark = (text[:-1], text[-1]) if stopped else (text, "")
            stem = stem.lower() if stem.isascii() and stem.isalpha() else stem
            parts.append((stem, mark))
            stems.add(stem)
            stems.add(mark)
        new = stems.difference(self.stems)
        # Small ASCII letters are one piece that the vocabulary's steps before the merges leave as it is.
        plain = [stem for stem in new if stem.isascii() and stem.isalpha()]
        self.stems.update((stem, _packed(token.id for token in self.tokenizer.model.tokenize(stem))) for stem in plain)
        other = list(new.difference(plain))
        encoded = self.tokenizer.encode_batch_fast(other, add_special_tokens=False)
        self.stems.update(zip(other, (_packed(e.ids) for e in encoded)))
        ids = [self.stems[stem] + self.stems[mark] for stem, mark in parts]
        counts = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        self.known.update(zip(words, range(len(self.known) + 1, len(self.known) + 1 + len(words))))
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(counts) - counts)
        self.counts = np.append(self.counts, counts)
        self.ids = np.append(self.ids, np.frombuffer(b"".join(ids), np.uint32))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids end."""
        data, offsets = text_bytes(texts)
        first, end, bounds = word_spans(data, offsets)
        letters = pa.py_buffer(data[~IS_SPACE[data]])
        places = pa.py_buffer(np.append(0, np.cumsum(end - first)))
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first), [None, places, letters]).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > _CACHED_WORDS:
            self.forget()
        if new := [word for word in distinct if word not in self.known]:
            self.learn(new)
        numbers = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        numbers = np.insert(numbers[words.indices.to_numpy()], bounds[1:], 0)
        counts = self.counts[numbers]
        after = np.cumsum(counts)
        places = np.arange(after[-1]) + np.repeat(self.starts[numbers] - after + counts, counts)
        return self.ids[places], after[bounds[1:] + np.arange(len(texts))]


_word_tokens = cache(_WordTokens)


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, max_tokens: int) -> Iterator[pa.RecordBatch]:
    encoder = _word_tokens(tokenizer, end_id)
    for batch in slices(batches, "text"):
        ids, ends = encoder.encode(batch.column("text"))
        lengths = np.diff(ends, prepend=0)
        pieces = -(-lengths // max_tokens)
        doc = np.repeat(np.arange(len(lengths)), pieces)
        piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = piece * max_tokens
        length = np.minimum(max_tokens, lengths[doc] - start)
        offsets = np.append(0, np.cumsum(length)) * 4
        data = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(doc), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))]
        )
        yield pa.record_batch(
            [batch.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), data.cast(pa.binary())],
            ["doc_id", "piece", "start", "length", "ids"],
        )


def token_pieces(docs: DataFrame, tokenizer: str | None = None, end_id: int = 1, max_tokens: int = 4096) -> DataFrame:
    """The token ids of each document, cut into pieces of at most ``max_tokens``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. The ids
    are those of the whole text and then ``end_id``, so a null or empty text
    gives one piece with that id alone. ``tokenizer`` names the vocabulary
    file, by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR; every
    executor needs it under that path. It must be one that drops white space.
    Returns ``doc_id, piece, start, length, ids``; ids are little-endian
    unsigned 32-bit numbers.
    """
    path = tokenizer or str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_pieces, tokenizer=path, end_id=end_id, max_tokens=max_tokens),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def least_sequences(lengths: np.ndarray, capacity: int) -> float:
    """A lower bound on the sequences that any packing of these lengths needs, before rounding up.

    Each dual-feasible function maps lengths so that no full sequence maps to
    more than 1; the sum over all pieces is then a bound. The first family
    counts pieces that leave no room for one of ``small`` tokens or more as a
    whole sequence and pieces under ``small`` as nothing; the second rounds to
    multiples of 1 / k.
    """
    size, count = np.unique(lengths, return_counts=True)
    best = 0.0
    for small in np.append(0, size[size <= capacity // 2]):
        worth = np.where(size > capacity - small, capacity, np.where(size >= small, size, 0))
        best = max(best, float(worth @ count) / capacity)
    for k in range(1, 21):
        scaled = (k + 1) * size
        worth = np.where(scaled % capacity == 0, size / capacity, scaled // capacity / k)
        best = max(best, float(worth @ count))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, and each sequence's free room.

    Takes the pieces in the order given, which should fall in length, and puts
    each into the fullest sequence that has room for it.
    """
    sequence, offset, room = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a sequence has room r
    for i, length in enumerate(lengths.tolist()):
        if fitting := rooms >> length:
            free = length + (fitting & -fitting).bit_length() - 1
            at = with_room[free].pop()
            if not with_room[free]:
                rooms ^= 1 << free
        else:
            free, at = capacity, len(room)
            room.append(capacity)
        sequence[i], offset[i] = at, capacity - free
        room[at] = free - length
        with_room[free - length].append(at)
        rooms |= 1 << (free - length)
    return sequence, offset, np.array(room, np.int64)


def _pack_group(batches: Iterator[pa.RecordBatch], capacity: int, round_number: int, last: bool) -> Iterator[pa.RecordBatch]:
    held = list(batches)
    if not held:
        return
    rows = pa.Table.from_batches(held)
    lengths = rows.column("length").to_numpy()
    order = np.lexsort((rows.column("_order").to_numpy(), -lengths))
    rows, lengths = rows.take(pa.array(order)), lengths[order]
    sequence, offset, room = best_fit(lengths, capacity)
    reopened = np.zeros(len(room), dtype=bool)
    if not last:
        beyond = len(room) - least_sequences(lengths, capacity)
        reopened[np.argsort(-room, kind="stable")[: int(np.ceil(beyond * REOPENED))]] = True
        reopened &= room > 0
    number = (round_number << 56) + (TaskContext.get().partitionId() << 28) + sequence
    for name, values in (("sequence_id", number), ("offset", offset), ("_open", reopened[sequence])):
        rows = rows.append_column(name, pa.array(values))
    yield from rows.to_batches(50_000)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Place pieces in as few sequences of ``capacity`` tokens as can be found.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``);
    its other columns ride along, so keep them few. Adds ``sequence_id`` (any
    numbers) and ``offset``, in place of any columns of these names; a
    sequence's pieces follow each other without gaps from 0. Repeated rows are
    packed as often as they come.
    """
    pieces = pieces.drop("sequence_id", "offset", "_open", "_order")
    schema = StructType(
        [
            *pieces.schema.fields,
            StructField("_order", LongType()),
            StructField("sequence_id", LongType()),
            StructField("offset", LongType()),
            StructField("_open", BooleanType()),
        ]
    )
    left = stored(pieces.withColumn("_order", F.xxhash64("doc_id", "piece")), "pieces")
    placed, round_number = [], 0
    while rows := left.count():
        groups = -(-rows // GROUP_PIECES)
        packed = stored(
            left.repartition(groups, "_order", F.lit(round_number)).mapInArrow(
                partial(_pack_group, capacity=capacity, round_number=round_number, last=groups == 1 or round_number == EXCHANGES), schema
            ),
            "packed",
        )
        placed.append(packed.where(~F.col("_open")))
        left = packed.where("_open").select(left.columns)
        round_number += 1
    if not placed:
        return left.withColumns({"sequence_id": F.lit(None).cast("long"), "offset": F.lit(None).cast("long")}).drop("_order")
    out = placed[0]
    for more in placed[1:]:
        out = out.unionByName(more)
    return out.drop("_order", "_open")
