"""Repeated lines: drop a line that many documents share from all but one of them.

Hashes of the lines are range-partitioned and sorted by document and position,
so a task streams each line's occurrences with the document that keeps it
first. The result is a small bitmap per document, not text. A line so frequent
that it spans several partitions is settled from the partitions' edges.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quotaflow.llm.storage import stored

_BLANK = " \t\n\x0b\x0c\r"
_KEY = ("key_high", "key_low")
_OCCURRENCES = "doc_id long, line int, key_high long, key_low long"


def _occurrences(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("line", pa.int32()), ("key_high", pa.int64()), ("key_low", pa.int64())])
    for batch in batches:
        ids, places, digests = [], [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for place, line in enumerate((text or "").split("\n")):
                key = line.strip(_BLANK)
                if len(key) >= min_chars:
                    ids.append(doc_id)
                    places.append(place)
                    digests.append(hashlib.blake2b(key.encode().lower(), digest_size=16).digest())
        keys = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(places, pa.int32()), *map(pa.array, keys.T.copy())], schema)


def _stream(rows: Iterable[tuple], min_documents: int) -> Iterator[tuple]:
    """(document, line, key) of the occurrences to drop, from (key, document, line) in order.

    The key is None where that is certain. The first key of a partition may
    have begun in the one before, and the last may go on in the next: for
    these, the rows that can still matter come with their key, and those with
    no line only tell that the document holds it.
    """
    last: list[tuple] = []
    for number, (key, run) in enumerate(groupby(rows, key=itemgetter(0))):
        if number == 0:
            for _, doc_id, line in run:
                yield doc_id, line, key
            continue
        last, held = [], []
        for seen, (doc_id, lines) in enumerate(groupby(run, key=itemgetter(1)), 1):
            if seen <= min_documents:
                last.append((doc_id, None, key))
            if seen > 1:
                held.extend((doc_id, line, None) for _, _, line in lines)
            if seen >= min_documents:
                yield from held
                held = []
        last.extend((doc_id, line, key) for doc_id, line, _ in held)
    yield from last


def _sorted_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        doc_id, line, high, low = (column.to_pylist() for column in batch.columns)
        yield from zip(zip(high, low), doc_id, line)


def _drops(batches: Iterator[pa.RecordBatch], min_documents: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("line", pa.int32()), ("key_high", pa.int64()), ("key_low", pa.int64())])
    found = _stream(_sorted_rows(batches), min_documents)
    while rows := [row for row, _ in zip(found, range(50_000))]:
        doc_id, line, keys = zip(*rows)
        high, low = zip(*(key or (None, None) for key in keys))
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip((doc_id, line, high, low), schema)], schema)


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for dropped in batch.column(1).to_pylist():
            keep = np.ones((max(dropped) // 8 + 1) * 8, dtype=bool)
            keep[dropped] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes(), 1))
        yield pa.record_batch([batch.column(0), pa.array(maps, pa.binary())], ["doc_id", "keep_lines"])


def line_bitmaps(docs: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """Which lines each document keeps: ``doc_id, keep_lines``, for documents that lose any.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored.
    Lines end at \\n and count as equal without the white space around them and
    with A-Z as a-z. Those of at least ``min_chars`` characters found in at
    least ``min_documents`` (2 or more) documents stay only in the largest
    doc_id that holds them, there as often as it has them. Null and empty texts
    lose nothing. ``keep_lines`` is a zlib-compressed bitmap, highest bit
    first; lines beyond its end stay.
    """
    if min_documents < 2:
        raise ValueError("min_documents must be at least 2")
    lines = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_occurrences, min_chars=min_chars), _OCCURRENCES
    )
    order = [*_KEY, F.desc("doc_id"), "line"]
    drops = stored(
        lines.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(partial(_drops, min_documents=min_documents), _OCCURRENCES),
        "line-drops",
    )
    certain = drops.where(F.col("key_high").isNull()).select("doc_id", "line")
    at_edges = drops.where(F.col("key_high").isNotNull())
    # Two keys for each sorted partition at most, so this side is small whatever the input.
    shared = (
        at_edges.select(*_KEY, "doc_id")
        .distinct()
        .groupBy(*_KEY)
        .agg(F.max("doc_id").alias("keeper"), F.count("*").alias("documents"))
        .where(F.col("documents") >= min_documents)
    )
    settled = (
        at_edges.where(F.col("line").isNotNull())
        .join(F.broadcast(shared), list(_KEY))
        .where(F.col("doc_id") < F.col("keeper"))
        .select("doc_id", "line")
    )
    return (
        certain.union(settled)
        .groupBy("doc_id")
        .agg(F.collect_list("line").alias("dropped"))
        .mapInArrow(_bitmaps, "doc_id long, keep_lines binary")
    )


def _kept_text(batches: Iterator[pa.RecordBatch], text: int, bitmap: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(text).to_pylist()
        counts = []
        for row, keep in enumerate(batch.column(bitmap).to_pylist()):
            if keep is None:
                counts.append(0)
                continue
            lines = texts[row].split("\n")
            kept = np.ones(len(lines), dtype=bool)
            bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[: len(lines)].astype(bool)
            kept[: len(bits)] = bits
            texts[row] = "\n".join(line for line, k in zip(lines, kept.tolist()) if k)
            counts.append(len(lines) - int(kept.sum()))
        columns = batch.columns
        columns[text] = pa.array(texts, pa.string())
        columns[bitmap] = pa.array(counts, pa.int64())
        yield pa.record_batch(columns, [f"c{i}" for i in range(len(columns))])


def drop_lines(docs: DataFrame, bitmaps: DataFrame, count: str = "n_dropped") -> DataFrame:
    """``docs`` with each text reduced to the lines that its bitmap keeps, joined by \\n.

    All columns stay; ``count`` is added, in place of any of that name, and
    tells how many lines went. Texts that lose nothing, null ones too, stay as
    they are.
    """
    docs = docs.drop(count)
    keep = bitmaps.select(F.col("doc_id").alias("_id"), F.col("keep_lines").alias("_keep"))
    joined = docs.join(keep, docs["doc_id"] == keep["_id"], "left").drop(keep["_id"])
    plain = [f"c{i}" for i in range(len(joined.columns))]
    types = [*(field.dataType for field in docs.schema), LongType()]
    cut = joined.toDF(*plain).mapInArrow(
        partial(_kept_text, text=docs.columns.index("text"), bitmap=len(docs.columns)),
        StructType([StructField(name, kind) for name, kind in zip(plain, types)]),
    )
    return cut.toDF(*docs.columns, count)
