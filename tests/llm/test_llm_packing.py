import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotaflow.llm import packing

VOCABULARY = str(Path(os.environ.get("TOKENIZER_DIR", "")) / "word_bpe_49k.json")


def check_places(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="no vocabulary file")
def test_pieces_hold_the_tokenizer_ids(spark):
    from tokenizers import Tokenizer

    texts = [None, "", " \n", "It's fine.", "A,b..c don't 123abc", "É́tion nbsp x<|endoftext|>y", "ÇA va, Œuvre. H̱i", "word " * 40]
    draw = random.Random(2)
    texts += ["TEKİ. Aİ, İ.", " ".join("".join(draw.choices("aEİıÉßǅ́ﬁ1'.,", k=draw.randint(1, 6))) for _ in range(3000))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    got = defaultdict(bytes)
    for row in packing.token_pieces(docs, VOCABULARY, max_tokens=8).orderBy("doc_id", "piece").collect():
        assert row["start"] * 4 == len(got[row["doc_id"]]) and row["length"] * 4 == len(row["ids"])
        assert 0 < row["length"] <= 8
        got[row["doc_id"]] += row["ids"]
    encoder = Tokenizer.from_file(VOCABULARY)
    for i, text in enumerate(texts):
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(got[i], "<u4").tolist() == ids, text


def test_groups_exchange_pieces(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 50)
    draw = random.Random(5)
    rows = [(i, 0, draw.choice([100, 100, 70, 31, draw.randint(1, 100)]), "x") for i in range(700)] * 1
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long, offset string")
    placed = packing.pack(pieces, capacity=100).collect()
    assert sorted((r["doc_id"], r["length"]) for r in placed) == sorted((r[0], r[2]) for r in rows)
    lengths = np.array([r[2] for r in rows])
    assert check_places(placed, 100) <= 1.02 * packing.least_sequences(lengths, 100) + 1


def test_repeated_rows_and_empty_tables(spark):
    pieces = spark.createDataFrame([(1, 0, 60)] * 5, "doc_id long, piece int, length long")
    assert check_places(packing.pack(pieces, capacity=100).collect(), 100) == 5
    assert packing.pack(pieces.where("length = 0"), capacity=100).collect() == []


def test_bound_never_exceeds_the_best_packing():
    # Sequences that are full by construction: the bound can't be more than their number.
    draw = random.Random(3)
    for _ in range(200):
        capacity, lengths, full = draw.randint(5, 60), [], draw.randint(1, 6)
        for _ in range(full):
            left = capacity
            while left:
                lengths.append(draw.randint(1, left))
                left -= lengths[-1]
        assert packing.least_sequences(np.array(lengths), capacity) <= full + 1e-9
    assert packing.least_sequences(np.array([51] * 10), 100) == 10


def test_checksum_matches_little_endian_ids(spark):
    row = spark.range(1).select(F.crc32(F.lit(np.array([5, 1], "<u4").tobytes())).alias("c")).first()
    assert row["c"] == zlib.crc32(np.array([5, 1], "<u4").tobytes())
