"""Datasets with their production settings against plain Python, over odd rows."""

import base64
import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from quotaflow.llm import datasets

SPACE = " \t\n\x0b\x0c\r"
CAPITALS = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def docs(spark, odd_dir):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}


def test_page_archives(spark, odd_dir):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{odd_dir}/pages.parquet").collect()}
    newest = {}
    for page_id, body in pages.items():
        newest[body] = max(page_id, newest.get(body, page_id))
    wanted = set()
    for page_id, body in pages.items():
        first = newest[body] == page_id
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        wanted.add((page_id, len(body), digest, "response" if first else "revisit", None if first else newest[body]))
    assert Counter(map(tuple, datasets.page_archives(spark, odd_dir).collect())) == Counter(wanted)


def test_language_scores(spark, odd_dir, docs):
    tokens = {i: [*words((text or "").translate(CAPITALS)), None] for i, text in docs.items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in docs}
    counts = Counter(token for i, own in tokens.items() if not held_out[i] for token in own)
    total = sum(counts.values())
    better = []
    for r in datasets.language_scores(spark, odd_dir).collect():
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[r.doc_id], len(own), sum(t in counts for t in own), total)
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        if r.held_out and len(own) > 20:
            better.append(r.score > base)
    assert len(better) > 20 and sum(better) > 0.9 * len(better)


def test_repeated_lines(spark, odd_dir, docs):
    holders = defaultdict(set)
    key = lambda line: line.strip(SPACE).translate(CAPITALS)
    for i, text in docs.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    wanted = {}
    for i, text in docs.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if not (len(key(line)) >= 20 and len(holders[key(line)]) >= 3 and max(holders[key(line)]) != i)]
        wanted[i] = len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()
    assert {r[0]: tuple(r)[1:] for r in datasets.repeated_lines(spark, odd_dir).collect()} == wanted
    assert sum(dropped for _, dropped, _ in wanted.values()) > 0


def test_document_quality(spark, odd_dir, docs):
    found = {r.doc_id: r for r in datasets.document_quality(spark, odd_dir).collect()}
    assert found.keys() == docs.keys()
    for i, text in docs.items():
        own = words(text)
        windows = Counter(tuple(own[k : k + 5]) for k in range(len(own) - 4))
        repeated = {k + j for k in range(len(own) - 4) if windows[tuple(own[k : k + 5])] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        failed = len(own) < 10 or 100 * len(repeated) > 20 * len(own)
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(own), sum(map(len, own)), symbols, len(lines) - len(set(lines)), len(repeated), failed
        )
        assert not (r.base_failed and r.kept)


def test_near_duplicate_groups(spark, odd_dir, docs):
    shingles = {}
    for i, text in docs.items():
        own = words((text or "").translate(CAPITALS))
        shingles[i] = {tuple(own[k : k + 4]) for k in range(max(1, len(own) - 3))} if own else set()
    holders = defaultdict(list)
    for i, own in shingles.items():
        for shingle in own:
            holders[shingle].append(i)
    group = {i: i for i in docs}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, own in shingles.items():
        for other, common in Counter(j for shingle in own for j in holders[shingle] if j < i).items():
            if 100 * common >= 80 * (len(own) + len(shingles[other]) - common):
                low, high = sorted((root(i), root(other)))
                group[high] = low
    wanted = {(i, len(shingles[i]), root(i), root(i) == i) for i in docs}
    assert Counter(map(tuple, datasets.near_duplicate_groups(spark, odd_dir).collect())) == Counter(wanted)


VOCABULARY = Path(os.environ.get("TOKENIZER_DIR", "")) / "word_bpe_49k.json"


@pytest.mark.skipif(not VOCABULARY.exists(), reason="no vocabulary file")
def test_packed_sequences(spark, odd_dir, docs):
    from tokenizers import Tokenizer

    encoder, wanted, total = Tokenizer.from_file(str(VOCABULARY)), set(), 0
    for i, text in docs.items():
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 1]
        total += len(ids)
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start : start + 4096]
            wanted.add((i, piece, start, len(part), zlib.crc32(b"".join(t.to_bytes(4, "little") for t in part))))
    rows = datasets.packed_sequences(spark, odd_dir).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == Counter(wanted)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [offset for offset, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 4096
    assert len(sequences) <= 1.01 * total / 4096 + 1
