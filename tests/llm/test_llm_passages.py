import random

import numpy as np

from quotaflow.llm import passages
from quotaflow.llm.words import window_numbers, word_numbers
import pyarrow as pa


def covered(rows, size):
    """Words in runs of ``size`` that another text has too, by document."""
    holders = {}
    texts = {doc_id: (text or "").lower().split() for doc_id, text in rows}
    for doc_id, words in texts.items():
        for k in range(len(words) - size + 1):
            holders.setdefault(tuple(words[k : k + size]), set()).add(doc_id)
    found = {}
    for doc_id, words in texts.items():
        for k in range(len(words) - size + 1):
            if len(holders[tuple(words[k : k + size])]) > 1:
                found.setdefault(doc_id, set()).update(range(k, k + size))
    return found


def test_minimisers_depend_on_the_passage_alone():
    draw = random.Random(2)
    text = lambda n: [f"w{draw.randint(0, 10**6)}" for _ in range(n)]
    for _ in range(50):
        shared = text(passages.SPACING + passages.SEED_WORDS - 1)
        found = []
        for before in (text(30), text(7)):
            words, bounds = word_numbers(pa.array([" ".join(before + shared + text(20))]))
            first = passages.minimisers(words, bounds)[1] - len(before)
            found.append({int(k) for k in first if 0 <= k < passages.SPACING})
        assert found[0] & found[1]


def test_finds_what_brute_force_finds(spark):
    draw = random.Random(8)
    text = lambda n: [f"w{draw.randint(0, 3000)}" for _ in range(n)]
    rows = [(0, None), (1, ""), (2, "word " * 300), (3, " ".join(text(49)))]
    hot, pair, below = text(70), text(50), text(49)
    for i in range(10, 400):
        rows.append((i, " ".join(text(draw.randint(0, 60)) + [w.upper() if i % 2 else w for w in hot] + text(draw.randint(0, 60)))))
    for i in (500, 501):
        rows.append((i, "\n".join(text(90) + pair + text(90))))
    for i in (502, 503):
        rows.append((i, " ".join(text(90) + below + text(90))))
    twice = text(60)
    rows.append((504, " ".join(text(30) + twice + text(30) + twice)))
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, seed int")
    found = {r["doc_id"]: r for r in passages.repeated_passages(docs).collect()}
    expected = covered(rows, 50)
    assert set(found) == set(expected)
    wrong = 0
    for doc_id, row in found.items():
        words = {k for span in row["passages"] for k in range(span["start"], span["end"])}
        assert words >= expected[doc_id]
        wrong += len(words - expected[doc_id])
    # Among many neighbours, one often has a next word with the same byte.
    assert wrong <= 2 * len(found)
    assert not found[10]["copies"] and not found[500]["copies"]
    assert all(found[i]["copies"] for i in [*range(11, 400), 501])


def test_passages_with_a_common_phrase_keep_a_text_each(spark):
    draw = random.Random(5)
    text = lambda n: [f"w{draw.randint(0, 10**6)}" for _ in range(n)]
    # A phrase with a low hash is a minimiser wherever it stands.
    phrase = min((text(8) for _ in range(3000)), key=lambda p: window_numbers(*word_numbers(pa.array([" ".join(p)])), 8)[0][0])
    rows = []
    for doc_ids in ((1, 2), (5, 6), (9, 8, 7)):
        passage = text(30) + phrase + text(30)
        rows += [(i, " ".join(text(40) + passage + text(40))) for i in doc_ids]
    found = {r["doc_id"]: r for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(found) == {1, 2, 5, 6, 7, 8, 9}
    assert {i for i, r in found.items() if r["copies"]} == {2, 6, 8, 9}
    assert all(r["copies"] in ([], r["passages"]) for r in found.values())


def test_finds_passages_among_texts_that_share_less(spark):
    draw = random.Random(9)
    text = lambda n: [f"w{draw.randint(0, 10**6)}" for _ in range(n)]
    rows = []
    for group in range(0, 4000, 100):
        passage, onward = text(50), text(5)
        rows += [(group, " ".join(text(40) + passage + onward + text(40))), (group + 1, " ".join(text(40) + passage + text(40)))]
        rows += [(group + i, " ".join(text(40) + passage[10:] + onward + text(40))) for i in range(2, 22)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"] for r in found.collect()} == set(covered(rows, 50))


def test_no_texts(spark):
    assert passages.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    assert np.array_equal(passages.minimisers(*word_numbers(pa.array([None, "a b"])))[0], [])
