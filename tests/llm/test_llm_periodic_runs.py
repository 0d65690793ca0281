import random

import numpy as np
from pyspark.sql import functions as F

from quotaflow.llm.periodic_runs import find_runs, periodic_runs


def by_every_period(words, min_words):
    """Runs found by comparing each word with the one a period later, for every period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(min_words, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def test_equals_comparison_for_every_period():
    rng = random.Random(5)
    for _ in range(1500):
        size, kinds = rng.randrange(70), rng.choice([1, 2, 3, 5])
        words = [rng.randrange(kinds) for _ in range(size)]
        if size > 4 and rng.random() < 0.5:
            start = rng.randrange(size)
            period = rng.randrange(1, max(2, (size - start) // 2) + 1)
            words = [words[i if i < start else start + (i - start) % period] for i in range(size)]
        min_words = rng.choice([2, 3, 6, 12, 13])
        assert find_runs(np.array(words, np.uint64), min_words) == by_every_period(words, min_words)


def test_long_texts_of_repeated_words():
    assert find_runs(np.zeros(200_000, np.uint64), 12) == [(0, 200_000, 1)]
    assert find_runs(np.tile(np.arange(50_000, dtype=np.uint64), 4), 12) == [(0, 200_000, 50_000)]


def test_odd_rows(spark):
    rows = [
        (1, "so " + "na na hey " * 5 + "goodbye"),
        (2, None),
        (3, ""),
        (4, " \t\n"),
        (5, "ha " * 11),
        (6, "ha " * 12),
        (6, "Ha ha " * 6 + "\u00a0"),
        (None, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("other"))
    found = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs(docs).collect()]
    assert sorted(found, key=str) == sorted(
        [
            (1, [(1, 15, 3)], "so na na hey goodbye"),
            (2, [], ""),
            (3, [], ""),
            (4, [], ""),
            (5, [], " ".join(["ha"] * 11)),
            (6, [(0, 12, 1)], "ha"),
            (6, [(0, 12, 2)], "Ha ha \u00a0"),
            (None, [], "x"),
        ],
        key=str,
    )
    assert periodic_runs(docs.limit(0)).count() == 0


def test_a_long_text_in_a_small_table(spark):
    text = "one two three four " * 400_000
    row = periodic_runs(spark.createDataFrame([(1, text), (2, "b")], "doc_id long, text string")).where("doc_id = 1").first()
    assert [tuple(run) for run in row.runs] == [(0, 1_600_000, 4)]
    assert row.collapsed == "one two three four"
