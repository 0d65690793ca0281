import random
from itertools import combinations

import numpy as np

from quotaflow.llm import decontaminate


def test_seeds_survive_three_replaced_words_in_fifteen():
    for replaced in combinations(range(15), 3):
        intact = sum(
            all(start + k not in replaced for k, used in enumerate(mask) if used == "1")
            for mask in decontaminate.MASKS
            for start in range(15 - len(mask) + 1)
        )
        assert intact >= decontaminate.LEAST_HITS


def test_seeds_of_short_items_survive_a_fifth_of_the_words_replaced():
    for size, hits in decontaminate.SHORT_HITS.items():
        intact = min(
            sum(
                all(start + k not in replaced for k, used in enumerate(mask) if used == "1")
                for mask in decontaminate.MASKS
                for start in range(size - len(mask) + 1)
            )
            for replaced in combinations(range(size), size // 5)
        )
        assert intact == hits or size == 5


def test_finds_short_items(spark):
    draw = random.Random(8)
    text = lambda n: [f"w{draw.randint(0, 5000)}" for _ in range(n)]
    items = {size: text(size) for size in range(1, 20)}
    docs, expected = [], set()
    for size, words in items.items():
        docs.append((size, " ".join([*text(300), *words, *text(300)])))
        expected |= {(size, size)} if size >= 4 else set()
        if size >= 6:
            altered = list(words)
            for at in draw.sample(range(size), size // 5):
                altered[at] = "other"
            docs.append((100 + size, " ".join([*text(300), *altered, *text(300)])))
            expected.add((100 + size, size))
    benchmark = spark.createDataFrame([(size, " ".join(words)) for size, words in items.items()], "item_id long, text string")
    found = decontaminate.benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected


def test_longest_stretch_matches_brute_force():
    draw = random.Random(4)
    for _ in range(300):
        equal = np.array([draw.random() < 0.7 for _ in range(draw.randint(0, 14))], dtype=bool)
        first, end = decontaminate.longest_stretch(equal, 80)
        spans = [(b - a) for a in range(len(equal) + 1) for b in range(a, len(equal) + 1) if 100 * equal[a:b].sum() >= 80 * (b - a)]
        assert end - first == max(spans)
        assert 100 * equal[first:end].sum() >= 80 * (end - first)


def test_finds_exact_and_altered_passages(spark):
    draw = random.Random(6)
    text = lambda n: [f"w{draw.randint(0, 5000)}" for _ in range(n)]
    items = {i: text(draw.randint(15, 80)) for i in range(30)}
    docs, expected = {}, set()
    for i, words in items.items():
        altered = list(words)
        for at in range(draw.randint(0, 4), len(words), 5):
            altered[at] = "other"
        for doc_id, passage in ((2 * i, [w.upper() for w in words]), (2 * i + 1, altered)):
            docs[doc_id] = [*text(draw.choice([0, 40])), *passage, *text(draw.choice([0, 40]))]
            expected.add((doc_id, i))
    rows = [(i, " ".join(words), "x") for i, words in docs.items()]
    rows += [(1000, " ".join(text(500)), "x"), (1001, None, "x"), (1002, "", "x"), (1003, " ".join(items[0][:6]), "x")]
    rows += [(1004 + i, f"{' '.join(items[3])}\n{i}", "x") for i in range(300)]
    expected |= {(1004 + i, 3) for i in range(300)}
    benchmark = [(i, " ".join(words), 0) for i, words in items.items()] + [(3, " ".join(items[3]), 0), (50, None, 0), (51, "", 0), (52, "w1 w2", 0)]
    found = decontaminate.benchmark_overlaps(
        spark.createDataFrame(rows, "doc_id long, text string, item string"), spark.createDataFrame(benchmark, "item_id long, text string, start int")
    ).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected
    assert len(found) == len(expected)
    for row in found:
        if row["doc_id"] % 2 == 0 and row["doc_id"] < 1000:
            words = items[row["item_id"]]
            assert row["n_words"] == row["n_equal"] == len(words)
            assert docs[row["doc_id"]][row["doc_start"]].lower() == words[0]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words " * 20)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "some words " * 20)], "item_id long, text string")
    assert decontaminate.benchmark_overlaps(docs, benchmark.where("item_id = 0")).collect() == []
    assert decontaminate.benchmark_overlaps(docs.where("doc_id = 0"), benchmark).collect() == []
    assert len(decontaminate.benchmark_overlaps(docs, benchmark).collect()) == 1
