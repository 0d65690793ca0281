import random

import numpy as np
import pytest

from quotaflow.llm import near_duplicates
from quotaflow.llm.components import components
from quotaflow.llm.words import mix


def union(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in nodes}


@pytest.mark.parametrize("task_links", [10_000, 3])
def test_components_match_union_find(spark, task_links):
    draw = random.Random(task_links)
    chain = [(i, i + 1) for i in range(0, 60)]
    star = [(200, i) for i in range(201, 230)]
    links = chain + star + [(draw.randint(300, 400), draw.randint(300, 400)) for _ in range(60)] + [(5, 5), (7, 6), (7, 6)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long"), task_links).collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert found == union(nodes, links)


def test_signatures_estimate_similarity():
    draw = np.random.default_rng(0)
    errors = []
    for n, shared in ((400, 300), (60, 40), (10, 5)):
        for _ in range(20):
            numbers = mix(draw.integers(0, 2**63, 2 * n - shared).astype(np.uint64))
            one, other = numbers[:n], numbers[n - shared :]
            signatures = near_duplicates.signatures(np.append(one, other), np.repeat([0, 1], n), 2, 112)
            errors.append((signatures[0] == signatures[1]).mean() - shared / (2 * n - shared))
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.06


def brute_force(rows, size, percent):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        runs = [tuple(words[k : k + size]) for k in range(len(words) - size + 1)] or ([tuple(words)] if words else [])
        sets[doc_id] = set(runs)
    ids = sorted(i for i in sets if sets[i])
    links = [(a, b) for a in ids for b in ids if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), c) for i, c in union(sets, links).items()}


def test_groups_match_brute_force(spark, monkeypatch):
    draw = random.Random(9)
    text = lambda n: [f"w{draw.randint(0, 900)}" for _ in range(n)]
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one two"), (5, "One  two"), (6, "one two three"), (7, "same " * 500), (8, "same " * 700)]
    base = text(120)
    # Altered so much that only some of these copies are similar to each other.
    for i in range(100, 190):
        words = list(base)
        for _ in range(draw.randint(0, 4)):
            words[draw.randrange(len(words))] = f"new{i}"
        rows.append((i, " ".join(words)))
    rows += [(i, " ".join(text(draw.randint(1, 60)))) for i in range(200, 260)]
    rows += [(i, rows[20][1]) for i in range(300, 340)]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, component string")
    expected = brute_force(rows, 4, 80)
    for block in (near_duplicates.BLOCK_SHINGLES, 1500):
        monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
        found = near_duplicates.near_duplicates(docs, shingle_words=4).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected


def test_empty_table(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
