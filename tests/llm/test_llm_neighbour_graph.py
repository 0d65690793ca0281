import math

import numpy as np
from pyspark.sql import functions as F

from quotaflow.llm.neighbour_graph import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>"


def search(spark, vectors, ids=None):
    table = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in vectors], SCHEMA)
    queries = table if ids is None else table.where(F.col("vec_id").isin(ids))
    found = {}
    for row in nearest_neighbours(table.withColumn("node", F.lit("x")), queries).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    return found


def by_comparing_all(vectors, query):
    own = dict(vectors)[query]
    apart = lambda v: math.sqrt(sum((float(np.float32(x)) - float(np.float32(y))) ** 2 for x, y in zip(v, own)))
    return sorted((apart(v), i) for i, v in vectors if i != query)[:10]


def test_finds_nearly_all_that_comparing_finds(spark):
    rng = np.random.default_rng(4)
    scattered = rng.standard_normal((2500, 24))
    near_copies = rng.standard_normal(24) + 0.01 * rng.standard_normal((500, 24))
    vectors = list(enumerate(np.vstack([scattered, near_copies]).tolist()))
    queries = list(range(0, 3000, 50))
    found = search(spark, vectors, queries)
    hits = 0
    for query in queries:
        wanted = by_comparing_all(vectors, query)
        assert [score for _, score in found[query]] == sorted(score for _, score in found[query])
        assert len(found[query]) == 10 and query not in dict(found[query])
        hits += len({i for _, i in wanted} & set(dict(found[query])))
    assert hits >= 0.95 * 10 * len(queries)


def test_equal_vectors_come_by_their_ids(spark):
    vectors = [(i, (1, 2)) for i in range(300)] + [(i, (i, -i)) for i in range(300, 310)]
    found = search(spark, vectors, [0, 7, 305])
    assert found[0] == [(i, 0.0) for i in range(1, 11)]
    assert found[7] == [(i, 0.0) for i in (*range(7), 8, 9, 10)]
    assert [(i, s) for s, i in by_comparing_all(vectors, 305)] == found[305]


def test_odd_rows(spark):
    good = [(1, (3, 4)), (2, (0, 4)), (3, (3, 0))]
    odd = [(4, None), (5, ()), (6, (0, 0)), (7, (None, 1)), (8, (math.nan, 1)), (9, (math.inf, 1)), (10, (1, 2, 3))]
    assert search(spark, good + odd) == {1: [(2, 3.0), (3, 4.0)], 2: [(1, 3.0), (3, 5.0)], 3: [(1, 4.0), (2, 5.0)]}
    assert search(spark, odd[:4]) == {}
    assert search(spark, [(1, (1, 1))]) == {}
