import math
import random
from collections import Counter

import numpy as np
import pytest

from quotaflow.llm import language_model as lm


def made_up_texts(n, seed):
    """Texts in which each word says much about the next."""
    draw, rows = random.Random(seed), []
    for i in range(n):
        word, words = draw.randint(0, 300), []
        for _ in range(draw.randint(1, 80)):
            word = (word * 7 + draw.choice([1, 1, 1, 2, 3])) % 301
            words.append(f"W{word}" if draw.random() < 0.2 else f"w{word}")
        rows.append((i, " ".join(words)))
    return rows


@pytest.mark.parametrize("exact_share", [lm.EXACT_SHARE, 200])
def test_base_scores_are_exact_and_the_model_is_better(spark, monkeypatch, exact_share):
    monkeypatch.setattr(lm, "EXACT_SHARE", exact_share)
    monkeypatch.setattr(lm, "_BLOCK_TOKENS", 1000)
    monkeypatch.setattr(lm, "_BUFFER_TOKENS", 5000)
    training = made_up_texts(400, 1) + [(900, None), (901, "")]
    others = made_up_texts(100, 2) + [(500, None), (501, ""), (502, "never seen words"), (503, "w1 " * 5000)]
    docs = lambda rows: spark.createDataFrame([(*row, 0.0) for row in rows], "doc_id long, text string, score double")
    trained = lm.train(docs(training))
    model = trained.model
    tokens = lambda text: [*(text or "").lower().split(), None]
    known = Counter(token for _, text in training for token in tokens(text))
    total = sum(known.values())
    assert (model.tokens, model.distinct) == (total, len(known))
    found = {r["doc_id"]: r for r in lm.score(docs(others), trained).collect()}
    assert len(found) == len(others)
    for doc_id, text in others:
        row = found[doc_id]
        base = sum(math.log10((known[t] + 0.1) / (total + 0.1 * (len(known) + 1))) for t in tokens(text))
        assert row["n_tokens"] == len(tokens(text)) and row["n_known"] == sum(t in known for t in tokens(text))
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0
    in_parts = lm.score(docs(others), trained, part_bytes=500).collect()
    assert {r["doc_id"]: r for r in in_parts} == found and len(list(lm.filter_parts(trained, 500))) > 3
    assert sum(found[i]["score"] for i in range(100)) > 0.9 * sum(found[i]["base_score"] for i in range(100))


def test_filter_knows_counts_within_a_factor_of_two(spark, monkeypatch):
    monkeypatch.setattr(lm, "EXACT_SHARE", 1)
    rows = [(i, " ".join([f"w{i}"] * i)) for i in range(1, 200)]
    trained = lm.train(spark.createDataFrame(rows, "doc_id long, text string"), order=1)
    import pyarrow as pa

    tokens, bounds = lm.token_numbers(pa.array([f"w{i}" for i in range(1, 2000)]))
    (part,) = lm.filter_parts(trained, lm.PART_BYTES)
    found = lm.counts_of(part.levels(tokens[bounds[:-1]]))
    seen = np.arange(2, 200)
    # A false hit can only raise a count.
    assert (found[1:199] > seen / 2).all()
    assert (found[1:199] <= seen).mean() > 0.9
    assert (found[199:] == 0).mean() > 0.9


def test_training_without_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    trained = lm.train(empty)
    assert trained.model.tokens == 0
    row = lm.score(spark.createDataFrame([(1, "a b")], empty.schema), trained).first()
    assert (row["n_tokens"], row["n_known"]) == (3, 0)
    assert row["base_score"] == pytest.approx(0)
