from collections import defaultdict

import pytest

from quotaflow.llm import line_dedup

SHARED = "a line that many documents share"


def brute_force(rows, min_chars, min_documents):
    holders = defaultdict(set)
    key = lambda line: line.strip(" \t\x0b\x0c\r").lower()
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        drop = [len(holders[key(x)]) >= min_documents and doc_id < max(holders[key(x)]) for x in lines]
        kept = "\n".join(x for x, d in zip(lines, drop) if not d)
        out[doc_id] = (text if text is None else kept, sum(drop))
    return out


def result(spark, rows, **limits):
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, _id string")
    kept = line_dedup.drop_lines(docs, line_dedup.line_bitmaps(docs, **limits))
    assert kept.columns == ["doc_id", "text", "_id", "n_dropped"]
    return {r["doc_id"]: (r["text"], r["n_dropped"]) for r in kept.collect()}


@pytest.mark.parametrize("min_documents", [2, 3, 4])
def test_matches_brute_force(spark, min_documents):
    rows = [(0, None), (1, ""), (2, "\n\n"), (3, "x" * 30), (90, "y" * 30), (91, "Y" * 30 + " \n" + "y" * 30)]
    # Hot enough to span several of the sorted partitions, with copies inside a document.
    rows += [(i, f"own text of document {i}\n  {SHARED.upper() if i % 2 else SHARED}\t\n{SHARED}\nend") for i in range(100, 400)]
    rows += [(i, f"pair {i // 2} of long lines in two\nshort") for i in range(500, 540)]
    limits = {"min_chars": 20, "min_documents": min_documents}
    assert result(spark, rows, **limits) == brute_force(rows, **limits)


def test_empty_table(spark):
    assert result(spark, []) == {}


def test_keeps_the_largest_document_only(spark):
    found = result(spark, [(1, SHARED), (2, f"{SHARED}\nmore"), (3, f"{SHARED}\n{SHARED}")])
    assert found == {1: ("", 1), 2: ("more", 1), 3: (f"{SHARED}\n{SHARED}", 0)}
