import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
import pyarrow as pa

from quotaflow.llm import quality

WORD = re.compile("[^\x20\x09-\x0d]+")


def prose(draw, n, language="en"):
    common = quality.COMMON_WORDS[language].split()
    return " ".join(draw.choice(common) if draw.random() < 0.4 else "".join(draw.choices("abcdefg", k=6)) for _ in range(n)) + "."


@settings(max_examples=150, deadline=None)
@given(st.lists(st.none() | st.text(alphabet="ab #é\n\t$", max_size=60), min_size=1, max_size=5))
def test_counts_match_plain_python(texts):
    found = quality._judge(pa.array(texts, pa.string()), {}, quality.Rules())
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        times = Counter(runs)
        repeated = {k + j for k, run in enumerate(runs) if times[run] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        expected = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)]
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
        assert [int(found[name][i]) for name in names] == expected
        assert found["base_failed"][i] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_distance_has_its_known_values():
    half = np.array([0.5, 0.5, 0])
    found = quality.distance(np.array([[3, 3, 0], [0, 0, 9], [0, 0, 0]]), half)
    assert found.round(9).tolist() == [0, 1, 1]


def test_prose_stays_and_junk_goes(spark):
    draw = random.Random(1)
    good = {i: prose(draw, 600, "en" if i % 2 else "fr") for i in range(40)}
    junk = {
        100: prose(draw, 150).upper(),
        101: " ".join(w + "$$$" for w in prose(draw, 150).split()),
        102: " | ".join("".join(draw.choices("abcdefg", k=9)) for _ in range(150)),
        103: "again " * 200,
        104: None,
        105: "",
        106: "too short",
    }
    short = {200: " ".join(f"NAME{i}" for i in range(30))}
    rows = [(i, text, "en" if i % 2 else "fr", "x") for i, text in (good | junk | short).items()] + [(300, good[1], None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string")
    references = quality.language_references(docs.where("doc_id < 100"))
    assert sorted(references) == ["en", "fr"]
    kept = quality.keep_good(docs, references)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {*good, *short, 300}
    verdicts = {r["doc_id"]: r for r in quality.verdicts(docs, references).collect()}
    assert {i for i, r in verdicts.items() if r["kept"]} == {*good, *short, 300}
    assert all(verdicts[i]["language"] == ("en" if i % 2 else "fr") for i in good)


def test_prose_of_every_language_stays(spark):
    draw = random.Random(3)
    letters = {"pl": "aeinorstwyz", "ru": "аеинорств", "sr": "аеинорств", "sr-latin": "aeinorstv"}
    rows = []
    for number, (name, alphabet) in enumerate(letters.items()):
        vocabulary = ["".join(draw.choices(alphabet, k=draw.randint(2, 7))) for _ in range(2000)]
        weights = [1 / (rank + 2) for rank in range(2000)]
        for i in range(30):
            rows.append((100 * number + i, " ".join(draw.choices(vocabulary, weights, k=300)) + ".", name[:2]))
    junk = [(1000, " ".join("$%&" + "".join(draw.choices("XYZ", k=5)) for _ in range(150)), "pl")]
    unlabelled = [(1001, rows[30][1], None), (1002, rows[30][1], "uk")]
    unlabelled += [(1003, junk[0][1], None), (1004, rows[30][1].replace(" ", " | "), None), (1005, junk[0][1], "uk")]
    schema = "doc_id long, text string, lang string"
    listed = [(2000 + i, prose(draw, 600), "en") for i in range(10)]
    references = quality.language_references(spark.createDataFrame(rows + junk + listed, schema))
    docs = spark.createDataFrame(rows + junk + listed + unlabelled, schema)
    found = {r["doc_id"]: r for r in quality.verdicts(docs, references).collect()}
    assert {i for i, r in found.items() if not r["kept"]} == {1000, 1003, 1004, 1005}
    assert all(found[i]["language"] == language for i, _, language in rows + listed)
    assert found[1001]["language"] is None and found[1002]["word_distance"] is None


def test_without_documents_or_references(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert quality.language_references(docs) == {}
    assert quality.verdicts(docs, {}).collect() == []
    one = spark.createDataFrame([(1, prose(random.Random(2), 50), None)], docs.schema)
    row = quality.verdicts(one, {}).first()
    assert row["kept"] and row["word_distance"] is None
