import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quotaflow.llm import words
from quotaflow.llm.bitmaps import may_hold, number_bitmap

TEXTS = st.lists(st.none() | st.text(alphabet="aB é\n\t x.", max_size=30), max_size=8)


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_equal_words_have_equal_numbers(texts):
    numbers, bounds = words.word_numbers(pa.array(texts, pa.string()))
    expected = [(text or "").encode().lower().split() for text in texts]
    assert np.diff(bounds).tolist() == [len(w) for w in expected]
    by_word = {}
    for word, number in zip((w for text in expected for w in text), numbers.tolist()):
        assert by_word.setdefault(word, number) == number
    assert len(set(by_word.values())) == len(by_word)


def test_blocks_and_slices_do_not_change_numbers(monkeypatch):
    texts = pa.array(["one two  three", None, "", "x" * 50 + " Two one", "three"])
    whole, bounds = words.word_numbers(texts)
    monkeypatch.setattr(words, "_BLOCK_BYTES", 4)
    monkeypatch.setattr(words, "SLICE_BYTES", 10)
    batch = pa.record_batch([texts], ["text"])
    parts = [words.word_numbers(part.column("text"))[0] for part in words.slices([batch], "text")]
    assert len(parts) > 1
    assert np.concatenate(parts).tolist() == whole.tolist()
    assert whole[bounds[3] + 1] == whole[1]


def test_windows_stay_inside_a_text():
    numbers, bounds = words.word_numbers(pa.array(["a b c", "b c", "a", "a b c"]))
    windows, first = words.window_numbers(numbers, bounds, 2)
    assert first.tolist() == [0, 1, 3, 6, 7]
    assert windows[1] == windows[2] == windows[4] and windows[0] == windows[3]


def test_bitmap_holds_every_number(spark):
    values = [-5, 0, 1, 2**62, 7, 7, -(2**63)]
    bitmap = number_bitmap(spark.createDataFrame([(v,) for v in values], "n long"), "n", bits=16)
    assert may_hold(bitmap, np.array(values)).all()
    assert may_hold(bitmap, np.arange(1000, 2000)).sum() == 0
    assert not number_bitmap(spark.createDataFrame([], "n long"), "n", bits=16).any()
