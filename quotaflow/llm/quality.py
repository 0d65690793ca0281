"""Quality rules: reject texts whose characters and common words are unlike their language.

Each language has two reference histograms, counted over all documents
labelled with it: one of character classes, one of common words. For languages
without a list of common words, the documents' most frequent ones are taken. A
text is compared with its own and the listed languages by Jensen-Shannon
distance. Where a text's language isn't known, the shapes of its words are
compared instead, which are alike in the prose of all languages. Plain
repetition rules run before that, and texts too short for a histogram are
judged by those alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.llm.words import IS_SPACE, slices, text_bytes, text_of_word, window_numbers, word_numbers, word_spans

#: Words that make up a large part of ordinary prose, by language code; for other languages they are learned.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach",
    "en": "the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero sus le ha me si",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec son on mais",
}

#: Words learned for a language that has no list.
LEARNED_WORDS = 26

# Some languages have two scripts; texts beyond ASCII then have references of their own.
_BEYOND_ASCII = "~"

_SYMBOLS = b"#*$%&|<>"
_SHAPES = 3
_CLASSES = ("space", "small", "capital", "digit", "stop", "mark", "symbol", "other")
_CLASS = np.full(256, _CLASSES.index("mark"), np.int64)
_CLASS[:33] = _CLASSES.index("space")
_CLASS[97:123] = _CLASSES.index("small")
_CLASS[65:91] = _CLASSES.index("capital")
_CLASS[48:58] = _CLASSES.index("digit")
_CLASS[list(b".,")] = _CLASSES.index("stop")
_CLASS[list(b"#$%&*+/<=>@\\^_`{|}~")] = _CLASSES.index("symbol")
_CLASS[128:] = _CLASSES.index("other")
# Of a character beyond ASCII, only the first byte counts.
_COUNTED = np.ones(256, dtype=bool)
_COUNTED[128:192] = False

_RESULT = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, language string, character_distance double, word_distance double, kept boolean"
)


class Reference(NamedTuple):
    """Shares of the character classes, of the word shapes, and of each common word and then all others; the common words' sorted numbers."""

    characters: np.ndarray
    shapes: np.ndarray
    words: np.ndarray
    common: np.ndarray


class Rules(NamedTuple):
    """Limits of the verdict; distances run from 0 to 1."""

    min_words: int = 10
    max_repeat_percent: int = 20
    repeat_window: int = 5
    max_character_distance: float = 0.26
    character_min_words: int = 40
    max_word_distance: float = 0.27
    word_min_words: int = 100
    max_shape_distance: float = 0.3
    shape_min_words: int = 40


def _listed_words() -> dict[str, np.ndarray]:
    return {k: np.unique(word_numbers(pa.array([words]))[0]) for k, words in sorted(COMMON_WORDS.items())}


def _word_table(common: dict[str, np.ndarray]) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Sorted numbers of all common words, and each language's places among them."""
    table = np.unique(np.concatenate(list(common.values())))
    return table, {k: np.searchsorted(table, v) for k, v in common.items()}


def _per_text(text: np.ndarray, value: np.ndarray, texts: int, values: int) -> np.ndarray:
    return np.bincount(text * values + value, minlength=texts * values).reshape(texts, values)


def _characters(texts: pa.Array) -> np.ndarray:
    """Per text, counts of the character classes."""
    data, offsets = text_bytes(texts)
    counted = _COUNTED[data]
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    return _per_text(text[counted], _CLASS[data[counted]], len(texts), len(_CLASSES))


def _word_shapes(texts: pa.Array) -> np.ndarray:
    """Per text, how many words have letters and no symbols, letters and symbols, and no letters."""
    data, offsets = text_bytes(texts)
    first, end, bounds = word_spans(data, offsets)
    held = lambda classes: np.diff(np.append(0, np.cumsum(np.isin(_CLASS, classes)[data]))[np.stack([first, end])], axis=0)[0] > 0
    letters = held([_CLASSES.index(name) for name in ("small", "capital", "other")])
    shape = np.where(letters, held([_CLASSES.index("symbol")]).astype(np.int64), 2)
    return _per_text(text_of_word(bounds), shape, len(texts), _SHAPES)


def _languages(labels: pa.Array, characters: np.ndarray) -> np.ndarray:
    """The name of the reference that each text belongs to."""
    beyond = 2 * characters[:, _CLASSES.index("other")] > characters.sum(1)
    names = [k + _BEYOND_ASCII if k and k not in COMMON_WORDS and other else k for k, other in zip(labels.to_pylist(), beyond)]
    return np.array([*names, None], dtype=object)[:-1]


def _histograms(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text: counts of the common words, number of words."""
    numbers, bounds = word_numbers(texts)
    place = np.searchsorted(table, numbers)
    place[place == len(table)] = 0
    common = table[place] == numbers
    words = _per_text(text_of_word(bounds)[common], place[common], len(texts), len(table))
    return words, np.diff(bounds)


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """Each language's texts in a slice, and their counts of the character classes."""
    for batch in slices(batches, "text"):
        texts = batch.column("text")
        characters = _characters(texts)
        languages = _languages(batch.column("lang"), characters)
        for language in sorted(set(languages) - {None}):
            rows = np.flatnonzero(languages == language)
            yield language, texts.take(pa.array(rows)), characters[rows]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, texts, _ in _by_language(batches):
        words, n = np.unique(word_numbers(texts)[0], return_counts=True)
        yield pa.record_batch([pa.array([language] * len(n), pa.string()), pa.array(words.view(np.int64)), pa.array(n)], ["lang", "word", "n"])


def _learned_words(docs: DataFrame) -> dict[str, np.ndarray]:
    """The most frequent words of each language without a list, as sorted numbers."""
    docs = docs.where(~F.col("lang").isin(sorted(COMMON_WORDS))).select("text", "lang")
    if docs.select("lang").isEmpty():
        return {}
    counts = docs.mapInArrow(_word_counts, "lang string, word long, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    # Spark keeps each partition's first ranks only before it brings a language together.
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    found: dict[str, list[int]] = {}
    for row in counts.withColumn("rank", rank).where(F.col("rank") <= LEARNED_WORDS).collect():
        found.setdefault(row["lang"], []).append(row["word"])
    return {language: np.sort(np.array(words, np.int64).view(np.uint64)) for language, words in found.items()}


def _counts(batches: Iterator[pa.RecordBatch], common: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for language, texts, characters in _by_language(batches):
        if language in common:
            words, n_words = _histograms(texts, common[language])
            found = [*characters.sum(0), *_word_shapes(texts).sum(0), *words.sum(0), n_words.sum() - words.sum()]
            yield pa.record_batch(
                [pa.array([language] * len(found)), pa.array(range(len(found)), pa.int32()), pa.array(found, pa.int64())],
                ["lang", "place", "n"],
            )


def language_references(docs: DataFrame) -> dict[str, Reference]:
    """Reference histograms from all texts of ``docs`` (``text``, ``lang``), by language code.

    Every language in ``lang`` gets one of a fixed size, except those without
    any word. One that is written both in ASCII letters and in others gets two.
    """
    common = _listed_words() | _learned_words(docs)
    counts = docs.where("lang is not null").select("text", "lang")
    rows = counts.mapInArrow(partial(_counts, common=common), "lang string, place int, n long")
    found: dict[str, dict[int, int]] = {}
    for row in rows.groupBy("lang", "place").agg(F.sum("n").alias("n")).collect():
        found.setdefault(row["lang"], {})[row["place"]] = row["n"]
    references = {}
    for language, by_place in sorted(found.items()):
        values = np.array([by_place[i] for i in range(len(by_place))], float)
        characters, shapes, words = np.split(values, [len(_CLASSES), len(_CLASSES) + _SHAPES])
        if words.sum():
            references[language] = Reference(characters / characters.sum(), shapes / shapes.sum(), words / words.sum(), common[language])
    return references


def distance(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of counts from the shares; 1 for empty rows."""
    total = counts.sum(1, keepdims=True)
    own = counts / np.maximum(total, 1)
    middle = (own + shares) / 2

    def divergence(p: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(p > 0, p * np.log2(p / middle), 0).sum(1)

    found = np.sqrt(np.clip((divergence(own) + divergence(np.broadcast_to(shares, own.shape))) / 2, 0, 1))
    return np.where(total[:, 0] > 0, found, 1.0)


def _repeated_words(texts: pa.Array, size: int) -> np.ndarray:
    """Words in a run of ``size`` words that the same text holds twice or more."""
    numbers, bounds = word_numbers(texts, lower=False)
    text = text_of_word(bounds)
    windows, first = window_numbers(numbers, bounds, size)
    windows ^= text[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    again = np.zeros(len(windows), dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(numbers), dtype=bool)
    for k in range(size):
        covered[first[again] + k] = True
    return np.bincount(text[covered], minlength=len(texts))


def _repeated_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def _word_distance(common: np.ndarray, n_words: np.ndarray, reference: Reference) -> np.ndarray:
    return distance(np.column_stack([common, n_words - common.sum(1)]), reference.words)


def _judge(texts: pa.Array, references: dict[str, Reference], rules: Rules, labels: pa.Array | None = None) -> dict[str, np.ndarray]:
    data, offsets = text_bytes(texts)
    sums = lambda flags: np.diff(np.append(0, np.cumsum(flags))[offsets])
    first, _, bounds = word_spans(data, offsets)
    n_words = np.diff(bounds)
    repeat_words = _repeated_words(texts, rules.repeat_window)
    out = {
        "n_words": n_words,
        "word_chars": sums(_COUNTED[data] & ~IS_SPACE[data]),
        "n_symbols": sums(np.isin(data, np.frombuffer(_SYMBOLS, np.uint8))),
        "n_dup_lines": np.array([_repeated_lines(t) for t in texts.to_pylist()], np.int64),
        "n_repeat_words": repeat_words,
        "base_failed": (n_words < rules.min_words) | (100 * repeat_words > rules.max_repeat_percent * n_words),
    }
    language = np.full(len(texts), None, dtype=object)
    by_characters, by_words = np.full(len(texts), np.nan), np.full(len(texts), np.nan)

    def too_far() -> np.ndarray:
        far = (n_words >= rules.character_min_words) & (by_characters > rules.max_character_distance)
        return far | (n_words >= rules.word_min_words) & (by_words > rules.max_word_distance)

    characters = _characters(texts)
    listed = {name: reference for name, reference in references.items() if name in COMMON_WORDS}
    if listed:
        table, places = _word_table({name: reference.common for name, reference in listed.items()})
        words, _ = _histograms(texts, table)
        each = [_word_distance(words[:, places[name]], n_words, reference) for name, reference in listed.items()]
        nearest = np.argmin(each, axis=0)
        by_words = np.min(each, axis=0)
        for i, (name, reference) in enumerate(listed.items()):
            rows = nearest == i
            language[rows] = name
            by_characters[rows] = distance(characters[rows], reference.characters)
    strange = np.zeros(len(texts), dtype=bool)
    own = _languages(labels if labels is not None else pa.nulls(len(texts)), characters)
    for name in set(own) - set(listed):
        # What reads like a listed language is one, whatever its label.
        rows = np.flatnonzero((own == name) & (too_far() | np.equal(language, None)))
        reference = references.get(name)
        language[rows] = name.removesuffix(_BEYOND_ASCII) if reference else None
        by_characters[rows] = distance(characters[rows], reference.characters) if reference else np.nan
        by_words[rows] = np.nan
        if reference and len(rows):
            by_words[rows] = _word_distance(_histograms(texts.take(pa.array(rows)), reference.common)[0], n_words[rows], reference)
        elif references and len(rows):
            shapes = _word_shapes(texts.take(pa.array(rows)))
            apart = np.min([distance(shapes, known.shapes) for known in references.values()], axis=0)
            # References hold the junk of their language, so a text can be purer than they are.
            less_plain = shapes[:, 0] < n_words[rows] * min(known.shapes[0] for known in references.values())
            strange[rows] = less_plain & (n_words[rows] >= rules.shape_min_words) & (apart > rules.max_shape_distance)
    return out | {
        "language": language,
        "character_distance": by_characters,
        "word_distance": by_words,
        "kept": ~out["base_failed"] & ~too_far() & ~strange,
    }


def _verdicts(batches: Iterator[pa.RecordBatch], references: dict[str, Reference], rules: Rules) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        found = _judge(batch.column("text"), references, rules, batch.column("lang"))
        yield pa.record_batch([batch.column("doc_id"), *(pa.array(v, from_pandas=True) for v in found.values())], ["doc_id", *found])


def verdicts(docs: DataFrame, references: dict[str, Reference], rules: Rules = Rules()) -> DataFrame:
    """Per document its counts, its distances from the nearest language, and whether it is kept.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; other columns are ignored. A
    null text counts as empty and is rejected as too short. Where a text's
    language is null or has no reference, and the text is like none of the
    listed languages, it is rejected if its words are unlike those of every
    reference in shape: with symbols in them, or without letters. The distances
    are null then.
    """
    return docs.select(F.col("doc_id").cast("long"), "text", "lang").mapInArrow(
        partial(_verdicts, references=references, rules=rules), _RESULT
    )


def _good(batches: Iterator[pa.RecordBatch], references: dict[str, Reference], rules: Rules) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        yield batch.filter(pa.array(_judge(batch.column("text"), references, rules, batch.column("lang"))["kept"]))


def keep_good(docs: DataFrame, references: dict[str, Reference], rules: Rules = Rules()) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    return docs.mapInArrow(partial(_good, references=references, rules=rules), docs.schema)
