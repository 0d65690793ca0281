"""Licence scans: recognise known licence sentences, then licences as sequences of them.

A sentence is normalised to its lower-case words, without comment marks, line
breaks or punctuation, and looked up among the known ones. The identifiers
found in a text are matched in order against rules, longest rule first, so a
full licence text counts once and as what it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.llm.words import slices

#: SPDX identifiers and the names that texts give these licences.
NAMES = {
    "0BSD": ["zero-clause bsd license"],
    "AGPL-3.0": ["gnu affero general public license version 3", "agpl version 3", "agplv3"],
    "Apache-2.0": ["apache license version 2.0", "apache license 2.0", "apache 2.0 license", "apache 2.0"],
    "BSD-2-Clause": ["bsd 2-clause license", "2-clause bsd license", "simplified bsd license"],
    "BSD-3-Clause": ["bsd 3-clause license", "3-clause bsd license", "new bsd license", "modified bsd license"],
    "BSL-1.0": ["boost software license version 1.0", "boost software license 1.0"],
    "CC0-1.0": ["cc0 1.0", "creative commons zero 1.0 universal license"],
    "EPL-2.0": ["eclipse public license version 2.0", "eclipse public license 2.0"],
    "GPL-2.0": ["gnu general public license version 2", "gnu gpl version 2", "gplv2"],
    "GPL-3.0": ["gnu general public license version 3", "gnu gpl version 3", "gplv3"],
    "ISC": ["isc license"],
    "LGPL-2.1": ["gnu lesser general public license version 2.1", "gnu lgpl version 2.1", "lgplv2.1"],
    "LGPL-3.0": ["gnu lesser general public license version 3", "gnu lgpl version 3", "lgplv3"],
    "MIT": ["mit license", "mit"],
    "MPL-2.0": ["mozilla public license version 2.0", "mozilla public license 2.0", "mpl 2.0"],
    "Unlicense": ["unlicense"],
}
_CC_TERMS = {"by": "attribution", "nc": "noncommercial", "nd": "noderivatives", "sa": "sharealike"}
for _terms in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd"):
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        _long = "-".join(_CC_TERMS[t] for t in _terms.split("-"))
        NAMES[f"CC-{_terms.upper()}-{_version}"] = [
            f"cc {_terms} {_version}",
            f"cc-{_terms}-{_version}",
            f"creative commons {_long} {_version} license",
            f"creative commons {_long} {_version} international license",
        ]

#: Sentences of licence texts and notices, normalised, by identifier; * stands for a holder's name.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
    " documentation files the software to deal in the software without restriction including without limitation the rights to"
    " use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the"
    " software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions"
    " of the software",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
    " granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "permission to use copy modify and distribute this software for any purpose with or without fee is hereby"
    " granted provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
    " granted",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the"
    " following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the"
    " following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the"
    " following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-endorse": "neither the name of * nor the names of its contributors may be used to endorse or promote products derived"
    " from this software without specific prior written permission",
    "apache-comply": "you may not use this file except in compliance with the license",
    "apache-basis": "unless required by applicable law or agreed to in writing software distributed under the license is"
    " distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    # The full stop of "v. 2.0" ends the sentence.
    "mpl-form": "this source code form is subject to the terms of the mozilla public license v",
    "epl-terms": "this program and the accompanying materials are made available under the terms of the eclipse public license 2.0"
    " which is available at *",
    "boost-grant": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and"
    " accompanying documentation covered by this license the software to use reproduce display distribute execute and transmit the"
    " software and to prepare derivative works of the software and to permit third-parties to whom the software is furnished to do"
    " so all subject to the following",
    "cc0-waiver": "to the extent possible under law * has waived all copyright and related or neighboring rights to this work",
}
for _terms in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd"):
    _long = "-".join(_CC_TERMS[t] for t in _terms.split("-"))
    SENTENCES[f"cc-accept:CC-{_terms.upper()}-4.0"] = (
        "by exercising the licensed rights defined below you accept and agree to be bound by the terms and conditions of this"
        f" creative commons {_long} 4.0 international public license public license"
    )
for _id, _name, _version in (
    ("GPL-2.0", "general", "2"),
    ("GPL-3.0", "general", "3"),
    ("LGPL-2.1", "lesser general", "2.1"),
    ("LGPL-3.0", "lesser general", "3"),
    ("AGPL-3.0", "affero general", "3"),
):
    _terms = f"the terms of the gnu {_name} public license as published by the free software foundation"
    _free = "this * is free software you can redistribute it and or modify it under"
    SENTENCES[f"gnu-later:{_id}"] = f"{_free} {_terms} either version {_version} of the license or at your option any later version"
    SENTENCES[f"gnu-only:{_id}"] = f"{_free} {_terms} version {_version} of the license"

#: Identifiers that may stand in SPDX tags, in lower case; '+' is an old way to say 'or later'.
TAGS = {licence.lower(): licence for licence in NAMES}
for _id in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0"):
    TAGS |= {f"{_id.lower()}+": f"{_id}-or-later", f"{_id.lower()}-or-later": f"{_id}-or-later", f"{_id.lower()}-only": f"{_id}-only"}

#: Licences and the sentence identifiers that make them up, in order.
RULES = [
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-grant",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-and",)),
    ("0BSD", ("0bsd-grant",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("named:Apache-2.0", "apache-comply", "apache-basis")),
    ("Unlicense", ("unlicense-grant",)),
    ("MPL-2.0", ("mpl-form",)),
    ("EPL-2.0", ("epl-terms",)),
    ("BSL-1.0", ("boost-grant",)),
    ("CC0-1.0", ("cc0-waiver",)),
    *((name.split(":")[1], (name,)) for name in SENTENCES if name.startswith("cc-accept:")),
    *((f"{name.split(':')[1]}-or-later", (name,)) for name in SENTENCES if name.startswith("gnu-later:")),
    *((f"{name.split(':')[1]}-only", (name,)) for name in SENTENCES if name.startswith("gnu-only:")),
    *((licence, (f"named:{licence}",)) for licence in NAMES),
    *((licence, (f"tagged:{licence}",)) for licence in TAGS.values()),
]

#: Unknown sentences that may stand between two of a rule.
MAX_GAP = 3

_GIVEN = ("licensed", "released", "distributed", "available", "published", "provided")
_CUES = ("licen", "permission", "permitted", "redistribution", "free software", "public domain", "copyright", "merchantab")
_CUES += tuple(f"{verb} under" for verb in _GIVEN)
# A line break can part the words of a cue, so a whole text is searched for their last ones.
_CUE_ENDS = sorted({cue.split()[-1] for cue in _CUES})
_WORD = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")
# Notices go on after a semicolon, so it ends no sentence.
_SENTENCE = re.compile(r"\S(?:.*?)(?:[.!?](?=\s|$)|:(?=\s*\n)|\n[ \t\r/*#;%-]*\n|\Z)", re.DOTALL)
_LIST_MARK = re.compile(r"^(?:[0-9]{1,2}|[a-z]) ")
_NAMED = re.compile(
    r"(?:(?:this|the|all) (?:\w+ ){1,3}(?:is|are) )?"
    rf"(?:{'|'.join(_GIVEN)}) under(?: the terms of)?(?: the| an?)?"
    r" (?P<name>.+?)(?: the license| or later| only)?(?: see .*)?"
)
_TAG = re.compile(r"spdx-license-identifier:\s*([^\n]*)", re.IGNORECASE)
_TAG_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9.+-]*")
_LICENCE_OF = {name: licence for licence, names in NAMES.items() for name in [*names, licence.lower()]}
_SENTENCE_ID = {words: name for name, words in SENTENCES.items() if "*" not in words}
_WITH_HOLDER = [(name, *words.split("*")) for name, words in SENTENCES.items() if "*" in words]
_MOST_WORDS = max(len(words.split()) for words in SENTENCES.values()) + 20
_RULES = sorted(RULES, key=lambda rule: -len(rule[1]))


class Match(NamedTuple):
    licence: str
    start: int
    end: int
    sentences: list[str]


def sentence_id(words: str) -> str | None:
    """The identifier of a normalised sentence, if it is known."""
    words = _LIST_MARK.sub("", words)
    if found := _SENTENCE_ID.get(words):
        return found
    for name, before, after in _WITH_HOLDER:
        if words.startswith(before) and words.endswith(after):
            return name
    named = _NAMED.fullmatch(words)
    licence = named and _LICENCE_OF.get(named["name"])
    return f"named:{licence}" if licence else None


def _identify(text: str, start: int, end: int) -> Iterator[tuple[str, int, int]]:
    """The known sentences among the lines of text[start:end]; headings, names and semicolons may part them."""
    lines = []
    for line in re.finditer(r"[^\n]+", text[start:end]):
        if words := _WORD.findall(line[0].lower()):
            lines.append((" ".join(words), len(words), start + line.start(), start + line.end()))
    first = 0
    while first < len(lines):
        count, last = 0, first
        while last < len(lines) and (count := count + lines[last][1]) <= _MOST_WORDS:
            last += 1
        for to in range(last, first, -1):
            if found := sentence_id(" ".join(line[0] for line in lines[first:to])):
                yield found, lines[first][2], lines[to - 1][3]
                first = to - 1
                break
        first += 1


def _tagged(text: str, start: int, end: int) -> Iterator[tuple[str, int, int]]:
    """The licences of SPDX tags in text[start:end]; an expression such as 'MIT OR Apache-2.0' has several."""
    for tag in _TAG.finditer(text, start, end):
        for name in _TAG_NAME.finditer(text, *tag.span(1)):
            if licence := TAGS.get(name[0].lower().rstrip(".")):
                yield f"tagged:{licence}", *name.span()


def licences(text: str | None) -> list[Match]:
    """The licences that a text grants or names, in order, with the characters where each begins and ends."""
    lower = (text or "").lower()
    if not any(end in lower for end in _CUE_ENDS):
        return []
    known = []
    for number, sentence in enumerate(_SENTENCE.finditer(text)):
        words = sentence[0].lower()
        if "spdx-license-identifier" in words:
            known += [(number, *found) for found in _tagged(text, *sentence.span())]
        elif any(cue in words for cue in _CUES) or "\n" in words and any(cue in " ".join(_WORD.findall(words)) for cue in _CUES):
            known += [(number, *found) for found in _identify(text, *sentence.span())]
    matches, at = [], 0
    while at < len(known):
        for licence, wanted in _RULES:
            run = known[at : at + len(wanted)]
            close = all(b[0] - a[0] <= MAX_GAP + 1 for a, b in zip(run, run[1:]))
            if close and tuple(name for _, name, _, _ in run) == wanted:
                matches.append(Match(licence, run[0][2], run[-1][3], list(wanted)))
                at += len(wanted)
                break
        else:
            at += 1
    return matches


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("doc_id", pa.int64()), ("licence", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("sentences", pa.list_(pa.string()))]
    )
    for batch in slices(batches, "text"):
        texts = zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
        rows = [{"doc_id": doc_id, **match._asdict()} for doc_id, text in texts for match in licences(text)]
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


def scan(docs: DataFrame) -> DataFrame:
    """A row for each licence in each text: ``doc_id, licence, start, end, sentences``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Texts
    without a known licence, null ones too, give no row. A licence that a text
    repeats gives a row each time.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _scan, "doc_id long, licence string, start long, end long, sentences array<string>"
    )
