import pytest

from quotaflow.llm import licences

MIT = """Some heading
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
GPL = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
"""
MPL = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
"""

GPL2 = """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
"""
LGPL = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.
"""
ISC = """Permission to use, copy, modify, and distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
"""


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (MIT, ["MIT"]),
        (GPL2, ["GPL-2.0-or-later"]),
        (LGPL, ["LGPL-2.1-or-later"]),
        (ISC, ["ISC"]),
        (BSD, ["BSD-2-Clause"]),
        (APACHE, ["Apache-2.0"]),
        ("This project is licensed under the MIT License - see the LICENSE file for details.", ["MIT"]),
        ("This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details", ["MIT"]),
        ("# SPDX-License-Identifier: MIT OR Apache-2.0\n", ["MIT", "Apache-2.0"]),
        ("/* SPDX-License-Identifier: (GPL-2.0-or-later AND BSD-3-Clause) */", ["GPL-2.0-or-later", "BSD-3-Clause"]),
        ("// SPDX-License-Identifier: GPL-2.0+", ["GPL-2.0-or-later"]),
        ("// SPDX-License-Identifier: LicenseRef-Own", []),
        (GPL, ["GPL-3.0-or-later"]),
        ("Prose first. Licensed under CC BY-NC 4.0.\nReleased under the MIT License.", ["CC-BY-NC-4.0", "MIT"]),
        ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
        ("// SPDX-License-Identifier: Apache-2.0\nint main;", ["Apache-2.0"]),
        ("Released under Apache 2.0.", ["Apache-2.0"]),
        ("This project is distributed\n# under GPLv3.", ["GPL-3.0"]),
        (MPL, ["MPL-2.0"]),
        ("They were released under the old bridge. It is available under the counter.", []),
        ("She has a fishing licence. The permission was granted.", []),
        ("licensed under a law of 1911", []),
        ("", []),
        (None, []),
    ],
)
def test_recognises(text, expected):
    found = licences.licences(text)
    assert [match.licence for match in found] == expected
    assert all(text[match.start : match.end].strip() for match in found)


def test_every_name_is_found_after_every_verb():
    for licence, names in licences.NAMES.items():
        for name in names:
            for verb in ("Released", "This project is distributed", "Available", "Published", "Provided"):
                assert [match.licence for match in licences.licences(f"{verb} under {name}.")] == [licence], name


def test_every_known_sentence_has_a_cue_and_a_rule():
    used = {name for _, names in licences.RULES for name in names}
    for name, words in licences.SENTENCES.items():
        assert any(cue in words for cue in licences._CUES), name
        assert name in used
        assert licences.sentence_id(words.replace("*", "some holder")) == name


def test_scan_gives_a_row_for_each(spark):
    rows = [(1, f"{MIT}\n{GPL}", 0), (2, None, 0), (3, "", 0), (4, "Released under the MIT License.\n" * 2, 0), (5, "word " * 50_000 + MIT, 0)]
    found = licences.scan(spark.createDataFrame(rows, "doc_id long, text string, start int")).collect()
    assert sorted((r["doc_id"], r["licence"]) for r in found) == [(1, "GPL-3.0-or-later"), (1, "MIT"), (4, "MIT"), (4, "MIT"), (5, "MIT")]
    assert licences.scan(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_a_notice_is_one_match_with_all_its_sentences():
    (match,) = licences.licences(f"Copyright 2020\n\n{APACHE}")
    assert match.sentences == ["named:Apache-2.0", "apache-comply", "apache-basis"]
    assert APACHE.startswith("Licensed") and match.end - match.start >= len(APACHE) - 5
