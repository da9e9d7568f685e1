"""License notices quoted in documents.

Word runs of the notices are hashed and thinned out by winnowing: of every
few consecutive hashes the smallest is kept.  An inverted index of those
picks candidate notices and places in a document.  A banded alignment of the
notice with the words around such a place then tells how much of the notice
is there and where it begins and ends.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.llm.shared import RUN_BYTES, SPACE

WORD = re.compile(rb"[0-9a-z]+")
RUN = 3  # words in a hashed run
WINDOW = 2  # consecutive hashes of which the smallest is kept
BAND = 8  # words that may be missing or added
OVERLAP = 1 << 14  # bytes that consecutive parts of a long text share

# Names under which licenses are granted in one sentence.
NAMES = {
    "MIT": "the MIT License",
    "ISC": "the ISC License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "MPL-2.0": "the Mozilla Public License, Version 2.0",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "LGPL-2.1": "the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "the GNU Affero General Public License, version 3",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "LGPL-2.0": "the GNU Library General Public License, version 2",
}
GRANTS = ("Licensed under {}.", "Released under {}.", "This work is licensed under {}.")

# Creative Commons licenses by kind and version.
COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
COMMONS_VERSIONS = {"4.0": "4.0 International", "3.0": "3.0 Unported", "2.5": "2.5 Generic", "2.0": "2.0 Generic"}

# File headers and first lines of the GNU licenses.
GNU_HEADER = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} License "
              "as published by the Free Software Foundation, either version {} of the License")
GNU_ONLY = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} License "
            "version {} as published by the Free Software Foundation")
GNU = {
    "GPL-2.0": ("General Public", "2", "June 1991"),
    "GPL-3.0": ("General Public", "3", "29 June 2007"),
    "LGPL-2.0": ("Library General Public", "2", "June 1991"),
    "LGPL-2.1": ("Lesser General Public", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General Public", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero General Public", "3", "19 November 2007"),
}

BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
       "that the following conditions are met")
BSD_2 = (BSD + ": Redistributions of source code must retain the above copyright notice, this list of conditions and the "
         "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of "
         "conditions and the following disclaimer in the documentation and/or other materials provided with the "
         "distribution.")

# Words that tell licenses of one family apart; a notice must have the same ones in the same order.
TELLING = frozenset(b"lesser affero sa nc nd sharealike noncommercial noderivatives noderivs "
                    b"1 2 3 4 5 6 7 8 9".split())

# Longer notices, as their licenses prescribe them.
NOTICES = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                  "in compliance with the License. You may obtain a copy of the License at",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD": BSD,
    "BSD-2-Clause": BSD_2,
    "BSD-3-Clause": BSD_2 + " Neither the name of the copyright holder nor the names of its contributors may be used to "
                    "endorse or promote products derived from this software without specific prior written permission.",
    "BSD-4-Clause": BSD_2 + " All advertising materials mentioning features or use of this software must display the "
                    "following acknowledgement",
}

# Whole texts of short licenses, without title and copyright line.
NO_WARRANTY = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
               "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
               "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
               "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
               "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) "
               "HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING "
               "NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE "
               "POSSIBILITY OF SUCH DAMAGE.")
TEXTS = {
    "MIT": NOTICES["MIT"] + ", including without limitation the rights to use, copy, modify, merge, publish, distribute, "
           "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do "
           "so, subject to the following conditions: The above copyright notice and this permission notice shall be "
           "included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT "
           "WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, "
           "FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE "
           "LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING "
           "FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    "ISC": NOTICES["ISC"] + " THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS "
           "SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE "
           "FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, "
           "DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN "
           "CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    "BSD-2-Clause": f"{NOTICES['BSD-2-Clause']} {NO_WARRANTY}",
    "BSD-3-Clause": f"{NOTICES['BSD-3-Clause']} {NO_WARRANTY}",
    "Zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
            "held liable for any damages arising from the use of this software. Permission is granted to anyone to use this "
            "software for any purpose, including commercial applications, and to alter it and redistribute it freely, "
            "subject to the following restrictions: The origin of this software must not be misrepresented; you must not "
            "claim that you wrote the original software. If you use this software in a product, an acknowledgment in the "
            "product documentation would be appreciated but is not required. Altered source versions must be plainly marked "
            "as such, and must not be misrepresented as being the original software. This notice may not be removed or "
            "altered from any source distribution.",
    "Unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
                 "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
                 "binary, for any purpose, commercial or non-commercial, and by any means.",
}
# First lines and usual notices of licenses too long to be quoted whole.
HEADS = {
    "Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "CC0-1.0": "Creative Commons CC0 1.0 Universal",
    "EPL-1.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
               "v1.0 which accompanies this distribution",
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
               "2.0 which is available at",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}


def standard_notices() -> list[tuple[str, str]]:
    """(license, notice) of the texts and notices above, one-sentence grants, headers and identifier lines."""
    names = [*NAMES.items(), ("EPL-1.0", "the Eclipse Public License 1.0"), ("EPL-2.0", "the Eclipse Public License 2.0"),
             ("CC0-1.0", "CC0 1.0"), ("Zlib", "the zlib License"), ("Unlicense", "the Unlicense")]
    found = [*NOTICES.items(), *TEXTS.items(), *HEADS.items()]
    for kind, words in COMMONS.items():
        for version, full in COMMONS_VERSIONS.items():
            key = f"CC-{kind}-{version}"
            named = words if version == "4.0" else words.replace("NoDerivatives", "NoDerivs")
            names += [(key, f"CC {kind} {version}"), (key, f"Creative Commons {named} {full} License")]
        found.append((f"CC-{kind}-4.0", "You accept and agree to be bound by the terms and conditions of this Creative "
                                        f"Commons {words} 4.0 International Public License"))
    for key, (kind, version, date) in GNU.items():
        found.append((key, f"GNU {kind} License Version {version}, {date}"))
        found += [(key, header.format(subject, kind, version)) for header in (GNU_HEADER, GNU_ONLY)
                  for subject in ("program", "library")]
    identifiers = [(key, f"SPDX-License-Identifier: {key}") for key in dict.fromkeys(key for key, _ in names)]
    return [(key, grant.format(name)) for key, name in names for grant in GRANTS] + found + identifiers


def _hash(words: tuple[bytes, ...]) -> int:
    return xxhash.xxh64_intdigest(b" ".join(words))


def winnowed(words: list[bytes], run: int = RUN, window: int = WINDOW) -> dict[int, list[int]]:
    """Kept hashes with their places: the smallest of every ``window`` consecutive ones."""
    hashes = [_hash(tuple(words[i:i + run])) for i in range(len(words) - run + 1)]
    kept: dict[int, list[int]] = {}
    for i in {min(range(s, min(s + window, len(hashes))), key=lambda j: (hashes[j], -j))
              for s in range(max(1, len(hashes) - window + 1)) if hashes}:
        kept.setdefault(hashes[i], []).append(i)
    return kept


@dataclass
class NoticeIndex:
    """Notices by the winnowed hashes of their word runs."""

    notices: list[tuple[str, str]]
    words: list[list[bytes]] = field(init=False)
    telling: list[list[bytes]] = field(init=False)
    known: frozenset[bytes] = field(init=False)
    places: dict[int, list[tuple[int, int]]] = field(init=False)

    def __post_init__(self) -> None:
        self.words = [WORD.findall(text.lower().encode()) for _, text in self.notices]
        self.telling = [[w for w in words if w in TELLING] for words in self.words]
        self.known, self.places = frozenset(w for words in self.words for w in words), {}
        for n, words in enumerate(self.words):
            for key, at in winnowed(words).items():
                self.places.setdefault(key, []).extend((n, i) for i in at)

    def candidates(self, words: list[bytes]) -> set[tuple[int, int]]:
        """(notice, place where it would begin), one for each group of hits less than a band apart."""
        known, found = self.known, {}
        hits = [i for i, w in enumerate(words) if w in known]
        for i, j in zip(hits, hits[RUN - 1:]):
            if j - i == RUN - 1:
                for notice, at in self.places.get(_hash(tuple(words[i:j + 1])), ()):
                    found.setdefault(notice, set()).add(i - at)
        chosen = set()
        for notice, begins in found.items():
            last = None
            for begin in sorted(begins):
                if last is None or begin - last > BAND:
                    chosen.add((notice, begin))
                    last = begin
        return chosen


def align(notice: list[bytes], words: list[bytes], begin: int, band: int = BAND) -> tuple[int, int, int]:
    """(matched words, first, last place) of the best alignment within ``band`` of a diagonal."""
    # Per column of the band: matched words, minus the first place, last place.  More matches win, then later begins.
    none = (0, -len(words), -1)
    row = [none] * (2 * band + 1)
    for i, word in enumerate(notice):
        new, left = [], none
        for d in range(2 * band + 1):
            at = begin + i + d - band
            best = max(left, row[d + 1] if d < 2 * band else none)
            if 0 <= at < len(words) and words[at] == word:
                matched, first, _ = row[d]
                best = max(best, (matched + 1, first if matched else -at, at))
            new.append(best)
            left = best
        row = new
    matched, first, last = max(row)
    return matched, -first, last


def notices_in(text: bytes, index: NoticeIndex, least: float) -> list[tuple[str, float, int, int, int]]:
    """(license, coverage, begin, end, matched words) of notices in a text, in bytes; the longest where several overlap."""
    found, start = set(), 0
    while True:
        cut = SPACE.search(text, start + RUN_BYTES) if start + RUN_BYTES < len(text) else None
        end = cut.start() if cut else len(text)
        part = text[start:end].lower()
        words = WORD.findall(part)
        if candidates := index.candidates(words):
            spans = [m.span() for m in WORD.finditer(part)]
            for notice, begin in candidates:
                own, telling = index.words[notice], index.telling[notice]
                around = words[max(0, begin - BAND):begin + len(own) + BAND]
                if not all(w in around for w in telling):
                    continue
                matched, first, last = align(own, words, begin)
                coverage = matched / len(own)
                if coverage >= least and (not telling or telling == [w for w in words[first:last + 1] if w in TELLING]):
                    found.add((-matched, -coverage, start + spans[first][0], start + spans[last][1],
                               index.notices[notice][0]))
        if end >= len(text):
            break
        again = SPACE.search(text, max(start + 1, end - OVERLAP), end)
        start = again.start() if again else end
    kept: list[tuple[int, int, str, float, int]] = []  # in the order of the text, never overlapping
    # Most words first, then the shortest span: words far apart may belong to two notices.
    for matched, coverage, begin, end, name in sorted(found, key=lambda x: (*x[:2], x[3] - x[2], *x[2:])):
        at = bisect(kept, (begin,))
        if (not at or kept[at - 1][1] <= begin) and (at == len(kept) or kept[at][0] >= end):
            kept.insert(at, (begin, end, name, -coverage, -matched))
    return [(name, coverage, begin, end, matched) for begin, end, name, coverage, matched in kept]


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    notices: list[tuple[str, str]] | None = None, least_coverage: float = 0.9) -> DataFrame:
    """(id, license, coverage, begin, end, matched_words): one row for each notice found in a document.

    ``coverage`` is the share of the notice's words found in order, and
    ``matched_words`` their number, which tells a whole license from its first
    sentence; ``begin`` and ``end`` are character positions in the text.  Case
    and punctuation do not matter, but words that tell versions apart must
    agree.  Null and empty texts have no notices; repeated rows repeat theirs.  ``notices`` (license, text) replaces the standard ones.
    """
    index = NoticeIndex(notices if notices is not None else standard_notices())
    id_type = docs.schema[id_col].dataType.simpleString()

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            at, out = [], []
            for row, text in enumerate(part.column(1).to_pylist()):
                for name, coverage, begin, end, matched in notices_in(text or b"", index, least_coverage):
                    before = len(text[:begin].decode("utf-8", "replace"))
                    at.append(row)
                    out.append((name, coverage, before, before + len(text[begin:end].decode("utf-8", "replace")), matched))
            names, coverages, begins, ends, words = zip(*out) if out else ((), (), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(at, pa.int64())), pa.array(names, pa.string()),
                 pa.array(coverages, pa.float64()), pa.array(begins, pa.int64()), pa.array(ends, pa.int64()),
                 pa.array(words, pa.int64())],
                ["id", "license", "coverage", "begin", "end", "matched_words"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary"))
            .mapInArrow(batches, f"id {id_type}, license string, coverage double, begin long, end long, matched_words long"))
