from talentflow.llm import licenses

# Made-up documents that quote license notices.
TEXTS = {
    1: "some words before. Released under the MIT License. and after",
    2: "LICENSED under the\n apache license version 2.0 -- see file",
    3: "this work is licensed under the gnu general public license, version 3.",
    4: "the license of this town was released last year under the old bridge",
    5: "pad " * 400_000 + "Licensed under CC BY-NC 4.0. " + "pad " * 10,
    6: "Redistribution and use in source and binary forms, with or without any modification, are permitted provided "
       "that the following conditions are met: Licensed under CC BY 4.0.",
}


def test_notices_with_coverage_and_place(spark, odd_docs, no_docs):
    docs = spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string")
    found = licenses.license_notices(docs).collect()
    assert {(r.id, r.license) for r in found} == {
        (1, "MIT"), (2, "Apache-2.0"), (3, "GPL-3.0"), (5, "CC-BY-NC-4.0"), (6, "BSD"), (6, "CC-BY-4.0")}
    spans = {(r.id, r.license): TEXTS[r.id][r.begin:r.end] for r in found}
    assert spans[1, "MIT"] == "Released under the MIT License"
    assert spans[5, "CC-BY-NC-4.0"] == "Licensed under CC BY-NC 4.0"
    assert all(0.9 <= r.coverage <= 1 for r in found)
    assert licenses.license_notices(odd_docs).count() == 0 and licenses.license_notices(no_docs).count() == 0


GNU = ("This {} is free software; you can redistribute it and/or\n * modify it under the terms of the GNU {}\n * License as "
       "published by the Free Software Foundation; either\n * version {} of the License, or (at your option) any later version.")
BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
       "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
       "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
       "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
       "distribution. ")
HEADERS = [
    ("GPL-2.0", GNU.format("program", "General Public", "2")),
    ("GPL-3.0", GNU.format("program", "General Public", "3")),
    ("LGPL-2.0", GNU.format("library", "Library General Public", "2")),
    ("LGPL-2.1", GNU.format("library", "Lesser General Public", "2.1")),
    ("LGPL-3.0", GNU.format("program", "Lesser General Public", "3")),
    ("AGPL-3.0", GNU.format("program", "Affero General Public", "3")),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License version 2 as published by the Free Software Foundation."),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE\n Version 2.1, February 1999"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-SA-3.0", "Licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License."),
    ("CC-BY-ND-4.0", "You accept and agree to be bound by the terms and conditions of this Creative Commons "
                     "Attribution-NoDerivatives 4.0 International Public License"),
    ("BSD-2-Clause", BSD + "THIS SOFTWARE IS PROVIDED AS IS"),
    ("BSD-3-Clause", BSD + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                     "or promote products derived from this software without specific prior written permission."),
    (None, GNU.format("program", "General Public", "7")),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("CC-BY-SA-4.0", "SPDX-License-Identifier: CC-BY-SA-4.0"),
    ("AGPL-3.0", "SPDX-License-Identifier: AGPL-3.0-only"),
    (None, "SPDX-License-Identifier: Unknown-1.0"),
    ("CC0-1.0", "Creative Commons Legal Code\n\nCC0 1.0 Universal"),
    ("Unlicense", "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy, modify, "
                  "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
                  "for any purpose, commercial or non-commercial, and by any means."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
                "2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("Apache-2.0", "Apache License\n  Version 2.0, January 2004\n  http://www.apache.org/licenses/"),
]


def test_standard_headers_get_their_own_license():
    index = licenses.NoticeIndex(licenses.standard_notices())
    for name, text in HEADERS:
        found = licenses.notices_in(f"/* {text} */ and more".encode(), index, 0.9)
        assert [x[0] for x in found] == ([name] if name else []), text


def test_alignment_allows_missing_and_added_words():
    notice = b"a b c d e f g h i j".split()
    assert licenses.align(notice, b"x x a b c new d f g h i j x".split(), 2) == (9, 2, 11)


def test_own_notices_replace_the_standard_ones(spark):
    docs = spark.createDataFrame([(1, "for internal use of the finance team only")], "doc_id long, text string")
    found = licenses.license_notices(docs, notices=[("internal", "internal use of the finance team only")]).collect()
    assert [(r.license, r.begin, r.end) for r in found] == [("internal", 4, 41)]


def test_whole_license_is_told_from_its_first_sentence():
    index = licenses.NoticeIndex(licenses.standard_notices())
    for name, text in licenses.TEXTS.items():
        commented = "# Copyright (c) 2020 Somebody\n# " + text.replace(", ", ",\n# ")
        (found,) = licenses.notices_in(commented.encode(), index, 0.9)
        assert found[0] == name and found[1] == 1 and found[4] == len(licenses.WORD.findall(text.lower().encode()))
        assert commented[found[2]:].startswith(text[:10]) and found[3] >= len(commented) - 2
    (first,) = licenses.notices_in(licenses.NOTICES["MIT"].encode(), index, 0.9)
    assert first[0] == "MIT" and first[4] < 40


def test_many_notices_in_one_text_are_all_found_in_order():
    index = licenses.NoticeIndex(licenses.standard_notices())
    found = licenses.notices_in(b"Released under the MIT License. Licensed under CC BY 4.0. Some words. " * 2000, index, 0.9)
    assert [x[0] for x in found] == ["MIT", "CC-BY-4.0"] * 2000
    assert all(a[3] <= b[2] for a, b in zip(found, found[1:]))
