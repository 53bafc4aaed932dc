from __future__ import annotations

import random

from contrail.llm.licenses import NOTICES, NoticeIndex, find_licenses
from contrail.llm.contamination import words_of


def test_notices_are_found_wherever_they_are(documents):
    draw, texts, expected = random.Random(3), [], []
    for _ in range(40):
        for name, notice in NOTICES:
            before, after = (" ".join(f"w{draw.randrange(500)}" for _ in range(draw.randrange(60))) for _ in range(2))
            texts.append(f"{before}\n{notice.upper()} {after}")
            start = len(words_of(before.encode()))
            expected.append((name, start, start + len(words_of(notice.encode())), 1.0))
    found = {row.doc_id: [tuple(x) for x in row.licenses] for row in find_licenses(documents(texts)).collect()}
    assert found == {i: [full] for i, full in enumerate(expected)}


def test_notices_in_a_row_are_told_apart():
    texts = [text for _, text in NOTICES]
    (found,) = NoticeIndex().scan([words_of(" ".join(texts + texts[::-1]).encode())])
    assert [x["license"] for x in found] == [name for name, _ in NOTICES + NOTICES[::-1]]


def test_variants_of_a_licence_are_told_apart():
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: * Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. * Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution. %s THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
    WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
    PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT OWNER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
    INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
    OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
    WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
    THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
    names = """* Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products
    derived from this software without specific prior written permission."""
    gnu = """This %s is free software; you can redistribute it and/or modify it under the terms of the GNU %s as published by
    the Free Software Foundation; either version %s of the License, or (at your option) any later version."""
    texts = {
        "BSD-2-Clause": bsd % "",
        "BSD-3-Clause": bsd % names,
        "GPL-2.0": gnu % ("program", "General Public License", "2"),
        "GPL-3.0": gnu % ("program", "General Public License", "3"),
        "LGPL-2.1": gnu % ("library", "Lesser General Public License", "2.1"),
        "AGPL-3.0": gnu % ("program", "Affero General Public License", "3"),
    }
    found = NoticeIndex().scan([words_of(text.encode()) for text in texts.values()])
    assert [[x["license"] for x in each] for each in found] == [[name] for name in texts]


def test_a_notice_must_be_nearly_whole():
    index = NoticeIndex([("X", " ".join(f"w{i}" for i in range(24)))])  # 20 shingles
    words = [b"w%d" % i for i in range(24)]
    (found,), (missed,) = index.scan([words[:20]]), index.scan([words[:19]])
    assert found == [{"license": "X", "start": 0, "stop": 20, "containment": 0.8}] and missed == []


def test_odd_rows(documents):
    assert {len(row.licenses) for row in find_licenses(documents()).collect()} == {0}
    assert find_licenses(documents([])).count() == 0
