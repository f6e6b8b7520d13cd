"""Licence texts and names in made-up documents."""

import textwrap

from claimscope.llm.licenses import KNOWN, SENTENCES, SIGNS, find_licenses


def test_every_known_sentence_passes_the_quick_test():
    assert [s for s in KNOWN if not SIGNS.search(s)] == []


def test_licences(spark):
    def quote(*names):
        return " ".join(SENTENCES[n] for n in names)

    def gnu(program, title, version):
        return f"{program} is free software; you can redistribute it and/or modify it under the terms of the GNU {title} Public License as published by the Free Software Foundation{version}"

    cases = [
        (None, []),
        ("", []),
        ("A license to write, and permission to leave.", []),
        ("Some words.***\nLicensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        ("No full stop before\nThis work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
        ("Released under GPLv3.", ["GPL-3.0"]),
        ("Distributed\nunder CC BY 4.0.", ["CC-BY-4.0"]),
        ("Available under Apache-2.0.", ["Apache-2.0"]),
        ("Released under the MIT Licence.\nReleased under the MIT License.", ["MIT", "MIT"]),
        (textwrap.fill(quote("mit-grant", "mit-notice", "mit-warranty"), 70), ["MIT"]),
        (quote("bsd-grant") + "\n\n1. " + quote("bsd-source") + "\n2. " + quote("bsd-binary"), ["BSD-2-Clause"]),
        (quote("bsd-grant") + "\n* " + quote("bsd-source") + "\n* " + quote("bsd-binary") + "\n* " + quote("bsd-names"), ["BSD-3-Clause"]),
        (quote("apache-grant", "apache-terms"), ["Apache-2.0"]),
        (quote("bsd-names", "bsd-grant"), []),
        *[
            (quote("bsd-grant", "bsd-source", "bsd-binary") + "\n3. " + SENTENCES["bsd-names"].replace("the copyright holder", holder), ["BSD-3-Clause"])
            for holder in ("Example Inc.", "the University of Example, Ltd. and Co.", "Example")
        ],
        (quote("bsd-grant", "bsd-source", "bsd-binary", "bsd-author"), ["BSD-3-Clause"]),
        (gnu("This library", "Lesser General", "; either version 2.1 of the License, or (at your option) any later version."), ["LGPL-2.1-or-later"]),
        (gnu("Example", "Affero General", ", either version 3 of the License, or\n(at your option) any later version."), ["AGPL-3.0-or-later"]),
        (gnu("This program", "General", "; version 2 of the License."), ["GPL-2.0-only"]),
        ("// SPDX-License-Identifier: MIT\nint main;", ["MIT"]),
        ("/* SPDX-License-Identifier: (gpl-2.0-only WITH Linux-syscall-note) OR Zlib */", ["GPL-2.0-only", "Zlib"]),
        ("Write SPDX-License-Identifier: and then the name.", []),
        (quote("gpl-grant-2"), ["GPL-2.0-or-later"]),
        ("license " * 50_000 + ". Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
    ]
    docs = spark.createDataFrame([(i, t, "mine") for i, (t, _) in enumerate(cases)], "doc_id int, text string, licenses string")
    got = {r.document.doc_id: r for r in find_licenses(docs).collect()}
    for i, (text, wanted) in enumerate(cases):
        assert [x.license for x in got[i].licenses] == wanted, text
        assert all(text[x.start : x.end].strip() == text[x.start : x.end] for x in got[i].licenses)
    assert find_licenses(docs.limit(0)).count() == 0
