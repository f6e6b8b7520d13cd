"""Licences named or quoted in documents, recognised sentence by sentence.

Each sentence is normalised and looked up among known licence sentences; what
remains of a document is a sequence of sentence identifiers. Ordered rules then
read that sequence: the first rule whose identifiers come next names the licence,
so the rule for a whole text stands before rules for its parts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.llm.documents import annotate, read_table

#: Sentences of licence texts: identifier and wording.
SENTENCES = {
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-warranty": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.',
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-author": "The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache-grant": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-terms": "you may not use this file except in compliance with the License.",
    "gpl-grant-2": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl-grant-3": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "mpl-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
}
#: GNU licences whose headers differ only in name and version: title and versions by short name.
GNU = [
    ("GPL", "GNU General Public License", ("1", "2", "3")),
    ("LGPL", "GNU Library General Public License", ("2",)),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
]
GNU_GRANT = "This program is free software: you can redistribute it and/or modify it under the terms of the "
#: Ends of such a header for one version, and for later ones too.
GNU_TERMS = {
    "only": (
        "{title} as published by the Free Software Foundation, version {version} of the License.",
        "{title} as published by the Free Software Foundation, either version {version} of the License.",
        "{title} as published by the Free Software Foundation, version {version}.",
        "{title} version {version} as published by the Free Software Foundation.",
        "{title}, version {version}, as published by the Free Software Foundation.",
        "{title} version {version} only, as published by the Free Software Foundation.",
    ),
    "or-later": (
        "{title} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
        "{title} as published by the Free Software Foundation, either version {version}, or (at your option) any later version.",
        "{title} as published by the Free Software Foundation, version {version} of the License, or (at your option) any later version.",
    ),
}
GNU_IDS = {(short, version, kind): f"{short}-{version if '.' in version else version + '.0'}-{kind}" for short, _, versions in GNU for version in versions for kind in GNU_TERMS}
#: Ways to name a licence in one sentence, and names in use by SPDX identifier.
REFERENCES = ("Licensed under {}", "Released under {}", "Distributed under {}", "Available under {}", "This work is licensed under {}", "This software is licensed under {}", "This project is licensed under {}", "This content is licensed under {}")
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"),
    "MIT": ("MIT License", "MIT"),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License", "Modified BSD License"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU General Public License v2.0", "GPLv2", "GPL 2.0"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU General Public License v3.0", "GPLv3", "GPL 3.0"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "LGPL 2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPL 3.0"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPL 3.0"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
    "CC0-1.0": ("CC0 1.0", "CC0"),
} | {
    f"CC-{code}-{version}": (f"CC {code} {version}", f"CC-{code}-{version}", f"Creative Commons {name} {version} International License", f"Creative Commons {name} {version} License")
    for version in ("3.0", "4.0")
    for code, name in (
        ("BY", "Attribution"),
        ("BY-SA", "Attribution-ShareAlike"),
        ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    )
}
#: Licence and the sentences that make it up, in reading order; earlier rules win.
RULES = [
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-author")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice", "mit-warranty")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("ISC", ("isc-grant",)),
    ("Apache-2.0", ("apache-grant", "apache-terms")),
    ("Apache-2.0", ("apache-grant",)),
    ("GPL-2.0-or-later", ("gpl-grant-2",)),
    ("GPL-3.0-or-later", ("gpl-grant-3",)),
    ("MPL-2.0", ("mpl-terms",)),
    ("Unlicense", ("unlicense-grant",)),
    *[(name, (f"grant-{name}",)) for name in GNU_IDS.values()],
    *[(name, (f"named-{name}",)) for name in NAMES],
]
#: A licence expression in a file header; it fills the rest of its line, but for the end of a comment.
SPDX = re.compile(r"""SPDX-License-Identifier:[\x20\t]*([(\x20]*[A-Za-z0-9][\w.+-]*(?:[)\x20]+(?:AND|OR|WITH)[(\x20]+[A-Za-z0-9][\w.+-]*)*)(?=[)\x20\t]*(?:[\r\n"'`]|\*/|\*\)|-->|#\}|\Z))""", re.I)
SPDX_NAMES = {name.lower(): name for name, _ in RULES}

#: A sentence starts a line or follows an end mark (list marks are skipped); it ends at an end mark before white space.
BEGIN = re.compile(r"(?:^|(?<=[.:;!?])[^\w\s]*\s)\s*(?:(?:\(?\d+[.)]|[*#/-]+)\s+)?(?=\w)", re.M)
END = re.compile(r"""[.:;!?]["')*_]*(?=\s|$)|(?=\n\s*\n)|\Z""")
#: Every known sentence holds one of these.
SIGNS = re.compile(r"licen[sc]e|permission|redistribut|copyright|warranty|public[\W_]+domain|compliance|(?:released|distributed|available)[\W_]+under", re.I)


#: Normalised beginnings that name a holder or a program, and the wording that stands for all of them.
HOLDERS = [
    (re.compile("^neither (?:the )?names? of .+? nor (?:the )?names? of (?:(?:its|their|his|her|any|the|other) )*contributors"), "neither the name of the copyright holder nor the names of its contributors"),
    (re.compile("^.{1,80}? is free software you can redistribute it and or modify it under "), "this program is free software you can redistribute it and or modify it under "),
]
#: Such a name may hold a full stop, which does not end the sentence.
IN_NAME = re.compile(r"neither\s+(?:the\s+)?names?\s+of\b(?!.*\snor\s)", re.I | re.S)


def normalised(sentence: str) -> str:
    """Lower-case words and numbers with single spaces; one spelling of licence, no article before a name, one name for all holders."""
    words = re.sub(r"[\W_]+", " ", sentence.lower()).strip().replace("licence", "license").replace("licenced", "licensed")
    words = re.sub(r"\b(under) (?:the terms of )?(?:the |an |a )", r"\1 ", words)
    for pattern, common in HOLDERS:
        words = pattern.sub(common, words)
    return words


def known_sentences() -> dict[str, str]:
    """Identifier of each known sentence by its normalised wording."""
    known = {normalised(text): name for name, text in SENTENCES.items()}
    for short, title, versions in GNU:
        for version in versions:
            for kind, ends in GNU_TERMS.items():
                for end in ends:
                    known.setdefault(normalised(GNU_GRANT + end.format(title=title, version=version)), f"grant-{GNU_IDS[short, version, kind]}")
    for name, titles in NAMES.items():
        for title in titles:
            for way in REFERENCES:
                known.setdefault(normalised(way.format(f"the {title}")), f"named-{name}")
    return known


KNOWN = known_sentences()
#: No known sentence is longer in a text, with generous room for line breaks and comment marks.
LONGEST = 2 * max(map(len, KNOWN))


def sentence_ids(text: str) -> Iterator[tuple[str, int, int]]:
    """Identifier and span of each known sentence, in reading order."""
    past = 0
    for begin in BEGIN.finditer(text):
        if begin.end() < past:
            continue
        for end in END.finditer(text, begin.end(), min(len(text), begin.end() + LONGEST)):
            name = KNOWN.get(normalised(text[begin.end() : end.end()]))
            if name:
                past = end.end()
                yield name, begin.end(), past
            if name or end.end() - begin.end() > 2 and end.group() not in (";", ":") and not IN_NAME.match(text, begin.end(), end.end()):
                break


def spdx_names(text: str) -> Iterator[dict]:
    """Licences in the SPDX lines of file headers, without exceptions to them."""
    for m in SPDX.finditer(text):
        before = ""
        for word in re.finditer(r"[A-Za-z0-9](?:[\w.+-]*[\w+])?", m.group(1)):
            name = word.group()
            if name.upper() not in ("AND", "OR", "WITH", "NONE", "NOASSERTION") and before != "WITH":
                yield {"license": SPDX_NAMES.get(name.lower(), name), "start": m.start(1) + word.start(), "end": m.start(1) + word.end()}
            before = name.upper()


def licenses_in(text: str | None) -> list[dict]:
    """All licences of a text, in reading order."""
    if not text or not SIGNS.search(text):
        return []
    return sorted([*match_rules(list(sentence_ids(text))), *spdx_names(text)], key=lambda x: x["start"])


def match_rules(ids: list[tuple[str, int, int]]) -> list[dict]:
    """Licences with the span of their sentences; sentences that no rule wants are passed over."""
    found, k = [], 0
    while k < len(ids):
        for license_id, wanted in RULES:
            if tuple(name for name, _, _ in ids[k : k + len(wanted)]) == wanted:
                found.append({"license": license_id, "start": ids[k][1], "end": ids[k + len(wanted) - 1][2]})
                k += len(wanted)
                break
        else:
            k += 1
    return found


LICENSES = [
    T.StructField(
        "licenses",
        T.ArrayType(T.StructType([T.StructField("license", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])),
    )
]


def find_licenses(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every input row (in ``document``) with ``licenses``: SPDX identifier and code-point span.

    Null text has none. A licence that is quoted or named twice is listed twice.
    Texts are read whole. An empty table gives an empty result.
    """
    kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def compute(text: pa.Array) -> dict[str, pa.Array]:
        return {"licenses": pa.array([licenses_in(t) for t in text.to_pylist()], kind)}

    return annotate(docs, compute, LICENSES, keep)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences of every document of the table."""
    found = find_licenses(read_table(spark, base_dir, "documents"), keep=["doc_id"])
    return found.select("document.doc_id", F.array_sort(F.array_distinct("licenses.license")).alias("license_ids"), "licenses")
