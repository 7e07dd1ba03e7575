"""Licences that documents state, recognised sentence by sentence.

Known licence sentences have identifiers.  A document becomes the sequence of the identifiers
of its sentences, and a licence is found where the sequence of one of the rules occurs in
order, with at most a few other sentences between its parts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Known sentences of licence notices and texts, by identifier.
SENTENCES = {
    "copyright": "Copyright <year> <holder>",
    "rights-reserved": "All rights reserved.",
    "mit-notice": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-title": "The MIT License (MIT)",
    "mit-title-short": "MIT License",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-warranty": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.',
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-basis": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl2-notice": "This work is licensed under the GNU General Public License, version 2.",
    "gpl-redistribute-3": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-redistribute-2": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "mpl-form": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-work": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa-work": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by-nc-work": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
}

#: GNU licences whose grant allows any later version, by the name and version in it.
GNU = {
    "GPL-2.0-or-later": ("general public license", "2"),
    "GPL-3.0-or-later": ("general public license", "3"),
    "LGPL-2.0-or-later": ("(?:library|lesser) general public license", "2"),
    "LGPL-2.1-or-later": ("lesser general public license", "2 1"),
    "LGPL-3.0-or-later": ("lesser general public license", "3"),
    "AGPL-3.0-or-later": ("affero general public license", "3"),
}
#: Known sentences that hold names or come in several wordings, as patterns of their letters and digits.
PATTERNS = {
    "bsd-names": "(?:neither )?the names? of .{1,200}?(?: nor .{1,200}?)? may (?:not )?be used to endorse or promote products derived from this software without",
    "cc0-waiver": "to the extent possible under law .{1,200}? waived all copyright and related or neighbou?ring rights to",
    "gpl-warranty": "is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose",
    **{
        licence: f"redistribute it and or modify it under the terms of the gnu {name} as published by the free software foundation either version {version}(?: 0)? of the license or at your option any later version"
        for licence, (name, version) in GNU.items()
    },
}
PATTERNS = {name: re.compile(r"\b" + pattern.replace(" ", r"\s+") + r"\b", re.S) for name, pattern in PATTERNS.items()}

#: Licences by the sequences of sentences that state them; the first rule that fits a place wins.
RULES = [
    ("MIT", "text", ("mit-grant", "mit-condition", "mit-warranty")),
    ("Apache-2.0", "header", ("apache-grant", "apache-copy", "apache-basis")),
    ("BSD-3-Clause", "text", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", "text", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("GPL-3.0-or-later", "header", ("gpl-redistribute-3", "gpl-warranty")),
    ("GPL-2.0-or-later", "header", ("gpl-redistribute-2", "gpl-warranty")),
    ("GPL-3.0-or-later", "notice", ("gpl-redistribute-3",)),
    ("GPL-2.0-or-later", "notice", ("gpl-redistribute-2",)),
    ("MIT", "text", ("mit-grant",)),
    ("MIT", "notice", ("mit-notice",)),
    ("MIT", "notice", ("mit-licensed",)),
    ("MIT", "title", ("mit-title",)),
    ("MIT", "title", ("mit-title-short",)),
    ("Apache-2.0", "notice", ("apache-grant",)),
    ("Apache-2.0", "notice", ("apache-notice",)),
    ("GPL-3.0-only", "notice", ("gpl3-notice",)),
    ("GPL-2.0-only", "notice", ("gpl2-notice",)),
    ("CC-BY-4.0", "notice", ("cc-by-notice",)),
    ("CC-BY-4.0", "notice", ("cc-by-work",)),
    ("CC-BY-SA-4.0", "notice", ("cc-by-sa-notice",)),
    ("CC-BY-SA-4.0", "notice", ("cc-by-sa-work",)),
    ("CC-BY-NC-4.0", "notice", ("cc-by-nc-notice",)),
    ("CC-BY-NC-4.0", "notice", ("cc-by-nc-work",)),
    ("ISC", "text", ("isc-grant",)),
    ("ISC", "text", ("isc-grant-and",)),
    ("0BSD", "text", ("0bsd-grant",)),
    ("MPL-2.0", "header", ("mpl-form",)),
    ("Unlicense", "text", ("unlicense-grant",)),
    ("CC0-1.0", "notice", ("cc0-waiver",)),
    *((licence, "header", (licence, "gpl-warranty")) for licence in GNU),
    *((licence, "notice", (licence,)) for licence in GNU),
    ("all-rights-reserved", "notice", ("copyright", "rights-reserved")),
    ("all-rights-reserved", "notice", ("rights-reserved",)),
]

COPYRIGHT = re.compile(r"^(?:copyright|\(c\)|©)\s*(?:\(c\)|©)?\s*(?:\d{4}[\d,\s–-]*)\S.*$", re.I)
#: A sentence ends at a line feed, or at a full stop, colon or the like before white space and no lower-case letter.
SENTENCE_END = re.compile(r"(?<=[.!?:;])\s+(?![a-z])|\n")
#: Every known sentence holds one of these, so texts without them need no closer look.
ANCHORS = r"(?i)licen[sc]e|copyright|\(c\) ?\d|©|all rights reserved|permission|redistribut|warrant|the above|neither the name|unencumbered|waived|gpl|creative commons|\bcc[ -]?(?:by|0)|under\s+(?:the\s+)?(?:mit|isc|bsd|apache|mpl)\b"


def normalized(sentence: str) -> str:
    """A sentence in lower case with only its letters and digits, so that layout does not matter."""
    return " ".join(re.findall(r"[^\W_]+", sentence.lower()))


KNOWN = {normalized(text): name for name, text in SENTENCES.items() if name != "copyright"}
#: Known sentences that run over several by the marks in them are put together from this many at most.
LONGEST = max(len(SENTENCE_END.split(text)) for text in SENTENCES.values())


def _spaced(pattern: str) -> re.Pattern:
    return re.compile(pattern.replace(" ", r"\s+"))


#: What may begin a sentence of ``PATTERNS`` or a notice.
PATTERN_START = re.compile(
    r"\b(?:licen[sc]ed|released|distributed|available|published|covered|names? of|to the extent|redistribute)\b"
    r"|\blicen[sc]e identifier\b|^licen[sc]e\b|\bpublic licen[sc]e$|^apache licen[sc]e$"
)
NOTICE = _spaced(r"\b(?:licen[sc]ed|released|distributed|available|published|covered) under (?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?")
#: What turns a notice into its opposite, right before it.
NEGATION = re.compile(r"\b(?:not(?! only)|never|no longer|cannot|nor|\w+n t)(?:\s+\w+){0,2}\s+$")
#: A line that gives the licence after a colon, like "License: MIT" or "SPDX-License-Identifier: MIT".
TAG = _spaced(r"(?:.*\bspdx licen[sc]e identifier|licen[sc]e) (?:the )?")
#: The title of a whole licence text, whose version has a date.
TITLE = _spaced(r"(?=(?:gnu|apache|mozilla)\b[a-z ]* licen[sc]e version [\d ]+ [a-z]+ \d{4}\b)")
_END = r"(?: licen[sc]e\b|(?=\n|$))"
#: Licences by the names that notices give them.
NAMES = {
    "MIT": rf"(?:mit|expat){_END}",
    "Apache-2.0": r"apache(?: software)?(?: licen[sc]e)? (?:version |v ?)?2(?: 0)?\b",
    "BSD-3-Clause": rf"(?:bsd 3 clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd){_END}",
    "BSD-2-Clause": rf"(?:bsd 2 clause|(?:2|two) clause bsd|simplified bsd|freebsd){_END}",
    "0BSD": rf"(?:0bsd|zero clause bsd|bsd zero clause){_END}",
    "ISC": rf"isc{_END}",
    "Unlicense": r"unlicense\b",
    "MPL-2.0": r"(?:mozilla public licen[sc]e|mpl)(?: mpl)? ?(?:version |v ?)?2(?: 0)?\b",
    "MPL-1.1": r"(?:mozilla public licen[sc]e|mpl)(?: mpl)? ?(?:version |v ?)?1 1\b",
    "CC0-1.0": r"(?:creative commons )?(?:cc0|zero)\b(?: 1 0)?",
}
NAMES = {licence: _spaced(name.replace(" ?", r"\s*")) for licence, name in NAMES.items()}
GNU_NAME = re.compile(
    r"(?:gnu\s+)?(?:(affero|lesser|library)?\s*general\s+public\s+licen[sc]e|([al]?)gpl)(?:\s+[al]?gpl)?\s*(?:version\s+|v\s*)?"
    r"(2\s+1|[123])(?:\s+0)?\b(\s+(?:of\s+the\s+licen[sc]e\s+)?or\s+(?:\(?at\s+your\s+option\s+)?(?:any\s+)?(?:later|newer))?"
)
CC_NAME = re.compile(
    r"(?:creative\s+commons|cc)\s+(?:attribution|by)\b((?:\s+(?:non\s*commercial|nc|share\s*alike|sa|no\s*deriv\w*|nd))*)"
    r"(?:\s+works)?(?:\s+licen[sc]e)?\s+(?:version\s+|v\s*)?([1-4])\s+([05])\b"
)


def _named(text: str, at: int, raw: str) -> tuple[str, int] | None:
    """The licence whose name stands at a place of a normalised text, and where the name ends."""
    for licence, name in NAMES.items():
        if match := name.match(text, at):
            return licence, match.end()
    if match := GNU_NAME.match(text, at):
        kind = {"affero": "A", "lesser": "L", "library": "L"}.get(match[1] or "", (match[2] or "").upper())
        version = "2.1" if len(match[3]) > 1 else f"{match[3]}.0"
        later = match[4] or re.search(r"(?i)(?:gpl|version|licen[sc]e)[\s,-]*v?[\d.]+\+", raw)
        return f"{kind}GPL-{version}-{'or-later' if later else 'only'}", match.end()
    if match := CC_NAME.match(text, at):
        parts = "".join(f"-{p}" for p, mark in (("NC", r"nc|non"), ("ND", r"nd|no\s*d"), ("SA", r"sa|share")) if re.search(rf"\b(?:{mark})", match[1]))
        return f"CC-BY{parts}-{match[2]}.{match[3]}", match.end()
    return None


def _worded(parts: list[str], raw: list[str]) -> tuple[str, int] | None:
    """The sentence or notice with a name in it that begins in the first of ``parts``, and how many parts it takes up."""
    text = "\n".join(parts)
    for name, pattern in PATTERNS.items():
        match = pattern.search(text)
        if match and match.start() <= len(parts[0]):
            return name, text.count("\n", 0, match.end()) + 1
    if label := (TAG.match(text) if ":" in raw[0] else None) or TITLE.match(text):
        if found := _named(text, label.end(), " ".join(raw)):
            return f"notice {found[0]}", text.count("\n", 0, found[1]) + 1
    for match in NOTICE.finditer(text):
        if match.start() > len(parts[0]):
            break
        if NEGATION.search(text, 0, match.start()):
            continue
        if found := _named(text, match.end(), " ".join(raw)):
            return f"notice {found[0]}", text.count("\n", 0, found[1]) + 1
    return None


def sentence_ids(text: str) -> list[tuple[int, int, str]]:
    """The known sentences of a text: number of the first and last part, and identifier.

    Parts are what lies between sentence ends.  A sentence may be wrapped over up to eight
    lines, so longer runs of parts are looked up first.
    """
    parts = [normalized(p) for p in SENTENCE_END.split(text)]
    raw = SENTENCE_END.split(text)
    found, i = [], 0
    while i < len(parts):
        if COPYRIGHT.match(raw[i].strip()):
            found.append((i, i, "copyright"))
            i += 1
            continue
        for n in range(min(LONGEST + 8, len(parts) - i), 0, -1) if parts[i] in STARTS or parts[i][:12] in STARTS else ():
            name = KNOWN.get(" ".join(p for p in parts[i : i + n] if p))
            if name:
                found.append((i, i + n - 1, name))
                i += n - 1
                break
        else:
            if PATTERN_START.search(parts[i]) and (worded := _worded(parts[i : i + 12], raw[i : i + 12])):
                found.append((i, i + worded[1] - 1, worded[0]))
                i += worded[1] - 1
        i += 1
    return found


STARTS = {k[:12] for k in KNOWN}


def licences(text: str | None, gap: int = 3) -> list[tuple[str, str, int, int]]:
    """The licences a text states: name, kind of rule, first and last part it takes up.

    Between two sentences of a rule there may be at most ``gap`` other parts.  A sentence
    serves one rule only.
    """
    ids = sentence_ids(text or "")
    free, found = [True] * len(ids), []
    for licence, kind, rule in RULES:
        for start in range(len(ids)):
            if not free[start] or ids[start][2] != rule[0]:
                continue
            used = [start]
            for wanted in rule[1:]:
                after = ids[used[-1]][1]
                fits = (
                    j for j in range(used[-1] + 1, len(ids))
                    if free[j] and ids[j][2] == wanted and ids[j][0] - after - 1 <= gap
                )
                used.append(next(fits, -1))
                if used[-1] < 0:
                    break
            if used[-1] >= 0:
                for j in used:
                    free[j] = False
                found.append((licence, kind, ids[used[0]][0], ids[used[-1]][1]))
    found += [(name[7:], "notice", first, last) for (first, last, name), left in zip(ids, free) if left and name.startswith("notice ")]
    return sorted(found, key=lambda f: f[2])


def scan(docs: DataFrame) -> DataFrame:
    """The licences stated in each document: ``doc_id``, ``license``, ``kind``, ``first_part``, ``last_part``.

    One row per statement, so a document may have several rows or none.  Null texts state
    nothing; repeated rows are scanned one by one.  Without documents the result is empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likely = batch.filter(pc.fill_null(pc.match_substring_regex(batch.column(1), ANCHORS), False))
            rows = [
                (doc, *found)
                for doc, text in zip(likely.column(0).to_pylist(), likely.column(1).to_pylist())
                for found in licences(text)
            ]
            columns = list(zip(*rows)) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int32()))],
                ["doc_id", "license", "kind", "first_part", "last_part"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, license string, kind string, first_part int, last_part int"
    )
