"""Licence notices in documents, ranked by conditional compression and confirmed word by word.

The passages around words such as "licence" are compressed with each standard notice as a raw
zstandard dictionary. Notices that save bytes are tried in that order: their telling words, such
as name and version, must stand in the text exactly, the other words nearly so. Where confirmed
notices overlap, the one that saves most bytes over the whole passage stays.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from mercurio.session import ship_package

_MIT = ("{Permission is hereby granted, free of charge, to any person obtaining a copy} of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software")
_ISC = "{Permission to use, copy, modify, and/or distribute this software for any purpose} with or without fee is hereby granted"
_BSD = ("{Redistribution and use in source and binary forms}, with or without modification, are permitted provided "
        "that the following conditions are met:")
_BSD_CLAUSES = (" 1. {Redistributions of source code must retain} the above copyright notice, this list of conditions and the "
                "following disclaimer. 2. {Redistributions in binary form must reproduce} the above copyright notice, this list of "
                "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
# Standard notices by licence identifier, with the words that tell licences apart in braces.
NOTICES = [
    ("MIT", "Released under the {MIT License}."),
    ("MIT", _MIT),
    ("Apache-2.0", "Licensed under the {Apache License, Version 2.0}."),
    ("Apache-2.0", "Licensed under the {Apache License, Version 2.0} (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("GPL-3.0", "This work is licensed under the {GNU General Public License, version 3}."),
    ("BSD", _BSD),
    ("BSD-2-Clause", _BSD + _BSD_CLAUSES),
    ("BSD-3-Clause", _BSD + _BSD_CLAUSES + " 3. {Neither the name of} the copyright holder nor the names of its contributors may be "
                     "used to endorse or promote products derived from this software without specific prior written permission."),
    ("MIT-0", _MIT + ", and to permit persons to whom the Software is furnished to {do so. THE SOFTWARE IS PROVIDED} \"AS IS\""),
    ("ISC", _ISC + ", provided that {the above copyright notice} and this permission notice appear in all copies."),
    ("0BSD", _ISC + ". {THE SOFTWARE IS PROVIDED} \"AS IS\""),
    ("Unlicense", "This is {free and unencumbered software released into the public domain}."),
    ("Zlib", "{Permission is granted to anyone to use this software for any purpose}, including commercial applications, and to alter "
             "it and redistribute it freely, subject to the following restrictions:"),
    ("BSL-1.0", "{Permission is hereby granted, free of charge, to any person or organization obtaining a copy} of the software and "
                "accompanying documentation covered by this license"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}."),
]
for _family, _name, _versions in (("GPL", "General", ("1.0", "2.0", "3.0")), ("LGPL", "Lesser General", ("2.1", "3.0")),
                                  ("LGPL", "Library General", ("2.0",)), ("AGPL", "Affero General", ("3.0",))):
    for _v in _versions:
        _short = _v.removesuffix(".0")
        NOTICES += [(f"{_family}-{_v}", text) for text in (
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {{GNU {_name} Public "
            f"License}} as published by the Free Software Foundation, either {{version {_short} of the License}}, or (at your option) "
            "any later version.",
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {{GNU {_name} Public "
            f"License version {_short}}} as published by the Free Software Foundation.",
            f"This work is licensed under the {{GNU {_name} Public License, version {_short}}}.",
            *(f"Licensed under the {{{name}}}." for name in (
                f"GNU {_name} Public License, version {_short}", f"GNU {_name} Public License {_short}", f"{_family}v{_short}",
                f"{_family} version {_short}", f"{_family} {_short}")))]
for _v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
    for _terms, _name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                          ("BY-ND", "Attribution-NoDerivatives"), ("BY-ND", "Attribution-NoDerivs"),
                          ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                          ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivs")):
        NOTICES += [(f"CC-{_terms}-{_v}", text) for text in (
            f"Licensed under {{CC {_terms} {_v}}}.", f"This work is licensed under a {{Creative Commons {_name} {_v}}} International License.")]
for _id, _names in {
        "MIT": ("MIT License",), "ISC": ("ISC License",), "Apache-2.0": ("Apache License 2.0", "Apache 2.0"), "Apache-1.1": ("Apache License, Version 1.1",),
        "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD"), "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD"), "MPL-1.1": ("Mozilla Public License, version 1.1",),
        "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"), "EPL-1.0": ("Eclipse Public License, version 1.0", "Eclipse Public License 1.0"),
        "EPL-2.0": ("Eclipse Public License, version 2.0", "Eclipse Public License 2.0"), "CC0-1.0": ("CC0 1.0",), "BSL-1.0": ("Boost Software License, Version 1.0",)}.items():
    NOTICES += [(_id, f"Licensed under the {{{name}}}.") for name in _names]
NOTICES += [(name, f"{{SPDX-License-Identifier: {name}}}") for name in sorted({name for name, _ in NOTICES} - {"BSD"})]
NOTICES = list(dict.fromkeys(NOTICES))
# Every notice has one of these among its telling words, so texts without any hold no notice.
CUE = r"(?i)licen[cs]e|redistribut|permission|public domain|creative commons|\bcc\W+by\b|\bcc0|gpl|apache|\bbsd"
FOUND = "array<struct<license:string,start:int,end:int,saved:int,changed:int>>"
_WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
_SAME = {"licence": "license", "licenced": "licensed", "v": "version"}
_NEVER = 1 << 20  # changes no notice may have
LEVEL = 19  # finds the shortest coding; faster levels miss small savings
AROUND = 16  # words of a candidate block on either side of its cues; no run of telling words is longer


def _word(found: re.Match) -> str:
    """A word or number as compared: "Licence" is "license", "v" is "version" and "2.0" is "2"."""
    word = found[0].lower()
    return re.sub(r"(\.0)+$", "", word) if word[0].isdigit() else _SAME.get(word, word)


@lru_cache(maxsize=4)
def _parsed(notices: tuple) -> list[tuple[list, list, list]]:
    """Each notice as (word, run) pairs before, in and after its first run of telling words.

    Other words have run 0. A notice without braces must stand exactly.
    """
    out = []
    for _, text in notices:
        text = text if "{" in text else f"{{{text}}}"
        pairs = [(_word(w), n if n % 2 else 0) for n, part in enumerate(re.split(r"[{}]", text)) for w in _WORD.finditer(part)]
        runs = [run for _, run in pairs]
        first = runs.index(1)
        last = first + runs.count(1)
        out.append((pairs[:first], pairs[first:last], pairs[last:]))
    return out


@lru_cache(maxsize=4)
def _compressors(notices: tuple) -> list:
    """A compressor without a dictionary, then one for each notice."""
    import zstandard as zstd

    out = [zstd.ZstdCompressor(level=LEVEL, write_content_size=False)]
    for _, notice in notices:
        words = " ".join(_word(w) for w in _WORD.finditer(notice))
        known = zstd.ZstdCompressionDict(words.encode("utf-8"), dict_type=zstd.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=LEVEL)
        out.append(zstd.ZstdCompressor(level=LEVEL, write_content_size=False, dict_data=known))
    return out


def bytes_saved(words: list[str], notices: tuple) -> list[int]:
    """By how many bytes each notice, known beforehand, shortens the compressed ``words``."""
    data = " ".join(words).encode("utf-8", "replace")
    alone, *given = (len(c.compress(data)) for c in _compressors(notices))
    return [alone - size for size in given]


def candidate_blocks(text: str, places: list[re.Match]) -> Iterator[tuple[int, int]]:
    """Ranges of words that hold all cues of ``text`` with the words around them."""
    starts = [w.start() for w in places]
    covered = -1
    for cue in re.finditer(CUE, text):
        at = bisect_right(starts, cue.start()) - 1
        if at > covered:
            covered = at + AROUND
            yield max(0, at - AROUND), covered + AROUND


def wording_difference(wanted: list[tuple[str, int]], words: list[str]) -> tuple[int, int]:
    """Fewest words to change between ``wanted`` and a beginning of ``words``, and that beginning's length.

    Words of a run other than 0 can't be changed, nor can others come between them.
    """
    row = list(range(len(words) + 1))
    for n, (word, run) in enumerate(wanted):
        lost = _NEVER if run else 1
        added = _NEVER if run and n + 1 < len(wanted) and wanted[n + 1][1] == run else 1
        last, row = row, [row[0] + lost]
        for i, other in enumerate(words):
            row.append(min(last[i] + (word != other and lost), last[i + 1] + lost, row[i] + added))
    changed = min(row)
    return changed, row.index(changed)


def _confirmed(words: list[str], at: int, notice: tuple[list, list, list], max_changed: float) -> tuple[int, int, int] | None:
    """Words changed and range of words of ``notice`` if it stands around its telling words at ``at``."""
    before, told, after = notice
    most = int(max_changed * (len(before) + len(told) + len(after)))
    end = at + len(told)
    if words[at:end] != [word for word, _ in told]:
        return None
    earlier, back = wording_difference(before[::-1], words[max(0, at - len(before) - most):at][::-1])
    later, on = wording_difference(after, words[end:end + len(after) + most])
    return (earlier + later, at - back, end + on) if earlier + later <= most else None


def find_notices(text: str | None, notices: tuple, max_changed: float = 0.2) -> list[dict]:
    """Notices in ``text`` in order: licence, span in characters, bytes saved and words changed.

    A notice counts if its telling words stand exactly and at most the share ``max_changed``
    of its words is missing, replaced or interrupted. All that don't overlap are returned.
    """
    places = list(_WORD.finditer(text or ""))
    words = [_word(w) for w in places]
    parsed = _parsed(notices)
    matches = {}
    for start, end in candidate_blocks(text or "", places):
        block = words[start:end]
        saved = bytes_saved(block, notices)
        for n in sorted(range(len(notices)), key=lambda n: -saved[n]):
            if saved[n] <= 0:
                break
            first = parsed[n][1][0][0]
            for at in (start + i for i, word in enumerate(block) if word == first):
                if (n, at) not in matches:
                    matches[n, at] = _confirmed(words, at, parsed[n], max_changed)
    found = []
    for passage in _overlapping([(first, last, changed, n) for (n, _), match in matches.items() if match for changed, first, last in [match]]):
        saved = bytes_saved(words[passage[0][0]:max(last for _, last, _, _ in passage)], notices)
        kept = []
        for first, last, changed, n in sorted(passage, key=lambda m: (-saved[m[3]], m[2] - sum(map(len, parsed[m[3]])), m)):
            if all(last <= start or end <= first for start, end in kept):
                kept.append((first, last))
                found.append({"license": notices[n][0], "start": places[first].start(), "end": places[last - 1].end(),
                              "saved": saved[n], "changed": changed})
    return sorted(found, key=lambda m: m["start"])


def _overlapping(matches: list[tuple]) -> list[list[tuple]]:
    """Matches (first word, end, ...) in order, those that overlap in one list."""
    groups, reach = [], 0
    for match in sorted(matches):
        if match[0] >= reach:
            groups.append([])
        groups[-1].append(match)
        reach = max(reach, match[1])
    return groups


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, max_changed: float = 0.2, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``notices``, the licence notices of the whole text in order.

    NULL and empty texts have none. Repeated rows and NULL ids stay; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    notices = tuple(notices)
    # Only texts with a cue travel to Python.
    source = docs.select(F.col(id_col).alias("id"), F.when(F.col(text_col).rlike(CUE), F.col(text_col)).alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, notices {FOUND}"
    kind = pa.list_(pa.struct([("license", pa.string()), *((n, pa.int32()) for n in ("start", "end", "saved", "changed"))]))

    def run(batches):
        for batch in batches:
            found = [find_notices(t, notices, max_changed) if t else [] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=["id", "notices"])

    return source.mapInArrow(run, schema).withColumnRenamed("id", id_col)
