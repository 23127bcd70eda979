"""License texts and notices in documents, by conditional compression.

A wording in which few words are changed still has a long run of words that is
not.  Wherever such a run occurs, a block as long as the wording is a candidate.
Each block is compressed on its own and with every wording as a raw dictionary.
The more a dictionary saves, the more the two have in common, so the wordings are
tried in the order of their savings until one is there with hardly any words
missing or changed; the exact differences decide between those that save about the
same.  Where blocks overlap, the passage for which compression saves most is taken.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.llm import common

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom
the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice
shall be included in all copies or substantial portions of the Software."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""

#: Wordings by licence: the grant or notice that names its terms, and short notices in common use.
WORDINGS: dict[str, tuple[str, ...]] = {
    "MIT": (_MIT_GRANT, "Released under the MIT License.", "Licensed under the MIT License.", "SPDX-License-Identifier: MIT"),
    "ISC": (_ISC_GRANT, "Released under the ISC License.", "SPDX-License-Identifier: ISC"),
    "BSD-2-Clause": (_BSD_GRANT, "SPDX-License-Identifier: BSD-2-Clause"),
    "BSD-3-Clause": (f"{_BSD_GRANT} {_BSD_NAMES}", "SPDX-License-Identifier: BSD-3-Clause"),
    "Apache-2.0": ("""Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
                   "Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0"),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.",
                """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any
        later version.""", "SPDX-License-Identifier: GPL-2.0-only", "SPDX-License-Identifier: GPL-2.0-or-later"),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",
                """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
        later version.""", "SPDX-License-Identifier: GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-or-later"),
    "LGPL-2.1": ("""This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General
        Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any
        later version.""", "SPDX-License-Identifier: LGPL-2.1-only", "SPDX-License-Identifier: LGPL-2.1-or-later"),
    "LGPL-3.0": ("""This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
        later version.""", "SPDX-License-Identifier: LGPL-3.0-only", "SPDX-License-Identifier: LGPL-3.0-or-later"),
    "MPL-2.0": ("""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""", "SPDX-License-Identifier: MPL-2.0"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC0-1.0": ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
                "Released under CC0 1.0.", "SPDX-License-Identifier: CC0-1.0"),
    "Unlicense": ("This is free and unencumbered software released into the public domain.", "SPDX-License-Identifier: Unlicense"),
    "Public-Domain": ("This work is in the public domain.", "This work is dedicated to the public domain."),
    "MIT OR Apache-2.0": ("SPDX-License-Identifier: MIT OR Apache-2.0", "SPDX-License-Identifier: Apache-2.0 OR MIT",
                          "Licensed under either of Apache License, Version 2.0 or MIT license at your option."),
}

#: Share of a wording's words that may be missing or changed.
MOST_CHANGED = 0.1
#: Savings from this share of the winner's on are too close to tell versions of a licence apart.
CLOSE = 0.9

_WORD = re.compile(r"\w+(?:[.-]\w+)*")
#: Marks, blanks and the line break after a wording's last word.
_REST = re.compile(r"[^\w\n]*\n?")


def _compressor(wording: str | None) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        19, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_checksum=False, write_dict_id=False)
    if wording is None:
        return zstandard.ZstdCompressor(compression_params=settings)
    raw = zstandard.ZstdCompressionDict(_even(wording).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=raw)


class Wording(NamedTuple):
    """A licence's words, how many may be changed, and by its longest word each run to look for: start, end, place of that word."""

    license: str
    words: list[str]
    most_changed: int
    runs: dict[str, list[tuple[int, int, int]]]
    compressor: zstandard.ZstdCompressor


class Match(NamedTuple):
    """A confirmed wording: its place in words and in characters, bytes saved and their share, and the changes."""

    license: str
    first: int
    last: int
    start: int
    end: int
    saved: int
    saving: float
    changes: list[str]


@lru_cache(maxsize=1)
def _wordings() -> tuple[zstandard.ZstdCompressor, list[Wording], dict[str, list[Wording]]]:
    """The plain compressor, all wordings, and those that have a run with a given longest word.

    A wording is cut into one run more than it may have changes, so one run at least is always whole.
    """
    known, by_word = [], {}
    for name, wordings in WORDINGS.items():
        for text in wordings:
            words = _words(text)
            most = int(MOST_CHANGED * len(words))
            cuts = [len(words) * i // (most + 1) for i in range(most + 2)]
            runs: dict[str, list[tuple[int, int, int]]] = {}
            for start, end in zip(cuts, cuts[1:], strict=False):
                at = max(range(start, end), key=lambda i: len(words[i]))
                runs.setdefault(words[at], []).append((start, end, at))
            known.append(Wording(name, words, most, runs, _compressor(text)))
            for word in runs:
                by_word.setdefault(word, []).append(known[-1])
    return _compressor(None), known, by_word


def _words(text: str) -> list[str]:
    return [*map(str.lower, _WORD.findall(text))]


def _even(text: str) -> str:
    return " ".join(text.split())


def fewest_changes(words: Sequence[str], text: Sequence[str], most: int) -> tuple[int, list[str]] | None:
    """How many words of ``text`` all of ``words`` match from its start, and what is missing (``-``) or added (``+``).

    None if it takes more than ``most`` changes.
    """
    reached: dict[int, tuple[int, tuple[str, ...]]] = {0: (0, ())}  # by lead of the text: words done, changes
    for _ in range(most + 1):
        following: dict[int, tuple[int, tuple[str, ...]]] = {}
        for lead, (at, changes) in reached.items():
            while at < len(words) and at + lead < len(text) and words[at] == text[at + lead]:
                at += 1
            if at == len(words):
                return at + lead, [*changes]
            steps = [(lead - 1, at + 1, f"-{words[at]}")]
            if at + lead < len(text):
                steps.append((lead + 1, at, f"+{text[at + lead]}"))
            for to, done, change in steps:
                if to not in following or following[to][0] < done:
                    following[to] = done, (*changes, change)
        reached = following
    return None


def _starts(words: Sequence[str], here: int, wording: Wording) -> Iterator[tuple[int, int]]:
    """Where the wording would start, and where in it the run starts, for each of its runs whose longest word is at ``here``."""
    for start, end, at in wording.runs.get(words[here], ()):
        first = here - at + start
        if first >= 0 and words[first:first + end - start] == wording.words[start:end]:
            yield first - start, start


def _difference(words: Sequence[str], wording: Wording) -> tuple[int, int, list[str]] | None:
    """First and last place of a wording in a block and its changes; the place with the fewest, or None."""
    best = None
    most = wording.most_changed
    for here in range(len(words)):
        for first, start in _starts(words, here, wording):
            first += start
            before = fewest_changes(wording.words[:start][::-1], words[max(0, first - start - most):first][::-1], most)
            if before is None:
                continue
            first -= before[0]
            found = fewest_changes(wording.words, words[first:first + len(wording.words) + most], most)
            if found and (best is None or len(found[1]) < len(best[2])):
                best = first, first + found[0], found[1]
                if not found[1]:
                    return best
    return best


@lru_cache(maxsize=4096)
def _winner(block: str) -> tuple[Wording, int, int, list[str]] | None:
    """The wording that a block holds, its place and changes.

    Wordings are tried in the order of their savings.  Of the first one that is there and those that
    save about as much, the one with the fewest words changed is taken.
    """
    plain, known, _ = _wordings()
    content, words = block.encode(), _words(block)
    alone = len(plain.compress(content))
    savings = [alone - len(wording.compressor.compress(content)) for wording in known]
    best, least = None, 0.0
    for at in sorted(range(len(known)), key=lambda i: -savings[i]):
        if best and savings[at] < least:
            break
        found = _difference(words, known[at])
        if found and best is None:
            least = CLOSE * savings[at]
        if found and (best is None or len(found[2]) < len(best[3])):
            best = known[at], *found
    return best


def confirmed(text: str) -> list[Match]:
    """Every wording that ``text`` holds, in text order; of those that share words, the one that saves most."""
    plain, _, by_word = _wordings()
    words = _words(text)
    blocks = {(max(0, start - wording.most_changed), min(len(words), start + len(wording.words) + wording.most_changed))
              for here, word in enumerate(words) for wording in by_word.get(word, ())
              for start, _ in _starts(words, here, wording)}
    if not blocks:
        return []
    spans = [m.span() for m in _WORD.finditer(text)]
    places: dict[tuple[int, int, str], tuple[Wording, list[str]]] = {}
    for first, last in blocks:
        found = _winner(_even(text[spans[first][0]:spans[last - 1][1]]))
        if found:
            wording, start, end, changes = found
            places[first + start, first + end, wording.license] = wording, changes
    matches = []
    for (first, last, _), (wording, changes) in places.items():
        start, end = spans[first][0], _REST.match(text, spans[last - 1][1]).end()
        content = _even(text[start:end]).encode()
        alone = len(plain.compress(content))
        saved = alone - len(wording.compressor.compress(content))
        matches.append(Match(wording.license, first, last, start, end, saved, round(saved / alone, 4), changes))
    taken: set[int] = set()
    kept = []
    for match in sorted(matches, key=lambda m: (-m.saved, len(m.changes), m.first)):
        if taken.isdisjoint(range(match.first, match.last)):
            taken.update(range(match.first, match.last))
            kept.append(match)
    return sorted(kept, key=lambda m: m.first)


def identify(text: str) -> dict | None:
    """The licence whose wording explains most of a text, what it saved in compression and how the words differ."""
    best = max(confirmed(text), key=lambda m: m.saved, default=None)
    return best and {"license": best.license, "saving": best.saving, "changes": best.changes}


FOUND = T.StructField("licenses", T.ArrayType(T.StructType([
    T.StructField("license", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
    T.StructField("saving", T.DoubleType()), T.StructField("changes", T.ArrayType(T.StringType()))])))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add ``licenses`` to ``docs`` (``text``): each passage that states a licence, in text order.

    An entry has the licence's name, the passage's place in code points (with the marks, blanks and line
    break after it), the share of its compressed size that the wording saved, and the words missing
    (``-``) or added (``+``).  Null and empty texts have
    none.  A column already so named is replaced; all others and repeated rows stay.
    """
    common.require(docs, "text")
    kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("saving", pa.float64()),
                               ("changes", pa.list_(pa.string()))]))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([[{"license": m.license, "start": m.start, "end": m.end, "saving": m.saving, "changes": m.changes}
                           for m in confirmed(t or "")] for t in batch["text"].to_pylist()], kind)]

    return common.add_columns(docs, compute, [FOUND])


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences that every document states, with the wording's differences."""
    found = scan_licenses(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_blocks"),
                        F.array_join(F.array_sort(F.array_distinct("licenses.license")), ",").alias("license_names"), "licenses")
