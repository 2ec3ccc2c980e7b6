"""Find licence notices in texts by how well known notices help to compress them.

Known are one-line notices, titles, file headers and licence texts; of the
longest licences, only the title.  A text is read as one row
of words, so a notice may run over any number of lines and comment marks.

Licence cues that stand close together form a block.  Each block is compressed
with every known notice as a raw zstandard dictionary.  What a notice saves, against its own
compressed size, tells how much of it the block holds; the notices that save enough are laid over
the cues, and a word-by-word comparison confirms them and lists every word that
differs.  Of confirmed ones that save about as much, the one with most words in common is the
licence, so that version 2 is not taken for version 3.
Tags with an SPDX identifier and addresses of licences are read as they stand.

Null and empty texts hold no notice.  Every text is read in full; repeated
notices are reported as often as they occur, a title and the text below it as
two.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import cache

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermalert.llm.tables import corpus_table

# The usual one-line notices by SPDX identifier.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright.",
}
# Short forms that leave out the rest.
SHORT_FORMS = [
    ("Apache-2.0", "the Apache License 2.0"),
    ("Apache-2.0", "Apache 2.0 License"),
    ("MIT", "Licensed under MIT"),
    ("MIT", "Licensed under the MIT License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("GPL-2.0", "Licensed under GPLv2"),
    ("GPL-3.0", "Licensed under GPLv3"),
    ("GPL-2.0", "Licensed under the GPLv2"),
    ("GPL-3.0", "Licensed under the GPLv3"),
    ("GPL-2.0", "GPL-2.0 License"),
    ("GPL-3.0", "GPL-3.0 License"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-ND-4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("CC-BY-NC-SA-4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ("CC-BY-NC-ND-4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
]
_GNU = {"GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License", "AGPL": "GNU Affero General Public License"}
_GNU_TITLES = {
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
}
_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_3 = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF
THE POSSIBILITY OF SUCH DAMAGE."""

# Titles, file headers and licence texts.
TEXTS = [
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("MIT", "MIT License"),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall
be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN
AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("BSD-2-Clause", f"{_BSD_2} {_BSD_END}"),
    ("BSD-3-Clause", f"{_BSD_2} {_BSD_3} {_BSD_END}"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable
law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations
under the License."""),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    *_GNU_TITLES.items(),
    *((name, f"This work is licensed under the {title}.") for name, title in _GNU.items()),
    *(
        (f"{name}-{version}-or-later", f"""is free software: you can redistribute it and/or modify it under the terms of the {title} as
published by the Free Software Foundation, either version {version.removesuffix(".0")} of the License, or (at your option) any later version.""")
        for name, version in (("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0"))
        for title in [_GNU[name]]
    ),
]
KNOWN = [*NOTICES.items(), *SHORT_FORMS, *TEXTS]
# Cues at most so many words apart share a block, which has as many words around them and at most so many cues.
BLOCK_GAP, BLOCK_CUES = 40, 64
# A notice that saves less than this share of its own compressed size is not in the block.
LEAST_SAVED = 0.2
# Bytes that referring to a dictionary costs.
REFERENCE_COST = 10
# A notice is confirmed when at most this share of its words is missing or changed.
MOST_CHANGED = 0.25

_CUE = re.compile(r"licen[sc]e|copyright|all\s+rights|creative\s+commons|\bCC\s+BY|SPDX", re.I)
_CUE_WORD = re.compile(r"licen[sc]e|copyright|^(rights|reserved|creative|cc)$")
_WORD = re.compile(r"\w+(?:[.-]+\w+)*")
_TAG = re.compile(r"SPDX-License-Identifier:[ \t]*([(\w.+-]*\w[+)]*(?:[ \t]+(?:AND|OR|WITH)[ \t]+[(\w.+-]*\w[+)]*)*)", re.I)

_ADDRESS = re.compile(r"creativecommons\.org/licenses/(by(?:-nc)?(?:-sa|-nd)?)/([1-4]\.[0-9])", re.I)

FINDING = T.StructType()
for _name, _type in (("line", T.IntegerType()), ("licence", T.StringType()), ("saving", T.DoubleType()), ("exact", T.BooleanType()), ("changes", T.StringType())):
    FINDING.add(_name, _type)


@cache
def _notice_words() -> list[list[str]]:
    return [_WORD.findall(notice.lower()) for _, notice in KNOWN]


@cache
def _cue_pairs() -> dict[tuple[str, str], list[tuple[int, int]]]:
    """By each two adjoining words with a cue among them: the known notices that hold them, and where."""
    found = defaultdict(list)
    for k, own in enumerate(_notice_words()):
        for i, pair in enumerate(zip(own, own[1:], strict=False)):
            if any(map(_CUE_WORD.search, pair)):
                found[pair].append((k, i))
    return dict(found)


@cache
def _compressor(notice: str | None) -> zstandard.ZstdCompressor:
    if notice is None:
        return zstandard.ZstdCompressor(level=3)
    raw = zstandard.ZstdCompressionDict(notice.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=3, dict_data=raw)


def saving(notice: str, passage: str) -> float:
    """The share of a passage's compressed size that a notice saves."""
    data = passage.lower().encode("utf-8", "replace")
    return 1 - len(_compressor(notice).compress(data)) / len(_compressor(None).compress(data))


def wording_changes(ours: list[str], theirs: list[str]) -> tuple[int, str, int, int]:
    """How many words of the notice ``ours`` the text lacks or changes, which, and from where to where it runs.

    ``-`` marks words only in the notice, ``+`` those in their place.
    """
    parts = SequenceMatcher(None, ours, theirs, autojunk=False).get_opcodes()
    while parts and parts[0][0] == "insert":
        parts.pop(0)
    while parts and parts[-1][0] == "insert":
        parts.pop()
    count, out = 0, []
    for kind, a, b, c, d in parts:
        if kind != "equal":
            count += max(b - a, d - c)
            out += [f"-{w}" for w in ours[a:b]] + [f"+{w}" for w in theirs[c:d]]
    return count, " ".join(out), parts[0][3], parts[-1][4]


@cache
def _own_size(notice: str) -> int:
    return len(_compressor(None).compress(notice.lower().encode()))


def likely_notices(block: str) -> set[int]:
    """The known notices that help enough to compress a block."""
    data = block.lower().encode("utf-8", "replace")
    alone = len(_compressor(None).compress(data))
    return {
        k for k, (_, notice) in enumerate(KNOWN)
        if alone - len(_compressor(notice).compress(data)) >= LEAST_SAVED * _own_size(notice) - REFERENCE_COST
    }


def _blocks(cues: list[int]) -> Iterator[list[int]]:
    """Places of cues that stand close together."""
    block = cues[:1]
    for at in cues[1:]:
        if at - block[-1] > BLOCK_GAP or len(block) == BLOCK_CUES:
            yield block
            block = []
        block.append(at)
    if block:
        yield block


def _notice_at(text: str, words: list[str], spans: list[tuple[int, int]], at: int, done: int, likely: set[int]) -> tuple | None:
    """The likely notice that holds the words at ``at`` and the next, if any; words before ``done`` belong to another."""
    fits = []
    for k, i in _cue_pairs().get(tuple(words[at : at + 2]), ()):
        if k not in likely:
            continue
        own = _notice_words()[k]
        slack = len(own) // 8 + 1
        start = max(done, at - i - slack)
        count, changes, first, end = wording_changes(own, words[start : at - i + len(own) + slack])
        if count <= MOST_CHANGED * len(own) and start + first <= at < start + end:
            fits.append((k, count, changes, start + first, start + end))
    if not fits:
        return None
    passage = text[spans[min(f[3] for f in fits)][0] : spans[max(f[4] for f in fits) - 1][1]]
    shares = {f[0]: saving(KNOWN[f[0]][1], passage) for f in fits}
    # Notices that save about as much differ in a few words only; the wording decides.
    near = [f for f in fits if shares[f[0]] >= max(shares.values()) - 0.1]
    k, count, changes, first, end = min(near, key=lambda f: (2 * f[1] - len(_notice_words()[f[0]]), f[1], f[0]))
    return first, end, KNOWN[k][0], shares[k], count == 0, changes


def find_notices(text: str | None) -> list[tuple[int, str, float, bool, str]]:
    """Line number, licence, saving, whether the wording is exact, and the words that differ."""
    if not text or not _CUE.search(text):
        return []
    breaks = [m.start() for m in re.finditer("\n", text)]
    found = [(bisect_right(breaks, m.start()), m[1], saving(m[0], m[0]), True, "") for m in _TAG.finditer(text)]
    for m in _ADDRESS.finditer(text):
        found.append((bisect_right(breaks, m.start()), f"CC-{m[1].upper()}-{m[2]}", saving(m[0], m[0]), True, ""))
    spans = [m.span() for m in _WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in spans]
    pairs, done = _cue_pairs(), 0
    for block in _blocks([at for at, pair in enumerate(zip(words, words[1:], strict=False)) if pair in pairs]):
        start, end = max(0, block[0] - BLOCK_GAP), min(len(words), block[-1] + BLOCK_GAP)
        likely = likely_notices(text[spans[start][0] : spans[end - 1][1]])
        for at in block if likely else ():
            if at >= done and (notice := _notice_at(text, words, spans, at, done, likely)):
                first, done, *rest = notice
                found.append((bisect_right(breaks, spans[first][0]), *rest))
    return sorted(found, key=lambda f: f[0])


@F.pandas_udf(T.ArrayType(FINDING))
def licence_notices(texts: pd.Series) -> pd.Series:
    return pd.Series([[dict(zip(FINDING.names, f, strict=True)) for f in find_notices(t)] for t in texts], dtype=object)


def with_licences(df: DataFrame, text: str = "text", licences: str = "licences") -> DataFrame:
    """``df`` with the licence notices of its text column."""
    return df.withColumn(licences, licence_notices(F.col(text)))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per licence notice in the documents."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    return with_licences(docs).select("doc_id", F.inline("licences"))
