"""Find known licence texts and notices by the digest of their canonical form.

A licence is printed in many ways: other line breaks, quotes, bullets, capitals, a copyright line with other names, British
or American spelling. The canonical form removes all of that, so that every printing of one text has one digest. Finding
a licence is then a join on digests, whatever the number of known texts.

Looked up are the whole document and each of its lines, as texts often carry a one-line notice among other text. Known are
the short texts and notices below and the long licences in the folder ``licence_texts``, each with and without the advice on
how to apply it that follows its terms. A text alone can't tell whether later versions are allowed too, so the name is that
of the very version.

Defined cases: NULL and empty texts match nothing, nor do parts that hold only a copyright line. A licence that occurs twice
in a document is reported once.
"""

from __future__ import annotations

import hashlib
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.llm.text_arrays import by_slices, words
from starlens.session import pin

#: Known digests that are sent to every task at most, some 10 MB; longer lists are joined by a shuffle.
BROADCAST_ROWS = 100_000

#: Spellings that licence texts use for the same word.
EQUIVALENT = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "analyse": "analyze", "artefact": "artifact",
    "authorisation": "authorization", "authorised": "authorized", "calibre": "caliber", "cancelled": "canceled",
    "catalogue": "catalog", "centre": "center", "emphasised": "emphasized", "favour": "favor", "favourite": "favorite",
    "fulfil": "fulfill", "fulfilment": "fulfillment", "holder": "owner", "holders": "owners", "initialise": "initialize",
    "judgement": "judgment", "labelling": "labeling", "labour": "labor", "licence": "license", "licences": "licenses",
    "maximise": "maximize", "modelled": "modeled", "modelling": "modeling", "offence": "offense", "optimise": "optimize",
    "organisation": "organization", "organise": "organize", "practise": "practice", "programme": "program",
    "realise": "realize", "recognise": "recognize", "signalling": "signaling", "utilisation": "utilization",
    "whilst": "while", "wilful": "willful",
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_HEAD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
_BSD_TAIL = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR
PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR
TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""

#: Known texts: SPDX identifier, and a full licence text or a notice that places a work under the licence.
KNOWN_TEXTS = [
    ("MIT", _MIT),
    ("MIT", "MIT License\n" + _MIT),
    ("MIT", "The MIT License (MIT)\n" + _MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", _ISC),
    ("ISC", "ISC License\n" + _ISC),
    ("BSD-2-Clause", _BSD_HEAD + _BSD_TAIL),
    ("BSD-3-Clause", _BSD_HEAD + _BSD_THIRD + _BSD_TAIL),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License."""),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
]

#: Lines that name a holder or reserve rights differ between copies of one licence; lines about "the copyright holder" do not.
_COPYRIGHT_LINE = r"(?i)^\W*(copyright\b|\(c\)|©|all rights reserved)"
_LICENCE_LINE = r"(?i)^\W*copyright\s+(holder|owner|notice)"

_DIGESTS = pa.list_(pa.struct([("digest", pa.binary()), ("whole", pa.bool_())]))


def _canonical_words(distinct: pa.Array) -> pa.Array:
    """Each word in lower case without punctuation, in its common spelling, and with a space behind it."""
    plain = pc.utf8_lower(pc.replace_substring_regex(distinct, r"[^\p{L}\p{N}]+", ""))
    at = pc.index_in(plain, pa.array(list(EQUIVALENT)))
    plain = pc.coalesce(pa.array(list(EQUIVALENT.values())).take(at), plain)
    return pc.if_else(pc.equal(plain, ""), "", pc.binary_join_element_wise(plain, "", " "))


def part_digests(texts: pa.Array) -> pa.Array:
    """SHA-256 of the canonical form of each text as a whole and of each of its lines."""
    split = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    lines, owner = split.flatten(), np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    stays = pc.or_(pc.invert(pc.match_substring_regex(lines, _COPYRIGHT_LINE)), pc.match_substring_regex(lines, _LICENCE_LINE))
    lines, owner = lines.filter(stays), owner[stays.to_numpy(zero_copy_only=False)]
    found = words(lines)
    joined = _canonical_words(found.distinct).take(pa.array(found.code))
    ends = np.r_[0, np.cumsum(pc.binary_length(joined).to_numpy(zero_copy_only=False), dtype=np.int64)]
    data = memoryview(joined.buffers()[2] or b"")
    by_line = ends[np.searchsorted(found.text, np.arange(len(lines) + 1))]
    by_text = by_line[np.searchsorted(owner, np.arange(len(texts) + 1))]

    def digests(bounds: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
        filled = np.flatnonzero(np.diff(bounds))
        return filled, [hashlib.sha256(data[a:b - 1]).digest() for a, b in zip(bounds[filled].tolist(), bounds[filled + 1].tolist())]

    (whole, whole_digests), (line, line_digests) = digests(by_text), digests(by_line)
    text = np.r_[whole, owner[line]]
    order = np.argsort(text, kind="stable")
    parts = pa.StructArray.from_arrays(
        [pa.array(whole_digests + line_digests, pa.binary()), pa.array(np.arange(len(text)) < len(whole))],
        fields=list(_DIGESTS.value_type)).take(pa.array(order))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text[order], np.arange(len(texts) + 1)).astype(np.int32)), parts)


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField("digest", T.BinaryType()), T.StructField("whole", T.BooleanType())])))
def digests(texts: pa.Array) -> pa.Array:
    return by_slices(texts, _DIGESTS, part_digests)


def long_texts() -> list[tuple[str, str]]:
    """(SPDX identifier, text) of the long licences, whole and up to the end of their terms."""
    found = []
    for file in resources.files("starlens.llm").joinpath("licence_texts").iterdir():
        text = file.read_text(encoding="utf-8")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        found += [(file.name.removesuffix(".txt"), printing) for printing in {text, terms + end, terms}]
    return found


def known_digests(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """(``licence``, ``digest``) of known texts; pass your own list of (name, text) to look for others."""
    table = spark.createDataFrame(KNOWN_TEXTS + long_texts() if texts is None else texts, "licence string, text string")
    return table.select("licence", F.inline(digests("text"))).where("whole").drop("whole").distinct()


def scan_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and licence found: ``doc_id``, ``licence``, ``whole_text`` (the document is nothing but that)."""
    known = pin(known)
    if known.count() <= BROADCAST_ROWS:
        known = F.broadcast(known)
    parts = docs.select(F.col(id_col).alias("doc_id"), F.inline(digests(text_col)))
    return parts.join(known, "digest").groupBy("doc_id", "licence").agg(F.max("whole").alias("whole_text"))
