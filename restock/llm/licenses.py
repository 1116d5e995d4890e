"""Known licences in a corpus, found by digests of canonical text.

Case, punctuation, line breaks, copyright lines and equivalent spellings do not
change a licence. After they are normalised, equal licences are equal strings,
so entire texts are joined with the digests of known ones.
"""

from __future__ import annotations

import re
from importlib.resources import files
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm.tables import stored

# Spellings that mean the same in a licence, each with the one it is read as.
SPELLINGS = (("licenc", "licens"), ("organis", "organiz"), ("recognis", "recogniz"), ("non-commercial", "noncommercial"),
             ("favour", "favor"), ("https:", "http:"), ("&", " and "))

# The ways a one-line notice begins.
NOTICE_STARTS = ("Licensed under", "Released under", "Distributed under", "Available under", "Published under",
                 "This work is licensed under", "This file is licensed under", "This software is licensed under",
                 "This project is licensed under", "This document is licensed under", "SPDX-License-Identifier:")

# The names that notices give a licence, by SPDX identifier.
NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0", "Apache-2.0"),
    "MIT": ("the MIT License", "MIT License", "MIT"),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the Simplified BSD License", "BSD-2-Clause"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the New BSD License", "BSD-3-Clause"),
    "ISC": ("the ISC License", "ISC"),
    "MPL-2.0": ("the Mozilla Public License, version 2.0", "MPL-2.0"),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GNU GPL v2", "GPL-2.0"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GNU GPL v3", "GPL-3.0"),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "LGPL-3.0"),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "AGPL-3.0"),
    "CC0-1.0": ("CC0 1.0", "CC0-1.0"),
    "CC-BY-4.0": ("CC BY 4.0", "CC-BY-4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "CC-BY-SA-4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "CC-BY-NC-4.0"),
}

# Full texts of short licences; those of long ones are the files in LONG_TEXTS, named by SPDX identifier.
LONG_TEXTS = "license_texts"
TEXTS = {
    "MIT": """MIT License
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """ISC License
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.""",
    "BSD-2-Clause": """BSD 2-Clause License
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    "BSD-3-Clause": """BSD 3-Clause License
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
}
# The copyright line to fill in, and the line after which instructions for use may follow.
TEMPLATE_LINE = re.compile(r"(?im)^.*copyright.*[\[<{](?:yyyy|year)[\]>}].*$")
LAST_TERM = "END OF TERMS AND CONDITIONS"


# Lines that copies of a licence write differently: patterns over lower-cased text, with what stays of them.
LINES = (
    (r"(?m)^[^\p{L}\p{N}©\n]*(?:©|copyright[ \t]*(?:\(c\)|©)|(?:copyright\b|\(c\))[^\n0-9]*[0-9]{4})[^\n]*$", ""),
    (r"(?m)^[ \t]*[0-9]{1,2}[.)][ \t]+", ""),
    (r"(?m)^[ \t#*=]*(?:the )?([^\n()]{1,60} licen[sc]e)[ \t]*(?:\([^()\n]*\))?[ \t#*=]*$", "$1"),
)


def canonical(text: Column) -> Column:
    """Lower-cased words with single blanks between them; lines stay apart, copyright lines go.

    A copyright line starts with the sign, or with the word or (c) and also has the
    sign or a year; terms that begin with "copyright notice" stay. Numbers of list
    items go too, and of a title such as "The MIT License (MIT)" the name stays.
    """
    text = F.lower(text)
    for pattern, kept in LINES:
        text = F.regexp_replace(text, pattern, kept)
    for spelling, read_as in SPELLINGS:
        text = F.replace(text, F.lit(spelling), F.lit(read_as))
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")


def entire(text: Column) -> Column:
    """The digest of a canonical text as a whole, whatever its line breaks."""
    return F.sha2(F.trim(F.regexp_replace(text, r"[ \n]+", " ")), 256)


def full_texts() -> dict[str, str]:
    """The full text of every licence that is known by it."""
    folder = files("restock.llm").joinpath(LONG_TEXTS)
    return TEXTS | {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}


def copies(text: str) -> set[str]:
    """A licence as it is commonly copied: with its copyright line filled in, and without instructions for use or
    title, or with all rights reserved before the terms."""
    terms, last, _ = text.partition(LAST_TERM)
    wholes = {text, TEMPLATE_LINE.sub("", text), terms + last, terms}
    parts = [whole.strip().partition("\n") for whole in wholes]
    return wholes | {f"{start}{reserved}{body}" for title, _, body in parts for start in ("", title + "\n")
                     for reserved in ("", "All rights reserved.\n")}


def known_licenses(spark: SparkSession, texts: dict[str, str] | None = None) -> DataFrame:
    """``digest`` and ``license`` of all built-in notices and texts and of any further ``texts`` by name."""
    rows = [(name, f"{start} {called}") for name, names in NAMES.items() for start, called in product(NOTICE_STARTS, names)]
    rows += [*((name, copy) for name, text in full_texts().items() for copy in copies(text)), *(texts or {}).items()]
    known = spark.createDataFrame(rows, "license string, text string")
    return known.select(entire(canonical(F.col("text"))).alias("digest"), "license").groupBy("digest").agg(
        F.min("license").alias("license"))


def find_licenses(docs: DataFrame, known: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``license``, ``whole_text`` and ``n_lines`` for each known licence of each document.

    ``whole_text`` tells whether the entire document is the licence, ``n_lines`` how
    many of its lines are by themselves. Documents without a known licence, null
    and empty texts give no row; repeated rows are counted together, and other
    columns are ignored.
    """
    lines = docs.select(F.col(id_col).alias("id"), canonical(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
    units = F.concat(F.array(F.struct(F.lit(True).alias("whole"), entire(F.col("text")).alias("digest"))),
                     F.transform(F.split("text", "\n"), lambda line: F.struct(
                         F.lit(False).alias("whole"), F.sha2(F.trim(line), 256).alias("digest"))))
    # explode_outer: plain explode adds a filter on the array's size, which would compute the digests twice
    return (lines.select("id", F.explode_outer(units).alias("unit")).select("id", "unit.*").join(stored(known, "known_licenses"), "digest")
            .groupBy(F.col("id").alias(id_col), "license")
            .agg(F.max("whole").alias("whole_text"), F.count_if(~F.col("whole")).alias("n_lines")))
