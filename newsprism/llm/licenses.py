"""Find license texts and notices by the digest of their canonical form, with DataFrame expressions only."""

from __future__ import annotations

import re
from functools import reduce
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.llm.columns import text_or_empty

# Words that license texts spell in two ways: as found, as compared.
EQUIVALENT_WORDS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "authorisation": "authorization",
    "authorised": "authorized",
    "organisation": "organization",
    "recognised": "recognized",
    "initialise": "initialize",
    "favour": "favor",
    "honour": "honor",
    "fulfil": "fulfill",
    "wilful": "willful",
    "whilst": "while",
    "per cent": "percent",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "https": "http",
}

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

# License texts and the notices by which works usually name them.
KNOWN_TEXTS = [
    ("MIT", MIT),
    ("MIT", "The MIT License\n" + MIT),
    ("MIT", "MIT License\n" + MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("ISC", ISC),
    ("ISC", "ISC License\n" + ISC),
    ("ISC", "SPDX-License-Identifier: ISC"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\");"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
]


# How works name their license, besides its SPDX identifier.
NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "MPL-1.1": ["the Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0", "the Mozilla Public License 2.0"],
    "Artistic-1.0-Perl": [],
}
_GNU = {"GPL": "General Public License", "LGPL": "Lesser General Public License", "GFDL": "Free Documentation License"}
for _id in ("GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "GFDL-1.2", "GFDL-1.3"):
    _short, _version = _id.split("-")
    _names = [f"the GNU {_GNU[_short]}", f"the GNU {_short}", f"the {_short}"]
    NAMES[_id] = [f"{name}{v}" for name in _names for v in (f", version {_version.removesuffix('.0')}", f" version {_version}", f" v{_version.removesuffix('.0')}", f" v{_version}")]
for _short, _long in {"BY": "", "BY-SA": "-ShareAlike", "BY-NC": "-NonCommercial", "BY-ND": "-NoDerivatives", "BY-NC-SA": "-NonCommercial-ShareAlike", "BY-NC-ND": "-NonCommercial-NoDerivatives"}.items():
    NAMES[f"CC-{_short}-4.0"] = [f"CC {_short} 4.0", f"a Creative Commons Attribution{_long} 4.0 International License", f"the Creative Commons Attribution{_long} 4.0 International License"]

NOTICES = ["Licensed under {}.", "Released under {}.", "Distributed under {}.", "This work is licensed under {}.", "This software is licensed under {}.", "This project is licensed under {}."]


def license_texts() -> list[tuple[str, str]]:
    """License and text of every file in ``license_texts``, named by the license and, after '_', a variant.

    Texts are given as they are and in the forms they often take: without what
    follows their terms, and with list items that have no numbers.
    """
    found = []
    for file in sorted(resources.files("newsprism.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt").split("_")[0], file.read_text(encoding="utf-8")
        terms = re.split(r"(?<=END OF TERMS AND CONDITIONS)", text)[0]
        forms = {text, terms, terms.removesuffix("END OF TERMS AND CONDITIONS")}
        if name.startswith("BSD"):
            forms.add(re.sub(r"(?m)^\d\. ", "* ", text))
        found += [(name, form) for form in sorted(forms)]
    return found


def known_texts(spark: SparkSession) -> DataFrame:
    """The license texts and notices that come with the library: license, text."""
    notices = [(key, notice.format(name)) for key, names in NAMES.items() for name in names for notice in NOTICES]
    tags = [(key, f"SPDX-License-Identifier: {key}{end}") for key in NAMES for end in (["", "-only", "-or-later"] if key.split("-")[0] in _GNU else [""])]
    every = dict.fromkeys([*KNOWN_TEXTS, *license_texts(), *notices, *tags])
    texts = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(text).alias("text")) for name, text in every])
    return spark.range(1).select(F.inline(texts))


def canonical_lines(text: Column) -> Column:
    """Lines in canonical form, each with a space at both ends; blank ones and copyright lines are left out.

    Letters are in lower case, every run of other characters than letters and
    digits is one space, and words with two spellings have one.
    """
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n©]+", " ")
    plain = F.concat(F.lit(" "), F.replace(plain, F.lit("\n"), F.lit(" \n ")), F.lit(" "))
    plain = F.regexp_replace(plain, r"(?m)^ *(?:copyright (?:c |\d|©)|c \d{4}|© *|all rights reserved *$)[^\n]*", "")
    plain = reduce(lambda t, pair: F.replace(t, F.lit(f" {pair[0]} "), F.lit(f" {pair[1]} ")), EQUIVALENT_WORDS.items(), plain)
    return F.filter(F.split(F.regexp_replace(plain, " {2,}", " "), "\n"), lambda line: F.length(F.trim(line)) > 0)


def canonical_digest(lines: Column) -> Column:
    """Digest of canonical lines as one text, however it was wrapped."""
    return F.sha2(F.trim(F.replace(F.array_join(lines, ""), F.lit("  "), F.lit(" "))), 256)


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Documents whose text, or one of whose lines, is a known license text or notice.

    ``docs`` needs ``doc_id`` and ``text``, ``known`` needs ``license`` and
    ``text``.  One row per document, license and scope: ``doc_id``, ``license``,
    ``scope`` ('document' if the entire text matches, else 'line') and
    ``matches``, how many lines do.  A text is compared whole, not searched for
    parts that resemble a license.  NULL, empty and copyright-only texts match
    nothing; equal rows each count.
    """
    licenses = known.select("license", canonical_lines(text_or_empty()).alias("lines")).where(F.size("lines") > 0)
    licenses = licenses.select("license", canonical_digest(F.col("lines")).alias("digest")).distinct()
    units = docs.select("doc_id", canonical_lines(text_or_empty()).alias("lines")).where(F.size("lines") > 0)
    whole = F.array(F.struct(F.lit("document").alias("scope"), canonical_digest(F.col("lines")).alias("digest")))
    each = F.transform("lines", lambda line: F.struct(F.lit("line").alias("scope"), F.sha2(F.trim(line), 256).alias("digest")))
    units = units.select("doc_id", F.inline(F.concat(whole, F.when(F.size("lines") > 1, each).otherwise(F.array().cast("array<struct<scope:string,digest:string>>")))))
    found = units.join(licenses, "digest")
    return found.groupBy("doc_id", "license", "scope").agg(F.count("*").alias("matches"))
