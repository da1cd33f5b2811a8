"""Finds texts that are a known licence or licence notice, by the digest of their canonical form.

The canonical form has one case, no punctuation, no copyright lines and one spelling of words that
are spelt in several ways, so that the usual variants of a licence share a digest. Compared are
whole documents and each of their lines, always as a whole.

Null and empty texts match nothing; a licence found several times in a document counts once.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spellings that mean the same, as pattern and replacement, applied to lower-case text.
SPELLINGS = (("licence", "license"), ("licens(?:ed|able) under", "license under"), ("released under", "license under"),
             ("distributed under", "license under"), (r"\bversion\b|\bver\b|\bv(?=[ .]?[0-9])", ""), ("copyright holder", "copyright owner"),
             ("non-?commercial", "noncommercial"), ("sub-license", "sublicense"), ("merchantability", "merchantibility"),
             ("https?://(?:www\\.)?", ""), ("&", " and "))
COPYRIGHT_LINE = r"(?m)^[ \t*#/;-]*(?:copyright\b(?! (?:owner|holder|notice))|\(c\)|©|all rights reserved).*$"

#: What every known text holds; only texts that hold it are brought to canonical form.
MARKER = "(?i)licen[cs]|permission|permitted"

#: Notices by the identifier of their licence.
NOTICES = (
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("MIT", "Released under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
)

#: Other titles under which licences are handed on; the first paragraph of a text is its usual title.
TITLES = {"MIT": ("The MIT License", "The MIT License (MIT)"), "BSD-2-Clause": ("The BSD 2-Clause License", "Simplified BSD License"),
          "BSD-3-Clause": ("The BSD 3-Clause License", "New BSD License")}


def full_texts() -> list[tuple[str, str]]:
    """Whole licences by identifier: with and without title, appendix and (BSD) numbers of the conditions."""
    out = []
    for file in files("fulfilment.llm").joinpath("license_texts").iterdir():
        name, text = file.name.removesuffix(".txt"), file.read_text("utf-8").strip()
        bodies = {text, re.sub(r"(?s)(END OF TERMS AND CONDITIONS).*", r"\1", text)}
        if name.startswith("BSD"):
            bodies.add(re.sub(r"(?m)^[0-9]\. ", "", text))
        for title, body in (re.split(r"\n\s*\n", x, maxsplit=1) for x in sorted(bodies)):
            out += [(name, f"{x}\n\n{body}") for x in ("", title, *TITLES.get(name, ()))]
    return out


def canonical(text: Column) -> Column:
    """The text in its canonical form."""
    out = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    for pattern, plain in SPELLINGS:
        out = F.regexp_replace(out, pattern, plain)
    return F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))


def find_licenses(docs: DataFrame, notices: DataFrame | None = None, marker: str = MARKER, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licences of every document that has any, and whether one is the whole document.

    ``notices`` has the known texts as ``license`` and ``text``; Spark joins them by digest and
    broadcasts them if they are few. All of them must match ``marker``.
    """
    if notices is None:
        notices = docs.sparkSession.createDataFrame([*NOTICES, *full_texts()], "license string, text string")
    if notices.where(~F.col("text").rlike(marker)).limit(1).count():
        raise ValueError("every known text must match the marker")
    known = notices.select("license", canonical(F.col("text")).alias("form")).where("form != ''").select(
        "license", F.sha2("form", 256).alias("digest")).distinct()
    whole = F.struct(F.lit(True).alias("whole"), F.col(text_col).alias("part"))
    lines = F.transform(F.filter(F.split(text_col, "\n"), lambda x: x.rlike(marker)), lambda x: F.struct(F.lit(False).alias("whole"), x.alias("part")))
    parts = docs.where(F.col(text_col).rlike(marker)).select(
        F.col(id_col).alias("_id"), F.inline(F.concat(F.array(whole), lines)))
    found = parts.select("_id", "whole", F.sha2(canonical(F.col("part")), 256).alias("digest")).join(known, "digest")
    return found.groupBy(F.col("_id").alias(id_col), "license").agg(F.max("whole").alias("whole_text"))
