"""Licence scans: find texts that are, as a whole, a known licence or notice.

Known and unknown texts are brought to one canonical form and compared by
digest, so a scan is an equality join however long the texts are. A document
is looked up as a whole, and so is each of its lines, since notices mostly
stand on a line of their own.
"""

from __future__ import annotations

import re
from functools import reduce
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from winprob.session import table_path

# Spellings that licence texts use for the same word.
SPELLINGS = [
    ("licence", "license"), ("licenced", "licensed"), ("sublicence", "sublicense"),
    ("sub license", "sublicense"), ("acknowledgement", "acknowledgment"),
    ("organisation", "organization"), ("favour", "favor"), ("honour", "honor"),
    ("merchantibility", "merchantability"), ("non infringement", "noninfringement"),
    ("copyright holder", "copyright owner"), ("percent", "per cent"), ("https", "http"),
]

# SPDX identifier and text. Longer texts are files in licence_texts, named after the identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "SPDX-License-Identifier: CC-BY-NC-4.0"),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this
permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
OF THIS SOFTWARE."""),
]

# Titles that a licence is often given, besides those in its text.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License"],
    "Zlib": ["zlib License", "The zlib License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License"],
}


def known_texts() -> list[tuple[str, str]]:
    """(licence, text) of the built-in notices and licences.

    Licences come in the forms that they are passed on in: with a title or
    without, with or without what follows the terms, and their lists with
    numbers or other marks.
    """
    files = sorted((f for f in resources.files(__package__).joinpath("licence_texts").iterdir()
                    if f.name.endswith(".txt")), key=lambda f: f.name)
    texts = [(f.name.removesuffix(".txt").split("~")[0], f.read_text("utf-8")) for f in files]
    found = list(NOTICES)
    for licence, text in texts + [n for n in NOTICES if "\n" in n[1]]:
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        forms = {text, terms, terms + end}
        if licence in TITLES:
            forms |= {re.sub(r"(?m)^ *\d\. ", "", text)}
            forms |= {f"{title}\n{form}" for title in TITLES[licence] for form in forms}
        found += [(licence, form) for form in sorted(forms)]
        found.append((licence, f"SPDX-License-Identifier: {licence}"))
    return found


def canonical_lines(text: Column) -> Column:
    """The non-empty lines of a text in canonical form.

    Lower case; everything but letters and digits reads as one blank; lines
    that state a copyright are left out; equivalent spellings become one.
    """
    text = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")
    text = F.concat(F.lit(" "), F.regexp_replace(text, r" ?\n ?", " \n "), F.lit(" "))
    text = reduce(lambda t, pair: F.replace(t, F.lit(f" {pair[0]} "), F.lit(f" {pair[1]} ")),
                  SPELLINGS, text)
    lines = F.transform(F.split(text, "\n"), lambda x: F.trim(x))
    return F.filter(lines, lambda x: (x != "") & ~x.rlike(r"^(c )?copyright (c )?(\d|by |year |yyyy )|^c \d{4}|^all rights reserved$"))


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def known_digests(known: DataFrame) -> DataFrame:
    """(digest, licence) of (licence, text) rows, one row per canonical text."""
    whole = digest(F.array_join(canonical_lines(F.col("text")), " "))
    return known.select(whole.alias("digest"), "licence").groupBy("digest").agg(
        F.min("licence").alias("licence"))


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Known licences among the whole texts and the lines of (doc_id, text).

    Returns doc_id, licence, notices (how many lines state it) and
    whole_text (whether the document is that licence and nothing else).
    Null and empty texts match nothing.
    """
    lines = docs.where(F.col("text").isNotNull()).select(
        "doc_id", canonical_lines(F.col("text")).alias("lines"))
    one_line = F.transform("lines", lambda x: F.struct(digest(x).alias("digest"), F.lit(False).alias("whole")))
    whole = F.struct(digest(F.array_join("lines", " ")).alias("digest"), F.lit(True).alias("whole"))
    units = lines.where(F.size("lines") > 0).select("doc_id", F.inline(F.concat(one_line, F.array(whole))))
    return (units.join(known_digests(known), "digest").groupBy("doc_id", "licence")
            .agg(F.count_if(~F.col("whole")).alias("notices"), F.bool_or("whole").alias("whole_text")))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences stated in every document, from the built-in notices and licence texts."""
    known = spark.createDataFrame(known_texts(), "licence string, text string")
    return find_licences(spark.read.parquet(table_path(data_dir, "documents")), known)
