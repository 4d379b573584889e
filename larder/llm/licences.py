"""Finds texts and notices that are a known licence, by digests of their canonical form.

The canonical form has no case, punctuation, copyright lines or differences of
spelling.  Its digest is looked up in a table of known texts; all steps are
built-in Spark expressions.

Whole texts are known, with and without their titles, of 0BSD, Apache 2.0,
Artistic 1.0 (Perl), BSD (2 and 3 clauses), CC0 1.0, GFDL 1.2 and 1.3, GPL 1 to
3, ISC, LGPL 2 to 3, MIT, and MPL 1.1 and 2.0.  Other licences are found only by
the notices below.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Notices by which a document names its licence in one line.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\");"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-2.0-only", "SPDX-License-Identifier: GPL-2.0-only"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
)
#: Words that licences spell in two ways.
SPELLINGS = (("licence", "license"), ("sub-license", "sublicense"), ("organisation", "organization"), ("authoris", "authoriz"),
             ("favour", "favor"), ("per cent", "percent"), ("merchantibility", "merchantability"))
_COPYRIGHT = r"^\W*((copyright\s*)?(\(c\)|©)|copyright\s+([0-9<\[]|by\b)|all rights reserved).*$"


def canonical(line: Column) -> Column:
    """A line in lower case, as words of letters and digits; '' for a copyright line."""
    out = F.lower(line)
    for other, plain in SPELLINGS:
        out = F.replace(out, F.lit(other), F.lit(plain))
    out = F.regexp_replace(out, _COPYRIGHT, "")
    return F.btrim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))


def _digests(text: Column) -> Column:
    """struct(whole, lines): the digest of a text, and those of its lines."""
    lines = F.filter(F.transform(F.split(text, "\n"), canonical), lambda line: line != "")
    return F.transform(F.array(lines), lambda own: F.struct(
        F.md5(F.concat_ws(" ", own).cast("binary")).alias("whole"), F.transform(own, lambda x: F.md5(x.cast("binary"))).alias("lines")))[0]


def _with_and_without_title(text: str) -> list[str]:
    """A text, and what is left of it after each of the headings that it begins with."""
    parts = re.split(r"\n\s*\n", text.strip())
    headings = next((i for i, part in enumerate(parts) if len(part) > 200 or re.search(r"[.:,;]\s*$", part)), 0)
    return ["\n\n".join(parts[i:]) for i in range(headings + 1)]


def known_texts() -> list[tuple[str, str]]:
    """(licence, text) of the licences beside this module and of the notices; SPDX names.

    A file is named by its licence, and by the wording after a plus sign if there are several.
    """
    folder = Path(__file__).parent / "licence_texts"
    return [(p.stem.split("+")[0], text) for p in sorted(folder.glob("*.txt"))
            for text in _with_and_without_title(p.read_text(encoding="utf-8"))] + list(NOTICES)


def known_digests(spark: SparkSession) -> DataFrame:
    """(digest, licence) of the known texts: a table as small as the files it comes from."""
    known = spark.createDataFrame(known_texts(), "licence string, text string")
    return known.select(_digests(F.col("text"))["whole"].alias("digest"), "licence").dropDuplicates(["digest"])


def with_licences(docs: DataFrame, text: str = "text", licence: str = "licence", notices: str = "notices") -> DataFrame:
    """Documents with the licence that the whole text is, or null, and those that single lines name.

    Columns of these names are replaced.  A null or empty text is no licence.
    """
    known = known_digests(docs.sparkSession)
    names = ["_digests", "_digest"]
    while set(names) & set(docs.columns):
        names = [f"_{n}" for n in names]
    entries = F.create_map(*(F.lit(v) for row in known.collect() for v in row))  # the texts beside this module
    rows = docs.drop(licence, notices).withColumn(names[0], _digests(F.coalesce(text, F.lit(""))))
    rows = rows.join(F.broadcast(known.select(F.col("digest").alias(names[1]), F.col("licence").alias(licence))),
                     F.col(names[0])["whole"] == F.col(names[1]), "left")
    named = F.array_sort(F.array_distinct(F.array_compact(F.transform(F.col(names[0])["lines"], lambda d: F.try_element_at(entries, d)))))
    return rows.withColumn(notices, named).drop(*names)
