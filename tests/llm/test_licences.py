from pathlib import Path

from larder.llm import licences


def test_known_texts_in_other_forms(spark):
    mit = next(t for n, t in licences.known_texts() if n == "MIT")
    other = mit.replace("<year> <copyright holders>", "2019-2021 A. Person").replace("sublicense", "sublicence").upper().replace("\n", "\n  ")
    rows = [(1, mit, "x"), (2, other, "x"), (3, mit + "and more", "x"), (4, None, "x"), (5, "", "x"), (5, "", "x"),
            (6, "Some text\n# released under the M I T license\n* Released under the MIT Licence\nmore", "x"),
            (None, "Licensed under CC BY-NC 4.0.", "x"), (7, "word " * 20000, "x")]
    got = licences.with_licences(spark.createDataFrame(rows, "doc_id long, text string, licence string"))
    found = {r.doc_id: (r.licence, r.notices) for r in got.collect()}
    assert got.count() == len(rows)
    assert found == {1: ("MIT", []), 2: ("MIT", []), 3: (None, []), 4: (None, []), 5: (None, []), 6: (None, ["MIT"]),
                     None: ("CC-BY-NC-4.0", ["CC-BY-NC-4.0"]), 7: (None, [])}
    assert licences.with_licences(got.limit(0)).count() == 0


def test_whole_licences_with_and_without_title(spark):
    folder = Path(licences.__file__).parent / "licence_texts"
    begins = {"Apache-2.0": "1. Definitions.", "GPL-3.0-only": "Copyright (C) 2007", "GPL-2.0-only": "Copyright (C) 1989", "LGPL-2.1-only": "Copyright (C) 1991",
              "MPL-2.0": "1. Definitions", "BSD-3-Clause": "Redistribution and use", "CC0-1.0": "CREATIVE COMMONS CORPORATION",
              "Artistic-1.0-Perl": "The intent of", "GFDL-1.3-only": "Copyright (C) 2000"}
    rows = []
    for name, begin in begins.items():
        text = (folder / f"{name}.txt").read_text(encoding="utf-8")
        rows += [(name, text), (name, text[text.index(begin):])]
    got = licences.with_licences(spark.createDataFrame(rows, "name string, text string")).collect()
    assert len(got) == len(rows) and [r.name for r in got if r.licence != r.name] == []
