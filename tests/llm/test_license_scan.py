"""Licence phrases against searching the word lists in Python."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from churnlake.llm.license_scan import PHRASES, scan_licenses

TEXTS = [
    None,
    "",
    " ,;! ",
    "cc",
    "CC BY-NC 4.0, cc-by; All Rights\nReserved.",
    "cc by cc by cc cc by",
    "GNU General Public Licenses",
    "the general public license, general public, license",
    "ccé by all rights, reserved",
    "Licensed under the Apache License, Version 2.0.",
    "Licensed under the new Apache License, Version 2.0.",
    "Released under the MIT License.",
    "under the license",
    "word " * 30_000 + "all rights reserved " * 200,
]


def places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = []
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(parts)] == parts]
    return len(words), found


def test_phrases_match_python(documents):
    result = {r.doc_id: r for r in scan_licenses(documents(enumerate(TEXTS)).withColumns({"words": F.lit(1), "label": F.lit("x")})).collect()}
    assert len(result) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        n, found = places(text)
        r = result[i]
        assert (r.n_words, r.n_base) == (n, len(found))
        assert (r.first_word, r.last_word) == ((min(found)[0], max(found)[0]) if found else (None, None))
        assert r.base_labels == ",".join(sorted({x for _, x in found}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert result[9].labels == result[10].labels == "apache-2.0"
    assert result[11].labels == "mit" and result[12].labels == ""


def test_statements_with_other_wordings(documents):
    wanted = {
        "Licensed under the MIT License": "mit",
        "It is released under the well-known MIT License.": "mit",
        "Licensed under the Apache License 2.0": "apache-2.0",
        "Licensed by the Apache License, Version 2.0": "apache-2.0",
        "Licensed under the Apache License, Version 1.1": "",
        "Licensed under the Mozilla Public License, version 2.0": "mpl-2.0",
        "Released under the new license": "",
        "Released in the public domain": "public-domain",
        "Licensed under the GNU General Public License, version 3": "gpl,gpl-3.0",
        "Licensed under the GNU General Public License, version 2": "gpl",
        "Licensed under CC-BY-NC 4.0": "cc-by,cc-by-nc-4.0",
        "Licensed under the BSD License": "bsd",
    }
    result = scan_licenses(documents(enumerate(wanted))).orderBy("doc_id").collect()
    assert dict(zip(wanted, (r.labels for r in result))) == wanted


def test_empty_table(documents):
    assert scan_licenses(documents([(1, "a")]).where("false")).collect() == []
