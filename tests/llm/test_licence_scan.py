"""Licence notices, on texts made up for the tests."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tallymat.llm import licence_scan
from tallymat.llm.licence_scan import freedom, scan_text, to_postfix


def test_expressions_are_parsed_by_precedence():
    assert to_postfix("MIT OR Apache-2.0 AND BSD-3-Clause") == ["mit", "apache-2.0", "bsd-3-clause", "and", "or"]
    assert to_postfix("(MIT OR GPL-2.0-only) AND ISC") == ["mit", "gpl-2.0", "or", "isc", "and"]
    assert to_postfix("GPL-2.0+ WITH Classpath-exception-2.0 OR MIT") == ["gpl-2.0", "classpath-exception-2.0", "with", "mit", "or"]
    # What can't belong to the expression ends it.
    assert to_postfix("MIT. This file is part of it") == ["mit"]
    assert to_postfix("MIT OR") == ["mit"]
    assert to_postfix("MIT AND (ISC OR") == ["mit"]
    assert to_postfix("AND MIT") == to_postfix(") MIT") == to_postfix("()") == to_postfix("") == []


def test_value_of_expressions():
    value = lambda e: freedom(to_postfix(e))
    assert value("GPL-3.0-only OR MIT") == value("MIT") > value("GPL-3.0-only AND MIT") == value("GPL-3.0")
    assert value("GPL-2.0") < value("GPL-2.0 WITH Classpath-exception-2.0") < value("MIT")
    assert value("MIT OR GPL-3.0 AND NONE") == value("MIT")
    assert value("(MIT OR GPL-3.0) AND NONE") == value("LicenseRef-own") == 0


def test_tags_and_phrases():
    text = "/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT */\nint é; // the MIT\nLicense, mit LICENSE license"
    n, n_base, first, last, base, labels, score, expressions = scan_text(text)
    assert (n_base, first, last, base, labels) == (2, 16, 18, "mit", "gpl-2.0,mit")
    assert (score, expressions) == (0.9, ["gpl-2.0 linux-syscall-note with mit or"])
    assert scan_text('{"license": "Apache-2.0"}')[4:7] == ("", "apache-2.0", 0.9)
    assert scan_text("License: see the other file")[4:] == ("", "", 0.0, [])
    # The longer notice counts, though the base phrase in it keeps its label.
    assert scan_text("GNU Lesser General Public License")[1:7] == (1, 2, 2, "gpl", "gpl,lgpl", 0.6)
    assert scan_text("the MIT License. All rights reserved.")[6] == 0
    assert scan_text("Licensed under CC BY-NC 4.0.")[5:7] == ("cc-by-nc", 0.1)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(["mit", "License", "LICENSE:", "apache ", "general", "public", "é", "a-b", "\x85", " ", "\n", ".", "7"]), max_size=40))
def test_base_phrases_match_brute_force(parts):
    text = " ".join(parts)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    at = [(k, label) for k in range(len(words)) for p, label in phrases.items() if tuple(words[k : k + len(p)]) == p]
    starts = [k for k, _ in at]
    expected = (len(words), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in at})))
    assert scan_text(text)[:5] == expected


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "MIT license " * 50_000, "x"), (3, "MIT license", "x"), (None, "apache license", "x")]
    found = licence_scan.scan_licences(spark.createDataFrame(rows, "doc_id long, text string, labels string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_base, r.last_word, r.labels) for r in found) == [
        (0, 2, 1, 0, "apache"), (1, 0, 0, None, ""), (2, 0, 0, None, ""), (3, 2, 1, 0, "mit"), (3, 100_000, 50_000, 99_998, "mit"),
    ]
    assert licence_scan.scan_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
