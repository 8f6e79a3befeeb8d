"""Licence notices in texts: phrases and identifier tags, found by one Aho-Corasick automaton.

A phrase such as "mit license" names a licence by itself.  A tag such as
"SPDX-License-Identifier:" is followed by an expression, for example
"(GPL-2.0-only WITH Classpath-exception-2.0) OR MIT".  A shunting-yard parser turns it
into postfix order, and its value says how freely the text may be reused: the user picks
the freer side of an "or", must keep to both sides of an "and", and a "with" loosens the
licence before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallymat.llm.store import small_batches
from tallymat.llm.words import spaced

# How freely texts under a licence may be reused, and the licences by their SPDX identifiers without version suffixes.
FREEDOM = {
    1.0: "cc0-1.0 unlicense 0bsd wtfpl mit-0 public-domain",
    0.9: "mit apache apache-1.1 apache-2.0 bsd bsd-2-clause bsd-3-clause bsd-4-clause isc zlib bsl-1.0 x11 ncsa openssl"
    " postgresql python-2.0 psf-2.0 artistic-2.0 ms-pl unicode-3.0 cc-by cc-by-3.0 cc-by-4.0",
    0.6: "mpl mpl-1.1 mpl-2.0 lgpl lgpl-2.0 lgpl-2.1 lgpl-3.0 epl epl-1.0 epl-2.0 cddl-1.0 cddl-1.1 eupl-1.2 ms-rl",
    0.4: "gpl gpl-1.0 gpl-2.0 gpl-3.0 cc-by-sa cc-by-sa-3.0 cc-by-sa-4.0 gfdl-1.3",
    0.3: "agpl agpl-1.0 agpl-3.0 osl-3.0 sspl-1.0",
    0.1: "cc-by-nc cc-by-nc-3.0 cc-by-nc-4.0 cc-by-nc-sa cc-by-nc-sa-4.0 cc-by-nd cc-by-nd-4.0 cc-by-nc-nd"
    " cc-by-nc-nd-4.0 busl-1.1",
    0.0: "all-rights-reserved none noassertion",
}
FREEDOM_OF = {name: freedom for freedom, names in FREEDOM.items() for name in names.split()}
# With an exception, a licence binds a text that uses the work no more than these do.
WITH_EXCEPTION = 0.6

# The phrases whose places are counted, and their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Further notices.  Where one holds a shorter notice, only the longer one counts.
MORE_PHRASES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "isc license": "isc",
    "zlib license": "zlib",
    "boost software license": "bsl-1.0",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noncommercial sharealike": "cc-by-nc-sa",
    "released into the public domain": "public-domain",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
# Words of tags that an expression follows after a colon or an equals sign.
TAGS = ["spdx license identifier", "packagelicensedeclared", "packagelicenseconcluded", "license expression", "license", "licence"]

_AFTER_TAG = re.compile(rb"""["']?[ \t]*[:=][ \t"'<\[]*([A-Za-z0-9.+:() \t-]+)""")
_TOKEN = re.compile(r"[()]|[a-z0-9][a-z0-9.+:-]*")
_SUFFIX = re.compile(r"(-only|-or-later|\+)$")
# Operators from the loosest to the tightest.
_BINDS = {"or": 1, "and": 2, "with": 3}


def to_postfix(expression: str) -> list[str]:
    """The longest licence expression that ``expression`` starts with, in postfix order; empty if there is none.

    Words after the expression end it, so prose may follow on the same line.
    """
    complete: list[str] = []
    output: list[str] = []
    held: list[str] = []
    value_next = True
    for token in (t.rstrip(".:-") for t in _TOKEN.findall(expression.lower())):
        if value_next and token == "(":
            held.append(token)
        elif value_next and token not in _BINDS and token != ")":
            output.append(_SUFFIX.sub("", token))
            value_next = False
        elif not value_next and token in _BINDS:
            while held and _BINDS.get(held[-1], 0) >= _BINDS[token]:
                output.append(held.pop())
            held.append(token)
            value_next = True
        elif not value_next and token == ")" and "(" in held:
            while (top := held.pop()) != "(":
                output.append(top)
        else:
            break
        if not value_next and "(" not in held:
            complete = [*output, *reversed(held)]
    return complete


def freedom(postfix: list[str]) -> float:
    """How freely a text under the expression may be reused, from 0 to 1; unknown licences give no freedom."""
    values: list[float] = []
    for token in postfix:
        if token not in _BINDS:
            values.append(FREEDOM_OF.get(token, 0.0))
            continue
        right, left = values.pop(), values.pop()
        loosened = max(left, WITH_EXCEPTION) if left else left
        values.append({"or": max(left, right), "and": min(left, right), "with": loosened}[token])
    return values[0] if values else 0.0


def licences_in(postfix: list[str]) -> set[str]:
    """The licences named in the expression; exceptions aren't licences."""
    exceptions = {postfix[k - 1] for k, token in enumerate(postfix) if token == "with"}
    return {token for token in postfix if token not in _BINDS} - exceptions


@lru_cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, phrases in (("base", BASE_PHRASES), ("more", MORE_PHRASES), ("tag", dict.fromkeys(TAGS))):
        for phrase, label in phrases.items():
            found.add_word(f" {phrase} ", (kind, phrase.count(" ") + 1, len(phrase) + 2, label))
    found.make_automaton()
    return found


def scan_text(text: str | None) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels, score and expressions of one whole text."""
    parted = spaced(text)
    words = parted.split()
    joined = b" ".join([b"", *words, b""]).decode()
    places, base, expressions = [], [], []
    starts = None
    at = word = 0
    for end, (kind, n_words, length, label) in _automaton().iter(joined):
        # Matches come by their ends, so a longer one may start before the one found last.
        start = end - length + 1
        word += joined.count(" ", at, start) if start >= at else -joined.count(" ", start, at)
        at = start
        if kind != "tag":
            places.append((word, word + n_words, FREEDOM_OF[label], {label}))
            if kind == "base":
                base.append((word, label))
            continue
        if starts is None:
            letters = np.frombuffer(parted, np.uint8) != 32
            starts = np.flatnonzero(letters & ~np.concatenate([[False], letters[:-1]]))
            raw = text.encode("utf-8", "replace")
        last = word + n_words - 1
        after = _AFTER_TAG.match(raw, int(starts[last]) + len(words[last]))
        postfix = to_postfix(after[1].decode()) if after else []
        named = licences_in(postfix)
        # A plain "license:" may start a sentence; the longer tags never do.
        if named and (n_words > 1 or named <= FREEDOM_OF.keys()):
            expressions.append((word + n_words, " ".join(postfix)))
            places.append((word, word + n_words, freedom(postfix), named))
    # Longer notices come first from each word, so a notice that ends by the furthest end so far lies inside another.
    scores, labels, furthest = [], {label for _, label in base}, 0
    for _, end, value, named in sorted(places, key=lambda p: (p[0], -p[1])):
        if end > furthest:
            scores.append(value)
            labels |= named
            furthest = end
    starting = [w for w, _ in base]
    return (
        len(words), len(base), min(starting, default=None), max(starting, default=None),
        ",".join(sorted({label for _, label in base})), ",".join(sorted(labels)), min(scores, default=0.0),
        [e for _, e in sorted(set(expressions))],
    )


_FOUND = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("expressions", pa.list_(pa.string())),
])


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence notices of each row of ``docs`` (doc_id, text); other columns aren't read.

    Returns doc_id, n_words, n_base (places of the base phrases), first_word and last_word (their smallest and
    largest starting word, from 0; null without any), base_labels, labels (those of other notices and tags too;
    both sorted and joined by commas, '' without any), score (how freely the text may be reused under the strictest
    of its notices, from 0 to 1; 0 without any) and expressions (those after tags, in postfix order).
    Null texts count as empty.  Repeated rows and rows without a doc_id each give a row of their own.
    """
    small_batches(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scan_text(text.as_py()) for text in batch.column(1)]
            columns = [batch.column(0), *(list(c) for c in zip(*found))] if found else [[]] * len(_FOUND)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _FOUND)], schema=_FOUND)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double, expressions array<string>",
    )
