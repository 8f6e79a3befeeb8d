"""Column expressions for tokens and lines.

A token is a maximal run of characters other than space, tab, LF, CR and form
feed.  Vertical tab, no-break space and other Unicode spaces stay inside a
token; case, punctuation and accents are kept as they are.  Lines end at LF,
CRLF or a lone CR.  Everything here is a built-in Spark expression, so it runs
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The token delimiters: space, tab, line feed, carriage return and form feed.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"
# A line end: CRLF, a lone CR or LF (CRLF is tried first).
LINE_END_PATTERN = r"\r\n|\r|\n"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text) -> Column:
    """Array of the tokens of ``text`` in order; empty for null or blank text."""
    t = _col(text)
    return F.coalesce(
        F.regexp_extract_all(t, F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>")
    )


def token_count(text) -> Column:
    """Number of tokens of ``text`` (0 for null)."""
    return F.size(tokens(text)).cast("long")


def split_lines(text) -> Column:
    """Array of the lines of ``text`` without their ends.

    Text after the last end is a line; a text ending in a line end has no empty
    last line; null and empty text have no lines.
    """
    t = _col(text)
    parts = F.split(t, LINE_END_PATTERN, -1)
    return (
        F.when(t.isNull(), F.array().cast("array<string>"))
        .when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1))
        .otherwise(parts)
    )


def line_ends(text) -> Column:
    """Array of the line ends of ``text`` in order ('\\n', '\\r\\n' or '\\r')."""
    t = _col(text)
    return F.coalesce(
        F.regexp_extract_all(t, F.lit(f"({LINE_END_PATTERN})"), 1),
        F.array().cast("array<string>"),
    )
