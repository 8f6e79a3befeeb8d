"""Words of letters, digits and characters beyond ASCII; only A-Z are lower-cased."""

from __future__ import annotations

# All ASCII characters but letters and digits part words.
_PARTING = "".join(chr(c) for c in range(128) if not chr(c).isalnum()).encode()
_TO_SPACES = bytes.maketrans(_PARTING, b" " * len(_PARTING))


def spaced(text: str | None) -> bytes:
    """``text`` in UTF-8, lower-case in A-Z, with a space for each character between words; lengths stay the same."""
    return (text or "").encode("utf-8", "replace").lower().translate(_TO_SPACES)


def words(text: str | None) -> list[bytes]:
    """The words of the whole text in order, in UTF-8."""
    return spaced(text).split()
