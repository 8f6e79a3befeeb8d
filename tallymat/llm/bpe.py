"""Byte-pair encoding and decoding of whole texts.

A word's bytes form a doubly linked list of symbols.  A priority queue holds
the ranks of all mergeable neighbours; the lowest rank, leftmost first, is
merged next, and entries whose symbols have changed since are skipped.
Decoding concatenates the vocabulary's byte strings.

Null and empty texts encode to no ids.  Texts are never cut.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymat.llm.store import small_batches

TOKENIZER_FILE = "byte_bpe_50k.json"

# The byte-level split pattern of the vocabulary: contractions, letters, numbers, other signs, white space.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# A space between white space (or before the end) belongs to a longer run, so such texts aren't cut at spaces.
_SPACE_RUN = re.compile(r" (?<=\s )(?:\s|\Z)")


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content; ``path`` defaults to the byte-level file in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies, and that byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class BytePairCodec:
    """Encodes text to ids and back with a byte-level BPE tokenizer file.

    Special tokens written out in a text become their own ids, as in the tokenizers library.
    """

    # Words whose ids a Python worker remembers.
    cache_words = 600_000

    def __init__(self, content: str):
        model = json.loads(content)
        vocab = model["model"]["vocab"]
        letters = _byte_letters()
        self.strings = [b""] * (1 + max([*vocab.values(), *(t["id"] for t in model["added_tokens"])]))
        for token, i in vocab.items():
            self.strings[i] = bytes(letters[c] for c in token)
        self.byte_ids = [0] * 256
        for letter, b in letters.items():
            self.byte_ids[b] = vocab[letter]
        pairs = [p.split(" ") if isinstance(p, str) else p for p in model["model"]["merges"]]
        self.ranks = {vocab[a] << 32 | vocab[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [vocab[a + b] for a, b in pairs]
        # The rank of every two neighbouring bytes, -1 where they can't be merged.
        self.byte_ranks = [[self.ranks.get(a << 32 | b, -1) for b in self.byte_ids] for a in self.byte_ids]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        for token, i in self.special.items():
            self.strings[i] = token.encode()
        self._cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._known: dict[str, bytes] = {}

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word: merge the neighbours of the lowest rank until none can be merged."""
        ids = list(map(self.byte_ids.__getitem__, word))
        n, ranks, merged, byte_ranks = len(ids), self.ranks, self.merged, self.byte_ranks
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        # The rank of each symbol with its right neighbour; a queue entry holds a rank and a place.
        rank_at = [byte_ranks[a][b] for a, b in zip(word, word[1:])]
        rank_at.append(-1)
        queue = [rank * n + k for k, rank in enumerate(rank_at) if rank >= 0]
        heapify(queue)
        while queue:
            rank, k = divmod(heappop(queue), n)
            if rank_at[k] != rank:
                continue
            right = after[k]
            after[k] = beyond = after[right]
            ids[k] = new = merged[rank]
            ids[right] = rank_at[right] = rank_at[k] = -1
            if beyond < n:
                before[beyond] = k
                if (found := ranks.get(new << 32 | ids[beyond], -1)) >= 0:
                    rank_at[k] = found
                    heappush(queue, found * n + k)
            if (left := before[k]) >= 0:
                rank_at[left] = found = ranks.get(ids[left] << 32 | new, -1)
                if found >= 0:
                    heappush(queue, found * n + left)
        return [i for i in ids if i >= 0]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words not seen before, and of the pieces they are made of."""
        known = self._known
        for word in words:
            pieces = PIECES.findall(word)
            for piece in pieces:
                if piece not in known:
                    known[piece] = array("I", self.merge(piece.encode())).tobytes()
            if len(pieces) != 1:
                known[word] = b"".join([known[piece] for piece in pieces])

    def _encode_plain(self, text: str) -> bytes:
        # Each space before a sign begins a piece, unless white space on both sides makes it part of a run.
        if _SPACE_RUN.search(text):
            words = PIECES.findall(text)
        else:
            words = text.replace(" ", "\0 ").split("\0") if "\0" not in text else PIECES.findall(text)
        if missing := set(words).difference(self._known):
            if len(self._known) > self.cache_words:
                self._known.clear()
                missing = set(words)
            self._learn(list(missing))
        return b"".join(map(self._known.__getitem__, words))

    def encode(self, text: str | None) -> np.ndarray:
        """All ids of ``text`` as unsigned 32-bit integers."""
        if not text:
            return np.empty(0, "<u4")
        if self._cut is None or not any(s in text for s in self.special):
            return np.frombuffer(self._encode_plain(text), "<u4")
        parts = [
            np.array([self.special[p]], "<u4").tobytes() if p in self.special else self._encode_plain(p)
            for p in self._cut.split(text)
            if p
        ]
        return np.frombuffer(b"".join(parts), "<u4")

    def decode(self, ids) -> str:
        """The text of ``ids``; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


class LibraryCodec:
    """The same ids from a compiled encoder, for jobs that only need the ids."""

    def __init__(self, content: str):
        self._plain = codec = BytePairCodec(content)
        # The encoder wants ids in the order of merges; ``_ids`` leads from those back to the vocabulary's.
        ids = list(dict.fromkeys([*codec.byte_ids, *codec.merged]))
        self._ids = np.array([*ids, *codec.special.values()], "<u4")
        self._encoder = tiktoken.Encoding(
            "byte-level",
            pat_str=PIECES.pattern.strip(),
            mergeable_ranks={codec.strings[i]: k for k, i in enumerate(ids)},
            special_tokens={token: len(ids) + k for k, token in enumerate(codec.special)},
        )

    def encode(self, text: str | None) -> np.ndarray:
        """All ids of ``text`` as unsigned 32-bit integers."""
        if not text:
            return np.empty(0, "<u4")
        try:
            return self._ids[self._encoder.encode_to_numpy(text, allowed_special="all")]
        except ValueError:  # the encoder's pattern fails on millions of blanks in a row
            return self._plain.encode(text)


@lru_cache(maxsize=2)
def codec_for(content: str, kind: type[BytePairCodec | LibraryCodec] = BytePairCodec) -> BytePairCodec | LibraryCodec:
    """One codec per Python worker, so its remembered words last over batches."""
    return kind(content)


def _encoder(content) -> Callable[[Column], Column]:
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = codec_for(content.value)
        ids = [codec.encode(t.as_py()) for t in texts]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        flat = np.concatenate([*ids, np.empty(0, "<u4")]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))

    return encode


def _decoder(content) -> Callable[[Column], Column]:
    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        codec = codec_for(content.value)
        return pa.array([codec.decode(x.values.to_numpy().tolist() if x.is_valid else ()) for x in ids], pa.string())

    return decode


def encode_texts(df: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add (or replace) column ``ids``: the token ids of column ``text``; null texts have none.

    ``tokenizer`` is the content of a tokenizer file, see ``tokenizer_json``.
    """
    small_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)
    return df.withColumn(ids, _encoder(shared)(F.col(text)))


def decode_ids(df: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add (or replace) column ``text``: the text that column ``ids`` stands for; null ids give ''."""
    small_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)
    return df.withColumn(text, _decoder(shared)(F.col(ids)))
