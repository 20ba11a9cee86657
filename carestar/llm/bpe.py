"""Exact byte-pair encoding in linear time, and decoding by an offset table.

Merging pairs in rank order is not needed to find a text's encoding: a sequence of tokens is the encoding exactly
when no merge would ever cross any of its boundaries.  So the encoder takes the longest token that an Aho-Corasick
automaton finds, checks it against its left neighbour in a table of compatible pairs, and steps back to a shorter
token where the pair is not allowed.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from math import inf
from struct import pack

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.pretokens import Splitter, byte_alphabet
from carestar.llm.workers import kept

#: What a worker remembers: encoded pieces (up to the given length) and checked pairs.
CACHED_PIECES, CACHED_LENGTH, CACHED_PAIRS = 150_000, 64, 250_000
#: Tokens decoded at a time, which bounds the memory a very long text takes.
DECODED_AT_ONCE = 1 << 16


class Encoder(dict):
    """Encoder of one byte-level tokenizer; as a dict, it maps pieces to their packed token ids."""

    def __init__(self, definition: str):
        super().__init__()
        self.splitter = Splitter(definition)
        model, alphabet = json.loads(definition)["model"], byte_alphabet()
        raw = {i: bytes(alphabet[c] for c in word) for word, i in model["vocab"].items()}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        ids = model["vocab"]
        self.merged = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.parts = {ids[a + b]: (ids[a], ids[b], rank) for rank, (a, b) in reversed([*enumerate(merges)])}
        self.token = {b.decode("latin-1"): i for i, b in raw.items()}
        self.text_of = {i: s for s, i in self.token.items()}
        self.longest = ahocorasick.Automaton()
        for s, i in self.token.items():
            self.longest.add_word(s, i)
        self.longest.make_automaton()
        self.size = {i: len(s) for i, s in self.text_of.items()}
        self.beginning: dict[int, int | None] = {}
        self.allowed: dict[tuple[int, int], bool] = {}

    def _growth(self, token: int, side: int) -> list[tuple[float, int]]:
        """The tokens that in turn touch a boundary while ``token`` is built, each with the rank that ends its time."""
        steps, until = [], inf
        while True:
            steps.append((until, token))
            if token not in self.parts:
                return steps[::-1]
            *pair, until = self.parts[token]
            token = pair[side]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging never crosses the boundary between two tokens that stand side by side."""
        known, lefts, rights = True, self._growth(left, 1), self._growth(right, 0)
        i = j = 0
        while i < len(lefts) and j < len(rights):
            (left_end, a), (right_end, b) = lefts[i], rights[j]
            rank = self.merged.get((a, b), inf)
            if rank < left_end and rank <= right_end and rank < inf:  # of equal pairs the leftmost merges first
                known = False
                break
            i, j = (i + 1, j) if left_end <= right_end else (i, j + 1)
        if len(self.allowed) >= CACHED_PAIRS:
            self.allowed.clear()
        self.allowed[left, right] = known
        return known

    def _shorter(self, token: int) -> int | None:
        """The longest token that is a proper beginning of ``token``."""
        if token not in self.beginning:
            s = self.text_of[token]
            self.beginning[token] = next((self.token[s[:n]] for n in range(len(s) - 1, 0, -1) if s[:n] in self.token), None)
        return self.beginning[token]

    def encode_piece(self, piece: str) -> list[int]:
        s = piece if piece.isascii() else piece.encode().decode("latin-1")
        if (whole := self.token.get(s)) is not None:
            return [whole]
        size, allowed, out = self.size, self.allowed, []
        at, dead = 0, set()  # dead: places from which the rest can't be encoded
        ahead = self.longest.iter_long(s)
        while at < len(s):
            token, stepped_back = next(ahead)[1], False
            while at + size[token] in dead or out and not (
                    known if (known := allowed.get((out[-1], token))) is not None else self.compatible(out[-1], token)):
                stepped_back = True
                while (shorter := self._shorter(token)) is None:
                    dead.add(at)
                    token = out.pop()
                    at -= size[token]
                token = shorter
            out.append(token)
            at += size[token]
            if stepped_back:
                ahead = self.longest.iter_long(s, at)
        return out

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode_piece(piece)
        packed = pack(f"<{len(ids)}I", *ids)
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = packed
        return packed

    def forget(self) -> None:
        """Drop what was remembered, so that an idle worker doesn't hold it."""
        self.clear()
        self.allowed.clear()

    def encode(self, text: str | None) -> bytes:
        special = self.splitter.special
        return b"".join(special[s].to_bytes(4, "little") if s in special else b"".join(map(self.__getitem__, self.splitter.pieces(s)))
                        for s in self.splitter.sections(text or ""))


class Decoder:
    """The bytes of all tokens, and where each token's begin."""

    def __init__(self, definition: str):
        parts, alphabet = json.loads(definition), byte_alphabet()
        raw = {i: bytes(alphabet[c] for c in word) for word, i in parts["model"]["vocab"].items()}
        raw |= {t["id"]: t["content"].encode() for t in parts["added_tokens"]}
        words = [raw.get(i, b"") for i in range(max(raw) + 1)]
        self.bytes = np.frombuffer(b"".join(words), np.uint8)
        self.offsets = np.cumsum([0, *map(len, words)])

    def decode(self, packed: bytes | None) -> str:
        ids, out = np.frombuffer(packed or b"", "<u4"), []
        for i in range(0, len(ids), DECODED_AT_ONCE):
            starts = self.offsets[some := ids[i:i + DECODED_AT_ONCE]]
            lengths = self.offsets[some + 1] - starts
            shift = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
            out.append(self.bytes[shift + np.arange(len(shift))].tobytes())
        return b"".join(out).decode("utf-8", "replace")


def _encoder(definition: str) -> Encoder:
    return kept(("encoder", hash(definition)), lambda: Encoder(definition))


def encode(docs: DataFrame, definition: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with each whole text's token ids as little-endian unsigned 32-bit integers, in a binary column.

    ``definition`` is the JSON text of a byte-level tokenizer file.  The ids equal those of the tokenizer library
    without added special tokens; a special token written inside a text becomes its own id.  A null text encodes
    as an empty one.  Any other column is kept; one named like ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(shared.value)
        for texts in batches:
            yield pd.Series([encoder.encode(t) for t in texts], dtype=object)
        encoder.forget()

    return docs.withColumn(into, encoded(F.col(text).cast("string")))


def encode_checked(docs: DataFrame, definition: str, text: str = "text", into: str = "token_ids", intact: str = "intact") -> DataFrame:
    """Like :func:`encode`, with a second column that tells whether the ids decode to the text.

    Both come from one Python worker, so the decoded texts never leave it.
    """
    shared = docs.sparkSession.sparkContext.broadcast((definition, Decoder(definition)))

    @F.pandas_udf("struct<ids: binary, intact: boolean>")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, decoder = _encoder(shared.value[0]), shared.value[1]
        for texts in batches:
            ids = [encoder.encode(t) for t in texts]
            yield pd.DataFrame({"ids": ids, "intact": [decoder.decode(i) == (t or "") for i, t in zip(ids, texts)]})
        encoder.forget()

    both = docs.withColumn("_coded", coded(F.col(text).cast("string")))
    return both.withColumns({into: F.col("_coded.ids"), intact: F.col("_coded.intact")}).drop("_coded")


def decode(docs: DataFrame, definition: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the text of each row's packed token ids, special tokens included; null ids give an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(Decoder(definition))

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for packed in batches:
            yield pd.Series([shared.value.decode(p) for p in packed], dtype=object)

    return docs.withColumn(into, decoded(F.col(ids)))
