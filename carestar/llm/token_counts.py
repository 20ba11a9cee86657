"""Token counts without tokenizing every word of every text.

A text's count is the sum of its pieces' counts.  Pieces are looked up in two tiers, both inside the task that
reads the text, so nothing is shuffled: a broadcast table holds the counts of the pieces that were most frequent
when the vocabulary was learnt (those it stores whole; the vocabulary bounds its size), and each worker keeps the
counts of the other pieces it has met.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.pretokens import Splitter, byte_alphabet
from carestar.llm.workers import kept

#: Pieces a worker remembers beyond the broadcast table, and the longest piece worth remembering.
CACHED_PIECES, CACHED_LENGTH = 400_000, 64
#: The character by which a byte-level model knows each byte.
SHOWN = {b: c for c, b in byte_alphabet().items()}


def frequent_pieces(definition: str) -> dict[str, int]:
    """Counts of the pieces that a tokenizer's vocabulary holds whole: at most one entry per vocabulary entry."""
    splitter = Splitter(definition)
    vocabulary = splitter.tokenizer.get_vocab(with_added_tokens=False)
    ending = splitter.tokenizer.model.end_of_word_suffix or ""
    words = [w.removesuffix(ending) for w in vocabulary if w.endswith(ending)]
    words = [w for w in words if w.isascii() and splitter.pieces(w) == [w]]
    found = splitter.tokenizer.encode_batch(words, add_special_tokens=False)
    return {w: len(e.ids) for w, e in zip(words, found)}


class PieceCounts(dict):
    """Piece to token count; pieces outside the broadcast tier are encoded once and then remembered."""

    def __init__(self, definition: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self.splitter, self.frequent = Splitter(definition), frequent
        self.model = self.splitter.tokenizer.model

    def __missing__(self, piece: str) -> int:
        n = len(self.model.tokenize(piece if piece.isascii() and piece.isprintable() else piece.encode().decode("latin-1").translate(SHOWN)))
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= len(self.frequent) + CACHED_PIECES:
                self.clear()
                self.update(self.frequent)
            self[piece] = n
        return n

    def count(self, text: str | None) -> int:
        special = self.splitter.special
        return sum(1 if s in special else sum(map(self.__getitem__, self.splitter.pieces(s)))
                   for s in self.splitter.sections(text or ""))


def count_tokens(docs: DataFrame, definition: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text, as the tokenizer library counts them.

    ``definition`` is the JSON text of a tokenizer file.  No begin, end or padding tokens are counted and nothing
    is truncated; a special token written inside a text counts as one.  A null text counts as empty: 0.  Any other
    column is kept; one named like ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((definition, frequent_pieces(definition)))

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = kept(("counts", hash(shared.value[0])), lambda: PieceCounts(*shared.value))
        for texts in batches:
            yield pd.Series([counts.count(t) for t in texts], dtype="int64")

    return docs.withColumn(into, counted(F.col(text).cast("string")))
