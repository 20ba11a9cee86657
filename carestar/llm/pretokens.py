"""Splitting texts into the pieces that byte-pair merges never cross.

A text whose characters are all common is split with a compiled pattern.  Rarer characters, on which pattern
engines disagree about letters, digits and spaces, go through the tokenizer's own normalizer and splitter.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator

from tokenizers import Tokenizer

# Characters that every engine classifies alike: tab, line feed, carriage return, ASCII, Latin letters, typographic quotes and dashes.
RARE = re.compile(r"[^\t\n\r\x20-\x7e¡-ɏ–—‘-„…]")
# The letters and the digits (with fractions and superscripts) among them.
LETTERS, DIGITS = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾"
BYTE_LEVEL_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte: itself, or the next from U+0100."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Splitter:
    """Pieces of a text, and the special tokens between them, for one tokenizer definition."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(definition)
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        # Of special tokens that begin at the same place, the longest counts.
        self.around = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.normalizes = parts["normalizer"] is not None
        pattern = self._pattern(parts["pre_tokenizer"])
        for kind, members in ((r"\p{L}", LETTERS), (r"\p{N}", DIGITS)):
            pattern = pattern.replace(f"[{kind}]", kind).replace(rf"[^\s\p{{L}}\p{{N}}]", f"[^\\s{LETTERS}{DIGITS}]").replace(kind, f"[{members}]")
        self.find = re.compile(pattern).findall

    @staticmethod
    def _pattern(step: dict) -> str:
        for s in step.get("pretokenizers", [step]):
            if s["type"] == "Split":
                return s["pattern"]["Regex"]
            if s["type"] == "ByteLevel" and s["use_regex"]:
                return BYTE_LEVEL_PIECES
        raise ValueError("the tokenizer has no split pattern")

    def sections(self, text: str) -> Iterator[str]:
        """The text cut around special tokens, which are sections of their own (keys of ``special``)."""
        return iter(self.around.split(text)) if self.special else iter([text])

    def pieces(self, section: str) -> list[str]:
        common = not RARE.search(section)
        if self.normalizes:
            section = unicodedata.normalize("NFC", section).lower() if common else self.tokenizer.normalizer.normalize_str(section)
        if common:
            return self.find(section)
        return [section[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(section)]
