"""The words that a byte-level tokenizer encodes one by one, without its slower general steps."""

from __future__ import annotations

import json
import re

import regex
from tokenizers import Tokenizer

#: Pieces made of these characters are normalised and split here; all
#: others by the tokenizer's own steps, which know all of Unicode.
PLAIN = re.compile(r"[!-~¡-¬®-įı-ſ]+")


def byte_symbols() -> str:
    """The character that byte-level BPE writes for each of the 256 bytes."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = (b for b in range(256) if b not in shown)
    moved = {b: 0x100 + i for i, b in enumerate(hidden)}
    return "".join(chr(moved.get(b, b)) for b in range(256))


class WordSplitter:
    """Splits text as a tokenizers file does that lower-cases it, drops white space and keeps words apart.

    A file of another kind raises ``ValueError``.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        normalizers = [step["type"] for step in (spec.get("normalizer") or {}).get("normalizers", [])]
        if steps[0].get("behavior") != "Removed" or not steps[0].get("invert") or "Lowercase" not in normalizers:
            raise ValueError(f"{path} doesn't split text into words in lower case")
        self.tokenizer = Tokenizer.from_file(path)
        self.spec = spec
        self._words = regex.compile(steps[0]["pattern"]["Regex"])
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._at_special = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None
        self._bytes = dict(enumerate(byte_symbols()))

    def _symbols(self, word: str) -> str:
        # Printable ASCII stands for itself.
        return word if word.isascii() else word.encode().decode("latin-1").translate(self._bytes)

    def split(self, piece: str) -> list[str | int]:
        """The words of a piece of text without white space, as byte symbols; special tokens as ids."""
        if piece.isascii() and piece.isalpha():
            return [piece.lower()]
        if PLAIN.fullmatch(piece) and not (self._at_special and "<|" in piece):
            return [self._symbols(w) for w in self._words.findall(piece.lower())]
        found: list[str | int] = []
        for part in self._at_special.split(piece) if self._at_special else [piece]:
            if part in self._special:
                found.append(self._special[part])
            elif part:
                clean = self.tokenizer.normalizer.normalize_str(part)
                found += [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(clean)]
        return found
