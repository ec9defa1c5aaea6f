"""Token ids of whole texts for a byte-level BPE tokenizer file, at several times the speed of its library.

The file's merges are handed to a faster encoder.  Where the tokenizer drops
white space, the ids of a text are those of its words in a row, and a worker
keeps the ids of the words it has met.  Texts or tokenizers for which the
shortcut could differ go to the library itself.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array

import numpy as np

from skewlens.llm.documents import Remembered


def _bytes_of_characters() -> dict[str, int]:
    """Byte-level BPE writes printable bytes as themselves and the others as characters from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """``ids(text)``: the text's token ids as little-endian unsigned 32-bit integers, without special tokens added."""

    def __init__(self, config: str):
        import tokenizers

        spec = json.loads(config)
        self.library = tokenizers.Tokenizer.from_str(config)
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        model, before, norm = spec["model"], spec.get("pre_tokenizer") or {}, spec.get("normalizer")
        self.suffix = model.get("end_of_word_suffix") or ""
        steps = [s["type"] for s in (norm or {}).get("normalizers", [])]
        self.encode = self._library_ids
        if before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"] and not norm and not self.suffix:
            self.encode, pattern = self._whole, r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        elif self.suffix and steps == ["NFC", "Replace", "Lowercase"] and [s["type"] for s in before.get("pretokenizers", [])] == ["Split", "ByteLevel"]:
            import regex

            self.encode, pattern = self._words, r"[^ ]+ "
            self.odd = re.compile("[\x1c-\x1f]")  # white space only for Python
            self.cut = regex.compile(before["pretokenizers"][0]["pattern"]["Regex"])
            self.letters_stay = r"[\p{L}]+" in self.cut.pattern  # then a word of letters alone is one piece
        if self.encode != self._library_ids:
            self.fast, self.id_of = self._merger(model, pattern)
            self.id_list = self.id_of.tolist()  # quicker than the array for a few ids
            self.seen = Remembered(self._word_ids, 256 << 20)

    def ids(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            return self._library_ids(text)
        return self.encode(text)

    def _merger(self, model: dict, pattern: str):
        """The same merges as byte ranks; a blank, which no token holds then, stands for the end of a word."""
        import tiktoken

        byte_of, end = _bytes_of_characters(), self.suffix
        raw = lambda token: bytes(byte_of[c] for c in token.removesuffix(end)) + b" " if end and token.endswith(end) else bytes(byte_of[c] for c in token)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        tokens = [*byte_of, *(c + end for c in byte_of if end), *(a + b for a, b in pairs)]
        ranks = {}
        for token in tokens:
            ranks.setdefault(raw(token), len(ranks))
        id_of = np.zeros(len(ranks), "<u4")
        for token in tokens:
            id_of[ranks[raw(token)]] = model["vocab"][token]
        return tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}), id_of

    def _library_ids(self, text: str) -> bytes:
        return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()

    def _whole(self, text: str) -> bytes:
        return self.id_of[self.fast.encode_to_numpy(text, disallowed_special=())].tobytes()

    def _word_ids(self, word: str) -> bytes:
        if not word.isascii() and not word.isalpha() and "Cn" in map(unicodedata.category, word):
            return self._library_ids(word)  # the library may know a character that Python's tables lack
        pieces = word if self.letters_stay and word.isalpha() else " ".join(self.cut.findall(word))
        return array("I", map(self.id_list.__getitem__, self.fast.encode_ordinary(pieces + " "))).tobytes()

    def _words(self, text: str) -> bytes:
        """Lower-case words without white space; a sigma is lowered alike everywhere."""
        if self.odd.search(text):
            return self._library_ids(text)
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return b"".join(map(self.seen.__getitem__, text.split()))
