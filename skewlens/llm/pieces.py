"""Exact merge-type (BPE) encoding with a SentencePiece model, by backtracking over longest matches.

Merging symbol pairs by score gives one valid segmentation of a word: the one
in which merging any two neighbours' text anew gives these neighbours again.
So instead of merging, the encoder takes the longest vocabulary match at each
position, checks it against the token before, and backtracks to shorter ones;
positions from which no valid segmentation goes on are marked in a bit field.
"""

from __future__ import annotations

import re
from array import array

from pyspark.sql import DataFrame

from skewlens.llm.documents import Remembered, map_texts, per_worker

BLANK = "▁"


class PieceEncoder:
    """Encodes like the model's own library; words repeat, so their ids are remembered."""

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib = self.library
        self.text = [lib.id_to_piece(i) for i in range(lib.get_piece_size())]
        self.score = [lib.get_score(i) for i in range(len(self.text))]
        self.id = {p: i for i, p in enumerate(self.text) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))}
        letters = set("".join(self.id))
        if any(re.search(f"[^{BLANK}]{BLANK}", p) for p in self.id) or not letters <= self.id.keys() or lib.decode(lib.encode("Ⅳ  ﬁ")) != "Ⅳ  ﬁ":
            raise ValueError("only models whose pieces begin at blanks and whose texts are not normalised can be encoded")
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.foreign = re.compile(f"([^{re.escape(''.join(sorted(letters)))}])")
        self.matches = ahocorasick.Automaton()
        for piece, i in self.id.items():
            self.matches.add_word(piece, (i, len(piece)))
        self.matches.make_automaton()
        self.fits = Remembered(self._fit, 128 << 20)
        self.whole = Remembered(lambda i: self.merged(self.text[i]) == [i])
        self.words = Remembered(lambda word: array("I", self.word(word)).tobytes(), 256 << 20)

    def _fit(self, pair: int) -> bool:
        """Whether merging the text of two tokens, packed in one number, gives the same two again."""
        left, right = pair >> 20, pair & 0xFFFFF
        return self.merged(self.text[left] + self.text[right]) == [left, right]

    def merged(self, text: str) -> list[int]:
        """Ids by the definition: merge the neighbours with the best score, leftmost first, while any can merge."""
        parts = list(text)
        while len(parts) > 1:
            found = [(-self.score[i], at) for at in range(len(parts) - 1) if (i := self.id.get(parts[at] + parts[at + 1])) is not None]
            if not found:
                break
            at = min(found)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.id[p] for p in parts]

    def word(self, word: str) -> list[int]:
        """Characters that no piece has stand alone, as the bytes of their UTF-8 form."""
        if self.foreign.search(word):
            ids = []
            for i, part in enumerate(self.foreign.split(word)):
                ids += [self.bytes[b] for b in part.encode()] if i % 2 else self.known(part)
            return ids
        return self.known(word)

    def known(self, word: str) -> list[int]:
        starts: list[list] = [[] for _ in word]
        for end, match in self.matches.iter(word):
            starts[end - match[1] + 1].append(match)  # the longest comes last
        ids, places, at, failed, size = [], [], 0, 0, len(word)
        options = starts[0].copy() if word else []
        while at < size:
            while options:
                token, length = options.pop()
                if not failed >> (at + length) & 1 and (self.fits[ids[-1] << 20 | token] if ids else self.whole[token]):
                    ids.append(token)
                    places.append((at, options))
                    at += length
                    options = starts[at].copy() if at < size else []
                    break
            else:
                failed |= 1 << at
                at, options = places.pop()
                ids.pop()
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids with begin and end ids, as little-endian unsigned 32-bit integers."""
        body = b""
        if text:
            spaced = BLANK + text.replace(" ", BLANK)
            words = re.findall(f"{BLANK}+[^{BLANK}]*", spaced) if BLANK * 2 in spaced else [BLANK + w for w in spaced[1:].split(BLANK)]
            body = b"".join(map(self.words.__getitem__, words))
        return array("I", [self.library.bos_id()]).tobytes() + body + array("I", [self.library.eos_id()]).tobytes()

    def decode(self, ids: bytes) -> str:
        return self.library.decode(array("I", ids).tolist())


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ids (little-endian unsigned 32-bit integers, with begin and end) and the text decoded from them.

    A null text counts as empty and has the begin and end ids alone.
    """
    def start():
        encoder = per_worker(("pieces", hash(model)), lambda: PieceEncoder(model))

        def encode(text):
            ids = encoder.encode(text or "")
            return ids, encoder.decode(ids)
        return encode

    return map_texts(docs, ["doc_id"], "ids binary, decoded string", start)
