"""Document fingerprints: a Merkle tree over a text's sections and paragraphs.

A paragraph is a line.  A section ends after a blank line, or after a
paragraph whose digest is divisible by 8, so texts without blank lines have
branches too and an insertion moves only the borders beside it.  Equal roots
mean equal texts; where roots differ, only differing sections need a look to
find the paragraphs that were edited.  Below the paragraphs, a fingerprint
keeps a short mark per phrase, which tells how much two texts share.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame

from skewlens.llm.documents import arrow_columns
from skewlens.llm.ordering import in_order

#: Up to 32 characters, ended early by a full stop or the like, so that phrases align again after an edit.
PHRASE = re.compile(r"[^.!?]{1,32}[.!?]*|[.!?]+")


class Tree(NamedTuple):
    root: str
    sections: list[tuple[str, list[str]]]  # digest and the digests of its paragraphs
    marks: list[list[int]]                 # for each paragraph, one for each phrase

    def __str__(self) -> str:
        """The root, then sections after ``/`` with their paragraphs after ``:``, each followed by its marks."""
        marks = iter(self.marks)
        return self.root + "".join(f"/{own[:8]}" + "".join(f":{p[:8]}" + "".join([f"{m:08x}" for m in next(marks)]) for p in inner)
                                   for own, inner in self.sections)


def _digest(data: bytes) -> str:
    return hashlib.blake2b(data, digest_size=16).hexdigest()


def tree(text: str) -> Tree:
    sections, inner, marks = [], [], []
    for line in text.split("\n") if text else []:
        inner.append(_digest(line.encode()))
        marks.append([crc32(phrase.encode()) for phrase in PHRASE.findall(line)])
        if not line.strip() or int(inner[-1][-1], 16) % 8 == 0:
            sections.append((_digest("".join(inner).encode()), inner))
            inner = []
    if inner:
        sections.append((_digest("".join(inner).encode()), inner))
    return Tree(_digest("".join(own for own, _ in sections).encode()), sections, marks)


def likeness(a: Tree, b: Tree) -> float:
    """1 for equal texts, else the share of phrases, of those in both, that the two have in common."""
    if a.root == b.root:
        return 1.0
    mine, other = (Counter(m for line in t.marks for m in line) for t in (a, b))
    if len(mine) > len(other):
        mine, other = other, mine
    total = mine.total() + other.total()
    return 2 * sum(min(n, other[m]) for m, n in mine.items() if m in other) / total if total else 0.0


def edited_paragraphs(a: Tree, b: Tree) -> list[int]:
    """Numbers of the paragraphs of ``b`` that ``a`` lacks, found below sections that ``a`` lacks."""
    if a.root == b.root:
        return []
    sections, found, at = {own for own, _ in a.sections}, [], 0
    paragraphs = {p for _, inner in a.sections for p in inner}
    for own, inner in b.sections:
        if own not in sections:
            found += [at + i for i, p in enumerate(inner) if p not in paragraphs]
        at += len(inner)
    return found


def spliced(text: str, donor: str) -> str:
    """``text`` with its last half replaced by as many characters, or all, from the start of ``donor``."""
    half = len(text) // 2
    return text[:len(text) - half] + donor[:half]


SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, "
          "near_next double, edited_from int")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version of it, and how alike they are.

    The edit replaces a text's last half by the start of the next document in
    order of doc_id (the first one follows the last).  ``near_edited`` and
    ``near_next`` compare a text with its edited version and with the next
    document; ``edited_from`` is the first edited paragraph, null if none.
    Null texts count as empty; null ids come first; rows with equal ids are
    ordered by a hash of their text.
    """
    def run(batches):
        held = None
        for batch in batches:
            rows = []
            for doc_id, text, peek in zip(batch.column(0), batch.column(1), batch.column(2)):
                if held and held[3]:
                    break  # the next range's first document has been seen
                text = text.as_py() or ""
                now = (doc_id.as_py(), text, tree(text), peek.as_py())
                if held:
                    rows.append(_compared(*held[:3], *now[1:3]))
                held = now
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * len(kinds), kinds)], names)

    schema, names, kinds = arrow_columns(SCHEMA)
    return in_order(docs.select("doc_id", "text"), with_next=True).select("doc_id", "text", "peek").mapInArrow(run, schema)


def _compared(doc_id, text, own, next_text, next_tree):
    edited = spliced(text, next_text)
    other = tree(edited)
    changed = edited_paragraphs(own, other)
    return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), str(own), str(other), likeness(own, other),
            likeness(own, next_tree), changed[0] if changed else None)
