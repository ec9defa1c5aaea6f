"""Counts that describe a text's form, for quality rules and classifiers."""

from __future__ import annotations

from operator import eq

import numpy as np

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
_UPPER, _MARKS = bytes(range(65, 91)), b"!?;:.,"

FORM = "n_words long, word_chars long, n_symbols long, n_upper long, n_marks long, n_echoes long, n_distinct long, n_short long"


def form(text: str, words: list[bytes]) -> tuple[int, ...]:
    """The counts of ``FORM`` for a text and its words, split at ASCII white space.

    Upper-case letters and punctuation marks are ASCII; an echo is a word equal
    to the one before it; short words have at most three bytes.
    """
    raw = text.encode()
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), len(raw) - len(raw.translate(None, _UPPER)),
            len(raw) - len(raw.translate(None, _MARKS)), sum(map(eq, words, words[1:])), len(set(words)), sum(len(w) < 4 for w in words))


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def repeated_window_words(words: list[bytes], width: int = 8) -> int:
    """Words that lie in a run of ``width`` words found twice or more in the text."""
    from xxhash import xxh64_intdigest

    runs = len(words) - width + 1
    if runs < 2:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    hashes = np.fromiter((xxh64_intdigest(joined[a:b]) for a, b in zip(starts[:runs].tolist(), ends[width - 1:].tolist())), "<u8", runs)
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    repeated = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    edges[repeated] += 1
    edges[repeated + width] -= 1
    return int((np.cumsum(edges) > 0).sum())
