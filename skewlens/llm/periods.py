"""Periodic runs: stretches of a text whose words repeat with some period, such as looping model output or menus.

Short periods are found by comparing the text with itself, shifted by each of
them.  For longer ones, each scale takes the hashes of all runs of 2^k words
and keeps the least of every window.  Inside a periodic run, windows one period
apart hold the same hashes, so their least ones are equal and lie one period
apart.  Such a pair is the seed of a run, which is then extended word by word.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from skewlens.llm.documents import map_texts

#: Periods up to this one are scanned directly.
SHORT = 8


def periodic_runs(words: np.ndarray, times: int = 4, fewest: int = 6) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in an array of numbers that stand for words, by start, then period.

    A run is a longest stretch in which words ``period`` apart are equal, for
    its least such period, with at least ``fewest`` words and ``times`` periods
    (4 or more).
    """
    n, found = len(words), {}

    def keep(start, length, period):
        if length >= max(fewest, times * period):
            found.setdefault((start, length), period)  # the least period comes first

    for period in range(1, min(SHORT, n // times) + 1):
        same = words[period:] == words[:-period]
        if np.count_nonzero(same) < max(fewest, times * period) - period:
            continue
        edges = np.flatnonzero(np.diff(np.concatenate(([False], same, [False])).view(np.int8)))
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            keep(start, end - start + period, period)

    hashes, width = _mixed(words.astype(np.uint64) + np.uint64(1)), 1
    while times * (width // 2 + 1) <= n:
        if width > SHORT:
            reached: dict[int, int] = {}
            for at, period in _seeds(hashes, width // 2):
                if width // 2 < period <= width and at >= reached.get(period, 0):
                    start = at - _agreeing(words[:at][::-1], words[:at + period][::-1])
                    end = reached[period] = at + _agreeing(words[at:], words[at + period:])
                    keep(start, end - start + period, period)
        if len(hashes) <= width:
            break
        hashes, width = _mixed(hashes[:-width] * np.uint64(0x9E3779B97F4A7C15) + hashes[width:]), 2 * width
    return sorted((start, length, period) for (start, length), period in found.items())


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _seeds(hashes: np.ndarray, window: int) -> list[tuple[int, int]]:
    """(place, distance to the next equal one) of the least hashes of all windows, by place; ``window`` is a power of 2."""
    if len(hashes) < window:
        return []
    place_bits = np.uint64(len(hashes).bit_length())
    least = hashes >> place_bits << place_bits | np.arange(len(hashes), dtype=np.uint64)
    step = 1
    while step < window:
        least, step = np.minimum(least[:-step], least[step:]), 2 * step
    places = (least[np.concatenate(([True], least[1:] != least[:-1]))] & np.uint64((1 << int(place_bits)) - 1)).astype(np.int64)
    chosen = hashes[places]
    order = np.argsort(chosen, kind="stable")
    same = np.flatnonzero(chosen[order[1:]] == chosen[order[:-1]])
    firsts, seconds = places[order[same]], places[order[same + 1]]
    by_place = np.argsort(firsts, kind="stable")
    return list(zip(firsts[by_place].tolist(), (seconds - firsts)[by_place].tolist()))


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many first elements of two arrays are equal, by comparing ever larger blocks."""
    at, size, end = 0, 64, min(len(a), len(b))
    while at < end:
        stop = min(at + size, end)
        differ = np.flatnonzero(a[at:stop] != b[at:stop])
        if len(differ):
            return at + int(differ[0])
        at, size = stop, 2 * size
    return end


def find_runs(docs: DataFrame, times: int = 4, fewest: int = 6) -> DataFrame:
    """doc_id, n_words, runs (array of start, length, period) and collapsed, for each of ``docs``.

    Words are split at ASCII white space and compared as they are.
    ``collapsed`` is the text with each run cut to its first period, words
    joined by one blank.  A null or empty text has no words and no runs.
    """
    def start():
        def work(text):
            words = (text or "").encode().split()
            numbers: dict[bytes, int] = {}
            coded = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
            runs = periodic_runs(coded, times, fewest) if len(numbers) < len(words) else []
            kept = np.ones(len(words), bool)
            for at, length, period in runs:
                kept[at + period:at + length] = False
            left = [w for w, keep in zip(words, kept.tolist()) if keep] if runs else words
            return len(words), [{"start": s, "length": n, "period": p} for s, n, p in runs], b" ".join(left).decode()
        return work

    return map_texts(docs, ["doc_id"], "n_words long, runs array<struct<start long, length long, period long>>, collapsed string", start)
