import random

import numpy as np
import pytest

from skewlens.llm import periods, queries
from tests.llm.samples import documents, empty, rows


def by_definition(words, times=4, fewest=6):
    """Every stretch with its least period, by comparing all words."""
    found, n = {}, len(words)
    for period in range(1, n // times + 1):
        at = 0
        while at + period < n:
            end = at
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(fewest, times * period):
                found.setdefault((at, end - at + period), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("seed", range(40))
def test_runs_equal_those_by_definition(seed):
    """Made-up word numbers: loops of all lengths, with faults and loops within loops, in text with few or many words."""
    rng = random.Random(seed)
    kinds, words = rng.choice([2, 3, 50]), []
    for _ in range(rng.randint(1, 6)):
        words += [rng.randrange(kinds) for _ in range(rng.randint(0, 40))]
        loop = [rng.randrange(kinds) for _ in range(rng.randint(1, 90))]
        if rng.random() < 0.5:
            loop = loop[:5] * rng.randint(1, 8) + loop[5:9]
        words += (loop * 9)[:int(len(loop) * rng.uniform(1, 8))]
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = -1
    assert periods.periodic_runs(np.array(words, np.int64)) == by_definition(words)


def test_documents(spark):
    """Made-up loops."""
    looping = "Start a b\ta b a b a b end"
    docs = documents(spark, [(1, looping), (2, None), (3, ""), (None, "x " * 6), (4, "x " * 5), (4, looping), (5, "long " * 300_000 + "tail")])
    found = {(r["doc_id"], r["n_words"]): r for r in rows(periods.find_runs(docs))}
    assert found[1, 10]["runs"] == [(1, 8, 2)] and found[1, 10]["collapsed"] == "Start a b end"
    assert found[4, 10]["runs"] == found[1, 10]["runs"]
    assert found[2, 0]["runs"] == found[3, 0]["runs"] == found[4, 5]["runs"] == [] and found[2, 0]["collapsed"] == ""
    assert found[None, 6]["runs"] == [(0, 6, 1)]
    assert found[5, 300_001]["runs"] == [(0, 300_000, 1)] and found[5, 300_001]["collapsed"] == "long tail"
    assert periods.find_runs(empty(spark)).count() == 0


def test_digests_name_the_run_with_the_most_periods(spark):
    """Made-up loops."""
    import hashlib

    text = "a b " * 5 + "c " * 9 + "d " * 9 + "e"
    docs = documents(spark, [(1, text), (2, "no loop")])
    found = {r["doc_id"]: r for r in rows(queries.run_digests(docs))}
    assert [found[1][k] for k in ("n_runs", "start", "length", "period", "exponent_milli")] == [3, 10, 9, 1, 9000]
    assert found[1]["runs_sha256"] == hashlib.sha256(b"0,10,2\n10,9,1\n19,9,1\n").hexdigest()
    assert found[1]["collapsed_sha256"] == hashlib.sha256(b"a b c d e").hexdigest()
    assert [found[2][k] for k in ("n_runs", "start", "length", "period", "exponent_milli")] == [0, None, None, None, None]
    assert found[2]["runs_sha256"] == hashlib.sha256(b"").hexdigest()
