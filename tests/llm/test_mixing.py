import random

import pytest

from skewlens.llm import mixing
from tests.llm.samples import documents, empty, rows

SCHEMA = "doc_id long, text string, source string"


def expected_targets(sizes, weights, most):
    """Share all words by weight; full sources stop, and the others share what is left anew."""
    total, full = sum(sizes.values()), {}
    while True:
        free = {s: w for s, w in weights.items() if s not in full}
        left = total - sum(full.values())
        targets = full | {s: left * w / sum(free.values()) for s, w in free.items()}
        above = {s: most * sizes[s] for s in free if targets[s] > most * sizes[s]}
        if not above:
            return targets
        full |= above


@pytest.fixture(scope="module")
def sources():
    """Made up: sources of very different sizes, one of them null, with empty and null texts."""
    rng, made = random.Random(4), []
    for source, n in {"b": 200, "a": 5, "é": 40, None: 30, "Z": 60, "c": 1}.items():
        made += [(rng.choice([None, " x" * rng.randint(0, 50), "w\tv\n" * rng.randint(1, 30)]) if rng.random() < 0.9 else "word " * 400, source) for _ in range(n)]
    return [(i, text, source) for i, (text, source) in enumerate(made)]


def test_words_reach_the_targets_and_follow_the_curves(spark, sources):
    taken = rows(mixing.mix(spark.createDataFrame(sources, SCHEMA), part_rows=20))
    size = {i: len((t or "").split()) for i, t, _ in sources}
    source_of = {i: s for i, _, s in sources}
    sizes = {s: sum(size[i] for i in size if source_of[i] == s) for s in set(source_of.values())}
    order = ["Z", "a", "b", "c", "é", None]
    targets = expected_targets(sizes, {s: 1 + i % 3 for i, s in enumerate(order)}, 3)
    given = dict.fromkeys(order, 0)
    for r in taken:
        s = source_of[r["doc_id"]]
        assert r["size"] == size[r["doc_id"]] and r["source_size"] == sizes[s] and r["target"] == pytest.approx(targets[s])
        assert 0 <= r["words"] <= r["size"]
        given[s] += r["words"]
    assert all(abs(given[s] - targets[s]) <= 0.5 for s in order)
    assert {r["doc_id"] for r in taken} == set(size)
    moments = [r["moment"] for r in taken if r["words"]]
    assert moments == sorted(moments) and all(not r["words"] for r in taken[len(moments):])
    # by half of training, each source has given the area under its curve up to there
    for i, s in enumerate(order):
        if targets[s] > 3000:
            early = sum(r["words"] for r in taken if source_of[r["doc_id"]] == s and r["words"] and r["moment"] < 0.5)
            assert early / given[s] == pytest.approx([1.25 / 2, 0.5, 1.25 / 3][i % 3], abs=400 / given[s])


def test_a_rerun_gives_the_same_mix(spark, sources):
    columns = ["doc_id", "repeat", "words", "moment"]
    first = mixing.mix(spark.createDataFrame(sources, SCHEMA)).select(columns).collect()
    second = mixing.mix(spark.createDataFrame(sources[::-1], SCHEMA).repartition(7)).select(columns).collect()
    assert sorted(map(str, first)) == sorted(map(str, second))


def test_odd_tables(spark):
    assert mixing.mix(empty(spark)).count() == 0
    docs = documents(spark)  # null and repeated ids, columns that clash
    taken = rows(mixing.mix(docs))
    assert len({r["row"] for r in taken}) == docs.count()
    blank = mixing.mix(spark.createDataFrame([(1, None, None), (1, None, None), (2, " ", "s")], SCHEMA))
    assert [(r["size"], r["words"], r["moment"]) for r in rows(blank)] == [(0, 0, None)] * 3


@pytest.mark.parametrize("curve", [[(0, 1)], [(0, 0), (1, 0)], [(0, 1), (1, -1)], [(0, 1), (0.5, 1)]])
def test_curves_that_cannot_be_followed(spark, curve):
    with pytest.raises(ValueError):
        mixing.mix(spark.createDataFrame([(1, "a", "s")], SCHEMA), [curve])
