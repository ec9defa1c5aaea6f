import re
from collections import Counter

import numpy as np
import pandas as pd

from skewlens.llm import rules
from tests.llm.samples import documents, empty, rows, texts


def brute_force(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often, covered, seen, dup = Counter(windows), set(), set(), 0
    for i, w in enumerate(windows):
        covered |= set(range(i, i + 8)) if often[w] > 1 else set()
    for line in text.split("\n"):
        if re.search("[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered)


def test_statistics_match_brute_force(spark):
    made = texts(10, seed=8)
    repeated = [(900 + i, t) for i, t in enumerate([made[0] + "\n" + made[0], "a b c d e f g h " * 3, "x\nx\n x\nx", "#1 | <b> $5 & 10% *"])]
    docs = documents(spark, repeated + [(i, r.text) for i, r in enumerate(documents(spark).collect())])
    text_of = {r.doc_id: r.text for r in docs.collect()}
    found = rows(rules.judge(docs, spark.createDataFrame([], "doc_id long, quality int")))
    assert len(found) == len(text_of)
    for r in found:
        n, _, _, _, repeats = expected = brute_force(text_of[r["doc_id"]])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        assert r["base_failed"] == (n < 20 or 100 * repeats > 30 * n) and r["kept"] == (not r["base_failed"])


def test_learns_thresholds_and_keeps_good_rows():
    rng = np.random.default_rng(0)
    stats = pd.DataFrame({name: rng.random(900) for name in rules.MEASURES})
    bad = ((stats["upper_share"] > 0.8) | ((stats["echo_share"] > 0.6) & (stats["distinct_share"] < 0.4))).to_numpy()
    found = rules.learn_rules(stats, bad)
    hit = np.zeros(len(stats), bool)
    for rule in found:
        own = np.ones(len(stats), bool)
        for name, sign, limit in rule:
            own &= (stats[name] > limit if sign == ">" else stats[name] <= limit).to_numpy()
        hit |= own
    assert (hit & ~bad).sum() <= 0.02 * (~bad).sum() and (hit & bad).sum() >= 0.9 * bad.sum()
    assert rules.learn_rules(stats, np.zeros(900, bool)) == [] and rules.learn_rules(stats[:0], bad[:0]) == []


def test_rejects_shouting_learned_from_labels(spark):
    prose = [t for t in texts(150, seed=3) if len(t.split()) > 30]
    docs = documents(spark, [(i, t.upper() if i % 3 == 0 else t) for i, t in enumerate(prose)])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, len(prose), 2)] + [(None, 0), (3, None)], "doc_id long, quality int")
    found = rows(rules.judge(docs, labels))
    assert all(r["kept"] == (r["doc_id"] % 3 > 0 and not r["base_failed"]) for r in found)
    assert rules.judge(empty(spark), labels).count() == 0


def test_learning_goes_on_while_rules_hold():
    """Made up: twenty kinds of junk, each with its own narrow range of one measure."""
    rng = np.random.default_rng(1)
    values = rng.random((8000, len(rules.MEASURES)))
    column = np.floor(values[:, 0] * 41)
    stats = pd.DataFrame(values, columns=list(rules.MEASURES))
    found = rules.learn_rules(stats, column % 2 == 1)
    assert len(found) > 12
