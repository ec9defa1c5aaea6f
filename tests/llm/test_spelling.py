import random
import re
from collections import Counter

from skewlens.llm import spelling
from tests.llm.samples import documents, empty, rows

LETTERS = "abeiort"


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_definition(counts, times=10):
    found = {}
    for word, n in counts.items():
        close = [w for w in counts if near(word, w)]
        best = min(close, key=lambda w: (-counts[w], w), default=None)
        found[word] = [best if best and counts[best] >= times * n else None, len(close)]
    for word, row in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        row.append(root)
    return {(w, form, root, counts[w], close, counts.get(form)) for w, (form, close, root) in found.items()}


def edited(rng, word):
    at = rng.randrange(len(word))
    return rng.choice([word[:at] + word[at + 1:], word[:at] + rng.choice(LETTERS) + word[at:], word[:at] + rng.choice(LETTERS + "é漢") + word[at + 1:]])


def test_groups_equal_those_by_definition(spark):
    """Made-up words: chains of misspellings, each rarer than the last, with ties."""
    rng, counts = random.Random(3), {}
    for _ in range(60):
        word, n = "".join(rng.choices(LETTERS, k=rng.randint(1, 12))), 10 ** rng.randint(1, 5)
        while n and word:
            for variant in {word, *(edited(rng, word) for _ in range(3))} - {""}:
                counts.setdefault(variant, n)
            word, n = edited(rng, word), n // rng.choice([5, 10, 20])
    words = spark.createDataFrame([*counts.items(), (None, 5), ("", 5), next(iter(counts.items()))], "word string, n long")
    found = spelling.group_variants(words)
    assert {tuple(r) for r in found.collect()} == by_definition(counts)
    assert found.count() == len(counts)
    few = spelling.near_words(words.where("word != ''").distinct(), symbols=2)
    assert {(r.word, r.other) for r in few.collect()} == {(a, b) for a in counts for b in counts if near(a, b)}


def test_vocabulary_counts_all_texts(spark):
    docs = documents(spark)
    counts = Counter(w for r in docs.collect() for w in re.findall("[a-zÀ-ÿ]{5,}", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")))
    assert dict(spelling.vocabulary(docs, letters=5).collect()) == {w: n for w, n in counts.items() if n > 1}
    assert spelling.group_variants(spelling.vocabulary(empty(spark))).count() == 0


def test_very_long_words(spark):
    """Made up: words of 100,000 letters that differ in one."""
    long = "abcdefghij" * 10_000
    found = spelling.group_variants(spark.createDataFrame([(long, 50), (long[1:], 5), (long[:500] + "z" + long[501:], 5)], "word string, n long"))
    assert sorted((r["n"], r["n_near"], r["root"] == long) for r in rows(found)) == [(5, 1, True), (5, 1, True), (50, 2, True)]
