"""Spelling variants: rare words one edit away from a much more frequent one.

Comparing a large vocabulary pair by pair is out of the question, and all
words one edit away from a given one are many in a large alphabet.  So letters
are first reduced to a few symbols.  Words one edit apart stay at most one edit
apart, and a reduced word has few neighbours.  Each word is joined with the
words whose reduced form is among its neighbours, and the words themselves are
compared then.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewlens.llm.documents import stored
from skewlens.operators.divergence import salt_hot_items

_BASE = np.uint64(0x9E3779B97F4A7C15)


def vocabulary(docs: DataFrame, letters: int = 7, fewest: int = 2) -> DataFrame:
    """word and n (occurrences) of the words of all texts with at least ``letters`` letters and ``fewest`` occurrences.

    A word is a run of Latin letters, ASCII capitals lowered.  Null and empty texts have none.
    """
    pattern = re.compile(f"[a-z\u00C0-\u00FF]{{{letters},}}")

    def run(batches):
        for batch in batches:
            counts: Counter[str] = Counter()
            for text in batch.column(0):
                counts.update(pattern.findall((text.as_py() or "").encode().lower().decode()))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counted = docs.select("text").mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def reduced_neighbours(words: list[str], symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of words of equal length: that of each reduced word, and those of the reduced words at most one edit away.

    A key is the polynomial hash of the symbols, so the key of a neighbour
    follows from sums over the symbols before and after the edit.  Being near
    is mutual, so each pair of reduced words is generated from one of them: the
    longer one, or the one with the smaller symbol.
    """
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), -1).astype(np.uint64)
    coded = (points * _BASE >> np.uint64(40)) % np.uint64(symbols)
    size = coded.shape[1]
    power = np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, _BASE)]))  # power[i] = base^i
    terms = (coded + np.uint64(1)) * power
    after = np.cumsum(terms[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1]  # of the symbols from i on
    own = after[:, :1]
    before = own - after
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    last_of_row = np.concatenate([coded[:, 1:] != coded[:, :-1], np.ones((len(words), 1), bool)], axis=1)  # others give the same shorter word
    shorter = before + (after - terms) * inverse
    shorter = np.where(last_of_row, shorter, own)
    greater = [np.where(coded + np.uint64(step) < symbols, own + np.uint64(step) * power, own) for step in range(1, symbols)]
    return own[:, 0], np.concatenate([own, shorter, *greater], axis=1)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character makes ``a`` to ``b``; takes time in proportion to their length."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same, end = 0, min(len(a), len(b))  # both begin with the same ``same`` characters
    while same < end:
        middle = (same + end + 1) // 2
        if a[same:middle] == b[same:middle]:
            same = middle
        else:
            end = middle - 1
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def _keyed(words: DataFrame, symbols: int, neighbours: bool) -> DataFrame:
    """``id`` of each word with the word's own ``key``, or with every key of its neighbours."""
    def run(batches):
        for batch in batches:
            by_length: dict[int, list[int]] = {}
            ids, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            for i, word in enumerate(texts):
                by_length.setdefault(len(word), []).append(i)
            for length, places in by_length.items():
                step = max(1, 1_000_000 // (2 * symbols * (length + 1)))
                for at in range(0, len(places), step):
                    chosen = places[at:at + step]
                    own, keys = reduced_neighbours([texts[i] for i in chosen], symbols)
                    use = keys != own[:, None] if neighbours else np.zeros(keys.shape, bool)
                    use[:, 0] = True
                    yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids[chosen], use.sum(axis=1))), pa.array(keys[use].view(np.int64))], ["id", "key"])

    return words.select("id", "word").mapInArrow(run, "id long, key long")


def near_words(words: DataFrame, symbols: int = 8) -> DataFrame:
    """word, n, other and other_n of all pairs, in both directions, that differ by one inserted, deleted or replaced letter.

    ``words`` has distinct words and their n.  A larger vocabulary calls for
    more ``symbols``: they give more neighbours, but fewer pairs to compare.
    Neighbours carry a hash of their word, not the word.  Reduced words that
    very many words share are split over several tasks.
    """
    own = stored(_keyed(words.select(F.xxhash64("word").alias("id"), "word"), symbols, False).join(
        words.select(F.xxhash64("word").alias("id"), F.col("word").alias("other"), F.col("n").alias("other_n")), "id").drop("id"))
    near, own, extra = salt_hot_items(_keyed(words.select(F.xxhash64("word").alias("id"), "word"), symbols, True), own, ["key"], "id")
    pairs = near.join(own, ["key", *extra]).where(F.xxhash64("other") != F.col("id")).select("id", "other", "other_n")
    found = stored(pairs.join(words.withColumn("id", F.xxhash64("word")), "id").select("word", "n", "other", "other_n").mapInArrow(
        lambda batches: (b.filter(pa.array(map(one_edit_apart, b.column(0).to_pylist(), b.column(2).to_pylist()), pa.bool_())) for b in batches),
        "word string, n long, other string, other_n long"))
    turned = found.selectExpr("other AS word", "other_n AS n", "word AS other", "n AS other_n")
    return found.unionByName(turned).distinct()


def group_variants(words: DataFrame, times: int = 10, symbols: int = 8) -> DataFrame:
    """Each word with its frequent form and the root of its group.

    ``words`` has word and n; null and empty words are left out, and repeated
    words count once, with their largest n.  Returns word, n, n_near (words one
    edit away), form (the most frequent of them, ties to the smaller one, if it
    occurs at least ``times`` as often; else null), form_n, and root: where the
    forms lead to from the word, or the word itself.
    """
    words = stored(words.where("word != ''").groupBy("word").agg(F.max("n").cast("long").alias("n")))
    near = near_words(words, symbols).groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("minus_n"), "other")).alias("best"))
    frequent = -F.col("best.minus_n") >= times * F.col("n")
    near = stored(near.select("word", "n_near", F.when(frequent, F.col("best.other")).alias("form"), F.when(frequent, -F.col("best.minus_n")).alias("form_n")))

    # each round doubles the number of forms that a root has followed; forms grow more frequent, so there are few
    roots, moved = near.where("form is not null").select("word", F.col("form").alias("root")), True
    while moved:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        moved = not roots.where("moved").isEmpty()
        roots = roots.drop("moved")
    return (words.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))
