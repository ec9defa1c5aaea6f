import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from skewlens.llm import packing
from skewlens.llm.byte_bpe import ByteBpe
from tests.llm.samples import ODD_TEXTS, documents, empty, rows, texts


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as f:
        return f.read()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_fast_ids_equal_the_librarys(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library, fast = Tokenizer.from_file(path), ByteBpe(open(path).read())
    for text in texts() + ODD_TEXTS[1:]:
        assert np.frombuffer(fast.ids(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_pieces_hold_all_ids_and_fill_sequences(spark, tokenizer):
    docs = documents(spark)
    library = Tokenizer.from_str(tokenizer)
    pieces = packing.token_pieces(docs, tokenizer, length=64)
    placed = rows(packing.pack(pieces, capacity=64, group_rows=40))
    texts_of = {r.doc_id: r.text or "" for r in docs.collect()}
    own = {}
    for row in placed:
        own.setdefault((row["doc_id"], row["piece"]), row)
    for doc_id, text in texts_of.items():
        cut = [own[k] for k in sorted((k for k in own if k[0] == doc_id), key=lambda k: k[1])]
        assert np.frombuffer(b"".join(r["ids"] for r in cut), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids + [0]
        assert all(r["length"] == 64 for r in cut[1:]) and [r["start"] for r in cut] == np.cumsum([0, *(r["length"] for r in cut)])[:-1].tolist()
    sequences = {}
    for row in placed:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for inside in sequences.values():
        inside.sort()
        assert [o for o, _ in inside] == np.cumsum([0, *(n for _, n in inside)])[:-1].tolist() and sum(inside[-1]) <= 64
    lengths = np.array([r["length"] for r in placed])
    together = len(packing.best_fit_decreasing(lengths, 64)[2])
    assert packing.least_sequences(lengths, 64) <= len(sequences) <= together + len(lengths) // 40


def test_bound_is_never_above_the_best_packing():
    rng = np.random.default_rng(3)

    def best(items, free, found):
        if not items:
            return len(free)
        if len(free) >= found:
            return found
        for i in range(len(free)):
            if free[i] >= items[0]:
                free[i] -= items[0]
                found = min(found, best(items[1:], free, found))
                free[i] += items[0]
        return min(found, best(items[1:], [*free, 12 - items[0]], found))

    for _ in range(60):
        items = rng.integers(1, 13, rng.integers(1, 8)).tolist()
        exact = best(sorted(items, reverse=True), [], len(items))
        assert packing.least_sequences(np.array(items), 12) <= exact <= len(packing.best_fit_decreasing(np.array(items), 12)[2])
    assert packing.least_sequences(np.array([7] * 9), 12) == 9


def test_no_documents(spark, tokenizer):
    assert packing.pack(packing.token_pieces(empty(spark), tokenizer)).count() == 0


def test_exchanges_go_on_while_they_save_sequences(spark):
    """Made-up lengths: few groups meet their bound alone, so pieces are exchanged."""
    rng = np.random.default_rng(5)
    lengths = rng.integers(15, 45, 4000).tolist()
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, length long")
    placed = packing.pack(pieces, capacity=100, group_rows=40)
    sequences, least = packing.sequence_numbers(placed, 100)
    assert placed.count() == placed.select("doc_id").distinct().count() == 4000
    assert placed.groupBy("sequence_id").sum("length").where("`sum(length)` > 100").isEmpty()
    alone = sum(len(packing.best_fit_decreasing(np.array(lengths[i:i + 40]), 100)[2]) for i in range(0, 4000, 40))
    assert least == packing.least_sequences(np.array(lengths), 100) <= sequences < alone
