import os

import numpy as np
import pytest
import sentencepiece

from skewlens.llm import pieces
from tests.llm.samples import documents, empty, rows


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_ids_and_text_equal_the_librarys(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = documents(spark)
    expected = sorted(((r.doc_id, ids := library.encode(r.text or "", add_bos=True, add_eos=True), library.decode(ids)) for r in docs.collect()), key=str)
    found = rows(pieces.encode_documents(docs, model))
    assert sorted(((r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist(), r["decoded"]) for r in found), key=str) == expected
    assert pieces.encode_documents(empty(spark), model).count() == 0


def test_random_words(model):
    rng, encoder = np.random.default_rng(2), pieces.PieceEncoder(model)
    for alphabet in ("abcdeirnst", "▁ a.,!?-", "éüñßç漢字語ａ\n\t"):
        for _ in range(300):
            text = "".join(rng.choice(list(alphabet), rng.integers(0, 40)))
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.library.encode(text, add_bos=True, add_eos=True), text
