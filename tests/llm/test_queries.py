"""The queries over a folder of tables: what is held out of training, and digests against the tokenizer libraries."""

import hashlib
import os
import random
from zlib import crc32

import numpy as np
import pytest
import sentencepiece
import tokenizers

from skewlens.llm import queries
from tests.llm.samples import ODD_TEXTS, documents, texts, words


def held_out(doc_id, folds, fold):
    return crc32(str(doc_id).encode()) % folds == fold


def result(df):
    return {r.doc_id: r for r in df.collect()}


def test_languages_of_held_out_documents_teach_nothing(spark, tmp_path):
    letters, rng = {"aa": "aeioulmn", "bb": "zxkvwqae"}, random.Random(3)
    made = [(i, " ".join(words(rng, 30, letters[name])), name) for i, name in enumerate(list(letters) * 60)]

    def predictions(folder, rename):
        spark.createDataFrame([(i, t, rename(i, name)) for i, t, name in made], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/{folder}/documents.parquet")
        return result(queries.languages(spark, f"{tmp_path}/{folder}"))

    found = predictions("true", lambda i, name: name)
    assert all(found[i].held_out == held_out(i, 3, 1) and found[i].lang_pred == name for i, _, name in made)
    assert predictions("renamed", lambda i, name: "cc" if held_out(i, 3, 1) else name) == found
    assert {r.lang_pred for r in predictions("taught", lambda i, name: "cc" if not held_out(i, 3, 1) else name).values()} == {"cc"}


def test_labels_of_held_out_documents_teach_nothing(spark, tmp_path):
    made = [(i, t.replace(" ", "!! ") if i % 4 == 0 else t) for i, t in enumerate(t for t in texts(250, seed=6) if len(t.split()) > 15)]
    documents(spark, made).write.parquet(f"{tmp_path}/documents.parquet")

    def scores(label):
        spark.createDataFrame([(i, label(i)) for i, _ in made], "doc_id long, quality int").write.mode("overwrite").parquet(f"{tmp_path}/labels.parquet")
        return result(queries.quality_scores(spark, str(tmp_path)))

    found = scores(lambda i: int(i % 4 > 0))
    assert all(r.held_out == held_out(i, 5, 0) and r.predicted == (r.score >= 0.3) for i, r in found.items())
    turned = scores(lambda i: int((i % 4 > 0) != held_out(i, 5, 0)))
    assert [turned[i].score for i in found] == pytest.approx([r.score for r in found.values()], abs=1e-12)
    against = scores(lambda i: int(i % 4 == 0))
    assert sum((against[i].score > 0.5) != (r.score > 0.5) for i, r in found.items()) > 0.9 * len(found)


def test_token_digests_equal_the_libraries(spark, tmp_path):
    made = dict(enumerate(texts(20) + ODD_TEXTS))
    documents(spark, list(made.items())).write.parquet(f"{tmp_path}/documents.parquet")
    library = sentencepiece.SentencePieceProcessor(model_proto=queries.tokenizer_file("piece_bpe_32k.model"))
    encoded = result(queries.piece_encoding(spark, str(tmp_path)))
    for i, text in made.items():
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        digests = [hashlib.sha256(b).hexdigest() for b in (np.array(ids, "<u4").tobytes(), library.decode(ids).encode())]
        assert [encoded[i].n_tokens, encoded[i].ids_sha256, encoded[i].decoded_sha256] == [len(ids), *digests]

    bpe = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = {}, {}
    for r in queries.packed_sequences(spark, str(tmp_path)).collect():
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert pieces.keys() == made.keys()
    for i, text in made.items():
        ids, end = np.array(bpe.encode(text or "", add_special_tokens=False).ids + [0], "<u4"), 0
        for n, r in enumerate(sorted(pieces[i], key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (n, end, crc32(ids[end:end + r.length].tobytes()))
            end += r.length
        assert end == len(ids)
    for placed in sequences.values():
        ends = np.cumsum([length for _, length in sorted(placed)])
        assert [offset for offset, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 2048
