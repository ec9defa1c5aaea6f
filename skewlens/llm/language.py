"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of each language on Spark; the model is a matrix
of log probabilities, one row per hash bucket, which is broadcast.  A text is
scored by summing the rows of its n-grams.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewlens.llm.documents import map_texts, sampled

BUCKET_BITS = 16
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    prior: np.ndarray    # log probability of each language
    weights: np.ndarray  # buckets x languages, log probability of an n-gram


def ngram_buckets(text: str, block: int = 1 << 20):
    """Bucket numbers of all 2- and 3-grams of the lower-cased text, in arrays of bounded size."""
    text = f" {text.lower()} "
    for at in range(0, len(text) - 1, block):
        c = np.frombuffer(text[at:at + block + 2].encode("utf-32-le", "surrogatepass"), "<u4")
        two = c[:-1] * np.uint32(0x9E3779B1) + c[1:]
        three = (two[:-1] * np.uint32(0x85EBCA77) + c[2:]) * np.uint32(0xC2B2AE3D)
        yield np.concatenate([(two * np.uint32(0x27D4EB2F)) >> (32 - BUCKET_BITS), three >> (32 - BUCKET_BITS)])


def train(docs: DataFrame, label: str = "lang", rows: int = 20_000, smoothing: float = 0.5) -> LanguageModel:
    """Fit on about ``rows`` of the ``docs`` that have a text and a label (a bounded sample, by a hash of doc_id).

    Each task sends one count per language and bucket it has met.
    """
    labelled = docs.where(F.col(label).isNotNull() & F.col("text").isNotNull()).select("doc_id", F.col(label).alias("label"), "text")

    def count(batches):
        counts = {}
        for batch in batches:
            for name, text in zip(batch.column(0), batch.column(1)):
                own = counts.setdefault(name.as_py(), np.zeros(1 << BUCKET_BITS, np.int64))
                for buckets in ngram_buckets(text.as_py()):
                    own += np.bincount(buckets, minlength=len(own))
        for name, own in counts.items():
            met = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(met)), pa.array(met), pa.array(own[met])], ["label", "bucket", "n"])

    sample = sampled(labelled, "doc_id", rows)
    shares = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    languages = sorted(shares)
    counts = np.full((1 << BUCKET_BITS, len(languages)), smoothing)
    met = sample.select("label", "text").mapInArrow(count, "label string, bucket long, n long").groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts[met["bucket"].to_numpy(int), [languages.index(x) for x in met["label"]]] += met["n"].to_numpy(float)
    prior = np.log(np.array([shares[x] for x in languages], float) / max(1, sum(shares.values())))
    return LanguageModel(languages, prior, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",), evidence: int = 100) -> DataFrame:
    """The columns ``keep``, lang_pred and score of every text.

    score is the probability of the predicted language given as much of the
    text's evidence as ``evidence`` n-grams hold, so long texts in no known
    language do not score near 1.  Texts that are null or have no letter, and
    all texts if nothing was learned, are undetermined (``und``, score 0).
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def start():
        languages, prior, weights = shared.value

        def score(text):
            if not languages or not text or not any(map(str.isalpha, text)):
                return UNDETERMINED, 0.0
            total, n = np.zeros(len(languages)), 0
            for buckets in ngram_buckets(text):
                total += weights[buckets].sum(axis=0, dtype=np.float64)
                n += len(buckets)
            likely = prior + total * min(1.0, evidence / n)
            best = int(likely.argmax())
            return languages[best], float(1 / np.exp(likely - likely[best]).sum())
        return score

    return map_texts(docs, list(keep), "lang_pred string, score double", start)
