"""Quality classifier: regularised quadratic discriminant analysis over transformed document statistics."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewlens.llm.documents import map_texts, sampled
from skewlens.llm.text_stats import form


class QualityModel(NamedTuple):
    typical: np.ndarray    # counts per word of good texts
    means: np.ndarray      # class x feature; class 1 is good
    factors: np.ndarray    # inverse Cholesky factor of each class's covariance
    constants: np.ndarray  # log prior less half the log determinant


def features(counts: np.ndarray, typical: np.ndarray, weight: float = 20.0) -> np.ndarray:
    """Square roots of counts per word, which are nearer to normal than the raw shares.

    ``counts`` are those of ``text_stats.FORM``, one row per text.  Each text is
    taken to go on for ``weight`` words of the ``typical`` kind, so a few words
    say little and an empty text is typical.
    """
    counts = np.asarray(counts, float)
    return np.sqrt((counts[..., 1:] + weight * typical) / (counts[..., :1] + weight))


def _counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    return form(text, text.encode().split())


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 20_000, shrinkage: float = 0.05) -> QualityModel | None:
    """Fit on about ``rows`` labelled documents, chosen by a hash of doc_id; None unless both classes occur.

    Each class's covariance is shrunk towards its own diagonal, with a floor on
    the variances, so it can always be factored.
    """
    known = sampled(labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()), "doc_id", rows).groupBy("doc_id").agg(F.min(label).alias("label"))
    sample = map_texts(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"), ["doc_id", "label"], "counts array<long>",
                       lambda: lambda text: (_counts(text),)).orderBy("doc_id").toPandas()
    good = sample["label"].to_numpy() == 1
    if good.all() or not good.any():
        return None
    counts, parts = np.stack(sample["counts"].to_numpy()), []
    typical = counts[good, 1:].sum(axis=0) / max(1, counts[good, 0].sum())
    x = features(counts, typical)
    for own in (x[~good], x[good]):
        spread = np.cov(own, rowvar=False) if len(own) > 1 else np.zeros((x.shape[1],) * 2)
        spread = (1 - shrinkage) * spread + np.diag(shrinkage * np.diag(spread) + 1e-5)
        factor = np.linalg.cholesky(spread)
        parts.append((own.mean(axis=0), np.linalg.inv(factor), np.log(len(own) / len(x)) - np.log(np.diag(factor)).sum()))
    return QualityModel(typical, *map(np.stack, zip(*parts)))


def score(docs: DataFrame, model: QualityModel | None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``score``, the probability that a text is good; 0.5 for all without a model.

    Null and empty texts are scored like any others.
    """
    def start():
        def one(text):
            if model is None:
                return (0.5,)
            scaled = np.einsum("cij,cj->ci", model.factors, features(_counts(text), model.typical) - model.means)
            bad, good = model.constants - 0.5 * (scaled ** 2).sum(axis=1)
            return (float(1 / (1 + np.exp(np.clip(bad - good, -500, 500)))),)
        return one

    return map_texts(docs, list(keep), "score double", start)
