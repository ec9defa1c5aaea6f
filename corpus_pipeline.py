"""A training corpus in four steps: known languages, good quality, one of each group of near duplicates, full sequences.

Each step takes the session, the documents that the step before it kept and
the folder of tables, and returns the documents it keeps, with all their
columns.  The last one returns where each document's tokens lie in training
sequences.  A null text has no language, so it leaves at the first step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewlens.llm import language, quality_model, simhash
from skewlens.llm.documents import read, stored
from skewlens.llm.queries import placed_pieces

#: Documents less likely to be in their language, or to be good, than this are rejected.
LIKELY, GOOD = 0.5, 0.3


def _rows(docs: DataFrame) -> DataFrame:
    """Whole rows beside their text, so that columns of any name pass through a classifier."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text")


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in one of the languages that the corpus is labelled with."""
    predicted = language.identify(_rows(docs), language.train(docs), ("row",))
    return predicted.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LIKELY)).select("row.*")


def good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on all labels, does not reject."""
    model = quality_model.fit(docs, read(spark, base_dir, "labels"))
    return quality_model.score(_rows(docs), model, ("row",)).where(F.col("score") >= GOOD).select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each(docs)


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return placed_pieces(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the steps to the table ``documents``; each step's result is written and read again by the next."""
    docs = read(spark, base_dir, "documents")
    for _, step in STAGES[:-1]:
        docs = stored(step(spark, docs, base_dir))
    return STAGES[-1][1](spark, docs, base_dir)
