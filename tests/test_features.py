"""Feature preparation: reference SQL, encoding rules, embeddings, scaling and split laws."""

import math

import pytest
from pyspark.sql import functions as F

from skewlens.operators import features as fe


def test_one_hot_widths_and_order(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), (None,)], "g string")
    three = fe.fit_one_hot(df, "g")
    assert three.classes == ["a", "b", "c"]
    got = {r.g: r.v for r in df.select("g", three.expression().alias("v")).collect()}
    assert got == {"a": [1.0, 0.0, 0.0], "b": [0.0, 1.0, 0.0], "c": [0.0, 0.0, 1.0], None: [0.0, 0.0, 0.0]}
    two = fe.fit_one_hot(df.where("g != 'c'"), "g")
    got2 = {r.g: r.v for r in df.select("g", two.expression().alias("v")).collect()}
    assert got2["a"] == [0.0] and got2["b"] == [1.0] and got2[None] == [0.0]
    one = fe.fit_one_hot(df.where("g = 'a'"), "g")
    assert one.width == 1 and df.select(one.expression().alias("v")).first().v == [0.0]


def test_one_hot_sorts_by_code_point(spark):
    df = spark.createDataFrame([("b",), ("B",), ("é",), ("a ",)], "g string")
    assert fe.fit_one_hot(df, "g").classes == ["B", "a ", "b", "é"]


def test_embeddings_are_stable_and_column_specific(spark):
    df = spark.createDataFrame([(5, 5), (5, 5), (9, 5)], "title_id long, season_title_id long")
    rows = df.select(fe.embed_ids("title_id").alias("t"), fe.embed_ids("season_title_id").alias("s")).collect()
    assert rows[0].t == rows[1].t and rows[0].t != rows[2].t
    assert rows[0].t != rows[0].s
    assert all(-0.05 <= v < 0.05 for r in rows for v in r.t + r.s) and len(rows[0].t) == 10
    again = df.repartition(3).select(fe.embed_ids("title_id").alias("t")).collect()
    assert sorted(r.t for r in again) == sorted(r.t for r in rows)


def test_batches_of_vectors_equal_single_ones(spark, sf0001):
    """Vectors made for many rows at once equal those of the column expressions, for unseen classes, two classes and missing inputs too."""
    loaded = fe.load_features(spark.read.parquet(f"{sf0001}/title_features.parquet")).limit(300)
    rows = loaded.unionByName(loaded.limit(3).withColumn("genre", F.lit("unseen"))).unionByName(loaded.limit(3).withColumn("is_kids", F.lit(None).cast("boolean")))
    encoder = fe.fit_encoder(loaded)
    encoder.one_hot[1] = fe.OneHotModel("original_language", encoder.one_hot[1].classes[:2])
    encoder.lo, encoder.hi = [0.0] * encoder.width, [float(i % 3) for i in range(encoder.width)]
    vectors = encoder.scale(encoder.assemble(rows)).select("features", "scaled", encoder.vectors(scaled=False).alias("raw"), encoder.vectors().alias("made"))
    found = vectors.collect()
    assert len(found) == 306 and sum(r.features is None for r in found) >= 3
    assert all(r.raw == r.features and r.made == r.scaled for r in found)
