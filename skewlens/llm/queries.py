"""Each operator applied to a folder of tables, with production parameters.

Digests stand for outputs that are too large to compare: whole texts, token
ids and the like.  Tokenizer files are read from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewlens.llm import language, licenses, merkle, mixing, packing, periods, pieces, quality_model, rules, simhash, token_files, url_templates
from skewlens.llm.documents import read, stored
from skewlens.session import checkpoint_dir


def tokenizer_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def fold(folds: int):
    """Documents are dealt into folds by a checksum of their id; one fold is held out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merkle fingerprints of every document and of an edited version of it."""
    return merkle.fingerprint_edits(read(spark, base_dir, "documents"))


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.scan(read(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return placed_pieces(read(spark, base_dir, "documents"))


def placed_pieces(docs: DataFrame) -> DataFrame:
    tokens = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json").decode())
    return packing.pack(tokens.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash of every document and the group of near duplicates it belongs to."""
    groups = simhash.near_duplicates(read(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def piece_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to."""
    encoded = pieces.encode_documents(read(spark, base_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Form statistics of every document and whether base rules and learned rules keep it."""
    judged = rules.judge(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages to fetch, by stated rules and by path templates learned from them."""
    return url_templates.judge(read(spark, base_dir, "pages"))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document; a third of the documents is held out of training."""
    docs = read(spark, base_dir, "documents")
    held_out = fold(3) == 1
    predicted = language.identify(docs, language.train(docs.where(~F.coalesce(held_out, F.lit(False)))))
    return predicted.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes all documents to token files and returns where each one lies in them, as read back."""
    import uuid

    path = f"{checkpoint_dir(spark).rstrip('/')}/token-files/{uuid.uuid4().hex}"
    token_files.write_token_files(read(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json").decode(), path)
    return token_files.read_token_files(spark.read.parquet(path)).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The probability that each document is good; a fifth of the documents is held out of training."""
    docs = read(spark, base_dir, "documents")
    held_out = F.coalesce(fold(5) == 0, F.lit(False))
    model = quality_model.fit(docs, read(spark, base_dir, "labels").where(~held_out))
    return quality_model.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, and when it first does."""
    order = stored(mixing.mix(read(spark, base_dir, "documents")))
    return order.groupBy("row", "doc_id", "size", "source_size", "target").agg(F.sum("words").alias("taken"), F.min("moment").alias("first_moment")).drop("row")


def run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document: their number, the one with the most periods, and digests of all runs and of the text without repeats."""
    found = periods.find_runs(docs)
    best = F.array_max(F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("times"), (-r["start"]).alias("start"), (-r["period"]).alias("period"),
                                                              r["length"].alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), "best.length", (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.when(lines != "", F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
