"""The operators applied to whole tables: each job takes (spark, folder of the tables).

A job passes its tables through one operator with production settings and derives the columns it
returns from what the operator gives.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import (
    byte_bpe,
    collision_search,
    line_dedup,
    minhash_dedup,
    quality_classifier,
    sequence_packing,
    source_mixing,
    suffix_tree_lm,
    url_filter,
    vector_dedup,
    whitening,
)

# Host, path and verdict of each rule.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
SOURCE_WEIGHTS = (5, 2, 1)
SOURCE_SHARE = 1.5
MAX_REPEATS = 2.0
QUALITY_THRESHOLD = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of every document when sources are mixed by weight to 1.5 times all words."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "source")
    mixed = source_mixing.sample_copies(
        documents, weights=SOURCE_WEIGHTS, share=SOURCE_SHARE, max_repeats=MAX_REPEATS
    )
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).drop("url")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its tokens."""

    def checksum(pieces: DataFrame) -> DataFrame:
        return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")

    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return sequence_packing.pack_documents(documents, tokenizer_file(), payload=checksum)


def _id_remainder(column: str, divisor: int) -> Column:
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(divisor))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from labels of four fifths of them."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_classifier.train(documents, labels.where(_id_remainder("doc_id", 5) != 0))
    scored = quality_classifier.score_quality(documents, model)
    return scored.select(
        "doc_id",
        (_id_remainder("doc_id", 5) == 0).alias("held_out"),
        "score",
        F.when(F.col("score") >= QUALITY_THRESHOLD, 1).otherwise(0).alias("predicted"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors, by cosine, of every fiftieth vector."""
    embeddings = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return collision_search.nearest_neighbours(embeddings, F.col("vec_id") % 50 == 0, k=5)


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links, component and whether it is kept, for every vector, at a cosine of 0.95 or more."""
    embeddings = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return vector_dedup.near_duplicate_vectors(embeddings, threshold=0.95)


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shingles, component and whether it is kept, for every document, at a similarity of 0.75 or more."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return minhash_dedup.near_duplicate_documents(documents, percent=75)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of 50 words or more that an earlier document or line has already."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.delete_repeated_runs(documents, min_words=line_dedup.MIN_WORDS)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every text under a language model learned from six sevenths of them."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    scored = suffix_tree_lm.score_texts(documents, _id_remainder("doc_id", 7) != 2)
    return scored.withColumn("trains", ~F.col("trains")).withColumnRenamed("trains", "held_out")


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of byte-level BPE tokens of every text, with digests of the token IDs and of the text decoded from them."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    restored = byte_bpe.decode_texts(byte_bpe.encode_texts(documents, ranks_file()), ranks_file())
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return restored.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's coordinates along the four leading components, a row for each."""
    embeddings = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    coordinates = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "found")
    return whitening.whiten_vectors(embeddings, components=4).select("*", coordinates).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", F.col("deviation").try_cast("long").alias("deviation"),
        F.col("found.whitened").alias("whitened"), F.col("found.explained").alias("explained"), "identity_error",
    )
