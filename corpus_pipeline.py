"""Turn raw documents into packed training sequences, in five stages.

Each stage takes (spark, documents, folder of the tables) and works on all that the one before kept. ``run`` stores
every stage's result in the shared folder and reads it back for the next, so a lost executor costs one stage's tasks.

Defined results: all stages take NULL texts and sources, repeated rows, further columns and empty tables, by the rules
of the operators they call. Documents without an ID are never near duplicates, so they stay. Rows that share an ID are
judged by it together; of rows that also share their text one stays. ``n_chars`` is brought up to date where it exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import line_dedup, minhash_dedup, quality_classifier, sequence_packing, source_mixing
from cohortlens.llm.queries import MAX_REPEATS, QUALITY_THRESHOLD, SOURCE_SHARE, SOURCE_WEIGHTS, tokenizer_file
from cohortlens.session import cut_lineage


def keep_good_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = quality_classifier.train(documents, labels)
    scored = quality_classifier.score_quality(documents, model, score="__score")
    return scored.where(F.col("__score") >= QUALITY_THRESHOLD).select(*_columns(documents))


def delete_repeated_lines(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents without later copies of repeated line runs; those that held nothing else go."""
    measured = documents.withColumn("__length", F.coalesce(F.char_length("text"), F.lit(0)))
    rest = line_dedup.delete_repeated_runs(measured)
    emptied = (F.coalesce("text", F.lit("")) == "") & (F.col("__length") > 0)
    rest = rest.where(~emptied).drop("__length")
    return rest.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), F.col("n_chars"))) if "n_chars" in rest.columns else rest


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    found = minhash_dedup.near_duplicate_documents(documents)
    gone = found.where("NOT kept").select("doc_id")
    return documents.join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*_columns(documents))


def mix_to_weights(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's target asks for."""
    return source_mixing.mix_sources(documents, weights=SOURCE_WEIGHTS, share=SOURCE_SHARE, max_repeats=MAX_REPEATS)


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Token pieces with the sequence and the place that each belongs to."""
    return sequence_packing.pack_documents(documents, tokenizer_file())


def _columns(documents: DataFrame) -> list:
    return [F.col(f"`{c}`") for c in documents.columns]


STAGES = [
    ("quality", keep_good_documents),
    ("line dedup", delete_repeated_lines),
    ("near-duplicate documents", keep_one_of_each_group),
    ("source mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    documents = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        documents = cut_lineage(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
