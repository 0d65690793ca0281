"""Turn a folder's raw documents into packed training sequences.

    from corpus_pipeline import run
    run(spark, "s3a://bucket/corpus").write.parquet("s3a://bucket/sequences")

Each stage works on what the one before it kept, and its result is written
before the next one reads it. All stages but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.llm import decontaminate, line_dedup, near_duplicates, packing, quality
from quotaflow.llm.storage import stored


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that read like prose of their language and don't repeat themselves."""
    return quality.keep_good(docs, quality.language_references(docs))


def unique_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that many of them share; one document keeps each such line."""
    kept = line_dedup.drop_lines(docs, line_dedup.line_bitmaps(docs), count="_dropped").drop("_dropped")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def unique_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id."""
    groups = near_duplicates.near_duplicates(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return docs.join(decontaminate.benchmark_overlaps(docs, benchmark).select("doc_id"), "doc_id", "left_anti")


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of a document's tokens in a training sequence."""
    pieces = packing.token_pieces(docs)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


STAGES = [
    ("quality rules", good_quality),
    ("line de-duplication", unique_lines),
    ("near-duplicate removal", unique_documents),
    ("benchmark decontamination", uncontaminated),
    ("sequence packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
