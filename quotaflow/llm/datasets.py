"""The training-data operators over the tables of a data folder.

Each function reads its whole table, applies one operator with production
settings and returns a result per row: what was decided, with digests in place
of long texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.llm import (
    archives,
    decontaminate,
    language_model,
    licences,
    line_dedup,
    near_duplicates,
    neighbour_graph,
    packing,
    passages,
    periodic_runs,
    perspectives,
    prefix_trie,
    quality,
)
from quotaflow.llm.storage import new_folder, stored


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back, and return each page's record without its payload."""
    archives.register(spark)
    folder, prefix = new_folder(spark, "archives"), "urn:page:"
    pages = read(spark, data_dir, "pages").select(
        "page_id",
        F.concat(F.lit(prefix), F.col("page_id").cast("string")).alias("record_id"),
        F.col("url").alias("target_uri"),
        F.encode("html", "UTF-8").alias("payload"),
    )
    archives.mark_revisits(pages, newest="page_id").drop("page_id").write.format("warc").mode("append").save(folder)
    headers = "record_id string, record_type string, payload_digest string, refers_to string, payload_length long"
    records = spark.read.format("warc").schema(headers).load(folder)
    page_id = lambda name: F.substring(name, len(prefix) + 1, 20).cast("long")
    return records.where(F.col("record_type").isin("response", "revisit")).select(
        page_id("record_id").alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        page_id("refers_to").alias("refers_to"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many lines it had and lost, and the digest of what is left."""
    docs = read(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kept = line_dedup.drop_lines(
        docs.withColumn("n_lines", (F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1).cast("long")),
        line_dedup.line_bitmaps(docs),
    )
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per piece of a document's tokens, its place in a training sequence and the checksum of its ids."""
    pieces = packing.token_pieces(read(spark, data_dir, "documents"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its repetition counts, its distances from its language, and whether it is kept."""
    docs = read(spark, data_dir, "documents")
    return quality.verdicts(docs, quality.language_references(docs))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence that a document's text grants or names, with its place in the text."""
    return licences.scan(read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the place and size of each overlap."""
    return decontaminate.benchmark_overlaps(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its group of near duplicates and whether it is the one that stays."""
    groups = near_duplicates.near_duplicates(read(spark, data_dir, "documents"), shingle_words=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share passages of 50 words or more with others, with the places of these."""
    return passages.repeated_passages(read(spark, data_dir, "documents"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its log probability under a model of nine tenths of the documents, picked by a checksum."""
    docs = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    training = language_model.train(docs.where(~held_out))
    return language_model.score(docs, training).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(training.model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dialogue as a chat example from each speaker's side."""
    return perspectives.rotate(read(spark, data_dir, "conversations"))


def run_summaries(docs: DataFrame) -> DataFrame:
    """Per document, its longest periodic run, and digests of all runs and of the text with one period left of each."""
    field = lambda name: F.col(f"longest.{name}")
    line = lambda run: F.concat_ws(",", run.start, run.length, run.period)
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run.length, -run.start, -run.period, run.alias("run"))))
    return (
        periodic_runs.periodic_runs(docs)
        .withColumn("longest", longest["run"])
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            field("start").alias("start"),
            field("length").alias("length"),
            field("period").alias("period"),
            F.floor(1000 * field("length") / field("period")).alias("exponent_milli"),
            F.sha2(F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
            F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
        )
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of the ids of each node, from rows sorted by node and id."""
    current, digest = None, None
    done: list[tuple[bytes, str]] = []
    for batch in batches:
        for node, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if node == current:
                digest.update(b",%d" % conv_id)
            else:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = node, hashlib.sha256(b"%d" % conv_id)
        yield pa.record_batch([pa.array([row[i] for row in done], kind) for i, kind in ((0, pa.binary()), (1, pa.string()))], ["node", "ends"])
        done.clear()
    if digest:
        yield pa.record_batch([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends"])


def trie_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per beginning that conversations share, its members and children, what keeping it once saves, and a digest of who ends there."""
    keys = stored(prefix_trie.sequences(turns, conversations), "conversation-keys")
    ends = keys.select(F.unhex(F.md5("turns")).alias("node"), "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    return (
        prefix_trie.prefix_trie(keys)
        .join(ends.mapInArrow(_digests, "node binary, ends string"), "node", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            F.col("saved_chars").alias("saved_tokens"),
            F.coalesce("ends", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
        )
    )


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every row whose id is divisible by 100."""
    vectors = read(spark, data_dir, "embeddings")
    return neighbour_graph.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
