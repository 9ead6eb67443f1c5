"""Corpus jobs over landed tables; each function takes ``(spark, data_dir)`` and returns a DataFrame."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pricecast.llm import (divergence, embedding_dedup, merkle, mixing, packing, quality, sharding, simhash, token_files, token_rollups,
                           toxicity, vector_search, warc)
from pricecast.llm.staging import stage
from pricecast.session import new_run_dir
from pricecast.sources.tables import read_table


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of up to 2048 tokens, one row per piece."""
    pieces = packing.pack_sequences(read_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
                         "context", "step_group")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible shuffle of all documents into 40 shards whose row counts differ by one at most."""
    placed = sharding.shard_documents(read_table(spark, data_dir, "documents"), n_shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of all documents by source, language and tokenizer version, kept up to date by batches of signed changes.

    Documents labelled toxic are withdrawn for review, come back without a count,
    and are then revised to their count, so the totals equal a full recount.
    """
    counts = stage(token_rollups.count_documents(read_table(spark, data_dir, "documents"), "byte_bpe_50k"), "document-counts")
    toxic = read_table(spark, data_dir, "labels").where("toxic = 1").select("doc_id")
    reviewed = stage(counts.join(toxic, "doc_id", "left_semi"), "reviewed-counts")
    uncounted = reviewed.withColumn("n_tokens", F.lit(None).cast("bigint"))
    path = new_run_dir(spark, "token-rollup")
    token_rollups.commit_batch(token_rollups.signed_changes(None, counts), path, "landed")
    token_rollups.commit_batch(token_rollups.signed_changes(reviewed, None), path, "toxic withdrawn")
    token_rollups.commit_batch(token_rollups.signed_changes(None, uncounted), path, "put back")
    token_rollups.commit_batch(token_rollups.signed_changes(uncounted, reviewed), path, "counts revised")
    return token_rollups.token_totals(spark, path)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, replicated so that small sources weigh more, in random order."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings joined by cosines of 0.95 or more."""
    return embedding_dedup.near_vectors(read_table(spark, data_dir, "embeddings"))


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' token ids written to searchable compressed files and read back."""
    folder = new_run_dir(spark, "token-files")
    files = token_files.write_token_files(read_table(spark, data_dir, "documents"), folder)
    return token_files.read_token_files(files, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in 3 bits or fewer along a chain of links."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "kept")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All web pages written to dictionary-compressed archives, repeated pages as references, and read back."""
    folder = new_run_dir(spark, "archives")
    files = warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(files, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; ``held_out`` marks the other fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def best_matching_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others, on components scaled to integers."""
    points = vector_search.quantized(read_table(spark, data_dir, "embeddings"))
    return vector_search.largest_inner_products(points, points.where("vec_id % 50 = 0"), k=5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels; ``held_out`` marks the other third."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_table(spark, data_dir, "documents")
    measured = stage(docs.select("doc_id", quality.statistics("text").alias("stats")), "text-statistics")
    model = quality.train(measured, read_table(spark, data_dir, "labels").where(~held_out))
    return (measured.select("doc_id", held_out.alias("held_out"), quality.quality("stats", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def diverging_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the words of each source are from the other sources of its language, and its ten most telling words."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents"))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash tree of all documents, with proofs for each.

    As a drill, every fifth document or so is checked as if its text had lost its
    capitals; its proof fails unless it has none.
    """
    drilled = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return merkle.manifest(read_table(spark, data_dir, "documents"), drilled)
