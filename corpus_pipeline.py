"""From landed documents to packed training sequences: filter, deduplicate, mix and pack."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricecast.llm.mixing import mix_sources
from pricecast.llm.packing import pack_sequences
from pricecast.llm.simhash import drop_near_duplicates
from pricecast.llm.staging import stage
from pricecast.llm.toxicity import drop_toxic
from pricecast.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labels does not find toxic."""
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents replicated towards even sources, in random order."""
    return mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the documents in sequences of up to 2048."""
    return pack_sequences(docs)


STAGES = [("toxicity", without_toxic), ("near-duplicates", without_near_duplicates), ("mixing", mixed), ("packing", packed)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; each one's result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, function in STAGES[:-1]:
        docs = stage(function(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
