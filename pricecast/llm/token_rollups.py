"""Token totals that are kept up to date by signed changes instead of recounting."""
from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pricecast.llm.staging import stage
from pricecast.llm.tokens import default_tokenizer, encoder
from pricecast.session import path_exists

KEYS = ["source", "lang", "tokenizer"]
ROLLUP = "source string, lang string, tokenizer string, documents bigint, tokens bigint, batch_id string, commit_id string, commit_rows bigint"


def token_count(text: str, tokenizer: str | None = None) -> Column:
    """Number of tokens in the text column ``text``; null has none."""
    path = tokenizer or default_tokenizer()

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([len(ids) for ids in encoder(path).encode(texts)], dtype="int64")

    return count(F.col(text))


def count_documents(docs: DataFrame, version: str, tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer`` (the ``version`` name) and ``n_tokens`` of every document."""
    return docs.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), token_count("text", tokenizer).alias("n_tokens"))


def signed_changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Changes between two tables of document counts: ``sign`` -1 for rows that went, 1 for rows that came.

    A revised count is both. Unchanged rows cancel out, repeated rows one by one.
    Either table may be missing.
    """
    if before is None or after is None:
        return (after if before is None else before).withColumn("sign", F.lit(1 if before is None else -1))
    return before.exceptAll(after).withColumn("sign", F.lit(-1)).unionByName(after.exceptAll(before).withColumn("sign", F.lit(1)))


def _committed(spark: SparkSession, path: str) -> DataFrame:
    """Rows of one complete commit per batch, the first by commit_id."""
    rows = spark.read.schema(ROLLUP).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], ROLLUP)
    whole = (rows.groupBy("batch_id", "commit_id").agg(F.count("*").alias("n"), F.max("commit_rows").alias("commit_rows"))
             .where("n = commit_rows").groupBy("batch_id").agg(F.min("commit_id").alias("commit_id")))
    return rows.join(whole, ["batch_id", "commit_id"], "left_semi")


def commit_batch(changes: DataFrame, path: str, batch_id: str) -> bool:
    """Add the totals of ``changes`` (``source``, ``lang``, ``tokenizer``, ``n_tokens``, ``sign``) to the rollup at ``path``.

    A batch counts once: if ``batch_id`` is there already, nothing happens and the
    result is False. Rows carry the size of their commit, so a write that broke off
    is never read and the batch can be sent again; of two commits at the same time
    one counts. Null sources and languages are groups of their own; null counts
    add a document without tokens; a batch without changes is recorded too.
    """
    spark = changes.sparkSession
    if _committed(spark, path).where(F.col("batch_id") == batch_id).limit(1).count():
        return False
    totals = (changes.groupBy(*KEYS).agg(F.sum("sign").cast("long").alias("documents"),
                                         F.sum(F.col("sign") * F.coalesce("n_tokens", F.lit(0))).cast("long").alias("tokens")))
    totals = totals.unionByName(spark.range(1).select(*[F.lit(None).cast("string").alias(k) for k in KEYS],
                                                      F.lit(0).cast("long").alias("documents"), F.lit(0).cast("long").alias("tokens")))
    totals = stage(totals, "batch-totals")
    (totals.withColumns({"batch_id": F.lit(batch_id), "commit_id": F.lit(uuid.uuid4().hex), "commit_rows": F.lit(totals.count())})
     .write.mode("append").parquet(path))
    return True


def token_totals(spark: SparkSession, path: str) -> DataFrame:
    """Current ``documents`` and ``tokens`` by source, language and tokenizer version; groups without documents are left out."""
    return (_committed(spark, path).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents != 0 or tokens != 0"))
