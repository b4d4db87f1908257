"""Exact token totals for every context limit."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.llm.token_pieces import WordEncoder, vocabulary_path


def encoded_lengths(docs: DataFrame, by: str, text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """The number of token ids of each text (null: 0), beside the column ``by``."""
    with open(vocabulary or vocabulary_path(), "rb") as file:
        encoder = docs.sparkSession.sparkContext.broadcast(WordEncoder(file.read()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder.value
        for batch in batches:
            sizes = [len(encode(x.as_py() or "")) // 4 for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64())], names=[by, "tokens"])

    return docs.select(by, text).mapInArrow(count, f"`{by}` {docs.schema[by].dataType.simpleString()}, tokens long")


def length_histogram(docs: DataFrame, by: str = "source", text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """One row for each group and encoded length that occurs in it.

    ``documents`` have this length.  Taken as a context limit, the length leaves
    ``documents_within`` whole (``share_within`` of the group: the length is that quantile) and
    ``tokens_truncated`` tokens in total when longer documents are cut to it; ``tokens_within``
    is the total of those that fit.  Documents are summed up by length first, so what is sorted
    has one row a length, however many documents share a group.  Null groups are one group."""
    lengths = encoded_lengths(docs, by, text, vocabulary).groupBy(by, "tokens").agg(F.count("*").alias("documents"))
    longer = Window.partitionBy(by).orderBy(F.desc("tokens")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(by)
    mass = F.col("tokens") * F.col("documents")
    sums = lengths.select(
        "*", F.coalesce(F.sum("documents").over(longer), F.lit(0)).alias("beyond"),
        F.coalesce(F.sum(mass).over(longer), F.lit(0)).alias("tokens_beyond"),
        F.sum("documents").over(whole).alias("all_documents"), F.sum(mass).over(whole).alias("all_tokens"))
    return sums.selectExpr(
        f"`{by}`", "tokens", "documents", "all_documents - beyond as documents_within",
        "(all_documents - beyond) / all_documents as share_within", "all_tokens - tokens_beyond as tokens_within",
        "all_tokens - tokens_beyond + beyond * tokens as tokens_truncated")


def token_lengths_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals of each source's documents for every context limit."""
    return length_histogram(spark.read.parquet(f"{tables_dir}/documents.parquet"))
