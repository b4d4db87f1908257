"""Fingerprints of documents, and how alike they stay when half of a text changes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.llm.hashing import spans, text_buffers
from visitlens.llm.rare_features import LEVELS, as_text, digests, level_counts, likeness, rarity_ranks

RANGE_BYTES = 8 << 20
#: Characters of a range whose digests are held at once.
PART_CHARS = 1 << 18
RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def corpus_ranks(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How rare each level of entropy is among all windows of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(LEVELS + 1, np.int64)
        for batch in batches:
            sums += level_counts(*text_buffers(batch.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS + 1)), pa.array(sums)], names=["level", "n"])

    rows = docs.select(text).mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(LEVELS + 1, np.int64)
    for row in rows:
        counts[row.level] = row.n
    return rarity_ranks(counts)


def fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Adds the fingerprint of each text; null counts as empty, and equal texts have equal fingerprints."""
    ranks = docs.sparkSession.sparkContext.broadcast(corpus_ranks(docs, text))

    @F.pandas_udf("string")
    def digest(texts: pd.Series) -> pd.Series:
        return pd.Series([as_text(x) for x in digests(*text_buffers(pa.array(texts, pa.string())), ranks.value)])

    return docs.withColumn(name, digest(text))


def in_ranges(docs: DataFrame) -> DataFrame:
    """Adds ``range``: documents near in doc_id share one, about ``RANGE_BYTES`` of text each."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = size // RANGE_BYTES + 1
    steps = [i / ranges for i in range(1, ranges)]
    bounds = docs.approxQuantile("doc_id", steps, 0.1 / ranges) if steps else []
    return docs.withColumn("range", bounds_below(F.coalesce("doc_id", F.lit(-(1 << 63))), bounds))


def bounds_below(value: Column, bounds: list[float]) -> Column:
    """How many of the sorted bounds are not above the value, by binary search."""
    if not bounds:
        return F.lit(0)
    held = F.array(*map(F.lit, bounds))
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(held, n + step - 1) <= value, n + step).otherwise(n))


def edited_likeness(docs: DataFrame) -> DataFrame:
    """Compares each text's fingerprint with that of an edited text and of the next document.

    The next document is the one with the next smaller doc_id (an integer), after the smallest the
    largest; the edited text has its second half replaced by as much of the next document's
    beginning.  Null texts count as empty; rows without doc_id come last, rows with the same doc_id
    in order of text; a single document is its own next one."""
    docs = in_ranges(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")))
    ranks = docs.sparkSession.sparkContext.broadcast(corpus_ranks(docs))
    # The largest doc_ids are found without the texts, so that no text but the heads is sorted or held for them.
    tops = docs.groupBy("range").agg(F.max("doc_id").alias("top"))
    heads = (docs.join(F.broadcast(tops), "range").where(F.col("doc_id").eqNullSafe(F.col("top")))
             .groupBy("range").agg(F.max("text").alias("head")))
    # One short row for each range is put in order, not the texts.
    order = Window.orderBy("range")
    around = tops.select(
        "range", F.coalesce(F.lag("range").over(order), F.max("range").over(Window.partitionBy(F.lit(0)))).alias("following"))
    following = around.join(heads.toDF("following", "head"), "following").select(F.col("range").alias("place"), "head")

    def compare(table: pa.Table, head: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "descending"), ("text", "descending")])
        texts = [*table["text"].to_pylist(), *head["head"].to_pylist()[:1]]
        parts = []
        for low, high in spans(np.cumsum([0, *map(len, texts[:-1])]), PART_CHARS):
            some = texts[low:high + 1]
            edited = [x[:len(x) - len(x) // 2] + y[:len(x) // 2] for x, y in zip(some, some[1:], strict=False)]
            own = digests(*text_buffers(pa.array(some, pa.large_string())), ranks.value)
            other = digests(*text_buffers(pa.array(edited, pa.large_string())), ranks.value)
            parts.append(pa.table({
                "doc_id": table["doc_id"][low:high], "n_chars": pa.array([len(x) for x in some[:-1]], pa.int64()),
                "edited_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in edited],
                "fingerprint": [as_text(x) for x in own[:-1]], "edited_fingerprint": [as_text(x) for x in other],
                "near_edited": [likeness(x, y) for x, y in zip(own, other, strict=False)],
                "near_next": [likeness(x, y) for x, y in zip(own, own[1:], strict=False)]}))
        return pa.concat_tables(parts)

    return docs.groupBy("range").cogroup(following.groupBy("place")).applyInArrow(compare, RESULT)


def fingerprint_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their half-replaced texts, with their likeness."""
    return edited_likeness(spark.read.parquet(f"{tables_dir}/documents.parquet"))
