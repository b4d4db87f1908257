"""Which sources of a language use words unlike the others.

Each task sorts pointers to the word starts of its texts; runs of equal words give occurrences and
documents.  Spark sums these up, keeps the terms that enough documents hold, and compares the
sources' shares of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.llm.hashing import spans, text_buffers
from visitlens.llm.shared_files import written
from visitlens.llm.term_sort import count_terms

#: A language keeps the terms that so many of its documents hold.
LEAST_DOCUMENTS = 10
#: A share of 1 in parts.
SHARE_PARTS = 1_000_000_000
TOP_TERMS = 10
#: Text that is sorted at once.
SLICE_BYTES = 1 << 23


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, occurrences, documents) of whole texts; ``docs`` has lang, source and text without nulls."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = pa.StructArray.from_arrays([batch.column(0), batch.column(1)], names=["lang", "source"]).to_pylist()
            number: dict[tuple[str, str], int] = {}
            group = np.array([number.setdefault((x["lang"], x["source"]), len(number)) for x in pairs], np.int64)
            langs, sources = (pa.array([x[i] for x in number], pa.string()) for i in (0, 1))
            data, offsets = text_buffers(batch.column(2))
            for low, high in spans(offsets, SLICE_BYTES):
                at = offsets[low:high + 1]
                term, own, n, documents = count_terms(data[at[0]:at[-1]], at - at[0], group[low:high])
                yield pa.RecordBatch.from_arrays([langs.take(pa.array(own)), sources.take(pa.array(own)), term, pa.array(n), pa.array(documents)],
                                                 names=["lang", "source", "term", "occurrences", "documents"])

    counted = docs.select("lang", "source", "text").mapInArrow(
        count, "lang string, source string, term string, occurrences long, documents long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents"))


def audit_sources(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """(lang, source, part, item, value, rank): how far each source's words are from the others' of its language.

    A source's share of a kept term, smoothed and in parts of a billion, is compared with another's by
    the squared difference over the sum.  Part ``pair`` sums this over all kept terms, for each other
    source of the language; part ``term`` lists the terms that the source has most in excess of its
    language.  A null text, language or source counts as an empty one.  A language without kept terms
    has pairs with value 0 and no terms.  Every row of ``docs`` is a document, repeated ones too."""
    filled = docs.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    by_term = (term_counts(filled).groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.map_from_entries(F.collect_list(F.struct("source", "occurrences"))).alias("held"))
        .where(F.col("documents") >= LEAST_DOCUMENTS))
    kept = written(by_term.select("lang", "term", "held"))

    totals = kept.select("lang", F.explode("held").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    vocabulary = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    sources = (filled.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
               .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", F.coalesce("n", F.lit(0)).alias("n")))).alias("sources"))
               .join(vocabulary, "lang", "left").select("lang", "sources", F.coalesce("terms", F.lit(0)).alias("terms")))
    sources = written(sources)

    def share(n, total):
        """In exact arithmetic, whatever the size of the corpus."""
        parts = F.lit(SHARE_PARTS).cast("decimal(10,0)") * (n + 2).cast("decimal(19,0)")
        return F.expr("1L") + F.call_function("div", parts, (total + 2 * F.col("terms")).cast("decimal(20,0)"))

    difference = "(p - q) * (p - q) div (p + q)"
    in_source = F.transform("sources", lambda x: share(F.coalesce(F.col("held")[x["source"]], F.lit(0)), x["n"]))
    all_held = F.aggregate(F.map_values("held"), F.lit(0).cast("long"), lambda a, b: a + b)
    all_total = F.aggregate("sources", F.lit(0).cast("long"), lambda a, x: a + x["n"])
    shares = kept.join(sources, "lang").select("lang", "term", "held", F.transform("sources", lambda x: x["source"]).alias("names"),
                                               in_source.alias("shares"), share(all_held, all_total).alias("whole"))

    one = shares.select("lang", "shares", F.posexplode("shares").alias("a", "p"))
    two = one.select("lang", "a", "p", F.posexplode(F.slice("shares", F.col("a") + 2, F.size("shares"))).alias("b", "q"))
    sums = two.groupBy("lang", "a", (F.col("a") + F.col("b") + 1).alias("b")).agg(F.sum(F.expr(difference)).alias("value"))
    ways = sums.select("lang", F.explode(F.array(F.struct("a", "b", "value"), F.struct(
        F.col("b").alias("a"), F.col("a").alias("b"), "value"))).alias("way")).select("lang", "way.*")
    every = sources.select("lang", F.col("sources.source").alias("names"), F.posexplode("sources.source").alias("a", "source"))
    every = every.select("lang", "a", "source", F.posexplode("names").alias("b", "item")).where("a != b")
    pairs = every.join(ways, ["lang", "a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("long").alias("value"))

    terms = (shares.select("lang", "term", "held", F.col("whole").alias("q"), F.explode(F.arrays_zip("names", "shares")).alias("own"))
             .select("lang", F.col("own.names").alias("source"), F.lit("term").alias("part"), F.col("term").alias("item"), "held",
                     F.col("own.shares").alias("p"), "q")
             .where("held[source] > 0 and p > q").select("lang", "source", "part", "item", F.expr(difference).alias("value")))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(best))
            .unionByName(terms.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= TOP_TERMS)))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences in word use between the sources of each language."""
    return audit_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
