"""Quality of documents from good and bad lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.hashing import spans, text_buffers
from visitlens.llm.line_model import LineModel, line_features

#: Labelled documents that the model is fitted to, at most; chosen by a hash of their number.
TRAINING_DOCUMENTS = 6_000
#: Rows by which the model is judged, never learned from.
HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"
GOOD_SCORE = 0.3


def fit_quality_model(labelled: DataFrame, text: str = "text", label: str = "quality",
                      training_documents: int = TRAINING_DOCUMENTS, key: str = "doc_id") -> LineModel:
    """Fit to at most ``training_documents`` rows; null labels are left out, null texts count as empty.

    Rows are chosen by a hash of ``key``, so a text that many of them share has its usual part in the sample.

    Features are made by the tasks; the driver gets some numbers a line of the sample.  Without
    any labelled row every score is one half."""
    labelled = labelled.where(F.col(label).isNotNull())
    share = min(1.0, training_documents / max(1, labelled.count()))
    place = F.pmod(F.xxhash64(key, F.lit(7)), F.lit(1 << 40))
    # Some more than wanted pass, and those with the smallest hashes are taken.
    sample = labelled.withColumn("place", place).where(F.col("place") <= 1.1 * share * (1 << 40))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made, sizes, lines = line_features(*text_buffers(batch.column(0)))
            made = np.hstack((made, sizes[:, None])).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [pa.array([made[a:b].tobytes() for a, b in zip(lines[:-1], lines[1:], strict=True)], pa.binary()),
                 batch.column(1), batch.column(2)], names=["lines", "label", "place"])

    rows = (sample.select(text, F.col(label).cast("long"), "place").mapInArrow(features, "lines binary, label long, place long")
            .orderBy("place").limit(training_documents).toArrow())
    model = LineModel()
    if not rows.num_rows:
        return model
    texts = [np.frombuffer(x.as_buffer(), np.float32).reshape(-1, len(model.weights) + 1) for x in rows["lines"]]
    lines = np.concatenate(([0], np.cumsum([len(x) for x in texts])))
    made = np.concatenate(texts).astype(float)
    return model.fit(made[:, :-1], made[:, -1], lines, rows["label"].to_numpy())


def score_quality(docs: DataFrame, model: LineModel, text: str = "text", name: str = "score") -> DataFrame:
    """Adds a score from 0 to 1 for every row; null and empty texts get that of an empty line."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        data, offsets = text_buffers(pa.array(texts, pa.string()))
        out = [np.zeros(0)]
        for low, high in spans(offsets):
            at = offsets[low:high + 1]
            out.append(sent.value.text_scores(*line_features(data[at[0]:at[-1]], at - at[0])))
        return pd.Series(np.concatenate(out))

    return docs.withColumn(name, score(text))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "quality")
    model = fit_quality_model(docs.where(f"not ({HELD_OUT})").join(labels, "doc_id"))
    return score_quality(docs, model).selectExpr(
        "doc_id", f"{HELD_OUT} as held_out", "score", f"cast(score >= {GOOD_SCORE} as int) as predicted")
