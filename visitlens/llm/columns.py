"""Keeping the columns of documents apart from those that operators add."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS = ("doc_id", "text")


def set_aside(docs: DataFrame) -> DataFrame:
    """(doc_id, text, others): all other columns in one struct, where no new column can meet them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in KEYS]
    return docs.select(*KEYS, F.struct(*others or [F.lit(0).alias("nothing")]).alias("others"))


def taken_back(columns: list[str]) -> list[Column]:
    """The columns of the documents that ``set_aside`` got, in their order."""
    return [F.col(c) if c in KEYS else F.col("others").getField(c).alias(c) for c in columns]
