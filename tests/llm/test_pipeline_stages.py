"""What the pipeline's filtering stages keep, drop and leave as it was.

All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from visitlens.llm.copied_passages import remove_copied_passages, without_copied_passages
from visitlens.llm.decontamination import remove_contaminated
from visitlens.llm.language_id import keep_identified
from visitlens.llm.near_duplicates import without_near_duplicates

#: Names that the stages use for columns of their own.
OWN = ("n_words", "n_removed", "block", "score", "held", "lang_pred", "found_items", "found_spans", "others", "kept", "component_id")
SCHEMA = "doc_id LONG, text STRING, lang STRING, n_chars LONG, " + ", ".join(f"{c} STRING" for c in OWN)


def sentence(rng: random.Random, letters: str, n: int) -> str:
    words = ["".join(random.Random(f"{letters}{i}").choices(letters, k=2 + i % 6)) for i in range(60)]
    return " ".join(rng.choice(words) for _ in range(n))


def documents(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, "abcdeghi" if i % 2 else "nopqrstu", 40), "x" if i % 2 else "y") for i in range(60)]
    rows += [(100, sentence(rng, "жзийклмн", 40), None), (101, None, "x"), (102, "", "x"), (103, "12 + 34", "x")]
    return spark.createDataFrame([(*r, -1, *(f"{c} of {r[0]}" for c in OWN)) for r in rows], SCHEMA)


def test_languages_that_were_not_learned_go(spark):
    docs = documents(spark)
    kept = keep_identified(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect()) == sorted(docs.where("doc_id < 60").collect())


def test_without_any_language_all_lettered_texts_stay(spark):
    kept = keep_identified(documents(spark).withColumn("lang", F.lit(None).cast("string")))
    assert sorted(r.doc_id for r in kept.collect()) == [*range(60), 100]


@pytest.mark.parametrize("stage", ["passages", "benchmark", "near duplicates"])
def test_columns_stay(spark, stage):
    docs = documents(spark)
    benchmark = spark.createDataFrame([("q", docs.where("doc_id = 7").first().text)], "item_id STRING, text STRING")
    apply = {"passages": without_copied_passages, "near duplicates": without_near_duplicates,
             "benchmark": lambda d: remove_contaminated(d, benchmark)}[stage]
    got = {r.doc_id: r for r in apply(docs).collect()}
    assert apply(docs).columns == docs.columns
    assert set(got) == {r.doc_id for r in docs.collect()} - ({7} if stage == "benchmark" else set())
    for r in docs.where("doc_id < 60").collect():
        if r.doc_id in got:
            want = r.asDict() | ({"n_chars": len(r.text)} if stage == "passages" else {})
            assert got[r.doc_id].asDict() == want
    assert apply(docs.limit(0)).count() == 0


def test_removed_passages_keep_other_columns(spark):
    docs = documents(spark)
    out = remove_copied_passages(docs)
    assert set(out.columns) == set(docs.columns) and {r.block for r in out.collect()} == {r.block for r in docs.collect()}
