"""Mixing sources: targets worked by repeated sharing, and what any draw must hold to.

All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from visitlens.llm.source_mixing import draw_copies, mixed_documents, source_targets

SCHEMA = "doc_id LONG, text STRING, source STRING, size STRING, target STRING, copies STRING"


def shared_out(sizes: dict[str | None, int], weights, most: int) -> dict[str | None, float]:
    """Targets by sharing, cutting at the end of each source, and sharing the excess again."""
    names = sorted(sizes, key=lambda x: (x is None, (x or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full: dict[str | None, float] = {}
    while True:
        rest = sum(sizes.values()) - sum(full.values())
        open_ = [s for s in names if s not in full]
        share = {s: rest * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = [s for s in open_ if share[s] > most * sizes[s]]
        if not over:
            return full | share
        full |= {s: most * sizes[s] for s in over}


@pytest.mark.parametrize("seed", range(3))
def test_targets(spark, seed):
    rng = random.Random(seed)
    sizes = {s: int(10 ** rng.uniform(0, 5)) for s in [None, "", "B", "a", "é", "z1", "z2", "z3"]} | {"none": 0}
    rows = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source STRING, size LONG")
    got = {r.source: r.target for r in source_targets(rows).collect()}
    assert got == pytest.approx(shared_out(sizes, (1, 2, 3), 3))


def documents(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(["w"] * int(10 ** rng.uniform(0, 2))), f"s{i % 5 % 4}") for i in range(3000)]
    rows += [(5000, "w " * 9000, "s1"), (5001, None, "s1"), (5002, "", None), (None, "a b", None), (None, None, None), (7, "a\tb c", "s0")]
    rows += [(9, "same row", "s2")] * 4
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)


def test_draw(spark):
    docs = documents(spark)
    got = draw_copies(docs).collect()
    assert Counter((r.doc_id, r.source, r.size) for r in got) == Counter((r.doc_id, r.source, len((r.text or "").split())) for r in docs.collect())
    sums = defaultdict(int)
    for r in got:
        assert 0 <= r.copies <= 3 and (r.size or not r.copies)
        # A document gets the whole copies that its source needs, and at most one more.
        assert not r.size or abs(r.copies - r.target / r.source_size) < 1
        sums[r.source, r.target] += r.copies * r.size
    assert len(sums) == 5
    for (source, target), taken in sums.items():
        assert abs(taken - target) <= (50 if source else 2)
    assert sorted(map(str, got)) == sorted(map(str, draw_copies(docs.repartition(7)).collect()))
    assert sorted(map(str, got)) != sorted(map(str, draw_copies(docs, seed=1).collect()))


def test_every_document_has_its_chance(spark):
    """Over many seeds, a document is taken as often as its source asks for."""
    docs = spark.createDataFrame([(i, "w " * (1 + i % 7), s) for i in range(40) for s in "ab"], "doc_id LONG, text STRING, source STRING")
    taken = Counter()
    for seed in range(12):
        for r in draw_copies(docs, weights=(1, 3), seed=seed).collect():
            taken[r.source, r.doc_id % 2] += r.copies
    assert taken["a", 0] == pytest.approx(12 * 20 * 0.5, rel=0.25) and taken["a", 1] == pytest.approx(12 * 20 * 0.5, rel=0.25)
    assert taken["b", 0] == pytest.approx(12 * 20 * 1.5, rel=0.25)


def test_mixed_documents(spark):
    docs = documents(spark)
    copies = Counter()
    for r in draw_copies(docs).collect():
        copies[r.doc_id, r.source, r.size] += r.copies
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    got = Counter((r.doc_id, r.source, len((r.text or "").split())) for r in mixed.collect())
    assert got == +copies


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert draw_copies(none).count() == 0 and mixed_documents(none).count() == 0
    blank = spark.createDataFrame([(1, None, "a", "", "", "")], SCHEMA)
    assert [(r.size, r.target, r.copies) for r in draw_copies(blank).collect()] == [(0, 0.0, 0)]
