"""Vector codes against plain Lloyd rounds that compare every entry every time.

All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from visitlens.llm import vector_codes
from visitlens.llm.codebooks import nearest, nearest_again

SCHEMA = "vec_id LONG, embedding ARRAY<FLOAT>, label STRING, code STRING, steps STRING"


def test_only_moved_entries():
    rng = np.random.default_rng(0)
    parts, entries = rng.integers(-4, 5, (500, 3)), rng.integers(-4, 5, (20, 3))
    last, distance = nearest(parts, entries)
    for share in (0, 0.2, 0.9, 1):
        moved = rng.random(20) < share
        after = np.where(moved[:, None], rng.integers(-4, 5, (20, 3)), entries)
        best, least = nearest_again(parts, after, moved, last, distance)
        far = ((parts[:, None] - after[None]) ** 2).sum(2)
        assert (best == far.argmin(1)).all() and (least == far.min(1)).all()


def plain(rows: list[tuple[int, list[float]]], entries: int) -> tuple[dict, np.ndarray]:
    rows = sorted(rows, key=lambda r: r[0])
    x = np.floor(1024 * np.array([r[1] for r in rows], np.float64)).astype(int).reshape(len(rows), 4, -1)
    books = x[:entries].copy()
    for last in (False, False, False, False, True):
        far = ((x[:, None] - books[None]) ** 2).sum(3)
        code = far.argmin(1)
        for part in range(4):
            for entry in range(len(books)) if not last else ():
                own = x[code[:, part] == entry, part]
                if len(own):
                    books[entry, part] = own.sum(0) // len(own)
    return {r[0]: (bytes(c.astype(np.uint8)), int(f)) for r, c, f in zip(rows, code, far.min(1).sum(1), strict=True)}, books


@pytest.mark.parametrize("entries", [4, 256])
def test_codes(spark, monkeypatch, entries):
    monkeypatch.setattr(vector_codes, "ENTRIES", entries)
    rng = np.random.default_rng(1)
    vectors = [(int(i), [float(np.float32(v)) for v in x]) for i, x in zip(rng.permutation(400), rng.normal(size=(400, 8)).round(1), strict=True)]
    vectors += [(1000 + i, v) for i, (_, v) in enumerate(vectors[:30])]
    odd = [(-1, None), (-2, [None] * 8), (-3, [float("nan")] * 8), (-4, [float("inf")] + [0.0] * 7), (2000, [0.0] * 4), (2001, [])]
    rows = spark.createDataFrame([(i, v, "l", "-", "-") for i, v in vectors + odd], SCHEMA)
    coded, books = vector_codes.compress_vectors(rows, carried=("label", "code"))
    want, entries_left = plain(vectors, entries)
    got = coded.collect()
    assert len(got) == len(want) and {r.carried.vec_id: (bytes(r.code), r.error) for r in got} == want
    assert (np.stack(books, 1) == entries_left).all() and {r.carried.label for r in got} == {"l"}


def test_few_vectors(spark):
    assert vector_codes.compress_vectors(spark.createDataFrame([], SCHEMA))[0].count() == 0
    rows = [(None, [1.0] * 4, None, "", ""), (3, [1.0] * 4, None, "", ""), (3, [1.0] * 4, None, "", "")]
    coded, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert [(bytes(r.code), r.error) for r in coded.collect()] == [(bytes(4), 0)] * 3 and len(books[0]) == 3
