"""Feature drift on made-up rows, against shares worked by hand."""

from __future__ import annotations

from datetime import date
from math import log

import pytest
from pyspark.sql import functions as F

from visitlens.plans.drift import feature_drift
from visitlens.plans.no_show import FEATURES


def test_feature_drift(spark):
    # Season by year: 2016 has 3 x a and 1 x b; 2017 has 1 x a, 1 x null; 2019 has 2 x c.
    rows = [(2016, "a")] * 3 + [(2016, "b"), (2017, "a"), (2017, None), (2019, "c"), (2019, "c"), (2015, "a")]
    values = {c: F.lit(1) for c in FEATURES} | {"season": F.col("season")}
    table = spark.createDataFrame([(date(y, 5, 1), s) for y, s in rows], "appt_date DATE, season STRING").select(
        "appt_date", *[v.alias(c) for c, v in values.items()])
    got = {(r.feature, r.year): r for r in feature_drift(table, 2016).collect()}
    assert set(got) == {(c, y) for c in FEATURES for y in (2017, 2019)}
    # Four values (a, b, c, null), each with half a row more.
    base = [3.5 / 6, 1.5 / 6, 0.5 / 6, 0.5 / 6]
    for year, n, nulls, shares in ((2017, 2, 0.5, [1.5 / 4, 0.5 / 4, 0.5 / 4, 1.5 / 4]), (2019, 2, 0.0, [0.5 / 4, 0.5 / 4, 2.5 / 4, 0.5 / 4])):
        row = got["season", year]
        assert (row.n, row.null_share) == (n, nulls)
        assert row.drift == pytest.approx(sum((p - q) * log(p / q) for p, q in zip(shares, base, strict=True)))
    assert all(r.drift == 0 and r.null_share == 0 for (c, _), r in got.items() if c != "season")
    assert feature_drift(table.limit(0), 2016).count() == 0
