"""History features against a brute-force pairing of each visit with every
earlier-dated visit of the same patient, on random visits crowded around leap
days, with same-day visits, NULL providers, NULL patients and copies.

The visits are made up for the test."""

from __future__ import annotations

import random
from dataclasses import replace
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_DOWN, Decimal

from tests.tables import make_tables
from visitlens.params import StudyParams
from visitlens.plans.study import Study

PARAMS = StudyParams(start=datetime(2015, 1, 1), as_of=datetime(2020, 7, 1))


def _random_visits(seed: int, n: int):
    rnd = random.Random(seed)
    anchors = [date(2016, 2, 29), date(2017, 2, 28), date(2017, 3, 1), date(2018, 2, 28),
               date(2019, 3, 1), date(2016, 3, 1), date(2015, 3, 1)]
    rows = []
    next_id = 1
    for _ in range(n):
        day = rnd.choice(anchors) + timedelta(days=rnd.choice([0, 0, 0, 1, -1, 2, 14, 15, 365, -365]))
        when = datetime(day.year, day.month, day.day, rnd.choice([0, 8, 12, 13, 19]), rnd.choice([0, 30]))
        pat = rnd.choice([1, 1, 1, 2, 3, None])
        prov = rnd.choice([10, 11, None])
        kept = rnd.choice(["Y", "N", "1", None])
        resched = rnd.choice(["Y", "N"])
        cancel = rnd.choice(["Y", "N", "N"])
        row = (next_id, pat, prov, 1, when, None, None, kept, resched, cancel, "N", "Visit")
        rows.append(row)
        if rnd.random() < 0.1:
            rows.append(row)
        next_id += 1
    return rows


def _labels(r):
    kept = 1 if r[7] in ("Y", "1") else 0
    can = 1 if r[8] == "Y" else 0
    resch = 1 if r[9] == "Y" else 0
    known = r[7] is not None and r[8] is not None and r[9] is not None
    return kept, can, resch, 1 if known and not (kept or can or resch) else 0


def _trunc6(num, den):
    if den == 0:
        return None
    return (Decimal(num) / Decimal(den)).quantize(Decimal("0.000001"), rounding=ROUND_DOWN)


def _minus_year(day: date) -> date:
    try:
        return day.replace(year=day.year - 1)
    except ValueError:
        return day.replace(year=day.year - 1, day=28)


def _expected(rows):
    """Brute-force history keyed by (patient, rownum)."""
    groups = defaultdict(list)
    for r in rows:
        groups[r[1]].append(r)
    out = {}
    for pat, grp in groups.items():
        ordered = sorted(grp, key=lambda r: (r[4], r[0]), reverse=True)
        numbered = [(i + 1, r) for i, r in enumerate(ordered)]
        for num, a in numbered:
            a_day = a[4].date()
            earlier = [(m, b) for m, b in numbered if pat is not None and b[4].date() < a_day]
            labels = [_labels(b) for _, b in earlier]
            nxt = [b for m, b in earlier if m == num + 1]
            last = _labels(nxt[0]) if nxt else (0, 0, 0, 0)
            gaps = [(a_day - b[4].date()).days for _, b in earlier]
            gap = min(gaps) if gaps else None
            band = None if gap is None else (1 if gap == 1 else 2 if gap <= 14 else 3)
            year_back = _minus_year(a_day)
            out[(pat, num)] = (
                a[0],
                1 if any(b[2] is not None and b[2] == a[2] for _, b in earlier) else 0,
                *last, band, len({b[0] for _, b in earlier}),
                sum(1 for _, b in earlier if b[4].date() > year_back),
                *[_trunc6(sum(x[i] for x in labels), len(labels)) for i in range(4)],
                1 if not earlier else 0)
    return out


def test_history_matches_brute_force(spark):
    rows = _random_visits(seed=7, n=260)
    study = Study(make_tables(spark, appointment=rows), PARAMS)
    got = {(r["pat_id"], r["rownum"]): (
        r["appt_id"], r["first_appt_w_prov"], r["last_appt_kept"], r["last_appt_can"],
        r["last_appt_resc"], r["last_appt_no_show"], r["days_last_appointment"],
        r["previous_appointments"], r["appointment_within_year"], r["kept_perc"], r["can_perc"],
        r["resch_perc"], r["no_show_perc"], r["no_prev_appt"])
        for r in study.prior_history.collect()}
    expected = _expected([r for r in rows if PARAMS.start < r[4] < PARAMS.end])
    assert set(got) == set(expected)
    mismatched = {k: (got[k], expected[k]) for k in expected if got[k] != expected[k]}
    assert not mismatched, list(mismatched.items())[:5]


def test_history_ignores_partition_count(spark):
    rows = _random_visits(seed=11, n=200)
    tables = make_tables(spark, appointment=rows)
    reshuffled = replace(tables, appointment=tables.appointment.repartition(7))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        a = sorted(map(tuple, Study(tables, PARAMS).prior_history.collect()), key=str)
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        b = sorted(map(tuple, Study(reshuffled, PARAMS).prior_history.collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert a == b
