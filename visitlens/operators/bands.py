"""Banding of counts, rates, distances and ages (Spark SQL expressions)."""

from __future__ import annotations

from visitlens.functions.text import cases


def visit_frequency_band(n: str) -> str:
    """Trailing-year count: 0 -> 0, 1 -> 1, more -> 2."""
    return cases([(f"{n} = 0", "0"), (f"{n} = 1", "1"), (f"{n} > 1", "2")], cast="int")


def rate_band(rate: str, enough_history: str) -> str:
    """Four-level band of a six-decimal rate (NULL taken as 0 by the caller).

    1: zero with enough history; 2: 0.001-0.2; 3: 0.2001-0.6; 4: the rest,
    including the gaps (0, 0.001) and (0.2, 0.2001)."""
    return cases([(f"{rate} = 0 AND {enough_history}", "1"),
                  (f"{rate} BETWEEN 0.001BD AND 0.2BD", "2"),
                  (f"{rate} BETWEEN 0.2001BD AND 0.6BD", "3")], otherwise="4", cast="int")


def distance_band(d: str) -> str:
    """Up to 6 miles -> 1; 7-90 -> 2; above 90 -> 3; otherwise 0 (unknown,
    and the gap strictly between 6 and 7)."""
    return cases([(f"{d} <= 6", "1"), (f"{d} BETWEEN 7 AND 90", "2"), (f"{d} > 90", "3")],
                 otherwise="0", cast="int")


def age_band(age: str) -> str:
    """Below 18 -> 1; 18-24 -> 2; 25-44 -> 3; 45-64 -> 4; otherwise 5
    (65 and over, and unknown)."""
    return cases([(f"{age} < 18", "1"), (f"{age} BETWEEN 18 AND 24", "2"),
                  (f"{age} BETWEEN 25 AND 44", "3"), (f"{age} BETWEEN 45 AND 64", "4")],
                 otherwise="5", cast="int")


def family_size_band(size: str) -> str:
    """1 -> 1; above 1 -> 2; otherwise NULL."""
    return cases([(f"{size} = 1", "1"), (f"{size} > 1", "2")], cast="int")


def income_band(income: str) -> str:
    """1-20,000 -> 1; 20,001-60,000 -> 2; above -> 3; otherwise NULL."""
    return cases([(f"{income} BETWEEN 1 AND 20000", "1"), (f"{income} BETWEEN 20001 AND 60000", "2"),
                  (f"{income} > 60000", "3")], cast="int")
