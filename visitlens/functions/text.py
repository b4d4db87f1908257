"""Text comparison rules of the source warehouse, as Spark SQL expressions.

The warehouse compares text without regard to case and ignores trailing
blanks (spaces) in ``=``; leading blanks still count.  Patterns (``LIKE``)
ignore case.

Helpers here build Spark SQL expression text; operators hand finished
expressions to Spark once (``F.expr`` / ``selectExpr``).  Catalyst sees the
same built-in functions either way, and every column is one call from Python
to the JVM instead of one per function and operator.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sql_str(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def norm(c: str) -> str:
    """Comparison key of a text value: lower case, trailing spaces removed."""
    return f"lower(rtrim({c}))"


def _norm_literal(value: str) -> str:
    return value.rstrip(" ").lower()


def text_eq(c: str, value: str) -> str:
    """``c = value`` under the warehouse rules; NULL compares as unknown."""
    return f"{norm(c)} = {sql_str(_norm_literal(value))}"


def text_in(c: str, values: Iterable[str]) -> str:
    items = ", ".join(sql_str(_norm_literal(v)) for v in values)
    return f"{norm(c)} IN ({items})"


def like_any(c: str, patterns: Iterable[str]) -> str:
    """Case-insensitive ``LIKE`` against any of the patterns."""
    return any_of(f"{c} ILIKE {sql_str(p)}" for p in patterns)


def any_of(conditions: Iterable[str]) -> str:
    parts = [f"({c})" for c in conditions]
    return " OR ".join(parts) if parts else "false"


def all_of(conditions: Iterable[str]) -> str:
    parts = [f"({c})" for c in conditions]
    return " AND ".join(parts) if parts else "true"


def flag(condition: str) -> str:
    """0/1 integer of a predicate, with unknown counted as 0."""
    return f"CASE WHEN {condition} THEN 1 ELSE 0 END"


def cases(branches: Iterable[tuple[str, str]], otherwise: str | None = None,
          cast: str | None = None) -> str:
    """``CASE WHEN c1 THEN v1 ... [ELSE otherwise] END``, optionally cast."""
    body = " ".join(f"WHEN {c} THEN {v}" for c, v in branches)
    text = f"CASE {body}" + (f" ELSE {otherwise}" if otherwise is not None else "") + " END"
    return f"CAST({text} AS {cast})" if cast else text


def with_exprs(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
    """Add or replace columns from SQL expression text."""
    return df.withColumns({name: F.expr(text) for name, text in exprs.items()})


def select_exprs(df: DataFrame, exprs: dict[str, str] | Iterable[str]) -> DataFrame:
    """Project to the given columns: a mapping of output name to expression
    text, or plain column names."""
    if isinstance(exprs, dict):
        items = [text if text == name else f"{text} AS {name}" for name, text in exprs.items()]
    else:
        items = list(exprs)
    return df.selectExpr(*items)
