"""How far the training features have moved from their first year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.plans.no_show import FEATURES


def feature_drift(rows: DataFrame, base_year: int) -> DataFrame:
    """(feature, year, n, null_share, drift) for each feature and year after ``base_year`` that has rows.

    ``drift`` is the symmetric divergence of the feature's values in that year from those in the base
    year: 0 for equal shares, never negative.  Null is a value like any other.  Shares are smoothed by
    half a row for each value of any year, so a new value gives a large but finite drift.

    Rows are counted by year and value in one pass; all that follows has one row per value."""
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in FEATURES])
    counts = (rows.select(F.year("appt_date").alias("year"), F.explode(values).alias("of"))
              .groupBy("of.feature", "of.value", "year").agg(F.count("*").alias("n")))
    by_value = counts.groupBy("feature", "value").agg(F.map_from_entries(F.collect_list(F.struct("year", "n"))).alias("held"))
    years = counts.groupBy("feature", "year").agg(F.sum("n").alias("n")).groupBy("feature").agg(
        F.map_from_entries(F.collect_list(F.struct("year", "n"))).alias("years"))
    size = by_value.groupBy("feature").agg(F.count("*").alias("n_values"))
    each = (by_value.join(years.join(size, "feature"), "feature")
            .select("*", F.explode("years").alias("year", "n")).where(F.col("year") > base_year))

    def share(year):
        return f"(coalesce(held[{year}], 0) + 0.5D) / (coalesce(years[{year}], 0) + 0.5D * n_values)"

    shares = each.selectExpr("feature", "year", "n", "if(value IS NULL, coalesce(held[year], 0), 0) AS nulls",
                             f"{share('year')} AS p", f"{share(base_year)} AS q")
    return shares.groupBy("feature", "year", "n").agg(
        (F.sum("nulls") / F.col("n")).alias("null_share"), F.expr("sum((p - q) * ln(p / q)) AS drift"))
