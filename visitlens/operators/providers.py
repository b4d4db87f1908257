"""Provider specialty classes and the usual-site flag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions import rules
from visitlens.functions.text import any_of, flag, like_any, select_exprs, sql_str, text_eq

# A provider shared by many patients is spread over this many join keys.
PROVIDER_SALTS = 16


def with_provider(rows: DataFrame, attrs: DataFrame, spread_by: str) -> DataFrame:
    """Rows with the columns of their provider (``attrs``, keyed by prov_id)
    and ``_known_provider``; a row without a known provider stays.

    Rows of one provider are spread over salts by a hash of ``spread_by``, and
    each provider is given once per salt.  Spark turns this into a broadcast
    join where it has measured the provider side as small."""
    salted = rows.withColumn("_salt", F.expr(f"pmod(hash({spread_by}), {PROVIDER_SALTS})"))
    each = (attrs.withColumnRenamed("prov_id", "_attr_prov_id")
            .withColumn("_attr_salt", F.expr(f"explode(sequence(0, {PROVIDER_SALTS - 1}))")))
    same = (salted["appt_provider_id"] == each["_attr_prov_id"]) & (salted["_salt"] == each["_attr_salt"])
    return (salted.join(each, same, "left")
            .withColumn("_known_provider", F.expr("_attr_prov_id IS NOT NULL"))
            .drop("_attr_prov_id", "_attr_salt", "_salt"))


def specialty_flag_exprs() -> dict[str, str]:
    curated, raw = "prov_specialty_1", "prov_specialty_unscrubbed"
    cols = {"prov_fam_prac": flag(any_of([text_eq(curated, rules.FAMILY_PRACTICE),
                                          f"{raw} ILIKE {sql_str('%' + rules.FAMILY_PRACTICE + '%')}"]))}
    for name, patterns in rules.SPECIALTY_PATTERNS.items():
        cols[name] = flag(any_of([like_any(curated, patterns), like_any(raw, patterns)]))
    return {name: cols[name] for name in rules.SPECIALTY_COLUMNS}


def specialty_flags(provider: DataFrame) -> DataFrame:
    """One row per provider: prov_id, eight classes, usual site."""
    exprs = {"prov_id": "prov_id"}
    exprs.update(specialty_flag_exprs())
    exprs["prov_usual_location_id"] = "prov_usual_location_id"
    return select_exprs(provider, exprs)


def providers_with_appointments(flags: DataFrame, rows: DataFrame) -> DataFrame:
    """Specialty rows of providers seen in ``rows`` (a semi-join on the
    distinct provider ids)."""
    seen = rows.selectExpr("appt_provider_id AS prov_id").filter("prov_id IS NOT NULL").distinct()
    return flags.join(seen, "prov_id", "left_semi")
