"""Code-dictionary lookups and visit, lab and cohort building blocks.

The code dictionary (``codebook``) is a small fixed table; every lookup
derived from it is reduced to one row per key and broadcast after its size is
checked, so joining it to a large fact never shuffles the fact.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.dates import DateLike, age_years, day_start, next_month_start, period_of, ts_lit
from carelake.functions.text import PLACEHOLDER_PATIENT, fold_key, lab_value
from carelake.operators.relational import bounded_broadcast, one_per_key
from carelake.sources.warehouse import codes

VISIT_TYPES = ("general", "unscheduled", "prevention", "home", "other", "referral", "dental")
# Among re-sends of one encounter id the latest-loaded row wins; the rest break ties.
RESEND_ORDER = ("loaded_at", "dx_code", "site_code", "clinician_id", "patient_id", "ts")


class MonthBounds:
    """Month bounds of a reporting date: P (the 15th), M (month start), N (next month start)."""

    def __init__(self, as_of: DateLike):
        self.p = period_of(as_of)
        self.m = self.p.replace(day=1)
        self.n = next_month_start(self.p)

    def m_minus(self, days: int) -> dt.datetime:
        return day_start(self.m - dt.timedelta(days=days))

    @property
    def m_ts(self) -> dt.datetime:
        return day_start(self.m)

    @property
    def n_ts(self) -> dt.datetime:
        return day_start(self.n)


def lab_groups(codebook: DataFrame) -> DataFrame:
    """(folded test name, group) pairs from the lab_test dictionary rows."""
    return bounded_broadcast(codes(codebook, "lab_test")
                             .select(fold_key(F.col("code")).alias("_test_key"), F.col("category").alias("test_group"))
                             .distinct())


def with_lab_group(labs: DataFrame, codebook: DataFrame, groups: Sequence[str] | None = None) -> DataFrame:
    """Lab rows joined to their dictionary group(s); rows of unknown tests are dropped."""
    g = lab_groups(codebook)
    if groups is not None:
        g = g.where(F.col("test_group").isin(*groups))
    return labs.withColumn("_test_key", fold_key(F.col("test"))).join(g, "_test_key", "inner").drop("_test_key")


def service_dictionary(codebook: DataFrame) -> DataFrame:
    """One row per service code with visit type, programme, role and remote flag."""
    svc = codes(codebook, "service").select(
        F.col("code").alias("service_code"), F.col("category").alias("visit_type"),
        F.col("subcategory").alias("programme"), "role", "remote")
    return bounded_broadcast(one_per_key(svc, ["service_code"], [F.col("visit_type"), F.col("programme")]))


def visit_type_of(encounters: DataFrame, codebook: DataFrame) -> DataFrame:
    """Adds ``visit_type`` (codebook category; codes not in the dictionary give other)."""
    svc = service_dictionary(codebook).select("service_code", F.col("visit_type").alias("_vt"))
    return (encounters.join(svc, "service_code", "left")
            .withColumn("visit_type", F.coalesce(F.col("_vt"), F.lit("other"))).drop("_vt"))


VISIT_COLUMNS = ("encounter_id", "ts", "patient_id", "site_code", "clinician_id", "service_code", "dx_code",
                 "loaded_at")


def programme_visits(encounters: DataFrame, codebook: DataFrame, programmes: Sequence[str],
                     since: dt.datetime | None = None, until: dt.datetime | None = None) -> DataFrame:
    """Encounters of the listed programmes, once per encounter_id, with role and remote.

    Only the visit columns are read; the optional ``[since, until)`` window on
    ``ts`` is applied before deduplication so it reaches the parquet scan (the
    re-sends of an encounter share its visit time). The programme's codes are a
    broadcast semi join; then each id keeps its latest-loaded row.
    """
    ev = encounters.select(*VISIT_COLUMNS)
    if since is not None:
        ev = ev.where(F.col("ts") >= ts_lit(since))
    if until is not None:
        ev = ev.where(F.col("ts") < ts_lit(until))
    svc = service_dictionary(codebook).where(F.col("programme").isin(*programmes))
    ev = ev.join(svc, "service_code", "inner")
    cols = [c for c in ev.columns if c != "encounter_id"]
    return one_per_key(ev, ["encounter_id"], [F.col(c) for c in RESEND_ORDER], cols)


def chronic_visits(encounters: DataFrame, codebook: DataFrame, since: dt.datetime | None = None,
                   until: dt.datetime | None = None) -> DataFrame:
    return programme_visits(encounters, codebook, ["chronic"], since, until).withColumn(
        "patient_id", F.trim("patient_id"))


def hba1c_values(labs: DataFrame, codebook: DataFrame, start: dt.datetime | None = None,
                 end: dt.datetime | None = None) -> DataFrame:
    """Distinct numeric HbA1c results (patient, time, value) in ``[start, end)``.

    The result is trimmed, a leading ``<`` or ``>`` is dropped and the rest
    must be a decimal; it is kept exact to two places.
    """
    lab = labs.select(F.trim("patient_id").alias("patient_id"), "test", "validated_at", "result")
    if start is not None:
        lab = lab.where(F.col("validated_at") >= ts_lit(start))
    if end is not None:
        lab = lab.where(F.col("validated_at") < ts_lit(end))
    lab = with_lab_group(lab, codebook, ["HBA1C"])
    return (lab.select("patient_id", "validated_at", lab_value(F.col("result"), 6, 2).alias("value"))
            .where(F.col("value").isNotNull()).distinct())


def cohort(roster: DataFrame, as_of: DateLike, condition: Column) -> DataFrame:
    """One row per trimmed patient listed at P with ``condition``.

    site_code is the smallest of the qualifying rows; age (completed years at
    P), phone and email come from that row.
    """
    p = period_of(as_of)
    rows = (roster.where((F.col("period") == F.lit(p)) & condition)
            .select(F.trim("patient_id").alias("patient_id"), "site_code",
                    age_years(F.col("birth_date"), F.lit(p)).alias("age"),
                    F.trim("phone").alias("phone"), F.trim("email").alias("email")))
    best = F.min(F.struct("site_code", "age", "phone", "email")).alias("_r")
    return rows.groupBy("patient_id").agg(best).select(
        "patient_id", F.col("_r.site_code").alias("site_code"), F.col("_r.age").alias("age"),
        F.when(F.col("_r.phone") != "", F.col("_r.phone")).alias("phone"),
        F.when(F.col("_r.email") != "", F.col("_r.email")).alias("email"))


def adult_population(roster: DataFrame, as_of: DateLike, min_age: int = 18) -> DataFrame:
    """Distinct roster patients per site at P aged ``min_age`` or more."""
    p = period_of(as_of)
    return (roster.where((F.col("period") == F.lit(p)) & (age_years(F.col("birth_date"), F.lit(p)) >= min_age))
            .groupBy("site_code").agg(F.count_distinct(F.trim("patient_id")).alias("adult_population")))


def site_population(roster: DataFrame, period: DateLike) -> DataFrame:
    """Distinct roster patients per site at a period."""
    p = period_of(period)
    return (roster.where(F.col("period") == F.lit(p))
            .groupBy("site_code").agg(F.count_distinct("patient_id").alias("site_population")))


def not_placeholder(col: str = "patient_id") -> Column:
    return F.col(col) != F.lit(PLACEHOLDER_PATIENT)
