"""Visit (encounter) facts and indicators.

Visit records arrive nightly, may repeat exactly, and may be re-sent later with
a new diagnosis and load time. Every job states how it counts an encounter:
once per ``encounter_id`` (the latest-loaded row) or once per business key.
Dimensions (code dictionary, staff, per-site populations) are small and are
broadcast after a size check; totals over the whole roster are scalar
subqueries evaluated once.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.dates import (DateLike, add_months, age_years, day_start, month_start,
                                      next_month_start, period_of, reporting_period, to_date, ts_lit)
from carelake.functions.text import PLACEHOLDER_PATIENT, is_digits, leading_int, upper_trim
from carelake.operators.aggregation import ALL, with_totals
from carelake.operators.relational import bounded_broadcast, latest_staff_row, one_per_key, staff_status
from carelake.plans.clinical import RESEND_ORDER, programme_visits, service_dictionary, visit_type_of
from carelake.plans.schedule import DEFAULT_AS_OF, DEFAULT_RUN_DATE
from carelake.session import shared_dir
from carelake.sources.warehouse import Tables, codes

# Sites left out of the visit demographics (their populations are reported apart).
DEMOGRAPHICS_EXCLUDED_SITES = ("410106", "410107")
# Visit age bands: (label, lowest age, highest age, highest age counted in its
# population denominator). The first band's denominator stops at 4 years.
VISIT_AGE_BANDS = (("0-5", 0, 5, 4), ("6-14", 6, 14, 14), ("15-44", 15, 44, 44),
                   ("45-59", 45, 59, 59), ("60+", 60, None, None))
OBSTETRIC_SPECIALTY = "GINECOLOGIA Y OBSTETRICIA"


def month_bounds_ts(month: DateLike) -> tuple[dt.datetime, dt.datetime]:
    return day_start(month_start(month)), day_start(next_month_start(month))


def site_population_table(roster: DataFrame, period: DateLike) -> DataFrame:
    """Distinct roster patients per site at a period (one row per site, broadcastable)."""
    p = period_of(period)
    return bounded_broadcast(roster.where(F.col("period") == F.lit(p))
                             .groupBy("site_code")
                             .agg(F.count_distinct("patient_id").cast("bigint").alias("site_population")))


def total_population(roster: DataFrame, period: DateLike) -> Column:
    """Distinct roster patients over all sites at a period, as a scalar subquery."""
    p = period_of(period)
    return (roster.where(F.col("period") == F.lit(p))
            .select(F.count_distinct("patient_id").cast("bigint")).scalar())


def summed_population(roster: DataFrame, period: DateLike) -> Column:
    """Sum of the sites' populations at a period, as a scalar subquery: a member of two sites counts twice."""
    per_site = roster.where(F.col("period") == F.lit(period_of(period))).groupBy("site_code").agg(F.count_distinct("patient_id").alias("n"))
    return F.coalesce(per_site.select(F.sum("n").cast("bigint")).scalar(), F.lit(0).cast("bigint"))


def site_names(codebook: DataFrame) -> DataFrame:
    return bounded_broadcast(one_per_key(codes(codebook, "site").select(
        F.col("code").alias("site_code"), F.col("label").alias("site_name")), ["site_code"], [F.col("site_name")]))


def encounter_fact(encounters: DataFrame, roster: DataFrame, staff: DataFrame, codebook: DataFrame,
                   run_date: DateLike) -> DataFrame:
    """Visits loaded on ``run_date`` for the month of the day before, enriched."""
    r = to_date(run_date)
    month = r - dt.timedelta(days=1)
    p = period_of(month)
    m0, m1 = month_bounds_ts(month)
    batch = encounters.where(
        (F.col("loaded_at") >= ts_lit(day_start(r))) & (F.col("loaded_at") < ts_lit(day_start(r + dt.timedelta(days=1))))
        & (F.col("ts") >= ts_lit(m0)) & (F.col("ts") < ts_lit(m1))).withColumn("visit_date", F.to_date("ts"))
    keys = ["visit_date", "order_no", "service_code"]
    cols = ["encounter_id", "ts", "site_code", "patient_id", "clinician_id", "dx_code"]
    rows = one_per_key(batch, keys, [F.col("loaded_at"), F.col("encounter_id")], cols)
    rows = visit_type_of(rows, codebook)
    staff_rows = latest_staff_row(staff, ["site_code", "job"]).select(
        "clinician_id", F.col("site_code").alias("clinician_site"), F.col("job").alias("clinician_job"))
    out = (rows.join(site_names(codebook), "site_code", "left")
           .join(site_population_table(roster, p), "site_code", "left")
           .join(bounded_broadcast(staff_rows), "clinician_id", "left"))
    return out.select(
        "encounter_id", "visit_date", "ts", "order_no", F.lit(p).alias("period"), "site_code", "site_name",
        "patient_id", "clinician_id", "service_code", "dx_code", "visit_type",
        F.coalesce("site_population", F.lit(0)).cast("bigint").alias("site_population"),
        summed_population(roster, p).alias("total_population"),
        "clinician_site",
        F.coalesce("clinician_job", F.lit("EXTERNAL")).alias("clinician_job"))


def visits_once(encounters: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per encounter_id: its latest-loaded row (ties by greatest dx_code, then the other columns)."""
    return one_per_key(encounters, ["encounter_id"], [F.col(c) for c in RESEND_ORDER], cols)


def clinician_attendance(encounters: DataFrame) -> DataFrame:
    """Visits per month, site and clinician, with an ALL-sites row per clinician and month."""
    v = visits_once(encounters, ["ts", "site_code", "clinician_id"]).withColumn("period", reporting_period(F.col("ts")))
    counts = v.groupingSets([["period", "site_code", "clinician_id"], ["period", "clinician_id"]],
                            "period", "site_code", "clinician_id").agg(
        F.count("*").cast("bigint").alias("visits"), F.grouping("site_code").alias("_g"))
    names = (encounters.withColumn("period", reporting_period(F.col("ts")))
             .groupBy("period", "clinician_id")
             .agg(F.max_by(F.col("clinician_name"), F.struct("loaded_at", "clinician_name")).alias("_n"))
             .select("period", "clinician_id", upper_trim(F.col("_n")).alias("clinician_name")))
    out = counts.join(names, ["period", "clinician_id"], "left")
    return out.select("period",
                      F.when(F.col("_g") == 1, F.lit(ALL)).otherwise(F.col("site_code")).alias("site_code"),
                      "clinician_id", "clinician_name", "visits")


def diagnosis_fact(encounters: DataFrame, staff: DataFrame, codebook: DataFrame, month: DateLike,
                   visit_types: Sequence[str] = ("general", "unscheduled")) -> DataFrame:
    """General and unscheduled visits of a month with staff state and ICD-10 attributes."""
    m0, m1 = month_bounds_ts(month)
    ev = visit_type_of(encounters.where((F.col("ts") >= ts_lit(m0)) & (F.col("ts") < ts_lit(m1))), codebook)
    ev = ev.where(F.col("visit_type").isin(*visit_types))
    rows = visits_once(ev, ["ts", "site_code", "patient_id", "clinician_id", "visit_type", "dx_code"])
    dx = upper_trim(F.col("dx_code"))
    rows = rows.withColumn("dx_code", F.when(dx != "", dx))
    icd = bounded_broadcast(one_per_key(codes(codebook, "icd10").select(
        F.col("code").alias("dx_code"), F.col("label").alias("dx_name"), F.col("category").alias("condition_group")),
        ["dx_code"], [F.col("dx_name")]))
    states = bounded_broadcast(staff_status(staff).withColumnRenamed("state", "staff_state"))
    out = rows.join(icd, "dx_code", "left").join(states, "clinician_id", "left")
    return out.select("encounter_id", "ts", "site_code", "patient_id", "clinician_id", "visit_type", "dx_code",
                      "dx_name", "condition_group",
                      F.coalesce("staff_state", F.lit("external")).alias("staff_state"))


def age_band(age: Column, bands=VISIT_AGE_BANDS) -> Column:
    out = None
    for label, lo, hi, _ in bands:
        cond = (age >= lo) if hi is None else age.between(lo, hi)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def visit_demographics(encounters: DataFrame, roster: DataFrame, codebook: DataFrame, month: DateLike,
                       excluded_sites: Sequence[str] = DEMOGRAPHICS_EXCLUDED_SITES) -> DataFrame:
    """Visits by type, site, sex and age band with the band's population denominators."""
    p = period_of(month)
    m0, m1 = month_bounds_ts(month)
    ev = encounters.where((F.col("ts") >= ts_lit(m0)) & (F.col("ts") < ts_lit(m1))
                          & F.col("site_code").isNotNull() & ~F.col("site_code").isin(*excluded_sites))
    ev = visit_type_of(ev, codebook).select(
        "encounter_id", "site_code", "visit_type", upper_trim(F.col("sex")).alias("sex"),
        age_band(leading_int(F.col("age_text"))).alias("age_band"))
    ev = ev.where(F.col("sex").isin("F", "M") & F.col("age_band").isNotNull())
    visits = ev.groupBy("site_code", "visit_type", "sex", "age_band").agg(
        F.count_distinct("encounter_id").cast("bigint").alias("visits"))
    # population of each band: the first band's denominator stops at its population bound
    age = age_years(F.col("birth_date"), F.lit(p))
    pop_band = None
    for label, lo, hi, pop_hi in VISIT_AGE_BANDS:
        cond = (age >= lo) if pop_hi is None else age.between(lo, pop_hi)
        pop_band = F.when(cond, label) if pop_band is None else pop_band.when(cond, label)
    members = (roster.where(F.col("period") == F.lit(p))
               .select("site_code", "patient_id", upper_trim(F.col("sex")).alias("sex"), pop_band.alias("age_band"))
               .where(F.col("age_band").isNotNull()))
    by_sex = members.groupBy("site_code", "sex", "age_band").agg(
        F.count_distinct("patient_id").cast("bigint").alias("band_sex_population"))
    both = members.groupBy("site_code", "age_band").agg(
        F.count_distinct("patient_id").cast("bigint").alias("band_population"))
    out = (visits.join(by_sex, ["site_code", "sex", "age_band"], "left")
           .join(both, ["site_code", "age_band"], "left"))
    return out.select(F.lit(p).alias("period"), "site_code", "visit_type", "sex", "age_band", "visits",
                      F.coalesce("band_sex_population", F.lit(0)).cast("bigint").alias("band_sex_population"),
                      F.coalesce("band_population", F.lit(0)).cast("bigint").alias("band_population"))


def prenatal_visits(encounters: DataFrame, codebook: DataFrame) -> DataFrame:
    v = programme_visits(encounters, codebook, ["prenatal_intake", "prenatal_followup"])
    line = F.concat(F.when(F.col("programme") == "prenatal_intake", "intake").otherwise("followup"),
                    F.when(F.col("remote") == 1, "_remote").otherwise("_in_person"))
    return v.withColumn("line", line)


def prenatal_summary(encounters: DataFrame, codebook: DataFrame) -> DataFrame:
    """Prenatal visits per month, site and programme line, with ALL sites per line."""
    v = prenatal_visits(encounters, codebook).withColumn("period", reporting_period(F.col("ts")))
    out = v.groupingSets([["period", "site_code", "line"], ["period", "line"]], "period", "site_code", "line").agg(
        F.count("*").cast("bigint").alias("visits"), F.grouping("site_code").alias("_g"))
    return out.select("period", F.when(F.col("_g") == 1, F.lit(ALL)).otherwise(F.col("site_code")).alias("site_code"),
                      F.col("line").alias("programme"), "visits")


def prenatal_indicator(encounters: DataFrame, codebook: DataFrame, as_of: DateLike, months: int = 9) -> DataFrame:
    """All prenatal visits over intake visits per site over ``months`` months, ALL from sums."""
    start = day_start(add_months(month_start(as_of), -(months - 1)))
    end = day_start(next_month_start(as_of))
    v = prenatal_visits(encounters.where((F.col("ts") >= ts_lit(start)) & (F.col("ts") < ts_lit(end))), codebook)
    out = v.withColumn("_k", F.lit(1)).groupingSets([["_k", "site_code"], ["_k"]], "_k", "site_code").agg(
        F.count("*").cast("bigint").alias("prenatal_visits"),
        F.count_if(F.col("programme") == "prenatal_intake").cast("bigint").alias("intake_visits"),
        F.grouping("site_code").alias("_g"))
    return out.select(F.when(F.col("_g") == 1, F.lit(ALL)).otherwise(F.col("site_code")).alias("site_code"),
                      "prenatal_visits", "intake_visits",
                      F.when(F.col("intake_visits") != 0,
                             F.col("prenatal_visits") / F.col("intake_visits")).alias("ratio"))


def specialty_referrals(authorizations: DataFrame, roster: DataFrame, staff: DataFrame, codebook: DataFrame,
                        month: DateLike, obstetric: str = OBSTETRIC_SPECIALTY) -> DataFrame:
    """A month's specialist referrals with specialty, populations, obstetric firsts and referrer state."""
    p = period_of(month)
    m0, m1 = month_bounds_ts(month)
    svc = service_dictionary(codebook).where(F.col("visit_type") == "referral").select(
        "service_code", F.col("programme").alias("specialty"))
    a = authorizations.where((F.col("printed_at") >= ts_lit(m0)) & (F.col("printed_at") < ts_lit(m1))).join(
        svc, "service_code", "inner")
    cols = ["printed_at", "patient_id", "site_code", "prescriber_id", "specialty"]
    first = F.min(F.struct(*[F.col(c) for c in ["printed_at", "prescriber_id", "patient_id", "site_code", "specialty"]]))
    refs = a.groupBy("authorization_no", "service_code").agg(first.alias("_r")).select(
        "authorization_no", "service_code", *[F.col(f"_r.{c}").alias(c) for c in cols])
    obst = (refs.where(F.col("specialty") == obstetric)
            .groupBy("patient_id")
            .agg(F.min(F.struct("printed_at", "authorization_no", "service_code")).alias("_o"))
            .select(F.col("_o.authorization_no").alias("authorization_no"),
                    F.col("_o.service_code").alias("service_code"), F.lit(1).alias("obstetric_first")))
    states = bounded_broadcast(staff_status(staff).select(F.col("clinician_id").alias("prescriber_id"),
                                                          F.col("state").alias("referrer_state")))
    out = (refs.join(site_population_table(roster, p), "site_code", "left")
           .join(obst, ["authorization_no", "service_code"], "left")
           .join(states, "prescriber_id", "left"))
    return out.select("authorization_no", "service_code", "printed_at", "patient_id", "site_code", "specialty",
                      F.coalesce("site_population", F.lit(0)).cast("bigint").alias("site_population"),
                      total_population(roster, p).alias("total_population"),
                      F.coalesce("obstetric_first", F.lit(0)).cast("int").alias("obstetric_first"),
                      "prescriber_id", F.coalesce("referrer_state", F.lit("external")).alias("referrer_state"))


def identified_visits(encounters: DataFrame) -> DataFrame:
    """Visits of identified patients: placeholder, empty and non-digit ids removed."""
    pid = F.trim("patient_id")
    return (encounters.where(is_digits(F.col("patient_id")) & (pid != PLACEHOLDER_PATIENT))
            .select(pid.alias("patient_id"), "site_code", reporting_period(F.col("ts")).alias("period"),
                    F.to_date("ts").alias("day")))


def referral_totals(authorizations: DataFrame, codebook: DataFrame, obstetric: str = OBSTETRIC_SPECIALTY) -> DataFrame:
    """Specialist referrals per month, site and specialty with an ALL row; obstetric patients once a month.

    A service printed again under the same authorisation counts once in each month, by its earliest row.
    """
    svc = service_dictionary(codebook).where(F.col("visit_type") == "referral").select(
        "service_code", F.col("programme").alias("specialty"))
    site = [F.col("site_code").isNull().alias("no_site"), F.col("site_code")]  # an unknown site comes last in a tie
    refs = (authorizations.join(svc, "service_code").withColumn("period", reporting_period(F.col("printed_at")))
            .groupBy("period", "authorization_no", "service_code", "specialty")
            .agg(F.min(F.struct("printed_at", "patient_id", *site)).alias("r"))
            .select("period", "authorization_no", "service_code", "specialty", "r.*"))
    patients = (refs.where(F.col("specialty") == obstetric).groupBy("period", "specialty", "patient_id")
                .agg(F.min(F.struct("printed_at", "authorization_no", "service_code", "site_code")).alias("r")))
    counted = refs.select("period", "site_code", "specialty", F.lit(1).alias("referral"), F.lit(0).alias("patient")).unionByName(
        patients.select("period", "r.site_code", "specialty", F.lit(0).alias("referral"), F.lit(1).alias("patient")))
    aggs = [F.sum("referral").alias("referrals"), F.sum("patient").alias("obstetric_patients")]
    return with_totals(counted, ["period", "site_code", "specialty"], "site_code", aggs).select(
        "period", "site_code", "specialty", "referrals", "obstetric_patients")


def active_patients_monthly(encounters: DataFrame) -> DataFrame:
    """Distinct patients and patient-days per month and site, plus ALL per month.

    A patient's days of one month are the bits of one number, so each patient takes
    one row a month and site, however many visits there are.
    """
    days = F.bit_or(F.expr("shiftleft(1L, dayofmonth(day))"))
    at_site = identified_visits(encounters).groupBy("period", "site_code", "patient_id").agg(days.alias("days"))
    anywhere = at_site.groupBy("period", "patient_id").agg(F.bit_or("days").alias("days"))
    counts = [F.count("*").cast("bigint").alias("patients"), F.sum(F.bit_count("days")).cast("bigint").alias("visit_days")]
    total = anywhere.groupBy("period").agg(*counts).select("period", F.lit(ALL).alias("site_code"), "patients", "visit_days")
    return at_site.groupBy("period", "site_code").agg(*counts).unionByName(total)


def approx_active_patients(encounters: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patients per month and site (HyperLogLog++), plus ALL per month.

    Sketches are built per partition and merged, so no shuffle carries patient
    ids; with ``rsd=0.01`` estimates stay well inside a 5% relative error.
    """
    v = identified_visits(encounters)
    out = v.groupingSets([["period", "site_code"], ["period"]], "period", "site_code").agg(
        F.approx_count_distinct("patient_id", rsd).cast("bigint").alias("approx_patients"),
        F.grouping("site_code").alias("_g"))
    return out.select("period", F.when(F.col("_g") == 1, F.lit(ALL)).otherwise(F.col("site_code")).alias("site_code"),
                      "approx_patients")


def monthly_patient_sketches(encounters: DataFrame, precision: int = 15) -> DataFrame:
    """(period, site_code, patients): a HyperLogLog sketch of each month's patients at each site.

    Sketches merge, so any months and sites can be counted from them without the
    visits. With 15 bits of precision estimates are off by about half a percent.
    """
    return identified_visits(encounters).groupBy("period", "site_code").agg(F.hll_sketch_agg("patient_id", precision).alias("patients"))


def patients_past_year(sketches: DataFrame, first: dt.date, last: dt.date, months: int = 12) -> DataFrame:
    """Approximate distinct patients in the ``months`` up to each period from ``first`` to ``last``, per site and ``ALL``."""
    later = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    counted = sketches.select("site_code", "patients", F.col("period").alias("_month"), later.alias("_later")).select(
        "site_code", "patients", F.add_months("_month", F.col("_later")).alias("period")).where(F.col("period").between(F.lit(first), F.lit(last)))
    out = counted.groupingSets([["period", "site_code"], ["period"]], "period", "site_code").agg(
        F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("approx_patients"), F.grouping("site_code").alias("_g"))
    return out.select("period", F.when(F.col("_g") == 1, F.lit(ALL)).otherwise(F.col("site_code")).alias("site_code"), "approx_patients")


def encounter_high_water_mark(encounters: DataFrame) -> DataFrame:
    """Latest visit and load time per site (null site its own group), plus ALL."""
    out = encounters.withColumn("_k", F.lit(1)).groupingSets([["_k", "site_code"], ["_k"]], "_k", "site_code").agg(
        F.max("ts").alias("last_ts"), F.max("loaded_at").alias("last_loaded_at"),
        F.count("*").cast("bigint").alias("rows"), F.grouping("site_code").alias("_g"))
    return out.select(F.when(F.col("_g") == 1, F.lit(ALL)).otherwise(F.col("site_code")).alias("site_code"),
                      "last_ts", "last_loaded_at", "rows")


# --- scheduled runs over a warehouse root -------------------------------------------

def encounter_fact_query(spark: SparkSession, root: str, run_date: DateLike = DEFAULT_RUN_DATE) -> DataFrame:
    t = Tables(spark, root)
    return encounter_fact(t.encounters, t.roster, t.staff, t.codebook, run_date)


def clinician_attendance_query(spark: SparkSession, root: str) -> DataFrame:
    return clinician_attendance(Tables(spark, root).encounters)


def diagnosis_fact_query(spark: SparkSession, root: str, month: DateLike = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return diagnosis_fact(t.encounters, t.staff, t.codebook, month)


def visit_demographics_query(spark: SparkSession, root: str, month: DateLike = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return visit_demographics(t.encounters, t.roster, t.codebook, month)


def prenatal_summary_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return prenatal_summary(t.encounters, t.codebook)


def prenatal_indicator_query(spark: SparkSession, root: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return prenatal_indicator(t.encounters, t.codebook, as_of)


def specialty_referrals_query(spark: SparkSession, root: str, month: DateLike = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return specialty_referrals(t.authorizations, t.roster, t.staff, t.codebook, month)


def referral_totals_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return referral_totals(t.authorizations, t.codebook)


def active_patients_monthly_query(spark: SparkSession, root: str) -> DataFrame:
    return active_patients_monthly(Tables(spark, root).encounters)


def approx_active_patients_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_active_patients(Tables(spark, root).encounters)


def encounter_high_water_mark_query(spark: SparkSession, root: str) -> DataFrame:
    return encounter_high_water_mark(Tables(spark, root).encounters)


def patients_past_year_query(spark: SparkSession, root: str) -> DataFrame:
    """Store the monthly sketches, then count every year up to a month from them."""
    visits = Tables(spark, root).encounters
    path = shared_dir(spark, "patient_sketches", uuid.uuid4().hex)
    monthly_patient_sketches(visits).write.parquet(path)
    first, last = visits.agg(F.min("ts"), F.max("ts")).first()
    if first is None:
        first = last = DEFAULT_AS_OF
    return patients_past_year(spark.read.parquet(path), period_of(first), period_of(last))
