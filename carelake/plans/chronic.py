"""Monthly chronic-disease indicators: screening, glycaemic control, registries, totals.

Event tables (labs, visits, admissions) are reduced to one row per patient with
grouped aggregates and then joined to the month's cohort, so each event table
is scanned once and the patient join never multiplies rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.dates import DateLike, add_months, ts_lit, whole_days
from carelake.functions.text import normalize_text
from carelake.operators.aggregation import ALL, with_totals
from carelake.plans.clinical import (MonthBounds, adult_population, chronic_visits, cohort,
                                     hba1c_values, not_placeholder, with_lab_group)
from carelake.plans.schedule import DEFAULT_AS_OF
from carelake.session import shared_dir
from carelake.sources.sinks import replace_partitions, report_export
from carelake.sources.warehouse import Tables

# Glycaemic control thresholds (HbA1c, %): on target at or below TARGET_UNDER_65
# before age 65 and TARGET_65_PLUS from 65; otherwise "improved" when at least
# MIN_TESTS results span MIN_DAYS whole days and the drop from first to last
# reaches the step for the first value's range.
TARGET_UNDER_65 = "7.00"
TARGET_65_PLUS = "8.00"
SENIOR_AGE = 65
MIN_TESTS = 2
MIN_DAYS = 335
DROP_ABOVE_10 = "2.00"
DROP_8_TO_10 = "1.00"
DROP_BELOW_8 = "0.50"

SCREENING_GROUPS = {"creatinine": "CREATININE", "urinalysis": "URINALYSIS", "microalbumin": "MICROALBUMIN"}


def _dec(v: str) -> Column:
    return F.lit(v).cast("decimal(6,2)")


def hba1c_series(values: DataFrame) -> DataFrame:
    """Per patient: count, first and last (by time, then value) and whole days between."""
    s = F.struct("validated_at", "value")
    agg = values.groupBy("patient_id").agg(
        F.count("*").alias("tests"), F.min(s).alias("_f"), F.max(s).alias("_l"))
    return agg.select(
        "patient_id", F.col("tests").cast("bigint"),
        F.col("_f.value").alias("first_value"), F.col("_f.validated_at").alias("first_at"),
        F.col("_l.value").alias("last_value"), F.col("_l.validated_at").alias("last_at"),
        whole_days(F.col("_f.validated_at"), F.col("_l.validated_at")).alias("days"))


def hba1c_first_last(lab_results: DataFrame, codebook: DataFrame) -> DataFrame:
    """First and last HbA1c of every identified patient over all time, change and days."""
    v = hba1c_values(lab_results, codebook).where(not_placeholder())
    s = hba1c_series(v)
    return s.select("patient_id", "tests", "first_value", "first_at", "last_value", "last_at",
                    (F.col("first_value") - F.col("last_value")).cast("decimal(7,2)").alias("change"), "days")


def control_class(age: Column, tests: Column, first: Column, last: Column, days: Column) -> Column:
    on_target = F.when(F.coalesce(age, F.lit(0)) >= SENIOR_AGE, last <= _dec(TARGET_65_PLUS)) \
        .otherwise(last <= _dec(TARGET_UNDER_65))
    drop = first - last
    step = (F.when(first > _dec("10.00"), drop >= _dec(DROP_ABOVE_10))
            .when(first >= _dec("8.00"), drop >= _dec(DROP_8_TO_10))
            .otherwise(drop >= _dec(DROP_BELOW_8)))
    improved = (tests >= MIN_TESTS) & (days >= MIN_DAYS) & step
    return F.when(on_target, "target").when(improved, "improved").otherwise("uncontrolled")


def diabetic_cohort(roster: DataFrame, as_of: DateLike) -> DataFrame:
    return cohort(roster, as_of, F.col("sw_diabetes") == 1)


def glycemic_control(roster: DataFrame, lab_results: DataFrame, codebook: DataFrame,
                     as_of: DateLike) -> DataFrame:
    """Each tested diabetic patient: target, improved or uncontrolled over a year of HbA1c."""
    b = MonthBounds(as_of)
    coh = diabetic_cohort(roster, as_of)
    # per-patient series first, then the cohort join: a hot patient id collapses map-side
    s = hba1c_series(hba1c_values(lab_results, codebook, b.m_minus(365), b.n_ts))
    out = coh.join(s, "patient_id", "inner")
    control = control_class(F.col("age"), F.col("tests"), F.col("first_value"), F.col("last_value"), F.col("days"))
    return out.select("patient_id", "site_code", "age", "tests", "first_value", "first_at", "last_value",
                      "last_at", "days", control.alias("control"),
                      F.when(control == "uncontrolled", 0).otherwise(1).cast("int").alias("controlled"))


def chronic_screening(roster: DataFrame, lab_results: DataFrame, codebook: DataFrame,
                      as_of: DateLike) -> DataFrame:
    """Per diabetic or hypertensive patient: creatinine, urinalysis, microalbuminuria in the past year."""
    b = MonthBounds(as_of)
    cond = (F.col("sw_diabetes") == 1) | (F.col("sw_hypertension") == 1)
    coh = cohort(roster, as_of, cond)
    flags = (roster.where(F.col("period") == F.lit(b.p))
             .groupBy(F.trim("patient_id").alias("patient_id"))
             .agg(F.max(F.when(F.col("sw_diabetes") == 1, 1).otherwise(0)).alias("diabetes"),
                  F.max(F.when(F.col("sw_hypertension") == 1, 1).otherwise(0)).alias("hypertension")))
    labs = (lab_results.where((F.col("validated_at") >= ts_lit(b.m_minus(365))) & (F.col("validated_at") < ts_lit(b.n_ts)))
            .select(F.trim("patient_id").alias("patient_id"), "test"))
    tested = (with_lab_group(labs, codebook, list(SCREENING_GROUPS.values()))
              .groupBy("patient_id")
              .agg(*[F.max(F.when(F.col("test_group") == g, 1).otherwise(0)).alias(n)
                     for n, g in SCREENING_GROUPS.items()]))
    out = coh.join(flags, "patient_id", "left").join(tested, "patient_id", "left")
    flag_cols = [F.coalesce(F.col(n), F.lit(0)).cast("int").alias(n) for n in SCREENING_GROUPS]
    out = out.select("patient_id", "site_code", F.col("diabetes").cast("int"), F.col("hypertension").cast("int"),
                     *flag_cols)
    all_three = F.when((F.col("creatinine") == 1) & (F.col("urinalysis") == 1) & (F.col("microalbumin") == 1), 1)
    return out.withColumn("all_three", all_three.otherwise(0).cast("int"))


def _totals_with_population(rows: DataFrame, measures: dict[str, Column], roster: DataFrame,
                            as_of: DateLike, with_adults: bool) -> DataFrame:
    """Sums per site of registry rows, an ``ALL`` row, and optionally the adult population.

    Rows are summed per site first; the ``ALL`` row is one more grouping set
    over those few site rows, so it sums the adult population over sites too.
    """
    b = MonthBounds(as_of)
    site_level = rows.groupBy("site_code").agg(*[F.sum(m).cast("bigint").alias(n) for n, m in measures.items()])
    cols = list(measures)
    if with_adults:
        site_level = site_level.join(adult_population(roster, as_of), "site_code", "left").withColumn(
            "adult_population", F.coalesce("adult_population", F.lit(0)).cast("bigint"))
        cols.append("adult_population")
    out = with_totals(site_level.withColumn("_k", F.lit(1)), ["_k", "site_code"], "site_code",
                      [F.sum(c).cast("bigint").alias(c) for c in cols])
    return out.select(F.lit(b.p).alias("period"), "site_code", *cols)


def chronic_screening_totals(roster: DataFrame, lab_results: DataFrame, codebook: DataFrame,
                             as_of: DateLike, screening: DataFrame | None = None) -> DataFrame:
    rows = screening if screening is not None else chronic_screening(roster, lab_results, codebook, as_of)
    measures = {"patients": F.lit(1), "creatinine": F.col("creatinine"), "urinalysis": F.col("urinalysis"),
                "microalbumin": F.col("microalbumin"), "all_three": F.col("all_three")}
    return _totals_with_population(rows, measures, roster, as_of, with_adults=True)


def _hospital_flags(admissions: DataFrame, b: MonthBounds) -> DataFrame:
    in_month = (F.col("admitted_at") >= ts_lit(b.m_ts)) & (F.col("admitted_at") < ts_lit(b.n_ts))
    return (admissions.where(in_month & F.col("kind").isin("hospital", "emergency"))
            .groupBy(F.trim("patient_id").alias("patient_id"))
            .agg(F.max(F.when(F.col("kind") == "hospital", 1).otherwise(0)).alias("admitted"),
                 F.max(F.when(F.col("kind") == "emergency", 1).otherwise(0)).alias("emergency")))


def diabetes_registry(roster: DataFrame, lab_results: DataFrame, encounters: DataFrame,
                      admissions: DataFrame, codebook: DataFrame, as_of: DateLike,
                      control: DataFrame | None = None) -> DataFrame:
    """One row per diabetic member with newness, testing, control, visits and hospital use."""
    b = MonthBounds(as_of)
    coh = diabetic_cohort(roster, as_of)
    previous = diabetic_cohort(roster, add_months(b.p, -1)).select("patient_id").withColumn("_prev", F.lit(1))
    recent = (lab_results.where((F.col("validated_at") >= ts_lit(b.m_minus(211))) & (F.col("validated_at") < ts_lit(b.n_ts)))
              .select(F.trim("patient_id").alias("patient_id"), "test"))
    recent = (with_lab_group(recent, codebook, ["HBA1C"])
              .select("patient_id").distinct().withColumn("hba1c_recent", F.lit(1)))
    control = (control if control is not None else glycemic_control(roster, lab_results, codebook, as_of)).select(
        "patient_id", "controlled")
    ts = F.col("ts")
    month = (ts >= ts_lit(b.m_ts)) & (ts < ts_lit(b.n_ts))
    year = (ts >= ts_lit(b.m_minus(365))) & (ts < ts_lit(b.n_ts))
    visits = (chronic_visits(encounters, codebook, b.m_minus(365), b.n_ts)
              .groupBy("patient_id")
              .agg(F.max(F.when((ts > ts_lit(b.m_minus(211))) & (ts < ts_lit(b.m_ts)), 1).otherwise(0)).alias("visit_recent"),
                   F.count_if(month & (F.col("role") == "nurse")).alias("nurse_month"),
                   F.count_if(month & (F.col("role") == "physician")).alias("physician_month"),
                   F.count_if(year & (F.col("role") == "nurse")).alias("nurse_year"),
                   F.count_if(year & (F.col("role") == "physician")).alias("physician_year")))
    hosp = _hospital_flags(admissions, b)
    out = (coh.join(previous, "patient_id", "left").join(recent, "patient_id", "left")
           .join(control, "patient_id", "left").join(visits, "patient_id", "left").join(hosp, "patient_id", "left"))

    def z(c: str, t: str = "int") -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c)

    return out.select(F.lit(b.p).alias("period"), "patient_id", "site_code",
                      F.when(F.col("_prev").isNull(), 1).otherwise(0).cast("int").alias("is_new"),
                      z("hba1c_recent"), z("controlled"), z("visit_recent"),
                      z("nurse_month", "bigint"), z("physician_month", "bigint"),
                      z("nurse_year", "bigint"), z("physician_year", "bigint"),
                      z("admitted"), z("emergency"), "phone", "email")


def diabetes_coverage_totals(roster: DataFrame, lab_results: DataFrame, encounters: DataFrame,
                             admissions: DataFrame, codebook: DataFrame, as_of: DateLike,
                             registry: DataFrame | None = None) -> DataFrame:
    reg = registry if registry is not None else diabetes_registry(
        roster, lab_results, encounters, admissions, codebook, as_of)
    c, v = F.col("controlled") == 1, F.col("visit_recent") == 1
    measures = {
        "patients": F.lit(1), "new_patients": F.col("is_new"), "tested": F.col("hba1c_recent"),
        "controlled": F.col("controlled"), "covered": F.col("visit_recent"),
        "controlled_nurse": F.when(c, F.col("nurse_month")).otherwise(0),
        "controlled_physician": F.when(c, F.col("physician_month")).otherwise(0),
        "admitted_covered": F.when(v, F.col("admitted")).otherwise(0),
        "admitted_uncovered": F.when(~v, F.col("admitted")).otherwise(0),
        "emergency_covered": F.when(v, F.col("emergency")).otherwise(0),
        "emergency_uncovered": F.when(~v, F.col("emergency")).otherwise(0),
    }
    return _totals_with_population(reg, measures, roster, as_of, with_adults=True)


def hypertension_registry(roster: DataFrame, encounters: DataFrame, admissions: DataFrame,
                          codebook: DataFrame, as_of: DateLike) -> DataFrame:
    """One row per hypertensive member with recent programme visit and hospital use."""
    b = MonthBounds(as_of)
    coh = cohort(roster, as_of, F.col("sw_hypertension") == 1)
    ts = F.col("ts")
    visits = (chronic_visits(encounters, codebook, b.m_minus(211), b.m_ts + dt.timedelta(microseconds=1))
              .where((ts > ts_lit(b.m_minus(211))) & (ts <= ts_lit(b.m_ts)))
              .select("patient_id").distinct().withColumn("visit_recent", F.lit(1)))
    hosp = _hospital_flags(admissions, b)
    out = coh.join(visits, "patient_id", "left").join(hosp, "patient_id", "left")
    return out.select(F.lit(b.p).alias("period"), "patient_id", "site_code",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c)
                        for c in ("visit_recent", "admitted", "emergency")],
                      "phone", "email")


def hypertension_coverage_totals(roster: DataFrame, encounters: DataFrame, admissions: DataFrame,
                                 codebook: DataFrame, as_of: DateLike, registry: DataFrame | None = None) -> DataFrame:
    reg = registry if registry is not None else hypertension_registry(roster, encounters, admissions, codebook, as_of)
    v = F.col("visit_recent") == 1
    measures = {
        "patients": F.lit(1), "covered": F.when(v, 1).otherwise(0), "uncovered": F.when(v, 0).otherwise(1),
        "admitted_covered": F.when(v, F.col("admitted")).otherwise(0),
        "admitted_uncovered": F.when(~v, F.col("admitted")).otherwise(0),
        "emergency_covered": F.when(v, F.col("emergency")).otherwise(0),
        "emergency_uncovered": F.when(~v, F.col("emergency")).otherwise(0),
    }
    return _totals_with_population(reg, measures, roster, as_of, with_adults=False)


def chronic_visit_frequency(encounters: DataFrame, codebook: DataFrame) -> DataFrame:
    """Chronic-programme visits per month, site and clinician by role, with ALL per month."""
    v = chronic_visits(encounters, codebook).withColumn(
        "period", F.make_date(F.year("ts"), F.month("ts"), F.lit(15)))
    names = (encounters.groupBy("clinician_id")
             .agg(F.max_by(F.col("clinician_name"), F.struct("loaded_at", "clinician_name")).alias("_n"))
             .select("clinician_id", normalize_text(F.col("_n")).alias("clinician_name")))
    aggs = [F.count_if(F.col("role") == "nurse").alias("nurse_visits"),
            F.count_if(F.col("role") == "physician").alias("physician_visits"),
            F.count("*").alias("visits")]
    out = v.groupingSets([["period", "site_code", "clinician_id"], ["period"]],
                         "period", "site_code", "clinician_id").agg(*aggs, F.grouping("site_code").alias("_g"))
    out = out.join(names, "clinician_id", "left")
    is_all = F.col("_g") == 1
    return out.select(
        "period",
        F.when(is_all, F.lit(ALL)).otherwise(F.col("site_code")).alias("site_code"),
        F.when(is_all, F.lit(ALL)).otherwise(F.col("clinician_id")).alias("clinician_id"),
        F.when(is_all, F.lit(ALL)).otherwise(F.col("clinician_name")).alias("clinician_name"),
        *[F.col(c).cast("bigint").alias(c) for c in ("nurse_visits", "physician_visits", "visits")])


def lost_to_follow_up(roster: DataFrame, lab_results: DataFrame, encounters: DataFrame,
                      codebook: DataFrame, as_of: DateLike, min_age: int = 70,
                      remote_days: int = 152, in_person_days: int = 365,
                      control: DataFrame | None = None) -> DataFrame:
    """Tested diabetics over ``min_age`` without recent remote or in-person programme contact."""
    b = MonthBounds(as_of)
    g = control if control is not None else glycemic_control(roster, lab_results, codebook, as_of)
    g = g.where(F.col("age") > min_age)
    ts = F.col("ts")
    contact = (chronic_visits(encounters, codebook, until=b.n_ts)
               .groupBy("patient_id")
               .agg(F.max(F.when((F.col("remote") == 1) & (ts >= ts_lit(b.m_minus(remote_days))), 1)
                          .when((F.col("remote") == 0) & (ts >= ts_lit(b.m_minus(in_person_days))), 1)
                          .otherwise(0)).alias("_contact"),
                    F.max("ts").alias("last_visit")))
    out = g.join(contact, "patient_id", "left").where(F.coalesce(F.col("_contact"), F.lit(0)) == 0)
    return out.select("patient_id", "site_code", "age", "last_value", "control", "last_visit")


# --- the monthly job: seven tables and a worklist ------------------------------------

MONTHLY_TABLES = ("glycemic_control", "chronic_screening", "chronic_screening_totals", "diabetes_registry",
                  "diabetes_coverage_totals", "hypertension_registry", "hypertension_coverage_totals")


def chronic_monthly_outputs(roster: DataFrame, lab_results: DataFrame, encounters: DataFrame,
                            admissions: DataFrame, codebook: DataFrame, as_of: DateLike,
                            share: bool = False) -> dict[str, DataFrame]:
    """The seven monthly tables and the follow-up worklist, keyed by table name.

    With ``share`` the per-patient tables that others build on (control,
    screening, both registries) are persisted and reused instead of recomputed.
    """
    def keep(df: DataFrame) -> DataFrame:
        return df.persist() if share else df

    control = keep(glycemic_control(roster, lab_results, codebook, as_of))
    screening = keep(chronic_screening(roster, lab_results, codebook, as_of))
    dm = keep(diabetes_registry(roster, lab_results, encounters, admissions, codebook, as_of, control))
    htn = keep(hypertension_registry(roster, encounters, admissions, codebook, as_of))
    return {
        "glycemic_control": control,
        "chronic_screening": screening,
        "chronic_screening_totals": chronic_screening_totals(roster, lab_results, codebook, as_of, screening),
        "diabetes_registry": dm,
        "diabetes_coverage_totals": diabetes_coverage_totals(roster, lab_results, encounters, admissions, codebook,
                                                             as_of, dm),
        "hypertension_registry": htn,
        "hypertension_coverage_totals": hypertension_coverage_totals(roster, encounters, admissions, codebook, as_of,
                                                                     htn),
        "lost_to_follow_up": lost_to_follow_up(roster, lab_results, encounters, codebook, as_of, control=control),
    }


def run_chronic_monthly(spark: SparkSession, root: str, out_dir: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Write the month's seven tables (replacing only that period) and export the worklist.

    Each output reads the columns and months of visits and labs that it needs; the
    worklist needs all of them for a patient's true last visit. Only the small
    per-patient tables are shared. Returns (table, period, rows) read back from
    what was written.
    """
    b = MonthBounds(as_of)
    t = Tables(spark, root)
    roster = t.roster.where(F.col("period").isin(F.lit(b.p), F.lit(add_months(b.p, -1)))).persist()
    outputs: dict[str, DataFrame] = {}
    try:
        outputs = chronic_monthly_outputs(roster, t.lab_results, t.encounters, t.admissions, t.codebook, as_of, share=True)
        for name in MONTHLY_TABLES:
            df = outputs[name]
            if "period" not in df.columns:
                df = df.withColumn("period", F.lit(b.p))
            replace_partitions(df, f"{out_dir}/{name}", ["period"])
        report_export(outputs["lost_to_follow_up"].withColumn("period", F.lit(b.p)),
                      f"{out_dir}/exports/lost_to_follow_up", ["period"])
    finally:
        for df in (roster, *outputs.values()):
            df.unpersist()
    written = None
    for name in MONTHLY_TABLES:
        part = (spark.read.schema("period date").parquet(f"{out_dir}/{name}").where(F.col("period") == F.lit(b.p))
                .groupBy("period").count().select(F.lit(name).alias("table_name"), "period",
                                                  F.col("count").cast("bigint").alias("rows")))
        written = part if written is None else written.unionByName(part)
    return written


def chronic_monthly_indicators_query(spark: SparkSession, root: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    return run_chronic_monthly(spark, root, shared_dir(spark, "chronic_monthly", uuid.uuid4().hex), as_of)


# --- scheduled runs over a warehouse root -------------------------------------------

def glycemic_control_query(spark: SparkSession, root: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return glycemic_control(t.roster, t.lab_results, t.codebook, as_of)


def hba1c_first_last_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return hba1c_first_last(t.lab_results, t.codebook)


def chronic_screening_query(spark: SparkSession, root: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return chronic_screening(t.roster, t.lab_results, t.codebook, as_of)


def chronic_screening_totals_query(spark: SparkSession, root: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return chronic_screening_totals(t.roster, t.lab_results, t.codebook, as_of)


def diabetes_registry_query(spark: SparkSession, root: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return diabetes_registry(t.roster, t.lab_results, t.encounters, t.admissions, t.codebook, as_of)


def diabetes_coverage_totals_query(spark: SparkSession, root: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return diabetes_coverage_totals(t.roster, t.lab_results, t.encounters, t.admissions, t.codebook, as_of)


def hypertension_registry_query(spark: SparkSession, root: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return hypertension_registry(t.roster, t.encounters, t.admissions, t.codebook, as_of)


def hypertension_coverage_totals_query(spark: SparkSession, root: str,
                                       as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return hypertension_coverage_totals(t.roster, t.encounters, t.admissions, t.codebook, as_of)


def chronic_visit_frequency_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return chronic_visit_frequency(t.encounters, t.codebook)


def lost_to_follow_up_query(spark: SparkSession, root: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return lost_to_follow_up(t.roster, t.lab_results, t.encounters, t.codebook, as_of)
