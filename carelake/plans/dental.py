"""Dental programme jobs: visit identifiers, monthly activity and plaque control."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.dates import DateLike, age_years, month_start, next_month_start, period_of, reporting_period
from carelake.functions.text import clock_seconds, clock_text, is_junk_patient, split_part, upper_trim
from carelake.operators.relational import bounded_broadcast, latest_staff_row
from carelake.plans.schedule import DEFAULT_AS_OF
from carelake.plans.sheets import dental_hours
from carelake.sources.warehouse import Tables


def dental_visit_parse(dental_visits: DataFrame) -> DataFrame:
    """Clinician, patient and date from each visit id; clock times as HH:MM:SS; junk patients marked."""
    vid = F.col("visit_id")
    parts = F.split(vid, "-")
    date_text = F.when(F.size(parts) >= 6, F.concat_ws("-", F.get(parts, 3), F.get(parts, 4), F.get(parts, 5)))
    start, end = clock_text(F.col("start_text")), clock_text(F.col("end_text"))
    minutes = F.floor((clock_seconds(end) - clock_seconds(start)) / 60).cast("int")
    return dental_visits.select(
        "visit_id", split_part(vid, "-", 0).alias("id_clinician"),
        F.coalesce(split_part(vid, "-", 2), F.lit("")).alias("id_patient"),
        F.try_to_timestamp(date_text, F.lit("yyyy-MM-dd")).cast("date").alias("id_date"),
        start.alias("start_time"), end.alias("end_time"),
        F.when(start.isNotNull() & end.isNotNull(), minutes).alias("minutes"),
        is_junk_patient(F.col("patient_id")).alias("junk"))


def dental_activity(dental_visits: DataFrame, roster: DataFrame, payloads: DataFrame, month: DateLike) -> DataFrame:
    """The month's dental procedures with dentist hours, patient site and age, and site members."""
    p = period_of(month)
    lo, hi = month_start(month), next_month_start(month)
    visits = (dental_visits.where((F.col("visit_date") >= F.lit(lo)) & (F.col("visit_date") < F.lit(hi)))
              .distinct().where(~is_junk_patient(F.col("patient_id"))))
    at_p = roster.where(F.col("period") == F.lit(p))
    home = (at_p.groupBy(F.trim("patient_id").alias("_pid"))
            .agg(F.min(F.struct("site_code", age_years(F.col("birth_date"), F.lit(p)).alias("age"))).alias("_h")))
    members = bounded_broadcast(at_p.groupBy("site_code").agg(
        F.count_distinct("patient_id").cast("bigint").alias("site_population")))
    hours = bounded_broadcast(dental_hours(payloads).where((F.col("year") == p.year) & (F.col("month") == p.month))
                              .select("clinician_id", F.col("hours").alias("clinician_hours")))
    out = (visits.withColumn("_pid", F.trim("patient_id")).join(home, "_pid", "left")
           .withColumn("site_code", F.coalesce(F.col("_h.site_code"), F.col("site_code")))
           .withColumn("age", F.col("_h.age"))
           .join(hours, "clinician_id", "left")
           .join(members, "site_code", "left"))
    return out.select("visit_id", "patient_id", "clinician_id", "visit_date", "procedure_code", "site_code", "age",
                      "clinician_hours",
                      F.coalesce("site_population", F.lit(0)).cast("bigint").alias("site_population"))


def dental_hours_utilisation(dental_visits: DataFrame, payloads: DataFrame) -> DataFrame:
    """Procedures per clinic hour of every dentist and month with either."""
    procedures = (dental_visits.distinct().where(~is_junk_patient(F.col("patient_id")))
                  .groupBy(reporting_period(F.col("visit_date")).alias("period"), F.trim("clinician_id").alias("clinician_id"))
                  .agg(F.count("*").alias("procedures")))
    listed = (dental_hours(payloads).where((F.col("clinician_id") != "") & F.col("hours").isNotNull()
                                           & F.col("month").between(1, 12) & F.col("year").between(1, 9999))
              .select(F.make_date("year", "month", F.lit(15)).alias("period"), "clinician_id", "hours"))
    out = procedures.join(listed, ["period", "clinician_id"], "full")
    return out.select("period", "clinician_id", F.coalesce("procedures", F.lit(0)).cast("bigint").alias("procedures"), "hours",
                      F.try_divide(F.coalesce("procedures", F.lit(0)).cast("double"), F.col("hours")).alias("per_hour"))


def dental_controlled(dental_visits: DataFrame, staff: DataFrame, month: DateLike, lookback_days: int = 60) -> DataFrame:
    """Patients with a controlled-plaque visit this month and their distinct visit days in the window."""
    m, n = month_start(month), next_month_start(month)
    start = month_start(m - dt.timedelta(days=lookback_days))
    v = (dental_visits.where((F.col("visit_date") >= F.lit(start)) & (F.col("visit_date") < F.lit(n))
                             & ~is_junk_patient(F.col("patient_id")))
         .select(F.trim("patient_id").alias("patient_id"), "visit_date", F.trim("clinician_id").alias("clinician_id"),
                 (upper_trim(F.col("controlled")) == "SI").alias("_ok")))
    in_month = F.col("visit_date") >= F.lit(m)
    ctl = F.col("_ok") & in_month
    per = v.groupBy("patient_id").agg(
        F.count_distinct("visit_date").cast("bigint").alias("visit_days"),
        F.min(F.when(ctl, F.struct((-F.unix_date("visit_date")).alias("_d"), F.col("clinician_id")))).alias("_last"),
        F.max(F.when(ctl, 1)).alias("_has"))
    per = per.where(F.col("_has") == 1)
    jobs = bounded_broadcast(latest_staff_row(staff, ["job"]).select("clinician_id", upper_trim(F.col("job")).alias("_job")))
    out = per.select("patient_id", "visit_days", F.col("_last.clinician_id").alias("clinician_id")).join(
        jobs, "clinician_id", "left")
    return out.select("patient_id", "visit_days", "clinician_id",
                      F.coalesce("_job", F.lit("EXTERNAL")).alias("clinician_job"))


# --- scheduled runs over a warehouse root -------------------------------------------

def dental_visit_parse_query(spark: SparkSession, root: str) -> DataFrame:
    return dental_visit_parse(Tables(spark, root).dental_visits)


def dental_activity_query(spark: SparkSession, root: str, month: DateLike = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return dental_activity(t.dental_visits, t.roster, t.sheet_payloads, month)


def dental_controlled_query(spark: SparkSession, root: str, month: DateLike = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return dental_controlled(t.dental_visits, t.staff, month)


def dental_hours_utilisation_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dental_hours_utilisation(t.dental_visits, t.sheet_payloads)
