"""Outreach jobs: members who miss a preventive service, and whether appointments led to a visit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.dates import DateLike, age_years, reporting_period, ts_lit
from carelake.functions.text import PLACEHOLDER_PATIENT, upper_trim
from carelake.operators.aggregation import with_totals
from carelake.operators.relational import bounded_broadcast
from carelake.plans.clinical import MonthBounds, with_lab_group
from carelake.plans.schedule import DEFAULT_AS_OF
from carelake.sources.warehouse import Tables

LAB_SERVICES = ("HBA1C", "CREATININE", "URINALYSIS", "MICROALBUMIN")
PRENATAL_PROGRAMMES = ("prenatal_intake", "prenatal_followup")
# Document number behind the document type, as in "CC 1000000007".
DOCUMENT_NUMBER = r"(?s)^\s*\S+\s+(.*?)\s*$"


def services_due(roster: DataFrame, as_of: DateLike) -> DataFrame:
    """(patient_id, service, site_code) for each preventive service that a member of the month should have in a year."""
    b = MonthBounds(as_of)
    age = age_years(F.col("birth_date"), b.p)
    diabetic, chronic = F.col("sw_diabetes") == 1, (F.col("sw_diabetes") == 1) | (F.col("sw_hypertension") == 1)
    rules = {"hba1c": diabetic, "creatinine": chronic, "urinalysis": chronic, "microalbumin": chronic,
             "prenatal": F.col("sw_prenatal") == 1, "cytology": (upper_trim(F.col("sex")) == "F") & age.between(25, 65), "dental": age > 2}
    members = roster.where(F.col("period") == F.lit(b.p)).groupBy(F.trim("patient_id").alias("patient_id")).agg(
        F.min("site_code").alias("site_code"), *[F.max(F.coalesce(rule, F.lit(False))).alias(service) for service, rule in rules.items()])
    due = F.array_compact(F.array(*[F.when(F.col(service), F.lit(service)) for service in rules]))
    return members.select("patient_id", F.explode(due).alias("service"), "site_code")


def services_done(lab_results: DataFrame, encounters: DataFrame, dental_visits: DataFrame, feed_rows: DataFrame,
                  codebook: DataFrame, as_of: DateLike) -> DataFrame:
    """(patient_id, service) pairs that occur in the month or the 365 days before it, whatever the result."""
    b = MonthBounds(as_of)

    def seen(df: DataFrame, at: str) -> DataFrame:
        return df.where((F.col(at) >= ts_lit(b.m_minus(365))) & (F.col(at) < ts_lit(b.n_ts)))

    def named(df: DataFrame, service: Column) -> DataFrame:
        return df.select(F.trim("patient_id").alias("patient_id"), service.alias("service"))

    prenatal = codebook.where((F.col("code_system") == "service") & F.col("subcategory").isin(*PRENATAL_PROGRAMMES))
    visits = seen(encounters, "ts").join(bounded_broadcast(prenatal.select(F.col("code").alias("service_code"))), "service_code", "left_semi")
    dental = dental_visits.where((F.col("visit_date") >= F.lit(b.m - dt.timedelta(days=365))) & (F.col("visit_date") < F.lit(b.n)))
    done = (named(with_lab_group(seen(lab_results, "validated_at"), codebook, LAB_SERVICES), F.lower("test_group"))
            .unionByName(named(visits, F.lit("prenatal"))).unionByName(named(dental, F.lit("dental")))
            .unionByName(named(seen(feed_rows.where("feed = 'cytologies'"), "feed_at"), F.lit("cytology"))))
    return done.distinct()


def care_gaps_query(spark: SparkSession, root: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Services that members are due for and haven't had in the past year, one row each."""
    t = Tables(spark, root)
    done = services_done(t.lab_results, t.encounters, t.dental_visits, t.feed_rows, t.codebook, as_of)
    return services_due(t.roster, as_of).join(done, ["patient_id", "service"], "left_anti").select("patient_id", "service", "site_code")


def appointment_attendance(feed_rows: DataFrame, encounters: DataFrame) -> DataFrame:
    """Kept, missed and unmarked appointments per month, agenda and site, with those that the visits contradict.

    Appointments are counted per patient and day before they meet the visits, so
    the many without a patient become few rows. ALL covers an agenda's sites.
    """
    rows = feed_rows.where("feed = 'appointments'").dropDuplicates(["row_id", "feed_at"])
    patient = F.regexp_extract("patient_document", DOCUMENT_NUMBER, 1)
    mark = upper_trim(F.col("attended"))
    keys = ["agenda", "site_name", "day", "patient_id"]
    booked = rows.select("agenda", "site_name", F.to_date("feed_at").alias("day"), mark.alias("mark"),
                         F.when(~patient.isin("", PLACEHOLDER_PATIENT), patient).alias("patient_id")).groupBy(*keys).agg(
        F.count("*").alias("appointments"), F.count_if(F.col("mark") == "SI").alias("kept"), F.count_if(F.col("mark") == "NO").alias("missed"))
    visits = encounters.select(F.trim("patient_id").alias("patient_id"), F.to_date("ts").alias("day")).distinct()
    met = booked.join(visits.withColumn("seen", F.lit(True)), ["patient_id", "day"], "left")
    total = lambda name, only=None: F.sum(name if only is None else F.when(only, F.col(name)).otherwise(0)).cast("bigint")
    seen = F.col("seen").isNotNull()
    out = with_totals(met.withColumn("period", reporting_period(F.col("day"))), ["period", "agenda", "site_name"], "site_name", [
        total("appointments").alias("appointments"), total("kept").alias("kept"), total("missed").alias("missed"),
        total("kept", ~seen).alias("kept_without_visit"), total("missed", seen).alias("missed_with_visit")])
    return out.select("period", "agenda", "site_name", "appointments", "kept", "missed",
                      (F.col("appointments") - F.col("kept") - F.col("missed")).alias("unmarked"), "kept_without_visit", "missed_with_visit")


def appointment_attendance_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return appointment_attendance(t.feed_rows, t.encounters)
