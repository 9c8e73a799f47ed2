"""Everything that happened to a patient, from all feeds, as one table of dated events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.text import PLACEHOLDER_PATIENT, is_digits
from carelake.operators.aggregation import union_tagged
from carelake.sources.warehouse import Tables

EVENT_COLUMNS = {"patient_id": "string", "event_at": "timestamp_ntz", "origin": "string", "event_no": "string",
                 "site_code": "string", "code": "string", "clinician_id": "string", "result": "string", "stay_days": "int"}


def _events(df: DataFrame, at: str, number: str, code: str | None, clinician: str | None, *own: str) -> DataFrame:
    """A feed's rows under the names of the history; ``own`` columns keep theirs."""
    def named(source: str | None, name: str) -> list[Column]:
        return [] if source is None else [F.col(source).alias(name)]

    return df.select("patient_id", F.col(at).cast("timestamp_ntz").alias("event_at"),
                     F.col(number).cast("string").alias("event_no"), "site_code", *named(code, "code"),
                     *named(clinician, "clinician_id"), *own)


def patient_event_history(encounters: DataFrame, lab_results: DataFrame, authorizations: DataFrame, admissions: DataFrame,
                          dental_visits: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Visits, results, authorisations, hospital events, dental visits and cytologies, tagged with their origin.

    Rows of unidentified patients are left out. Rows equal in all columns are one event.
    """
    events = union_tagged({
        "encounters": _events(encounters, "ts", "encounter_id", "service_code", "clinician_id"),
        "lab_results": _events(lab_results, "validated_at", "order_no", "test", "clinician_id", "result"),
        "authorizations": _events(authorizations, "printed_at", "authorization_no", "service_code", "prescriber_id"),
        "admissions": _events(admissions, "admitted_at", "event_no", "dx_code", None, "stay_days"),
        "dental_visits": _events(dental_visits, "visit_date", "visit_id", "procedure_code", "clinician_id"),
        "cytologies": _events(feed_rows.where(F.col("feed") == "cytologies"), "feed_at", "row_id", None, "clinician_id",
                              "result"),
    }, "origin").withColumn("patient_id", F.trim("patient_id"))
    known = events.where(is_digits(F.col("patient_id")) & (F.col("patient_id") != PLACEHOLDER_PATIENT))
    return known.select(*[F.col(c).cast(kind).alias(c) for c, kind in EVENT_COLUMNS.items()]).distinct()


def patient_event_history_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return patient_event_history(t.encounters, t.lab_results, t.authorizations, t.admissions, t.dental_visits, t.feed_rows)
