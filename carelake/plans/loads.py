"""Replication and load-maintenance jobs.

Each feed is copied from its source into the warehouse with a window on its
event time, a deduplication key checked against the target, a cadence gate on
the load ledger, a guarded write and a ledger row. The functions here return
the batch that would be written; ``run_*`` helpers perform the write and the
ledger append.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.dates import (DateLike, add_months, last_week_sunday, period_of, period_window, to_date,
                                      ts_lit, week_monday)
from carelake.functions.text import blank_to_null, clock_text, upper_trim
from carelake.operators.loading import (gate_open, load_summary, loads_due, new_periods, new_rows, new_rows_lookback,
                                        upstream_ready)
from carelake.operators.relational import bounded_broadcast
from carelake.plans.schedule import DEFAULT_AS_OF, DEFAULT_RUN_DATE, DEFAULT_WEEK_OF
from carelake.sources.sinks import append_ledger, replace_partitions, table_write
from carelake.sources.warehouse import Tables


# Columns of the replicated visit table.
VISIT_COLUMNS = ("encounter_id", "ts", "order_no", "site_code", "patient_id", "clinician_id", "service_code", "dx_code", "loaded_at")


@dataclass(frozen=True)
class FeedSpec:
    """How one feed replicates: its target table, event-time window, key, gate and write mode.

    With ``memory``, a time column, keys are SQL expressions, and only target rows
    of the month before are remembered: an older key loads again.
    """

    feed: str
    table: str
    window: str
    keys: tuple[str, ...]
    cadence: str | None
    mode: str = "append"
    window_lag_days: int = 0
    memory: str | None = None


# The replicated feeds: (feed, target table, window, dedup key, gate cadence, mode).
FEEDS: tuple[FeedSpec, ...] = (
    FeedSpec("encounters", "encounters", "today", ("encounter_id",), None),
    FeedSpec("cytology", "cytology", "today", ("cytology_id",), None),
    FeedSpec("queue_tickets", "queue_tickets", "yesterday", ("ticket_id",), None),
    FeedSpec("payments", "payments", "today", ("authorization_no",), None),
    FeedSpec("e_invoices", "e_invoices", "today", (), "day"),
    FeedSpec("imaging_orders", "imaging_orders", "yesterday", ("order_id",), None),
    FeedSpec("imaging_studies", "imaging_studies", "yesterday", ("study_id",), None),
    FeedSpec("imaging_patients", "imaging_patients", "yesterday", ("patient_id",), None),
    FeedSpec("imaging_reports", "imaging_reports", "yesterday", ("report_id",), None),
    FeedSpec("authorizations", "authorizations", "last_week", ("authorization_no", "service_code"), "week"),
    FeedSpec("lab_results", "lab_results", "last_week", (), "week"),
    FeedSpec("dental_visits", "dental_visits", "last_week", ("visit_id",), "week"),
    FeedSpec("dental_detail", "dental_detail", "last_week", ("detail_id",), "week"),
    FeedSpec("admissions", "admissions", "this_week", ("to_date(discharged_at)", "patient_id", "event_no"), "week",
             memory="discharged_at"),
    FeedSpec("emergencies", "emergencies", "this_week", ("to_date(admitted_at)", "patient_id", "dx_code"), "week",
             memory="admitted_at"),
    FeedSpec("staff_active", "staff_active", "all", (), "week", "replace"),
    FeedSpec("staff_history", "staff_history", "all", (), "week", "replace"),
    FeedSpec("sick_leave", "sick_leave", "this_month", ("leave_id",), "month", window_lag_days=15),
    FeedSpec("insurance_appointments", "insurance_appointments", "today", ("patient_id", "date", "time"), "day"),
    FeedSpec("programme_appointments", "programme_appointments", "this_month", (), "month"),
    FeedSpec("roster", "roster", "this_month", (), "month", "replace_partition"),
)

# Upstream tables each downstream report needs loaded on its run day.
REPORT_UPSTREAMS: tuple[tuple[str, str], ...] = (
    ("result_worklist", "lab_results"),
    ("encounter_fact", "encounters"), ("encounter_fact", "population"),
    ("lab_billing_fact", "lab_results"), ("lab_billing_fact", "population"), ("lab_billing_fact", "staff_active"),
    ("chronic_registry", "roster"), ("chronic_registry", "encounters"), ("chronic_registry", "lab_results"),
    ("dental_activity", "dental_visits"), ("dental_activity", "roster"),
)


def feed_cadences() -> list[tuple[str, str]]:
    return [(f.table, f.cadence or "day") for f in FEEDS]


def replication_plan(spark: SparkSession, ledger: DataFrame, as_of: DateLike,
                     feeds: Sequence[FeedSpec] = FEEDS) -> DataFrame:
    """Per feed: its extraction window, key, gate and whether the gate lets it load at ``as_of``."""
    d = to_date(as_of)
    rows = []
    for f in feeds:
        ref = d - dt.timedelta(days=f.window_lag_days)
        if f.window == "all":
            lo, hi = None, None
        else:
            lo, hi = period_window(f.window, ref)
        rows.append((f.feed, f.table, f.window, lo, hi, list(f.keys), f.cadence, f.mode))
    schema = ("feed string, table_name string, window string, window_start date, window_end date, "
              "dedup_key array<string>, gate string, mode string")
    plan = spark.createDataFrame(rows, schema)
    due = loads_due(spark, ledger, [(f.table, f.cadence or "day") for f in feeds], d).select(
        "table_name", F.col("loads").alias("loads_in_gate_window"), "due")
    # one row per listed feed: bounded by the argument
    out = plan.join(F.broadcast(due.dropDuplicates(["table_name"])), "table_name", "left")
    return out.select("feed", "table_name", "window", "window_start", "window_end", "dedup_key", "gate", "mode",
                      "loads_in_gate_window",
                      F.when(F.col("gate").isNull(), F.lit(True)).otherwise(F.col("due")).alias("will_load"))


def lab_results_weekly_load(lab_results: DataFrame, ledger: DataFrame, as_of: DateLike) -> DataFrame:
    """Last week's (Sunday to Saturday) lab results, repeats kept, if no lab load yet this week."""
    sun = last_week_sunday(as_of)
    rows = lab_results.where((F.col("validated_at") >= ts_lit(sun)) & (F.col("validated_at") < ts_lit(sun + dt.timedelta(days=7))))
    rows = rows.where(gate_open(ledger, "lab_results", "week", as_of))
    return rows.select("order_no", "patient_id", "kind", "test", "result", "validated_at", "abnormal")


def staff_history(staff: DataFrame) -> DataFrame:
    return staff


def staff_active(staff: DataFrame, ledger: DataFrame | None = None, as_of: DateLike | None = None) -> DataFrame:
    """One row per clinician whose latest row (by updated_at) has state 1, job normalised."""
    latest = staff.groupBy("clinician_id").agg(F.max_by(F.struct(*staff.columns), F.struct("updated_at", "state", "job", "name", "site_code", "hired")).alias("_r"))
    rows = latest.select("_r.*").where(F.trim("state") == "1")
    if ledger is not None and as_of is not None:
        rows = rows.where(gate_open(ledger, "staff_active", "week", as_of))
    return rows.select("clinician_id", "name", "site_code", upper_trim(F.col("job")).alias("job"), "hired", "updated_at")


def roster_monthly_load(roster: DataFrame, ledger: DataFrame, as_of: DateLike) -> DataFrame:
    """The month's delivered roster typed and stamped, loaded once per month."""
    p = period_of(as_of)
    rows = roster.where(F.col("period") == F.lit(p)).distinct()
    rows = rows.where(gate_open(ledger, "roster", "month", as_of))

    def name(c: str) -> F.Column:
        cleaned = F.upper(F.trim(F.regexp_replace(F.col(c), r"\s+", " ")))
        return F.when(cleaned != "", cleaned).alias(c)

    sex = upper_trim(F.col("sex"))
    return rows.select(
        "period", blank_to_null(F.col("patient_id")).alias("patient_id"),
        name("first_name"), name("second_name"), name("last_name"), name("second_last_name"),
        F.when(sex.isin("F", "M"), sex).alias("sex"), "birth_date", "site_code",
        F.col("sw_diabetes").cast("int"), F.col("sw_hypertension").cast("int"),
        F.col("sw_insulin").cast("int").alias("insulin"), F.lit(to_date(as_of)).alias("load_date"))


def daily_new_encounters(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Tonight's visit rows whose encounter_id the target lacks; repeats in the batch kept."""
    out = new_rows(batch, target, ["encounter_id"])
    return out.select(*VISIT_COLUMNS)


def missed_encounters(source: DataFrame, target: DataFrame, as_of: DateLike) -> DataFrame:
    """Visit rows that the target missed, going back for each site to the last day that it has a load of.

    A row is left out if its encounter_id was loaded on an earlier day, into the
    target or among the missed rows; repeats within a day are kept. Late visits
    count by their load day. A site that the target lacks is taken from its first row on.
    """
    day = F.to_date("loaded_at")
    marks = target.groupBy("site_code").agg(F.max(day).alias("mark")).withColumnRenamed("site_code", "_site")
    rows = source.withColumn("_day", day).where(F.col("_day") <= F.lit(to_date(as_of)))
    behind = rows.join(bounded_broadcast(marks), F.col("site_code").eqNullSafe(F.col("_site")), "left").where(
        F.coalesce(F.col("_day") > F.col("mark"), F.lit(True))).drop("_site", "mark")
    wanted = bounded_broadcast(behind.select("encounter_id").distinct())
    known = target.select("encounter_id", day.alias("_day")).join(wanted, "encounter_id", "left_semi")
    first = known.unionByName(behind.select("encounter_id", "_day")).groupBy("encounter_id").agg(F.min("_day").alias("_day"))
    return behind.join(first, ["encounter_id", "_day"], "left_semi").select(*VISIT_COLUMNS)


def weekly_new_admissions(admissions: DataFrame, target: DataFrame, ledger: DataFrame, as_of: DateLike,
                          kind: str = "hospital") -> DataFrame:
    """This week's loads of hospital admissions or emergency visits not already loaded last month.

    Key: (date, patient, event number) for admissions, (date, patient,
    diagnosis) for emergencies; only target rows dated in the month before the
    week's Monday are remembered, so an older key loads again.
    """
    mon = week_monday(as_of)
    nxt = mon + dt.timedelta(days=7)
    rows = admissions.where((F.col("kind") == kind) & (F.col("loaded_at") >= ts_lit(mon)) & (F.col("loaded_at") < ts_lit(nxt)))
    tgt = target.where(F.col("kind") == kind)
    if kind == "hospital":
        keys, ts_col, table = [F.to_date("discharged_at"), F.col("patient_id"), F.col("event_no")], "discharged_at", "admissions"
        cols = ["event_no", "patient_id", "admitted_at", "discharged_at", "dx_code", "stay_days", "loaded_at"]
    else:
        keys, ts_col, table = [F.to_date("admitted_at"), F.col("patient_id"), F.col("dx_code")], "admitted_at", "emergencies"
        cols = ["event_no", "patient_id", "admitted_at", "dx_code", "loaded_at"]
    fresh = new_rows_lookback(rows, tgt, keys, ts_col, add_months(mon, -1), mon)
    fresh = fresh.where(gate_open(ledger, table, "week", as_of))
    return fresh.select(*cols).distinct()


def weekly_new_dental_visits(dental_visits: DataFrame, target: DataFrame, ledger: DataFrame, as_of: DateLike) -> DataFrame:
    """Last week's dental visits with clock times, one per visit id the target lacks."""
    sun = last_week_sunday(as_of)
    rows = dental_visits.where((F.col("visit_date") >= F.lit(sun)) & (F.col("visit_date") < F.lit(sun + dt.timedelta(days=7))))
    rows = new_rows(rows, target, ["visit_id"]).where(gate_open(ledger, "dental_visits", "week", as_of))
    typed = rows.select("visit_id", "patient_id", "clinician_id", "visit_date",
                        clock_text(F.col("start_text")).alias("start_time"), clock_text(F.col("end_text")).alias("end_time"))
    one = typed.groupBy("visit_id").agg(F.min(F.struct("patient_id", "clinician_id", "visit_date", "start_time", "end_time")).alias("_r"))
    return one.select("visit_id", "_r.*")


def weekly_new_authorizations(authorizations: DataFrame, target: DataFrame, ledger: DataFrame, as_of: DateLike) -> DataFrame:
    """Last week's printed authorisations, one per (number, service), absent from the target."""
    sun = last_week_sunday(as_of)
    rows = authorizations.where((F.col("printed_at") >= ts_lit(sun)) & (F.col("printed_at") < ts_lit(sun + dt.timedelta(days=7))))
    rows = new_rows(rows, target, ["authorization_no", "service_code"]).where(
        gate_open(ledger, "authorizations", "week", as_of))
    first = rows.groupBy("authorization_no", "service_code").agg(
        F.min(F.struct("printed_at", "prescriber_id", "patient_id", "dx_code")).alias("_r"))
    return first.select("authorization_no", "service_code", F.col("_r.patient_id").alias("patient_id"),
                        F.col("_r.dx_code").alias("dx_code"), F.col("_r.printed_at").alias("printed_at"),
                        F.col("_r.prescriber_id").alias("prescriber_id"))


def registry_new_periods(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Batch rows of periods the registry target does not hold yet (repeats kept)."""
    return new_periods(batch, target).select("period", "patient_id", "site_code")


# --- runs that write ------------------------------------------------------------

def run_load(spark: SparkSession, batch: DataFrame, target_path: str, ledger_path: str, table_name: str,
             mode: str = "append", partition_by: Sequence[str] | None = None,
             at: dt.datetime | None = None) -> int:
    """Write a batch (guarded, or replacing its partitions) and append the ledger row, also for zero rows."""
    if mode == "replace_partitions":
        n = 0 if batch.isEmpty() else replace_partitions(batch, target_path, partition_by or [])
    else:
        n = table_write(batch, target_path, mode, partition_by)
    append_ledger(spark, ledger_path, table_name, n, at)
    return n


# --- scheduled runs over a warehouse root -------------------------------------------

def loads_due_query(spark: SparkSession, root: str, as_of: DateLike = DEFAULT_WEEK_OF) -> DataFrame:
    return loads_due(spark, Tables(spark, root).load_ledger, sorted(set(feed_cadences())), as_of)


def load_summary_query(spark: SparkSession, root: str) -> DataFrame:
    return load_summary(Tables(spark, root).load_ledger)


def upstream_ready_query(spark: SparkSession, root: str, as_of: DateLike = DEFAULT_RUN_DATE) -> DataFrame:
    return upstream_ready(spark, Tables(spark, root).load_ledger, REPORT_UPSTREAMS, as_of)


def other_feeds_replication_query(spark: SparkSession, root: str, as_of: DateLike = DEFAULT_WEEK_OF) -> DataFrame:
    return replication_plan(spark, Tables(spark, root).load_ledger, as_of)


def lab_results_weekly_load_query(spark: SparkSession, root: str, as_of: DateLike = DEFAULT_WEEK_OF) -> DataFrame:
    t = Tables(spark, root)
    return lab_results_weekly_load(t.lab_results, t.load_ledger, as_of)


def staff_weekly_replace_query(spark: SparkSession, root: str, as_of: DateLike = DEFAULT_WEEK_OF) -> DataFrame:
    t = Tables(spark, root)
    return staff_active(t.staff, t.load_ledger, as_of)


def roster_monthly_load_query(spark: SparkSession, root: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return roster_monthly_load(t.roster, t.load_ledger, as_of)
