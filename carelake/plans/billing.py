"""The daily wide lab billing fact, and reports on billed lines.

Every distinct billed line is priced and costed, then enriched with its
diagnosis and prescriber, site and populations of its month, the ordering
clinician's status, role and tenure, the lab cost centre's net revenue for the
month, the patient's risk flags and whether the patient was seen that month.

All lookups are key-to-key: patient-month attributes are reduced to one row per
(patient, period) before joining (so the placeholder patient, frequent in
visits, is one row), and dimensions are broadcast after a size check.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.dates import DateLike, month_name_es, period_window, reporting_period, ts_lit
from carelake.functions.text import fold_key
from carelake.operators.aggregation import sort_report, union_tagged, with_totals
from carelake.operators.relational import bounded_broadcast, spread_null_key
from carelake.plans.encounters import site_names
from carelake.plans.labs import (diagnosed_lines, distinct_lines, lab_line_pricing, parse_line_time, priced_lines,
                                 staff_profile)
from carelake.plans.schedule import DEFAULT_AS_OF, DEFAULT_WEEK_OF
from carelake.plans.sheets import budget_rollup, clinician_roles
from carelake.session import shared_dir
from carelake.sources.sinks import report_export
from carelake.sources.warehouse import Tables, codes

LAB_COST_CENTRE = "LABORATORIO CLINICO"
RISK_FLAGS = ("sw_diabetes", "sw_hypertension", "sw_chronic", "sw_renal", "sw_prenatal")


def lab_billing_fact(lab_lines: DataFrame, authorizations: DataFrame, codebook: DataFrame, staff: DataFrame,
                     roster: DataFrame, encounters: DataFrame, payloads: DataFrame, as_of: DateLike) -> DataFrame:
    lines = diagnosed_lines(priced_lines(distinct_lines(lab_lines), codebook, payloads), authorizations, codebook)
    lines = lines.withColumn("period", reporting_period(F.col("entered_at")))
    pops = (roster.groupBy("period", "site_code")
            .agg(F.count_distinct("patient_id").cast("bigint").alias("site_population")))
    totals = roster.groupBy("period").agg(F.count_distinct("patient_id").cast("bigint").alias("total_population"))
    icd = bounded_broadcast(codes(codebook, "icd10").select(
        F.col("code").alias("dx_code"), F.col("category").alias("condition_group"),
        F.col("subcategory").alias("dx_chapter")).dropDuplicates(["dx_code"]))
    status = staff_profile(staff, as_of).select(
        "clinician_id", F.col("state").alias("clinician_state"), F.col("job").alias("clinician_job"),
        F.col("site_code").alias("clinician_site"), "tenure_months", "tenure_flag")
    prescriber = status.select(F.col("clinician_id").alias("prescriber_id"), F.col("clinician_state").alias("prescriber_state"))
    roles = clinician_roles(payloads).select("clinician_id", F.col("role").alias("clinician_role"),
                                             F.col("role_2").alias("clinician_role_2"))
    # a budget tab holds the months of the year it was fetched in
    years = (payloads.where(F.col("sheet") == "budget").groupBy(F.col("tab").alias("cost_centre"))
             .agg(F.year(F.max("fetched_at")).alias("year")))
    budget = bounded_broadcast(budget_rollup(payloads).where(F.col("cost_centre") == LAB_COST_CENTRE).join(years, "cost_centre")
                               .select("year", "month", F.col("net_revenue").alias("lab_net_revenue")))
    risk = (roster.select("period", F.trim("patient_id").alias("_pid"), *RISK_FLAGS)
            .groupBy("period", "_pid").agg(*[F.max(F.coalesce(F.col(f), F.lit(0))).cast("int").alias(f) for f in RISK_FLAGS]))
    seen = (encounters.select(F.trim("patient_id").alias("_pid"), reporting_period(F.col("ts")).alias("period"))
            .distinct().withColumn("seen_in_month", F.lit(1)))
    out = (lines.join(site_names(codebook), "site_code", "left")
           .join(bounded_broadcast(pops), ["period", "site_code"], "left")
           .join(bounded_broadcast(totals), "period", "left")
           .join(icd, "dx_code", "left")
           .join(bounded_broadcast(status), "clinician_id", "left")
           .join(bounded_broadcast(prescriber), "prescriber_id", "left")
           .join(bounded_broadcast(roles), "clinician_id", "left")
           .withColumn("year", F.year("entered_at")).withColumn("month", F.month("entered_at"))
           .join(budget, ["year", "month"], "left")
           .withColumn("_pid", F.trim("patient_id")))
    # patient-month attributes; lines with an unreadable entry time (no period) get a join key of
    # their own that matches nothing, so they spread over the shuffle instead of one partition
    patient = risk.join(seen, ["period", "_pid"], "full").withColumnRenamed("period", "_jk")
    out = (out.withColumn("_jk", spread_null_key(F.col("period"), F.col("order_no"), F.col("line_no"), kind="date"))
           .join(patient, ["_jk", "_pid"], "left"))
    return out.select(
        "order_no", "line_no", "patient_id", "authorization_no", "test_code", "entered_text", "entered_at", "period",
        month_name_es(F.col("entered_at")).alias("month_name"), "site_text", "site_code", "site_name",
        F.coalesce("site_population", F.lit(0)).cast("bigint").alias("site_population"),
        F.coalesce("total_population", F.lit(0)).cast("bigint").alias("total_population"),
        "age_text", "age", "price", "cost", (F.col("price") - F.col("cost")).cast("decimal(18,2)").alias("margin"),
        "section", "dx_text", "dx_code", "dx_name", F.col("source").alias("dx_source"), "condition_group", "dx_chapter",
        "prescriber_id", F.coalesce("prescriber_state", F.lit("external")).alias("prescriber_state"),
        "clinician_id", F.coalesce("clinician_state", F.lit("external")).alias("clinician_state"),
        F.coalesce("clinician_job", F.lit("EXTERNAL")).alias("clinician_job"), "clinician_site",
        F.coalesce("tenure_months", F.lit(0)).alias("tenure_months"),
        F.coalesce("tenure_flag", F.lit(1)).alias("tenure_flag"),
        "clinician_role", "clinician_role_2", "lab_net_revenue",
        *[F.coalesce(F.col(f), F.lit(0)).alias(f) for f in RISK_FLAGS],
        F.coalesce("seen_in_month", F.lit(0)).cast("int").alias("seen_in_month"))


def lab_turnover_by_site(lab_lines: DataFrame, codebook: DataFrame, payloads: DataFrame) -> DataFrame:
    """Billed lines with their price and cost per month and site, with an ALL row per month."""
    lines = lab_line_pricing(lab_lines, codebook, payloads).withColumn("period", reporting_period(F.col("entered_at")))
    aggs = [F.count("*").alias("lines"), F.sum("price").cast("decimal(18,2)").alias("turnover"),
            F.sum("cost").cast("decimal(18,2)").alias("cost")]
    return with_totals(lines, ["period", "site_code"], "site_code", aggs).select("period", "site_code", "lines", "turnover", "cost")


def lab_billing_reconciliation(lab_lines: DataFrame, lab_results: DataFrame, codebook: DataFrame,
                               payloads: DataFrame) -> DataFrame:
    """Orders billed without any result, and orders with results that were never billed."""
    unanswered = lab_lines.join(lab_results.select("order_no"), "order_no", "left_anti")
    billed = (lab_line_pricing(unanswered, codebook, payloads).groupBy("order_no")
              .agg(F.min(F.trim("patient_id")).alias("patient_id"), F.count_distinct("test_code").alias("tests"),
                   F.sum("price").cast("decimal(18,2)").alias("amount")))
    unbilled = (lab_results.join(lab_lines.select("order_no"), "order_no", "left_anti").groupBy("order_no")
                .agg(F.min(F.trim("patient_id")).alias("patient_id"), F.count_distinct(fold_key(F.col("test"))).alias("tests"),
                     F.lit(None).cast("decimal(18,2)").alias("amount")))
    return union_tagged({"no_result": billed, "not_billed": unbilled}, "gap").select(
        "order_no", "gap", "patient_id", "tests", "amount")


def lab_weekly_prices(lab_lines: DataFrame, codebook: DataFrame, payloads: DataFrame, as_of: DateLike) -> DataFrame:
    """Priced lines entered from Sunday to Saturday of the week before ``as_of``, in order of entry."""
    entered = parse_line_time(F.col("entered_text"))
    first, end = period_window("last_week", as_of)
    week = lab_lines.where((entered >= ts_lit(first)) & (entered < ts_lit(end)))
    return sort_report(lab_line_pricing(week, codebook, payloads).drop("age"), ["entered_at", "order_no", "line_no"])


def export_weekly_prices(prices: DataFrame, folder: str, as_of: DateLike) -> str | None:
    """Write a week's priced lines as delimited text in a folder named by its first and last day.

    Its part files are in the order of the rows. A week without lines writes
    nothing, and the exports of other weeks stay. Returns the folder written.
    """
    first, end = period_window("last_week", as_of)
    path = f"{folder}/lab_prices_{first}_{end - dt.timedelta(days=1)}"
    return path if report_export(prices, path) else None


def lab_billing_fact_query(spark: SparkSession, root: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return lab_billing_fact(t.lab_lines, t.authorizations, t.codebook, t.staff, t.roster, t.encounters,
                            t.sheet_payloads, as_of)


def lab_turnover_by_site_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lab_turnover_by_site(t.lab_lines, t.codebook, t.sheet_payloads)


def lab_billing_reconciliation_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lab_billing_reconciliation(t.lab_lines, t.lab_results, t.codebook, t.sheet_payloads)


def lab_weekly_price_export_query(spark: SparkSession, root: str, as_of: DateLike = DEFAULT_WEEK_OF,
                                  folder: str | None = None) -> DataFrame:
    """Export last week's priced lines to ``folder`` (default: a fresh shared one) and return them."""
    t = Tables(spark, root)
    prices = lab_weekly_prices(t.lab_lines, t.codebook, t.sheet_payloads, as_of)
    export_weekly_prices(prices, folder or shared_dir(spark, "lab_prices", uuid.uuid4().hex), as_of)
    return prices
