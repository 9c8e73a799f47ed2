"""Front-desk and staff jobs: waiting times, co-payments against invoices, sick leave."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.dates import reporting_period
from carelake.functions.text import whole_number
from carelake.operators.aggregation import with_totals
from carelake.operators.relational import bounded_broadcast, latest_staff_row
from carelake.sources.warehouse import Tables

# Job of people on sick leave who have no row in the clinician master.
NOT_ON_STAFF = "EXTERNAL"
WAIT_TEXT = r"^(?:([0-9]+) days? )?([0-9]{2}):([0-5][0-9]):([0-5][0-9])$"


def wait_seconds(c: Column) -> Column:
    """Seconds in ``00:12:31`` or ``1 days 00:12:31``; any other text is null."""
    t = F.trim(c)
    days, hours, minutes, seconds = [F.regexp_extract(t, WAIT_TEXT, i).try_cast("bigint") for i in range(1, 5)]
    return F.coalesce(days, F.lit(0)) * 86400 + hours * 3600 + minutes * 60 + seconds


def queue_waiting_times(tickets: DataFrame) -> DataFrame:
    """Tickets, calls, median and ninetieth percentile of the wait per month, site and queue, with an ALL row.

    A ticket sent again counts by its latest row. The percentiles are waits that
    occurred; an aggregation buffer holds each distinct wait once with its count.
    """
    latest = (tickets.groupBy("ticket_id").agg(F.max(F.struct("issued_at", "site_code", "queue", "wait_text")).alias("t"))
              .select(reporting_period(F.col("t.issued_at")).alias("period"), "t.site_code", "t.queue",
                      wait_seconds(F.col("t.wait_text")).alias("wait")))
    aggs = [F.count("*").alias("tickets"), F.count("wait").alias("called"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY wait)").cast("bigint").alias("median_seconds"),
            F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY wait)").cast("bigint").alias("p90_seconds")]
    return with_totals(latest, ["period", "site_code", "queue"], "site_code", aggs).select(
        "period", "site_code", "queue", "tickets", "called", "median_seconds", "p90_seconds")


def payment_invoice_reconciliation(payments: DataFrame, invoice_items: DataFrame) -> DataFrame:
    """Each co-payment against the invoice items that were not credited."""
    paid = (payments.groupBy("payment_id").agg(F.max(F.struct("paid_at", "authorization_no", "amount")).alias("p"))
            .select("payment_id", F.col("p.authorization_no").alias("authorization_no"), F.col("p.amount").alias("paid"),
                    F.lit(True).alias("has_payment")))
    valid = F.col("credited_at").isNull()
    items = (invoice_items.select("item_id", "payment_id", "credited_at", "total_text").dropDuplicates(["item_id"])
             .groupBy("payment_id")
             .agg(F.count_if(valid).alias("items"),
                  F.sum(F.when(valid, whole_number(F.col("total_text"), r"\.0$")).otherwise(0)).alias("invoiced")))
    out = paid.join(items, "payment_id", "full").withColumns({
        "items": F.coalesce("items", F.lit(0)).cast("bigint"),
        "invoiced": F.coalesce("invoiced", F.lit(0)).cast("decimal(18,2)")})
    status = (F.when(F.col("has_payment").isNull(), "no_payment").when(F.col("items") == 0, "not_invoiced")
              .when(F.col("paid") == F.col("invoiced"), "matched").otherwise("different"))
    return out.select("payment_id", "authorization_no", "paid", "items", "invoiced", status.alias("status"))


def sick_leave_costs(feed_rows: DataFrame, staff: DataFrame) -> DataFrame:
    """Leaves, days and cost to the employer per payroll month and job, with an ALL row.

    A leave counts in the payroll that reported it first.
    """
    leaves = (feed_rows.where(F.col("feed") == "sick_leaves")
              .groupBy("row_id").agg(F.min(F.struct("feed_at", "clinician_id", "days", "cost_text")).alias("l"))
              .select(reporting_period(F.col("l.feed_at")).alias("period"), F.trim("l.clinician_id").alias("clinician_id"),
                      "l.days", whole_number(F.col("l.cost_text"), r"\.00$").alias("cost")))
    jobs = bounded_broadcast(latest_staff_row(staff, ["job"]).select("clinician_id", F.upper(F.trim("job")).alias("job")))
    known = leaves.join(jobs, "clinician_id", "left").withColumn("job", F.coalesce("job", F.lit(NOT_ON_STAFF)))
    aggs = [F.count("*").alias("leaves"), F.sum(F.coalesce("days", F.lit(0))).cast("bigint").alias("days"),
            F.sum("cost").cast("bigint").alias("cost")]
    return with_totals(known, ["period", "job"], "job", aggs).select("period", "job", "leaves", "days", "cost")


# --- scheduled runs over a warehouse root -------------------------------------------

def queue_waiting_times_query(spark: SparkSession, root: str) -> DataFrame:
    return queue_waiting_times(Tables(spark, root).queue_tickets)


def payment_invoice_reconciliation_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return payment_invoice_reconciliation(t.payments, t.invoice_items)


def sick_leave_costs_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sick_leave_costs(t.feed_rows, t.staff)
