"""Loads of the smaller departments' feeds: each record once, each load whole or not at all.

A load is one target's rows of one day (sick leave: of one month). All pending loads
of a target are written by one Spark job into a new folder of its own. The
ledger then gets their rows in a single file, and readers only see folders that the
ledger names. So a job that stops anywhere leaves either all of a run's loads or
none, and running it again goes on with what the ledger lacks.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.dates import DateLike, to_date
from carelake.functions.text import whole_number
from carelake.operators.loading import new_rows
from carelake.operators.relational import bounded_broadcast
from carelake.session import shared_dir
from carelake.sources.sinks import LEDGER_SCHEMA
from carelake.sources.warehouse import Tables

MONEY = "decimal(18,2)"
# Targets that are loaded side by side; each has its own folders.
AT_ONCE = 4
RUN_LEDGER = T.StructType([*LEDGER_SCHEMA.fields, T.StructField("run", T.StringType())])


@dataclass(frozen=True)
class DepartmentFeed:
    """One target table: where its rows come from, and when a record counts as known.

    Without a ``key`` every row is a record of its own. ``columns`` gives the
    target's columns besides ``event_at`` and ``record_id``.
    """

    target: str
    source: str
    event: str
    record: str
    columns: tuple[str, ...]
    key: str | None = None
    amount: str | None = None
    each_month: bool = False

    def rows(self, tables: Tables) -> DataFrame:
        source = getattr(tables, self.source)
        if self.source == "feed_rows":
            source = source.where(F.col("feed") == self.target)
        return source.select(F.col(self.event).alias("event_at"), F.col(self.record).cast("string").alias("record_id"),
                             *self.columns, self.amount_of().alias("amount"))

    def amount_of(self) -> Column:
        if self.amount is None:
            return F.lit(None).cast(MONEY)
        return (whole_number(F.col(self.amount), r"\.00?$") if self.amount.endswith("_text") else F.col(self.amount)).cast(MONEY)

    def load_day(self) -> Column:
        """First day of the load that a row belongs to."""
        return F.to_date(F.date_trunc("month", "event_at")) if self.each_month else F.to_date("event_at")


def _small_feed(target: str, *columns: str, **more) -> DepartmentFeed:
    return DepartmentFeed(target, "feed_rows", "feed_at", "row_id", columns, **{"key": "record_id", **more})


DEPARTMENT_FEEDS = (
    DepartmentFeed("queue_tickets", "queue_tickets", "issued_at", "ticket_id",
                   ("site_code", "queue", "patient_id", "window_no", "wait_text"), key="record_id"),
    DepartmentFeed("payments", "payments", "paid_at", "payment_id", ("authorization_no", "patient_id", "site_code", "method"),
                   key="authorization_no", amount="amount"),
    DepartmentFeed("invoice_items", "invoice_items", "invoiced_at", "item_id",
                   ("payment_id", "credited_at", "quantity_text", "price_text"), amount="total_text"),
    _small_feed("cytologies", "patient_id", "clinician_id", "site_code", "ordered_on", "result"),
    _small_feed("sick_leaves", "clinician_id", "starts_on", "ends_on", "days", "dx_code", amount="cost_text", each_month=True),
    _small_feed("appointments", "agenda", "time_text", "patient_document", "patient_name", "clinician_name", "site_name", "attended", key=None),
    _small_feed("imaging_exams", "exam_name", "ordered_on"),
    _small_feed("imaging_patients", "patient_id", "sex", "birth_date"),
    _small_feed("imaging_clinicians", "clinician_id", "clinician_name"),
    _small_feed("imaging_invoices", "patient_id", "clinician_id", "site_code", "exam_name", amount="amount"),
)


def run_ledger(spark: SparkSession, warehouse: str, target: str = "*") -> DataFrame:
    """The finished loads of a target, or of all: the usual ledger columns and the run that wrote each."""
    try:
        return spark.read.schema(RUN_LEDGER).parquet(f"{warehouse}/ledger/{target}")
    except AnalysisException:
        return spark.createDataFrame([], RUN_LEDGER)


def loaded_feed(spark: SparkSession, warehouse: str, target: str) -> DataFrame | None:
    """The rows of a target's finished loads; None before its first one."""
    runs = [r["run"] for r in run_ledger(spark, warehouse, target).select("run").distinct().collect()]
    if not runs:
        return None
    return spark.read.option("basePath", f"{warehouse}/{target}").parquet(*[f"{warehouse}/{target}/run={run}" for run in runs]).drop("run")


def load_feed(tables: Tables, feed: DepartmentFeed, warehouse: str, until: DateLike | None = None) -> int:
    """Append all loads of one target that the ledger lacks, up to the day ``until``; returns the rows written.

    A row is left out if an earlier load of its target has its key. Rows with the
    same key in one load all stay, and so do rows without a key.
    """
    spark = tables.spark
    rows = feed.rows(tables).withColumn("load_day", feed.load_day())
    if until is not None:
        rows = rows.where(F.col("load_day") <= F.lit(to_date(until)))
    done = run_ledger(spark, warehouse, feed.target).select(F.to_date("loaded_at").alias("load_day"))
    pending = rows.join(bounded_broadcast(done), "load_day", "left_anti")
    fresh = pending
    if feed.key:
        # a key's first pending load has it; later ones don't
        first = pending.groupBy(F.col(feed.key).alias("_key")).agg(F.min("load_day").alias("_first"))
        fresh = pending.join(first, F.col(feed.key) == F.col("_key"), "left").where(
            F.coalesce(F.col("load_day") == F.col("_first"), F.lit(True))).drop("_key", "_first")
        loaded = loaded_feed(spark, warehouse, feed.target)
        if loaded is not None:
            fresh = new_rows(fresh, loaded, [feed.key]).select(*pending.columns)
    run = uuid.uuid4().hex
    path = f"{warehouse}/{feed.target}/run={run}"
    fresh.write.parquet(path)
    written = spark.read.schema(fresh.schema).parquet(path).groupBy("load_day").agg(F.count("*").alias("row_count"))
    loads = pending.select("load_day").distinct().join(written, "load_day", "left").select(
        F.xxhash64(F.lit(run), "load_day").alias("load_id"), F.lit(feed.target).alias("table_name"),
        F.col("load_day").cast("timestamp_ntz").alias("loaded_at"), F.coalesce("row_count", F.lit(0)).alias("row_count"), F.lit(run).alias("run"))
    finished = loads.collect()  # one row a day
    if finished:
        # a single file appears at once, and with it all loads of the run
        spark.createDataFrame(finished, RUN_LEDGER).coalesce(1).write.mode("append").parquet(f"{warehouse}/ledger/{feed.target}")
    return sum(r["row_count"] for r in finished)


def load_departments(tables: Tables, warehouse: str, until: DateLike | None = None) -> int:
    """Bring every department's target up to date, a few at a time; repeating it adds nothing."""
    with ThreadPoolExecutor(AT_ONCE) as pool:
        return sum(pool.map(lambda feed: load_feed(tables, feed, warehouse, until), DEPARTMENT_FEEDS))


def department_records(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every loaded record of all departments: target, event_at, record_id, amount."""
    parts = [(feed.target, loaded_feed(spark, warehouse, feed.target)) for feed in DEPARTMENT_FEEDS]
    out = spark.createDataFrame([], f"target string, event_at timestamp_ntz, record_id string, amount {MONEY}")
    for target, rows in parts:
        if rows is not None:
            out = out.unionByName(rows.select(F.lit(target).alias("target"), "event_at", "record_id", "amount"))
    return out


def department_feeds_query(spark: SparkSession, root: str) -> DataFrame:
    """Load the whole history of all departments into empty targets and return what they hold."""
    warehouse = shared_dir(spark, "department_feeds", uuid.uuid4().hex)
    load_departments(Tables(spark, root), warehouse)
    return department_records(spark, warehouse)
