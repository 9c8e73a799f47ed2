"""The day's visit extract from the operational database, read in parallel key ranges.

``day_extract`` is the job against a live database (``jdbc_scan`` then
``jdbc_write``). ``day_rows`` is the same extract from the warehouse copy of
the feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.dates import DateLike, to_date, ts_lit
from carelake.plans.schedule import DEFAULT_RUN_DATE
from carelake.sources.jdbc import jdbc_bounds, jdbc_scan, jdbc_write
from carelake.sources.warehouse import Tables

EXTRACT_COLUMNS = ("encounter_id", "ts", "order_no", "site_code", "patient_id", "clinician_id", "service_code",
                   "dx_code", "loaded_at")


def day_query(table: str, run_date: DateLike) -> str:
    d = to_date(run_date)
    cols = ", ".join(EXTRACT_COLUMNS)
    return (f"SELECT {cols} FROM {table} WHERE loaded_at >= TIMESTAMP '{d} 00:00:00' "
            f"AND loaded_at < TIMESTAMP '{d + dt.timedelta(days=1)} 00:00:00'")


def day_extract(spark: SparkSession, source_url: str, source_table: str, target_url: str, target_table: str,
                run_date: DateLike, ranges: int = 16, properties: dict[str, str] | None = None) -> int:
    """Copy the day's rows from the operational database to the target in parallel ranges and batches."""
    query = day_query(source_table, run_date)
    lo, hi = jdbc_bounds(spark, source_url, query, "encounter_id", properties)
    if lo is None:
        return 0
    rows = jdbc_scan(spark, source_url, query, "encounter_id", int(lo), int(hi), ranges, properties)
    jdbc_write(rows, target_url, target_table, "append", properties=properties)
    return rows.count()


def day_rows(encounters: DataFrame, run_date: DateLike) -> DataFrame:
    """The day's rows of the warehouse copy."""
    d = to_date(run_date)
    day = (F.col("loaded_at") >= ts_lit(d)) & (F.col("loaded_at") < ts_lit(d + dt.timedelta(days=1)))
    return encounters.where(day).select(*EXTRACT_COLUMNS)


def operational_db_extract_query(spark: SparkSession, root: str, run_date: DateLike = DEFAULT_RUN_DATE) -> DataFrame:
    return day_rows(Tables(spark, root).encounters, run_date)
