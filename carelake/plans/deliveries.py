"""Roster deliveries as files: per-site text files, drifting monthly files, archives, workbooks.

Each function takes the folder the deliveries landed in and returns typed rows;
the parsing itself lives in ``carelake.sources.files``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.dates import DateLike, to_date
from carelake.operators.cleaning import SENTINELS, drop_incomplete_columns
from carelake.sources import files
from carelake.sources.sinks import replace_partitions

TRAILER_COLUMNS = ("patient_id", "first_name", "last_name", "sex", "birth_date", "site_code")
# Columns of the header-less monthly delivery, in the order of the file.
DELIMITED_COLUMNS = {"patient_id": "string", "doc_type": "string", "first_name": "string", "last_name": "string",
                     "sex": "string", "birth_date": "date", "age": "int", "site_code": "string", "address": "string",
                     "sw_diabetes": "int", "sw_hypertension": "int"}
WORKBOOK_COLUMNS = ("patient_id", "sex", "birth_date", "site_code")


def _text(c: str) -> Column:
    return F.when(F.col(c) != "", F.col(c)).alias(c)


def roster_trailer_rows(spark: SparkSession, path: str) -> DataFrame:
    """Rows of per-site Latin-1 roster files (``;``-separated, two trailer lines each)."""
    raw = files.roster_trailer_scan(spark, path, TRAILER_COLUMNS)
    birth = F.try_to_timestamp(F.trim("birth_date"), F.lit("d/M/yyyy")).cast("date")
    return raw.select(_text("patient_id"), _text("first_name"), _text("last_name"), _text("sex"),
                      birth.alias("birth_date"), _text("site_code"), "source_file")


def roster_text_rows(spark: SparkSession, path: str, markers: DataFrame, as_of: DateLike) -> DataFrame:
    """Typed rows of the month's ``;``-separated delivery, with insulin users marked from a list.

    Missing-value words become 0 in numbers and null in texts and dates; other
    text is kept as delivered. Columns of the marker list with gaps are ignored.
    """
    raw = files.delimited_scan(spark, path, ", ".join(f"{c} string" for c in DELIMITED_COLUMNS), header=False)

    def typed(name: str, kind: str) -> Column:
        value = F.when(~F.col(name).isin(*SENTINELS), F.col(name))
        if kind == "string":
            return value.alias(name)
        return (F.coalesce(value.try_cast("int"), F.lit(0)) if kind == "int" else value.try_cast(kind)).alias(name)

    rows = raw.select(*[typed(name, kind) for name, kind in DELIMITED_COLUMNS.items()])
    marked = drop_incomplete_columns(markers).select("patient_id").distinct().withColumn("insulin", F.lit(1))
    return rows.join(marked, "patient_id", "left").select(
        *DELIMITED_COLUMNS, F.coalesce("insulin", F.lit(0)).alias("insulin"), F.lit(to_date(as_of)).alias("load_date"))


def roster_history(spark: SparkSession, path: str) -> DataFrame:
    """Typed roster history from monthly delivery files with drifting headers."""
    return files.conform_roster_deliveries(spark, path)


def store_deliveries(spark: SparkSession, deliveries: dict[DateLike, str], history_path: str) -> int:
    """Append monthly deliveries, given by period, to the roster history; one that comes again replaces its period."""
    rows = reduce(DataFrame.unionByName, [files.roster_delivery(spark, path, period) for period, path in deliveries.items()])
    return replace_partitions(rows, history_path, ["period"])


def roster_extra_columns(history: DataFrame) -> DataFrame:
    """Delivered values that the history has no column of its own for, one row each."""
    return history.select("period", "patient_id", F.explode("extra").alias("column_name", "value"))


def roster_archive_rows(spark: SparkSession, path: str, member_pattern: str = r"(?i)\.csv$") -> DataFrame:
    """Member-file rows of every readable roster archive."""
    rows = files.readable_rows(files.archive_ingest(spark, path, member_pattern))
    birth = F.try_to_timestamp(F.trim("birth_date"), F.lit("yyyy-MM-dd")).cast("date")
    return rows.select("archive", "member", _text("patient_id"), _text("sex"), birth.alias("birth_date"),
                       _text("site_code"))


def unreadable_roster_archives(spark: SparkSession, path: str) -> DataFrame:
    return files.unreadable_archives(files.archive_ingest(spark, path))


def roster_workbook_rows(spark: SparkSession, path: str, sheet: str = "capita") -> DataFrame:
    """Text cells of the named sheet of every roster workbook."""
    return files.workbook_rows(files.workbook_ingest(spark, path, sheet, WORKBOOK_COLUMNS))


def workbooks_without_sheet(spark: SparkSession, path: str, sheet: str = "capita") -> DataFrame:
    return files.workbooks_missing_sheet(files.workbook_ingest(spark, path, sheet, WORKBOOK_COLUMNS))
