"""Sinks: guarded table writes, partition replacement, fan-out, exports and the load ledger.

Writes are idempotent by partition: a monthly job replaces only its period's
partition (dynamic partition overwrite), so a rerun converges to the same
table. Row counts for the ledger come from ``DataFrame.observe`` on the write
itself, so counting does not re-run the plan.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

LEDGER_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()), T.StructField("table_name", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()), T.StructField("row_count", T.LongType()),
])


def _observed(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def table_write(df: DataFrame, path: str, mode: str = "append", partition_by: Sequence[str] | None = None,
                skip_empty: bool = True) -> int:
    """Append or replace a parquet table; an empty batch leaves the target untouched.

    Returns the number of rows written.
    """
    if skip_empty and df.isEmpty():
        return 0
    observed, obs = _observed(df, f"write-{uuid.uuid4().hex}")
    writer = observed.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get.get("rows", 0))


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> int:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    observed, obs = _observed(df, f"replace-{uuid.uuid4().hex}")
    (observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    return int(obs.get.get("rows", 0))


def fanout_write(df: DataFrame, sinks: Sequence[tuple[str, str, Sequence[str] | None]]) -> list[int]:
    """Write one result to several sinks, each (path, mode, partition columns), evaluating it once."""
    cached = df.persist()
    try:
        counts = []
        for path, mode, parts in sinks:
            if mode == "replace_partitions":
                counts.append(replace_partitions(cached, path, parts or []))
            else:
                counts.append(table_write(cached, path, mode, parts, skip_empty=(mode == "append")))
        return counts
    finally:
        cached.unpersist()


def append_ledger(spark: SparkSession, ledger_path: str, table_name: str, row_count: int,
                  at: dt.datetime | None = None) -> DataFrame:
    """Append one ledger row (also for zero-row loads) and return it."""
    at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = [(uuid.uuid4().int >> 65, table_name, at, int(row_count))]
    df = spark.createDataFrame(row, LEDGER_SCHEMA)
    df.coalesce(1).write.mode("append").parquet(ledger_path)
    return df


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A parquet table, or an empty frame of ``schema`` when it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def report_export(df: DataFrame, path: str, by: Sequence[str] | None = None, sep: str = ";") -> int:
    """Write a worklist as delimited text with a header, one folder per ``by`` value.

    Only the folders of values that occur are replaced, whatever the session's
    overwrite mode; values with no rows produce no folder, so empty worklists are
    skipped.
    """
    if df.isEmpty():
        return 0
    observed, obs = _observed(df, f"export-{uuid.uuid4().hex}")
    writer = observed.write.mode("overwrite").option("header", True).option("sep", sep)
    if by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*by)
    writer.csv(path)
    return int(obs.get.get("rows", 0))


def period_snapshots(df: DataFrame, root: str, period_col: str = "period") -> int:
    """Save snapshots partitioned by period, replacing only the periods present."""
    return replace_partitions(df, root, [period_col])
