"""Restartable stream that appends newly arrived visit records once each.

A visit record is identified by (date of ``ts``, ``order_no``, ``service_code``).
A record is skipped when the same key already arrived earlier (strictly earlier
``loaded_at``) with a visit time within the month before this record's load
time; a key last seen longer ago loads again. Exact repeats of a record are
appended once. Records of a key arrive in the order of ``loaded_at``.

Each micro-batch writes three folders, with overwrite, so a retried batch
replaces its own output: the appended rows, a ledger row, and the keys of all
arrivals with their visit times, appended or skipped. Later batches look keys up
there and repeats among the rows of the same load time. So the final table
doesn't depend on how arrivals are grouped into micro-batches. Progress lives in
the checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.dates import ts_lit
from carelake.sources.sinks import LEDGER_SCHEMA

# Columns of the loaded table that readers get; every delivered column is stored.
RECORD_COLUMNS = ("encounter_id", "ts", "order_no", "site_code", "patient_id", "service_code", "dx_code", "loaded_at")
RECORD_SCHEMA = (
    T.StructType().add("encounter_id", "long").add("ts", "timestamp_ntz").add("order_no", "string").add("site_code", "string")
    .add("patient_id", "string").add("sex", "string").add("age_text", "string").add("clinician_id", "string")
    .add("clinician_name", "string").add("service_code", "string").add("service_name", "string").add("dx_code", "string")
    .add("dx_name", "string").add("observation_hours", "double").add("loaded_at", "timestamp_ntz"))
KEY = ("visit_date", "order_no", "service_code")
ARRIVAL_SCHEMA = (T.StructType().add("visit_date", "date").add("order_no", "string").add("service_code", "string")
                  .add("loaded_at", "timestamp_ntz").add("ts", "timestamp_ntz"))
MEMORY = "INTERVAL 1 MONTH"
LONGEST_MONTH = dt.timedelta(days=31)


def arrivals(records: DataFrame) -> DataFrame:
    """One row for each key and load time, with its latest visit time."""
    return records.groupBy(F.to_date("ts").alias("visit_date"), "order_no", "service_code", "loaded_at").agg(F.max("ts").alias("ts"))


def loads_to_append(seen: DataFrame) -> DataFrame:
    """The (key, loaded_at) of ``seen`` arrivals that no earlier arrival of the key keeps out.

    A key has one row for each time that it was loaded, so no group is large.
    """
    before = Window.partitionBy(*KEY).orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    last = seen.groupBy(*KEY, "loaded_at").agg(F.max("ts").alias("ts")).withColumn("_before", F.max("ts").over(before))
    return last.where(F.coalesce(F.col("_before") < F.col("loaded_at") - F.expr(MEMORY), F.lit(True))).select(*KEY, "loaded_at")


def append_new_keys(batch: DataFrame, seen: DataFrame | None = None, appended: DataFrame | None = None) -> DataFrame:
    """Rows of ``batch`` to append, given the arrivals ``seen`` and the records ``appended`` before.

    Earlier arrivals inside the batch count too, so one call over a whole table
    equals any sequence of calls over its load-ordered slices.
    """
    known = arrivals(batch) if seen is None else arrivals(batch).unionByName(seen)
    rows = batch.distinct().withColumn("visit_date", F.to_date("ts"))
    fresh = rows.join(loads_to_append(known), [*KEY, "loaded_at"], "left_semi").select(*batch.columns)
    if appended is None:
        return fresh
    f, old = fresh.alias("f"), appended.select(*batch.columns).alias("old")
    return f.join(old, [F.col(f"f.{c}").eqNullSafe(F.col(f"old.{c}")) for c in batch.columns], "left_anti")


def observed_rows(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation(f"rows-{uuid.uuid4().hex}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _before(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """What earlier batches wrote below ``path``."""
    try:
        rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return rows.where(F.col("batch_id") < batch_id).drop("batch_id")


def batch_writer(spark: SparkSession, target_path: str, ledger_path: str, table_name: str = "encounters"):
    """The ``foreachBatch`` function: keep what is new, remember all keys, log the batch."""
    memory_path = f"{target_path}_arrivals"

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            lo, at = batch.agg(F.min("loaded_at"), F.max("loaded_at")).first()
            if lo is None:
                return
            seen = _before(spark, memory_path, ARRIVAL_SCHEMA, batch_id).where(F.col("ts") >= ts_lit(lo - LONGEST_MONTH))
            appended = _before(spark, target_path, RECORD_SCHEMA, batch_id).where(F.col("loaded_at") >= ts_lit(lo))
            fresh, obs = observed_rows(append_new_keys(batch, seen, appended))
            fresh.write.mode("overwrite").parquet(f"{target_path}/batch_id={batch_id}")
            arrivals(batch).write.mode("overwrite").parquet(f"{memory_path}/batch_id={batch_id}")
            row = spark.createDataFrame([(int(batch_id), table_name, at, int(obs.get.get("rows", 0)))], LEDGER_SCHEMA)
            row.coalesce(1).write.mode("overwrite").parquet(f"{ledger_path}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return process


def start_encounter_stream(spark: SparkSession, landing: str, target_path: str, ledger_path: str,
                           checkpoint: str, files_per_batch: int = 1, available_now: bool = True,
                           processing_time: str | None = None):
    """Start the stream over landed visit files (read in file arrival order)."""
    source = (spark.readStream.format("parquet").schema(RECORD_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).option("recursiveFileLookup", "true")
              .load(landing))
    writer = (source.writeStream.foreachBatch(batch_writer(spark, target_path, ledger_path))
              .option("checkpointLocation", checkpoint))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def loaded_table(spark: SparkSession, target_path: str) -> DataFrame:
    """The target after the stream: every appended record."""
    return spark.read.parquet(target_path).select(*RECORD_COLUMNS)
