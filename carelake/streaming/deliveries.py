"""Detect roster deliveries in the mailbox, per active clinic site and month.

A message delivers site ``s`` for month ``m`` when its normalised subject holds
the site's name, the Spanish name of ``m`` and its four-digit year (``m`` is
the month the message arrived), and it carries a ``.zip`` attachment. For each
(site, month) the delivery is the earliest such message (ties by smallest
message id). The streaming form keeps that minimum in the state store, so a
restart from the checkpoint neither reports a site-month twice nor reprocesses
old messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from carelake.functions.dates import MONTHS_ES
from carelake.functions.text import normalize_text
from carelake.operators.relational import bounded_broadcast, one_per_key
from carelake.sources.warehouse import codes

MESSAGE_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()), T.StructField("thread_id", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()), T.StructField("sender", T.StringType()),
    T.StructField("subject", T.StringType()), T.StructField("attachment_names", T.ArrayType(T.StringType())),
])


def active_sites(codebook: DataFrame) -> DataFrame:
    return bounded_broadcast(codes(codebook, "site").where(F.col("active") == 1)
                             .select(F.col("code").alias("site_code"), normalize_text(F.col("label")).alias("_label")))


def delivery_candidates(messages: DataFrame, codebook: DataFrame) -> DataFrame:
    """(site, month, message) triples where the message delivers the site's roster for the month."""
    month_names = F.array(*[F.lit(m.upper()) for m in MONTHS_ES])
    m = messages.select(
        "message_id", "received_at", normalize_text(F.col("subject")).alias("_s"),
        F.element_at(month_names, F.month("received_at")).alias("_month"),
        F.year("received_at").cast("string").alias("_year"),
        F.exists("attachment_names", lambda a: F.lower(a).endswith(".zip")).alias("_zip"))
    m = m.where(F.col("_zip") & F.col("_s").contains(F.col("_month")) & F.col("_s").contains(F.col("_year")))
    j = m.join(active_sites(codebook), F.col("_s").contains(F.col("_label")), "inner")
    return j.select("site_code", F.trunc("received_at", "month").alias("month_start"), "message_id", "received_at")


def first_deliveries(candidates: DataFrame) -> DataFrame:
    """Earliest delivering message per (site, month); repeated messages count once."""
    agg = candidates.groupBy("site_code", "month_start").agg(F.min(F.struct("received_at", "message_id")).alias("_f"))
    return agg.select("site_code", "month_start", F.col("_f.message_id").alias("message_id"),
                      F.col("_f.received_at").alias("received_at"))


def detect_deliveries(messages: DataFrame, codebook: DataFrame) -> DataFrame:
    """Batch form over a whole mailbox table."""
    return first_deliveries(delivery_candidates(messages, codebook))


DETECTION_SCHEMA = T.StructType([
    T.StructField("site_code", T.StringType()), T.StructField("month_start", T.DateType()),
    T.StructField("message_id", T.StringType()), T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("batch_id", T.LongType()),
])


def _read(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(DETECTION_SCHEMA).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], DETECTION_SCHEMA)


def start_detection_stream(spark: SparkSession, landing: str, codebook: DataFrame, detections_path: str,
                           reports_path: str, checkpoint: str, files_per_batch: int = 1):
    """Stream landed mailbox files; keep the first delivery per site-month and report new ones once."""
    source = (spark.readStream.format("parquet").schema(MESSAGE_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).option("recursiveFileLookup", "true").load(landing))
    firsts = first_deliveries(delivery_candidates(source, codebook))

    def process(updates: DataFrame, batch_id: int) -> None:
        updates = updates.persist()
        try:
            before = _read(spark, detections_path).where(F.col("batch_id") < batch_id).select("site_code", "month_start")
            updates.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
                f"{detections_path}/batch_id={batch_id}")
            new = updates.join(before.distinct(), ["site_code", "month_start"], "left_anti")
            new.write.mode("overwrite").parquet(f"{reports_path}/batch_id={batch_id}")
        finally:
            updates.unpersist()

    return (firsts.writeStream.outputMode("update").foreachBatch(process)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_detections(spark: SparkSession, detections_path: str) -> DataFrame:
    """The latest detection per (site, month) over all batches."""
    d = _read(spark, detections_path)
    return one_per_key(d, ["site_code", "month_start"], [F.col("batch_id")], ["message_id", "received_at"])
