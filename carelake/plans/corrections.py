"""Diagnoses corrected in visit records that were sent again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.text import upper_trim
from carelake.sources.versions import read_valid, write_version


def diagnosis_versions(encounters: DataFrame) -> DataFrame:
    """(encounter_id, loaded_at, dx): the diagnosis of each delivery of a visit.

    Rows delivered together are one version; if they disagree, the smallest code counts.
    """
    dx = upper_trim(F.col("dx_code"))
    return encounters.groupBy("encounter_id", "loaded_at").agg(F.min(F.when(dx != "", dx)).alias("dx"))


def diagnosis_corrections(encounters: DataFrame) -> DataFrame:
    """One row for each version whose diagnosis differs from the version before it; ``latest`` marks a visit's last one."""
    visit = Window.partitionBy("encounter_id").orderBy("loaded_at")  # as many rows as the visit was delivered
    before = diagnosis_versions(encounters).withColumn("old_dx", F.lag("dx").over(visit)).withColumn("place", F.row_number().over(visit))
    changed = before.where((F.col("place") > 1) & ~F.col("dx").eqNullSafe(F.col("old_dx")))
    last = F.max("loaded_at").over(Window.partitionBy("encounter_id"))
    return changed.select("encounter_id", F.col("loaded_at").alias("corrected_at"), "old_dx", F.col("dx").alias("new_dx"),
                          (F.col("loaded_at") == last).cast("int").alias("latest"))


def first_versions(encounters: DataFrame) -> DataFrame:
    """The warehouse table as nightly loads leave it: each visit as it first came."""
    order = F.struct(*[F.col(c) for c in encounters.columns if c not in ("encounter_id", "loaded_at")])
    first = encounters.groupBy("encounter_id").agg(F.min(F.struct(F.col("loaded_at"), order.alias("rest"))).alias("v"))
    return first.select("encounter_id", "v.loaded_at", "v.rest.*").select(*encounters.columns)


def merge_diagnosis_corrections(spark: SparkSession, encounters: DataFrame, table_path: str) -> DataFrame:
    """Bring the last diagnosis of every corrected visit into the warehouse table; returns all corrections.

    The table keeps its rows and other columns. It is replaced as a whole, so
    readers see either no correction or all; repeating the job changes nothing.
    """
    corrections = diagnosis_corrections(encounters)
    last = corrections.where("latest = 1").select("encounter_id", "new_dx", F.lit(True).alias("_corrected"))
    table = read_valid(spark, table_path)
    merged = table.join(last, "encounter_id", "left").withColumn("dx_code", F.when(F.col("_corrected"), F.col("new_dx")).otherwise(F.col("dx_code")))
    write_version(merged.select(*table.columns), table_path)
    return corrections
