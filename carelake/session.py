"""Spark session settings used by the jobs and helpers to find shared folders."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job relies on: UTC so naive timestamps keep their clock time,
# ANSI so bad casts fail loudly (the cleaning operators use try_* forms), and
# adaptive execution so shuffle partition counts, join strategies and skewed
# partitions are re-planned from runtime statistics.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "carelake",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint location.

    Jobs that stage data, checkpoint lineage or keep stream state put it under
    ``spark.checkpoint.dir`` so every executor sees it. The setting is read
    from the session; it must be set by the deployment (tests set their own).
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    spark.sparkContext.setCheckpointDir(base)
    return os.path.join(base, *parts) if parts else base
