"""Tables that are replaced as a whole: each version is a folder, and a pointer names the valid one.

A new version is written beside the old one. Only when it is complete does a new
pointer appear, in a single file. So readers stay on the old version while a job
writes, and for good if it stops halfway.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINTER_SCHEMA = T.StructType().add("number", "long").add("version", "string")


def valid_version(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """Number and folder name of the valid version; (0, None) before the first."""
    try:
        last = spark.read.schema(POINTER_SCHEMA).parquet(f"{path}/pointers").orderBy("number", ascending=False).first()
    except AnalysisException:
        last = None
    return (last["number"], last["version"]) if last else (0, None)


def read_valid(spark: SparkSession, path: str) -> DataFrame:
    """The valid version of a table."""
    return spark.read.parquet(f"{path}/versions/{valid_version(spark, path)[1]}")


def write_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new version, which may read the valid one, and make it valid."""
    spark, version = df.sparkSession, uuid.uuid4().hex
    df.write.parquet(f"{path}/versions/{version}")
    number = valid_version(spark, path)[0] + 1
    spark.createDataFrame([(number, version)], POINTER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/pointers")
    return version
