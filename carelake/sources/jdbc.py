"""Operational-database connectors (JDBC): parallel range extracts and batched writes.

A day's extract is read as ``numPartitions`` disjoint ranges of a numeric key,
each range one task and one query, so the extract parallelises across
executors instead of pulling one result set through one connection. Spark
makes the ranges from the bounds of the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WRITE_BATCH_ROWS = 20_000


def jdbc_scan(spark: SparkSession, url: str, query: str, partition_column: str, lower: int, upper: int,
              num_partitions: int, properties: dict[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read a SQL result in parallel ranges of ``partition_column``."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    return spark.read.jdbc(url, f"({query}) extract", column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=props)


def jdbc_bounds(spark: SparkSession, url: str, query: str, column: str,
                properties: dict[str, str] | None = None) -> tuple[int | None, int | None]:
    """Smallest and largest key of a query, read with one small query."""
    row = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM ({query}) q) b",
                          properties=properties or {}).first()
    return (row["lo"], row["hi"]) if row else (None, None)


def jdbc_write(df: DataFrame, url: str, table: str, mode: str = "append", batch_rows: int = WRITE_BATCH_ROWS,
               num_partitions: int | None = None, properties: dict[str, str] | None = None) -> None:
    """Append or replace a database table in batches of ``batch_rows`` per round trip."""
    out = df.coalesce(num_partitions) if num_partitions else df
    (out.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_rows)
     .options(**(properties or {})).mode(mode).save())
