"""Warehouse scans.

Each feed is one parquet table under a root folder (``<root>/<name>.parquet``).
Scans are lazy: projections and filters applied afterwards are pushed into the
parquet reader by Catalyst, so callers select only the columns they use.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEEDS = (
    "roster", "encounters", "lab_results", "lab_lines", "authorizations",
    "admissions", "dental_visits", "staff", "codebook", "sheet_payloads",
    "load_ledger", "mail_messages",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def warehouse_scan(spark: SparkSession, root: str, name: str,
                   columns: Iterable[str] | None = None,
                   where: Column | str | None = None) -> DataFrame:
    """Read a filtered projection of one warehouse table."""
    df = spark.read.parquet(table_path(root, name))
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*columns)
    return df


class Tables:
    """Lazy accessor for the feeds under one root: ``Tables(spark, root).roster``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(table_path(self.root, name))
        return self._cache[name]


def codes(codebook: DataFrame, system: str) -> DataFrame:
    """Rows of one code system of the code dictionary."""
    return codebook.where(F.col("code_system") == F.lit(system))
