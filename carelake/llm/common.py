"""Helpers that the corpus operators share: tables, staging, worker-side columns."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Runs of anything but a blank or one of the five ASCII control blanks.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder that driver and executors share, from ``spark.checkpoint.dir``.

    A session without the setting (a local one) gets a fresh temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = tempfile.mkdtemp(prefix="carelake-shared-")
        spark.conf.set("spark.checkpoint.dir", base)
    spark.sparkContext.setCheckpointDir(base)
    return base


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    What follows reads the written columns instead of computing them again, also
    after an executor is lost.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def schema_with(df: DataFrame, more: str) -> StructType:
    """Schema of ``df`` with further columns, written as in SQL."""
    return StructType([*df.schema.fields, *StructType.fromDDL(more).fields])


def id_fold(folds: int, key: str = "doc_id") -> Column:
    """Fold of a row: the CRC-32 of its id as text, modulo ``folds`` (null id: fold 0)."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))


def tokenizer_file(folder: str | None, name: str) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def labelled_sample(rows: DataFrame, label: str, per_class: int, key: str = "doc_id") -> DataFrame:
    """About ``per_class`` rows (key, label) of each class, at most three times as many, always the same ones.

    For fitting small models: the number of rows doesn't grow with the table.
    """
    rows = rows.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, label)
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0)
    share = F.element_at(F.create_map(*[F.lit(x) for c, n in counts.items() for x in (c, min(1.0, 1.5 * per_class / n))]), F.col(label))
    draw = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / F.lit(1 << 30)
    return rows.where(draw < share).orderBy(F.xxhash64(key), key, label).limit(3 * per_class * len(counts))


def sample_pieces(docs: DataFrame, chosen: DataFrame, pieces: int, length: int, key: str = "doc_id") -> DataFrame:
    """Rows of ``chosen`` with ``pieces`` stretches of ``length`` characters, spread evenly over each text."""
    texts = docs.select(key, F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), key)
    room = F.greatest(F.length("text") - length, F.lit(0))
    spread = [F.substring("text", (room * (2 * i + 1) / (2 * pieces)).cast("int") + 1, F.lit(length)) for i in range(pieces)]
    return texts.select(*chosen.columns, F.array(*spread).alias("pieces"))


class Adam:
    """Adam steps for a dict of numpy arrays."""

    def __init__(self, params: dict, rate: float):
        self.params, self.rate, self.steps = params, rate, 0
        self.mean = {k: v * 0 for k, v in params.items()}
        self.square = {k: v * 0 for k, v in params.items()}

    def step(self, grads: dict) -> None:
        self.steps += 1
        for k, g in grads.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            scale = self.rate / (1 - 0.9 ** self.steps)
            self.params[k] -= scale * self.mean[k] / ((self.square[k] / (1 - 0.99 ** self.steps)) ** 0.5 + 1e-6)
