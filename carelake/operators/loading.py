"""Incremental loading: key deduplication, load gates, ledger queries, corrections.

A load is idempotent when the batch is reduced against the target before it is
written: ``new_rows`` keeps keys the target lacks, ``new_rows_lookback`` does
so against only the target's recent rows (a bounded key memory), and
``new_periods`` drops whole periods already present. Gates are declarative
``EXISTS`` tests over the ledger, so a closed gate yields an empty batch rather
than an error.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.dates import DateLike, month_start, next_month_start, to_date, ts_lit, week_monday
from carelake.operators.relational import bounded_broadcast


def new_rows(batch: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose key is not in the target; repeats inside the batch survive.

    The target is first thinned out to keys of the batch: by a broadcast of those if
    they are few, else by the Bloom filter that Spark makes of them at run time. So only
    target rows that may match are shuffled. A null key part never matches, so such
    rows always load.
    """
    wanted = bounded_broadcast(batch.select(*keys).distinct())
    known = target.select(*keys).join(wanted, on=list(keys), how="left_semi")
    return batch.join(known, on=list(keys), how="left_anti")


def new_rows_lookback(batch: DataFrame, target: DataFrame, keys: Sequence[Column | str],
                      target_ts: str, since: DateLike | dt.datetime, until: DateLike | dt.datetime) -> DataFrame:
    """Like ``new_rows`` but only against target rows with ``target_ts`` in ``[since, until)``.

    Keys may be expressions (e.g. the date of a timestamp); they are computed on
    both sides. A key last seen before ``since`` loads again.
    """
    exprs = [F.col(k) if isinstance(k, str) else k for k in keys]
    names = [f"_k{i}" for i in range(len(exprs))]
    recent = target.where((F.col(target_ts) >= ts_lit(since)) & (F.col(target_ts) < ts_lit(until)))
    t = recent.select(*[e.alias(n) for e, n in zip(exprs, names)])
    b = batch.select("*", *[e.alias(n) for e, n in zip(exprs, names)])
    return b.join(t, on=names, how="left_anti").drop(*names)


def new_periods(batch: DataFrame, target: DataFrame, period: str = "period") -> DataFrame:
    """Batch rows of periods the target does not hold at all (bounded: one row per period)."""
    held = target.select(period).distinct()
    return batch.join(bounded_broadcast(held), on=period, how="left_anti")


def cadence_window(cadence: str, as_of: DateLike) -> tuple[dt.date, dt.date]:
    """The current day, Monday-to-Sunday week, or calendar month of ``as_of``, half-open."""
    d = to_date(as_of)
    if cadence == "day":
        return d, d + dt.timedelta(days=1)
    if cadence == "week":
        mon = week_monday(d)
        return mon, mon + dt.timedelta(days=7)
    if cadence == "month":
        return month_start(d), next_month_start(d)
    raise ValueError(f"unknown cadence {cadence!r}")


def ledger_loads_in(ledger: DataFrame, table: str, start: DateLike, end: DateLike) -> DataFrame:
    return ledger.where((F.col("table_name") == F.lit(table)) & (F.col("loaded_at") >= ts_lit(start))
                        & (F.col("loaded_at") < ts_lit(end)))


def gate_open(ledger: DataFrame, table: str, cadence: str, as_of: DateLike) -> Column:
    """True when the ledger has no load of ``table`` in the current window (a load is due)."""
    start, end = cadence_window(cadence, as_of)
    return ~ledger_loads_in(ledger, table, start, end).exists()


def loads_due(spark: SparkSession, ledger: DataFrame, targets: Sequence[tuple[str, str]], as_of: DateLike) -> DataFrame:
    """Per listed (table, cadence): loads in the current window and whether a load is due."""
    rows = []
    for table, cadence in targets:
        start, end = cadence_window(cadence, as_of)
        rows.append((table, cadence, dt.datetime.combine(start, dt.time()), dt.datetime.combine(end, dt.time())))
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("cadence", T.StringType()),
                           T.StructField("_start", T.TimestampNTZType()), T.StructField("_end", T.TimestampNTZType())])
    wanted = spark.createDataFrame(rows, schema)
    lo = min(r[2] for r in rows) if rows else dt.datetime(1970, 1, 1)
    hi = max(r[3] for r in rows) if rows else dt.datetime(1970, 1, 1)
    recent = ledger.where((F.col("loaded_at") >= ts_lit(lo)) & (F.col("loaded_at") < ts_lit(hi))).select(
        "table_name", "loaded_at")
    cond = ((wanted["table_name"] == recent["table_name"]) & (recent["loaded_at"] >= wanted["_start"])
            & (recent["loaded_at"] < wanted["_end"]))
    # one row per listed table: bounded by the argument
    joined = F.broadcast(wanted).join(recent, cond, "left")
    out = joined.groupBy(wanted["table_name"], wanted["cadence"]).agg(F.count(recent["loaded_at"]).alias("loads"))
    return out.select("table_name", "cadence", F.col("loads").cast("bigint"), (F.col("loads") == 0).alias("due"))


def load_summary(ledger: DataFrame) -> DataFrame:
    """Loads, rows, empty loads and the last load time per table and day."""
    rc = F.col("row_count")
    return ledger.groupBy("table_name", F.to_date("loaded_at").alias("load_date")).agg(
        F.count("*").cast("bigint").alias("loads"),
        F.coalesce(F.sum(F.coalesce(rc, F.lit(0))), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.count_if(rc.isNull() | (rc == 0)).cast("bigint").alias("empty_loads"),
        F.max("loaded_at").alias("last_loaded_at"))


def upstream_ready(spark: SparkSession, ledger: DataFrame, pairs: Sequence[tuple[str, str]], as_of: DateLike) -> DataFrame:
    """Per report: whether every upstream table has a non-empty load dated ``as_of``, and which do not."""
    d = to_date(as_of)
    schema = T.StructType([T.StructField("report", T.StringType()), T.StructField("table_name", T.StringType())])
    wanted = spark.createDataFrame(list(pairs), schema)
    loaded = (ledger.where((F.col("loaded_at") >= ts_lit(d)) & (F.col("loaded_at") < ts_lit(d + dt.timedelta(days=1)))
                           & (F.col("row_count") > 0))
              .select("table_name").distinct().withColumn("_ok", F.lit(True)))
    # one row per listed (report, table) pair: bounded by the argument
    j = F.broadcast(wanted).join(loaded, "table_name", "left")
    out = j.groupBy("report").agg(F.array_sort(F.collect_set(F.when(F.col("_ok").isNull(), F.col("table_name"))))
                                  .alias("missing"))
    return out.select("report", (F.size("missing") == 0).alias("ready"), "missing")


class DuplicateCorrectionKeys(ValueError):
    """Raised when a corrections batch holds a key more than once."""


def assert_unique_keys(fixes: DataFrame, keys: Sequence[str]) -> None:
    dup = fixes.groupBy(*keys).count().where(F.col("count") > 1)
    if not dup.isEmpty():
        raise DuplicateCorrectionKeys(f"corrections repeat keys {list(keys)}")


def merge_corrections(target: DataFrame, fixes: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Update-only merge: matched target rows take the corrected columns; nothing is inserted.

    Corrections must hold each key once (checked before any write).
    """
    assert_unique_keys(fixes, keys)
    renamed = fixes.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in cols], F.lit(True).alias("_matched"))
    out = target.join(renamed, on=list(keys), how="left")
    for c in cols:
        out = out.withColumn(c, F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)))
    return out.drop("_matched", *[f"_new_{c}" for c in cols]).select(*target.columns)


def backfill_denominators(fact: DataFrame, site_counts: DataFrame, period: DateLike) -> DataFrame:
    """Reset site and overall populations on one period's fact rows where the site value changed.

    ``site_counts`` holds (site_code, site_population) for the period; the
    overall population is their sum over sites. Other rows pass unchanged.
    """
    p = to_date(period)
    counts = site_counts.select("site_code", F.col("site_population").alias("_new_site"))
    total = site_counts.select(F.sum("site_population").cast("bigint")).scalar()
    j = fact.join(bounded_broadcast(counts), "site_code", "left")
    fix = (F.col("period") == F.lit(p)) & F.col("_new_site").isNotNull() & (F.col("_new_site") != F.col("site_population"))
    out = (j.withColumn("total_population", F.when(fix, total).otherwise(F.col("total_population")))
           .withColumn("site_population", F.when(fix, F.col("_new_site")).otherwise(F.col("site_population"))))
    return out.select(*fact.columns)


def high_water_mark(target: DataFrame, ts: str) -> Column:
    """Latest loaded time in the target, as a scalar subquery."""
    return target.select(F.max(ts)).scalar()


