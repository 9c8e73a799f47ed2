"""Scheduled runs that write: partition-replacing tables, gated loads, exports and the ledger.

Each run computes its batch with the pure jobs, checks its gate against the
ledger it maintains, writes idempotently (replacing only its partitions, or
appending only new keys) and appends its ledger row last, so a rerun of the
same day, week or month converges to the same tables.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.dates import (DateLike, add_months, day_start, period_of, period_window,
                                      to_date, ts_lit)
from carelake.operators.loading import (assert_unique_keys, backfill_denominators, gate_open, ledger_loads_in,
                                        new_rows_lookback,
                                        merge_corrections, new_rows)
from carelake.operators.relational import bounded_broadcast
from carelake.plans import encounters as visit_jobs
from carelake.plans import labs, loads, population
from carelake.plans.deliveries import roster_history
from carelake.session import shared_dir
from carelake.sources.sinks import (LEDGER_SCHEMA, append_ledger, fanout_write, period_snapshots, read_or_empty,
                                    replace_partitions, report_export, table_write)
from carelake.sources.warehouse import Tables


def ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    return read_or_empty(spark, ledger_path, LEDGER_SCHEMA)


def _staged(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialise ``df`` in a fresh shared folder (a table may not be overwritten while it is read)."""
    path = shared_dir(spark, "staging", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.parquet(path)


def run_population_pyramid(spark: SparkSession, root: str, table_path: str, ledger_path: str, as_of: DateLike,
                           at: dt.datetime | None = None) -> int:
    """Write the month's denominators, replacing only that period, and log the load."""
    n = replace_partitions(population.population_pyramid_query(spark, root, as_of), table_path, ["period"])
    append_ledger(spark, ledger_path, "population", n, at)
    return n


def run_new_member_pyramid(spark: SparkSession, root: str, table_path: str, as_of: DateLike) -> int:
    return replace_partitions(population.new_member_pyramid_query(spark, root, as_of), table_path, ["period"])


def run_dental_population(spark: SparkSession, root: str, snapshot_root: str, first: DateLike,
                          last: DateLike) -> DataFrame:
    """Save each month's roster snapshot (replacing only those periods), then count from the snapshots."""
    lo, hi = period_of(first), period_of(last)
    months = F.col("period").between(F.lit(lo), F.lit(hi))
    period_snapshots(Tables(spark, root).roster.where(months), snapshot_root)
    return population.dental_population(spark.read.parquet(snapshot_root).where(months), first, last)


def run_encounter_fact(spark: SparkSession, root: str, sinks: Sequence[str], ledger_path: str, run_date: DateLike,
                       table: str = "encounter_fact") -> int:
    """Daily visit fact: skip a day already loaded, append to each sink the keys it lacks from last month, ledger.

    The day is logged after the last sink, and each sink is compared with its own
    rows, so a run that stopped between two sinks is completed by running it again.
    """
    r = to_date(run_date)
    if not ledger_loads_in(ledger(spark, ledger_path), table, r, r + dt.timedelta(days=1)).isEmpty():
        return 0
    fact = visit_jobs.encounter_fact_query(spark, root, r).persist()
    counts = []
    try:
        for path in sinks:
            target = read_or_empty(spark, path, fact.schema)
            recent = target.where((F.col("visit_date") >= F.lit(add_months(r, -1))) & (F.col("visit_date") < F.lit(r)))
            counts.append(table_write(new_rows(fact, recent, ["visit_date", "order_no", "service_code"]), path))
    finally:
        fact.unpersist()
    append_ledger(spark, ledger_path, table, counts[0], day_start(r))
    return counts[0]


def run_roster_monthly_load(spark: SparkSession, root: str, table_path: str, second_path: str, ledger_path: str,
                            as_of: DateLike) -> int:
    """Load the month's roster once: gate, replace its partition in both sinks, log the load."""
    rows = loads.roster_monthly_load(Tables(spark, root).roster, ledger(spark, ledger_path), as_of)
    counts = fanout_write(rows, [(table_path, "replace_partitions", ["period"]),
                                 (second_path, "replace_partitions", ["period"])])
    if counts[0]:
        append_ledger(spark, ledger_path, "roster", counts[0], day_start(as_of))
    return counts[0]


def run_staff_weekly_replace(spark: SparkSession, root: str, history_path: str, active_path: str,
                             ledger_path: str, as_of: DateLike) -> tuple[int, int]:
    """Replace the staff history and active-staff tables once per Monday-to-Sunday week."""
    led = ledger(spark, ledger_path)
    if not spark.range(1).where(gate_open(led, "staff_active", "week", as_of)).count():
        return 0, 0
    staff = Tables(spark, root).staff
    h = table_write(loads.staff_history(staff), history_path, "overwrite", skip_empty=False)
    a = table_write(loads.staff_active(staff), active_path, "overwrite", skip_empty=False)
    append_ledger(spark, ledger_path, "staff_history", h, day_start(as_of))
    append_ledger(spark, ledger_path, "staff_active", a, day_start(as_of))
    return h, a


def run_result_worklist(spark: SparkSession, root: str, export_path: str, run_date: DateLike) -> int:
    """Export the day's worklist as one delimited file per status, in a folder of its day; empty statuses write nothing."""
    wl = labs.result_worklist_query(spark, root, run_date).withColumn("export_date", F.lit(to_date(run_date)))
    return report_export(wl.repartition("status"), export_path, ["export_date", "status"])


def run_lab_value_clean(spark: SparkSession, root: str, typed_path: str, quarantine_path: str) -> tuple[int, int]:
    """Write every typed result, and the results that carry no number to the quarantine table."""
    typed = labs.lab_value_clean(Tables(spark, root).lab_results).persist()
    try:
        n = table_write(typed, typed_path, "overwrite", skip_empty=False)
        q = table_write(typed.where(F.col("kind") != "numeric"), quarantine_path, "overwrite", skip_empty=False)
        return n, q
    finally:
        typed.unpersist()


def apply_price_corrections(spark: SparkSession, target_path: str, fixes: DataFrame, keys: Sequence[str],
                            cols: Sequence[str], partition_by: Sequence[str]) -> int:
    """Update-only merge of corrections into a partitioned table, rewriting only the touched partitions.

    Repeated correction keys fail the run before anything is written.
    """
    assert_unique_keys(fixes, keys)
    target = spark.read.parquet(target_path)
    touched = target.join(fixes.select(*keys).distinct(), list(keys), "left_semi").select(*partition_by).distinct()
    affected = target.join(bounded_broadcast(touched), list(partition_by), "left_semi")
    merged = _staged(spark, merge_corrections(affected, fixes, keys, cols))
    return replace_partitions(merged, target_path, partition_by) if not merged.isEmpty() else 0


def run_catch_up(spark: SparkSession, source: DataFrame, target_path: str, ledger_path: str, as_of: DateLike) -> DataFrame:
    """Append the visit rows that the target missed since each site's last load, log them and return them.

    Running it again finds nothing more to add.
    """
    missed = _staged(spark, loads.missed_encounters(source, spark.read.parquet(target_path), as_of))
    append_ledger(spark, ledger_path, "encounters", table_write(missed, target_path), day_start(as_of))
    return missed


def run_denominator_backfill(spark: SparkSession, fact_path: str, roster: DataFrame, as_of: DateLike) -> int:
    """Correct last month's populations in a fact partitioned by period, rewriting only that period."""
    last = add_months(period_of(as_of), -1)
    fact = spark.read.parquet(fact_path).where(F.col("period") == F.lit(last))
    fixed = _staged(spark, backfill_denominators(fact, visit_jobs.site_population_table(roster, last), last))
    return replace_partitions(fixed, fact_path, ["period"])


def run_roster_history(spark: SparkSession, delivery_path: str, history_path: str) -> int:
    """Conform every delivery file and write the history table by period (rerunning replaces the periods)."""
    return replace_partitions(roster_history(spark, delivery_path), history_path, ["period"])


def replicate(spark: SparkSession, source: DataFrame, spec: loads.FeedSpec, ts_col: str | None, target_path: str,
              ledger_path: str, as_of: DateLike) -> int:
    """Copy one feed: window on its event time, gate, dedup against the target, write, ledger row."""
    d = to_date(as_of)
    rows = source
    if spec.window != "all" and ts_col:
        lo, hi = period_window(spec.window, d - dt.timedelta(days=spec.window_lag_days))
        rows = rows.where((F.col(ts_col) >= ts_lit(lo)) & (F.col(ts_col) < ts_lit(hi)))
    if spec.cadence:
        led = ledger(spark, ledger_path)
        if not spark.range(1).where(gate_open(led, spec.table, spec.cadence, d)).count():
            return 0
    if spec.memory and spec.mode == "append":
        rows = new_rows_lookback(rows, read_or_empty(spark, target_path, rows.schema), [F.expr(k) for k in spec.keys],
                                 spec.memory, add_months(d, -1), d + dt.timedelta(days=1))
    elif spec.keys and spec.mode == "append":
        rows = new_rows(rows, read_or_empty(spark, target_path, rows.schema), list(spec.keys))
    mode = "overwrite" if spec.mode == "replace" else "append"
    n = table_write(rows, target_path, mode, skip_empty=(mode == "append"))
    append_ledger(spark, ledger_path, spec.table, n, day_start(d))
    return n


