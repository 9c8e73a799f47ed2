"""Runs that write: reruns converge, gates hold, only touched partitions change."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from carelake.operators.loading import DuplicateCorrectionKeys
from carelake.plans import billing, loads, runs
from carelake.plans.schedule import DEFAULT_AS_OF, DEFAULT_RUN_DATE, DEFAULT_WEEK_OF
from carelake.sources.warehouse import Tables


def test_population_rerun_replaces_its_period(spark, root, scratch_dir):
    table, led = os.path.join(scratch_dir, "population"), os.path.join(scratch_dir, "ledger")
    n1 = runs.run_population_pyramid(spark, root, table, led, DEFAULT_AS_OF)
    runs.run_population_pyramid(spark, root, table, led, "2024-05-15")
    n2 = runs.run_population_pyramid(spark, root, table, led, DEFAULT_AS_OF)
    written = spark.read.parquet(table)
    assert n1 == n2 == written.where(F.col("period") == F.lit(DEFAULT_AS_OF)).count()
    assert written.select("period").distinct().count() == 2
    assert runs.ledger(spark, led).where(F.col("table_name") == "population").count() == 3


def test_encounter_fact_second_run_is_skipped(spark, root, scratch_dir):
    sinks = [os.path.join(scratch_dir, "fact_a"), os.path.join(scratch_dir, "fact_b")]
    led = os.path.join(scratch_dir, "ledger")
    n = runs.run_encounter_fact(spark, root, sinks, led, DEFAULT_RUN_DATE)
    assert n > 0
    assert runs.run_encounter_fact(spark, root, sinks, led, DEFAULT_RUN_DATE) == 0
    assert spark.read.parquet(sinks[0]).count() == spark.read.parquet(sinks[1]).count() == n


def test_roster_monthly_load_gate(spark, root, scratch_dir):
    paths = [os.path.join(scratch_dir, p) for p in ("roster", "roster_copy", "ledger")]
    n = runs.run_roster_monthly_load(spark, root, *paths, DEFAULT_AS_OF)
    assert n > 0
    assert runs.run_roster_monthly_load(spark, root, *paths, DEFAULT_AS_OF) == 0
    assert spark.read.parquet(paths[0]).count() == spark.read.parquet(paths[1]).count() == n


def test_staff_replace_once_a_week(spark, root, scratch_dir):
    paths = [os.path.join(scratch_dir, p) for p in ("history", "active", "ledger")]
    h, a = runs.run_staff_weekly_replace(spark, root, *paths, DEFAULT_WEEK_OF)
    assert h == Tables(spark, root).staff.count() and 0 < a < h
    assert runs.run_staff_weekly_replace(spark, root, *paths, DEFAULT_WEEK_OF) == (0, 0)
    assert runs.run_staff_weekly_replace(spark, root, *paths, DEFAULT_WEEK_OF + dt.timedelta(days=7))[1] == a


def test_lab_values_quarantine(spark, root, scratch_dir):
    n, q = runs.run_lab_value_clean(spark, root, os.path.join(scratch_dir, "typed"), os.path.join(scratch_dir, "q"))
    assert n == Tables(spark, root).lab_results.count() and 0 < q < n


def test_replicate_twice_adds_nothing(spark, root, scratch_dir):
    spec = loads.FeedSpec("dental_visits", "dental_visits", "last_week", ("visit_id",), None)
    target, led = os.path.join(scratch_dir, "dv"), os.path.join(scratch_dir, "ledger")
    source = Tables(spark, root).dental_visits
    n = runs.replicate(spark, source, spec, "visit_date", target, led, DEFAULT_WEEK_OF)
    assert n > 0
    assert runs.replicate(spark, source, spec, "visit_date", target, led, DEFAULT_WEEK_OF) == 0
    assert runs.ledger(spark, led).count() == 2


def test_dental_population_counts_from_saved_snapshots(spark, root, scratch_dir):
    from carelake.plans import population

    snaps = os.path.join(scratch_dir, "snapshots")
    out = runs.run_dental_population(spark, root, snaps, "2024-01-01", "2024-06-15")
    direct = population.dental_population_query(spark, root)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, direct.collect()))
    assert spark.read.parquet(snaps).select("period").distinct().count() == 6
    runs.run_dental_population(spark, root, snaps, "2024-06-01", "2024-06-15")
    assert spark.read.parquet(snaps).count() == Tables(spark, root).roster.where(
        F.col("period").between(F.lit(dt.date(2024, 1, 15)), F.lit(dt.date(2024, 6, 15)))).count()


def test_backfill_rewrites_only_last_month(spark, root, scratch_dir):
    # a made-up fact: two visits per month with stale populations
    rows = [(i, dt.date(2024, m, 15), "410101", 1, 2) for i, m in enumerate((4, 4, 5, 5))]
    fact_path = os.path.join(scratch_dir, "fact")
    spark.createDataFrame(rows, "encounter_id long, period date, site_code string, site_population long, "
                                "total_population long").write.partitionBy("period").parquet(fact_path)
    april = sorted(os.listdir(os.path.join(fact_path, "period=2024-04-15")))
    runs.run_denominator_backfill(spark, fact_path, Tables(spark, root).roster, DEFAULT_AS_OF)
    out = spark.read.parquet(fact_path)
    may = out.where(F.col("period") == F.lit(dt.date(2024, 5, 15))).collect()
    site = Tables(spark, root).roster.where((F.col("period") == F.lit(dt.date(2024, 5, 15)))
                                            & (F.col("site_code") == "410101")).select("patient_id").distinct().count()
    assert {r.site_population for r in may} == {site}
    assert out.count() == 4
    assert sorted(os.listdir(os.path.join(fact_path, "period=2024-04-15"))) == april


def test_weekly_price_export_writes_no_folder_for_a_week_without_lines(spark, root, scratch_dir):
    billing.lab_weekly_price_export_query(spark, root, "2024-06-12", scratch_dir)
    rows = billing.lab_weekly_price_export_query(spark, root, "2024-06-19", scratch_dir)
    billing.lab_weekly_price_export_query(spark, root, "2030-01-01", scratch_dir)
    assert sorted(os.listdir(scratch_dir)) == ["lab_prices_2024-06-02_2024-06-08", "lab_prices_2024-06-09_2024-06-15"]
    written = spark.read.option("header", True).option("sep", ";").csv(f"{scratch_dir}/lab_prices_2024-06-09_2024-06-15")
    assert written.count() == rows.count() > 0
