"""Jobs without a reference statement: invariants that must hold."""

import os
from unittest.mock import Mock

from pyspark.sql import functions as F

from carelake.plans import billing, chronic, extract
from carelake.plans.schedule import DEFAULT_AS_OF, DEFAULT_RUN_DATE
from carelake.sources import jdbc
from carelake.sources.warehouse import Tables


def test_billing_fact_reads_each_large_feed_once(spark, root):
    plan = billing.lab_billing_fact_query(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    scans = [line for line in plan.splitlines() if "Relation [" in line]
    for column in ("entered_text", "encounter_id", "printed_at"):
        assert sum(column in line for line in scans) == 1, column


def test_billing_fact_keeps_one_row_per_line(spark, root):
    fact = billing.lab_billing_fact_query(spark, root)
    lines = Tables(spark, root).lab_lines.select("order_no", "line_no").distinct().count()
    assert fact.count() == lines
    assert fact.select("order_no", "line_no").distinct().count() == lines
    assert len(fact.columns) >= 40
    bad = fact.where(F.col("price").isNull() | F.col("cost").isNull() | (F.col("margin") != F.col("price") - F.col("cost")))
    assert bad.count() == 0


def test_extract_is_the_day_s_rows(spark, root):
    out = extract.operational_db_extract_query(spark, root)
    t = Tables(spark, root).encounters
    day = t.where(F.to_date("loaded_at") == F.lit(DEFAULT_RUN_DATE)).select(*extract.EXTRACT_COLUMNS)
    assert out.columns == day.columns and out.count() == day.count() > 0
    assert out.exceptAll(day).count() == 0


def test_database_reads_leave_the_ranges_to_spark():
    reader = Mock()
    jdbc.jdbc_scan(reader, "jdbc:x", "SELECT 1", "encounter_id", 5, 90, 4)
    given = reader.read.jdbc.call_args.kwargs
    assert (given["column"], given["lowerBound"], given["upperBound"], given["numPartitions"]) == ("encounter_id", 5, 90, 4)


def test_chronic_monthly_writes_seven_tables(spark, root, scratch_dir):
    out_dir = os.path.join(scratch_dir, "monthly")
    summary = {r.table_name: r.rows for r in chronic.run_chronic_monthly(spark, root, out_dir).collect()}
    assert set(summary) == set(chronic.MONTHLY_TABLES)
    assert summary["glycemic_control"] == chronic.glycemic_control_query(spark, root).count()
    assert summary["diabetes_registry"] == chronic.diabetes_registry_query(spark, root).count()
    # a rerun replaces the period instead of adding to it
    again = {r.table_name: r.rows for r in chronic.run_chronic_monthly(spark, root, out_dir).collect()}
    assert again == summary
    assert os.path.isdir(os.path.join(out_dir, "exports", "lost_to_follow_up")) or summary.get("lost_to_follow_up", 0) == 0
    assert DEFAULT_AS_OF.day == 15


def test_approximate_patients_stay_within_bounds(spark, root):
    from carelake.plans import encounters

    exact = {(r.period, r.site_code): r.patients for r in encounters.active_patients_monthly_query(spark, root).collect()}
    approx = {(r.period, r.site_code): r.approx_patients for r in encounters.approx_active_patients_query(spark, root).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        err = abs(approx[k] - n)
        assert err <= 2 if n < 40 else err <= 0.05 * n, (k, n, approx[k])


def test_validation_split_covers_every_row(spark, root, scratch_dir):
    from carelake.plans import validation

    t = Tables(spark, root)
    checked = validation.check_encounters(t.encounters, t.codebook)
    bad, clean = validation.write_checked(checked, os.path.join(scratch_dir, "q"), os.path.join(scratch_dir, "c"))
    assert bad + clean == t.encounters.count()
    assert bad == validation.encounter_validation(t.encounters, t.codebook).count()
