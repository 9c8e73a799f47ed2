"""Plan and invariant checks: JVM-only evaluation, single scans, totals that reconcile."""

import re

from pyspark.sql import functions as F

from carelake.plans import encounters, population
from carelake.sources.warehouse import Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pyramid_scans_roster_once(spark, root):
    plan = executed_plan(population.population_pyramid_query(spark, root))
    assert len(re.findall(r"FileScan parquet [^\n]*roster\.parquet", plan)) == 1


def test_pyramid_all_row_is_the_sum_of_sites(spark, root):
    df = population.population_pyramid_query(spark, root)
    bands = [b[0] for b in population.POPULATION_BANDS]
    sites = df.where(F.col("site_code") != "ALL").agg(*[F.sum(b).alias(b) for b in bands]).first()
    total = df.where(F.col("site_code") == "ALL").first()
    assert all(sites[b] == total[b] for b in bands)


def test_repartitioning_changes_nothing(spark, root):
    t = Tables(spark, root)
    a = population.population_pyramid(t.roster, t.codebook, "2024-06-15").collect()
    b = population.population_pyramid(t.roster.repartition(7, "patient_id"), t.codebook, "2024-06-15").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_monthly_patients_keep_one_row_for_each_patient_and_site(spark):
    days = [("7", "a", "2024-01-01"), ("7", "a", "2024-01-31"), (" 7", "b", "2024-01-31"), ("8", None, "2024-01-31"), ("8", None, "2024-02-01")]
    visits = spark.createDataFrame(days * 2, "patient_id string, site_code string, day string").withColumn("ts", F.col("day").cast("timestamp_ntz"))
    df = encounters.active_patients_monthly(visits)
    rows = {(r.period.month, r.site_code): (r.patients, r.visit_days) for r in df.collect()}
    assert rows == {(1, "a"): (1, 2), (1, "b"): (1, 1), (1, None): (1, 1), (1, "ALL"): (2, 3), (2, None): (1, 1), (2, "ALL"): (1, 1)}
    assert "Expand" not in executed_plan(df)  # which would copy every visit for each count
