"""Feed loads that stop and resume, versioned tables, catch-up loads and stored sketches."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carelake.plans import corrections, encounters, feeds, population, runs
from carelake.sources import versions
from carelake.sources.warehouse import Tables


@pytest.fixture()
def small_feeds(spark, scratch_dir):
    """Payments and cytologies made up for the test, with keys that come again."""
    day = lambda d: dt.datetime(2024, 1, d, 9)
    paid = [(1, "A", day(1)), (1, "A", day(1)), (2, "A", day(2)), (3, "B", day(2)), (4, "B", day(2)), (5, "C", day(4)), (6, "A", day(4))]
    spark.createDataFrame([(i, a, t, "p", "s", None, i) for i, a, t in paid],
                          "payment_id long, authorization_no string, paid_at timestamp_ntz, patient_id string, site_code string, method string, amount int"
                          ).write.parquet(f"{scratch_dir}/payments.parquet")
    return Tables(spark, scratch_dir), next(f for f in feeds.DEPARTMENT_FEEDS if f.target == "payments")


def held(spark, warehouse):
    rows = feeds.loaded_feed(spark, warehouse, "payments")
    return sorted(r.record_id for r in rows.collect()) if rows is not None else []


@pytest.mark.parametrize("stops", [[], [1], [2, 3], [1, 2, 4]])
def test_feed_loads_do_not_depend_on_stops(spark, small_feeds, scratch_dir, stops):
    tables, feed = small_feeds
    for day in stops:
        feeds.load_feed(tables, feed, f"{scratch_dir}/w", dt.date(2024, 1, day))
    feeds.load_feed(tables, feed, f"{scratch_dir}/w")
    assert held(spark, f"{scratch_dir}/w") == ["1", "1", "3", "4", "5"]
    assert feeds.load_feed(tables, feed, f"{scratch_dir}/w") == 0
    ledger = {(r.loaded_at.day, r.row_count) for r in feeds.run_ledger(spark, f"{scratch_dir}/w").collect()}
    assert ledger == {(1, 2), (2, 2), (4, 1)} and held(spark, f"{scratch_dir}/w") == ["1", "1", "3", "4", "5"]


def test_load_without_its_ledger_rows_is_invisible_and_repeated(spark, small_feeds, scratch_dir, monkeypatch):
    tables, feed = small_feeds
    warehouse = f"{scratch_dir}/w"
    feeds.load_feed(tables, feed, warehouse, dt.date(2024, 1, 1))
    with monkeypatch.context() as m:
        m.setattr(feeds, "RUN_LEDGER", None)  # the run fails after its rows are written
        with pytest.raises(Exception):
            feeds.load_feed(tables, feed, warehouse)
    assert held(spark, warehouse) == ["1", "1"]
    feeds.load_feed(tables, feed, warehouse)
    assert held(spark, warehouse) == ["1", "1", "3", "4", "5"]


def test_readers_keep_the_old_version_until_the_new_one_is_complete(spark, scratch_dir):
    versions.write_version(spark.range(3), scratch_dir)
    broken = versions.read_valid(spark, scratch_dir).select(F.raise_error(F.lit("stopped halfway")).alias("id"))
    with pytest.raises(Exception, match="stopped halfway"):
        versions.write_version(broken, scratch_dir)
    assert versions.read_valid(spark, scratch_dir).count() == 3
    versions.write_version(versions.read_valid(spark, scratch_dir).where("id > 0"), scratch_dir)
    assert versions.read_valid(spark, scratch_dir).count() == 2


def test_merged_table_has_last_diagnoses_and_its_rows(spark, root, scratch_dir):
    visits = Tables(spark, root).encounters
    versions.write_version(corrections.first_versions(visits), scratch_dir)
    before = {r.encounter_id: r.dx_code for r in versions.read_valid(spark, scratch_dir).collect()}
    for _ in range(2):
        found = corrections.merge_diagnosis_corrections(spark, visits, scratch_dir).where("latest = 1").collect()
        want = before | {r.encounter_id: r.new_dx for r in found}
        rows = versions.read_valid(spark, scratch_dir).select("encounter_id", "dx_code").collect()
        assert found and len(rows) == len(before) and dict(rows) == want


def test_catch_up_adds_nothing_twice(spark, root, scratch_dir):
    visits, day = Tables(spark, root).encounters, dt.date(2024, 3, 20)
    late = F.to_date("loaded_at") > F.date_sub(F.lit(day), F.when(F.col("site_code") == "410101", 9).otherwise(2))
    visits.where((F.to_date("loaded_at") <= F.lit(day)) & ~F.coalesce(late, F.lit(False))).select(*runs.loads.VISIT_COLUMNS).write.parquet(f"{scratch_dir}/t")
    args = spark, visits, f"{scratch_dir}/t", f"{scratch_dir}/ledger", day
    assert runs.run_catch_up(*args).count() > 0 and runs.run_catch_up(*args).count() == 0
    assert Counter(r.row_count > 0 for r in spark.read.parquet(f"{scratch_dir}/ledger").collect()) == {True: 1, False: 1}


def test_yearly_patients_from_sketches_are_near_exact_counts(spark, root):
    seen = encounters.identified_visits(Tables(spark, root).encounters).select("period", "site_code", "patient_id").distinct().toPandas()
    found = encounters.patients_past_year_query(spark, root).collect()
    assert len({r.period for r in found}) >= 18
    for r in found:
        start = dt.date(r.period.year - 1, r.period.month, 15)
        rows = seen[(seen.period > start) & (seen.period <= r.period)]
        rows = rows if r.site_code == "ALL" else rows[rows.site_code.isna() if r.site_code is None else rows.site_code == r.site_code]
        exact = rows.patient_id.nunique()
        assert abs(r.approx_patients - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_age_bands_follow_from_running_totals(spark, root):
    roster = Tables(spark, root).roster
    counts = population.population_by_age(roster).where("sex = 'ALL' and period between '2024-01-15' and '2024-06-15'")
    bands = {name: population.members_between(0 if low is None else low, high).alias(name) for name, low, high in population.DENTAL_BANDS}
    found = counts.groupBy("period", "site_code").agg(*bands.values())
    want = population.dental_population(roster, dt.date(2024, 1, 1), dt.date(2024, 6, 1)).select("period", "site_code", *bands)
    assert found.exceptAll(want).count() == 0 and found.count() == want.count() > 0
