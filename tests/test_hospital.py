"""Hospital jobs on hand-made rows, and what may influence a risk score."""

import datetime as dt

from pyspark.sql import functions as F

from carelake.functions.dates import ts_lit
from carelake.plans import hospital
from carelake.sources.warehouse import Tables

ADMISSIONS = ("event_no string, kind string, patient_id string, admitted_at timestamp_ntz, discharged_at timestamp_ntz, "
              "site_code string, loaded_at timestamp_ntz")


def event(number, kind, patient, start, end=None):
    at = lambda text: text and dt.datetime.fromisoformat(text)
    return number, kind, patient, at(start), at(end), "a", dt.datetime(2024, 9, 1)


def test_readmissions_count_from_discharge_to_just_before_thirty_days(spark):
    rows = [
        event("1", "hospital", "p", "2024-01-01", "2024-01-05T10:00"),
        event("2", "hospital", "p", "2024-01-05T10:00", "2024-01-05T10:00"),  # follows 1 at once; doesn't follow itself
        event("3", "emergency", "p", "2024-02-04T10:00"),  # thirty days to the second: too late for both
        event("4", "hospital", "q", "2024-01-02", "2024-01-03"),
        event("5", "emergency", "q", "2024-02-01T23:59:59"),
        event("6", "emergency", "q", "2024-01-20"),  # a discharge counts once
        event("7", "hospital", "999999999", "2024-01-02", "2024-01-03"),
        event("8", "hospital", "r", "2024-05-30", "2024-06-15"),  # its thirty days aren't over
        event("9", "emergency", "s", "2024-07-01"),
    ]
    out = hospital.hospital_readmissions(spark.createDataFrame(rows, ADMISSIONS)).where("site_code = 'ALL'").collect()
    assert [(r.discharges, r.readmitted, r.emergency) for r in out] == [(3, 1, 1)]


def test_risk_scores_ignore_what_came_later(spark, root):
    t, day = Tables(spark, root), hospital.DEFAULT_RISK_AS_OF
    scores = lambda admissions, encounters: {r.patient_id: r for r in hospital.hospital_risk_scores(t.roster, admissions, encounters, day).collect()}
    before = F.col("loaded_at") < ts_lit(day)
    full, past = scores(t.admissions, t.encounters), scores(t.admissions.where(before), t.encounters.where(before))
    assert {p: (r.score, r.percentile) for p, r in full.items()} == {p: (r.score, r.percentile) for p, r in past.items()}
    assert sum(r.event for r in full.values()) > 0 == sum(r.event for r in past.values())
    assert len({r.score for r in full.values()}) > 10 and max(r.percentile for r in full.values()) == 100
    assert all(0 <= r.score <= 1 for r in full.values())


def test_risk_without_any_event_is_small_and_equal(spark, root):
    t = Tables(spark, root)
    out = hospital.hospital_risk_scores(t.roster, t.admissions.limit(0), t.encounters, hospital.DEFAULT_RISK_AS_OF)
    assert [(r.score < 0.01, r.percentile) for r in out.select("score", "percentile").distinct().collect()] == [(True, 100)]
