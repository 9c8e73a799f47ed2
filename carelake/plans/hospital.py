"""Hospital jobs: readmissions after a discharge, and each member's risk of an admission."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.dates import DateLike, add_months, age_years, period_of, reporting_period, ts_lit
from carelake.operators.aggregation import with_totals
from carelake.operators.relational import one_per_key
from carelake.plans.clinical import not_placeholder
from carelake.sources.warehouse import Tables

KINDS = ("hospital", "emergency")
DAY_SECONDS = 86_400
FOLLOW_DAYS = 30
RISK_DAYS = 90
# By default the ninety days after this date's month are in the tables, so that scores can be compared with events.
DEFAULT_RISK_AS_OF = dt.date(2024, 3, 15)
# Admissions are loaded up to some weeks late; a training month must be over for this long.
LOAD_LAG_DAYS = 30
TRAINING_MONTHS = 4
# Holds back features that say little, which would mostly add noise to the scores.
RIDGE = 0.01
CONDITIONS = ("sw_diabetes", "sw_hypertension", "sw_renal", "sw_copd", "sw_home_care", "sw_prenatal")
AGE_BANDS = (5, 18, 45, 60, 75)


def hospital_readmissions(admissions: DataFrame) -> DataFrame:
    """Discharges per month and site, and how many were followed by another event of the patient within thirty days.

    Later events are counted as a difference of running counts: those before the
    thirty days end less those before they begin. The counts run within thirty-day
    spans of a patient, so a patient with very many events is shared among tasks.
    Discharges whose thirty days aren't over by the latest event are left out.
    """
    columns = ["kind", "patient_id", "admitted_at", "discharged_at", "site_code"]
    events = one_per_key(admissions, ["event_no"], [F.col("loaded_at")], columns).withColumn("patient_id", F.trim("patient_id")).where(not_placeholder())
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    span = F.lit(FOLLOW_DAYS * DAY_SECONDS * 1_000_000)
    start = micros("discharged_at")
    latest = events.select(F.max(micros("admitted_at"))).scalar()
    discharges = events.where((F.col("kind") == "hospital") & (start + span <= latest))
    own = F.floor(start / span)

    def point(number: Column, at: Column, sign: int) -> Column:
        return F.struct(number.alias("span"), at.alias("at"), F.lit(sign).alias("sign"))

    asked = discharges.select("patient_id", "event_no", F.inline(F.array(
        point(own, start, -1), point(own, (own + 1) * span, 1), point(own + 1, start + span, 1))))
    happened = events.select("patient_id", "kind", F.floor(micros("admitted_at") / span).alias("span"), micros("admitted_at").alias("at"))
    # an event at the very time of a point comes after it: nulls of kind sort first
    before = Window.partitionBy("patient_id", "span").orderBy("at", F.col("kind").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    running = asked.unionByName(happened, allowMissingColumns=True).select(
        "event_no", "sign", *[F.count_if(F.col("kind") == k).over(before).alias(k) for k in KINDS])
    later = running.where("sign is not null").groupBy("event_no").agg(*[F.sum(F.col(k) * F.col("sign")).alias(k) for k in KINDS])
    # a stay that ends as it begins would count itself
    itself = (F.col("admitted_at") >= F.col("discharged_at")) & (micros("admitted_at") < start + span)
    found = discharges.join(later, "event_no").select(
        reporting_period(F.col("discharged_at")).alias("period"), "site_code",
        (F.col("hospital") > F.when(itself, 1).otherwise(0)).alias("hospital"), (F.col("emergency") > 0).alias("emergency"))
    out = with_totals(found, ["period", "site_code"], "site_code", [
        F.count("*").alias("discharges"), F.count_if("hospital").alias("readmitted"), F.count_if("emergency").alias("emergency")])
    return out.select("period", "site_code", "discharges", "readmitted", "emergency", (F.col("readmitted") / F.col("discharges")).alias("rate"))


def _capped(name: str, most: int) -> list[Column]:
    """0/1 columns: at least 1, 2, ... up to ``most`` of something."""
    return [(F.coalesce(F.col(name), F.lit(0)) >= n).cast("double").alias(f"{name}_{n}") for n in range(1, most + 1)]


def risk_features(roster: DataFrame, admissions: DataFrame, encounters: DataFrame, period: dt.date) -> DataFrame:
    """One row per member of ``period``: 0/1 features from the roster and from the year before, as loaded by then."""
    def past(df: DataFrame, at: str, name: str) -> DataFrame:
        rows = df.where((F.col(at) >= ts_lit(period - dt.timedelta(days=365))) & (F.col(at) < ts_lit(period)) & (F.col("loaded_at") < ts_lit(period)))
        return rows.groupBy(F.trim("patient_id").alias("patient_id")).agg(F.count("*").alias(name))

    age = age_years(F.col("birth_date"), period)
    members = roster.where(F.col("period") == F.lit(period)).groupBy(F.trim("patient_id").alias("patient_id")).agg(
        F.max(age).alias("age"), *[F.max(F.coalesce(F.col(c) == 1, F.lit(False))).cast("double").alias(c) for c in CONDITIONS])
    known = members.join(past(admissions, "admitted_at", "events"), "patient_id", "left").join(past(encounters, "ts", "visits"), "patient_id", "left")
    bands = [F.coalesce(F.col("age") >= years, F.lit(False)).cast("double").alias(f"age_{years}") for years in AGE_BANDS]
    return known.select("patient_id", *CONDITIONS, *bands, *_capped("events", 2), *_capped("visits", 3))


def with_event(members: DataFrame, admissions: DataFrame, period: dt.date) -> DataFrame:
    """Append ``event``: 1 if the member has an admission or emergency in the ninety days from ``period`` on."""
    end = period + dt.timedelta(days=RISK_DAYS)
    hit = admissions.where((F.col("admitted_at") >= ts_lit(period)) & (F.col("admitted_at") < ts_lit(end))).select(
        F.trim("patient_id").alias("patient_id"), F.lit(1).alias("event")).distinct()
    return members.join(hit, "patient_id", "left").withColumn("event", F.coalesce("event", F.lit(0)))


def fit_risk(members: DataFrame) -> Column:
    """A logistic model of ``event`` as a column over the features.

    Members are first counted by their features; there are only so many
    combinations, so the fit takes as long for a million members as for a thousand.
    """
    names = [c for c in members.columns if c not in ("patient_id", "event")]
    cells = members.groupBy(*names, "event").agg(F.count("*").cast("double").alias("weight")).persist()
    try:
        counts = {r["event"]: r["n"] for r in cells.groupBy("event").agg(F.sum("weight").alias("n")).collect()}
        if len(counts) < 2:  # nothing to tell apart: everybody gets the same small or large chance
            return F.lit((counts.get(1, 0) + 1) / (sum(counts.values()) + 2))
        model = LogisticRegression(labelCol="event", weightCol="weight", regParam=RIDGE).fit(
            VectorAssembler(inputCols=names, outputCol="features").transform(cells))
    finally:
        cells.unpersist()
    terms = [F.col(name) * float(weight) for name, weight in zip(names, model.coefficients)]
    return 1 / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(float(model.intercept)))))


def hospital_risk_scores(roster: DataFrame, admissions: DataFrame, encounters: DataFrame, as_of: DateLike) -> DataFrame:
    """Each member's chance of an admission or emergency visit within ninety days, its percentile, and what happened.

    The model learns from the last months whose ninety days were over, and loaded,
    by ``as_of``'s month; rows dated or loaded later don't influence the scores.
    """
    period = period_of(as_of)
    over = [m for m in (add_months(period, -n) for n in range(3, 12)) if m + dt.timedelta(days=RISK_DAYS + LOAD_LAG_DAYS) <= period]
    known = lambda df: df.where(F.col("loaded_at") < ts_lit(period))
    past = [with_event(risk_features(known(roster), admissions, encounters, m), known(admissions), m) for m in over[:TRAINING_MONTHS]]
    score = F.round(fit_risk(reduce(DataFrame.unionByName, past)), 9)
    scored = with_event(risk_features(roster, admissions, encounters, period).select("patient_id", score.alias("score")), admissions, period)
    # as many scores as combinations of features, so ranking them takes one small task
    ranks = scored.groupBy("score").agg(F.count("*").alias("n")).withColumn(
        "upto", F.sum("n").over(Window.orderBy("score"))).withColumn("total", F.sum("n").over(Window.partitionBy()))
    percentile = F.ceil(100 * F.col("upto") / F.col("total")).cast("int")
    return scored.join(ranks.select("score", percentile.alias("percentile")), "score").select(
        F.lit(period).alias("period"), "patient_id", "score", "percentile", "event")


def hospital_readmissions_query(spark: SparkSession, root: str) -> DataFrame:
    return hospital_readmissions(Tables(spark, root).admissions)


def hospital_risk_scores_query(spark: SparkSession, root: str, as_of: DateLike = DEFAULT_RISK_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return hospital_risk_scores(t.roster, t.admissions, t.encounters, as_of)
