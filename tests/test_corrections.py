"""Hand-made cases of jobs where a plausible shortcut gives a wrong result."""

import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from carelake.operators.relational import bounded_broadcast, estimated_bytes
from carelake.plans import chronic, loads, population, runs
from carelake.sources import files
from carelake.sources.sinks import report_export
from carelake.sources.warehouse import Tables
from carelake.plans.encounters import summed_population
from carelake.streaming import encounter_stream

ROSTER = "period date, site_code string, patient_id string"
MAY, JUNE = dt.date(2024, 5, 15), dt.date(2024, 6, 15)


def test_churn_keeps_a_site_that_everyone_moved_away_from(spark):
    df = spark.createDataFrame([(MAY, "a", "1"), (MAY, "b", "2"), (JUNE, "b", "1"), (JUNE, "b", "2")], ROSTER)
    rows = {r.site_code: (r.members, r.new_members, r.departed, r.moved_in) for r in population.roster_churn(df).collect()}
    assert rows == {"a": (0, 0, 0, 0), "b": (2, 0, 0, 1)}


def test_projection_ignores_rosters_after_the_date(spark):
    df = spark.createDataFrame([(MAY, "a", "1"), (JUNE, "a", "1"), (JUNE, "a", "2")], ROSTER)
    assert [r.base_period for r in population.population_projection(df, dt.date(2024, 6, 10)).collect()] == [MAY]
    assert [r.base_period for r in population.population_projection(df, JUNE).collect()] == [JUNE]


def payloads(spark, *texts, sheet="roles"):
    rows = [(i, sheet, f"t{i}", dt.datetime(2024, 1, 1), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "payload_id long, sheet string, tab string, fetched_at timestamp_ntz, payload string")


def visit(ts, loaded_at, n=1, **more):
    at = dt.datetime.fromisoformat
    values = {"encounter_id": n, "ts": at(ts), "order_no": "o", "service_code": "s", "loaded_at": at(loaded_at), **more}
    return tuple(values.get(name) for name in encounter_stream.RECORD_SCHEMA.names)


LATE = visit("2024-01-02T03:00", "2024-03-09T01:00")
VISITS = [
    LATE, LATE, visit("2024-01-02T03:00", "2024-03-09T01:00", sex="F"),  # copies, and a row that differs in another column
    visit("2024-05-01T08:00", "2024-05-02T01:00", 2, order_no="p"),
    visit("2024-05-01T07:00", "2024-05-20T01:00", 3, order_no="p"),  # kept out by the first
    visit("2024-05-01T09:00", "2024-06-01T08:30", 4, order_no="p"),  # kept out by neither the first nor the second
    visit("2024-05-01T23:00", "2024-06-01T08:40", 5, order_no="p"),  # kept out by the one before it
    visit("2024-05-01T01:00", "2024-06-01T22:00", 6, order_no="p"),  # kept out by a row that was itself kept out
    visit("2024-05-01T01:00", "2024-06-02T00:00", 7, order_no="p"),
]


@pytest.mark.parametrize("ends", [[9], [1, 2, 9], [1, 3, 4, 5, 6, 7, 8, 9], [5, 8, 9], [2, 6, 9]])
def test_loaded_visits_do_not_depend_on_batches(spark, scratch_dir, ends):
    write = encounter_stream.batch_writer(spark, f"{scratch_dir}/target", f"{scratch_dir}/ledger")
    for n, (lo, hi) in enumerate(zip([0, *ends], ends)):
        batch = spark.createDataFrame(VISITS[lo:hi], encounter_stream.RECORD_SCHEMA)
        write(batch, n)
        write(batch, n)  # a repeated batch replaces its own rows
    rows = encounter_stream.loaded_table(spark, f"{scratch_dir}/target").collect()
    assert sorted(r.encounter_id for r in rows) == [1, 1, 2, 4, 7]


def test_broadcast_hint_follows_the_size(spark, root):
    codebook = Tables(spark, root).codebook
    size = estimated_bytes(codebook)
    hinted = lambda df: "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()
    assert size > 0
    assert hinted(bounded_broadcast(codebook, size)) and not hinted(bounded_broadcast(codebook, size - 1))


def test_archive_with_any_damage_gives_no_rows(spark, scratch_dir):
    text = "patient_id,sex,birth_date,site_code\n" + "".join(f"{i},F,2000-01-01,a\n" for i in range(500))

    def archive(name, change=None):
        data = io.BytesIO()
        with zipfile.ZipFile(data, "w", zipfile.ZIP_DEFLATED) as zf:
            zf.writestr("one.csv", text)
            zf.writestr("two.csv", text)
        raw = bytearray(data.getvalue())
        if change:
            change(raw)
        with open(os.path.join(scratch_dir, name), "wb") as f:
            f.write(raw)

    def flip_second(raw):
        at = raw.index(b"two.csv") + 40
        raw[at:at + 20] = bytes(20)

    def encrypt_second(raw):
        for mark, flags in ((b"PK\x03\x04", 6), (b"PK\x01\x02", 8)):
            raw[raw.rindex(mark) + flags] |= 1

    archive("good.zip")
    archive("damaged.zip", flip_second)
    archive("locked.zip", encrypt_second)
    out = files.archive_ingest(spark, scratch_dir).cache()
    assert {(r.archive, r["count"]) for r in files.readable_rows(out).groupBy("archive").count().collect()} == {("good.zip", 1000)}
    assert sorted(r.archive for r in files.unreadable_archives(out).collect()) == ["damaged.zip", "locked.zip"]


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_exports_of_other_months_stay(spark, scratch_dir, mode):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        for month in (5, 6):
            report_export(spark.range(2).withColumn("month", F.lit(month)), scratch_dir, ["month"])
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    assert {d for d in os.listdir(scratch_dir) if "=" in d} == {"month=5", "month=6"}


def test_visit_fact_completes_a_sink_that_a_stopped_run_missed(spark, root, scratch_dir):
    day = dt.date(2024, 6, 20)
    one, two, ledger = (os.path.join(scratch_dir, x) for x in ("one", "two", "ledger"))
    n = runs.run_encounter_fact(spark, root, [one], os.path.join(scratch_dir, "lost"), day)
    assert n > 0
    runs.run_encounter_fact(spark, root, [one, two], ledger, day)
    assert spark.read.parquet(two).count() == n


@pytest.mark.parametrize(("feed", "kind"), [("admissions", "hospital"), ("emergencies", "emergency")])
def test_hospital_feeds_replicate_and_forget_after_a_month(spark, scratch_dir, feed, kind):
    spec = next(f for f in loads.FEEDS if f.feed == feed)
    target = os.path.join(scratch_dir, "target")
    rows = lambda seen: spark.createDataFrame(
        [("e1", kind, "p", seen, seen, "I10X", dt.datetime(2024, 6, 18))],
        "event_no string, kind string, patient_id string, admitted_at timestamp_ntz, discharged_at timestamp_ntz, dx_code string, "
        "loaded_at timestamp_ntz")
    load = lambda seen, n: runs.replicate(spark, rows(seen), spec, "loaded_at", target, os.path.join(scratch_dir, f"l{n}"), dt.date(2024, 6, 19))
    recent, old = dt.datetime(2024, 6, 17), dt.datetime(2024, 3, 1)
    assert [load(recent, 1), load(recent, 2), load(old, 3), load(old, 4)] == [1, 0, 1, 1]


def test_worklist_keeps_a_last_visit_of_years_ago(spark, root, scratch_dir):
    """The monthly job exports what the single job returns, also for a patient last seen three years before."""
    t = Tables(spark, root)
    patient = chronic.glycemic_control(t.roster, t.lab_results, t.codebook, JUNE).select("patient_id").orderBy("patient_id").first()[0]
    same = F.trim("patient_id") == patient
    roster = t.roster.where(same).withColumn("birth_date", F.lit(dt.date(1940, 1, 1)))
    visits = t.encounters.where("service_code is not null").join(
        F.broadcast(t.codebook.where("code_system = 'service' and subcategory = 'chronic'").select(F.col("code").alias("service_code"))),
        "service_code", "left_semi").limit(1)
    visits = visits.withColumn("patient_id", F.lit(patient)).withColumn("ts", F.lit(dt.datetime(2021, 6, 1, 8)).cast("timestamp_ntz"))
    folder = os.path.join(scratch_dir, "tables")
    for name, df in {"roster": roster, "encounters": visits.select(*t.encounters.columns), "lab_results": t.lab_results.where(same),
                     "admissions": t.admissions, "codebook": t.codebook}.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    alone = chronic.lost_to_follow_up_query(spark, folder).collect()
    assert alone and any(dt.date(2021, 6, 1) in (v.date() if isinstance(v, dt.datetime) else v for v in r) for r in alone)
    chronic.run_chronic_monthly(spark, folder, os.path.join(scratch_dir, "out"))
    text = spark.read.option("header", True).option("sep", ";").csv(os.path.join(scratch_dir, "out/exports/lost_to_follow_up"))
    assert text.count() == len(alone) and "2021-06-01" in str(text.collect())


def test_censored_results_keep_their_whole_text(spark):
    from carelake.functions.text import strip_censor

    df = spark.createDataFrame([("> 14.00",), (" <5",), ("<" + "9" * 1_100_000,), ("7",)], "t string")
    assert [r.n for r in df.select(F.length(strip_censor(F.col("t"))).alias("n")).collect()] == [5, 1, 1_100_000, 1]


def test_member_of_two_sites_counts_twice_in_the_total(spark):
    day = dt.date(2024, 5, 15)
    roster = spark.createDataFrame([(day, "1", "a"), (day, "1", "b"), (day, "2", "a"), (day, "2", "a")], "period date, patient_id string, site_code string")
    total = spark.range(1).select(summed_population(roster, day), summed_population(roster, dt.date(2020, 1, 1))).first()
    assert tuple(total) == (3, 0)
