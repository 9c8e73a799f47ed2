"""Small hand-built cases for the general operators (inputs made up for the tests)."""

import datetime as dt
import os

from pyspark.sql import functions as F

from carelake.functions import dates, text
from carelake.operators import aggregation, cleaning, relational
from carelake.sources import files


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: [(v is not None, v) for v in t])


def test_conform_fill_and_sentinels(spark):
    df = spark.createDataFrame([("1", "NULL", None), ("2", "7", "x")], "a string, b string, c string")
    out = cleaning.conform_schema(df, [("id", "a", None), ("second", 1, None), ("flag", "missing", 0)])
    assert out.columns == ["id", "second", "flag"] and rows(out, "id", "flag") == [("1", 0), ("2", 0)]
    fixed = cleaning.replace_sentinels(df, ["b"], "0")
    assert rows(fixed, "a", "b") == [("1", "0"), ("2", "7")]
    filled = cleaning.fill_nulls(df, {"c": F.col("a")})
    assert rows(filled, "a", "c") == [("1", "1"), ("2", "x")]
    assert cleaning.coerce_strings(spark.range(2), exclude=()).schema["id"].dataType.simpleString() == "string"


def test_dates_junk_rows_and_incomplete_columns(spark):
    df = spark.createDataFrame([("5/3/2024", "1", "a"), ("2024-03-05", "SIN DATO", "b"), ("nope", "2", None)],
                               "d string, pid string, v string")
    parsed = cleaning.coerce_dates(df, ["d"])
    assert [r.d for r in parsed.orderBy("pid").collect()] == [dt.date(2024, 3, 5), None, dt.date(2024, 3, 5)]
    assert rows(cleaning.drop_junk_rows(df, "pid"), "pid") == [("1",), ("2",)]
    assert cleaning.drop_incomplete_columns(df).columns == ["d", "pid"]
    nums = cleaning.coerce_numbers(spark.createDataFrame([("7",), ("x",)], "n string"), ["n"], strict=True)
    assert rows(nums, "n") == [(None,), (7,)]


def test_flags_classes_and_periods(spark):
    df = spark.createDataFrame([("7100101", 1), ("8900101", 0), ("0000", 1)], "code string, dm int")
    out = cleaning.indicator_flags(df, {"is_dm": F.col("dm") == 1, "known": F.col("code") != "0000"}, "both")
    assert rows(out, "code", "both") == [("0000", 0), ("7100101", 1), ("8900101", 0)]
    c = cleaning.classify_codes(F.col("code"), [("general", ["7100101"]), ("referral", ["8900101"])], "other")
    assert rows(df.select("code", c.alias("t")), "code", "t") == [("0000", "other"), ("7100101", "general"),
                                                                    ("8900101", "referral")]
    ts = spark.createDataFrame([(dt.datetime(2024, 9, 9, 10),), (dt.datetime(2024, 9, 15, 1),)], "ts timestamp_ntz")
    assert cleaning.period_filter(ts, "ts", "last_week", dt.date(2024, 9, 18)).count() == 1


def test_lookups_and_existence(spark):
    fact = spark.createDataFrame([("p1", 10), ("p2", 20), ("p3", 30)], "pid string, v int")
    dim = spark.createDataFrame([("p1", "A")], "pid string, grp string")
    enriched = relational.enrich(fact, dim, ["pid"], {"grp": "NONE"})
    assert rows(enriched, "pid", "grp") == [("p1", "A"), ("p2", "NONE"), ("p3", "NONE")]
    flagged = relational.membership_flag(fact, dim, ["pid"], "in_dim")
    assert rows(flagged, "pid", "in_dim") == [("p1", 1), ("p2", 0), ("p3", 0)]
    other = spark.createDataFrame([("p2",)], "pid string")
    assert rows(relational.exclude_seen(fact, [dim, other], ["pid"]), "pid") == [("p3",)]
    assert rows(relational.new_since_previous(fact, dim, ["pid"]), "pid") == [("p2",), ("p3",)]
    over = relational.override_values(fact, spark.createDataFrame([("p3", 99)], "pid string, v int"), ["pid"], "v")
    assert rows(over, "pid", "v") == [("p1", 10), ("p2", 20), ("p3", 99)]


def test_event_counts_and_latest(spark):
    people = spark.createDataFrame([("p1",), ("p2",)], "pid string")
    events = spark.createDataFrame([("p1", "nurse", dt.datetime(2024, 1, 2)), ("p1", "md", dt.datetime(2024, 2, 2)),
                                    ("p1", "nurse", dt.datetime(2024, 3, 2))], "pid string, role string, ts timestamp_ntz")
    counts = relational.related_counts(people, events, ["pid"], {"nurse": F.col("role") == "nurse"})
    assert rows(counts, "pid", "nurse") == [("p1", 2), ("p2", 0)]
    last = relational.last_related_event(people, events, ["pid"], "ts", "last")
    assert rows(last, "pid", "last") == [("p1", dt.datetime(2024, 3, 2)), ("p2", None)]
    latest = relational.one_per_key(events, ["pid"], [F.col("ts")], ["role"])
    assert rows(latest, "pid", "role") == [("p1", "nurse")]


def test_pivots_sums_and_set_operations(spark):
    df = spark.createDataFrame([("A", "F", 2), ("A", "M", 3), ("B", "F", 1)], "site string, sex string, n int")
    piv = aggregation.pivot_counts(df, ["site"], "sex", ["F", "M"])
    assert rows(piv, "site", "F", "M") == [("A", 1, 1), ("B", 1, 0)]
    sums = aggregation.split_sums(df, ["site"], {"women": F.col("sex") == "F"}, {"n": F.col("n")})
    assert rows(sums, "site", "n_women") == [("A", 2), ("B", 1)]
    tagged = aggregation.union_tagged({"x": df.select("site"), "y": df.select("sex")})
    assert tagged.count() == 6 and set(tagged.columns) == {"site", "sex", "source"}
    assert aggregation.union_distinct(df.select("site"), df.select("site")).count() == 2
    assert rows(aggregation.except_keys(df.select("site"), df.where("sex = 'M'").select("site")), "site") == [("B",)]
    totals = aggregation.partition_total(df, ["site"], "n", "site_n")
    assert rows(totals, "site", "site_n")[0] == ("A", 5)


def test_delimited_latin1_scan(spark, scratch_dir):
    # made-up member rows in a Latin-1 file
    with open(os.path.join(scratch_dir, "r.csv"), "w", encoding="latin-1") as fh:
        fh.write("id;nombre\n1;PEÑA\n2;NÚÑEZ\n")
    df = files.delimited_scan(spark, scratch_dir, encoding="ISO-8859-1")
    assert rows(df, "id", "nombre") == [("1", "PEÑA"), ("2", "NÚÑEZ")]


def test_small_expressions(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 31, 23), "78-OD-10-2024-02-01")], "ts timestamp_ntz, vid string")
    r = df.select(dates.reporting_period(F.col("ts"), 1).alias("p"), dates.month_name_es(F.col("ts")).alias("m"),
                  text.split_part(F.col("vid"), "-", 2).alias("pid"), text.split_part(F.col("vid"), "-", 9).alias("none"),
                  text.extract_digits(F.col("vid"), r"OD-(\d+)").alias("d"),
                  text.composite_key(F.lit("a"), F.lit(1)).alias("k")).first()
    assert (r.p, r.m, r.pid, r.none, r.d, r.k) == (dt.date(2024, 1, 15), "enero", "10", None, "10", "a-1")
