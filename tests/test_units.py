"""Hand-computed cases for thresholds, parsers and operators (inputs made up for the tests)."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carelake.functions import dates, text
from carelake.operators import aggregation, cleaning, loading, relational
from carelake.plans import chronic, deliveries
from carelake.sources import files


def one(spark, expr, schema="x string", value=None):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("y")).first()["y"]


def control_of(spark, rows):
    df = spark.createDataFrame(rows, "age int, tests long, first decimal(6,2), last decimal(6,2), days long")
    c = chronic.control_class(F.col("age"), F.col("tests"), F.col("first"), F.col("last"), F.col("days"))
    return [r.c for r in df.select(c.alias("c")).collect()]


def test_glycaemic_targets_by_age(spark):
    got = control_of(spark, [(64, 1, Decimal("7.0"), Decimal("7.0"), 0), (64, 1, Decimal("7.1"), Decimal("7.1"), 0),
                             (65, 1, Decimal("8.0"), Decimal("8.0"), 0), (None, 1, Decimal("7.5"), Decimal("7.5"), 0)])
    assert got == ["target", "uncontrolled", "target", "uncontrolled"]


def test_glycaemic_improvement_needs_335_days(spark):
    got = control_of(spark, [(50, 2, Decimal("11.0"), Decimal("9.0"), 335), (50, 2, Decimal("11.0"), Decimal("9.0"), 334)])
    assert got == ["improved", "uncontrolled"]


def test_glycaemic_improvement_steps_are_exact_decimals(spark):
    got = control_of(spark, [(50, 2, Decimal("8.2"), Decimal("7.2"), 340), (50, 2, Decimal("7.9"), Decimal("7.4"), 340),
                             (50, 2, Decimal("7.9"), Decimal("7.5"), 340)])
    assert got == ["improved", "improved", "uncontrolled"]


def test_ages_and_months(spark):
    df = spark.createDataFrame([(dt.date(2020, 2, 29), dt.date(2023, 2, 28)), (dt.date(2024, 1, 31), dt.date(2024, 2, 15))],
                               "b date, a date")
    rows = df.select(dates.age_years(F.col("b"), F.col("a")).alias("y"),
                     dates.months_between_calendar(F.col("b"), F.col("a")).alias("m")).collect()
    assert rows[0].y == 2 and rows[1].m == 1


def test_amount_styles(spark):
    assert one(spark, text.parse_thousands(F.col("x")), value="1.234.567") == 1234567
    assert one(spark, text.parse_percent(F.col("x")), value="85%") == pytest.approx(0.85)
    assert one(spark, text.parse_percent(F.col("x")), value="72,5 %") == pytest.approx(0.725)
    assert one(spark, text.parse_amount_money(F.col("x")), value="1500.00") == Decimal("1500.00")
    assert one(spark, text.parse_amount_money(F.col("x")), value="38.500") == Decimal("38500.00")


def test_lab_values(spark):
    assert one(spark, text.lab_value(F.col("x")), value=">14.00") == Decimal("14.00")
    assert one(spark, text.lab_value(F.col("x")), value="MEMO") is None
    assert one(spark, text.lab_value(F.col("x")), value=" 5.5") == Decimal("5.50")
    assert one(spark, text.lab_censor(F.col("x")), value="<0.3") == "<"


def test_lenient_numbers(spark):
    df = spark.createDataFrame([("12.7",), ("abc",), ("NaN",), (None,)], "x string")
    got = [r.y for r in df.select(cleaning.to_number(F.col("x")).alias("y")).collect()]
    assert got == [12, 0, 0, 0]
    strict = [r.y for r in df.select(cleaning.strict_digits(F.col("x")).alias("y")).collect()]
    assert strict == [None, None, None, None]


def test_truncate_at_blank(spark):
    rows = [("s1", 1, "A"), ("s1", 2, "B"), ("s1", 3, ""), ("s1", 4, "C"), ("s2", 1, "D"), ("s2", 2, "E")]
    df = spark.createDataFrame(rows, "sheet string, n int, v string")
    out = cleaning.truncate_at_blank(df, ["sheet"], "n", F.trim("v") == "")
    assert sorted((r.sheet, r.v) for r in out.collect()) == [("s1", "A"), ("s1", "B"), ("s2", "D"), ("s2", "E")]


def test_last_week_windows():
    assert dates.period_window("last_week", dt.date(2024, 9, 18)) == (dt.date(2024, 9, 8), dt.date(2024, 9, 15))
    assert dates.period_window("last_week", dt.date(2024, 9, 18), overlap_days=1) == (dt.date(2024, 9, 8), dt.date(2024, 9, 16))
    assert loading.cadence_window("week", dt.date(2024, 9, 15)) == (dt.date(2024, 9, 9), dt.date(2024, 9, 16))


def test_age_bins(spark):
    df = spark.createDataFrame([(a,) for a in (0, 5, 6, 59, 60, -1)], "a int")
    assert [r.b for r in df.select(cleaning.bin_ages(F.col("a")).alias("b")).collect()] == \
        ["0-5", "0-5", "6-14", "45-59", "60+", None]


def test_staff_status_priorities(spark):
    staff = spark.createDataFrame([("1", "1"), ("1", "2"), ("2", None), ("3", "9")], "clinician_id string, state string")
    got = {r.clinician_id: r.state for r in relational.staff_status(staff).collect()}
    assert got == {"1": "active", "2": "inactive", "3": "external"}


def test_band_counts_keep_empty_sites(spark):
    df = spark.createDataFrame([("A", "p1", 0), ("B", "p2", 30), ("B", "p2", 30)], "site string, pid string, age int")
    per = aggregation.flag_counts(df, ["site"], ["pid"], {"infants": F.col("age") == 0, "all": F.lit(True)})
    out = {r.site: (r.infants, r.all) for r in aggregation.sum_flags(per, ["site"], ["infants", "all"]).collect()}
    assert out == {"A": (1, 1), "B": (0, 1)}


def test_ratio_total_is_recomputed(spark):
    df = spark.createDataFrame([("A", 6, 2), ("B", 4, 0)], "site string, num long, den long").withColumn("_k", F.lit(1))
    out = aggregation.with_totals(df, ["_k", "site"], "site", [aggregation.ratio_of_sums(F.col("num"), F.col("den")).alias("r")])
    got = {r.site: r.r for r in out.collect()}
    assert got == {"A": 3.0, "B": None, "ALL": 5.0}


def test_new_rows_semantics(spark):
    schema = "id long, v string"
    target = spark.createDataFrame([(1, "a")], schema)
    empty = spark.createDataFrame([], schema)
    assert loading.new_rows(empty, target, ["id"]).count() == 0
    batch = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b2")], schema)
    first = loading.new_rows(batch, target, ["id"])
    assert sorted(r.v for r in first.collect()) == ["b", "b2"]
    assert loading.new_rows(batch, target.unionByName(first), ["id"]).count() == 0


def test_lookback_forgets_old_keys(spark):
    schema = "k string, ts timestamp_ntz"
    target = spark.createDataFrame([("old", dt.datetime(2024, 1, 1)), ("recent", dt.datetime(2024, 2, 5))], schema)
    batch = spark.createDataFrame([("old", dt.datetime(2024, 2, 10)), ("recent", dt.datetime(2024, 2, 10))], schema)
    out = loading.new_rows_lookback(batch, target, ["k"], "ts", dt.date(2024, 1, 11), dt.date(2024, 2, 11))
    assert [r.k for r in out.collect()] == ["old"]


def test_merge_updates_only_and_rejects_duplicates(spark):
    target = spark.createDataFrame([("o1", 1, 10), ("o2", 1, 20)], "order_no string, line int, price int")
    fixes = spark.createDataFrame([("o1", 11), ("o9", 99)], "order_no string, price int")
    out = {r.order_no: r.price for r in loading.merge_corrections(target, fixes, ["order_no"], ["price"]).collect()}
    assert out == {"o1": 11, "o2": 20}
    dup = spark.createDataFrame([("o1", 11), ("o1", 12)], "order_no string, price int")
    with pytest.raises(loading.DuplicateCorrectionKeys):
        loading.merge_corrections(target, dup, ["order_no"], ["price"])


def test_trailer_files_keep_every_data_line(spark, scratch_dir):
    # made-up member rows; the second file ends with a data line that looks like a footer
    header = "patient_id;first_name;last_name;sex;birth_date;site_code\n"
    for i, last in enumerate(["1;ANA;PEÑA;F;5/3/1990;410101", "9;TOTAL;REGISTROS;M;1/1/2000;410102"]):
        body = "".join(f"{i}{k};N;A;F;1/1/1990;41010{i}\n" for k in range(2)) + last + "\n"
        with open(os.path.join(scratch_dir, f"f{i}.txt"), "w", encoding="latin-1") as fh:
            fh.write(header + body + "TOTAL REGISTROS;3\n" + " " * 20 + "\n")
    out = deliveries.roster_trailer_rows(spark, scratch_dir)
    assert out.count() == 6
    assert out.where(F.col("last_name") == "PEÑA").first().birth_date == dt.date(1990, 3, 5)


def test_text_normalisation(spark):
    assert one(spark, text.normalize_text(F.col("x")), value="  josé   ñuñez ") == "JOSE ÑUÑEZ"
    assert one(spark, text.clock_text(F.col("x")), value="8:30") == "08:30:00"
    assert one(spark, text.clock_text(F.col("x")), value="25:00") is None
    assert one(spark, text.leading_int(F.col("x")), value="63 AÑOS") == 63
    assert one(spark, text.is_junk_patient(F.col("x")), value="SIN DATO") is True


def test_code_mapping(spark):
    m = {"N": "410101"}
    assert one(spark, cleaning.map_codes(F.col("x"), m), value="Z") is None
    assert one(spark, cleaning.map_codes(F.col("x"), m, keep_unknown=True), value="Z") == "Z"
    assert cleaning.header_name("Año-Nacimiento ") == "ano_nacimiento"


def test_large_delivery_files_are_read_by_several_tasks(spark, tmp_path):
    """Blocks of 1 kB stand for those of a large file; the names are made up."""
    header, names = "patient_id;first_name", [f"{i};Ñusta {i}" for i in range(500)]
    for site in "ab":
        (tmp_path / f"{site}.txt").write_bytes("\r\n".join([header, *names, "TOTAL;500", " " * 40, ""]).encode("latin-1"))
    (tmp_path / "none.txt").write_bytes(f"{header}\nTOTAL;0\n \n".encode("latin-1"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for k in before:
            spark.conf.set(k, "1000")
        rows = files.roster_trailer_scan(spark, str(tmp_path), ["first_name", "patient_id"])
        assert rows.rdd.getNumPartitions() > 3
        assert sorted((r.source_file, f"{r.patient_id};{r.first_name}") for r in rows.collect()) == sorted((f"{s}.txt", n) for s in "ab" for n in names)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
