"""Load-rule checks that split a feed into clean rows and quarantined rows with reasons.

Every row is checked in one pass of column expressions; the only extra work is
a count per key for the repeat rules (aggregated map-side, then joined back, so
a key repeated on a large share of rows is split by adaptive skew handling
rather than sorted in one task) and broadcast lookups of the code dictionary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.text import PLACEHOLDER_PATIENT, fold_key, is_digits, leading_int, upper_trim
from carelake.operators.relational import bounded_broadcast, key_counts
from carelake.plans.labs import parse_line_time
from carelake.sources.warehouse import Tables, codes

MAX_AGE = 120
ICD10_PATTERN = r"^[A-Z][0-9]{2}[0-9X]$"
EARLIEST_BIRTH = "1900-01-02"


def with_reasons(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Adds ``reasons``: the sorted names of the rules each row breaks."""
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]
    return df.withColumn("reasons", F.array_sort(F.array_distinct(F.array_compact(F.array(*flags)))))


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantine rows with reasons, clean rows without the reasons column)."""
    bad = checked.where(F.size("reasons") > 0)
    clean = checked.where(F.size("reasons") == 0).drop("reasons")
    return bad, clean


def _code_flag(df: DataFrame, codebook: DataFrame, system: str, left: Column, name: str,
               fold: bool = False) -> DataFrame:
    code = fold_key(F.col("code")) if fold else F.col("code")
    known = bounded_broadcast(codes(codebook, system).select(code.alias("_code")).distinct()
                              .withColumn(name, F.lit(True)))
    return df.withColumn("_code", left).join(known, "_code", "left").drop("_code")


def check_encounters(encounters: DataFrame, codebook: DataFrame) -> DataFrame:
    pid = F.trim("patient_id")
    e = _code_flag(encounters, codebook, "site", F.col("site_code"), "_site_ok")
    e = _code_flag(e, codebook, "service", F.col("service_code"), "_svc_ok")
    e = e.join(key_counts(encounters, ["encounter_id"], "_n"), "encounter_id", "left")
    dx = upper_trim(F.col("dx_code"))
    age = leading_int(F.col("age_text"))
    rules = {
        "placeholder_patient": pid == PLACEHOLDER_PATIENT,
        "bad_patient": (pid == "") | ~is_digits(F.col("patient_id")),
        "unknown_site": F.col("site_code").isNull() | F.col("_site_ok").isNull(),
        "unknown_service": F.col("_svc_ok").isNull(),
        "bad_dx": dx.isNull() | ~dx.rlike(ICD10_PATTERN),
        "bad_age": age.isNull() | (age > MAX_AGE),
        "load_before_visit": F.col("loaded_at") < F.col("ts"),
        "repeated_id": F.col("_n") > 1,
    }
    return with_reasons(e, rules).drop("_site_ok", "_svc_ok", "_n")


def encounter_validation(encounters: DataFrame, codebook: DataFrame) -> DataFrame:
    """Visit rows breaking at least one load rule, with the sorted rule names."""
    bad, _ = split_checked(check_encounters(encounters, codebook))
    return bad.select("encounter_id", "loaded_at", "patient_id", "reasons")


def check_roster(roster: DataFrame, codebook: DataFrame) -> DataFrame:
    pid = F.trim("patient_id")
    r = _code_flag(roster, codebook, "site", F.col("site_code"), "_site_ok")
    r = r.withColumn("_pid", pid).join(
        key_counts(roster.withColumn("_pid", pid), ["period", "_pid"], "_n"), ["period", "_pid"], "left").drop("_pid")
    rules = {
        "bad_patient": (pid == "") | ~is_digits(F.col("patient_id")),
        "bad_sex": ~F.coalesce(upper_trim(F.col("sex")).isin("F", "M"), F.lit(False)),
        "bad_birth": F.col("birth_date").isNull() | (F.col("birth_date") < F.lit(EARLIEST_BIRTH).cast("date"))
        | (F.col("birth_date") > F.col("period")),
        "unknown_site": F.col("_site_ok").isNull(),
        "repeated": F.col("_n") > 1,
    }
    return with_reasons(r, rules).drop("_site_ok", "_n")


def roster_validation(roster: DataFrame, codebook: DataFrame) -> DataFrame:
    """Roster rows with identity, sex, birth date, site or duplicate problems, with reasons."""
    bad, _ = split_checked(check_roster(roster, codebook))
    return bad.select("period", "patient_id", "site_code", "reasons")


def check_lab_lines(lab_lines: DataFrame, codebook: DataFrame) -> DataFrame:
    ll = _code_flag(lab_lines, codebook, "lab_tariff", F.col("test_code"), "_tariff_ok")
    ll = _code_flag(ll, codebook, "site_alias", fold_key(F.col("site_text")), "_site_ok", fold=True)
    ll = ll.join(key_counts(lab_lines, ["order_no", "line_no"], "_n"), ["order_no", "line_no"], "left")
    rules = {
        "bad_date": parse_line_time(F.col("entered_text")).isNull(),
        "no_tariff": F.col("_tariff_ok").isNull(),
        "unknown_site": F.col("site_text").isNull() | F.col("_site_ok").isNull(),
        "repeated": F.col("_n") > 1,
    }
    return with_reasons(ll, rules).drop("_tariff_ok", "_site_ok", "_n")


def lab_line_validation(lab_lines: DataFrame, codebook: DataFrame) -> DataFrame:
    """Billed lab lines with unreadable dates, unknown tests or sites, or repeats, with reasons."""
    bad, _ = split_checked(check_lab_lines(lab_lines, codebook))
    return bad.select("order_no", "line_no", "test_code", "reasons")


def write_checked(checked: DataFrame, quarantine_path: str, clean_path: str, mode: str = "overwrite") -> tuple[int, int]:
    """Write failing rows to the quarantine table and passing rows to the clean table.

    The checked rows are persisted once so both writes share one evaluation.
    Returns (quarantined, clean) row counts.
    """
    checked = checked.persist()
    try:
        bad, clean = split_checked(checked)
        bad.write.mode(mode).parquet(quarantine_path)
        clean.write.mode(mode).parquet(clean_path)
        spark = checked.sparkSession
        return spark.read.parquet(quarantine_path).count(), spark.read.parquet(clean_path).count()
    finally:
        checked.unpersist()


def encounter_rule_counts(encounters: DataFrame, codebook: DataFrame) -> DataFrame:
    """Rows breaking each load rule per load day, with the day's row count, for monitoring feeds."""
    checked = check_encounters(encounters, codebook).withColumn("load_date", F.to_date("loaded_at"))
    per_day = checked.groupBy("load_date").agg(F.count("*").cast("bigint").alias("rows"))
    broken = (checked.select("load_date", F.explode("reasons").alias("rule"))
              .groupBy("load_date", "rule").agg(F.count("*").cast("bigint").alias("failing")))
    return broken.join(per_day, "load_date", "inner").select(
        "load_date", "rule", "failing", "rows", (F.col("failing") / F.col("rows")).alias("share"))


# --- scheduled runs over a warehouse root -------------------------------------------

def encounter_validation_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return encounter_validation(t.encounters, t.codebook)


def roster_validation_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return roster_validation(t.roster, t.codebook)


def lab_line_validation_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lab_line_validation(t.lab_lines, t.codebook)




def encounter_rule_counts_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return encounter_rule_counts(t.encounters, t.codebook)
