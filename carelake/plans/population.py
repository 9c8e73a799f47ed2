"""Population denominators from the monthly roster.

The roster is one row per enrolled patient, site and month (``period`` is the
15th). Every count here is of distinct trimmed patient ids, so repeated
delivery rows count once; a patient listed at two sites counts at each.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.dates import DateLike, add_months, age_years, next_month_start, period_of, to_date, ts_lit
from carelake.functions.text import full_name, upper_trim
from carelake.operators.aggregation import ALL, flag_counts, sum_flags
from carelake.operators.relational import bounded_broadcast
from carelake.plans.schedule import DEFAULT_AS_OF
from carelake.sources.warehouse import Tables, codes

# The 45 population bands: (column, lowest age, highest age, sex). Bounds are
# inclusive; None means open. Sex None counts both sexes and any other value.
POPULATION_BANDS: tuple[tuple[str, int | None, int | None, str | None], ...] = (
    ("total", None, None, None), ("total_f", None, None, "F"), ("total_m", None, None, "M"),
    ("age_0", 0, 0, None), ("age_0_f", 0, 0, "F"), ("age_0_m", 0, 0, "M"),
    ("age_1_4", 1, 4, None), ("age_1_4_f", 1, 4, "F"), ("age_1_4_m", 1, 4, "M"),
    ("age_0_4", 0, 4, None), ("age_0_4_f", 0, 4, "F"), ("age_0_4_m", 0, 4, "M"),
    ("age_5_14", 5, 14, None), ("age_5_14_f", 5, 14, "F"), ("age_5_14_m", 5, 14, "M"),
    ("age_6_19", 6, 19, None), ("age_6_19_f", 6, 19, "F"), ("age_6_19_m", 6, 19, "M"),
    ("age_15_44", 15, 44, None), ("age_15_44_f", 15, 44, "F"), ("age_15_44_m", 15, 44, "M"),
    ("age_45_59", 45, 59, None), ("age_45_59_f", 45, 59, "F"), ("age_45_59_m", 45, 59, "M"),
    ("age_60_plus", 60, None, None), ("age_60_plus_f", 60, None, "F"), ("age_60_plus_m", 60, None, "M"),
    ("age_12_17", 12, 17, None), ("age_18_28", 18, 28, None), ("age_29_59", 29, 59, None),
    ("f_15_19", 15, 19, "F"), ("f_15_49", 15, 49, "F"), ("f_10_49", 10, 49, "F"),
    ("f_10_14", 10, 14, "F"), ("f_14_49", 14, 49, "F"),
    ("age_18_plus", 18, None, None), ("age_6_10", 6, 10, None),
    ("age_18_85", 18, 85, None), ("age_40_plus", 40, None, None), ("age_0_17", 0, 17, None),
    ("f_18_plus", 18, None, "F"), ("age_0_40", 0, 40, None), ("age_0_2", 0, 2, None),
    ("age_0_15", 0, 15, None), ("age_65_plus", 65, None, None),
)

# Dental-programme age groups: (column, lowest age, highest age), inclusive.
DENTAL_BANDS: tuple[tuple[str, int | None, int | None], ...] = (
    ("age_gt_2", 3, None), ("age_le_4", None, 4), ("age_5_19", 5, 19),
    ("age_3_15", 3, 15), ("age_gt_12", 13, None),
)

# Risk flags that qualify a woman for the family-planning cohort.
FAMILY_PLANNING_RISK_FLAGS = (
    "sw_diabetes", "sw_hypertension", "sw_chronic", "sw_renal", "sw_dyslipidemia", "sw_asthma",
    "sw_copd", "sw_hiv", "sw_cancer_cervix", "sw_obesity", "sw_home_care",
)
# Diagnoses that qualify a woman for the family-planning cohort.
FAMILY_PLANNING_DX = ("G400", "G401", "G402", "G403", "G404", "G405", "G406", "G409")


def band_condition(age: Column, sex: Column, lo: int | None, hi: int | None,
                   want_sex: str | None) -> Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (age >= lo)
    if hi is not None:
        cond = cond & (age <= hi)
    if want_sex is not None:
        cond = cond & (sex == want_sex)
    return cond


def roster_members(roster: DataFrame, periods: Column) -> DataFrame:
    """Roster listings of the selected periods with trimmed id, clean sex and age."""
    return (roster.where(periods)
            .select("period", "site_code",
                    F.trim("patient_id").alias("patient_id"),
                    upper_trim(F.col("sex")).alias("sex"),
                    "birth_date",
                    age_years(F.col("birth_date"), F.col("period")).alias("age")))


def site_names(codebook: DataFrame) -> DataFrame:
    return bounded_broadcast(codes(codebook, "site").select(
        F.col("code").alias("site_code"), F.col("label").alias("site_name")).dropDuplicates(["site_code"]))


def population_counts(members: DataFrame, codebook: DataFrame, extra: Column | None = None,
                      bands=POPULATION_BANDS) -> DataFrame:
    """The band counts per (period, site) plus an ``ALL`` row per period.

    ``extra`` restricts the counted members (e.g. to newcomers) while every
    site present in ``members`` keeps a row.
    """
    flags = {}
    for name, lo, hi, sex in bands:
        cond = band_condition(F.col("age"), F.col("sex"), lo, hi, sex)
        if extra is not None:
            cond = cond & extra
        flags[name] = cond
    per = flag_counts(members, ["period", "site_code"], ["patient_id"], flags)
    names = [b[0] for b in bands]
    totals = sum_flags(per, ["period", "site_code"], names, total_over="site_code")
    out = totals.join(site_names(codebook), "site_code", "left").withColumn(
        "site_name", F.when(F.col("site_code") == ALL, F.lit(ALL)).otherwise(F.col("site_name")))
    return out.select("period", "site_code", "site_name", *names)


def population_pyramid(roster: DataFrame, codebook: DataFrame, as_of: DateLike) -> DataFrame:
    """Members per site in the 45 age and sex bands, plus ``ALL``, for as_of's month."""
    p = period_of(as_of)
    members = roster_members(roster, F.col("period") == F.lit(p))
    return population_counts(members, codebook)


def population_history(roster: DataFrame, codebook: DataFrame) -> DataFrame:
    """The 45 band counts per site and ALL for every roster period in one pass (a denominator backfill)."""
    members = roster.select("period", "site_code", F.trim("patient_id").alias("patient_id"),
                            upper_trim(F.col("sex")).alias("sex"), "birth_date",
                            age_years(F.col("birth_date"), F.col("period")).alias("age"))
    return population_counts(members, codebook)


def new_member_pyramid(roster: DataFrame, codebook: DataFrame, as_of: DateLike) -> DataFrame:
    """The 45 counts restricted to members listed at no site the previous month."""
    p = period_of(as_of)
    q = add_months(p, -1)
    members = roster_members(roster, F.col("period") == F.lit(p))
    previous = (roster.where(F.col("period") == F.lit(q))
                .select(F.trim("patient_id").alias("patient_id")).distinct()
                .withColumn("_was_member", F.lit(True)))
    flagged = members.join(previous, "patient_id", "left")
    return population_counts(flagged, codebook, extra=F.col("_was_member").isNull())


def dental_population(roster: DataFrame, first: DateLike, last: DateLike) -> DataFrame:
    """Dental denominators per (period, site) over a month range, plus ``ALL`` per period."""
    lo, hi = period_of(first), period_of(last)
    members = roster_members(roster, F.col("period").between(F.lit(lo), F.lit(hi)))
    flags = {"members": F.lit(True)}
    for name, a, b in DENTAL_BANDS:
        flags[name] = band_condition(F.col("age"), F.col("sex"), a, b, None)
    per = flag_counts(members, ["period", "site_code"], ["patient_id"], flags)
    out = sum_flags(per, ["period", "site_code"], list(flags), total_over="site_code")
    return out.select("period", "site_code", *flags)


def population_by_age(roster: DataFrame) -> DataFrame:
    """Members per month, site, sex and year of age, each with the running total up to that age.

    Any age band is the difference of two running totals (``members_between``). A
    member whose listings at a site disagree counts with the highest age, and as F
    before M before U (unknown). ``ALL`` rows sum over sexes and over sites, so a member of
    two sites counts twice there. Members without a usable birth date have a null age.
    """
    sex = F.upper(F.trim("sex"))
    born = F.when(F.col("birth_date") <= F.col("period"), age_years(F.col("birth_date"), F.col("period")))
    members = roster.groupBy("period", "site_code", F.trim("patient_id").alias("patient_id")).agg(
        F.max(born).alias("age"), F.min(F.when(sex.isin("F", "M"), sex).otherwise("U")).alias("sex"))
    counts = members.groupBy("period", "site_code", "sex", "age").agg(F.count("*").alias("members"))
    both = F.array(F.col("site_code"), F.lit(ALL)), F.array(F.col("sex"), F.lit(ALL))
    totals = (counts.withColumn("site_code", F.explode(both[0])).withColumn("sex", F.explode(both[1]))
              .groupBy("period", "site_code", "sex", "age").agg(F.sum("members").alias("members")))
    upto = F.sum("members").over(Window.partitionBy("period", "site_code", "sex", F.col("age").isNull()).orderBy("age"))
    return totals.select("period", "site_code", "sex", "age", "members", F.when(F.col("age").isNotNull(), upto).alias("up_to_age"))


def members_between(lowest: int, highest: int | None) -> Column:
    """Aggregate over ``population_by_age`` rows of one site and sex: members aged ``lowest`` to ``highest``, from two running totals."""
    upto = lambda age: F.coalesce(F.max(F.when(F.lit(True) if age is None else F.col("age") <= age, F.col("up_to_age"))), F.lit(0))
    return upto(highest) - upto(lowest - 1)


def site_sex_headcount(roster: DataFrame) -> DataFrame:
    """Members per (period, site) split by sex; disagreeing or missing sex is unknown.

    Each listing contributes one bit (F, M, other text, missing); a member whose
    bits are exactly F or exactly M has that sex. ``bit_or`` keeps the
    aggregation hash-based and map-side combined.
    """
    s_ = upper_trim(F.col("sex"))
    bit = F.when(s_ == "F", 1).when(s_ == "M", 2).when(s_.isNotNull(), 4).otherwise(8)
    per = (roster.select("period", "site_code", F.trim("patient_id").alias("patient_id"), bit.alias("_bit"))
           .groupBy("period", "site_code", "patient_id").agg(F.bit_or("_bit").alias("_sexes")))
    return (per.groupBy("period", "site_code")
            .agg(F.count_if(F.col("_sexes") == 1).alias("f"), F.count_if(F.col("_sexes") == 2).alias("m"),
                 F.count_if(~F.col("_sexes").isin(1, 2)).alias("unknown"))
            .withColumn("total", F.col("f") + F.col("m") + F.col("unknown")))


def roster_churn(roster: DataFrame) -> DataFrame:
    """Members, newcomers, leavers and movers per (period, site) against the month before."""
    x = roster.select("period", "site_code", F.trim("patient_id").alias("patient_id")).distinct()
    y = x.select("period", "patient_id").distinct()

    def shifted(df: DataFrame) -> DataFrame:
        return df.withColumn("period", F.add_months("period", 1))

    prev_any = shifted(y).withColumn("_prev_any", F.lit(1))
    prev_site = shifted(x).withColumn("_prev_site", F.lit(1))
    cur = (x.join(prev_any, ["period", "patient_id"], "left")
           .join(prev_site, ["period", "site_code", "patient_id"], "left")
           .groupBy("period", "site_code")
           .agg(F.count("*").alias("members"),
                F.count_if(F.col("_prev_any").isNull()).alias("new_members"),
                F.count_if(F.col("_prev_site").isNull() & F.col("_prev_any").isNotNull()).alias("moved_in")))
    gone = (shifted(x).join(y, ["period", "patient_id"], "left_anti")
            .groupBy("period", "site_code").agg(F.count("*").alias("departed")))
    periods = roster.select("period").distinct()
    valid = periods.join(shifted(periods), "period", "left_semi")
    # a site with members in either month gets a row, also if all of them moved to other sites
    sites = x.select("period", "site_code").distinct()
    sites = sites.union(shifted(sites)).distinct().join(bounded_broadcast(valid), "period", "left_semi")
    site = ["period", "site_code"]
    counts = cur.join(gone, site, "full")
    out = sites.alias("s").join(counts.alias("c"), (F.col("s.period") == F.col("c.period"))
                                & F.col("s.site_code").eqNullSafe(F.col("c.site_code")), "left").select("s.*", *[
                                    f"c.{c}" for c in counts.columns if c not in site])
    return out.select("period", "site_code",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("members", "new_members", "departed", "moved_in")])


def site_members(roster: DataFrame, periods: Column) -> DataFrame:
    """Distinct trimmed patients per (period, site) in the selected periods."""
    return (roster.where(periods)
            .groupBy("period", "site_code")
            .agg(F.count_distinct(F.trim("patient_id")).alias("members")))


def population_projection(roster: DataFrame, as_of: DateLike, rate_percent: int = 5) -> DataFrame:
    """Next month's member count per site: its own latest count grown by ``rate_percent``.

    The growth is integer arithmetic, so floor(n * 1.05) is exact.
    """
    counts = site_members(roster, F.col("period") <= F.lit(to_date(as_of)))
    latest = counts.groupBy("site_code").agg(
        F.max_by(F.struct("period", "members"), "period").alias("_l"))
    return latest.select(
        "site_code",
        F.col("_l.period").alias("base_period"),
        F.col("_l.members").cast("bigint").alias("base_members"),
        F.add_months("_l.period", 1).alias("period"),
        F.floor(F.col("_l.members") * (100 + rate_percent) / 100).cast("bigint").alias("projected"))


def population_with_fallback(roster: DataFrame, as_of: DateLike) -> DataFrame:
    """Member counts per site for as_of's month, or last month's restamped if it is missing."""
    p = period_of(as_of)
    q = add_months(p, -1)
    counts = site_members(roster, F.col("period").isin(F.lit(p), F.lit(q)))
    chosen = counts.agg(F.max("period").alias("period"))
    return (counts.join(chosen, "period", "left_semi")
            .select(F.lit(p).alias("period"), "site_code", F.col("members").cast("bigint"),
                    F.col("period").alias("source_period")))


def patient_directory(roster: DataFrame) -> DataFrame:
    """One contact row per patient from the latest listing (period, then smallest site, then latest load)."""
    # exact copies collapse map-side first, so each patient's window holds only distinct listings
    r = roster.select(F.trim("patient_id").alias("patient_id"), "period", "site_code", "loaded_at", "first_name",
                      "second_name", "last_name", "second_last_name", "phone", "email").distinct()
    w = Window.partitionBy("patient_id").orderBy(
        F.col("period").desc(), F.col("site_code").asc_nulls_last(), F.col("loaded_at").desc())
    top = r.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    digits = F.regexp_replace(F.col("phone"), r"[^0-9]", "")
    email = F.lower(F.trim("email"))
    return top.select(
        "patient_id",
        full_name(F.col("first_name"), F.col("second_name"), F.col("last_name"),
                  F.col("second_last_name")).alias("full_name"),
        F.when((F.length(digits) == 10) & digits.startswith("3"), digits).alias("phone"),
        F.when(email.contains("@"), email).alias("email"),
        "site_code",
        F.col("period").alias("last_period"))


def family_planning_cohort(roster: DataFrame, encounters: DataFrame, codebook: DataFrame,
                           as_of: DateLike, min_age: int = 14, max_age: int = 49,
                           minor_age: int = 18, risk_flags: Sequence[str] = FAMILY_PLANNING_RISK_FLAGS,
                           dx_codes: Sequence[str] = FAMILY_PLANNING_DX) -> DataFrame:
    """Women of reproductive age who are minors, carry a risk flag or have a listed diagnosis."""
    p = period_of(as_of)
    start, end = p - dt.timedelta(days=365), next_month_start(p)
    at_p = roster.where(F.col("period") == F.lit(p)).withColumn("patient_id", F.trim("patient_id"))
    risk = at_p.groupBy("patient_id").agg(
        F.max(F.greatest(*[F.coalesce(F.col(f), F.lit(0)) for f in risk_flags])).alias("_risk"))
    age = age_years(F.col("birth_date"), F.lit(p))
    cand = (at_p.where((upper_trim(F.col("sex")) == "F") & F.col("birth_date").isNotNull()
                       & age.between(min_age, max_age))
            .groupBy("patient_id")
            .agg(F.min(F.struct(F.col("site_code"), age.alias("age"))).alias("_c")))
    nurse_codes = bounded_broadcast(codes(codebook, "service").where(F.col("role") == "nurse")
                                    .select(F.col("code").alias("service_code"), F.lit(1).alias("_nurse"))
                                    .dropDuplicates(["service_code"]))
    dx = upper_trim(F.col("dx_code"))
    in_window = (F.col("ts") >= ts_lit(start)) & (
        F.col("ts") < ts_lit(end))
    ev = (encounters.select(F.trim("patient_id").alias("patient_id"), "ts", "service_code", dx.alias("dx"))
          .join(nurse_codes, "service_code", "left")
          .where(F.col("dx").isin(*dx_codes) | (F.col("_nurse").isNotNull() & in_window))
          .groupBy("patient_id")
          .agg(F.max(F.when(F.col("dx").isin(*dx_codes), 1).otherwise(0)).alias("by_dx"),
               F.max(F.when(F.col("_nurse").isNotNull() & in_window, F.col("ts"))).alias("last_nurse_visit")))
    out = (cand.join(risk, "patient_id", "left").join(ev, "patient_id", "left")
           .select(F.lit(p).alias("period"), "patient_id", F.col("_c.site_code").alias("site_code"),
                   F.col("_c.age").alias("age"),
                   F.when(F.col("_c.age") <= minor_age, 1).otherwise(0).alias("by_age"),
                   F.when(F.col("_risk") == 1, 1).otherwise(0).alias("by_risk"),
                   F.coalesce(F.col("by_dx"), F.lit(0)).cast("int").alias("by_dx"),
                   "last_nurse_visit"))
    return out.where((F.col("by_age") == 1) | (F.col("by_risk") == 1) | (F.col("by_dx") == 1))


# --- scheduled runs over a warehouse root -------------------------------------------

def population_pyramid_query(spark: SparkSession, root: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return population_pyramid(t.roster, t.codebook, as_of)


def population_history_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return population_history(t.roster, t.codebook)


def new_member_pyramid_query(spark: SparkSession, root: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return new_member_pyramid(t.roster, t.codebook, as_of)


def dental_population_query(spark: SparkSession, root: str, first: DateLike = dt.date(2024, 1, 1),
                            last: DateLike = DEFAULT_AS_OF) -> DataFrame:
    return dental_population(Tables(spark, root).roster, first, last)


def site_sex_headcount_query(spark: SparkSession, root: str) -> DataFrame:
    return site_sex_headcount(Tables(spark, root).roster)


def roster_churn_query(spark: SparkSession, root: str) -> DataFrame:
    return roster_churn(Tables(spark, root).roster)


def population_projection_query(spark: SparkSession, root: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    return population_projection(Tables(spark, root).roster, as_of)


def population_with_fallback_query(spark: SparkSession, root: str,
                                   as_of: DateLike = add_months(DEFAULT_AS_OF, 1)) -> DataFrame:
    return population_with_fallback(Tables(spark, root).roster, as_of)


def patient_directory_query(spark: SparkSession, root: str) -> DataFrame:
    return patient_directory(Tables(spark, root).roster)


def family_planning_cohort_query(spark: SparkSession, root: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return family_planning_cohort(t.roster, t.encounters, t.codebook, as_of)


def population_by_age_query(spark: SparkSession, root: str) -> DataFrame:
    return population_by_age(Tables(spark, root).roster)
