"""Cleaning operators: schema conformance, typing of dirty text, filters, code mapping, flags.

Everything is a column expression inside one ``select`` or ``where``, so the
cleaning of a feed fuses into the scan's whole-stage code generation. Casts
use the ``try_*`` forms (ANSI mode stays on): bad values become nulls or the
stated default instead of failing the job.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.dates import DateLike, period_window, ts_lit

# Texts that stand for "no value" in the operational feeds.
SENTINELS = ("nul", "NaN", "NULL", "")


def conform_schema(df: DataFrame, spec: Sequence[tuple[str, str | int | None, object]]) -> DataFrame:
    """Select, rename (by name or position), reorder and add columns in one projection.

    ``spec`` holds (output name, source column name or position, default); a
    missing source gives the default (0 for flags, null for text).
    """
    cols = df.columns
    out = []
    for name, source, default in spec:
        if isinstance(source, int) and source < len(cols):
            out.append(F.col(cols[source]).alias(name))
        elif isinstance(source, str) and source in cols:
            out.append(F.col(source).alias(name))
        else:
            out.append(F.lit(default).alias(name))
    return df.select(*out)


def header_name(name: str) -> str:
    """Lower snake case without hyphens or accents; ñ becomes n."""
    folded = unicodedata.normalize("NFKD", name.strip().lower().replace("ñ", "n"))
    folded = "".join(ch for ch in folded if not unicodedata.combining(ch))
    return re.sub(r"[\s\-]+", "_", folded)


def normalize_headers(df: DataFrame) -> DataFrame:
    return df.toDF(*[header_name(c) for c in df.columns])


def coerce_dates(df: DataFrame, cols: Sequence[str], formats: Sequence[str] = ("yyyy-MM-dd", "d/M/yyyy"),
                 timestamp: bool = False) -> DataFrame:
    """Parse ISO or day-first text; values matching no format become null."""
    for c in cols:
        parsed = F.coalesce(*[F.try_to_timestamp(F.trim(F.col(c)), F.lit(f)) for f in formats])
        df = df.withColumn(c, parsed.cast("timestamp_ntz") if timestamp else parsed.cast("date"))
    return df


def to_number(c: Column, kind: str = "bigint", default: object = 0) -> Column:
    """Lenient number: bad, NaN or null becomes ``default``; integers truncate (``12.7`` gives 12)."""
    d = F.trim(c.cast("string")).try_cast("double")
    d = F.when(F.isnan(d), None).otherwise(d)
    if kind in ("bigint", "int", "long", "integer"):
        d = F.when(d.isNotNull(), F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d)))
    return F.coalesce(d.try_cast(kind), F.lit(default).cast(kind))


def strict_digits(c: Column, kind: str = "bigint") -> Column:
    """Digits only, else null."""
    t = F.trim(c.cast("string"))
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast(kind))


def coerce_numbers(df: DataFrame, cols: Sequence[str], kind: str = "bigint", default: object = 0,
                   strict: bool = False) -> DataFrame:
    for c in cols:
        df = df.withColumn(c, strict_digits(F.col(c), kind) if strict else to_number(F.col(c), kind, default))
    return df


def coerce_strings(df: DataFrame, cols: Sequence[str] | None = None, exclude: Sequence[str] = ()) -> DataFrame:
    """Cast the listed columns, or all the others, to string."""
    targets = list(cols) if cols is not None else [c for c in df.columns if c not in exclude]
    return df.select(*[F.col(c).cast("string").alias(c) if c in targets else F.col(c) for c in df.columns])


def fill_nulls(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Fill from a constant, or from another column when the value is ``F.col(...)``."""
    for c, v in defaults.items():
        df = df.withColumn(c, F.coalesce(F.col(c), v if isinstance(v, Column) else F.lit(v)))
    return df


def replace_sentinels(df: DataFrame, cols: Sequence[str], value: object = 0,
                      sentinels: Sequence[str] = SENTINELS) -> DataFrame:
    for c in cols:
        t = F.trim(F.col(c).cast("string"))
        df = df.withColumn(c, F.when(F.col(c).isNull() | t.isin(*sentinels), F.lit(value)).otherwise(F.col(c)))
    return df


def drop_junk_rows(df: DataFrame, col: str, junk: Sequence[str] = ("", "0", "SIN DATO")) -> DataFrame:
    """Remove placeholder ids, blank keys and rows where every column is null."""
    t = F.trim(F.col(col))
    return df.where(F.col(col).isNotNull() & ~t.isin(*junk)).dropna(how="all")


def drop_incomplete_columns(df: DataFrame) -> DataFrame:
    """Drop every column holding any null (one aggregation of null counts)."""
    counts = df.select(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]).first()
    return df.select(*[c for c in df.columns if counts[c] == 0])


def truncate_at_blank(df: DataFrame, by: Sequence[str], order: str, is_blank: Column) -> DataFrame:
    """Per group, keep rows before the first blank row; a group without one keeps everything.

    The first blank position per group is an aggregate joined back, so a large
    group is never sorted inside one task.
    """
    cut = df.groupBy(*by).agg(F.min(F.when(is_blank, F.col(order))).alias("_cut"))
    return (df.join(cut, list(by), "left").where(F.col("_cut").isNull() | (F.col(order) < F.col("_cut")))
            .drop("_cut"))


def period_filter(df: DataFrame, ts: str, kind: str, as_of: DateLike, n: int = 1, overlap_days: int = 0) -> DataFrame:
    """Rows whose ``ts`` is in a named window relative to ``as_of`` (half-open, pushed to the scan)."""
    lo, hi = period_window(kind, as_of, n, overlap_days)
    return df.where((F.col(ts) >= ts_lit(lo)) & (F.col(ts) < ts_lit(hi)))


def map_codes(col: Column, mapping: dict[str, str], keep_unknown: bool = False) -> Column:
    """Look a code up in a literal map; unknown codes give null or stay as they are."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    found = F.try_element_at(m, col)
    return F.coalesce(found, col) if keep_unknown else found


def classify_codes(col: Column, rules: Sequence[tuple[str, Sequence[str]]], default: str | None = None) -> Column:
    """The label of the first rule whose code set holds the value."""
    out = None
    for label, code_set in rules:
        out = F.when(col.isin(*code_set), label) if out is None else out.when(col.isin(*code_set), label)
    return out.otherwise(default) if out is not None else F.lit(default)


# Visit age bands: right-closed, negatives null.
AGE_BANDS = ((0, 5, "0-5"), (6, 14, "6-14"), (15, 44, "15-44"), (45, 59, "45-59"), (60, None, "60+"))


def bin_ages(col: Column, bands: Sequence[tuple[int, int | None, str]] = AGE_BANDS) -> Column:
    out = None
    for lo, hi, label in bands:
        cond = (col >= lo) if hi is None else col.between(lo, hi)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def indicator_flags(df: DataFrame, rules: dict[str, Column], all_of: str | None = None) -> DataFrame:
    """0/1 columns from predicates, and optionally a flag that all of them hold."""
    for name, cond in rules.items():
        df = df.withColumn(name, F.when(F.coalesce(cond, F.lit(False)), 1).otherwise(0))
    if all_of:
        df = df.withColumn(all_of, F.when(F.least(*[F.col(n) for n in rules]) == 1, 1).otherwise(0))
    return df
