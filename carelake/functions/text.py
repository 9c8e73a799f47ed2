"""Text expressions: normalisation, identifiers, amounts, lab values, clock times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented capitals folded to plain letters by ``normalize_text``; Ñ is kept.
ACCENTED = "ÁÉÍÓÚÜÀÈÌÒÙ"
PLAIN = "AEIOUUAEIOU"

# Patient ids that stand for "unidentified" in the visit and dental feeds.
PLACEHOLDER_PATIENT = "999999999"
JUNK_PATIENT_IDS = ("", "0", "SIN DATO")


def blank_to_null(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t == "", None).otherwise(t)


def normalize_text(c: Column) -> Column:
    """Upper case, trimmed, inner white space collapsed, accents removed (Ñ kept)."""
    up = F.upper(c)
    folded = F.translate(up, ACCENTED, PLAIN)
    return F.trim(F.regexp_replace(folded, r"\s+", " "))


def full_name(*parts: Column) -> Column:
    """Join name parts with single spaces, skipping null or blank parts, normalised."""
    cleaned = [blank_to_null(p) for p in parts]
    joined = F.concat_ws(" ", *cleaned)
    out = normalize_text(joined)
    return F.when(out == "", None).otherwise(out)


def upper_trim(c: Column) -> Column:
    return F.upper(F.trim(c))


def fold_key(c: Column) -> Column:
    """Trimmed, case-folded text used to match names against dictionaries."""
    return F.lower(F.trim(c))


def is_digits(c: Column) -> Column:
    return F.coalesce(F.trim(c).rlike(r"^[0-9]+$"), F.lit(False))


def is_junk_patient(c: Column) -> Column:
    """Placeholder or malformed patient ids: empty, 0, SIN DATO, or not all digits."""
    t = F.trim(c)
    return (c.isNull() | t.isin(*JUNK_PATIENT_IDS) | ~is_digits(c))


def leading_int(c: Column) -> Column:
    """Leading integer of a text such as ``63``, ``63 AÑOS`` or ``63a``; null if none."""
    digits = F.regexp_extract(c, r"^\s*([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def split_part(c: Column, sep: str, index: int) -> Column:
    """Zero-based part of a split; null when out of range."""
    return F.get(F.split(c, sep), index)


def extract_digits(c: Column, pattern: str = r"-(\d+)") -> Column:
    """First capture of ``pattern``; null when it does not match."""
    found = F.regexp_extract(c, pattern, 1)
    return F.when(found == "", None).otherwise(found)


def clock_text(c: Column) -> Column:
    """Render ``8:30`` or ``08:30:00`` as ``HH:MM:SS``; unparseable gives null."""
    pat = r"^\s*([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?\s*$"
    h = F.regexp_extract(c, pat, 1)
    m = F.regexp_extract(c, pat, 2)
    s = F.regexp_extract(c, pat, 3)
    hi, mi = h.try_cast("int"), m.try_cast("int")
    si = F.when(s == "", 0).otherwise(s.try_cast("int"))
    ok = (h != "") & (hi < 24) & (mi < 60) & (si < 60)
    return F.when(ok, F.format_string("%02d:%02d:%02d", hi, mi, si))


def clock_minutes(c: Column) -> Column:
    """Minutes since midnight of an ``HH:MM:SS`` text (seconds truncated)."""
    return (F.substring(c, 1, 2).cast("int") * 60 + F.substring(c, 4, 2).cast("int")
            + F.substring(c, 7, 2).cast("int") / 60.0)


def clock_seconds(c: Column) -> Column:
    return (F.substring(c, 1, 2).cast("int") * 3600 + F.substring(c, 4, 2).cast("int") * 60
            + F.substring(c, 7, 2).cast("int"))


DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_decimal(c: Column, precision: int = 6, scale: int = 2) -> Column:
    """Text read as a decimal with ``.`` as decimal mark; null if not a number."""
    t = F.trim(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(f"decimal({precision},{scale})"))


def lab_censor(c: Column) -> Column:
    """``<`` or ``>`` when the trimmed result starts with one, else null."""
    first = F.substring(F.trim(c), 1, 1)
    return F.when(first.isin("<", ">"), first)


def strip_censor(c: Column) -> Column:
    return F.trim(F.regexp_replace(F.trim(c), r"^[<>]\s*", ""))


def lab_value(c: Column, precision: int = 6, scale: int = 2) -> Column:
    """Numeric lab value: trimmed, a leading ``<`` or ``>`` dropped; ``MEMO``,
    words and empty text give null."""
    return parse_decimal(strip_censor(c), precision, scale)


def parse_thousands(c: Column) -> Column:
    """``1.234.567`` style amounts: dots are thousands separators; else 0."""
    t = F.regexp_replace(F.trim(c), r"\.", "")
    return F.coalesce(F.when(t.rlike(r"^-?[0-9]+$"), t.try_cast("bigint")), F.lit(0).cast("bigint"))


def parse_amount_money(c: Column) -> Column:
    """Amounts like ``45000.00`` or ``38.500``: a trailing ``.0``/``.00`` is a
    decimal tail, remaining dots are thousands separators; unparseable is 0."""
    t = F.regexp_replace(F.trim(c), r"\.00?$", "")
    t = F.regexp_replace(t, r"\.", "")
    return F.coalesce(F.when(t.rlike(r"^-?[0-9]+$"), t.try_cast("decimal(18,2)")),
                      F.lit(0).cast("decimal(18,2)"))


def whole_number(c: Column, tail: str) -> Column:
    """Text read as a whole number once the pattern ``tail`` is dropped from its end; anything else is 0."""
    t = F.regexp_replace(F.trim(c), tail, "")
    return F.coalesce(F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint")), F.lit(0).cast("bigint"))


def parse_percent(c: Column) -> Column:
    """Scores like ``85%``, ``72,5%``, ``90 %`` or ``0.95`` as fractions."""
    t = F.regexp_replace(c, r"\s", "")
    t = F.regexp_replace(t, ",", ".")
    pct = t.endswith("%")
    num = F.regexp_replace(t, "%$", "")
    val = F.when(num.rlike(DECIMAL_TEXT), num.try_cast("double"))
    return F.when(pct, val / 100.0).otherwise(val)


def composite_key(*cols: Column, sep: str = "-") -> Column:
    """Display key joining parts with ``sep`` (joins use the columns themselves)."""
    return F.concat_ws(sep, *[c.cast("string") for c in cols])
