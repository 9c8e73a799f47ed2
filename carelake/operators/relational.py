"""Joins, lookups and existence tests.

Every join here is an equi-join, a semi/anti existence test or a scalar lookup.
Dimensions are reduced to one row per key before a lookup, so a lookup never
multiplies fact rows. Small dimensions are broadcast only after their size is
checked; larger ones fall back to a shuffle join chosen by Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension (in estimated bytes) that is broadcast explicitly.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """Optimizer size estimate of a plan, or None on a remote session, which has no access to it."""
    try:
        plan = df._jdf.queryExecution().optimizedPlan()
    except AttributeError:
        return None
    return int(str(plan.stats().sizeInBytes()))


def bounded_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint a broadcast only when the plan's size estimate is within ``limit_bytes``.

    The estimate comes from file sizes and never undercounts a filtered scan, so
    a dimension that grows past the limit is joined with a shuffle instead.
    """
    size = estimated_bytes(df)
    if size is not None and size <= limit_bytes:
        return F.broadcast(df)
    return df


def one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row whose ``order`` struct is largest.

    Implemented as a grouped ``max_by`` so it partially aggregates before the
    shuffle (a hot key collapses map-side instead of landing in one task).
    """
    cols = list(cols) if cols is not None else [c for c in df.columns if c not in keys]
    picked = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order))
    return df.groupBy(*keys).agg(picked.alias("_row")).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def enrich(fact: DataFrame, dim: DataFrame, on: Sequence[str] | Column,
           defaults: dict[str, object] | None = None, broadcast: bool = True) -> DataFrame:
    """Left lookup of dimension attributes with defaults for misses.

    ``dim`` must already hold one row per key (see ``one_per_key``).
    """
    d = bounded_broadcast(dim) if broadcast else dim
    out = fact.join(d, on=on, how="left")
    for col, value in (defaults or {}).items():
        out = out.withColumn(col, F.coalesce(F.col(col), F.lit(value)))
    return out


def membership_flag(df: DataFrame, other: DataFrame, on: Sequence[str], name: str) -> DataFrame:
    """Add ``name`` = 1 when the (single or composite) key occurs in ``other``, else 0."""
    keys = other.select(*on).distinct().withColumn(name, F.lit(1))
    return df.join(keys, on=list(on), how="left").withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("int"))


def exclude_seen(df: DataFrame, others: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """Keep rows whose key occurs in none of ``others``."""
    for o in others:
        df = df.join(o.select(*on), on=list(on), how="left_anti")
    return df


def new_since_previous(current: DataFrame, previous: DataFrame, key: Sequence[str]) -> DataFrame:
    """Members of ``current`` whose key is absent from ``previous``."""
    return current.join(previous.select(*key).distinct(), on=list(key), how="left_anti")


def related_counts(df: DataFrame, events: DataFrame, on: Sequence[str],
                   counts: dict[str, Column]) -> DataFrame:
    """Conditional event counts per key, 0 when there are none.

    Events are aggregated per key first (partial aggregation map-side), then
    joined once, instead of scanning events once per row.
    """
    agg = events.groupBy(*on).agg(*[F.count_if(cond).alias(name) for name, cond in counts.items()])
    out = df.join(agg, on=list(on), how="left")
    for name in counts:
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint"))
    return out


def any_related(df: DataFrame, events: DataFrame, on: Sequence[str],
                flags: dict[str, Column]) -> DataFrame:
    """0/1 flags per key: 1 when any event satisfies the condition."""
    agg = events.groupBy(*on).agg(*[F.max(F.when(cond, 1).otherwise(0)).alias(n) for n, cond in flags.items()])
    out = df.join(agg, on=list(on), how="left")
    for name in flags:
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("int"))
    return out


def last_related_event(df: DataFrame, events: DataFrame, on: Sequence[str], ts: str,
                       name: str) -> DataFrame:
    """Latest event time per key; null when there is none."""
    agg = events.groupBy(*on).agg(F.max(ts).alias(name))
    return df.join(agg, on=list(on), how="left")


# Staff states: 1 is active; 2, 3 or null are inactive; anything else external.
def staff_status(staff: DataFrame, id_col: str = "clinician_id") -> DataFrame:
    """One row per clinician id with ``state`` active, inactive or external.

    Any row with state 1 makes the clinician active; otherwise any row with
    state 2, 3 or null makes them inactive; otherwise external.
    """
    s = F.trim(F.col("state"))
    prio = F.when(s == "1", 1).when(s.isNull() | s.isin("2", "3"), 2).otherwise(3)
    best = F.min(prio)
    return (staff.groupBy(F.trim(F.col(id_col)).alias(id_col))
            .agg(best.alias("_p"))
            .select(id_col, F.when(F.col("_p") == 1, "active").when(F.col("_p") == 2, "inactive")
                    .otherwise("external").alias("state")))


def latest_staff_row(staff: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each clinician's row with the latest ``updated_at``."""
    s = staff.withColumn("clinician_id", F.trim("clinician_id"))
    return one_per_key(s, ["clinician_id"], [F.col("updated_at")] + [F.col(c) for c in cols], cols)


def override_values(df: DataFrame, overrides: DataFrame, on: Sequence[str], col: str,
                    new_col: str = "_override") -> DataFrame:
    """Replace ``col`` where a non-null override exists."""
    o = overrides.select(*on, F.col(col).alias(new_col))
    return (df.join(o, on=list(on), how="left")
            .withColumn(col, F.coalesce(F.col(new_col), F.col(col))).drop(new_col))


def attach_total(df: DataFrame, total: Column, name: str) -> DataFrame:
    """Copy one organisation-wide value (a scalar subquery) onto every row."""
    return df.withColumn(name, total)


def cost_fallback(cost: Column, price: Column, code: Column, referred_codes: Sequence[str],
                  referred_section: str, section: Column, no_section: str) -> tuple[Column, Column]:
    """(cost, section): the listed cost, else the price for referred codes, else 0 and ``no_section``."""
    referred = code.isin(*referred_codes)
    c = F.when(cost.isNotNull(), cost).when(referred, price).otherwise(F.lit(0))
    s = F.when(cost.isNotNull(), section).when(referred, F.lit(referred_section)).otherwise(F.lit(no_section))
    return c, s


def spread_null_key(key: Column, *unique: Column, kind: str = "string") -> Column:
    """A join key whose nulls are replaced by per-row values that match nothing.

    Null keys never match, yet a shuffle join hashes all of them to one
    partition; giving each row its own non-matching value (derived from columns
    unique to the row) spreads them evenly without a second pass over the data.
    ``kind`` is the key's type: string keys get a value starting with a NUL
    character, date keys a day in year 1.
    """
    h = F.xxhash64(*unique)
    if kind == "date":
        return F.coalesce(key, F.date_add(F.lit("0001-01-01").cast("date"), F.pmod(h, F.lit(100_000)).cast("int")))
    return F.coalesce(key.cast("string"), F.concat(F.lit("\u0000"), h.cast("string")))


def key_counts(df: DataFrame, keys: Sequence[Column | str], name: str) -> DataFrame:
    """Rows per key, aggregated map-side first so a key with many copies is one row per task."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
