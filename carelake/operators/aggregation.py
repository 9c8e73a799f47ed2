"""Aggregations, subtotal rows, windows and set operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ALL = "ALL"


def group_summary(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column],
                  drop_null_keys: bool = False) -> DataFrame:
    """Counts, sums and maxima by key; optionally drop rows with a null key."""
    if drop_null_keys:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    return df.groupBy(*keys).agg(*aggs)


def with_totals(df: DataFrame, keys: Sequence[str], over: str | Sequence[str],
                aggs: Sequence[Column], label: str = ALL) -> DataFrame:
    """Aggregate by ``keys`` and add, per remaining key, a row labelled ``label``.

    ``over`` names the key column(s) that the total row collapses; one
    ``GROUPING SETS`` aggregation yields both levels in a single pass.
    """
    over = [over] if isinstance(over, str) else list(over)
    rest = [k for k in keys if k not in over]
    gid = [F.grouping(o).alias(f"_g_{o}") for o in over]
    out = df.groupingSets([list(keys), rest], *keys).agg(*aggs, *gid)
    for o in over:
        out = out.withColumn(o, F.when(F.col(f"_g_{o}") == 1, F.lit(label)).otherwise(F.col(o).cast("string")))
    return out.drop(*[f"_g_{o}" for o in over])


def flag_counts(df: DataFrame, keys: Sequence[str], entity: Sequence[str],
                flags: dict[str, Column]) -> DataFrame:
    """Distinct entities per key satisfying each condition.

    First one row per (key, entity) with each flag as ``max`` over its rows
    (partial aggregation collapses repeats map-side), then one pass of sums
    (``sum_flags``). Equivalent to ``COUNT(DISTINCT entity) FILTER (WHERE
    cond)`` per flag, without one expand per distinct count.
    """
    return df.groupBy(*keys, *entity).agg(
        *[F.max(F.when(cond, 1).otherwise(0)).alias(n) for n, cond in flags.items()])


def sum_flags(per_entity: DataFrame, keys: Sequence[str], names: Sequence[str],
              total_over: str | None = None, label: str = ALL) -> DataFrame:
    """Sum 0/1 flag columns by key, with an optional ``label`` total row."""
    aggs = [F.sum(n).cast("bigint").alias(n) for n in names]
    if total_over is None:
        return per_entity.groupBy(*keys).agg(*aggs)
    return with_totals(per_entity, keys, total_over, aggs, label)


def pivot_counts(df: DataFrame, index: Sequence[str], col: str, values: Sequence[str]) -> DataFrame:
    """Head counts per index with one column per listed value (0 when absent)."""
    out = df.groupBy(*index).pivot(col, list(values)).count()
    return out.fillna(0, subset=list(values))


def split_sums(df: DataFrame, keys: Sequence[str], conditions: dict[str, Column],
               measures: dict[str, Column]) -> DataFrame:
    """Sum each measure per subgroup condition, side by side."""
    aggs = [F.sum(F.when(cond, m).otherwise(0)).alias(f"{mn}_{cn}")
            for cn, cond in conditions.items() for mn, m in measures.items()]
    return df.groupBy(*keys).agg(*aggs)


def ratio_of_sums(num: Column, den: Column) -> Column:
    """Ratio of two sums, null when the denominator is 0 (never averaged)."""
    return F.try_divide(F.sum(num).cast("double"), F.sum(den).cast("double"))


def partition_total(df: DataFrame, by: Sequence[str], col: str, name: str,
                    exclude: Column | None = None) -> DataFrame:
    """Sum of ``col`` over each ``by`` group on every row, skipping ``exclude`` rows in the sum.

    The sums are aggregated map-side and joined back, so a large group (a whole
    month) is not gathered into one task as a window would.
    """
    value = F.col(col) if exclude is None else F.when(~exclude, F.col(col))
    sums = df.groupBy(*by).agg(F.sum(value).alias(name))
    return df.join(sums, list(by), "left")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per key under ``order`` (``row_number() == 1``).

    For keys whose groups are bounded (a patient's monthly listings, an
    encounter's re-sends). For potentially hot keys use ``one_per_key``.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def union_tagged(frames: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """Stack frames by column name, null-filling missing columns, tagging the origin."""
    out = None
    for name, df in frames.items():
        t = df.withColumn(tag, F.lit(name))
        out = t if out is None else out.unionByName(t, allowMissingColumns=True)
    return out


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b).distinct()


def except_keys(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` not in ``b`` (set difference)."""
    return a.subtract(b)


def sort_report(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Order a final report (only at the output; intermediate results stay unordered)."""
    return df.orderBy(*keys)
