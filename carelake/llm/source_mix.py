"""Mixing sources to target weights by entropy balancing.

Each source has a target number of words. Among all ways to meet the targets, the
mix takes the document rates that lie nearest to one copy each, in relative
entropy, with at most ``MOST`` copies. These rates are exponential in the size of a
document, min(MOST, exp(tilt * size / mean size)), and one tilt for each source
solves the convex dual problem; distributed Newton steps find it. The rates are
then rounded to whole copies.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.common import WORD_PATTERN, staged, table

# Weights of the sources in their order, repeating, and the size of the mix as a share of the input.
WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST = 2
# Documents rounded together; their rounding errors cancel.
ROUNDED_TOGETHER = 4000
TOLERANCE = 1e-7


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE) -> DataFrame:
    """(source, number, documents, source_size, target): one row for each source, null last.

    No target is above MOST times its source's size. What a source can't take is
    shared among the others by weight: with sources in the order of size / weight
    those at their limit come first, so running sums give the level of the rest.
    The windows run over one row for each source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights)) + 1)
    rows = sources.select("*", number.alias("number")).withColumn("weight", weight.cast("double")).withColumn("most", F.col("source_size") * float(MOST))
    order = Window.orderBy(F.col("most") / F.col("weight"), "number")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / open_weight)
    # The first source that is not at its limit fixes the level for itself and all after it.
    level = F.min(F.when(F.col("most") >= F.col("weight") * F.col("level"), F.struct(F.col("most") / F.col("weight"), "number", "level"))).over(everything)
    return rows.withColumn("level", level["level"]).select(
        "source", "number", "documents", "source_size", F.least("most", F.coalesce(F.col("weight") * F.col("level"), "most")).alias("target"))


def solve_tilts(histogram: DataFrame, targets: DataFrame, steps: int = 60) -> DataFrame:
    """(number, tilt, mean) of each source from the histogram (number, size, documents) of its sizes.

    Newton steps on the dual, kept inside a shrinking bracket. Each step is one
    pass over the histogram that sums, by source, the words taken and their slope.
    """
    smallest = histogram.where("size > 0").groupBy("number").agg(F.min("size").alias("least"))
    mean = F.col("source_size") / F.col("documents")
    state = staged(targets.where("source_size > 0").join(smallest, "number").select(
        "number", "target", mean.alias("mean"), F.log(F.col("target") / F.col("source_size")).alias("tilt"),
        F.lit(-1e6).alias("low"), (F.lit(math.log(MOST)) * mean / F.col("least")).alias("high"), F.lit(1.0).alias("off")), "tilts")
    for _ in range(steps):
        if not state.where(F.col("off") > TOLERANCE).limit(1).count():
            break
        x = F.col("size") / F.col("mean")
        rate = F.exp(F.least(F.col("tilt") * x, F.lit(math.log(MOST))))
        words = F.col("documents") * F.col("size") * rate
        sums = histogram.join(state.select("number", "tilt", "mean"), "number").groupBy("number").agg(
            F.sum(words).alias("taken"), F.sum(F.when(F.col("tilt") * x < math.log(MOST), words * x).otherwise(0.0)).alias("slope"))
        over = F.col("taken") - F.col("target")
        low, high = F.when(over < 0, F.col("tilt")).otherwise(F.col("low")), F.when(over >= 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - over / F.when(F.col("slope") > 0, F.col("slope"))
        moved = state.join(sums, "number").select("number", "target", "mean", "tilt", low.alias("low"), high.alias("high"),
                                                  newton.alias("newton"), (F.abs(over) / F.col("target")).alias("off"))
        inside = (F.col("newton") >= F.col("low")) & (F.col("newton") <= F.col("high"))
        halved = F.when(F.col("low") < -1e5, F.col("high") * 2 - 1).otherwise((F.col("low") + F.col("high")) / 2)
        tilt = F.when(F.col("off") <= TOLERANCE, F.col("tilt")).when(inside, F.col("newton")).otherwise(halved)
        state = staged(moved.select("number", "target", "mean", tilt.alias("tilt"), "low", "high", "off"), "tilts")
    return state.select("number", "tilt", "mean")


def _round_group(rows: pd.DataFrame) -> pd.DataFrame:
    """Whole copies, largest documents first; each document makes up for the words missed before it."""
    rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], ignore_index=True)
    owed, copies = 0.0, []
    for size, rate in zip(rows["size"], rows["rate"], strict=True):
        wanted = rate * size + owed
        copies.append(min(MOST, max(0, round(wanted / size))) if size else 1)
        owed = wanted - copies[-1] * size
    return rows.assign(copies=copies)[["doc_id", "size", "source_size", "target", "copies"]]


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE) -> DataFrame:
    """(doc_id, size, source_size, target, copies) of each row: how often the mix takes it.

    A null text has size 0; documents without words are taken once and count for
    nothing. Null is a source of its own. Equal rows may get different copies, whose
    sum is always the same. Other columns are ignored; no rows give no rows.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    sizes = staged(docs.select("doc_id", "source", size.alias("size")), "sizes")
    targets = staged(source_targets(sizes, weights, total_share), "targets")
    same = sizes["source"].eqNullSafe(targets["source"])
    sized = sizes.join(targets, same).select("doc_id", "size", "number", targets["documents"].alias("of"), "source_size", "target")
    histogram = staged(sized.groupBy("number", "size").agg(F.count("*").alias("documents")), "histogram")
    tilts = solve_tilts(histogram, targets)
    rate = F.least(F.lit(float(MOST)), F.exp(F.least(F.col("tilt") * F.col("size") / F.col("mean"), F.lit(1.0))))
    group = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("of") / ROUNDED_TOGETHER))
    rated = sized.join(tilts, "number", "left").select("doc_id", "size", "source_size", "target", "number", group.alias("group"),
                                                      F.coalesce(rate, F.lit(1.0)).alias("rate"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rated.groupBy("number", "group").applyInPandas(
        _round_group, f"doc_id {kind}, size bigint, source_size bigint, target double, copies int")


def take_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken.

    Rows are told apart by a number of their own, so ids may repeat or be null.
    """
    rows = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    copies = mix_sources(rows.select(F.col("_row").alias("doc_id"), "source", "text"), weights, total_share)
    taken = rows.join(copies.where("copies > 0").select(F.col("doc_id").alias("_row"), F.col("copies").alias("_copies")), "_row")
    return taken.select(*docs.columns, F.explode(F.array_repeat(F.lit(0), F.col("_copies"))).alias("_copy")).drop("_copy")


def source_mix_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    mixed = mix_sources(table(spark, sf_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
