"""Mergeable fingerprints of documents: the smallest hashes of their word shingles.

The k smallest of a set's hashes are a fair sample of the set. Two such sketches
tell how alike two texts are, how much of one is in the other, and how many
different shingles each has; merging sketches gives the sketch of the union.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.common import WORD_PATTERN, table

SHINGLE = 5
KEPT = 128
# Rows handled as one block when neighbouring rows are looked up; there are at most
# 2 ** MOST_LEVELS blocks, which then grow with the table and sort on disk.
BLOCK_ROWS = 2000
MOST_LEVELS = 14


def _lowest(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def with_sketch(df: DataFrame, text: str, name: str, k: int = KEPT) -> DataFrame:
    """Append the sketch of a text column: at most k different hashes, ascending.

    Fewer words than a shingle make one shingle; a text without words (or null) has
    an empty sketch.
    """
    words, hashes = f"{name}_words", f"{name}_hashes"
    at = lambda i, k: F.get(F.col(words), i + k)
    shingles = F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE), lambda i: F.xxhash64(*[at(i, k) for k in range(SHINGLE)]))
    short = F.when(F.size(words) == 0, F.array().cast("array<bigint>")).otherwise(F.array(F.xxhash64(F.array_join(words, " "))))
    split = df.withColumn(words, F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), F.lit(0)))
    hashed = split.withColumn(hashes, F.when(F.size(words) >= SHINGLE, shingles).otherwise(short))
    return hashed.withColumn(name, _lowest(F.col(hashes), k)).drop(words, hashes)


def merged(a: Column, b: Column, k: int = KEPT) -> Column:
    """Sketch of the union of two sets."""
    return _lowest(F.concat(a, b), k)


def resemblance(a: Column, b: Column, k: int = KEPT) -> Column:
    """Estimated share of the union's shingles that both sets have; 1 for two empty sets."""
    union = merged(a, b, k)
    both = F.array_intersect(F.array_intersect(a, b), union)
    return F.when(F.size(union) == 0, 1.0).otherwise(F.size(both) / F.size(union))


def distinct_shingles(a: Column, k: int = KEPT) -> Column:
    """Estimated number of different shingles; exact below k."""
    reach = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / reach)


def containment(a: Column, b: Column, k: int = KEPT) -> Column:
    """Estimated share of the first set's shingles that the second has; 1 for an empty first set."""
    alike = resemblance(a, b, k)
    common = alike * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def as_text(sketch: Column) -> Column:
    """Hexadecimal form, 16 digits a hash."""
    return F.lower(F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def with_next(df: DataFrame, key: str, columns: list[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Append ``next_<column>`` from the row that follows by ``key``; the first row follows the last.

    Rows are dealt into key ranges of about ``block_rows`` rows. The first row of
    each range also goes, as a guest, to the end of the range before, so every row
    finds its successor inside its own range after one shuffle. A null key comes
    first. Equal keys follow one another in the order of ``columns``.
    """
    keys = df.select(F.coalesce(F.col(key), F.lit(-(1 << 63))).alias("_key"))
    n = keys.count()
    if not n:
        return df.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    levels = min(MOST_LEVELS, (n // block_rows).bit_length())
    cuts = 2**levels - 1
    shares = [(i + 1) / (cuts + 1) for i in range(cuts)]
    bounds = keys.agg(F.percentile_approx("_key", shares, max(10_000, 4 * cuts)).alias("b")).first()["b"] if cuts else []
    at = lambda i: F.element_at(F.lit(bounds).cast("array<bigint>"), i)

    def ranged(rows: DataFrame) -> DataFrame:
        """Number of bounds at or below the key, by halving."""
        rows = rows.withColumn("_range", F.lit(0))
        for level in reversed(range(levels)):
            step = 2**level
            rows = rows.withColumn("_range", F.col("_range") + F.when(at(F.col("_range") + step) <= F.col("_key"), step).otherwise(0))
        return rows

    firsts = sorted((r["_range"], r["first"]) for r in ranged(keys).groupBy("_range").agg(F.min("_key").alias("first")).collect())
    first_key, range_before = [0] * (cuts + 1), [0] * (cuts + 1)  # ranges without rows keep the zeros
    for i, (own, first) in enumerate(firsts):
        first_key[own], range_before[own] = first, firsts[i - 1][0]
    of_range = lambda values: F.element_at(F.lit(values).cast("array<bigint>"), F.col("_range") + 1)
    rows = ranged(df.withColumn("_key", F.coalesce(F.col(key), F.lit(-(1 << 63)))))
    guest_of = F.when(F.col("_key") == of_range(first_key), of_range(range_before).cast("int"))
    homes = F.array_compact(F.array(F.struct(F.col("_range").alias("home"), F.lit(False).alias("guest")),
                                    F.when(guest_of.isNotNull(), F.struct(guest_of.alias("home"), F.lit(True).alias("guest")))))
    dealt = rows.select(*df.columns, "_key", F.inline(homes))
    following = Window.partitionBy("home").orderBy("guest", "_key", *columns)
    return (dealt.select("*", *[F.lead(c).over(following).alias(f"next_{c}") for c in columns]).where(~F.col("guest"))
            .select(*df.columns, *[f"next_{c}" for c in columns]))


def fingerprint_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose second half is the next document's start."""
    docs = table(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n, cut = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut))
    rows = with_next(with_sketch(docs, "text", "sketch"), "doc_id", ["text", "sketch"])
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "sketch", "next_sketch")
    rows = with_sketch(rows, "edited", "edited_sketch")
    return rows.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       as_text(F.col("sketch")).alias("fingerprint"), as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
                       resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
                       resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"))
