"""Shards of nearly equal size, cut from the order of text hashes at sampled splitters.

A sample in which a row counts by its size gives splitters that cut the order of
the keys into many ranges of about the same size. Ranges that still hold too much
are subdivided, and neighbouring ranges are put together to shards. Equal texts
have equal keys, so they share a shard unless there are too many of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.common import staged, table

SHARDS = 24
# Bytes that every row takes beside its text.
ROW_BYTES = 8
# Ranges for each shard: a shard's size is off by at most about two of them.
RANGES_PER_SHARD = 128
# Draws for each range; they bound the sample, however many rows there are.
DRAWS_PER_RANGE = 16


def text_size(text: str = "text") -> Column:
    """Bytes of a row: its text as UTF-8, none for null, and ``ROW_BYTES``."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def _uniform(*columns: Column | int) -> Column:
    """A number from 0 to 1, always the same for the same values."""
    return F.pmod(F.xxhash64(*[F.lit(c) if isinstance(c, int) else c for c in columns]), F.lit(1 << 40)) / F.lit(1 << 40)


def splitters(rows: DataFrame, ranges: int) -> list[int]:
    """At most ``ranges`` - 1 keys, in order, that cut ``rows`` (key, size, row) into ranges of about equal size.

    A key that a large part of the rows has is always among them.
    """
    total = rows.agg(F.sum("size")).first()[0] or 1
    draws = ranges * DRAWS_PER_RANGE
    drawn = F.floor(F.col("size") * F.lit(draws / total) + _uniform(F.col("row"), F.col("key"), 1))
    sample = rows.select("key", drawn.alias("draws")).where("draws > 0").groupBy("key").agg(F.sum("draws").alias("draws"))
    upto = F.sum("draws").over(Window.orderBy("key"))  # one task: the sample is bounded
    place = sample.select("key", F.floor(upto / DRAWS_PER_RANGE).alias("after"), F.floor((upto - F.col("draws")) / DRAWS_PER_RANGE).alias("before"))
    return [r["key"] for r in place.where("after > before").orderBy("key").limit(ranges - 1).collect()]


def _range_of(key: Column, cuts: list[int]) -> Column:
    """Number of the range of a key: 2i between splitters, 2i - 1 for splitter i itself (from 1); found by halving steps."""
    steps = max(len(cuts).bit_length(), 1)
    full = cuts + [(1 << 63) - 1] * ((1 << steps) - len(cuts))
    # one literal instead of thousands, folded into an array before the job starts
    bounds = F.split(F.lit(",".join(map(str, full))), ",").cast("array<bigint>")
    ahead = lambda at, step: F.get(bounds, at + step - 1) <= key
    upto = F.aggregate(F.lit([1 << k for k in reversed(range(steps))]), F.lit(0), lambda at, step: F.when(ahead(at, step), at + step).otherwise(at))
    upto = F.least(upto, F.lit(len(cuts)))
    return 2 * upto - F.when((upto > 0) & (F.get(bounds, upto - 1) == key), 1).otherwise(0)


def plan_shards(rows: DataFrame, shards: int) -> tuple[Column, DataFrame]:
    """How to cut ``rows`` (key, size, row): each row's range, and a table (range, slices, slice, shard).

    A range of more than twice its share is cut into slices: by key between
    splitters, by row where all rows have the same key.
    """
    cuts = splitters(rows, shards * RANGES_PER_SHARD)
    spot = _range_of(F.col("key"), cuts)
    sizes = rows.groupBy(spot.alias("range")).agg(F.sum("size").alias("size"), F.max("size").alias("largest"))
    share = F.sum("size").over(Window.partitionBy()) / (shards * RANGES_PER_SHARD)
    slices = F.when((F.col("size") > 2 * share) & (F.col("size") > F.col("largest")), F.ceil(F.col("size") / share)).otherwise(1).cast("int")
    slices = staged(sizes.select("range", slices.alias("slices")), "slices")
    pieces = _sliced(rows, spot, slices).groupBy("range", "slices", "slice").agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.orderBy("range", "slice"))  # one task: there are at most about three pieces a range
    middle = (upto - F.col("size") / 2) / F.sum("size").over(Window.partitionBy())
    shard = F.least(F.floor(middle * shards), F.lit(shards - 1)).cast("int")
    return spot, staged(pieces.select("range", "slices", "slice", shard.alias("shard")), "pieces")


def _slice_of(slices: Column) -> Column:
    """Slice of a row in its range, from 0."""
    by = F.when(F.col("range") % 2 == 0, _uniform(F.col("key"), 2)).otherwise(_uniform(F.col("row"), F.col("key"), 3))
    return F.floor(by * slices).cast("int")


def _sliced(rows: DataFrame, spot: Column, slices: DataFrame) -> DataFrame:
    """Append range, slices and slice to each row."""
    return rows.withColumn("range", spot).join(F.broadcast(slices), "range").withColumn("slice", _slice_of(F.col("slices")))


def place(rows: DataFrame, spot: Column, pieces: DataFrame) -> DataFrame:
    """Append ``shard`` to rows (key, row, ...) as planned by ``plan_shards``."""
    placed = _sliced(rows, spot, pieces.select("range", "slices").distinct())
    return placed.join(F.broadcast(pieces.drop("slices")), ["range", "slice"]).select(*rows.columns, "shard")


def with_shard(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Append ``shard`` (from 0) to ``rows``, which have the columns key, size and row; shards get nearly equal sums of ``size``.

    ``key`` gives the order that shards are cut from, ``row`` tells rows of one key
    apart, so ties and repeated rows are placed too. A shard is off its share by at
    most about a sixtieth of it or by its largest row. No rows give no rows.
    """
    return place(rows, *plan_shards(rows, shards))


def with_slot(rows: DataFrame) -> DataFrame:
    """Append ``slot``: a number of each row in its shard, from 0 without gaps.

    Rows are numbered within the part of the input that they come from, so that no
    task sees a whole shard; the parts before it are added by their row counts.
    """
    rows = rows.withColumn("_part", F.shiftright("row", 33))
    parts = rows.groupBy("shard", "_part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("_part")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("row")) - 1
    numbered = rows.withColumn("_within", within)
    return numbered.join(parts.select("shard", "_part", before.alias("_before")), ["shard", "_part"]).withColumn(
        "slot", F.col("_within") + F.col("_before")).drop("_part", "_within", "_before")


def keyed_rows(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """(id, key, size, row, text_crc32) of every row of ``docs``, written once to the shared folder, without the texts.

    A null text counts as an empty one. Rows are told apart by ``row``, so ids may repeat or be null.
    """
    text = F.coalesce("text", F.lit(""))
    return staged(docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("key"), text_size().alias("size"),
                              F.monotonically_increasing_id().alias("row"), F.crc32(text.cast("binary")).alias("text_crc32")), "keyed")


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS, file_rows: int = 1_000_000) -> str:
    """Write all rows and columns of ``docs`` to a new folder below ``folder``, one ``shard=N`` folder each; returns its path.

    Shards have nearly equal sizes, and equal texts share one unless they outgrow a
    range. Null and empty texts have the same key; very long ones are never cut. A
    column named ``shard`` is replaced, all others stay whatever their names. An
    empty table gives a folder without rows.
    """
    path = f"{folder}/shards-{uuid.uuid4().hex}"
    docs = docs.drop("shard")
    plan = plan_shards(keyed_rows(docs, docs.columns[0]), shards)
    packed = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("doc"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("key"),
                         F.monotonically_increasing_id().alias("row"))
    placed = place(packed, *plan).repartition("shard", F.shiftright("row", 33))
    placed.select("doc.*", "shard").write.option("maxRecordsPerFile", file_rows).partitionBy("shard").parquet(path)
    return path


def shard_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and place in it of every document; sizes of shards are near equal."""
    rows = keyed_rows(table(spark, sf_dir, "documents"))
    placed = with_slot(staged(with_shard(rows), "sharded"))
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
