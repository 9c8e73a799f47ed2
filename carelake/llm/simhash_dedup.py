"""Near-duplicate groups from 64-bit SimHash fingerprints.

Fingerprints at most ``max_bits`` apart are found by a generalised pigeonhole
rule: the 64 bits are split into parts, each with its own threshold t; if the
sum of (t + 1) over the parts is max_bits + 1, two fingerprints that near differ
in at least one part by no more than its threshold. Bits that go together share
a part, and dynamic programming gives each part the threshold that leaves the
fewest candidates to verify.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from carelake.llm.common import schema_with, staged, table
from carelake.llm.components import connected_components

BITS = 64
# A bucket with more fingerprints is linked through shared neighbours instead of pair by pair.
CROWDED = 64


def simhash(text: bytes, shingle: int = 3) -> int:
    """Fingerprint of a UTF-8 text as a signed 64-bit number.

    A-Z count as a-z. A bit is 1 if it is set in over half of the hashes of all
    word shingles, repeats included. A text with fewer words than a shingle is one
    shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        hashes = [xxh64_intdigest(b" ".join(words), 42)]
    else:
        hashes = [xxh64_intdigest(b" ".join(s), 42) for s in zip(*(words[i:] for i in range(shingle)), strict=False)]
    total = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):  # bounds the memory that a very long text takes
        part = np.array(hashes[at:at + (1 << 16)], ">u8")
        total += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes)).view(">i8")[0])


def with_simhash(docs: DataFrame, shingle: int = 3, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, simhash) of every row; a null text counts as empty."""

    def run(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            prints = [simhash(t.as_py() or b"", shingle) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], [key, "simhash"])

    rows = docs.select(key, F.col(text).alias("_text"))
    return rows.mapInArrow(run, schema_with(rows.select(key), "simhash bigint"))


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have each pair of bits set (64 x 64)."""

    def run(batches):
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(">i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32)
            both += bits.T @ bits
            n += len(values)
        cells = np.append(both.ravel(), n).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(cells)), pa.int32()), pa.array(cells)], ["cell", "n"])

    cells = {r["cell"]: r["n"] for r in prints.select("simhash").mapInArrow(run, "cell int, n bigint")
             .groupBy("cell").agg(F.sum("n").alias("n")).collect()}
    counts = np.array([cells.get(i, 0) for i in range(BITS * BITS + 1)], float)
    return int(counts[-1]), counts[:-1].reshape(BITS, BITS)


def group_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into parts of nearly equal width that keep correlated bits together."""
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    related = np.abs((both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread))
    np.fill_diagonal(related, 0)
    left, groups = set(range(BITS)), []
    for k in range(parts):
        width = (BITS - sum(map(len, groups))) // (parts - k)
        group = [max(left, key=lambda b: (related[b, sorted(left)].sum(), -b))]
        left -= set(group)
        while len(group) < width:
            group.append(max(left, key=lambda b: (related[b, group].sum(), -b)))
            left.discard(group[-1])
        groups.append(sorted(group))
    return groups


def allocate(n: int, p: np.ndarray, groups: list[list[int]], max_bits: int) -> tuple[float, list[int]]:
    """Cheapest thresholds, and their cost in rows to probe and candidates to verify.

    Estimates take the bits as independent: two fingerprints agree in a bit that
    is set in a share p of them with probability p^2 + (1 - p)^2.
    """
    best = {0: (0.0, [])}
    for group in groups:
        ways = np.zeros(max_bits + 1)  # ways[d]: share of pairs that differ in d bits of the part
        ways[0] = 1
        for b in group:
            same = p[b] ** 2 + (1 - p[b]) ** 2
            ways[1:] = ways[1:] * same + ways[:-1] * (1 - same)
            ways[0] *= same
        grown: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t in range(-1, max_bits - spent + 1):
                probes = sum(math.comb(len(group), d) for d in range(t + 1))
                total = cost + n * probes + n * n * ways[:t + 1].sum()
                if spent + t + 1 not in grown or total < grown[spent + t + 1][0]:
                    grown[spent + t + 1] = total, [*chosen, t]
        best = grown
    return best[max_bits + 1]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >= 1 << (BITS - 1) else mask


def _flips(bits: list[int], most: int) -> list[int]:
    """Masks that flip at most so many of the bits (bit 0 is the highest)."""
    return [_signed(sum(1 << (BITS - 1 - b) for b in chosen)) for d in range(most + 1) for chosen in combinations(bits, d)]


def _near(prints: DataFrame, masks: list[int]) -> DataFrame:
    """(simhash, spot): each fingerprint at itself and at every flipped value."""
    return prints.select("simhash", F.explode(F.lit(masks).cast("array<bigint>")).alias("mask")).select(
        "simhash", F.col("simhash").bitwiseXOR(F.col("mask")).alias("spot"))


def _shared_neighbours(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect just what all pairs at most ``max_bits`` apart connect.

    Two such fingerprints have a value between them: at most half the bits from
    one, at most the rest from the other. Around a value there is only a fixed
    number of fingerprints, however many are alike, and one link each is enough.
    """
    inner = max_bits // 2
    spots = _near(prints, _flips(list(range(BITS)), max_bits - inner))
    inside = F.bit_count(F.col("simhash").bitwiseXOR(F.col("spot"))) <= inner
    return (spots.groupBy("spot").agg(F.min(F.when(inside, F.col("simhash"))).alias("b"), F.collect_set("simhash").alias("all"))
            .where("b is not null and size(all) > 1").select(F.explode("all").alias("a"), "b").where("a <> b"))


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) between distinct fingerprints; they connect all that are at most ``max_bits`` apart."""
    n, both = bit_statistics(prints)
    p = np.diag(both) / max(n, 1)
    plans = [(groups, *allocate(n, p, groups, max_bits)) for parts in range(2, max_bits + 3)
             for groups in [group_bits(n, both, parts)]]
    groups, _, thresholds = min(plans, key=lambda x: x[1])
    index, probes = [], []
    for part, (bits, most) in enumerate(zip(groups, thresholds, strict=True)):
        if most >= 0:
            own = F.col("simhash").bitwiseAND(F.lit(_signed(sum(1 << (BITS - 1 - b) for b in bits))))
            index.append(F.struct(F.lit(part).alias("part"), own.alias("spot")))
            probes += [F.struct(F.lit(part).alias("part"), own.bitwiseXOR(F.lit(m)).alias("spot")) for m in _flips(bits, most)]
    index = prints.select("simhash", F.inline(F.array(*index)))
    probes = prints.select("simhash", F.inline(F.array(*probes)))
    crowded = staged(index.groupBy("part", "spot").count().where(F.col("count") > CROWDED).select("part", "spot"), "crowded")
    few = index.join(crowded, ["part", "spot"], "left_anti").withColumnRenamed("simhash", "b")
    pairs = (probes.withColumnRenamed("simhash", "a").join(few, ["part", "spot"])
             .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b"))
    many = probes.join(crowded, ["part", "spot"], "left_semi").select("simhash").distinct()
    return pairs.unionByName(_shared_neighbours(many, max_bits))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2, key: str = "doc_id") -> DataFrame:
    """(key, simhash, component_id): the smallest key that near links reach from each row.

    Rows with the same fingerprint are always in one group, so equal texts, empty
    texts and null texts are. A null key is never the smallest unless its whole
    group has none. Other columns are ignored; no rows give no rows.
    """
    prints = staged(with_simhash(docs, shingle, key=key), "simhash")
    distinct = staged(prints.groupBy("simhash").agg(F.min(key).alias("first")), "distinct")
    rooted = staged(distinct.join(connected_components(near_links(distinct, max_bits)).withColumnRenamed("node", "simhash"),
                                  "simhash", "left").withColumn("root", F.coalesce("root", "simhash")), "rooted")
    ids = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = staged(rooted.join(ids, "root").select("simhash", "component_id"), "labels")
    return prints.join(labels, "simhash").select(key, "simhash", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of each near-duplicate group: one with its smallest doc_id, or any if it has none.

    Rows are told apart by a number of their own, so different texts that share a
    doc_id or have none all stay.
    """
    rows = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    key = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row")
    groups = near_duplicate_groups(rows.select(key.alias("_key"), "text"), shingle, max_bits, "_key")
    first = groups.where(F.col("_key._row") == F.col("component_id._row")).select("_key._row")
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def near_duplicate_groups_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash of every document and the group that near fingerprints put it in."""
    groups = near_duplicate_groups(table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
