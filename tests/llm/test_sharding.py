"""Shards from sampled splitters: sizes, groups of equal texts, slots, and odd rows."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from carelake.llm import sharding
from tests.llm.conftest import DOCUMENTS, prose


def sized(text):
    return len((text or "").encode()) + sharding.ROW_BYTES


@pytest.fixture(scope="module")
def hot_docs(spark):
    """A third of the rows is one text; the others differ, and some are copied a few times."""
    rows = [(n, "the same few words in a third of all rows" if n % 3 == 0 else prose("en", n // 6, 40), "en", "a", None) for n in range(9000)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(5).cache()


def query_rows(spark, docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    return sharding.shard_query(spark, str(folder)).collect()


def test_shards_are_even_and_slots_gapless(spark, hot_docs, tmp_path):
    texts = {r.doc_id: r.text for r in hot_docs.collect()}
    rows = query_rows(spark, hot_docs, tmp_path)
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all((r["size"], r.text_crc32) == (sized(texts[r.doc_id]), zlib.crc32(texts[r.doc_id].encode())) for r in rows)
    sizes, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        homes[texts[r.doc_id]].add(r.shard)
    assert set(sizes) == set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    share = sum(sizes.values()) / 24
    assert max(abs(s - share) for s in sizes.values()) < 0.03 * share
    # only the hot text is spread, over no more shards than it fills
    assert [len(h) for h in homes.values() if len(h) > 1] == [len(homes["the same few words in a third of all rows"])]


def test_odd_and_repeated_rows_all_get_a_place(spark, odd_docs, no_docs, tmp_path):
    rows = query_rows(spark, odd_docs.unionByName(odd_docs), tmp_path)
    assert Counter(r.doc_id for r in rows) == Counter([r.doc_id for r in odd_docs.collect()] * 2)
    assert {(r["size"], r.text_crc32) for r in rows if r.doc_id in (1, 2)} == {(sharding.ROW_BYTES, 0)}
    none = sharding.keyed_rows(no_docs)
    assert sharding.with_slot(sharding.with_shard(none)).count() == 0


def test_one_repeated_row_is_spread(spark):
    same = spark.range(4000).select(F.lit(1).cast("long").alias("doc_id"), F.lit("one row").alias("text")).repartition(4)
    counts = [r["count"] for r in sharding.with_shard(sharding.keyed_rows(same), 4).groupBy("shard").count().collect()]
    assert len(counts) == 4 and max(counts) < 1.15 * min(counts)


def test_written_shards_hold_every_row(spark, odd_docs, no_docs, scratch_dir):
    docs = odd_docs.withColumn("key", F.lit("own")).withColumn("row", F.lit("too")).withColumn("range", F.lit(1))
    back = spark.read.parquet(sharding.write_shards(docs, scratch_dir, 3))
    assert back.columns == [*docs.columns, "shard"]
    assert back.drop("shard").exceptAll(docs).count() == 0 and back.count() == docs.count()
    assert spark.read.schema(no_docs.schema).parquet(sharding.write_shards(no_docs, scratch_dir)).count() == 0
