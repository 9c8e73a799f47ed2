"""Corpus pipeline: from raw documents to token ids for training.

Each stage takes what the one before it kept. Stages write their rows as Parquet in
the session's shared folder, so a later one never repeats an earlier one's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.byte_bpe import encode_and_decode
from carelake.llm.common import staged, table
from carelake.llm.language_id import UNKNOWN, fit_language_net, identify_languages
from carelake.llm.quality_rules import apply_quality_rules
from carelake.llm.simhash_dedup import drop_near_duplicates
from carelake.llm.source_mix import take_mix

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# A language counts as identified from this share of the text's positions on.
LEAST_LANGUAGE_SCORE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return apply_quality_rules(docs, carried=COLUMNS).where("kept").select(*COLUMNS)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled documents are in; without labels, all that have letters."""
    net = fit_language_net(docs)
    if net is None:
        return docs.select(*COLUMNS).where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs.select(*COLUMNS), net)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select(*COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs.select(*COLUMNS), shingle=3, max_bits=2)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of the sources takes them."""
    return take_mix(docs.select(*COLUMNS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its very text."""
    done = encode_and_decode(docs.select("doc_id", "source", "text"))
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return done.select("doc_id", "source", "ids", F.size("ids").cast("long").alias("n_tokens"), same.alias("round_trip"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("mixing sources to target weights", mix),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "stage")
    return docs
