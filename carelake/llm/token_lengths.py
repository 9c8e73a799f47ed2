"""Exact distribution of encoded lengths, and what any context limit would keep."""

from __future__ import annotations

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.byte_bpe import RANK_FILE, SPLIT_PATTERN, parse_ranks
from carelake.llm.common import schema_with, table, tokenizer_file


def with_token_count(docs: DataFrame, rank_file: str | None = None, text: str = "text") -> DataFrame:
    """Append ``n_tokens``, the encoded length of each whole text (null: 0). A column of that name is replaced."""
    kept = [c for c in docs.columns if c != "n_tokens"]
    with open(rank_file or tokenizer_file(None, RANK_FILE), "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches):
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(ranks.value), special_tokens={})
        for batch in batches:
            counts = [len(encoding.encode_ordinary(t.as_py() or "")) for t in batch.column(text)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(counts, pa.int64())], [*kept, "n_tokens"])

    return docs.mapInArrow(run, schema_with(docs.select(*kept), "n_tokens bigint"))


def length_histogram(counted: DataFrame) -> DataFrame:
    """(n_tokens, documents): how many rows have each encoded length."""
    return counted.groupBy("n_tokens").agg(F.count("*").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What truncating at each length that occurs would keep, from running sums over the histogram.

    ``longer``: documents over the limit; ``share_within``: share of documents that
    fit, so the q-quantile is the first limit with share_within >= q; ``tokens_kept``:
    tokens left if longer documents are cut at the limit; ``tokens_total``: all
    tokens. Between two rows, tokens_kept grows by ``longer`` for each token.
    The histogram has one row for each length, so one ordered pass is small.
    """
    above = Window.orderBy("n_tokens").rowsBetween(1, Window.unboundedFollowing)
    whole = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    tokens, limit = F.col("n_tokens") * F.col("documents"), F.col("n_tokens")
    longer = F.coalesce(F.sum("documents").over(above), F.lit(0))
    return histogram.select(
        limit.alias("context_limit"), "documents", longer.alias("longer"),
        (F.sum("documents").over(upto) / F.sum("documents").over(whole)).alias("share_within"),
        (F.sum(tokens).over(upto) + limit * longer).alias("tokens_kept"), F.sum(tokens).over(whole).alias("tokens_total"))


def context_limits_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encoded lengths of all documents, and what every context limit would keep of them."""
    docs = table(spark, sf_dir, "documents").select("text")
    return context_limits(length_histogram(with_token_count(docs).select("n_tokens")))
