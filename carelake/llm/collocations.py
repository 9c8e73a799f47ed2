"""Collocations: phrases whose words come together more often than their parts suggest.

Phrases are counted by partitioned mining. The corpus falls into a few shards. A
phrase with ``least`` occurrences has at least ``least / shards`` of them in one
shard, so each shard is mined for all phrases with that many, and only phrases
found in some shard are counted over the whole corpus. Longer phrases are looked
for only where the shorter ones inside them were found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from carelake.llm.common import staged, table

LONGEST = 3
LEAST = 10
SHARDS = 4
KEPT = 2000
SCALE = 1_000_000
# A phrase is part of a longer one if that has this percentage of its occurrences.
ABSORBED_PERCENT = 50
# Bytes of text that are counted together before Spark adds up the counts.
CHUNK = 2 << 20
# Size of the table of found phrases of all lengths that every task gets: fixed, whatever is found.
FILTER_BITS = 1 << 28
FILTER_BLOCK = 1 << 20
_END = b"."  # ends a piece; never inside a word
_TO_END = bytes.maketrans(b",;:!?\n\v\f\r", _END * 9)


class _Vocabulary(dict):
    """Numbers words from 1 as they come; 0 is the end of a piece."""

    def __init__(self):
        super().__init__({_END: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return self[word]


def _pieces(texts: list[bytes]) -> Iterator[bytes]:
    """The texts in lower case (A-Z), all piece ends as points, in chunks that end with a piece."""
    held: list[bytes] = []
    size = 0
    for text in texts:
        text = text.lower().translate(_TO_END)
        at = 0
        while at < len(text):
            # a very long text is cut at ends of pieces
            cut = text.find(_END, at + CHUNK) + 1 or len(text)
            held.append(text[at:cut])
            size += cut - at
            at = cut
            if size >= CHUNK:
                yield _END.join(held)
                held, size = [], 0
    if held:
        yield _END.join(held)


class Phrases:
    """The phrases in a chunk of text, as places in its sequence of words."""

    def __init__(self, chunk: bytes):
        self.words = chunk.replace(_END, b" . ").split()
        self.vocabulary = _Vocabulary()
        self.ids = np.fromiter(map(self.vocabulary.__getitem__, self.words), np.int64, len(self.words))
        self._hashes: np.ndarray | None = None

    @property
    def hashes(self) -> np.ndarray:
        """Hash of the word at each place."""
        if self._hashes is None:
            self._hashes = np.fromiter(map(xxh64_intdigest, self.vocabulary), np.uint64, len(self.vocabulary))[self.ids]
        return self._hashes

    def hash_at(self, places: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the phrases of ``length`` words that start at the given places."""
        value = self.hashes[places]
        for k in range(1, length):
            value = (value ^ (value >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + self.hashes[places + k]
        return value ^ (value >> np.uint64(32))

    def places(self, length: int, found: np.ndarray | None = None, below: bool = False) -> np.ndarray:
        """Starts of phrases of ``length`` words inside pieces: all, or those in the table ``found``.

        With ``below``, the phrases one word shorter at both ends have to be in the
        table instead.
        """
        inside = self.ids > 0
        starts = inside[:max(len(inside) - length + 1, 0)].copy()
        for k in range(1, length):
            starts &= inside[k:len(starts) + k]
        places = np.flatnonzero(starts)
        if found is None or length - below < 2:
            return places
        places = places[_is_in(found, self.hash_at(places, length - below))]
        return places[_is_in(found, self.hash_at(places + 1, length - 1))] if below else places

    def count(self, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """One place of each different phrase, and how often it occurs."""
        code = self.ids[places]
        for k in range(1, length):
            code = np.unique(code, return_inverse=True)[1] if k > 1 else code
            code = code << 32 | self.ids[places + k]
        _, first, counts = np.unique(code, return_index=True, return_counts=True)
        return places[first], counts


def _spots(value):
    """The three bits of a hash in the table of found phrases, for Spark columns and numpy arrays."""
    if isinstance(value, Column):
        return [F.shiftrightunsigned(value, k).bitwiseAND(F.lit(FILTER_BITS - 1)) for k in (0, 18, 36)]
    return [value >> np.uint64(k) & np.uint64(FILTER_BITS - 1) for k in (0, 18, 36)]


def _is_in(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the table: always if it is, hardly ever if not."""
    out = np.ones(len(hashes), bool)
    for spot in _spots(hashes):
        out &= (found[spot >> np.uint64(3)] >> (spot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return out


def _add_found(found: np.ndarray, hashes: DataFrame) -> None:
    """Add all hashes to the table of found phrases. Its size is fixed, so it can be sent to every task."""
    spots = hashes.select(F.explode(F.array(*_spots(F.col("hash")))).alias("spot")).distinct()

    def block(rows):
        bits = np.zeros(FILTER_BLOCK, np.uint8)
        bits[rows["spot"].to_numpy() % FILTER_BLOCK] = 1
        return rows[["block"]].head(1).assign(bits=np.packbits(bits, bitorder="little").tobytes())

    blocks = spots.withColumn("block", (F.col("spot") / FILTER_BLOCK).cast("int")).groupBy("block").applyInPandas(block, "block int, bits binary")
    for r in blocks.toLocalIterator():
        at = r["block"] * FILTER_BLOCK // 8
        found[at:at + FILTER_BLOCK // 8] |= np.frombuffer(r["bits"], np.uint8)


def _mined(texts: DataFrame, length: int, least: int, shards: int, found) -> DataFrame:
    """Hashes of the phrases of ``length`` words that some shard has at least ``least`` times, in whatever language."""

    def run(batches):
        shard = TaskContext.get().partitionId() % shards
        for batch in batches:
            for chunk in _pieces(batch.column("text").to_pylist()):
                phrases = Phrases(chunk)
                hashes, counts = np.unique(phrases.hash_at(phrases.places(length, found and found.value, below=True), length), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(hashes), shard, np.int32)), pa.array(hashes.view(np.int64)),
                                                  pa.array(counts)], ["shard", "hash", "n"])

    counts = texts.select("text").mapInArrow(run, "shard int, hash bigint, n bigint")
    return counts.groupBy("shard", "hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("hash")


def _counted(texts: DataFrame, longest: int, found) -> DataFrame:
    """(lang, words, phrase, n) over the whole corpus: all words, and the longer phrases that are in the table.

    The row with 0 words has the number of all words of its language.
    """

    def run(batches):
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in sorted(set(langs)):
                own = batch.column("text").take(pa.array(np.flatnonzero(langs == lang))).to_pylist()
                for chunk in _pieces(own):
                    phrases = Phrases(chunk)
                    words = phrases.words
                    yield _rows(lang, 0, [b""], [np.count_nonzero(phrases.ids)])
                    for length in range(1, longest + 1):
                        first, counts = phrases.count(phrases.places(length, found.value), length)
                        yield _rows(lang, length, [b" ".join(words[i:i + length]) for i in first.tolist()], counts)

    counts = texts.mapInArrow(run, "lang string, words int, phrase string, n bigint")
    return counts.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))


def _rows(lang: str, length: int, phrases: list[bytes], counts) -> pa.RecordBatch:
    n = len(phrases)
    return pa.RecordBatch.from_arrays([pa.array([lang] * n, pa.string()), pa.array([length] * n, pa.int32()),
                                       pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())],
                                      ["lang", "words", "phrase", "n"])


def count_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, shards: int = SHARDS) -> DataFrame:
    """(lang, words, phrase, n): every phrase of up to ``longest`` words with at least ``least`` occurrences in a language.

    Counts are exact. The row with 0 words and an empty phrase has the number of
    all words of the language, however few. Words stand between blanks and tabs;
    phrases don't run across ``.,;:!?`` or line ends. A-Z count as a-z, a null
    language is ``und``, a null text is empty. Very long texts are read in parts that
    end with a piece. Equal rows count as often as they occur; other columns are
    ignored; no rows give no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found, sent = np.zeros(FILTER_BITS // 8, np.uint8), None
    for length in range(2, longest + 1):
        _add_found(found, _mined(texts, length, math.ceil(least / shards), shards, sent))
        sent = docs.sparkSession.sparkContext.broadcast(found)
    return staged(_counted(texts, longest, sent).where((F.col("n") >= least) | (F.col("words") == 0)), "phrases")


def _inner_phrases(words: int, length: int) -> list[Column]:
    """All phrases of ``length`` words inside a phrase of ``words`` words."""
    return [F.substring_index(F.substring_index("phrase", " ", at + length), " ", -length) for at in range(words - length + 1)]


def find_collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, kept: int = KEPT) -> DataFrame:
    """The ``kept`` strongest collocations of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase with a occurrences is cut in two where that gives the lowest
    ``SCALE * a * a / (l * r)``, rounded down; l and r are the occurrences of its
    parts, n those of all words. Ties go to the first cut. A phrase inside a longer
    one with at least half its occurrences is left out. Ranks go by score, then a,
    then the phrase's bytes.
    """
    counts = count_phrases(docs, longest, least)
    found = counts.where("words > 1")
    cuts = found.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', cut)")).withColumn("right", F.expr("substring_index(phrase, ' ', cut - words)"))
    part = lambda name, n: counts.where("words > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    wide = lambda c: f"cast({c} as decimal(15, 0))"
    score = F.expr(f"({wide('a')} * {wide('a')} * {SCALE}) div ({wide('l')} * {wide('r')})").cast("long")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    inner = [found.where(F.col("words") == words).select("lang", F.explode(F.array(*_inner_phrases(words, length))).alias("phrase"), "n")
             for words in range(3, longest + 1) for length in range(2, words)]
    for longer in inner:
        most = longer.groupBy("lang", "phrase").agg(F.max("n").alias("_n"))
        scored = scored.join(most, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("_n") < ABSORBED_PERCENT * F.col("a"), F.lit(True))).drop("_n")
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= kept)
    totals = counts.where("words = 0").select("lang", "n")
    return ranked.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")


def collocation_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest collocations of every language in the documents."""
    return find_collocations(table(spark, sf_dir, "documents"))
