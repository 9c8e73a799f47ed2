"""Quality rules for texts: repetition, and distance from what a language looks like.

The characters of a text by class and its share of very common words are compared
with the same shares over all texts of each language, by Jensen-Shannon distance.
The languages and their common words are those of the texts themselves. A text
that is far from every language is rejected. Short texts say little, so they are
compared only from a length on, and so does a language with few texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.common import WORD_PATTERN, staged, table

# Patterns for the characters outside each class. Blanks are a class too, and so are
# all other characters.
OUTSIDE = {"upper": r"\P{Lu}+", "point": r"[^.,;:'()\-]+", "symbol": r"[^#*$%&|<>]+"}
N_CLASSES = len(OUTSIDE) + 2
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# Lengths from which a histogram is compared, and the distance that is still like a language.
CLASS_GUARD_CHARS = 200
CLASS_DISTANCE = 0.3
WORD_GUARD_WORDS = 100
WORD_DISTANCE = 0.3
# Common words of each language, and the texts that a language needs to be compared with.
N_COMMON = 26
LEAST_TEXTS = 20
# Stands in the list of a language with fewer words; no word is a blank.
NO_WORD = " "


def _plain(word: Column) -> Column:
    """A word as it is counted: in lower case, without points and commas at its end."""
    return F.lower(F.rtrim(word, F.lit(".,")))


def common_words(docs: DataFrame) -> dict[str, dict[str, int]]:
    """The most frequent words over all texts of each language that has enough of them, with their counts."""
    texts = docs.where("lang is not null and text is not null")
    langs = [r["lang"] for r in texts.groupBy("lang").count().where(F.col("count") >= LEAST_TEXTS).collect()]
    if not langs:
        return {}
    words = texts.where(F.col("lang").isin(langs)).select("lang", F.explode(F.regexp_extract_all("text", F.lit(WORD_PATTERN), F.lit(0))).alias("word"))
    counts = words.groupBy("lang", _plain(F.col("word")).alias("word")).agg(F.count("*").alias("n")).where("word <> ''")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    out: dict[str, dict[str, int]] = {}
    for r in counts.withColumn("place", place).where(F.col("place") <= N_COMMON).orderBy("lang", "place").collect():
        out.setdefault(r["lang"], {})[r["word"]] = r["n"]
    return out


def _repeated_words(df: DataFrame) -> DataFrame:
    """Append ``n_repeat_words``: words inside windows of five words that the text has more than once.

    Windows are compared by hash. Only texts with a repeated window have their
    windows sorted to find where the repeats stand.
    """
    at = lambda i, k: F.get(F.col("_words"), i + k)
    hashes = F.transform(F.sequence(F.lit(0), F.size("_words") - WINDOW), lambda i: F.xxhash64(*[at(i, k) for k in range(WINDOW)]))
    df = df.withColumn("_hashes", F.when(F.size("_words") >= WINDOW, hashes).otherwise(F.array().cast("array<bigint>")))
    some = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    df = df.withColumn("_sorted", F.when(some, F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    near = lambda k: F.get(F.col("_sorted"), k)["h"]
    twice = F.filter("_sorted", lambda x, k: x["h"].eqNullSafe(near(k - 1)) | x["h"].eqNullSafe(near(k + 1)))
    df = df.withColumn("_starts", F.sort_array(F.transform(twice, lambda x: x["i"])))
    new = F.transform("_starts", lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(F.col("_starts"), k + 1) - x, F.lit(WINDOW))))
    covered = F.aggregate(new, F.lit(0).cast("long"), lambda total, x: total + x)
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("_hashes", "_sorted", "_starts")


def measure(docs: DataFrame, common: dict[str, dict[str, int]]) -> DataFrame:
    """Counts of each row's text: words, symbols, repeats, character classes and common words.

    ``classes`` follows ``OUTSIDE`` and ends with blanks and the rest; ``common`` has ``N_COMMON``
    counts for each language of the argument in turn. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    df = docs.withColumn("_text", text).withColumn("_words", F.regexp_extract_all("_text", F.lit(WORD_PATTERN), F.lit(0)))
    df = df.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda line: line.rlike(WORD_PATTERN)))
    lists = [w for words in common.values() for w in [*words, *[NO_WORD] * (N_COMMON - len(words))]]
    every = sorted({NO_WORD, *lists})
    df = df.withColumn("_common", F.filter(F.transform("_words", _plain), lambda w: w.isin(every)))
    df = _repeated_words(df)
    known = F.array(*[F.length(F.regexp_replace("_text", pattern, "")) for pattern in OUTSIDE.values()])
    tally = lambda w: F.size("_common") - F.size(F.array_remove("_common", w))
    df = df.withColumn("_known", known).withColumn("_tally", F.map_from_arrays(F.array_distinct("_common"), F.transform(F.array_distinct("_common"), tally)))
    word_chars = F.length(F.array_join("_words", ""))
    rest = word_chars - F.aggregate("_known", F.lit(0), lambda total, x: total + x)
    return df.select(
        *docs.columns, F.size("_words").cast("long").alias("n_words"), word_chars.cast("long").alias("word_chars"),
        F.get(F.col("_known"), F.lit(len(OUTSIDE) - 1)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words",
        F.concat("_known", F.array(F.length("_text") - word_chars, rest)).alias("classes"),
        F.when(F.size("_tally") == 0, F.array_repeat(F.lit(0), len(lists) or 1)).otherwise(
            F.transform(F.lit(lists or [NO_WORD]), lambda w: F.coalesce(F.element_at("_tally", w), F.lit(0)))).alias("common"))


def language_references(measured: DataFrame, common: dict[str, dict[str, int]]) -> dict[str, tuple[list[float], list[float]]]:
    """Shares of character classes and of its common words over all texts of each language."""
    sums = [F.sum(F.get("classes", F.lit(i))).alias(f"c{i}") for i in range(N_CLASSES)]
    rows = {r["lang"]: r for r in measured.where(F.col("lang").isin(list(common))).groupBy("lang").agg(*sums, F.sum("n_words").alias("n")).collect()}
    out = {}
    for lang, words in common.items():
        chars = [rows[lang][f"c{i}"] for i in range(N_CLASSES)]
        own = [n / rows[lang]["n"] for n in words.values()]
        out[lang] = [c / sum(chars) for c in chars], own + [0.0] * (N_COMMON - len(own))
    return out


def _divergence(shares: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms given as arrays of shares."""

    def term(p: Column, q: Column) -> Column:
        middle = (p + q) / 2
        part = lambda x: F.when(x > 0, x * F.log2(x / middle)).otherwise(0.0)
        return (part(p) + part(q)) / 2

    terms = F.zip_with(shares, reference, term)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda total, x: total + x)))


def judge(measured: DataFrame, references: dict[str, tuple[list[float], list[float]]]) -> DataFrame:
    """Append ``base_failed``, the distances to the nearest language and ``kept``.

    A text fails the base rules with fewer than ten words or over a fifth of them
    in repeated windows. Only the base rules count for a text whose language is
    not given or has no reference.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    n_chars = F.aggregate("classes", F.lit(0), lambda total, x: total + x)
    df = measured.withColumn("base_failed", failed).withColumn("_chars", n_chars)
    df = df.withColumn("_classes", F.transform("classes", lambda x: x / F.greatest(F.col("_chars"), F.lit(1))))
    rest = lambda a: F.concat(a, F.array(F.greatest(F.lit(0.0), 1 - F.aggregate(a, F.lit(0.0), lambda total, x: total + x))))
    distances = [(F.lit(0.0), F.lit(0.0))]
    if references:
        shares = lambda k: F.transform(F.slice("common", k * N_COMMON + 1, N_COMMON), lambda x: x / F.greatest(F.col("n_words"), F.lit(1)))
        distances = [(_divergence(F.col("_classes"), F.lit(chars)), _divergence(rest(shares(k)), F.lit([*own, max(0.0, 1 - sum(own))])))
                     for k, (chars, own) in enumerate(references.values())]
    nearest = lambda k: F.array_min(F.array(*[d[k] for d in distances]))
    df = df.withColumn("class_distance", nearest(0)).withColumn("word_distance", nearest(1))
    like = (F.col("_chars") < CLASS_GUARD_CHARS) | (F.col("class_distance") <= CLASS_DISTANCE)
    like &= (F.col("n_words") < WORD_GUARD_WORDS) | (F.col("word_distance") <= WORD_DISTANCE)
    like |= ~F.coalesce(F.col("lang").isin(list(references)), F.lit(False))
    return df.withColumn("kept", ~F.col("base_failed") & like).drop("_chars", "_classes", "classes", "common")


def apply_quality_rules(docs: DataFrame, carried: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Counts, distances and verdicts of every row of ``docs`` (text, lang), beside its ``carried`` columns.

    Texts are read twice: for the common words of each language, and for the counts.
    These are written to shared storage, and serve both for the references of the
    languages and for the verdicts. A null text counts as
    empty and fails. Repeated rows are judged alike; no rows give no rows. Other
    columns are ignored.
    """
    common = common_words(docs)
    measured = measure(docs.select(*dict.fromkeys([*carried, "text", "lang"])), common)
    measured = staged(measured.drop(*({"text"} - {*carried})), "measured")
    return judge(measured, language_references(measured, common)).drop(*({"lang"} - {*carried}))


def quality_rules_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdicts of the quality rules for every document."""
    return apply_quality_rules(table(spark, sf_dir, "documents"))
