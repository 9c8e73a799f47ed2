"""Operators that compare documents, against brute force over small corpora, and the pipeline."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from carelake.llm import components, fingerprints, quality_rules, simhash_dedup, source_mix
from tests.llm.conftest import DOCUMENTS, ODD

WORD = re.compile("[^\x20\x09-\x0D]+")


def groups_of(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[i + 1:]:
            if linked(a, b) and find(a) != find(b):
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize(("max_bits", "crowded"), [(2, 64), (2, 1), (3, 64), (1, 1)])
def test_near_links_connect_like_all_pairs(spark, monkeypatch, max_bits, crowded):
    monkeypatch.setattr(simhash_dedup, "CROWDED", crowded)
    rng, prints = random.Random(4), {0, -1}
    for _ in range(30):
        value = rng.getrandbits(64)
        for _ in range(6):
            prints.add(value - (1 << 64) if value >> 63 else value)
            for _ in range(rng.randint(1, 3)):
                value ^= 1 << rng.randrange(64)
    prints = sorted(prints)
    links = simhash_dedup.near_links(spark.createDataFrame([(p,) for p in prints], "simhash long"), max_bits)
    found = {r.node: r.root for r in components.connected_components(links).collect()}
    assert {p: found.get(p, p) for p in prints} == groups_of(prints, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits)


def test_components_of_a_long_chain(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.node, r.root) for r in components.connected_components(links).collect()} == {(i, 0) for i in range(301)}


def test_thresholds_spend_the_whole_distance():
    n, p = 1000, np.full(64, 0.5)
    for parts in (2, 3, 4):
        groups = simhash_dedup.group_bits(n, np.outer(p, p) * n, parts)
        assert sorted(b for g in groups for b in g) == list(range(64))
        assert sum(t + 1 for t in simhash_dedup.allocate(n, p, groups, 2)[1]) == 3


def test_dedup_of_odd_rows(odd_docs, no_docs):
    rows = {(r.doc_id, r.component_id) for r in simhash_dedup.near_duplicate_groups(odd_docs).collect()}
    assert {(1, 1), (2, 1), (3, 1), (6, 6), (7, 6)} <= rows
    kept = [r.doc_id for r in simhash_dedup.drop_near_duplicates(odd_docs).collect()]
    assert len(kept) == len(set(kept)) and {1, 6, 8} <= set(kept) and not {2, 3, 7} & set(kept)
    assert simhash_dedup.near_duplicate_groups(no_docs).count() == 0


def test_dedup_keeps_different_texts_with_the_same_or_no_id(spark):
    rows = [(key, " ".join(f"{key}{n}x{i}" for i in range(40)), None, None, None) for key in (None, 1) for n in range(4)] * 2
    kept = simhash_dedup.drop_near_duplicates(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert sorted(r.text for r in kept) == sorted({r[1] for r in rows})


def test_mix_meets_targets_in_whole_copies(plain_docs, odd_docs, no_docs):
    sizes = {r.doc_id: (r.source, len(WORD.findall(r.text))) for r in plain_docs.collect()}
    rows = source_mix.mix_sources(plain_docs).collect()
    again = source_mix.mix_sources(plain_docs.repartition(7)).collect()
    assert sorted(rows) == sorted(again)
    taken, target, total = Counter(), {}, Counter()
    for r in rows:
        assert r["size"] == sizes[r.doc_id][1] and 0 <= r.copies <= 2
        taken[sizes[r.doc_id][0]] += r["size"] * r.copies
        total[sizes[r.doc_id][0]] += r["size"]
        target[sizes[r.doc_id][0]] = r.target
    # equal sources: 3/9, 1/9, 2/9 and 3/9 of one and a half times four sources are 2, 2/3, 4/3 and 2 sources
    assert [target[s] / total[s] for s in sorted(total)] == pytest.approx([2, 2 / 3, 4 / 3, 2], rel=0.01)
    assert all(abs(taken[s] - target[s]) <= 60 for s in total)
    assert source_mix.mix_sources(odd_docs).count() == 12 and source_mix.mix_sources(no_docs).count() == 0
    assert source_mix.take_mix(no_docs).columns == no_docs.columns


def test_taken_mix_meets_targets_without_ids(plain_docs):
    docs = plain_docs.withColumn("doc_id", F.when(F.col("doc_id") % 3 == 0, F.col("doc_id")))
    words = F.sum(F.regexp_count("text", F.lit(WORD.pattern))).alias("n")
    have, taken = ({r.source: r.n for r in df.groupBy("source").agg(words).collect()} for df in (docs, source_mix.take_mix(docs)))
    assert [taken[s] / have[s] for s in sorted(have)] == pytest.approx([2, 2 / 3, 4 / 3, 2], rel=0.03)


def test_quality_measures_equal_plain_counts(plain_docs, odd_docs, no_docs):
    def plain(text):
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
        return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))

    twice = plain_docs.limit(20).withColumn("text", F.concat("text", F.lit("\n#|"), "text", F.lit("\n"), "text"))
    for r in quality_rules.measure(odd_docs.unionByName(twice).unionByName(plain_docs.limit(20)), {}).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(r.text)
    judged = quality_rules.apply_quality_rules(odd_docs).collect()
    assert len(judged) == 12 and not any(r.kept for r in judged if r.n_words < 10)
    assert quality_rules.apply_quality_rules(no_docs).count() == 0


def test_quality_rules_reject_what_no_language_looks_like(spark, plain_docs):
    symbols = spark.createDataFrame([(1000, " ".join(f"#{i}$|{i * 7}%" for i in range(150)), "en", "a", 0)], DOCUMENTS)
    rows = {r.doc_id: r for r in quality_rules.apply_quality_rules(plain_docs.unionByName(symbols)).collect()}
    assert not rows[1000].base_failed and not rows[1000].kept


def test_quality_rules_keep_clean_texts_of_any_language(spark, plain_docs):
    words = "kissa ja koira on se ei että hän oli mutta kuin niin myös talo piha lapsi".split()
    text = lambda n: " ".join(random.Random(n).choices(words, k=150))  # made up for the test
    rows = [(2000 + n, text(n), "fi" if n < 40 else None if n < 45 else "et", "a", None) for n in range(50)]
    judged = quality_rules.apply_quality_rules(plain_docs.unionByName(spark.createDataFrame(rows, DOCUMENTS))).where("doc_id >= 2000")
    assert judged.where("kept or base_failed").count() == 50 and judged.where("kept").count() >= 45


def test_sketches_estimate_sets(spark):
    text = lambda lo, hi: " ".join(f"w{i}" for i in range(lo, hi))
    df = spark.createDataFrame([(text(0, 1000), text(500, 1500)), ("a b", "a b"), ("", None), (text(0, 50), text(25, 50))], "a string, b string")
    a, b = F.col("sa"), F.col("sb")
    rows = fingerprints.with_sketch(fingerprints.with_sketch(df, "a", "sa"), "b", "sb").select(
        fingerprints.resemblance(a, b).alias("r"), fingerprints.containment(b, a).alias("c"), fingerprints.distinct_shingles(a).alias("n")).collect()
    assert rows[0].r == pytest.approx(1 / 3, abs=0.13) and rows[0].c == pytest.approx(0.5, abs=0.2) and rows[0].n == pytest.approx(996, rel=0.3)
    assert (rows[1].r, rows[1].n, rows[2].r, rows[2].n) == (1.0, 1.0, 1.0, 0.0)
    assert (rows[3].r, rows[3].c, rows[3].n) == (pytest.approx(21 / 46), pytest.approx(1.0), 46.0)


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_next_row_over_all_ranges(spark, no_docs, block):
    keys = random.Random(5).sample(range(-10**12, 10**12), 60) + [None]
    df = spark.createDataFrame([(k, f"t{k}") for k in keys], "k long, t string").repartition(5)
    ordered = sorted(keys, key=lambda k: (k is not None, k or 0))
    want = {(a, f"t{b}") for a, b in zip(ordered, ordered[1:] + ordered[:1])}
    assert {(r.k, r.next_t) for r in fingerprints.with_next(df, "k", ["t"], block).collect()} == want
    assert fingerprints.with_next(no_docs, "doc_id", ["text"]).count() == 0


def test_fingerprints_of_edited_texts(spark, odd_docs, tmp_path):
    odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in fingerprints.fingerprint_query(spark, str(tmp_path)).collect()}
    texts = [t or "" for i, t in sorted({r[:2] for r in ODD if r[0]}, key=lambda x: x[0])]
    for (i, r), text, after in zip(sorted(rows.items()), texts, texts[1:] + texts[:1], strict=True):
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert rows[6].fingerprint == rows[7].fingerprint and rows[6].near_next == 1.0


def test_language_stage_keeps_texts_when_no_row_has_a_label(spark, plain_docs):
    docs = plain_docs.withColumn("lang", F.lit(None).cast("string")).withColumn("text", F.when(F.col("doc_id") == 0, "?! 1").otherwise(F.col("text")))
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == plain_docs.count() - 1


def test_pipeline_keeps_clean_documents_once(spark, plain_docs, odd_docs, no_docs, tmp_path):
    docs = plain_docs.unionByName(plain_docs.limit(5).withColumn("doc_id", F.col("doc_id") + 1000)).unionByName(odd_docs)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, str(tmp_path)).count() == 0, name
        docs = stage(spark, docs, str(tmp_path)).cache()
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == list(corpus_pipeline.COLUMNS)
        if name == "quality rules":
            assert len(ids & set(range(240))) >= 235
        if name == "SimHash near-dedup":
            assert not [i for i in ids if i >= 1000]
    assert docs.where("not round_trip").count() == 0 and docs.count() > 0
