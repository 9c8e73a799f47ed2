"""Collocations against plain counts over small corpora."""

import random
import re
from collections import Counter, defaultdict

import pytest

from carelake.llm import collocations
from tests.llm.conftest import DOCUMENTS


def plain(docs, longest, least, kept):
    """Every rule of the operator, by counting all phrases."""
    f, n = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang or "und"
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for k in range(1, longest + 1):
                f[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        found = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))
        rows = []
        for p, a in found.items():
            if not any(inside(p, q) and 100 * b >= 50 * a for q, b in found.items()):
                score, _, left, right = min((1_000_000 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:kept], 1)]
    return sorted(out)


def corpus(rng, rows):
    words = ["a", "b", "C", "c", "über", "漢字", "\U0001f600", "x\x00y", "\x1c", "d-e", "\xa0"]
    gap = lambda: rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r"])
    return [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + gap() for _ in range(rng.randint(0, 30)))) for _ in range(rows)]


@pytest.mark.parametrize(("longest", "least", "kept", "chunk"), [(3, 10, 2000, 8 << 20), (3, 10, 7, 50), (4, 3, 2000, 50), (2, 1, 2000, 8 << 20)])
def test_collocations_equal_plain_counts(spark, monkeypatch, longest, least, kept, chunk):
    monkeypatch.setattr(collocations, "CHUNK", chunk)
    docs = [*corpus(random.Random(longest), 250), ("en", None), ("en", ""), (None, " . "), ("xx", "alone")]
    rows = [(n, text, lang, None, None) for n, (lang, text) in enumerate(docs)]
    found = collocations.find_collocations(spark.createDataFrame(rows, DOCUMENTS).repartition(6), longest, least, kept)
    assert sorted(map(tuple, found.collect())) == plain(docs, longest, least, kept)


def test_large_counts_stay_exact(spark, monkeypatch):
    big = 3_000_000_000_000
    counts = [("en", 0, "", 9 * big), ("en", 1, "p", big + 1), ("en", 1, "q", big + 7), ("en", 2, "p q", big)]
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: spark.createDataFrame(counts, "lang string, words int, phrase string, n long"))
    row = collocations.find_collocations(None).first()
    assert (row.a, row.l, row.r, row.n, row.score) == (big, big + 1, big + 7, 9 * big, 10**6 * big * big // ((big + 1) * (big + 7)))


def test_odd_rows_and_empty_table(spark, odd_docs, no_docs):
    found = {r.phrase: r for r in collocations.find_collocations(odd_docs).collect()}
    assert found["long long long"].a == 59_998 and found["long long long"].lang == "en"
    assert collocations.find_collocations(no_docs).count() == 0
