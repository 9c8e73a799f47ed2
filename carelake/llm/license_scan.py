"""Licence notices in texts, found through a positional index of rare licence words."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from carelake.llm.common import schema_with, table

# Short names whose every place is counted.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
# Wording of notices: label, text, and the phrases that must be there.
NOTICES = [
    ("mit-notice", "released under the mit license", ["under the mit license"]),
    ("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files the software to deal in the software without restriction", ["hereby granted free of charge", "without restriction"]),
    ("apache-2.0", "licensed under the apache license version 2 0", ["apache license version 2 0"]),
    ("gpl-3.0", "licensed under the gnu general public license version 3", ["general public license version 3"]),
    ("gpl-2.0", "licensed under the gnu general public license version 2", ["general public license version 2"]),
    ("gpl-3.0-or-later", "under the terms of the gnu general public license as published by the free software foundation either "
     "version 3 of the license or at your option any later version", ["free software foundation", "version 3 of the license"]),
    ("gpl-2.0-or-later", "under the terms of the gnu general public license as published by the free software foundation either "
     "version 2 of the license or at your option any later version", ["free software foundation", "version 2 of the license"]),
    ("lgpl", "under the terms of the gnu lesser general public license", ["gnu lesser general public license"]),
    ("cc-by-4.0", "licensed under cc by 4 0", ["cc by 4 0"]),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", ["cc by sa 4 0"]),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", ["cc by nc 4 0"]),
    ("cc0-1.0", "licensed under cc0 1 0", ["cc0 1 0"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the "
     "following conditions are met", ["redistribution and use in source and binary forms"]),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
     ["for any purpose with or without fee"]),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", ["mozilla public license v 2 0"]),
    ("unlicense", "this is free and unencumbered software released into the public domain", ["free and unencumbered software"]),
]
WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
# A word is rare if so many templates have it at most; an alignment may shift by so many
# words; and it needs this share of its template's rare weight.
RARE_IN = 3
SLACK = 2
LEAST_SHARE = 0.6


def words_of(text: bytes) -> list[bytes]:
    """Lower-case runs of ASCII letters, digits and any other characters beyond ASCII."""
    return WORDS.findall(text.lower())


@dataclass
class Template:
    label: str
    words: list[bytes]
    keys: list[tuple[int, list[bytes]]]  # where a phrase stands in the words, and its words
    base: bool
    weight: float = 0.0


class LicenseIndex:
    """Postings (template, position) of the rare words of all templates."""

    def __init__(self, phrases: dict[str, str] = PHRASES, notices: list = NOTICES):
        self.templates = [self._template(label, text, [text], True) for label, text in phrases.items()]
        self.templates += [self._template(*notice, False) for notice in notices]
        found_in: dict[bytes, int] = defaultdict(int)
        for t in self.templates[len(phrases):]:
            for word in set(t.words):
                found_in[word] += 1
        self.idf = {w: math.log((1 + len(notices)) / n) for w, n in found_in.items()}
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for k, t in enumerate(self.templates):
            rarest = max(t.words, key=lambda w: self.idf.get(w, math.inf))
            for at, word in enumerate(t.words):
                if word == rarest or not t.base and found_in[word] <= RARE_IN:
                    self.postings[word].append((k, at))
                    t.weight += self.idf.get(word, 1.0)

    @staticmethod
    def _template(label: str, text: str, keys: list[str], base: bool) -> Template:
        words = text.encode().split()
        places = []
        for key in keys:
            part = key.encode().split()
            places.append((next(i for i in range(len(words)) if words[i:i + len(part)] == part), part))
        return Template(label, words, places, base)

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, str]], dict[str, float]]:
        """All places (position, label) of the short names, and the best score of each notice found."""
        votes: dict[tuple[int, int], float] = defaultdict(float)
        postings = self.postings
        for at, word in [(i, w) for i, w in enumerate(words) if w in postings]:
            for k, position in postings[word]:
                votes[k, at - position] += self.idf.get(word, 1.0)
        places, notices = [], {}
        for k, start in votes:
            t = self.templates[k]
            if t.base:
                if start >= 0 and words[start:start + len(t.words)] == t.words:
                    places.append((start, t.label))
                continue
            share = sum(votes.get((k, start + d), 0.0) for d in range(-SLACK, SLACK + 1)) / t.weight
            if share >= LEAST_SHARE and all(self._stands(words, start + at, part) for at, part in t.keys):
                notices[t.label] = max(notices.get(t.label, 0.0), min(1.0, share))
        return sorted(places), notices

    @staticmethod
    def _stands(words: list[bytes], near: int, part: list[bytes]) -> bool:
        return any(words[i:i + len(part)] == part for i in range(max(0, near - SLACK), near + SLACK + 1))


def scan_licenses(docs: DataFrame, index: LicenseIndex | None = None, text: str = "text") -> DataFrame:
    """Append what each whole text says about licences.

    ``n_words``; ``n_base``, ``first_word``, ``last_word``, ``base_labels``: places of
    the short names; ``labels``: these and the notices found, sorted and joined by
    commas; ``score``: the best match, 1 for a short name, 0 for none. A null text
    counts as empty: no words, no places, empty labels. Columns of these names are
    replaced.
    """
    index = docs.sparkSession.sparkContext.broadcast(index or LicenseIndex())
    added = "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double"
    names = [c.split()[0] for c in added.split(", ")]
    kept = [c for c in docs.columns if c not in names]

    def describe(data: bytes) -> tuple:
        words = words_of(data)
        places, notices = index.value.scan(words)
        base = {label for _, label in places}
        score = 1.0 if base else max(notices.values(), default=0.0)
        return (len(words), len(places), places[0][0] if places else None, places[-1][0] if places else None,
                ",".join(sorted(base)), ",".join(sorted(base | set(notices))), score)

    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def run(batches):
        for batch in batches:
            rows = [describe(t.as_py() or b"") for t in batch.column(text).cast(pa.binary())]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns], [*kept, *names])

    return docs.mapInArrow(run, schema_with(docs.select(*kept), added))


def license_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence names and notices in every document."""
    return scan_licenses(table(spark, sf_dir, "documents").select("doc_id", "text")).drop("text")
