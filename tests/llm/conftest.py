import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
PROSE = {
    "en": "the cat and the dog of that house was in the garden with a ball for an hour ",
    "de": "der Hund und die Katze in dem Haus mit einem Ball für das Kind auf der Wiese ",
    "fr": "le chat et la souris dans une maison avec les enfants sur la table pour le jeu ",
}


def prose(lang, n, words=60):
    """Text made up for the tests: words of one language in an order that depends on n."""
    return " ".join(random.Random(n).choices(PROSE[lang].split(), k=words))


# Null, empty, blank and wordless texts, one-letter and very long ones, copies, and null ids, languages and sources.
ODD = [
    (1, None, None, None, None), (2, "", "en", "a", 0), (3, " \n\t ", "en", "a", 4), (4, "?!", None, "a", 2), (5, "a", "en", None, 1),
    (6, "same words in both of these rows", "en", "b", 32), (7, "same words in both of these rows", "en", "b", 32),
    (7, "same words in both of these rows", "en", "b", 32), (None, "a row without an id", "en", "c", 19),
    (8, "long " * 60_000, "en", "c", 300_000), (9, "x" * 100_000, "en", "c", 100_000), (10, "ünï 漢字 \U0001f600 é ", "fr", "ä", 12),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(ODD, DOCUMENTS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="session")
def plain_docs(spark):
    rows = [(n, prose(lang, n), lang, f"s{n % 4}", None) for n, lang in enumerate(["en", "de", "fr"] * 80)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3).cache()
