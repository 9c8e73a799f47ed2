"""Operators on single texts, against plain versions or exact round trips."""

import random
import sys

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from carelake.llm import byte_bpe, html_text, language_id, license_scan, quality_net, token_lengths
from carelake.llm.common import tokenizer_file

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@pytest.fixture(scope="module")
def codec():
    with open(tokenizer_file(None, byte_bpe.RANK_FILE), "rb") as f:
        data = f.read()
    own = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=byte_bpe.parse_ranks(data), special_tokens={})
    return byte_bpe.ByteBpe(data), own


def test_bpe_equals_a_plain_encoder_and_decodes_back(codec):
    bpe, own = codec
    rng = random.Random(1)
    letters = [*map(chr, range(0x180)), "\x85", " ", " ", "　", "漢", "\U0001f600", "́", "½", "​", "\x1c"]
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 50))) for _ in range(3000)]
    texts += ["".join(rng.choices(" \n\ta's9!", k=rng.randint(0, 30))) for _ in range(3000)] + ["a" * n for n in range(200)]
    texts += ["".join(rng.choices("abcdeinrstou", k=rng.randint(60, 400))) for _ in range(300)]
    for text, ids in zip(texts, bpe.encode_all(pa.array(texts)), strict=True):
        assert ids.tolist() == bpe.encode(text) == own.encode_ordinary(text)
        assert bpe.decode(ids) == "".join(bpe.decode_stream(ids.tolist())) == text


def test_bpe_takes_new_words_together(codec):
    bpe, own = codec
    rng = random.Random(2)
    # words made up for the test
    words = ["".join(rng.choices(["on", "th", "tion", "é", "wh", "ing", "ß", "re"], k=rng.randint(3, 9))) for _ in range(20_000)]
    calls = []
    sys.setprofile(lambda frame, event, arg: calls.append(1) if event == "call" else None)
    try:
        ids = bpe.encode_all(pa.array([" ".join(words)]))
    finally:
        sys.setprofile(None)
    assert ids[0].tolist() == own.encode_ordinary(" ".join(words))
    assert len(calls) < len(words) / 2


@pytest.mark.parametrize("size", [1, 2, 3, 7])
def test_bpe_splits_long_texts_in_parts(codec, monkeypatch, size):
    bpe, own = codec
    monkeypatch.setattr(byte_bpe, "SPLIT_AT_ONCE", size)
    monkeypatch.setattr(byte_bpe, "PIECES_AT_ONCE", size)
    rng = random.Random(3)
    texts = ["".join(rng.choices(" \n\t're'llvsa9!é", k=rng.randint(0, 40))) for _ in range(300)] + ["", "we're  \n they'll   "]
    assert [ids.tolist() for ids in bpe.encode_all(pa.array(texts))] == [own.encode_ordinary(text) for text in texts]


def test_streaming_decoder_waits_for_whole_characters(codec):
    bpe, _ = codec
    ids = [bpe.merges.ranks[bytes([b])] for b in "é漢".encode()]
    assert list(bpe.decode_stream(ids)) == ["é", "漢"]
    assert list(bpe.decode_stream(ids[:1])) == ["�"]


def test_bpe_on_odd_rows(odd_docs, no_docs, codec):
    rows = byte_bpe.encode_and_decode(odd_docs.withColumn("ids", F.lit("clash"))).collect()
    assert len(rows) == 12
    assert all(r.decoded == (r.text or "") and r.ids == codec[1].encode_ordinary(r.text or "") for r in rows)
    assert byte_bpe.encode_and_decode(no_docs).count() == 0


def test_context_limits_equal_counts_over_all_texts(plain_docs, odd_docs, no_docs):
    counted = token_lengths.with_token_count(plain_docs.unionByName(odd_docs)).cache()
    lengths = np.array([r.n_tokens for r in counted.collect()])
    for r in token_lengths.context_limits(token_lengths.length_histogram(counted)).collect():
        assert r.documents == (lengths == r.context_limit).sum() and r.longer == (lengths > r.context_limit).sum()
        assert r.tokens_kept == np.minimum(lengths, r.context_limit).sum() and r.tokens_total == lengths.sum()
        assert r.share_within == pytest.approx((lengths <= r.context_limit).mean())
    assert token_lengths.context_limits(token_lengths.length_histogram(token_lengths.with_token_count(no_docs))).count() == 0


# Page made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href=x>Menu</a></ul></nav><div class="ad">Buy</div><!-- no -->
<div id=main><h1>Head &amp; line</h1><p>First   part
of <b>a text</b> that is long enough to be seen as prose<p>Second &lt;one&gt;<br>goes on, with more words in it than a menu has
<form><button>Send</button></form></div><aside>Side</aside><div class="comments"><p>I agree, and write many words about it here</p></div>
<footer>&copy; 2024</footer></body></html>"""


def test_main_text_of_a_page():
    assert html_text.main_text(PAGE).split("\n\n") == [
        "Head & line", "First part of a text that is long enough to be seen as prose",
        "Second <one> goes on, with more words in it than a menu has"]


LONG = "A sentence of an article made up for the test, with enough words in it to look like prose."


def test_main_text_without_article_element_leaves_out_plain_boilerplate():
    links = '<div><ul><li><a href="/1">One link</a><li><a href="/2">Another link</a></ul></div>'
    teaser = '<div><p>Teaser <a href="/3">read more of it</a></p></div>'
    page = f"<body>{links}<div><h1>Head</h1><div><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div></div>{teaser}{links}</body>"
    assert html_text.main_text(page).split("\n\n") == ["Head", LONG, "Short.", LONG]
    assert html_text.main_text(f"<body><h1>Head</h1><p>{LONG}<p>Short.<p>{LONG}</p>{links}{teaser}").split("\n\n") == ["Head", LONG, "Short.", LONG]


@pytest.mark.parametrize("page", [
    '<p class="notice">Note<p>{0}<p>{0}',
    '<article><ul><li class="share">Share</ul><p>{0}<p>{0}</article>',
    '<nav><a href="/">Home</a></nav><div class="content has-sidebar"><p>{0}</p><p>{0}</p></div><footer>Foot</footer>',
    '<form><nav><a href="/">Home</a></nav><div><p>{0}</p><p>{0}</p></div></form>',
    '<div><p>{0}</p><p>{0}</p></div><div class="comments"><p>{0} First!</p><p>{0} Second!</p><p>{0} Third!</p></div>'])
def test_main_text_survives_side_elements(page):
    assert html_text.main_text(f"<body>{page.format(LONG)}</body>").split("\n\n") == [LONG, LONG]


@pytest.mark.parametrize("n", [1, 9, 10, 50])
@pytest.mark.parametrize("page", [
    "<main><h1>Head</h1><p>{0}</p></main><section class='comments'>{1}</section>",
    "<main><h1>Head</h1><p>{0}</p><div id='comments-list'>{1}</div></main>",
    "<article class='post comments-open'><h1>Head</h1><p>{0}</p><div class='comments'>{1}</div></article>",
    "<article><h1>Head</h1><p>{0}</p></article><article class='comment-body'>{1}</article>",
    "<div><h1>Head</h1><p>{0}</p></div><div class='voices'>{1}</div>",
    "<div class='page has-comments'><h1>Head</h1><p>{0}</p><ul class='replies'><li>{1}</ul></div>"])
def test_main_text_never_has_reader_comments(page, n):
    replies = f"<p>{LONG} So says a reader, in this comment made up for the test.</p>" * n
    assert html_text.main_text(f"<body>{page.format(LONG, replies)}</body>") == f"Head\n\n{LONG}"


@pytest.mark.parametrize("tag", ["main", "div", "article"])
def test_main_text_keeps_short_sections(tag):
    page = f"<{tag}><section><h1>Head</h1><p>{LONG}</p><p>{LONG}</p></section><section><h2>Last</h2><p>Short.</p></section></{tag}>"
    assert html_text.main_text(f"<body><nav>Menu</nav>{page}</body>").split("\n\n") == ["Head", LONG, LONG, "Last", "Short."]


def test_main_text_keeps_the_header_of_an_article():
    page = f'<body><article><header class="entry-header"><h1>Head</h1></header><p>{LONG}</p></article></body>'
    assert html_text.main_text(page) == f"Head\n\n{LONG}"


def test_main_text_of_odd_pages(spark):
    pages = ["", None, "no tags at all", "<p>open", "<", "<div " * 2000, "<div>" * 3000 + "deep" + "</div>" * 10, "<!-- open", "</p></p>x", "<a b='>c"]
    df = spark.createDataFrame([(i, p, "clash") for i, p in enumerate(pages)], "page_id long, html string, text string")
    rows = {r.page_id: r.text for r in html_text.extract_main_text(df).collect()}
    assert [rows[i] for i in (0, 1, 2, 3, 6)] == ["", "", "no tags at all", "open", "deep"]
    assert html_text.extract_main_text(df.limit(0)).count() == 0


def test_license_phrases_equal_a_plain_search(odd_docs, no_docs):
    index, rng = license_scan.LicenseIndex(), random.Random(2)
    words = "mit license apache general public the gnu of".split()
    for _ in range(2000):
        text = [rng.choice(words).encode() for _ in range(rng.randint(0, 25))]
        plain = sorted((i, label) for label, phrase in license_scan.PHRASES.items() for i in range(len(text))
                       if text[i:i + len(phrase.split())] == phrase.encode().split())
        assert index.scan(text)[0] == plain
    rows = license_scan.scan_licenses(odd_docs.withColumn("score", F.lit("clash"))).collect()
    assert len(rows) == 12 and {r.labels for r in rows} == {""} and {r.first_word for r in rows} == {None}
    assert license_scan.scan_licenses(no_docs).count() == 0


def test_license_notices_need_their_key_phrases():
    index = license_scan.LicenseIndex()
    found = lambda text: set(index.scan(license_scan.words_of(text.encode()))[1])
    assert found("Files here: Licensed under CC BY-NC 4.0.") == {"cc-by-nc-4.0"}
    assert found("This work is licensed under the GNU General Public License, version 3.") == {"gpl-3.0"}
    assert found("Permission is granted to park free of charge without restriction") == set()


def test_language_net_gradients_and_accuracy(plain_docs, odd_docs, no_docs):
    net = language_id.LanguageNet(["a", "b"])
    net.params = {k: v.astype(np.float64) for k, v in net.params.items()}
    windows, target = np.random.default_rng(0).integers(97, 101, (4, 9)), np.array([0, 1, 1, 0])
    grads = net.gradients(windows, target)[1]
    for name, values in net.params.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), values.shape)
        losses = []
        for step in (1e-3, -2e-3):
            values[at] += step
            losses.append(net.gradients(windows, target)[0])
        values[at] += 1e-3
        assert grads[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-3, rel=1e-2)
    net = language_id.fit_language_net(plain_docs.where("doc_id % 5 <> 0"))
    held = language_id.identify_languages(plain_docs.where("doc_id % 5 = 0"), net)
    assert held.where("lang = lang_pred").count() >= 0.95 * held.count()
    odd = {r.doc_id: r for r in language_id.identify_languages(odd_docs.withColumn("score", F.lit("clash")), net).collect()}
    assert {odd[i].lang_pred for i in (1, 2, 3, 4)} == {"und"} and odd[1].score == 0 and odd[8].lang_pred != "und"
    assert language_id.fit_language_net(no_docs) is None
    assert language_id.identify_languages(odd_docs, None).where("lang_pred <> 'und'").count() == 0


def test_language_windows_cover_every_byte():
    text = bytes(range(256)) * 5
    assert set(np.concatenate([w.ravel() for w in language_id._windows(text, 100, 3)])) == set(range(256))


def test_quality_chunks_cover_every_byte():
    for n in (0, 1, 256, 257, 5000, 60_000):
        text = bytes(i % 251 for i in range(n))
        parts = np.concatenate(list(quality_net.chunks(text)))
        joined = {tuple(p[i:i + 6] % 256) for p in parts for i in range(len(p) - 5)} if n > 256 else None
        assert joined is None or {tuple(text[i:i + 6]) for i in range(n - 5)} <= joined


def test_quality_net_tells_junk_from_prose(spark, plain_docs, odd_docs, no_docs):
    junk = plain_docs.withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.regexp_replace("text", " ", "$$$ ".replace("$", "\\$"))).otherwise(F.col("text")))
    labels = junk.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    net = quality_net.fit_quality_net(junk, labels.where("doc_id % 5 <> 0"))
    held = quality_net.score_quality(junk.where("doc_id % 5 = 0"), net).collect()
    assert sum((r.score >= 0.7) == (r.doc_id % 2 == 1) for r in held) >= 0.95 * len(held)
    scores = [r.score for r in quality_net.score_quality(odd_docs.withColumn("score", F.lit("clash")), net).collect()]
    assert len(scores) == 12 and all(0 <= s <= 1 for s in scores)
    assert quality_net.score_quality(no_docs, quality_net.fit_quality_net(no_docs, labels.limit(0))).count() == 0
