"""Pages and texts that once stopped a whole job, and the cap on repetition. All input is made up for the test."""

import os
import time

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threadlens.llm import html_text, mixing, packing


def test_odd_markup_is_read(spark):
    pages = {
        1: ("<p>before<![foo[bar]]>after</p>", "beforeafter"),
        2: ("<title>Name</title><p>text</p>", "text"),
        3: ('<article><div class="header"><h1>Title</h1></div><p>text</p></article>', "Title\ntext"),
        4: ("<div>x" * 50_000, "\n".join("x" * 50_000)),
        5: ("<form>" * 20_000 + "<p>text" + "</span></p>" * 20_000, "text"),
        6: (None, ""), 7: ("", ""), 8: ("<", "<"), 9: ("a" * 3_000_000, "a" * 3_000_000),
    }
    rows = [(i, f"http://host{i}.example/", html, "own column") for i, (html, _) in pages.items()]
    began = time.time()
    got = html_text.extract_text(spark.createDataFrame(rows * 2, "page_id long, url string, html string, text string")).collect()
    assert time.time() - began < 120
    assert sorted((r.page_id, r.text) for r in got) == sorted([(i, text) for i, (_, text) in pages.items()] * 2)


def test_template_is_what_many_pages_share(spark):
    """Deletions equal a count written out over all pages, also where they are joined by shuffling."""
    box = '<section class="x">{}</section>'
    html = lambda i: box.format(f"box {i % 3}") + f"<p>page {i}</p>" + box.format(f"rare {i // 10}")
    rows = [(i, "https://a.example/p", html(i)) for i in range(75)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    want = {i: f"page {i}\nrare {i // 10}" for i in range(75)}
    for few in (html_text.FEW_PAGES, 0):
        html_text.FEW_PAGES, kept = few, html_text.FEW_PAGES
        try:
            assert {r.page_id: r.text for r in html_text.extract_text(df).collect()} == want
        finally:
            html_text.FEW_PAGES = kept
    none = spark.createDataFrame([], df.schema)
    assert html_text.extract_text(none).collect() == []


def test_long_white_space_is_packed(spark):
    folder = os.environ["TOKENIZER_DIR"]
    ranks = packing.share_ranks(spark, os.path.join(folder, "byte_bpe_50k.tiktoken"))
    encode, library = packing.text_encoder(ranks.value), Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in (" " * 6000, "a" + " " * 6000 + "b", "a" + "\n" * 7000 + "b" + " \t" * 4000, "plain text"):
        assert encode(text) == library.encode(text, add_special_tokens=False).ids
    df = spark.createDataFrame([(1, " " * 1_000_000), (2, None)], "doc_id long, text string")
    rows = packing.pack_documents(df, ranks).collect()
    assert sum(r.n_tokens for r in rows) == len(encode(" " * 1_000_000)) + 2
    assert packing.pack_documents(spark.createDataFrame([], df.schema), ranks).collect() == []


def test_no_document_is_taken_more_often_than_allowed(spark):
    rows = [(i, "small", "" if i % 2 else "a word or two") for i in range(40)]
    rows += [(100 + i, "large", "many words " * 50) for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    shares = mixing.mix_shares(df)
    assert shares.agg(F.max("times")).first()[0] <= 2
    assert np.isclose(shares.filter("size > 0 and source_size < 1000").agg(F.min("times")).first()[0], 2)
